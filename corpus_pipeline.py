"""From a raw corpus to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of ``documents`` and
``folder`` holds the tables, and works on all that the stage before it kept.  ``run`` writes
each stage's result as Parquet and reads it again, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartcast.llm import mixing, packing, quality, secrets, simhash
from cartcast.llm.queries import quality_weights
from cartcast.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.good_documents(docs, quality_weights(spark, docs, folder), threshold=0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.one_of_each(docs, shingle=4, most_bits=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts; every document stays."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents at random so that small sources weigh more, and shuffles them."""
    return mixing.mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 1,024 tokens."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("secret scan", remove_secrets),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
