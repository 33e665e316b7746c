"""One job per corpus operator over a folder of tables, with its production parameters.

Each returns one compact row per result (counts, checksums, places) derived from the
operator's own output, which the modules of this package offer in full.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import (alignment, mixing, packing, personal_data, pieces, prefix_hashes, quality, secrets, sharding,
                          simhash, token_files, topk)
from cartcast.llm.tables import read_table, stored
from cartcast.session import run_dir


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Counts of the base spans by kind, a checksum of them, and all spans as text."""
    basic = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(basic, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(_listed(basic), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return _span_report(personal_data.personal_data(read_table(spark, folder, "documents")), personal_data.KINDS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    pieces = packing.packed(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, copies together."""
    found = sharding.sharded(read_table(spark, folder, "documents"), shards=16)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """A fingerprint of every document, compared with its edited text's and its neighbour's."""
    return prefix_hashes.compared_with_next(read_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's tokens to flat binary files and reports what the files hold."""
    out = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), out, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus resampled towards small sources, in shuffled order."""
    return mixing.mixed(read_table(spark, folder, "documents"), copy="copy")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest doc_id of its group of near copies."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, most_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_weights(spark: SparkSession, documents: DataFrame, folder: str):
    """Learns ``labels.quality`` from all but the held-out quarter of the labelled documents."""
    labels = read_table(spark, folder, "labels").where(~quality.held_out())
    return quality.trained(documents, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    documents = read_table(spark, folder, "documents")
    found = quality.scored(documents, quality_weights(spark, documents, folder))
    return found.select("doc_id", quality.held_out().alias("held_out"), "score",
                        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding."""
    return topk.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return _span_report(secrets.secret_spans(read_table(spark, folder, "documents")), ("assign", "access", "hex"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them, as checksums."""
    model = _tokenizer("piece_bpe_32k.model")
    found = pieces.decoded(pieces.encoded(read_table(spark, folder, "documents"), model), model)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how common their links are in the corpus."""
    vocabularies = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    rows = alignment.aligned(read_table(spark, folder, "documents"), *vocabularies).select(
        "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links")
    return alignment.judged(stored(rows, "alignment-links", "zstd"), *vocabularies).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
