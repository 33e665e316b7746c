"""The corpus jobs over whole folders of tables, and the pipeline's stages one after another.

The folders hold made-up rows: nulls, repeated rows, odd texts, and extra columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from cartcast.llm import queries, secrets, simhash

EXTRA = "copy int, rate_source string, fingerprint string, score double, own_id int"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}"


@pytest.fixture(scope="module")
def folder(spark):
    import tempfile

    random.seed(1)
    good = [" ".join(random.choices(["calm", "river", "house", "green", "winter", "letter"], k=60)) + "." for _ in range(150)]
    junk = [" ".join(random.choices(["BUY", "!!!", "$$$", "click"], k=60)) for _ in range(100)]
    texts = good + good[:20] + junk + [f"{good[30]} password = hunter2secret", None, "", " "]
    rows = [(i, t, "en", random.choice(["x", "x", "y", None]), len(t or ""), 1, "s", "f", 0.5, 2) for i, t in enumerate(texts)]
    rows += [rows[40], rows[200]]
    labels = [(i, int(i < 170), 0) for i in range(270)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, own, schema in (("tables", rows, SCHEMA), ("empty", [], SCHEMA)):
        spark.createDataFrame(own, schema).repartition(3).write.parquet(f"{root}/{name}/documents.parquet")
        spark.createDataFrame(labels if own else [], "doc_id long, quality int, toxic int").write.parquet(f"{root}/{name}/labels.parquet")
    return root


def test_stages_follow_each_other_on_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/tables/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{folder}/tables").checkpoint()
        assert docs.columns == columns, name
        sizes.append(docs.count())
        kept = docs.collect()
        if name == "quality classifier":
            assert all("BUY" not in (r.text or "") for r in kept) and sum("river" in (r.text or "") for r in kept) >= 165
        if name == "near duplicates":
            groups = simhash.near_duplicates(docs).select("root").distinct().count()
            assert groups == len(kept) == len({r.text for r in kept})
        if name == "secret scan":
            assert all("hunter2secret" not in (r.text or "") for r in kept) and sizes[-1] == sizes[-2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, f"{folder}/tables").collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}


def test_the_pipeline_gives_an_empty_result_for_an_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0


def test_span_reports_state_what_was_found(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/tables/documents.parquet").collect()}
    for r in queries.secret_spans(spark, f"{folder}/tables").collect():
        plain = [s for s in secrets.Scanner(secrets.RULES).spans([texts[r.doc_id] or ""])[0]]
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in plain)
        assert r.spans == listed
        if not listed:
            assert r.base_sha256 == hashlib.sha256(b"").hexdigest() and r.n_assign == r.n_access == r.n_hex == 0
    assert queries.personal_data_spans(spark, f"{folder}/tables").count() == len(texts) + 2


def test_checksums_are_those_of_the_tokenizer_library(spark, folder):
    from tokenizers import Tokenizer

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/tables/documents.parquet").collect()}
    words = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    at = 0
    for r in sorted(queries.token_file_index(spark, f"{folder}/tables").collect(), key=lambda r: r.start):
        ids = np.array([*words.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), crc32(ids.tobytes()))
        at += len(ids)
    letters = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in queries.packed_sequences(spark, f"{folder}/tables").collect():
        ids = np.array([*letters.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == crc32(ids[r.start:r.start + r.length].tobytes())


def test_other_jobs_cover_every_row(spark, folder):
    total = spark.read.parquet(f"{folder}/tables/documents.parquet").count()
    shards = queries.balanced_shards(spark, f"{folder}/tables").collect()
    assert len(shards) == total and {r.law for r in shards} == {"rows"} and all(r.grown_shard is None for r in shards)
    sizes = Counter(r.shard for r in shards)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for job in (queries.text_fingerprints, queries.near_duplicate_groups, queries.quality_scores, queries.piece_round_trip,
                queries.aligned_tokenizers):
        assert job(spark, f"{folder}/tables").count() == total, job.__name__
        assert job(spark, f"{folder}/empty").count() == 0, job.__name__
    scores = queries.quality_scores(spark, f"{folder}/tables").collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in scores)
    mixed = queries.mixed_sources(spark, f"{folder}/tables")
    assert mixed.columns[-1] == "_copy" and 0.5 * total < mixed.count() < 2 * total
