"""Operators that place documents, against the laws they must keep.  All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.llm import mixing, packing, sharding, token_files, topk
from cartcast.llm.tokens import TextEncoder
from cartcast.session import run_dir

SCHEMA = "doc_id bigint, text string, source string, rank int, shard int"


def _docs(spark):
    """A third of the rows are copies of one text; others are null, empty, short or long; one row is repeated."""
    random.seed(1)
    texts = ["the very same text"] * 150 + [None, "", "a"] + ["w " * random.randint(1, 3000) for _ in range(300)]
    rows = [(i, t, random.choice(["x", "x", "y", None]), 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(4)


def test_packed_pieces_restore_every_document_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _docs(spark)
    pieces = packing.packed(docs, path).collect()
    sequences, parts = defaultdict(list), defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        sequences[p.sequence_id].append((p.offset, p.length))
        parts[p.doc_id] += p.ids
    assert sorted(sequences) == list(range(len(sequences)))
    slack = 0
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024
        slack += at < 1008
    assert slack <= 1
    encoder = TextEncoder(path, 0)
    for r in docs.dropDuplicates(["doc_id"]).collect():
        ids = np.frombuffer(parts[r.doc_id], "<u4")
        want = encoder.encode([r.text])[0]
        assert sorted(ids) == sorted([*want, *want]) if r.doc_id == 452 else (ids == want).all()
    assert packing.packed(docs.limit(0), path).count() == 0


def test_token_files_give_back_every_document_in_order(spark):
    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), run_dir(spark, "token-test")
    docs = _docs(spark)
    token_files.write_token_files(docs, folder, path, end_id=2)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    texts, encoder, at = {r.doc_id: r.text for r in docs.collect()}, TextEncoder(path, 2), 0
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    for r in rows:
        assert r.start == at and (np.frombuffer(r.ids, "<u4") == encoder.encode([texts[r.doc_id]])[0]).all()
        at += r.n_tokens


def test_token_files_refuse_ids_that_do_not_fit(spark):
    path, docs = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), _docs(spark).limit(3)
    with pytest.raises(Exception, match="does not fit into 2 bytes"):
        token_files.write_token_files(docs, run_dir(spark, "token-test"), path, end_id=70_000)
    token_files.write_token_files(docs, folder := run_dir(spark, "token-test"), path, end_id=70_000, id_bytes=4)
    assert all(np.frombuffer(r.ids, "<u4")[-1] == 70_000 for r in token_files.read_token_files(spark, folder).collect())


def test_shards_are_even_and_keep_copies_together(spark):
    rows = sharding.sharded(_docs(spark), shards=5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(rows) == 454 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    # 150 copies need two shards of 91 rows; a few may be left over where a shard was full.
    same = crc32(b"the very same text")
    copies = sorted((sum(r.shard == s and r.text_crc32 == same for r in rows) for s in range(5)), reverse=True)
    assert sum(copies) == 150 and sum(copies[:2]) >= 135
    assert sharding.sharded(_docs(spark).limit(0)).count() == 0


def test_copies_meet_where_every_row_has_one(spark):
    pairs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 10_000).alias("text"))
    few = spark.range(6_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 3).alias("text"))
    mixed = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.least(F.col("id"), F.lit(400) + F.col("id") % 90)).alias("text"))
    # Every text that fits into a shard stays whole, in a large table as in a small one.
    for docs, texts, most in ((pairs, 10_000, 10_000), (few, 3, 3 * 8), (mixed, 490, 490)):
        found = sharding.sharded(docs, shards=16).groupBy("text_crc32", "shard").count().collect()
        sizes = defaultdict(int)
        for r in found:
            sizes[r["shard"]] += r["count"]
        assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
        assert texts <= len(found) <= most


def test_poisson_counts_have_the_asked_mean_and_variance(spark):
    for mean in (0.0, 0.4, 3.0, 50.0):
        n = mixing.poisson(F.lit(mean), F.lit(7), F.col("id"))
        average, variance = spark.range(40_000).select(F.avg(n), F.variance(n)).first()
        assert abs(average - mean) <= 0.05 * mean and abs(variance - mean) <= 0.05 * mean


def test_mixing_reaches_the_weights_and_is_repeatable(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    mixed = mixing.mixed(docs, {"small": 0.5, "large": 0.5})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 15_000) < 700 for n in counts.values()) and mixed.columns == docs.columns
    again = mixing.mixed(docs.repartition(7), {"small": 0.5, "large": 0.5})
    assert mixed.exceptAll(again).count() == 0 and mixing.mixed(docs.limit(0)).count() == 0
    assert mixing.mixed(_docs(spark)).where("source is null").count() > 0


def test_top_k_is_that_of_a_full_sort(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(600)]
    vectors[5], vectors[6], vectors[7] = (5, None), (6, [1.0, None, 0.0, 0.0]), (7, [float("nan")] * 4)
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(table, F.col("vec_id") % 100 == 0, 10, 2).collect()}
    good = {i: 2 * np.array(v) for i, v in vectors if i not in (5, 6, 7)}
    for q in range(0, 600, 100):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:10]
        assert [found[q, n + 1] for n in range(10)] == [(i, -s) for s, i in best]
    assert topk.top_k(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_copied_query_blocks_are_never_broadcast(spark):
    table = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.col("id") % 5).alias("embedding"))
    plan = topk.top_k(table, F.col("vec_id") % 100 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
