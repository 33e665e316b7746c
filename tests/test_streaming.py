"""Streaming jobs: multi-file landing folders, stops and restarts, replayed batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartcast.operators import cleaning, features, profiling
from cartcast.sources import load_raw_tables
from cartcast.streaming import jobs as streaming
from cartcast.streaming.tables import LatestRowTable, MergedTable, SummedTable
from tests.conftest import assert_same_rows


def _landing(sf0001: str, folder: str, slices: int = 3) -> list[str]:
    """Splits the log into arrival-order slice files kept aside, to be dropped into the landing folder."""
    table = pq.read_table(os.path.join(sf0001, "action_log.parquet"))
    size = -(-table.num_rows // slices)
    aside = os.path.join(folder, "aside")
    os.makedirs(aside)
    files = []
    for i in range(slices):
        path = os.path.join(aside, f"log-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    os.makedirs(os.path.join(folder, "landing"))
    return files


def _drop(files, folder):
    for f in files:
        os.link(f, os.path.join(folder, "landing", os.path.basename(f)))


def _run_twice(spark, job, files, folder, **kw):
    """First run sees two slices; the restart, on the same checkpoint, sees the third."""
    landing = os.path.join(folder, "landing")
    out, ck = os.path.join(folder, "table"), os.path.join(folder, "checkpoint")
    _drop(files[:2], folder)
    job(spark, landing, output=out, checkpoint=ck, pattern="log-*.parquet", max_files_per_trigger=1, **kw)
    _drop(files[2:], folder)
    return job(spark, landing, output=out, checkpoint=ck, pattern="log-*.parquet", max_files_per_trigger=1, **kw)


def test_ingest_survives_restart(spark, scratch, sf0001):
    files = _landing(sf0001, scratch)
    got = _run_twice(spark, streaming.incremental_action_ingest, files, scratch)
    want = cleaning.clean_actions(load_raw_tables(spark, sf0001).action_log)
    assert_same_rows(got.collect(), want.collect())


def test_counting_streams_survive_restart(spark, scratch, sf0001):
    events = cleaning.clean_actions(load_raw_tables(spark, sf0001).action_log)
    cases = [
        (streaming.streaming_daily_type_matrix, profiling.daily_type_matrix(events)),
        (streaming.streaming_pair_totals, events.groupBy("user_id", "product_id").agg(*features.type_count_exprs())),
        (streaming.streaming_pair_daily_totals, features.pair_daily_totals(events)),
    ]
    for i, (job, want) in enumerate(cases):
        folder = os.path.join(scratch, f"case{i}")
        files = _landing(sf0001, folder)
        got = _run_twice(spark, job, files, folder)
        assert_same_rows(got.collect(), want.collect())


def test_replayed_batch_changes_nothing(spark, scratch):
    schema = "user_id bigint, product_id bigint, day int, utype_1 bigint"
    from pyspark.sql.types import _parse_datatype_string

    table = MergedTable(spark, os.path.join(scratch, "t"), _parse_datatype_string(schema), ["user_id", "product_id"],
                        "day", ["utype_1"])
    table.create()
    batch0 = spark.createDataFrame([(1, 2, 40, 3), (1, 3, 41, 1)], schema)
    batch1 = spark.createDataFrame([(1, 2, 40, 2)], schema)
    table.merge(batch0, 0, "add")
    table.merge(batch1, 1, "add")
    table.merge(batch1, 1, "add")
    assert sorted(map(tuple, table.read().select("user_id", "product_id", "day", "utype_1").collect())) == [
        (1, 2, 40, 5), (1, 3, 41, 1)]


def test_continuing_stream_picks_up_new_files(spark, scratch, sf0001):
    files = _landing(sf0001, scratch, slices=2)
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    _drop(files[:1], scratch)
    first = streaming.incremental_action_ingest(spark, landing, output=out, checkpoint=ck, pattern="log-*.parquet",
                                                processing_time="1 second")
    query = spark.streams.active[0]
    try:
        first_rows = first.collect()
        _drop(files[1:], scratch)
        query.processAllAvailable()
    finally:
        query.stop()
    raw = load_raw_tables(spark, sf0001).action_log
    want = cleaning.clean_actions(raw)
    assert 0 < len(first_rows) < want.count()
    got = spark.read.parquet(out).select(*want.columns)
    assert_same_rows(got.collect(), want.collect())


def test_latest_row_table_keeps_the_newest_totals_and_ignores_replays(spark, scratch):
    from pyspark.sql.types import _parse_datatype_string

    from cartcast.streaming.tables import LatestRowTable

    schema = "user_id bigint, product_id bigint, utype_1 bigint"
    table = LatestRowTable(spark, os.path.join(scratch, "latest"), _parse_datatype_string(schema), ["user_id", "product_id"])
    table.create()
    assert table.read().count() == 0
    table.write(spark.createDataFrame([(1, 2, 3), (1, 3, 1)], schema), 0)
    table.write(spark.createDataFrame([(1, 2, 5)], schema), 1)
    table.write(spark.createDataFrame([(1, 2, 5)], schema), 1)
    assert sorted(map(tuple, table.read().collect())) == [(1, 2, 5), (1, 3, 1)]


def test_ingest_fails_on_a_bad_action_type(spark, scratch):
    import pyarrow as pa
    import pytest
    from pyspark.errors import PySparkException

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # A made-up log slice whose second row carries an unknown action type.
    rows = {"user_id": ["200001.0", "200002.0"], "sku_id": [5, 6], "time": ["2016-02-01 10:00:00"] * 2,
            "model_id": ["", "0"], "type": ["1", "9"], "cate": ["8", "8"], "brand": ["3", "3"]}
    pq.write_table(pa.table(rows), os.path.join(landing, "log-000.parquet"))
    with pytest.raises(PySparkException):
        streaming.incremental_action_ingest(spark, landing, output=os.path.join(scratch, "t"),
                                            checkpoint=os.path.join(scratch, "ck"), pattern="log-*.parquet")


def test_streams_read_a_folder_of_part_files_and_go_on_without_a_checkpoint(spark, scratch, sf0001):
    raw = load_raw_tables(spark, sf0001).action_log
    folder = os.path.join(scratch, "action_log.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=1)
    out = os.path.join(scratch, "table")
    for part in (first, second):
        part.repartition(2).write.mode("append").parquet(folder)
        got = streaming.streaming_pair_daily_totals(spark, scratch, output=out)
    assert_same_rows(got.collect(), features.pair_daily_totals(cleaning.clean_actions(spark.read.parquet(folder))).collect())


def test_compaction_between_slices_changes_no_count(spark, scratch, sf0001):
    files, table = _landing(sf0001, scratch), os.path.join(scratch, "table")
    landing = os.path.join(scratch, "landing")
    for file in files:
        _drop([file], scratch)
        got = streaming.streaming_pair_daily_totals(spark, landing, output=table, pattern="log-*.parquet")
        report = streaming.compact_pair_daily_totals(spark, table)
    events = cleaning.clean_actions(load_raw_tables(spark, sf0001).action_log)
    assert_same_rows(streaming.streaming_pair_daily_totals(spark, landing, output=table, pattern="log-*.parquet")
                     .select(*got.columns).collect(), features.pair_daily_totals(events).collect())
    per_day = events.groupBy("day").agg(F.countDistinct("user_id", "product_id"), F.count("*"))
    assert_same_rows(report.collect(), per_day.collect())


def test_compaction_survives_interruption_and_replay(spark, scratch):
    schema = StructType([StructField(c, LongType()) for c in ("user_id", "n")])
    for kind, want in ((SummedTable, [(1, 9), (2, 1)]), (LatestRowTable, [(1, 4), (2, 1)])):
        table = kind(spark, os.path.join(scratch, kind.__name__), schema, ["user_id"])
        table.create()
        batches = [spark.createDataFrame(rows, schema) for rows in ([(1, 2), (2, 1)], [(1, 3)], [(1, 4)])]
        table.write(batches[0], 0)
        table.write(batches[1], 1)
        # An interrupted compaction leaves rows that no log names.
        batches[0].withColumn("batch", F.lit(1).cast("bigint")).write.parquet(f"{table.root}/_compacted/unfinished")
        table.compact()
        table.compact()
        table.write(batches[1], 1)  # a replay of a batch that is already folded
        table.write(batches[2], 2)
        assert sorted(map(tuple, table.read().collect())) == want
        table.compact()
        assert sorted(map(tuple, table.read().collect())) == want


def test_open_carts_do_not_depend_on_arrival(spark, scratch, sf0001):
    """Slices in order, backwards, and with every row twice give the same carts, also across restarts and compactions."""
    import random

    import pyarrow as pa

    random.seed(1)
    # A made-up log of few pairs, so that adds, removals and orders often meet, also within one second.
    rows = [{"user_id": f"{random.randint(1, 9)}.0", "sku_id": random.randint(1, 4), "model_id": "", "cate": "8", "brand": "3",
             "time": f"2016-03-0{random.randint(1, 9)} 10:00:0{random.randint(0, 1)}", "type": random.choice("122346")} for _ in range(150)]
    want = set()
    for key in {(r["user_id"], r["sku_id"]) for r in rows}:
        own = [r for r in rows if (r["user_id"], r["sku_id"]) == key]
        emptied = max((r["time"] for r in own if r["type"] in "34"), default="")
        adds = [r["time"] for r in own if r["type"] == "2" and r["time"] > emptied]
        if adds:
            want.add((int(key[0][0]), key[1], min(adds), max(adds)))
    slices = [rows[i:i + 30] for i in range(0, 150, 30)]
    for case, parts in enumerate((slices, slices[::-1], [s + s for s in slices])):
        landing, table = os.path.join(scratch, f"landing{case}"), os.path.join(scratch, f"carts{case}")
        os.makedirs(landing)
        for i, part in enumerate(parts):
            pq.write_table(pa.Table.from_pylist(part), os.path.join(landing, f"log-{i}.parquet"))
            got = streaming.streaming_open_carts(spark, landing, output=table, pattern="log-*.parquet")
            if i == 2:
                streaming.compact_open_carts(spark, table)
        assert {(r.user_id, r.product_id, str(r.in_cart_since), str(r.last_added)) for r in got.collect()} == want and want
