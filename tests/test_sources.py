"""Sources and sinks by round trips through fresh folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cartcast.schemas import ACTION_LOG, RAW_SCHEMAS
from cartcast.sources import (
    load_raw_tables,
    publish_views,
    read_dataset,
    read_raw_table,
    read_submission,
    register_external_tables,
    write_dataset,
    write_submission,
)
from tests.conftest import assert_same_rows


def test_raw_text_round_trip_keeps_blanks_and_sentinels(spark, scratch):
    path = os.path.join(scratch, "action_log")
    lines = ["266079.0,138778,2016-01-31 23:59:02,,1,8,403", "NULL,5,2016-02-01 00:00:00,216,6,8,\"7\""]
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_raw_table(spark, path, ACTION_LOG).collect()
    assert rows[0].model_id == "" and rows[0].sku_id == "138778" and len(rows) == 2
    assert rows[1].user_id == "NULL" and rows[1].brand == '"7"'


def test_each_text_line_is_split_once_whatever_a_filter_tests(spark, scratch):
    path = os.path.join(scratch, "lines")
    spark.createDataFrame([("1.0,2,2016-02-01 00:00:00,,1,8,3",), ("1.0,2,2016-02-01 00:00:00,,1,9",)], "value string").write.text(path)
    rows = read_raw_table(spark, path, ACTION_LOG).where("cate = '8' and time >= '2016' and time < '2017'")
    assert rows._jdf.queryExecution().executedPlan().toString().count("split(") == 1
    assert [r.brand for r in rows.collect()] == ["3"]


def test_dataset_round_trip(spark, scratch, sf0001):
    raw = load_raw_tables(spark, sf0001)
    path = write_dataset(raw.catalogue, os.path.join(scratch, "catalogue"), files=2)
    assert_same_rows(read_dataset(spark, path).collect(), raw.catalogue.collect())
    parted = write_dataset(raw.review_snapshots, os.path.join(scratch, "reviews"), partition_by=["dt"])
    # Partition discovery types the folder values; the text comes back by a cast.
    back = read_dataset(spark, parted).withColumn("dt", F.col("dt").cast("string")).select(*raw.review_snapshots.columns)
    assert_same_rows(back.collect(), raw.review_snapshots.collect())


def test_submission_round_trip(spark, scratch, sf0001):
    picks = load_raw_tables(spark, sf0001).submitted_picks
    path = write_submission(picks, os.path.join(scratch, "picks"))
    assert_same_rows(read_submission(spark, path).collect(), picks.collect())
    header = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, header[0])) as fh:
        assert fh.readline().strip() == "user_id,sku_id"


def test_external_tables_and_views(spark, scratch, sf0001):
    raw = load_raw_tables(spark, sf0001)
    location = write_dataset(raw.catalogue, os.path.join(scratch, "catalogue_table"))
    names = register_external_tables(spark, "shop_raw", {"catalogue": location})
    assert names == ["shop_raw.catalogue"]
    assert spark.table("shop_raw.catalogue").count() == raw.catalogue.count()
    publish_views({"catalogue_view": raw.catalogue})
    assert spark.sql("SELECT COUNT(*) AS n FROM catalogue_view").collect()[0].n == raw.catalogue.count()
    assert set(RAW_SCHEMAS) >= {"action_log", "shoppers", "catalogue", "review_snapshots"}


def test_clean_views_answer_sql(spark, sf0001):
    from cartcast.plans import jobs

    names = jobs.publish_clean_views(spark, sf0001)
    assert "wide_training_set" in names and "clean_actions" in names
    n = spark.sql("SELECT COUNT(*) AS n FROM wide_training_set WHERE label = 1").collect()[0].n
    assert n == jobs.label_balance(spark, sf0001).collect()[0].positives
    days = spark.sql("SELECT MIN(day) AS lo, MAX(day) AS hi FROM clean_actions").collect()[0]
    assert 31 <= days.lo <= days.hi <= 106


def test_external_text_tables(spark, scratch):
    path = os.path.join(scratch, "shoppers_text")
    os.makedirs(path)
    # Made-up profile rows as raw comma-delimited text.
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("200001,26-35x,1,3,2015-01-01\n200002,NULL,NULL,2,NULL\n")
    names = register_external_tables(spark, "shop_text", {"shoppers": path}, fmt="csv")
    rows = spark.table(names[0]).orderBy("user_id").collect()
    assert [r.user_id for r in rows] == ["200001", "200002"] and rows[1].age == "NULL"
