"""Rows are dealt to tasks before steps that need far more memory or time than the rows have bytes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartcast.operators import evaluation, features, profiling
from cartcast.sources.sinks import COUNTER_ROWS, tasks_for_counter_rows


def _steps_before_aggregating(df) -> list[str]:
    """From the scan up to the first aggregation: the names of the steps that move rows."""
    steps = df._jdf.queryExecution().executedPlan().toString().splitlines()[::-1]
    first = next(i for i, line in enumerate(steps) if "Aggregate" in line)
    return [line for line in steps[:first] if "Exchange" in line]


@pytest.fixture
def events(spark):
    return spark.range(50).select(
        (F.col("id") % 5).alias("user_id"), (F.col("id") % 3).alias("product_id"), F.lit(95).alias("day"), F.lit(1).alias("utype"),
        F.lit(True).alias("target"), F.timestamp_seconds(F.col("id") * 600).cast("timestamp_ntz").alias("time"))


def test_every_draw_of_users_is_spread_over_all_tasks(spark):
    picks = spark.createDataFrame([(u, 1) for u in range(40)], "user_id long, sku_id long")
    truth = picks.withColumnRenamed("sku_id", "product_id")
    plan = evaluation.score_confidence({"a": picks, "b": picks}, truth, 20)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_events_are_dealt_by_pair_before_they_are_counted_at_several_cutoffs(events):
    assert "REPARTITION_BY_NUM" in "".join(_steps_before_aggregating(features.recency_aggregate(events, [91, 96])))


def test_more_cutoffs_get_more_tasks(spark, events):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) * 3
    assert f", {tasks}), REPARTITION_BY_NUM" in "".join(_steps_before_aggregating(features.recency_aggregate(events, [86, 91, 96])))


def test_tasks_that_count_events_do_not_grow_with_the_log(events):
    found = features.recency_aggregate(events, [91, 96], log_rows=60_000_001)
    assert ", 122), REPARTITION_BY_NUM" in "".join(_steps_before_aggregating(found))


def test_joins_of_counter_rows_are_cut_into_more_pieces_than_other_shuffles(spark, events):
    def joined():
        return events.hint("merge").join(events.select("user_id"), "user_id")._jdf.queryExecution().executedPlan().toString()

    with tasks_for_counter_rows(spark):
        assert ", 2000), ENSURE_REQUIREMENTS" in joined()
    assert ", 2000), ENSURE_REQUIREMENTS" not in joined()


def test_log_rows_are_dealt_before_copies_are_counted(events):
    found = profiling.duplicate_events(events.drop("time"))
    assert "REPARTITION_BY_NUM" in "".join(_steps_before_aggregating(found))
    assert found.agg(F.sum("copies")).first()[0] == 50


def test_smaller_tasks_last_only_for_the_write_and_leave_own_settings_alone(spark):
    size, skew = COUNTER_ROWS
    before = spark.conf.get(size)
    spark.conf.set(skew, "1m")
    try:
        with tasks_for_counter_rows(spark):
            assert spark.conf.get(size) == "8m" and spark.conf.get(skew) == "1m"
        assert spark.conf.get(size) == before and spark.conf.get(skew) == "1m"
    finally:
        spark.conf.unset(skew)
