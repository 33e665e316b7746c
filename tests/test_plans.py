"""Plan shape: shuffles, pushdown and pruning, and no Python or Cartesian operators."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cartcast.plans import jobs


def _plan(df) -> str:
    """The formatted physical plan, with scan details in full."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _count(plan: str, operator: str) -> int:
    """Occurrences of a physical operator in a formatted plan."""
    return len(re.findall(rf"^\(\d+\) {operator}$", plan, flags=re.MULTILINE))


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.fixture
def no_broadcast(spark):
    """Plans as on large data: no side is small enough to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_recency_features_is_one_shuffle_with_pushdown(spark, sf001):
    plan = _plan(jobs.recency_features(spark, sf001))
    assert _count(plan, "Exchange") == 1
    assert "EqualTo(cate,8)" in plan
    assert re.search(r"GreaterThanOrEqual\(time,2016-02-20\)", plan) and "LessThan(time,2016-04-11)" in plan
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "model_id" not in schema and "brand" not in schema
    assert "SortAggregate" not in plan


def test_wide_set_has_no_python_or_cartesian_steps(spark, sf001, no_broadcast):
    for df in (jobs.build_wide_training_set(spark, sf001), jobs.label_balance(spark, sf001),
               jobs.profile_raw_tables(spark, sf001), jobs.submission_score(spark, sf001)):
        plan = _plan(df)
        assert not any(op in plan for op in FORBIDDEN), plan


def test_pair_table_is_shuffled_once_per_join_key(spark, sf001, no_broadcast):
    plan = _plan(jobs.build_wide_training_set(spark, sf001))
    # Events by pair; catalogue, review summary and the product dimension; pairs by product; users, pairs by user.
    assert _count(plan, "Exchange") == 7
    assert _count(plan, "BroadcastExchange") == 0
    arguments = re.findall(r"^\(\d+\) Exchange\nInput \[(\d+)\]", plan, flags=re.MULTILINE)
    wide = [int(n) for n in arguments if int(n) > 40]
    # The wide pair rows (dozens of columns) cross a shuffle three times: aggregation, by product, by user.
    assert len(wide) == 3


def test_join_coverage_pre_aggregates_the_fact_side(spark, sf001, no_broadcast):
    plan = _plan(jobs.join_coverage(spark, sf001))
    assert plan.count("partial_count") >= 2


def test_hot_product_join_is_split_at_run_time(spark):
    """One product holds most pairs; adaptive execution splits its join partition."""
    from cartcast.operators import datasets
    from tests.builders import event, raw_tables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = [event(u, 1, 90, 1) for u in range(1, 3001)] + [event(u, 2 + u % 50, 90, 1) for u in range(1, 500)]
        # One account touching many products: a hot key of the user join.
        rows += [event(7, 100 + p, 91, 1) for p in range(3000)]
        reviews = [("2016-02-01", p, "1", "0", "0.0") for p in range(1, 53)]
        df = datasets.wide_training_set(raw_tables(spark, rows, reviews=reviews))
        assert df.count() == 3000 + 499 + 3000
        df.collect()
        split = re.findall(r"SortMergeJoin\(skew=true\) (Inner|LeftOuter|FullOuter)", _plan(df))
        # Both the product join (hot product) and the user join (busy account) are split.
        assert sorted(split) == ["Inner", "LeftOuter"], split
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
