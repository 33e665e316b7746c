"""Profiling reports on hand-made rows, including nulls, blanks and repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartcast.operators import profiling
from cartcast.schemas import ACTION_LOG, CATALOGUE, SHOPPERS
from tests.builders import event


def test_value_counts_keep_null_blank_and_sentinel_apart(spark):
    df = spark.createDataFrame([(1, "NULL", "0", "1", None), (2, None, "", "1", None), (3, "NULL", "0", "1", None)], SHOPPERS)
    out = {(r.column_name, r.value): r.n for r in profiling.value_counts(df, "shoppers", ["age", "sex"]).collect()}
    assert out == {("age", "NULL"): 2, ("age", None): 1, ("sex", "0"): 2, ("sex", ""): 1}


def test_join_coverage_counts_repeats_and_orphans(spark):
    facts = spark.createDataFrame([event(1, 9, 40, 1), event(1, 9, 40, 1), event(2, 9, 40, 1), event(3, 9, 40, 1)], ACTION_LOG)
    dim = spark.createDataFrame([(1, "NULL", "NULL", "1", "NULL"), (3, "-1", "0", "1", None)], SHOPPERS)
    out = profiling.join_coverage(facts, dim, F.split(F.col("user_id"), r"\.")[0].cast("bigint"), F.col("user_id"),
                                  "action_log", "shoppers").collect()[0]
    assert (out.rows, out.matched, out.orphans) == (4, 3, 1)


def test_matched_action_count_includes_other_categories(spark):
    facts = spark.createDataFrame([event(1, 9, 40, 1, cate="5"), event(1, 9, 40, 1), event(1, 8, 40, 1)], ACTION_LOG)
    catalogue = spark.createDataFrame([(9, "1", "1", "1", "8", "3")], CATALOGUE)
    assert profiling.matched_action_count(facts, catalogue).collect()[0].matched == 2


def test_ranked_value_counts_break_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("",), (None,)], "v string")
    top = [(r.rank, r.v, r.n) for r in profiling.ranked_value_counts(df, "v", 3).collect()]
    assert top == [(1, "c", 2), (2, None, 1), (3, "", 1)]
    rare = [(r.rank, r.v, r.n) for r in profiling.ranked_value_counts(df, "v", 2, ascending=True).collect()]
    assert rare == [(1, None, 1), (2, "", 1)]


def test_null_audit_rows_and_balance(spark):
    df = spark.createDataFrame([(1, 9, None, None, 1), (2, 9, 3, 4, 0), (3, 9, 3, None, 0)],
                               "user_id bigint, product_id bigint, a1 int, brand int, label int")
    counts = {r.column_name: r.nulls for r in profiling.null_counts(df).collect()}
    assert counts == {"user_id": 0, "product_id": 0, "a1": 1, "brand": 2, "label": 0}
    rows = sorted(tuple(r) for r in profiling.null_rows(df, ["user_id", "product_id"]).collect())
    assert rows == [(1, 9, "a1"), (1, 9, "brand"), (3, 9, "brand")]
    balance = profiling.label_balance(df).collect()[0]
    assert (balance.positives, balance.negatives) == (1, 2) and abs(balance.positive_rate - 1 / 3) < 1e-12
    audit = {(r.check, r.column_name): r.value for r in profiling.training_set_audit(df).collect()}
    assert audit[("nulls", "brand")] == 2.0 and audit[("positives", None)] == 1.0
    empty = profiling.label_balance(df.limit(0)).collect()[0]
    assert empty.positive_rate is None


def test_duplicate_events_and_daily_series(spark):
    rows = [event(1, 9, 40, 1), event(1, 9, 40, 1), event(1, 9, 40, 1), event(2, 9, 41, 2)]
    dupes = profiling.duplicate_events(spark.createDataFrame(rows, ACTION_LOG)).collect()
    assert [r.copies for r in dupes] == [3]
    from cartcast.operators.cleaning import clean_actions

    events = clean_actions(spark.createDataFrame(rows, ACTION_LOG))
    series = {(r.day, r.series): r.n for r in profiling.activity_series(events, 40, 41).collect()}
    assert series[(40, "all")] == 3 and series[(40, "1")] == 3 and series[(40, "2")] == 0 and series[(41, "2")] == 1
    assert len(series) == 14
    assert profiling.activity_series(events, 41, 40).count() == 0
    matrix = {r.day: r for r in profiling.daily_type_matrix(events).collect()}
    assert (matrix[40].utype_1, matrix[40].utype_6) == (3, 0)
