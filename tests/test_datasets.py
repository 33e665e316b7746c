"""Training-set builders: columns, dimension joins and the out-of-time rule."""

from __future__ import annotations

import pytest

from cartcast.operators import datasets
from tests.builders import event, raw_tables, shopper

WIDE_SCHEMA = (
    "user_id bigint, product_id bigint, a1 int, a2 int, a3 int, brand int, sex_0 int, sex_1 int, sex_2 int, "
    "age_d1 int, age_1 int, age_2 int, age_3 int, age_4 int, age_5 int, age_6 int, user_lv_cd int, "
    "comment_num bigint, has_bad_comment bigint, bad_comment_rate double, t_1 array<bigint>, t_2 array<bigint>, "
    "t_3 array<bigint>, t_l_3 array<bigint>, t_l_5 array<bigint>, t_l_7 array<bigint>, t_l_10 array<bigint>, "
    "t_l_14 array<bigint>, t_l_50 array<bigint>, label int"
)
BASIC_SCHEMA = (
    "user_id bigint, product_id bigint, model_id int, utype_1 bigint, utype_2 bigint, utype_3 bigint, utype_4 bigint, "
    "utype_5 bigint, utype_6 bigint, a1 int, a2 int, a3 int, brand int, sex_0 int, sex_1 int, sex_2 int, age_d1 int, "
    "age_1 int, age_2 int, age_3 int, age_4 int, age_5 int, age_6 int, user_lv_cd int, comment_num bigint, "
    "has_bad_comment bigint, bad_comment_rate double, label int"
)


def _simple(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def test_column_order_and_types(spark):
    raw = raw_tables(spark, [event(1, 9, 90, 1), event(1, 9, 103, 4)])
    assert _simple(datasets.wide_training_set(raw).schema) == WIDE_SCHEMA
    assert _simple(datasets.basic_training_set(raw).schema) == BASIC_SCHEMA
    unlabelled = datasets.wide_training_set(raw, 106, labelled=False)
    assert "label" not in unlabelled.columns and len(unlabelled.columns) == 29


def test_dimension_joins(spark):
    rows = [event(u, p, 90, 1) for u, p in [(1, 9), (2, 9), (3, 9), (4, 77), (5, 9)]]
    shoppers = [shopper(1), shopper(2, age="NULL", sex="NULL", reg="NULL"), shopper(4), shopper(5, age=None)]
    catalogue = [(9, "1", "2", "-1", "8", "30")]
    reviews = [("2016-02-01", 9, "2", "1", "0.25"), ("2016-02-08", 9, "4", "0", "0.5")]
    raw = raw_tables(spark, rows, shoppers=shoppers, catalogue=catalogue, reviews=reviews)
    out = {r.user_id: r for r in datasets.wide_training_set(raw).collect()}
    # No profile (3), the text NULL (2) and a real null age (5) are all dropped.
    assert sorted(out) == [1, 4]
    assert (out[1].a1, out[1].a2, out[1].a3, out[1].brand) == (1, 2, -1, 30)
    assert (out[1].comment_num, out[1].has_bad_comment, out[1].bad_comment_rate) == (6, 1, 0.375)
    assert (out[4].a1, out[4].brand) == (None, None)
    assert (out[4].comment_num, out[4].has_bad_comment, out[4].bad_comment_rate) == (0, 0, 0.0)


def test_excluded_users_are_dropped(spark):
    raw = raw_tables(spark, [event(1, 9, 90, 1), event(2, 9, 90, 1)])
    out = datasets.wide_training_set(raw, exclude=[2]).collect()
    assert [r.user_id for r in out] == [1]


def test_out_of_time_split_checks_label_windows(spark):
    raw = raw_tables(spark, [event(1, 9, 90, 1)])
    with pytest.raises(ValueError):
        datasets.out_of_time_split(raw, 97, 101)
    both = datasets.out_of_time_split(raw, 96, 101)
    assert both.columns[0] == "cutoff"
    assert sorted(r.cutoff for r in both.collect()) == [96, 101]


def test_sets_from_a_stored_clean_log_equal_sets_from_the_raw_log(spark, sf0001, scratch):
    import os
    import re

    from cartcast.plans import jobs
    from tests.conftest import assert_same_rows

    log = os.path.join(scratch, "clean_log")
    jobs.clean_actions(spark, sf0001, output=log)
    from_log = jobs.build_wide_training_set(spark, sf0001, 101, clean_log=log)
    assert_same_rows(from_log.collect(), jobs.build_wide_training_set(spark, sf0001, 101).collect())
    from tests.test_plans import _plan

    plan = _plan(from_log)
    assert re.search(r"PartitionFilters: \[[^\]]*day#\d+ >= 51", plan)
    split = jobs.out_of_time_split(spark, sf0001, output=os.path.join(scratch, "split"), clean_log=log)
    assert_same_rows(split.collect(), jobs.out_of_time_split(spark, sf0001).collect())


def test_attach_operators(spark):
    pairs = spark.createDataFrame([(1, 9), (2, 8)], "user_id bigint, product_id bigint")
    labels = spark.createDataFrame([(1, 9, 1)], "user_id bigint, product_id bigint, label int")
    labelled = {(r.user_id, r.product_id): r.label for r in datasets.attach_labels(pairs, labels).collect()}
    assert labelled == {(1, 9): 1, (2, 8): 0}
    products = spark.createDataFrame([(9, 1, 2, 3, 40)], "product_id bigint, a1 int, a2 int, a3 int, brand int")
    summary = spark.createDataFrame([(8, 4, 1, 0.5)],
                                    "product_id bigint, comment_num bigint, has_bad_comment bigint, bad_comment_rate double")
    out = {r.user_id: r for r in datasets.attach_comments(datasets.attach_products(pairs, products), summary).collect()}
    assert (out[1].brand, out[1].comment_num, out[1].bad_comment_rate) == (40, 0, 0.0)
    assert (out[2].brand, out[2].comment_num, out[2].bad_comment_rate) == (None, 4, 0.5)
    dim = {r.product_id: r for r in datasets.product_dimension(products, summary).collect()}
    assert sorted(dim) == [8, 9] and dim[9].comment_num is None and dim[8].a1 is None
    users = spark.createDataFrame([(1, 0, 1, 0, 0, 0, 1, 0, 0, 0, 0, 3)],
                                  "user_id bigint, sex_0 int, sex_1 int, sex_2 int, age_d1 int, age_1 int, age_2 int, "
                                  "age_3 int, age_4 int, age_5 int, age_6 int, user_lv_cd int")
    assert [r.user_id for r in datasets.attach_users(pairs, users).collect()] == [1]
    kept = datasets.attach_users(pairs, users, how="left")
    from cartcast.operators.cleaning import exclude_users

    assert [r.user_id for r in exclude_users(kept, require_profile=True).collect()] == [1]
