"""Cleaning rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from cartcast.operators import cleaning
from cartcast.schemas import ACTION_LOG, CATALOGUE, REVIEW_SNAPSHOTS, SHOPPERS
from tests.builders import event


def test_age_buckets_sex_flags_and_sentinels(spark):
    # Made-up profiles; some age suffixes are deliberately garbled, as a wrong decoding leaves them.
    rows = [
        (1, "15岁以下", "0", "1", "2016-01-26"),
        (2, "16-25��", "1", "2", None),
        (3, "26-35岁", "2", "3", "2016-05-01"),
        (4, "36-45", "7", "4", "2014-01-01"),
        (5, "46-55", None, "5", "2014-01-01"),
        (6, "56����", "1", "1", "2014-01-01"),
        (7, "-1", "0", "1", "2014-01-01"),
        (8, "20-24", "0", "1", "NULL"),
        (9, "NULL", "NULL", "1", "NULL"),
        (10, None, "0", "1", "2014-01-01"),
    ]
    out = {r.user_id: r for r in cleaning.clean_users(spark.createDataFrame(rows, SHOPPERS)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert [out[u].age for u in range(1, 9)] == [1, 2, 3, 4, 5, 6, -1, -2]
    for u in range(1, 7):
        assert getattr(out[u], f"age_{u}") == 1 and out[u].age_d1 == 0
    assert out[7].age_d1 == 1
    flags = ["age_d1"] + [f"age_{k}" for k in range(1, 7)]
    assert all(getattr(out[8], f) == 0 for f in flags)
    assert (out[1].sex_0, out[1].sex_1, out[1].sex_2) == (1, 0, 0)
    assert (out[2].sex_0, out[2].sex_1, out[2].sex_2) == (0, 1, 0)
    assert out[3].sex_2 == 1 and out[4].sex_2 == 1 and out[5].sex_2 == 1
    assert out[2].user_reg_tm is None and out[8].user_reg_tm is None
    assert out[3].user_reg_tm == dt.date(2016, 5, 1)


def test_clean_actions_repairs_ids_days_and_module_codes(spark):
    rows = [
        ("266079.0", 138778, "2016-01-31 23:59:02", "", "1", "8", "403"),
        ("266079.0", 138778, "2016-01-31 23:59:02", "", "1", "8", "403"),
        ("263587.0", 72348, "2016-01-31 23:59:08", "", "1", "5", "159"),
        ("200001.0", 5, "2016-02-29 23:59:59", None, "2", "8", "7"),
        ("200001.0", 5, "2016-03-01 00:00:00", "216", "6", "8", "7"),
    ]
    out = cleaning.clean_actions(spark.createDataFrame(rows, ACTION_LOG)).collect()
    assert len(out) == 4
    first = out[0]
    assert (first.user_id, first.product_id, first.day, first.model_id, first.utype, first.cate, first.brand) == (
        266079, 138778, 31, -2, 1, 8, 403)
    assert first.time == dt.datetime(2016, 1, 31, 23, 59, 2)
    by_time = sorted(out, key=lambda r: r.time)
    assert [r.day for r in by_time[-2:]] == [60, 61]
    assert [r.model_id for r in by_time[-2:]] == [-2, 216]


@pytest.mark.parametrize("bad", [
    ("200001.0", 5, "2016-02-01 10:00:00", "", "9", "8", "7"),
    ("abc", 5, "2016-02-01 10:00:00", "", "1", "8", "7"),
    ("200001.0", 5, "2016-02-01 10:00:00", "x1", "1", "8", "7"),
])
def test_clean_actions_fails_on_bad_codes(spark, bad):
    df = cleaning.clean_actions(spark.createDataFrame([bad], ACTION_LOG))
    with pytest.raises(PySparkException):
        df.collect()


def test_lenient_cleaning_gives_nulls(spark):
    df = cleaning.clean_actions(spark.createDataFrame([("abc", 5, "2016-02-01 10:00:00", "", "1", "8", "7")], ACTION_LOG),
                                strict=False)
    assert df.collect()[0].user_id is None


def test_encode_action_types_keeps_category_and_brand(spark):
    rows = [event(1, 5, 40, k, brand="403") for k in range(1, 7)]
    out = cleaning.encode_action_types(cleaning.clean_actions(spark.createDataFrame(rows, ACTION_LOG))).collect()
    for r in out:
        flags = [getattr(r, f"utype_{k}") for k in range(1, 7)]
        assert sum(flags) == 1
        assert (r.cate, r.brand) == (8, 403)


def test_products_keep_unknown_codes_and_comments_parse(spark):
    products = cleaning.clean_products(spark.createDataFrame([(100003, "1", "-1", "-1", "8", "30")], CATALOGUE))
    assert products.collect() == [Row(product_id=100003, a1=1, a2=-1, a3=-1, brand=30)]
    comments = cleaning.clean_comments(spark.createDataFrame([("2016-02-01", 1000, "3", "1", "0.0417")], REVIEW_SNAPSHOTS))
    assert comments.collect() == [Row(dt=dt.date(2016, 2, 1), product_id=1000, comment_num=3, has_bad_comment=1,
                                      bad_comment_rate=0.0417)]


def test_restrict_to_catalogue_keeps_repeats_and_drops_unknown_products(spark):
    rows = [event(1, 5, 40, 1), event(1, 5, 40, 1), event(1, 6, 40, 1)]
    actions = cleaning.clean_actions(spark.createDataFrame(rows, ACTION_LOG))
    products = cleaning.clean_products(spark.createDataFrame([(5, "1", "1", "1", "8", "30")], CATALOGUE))
    out = cleaning.restrict_to_catalogue(actions, products).collect()
    assert [r.product_id for r in out] == [5, 5]


def test_table_level_transforms(spark):
    from cartcast.functions import add_day_index, bucket_age, fill_defaults, normalize_ids, one_hot

    df = spark.createDataFrame([("266079.0", "2016-03-01 00:00:00", "36-45x", "", "1")],
                               "user_id string, time string, age string, model_id string, sex string")
    out = one_hot(fill_defaults(bucket_age(add_day_index(normalize_ids(df, "user_id"))), {"model_id": "-2"}),
                  "sex", {"sex_0": "0", "sex_1": "1"}, other="sex_2").collect()[0]
    assert (out.user_id, out.day, out.age, out.model_id) == (266079, 61, 4, "-2")
    assert (out.sex_0, out.sex_1, out.sex_2) == (0, 1, 0)


def test_code_check_is_lenient_on_request(spark):
    from cartcast.functions import parse_code

    df = spark.createDataFrame([("1",), ("6",), ("9",), ("0",), ("x",), (None,)], "t string")
    got = [r.c for r in df.select(parse_code("t", (1, 2, 3, 4, 5, 6), strict=False).alias("c")).collect()]
    assert got == [1, 6, None, None, None, None]
    with pytest.raises(PySparkException):
        df.select(parse_code("t", (1, 2, 3, 4, 5, 6)).alias("c")).collect()


def test_ids_in_exponent_form_keep_every_digit(spark):
    from cartcast.functions.columns import fill_defaults, normalize_ids

    rows = [("1.2345678E7",), ("266079.0",), ("9007199254740993",)]
    found = normalize_ids(spark.createDataFrame(rows, "user_id string"), "user_id").collect()
    assert [r.user_id for r in found] == [12345678, 266079, 9007199254740993]
    filled = fill_defaults(spark.createDataFrame([("",), ("216",), (None,)], "model_id string"), {"model_id": -2})
    assert [int(r.model_id) for r in filled.collect()] == [-2, 216, -2]
