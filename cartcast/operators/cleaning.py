"""Cleaning of the raw tables into typed relations.

All cleaning is a single projection per table, so Catalyst prunes the scan to
the columns a result needs and pushes the category and time filters into the
Parquet reader.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.config import DEFAULT_CONFIG, FeatureConfig
from cartcast.functions.columns import (
    age_bucket,
    blank_to_null,
    day_index,
    flag,
    integer_part,
    one_hot_columns,
    parse_code,
    parse_date,
    parse_number,
    parse_timestamp,
)

CLEAN_ACTION_COLUMNS = ["user_id", "product_id", "time", "day", "model_id", "utype", "cate", "brand"]
MISSING_MODULE = -2


def drop_sentinel_rows(df: DataFrame, column: str, sentinel: str = "NULL") -> DataFrame:
    """Drops rows holding the sentinel text, and rows holding a real null."""
    return df.where(F.col(column) != F.lit(sentinel))


def sentinel_rows(df: DataFrame, column: str, sentinel: str = "NULL") -> DataFrame:
    """Rows whose column is exactly the sentinel text (real nulls are not listed)."""
    return df.where(F.col(column) == F.lit(sentinel))


def filter_category(actions: DataFrame, category: int = DEFAULT_CONFIG.category) -> DataFrame:
    """Target-category events, compared on the raw text so the filter reaches the scan."""
    return actions.where(F.col("cate") == F.lit(str(category)))


def filter_day_range(actions: DataFrame, start: int, end: int) -> DataFrame:
    return actions.where(F.col("day").between(start, end))


def filter_action_type(actions: DataFrame, utype: int) -> DataFrame:
    return actions.where(F.col("utype") == F.lit(utype))


def exclude_users(df: DataFrame, ids: Iterable[int] = (), require_profile: bool = False) -> DataFrame:
    """Drops the listed users and, with ``require_profile``, rows that found no profile in a left join."""
    ids = list(ids)
    out = df if not ids else df.where(~F.col("user_id").isin(ids))
    return out.where(F.col("sex_0").isNotNull()) if require_profile else out


def day_to_date(day: int, origin: str = DEFAULT_CONFIG.origin) -> str:
    return (_dt.date.fromisoformat(origin) + _dt.timedelta(days=day - 1)).isoformat()


def time_text_bounds(start: int, end: int, origin: str = DEFAULT_CONFIG.origin):
    """Text bounds ``[lo, hi)`` on a ``YYYY-MM-DD HH:MM:SS`` column covering days start..end.

    A pushable companion of the exact day filter: it lets the Parquet reader
    skip row groups by their min/max statistics on the raw time text.
    """
    return day_to_date(start, origin), day_to_date(end + 1, origin)


def clean_actions(
    raw: DataFrame,
    config: FeatureConfig = DEFAULT_CONFIG,
    days: tuple[int, int] | None = None,
    strict: bool = True,
    keep_time: bool = True,
) -> DataFrame:
    """Target-category events with repaired ids, a day number and typed codes.

    Repeated rows are kept.  ``days`` restricts to an inclusive day range and is
    pushed to the scan as a range on the raw time text.  When strict, a type
    outside the configured codes or a malformed number fails the job.
    """
    events = filter_category(raw, config.category)
    if days is not None:
        lo, hi = time_text_bounds(days[0], days[1], config.origin)
        events = events.where((F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi)))
    ts = parse_timestamp("time", what="time", strict=strict)
    utype = parse_code("type", config.action_types, what="action type", strict=strict)
    model = blank_to_null(F.col("model_id"))
    cols = [
        integer_part("user_id", what="user_id", strict=strict).alias("user_id"),
        parse_number("sku_id", "bigint", what="sku_id", strict=strict).alias("product_id"),
        ts.alias("time"),
        day_index(ts, config.origin).alias("day"),
        F.coalesce(parse_number(model, "int", what="model_id", strict=strict), F.lit(MISSING_MODULE)).alias("model_id"),
        utype.alias("utype"),
        parse_number("cate", "int", what="cate", strict=strict).alias("cate"),
        parse_number("brand", "int", what="brand", strict=strict).alias("brand"),
    ]
    out = events.select(*cols)
    if days is not None:
        out = filter_day_range(out, days[0], days[1])
    return out if keep_time else out.drop("time")


def typed_actions(raw: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, strict: bool = True) -> DataFrame:
    """Events of every category: user, product, time, type, and whether they are of the target category."""
    return raw.select(
        integer_part("user_id", what="user_id", strict=strict).alias("user_id"),
        parse_number("sku_id", "bigint", what="sku_id", strict=strict).alias("product_id"),
        parse_timestamp("time", what="time", strict=strict).alias("time"),
        parse_code("type", config.action_types, what="action type", strict=strict).alias("utype"),
        (F.col("cate") == F.lit(str(config.category))).alias("target"))


def encode_action_types(actions: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replaces ``utype`` by one 0/1 column per action type; category and brand stay as they are."""
    flags = one_hot_columns(F.col("utype"), {f"utype_{k}": k for k in config.action_types})
    return actions.select("user_id", "product_id", "day", "model_id", *flags, "cate", "brand")


def clean_users(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Shoppers with a known age text, age bucketed by prefix, sex and age one-hot encoded.

    The text ``NULL`` in the registration date means missing, like a real null.
    """
    users = drop_sentinel_rows(raw, "age")
    bucket = age_bucket("age")
    sex = F.col("sex")
    age_flags = [flag(bucket == F.lit(-1)).alias("age_d1")] + [
        flag(bucket == F.lit(k)).alias(f"age_{k}") for k in range(1, 7)
    ]
    return users.select(
        parse_number("user_id", "bigint", what="user_id", strict=strict).alias("user_id"),
        bucket.alias("age"),
        *one_hot_columns(sex, {"sex_0": "0", "sex_1": "1"}, other="sex_2"),
        *age_flags,
        parse_number("user_lv_cd", "int", what="user_lv_cd", strict=strict).alias("user_lv_cd"),
        parse_date(F.nullif(F.col("user_reg_tm"), F.lit("NULL")), what="user_reg_tm", strict=strict).alias("user_reg_tm"),
    )


def clean_products(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Catalogue with integer attributes; ``-1`` (unknown) is kept as a value."""
    return raw.select(
        parse_number("sku_id", "bigint", what="sku_id", strict=strict).alias("product_id"),
        *[parse_number(c, "int", what=c, strict=strict).alias(c) for c in ("a1", "a2", "a3", "brand")],
    )


def clean_comments(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Review snapshots typed; every row kept, products of every category included."""
    return raw.select(
        parse_date("dt", what="dt", strict=strict).alias("dt"),
        parse_number("sku_id", "bigint", what="sku_id", strict=strict).alias("product_id"),
        parse_number("comment_num", "int", what="comment_num", strict=strict).alias("comment_num"),
        parse_number("has_bad_comment", "int", what="has_bad_comment", strict=strict).alias("has_bad_comment"),
        parse_number("bad_comment_rate", "double", what="bad_comment_rate", strict=strict).alias("bad_comment_rate"),
    )


def restrict_to_catalogue(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Events whose product is a candidate.  A semi join never multiplies events."""
    keys = products.select("product_id")
    return actions.join(keys, "product_id", "left_semi").select(*actions.columns)
