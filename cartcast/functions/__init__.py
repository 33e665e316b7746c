"""Column-level transforms: each returns a Column expression evaluated in the JVM."""

from cartcast.functions.columns import (
    add_day_index,
    age_bucket,
    bucket_age,
    cast_columns,
    day_index,
    fill_default,
    fill_defaults,
    flag,
    integer_part,
    normalize_ids,
    one_hot,
    one_hot_columns,
    parse_code,
    parse_date,
    parse_number,
    parse_timestamp,
)

__all__ = [
    "add_day_index",
    "age_bucket",
    "bucket_age",
    "cast_columns",
    "day_index",
    "fill_default",
    "fill_defaults",
    "flag",
    "integer_part",
    "normalize_ids",
    "one_hot",
    "one_hot_columns",
    "parse_code",
    "parse_date",
    "parse_number",
    "parse_timestamp",
]
