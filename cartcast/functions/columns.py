"""Typed views of raw text columns.

Parsing never depends on the session's ANSI setting: a strict parse turns a
text that is present but unparsable into a job failure through ``raise_error``,
and a lenient parse turns it into null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked(raw: Column, parsed: Column, what: str, strict: bool) -> Column:
    """``parsed``, or a job failure where the text is present but did not parse.

    Written as a ``coalesce`` so the parse is evaluated once per row.
    """
    if not strict:
        return parsed
    message = F.concat(F.lit(f"malformed {what}: '"), raw.cast("string"), F.lit("'"))
    return F.coalesce(parsed, F.when(raw.isNotNull(), F.raise_error(message)))


def parse_code(c: Column | str, codes, what: str | None = None, strict: bool = True) -> Column:
    """Integer code that must be one of ``codes``; anything else fails when strict, else is null.

    The code is checked by one lookup in a literal array holding each valid code
    at its own index, so the parse is evaluated once per row.
    """
    raw = _col(c)
    valid = sorted(set(codes))
    table = F.array(*[F.lit(k if k in valid else None).cast("int") for k in range(max(valid) + 1)])
    looked_up = F.get(table, raw.try_cast("int"))
    return _checked(raw, looked_up, f"{what or c} (known codes {valid})", strict)


def parse_number(c: Column | str, dtype: str, what: str | None = None, strict: bool = True) -> Column:
    """Text to ``dtype`` (int, bigint, double, ...); unparsable text fails when strict."""
    raw = _col(c)
    return _checked(raw, raw.try_cast(dtype), what or str(c), strict)


def parse_date(c: Column | str, what: str | None = None, strict: bool = True) -> Column:
    raw = _col(c)
    return _checked(raw, raw.try_cast("date"), what or str(c), strict)


def parse_timestamp(c: Column | str, what: str | None = None, strict: bool = True) -> Column:
    """Text without a zone to ``timestamp_ntz``."""
    raw = _col(c)
    return _checked(raw, raw.try_cast("timestamp_ntz"), what or str(c), strict)


def integer_part(c: Column | str, what: str | None = None, strict: bool = True) -> Column:
    """Integer part of a numeric text as bigint: ``'266079.0'`` and ``'2.66079E5'`` give 266079.

    The text is read as a decimal number, so 64-bit ids keep every digit.
    """
    raw = _col(c)
    number = raw.cast("string").try_cast("decimal(38,6)")
    parsed = F.when(number < 0, F.ceil(number)).otherwise(F.floor(number)).try_cast("bigint")
    return _checked(raw, parsed, what or str(c), strict)


def day_index(ts: Column | str, origin: str) -> Column:
    """Day number of a timestamp, with ``origin`` (a date text) as day 1."""
    return (F.datediff(F.to_date(_col(ts)), F.lit(origin).cast("date")) + F.lit(1)).cast("int")


def fill_default(c: Column | str, default) -> Column:
    """Replaces null, and blank text, with ``default``."""
    column = _col(c)
    if isinstance(default, str) or default is None:
        return F.coalesce(F.nullif(column, F.lit("")), F.lit(default))
    return F.coalesce(F.when(column.cast("string") != "", column), F.lit(default))


def blank_to_null(c: Column | str) -> Column:
    return F.nullif(_col(c), F.lit(""))


# Age bands are read from the first two characters of the raw text; the rest
# (a suffix in Chinese, or replacement characters from a wrong decoding) is ignored.
# Prefix -> bucket: 15 -> 1, 16 -> 2, 26 -> 3, 36 -> 4, 46 -> 5, 56 -> 6, -1 -> -1.
AGE_PREFIX_BUCKETS = {"15": 1, "16": 2, "26": 3, "36": 4, "46": 5, "56": 6, "-1": -1}
# Any other number, or any other text, falls into this bucket, which sets no flag.
OTHER_AGE_BUCKET = -2


def age_bucket(age: Column | str) -> Column:
    prefix = F.substring(_col(age), 1, 2)
    expr = None
    for text, bucket in AGE_PREFIX_BUCKETS.items():
        expr = (F.when if expr is None else expr.when)(prefix == F.lit(text), F.lit(bucket))
    return expr.otherwise(F.lit(OTHER_AGE_BUCKET)).cast("int")


def flag(condition: Column) -> Column:
    """1 where the condition holds, 0 otherwise (null counts as false)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def one_hot_columns(c: Column | str, categories: Mapping[str, object], other: str | None = None) -> list[Column]:
    """One 0/1 column per ``name -> value``; ``other`` flags every remaining value, null included."""
    column = _col(c)
    out = [flag(column == F.lit(v)).alias(name) for name, v in categories.items()]
    if other is not None:
        known = column.isin(list(categories.values()))
        out.append(F.when(known, F.lit(0)).otherwise(F.lit(1)).cast("int").alias(other))
    return out


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Parses the named text columns to the given types, leaving the others as they are."""
    exprs: Iterable[Column] = [
        parse_number(F.col(name), types[name], what=name, strict=strict).alias(name)
        if name in types
        else F.col(name)
        for name in df.columns
    ]
    return df.select(*exprs)


# --- the same transforms applied to a whole table -------------------------
def normalize_ids(df: DataFrame, column: str, strict: bool = True) -> DataFrame:
    """Replaces a float-style id text (``'266079.0'``) by its integer part."""
    return df.withColumn(column, integer_part(column, what=column, strict=strict))


def bucket_age(users: DataFrame, column: str = "age") -> DataFrame:
    """Replaces the raw age text by its bucket (see ``AGE_PREFIX_BUCKETS``)."""
    return users.withColumn(column, age_bucket(column))


def add_day_index(df: DataFrame, column: str = "time", origin: str = "2016-01-01", name: str = "day") -> DataFrame:
    """Adds the day number of a timestamp column, with ``origin`` as day 1."""
    return df.withColumn(name, day_index(column, origin))


def one_hot(df: DataFrame, column: str, categories: Mapping[str, object], other: str | None = None,
            drop: bool = False) -> DataFrame:
    """Adds one 0/1 column per ``name -> value`` (and ``other`` for the rest), optionally dropping the source."""
    out = df.select("*", *one_hot_columns(column, categories, other))
    return out.drop(column) if drop else out


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replaces nulls, and blank texts, of the named columns by their defaults."""
    return df.withColumns({c: fill_default(c, v) for c, v in defaults.items()})
