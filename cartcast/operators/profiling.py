"""Profiling and data-quality reports.

Each report is built from aggregations that combine on the map side before
their shuffle, so a hot key (one product with a tenth of the log, one busy
account) costs one partial row per task rather than one task holding the key.
Joins against a dimension always pre-aggregate the fact side by the join key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.config import DEFAULT_CONFIG, FeatureConfig
from cartcast.functions.columns import integer_part
from cartcast.operators.cleaning import filter_action_type, filter_day_range
from cartcast.operators.dealing import dealt
from cartcast.operators.features import type_count_exprs

# Coded columns whose raw values are profiled, per raw table.
PROFILED_COLUMNS = {
    "shoppers": ["age", "sex", "user_lv_cd"],
    "catalogue": ["a1", "a2", "a3", "cate", "brand"],
    "review_snapshots": ["dt", "sku_id", "comment_num", "has_bad_comment"],
    "action_log": ["type", "model_id"],
}
REPORT_VALUE_COLUMNS = {
    **PROFILED_COLUMNS,
    "action_log": ["type"],
}


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``(table_name, rows)``."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Frequency of every raw value (as text; null is its own value) of the given columns, in one scan."""
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table_name).alias("table_name"), "column_name", "value", "n"
    )


def raw_value_counts(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = PROFILED_COLUMNS) -> DataFrame:
    return _union([value_counts(tables[t], t, cols) for t, cols in columns.items()])


def daily_activity(actions: DataFrame, utype: int | None = None) -> DataFrame:
    """Events per day, overall or for one action type; days without events have no row."""
    events = actions if utype is None else filter_action_type(actions, utype)
    return events.groupBy("day").agg(F.count(F.lit(1)).alias("events"))


def daily_type_matrix(actions: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per day with a count per action type, 0 for an absent type."""
    return actions.groupBy("day").agg(*type_count_exprs(config))


def activity_series(actions: DataFrame, start: int = 31, end: int = 106,
                    config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(day, series, n)``: series ``all`` and one per action type, for days start..end with events."""
    daily = filter_day_range(actions, start, end).groupBy("day").agg(
        F.count(F.lit(1)).alias("all"),
        *[F.count_if(F.col("utype") == F.lit(k)).alias(str(k)) for k in config.action_types],
    )
    names = ["all"] + [str(k) for k in config.action_types]
    return daily.unpivot(["day"], names, "series", "n")


def _fact_key_counts(fact: DataFrame, key: Column) -> DataFrame:
    return fact.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))


def join_coverage(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: Column,
                  fact_table: str, dim_table: str) -> DataFrame:
    """``(fact_table, dim_table, rows, matched, orphans)`` of a fact against a dimension key.

    The fact is first reduced to one row per key, then matched against the
    dimension's distinct keys, so neither repeated nor hot keys reach the join.
    """
    per_key = _fact_key_counts(fact, fact_key)
    keys = dim.select(dim_key.alias("_key")).distinct().withColumn("_hit", F.lit(True))
    joined = per_key.join(keys, "_key", "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("bigint").alias("matched"),
    ).select(
        F.lit(fact_table).alias("fact_table"),
        F.lit(dim_table).alias("dim_table"),
        "rows",
        "matched",
        (F.col("rows") - F.col("matched")).alias("orphans"),
    )


def standard_join_coverage(tables: Mapping[str, DataFrame], strict: bool = True) -> DataFrame:
    """Behaviour log to shopper profiles, and review snapshots to the catalogue."""
    actions = join_coverage(
        tables["action_log"], tables["shoppers"], integer_part("user_id", strict=strict), F.col("user_id"),
        "action_log", "shoppers",
    )
    reviews = join_coverage(
        tables["review_snapshots"], tables["catalogue"], F.col("sku_id"), F.col("sku_id"),
        "review_snapshots", "catalogue",
    )
    return actions.unionByName(reviews)


def matched_action_count(raw_actions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Events of any category whose product is in the catalogue, counted after a per-product pre-aggregation."""
    per_product = _fact_key_counts(raw_actions, F.col("sku_id"))
    keys = catalogue.select(F.col("sku_id").alias("_key"))
    return per_product.join(keys, "_key", "left_semi").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("matched")
    )


def ranked_value_counts(df: DataFrame, column: str, k: int = 20, ascending: bool = False) -> DataFrame:
    """``(rank, value, n)`` of the k commonest (or rarest) values; ties by value ascending as text."""
    value = F.col(column).cast("string")
    counts = df.groupBy(value.alias(column)).agg(F.count(F.lit(1)).alias("n"))
    by_n = F.col("n").asc() if ascending else F.col("n").desc()
    order = [by_n, F.col(column).asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "n")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first n rows in a fixed order, numbered from 1 (a distributed top-n, not a full sort)."""
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_number"), *df.columns)


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, nulls)`` for every column, from one aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "nulls")


def null_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, column_name)`` for every null cell of the non-key columns."""
    others = [c for c in df.columns if c not in keys]
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in others])
    present = F.filter(names, lambda x: x.isNotNull())
    return df.select(*keys, F.explode(present).alias("column_name"))


def null_audit(df: DataFrame, rows: bool = False, keys: Sequence[str] = ("user_id", "product_id")) -> DataFrame:
    """Null counts per column, or (``rows=True``) the null cells tagged by column."""
    return null_rows(df, list(keys)) if rows else null_counts(df)


def label_balance(df: DataFrame) -> DataFrame:
    """``(positives, negatives, positive_rate)``; the rate is null for an empty set."""
    return df.agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.try_divide(F.count_if(F.col("label") == 1).cast("double"), F.count(F.lit(1))).alias("positive_rate"),
    )


def training_set_audit(df: DataFrame) -> DataFrame:
    """Null count of every column, then positives, negatives and positive rate, from one pass."""
    columns = df.columns
    stats = df.agg(
        *[F.count_if(F.col(c).isNull()).cast("double").alias(f"nulls:{c}") for c in columns],
        F.count_if(F.col("label") == 1).cast("double").alias("positives:"),
        F.count_if(F.col("label") == 0).cast("double").alias("negatives:"),
        F.try_divide(F.count_if(F.col("label") == 1).cast("double"), F.count(F.lit(1))).alias("positive_rate:"),
    )
    long = stats.unpivot([], stats.columns, "_name", "value")
    check = F.substring_index(F.col("_name"), ":", 1)
    column = F.nullif(F.substring_index(F.col("_name"), ":", -1), F.lit(""))
    return long.select(check.alias("check"), column.alias("column_name"), "value")


def duplicate_events(raw_actions: DataFrame) -> DataFrame:
    """Log rows delivered more than once (all columns equal as text) and their number of copies.

    Few rows have copies, so they are dealt before they are counted: counting first would keep nearly all in memory.
    """
    cols = raw_actions.columns
    return (
        dealt(raw_actions, *cols).groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def profile_report(tables: Mapping[str, DataFrame], strict: bool = True) -> DataFrame:
    """``(table_name, metric, column_name, value, n)``: sizes, value counts, join coverage, candidate events."""
    null_text = F.lit(None).cast("string")
    sizes = row_counts(tables).select(
        "table_name", F.lit("rows").alias("metric"), null_text.alias("column_name"), null_text.alias("value"),
        F.col("rows").alias("n"),
    )
    values = raw_value_counts(tables, REPORT_VALUE_COLUMNS).select(
        "table_name", F.lit("value_count").alias("metric"), "column_name", "value", "n"
    )
    coverage = standard_join_coverage(tables, strict=strict)
    key_of = F.when(F.col("fact_table") == "action_log", F.lit("user_id")).otherwise(F.lit("sku_id"))
    joins = coverage.select(
        F.col("fact_table").alias("table_name"), key_of.alias("column_name"),
        F.col("rows").alias("join_rows"), F.col("matched").alias("join_matched"), F.col("orphans").alias("join_orphans"),
    ).unpivot(["table_name", "column_name"], ["join_rows", "join_matched", "join_orphans"], "metric", "n").select(
        "table_name", "metric", "column_name", null_text.alias("value"), "n"
    )
    candidates = matched_action_count(tables["action_log"], tables["catalogue"]).select(
        F.lit("action_log").alias("table_name"), F.lit("catalogue_actions").alias("metric"),
        F.lit("sku_id").alias("column_name"), null_text.alias("value"), F.col("matched").alias("n"),
    )
    return _union([sizes, values, joins, candidates])
