"""Approximate summaries of the skewed log, for sizing work before building features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.config import PAIR


def approx_daily_distinct_users(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per day from a HyperLogLog++ sketch merged across tasks (no exact distinct shuffle)."""
    return actions.groupBy("day").agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"))


def top_products(actions: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most events.

    Counting is combined on the map side, so the hot product reaches the
    shuffle as one partial count per task; the top k is then taken per
    partition and merged, never by sorting all products.
    """
    counts = actions.groupBy("product_id").agg(F.count(F.lit(1)).alias("events"))
    return counts.orderBy(F.col("events").desc(), F.col("product_id").asc()).limit(k)


def events_per_pair_quantiles(actions: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                              accuracy: int = 10000) -> DataFrame:
    """``(q, value)``: approximate quantiles of events per pair, and the exact maximum as q = 1.0."""
    per_pair = actions.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("m"))
    stats = per_pair.agg(
        F.percentile_approx("m", list(quantiles), accuracy).alias("_q"),
        F.max("m").alias("_max"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles], F.lit(1.0))
    values = F.concat(F.col("_q"), F.array(F.col("_max")))
    return stats.select(F.explode(F.arrays_zip(qs.alias("q"), values.alias("value"))).alias("_r")).select(
        F.col("_r.q").alias("q"), F.col("_r.value").cast("bigint").alias("value")
    )


#: Size of a stored summary (2 to this power registers); counts are then within 2.5% nearly always.
SUMMARY_BITS = 14


def daily_shoppers(actions: DataFrame) -> DataFrame:
    """``(day, shoppers)``: a sketch of the distinct users of each day, which can be merged with others."""
    return actions.groupBy("day").agg(F.hll_sketch_agg("user_id", F.lit(SUMMARY_BITS)).alias("shoppers"))


def range_distinct_shoppers(summaries: DataFrame) -> DataFrame:
    """Distinct users of every range of days that have a summary, from the summaries alone.

    From each first day on, one more day's summary is merged at a time.
    """
    days = summaries.select("day").distinct().agg(F.array_sort(F.collect_list("day"))).scalar()
    upto = F.slice(days, F.lit(1), F.array_position(days, F.col("day")).cast("int"))
    ranges = summaries.select("day", "shoppers", F.explode(upto).alias("first_day"))
    onwards = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("shoppers").over(onwards)
    return ranges.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(merged).alias("shoppers"))
