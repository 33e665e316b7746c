"""Screening features before a fit: how well each separates buyers, and how far it drifts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.operators.model import assemble_features, feature_names


def feature_screening(sets: dict[int, DataFrame]) -> DataFrame:
    """Per feature of two wide sets (by cutoff, earlier first): ``auc_<cutoff>`` of each, and ``drift``.

    auc: how often a buyer's value is above a non-buyer's, ties counting half; null without
    both labels.  drift: the largest gap between the sets' cumulative distributions; null if a
    set is empty.  Rows are first counted by feature and value, so the ordering step handles
    distinct values, not rows.
    """
    (first, one), (second, other) = sorted(sets.items())
    names = feature_names(one)
    flat = reduce(DataFrame.unionByName, [
        assemble_features(df).select(F.lit(c).alias("cutoff"), "label", F.posexplode("features").alias("at", "value"))
        for c, df in ((first, one), (second, other))])
    rounded = F.when(F.col("at") == names.index("bad_comment_rate"), F.round("value", 8)).otherwise(F.col("value"))
    cells = flat.withColumn("value", rounded).groupBy("at", "value").agg(*[
        F.count_if((F.col("cutoff") == c) & (F.col("label") == y)).alias(f"n{y}_{c}")
        for c in (first, second) for y in (0, 1)])

    upto = Window.partitionBy("at").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("at")

    def share(c: int) -> Column:
        rows = F.col(f"n0_{c}") + F.col(f"n1_{c}")
        return F.try_divide(F.sum(rows).over(upto), F.sum(rows).over(whole))

    def wins(c: int) -> Column:
        """Twice the couples that this value's buyers win, ties counting half."""
        beaten = 2 * F.sum(f"n0_{c}").over(upto) - F.col(f"n0_{c}")
        return F.col(f"n1_{c}").cast("decimal(18,0)") * beaten.cast("decimal(19,0)")

    def auc(c: int) -> Column:
        couples = 2.0 * F.sum(f"n0_{c}") * F.sum(f"n1_{c}")
        return F.try_divide(F.sum(f"wins_{c}").cast("double"), couples).alias(f"auc_{c}")

    measured = cells.select("*", F.abs(share(first) - share(second)).alias("gap"),
                            *[wins(c).alias(f"wins_{c}") for c in (first, second)])
    name = F.element_at(F.array(*map(F.lit, names)), F.col("at") + 1)
    return measured.groupBy("at").agg(auc(first), auc(second), F.max("gap").alias("drift")).select(
        name.alias("feature"), f"auc_{first}", f"auc_{second}", "drift")
