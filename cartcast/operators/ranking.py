"""Totals along one global ranking, without a window that holds the whole list in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranged(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` dealt to tasks by ranges of ``order`` and sorted, with its ``_range`` and a rising ``_place``.

    Store the result before it is used twice: ranges are cut by sampling.
    """
    return df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()})


def running_totals(stored: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    """Adds, for each named column, its sum over all rows up to and including each one.

    ``stored`` holds the rows of :func:`ranged`.  Each range is summed on its own; the sums of
    all earlier ranges, one small row for each range, are added by a join.
    """
    sums = stored.groupBy("_range").agg(*[F.sum(c).alias(name) for name, c in totals.items()])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("_range", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in totals])
    upto = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    inside = stored.withColumns({name: F.sum(c).over(upto) for name, c in totals.items()})
    added = {name: F.col(name) + F.col(f"_before_{name}") for name in totals}
    return inside.join(bases, "_range").withColumns(added).drop("_range", "_place", *[f"_before_{name}" for name in totals])
