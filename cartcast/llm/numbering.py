"""Gapless row numbers inside groups of any size.

A window over a whole group would put a hot group into one task.  Here a group is cut into
buckets, rows are numbered inside their bucket, and a running total of the bucket sizes is
added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, groups: Sequence[str], bucket: str, order: Sequence[Column], name: str,
             running: dict[str, str] | None = None) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each group, by ``bucket`` and then by ``order``.

    ``running`` maps new columns to number columns; each gets the sum of that column over
    the group's earlier rows.  ``df`` is read twice, so it should be a stored table.  Groups
    and buckets must not be null.
    """
    running = running or {}
    keys = [*groups, bucket]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name), *[F.sum(c).alias(new) for new, c in running.items()])
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(*[F.col(k).alias(f"{k}_of_base") for k in keys],
                         *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_base") for c in (name, *running)])
    inside = Window.partitionBy(*keys).orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumns({name: F.row_number().over(inside) - 1}
                           | {new: F.coalesce(F.sum(c).over(before), F.lit(0)) for new, c in running.items()})
    joined = local.join(bases, [F.col(k) == F.col(f"{k}_of_base") for k in keys])  # keeps the window's partitioning
    added = {c: (F.col(c) + F.col(f"{c}_base")).cast("bigint") for c in (name, *running)}
    return joined.select(*[c for c in df.columns], *[e.alias(c) for c, e in added.items()])
