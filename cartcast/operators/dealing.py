"""Dealing rows to tasks before a step that needs far more memory or time than the rows have bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


#: A task that counts this many log rows by pair, at one cutoff, needs some 200 MB for its counters.
LOG_ROWS_A_TASK = 1_000_000


def dealt(df: DataFrame, *keys: str | Column, times: int = 1, log_rows: int = 0) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one task, in as many tasks as the session's shuffles have.

    The number is given, so adaptive execution does not merge small tasks.  Aggregations, windows and
    joins on these keys (or more) then need no further shuffle, and each task holds only its own groups;
    without it, a task that reads a large file piece keeps almost every row's group in memory.
    Where each row is then repeated, ``times`` as many tasks keep each as small as without.
    A log of ``log_rows`` rows gets at least one task for every million, so that no task grows with it.
    """
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-log_rows // LOG_ROWS_A_TASK))
    return df.repartition(tasks * times, *keys)
