"""Writing and re-reading datasets and pick lists."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

PICK_SCHEMA = StructType([StructField("user_id", LongType(), True), StructField("sku_id", LongType(), True)])


def read_dataset(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A stored dataset.  Parquet carries its own schema; one that may hold no rows needs ``schema``."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


#: Rows of counters take some fifty times their shuffled bytes in memory, so their tasks must be smaller than Spark's default.
COUNTER_ROWS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m"}

#: Adaptive execution only merges pieces of a shuffle, so tasks stay small on large tables only if there are many pieces.
SHUFFLE_PIECES = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000"}


@contextmanager
def tasks_for_counter_rows(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution makes smaller tasks inside this block; sizes that the session set itself stay."""
    ours = {k: v for k, v in (COUNTER_ROWS | SHUFFLE_PIECES).items() if k not in spark.conf.getAll}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in ours:
            spark.conf.unset(key)


def write_dataset(df: DataFrame, path: str, files: int | None = None,
                  partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Writes Parquet in parallel; ``files`` asks for that many files (a shuffle), never by default."""
    out = df if files is None else df.repartition(files)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_submission(picks: DataFrame, path: str) -> str:
    """CSV with header ``user_id,sku_id``, one row per predicted buyer."""
    picks.select("user_id", "sku_id").write.mode("overwrite").option("header", True).csv(path)
    return path


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """A pick list as delivered: CSV with header ``user_id,sku_id``; any other header fails."""
    return spark.read.schema(PICK_SCHEMA).option("header", True).option("enforceSchema", False).option(
        "mode", "FAILFAST").csv(path)
