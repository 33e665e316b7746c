"""Reading the corpus and keeping intermediate tables where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartcast.session import run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Writes ``df`` once into a fresh folder of the shared work folder and reads it back.

    Later jobs then read files instead of repeating the work, a lost executor costs
    only its own tasks, and Spark plans joins with the table's true size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names are compared without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def buckets_of(spark: SparkSession) -> int:
    """Into how many parts to split a group that may be hot: twice the shuffle's partitions."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
