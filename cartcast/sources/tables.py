"""Reading the raw tables by their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.schemas import RAW_SCHEMAS, all_text


@dataclass(frozen=True)
class RawTables:
    """The shop's raw inputs as lazily scanned DataFrames."""

    action_log: DataFrame
    shoppers: DataFrame
    catalogue: DataFrame
    review_snapshots: DataFrame
    submitted_picks: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        out = {
            "action_log": self.action_log,
            "shoppers": self.shoppers,
            "catalogue": self.catalogue,
            "review_snapshots": self.review_snapshots,
        }
        if self.submitted_picks is not None:
            out["submitted_picks"] = self.submitted_picks
        return out


HIVE_NULL = "\\N"


def read_raw_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Comma-delimited text with no header and no quoting, every column read as text.

    Lines are split on every comma, so a blank field stays blank text (a CSV
    reader would turn it into null) and quote characters are ordinary text.
    Only the Hive null marker ``\\N``, or a missing trailing field, reads as null.
    """
    # Exploded, so that each line is split once: Spark would repeat a plain expression for every column that a filter tests.
    lines = spark.read.text(path).select(F.explode(F.array(F.split("value", ",", -1))).alias("parts"))
    columns = []
    for i, field in enumerate(all_text(schema).fields):
        text = F.get("parts", F.lit(i))
        columns.append(F.when(text == F.lit(HIVE_NULL), F.lit(None).cast("string")).otherwise(text).alias(field.name))
    return lines.select(*columns)


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """One raw table; ``fmt`` is ``parquet`` (typed keys, as stored) or ``csv`` (all text)."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_raw_table(spark, path, schema)
    if fmt == "table":
        return spark.table(path)
    raise ValueError(f"unknown raw table format: {fmt}")


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{source_dir.rstrip('/')}/{name}"


class TablesOnDemand:
    """The same tables, each opened when a job first asks for it."""

    def __init__(self, openers: Mapping[str, Callable[[], DataFrame]]):
        self._openers = dict(openers)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._openers:
            raise AttributeError(name)
        table = self._openers[name]()
        setattr(self, name, table)
        return table

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self._openers}

    def replaced(self, **tables: DataFrame) -> TablesOnDemand:
        """The same tables with some exchanged for others."""
        return TablesOnDemand(self._openers | {name: lambda table=table: table for name, table in tables.items()})


def load_raw_tables(spark: SparkSession, source_dir: str | None = None, fmt: str = "parquet",
                    locations: Mapping[str, str] | None = None, picks: bool = True) -> TablesOnDemand:
    """The raw tables in ``source_dir/<name>.parquet`` or at explicit ``locations``.

    ``fmt="csv"`` reads comma-delimited text, and ``fmt="table"`` the catalog tables of the
    database that ``source_dir`` names.
    """

    def path(name: str) -> str:
        if locations and name in locations:
            return locations[name]
        if source_dir is None:
            raise ValueError(f"no location for table {name}")
        return f"{source_dir}.{name}" if fmt == "table" else table_path(source_dir, name, fmt)

    def opener(name: str) -> Callable[[], DataFrame]:
        return lambda: read_table(spark, path(name), RAW_SCHEMAS[name], fmt)

    names = ["action_log", "shoppers", "catalogue", "review_snapshots"]
    if picks:
        names += [n for n in ("submitted_picks", "revised_picks") if source_dir is not None or n in (locations or {})]
    return TablesOnDemand({name: opener(name) for name in names})


def register_external_tables(spark: SparkSession, database: str, locations: Mapping[str, str],
                             fmt: str = "parquet") -> list[str]:
    """Exposes raw table folders as catalog tables without copying them; returns their names.

    Text tables (``fmt="csv"``) go through Spark's CSV reader, which reads a blank
    field as null; ``read_raw_table`` keeps blanks as blank text.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, location in locations.items():
        schema = RAW_SCHEMAS[name] if fmt == "parquet" else all_text(RAW_SCHEMAS[name])
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        options = "" if fmt == "parquet" else " OPTIONS (sep ',', header 'false', quote '', nullValue '\\\\N')"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING {fmt}{options} "
            f"LOCATION '{location}'"
        )
        names.append(f"{database}.{name}")
    return names


def publish_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Makes DataFrames available to ad-hoc SQL under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
