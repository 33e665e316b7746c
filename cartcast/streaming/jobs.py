"""Streaming jobs: the log is read as a file stream in arrival order, cleaned with
the batch cleaning code, and written so that a stop and restart at any point
leaves the same final content.

Progress lives in each job's checkpoint folder.  The ingest job uses the
exactly-once Parquet file sink; the counting jobs keep per-key state in the
state store and write each micro-batch through ``foreachBatch``: daily counts
merge into the days they touch, per-pair-day counts are appended per batch and
summed on reading, and per-pair totals are appended per batch and read as the
latest row per pair (see :mod:`cartcast.streaming.tables`).  Late rows are never
dropped: no watermark is set, so every late row updates its own event day.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType, TimestampNTZType

from cartcast.config import DEFAULT_CONFIG, PAIR, FeatureConfig
from cartcast.operators.cleaning import CLEAN_ACTION_COLUMNS, clean_actions
from cartcast.operators.features import type_count_exprs
from cartcast.operators.sketches import daily_shoppers
from cartcast.schemas import ACTION_LOG
from cartcast.session import run_dir
from cartcast.streaming.tables import CartTable, LatestRowTable, MergedTable, SketchTable, SummedTable

LOG_FILES = "action_log.parquet"


def log_stream(spark: SparkSession, landing_dir: str, pattern: str = LOG_FILES,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The log files in ``landing_dir`` as a stream, oldest first.

    ``pattern`` names files, or folders of part files.
    """
    if not any(c in pattern for c in "*?[{"):
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"  # as a pattern Spark accepts a single file as well as a folder
    reader = spark.readStream.schema(ACTION_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{pattern}")


def _paths(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Progress is kept inside the output folder unless said otherwise, so that a second run goes on from there."""
    output = output or f"{run_dir(spark, name)}/table"
    return output, checkpoint or f"{output.rstrip('/')}/_checkpoint"


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state in RocksDB, on disk, instead of in executor memory.

    A stream that goes on from a checkpoint keeps the store it began with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _run(writer, processing_time: str | None = None) -> None:
    """Processes everything available and stops; or, given an interval such as
    ``'1 minute'``, starts a continuing query (see ``spark.streams``) and returns
    once it has caught up with the input present now, leaving it running."""
    if processing_time:
        writer.trigger(processingTime=processing_time).start().processAllAvailable()
        return
    writer.trigger(availableNow=True).start().awaitTermination()


def _count_schema(keys: list[tuple[str, object]], config: FeatureConfig) -> StructType:
    fields = [StructField(n, t, True) for n, t in keys]
    return StructType(fields + [StructField(c, LongType(), True) for c in config.type_columns()])


def incremental_action_ingest(spark: SparkSession, landing_dir: str, output: str | None = None,
                              checkpoint: str | None = None, pattern: str = LOG_FILES,
                              max_files_per_trigger: int | None = None,
                              config: FeatureConfig = DEFAULT_CONFIG, processing_time: str | None = None) -> DataFrame:
    """Cleans the streamed log into a day-partitioned Parquet table and returns the table."""
    out, ck = _paths(spark, "incremental_action_ingest", output, checkpoint)
    clean = clean_actions(log_stream(spark, landing_dir, pattern, max_files_per_trigger), config)
    _run(clean.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
         .partitionBy("day").outputMode("append"), processing_time)
    return spark.read.schema(clean.schema).parquet(out).select(*CLEAN_ACTION_COLUMNS)


def _merge_into(table: MergedTable, mode: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.persist()
        try:
            table.merge(updates, batch_id, mode)
        finally:
            updates.unpersist()

    return merge


def streaming_daily_type_matrix(spark: SparkSession, landing_dir: str, output: str | None = None,
                                checkpoint: str | None = None, pattern: str = LOG_FILES,
                                max_files_per_trigger: int | None = None,
                                config: FeatureConfig = DEFAULT_CONFIG, processing_time: str | None = None) -> DataFrame:
    """Running per-type counts per day: state per day, each batch's updated days replace theirs."""
    out, ck = _paths(spark, "streaming_daily_type_matrix", output, checkpoint)
    schema = _count_schema([("day", IntegerType())], config)
    table = MergedTable(spark, out, schema, ["day"], "day", config.type_columns())
    table.create()
    events = clean_actions(log_stream(spark, landing_dir, pattern, max_files_per_trigger), config, keep_time=False)
    counts = events.groupBy("day").agg(*type_count_exprs(config))
    _run(counts.writeStream.outputMode("update").option("checkpointLocation", ck)
         .foreachBatch(_merge_into(table, "replace")), processing_time)
    return table.read().select("day", *config.type_columns())


def _pair_table(spark: SparkSession, root: str, config: FeatureConfig) -> LatestRowTable:
    return LatestRowTable(spark, root, _count_schema([(c, LongType()) for c in PAIR], config), PAIR)


def _pair_day_table(spark: SparkSession, root: str, config: FeatureConfig) -> SummedTable:
    schema = _count_schema([*[(c, LongType()) for c in PAIR], ("day", IntegerType())], config)
    return SummedTable(spark, root, schema, [*PAIR, "day"])


def streaming_pair_totals(spark: SparkSession, landing_dir: str, output: str | None = None,
                          checkpoint: str | None = None, pattern: str = LOG_FILES,
                          max_files_per_trigger: int | None = None,
                          config: FeatureConfig = DEFAULT_CONFIG, processing_time: str | None = None) -> DataFrame:
    """Running per-type counts per pair over all days, kept as per-pair state.

    Each micro-batch emits the new totals of the pairs it changed; they are
    appended under the batch id, and the table reads the latest totals per pair.
    """
    out, ck = _paths(spark, "streaming_pair_totals", output, checkpoint)
    table = _pair_table(spark, out, config)
    table.create()
    events = clean_actions(log_stream(spark, landing_dir, pattern, max_files_per_trigger), config, keep_time=False)
    counts = events.groupBy(*PAIR).agg(*type_count_exprs(config))
    with _state_on_disk(spark):
        _run(counts.writeStream.outputMode("update").option("checkpointLocation", ck)
             .foreachBatch(lambda batch, batch_id: table.write(batch, batch_id)), processing_time)
    return table.read().select(*PAIR, *config.type_columns())


def streaming_pair_daily_totals(spark: SparkSession, landing_dir: str, output: str | None = None,
                                checkpoint: str | None = None, pattern: str = LOG_FILES,
                                max_files_per_trigger: int | None = None,
                                config: FeatureConfig = DEFAULT_CONFIG, processing_time: str | None = None) -> DataFrame:
    """Per (pair, day) counts: each slice's counts are appended, and reads add them up."""
    out, ck = _paths(spark, "streaming_pair_daily_totals", output, checkpoint)
    table = _pair_day_table(spark, out, config)
    table.create()
    events = clean_actions(log_stream(spark, landing_dir, pattern, max_files_per_trigger), config, keep_time=False)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.groupBy(*PAIR, "day").agg(*type_count_exprs(config)), batch_id)

    _run(events.writeStream.outputMode("append").option("checkpointLocation", ck).foreachBatch(merge),
         processing_time)
    return table.read().select(*PAIR, "day", *config.type_columns())


def streaming_open_carts(spark: SparkSession, landing_dir: str, output: str | None = None,
                         checkpoint: str | None = None, pattern: str = LOG_FILES,
                         max_files_per_trigger: int | None = None,
                         config: FeatureConfig = DEFAULT_CONFIG, processing_time: str | None = None) -> DataFrame:
    """Products that lie in shoppers' carts: added, and since then neither removed nor ordered.

    Each slice appends its cart times; what lies in a cart follows from all of them, in
    whatever order they came.  An add in the second of a removal or order counts as before it.
    """
    out, ck = _paths(spark, "streaming_open_carts", output, checkpoint)
    table = _cart_table(spark, out)
    table.create()
    events = clean_actions(log_stream(spark, landing_dir, pattern, max_files_per_trigger), config)
    empties = F.col("utype").isin(config.remove_type, config.order_type)
    times = events.where(empties | (F.col("utype") == config.cart_type)).select(
        *PAIR, F.when(~empties, F.col("time")).alias("added"), F.when(empties, F.col("time")).alias("emptied"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            table.write(table.pruned(kept), batch_id)
        finally:
            kept.unpersist()

    _run(times.writeStream.outputMode("append").option("checkpointLocation", ck).foreachBatch(merge), processing_time)
    return _open_carts(table)


def _cart_table(spark: SparkSession, root: str) -> CartTable:
    times = [StructField(c, TimestampNTZType(), True) for c in ("added", "emptied")]
    return CartTable(spark, root, StructType([*[StructField(c, LongType(), True) for c in PAIR], *times]), PAIR)


def _open_carts(table: CartTable) -> DataFrame:
    return table.read().where("added is not null").groupBy(*PAIR).agg(
        F.min("added").alias("in_cart_since"), F.max("added").alias("last_added"))


def compact_open_carts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Folds the cart times written so far, dropping all that can no longer matter; returns the open carts."""
    table = _cart_table(spark, table_dir)
    table.compact()
    return _open_carts(table)


def shopper_summaries(spark: SparkSession, root: str) -> SketchTable:
    """The table of daily summaries of distinct shoppers; late events only add to their own days."""
    schema = StructType([StructField("day", IntegerType(), True), StructField("shoppers", BinaryType(), True)])
    return SketchTable(spark, root, schema, ["day"])


def streaming_daily_shoppers(spark: SparkSession, landing_dir: str, output: str | None = None,
                             checkpoint: str | None = None, pattern: str = LOG_FILES,
                             max_files_per_trigger: int | None = None,
                             config: FeatureConfig = DEFAULT_CONFIG, processing_time: str | None = None) -> DataFrame:
    """Keeps one mergeable summary of distinct shoppers per day; returns the summaries."""
    out, ck = _paths(spark, "streaming_daily_shoppers", output, checkpoint)
    table = shopper_summaries(spark, out)
    table.create()
    events = clean_actions(log_stream(spark, landing_dir, pattern, max_files_per_trigger), config)
    _run(events.select("day", "user_id").writeStream.outputMode("append").option("checkpointLocation", ck)
         .foreachBatch(lambda batch, batch_id: table.write(daily_shoppers(batch), batch_id)), processing_time)
    return table.read()


def compact_pair_totals(spark: SparkSession, table_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Folds the running pair totals written so far into one row per pair; returns the totals."""
    table = _pair_table(spark, table_dir, config)
    table.compact()
    return table.read().select(*PAIR, *config.type_columns())


def compact_pair_daily_totals(spark: SparkSession, table_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Folds the per-pair-day counts written so far into one row each; returns pairs and events per day."""
    table = _pair_day_table(spark, table_dir, config)
    table.compact()
    events = sum((F.col(c) for c in config.type_columns()), F.lit(0))
    return table.read().groupBy("day").agg(F.count(F.lit(1)).alias("pairs"), F.sum(events).cast("bigint").alias("events"))
