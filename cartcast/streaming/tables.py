"""Tables that micro-batches write into exactly once.

``MergedTable``: a partitioned Parquet table that micro-batches merge into.

Each micro-batch touches few partitions (the days of its events), so only
those are rewritten, with dynamic partition overwrite.  The merged rows
of batch ``n`` are first staged under ``_staging/batch=n`` and the batch id is
logged; a replayed batch finds its staged rows and rewrites the same
partitions from them again, so replays never count twice.  Folders starting
with ``_`` are invisible to readers of the table.

``LatestRowTable``: keyed rows where each batch appends the keys it changed,
read back as the latest row per key.  ``SummedTable``: counts that each batch
adds to.  ``CartTable`` and ``SketchTable`` merge cart times and distinct counts in the same
way.  All of them can be compacted, which keeps reading them cheap.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_LOG_SCHEMA = StructType([StructField("batch_id", LongType(), False)])
_COMPACTED = "batch_id bigint, folder string"


class MergedTable:
    """Rows keyed by ``keys``, stored partitioned by ``partition``, with count columns ``values``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str],
                 partition: str, values: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.partition = partition
        self.values = list(values)

    # -- storage ---------------------------------------------------------
    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.schema(_LOG_SCHEMA).parquet(path).limit(0).collect()
            return True
        except AnalysisException:
            return False

    def create(self) -> None:
        """Creates the empty table and its log if they do not exist yet."""
        if not self._exists(self.root):
            empty = self.spark.createDataFrame([], self.schema)
            empty.write.mode("overwrite").partitionBy(self.partition).parquet(self.root)
        if not self._exists(self._log):
            self.spark.createDataFrame([], _LOG_SCHEMA).write.mode("overwrite").parquet(self._log)

    @property
    def _log(self) -> str:
        return f"{self.root}/_staged"

    def _staging(self, batch_id: int) -> str:
        return f"{self.root}/_staging/batch={batch_id}"

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.root)

    def _staged(self, batch_id: int) -> bool:
        log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log)
        return log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    # -- merging ---------------------------------------------------------
    def _merged(self, updates: DataFrame, mode: str) -> DataFrame:
        touched = [r[0] for r in updates.select(self.partition).distinct().collect()]
        current = self.read().where(F.col(self.partition).isin(touched))
        if mode == "add":
            both = current.unionByName(updates)
            sums = [F.sum(v).cast("bigint").alias(v) for v in self.values]
            merged = both.groupBy(*self.keys, self.partition).agg(*sums)
        elif mode == "replace":
            kept = current.join(updates.select(*self.keys), self.keys, "left_anti")
            merged = kept.unionByName(updates)
        else:
            raise ValueError(f"unknown merge mode: {mode}")
        return merged.select(*[f.name for f in self.schema.fields])

    def merge(self, updates: DataFrame, batch_id: int, mode: str) -> None:
        """Adds (``mode='add'``) or replaces (``'replace'``) the rows of one batch, idempotently."""
        staging = self._staging(batch_id)
        if not self._staged(batch_id):
            self._merged(updates, mode).write.mode("overwrite").parquet(staging)
            self.spark.createDataFrame([(batch_id,)], _LOG_SCHEMA).write.mode("append").parquet(self._log)
        else:  # a replay must still run the batch, or its state is never committed
            updates.write.format("noop").mode("overwrite").save()
        staged = self.spark.read.schema(self.schema).parquet(staging)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition).parquet(self.root))


class LatestRowTable:
    """Rows keyed by ``keys`` where each micro-batch supplies the new values of the keys it changed.

    Batch ``n`` writes only its changed rows, to ``batch=n`` (overwriting that
    folder, so a replayed batch leaves the same files); a read keeps, per key,
    the row of the latest batch.  Writing costs the size of the updates, not of
    the table, which suits state that many micro-batches touch a little each.

    ``compact`` folds the finished batches into one row per key, in a new folder
    that counts only once it is complete and logged.  From then on the batches it
    covers are not read, even if one of them is replayed.  Their files stay; once
    no reader is left that began before the compaction, they can be deleted.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    def create(self) -> None:
        try:
            self.spark.read.schema(_LOG_SCHEMA).parquet(self.root).limit(0).collect()
        except AnalysisException:
            empty = self.spark.createDataFrame([], self._stored_schema())
            empty.write.mode("overwrite").partitionBy("batch").parquet(self.root)

    def _stored_schema(self) -> StructType:
        return StructType(list(self.schema.fields) + [StructField("batch", LongType(), False)])

    def write(self, updates: DataFrame, batch_id: int) -> None:
        rows = updates.select(*[f.name for f in self.schema.fields])
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        self.spark.createDataFrame([(batch_id,)], _LOG_SCHEMA).write.mode("append").parquet(f"{self.root}/_finished")

    def _last(self, log: str, schema: StructType | str):
        """The logged row with the highest batch, or None before the first."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{log}").orderBy(F.desc("batch_id")).first()
        except AnalysisException:
            return None

    def _stored(self, upto: int | None = None) -> DataFrame:
        """The last compaction's rows and those of the batches after it (up to ``upto``)."""
        rows = self.spark.read.schema(self._stored_schema()).parquet(self.root)
        if upto is not None:
            rows = rows.where(F.col("batch") <= upto)
        compacted = self._last("_compactions", _COMPACTED)
        if compacted is None:
            return rows
        folded = self.spark.read.schema(self._stored_schema()).parquet(f"{self.root}/{compacted.folder}")
        return rows.where(F.col("batch") > compacted.batch_id).unionByName(folded)

    def compact(self) -> None:
        """Folds all finished batches into one row per key; run it while no batch is being written."""
        finished, compacted = self._last("_finished", _LOG_SCHEMA), self._last("_compactions", _COMPACTED)
        if finished is None or (compacted is not None and compacted.batch_id >= finished.batch_id):
            return
        upto, folder = finished.batch_id, f"_compacted/{uuid.uuid4().hex}"
        folded = self._merged(self._stored(upto)).withColumn("batch", F.lit(upto).cast("bigint"))
        folded.write.parquet(f"{self.root}/{folder}")
        self.spark.createDataFrame([(upto, folder)], _COMPACTED).write.mode("append").parquet(f"{self.root}/_compactions")

    def read(self) -> DataFrame:
        return self._merged(self._stored())

    def _merged(self, stored: DataFrame) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = stored.groupBy(*self.keys).agg(F.max(F.struct(F.col("batch"), *values)).alias("_latest"))
        return latest.select(*self.keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


class CartTable(LatestRowTable):
    """Per pair the times of cart adds that nothing has emptied yet, and the time when it was last emptied.

    Rows hold either ``added`` or ``emptied``.  Batches may come in any order: a late removal
    takes away the adds before it, and a late add counts if no removal follows it.
    """

    def _merged(self, stored: DataFrame) -> DataFrame:
        return self.pruned(stored)

    def pruned(self, rows: DataFrame) -> DataFrame:
        """Only what can still matter: adds later than the last removal or order, and that one's time."""
        emptied = rows.groupBy(*self.keys).agg(F.max("emptied").alias("emptied"))
        adds = rows.where("added is not null").select(*self.keys, "added").distinct().join(emptied, self.keys)
        left = adds.where("emptied is null or added > emptied").select(*self.keys, "added", F.lit(None).cast("timestamp_ntz").alias("emptied"))
        return left.unionByName(emptied.where("emptied is not null").withColumn("added", F.lit(None).cast("timestamp_ntz")))


class SketchTable(LatestRowTable):
    """Sketches of distinct values keyed by ``keys``: a batch adds its own, and a read merges them."""

    def _merged(self, stored: DataFrame) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        return stored.groupBy(*self.keys).agg(*[F.hll_union_agg(v).alias(v) for v in values])


class SummedTable(LatestRowTable):
    """Counts keyed by ``keys`` where each micro-batch supplies what it adds; a read sums them up.

    A batch writes only its own counts, and a replayed batch overwrites its own folder.
    """

    def _merged(self, stored: DataFrame) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        return stored.groupBy(*self.keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])
