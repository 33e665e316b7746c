"""Exact top-k search by distributed histogram selection.

Queries and candidates are packed into blocks of vectors, and every query block meets every
candidate block.  A first pass scores everything and adds up histograms of the scores; each
further pass splits the bin that holds a query's k-th best score into finer bins, until the
bin is a single score.  A last pass returns only the scores from there up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.tables import stored

BINS = 1 << 14
#: The score of a pair that does not count.
NEVER = -(1 << 62)


def integer_vectors(table: DataFrame, vector: str, scale: int) -> DataFrame:
    """id and v: each component's floor(scale * x).  Vectors that are null, or hold a null or
    non-finite component, are left out."""
    whole = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = table.select(F.col("vec_id").cast("bigint").alias("id"), whole.alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & finite)
    return kept.withColumn("v", F.transform("v", lambda x: F.floor(x * scale)))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Packs rows (id, v, low) whose vectors are equally long into blocks of at most ``rows``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists, lows = batch.column(0).to_numpy(), batch.column(1), batch.column(2).to_numpy()
            sizes = lists.value_lengths().to_numpy()
            flat, starts = lists.flatten().to_numpy(), np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                for at in range(0, len(own), rows):
                    mine = own[at:at + rows]
                    matrix = flat[starts[mine][:, None] + np.arange(size)]
                    raw = [pa.array([x.astype("<i8").tobytes()]) for x in (ids[mine], matrix, lows[mine])]
                    yield pa.RecordBatch.from_arrays([*raw, pa.array([int(size)], pa.int32())],
                                                     names=["ids", "vectors", "lows", "size"])

    return vectors.select("id", "v", "low").mapInArrow(pack, "ids binary, vectors binary, lows binary, size int")


def _products(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and all their exact integer products; a query's own row gets NEVER."""
    mine, theirs = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["their_ids"], "<i8")
    a = np.frombuffer(row["vectors"], "<i8").reshape(len(mine), row["size"])
    b = np.frombuffer(row["their_vectors"], "<i8").reshape(len(theirs), row["size"])
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * row["size"]
    # Below 2**53 floating-point sums are exact, and much faster.
    scores = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T
    scores[mine[:, None] == theirs[None, :]] = NEVER
    return mine, theirs, scores


def top_k(table: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, vector: str = "embedding",
          query_rows: int = 1024, candidate_rows: int = 4096) -> DataFrame:
    """The ``k`` best-scoring other rows of each row where ``is_query`` holds (a condition on vec_id).

    Returns query_id, rank (from 1), vec_id and score: the inner product of the integer
    vectors.  Ties go to the smaller vec_id.  With fewer than k candidates all are returned.
    Vectors are compared with those of their own length; a repeated vec_id counts once.
    """
    spark = table.sparkSession
    vectors = stored(integer_vectors(table, vector, scale).dropDuplicates(["id"]).withColumn("low", F.lit(0).cast("bigint")),
                     "topk-vectors")
    largest = F.max(F.array_max(F.transform("v", F.abs)) * F.array_max(F.transform("v", F.abs)) * F.size("v"))
    bound, rows = vectors.agg(F.coalesce(largest, F.lit(0)), F.count("*")).first()
    # Every part gets a copy of the queries, so there are no more parts than full candidate blocks.
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(1, -(-rows // candidate_rows)))
    candidates = stored(_blocks(vectors, candidate_rows).select(
        F.col("ids").alias("their_ids"), F.col("vectors").alias("their_vectors"), "size",
        F.pmod(F.xxhash64("ids"), F.lit(parts)).alias("part")), "topk-candidates")
    asked = vectors.withColumn("vec_id", F.col("id")).where(is_query)
    queries = stored(asked.select("id", "v", F.lit(-bound).cast("bigint").alias("low")), "topk-queries")

    def measured(measure: Callable, names: list[str]) -> DataFrame:
        """Runs ``measure`` on every pair of a query block and a candidate block."""
        blocks = _blocks(queries, query_rows).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    columns = measure(np.frombuffer(row["lows"], "<i8"), *_products(row))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

        # Merged, never broadcast: the copied query blocks are far larger than Spark's estimate of them.
        return blocks.hint("merge").join(candidates, ["size", "part"]).mapInArrow(run, ", ".join(f"{n} bigint" for n in names))

    width = 2 * bound + 1
    while width > 1:
        width = -(-width // BINS)

        def histogram(lows: np.ndarray, mine: np.ndarray, theirs: np.ndarray, scores: np.ndarray, width: int = width):
            # The k-th best of all is no worse than the k-th best here, so lower bins can't hold it.
            best = -np.partition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
            bins = np.clip((best - lows[:, None]) // width, -1, BINS)
            at, _ = np.nonzero(best != NEVER)
            cells, counts = np.unique(np.stack([mine[at], bins[best != NEVER]]), axis=1, return_counts=True)
            return cells[0], cells[1], counts

        counts = measured(histogram, ["id", "bin", "n"]).groupBy("id", "bin").agg(F.sum("n").alias("n"))
        from_top = Window.partitionBy("id").orderBy(F.desc("bin"))
        reached = counts.withColumn("n", F.sum("n").over(from_top)).groupBy("id").agg(
            F.coalesce(F.max(F.when(F.col("n") >= k, F.col("bin"))), F.min("bin")).alias("bin"))
        queries = stored(queries.join(reached, "id").select(
            "id", "v", (F.col("low") + F.greatest("bin", F.lit(0)) * width).alias("low")), "topk-queries")

    def selected(lows: np.ndarray, mine: np.ndarray, theirs: np.ndarray, scores: np.ndarray):
        """Scores from the k-th best value up; of those tied at it, the k smallest ids."""
        at, other = np.nonzero((scores >= lows[:, None]) & (scores != NEVER))
        found = scores[at, other]
        order = np.lexsort([theirs[other], -found, at])
        at, other, found = at[order], other[order], found[order]
        starts = np.searchsorted(at, at)
        first = np.arange(len(at)) - starts < k
        return mine[at[first]], theirs[other[first]], found[first]

    best = measured(selected, ["query_id", "vec_id", "score"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
