"""Spreading documents over shards so that copies meet and all shards have as many rows.

Balanced label propagation: documents with the same text are linked.  In each round a join
tells every linked document in which shard most of its neighbours are, and it moves there as
far as that shard has room or gives up as many rows itself.  Texts with more copies than a shard
has rows are laid out first, each in as few shards as it needs.  Documents are moved in small batches of
copies (same text, same hash of doc_id), so a text that fills several shards is a few hundred
rows here, not one row for each copy.  When rounds mend little more, the texts that are still
split, or stand in a shard that is too full, are laid whole into the room that is left.  Unlinked
documents are indifferent: they give way at the end, when every shard gets its exact number of rows.
"""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.numbering import numbered
from cartcast.llm.tables import buckets_of, stored

TEXT = ["text_hash", "text_crc32", "size"]


def _lookup(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _laid_out(texts: list[tuple[tuple, int]], free: list[int]) -> list[tuple]:
    """Cuts large texts (key, copies) into as few shards as fit, and takes their rows from ``free``.

    Returns (*key, first, stop, shard): the copies from ``first`` up to ``stop`` go to ``shard``.
    """
    found = []
    for key, copies in sorted(texts, key=lambda t: (-t[1], t[0])):
        first = 0
        while first < copies:
            left = copies - first
            # The tightest shard that takes all that is left, or else the emptiest one.
            shard = min(range(len(free)), key=lambda s: (free[s] < left, free[s] if free[s] >= left else -free[s]))
            stop = first + min(left, free[shard])
            found.append((*key, first, stop, shard))
            free[shard] -= stop - first
            first = stop
    return found


def _accepted(wanted: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The share of the moves ``wanted[from, to]`` that leaves no shard with more rows than it has room for.

    A shard takes in as many rows as it has free and as leave it in the same round, so full
    shards exchange rows.
    """
    flow = wanted.astype(float)
    for _ in range(1000):
        coming = flow.sum(0)
        keep = np.clip((flow.sum(1) + room) / np.maximum(coming, 1e-9), 0, 1)
        if (coming * (1 - keep)).max() < 0.5:
            break
        flow *= keep
    return flow / np.maximum(wanted, 1)


def _propagated(batches: DataFrame, quota: list[int]) -> DataFrame:
    """Moves linked batches (text, batch, n, shard) until a round leaves nearly as many rows apart as the one before."""
    apart = None
    shards = len(quota)
    for turn in itertools.count():
        tally = batches.groupBy(*TEXT, "shard").agg(F.sum("n").alias("near"))
        # All copies of a text see the same best shard.  Ties fall anew in each round, so that moves
        # that found no counterpart may find one the other way round.
        rank = F.struct("near", F.xxhash64("text_hash", "shard", F.lit(turn)).alias("tie"), F.col("shard").alias("to"))
        best = tally.groupBy(*TEXT).agg(F.max(rank)["to"].alias("to"))
        wanted = stored(batches.join(best, TEXT).select(*TEXT, "batch", "n", "shard", "to"), "sharding-wanted")
        moves = np.zeros((shards, shards), np.int64)
        for r in wanted.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect():
            moves[r["shard"], r["to"]] = r["n"]
        held = moves.sum(1)
        np.fill_diagonal(moves, 0)
        if not moves.any() or apart is not None and moves.sum() > 0.9 * apart:
            break
        apart = moves.sum()
        share = _accepted(moves, np.array(quota) - held)
        draw = F.pmod(F.xxhash64(F.lit(turn), "text_hash"), F.lit(1 << 20)) / F.lit(float(1 << 20))
        accepted = draw < _lookup(share.ravel().tolist(), F.col("shard") * shards + F.col("to"))
        batches = stored(wanted.select(*TEXT, "batch", "n", F.when(accepted, F.col("to")).otherwise(F.col("shard"))
                                       .alias("shard")), "sharding-batches")
    return batches


def _cut(linked: DataFrame, ranges: list[tuple]) -> DataFrame:
    """Deals the batches of some texts to shards by ranges of their copies, as :func:`_laid_out` gives them."""
    table = linked.sparkSession.createDataFrame(
        ranges, ", ".join(f"{c} bigint" for c in [*TEXT, "first", "stop"]) + ", to int")
    earlier = Window.partitionBy(*TEXT).orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.floor(F.col("n") / 2)
    return linked.join(table.select(*TEXT).distinct(), TEXT, "left_semi").withColumn("middle", middle).join(table, TEXT).where(
        "middle >= first and middle < stop").select(*TEXT, "batch", F.col("to").alias("shard"))


def _settled(batches: DataFrame, room: list[int]) -> DataFrame:
    """Leaves texts that are whole where they are, as far as there is room, and lays all others whole into the rest.

    The others stand in one line over the free room of all shards, by running totals.  Only
    those that lie across the border of two shards, fewer than there are shards, are placed by
    the driver: whole if any shard has the room, else cut.
    """
    shards, buckets = len(room), buckets_of(batches.sparkSession)
    texts = stored(batches.groupBy(*TEXT).agg(F.sum("n").alias("copies"), F.min("shard").alias("home"), F.max("shard").alias("other"))
                   .withColumn("bucket", F.pmod(F.xxhash64("text_hash"), F.lit(buckets))), "sharding-texts")
    order = [F.col(c) for c in TEXT]
    whole = numbered(texts.where("home = other"), ["home"], "bucket", order, "rank", {"before": "copies"})
    kept = stored(whole.where(F.col("before") + F.col("copies") <= _lookup(room, F.col("home"))).select(*TEXT, "home", "copies"),
                  "sharding-kept")
    free = list(room)
    for r in kept.groupBy("home").agg(F.sum("copies").alias("n")).collect():
        free[r["home"]] -= r["n"]
    rest = stored(texts.join(kept, TEXT, "left_anti").select(*TEXT, "copies", "bucket", F.lit(0).alias("line")), "sharding-rest")
    placed = numbered(rest, ["line"], "bucket", order, "rank", {"start": "copies"})
    ends = [sum(free[:s + 1]) for s in range(shards)]
    shard = F.size(F.filter(F.array(*map(F.lit, ends[:-1])), lambda end: end <= F.col("start")))
    placed = placed.withColumn("home", shard).withColumn("across", F.col("start") + F.col("copies") > _lookup(ends, F.col("home")))
    placed = stored(placed.select(*TEXT, "copies", "home", "across"), "sharding-line")
    for r in placed.where("not across").groupBy("home").agg(F.sum("copies").alias("n")).collect():
        free[r["home"]] -= r["n"]
    across = [((r["text_hash"], r["text_crc32"], r["size"]), r["copies"]) for r in placed.where("across").collect()]
    found = kept.select(*TEXT, "home").union(placed.where("not across").select(*TEXT, "home"))
    return batches.join(found, TEXT).select(*TEXT, "batch", F.col("home").alias("shard")).union(_cut(batches, _laid_out(across, free)))


def sharded(docs: DataFrame, shards: int = 16, batches_per_text: int = 256) -> DataFrame:
    """Puts every document into a shard; the shards' row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus one; a null text has none), text_crc32,
    shard and slot (0, 1, ... within the shard).  Null and empty texts count as equal, repeated
    rows as copies of one another, and an empty table gives an empty one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("bigint"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        F.pmod(F.xxhash64("doc_id"), F.lit(batches_per_text)).cast("int").alias("batch")), "sharding-rows")
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    started = F.pmod(F.xxhash64("text_hash", "batch", F.lit(1)), F.lit(shards)).cast("int")

    counted = rows.groupBy(*TEXT, "batch").agg(F.count(F.lit(1)).alias("n"))
    copied = rows.groupBy(*TEXT).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    linked = stored(counted.join(copied, TEXT), "sharding-linked")

    # Fewer texts than shards have more copies than a shard has rows.
    large = F.col("copies") > min(quota)
    sizes = [((r["text_hash"], r["text_crc32"], r["size"]), r["copies"])
             for r in linked.where(large).select(*TEXT, "copies").distinct().collect()]
    free = list(quota)
    laid = _cut(linked.where(large), _laid_out(sizes, free))

    # The others start at random where the large ones have left room.
    place = F.pmod(F.xxhash64("text_hash", "batch", F.lit(1)), F.lit(max(1, sum(free))))
    ends = F.array(*[F.lit(sum(free[:s + 1])) for s in range(shards - 1)])
    small = linked.where(~large).select(*TEXT, "batch", "n", F.size(F.filter(ends, lambda end: end <= place)).alias("shard"))
    settled = _settled(_propagated(small, free), free).withColumn("kind", F.lit(1)).union(laid.withColumn("kind", F.lit(0)))

    # Rows are numbered by kind: those beyond a shard's quota are unlinked ones if it has any, then whole small groups.
    buckets = buckets_of(docs.sparkSession)
    kind = F.coalesce("kind", F.lit(2))
    placed = stored(rows.join(settled, [*TEXT, "batch"], "left").select(
        "doc_id", "size", "text_crc32", "text_hash", F.coalesce("shard", started).alias("first_shard"),
        (kind * buckets + F.pmod(F.when(kind == 1, F.xxhash64("text_hash")).otherwise(F.xxhash64("doc_id")),
                                 F.lit(buckets))).alias("bucket")), "sharding-placed")
    counts = {r["first_shard"]: r["n"] for r in placed.groupBy("first_shard").agg(F.count("*").alias("n")).collect()}
    ranked = numbered(placed, ["first_shard"], "bucket", [F.col("text_hash"), F.col("doc_id")], "rank")

    # The k-th row beyond a quota takes the k-th free slot, shard by shard.
    over, free, extra, spare = [], [], 0, 0
    for s in range(shards):
        over.append(extra)
        free.append(spare)
        extra += max(0, counts.get(s, 0) - quota[s])
        spare += max(0, quota[s] - counts.get(s, 0))
    home = F.col("first_shard")
    k = _lookup(over, home) + F.col("rank") - _lookup(quota, home)
    target = reduce(lambda found, s: F.when(F.col("k") >= free[s], s).otherwise(found) if quota[s] > counts.get(s, 0)
                    else found, range(shards), F.lit(0))
    stays = F.col("rank") < _lookup(quota, home)
    first_free = [counts.get(s, 0) - free[s] for s in range(shards)]
    return ranked.withColumn("k", k).withColumn("to", target).select(
        "doc_id", "size", "text_crc32", F.when(stays, home).otherwise(F.col("to")).cast("int").alias("shard"),
        F.when(stays, F.col("rank")).otherwise(F.col("k") + _lookup(first_free, F.col("to"))).cast("bigint")
        .alias("slot"))
