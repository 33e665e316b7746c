"""Near-duplicate documents by SimHash: 64-bit fingerprints linked at a few differing bits.

The join walks a binary trie of the fingerprints against itself: pairs of nodes go down
together, add up the bits in which their paths differ, and are dropped as soon as they
differ in more bits than allowed.  To spread it over the cluster the trie is built in
several bit orders, one for each of ``most_bits + 1`` blocks of bits: two fingerprints
within the limit agree on at least one whole block, so in that order they share a top-level
subtree, and subtrees are dealt out by key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.components import components
from cartcast.llm.tables import stored, unused

BITS = 64


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """A bit is 1 where over half of the word shingles' hashes have it; a text without words gives 0."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII space cuts
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    stops = ends[size - 1:].tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_digest
    for at in range(0, len(starts), 50_000):
        hashes = b"".join([digest(joined[a:b], seed)
                           for a, b in zip(starts[at:at + 50_000], stops[at:at + 50_000], strict=True)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, fingerprint (the 64 bits as a signed bigint) and text_hash of every whole text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), batch.column(2)],
                                             names=["doc_id", "fingerprint", "text_hash"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text")).mapInArrow(
        hashed, "doc_id bigint, fingerprint bigint, text_hash bigint")


class Forest:
    """Union of array positions into trees, so that a group of k positions is told by k - 1 links."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def trie_links(keys: np.ndarray, starts: np.ndarray, depth: int, most_bits: int,
               most_pairs: int = 1_000_000) -> Forest:
    """Links positions of ``keys`` that differ in at most ``most_bits`` bits and lie in one subtree.

    ``keys`` are distinct within each subtree and sorted; ``starts`` are the subtrees' first
    positions, whose keys agree on their first ``depth`` bits.  A node is a range of ``keys``.
    """
    forest = Forest(len(keys))
    ones: dict[int, np.ndarray] = {}  # by bit: how many keys before each position have it

    def halves(low: np.ndarray, high: np.ndarray, level: int) -> np.ndarray:
        if level not in ones:
            bit = (keys >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        return high - (ones[level][high] - ones[level][low])

    stops = np.append(starts[1:], len(keys))
    todo = [(depth, np.stack([starts, stops, starts, stops, np.zeros_like(starts)]))]
    while todo:
        level, pairs = todo.pop()
        if pairs.shape[1] > most_pairs:  # depth first in halves: memory stays bounded
            half = pairs.shape[1] // 2
            todo += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        a, a_end, b, b_end, differ = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(keys[x] ^ keys[y]) <= most_bits
            forest.link(x[near], y[near])
            a, a_end, b, b_end, differ = pairs[:, ~single]
        if not len(a) or level == BITS:
            continue
        a_mid, b_mid = halves(a, a_end, level), halves(b, b_end, level)
        itself = a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ]),
            np.stack([a_mid, a_end, b_mid, b_end, differ]),
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~itself],
        ], axis=1)
        a, a_end, b, b_end, differ = below
        useful = (a_end > a) & (b_end > b) & (differ <= most_bits) & ~((a == b) & (a_end - a == 1))
        todo.append((level + 1, below[:, useful]))
    return forest


def near_links(prints: DataFrame, most_bits: int, most_in_subtree: int = 200_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at ``most_bits`` or fewer differing bits.

    Each task reports a spanning forest of what it has linked, never all pairs of a group.  A
    subtree with more than ``most_in_subtree`` fingerprints is cut into chunks, and every
    pair of chunks is joined on its own, so no link is lost and no task holds it whole.
    """
    widths = [BITS // (most_bits + 1) + (i < BITS % (most_bits + 1)) for i in range(most_bits + 1)]
    orders = []
    for i, width in enumerate(widths):
        before = sum(widths[:i])
        turned = F.col("fingerprint") if not before else F.shiftleft("fingerprint", before).bitwiseOR(
            F.shiftrightunsigned("fingerprint", BITS - before))
        orders.append(F.struct(F.lit(i).alias("band"), F.shiftrightunsigned(turned, BITS - width).alias("top"),
                               turned.alias("turned")))
    rows = prints.select(F.explode(F.array(*orders)).alias("x")).select("x.*")
    large = (rows.groupBy("band", "top").count().where(F.col("count") > most_in_subtree)
             .select("band", "top", F.ceil(F.col("count") / most_in_subtree).alias("chunks")))
    large = stored(large, "simhash-large-subtrees")
    chunk = F.pmod(F.xxhash64("turned"), F.col("chunks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(
        F.least(chunk, other).alias("low"), F.greatest(chunk, other).alias("high")))
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("high")))
    if large.isEmpty():
        rows = rows.select("*", F.explode(whole).alias("part"))
    else:
        rows = rows.join(large, ["band", "top"], "left").select(
            "band", "top", "turned", F.explode(F.when(F.col("chunks").isNull(), whole).otherwise(pairs)).alias("part"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 5), np.int64)  # band, low, high, top, turned

        def joined(own: np.ndarray) -> pa.RecordBatch:
            found = [np.zeros((2, 0), np.uint64)]
            for band in np.unique(own[:, 0]):
                mine = own[own[:, 0] == band]
                keys, back = np.ascontiguousarray(mine[:, 4]).view(np.uint64), sum(widths[:band])
                starts = np.flatnonzero(np.append(True, (mine[1:, :4] != mine[:-1, :4]).any(1)))
                root = trie_links(keys, starts, widths[band], most_bits).root
                linked = np.flatnonzero(root != np.arange(len(root)))
                plain = (keys >> np.uint64(back)) | (keys << np.uint64(BITS - back)) if back else keys
                found.append(np.stack([plain[linked], plain[root[linked]]]))
            a, b = np.concatenate(found, axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1)])
            if len(held):  # the last subtree may go on in the next batch
                open_ = (held[:, :4] == held[-1, :4]).all(1)
                yield joined(held[~open_])
                held = held[open_]
        if len(held):
            yield joined(held)

    columns = ["band", "part.low", "part.high", "top", "turned"]
    dealt = rows.select(*columns).repartition(*columns[:1], "low", "high", "top")
    return dealt.sortWithinPartitions("band", "low", "high", "top", "turned").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (bigint), text_hash, component_id (the smallest doc_id reachable by links) and root.

    Texts without words share fingerprint 0 and are linked like any others.  Null texts count
    as empty.  Rows that share a doc_id share a component if their texts are alike.  ``root``
    is one fingerprint for each component.
    """
    prints = stored(fingerprints(docs, shingle), "simhash-prints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "simhash-classes")
    roots = components(stored(near_links(classes.select("fingerprint"), most_bits), "simhash-links"))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    reached = stored(rooted.join(smallest, "root").select("fingerprint", "component_id", "root"), "simhash-components")
    return prints.join(reached, "fingerprint").select("doc_id", "fingerprint", "text_hash", "component_id", "root")


def one_of_each(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """Keeps one row of each component, with all its columns: the smallest doc_id's, nulls last.

    A doc_id with several texts may keep several rows, if they belong to different components.
    """
    found = near_duplicates(docs, shingle, most_bits).groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("times"))
    found = stored(found, "simhash-rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash"))
    chosen = found.groupBy("root").agg(first.alias("first")).select(
        "root", F.col("first.doc_id").alias("own_id"), F.col("first.text_hash").alias("own_hash"))
    stays = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash"))
    # Only rows that go or are repeated are looked up in the documents, by a table as small as they are few.
    concerned = stored(found.join(chosen, "root").select("doc_id", "text_hash", stays.alias("stays"), "times")
                       .where("not stays or times > 1"), "simhash-concerned")

    own_id, own_hash = unused(docs, "own_id"), unused(docs, "own_hash")

    def among(rows: DataFrame, how: str) -> DataFrame:
        keys = rows.select(F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash))
        return docs.join(keys, (F.xxhash64(F.col("text").cast("string")) == F.col(own_hash))
                         & F.col("doc_id").cast("bigint").eqNullSafe(F.col(own_id)), how)

    once, repeated = among(concerned, "left_anti"), among(concerned.where("stays"), "left_semi")
    return once.union(repeated.dropDuplicates(["doc_id", "text"]))
