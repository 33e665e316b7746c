"""Alignment of two tokenizers over the same texts.

Both vocabularies keep every byte, so their tokens are two ways to cut one byte string.  The
places where both cut split a text into groups that hold the same bytes.  They are found by a
galloping intersection: each end in the shorter list of token ends looks for its place in the
longer one in doubling steps and then by bisection.  Common ends close the groups, and the
places of neighbouring ends tell which tokens overlap.

Over the corpus, every link between two overlapping tokens is counted by id pair.  Each text is
then judged by how common its links are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.pieces import MARK, PieceTable, piece_model
from cartcast.llm.tables import stored
from cartcast.llm.tokens import WordTable, slices


def places(short: list[int], long: list[int]) -> list[int]:
    """For each number of ``short`` how many of ``long`` are smaller; both ascend, and end alike."""
    found, at, last = [], 0, len(long) - 1
    for end in short:
        if long[at] < end:  # the last number stops every search
            at += 1  # the first stride, which mostly suffices
            if long[at] < end:
                step = 2
                while long[at] < end:
                    low, at, step = at + 1, min(at + step, last), 2 * step
                at = bisect_left(long, end, low, at)  # the place lies in the last stride
        found.append(at)
    return found


def aligned_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where groups stop in ``a`` and in ``b`` (token ends), and each link's token in ``a`` and in ``b``."""
    if len(a) > len(b):
        b_stops, a_stops, theirs, mine = aligned_ends(b, a)
        return a_stops, b_stops, mine, theirs
    place = np.array(places(a.tolist(), b.tolist()), np.int64)
    common = b[place] == a
    first = np.concatenate([[0], (place + common)[:-1]])  # the first token of b that ends behind the one before
    count = place - first + 1
    mine = np.repeat(np.arange(len(a)), count)
    theirs = np.arange(len(mine)) + np.repeat(first - (np.cumsum(count) - count), count)
    return np.flatnonzero(common) + 1, place[common] + 1, mine, theirs


@lru_cache(maxsize=1)
def token_sizes(words: str, pieces: str) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes each id of both vocabularies stands for."""
    from tokenizers import Tokenizer

    vocabulary, model = Tokenizer.from_file(words).get_vocab(), piece_model(pieces)
    a, b = np.zeros(max(vocabulary.values()) + 1, np.int64), np.zeros(model.get_piece_size(), np.int64)
    for token, i in vocabulary.items():
        a[i] = len(token)  # one letter for each byte
    for i in range(len(b)):
        b[i] = 1 if model.is_byte(i) else len(model.id_to_piece(i).replace(MARK, " ").encode())
    return a, b


class Aligner:
    """A byte-level ``tokenizers`` vocabulary (A) and a SentencePiece one (B)."""

    def __init__(self, words: str, pieces: str, most_chunks: int = 700_000):
        self.a, self.b = WordTable(words, added=False, most_chunks=most_chunks), PieceTable(pieces, most_chunks)
        if self.a.normalizer:
            raise ValueError("the byte-level vocabulary must not change the texts")
        self.a_sizes, self.b_sizes = token_sizes(words, pieces)
        self.names = pa.array([f"{i}{mark}" for i in range(max(len(self.a_sizes), len(self.b_sizes))) for mark in ",|;"],
                              pa.large_string())

    def groups(self, a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group."""
        a_counts, b_counts = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
        names = np.zeros(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.repeat(b_stops - b_counts, a_counts)] = 3 * a.astype(np.int64)
        names[np.arange(len(b)) + np.repeat(a_stops, b_counts)] = 3 * b.astype(np.int64)
        names[a_stops + b_stops - b_counts - 1] += 1
        names[a_stops + b_stops - 1] += 2
        # Arrow lays the names it takes end to end, so its letters are the joined text.
        return self.names.take(pa.array(names)).buffers()[2].to_pybytes().decode()[:-1]

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Per text: its tokens in A and in B, its groups, their ids, and A id * size of B + B id of each link."""
        a_ids, a_stops = self.a.encode([f" {t}" if t else "" for t in texts])
        b_ids, b_stops = self.b.encode(texts)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        a_start = b_start = a_base = b_base = 0
        for a_stop, b_stop in zip(a_stops.tolist(), b_stops.tolist(), strict=True):
            a, b = a_ids[a_start:a_stop], b_ids[b_start:b_stop]
            ours, theirs = a_ends[a_start:a_stop] - a_base, b_ends[b_start:b_stop] - b_base
            a_start, b_start = a_stop, b_stop
            if len(a):
                a_base, b_base = a_base + int(ours[-1]), b_base + int(theirs[-1])
            # Only a marker in the text itself is changed, into a space with fewer bytes.
            if not len(a) or ours[-1] != theirs[-1]:
                yield 0, 0, 0, "", np.zeros(0, np.int64)
                continue
            a_cuts, b_cuts, i, j = aligned_ends(ours, theirs)
            links = a[i].astype(np.int64) * len(self.b_sizes) + b[j]
            yield len(a), len(b), len(a_cuts), self.groups(a, b, a_cuts, b_cuts), links


@lru_cache(maxsize=1)
def shared_aligner(words: str, pieces: str) -> Aligner:
    return Aligner(words, pieces)


def _link_kind(words: str, pieces: str) -> tuple[int, str]:
    """How many ids B has, and the narrowest number that holds any link."""
    a, b = map(len, token_sizes(words, pieces))
    return b, "<u4" if a * b <= 1 << 32 else "<u8"


def aligned(docs: DataFrame, words: str, pieces: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups (ids as ``a1,a2|b1;a3|b2,b3``) and links of every whole text.

    A text is encoded with a space before it; strings of special tokens are plain text.  A text
    that is null or empty, or that a vocabulary does not give back byte by byte, has no tokens.
    ``links`` holds one little-endian number for each pair of overlapping tokens.
    """
    _, kind = _link_kind(words, pieces)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(words, pieces)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, stop in slices(texts, 500_000):
                n_a, n_b, n_groups, groups, links = zip(*aligner.align(texts[first:stop]), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, stop - first), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)),
                     pa.array(groups, pa.string()), pa.array([own.astype(kind).tobytes() for own in links], pa.binary())],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        align, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary")


def link_counts(rows: DataFrame, words: str, pieces: str) -> DataFrame:
    """pair (A id * size of B + B id), n (its links in the corpus) and best (no pair of its B id has more).

    There are at most as many rows as id pairs, and as many per B id as A has ids, whatever the corpus.
    """
    size, kind = _link_kind(words, pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[bytes]) -> pa.RecordBatch:
            pairs, n = np.unique(np.frombuffer(b"".join(held), kind), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], names=["pair", "n"])

        held, letters = [], 0
        for batch in batches:
            for links in batch.column(0):
                held.append(links.as_py())
                letters += len(held[-1])
                if letters > 16_000_000:
                    yield counted(held)
                    held, letters = [], 0
        yield counted(held)

    counts = rows.select("links").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair") % size))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def judged(rows: DataFrame, words: str, pieces: str, most_known: int = 1_000_000) -> DataFrame:
    """Replaces ``links`` by n_links, n_best (links whose pair is its B id's commonest) and count_sum (their pairs' counts).

    ``rows`` is a stored table of :func:`aligned` rows.  The ``most_known`` commonest pairs go to
    every task, so that nearly all links are judged where they are; the others are joined.
    """
    spark = rows.sparkSession
    _, kind = _link_kind(words, pieces)
    counts = stored(link_counts(rows, words, pieces), "alignment-counts")
    known = counts.orderBy(F.desc("n"), "pair").limit(most_known).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("pair", "n", "best")))
    kept = [c for c in rows.columns if c != "links"]
    rest = pa.list_(pa.struct([("pair", pa.int64()), ("links", pa.int64())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = table.value
        pairs = pairs.astype(kind)
        for batch in batches:
            found = []
            for value in batch.column("links"):
                links = np.frombuffer(value.as_py(), kind)
                at = np.minimum(np.searchsorted(pairs, links), max(0, len(pairs) - 1))
                here = pairs[at] == links if len(pairs) else np.zeros(len(links), bool)
                others, times = np.unique(links[~here], return_counts=True)
                at = at[here]
                found.append((len(links), int(best[at].sum()), int(n[at].sum()),
                              [{"pair": p, "links": t} for p, t in zip(others.tolist(), times.tolist(), strict=True)]))
            columns = zip(*found, strict=True) if found else [()] * 4
            own = [pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 3, rest], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *own],
                                             names=[*kept, "n_links", "n_best", "count_sum", "rest"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept)
    here = rows.mapInArrow(judge, f"{fields}, n_links bigint, n_best bigint, count_sum bigint, "
                                  "rest array<struct<pair:bigint,links:bigint>>")
    here = stored(here.withColumn("row", F.monotonically_increasing_id()), "alignment-judged")
    joined = here.select("row", F.inline("rest")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
        F.sum(F.col("links") * F.col("n")).alias("more_sum"))
    return here.join(joined, "row", "left").select(
        *kept, "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))
