"""Packing tokenised documents into fixed-length training sequences with little padding.

Shortest-pack-first over the histogram of lengths: a document's full sequences are cut off
first; the rests (shorter than a sequence) are only counted by length.  The lengths are
placed longest first, each into the emptiest kind of pack that still has room, and packs of
one kind are kept as one pattern with a count.  The patterns are then joined back to the
documents by each rest's rank among the rests of its length.

The histogram has at most one cell per length below ``capacity``, so the driver's work does
not grow with the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.numbering import numbered
from cartcast.llm.tables import buckets_of, stored
from cartcast.llm.tokens import shared_encoder, slices


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 16-bit) of every whole text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, end_id)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, stop in slices(texts):
                ids, lengths = encoder.encode(texts[first:stop])
                cuts = np.concatenate([[0], np.cumsum(lengths)])
                if ids.max(initial=0) >= 1 << 16:
                    raise ValueError("the vocabulary has more than 65,536 ids")
                ids = ids.astype("<u2")
                raw = [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, stop - first), pa.array(lengths), pa.array(raw, pa.binary())],
                    names=["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, ids binary")


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, list[int]]]:
    """Patterns (count, free space, lengths) that hold ``histogram`` (length -> how many).

    Longest first; each length goes to the packs with the most free space, if it fits there.
    """
    by_space: dict[int, list[tuple[int, tuple | None]]] = defaultdict(list)  # free space -> (count, linked lengths)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            space = max((s for s, packs in by_space.items() if packs), default=0)
            if space < length:  # fits nowhere: open as many packs as the rest of this length fills
                space = capacity
                by_space[space].append((-(-left // (capacity // length)), None))
            count, held = by_space[space].pop()
            taken = min(count, left)
            if count > taken:
                by_space[space].append((count - taken, held))
            by_space[space - length].append((taken, (length, held)))
            left -= taken
    patterns = []
    for space, packs in by_space.items():
        for count, held in packs:
            lengths = []
            while held:
                lengths.append(held[0])
                held = held[1]
            patterns.append((count, space, lengths[::-1]))
    return patterns


class Placement:
    """Where the rest with a given length and rank goes: (sequence, offset), or a place in the stream.

    Patterns that would leave more than ``most_padding`` of a sequence empty are not used.
    Their rests are laid end to end instead and cut at every ``capacity`` ids, so at most one
    sequence of the corpus stays partly empty however the lengths are spread.
    """

    def __init__(self, histogram: dict[int, int], capacity: int, most_padding: int):
        rows: list[tuple[int, int, int, int, bool]] = []  # length, first rank, first sequence, offset, streamed
        ranks = dict.fromkeys(histogram, 0)
        loose: dict[int, int] = defaultdict(int)
        self.sequences = 0
        for count, space, lengths in sorted(pack_lengths(histogram, capacity)):
            if space > most_padding:
                for length in lengths:
                    loose[length] += count
                continue
            offset = 0
            for length in lengths:
                rows.append((length, ranks[length], self.sequences, offset, False))
                ranks[length] += count
                offset += length
            self.sequences += count
        at = 0
        for length, count in sorted(loose.items(), reverse=True):
            rows.append((length, ranks[length], self.sequences, at, True))
            at += length * count
        self.sequences += -(-at // capacity)
        rows.sort()
        table = np.array(rows, np.int64).reshape(-1, 5)
        self.capacity = capacity
        self.length, self.first, self.sequence, self.offset, self.streamed = table.T
        self.key = self.length * (1 << 50) + self.first

    def pieces(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """(ids, sequence, offset) of each piece that the rest is cut into: one, or two in the stream."""
        i = int(np.searchsorted(self.key, length * (1 << 50) + rank, "right")) - 1
        ahead = rank - int(self.first[i])
        sequence, offset = int(self.sequence[i]), int(self.offset[i])
        if not self.streamed[i]:
            return [(length, sequence + ahead, offset)]
        at = offset + ahead * length
        sequence, offset = sequence + at // self.capacity, at % self.capacity
        here = min(length, self.capacity - offset)
        return [(here, sequence, offset)] + ([(length - here, sequence + 1, 0)] if here < length else [])


PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def packed(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024, most_padding: int = 16) -> DataFrame:
    """Packs all ``docs`` (doc_id, text) into sequences of ``capacity`` ids.

    Returns one row per piece: its document, ``start`` (the document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, and its place
    (``sequence_id`` from 0 without gaps, ``offset``).  A null or empty text is one end id.
    Repeated rows are packed as often as they occur.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    parts = buckets_of(spark)
    tokens = stored(tokenized(docs, tokenizer, end_id), "packing-tokens", "zstd")
    tokens = tokens.withColumns({
        "rest": F.col("n_tokens") % capacity,
        "full": F.floor(F.col("n_tokens") / capacity),
        "part": F.pmod(F.xxhash64("doc_id"), F.lit(parts)),
    })
    cells = tokens.groupBy("rest").agg(F.count(F.lit(1)), F.sum("full")).collect()  # at most one row per length
    place = Placement({rest: n for rest, n, _ in cells if rest}, capacity, most_padding)
    full_bases, base = {}, place.sequences
    for rest, _, full in sorted(cells):
        full_bases[rest] = base
        base += full
    ranked = numbered(tokens, ["rest"], "part", [F.col("doc_id")], "rank", {"full_before": "full"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(first, 1000) for whole in batches for first in range(0, whole.num_rows, 1000)):
            rows = []
            for doc_id, n, ids, rest, full, rank, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                first = full_bases[rest] + before
                own = [(capacity, first + i, 0) for i in range(full)] + (place.pieces(rest, rank) if rest else [])
                start, ids = 0, np.frombuffer(ids, "<u2").astype("<u4")
                for length, sequence, offset in own:
                    rows.append((doc_id, start, length, ids[start:start + length].tobytes(), n, sequence, offset))
                    start += length
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=[c.split()[0] for c in PIECES.split(", ")])

    return ranked.select("doc_id", "n_tokens", "ids", "rest", "full", "rank", "full_before").mapInArrow(cut, PIECES)
