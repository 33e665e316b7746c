"""Document fingerprints from prefix polynomial hashes.

One pass over a sequence gives its prefix sums of ``value * BASE**position`` modulo two
primes.  From them the hash of any span follows in constant time, so spans can be compared
without reading them, and the longest common extension of two places is found by binary
search.  A fingerprint cuts a text where the hash of the letters just before says so and
lists the spans' lengths and hashes.  It also holds two digits of the hash up to fixed places,
counted from the start and from the end, so that short and uniform texts, which may be a single
span, can be compared too.  Two stored fingerprints suffice to tell how alike their texts are.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.tables import stored

#: Two primes below 2**31 with a base each and the base's inverse.
FIELDS = tuple((p, b, pow(b, -1, p)) for p, b in ((2147483647, 911382323), (2147483629, 972663749)))
#: A cut depends on this many letters; spans are about this long on average.
WINDOW, SPAN = 12, 64


class Powers:
    """Powers of the bases and of their inverses, doubled as longer sequences come."""

    def __init__(self) -> None:
        self.tables = [[np.ones(1, np.uint64), np.ones(1, np.uint64)] for _ in FIELDS]

    def upto(self, size: int) -> list[list[np.ndarray]]:
        for own, (prime, *bases) in zip(self.tables, FIELDS, strict=True):
            for i, base in enumerate(bases):
                while len(own[i]) < size:
                    step = np.uint64(pow(base, len(own[i]), prime))
                    own[i] = np.concatenate([own[i], own[i] * step % np.uint64(prime)])
        return self.tables


POWERS = Powers()


class PrefixHashes:
    """Prefix arrays of a sequence of non-negative integers below 2**32."""

    def __init__(self, values: np.ndarray, fields: int = len(FIELDS)):
        self.size = len(values)
        self.powers = POWERS.upto(self.size + 1)[:fields]
        self.sums = []
        for (prime, *_), (power, _) in zip(FIELDS, self.powers, strict=False):
            terms = (values.astype(np.uint64) + np.uint64(1)) % np.uint64(prime) * power[:self.size] % np.uint64(prime)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)]) % np.uint64(prime))

    def spans(self, starts: np.ndarray, stops: np.ndarray, field: int = 0) -> np.ndarray:
        """The hashes of many spans; equal content has equal hashes wherever it stands."""
        prime, sums = np.uint64(FIELDS[field][0]), self.sums[field]
        return (sums[stops] + prime - sums[starts]) % prime * self.powers[field][1][starts] % prime

    def span(self, start: int, stop: int) -> tuple[int, ...]:
        return tuple((int(s[stop]) - int(s[start])) * int(inverse[start]) % prime
                     for (prime, *_), s, (_, inverse) in zip(FIELDS, self.sums, self.powers, strict=False))

    def common(self, start: int, other: PrefixHashes, at: int) -> int:
        """How far the sequences agree from ``start`` here and ``at`` there."""
        return _longest(min(self.size - start, other.size - at),
                        lambda n: self.span(start, start + n) == other.span(at, at + n))

    def common_before(self, stop: int, other: PrefixHashes, at: int) -> int:
        """How far back the sequences agree before ``stop`` here and ``at`` there."""
        return _longest(min(stop, at), lambda n: self.span(stop - n, stop) == other.span(at - n, at))


def _longest(most: int, agrees: Callable[[int], bool]) -> int:
    """The largest number up to ``most`` that agrees, where all smaller ones do too."""
    low, high = 0, most
    while low < high:
        middle = (low + high + 1) // 2
        if agrees(middle):
            low = middle
        else:
            high = middle - 1
    return low


def letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


@lru_cache(maxsize=4096)
def fixed_places(size: int) -> np.ndarray:
    """1, 2, 3, ... up to 32, and then in steps of a sixteenth, up to ``size``."""
    found, at = [], 1
    while at <= size:
        found.append(at)
        at += 1 if at < 32 else at // 16
    return np.array(found, np.int64)


_PLACES = fixed_places(1 << 40)


def _agreed(a: str, b: str) -> int:
    """The last fixed place up to which all digits agree (two for each place); 0 if the first ones differ."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) // 2
    return int(_PLACES[same - 1]) if same else 0


class Fingerprint:
    """What is stored of a text: its whole hash, digits at fixed places from both ends, and its spans."""

    def __init__(self, whole: str, start: str, end: str, lengths: list[int], hashes: list[int]):
        self.whole, self.start, self.end, self.lengths, self.hashes = whole, start, end, lengths, hashes
        self.size = sum(lengths)

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        codes = letters(text)
        size, hashes = len(codes), PrefixHashes(codes)
        ends = np.arange(WINDOW, size)
        cuts = ends[hashes.spans(ends - WINDOW, ends) % np.uint64(SPAN) == 0]
        starts, stops = (np.append(0, cuts), np.append(cuts, size)) if size else (np.zeros(0, np.int64),) * 2
        places, none = fixed_places(size), np.zeros(1, np.int64)
        digits = [hashes.spans(a, b) % np.uint64(256)
                  for a, b in ((none.repeat(len(places)), places), (size - places, (none + size).repeat(len(places))))]
        start, end = (d.astype(np.uint8).tobytes().hex() for d in digits)
        first, second = hashes.span(0, size)
        return cls(f"{first:08x}{second:08x}", start, end, (stops - starts).tolist(), hashes.spans(starts, stops).tolist())

    @classmethod
    def read(cls, stored: str) -> Fingerprint:
        whole, start, end, *spans = stored.split(":")
        parts = [span.split(".") for span in spans]
        return cls(whole, start, end, [int(n, 16) for n, _ in parts], [int(h, 16) for _, h in parts])

    def __str__(self) -> str:
        """Hexadecimal, by colons: the whole hash, the digits from the start and from the end, then ``length.hash`` of each span."""
        return ":".join([self.whole, self.start, self.end,
                         *(f"{n:x}.{h:x}" for n, h in zip(self.lengths, self.hashes, strict=True))])

    def likeness(self, other: Fingerprint) -> float:
        """The share of both texts' letters that agree (0 to 1), as far as the fingerprints tell.

        The letters that agree from the start and from the end count, and equal spans between
        them wherever they stand.
        """
        if self.whole == other.whole and self.size == other.size:
            return 1.0
        shorter = min(self.size, other.size)
        start = min(_agreed(self.start, other.start), shorter)
        end = min(_agreed(self.end, other.end), shorter - start)
        between = self._between(start, end) & other._between(start, end)
        return 2 * (start + end + sum(length * n for (length, _), n in between.items())) / (self.size + other.size)

    def _between(self, start: int, end: int) -> Counter:
        """The spans that lie wholly behind the first ``start`` letters and before the last ``end``."""
        found, at = Counter(), 0
        for length, value in zip(self.lengths, self.hashes, strict=True):
            if at >= start and at + length <= self.size - end:
                found[length, value] += 1
            at += length
        return found


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many letters from the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


ROW = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
       "near_edited double, near_next double")


def _compared(doc_ids: list, texts: list[str], following: list[str]) -> list[tuple]:
    prints: dict[str, Fingerprint] = {}  # a text is mostly also the next one of its neighbour

    def of(text: str) -> Fingerprint:
        if text not in prints:
            prints[text] = Fingerprint.of(text)
        return prints[text]

    rows = []
    for doc_id, text, after in zip(doc_ids, texts, following, strict=True):
        changed = edited(text, after)
        mine, new = of(text), Fingerprint.of(changed)
        rows.append((doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), str(mine), str(new),
                     mine.likeness(new), mine.likeness(of(after))))
        prints = {after: prints[after]} if after in prints else {}
    return rows


def _batch(rows: list[tuple], edges: list[tuple]) -> pa.RecordBatch:
    """Finished rows, then rows that wait for the next partition's first text (edge set)."""
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.string(), pa.int32()]
    names = [c.split()[0] for c in ROW.split(", ")] + ["text", "edge"]
    whole = [(*r, None, None) for r in rows] + [(d, *[None] * 6, text, edge) for d, text, edge in edges]
    columns = zip(*whole, strict=True) if whole else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)


def compared_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints every text and compares it with its edited form and with the next document.

    "Next" goes down the doc_ids and from the smallest back to the largest; a single document
    is its own next.  Rows that share a doc_id follow each other by text, null texts count as
    empty, and null doc_ids come last.  The texts are sorted
    across the cluster once; only each partition's first and last text are compared afterwards.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            if not ids:
                continue
            edges = [(ids[0], texts[0], 0)] if held is None else []
            if held is not None:
                ids, texts = [held[0], *ids], [held[1], *texts]
            held = (ids[-1], texts[-1])
            for at in range(0, max(1, len(ids) - 1), 500):
                stop = min(at + 500, len(ids) - 1)
                yield _batch(_compared(ids[at:stop], texts[at:stop], texts[at + 1:stop + 1]), edges)
                edges = []
        if held is not None:
            yield _batch([], [(*held, 1)])

    rows = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"), "text")
            .mapInArrow(compare, f"{ROW}, text string, edge int").withColumn("part", F.spark_partition_id()))
    # A text and its edited form share most spans, which compresses well where both stand side by side.
    both = F.concat_ws("|", "fingerprint", "edited_fingerprint").alias("both")
    rows = stored(rows.select(*[c for c in rows.columns if not c.endswith("fingerprint")], both), "prefix-hashes", "zstd")
    rows = rows.withColumns({"fingerprint": F.split_part("both", F.lit("|"), F.lit(1)),
                             "edited_fingerprint": F.split_part("both", F.lit("|"), F.lit(2))})
    # Each partition's last text is followed by the first one of the next partition that has rows.
    edges = rows.where("edge is not null").select("doc_id", "text", "edge", "part")
    parts = edges.where("edge = 0").select("part")
    following = parts.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")), parts.agg(F.min("part")).scalar())
                             .alias("next_part"))
    firsts = edges.where("edge = 0").select(F.col("part").alias("next_part"), F.col("text").alias("after"))
    pairs = edges.where("edge = 1").join(following, "part").join(firsts, "next_part")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch(_compared(*(c.to_pylist() for c in batch.columns)), [])

    names = [c.split()[0] for c in ROW.split(", ")]
    last = pairs.select("doc_id", "text", "after").mapInArrow(finish, f"{ROW}, text string, edge int")
    return rows.where("edge is null").select(*names).union(last.select(*names))
