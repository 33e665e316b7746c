"""Credentials in texts, found with a trigram inverted index.

From each rule's regular expression a Boolean query over three-letter strings is derived:
what every match must contain.  Each batch of documents is indexed by the trigrams that the
rules ask for, the query picks the few documents that can match, and only those are searched
with the expression.  A rule without a mandatory trigram searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``holds`` checks a match; one that fails it is dropped and the search goes on behind it."""

    kind: str
    pattern: str
    holds: Callable[[re.Match], bool] = bool
    base: bool = False


#: The base rules, then formats that issuers publish.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[2]) >= 6, base=True),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20, base=True),
    Rule("hex", r"[0-9a-f]{24,}", base=True),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", r"(?<![A-Za-z0-9])gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"(?<![A-Za-z0-9])xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("cloud_key", r"(?<![A-Za-z0-9_-])AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])"),
)

#: A query is a trigram, ("and", queries) or ("or", queries); None: nothing is mandatory.
Query = str | tuple | None


def _both(parts: list[Query]) -> Query:
    parts = [p for p in parts if p is not None]
    return ("and", tuple(parts)) if len(parts) > 1 else parts[0] if parts else None


def trigram_query(pattern: str) -> Query:
    """What every match's lower-cased text contains."""

    def needs(tree: Sequence) -> Query:
        found: list[Query] = []
        letters = ""

        def close() -> None:
            found.extend(letters[i:i + 3] for i in range(len(letters) - 2))

        for kind, value in tree:
            if kind is op.LITERAL:
                letters += chr(value).lower()
                continue
            close()
            letters = ""
            if kind is op.SUBPATTERN:
                found.append(needs(value[3]))
            elif kind is op.BRANCH:
                ways = [needs(way) for way in value[1]]
                found.append(None if None in ways else ("or", tuple(ways)))
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                found.append(needs(value[2]))
        close()
        return _both(found)

    return needs(parser.parse(pattern))


def _trigrams(query: Query) -> set[str]:
    return set() if query is None else {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def candidates(query: Query, postings: dict[str, np.ndarray], size: int) -> np.ndarray:
    """The positions of the batch's documents that satisfy the query, in ascending order."""
    if query is None:
        return np.arange(size)
    if isinstance(query, str):
        return postings[query]
    found = [candidates(part, postings, size) for part in query[1]]
    join = np.intersect1d if query[0] == "and" else np.union1d
    out = found[0]
    for more in found[1:]:
        out = join(out, more)
    return out


class Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        self.trigrams = sorted(set().union(*(_trigrams(q) for _, _, q in self.rules)))

    def spans(self, texts: Sequence[str | None]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) in code points per text, by start and then in the rules' order."""
        lowered = [(t or "").lower() for t in texts]
        postings = {g: np.flatnonzero([g in t for t in lowered]) for g in self.trigrams}
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for at, (rule, pattern, query) in enumerate(self.rules):
            for i in candidates(query, postings, len(texts)):
                found[i] += [(m.start(), at, m.end()) for m in pattern.finditer(texts[i] or "") if rule.holds(m)]
        return [[(self.rules[at][0].kind, start, end) for start, at, end in sorted(own)] for own in found]


def secret_spans(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id and spans (kind, start, end, base) of every whole text; none for null, empty and clean texts."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
    base = {r.kind: r.base for r in rules}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            found = [[{"kind": kind, "start": start, "end": end, "base": base[kind]} for kind, start, end in own]
                     for own in scanner.spans(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,base:boolean>>")


def redact(text: str, spans: Sequence[tuple[str, int, int]], mark: str) -> str:
    """Puts ``mark`` in place of each stretch that spans cover."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_secrets(docs: DataFrame, mark: str = "[SECRET]", rules: Sequence[Rule] = RULES) -> DataFrame:
    """All rows and columns of ``docs``, with secrets in ``text`` replaced and ``n_chars`` brought up to date."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            at = batch.schema.names.index("text")
            texts = batch.column(at).to_pylist()
            spans = scanner.spans(texts)
            texts = [redact(t, own, mark) if own else t for t, own in zip(texts, spans, strict=True)]
            columns = [*batch.columns]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            if "n_chars" in batch.schema.names:
                n = batch.schema.names.index("n_chars")
                counts = [len(t) if own else old for t, own, old in
                          zip(texts, spans, batch.column(n).to_pylist(), strict=True)]
                columns[n] = pa.array(counts, batch.schema.field(n).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)
