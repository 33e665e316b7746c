"""Personal data in texts: e-mail, IP, payment-card and phone numbers.

Strict patterns find base spans, which always count.  Looser patterns propose further spans:
an address spelled out with "[at]" and "[dot]", a phone number without its plus sign, a
shorter card number, and numbers inside a strict match that failed because it ran on into the
next number.  Labelers that know shapes, checksums, word lists or the words around vote on
every candidate or abstain.  Expectation-maximisation over the histogram of votes estimates
how reliable each labeler is and how likely each candidate is personal data, and these
probabilities train the final classifier of spans.  The histograms have a fixed number of
possible cells, so nothing that grows with the corpus reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Every number of interest lies in one such stretch.
_NUMBERS = re.compile(r"[0-9+][\x20().0-9+-]{6,}")
# A match never starts inside a run of digits, so the look-behind only saves futile starts.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_SPELLED_AT = re.compile(r"[\[(]\x20?at\x20?[\])]", re.IGNORECASE | re.ASCII)
_SPELLED_LOCAL = re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?\Z")
_SPELLED_DOMAIN = re.compile(r"\x20?[A-Za-z0-9-]{1,63}(\x20?([\[(]\x20?dot\x20?[\])]|\.)\x20?[A-Za-z0-9-]{1,63}){1,5}",
                             re.IGNORECASE | re.ASCII)
_PLAIN_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,5}(?![0-9.-])")

#: Words that announce each kind in English, French, German and Spanish.
ANNOUNCING = {
    "email": ("mail", "contact", "courriel", "kontakt", "correo", "write to", "reply to", "reach me", "schreib", "escrib"),
    "ip": ("ip", "host", "server", "address", "adresse", "serveur", "servidor", "client", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "carte", "karte", "tarjeta", "credit", "debit", "expires", "cvv"),
    "phone": ("phone", "tel", "call", "fax", "mobile", "cell", "rufen", "appel", "llam", "móvil", "portable", "handy", "whatsapp"),
}
#: Words that announce other numbers.
MISLEADING = ("version", "isbn", "order no", "invoice", "serial", "part no", "chapter", "section", "tracking", "page", "figure", "build")
#: Common endings of mail domains: general ones, then countries.
DOMAIN_ENDINGS = ("com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "io", "dev", "app", "co", "me", "name",
                  "at", "au", "be", "br", "ca", "ch", "cn", "cz", "de", "dk", "es", "eu", "fi", "fr", "gr", "hu", "ie", "in",
                  "it", "jp", "kr", "mx", "nl", "no", "nz", "pl", "pt", "ro", "ru", "se", "tr", "ua", "uk", "us", "za")
#: First digits of the large payment-card networks, as ranges.
CARD_STARTS = (("2221", "2720"), ("34", "34"), ("3528", "3589"), ("36", "37"), ("4", "4"), ("51", "55"), ("6011", "6011"),
               ("62", "62"), ("644", "659"))
#: Country code of a phone number -> how many digits it has with that code.
PHONE_DIGITS = {"1": (11,), "31": (11,), "32": (10, 11), "33": (11,), "34": (11,), "39": (11, 12), "41": (11,), "43": (11, 12, 13),
                "44": (12,), "49": (11, 12, 13), "52": (12,), "54": (12, 13), "55": (12, 13), "61": (11,), "81": (11, 12), "91": (12,)}

LABELERS = ("shape", "checksum", "gazetteer", "context before", "context after")
#: How often each labeler is taken to be right before the votes are counted.
FIRST_GUESS = (0.8, 0.95, 0.7, 0.7, 0.7)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Around each @ in turn: the same matches as the whole pattern, in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind's number, start, end) of every strict match: leftmost, not overlapping within a kind."""
    found = [(0, *span) for span in _emails(text)]
    for run in _NUMBERS.finditer(text):
        low, high = run.span()
        for m in _IP.finditer(text, low, high):
            if all(len(own := p.lstrip("0") or "0") <= 3 and int(own) <= 255 for p in m[0].split(".")):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text, low, high):
            if m.end() - m.start() >= 16 and 16 <= len(own := _digits(m[0])) <= 19 and luhn(own):
                found.append((2, *m.span()))
        for m in _PHONE.finditer(text, low, high):
            if 8 <= len(_digits(m[0])) <= 15:
                found.append((3, *m.span()))
    return sorted(found)


def loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    for m in _SPELLED_AT.finditer(text):
        local = _SPELLED_LOCAL.search(text[max(0, m.start() - 65):m.start()])
        domain = _SPELLED_DOMAIN.match(text, m.end())
        if local and domain:
            yield 0, m.start() - len(local[0]), domain.end()
    for run in _NUMBERS.finditer(text):
        for m in _CARD.finditer(text, *run.span()):
            count = len(_digits(m[0]))
            if count >= 13 and not (16 <= count <= 19 and luhn(_digits(m[0]))):
                yield from ((2, *span) for span in _inner_cards(text, *m.span()))
        for m in _PHONE.finditer(text, *run.span()):
            if len(_digits(m[0])) > 15:
                yield from ((3, *span) for span in _inner_phone(text, *m.span()))
    for m in _PLAIN_PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 12:
            yield 3, *m.span()


def _inner_cards(text: str, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Numbers of 13 to 19 digits made of whole digit groups: those with a right checksum, else the first ones."""
    groups = [(m.start(), m.end()) for m in _DIGITS.finditer(text, start, stop)]
    at = 0
    while at < len(groups):
        found, digits = [], ""
        for k in range(at, len(groups)):
            digits += text[slice(*groups[k])]
            if len(digits) > 19:
                break
            if len(digits) >= 13:
                found.append((not luhn(digits), k))
        if not found:
            at += 1
            continue
        failed, last = min(found)
        low, high = groups[at][0], groups[last][1]
        if not (text[low - 1:low].isalnum() or text[high:high + 1].isalnum()):  # else a piece of a longer code
            yield low, high
        at = last + 1


def _inner_phone(text: str, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """The start of a number that runs on into others: as long as its country's numbers, or up to the last space."""
    ends, digits = [], 0
    for m in _DIGITS.finditer(text, start, stop):
        digits += m.end() - m.start()
        if 8 <= digits <= 15:
            ends.append((m.end(), _planned(_digits(text[start:m.end()])), text[m.end():m.end() + 1] in " )"))
    for wanted in (1, 2):
        fitting = [end[0] for end in ends if end[wanted]]
        if fitting:
            yield start, fitting[-1]
            return


def _planned(digits: str) -> bool:
    return any(len(digits) in PHONE_DIGITS.get(digits[:n], ()) for n in (1, 2))


def _votes(text: str, kind: int, start: int, end: int, strict: bool) -> tuple[int, ...]:
    """One vote per labeler: 1 personal data, -1 not, 0 no opinion."""
    name, span = KINDS[kind], text[start:end]
    before, after = text[max(0, start - 30):start].lower(), text[end:end + 30].lower()
    digits = _digits(span)
    if name == "card":
        known = 1 if any(low <= digits[:len(low)] <= high for low, high in CARD_STARTS) else -1
    elif name == "phone":
        known = (1 if _planned(digits) else 0) if span[0] == "+" else 0
    elif name == "email":
        known = 1 if re.split(r"[^A-Za-z0-9]+", span.lower().rstrip(")] "))[-1] in DOMAIN_ENDINGS else -1
    else:
        known = 1 if len(set(span.split("."))) > 1 else -1
    shaped = 1 if strict or span[0] == "+" else 0 if name != "phone" or span[0] == "(" else -1
    around = [1 if any(w in words for w in ANNOUNCING[name]) else -1 if any(w in words for w in MISLEADING) else 0
              for words in (before, after)]
    return shaped, (1 if luhn(digits) else -1) if name == "card" else 0, known, *around


def _features(text: str, kind: int, start: int, end: int, votes: tuple[int, ...]) -> int:
    """Bits that describe a span: its kind, how it is written and what stands next to it."""
    span, left, right = text[start:end], text[start - 1:start], text[end:end + 1]
    bits = [*(kind == k for k in range(len(KINDS))), votes[0] > 0, votes[0] < 0, votes[1] < 0, votes[2] > 0, votes[2] < 0,
            max(votes[3:]) > 0, min(votes[3:]) < 0,
            left.isalnum(), right.isalnum(), " " in span, len(_digits(span)) > 9]
    return sum(1 << i for i, bit in enumerate(bits) if bit)


FEATURES = 15


def estimated(votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct (kind, votes) cells.

    Returns each cell's probability of being personal data and, by kind, each labeler's
    reliability: how often its votes agree with the truth.
    """
    reliability, prior = np.tile(FIRST_GUESS, (len(KINDS), 1)), np.full(len(KINDS), 0.5)
    for _ in range(rounds):
        odds = np.log(reliability / (1 - reliability))
        chance = 1 / (1 + np.exp(-((votes * odds[kinds]).sum(1) + np.log(prior / (1 - prior))[kinds])))
        chance[votes[:, LABELERS.index("checksum")] < 0] = 0  # by definition, which anchors the other estimates
        weight = (votes != 0) * counts[:, None]
        agree = np.where(votes > 0, chance[:, None], 1 - chance[:, None]) * weight
        for k in range(len(KINDS)):
            own = kinds == k
            # Ten imagined votes keep a labeler that says little near its start.
            reliability[k] = np.clip((agree[own].sum(0) + 10 * np.array(FIRST_GUESS)) / (weight[own].sum(0) + 10), 0.5, 0.99)
            prior[k] = np.clip(((chance * counts)[own].sum() + 1) / (counts[own].sum() + 2), 0.05, 0.95)
    return chance, reliability


def fitted(features: np.ndarray, chances: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Logistic regression of the estimated chances on the feature bits, by gradient steps over the cells."""
    x = np.concatenate([(features[:, None] >> np.arange(FEATURES)) & 1, np.ones((len(features), 1))], axis=1).astype(float)
    share, weights = np.sqrt(counts) / np.sqrt(counts).sum(), np.zeros(FEATURES + 1)
    for _ in range(rounds):
        slope = x.T @ (share * (1 / (1 + np.exp(-x @ weights)) - chances)) + 1e-4 * weights
        weights -= 2.0 * slope
    return weights


SPANS = "array<struct<kind:int,start:bigint,end:bigint,base:boolean,votes:array<int>,features:int>>"


def _candidates(docs: DataFrame) -> DataFrame:
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_()),
                               ("votes", pa.list_(pa.int32())), ("features", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(1):
                text, own = value.as_py() or "", []
                strict = base_spans(text)
                loose: list[tuple[int, int, int]] = []
                for new in loose_spans(text):
                    if not any(new[1] < other[2] and other[1] < new[2] for other in (*strict, *loose)):
                        loose.append(new)
                for base, spans in ((True, strict), (False, loose)):
                    for kind, start, end in spans:
                        votes = _votes(text, kind, start, end, base)
                        own.append({"kind": kind, "start": start, "end": end, "base": base, "votes": votes,
                                    "features": _features(text, kind, start, end, votes)})
                found.append(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id bigint, spans {SPANS}")


def _accepted(span: Column, weights: np.ndarray) -> Column:
    total = F.lit(float(weights[-1]))
    for i, weight in enumerate(weights[:-1]):
        total = total + F.when(F.getbit(span["features"], F.lit(i)) == 1, float(weight)).otherwise(0.0)
    return span["base"] | (total > 0)


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every whole text, ordered by kind (as in KINDS) and start.

    A span has kind (its name), start, end (code points, end exclusive) and base (found by a
    strict pattern).  Null and empty texts have none; repeated rows are each reported.
    """
    found = stored(_candidates(docs), "personal-data")
    cells = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.features").count().collect()
    weights = np.append(np.zeros(FEATURES), -1.0)
    if cells:
        kinds, counts = np.array([c.kind for c in cells]), np.array([c["count"] for c in cells], float)
        chances, _ = estimated(np.array([c.votes for c in cells]), kinds, counts)
        weights = fitted(np.array([c.features for c in cells]), chances, counts)
    kept = F.array_sort(F.filter("spans", lambda s: _accepted(s, weights)))
    named = F.transform(kept, lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"),
        s["end"].alias("end"), s["base"].alias("base")))
    return found.select("doc_id", named.alias("spans"))
