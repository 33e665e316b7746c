"""Exact encoding of many texts with a published ``tokenizers`` vocabulary.

The library cuts a text into words before it merges byte pairs, and most words of a corpus
repeat.  So each task cuts the texts itself, lets the library's model encode each word once,
and looks the ids up afterwards.  The vocabulary's added tokens, such as ``<|endoftext|>``, have
one id wherever they stand in a text, and the parts between them are encoded on their own.  The
ids are those of ``Tokenizer.encode`` without the tokens that it puts around a text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: How byte-level vocabularies cut a text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What the classes of such a pattern hold in a text of ASCII and the usual accented Latin letters.
LATIN = {r"\p{L}": "A-Za-zÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9", r"\s": r"\t-\r\x20"}
_OTHER = re.compile(r"[^\x00-\x1b\x20-\x7fÀ-ÖØ-öø-ÿ]")


def _latin(pattern: str) -> re.Pattern:
    """The pattern for texts without other letters, which the standard library searches faster."""
    pattern = pattern.replace(r"(?!\S)", r"(?![^\s])").replace(r"\s+", r"[\s]+")
    for general, own in LATIN.items():
        pattern = pattern.replace(general, own)
    return re.compile(pattern)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it is visible."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ChunkTable(dict):
    """Chunk of text -> row number; an unknown chunk is encoded when it is first asked for.

    ``most_chunks`` bounds the memory: a table with more chunks, or with very long ones, starts anew.
    """

    def __init__(self, most_chunks: int = 1_000_000):
        super().__init__()
        self.most_chunks = most_chunks
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.letters_held = 0
        self.new: list[list[int]] = []
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encoded(self, chunk: str) -> list[int]:
        raise NotImplementedError

    def cut(self, text: str) -> list[str | int]:
        """The text's chunks; a number stands for itself as an id."""
        raise NotImplementedError

    def __missing__(self, chunk: str | int) -> int:
        if isinstance(chunk, int):
            self.new.append([chunk])
        else:
            self.new.append(self.encoded(chunk))
            self.letters_held += len(chunk)
        self[chunk] = row = len(self)
        return row

    def rows(self, chunks: list[str | int]) -> np.ndarray:
        """The chunks' row numbers; ``starts``, ``lengths`` and ``ids`` then cover all of them."""
        rows = np.fromiter(map(self.__getitem__, chunks), np.int64, len(chunks))
        if self.new:
            lengths = np.fromiter(map(len, self.new), np.int64, len(self.new))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, np.array([i for own in self.new for i in own], np.uint32)])
            self.new = []
        return rows

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids stop."""
        if len(self) > self.most_chunks or self.letters_held > 50 * self.most_chunks:
            self.forget()
        chunks: list[str | int] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = self.cut(text or "")
            counts[i] = len(own)
            chunks += own
        rows = self.rows(chunks)
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        shift = self.starts[rows] - (ends - lengths)
        ids = self.ids[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]
        return ids, np.concatenate([[0], ends])[np.cumsum(counts)]


class WordTable(ChunkTable):
    """Words of a ``tokenizers`` vocabulary.

    An added token is looked up by its id, so that no word of the same letters is taken for it.
    With ``added=False`` the strings of added tokens are ordinary text.
    """

    def __init__(self, path: str, added: bool = True, most_chunks: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__(most_chunks)
        whole = Tokenizer.from_file(path)
        self.model, self.normalizer, self.cutter = whole.model, whole.normalizer, whole.pre_tokenizer
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        cut = settings["pre_tokenizer"]
        split = [s["pattern"]["Regex"] for s in cut.get("pretokenizers", []) if s["type"] == "Split"]
        self.latin_words = _latin(split[0] if split else BYTE_LEVEL_WORDS)
        self.letters = _byte_letters()
        own = settings["added_tokens"] if added else []
        if any(t[rule] for t in own for rule in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens must be matched as they stand, without further rules")
        self.added = {t["content"]: t["id"] for t in own}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_tokens = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if own else None

    def encoded(self, chunk: str) -> list[int]:
        plain = chunk.removeprefix(" ")
        if plain.isascii() and plain.isalpha():
            letters = chunk.replace(" ", self.letters[0x20])
        else:
            letters = chunk.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.model.tokenize(letters)]

    def cut(self, text: str) -> list[str | int]:
        """The text's words, and the ids of the added tokens in it."""
        if not any(token in text for token in self.added):
            return self.cut_plain(text)
        parts = self.added_tokens.split(text)  # every second part is an added token
        return [word for i, part in enumerate(parts) for word in ([self.added[part]] if i % 2 else self.cut_plain(part))]

    def cut_plain(self, text: str) -> list[str]:
        if _OTHER.search(text):  # the library knows which letters its Unicode version has
            text = self.normalizer.normalize_str(text) if self.normalizer else text
            return [text[a:b] for _, (a, b) in self.cutter.pre_tokenize_str(text)]
        return self.latin_words.findall(text.lower() if self.normalizer else text)


class TextEncoder:
    """Encodes texts with an end id after each; ``most_words`` bounds the word table's memory.

    Each worker process keeps its table beside whatever else its executor holds.  600,000 words take
    about 130 MB, and Python doubles the table soon after.
    """

    def __init__(self, path: str, end_id: int, most_words: int = 600_000):
        self.table = WordTable(path, most_chunks=most_words)
        self.end_id = end_id

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, the end id after each text, and each text's number of ids with it."""
        ids, stops = self.table.encode(texts)
        return np.insert(ids, stops, np.uint32(self.end_id)), np.diff(stops, prepend=0) + 1


@lru_cache(maxsize=2)
def shared_encoder(path: str, end_id: int) -> TextEncoder:
    """One encoder per worker process: later tasks find the words that earlier ones have learned."""
    return TextEncoder(path, end_id)


def slices(texts: Sequence[str | None], most_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Cuts a batch into runs of about ``most_chars`` characters, so that memory follows one run."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= most_chars:
            yield first, i + 1
            first, held = i + 1, 0
    if first < len(texts):
        yield first, len(texts)
