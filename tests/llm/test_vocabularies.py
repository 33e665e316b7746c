"""SentencePiece ids and token alignment against the libraries and plain counting.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from cartcast.llm import alignment, pieces
from cartcast.llm.tables import stored

SCHEMA = "doc_id long, text string, ids string, n_tokens string, row int, pair int"
BITS = ["a", "Bc", " ", "  ", "\n", "'s", "12", "é", "́", "\t", "!", "<s>", "<|endoftext|>", "日", "\x85", "\x00", "😀", "▁", "▁▁ ",
        "the", " of", "ing", " " * 9]
ODD = [None, "", " ", "   ", "▁", "word " * 30_000, "é" * 9000, "1" * 60_000, "the end"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    """Odd, mixed and repeated texts, with columns named like the operators' own."""
    random.seed(1)
    texts = ODD + ["".join(random.choices(BITS, k=random.randint(0, 12))) for _ in range(1500)]
    rows = [(i, t, "x", "x", 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8]], SCHEMA).repartition(4)


def test_pieces_are_those_of_the_library_and_decode_alike(docs, paths):
    library = pieces.piece_model(paths[1])
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = pieces.decoded(pieces.encoded(docs, paths[1]), paths[1]).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        want = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want), texts[r.doc_id]
        assert r.text == library.decode(want)
    assert pieces.decoded(pieces.encoded(docs.limit(0), paths[1]), paths[1]).count() == 0


def test_a_full_table_starts_anew_without_changing_ids(paths):
    small, library = pieces.PieceTable(paths[1], most_chunks=3), pieces.piece_model(paths[1])
    for text in ("one two three four", "five six", "one two  three"):
        assert small.encode([text])[0].tolist() == library.encode(text)


def _plain(text, words, library, letters):
    """Token counts, groups and links of one text by comparing all token pairs."""
    if not text:
        return 0, 0, 0, "", []
    a, b = words.encode(f" {text}", add_special_tokens=False), library.encode(text)
    ours = [bytes(letters[c] for c in t) for t in a.tokens]
    theirs = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
              else library.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(ours) == b"".join(theirs) == f" {text}".encode():
        return 0, 0, 0, "", []
    ends = [np.cumsum([0, *map(len, tokens)]).tolist() for tokens in (ours, theirs)]
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0][1:]) & set(ends[1][1:])):
        to_i, to_j = ends[0].index(end), ends[1].index(end)
        groups.append(",".join(map(str, a.ids[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
        i, j = to_i, to_j
    links = [(a.ids[p], b[q]) for p in range(len(a.ids)) for q in range(len(b))
             if max(ends[0][p], ends[1][q]) < min(ends[0][p + 1], ends[1][q + 1])]
    return len(a.ids), len(b), len(groups), ";".join(groups), links


@pytest.mark.parametrize("most_known", [1_000_000, 40, 0])
def test_alignment_and_counts_match_comparing_all_tokens(spark, docs, paths, most_known):
    from tokenizers import Tokenizer

    words, library = Tokenizer.from_file(paths[0]), pieces.piece_model(paths[1])
    words.encode_special_tokens = True
    letters = {letter: byte for byte, letter in alignment.WordTable(paths[0]).letters.items()}
    short = docs.where("text is null or length(text) < 1000")
    want = [(r.doc_id, _plain(r.text, words, library, letters)) for r in short.collect()]
    counts = Counter(link for _, (*_, links) in want for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = stored(alignment.aligned(short, *paths), "alignment-test")
    found = alignment.judged(rows, *paths, most_known=most_known)
    assert sorted(map(tuple, found.select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect())) == sorted(
        (doc_id, n_a, n_b, n_groups, groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        for doc_id, (n_a, n_b, n_groups, groups, links) in want)


def test_very_long_texts_and_empty_tables_align(docs, paths):
    found = {r.doc_id: r for r in alignment.aligned(docs, *paths).where("doc_id < 9").collect()}
    assert [found[i].n_a > 0 for i in range(9)] == [False, False, True, True, False, True, True, True, True]
    assert alignment.judged(stored(alignment.aligned(docs.limit(0), *paths), "alignment-test"), *paths).count() == 0


def test_places_are_those_of_a_search_from_the_start():
    random.seed(2)
    for _ in range(500):
        long = sorted(random.sample(range(200), random.randint(1, 90)))
        short = sorted({*random.sample(range(long[-1] + 1), random.randint(0, min(20, long[-1]))), long[-1]})
        assert alignment.places(short, long) == [sum(x < end for x in long) for end in short]
