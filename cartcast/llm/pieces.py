"""Encoding and decoding of whole texts with a SentencePiece vocabulary.

The library marks every space and merges pieces over the whole text.  Where no piece holds a
marker behind another letter, no merge can cross the start of a marked word.  So a text falls
into chunks (a word with the spaces before it), each distinct chunk is segmented once and kept
in a table, and the ids are joined back by position.  The ids are those of the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.tokens import ChunkTable, slices

MARK = "▁"
#: A word with the spaces (or markers written as such) before it, or spaces that end the text.
_CHUNKS = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+")


@lru_cache(maxsize=4)
def piece_model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class PieceTable(ChunkTable):
    """Chunks of a byte-pair SentencePiece vocabulary that leaves the text as it is."""

    def __init__(self, path: str, most_chunks: int = 1_000_000):
        from sentencepiece import sentencepiece_model_pb2

        super().__init__(most_chunks)
        self.model = piece_model(path)
        settings = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        form = settings.normalizer_spec
        if form.precompiled_charsmap or form.remove_extra_whitespaces or not form.add_dummy_prefix:
            raise ValueError("the vocabulary must leave texts as they are and mark their start")
        if settings.trainer_spec.model_type != settings.trainer_spec.BPE or any(p.type == p.USER_DEFINED for p in settings.pieces):
            raise ValueError("only byte-pair vocabularies without pieces defined by hand can be cut at markers")
        if any(MARK in p.piece.lstrip(MARK) for p in settings.pieces):
            raise ValueError("a piece crosses a marker, so words cannot be segmented on their own")
        self.mark = self.model.piece_to_id(MARK)

    def encoded(self, chunk: str) -> list[int]:
        # The library puts back the first marker itself, but not before an empty text.
        return self.model.encode(chunk[1:]) or [self.mark]

    def cut(self, text: str) -> list[str]:
        return _CHUNKS.findall(f" {text}") if text else []


@lru_cache(maxsize=1)
def shared_pieces(path: str) -> PieceTable:
    """One table per worker process: later tasks find the chunks that earlier ones have segmented."""
    return PieceTable(path)


def encoded(docs: DataFrame, model: str, ends: bool = True) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit) of every whole text.

    With ``ends``, the vocabulary's begin and end ids enclose each text's.  Null texts count as
    empty and have no other ids; repeated rows are each encoded; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_pieces(model)
        begin, end = (np.array([i] if ends else [], "<u4").tobytes() for i in (table.model.bos_id(), table.model.eos_id()))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, stop in slices(texts, 1_000_000):
                ids, stops = table.encode(texts[first:stop])
                ids, starts = ids.astype("<u4"), np.concatenate([[0], stops[:-1]])
                raw = [begin + ids[a:b].tobytes() + end for a, b in zip(starts, stops, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, stop - first), pa.array(stops - starts + 2 * ends), pa.array(raw, pa.binary())],
                    names=["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, ids binary")


def decoded(rows: DataFrame, model: str) -> DataFrame:
    """Adds ``text``, as the library decodes it, to rows with ``ids`` as :func:`encoded` writes them (null: null)."""
    fields = rows.drop("text").select("*", F.lit("").alias("text")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_model(model)
        for batch in batches:
            ids = batch.column("ids")
            for first in range(0, len(ids), 500):
                own = [i.as_py() for i in ids.slice(first, 500)]
                texts = library.decode([np.frombuffer(i or b"", "<u4").tolist() for i in own])
                part = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([None if i is None else t for i, t in zip(own, texts, strict=True)], pa.string())],
                    names=[*part.schema.names, "text"])

    return rows.drop("text").mapInArrow(decode, fields)
