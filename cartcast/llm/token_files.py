"""Token ids in flat binary files that a training job can memory-map.

A folder holds, for each run of documents in ascending doc_id order, ``NAME.ids`` (unsigned
16-bit ids, 32-bit for vocabularies above 65,536, little-endian, nothing between documents),
``NAME.offsets`` (unsigned 64-bit: where each document's ids begin in the file, then the
file's total) and ``NAME.docs`` (signed 64-bit doc_ids, the smallest value for null).  The
Parquet table ``files`` lists the runs with ``token_base`` and ``doc_base``: how many ids and
documents all earlier files hold, by a prefix sum over the runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.llm.tokens import shared_encoder, slices

NO_ID = -(1 << 63)
FILES = "name string, first_doc_id bigint, docs bigint, tokens bigint, id_bytes int"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_bytes: int = 2) -> DataFrame:
    """Encodes every whole text of ``docs`` (doc_id, text) into ``folder`` and returns the file list.

    The folder must be one that all executors reach.  Each task attempt writes files under a
    new name and only finished tasks get into the list, so a repeated task leaves no doubles.
    A null or empty text is its end id alone.  Null doc_ids come first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = shared_encoder(tokenizer, end_id), uuid.uuid4().hex
        lengths, ids_of = [], []
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or store.open_output_stream(f"{root}/{name}.ids")
            ids_of.append(batch.column(0).fill_null(NO_ID).to_numpy().astype("<i8"))
            texts = batch.column(1).to_pylist()
            for first, stop in slices(texts):
                ids, own = encoder.encode(texts[first:stop])
                if ids.max(initial=0) >= 1 << 8 * id_bytes:
                    raise ValueError(f"an id does not fit into {id_bytes} bytes")
                out.write(ids.astype(f"<u{id_bytes}").tobytes())
                lengths.append(own)
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<u8")
        doc_ids = np.concatenate(ids_of)
        for kind, values in (("offsets", offsets), ("docs", doc_ids)):
            with store.open_output_stream(f"{root}/{name}.{kind}") as f:
                f.write(values.tobytes())
        row = {"name": name, "first_doc_id": int(doc_ids[0]), "docs": len(doc_ids), "tokens": int(offsets[-1]),
               "id_bytes": id_bytes}
        yield pa.RecordBatch.from_pylist([row], pa.schema(
            [("name", pa.string()), ("first_doc_id", pa.int64()), ("docs", pa.int64()), ("tokens", pa.int64()),
             ("id_bytes", pa.int32())]))

    spark = docs.sparkSession
    # The small list of runs is stored before the bases are summed: the writing happens once.
    runs = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, FILES))
    runs.write.parquet(f"{folder}/runs")
    earlier = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    based = spark.read.schema(FILES).parquet(f"{folder}/runs").withColumns({
        "token_base": F.coalesce(F.sum("tokens").over(earlier), F.lit(0)),
        "doc_base": F.coalesce(F.sum("docs").over(earlier), F.lit(0))})
    based.write.parquet(f"{folder}/files")
    return file_list(spark, folder)


def file_list(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{FILES}, token_base bigint, doc_base bigint").parquet(f"{folder}/files")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The file's numbers: memory-mapped on a mounted path, read whole from other stores."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if store.get_file_info(path).size else np.zeros(0, kind)
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document from the files: doc_id, start (ids of all documents before it), n_tokens, ids (32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{root}/{row['name']}"
                ids = _mapped(store, f"{path}.ids", f"<u{row['id_bytes']}")
                offsets = _mapped(store, f"{path}.offsets", "<u8").astype(np.int64)
                doc_ids = _mapped(store, f"{path}.docs", "<i8")
                for at in range(0, len(doc_ids), 2000):
                    own = doc_ids[at:at + 2000]
                    cuts = offsets[at:at + len(own) + 1]
                    raw = [ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == NO_ID), pa.array(cuts[:-1] + row["token_base"]),
                         pa.array(np.diff(cuts)), pa.array(raw, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    files = file_list(spark, folder)
    # The list is tiny, so Spark would merge its partitions into one task that reads all files.
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
