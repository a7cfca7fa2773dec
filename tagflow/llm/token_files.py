"""Flat files of token ids with document offsets, for memory-mapped reading.

A corpus is a folder with three files for each part: ``.ids`` (unsigned
integers of 16 bits, or 32 for a large vocabulary, all documents in a row), ``.offsets`` (unsigned 64-bit, where each
document starts in the part, and the end) and ``.docs`` (signed 64-bit
document ids; the smallest value stands for null).  All are little-endian.
The table ``parts`` lists them with the ids and documents before each part."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.llm.common import read, stage
from tagflow.llm.tokens import ids_of, shared_encoder, vocabulary
from tagflow.session import work_dir

END_ID = 1
NO_ID = np.iinfo(np.int64).min
_PART = "part long, docs long, tokens long, width long"
_DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int = END_ID, spaced: bool = False) -> DataFrame:
    """Tokenize all documents in the order of doc_id and write their files.

    Returns the table of parts: part, docs, tokens, width (bytes of an id),
    first_doc, first_token.
    Each document ends with ``end_id``; a null text has only that.  A task
    writes under a name of its own and renames at the end, so a repeated task
    replaces its files.  Documents with equal ids keep rows of their own."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder, end = shared_encoder(path, spaced), np.array([end_id], "<u4").tobytes()
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        names = [f"{root}/part-{part:06d}.{kind}" for kind in ("ids", "offsets", "docs")]
        own = [f"{n}.{uuid.uuid4().hex}" for n in names]
        store.create_dir(root, recursive=True)
        n_docs = n_ids = 0
        with store.open_output_stream(own[0]) as ids, store.open_output_stream(own[1]) as offsets, \
                store.open_output_stream(own[2]) as keys:
            for batch in batches:
                starts = []
                for text in batch.column("text"):
                    data = encoder.encode(text.as_py()) + end
                    ids.write(data if width == 4 else ids_of(data).astype("<u2").tobytes())
                    starts.append(n_ids)
                    n_ids += len(data) // 4
                offsets.write(np.array(starts, "<u8").tobytes())
                keys.write(batch.column("doc_id").fill_null(int(NO_ID)).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_docs += len(starts)
            offsets.write(np.array([n_ids], "<u8").tobytes())
        for a, b in zip(own, names):
            store.move(a, b)
        yield pa.RecordBatch.from_pydict({"part": [part], "docs": [n_docs], "tokens": [n_ids], "width": [width]},
                                         pa.schema([(c, pa.int64()) for c in ("part", "docs", "tokens", "width")]))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = stage(ordered.mapInArrow(write, _PART), "parts")
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stage(parts.select("*", F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("first_doc"),
                              F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token")), "parts")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The file as an array: memory-mapped where the store is a mounted folder."""
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as f:
            return np.frombuffer(f.read_buffer(), kind)
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), kind)


def read_token_files(parts: DataFrame, folder: str, rows: int = 10_000) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it in the whole
    corpus), n_tokens and the unsigned crc32 of its ids as 32-bit integers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            ids, offsets, keys = (_mapped(store, f"{root}/part-{row['part']:06d}.{kind}", t)
                                  for kind, t in (("ids", f"<u{row['width']}"), ("offsets", "<u8"), ("docs", "<i8")))
            for i in range(0, len(keys), rows):
                at, end = offsets[i:i + rows + 1].astype("int64"), min(i + rows, len(keys))
                crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at[:end - i], at[1:end - i + 1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[i:end], mask=keys[i:end] == NO_ID), pa.array(at[:end - i] + row["first_token"]),
                     pa.array(np.diff(at)), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = parts.where("docs > 0").repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(scan, _DOCUMENT)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read every document back."""
    folder = work_dir(spark, "token-files")
    parts = write_token_files(read(spark, root, "documents"), folder, vocabulary("word_bpe_49k.json"))
    return read_token_files(parts, folder)
