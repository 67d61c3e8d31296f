"""Token ids of a corpus as Arrow stream files of equal-length sequences.

Each file holds the documents of one range of ``doc_id`` as one run of ids, cut into rows of a fixed
length:

``ids``      fixed-size list of unsigned integers (16 bits where the vocabulary allows it)
``mask``     fixed-size list of booleans, true for ids and false for the padding of the last row
``ends``     fixed-size list of booleans, true for the last id of each document
``doc_ids``  the ``doc_id`` of each document that ends in the row

Files are not compressed, so a trainer can map one into memory and take any row without a copy. A
table of the files, their order and their id counts lies beside them; files of failed or repeated
tasks are not in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tokens import WordEncoder

FILES_SCHEMA = "part int, path string, n_ids long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the plain path of a folder given as a path or an address."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _fixed(values: np.ndarray, length: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), length)


class _SequenceWriter:
    """Cuts a run of ids into rows and writes them in batches of equal size."""

    def __init__(self, sink: pa.NativeFile, length: int, kind: np.dtype, rows: int):
        self._length, self._rows, self._kind = length, rows, kind
        self._schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                                  ("mask", pa.list_(pa.bool_(), length)),
                                  ("ends", pa.list_(pa.bool_(), length)),
                                  ("doc_ids", pa.list_(pa.int64()))])
        self._out = pa.ipc.new_stream(sink, self._schema)
        self._ids: list[np.ndarray] = []
        self._last: list[int] = []  # places of last ids, counted from the first id not yet written
        self._docs: list[int | None] = []
        self._held = self.total = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._ids.append(ids.astype(self._kind))
        self._held += len(ids)
        self.total += len(ids)
        self._last.append(self._held - 1)
        self._docs.append(doc_id)
        if self._held >= self._length * self._rows:
            self._write(self._held // self._length)

    def close(self) -> None:
        if self._held:
            self._write(-(-self._held // self._length))
        self._out.close()

    def _write(self, rows: int) -> None:
        run = np.concatenate(self._ids)
        size = rows * self._length
        taken = min(size, len(run))
        ids, mask, ends = np.zeros(size, self._kind), np.zeros(size, bool), np.zeros(size, bool)
        ids[:taken], mask[:taken] = run[:taken], True
        last = np.array(self._last, np.int64)
        done = int(np.searchsorted(last, taken))
        ends[last[:done]] = True
        offsets = np.searchsorted(last[:done], np.arange(rows + 1) * self._length)
        docs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(self._docs[:done], pa.int64()))
        arrays = [_fixed(ids, self._length), _fixed(mask, self._length), _fixed(ends, self._length), docs]
        for first in range(0, rows, self._rows):
            self._out.write_batch(pa.record_batch([x.slice(first, self._rows) for x in arrays], schema=self._schema))
        self._ids, self._held = [run[taken:]], self._held - taken
        self._last, self._docs = (last[done:] - taken).tolist(), self._docs[done:]


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int, length: int,
                rows: int) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(tokenizer_file)
    kind = np.dtype(np.uint16 if max(encoder.size, end_id + 1) <= 1 << 16 else np.uint32)
    part = TaskContext.get().partitionId()
    system, base = open_folder(folder)
    path = f"{base.rstrip('/')}/part-{part:06d}-{uuid.uuid4().hex[:12]}.arrow"
    writer = sink = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if writer is None:
            sink = system.open_output_stream(path)
            writer = _SequenceWriter(sink, length, kind, rows)
        for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1), end_id)):
            writer.add(doc_id, ids)
    if writer is not None:
        writer.close()
        sink.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path],
                                          "n_ids": pa.array([writer.total], pa.int64())})


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = 2048,
                      rows: int = 128) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into files under ``folder``; returns the table of files.

    Documents follow each other in ascending ``doc_id`` (null first; rows that share one by text),
    each closed by ``end_id``. A null text counts as empty. Other columns are ignored. An empty
    table gives no files.
    """
    spark = docs.sparkSession
    system, base = open_folder(folder)
    system.create_dir(base, recursive=True)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    write = partial(_write_part, folder=folder, tokenizer_file=tokenizer_file, end_id=end_id, length=length, rows=rows)
    ordered.mapInArrow(write, FILES_SCHEMA).write.parquet(f"{folder.rstrip('/')}/files")
    return read_file_table(spark, folder)


def read_file_table(spark: SparkSession, folder: str) -> DataFrame:
    """The files under ``folder`` with ``start``, the number of ids in all files before each."""
    files = spark.read.schema(FILES_SCHEMA).parquet(f"{folder.rstrip('/')}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def file_documents(source: pa.NativeFile) -> Iterator[tuple[int | None, np.ndarray]]:
    """``doc_id`` and ids of each document in one file, in order, a batch in memory at a time."""
    begun: list[np.ndarray] = []
    for batch in pa.ipc.open_stream(source):
        ids = batch.column("ids").flatten().to_numpy()
        ids = ids[batch.column("mask").flatten().to_numpy(zero_copy_only=False)]
        ends = np.flatnonzero(batch.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
        first = 0
        for doc_id, end in zip(batch.column("doc_ids").flatten().to_pylist(), ends.tolist()):
            yield doc_id, np.concatenate([*begun, ids[first:end]])
            begun, first = [], end
        if first < len(ids):
            begun.append(ids[first:].copy())


def _read_parts(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, _ = open_folder(folder)
    for batch in batches:
        for row in batch.to_pylist():
            start, rows, size = row["start"], [], 0
            with system.open_input_file(row["path"]) as source:
                for doc_id, ids in file_documents(source):
                    rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start += len(ids)
                    size += len(ids)
                    if size > 1 << 20:
                        yield _document_batch(rows)
                        rows, size = [], 0
            if rows:
                yield _document_batch(rows)


def _document_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                           names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers)."""
    files = read_file_table(spark, folder)
    files = files.repartitionByRange(max(1, files.count()), "part")  # a task for each file
    return files.mapInArrow(partial(_read_parts, folder=folder), DOCUMENT_SCHEMA)
