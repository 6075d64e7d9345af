"""Token ids in Arrow files of equal-length sequences.

A shard holds the ids of consecutive documents as one stream, cut into rows of a
fixed-size list, so row ``i`` of the memory-mapped file is a slice of its buffer.
Columns of a shard:

``input_ids``  fixed-size list of uint16, or of uint32 for a larger vocabulary
``mask``       fixed-size list of bool, false for the padding of the shard's last row
``ends``       fixed-size list of bool, true at the last token of a document
``doc_ids``    the documents that end in the row, in order

A manifest table lists the shards in order. A task that is run again writes a
file of another name, and the manifest names only the files of finished tasks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.llm.storage import table
from reportkit.llm.tokens import encoded_rows, tokenizer_file
from reportkit.operators.reuse import scratch_path

SEQUENCE = 2048
ROWS_IN_BATCH = 128


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI; Hadoop writes ``file:/x`` for ``file:///x``."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


class ShardWriter:
    """Streams documents into one Arrow file, a batch of full rows at a time."""

    def __init__(self, sink: pa.NativeFile, kind: pa.DataType, sequence: int):
        self._kind, self._sequence = kind, sequence
        row = {"input_ids": pa.list_(kind, sequence), "mask": pa.list_(pa.bool_(), sequence),
               "ends": pa.list_(pa.bool_(), sequence), "doc_ids": pa.list_(pa.int64())}
        self._schema = pa.schema(row)
        self._file = pa.ipc.new_file(sink, self._schema)
        self._stream: list[np.ndarray] = []
        self._held, self._ends, self._doc_ids = 0, [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._stream.append(ids)
        self._held += len(ids)
        self._ends.append(self._held - 1)
        self._doc_ids.append(doc_id)
        if self._held >= ROWS_IN_BATCH * self._sequence:
            self._write(self._held // self._sequence * self._sequence)

    def close(self) -> None:
        if self._held:
            self._write(-(-self._held // self._sequence) * self._sequence)
        self._file.close()

    def _write(self, size: int) -> None:
        """Write ``size`` tokens, padded where fewer are held, and keep the rest."""
        stream = np.concatenate(self._stream)
        ids, ends = np.zeros(size, stream.dtype), np.array(self._ends)
        ids[: len(stream)] = stream[:size]
        done = int(np.searchsorted(ends, size))
        last = np.zeros(size, dtype=bool)
        last[ends[:done]] = True
        rows = np.searchsorted(ends[:done], np.arange(0, size + 1, self._sequence))
        fixed = (pa.array(ids).cast(self._kind), pa.array(np.arange(size) < len(stream)), pa.array(last))
        self._file.write_batch(pa.record_batch(
            [*(pa.FixedSizeListArray.from_arrays(x, self._sequence) for x in fixed),
             pa.ListArray.from_arrays(rows.astype(np.int32), pa.array(self._doc_ids[:done], pa.int64()))],
            schema=self._schema))
        self._stream, self._held = [stream[size:]], max(0, len(stream) - size)
        self._ends, self._doc_ids = list(ends[done:] - size), self._doc_ids[done:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      sequence: int = SEQUENCE) -> DataFrame:
    """Encode whole texts in ascending ``doc_id`` order into shards; return the stored manifest.

    A null text counts as empty; rows that repeat an id are ordered by text. Null ids come first.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, writer, documents, tokens = TaskContext.get().partitionId(), None, 0, 0
        system, base = _file_system(folder)
        path = f"{base}/tokens-{shard:06d}-{uuid.uuid4().hex}.arrow"
        for doc_id, ids in encoded_rows(batches, tokenizer, end_id):
            if writer is None:
                system.create_dir(base, recursive=True)
                sink = system.open_output_stream(path)
                writer = ShardWriter(sink, _id_type(tokenizer), sequence)
            writer.add(doc_id, ids)
            documents, tokens = documents + 1, tokens + len(ids)
        if writer:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [path.rpartition("/")[2]],
                                              "documents": [documents], "tokens": [tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = ordered.mapInArrow(write, "shard long, file string, documents long, tokens long")
    manifest.write.parquet(f"{folder}/manifest.parquet")
    return docs.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest.parquet")


def _id_type(tokenizer: str) -> pa.DataType:
    from tokenizers import Tokenizer

    return pa.uint16() if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else pa.uint32()


def read_documents(folder: str, file: str) -> Iterator[tuple[int | None, int, int, int]]:
    """Id, start in the shard, length and checksum of the ids of each document of a shard."""
    system, base = _file_system(folder)
    path = f"{base}/{file}"
    source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
    start = at = crc = 0
    with source, pa.ipc.open_file(source) as shard:
        for k in range(shard.num_record_batches):
            batch = shard.get_batch(k)
            ids = batch.column("input_ids").flatten().to_numpy().astype("<u4")
            ends = np.flatnonzero(batch.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
            held, begin = memoryview(ids).cast("B"), 0
            for doc_id, end in zip(batch.column("doc_ids").flatten().to_pylist(), ends.tolist(), strict=True):
                crc = zlib.crc32(held[4 * begin:4 * end], crc)
                yield doc_id, start, at + end - start, crc
                start, begin, crc = at + end, end, 0
            crc = zlib.crc32(held[4 * begin:], crc)
            at += len(ids)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document of the shards: its id, its place in the whole stream, length and checksum."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                documents = list(read_documents(folder, row["file"]))
                for at in range(0, len(documents), 10_000):
                    doc_id, start, length, crc = zip(*documents[at:at + 10_000], strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_id, pa.int64()), pa.array([row["before"] + s for s in start], pa.int64()),
                         pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    shards = max(1, manifest.count())  # one row each: without a number they would share one task
    return placed.repartitionByRange(shards, "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents table as token files and list what the files hold."""
    target = scratch_path(spark, "token-files")
    manifest = write_token_files(table(spark, folder, "documents"), target,
                                 tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(manifest, target)
