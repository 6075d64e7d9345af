"""Packing of documents into training sequences of a fixed capacity.

Best-fit decreasing puts each piece, longest first, into the open sequence with
the least room that still holds it. Pieces of one length are interchangeable,
so the assignment is computed on the histogram of lengths: at most ``capacity``
rows reach the driver whatever the corpus holds. It yields runs ("ranks a to b of
length n fill sequences from s on"), and each piece finds its place from its rank
among the pieces of its length. The result is that of one best-fit pass over
the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.llm.storage import shuffle_width, table
from reportkit.llm.tokens import encoded_rows, tokenizer_file
from reportkit.operators.reuse import stored

CAPACITY = 2048
RANK_BITS = 44


class RoomTree:
    """Segment tree over remaining capacities: the smallest one in use that is at least ``n``."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = [0] * (2 * self.size)

    def add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.used[node] += change
            node >>= 1

    def tightest(self, n: int) -> int | None:
        node = n + self.size
        if self.used[node]:
            return n
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node + (0 if self.used[2 * node] else 1)
                return node - self.size
            node >>= 1
        return None


def best_fit_runs(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``{length: count}``.

    Rows: length, first rank, first sequence, pieces per sequence, offset of the first piece.
    """
    tree, open_runs, runs, fresh = RoomTree(capacity), {}, [], 0

    def put(room: int, first: int, count: int) -> None:
        open_runs.setdefault(room, []).append((first, count))
        tree.add(room, 1)

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                count = -(-left // (capacity // length))
                put(capacity, fresh, count)
                fresh, room = fresh + count, capacity
            first, count = open_runs[room].pop()
            tree.add(room, -1)
            each = room // length
            full = min(count, left // each)
            if full:
                runs.append((length, rank, first, each, capacity - room))
                put(room - each * length, first, full)
            rank, left, first, count = rank + full * each, left - full * each, first + full, count - full
            if left and count:  # fewer pieces than one sequence would hold
                runs.append((length, rank, first, left, capacity - room))
                put(room - left * length, first, 1)
                left, first, count = 0, first + 1, count - 1
            if count:
                put(room, first, count)
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """Token ids of each whole text and ``end_id``, cut only where they exceed ``capacity``.

    A null text counts as empty and yields the end id alone; repeated rows are packed each.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[] for _ in range(6)]

        def flush() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)][: 5 + with_ids]
            for c in columns:
                c.clear()
            return pa.RecordBatch.from_arrays(arrays, list(names[: 5 + with_ids]))

        for doc_id, ids in encoded_rows(batches, tokenizer, end_id):
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start:start + capacity]
                row = (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()),
                       part.astype(np.int32) if with_ids else None)
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            if len(columns[0]) >= 4096:
                yield flush()
        if columns[0]:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    ``pieces`` is read several times, so pass a stored table. Ranks are counted per length
    and hash bucket, so a length that many pieces share is numbered by many tasks.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = best_fit_runs(histogram, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    keys = (runs[:, 0] << RANK_BITS) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(keys, (length.to_numpy() << RANK_BITS) + rank.to_numpy(), "right") - 1]
        nth = rank.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3],
                             "offset": run[:, 4] + nth % run[:, 3] * length.to_numpy()})

    order = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    salted = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(shuffle_width(pieces))))
    before = salted.groupBy("length", "_bucket").count().select(
        "length", "_bucket",
        (F.sum("count").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("count")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*order))
    ranked = salted.withColumn("_rank", within).join(before, ["length", "_bucket"])
    placed = ranked.withColumn("_at", place("length", F.col("_rank") - 1 + F.col("_before")))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: its token ids in order and the documents they come from."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", F.flatten(F.col("_parts.ids")).alias("input_ids"), F.col("_parts.doc_id").alias("doc_ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies in as few sequences of ``capacity`` tokens as best fit needs."""
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    return pack(stored(token_pieces(docs, path, capacity=capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents table for training."""
    return pack_documents(table(spark, folder, "documents"))
