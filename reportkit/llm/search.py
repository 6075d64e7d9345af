"""Ranked lexical search: the best documents for each query, exactly.

Documents are cut once to what the queries ask for: their number of terms, and the
query terms that they hold with their counts. From this table come the statistics of
the corpus, and then each task ranks its own documents term at a time:

* A query's terms are taken from the rarest on. Each adds its part to the accumulators,
  one for a document.
* Once the terms that are left can't lift a new document to the k-th best score so far,
  no accumulator is opened any more. Those that exist go on and end with exact scores.

A task returns at most ``k`` rows a query, and the best of all tasks are the answer. Queries
are read in blocks of ``TERMS_AT_ONCE`` terms, so any number of them fits.

All scores are 64-bit integers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.storage import table
from reportkit.operators.relational import top_k_per_group, union_all
from reportkit.operators.reuse import stored

BEST = 10
TERMS_AT_ONCE = 200_000
SATURATION = 8
LENGTH_PERCENT = 90
# Bytes that belong to no term become spaces, A to Z their small letters.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased."""
    return (text or b"").translate(_TERM_BYTES).split()


def _query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(set(terms_of(t))) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.binary()))],
                                         ["item_id", "terms"])


def _held_terms(numbers: Mapping[bytes, int]) -> Callable:
    """Per document: its number of terms, and those with a number in ``numbers`` with their counts."""
    def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                sizes.append(len(words))
                for word, count in Counter(words).items():
                    if word in numbers:
                        terms.append(numbers[word])
                        counts.append(count)
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return held


class Postings:
    """The query terms of a block of documents, each with its documents and what it adds to their scores."""

    def __init__(self, rows: pa.RecordBatch, weights: np.ndarray, documents: int, total: int):
        ids = rows.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]
        held = rows.column("terms")
        terms, counts = held.flatten().to_numpy(), rows.column("counts").flatten().to_numpy()
        row = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * rows.column("n").to_numpy() * documents // max(total, 1)
        parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + SATURATION * length[row]))
        by_term = np.lexsort((place[row], terms))
        self._docs, self._parts = place[row][by_term], parts[by_term]
        self._ends = np.searchsorted(terms[by_term], np.arange(len(weights) + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._ends[term], self._ends[term + 1])
        return self._docs[span], self._parts[span]

    def best(self, terms: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for ``terms``, given from the rarest on.

        Documents below ``floor`` may be left out. Of equal scores the smaller id comes first.
        """
        lists = [self.of(t) for t in terms]
        bounds = np.array([parts.max(initial=0) for _, parts in lists], np.int64)
        left = bounds[::-1].cumsum()[::-1]
        scores = np.zeros(len(self.ids), np.int64)
        opened: np.ndarray | None = None
        for (docs, parts), most in zip(lists, left, strict=True):
            if opened is None and most < floor:
                opened = np.flatnonzero(scores)
            if opened is None:
                scores[docs] += parts
                if len(scores) > k:
                    floor = max(floor, int(np.partition(scores, -k)[-k]))
            elif len(docs):
                at = np.minimum(np.searchsorted(docs, opened), len(docs) - 1)
                scores[opened] += np.where(docs[at] == opened, parts[at], 0)
        opened = np.flatnonzero(scores) if opened is None else opened
        opened = opened[scores[opened] >= max(floor, 1)]
        first = opened[np.lexsort((opened, -scores[opened]))[:k]]
        return self.ids[first], scores[first]


def _rank(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, total: int, k: int) -> Callable:
    """The ``k`` best documents of a task for each query; its earlier blocks raise the bar for later ones."""
    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {place: (np.empty(0, np.int64), np.empty(0, np.int64)) for place, _ in queries}
        for batch in batches:
            postings = Postings(batch, weights, documents, total)
            for place, terms in queries:
                ids, scores = best[place]
                found = postings.best(terms, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.concatenate([ids, found[0]]), np.concatenate([scores, found[1]])
                first = np.lexsort((ids, -scores))[:k]
                best[place] = ids[first], scores[first]
        for place, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), place)), pa.array(ids), pa.array(scores)], ["place", "doc_id", "score"])

    return rank


def term_weight(documents: int, holding: int) -> int:
    """What a term that ``holding`` of all ``documents`` hold weighs."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _search_block(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """``place`` of the query, ``doc_id`` and ``score`` of the best documents of each task."""
    numbers = {term: n for n, term in enumerate({t for q in queries for t in q.terms})}
    held = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        _held_terms(numbers), "doc_id long, n long, terms array<int>, counts array<long>"), "held-terms")
    documents, total = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, count in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    asked = []
    for query in queries:
        own = np.array([numbers[t] for t in query.terms], np.int64)
        asked.append((query.place, own[np.argsort(holding[own], kind="stable")]))
    return held.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        _rank(asked, weights, documents, total, k), "place long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = BEST, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Only scores above 0 count; equal ones go by ascending ``doc_id``. Null and empty texts hold no term.
    Documents without an id count in the statistics but aren't ranked. Repeated rows are documents, or
    queries, of their own. Further columns are ignored.
    """
    item = queries.schema["item_id"].dataType.simpleString()
    asked = queries.select("item_id", F.col("text").cast("binary")).mapInArrow(
        _query_terms, f"item_id {item}, terms array<binary>").where("size(terms) > 0")
    asked = stored(asked.withColumn("place", F.monotonically_increasing_id()), "queries")
    blocks = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 1) / terms_at_once)
    best = union_all(*(
        _search_block(docs, asked.where(F.pmod(F.xxhash64("place"), F.lit(blocks)) == block).collect(), k)
        for block in range(blocks)))
    ranked = top_k_per_group(best, ["place"], [F.col("score").desc(), F.col("doc_id")], k)
    return ranked.join(asked.select("place", "item_id"), "place").select(
        "item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of the documents table for each item of the benchmark table."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
