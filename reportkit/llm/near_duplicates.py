"""Near-duplicate documents: MinHash signatures joined by their coordinates.

A signature is a set of ``COORDINATES`` tokens, each a coordinate with its minimum.
Documents are posted under their tokens, and a pair is a candidate if it shares at
least ``MATCHES``. Such a pair shares a token among the ``COORDINATES - MATCHES + 1``
rarest of each signature (prefix filter), so the long posting lists that common
passages cause are never joined. Candidates are confirmed on the full shingle sets.

The aim is groups, not pairs, so links within a group that is already connected are
skipped: documents of a list are first compared with one centre of it, and only
those that stay apart from the list's largest group are compared with the others.
No link between groups is lost by this. Texts of equal shingle sets count as one.
The second comparison reads signatures and full sets in tiles of bounded size, and
returns fewer links than it reads documents.

At a similarity of 0.75 a signature misses ``MATCHES`` with a chance of a few in
100,000; the chance falls fast above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.storage import row_key, shuffle_width, slices, table, with_row_key
from reportkit.llm.tiles import tile_pairs
from reportkit.operators.graph import components
from reportkit.operators.reuse import stored

SHINGLE = 5
PERCENT = 75
COORDINATES = 32
MATCHES = 14
TILE = 1024
CENTRE_ROUNDS = 2
WORDS_KEPT = 300_000
_RANDOM = np.random.default_rng(20)
PLACES = _RANDOM.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
ORDERS = _RANDOM.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``SHINGLE`` words; ASCII case doesn't count."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(_hashes) > WORDS_KEPT:
        _hashes.clear()
    ids = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE, len(ids))
    mixed = np.full(len(ids) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        mixed += ids[k:len(ids) - size + 1 + k] * PLACES[k]
    mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * np.uint64(0x9E3779B97F4A7C15))


def signature(found: np.ndarray) -> np.ndarray:
    """The least value of the shingles in each of ``COORDINATES`` orders, tagged with the coordinate."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(found), 2048):
        np.minimum(least, np.multiply.outer(found[at:at + 2048], ORDERS).min(axis=0), out=least)
    return (least & ~np.uint64(COORDINATES - 1) | np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        tokens = np.concatenate([np.empty(0, np.int64), *(signature(s) for s in sets)])
        ends = np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens))],
            ["doc_id", "text_hash", "n_shingles", "node", "tokens"])


def _confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    last: tuple = (None, None)
    for batch in slices(batches):
        keep = []
        for node, text, other in zip(*(batch.column(c).to_pylist() for c in ("b", "text_b", "text_a")), strict=True):
            if last[0] != node:
                last = node, shingles(text)
            one, two = last[1], shingles(other)
            common = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(100 * common >= PERCENT * (len(one) + len(two) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _with_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingles(t).view(np.int64) for t in batch.column("text").to_pylist()]
        ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
        full = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *sets])))
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("tokens"), full], ["node", "tokens", "shingles"])


def _link_lists(rows: pa.Table) -> pa.Table:
    """Links between documents of different groups that share ``MATCHES`` and have similar full sets.

    A pair is compared in the first posting list that both are in, unless links found before connect
    it already. There are thus fewer links than documents, however large a group is.
    """
    rows = rows.sort_by([("token", "ascending"), ("low", "ascending"), ("high", "ascending"), ("tile", "ascending")])
    token, low, high, tile, prefix = (rows.column(c).to_numpy() for c in ("token", "low", "high", "tile", "prefix"))
    group = rows.column("component").combine_chunks().dictionary_encode().indices.to_numpy().copy()
    apart = rows.column("apart").to_numpy(zero_copy_only=False)
    tokens = rows.column("tokens").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    sets = rows.column("shingles").combine_chunks()
    size = sets.value_lengths().to_numpy().astype(np.int64)
    ends = size.cumsum()
    known, members = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    marked = np.zeros(len(known), dtype=bool)
    posted = (prefix[:, None] >> np.arange(COORDINATES)) & 1 == 1
    links: list[tuple[int, int]] = []
    changes = (np.diff(token) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
    bounds = np.concatenate([[0], np.flatnonzero(changes) + 1, [len(token)]])
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        same, split = low[begin] == high[begin], begin + int(np.searchsorted(tile[begin:end], low[begin], "right"))
        coordinate = int(token[begin]) & (COORDINATES - 1)
        for i in range(begin, split):
            others = np.arange(i + 1 if same else split, end)
            others = others[(group[others] != group[i]) & (apart[others] | apart[i])
                            & (100 * size[others] >= PERCENT * size[i]) & (100 * size[i] >= PERCENT * size[others])]
            if not len(others):
                continue
            equal = tokens[others] == tokens[i]
            first = (equal & posted[others] & posted[i]).argmax(axis=1)
            others = others[(first == coordinate) & (equal.sum(axis=1) >= MATCHES)]
            own = members[ends[i] - size[i]:ends[i]]
            marked[own] = True
            for j in others.tolist():
                if group[j] != group[i]:
                    common = int(np.count_nonzero(marked[members[ends[j] - size[j]:ends[j]]]))
                    if 100 * common >= PERCENT * (size[i] + size[j] - common):
                        links.append((i, j))
                        group[group == group[j]] = group[i]
            marked[own] = False
    a, b = (pa.array(x, pa.int64()) for x in (zip(*links, strict=True) if links else ((), ())))
    nodes = rows.column("node")
    return pa.table({"a": nodes.take(a), "b": nodes.take(b)})


def rare_tokens(classes: DataFrame) -> DataFrame:
    """Posting lists of the prefixes, without lists of one member: ``node``, ``token``, and ``prefix``,
    which has a bit for each coordinate whose token is in the node's prefix."""
    postings = classes.select("node", F.explode("tokens").alias("token"))
    shared = postings.groupBy("token").count().where("count > 1")
    ranked = postings.join(shared, "token").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("count", "token"))).alias("shared"))
    # Tokens of one document alone are the rarest; they fill the prefix first.
    room = F.size("shared") - (MATCHES - 1)
    kept = ranked.where(room > 0).select("node", F.slice("shared", F.lit(1), room)["token"].alias("kept"))
    bits = F.aggregate("kept", F.lit(0).cast("long"), lambda bits, t: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), t.bitwiseAND(F.lit(COORDINATES - 1)).cast("int"))))
    return kept.select("node", bits.alias("prefix"), F.explode("kept").alias("token"))


def similar_classes(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``component`` for all classes that are linked with another one."""
    lists = stored(rare_tokens(classes), "postings")
    signed = classes.join(lists.select("node").distinct(), "node", "left_semi")
    own = texts.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    signed = stored(signed.join(own, same).dropDuplicates(["node"]).select("node", "n_shingles", "tokens", "text"),
                    "candidates")
    narrow = signed.select("node", "n_shingles", "tokens")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{c}_{name}" if c != "node" else name) for c in df.columns])

    def alike() -> Column:
        sizes = (100 * F.col("n_shingles_a") >= PERCENT * F.col("n_shingles_b")) & (
            100 * F.col("n_shingles_b") >= PERCENT * F.col("n_shingles_a"))
        return sizes & (F.size(F.array_intersect("tokens_a", "tokens_b")) >= MATCHES)

    def confirmed(pairs: DataFrame) -> DataFrame:
        text = signed.select("node", "text")
        full = pairs.join(side(text, "a"), "a").join(side(text, "b"), "b").sortWithinPartitions("b")
        return stored(full.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a binary, b binary"), "similar")

    def grouped(groups: DataFrame | None) -> DataFrame:
        if groups is None:
            return lists.withColumn("component", F.col("node"))
        return lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))

    links, groups = None, None
    for turn in range(CENTRE_ROUNDS):
        members = grouped(groups)
        centre = F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "component"))
        centres = members.groupBy("token").agg(
            centre.alias("c"), F.min("component").alias("low"), F.max("component").alias("high")
        ).where("low != high").select("token", F.col("c.node").alias("b"), F.col("c.component").alias("_to"))
        pairs = members.join(centres, "token").where("component != _to").select(F.col("node").alias("a"), "b").distinct()
        near = pairs.join(side(narrow, "a"), "a").join(side(narrow, "b"), "b").where(alike()).select("a", "b")
        found = confirmed(near)
        links = found if links is None else links.unionByName(found)
        groups = stored(components(links), "groups")
    members = stored(grouped(groups), "members")
    largest = members.groupBy("token", "component").count().groupBy("token").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    mixed = stored(members.join(largest, "token").select(
        "token", "node", "prefix", "component", (F.col("component") != F.col("main")).alias("apart")), "mixed-lists")
    sets = signed.join(mixed.select("node").distinct(), "node", "left_semi").select("node", "tokens", "text").mapInArrow(
        _with_sets, "node binary, tokens array<long>, shingles array<long>")
    tiles = tile_pairs(mixed, ["token"], "node", TILE).join(sets, "node")
    task = F.pmod(F.xxhash64("token", "low", "high"), F.lit(4 * shuffle_width(mixed)))
    rest = tiles.groupBy(task.alias("task")).applyInArrow(_link_lists, "a binary, b binary")
    return components(links.unionByName(stored(rest, "rest")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked from a similarity of 0.75 on; null texts and texts without a word link with
    nothing. Of a group the smallest id is kept. Rows that repeat an id are documents of their own.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    signed = stored(rows.mapInArrow(
        _sign, "doc_id long, text_hash long, n_shingles long, node binary, tokens array<long>"), "signatures")
    first = F.min(F.struct("doc_id", "text_hash"))
    classes = signed.where("n_shingles > 0").groupBy("node").agg(
        first.alias("first"), F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
    classes = stored(classes.select("node", "first.*", "least_id", "n_shingles", "tokens"), "classes")
    groups = classes.select("node", "least_id").join(similar_classes(classes, rows), "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = groups.join(least, "component").select("node", "component_id")
    return signed.drop("tokens").join(named, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The kept document of each group of near duplicates, with the columns of ``docs``; repeated rows stay once."""
    kept = stored(near_duplicate_groups(docs).where("kept").select(*row_key()).distinct(), "kept")
    return with_row_key(docs).join(kept, ["_text", "_id"], "left_semi").dropDuplicates(["_text", "_id"]).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicate documents of the documents table."""
    return near_duplicate_groups(table(spark, folder, "documents")).drop("text_hash")
