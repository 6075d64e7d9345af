"""Scoring of text by prediction by partial matching over bytes.

The model counts which byte follows each context of up to ``ORDER`` bytes in all
training text. A byte that a context has not seen costs an escape, whose chance grows
with the number of different bytes seen there, and is predicted by the next shorter
context, in which the bytes of the longer one are excluded. Every context is kept, so
the model grows with the training text.

Documents are dealt into blocks. A block sends the distinct grams of its texts, a gram
being a byte with the context before it, to the counts of the whole corpus and gets
back what each of them costs. Grams that agree in the bytes next to the last one meet
in one task, which so has all that their longer contexts need; the counts of shorter
contexts are few and go to every task. Word counts of the corpus give a baseline score
and travel in the same way, so no row a token is ever shuffled.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.storage import shuffle_width, table
from reportkit.operators.reuse import stored

ORDER = 5
SHARED = 3  # orders 0, 1 and 2, which every task has
PARTS = 1024
BATCH = 512
ESCAPE = 0.6  # taken from the count of each byte seen, for those not seen
END = b"\n"
COUNTED = "block int, word binary, short long, n long, part int, grams binary, counts binary"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def grams_of(texts: list[bytes]) -> np.ndarray:
    """A number for each byte of ``texts``: the ``ORDER`` bytes before it, the nearest highest, then the byte."""
    stream = np.frombuffer(b"".join(END * ORDER + t for t in texts), dtype=np.uint8).astype(np.int64)
    grams = np.zeros(len(stream) - ORDER, dtype=np.int64)
    for k in (*range(ORDER - 1, -1, -1), ORDER):
        grams = grams << 8 | stream[k:len(grams) + k]
    sizes = np.array([[len(t), ORDER] for t in texts]).ravel()
    return grams[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)[:len(grams)]]


def shorter(grams: np.ndarray, by: int = 1) -> np.ndarray:
    """The grams without the ``by`` farthest bytes of their contexts."""
    return grams >> 8 * (by + 1) << 8 | grams & 255


def pack(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones, and so on: small numbers compress well in this order."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _count(group: pa.Table) -> pa.Table:
    """A block's words and grams with their training counts (0 for others), the grams packed by part."""
    seen: Counter[bytes] = Counter()
    known: Counter[bytes] = Counter()
    found = []
    for at in range(0, len(group), BATCH):
        rows = group.slice(at, BATCH)
        texts: tuple[list[bytes], list[bytes]] = ([], [])
        for text, train in zip(rows.column("text").to_pylist(), rows.column("train").to_pylist(), strict=True):
            words = words_of(text)
            (known if train else seen).update([*words, END])
            texts[train].append(b" ".join(words) + END)
        for train, own in enumerate(texts):
            if own:
                grams, n = np.unique(grams_of(own), return_counts=True)
                found.append(pa.table({"gram": grams, "n": n * train}))
    words = {**dict.fromkeys(seen, 0), **known}
    summed = pa.concat_tables(found).group_by("gram").aggregate([("n", "sum")])
    grams, n = summed.column("gram").to_numpy(), summed.column("n_sum").to_numpy()
    part = ((grams >> 8 * (ORDER + 1 - SHARED)) * 0x9E3779B1 >> 16) % PARTS
    order = np.lexsort((grams, part))
    grams, n, part = grams[order], n[order], part[order]
    first = np.flatnonzero(np.diff(part, prepend=-1))
    short, to = np.unique(shorter(grams[n > 0], ORDER + 1 - SHARED), return_inverse=True)
    merged = pa.concat_tables([
        pa.table({"word": pa.array(words.keys(), pa.binary()), "n": pa.array(words.values(), pa.int64())}),
        pa.table({"short": short, "n": np.bincount(to, n[n > 0]).astype(np.int64)}),
        pa.table({"part": part[first].astype(np.int32),
                  "grams": pa.array([pack(np.diff(g, prepend=0)) for g in np.split(grams, first[1:])], pa.binary()),
                  "counts": pa.array([pack(c) for c in np.split(n, first[1:])], pa.binary())}),
    ], promote_options="default")
    block = pa.array(np.full(len(merged), group.column("block")[0].as_py(), dtype=np.int32))
    return merged.append_column("block", block).select(["block", "word", "short", "n", "part", "grams", "counts"])


@dataclass
class Level:
    """Contexts of one length: the chance of each gram seen, and by context what an escape multiplies by."""

    grams: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


@dataclass
class ByteModel:
    """Chances of a byte after its context; the level at ``k`` has the contexts of ``k`` bytes."""

    levels: list[Level]

    def chance(self, grams: np.ndarray) -> np.ndarray:
        """The chance of each gram's byte; its context is as long as those of the last level."""
        chance, left = np.full(len(grams), 1.0), np.arange(len(grams))
        for level in reversed(self.levels):
            if len(level.grams):
                at = np.minimum(np.searchsorted(level.grams, grams), len(level.grams) - 1)
                seen = level.grams[at] == grams
                chance[left[seen]] *= level.chance[at[seen]]
                left, grams = left[~seen], grams[~seen]
                at = np.minimum(np.searchsorted(level.contexts, grams >> 8), len(level.contexts) - 1)
                chance[left] *= np.where(level.contexts[at] == grams >> 8, level.escape[at], 1)
            grams = shorter(grams)
        chance[left] /= 256
        return chance

    def extended(self, grams: np.ndarray, counts: np.ndarray, levels: int) -> ByteModel:
        """The model with ``levels`` more of them, from the sorted grams of the longest contexts."""
        if not levels:
            return self
        less, to = np.unique(shorter(grams), return_inverse=True)
        below = self.extended(less, np.bincount(to, counts), levels - 1)
        contexts, at, kinds = np.unique(grams >> 8, return_inverse=True, return_counts=True)
        total = np.bincount(at, counts)
        free = np.maximum(1 - np.bincount(at, below.chance(shorter(grams))), 1e-15)  # 0 if all 256 bytes are seen
        return ByteModel([*below.levels, Level(grams, (counts - ESCAPE) / total[at], contexts, ESCAPE * kinds / total / free)])


def gram_costs(counted: DataFrame) -> DataFrame:
    """Per ``block``, its ``grams`` and their ``costs``, the log10 of their chances in the whole training text."""
    short = counted.where("short is not null").groupBy("short").agg(F.sum("n").alias("n")).orderBy("short").toPandas()
    shared = counted.sparkSession.sparkContext.broadcast(
        ByteModel([]).extended(short["short"].to_numpy(np.int64), short["n"].to_numpy(np.float64), SHARED))

    def cost(rows: pa.Table) -> pa.Table:
        own = [np.cumsum(unpack(g)) for g in rows.column("grams").to_pylist()]
        grams, at = np.unique(np.concatenate(own), return_inverse=True)
        n = np.bincount(at, np.concatenate([unpack(c) for c in rows.column("counts").to_pylist()]))
        model = shared.value.extended(grams[n > 0], n[n > 0], ORDER + 1 - SHARED)
        costs = np.log10(model.chance(grams)).astype("<f4")[at]
        ends = np.cumsum([len(g) for g in own])
        return pa.table({"block": rows.column("block"), "grams": rows.column("grams"),
                         "costs": pa.array([c.tobytes() for c in np.split(costs, ends[:-1])], pa.binary())})

    parts = counted.where("part is not null").select("block", "part", "grams", "counts")
    return parts.groupBy("part").applyInArrow(cost, "block int, grams binary, costs binary")


def score_documents(docs: DataFrame, train: Column) -> DataFrame:
    """Score whole texts by models of the rows where ``train`` holds.

    Per row: ``doc_id``, ``n_tokens`` and ``n_known`` (its words and end, and those that training
    has), ``train_tokens``, ``base_score`` (by word counts) and ``score`` (by the byte model), both
    the log10 probability of the text's words with single spaces. A null text counts as empty.
    """
    blocks = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shuffle_width(docs))).cast("int")
    dealt = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"), blocks.alias("block"))
    counted = stored(dealt.groupBy("block").applyInArrow(_count, COUNTED), "block-counts")
    words = counted.where("word is not null")
    known = stored(words.where("n > 0").groupBy("word").agg(F.sum("n").alias("count")), "words")
    total, kinds = known.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        known = dict(zip(counts.column("word").to_pylist(), counts.column("count").to_pylist(), strict=True))
        packed = counts.filter(counts.column("grams").is_valid())
        places = pd.Index(np.concatenate([np.empty(0, np.int64), *(
            np.cumsum(unpack(g)) for g in packed.column("grams").to_pylist())]))
        costs = np.frombuffer(b"".join(packed.column("costs").to_pylist()), dtype="<f4")
        scores, bases, sizes, found = [], [], [], []
        for at in range(0, len(texts), BATCH):
            rows = [words_of(t) for t in texts.column("text").slice(at, BATCH).to_pylist()]
            for words in rows:
                n = np.fromiter((known.get(w, 0) for w in (*words, END)), dtype=np.float64, count=len(words) + 1)
                bases.append(float(np.log10((n + 1) / (total + kinds + 1)).sum()))
                sizes.append(len(n))
                found.append(int(np.count_nonzero(n)))
            lines = [b" ".join(words) + END for words in rows]
            first = np.cumsum([0, *map(len, lines[:-1])])
            scores.append(np.add.reduceat(costs[places.get_indexer(grams_of(lines))], first, dtype=np.float64))
        return pa.table({
            "doc_id": texts.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()),
            "n_known": pa.array(found, pa.int64()), "train_tokens": pa.array([total] * len(sizes), pa.int64()),
            "base_score": pa.array(bases, pa.float64()),
            "score": np.concatenate([np.empty(0), *scores])})

    counts = words.select("block", "word").join(known, "word").unionByName(gram_costs(counted), allowMissingColumns=True)
    return dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a seventh of them is held out of the training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
