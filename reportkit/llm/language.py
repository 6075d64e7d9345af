"""Language identification by cross-parsing.

A text is parsed from left to right into the longest phrases that occur in sample
text of a language. A suffix automaton of the sample finds each phrase in one step
a letter. The language whose sample needs the fewest phrases wins, where a phrase
costs the logarithm of the sample's size, so samples of unequal size compare.

The automata are held as sparse tables, whose size does not depend on the number of
different letters, and a batch of texts is parsed a column of letters at a time. Long
texts are parsed in blocks side by side. Each is parsed again from the state that the
block before it ends in, until all agree, so a phrase may span blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.llm.storage import table

BLOCK = 256
DOCUMENTS_PER_LANGUAGE = 64
LETTERS_PER_LANGUAGE = 40_000
TURNS_TOGETHER = 4
UNDETERMINED = "und"
GAP, UNSEEN = 0, 1
LAST_POINT = 0x10FFFF


def suffix_automaton(text: list[int]) -> tuple[list[dict[int, int]], int]:
    """Transitions of the automaton that accepts every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and letter not in moves[p]:
            moves[p][letter] = state
            p = link[p]
        if p >= 0:
            q = moves[p][letter]
            if length[q] != length[p] + 1:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(letter) == q:
                    moves[p][letter] = clone
                    p = link[p]
                link[q] = q = clone
            link[state] = q
        last = state
    return moves, len(moves)


@dataclass
class Steps:
    """Transitions in one row: that of a state by a letter lies at the state's place plus the letter.

    ``owner`` has the place of the state that a cell belongs to, ``to`` the place of the next one, and
    ``start`` the place that each letter leads to from the root.
    """

    owner: np.ndarray
    to: np.ndarray
    start: np.ndarray
    root: int

    @classmethod
    def lay_out(cls, moves: list[dict[int, int]], width: int) -> Steps:
        room = 1 << (4 * sum(map(len, moves)) + len(moves)).bit_length()
        places, taken, filled, place = [0] * len(moves), set(), set(), 0
        for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
            while place in taken or any(place + letter in filled for letter in moves[state]):
                place = (place + 0x9E3779B1) % room  # odd, so every place comes up
            taken.add(place)
            filled.update(place + letter for letter in moves[state])
            places[state] = place
        owner, to = np.full(room + width, -1, dtype=np.int32), np.zeros(room + width, dtype=np.int32)
        for place, out in zip(places, moves, strict=True):
            for letter, state in out.items():
                owner[place + letter], to[place + letter] = place, places[state]
        start = np.array([places[moves[0].get(letter, 0)] for letter in range(width)], dtype=np.int32)
        return cls(owner, to, start, places[0])

    def parse(self, columns: np.ndarray, sizes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each block, longest first, leads to from its state, and how many phrases end within it."""
        state, ended = state.copy(), np.zeros(len(state), dtype=np.int64)
        for column, n in zip(columns, np.searchsorted(-sizes, -np.arange(len(columns)), "left").tolist(), strict=True):
            if not n:
                break
            # A step that the sample lacks ends the phrase and begins the next with this letter.
            at = state[:n] + column[:n]
            lacks = self.owner[at] != state[:n]
            ended[:n] += lacks
            state[:n] = np.where(lacks, self.start[column[:n]], self.to[at])
        return state, ended


@dataclass
class LanguageModel:
    """Letter classes by code point, and per language the steps and the cost of a phrase."""

    letters: np.ndarray
    languages: list[str]
    steps: list[Steps]
    cost: list[float]

    @classmethod
    def fit(cls, samples: dict[str, list[str]]) -> LanguageModel:
        letters = np.full(LAST_POINT + 1, UNSEEN, dtype=np.int32)
        known = sorted({c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha()})
        letters[[c for c in range(LAST_POINT + 1) if not chr(c).isalpha()]] = GAP
        letters[[ord(c) for c in known]] = np.arange(len(known)) + 2
        model = cls(letters, sorted(samples), [], [])
        for language in model.languages:
            text = model.classes(" ".join(samples[language])).tolist()
            moves, _ = suffix_automaton([c for c in text if c != UNSEEN])
            model.steps.append(Steps.lay_out(moves, len(known) + 2))
            model.cost.append(math.log2(max(2, len(text))))
        return model

    def classes(self, text: str) -> np.ndarray:
        """Letter classes, with each run of other characters as one gap."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
        found = self.letters[points]
        keep = found != GAP
        keep[1:] |= found[:-1] != GAP
        return found[keep]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text by language, and the number of its letters."""
        parsed = [self.classes(t) for t in texts]
        letters = np.array([np.count_nonzero(p != GAP) for p in parsed])
        blocks = [(k, at, p[at:at + BLOCK]) for k, p in enumerate(parsed) for at in range(0, len(p), BLOCK)]
        counts = np.zeros((len(texts), len(self.languages)))
        if not blocks:
            return counts, letters
        blocks.sort(key=lambda b: -len(b[2]))  # blocks of one text stay in order
        places = {(k, at): place for place, (k, at, _) in enumerate(blocks)}
        before = np.array([places.get((k, at - BLOCK), -1) for k, at, _ in blocks])
        owner, sizes = np.array([k for k, _, _ in blocks]), np.array([len(b) for _, _, b in blocks])
        columns = np.zeros((BLOCK, len(blocks)), dtype=np.int32)
        for place, (_, _, block) in enumerate(blocks):
            columns[: len(block), place] = block
        for language, steps in enumerate(self.steps):
            begin = np.full(len(blocks), steps.root, dtype=np.int32)
            end, ended = steps.parse(columns, sizes, begin)
            turn = 0
            while True:
                follows = np.where(before >= 0, end[before], steps.root)
                wrong = np.flatnonzero(follows != begin)
                if not len(wrong):
                    break
                if turn >= TURNS_TOGETHER:  # a text that repeats itself: go on in order, so that the work stays linear
                    wrong = wrong[np.unique(owner[wrong], return_index=True)[1]]
                begin[wrong] = follows[wrong]
                end[wrong], ended[wrong] = steps.parse(columns[:, wrong], sizes[wrong], begin[wrong])
                turn += 1
            counts[:, language] = np.bincount(owner, ended + (before < 0), len(texts))
        return counts, letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the share of likelihood that it holds."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        counts, letters = self.phrases(texts)
        bits = counts * np.array(self.cost)
        share = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
        best = bits.argmin(axis=1)
        names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best, letters, strict=True)]
        return names, np.where(letters > 0, 1 / share.sum(axis=1), 0.0)


def fit_languages(labelled: DataFrame, documents: int = DOCUMENTS_PER_LANGUAGE,
                  letters: int = LETTERS_PER_LANGUAGE) -> LanguageModel:
    """Learn from whole texts: of about ``documents`` a language the shortest, up to ``letters`` characters in all.

    Documents are picked by a hash of their id, so the sample is spread over the table and doesn't grow
    with it. At least one text a language is learned, however long.
    """
    rows = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.fit({})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, documents / n))])
    luck = F.pmod(F.xxhash64("doc_id", F.lit("pick")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = rows.where(luck < share[F.col("lang")]).select("lang", "text").distinct()
    order = Window.partitionBy("lang").orderBy(F.length("text"), "text")
    sample = picked.select("lang", "text", F.row_number().over(order).alias("place"), F.sum(F.length("text")).over(
        order.rowsBetween(Window.unboundedPreceding, 0)).alias("total"))
    samples: dict[str, list[str]] = {}
    for row in sample.where((F.col("total") <= letters) | (F.col("place") == 1)).collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel.fit({lang: sorted(texts) for lang, texts in samples.items()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from ``text`` alone.

    Null texts, texts without a letter, and all texts if no label was there to learn from, are
    ``und`` with score 0. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                names, score = shared.value.predict(texts)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names), pa.array(score)],
                                                 [*rows.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the labelled languages, with their columns.

    If no row has both a label and a text, there is no language to tell apart, and every text with a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_languages(docs))

    def known(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                if shared.value.languages:
                    keep = [n != UNDETERMINED for n in shared.value.predict(texts)[0]]
                else:
                    keep = shared.value.phrases(texts)[1] > 0
                yield rows.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(known, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a fifth of the labels is held out of the fit."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    named = identify_languages(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
