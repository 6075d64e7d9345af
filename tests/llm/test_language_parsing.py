"""Phrases of long texts, and stages over rows whose columns are named like helper columns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reportkit.llm import decontamination, language, near_duplicates

# Made up for these tests.
SAMPLES = {"a": ["the cat sat on the mat and the hat sat on the cat", "aaaa"], "b": ["le chat est sur le tapis la"]}


def phrases_letter_by_letter(text: str, sample: str) -> int:
    phrase, count = "", 1
    for letter in text:
        if phrase + letter in sample:
            phrase += letter
        else:
            phrase, count = letter if letter in sample else "", count + 1
    return count


@pytest.mark.parametrize("block", [3, 64, 256])
def test_phrases_span_blocks(monkeypatch, block):
    monkeypatch.setattr(language, "BLOCK", block)
    model = language.LanguageModel.fit(SAMPLES)
    rng = np.random.default_rng(3)
    words = " ".join(t for own in SAMPLES.values() for t in own).split()
    texts = ["", "a", "x", "a" * 2000, "xa" * 300, *(" ".join(rng.choice(words, n)) for n in (1, 5, 80, 900))]
    counts, letters = model.phrases(texts)
    assert letters.tolist() == [sum(map(str.isalpha, t)) for t in texts]
    for column, name in enumerate(model.languages):
        sample = " ".join(SAMPLES[name])
        assert counts[1:, column].tolist() == [phrases_letter_by_letter(t, sample) for t in texts[1:]]


def test_a_long_text_that_repeats_itself_takes_linear_time():
    model = language.LanguageModel.fit({"a": ["aaaaaaa"], "b": ["ba"]})
    counts, _ = model.phrases(["a" * 200_000])
    assert counts.tolist() == [[-(-200_000 // 7), 200_000]]


def test_stages_keep_columns_named_like_their_helpers(spark):
    story = " ".join(f"word{k}" for k in range(30))
    docs = spark.createDataFrame([(1, story, "x", 7, None), (2, story + " end", "y", 8, "r"), (3, None, "z", 9, "s")],
                                 "doc_id long, text string, _text string, _id int, row string")
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, story, "x", 7, None), (3, None, "z", 9, "s")]
    items = docs.where("doc_id = 1").select(F.lit("i").alias("item_id"), "text")
    clean = decontamination.without_benchmark_text(docs, items)
    assert [tuple(r) for r in clean.collect()] == [(3, None, "z", 9, "s")]
