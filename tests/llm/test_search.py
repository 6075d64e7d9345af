"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from reportkit.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, k):
    """Every document with an id scored for every query, in Python integers."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scored = []
        for doc, own in counts:
            length = 10 + 90 * own.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * length)) for t in set(terms(text)) if own[t])
            if doc is not None and score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("terms_at_once", [7, 1000])
def test_ranking_equals_a_plain_scoring(spark, terms_at_once):
    rng = np.random.default_rng(2)
    words = [f"w{k}" for k in range(60)] + ["É", "é", "Straße", "a_b", "x y", "9"]
    chance = 1 / np.arange(1, len(words) + 1)
    # Made up for this test: common and rare words, ties by repeated texts, and texts without a term.
    texts = [" ".join(rng.choice(words, rng.integers(1, 40), p=chance / chance.sum())) for _ in range(300)]
    texts += [texts[0]] * 12 + [None, "", "-- !", "W1 " * 5000]
    docs = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts, strict=True)] + [(None, "w40 w41"), (7, "w50")]
    queries = [(k, " ".join(rng.choice(words, 9))) for k in range(12)]
    queries += [(100, texts[0].upper()), (101, None), (102, "unseen"), (103, ""), (None, "w3 w3 w59")]
    # The clashing columns must not matter.
    frame = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, terms string").repartition(5)
    asked = spark.createDataFrame([(*r, 1) for r in queries], "item_id long, text string, place int")
    found = search(frame, asked, k=5, terms_at_once=terms_at_once).collect()
    assert sorted(map(tuple, found), key=repr) == plain_ranking(docs, queries, 5)


def test_empty_tables_are_searched(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert search(docs.limit(0), queries).count() == 0 == search(docs, queries.limit(0)).count()
