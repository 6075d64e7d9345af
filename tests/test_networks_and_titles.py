"""Author influence, merged works, close titles, trend periods and recommendations against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from reportkit.plans import authors, catalogue, recommendations, title_matching, trends


def test_influence_equals_a_direct_solution(spark):
    rng = np.random.default_rng(1)
    # Made up for this test: a busy author, a pair apart from all others, and random links.
    pairs = {("a00", f"b{k:02}"): 1 for k in range(30)} | {("y", "z"): 7}
    for a, b in rng.integers(0, 30, (60, 2)):
        if a < b:
            pairs[f"b{a:02}", f"b{b:02}"] = int(rng.integers(1, 9))
    frame = spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "author_a string, author_b string, books long")
    found = {r.author: (r.coauthors, r.influence) for r in authors.network_influence(frame).collect()}
    names = sorted({a for p in pairs for a in p})
    weights = np.zeros((len(names), len(names)))
    for (a, b), n in pairs.items():
        i, j = names.index(a), names.index(b)
        weights[i, j] = weights[j, i] = n
    direct = np.linalg.solve(np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0), np.full(len(names), 0.15 / len(names)))
    assert {a: c for a, (c, _) in found.items()} == dict(zip(names, (weights > 0).sum(axis=0).tolist(), strict=True))
    assert [found[a][1] for a in names] == pytest.approx(direct.tolist(), rel=1e-8)
    assert sum(v for _, v in found.values()) == pytest.approx(1)
    assert authors.network_influence(frame.limit(0)).count() == 0


def test_editions_merge_into_one_work(spark):
    day = dt.date(2001, 2, 3)
    # Made-up editions: id, title, authors, publisher, average, ratings, language, date, work, editions.
    rows = [(1, "Sea", "A", None, 3.0, None, "eng", None, 1, 4), (2, "The Sea", "B", "P", 4.0, 10, "eng", day, 1, 4),
            (3, "Mer", "C", "Q", 1.0, 10, "fre", dt.date(1999, 1, 1), 1, 4), (4, "X", "D", "R", None, 5, None, None, 1, 4),
            (9, None, None, None, 2.0, 0, None, None, 9, 1)]
    books = spark.createDataFrame(rows, "book_id long, title string, authors string, publisher string, average_rating double, "
                                        "ratings_count long, language_code string, publication_date date, work_id long, editions long")
    assert sorted(map(tuple, catalogue.merge_editions(books).collect())) == [
        (1, "The Sea", "B", "P", 4, 2, dt.date(1999, 1, 1), 25, 2.5), (9, None, None, None, 1, 0, None, 0, None)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_titles_equal_all_pairs(spark):
    rng = np.random.default_rng(4)

    def mistyped(text: str) -> str:
        for _ in range(rng.integers(0, 5)):
            at = int(rng.integers(0, len(text) + 1))
            text = text[:at] + str(rng.choice(["", "é", "b", "𝄞"])) + text[at + int(rng.integers(0, 2)):]
        return text

    # Made-up titles of all lengths around the one from which halves are compared.
    bases = ["".join(rng.choice(list("aé b𝄞"), n)) for n in (1, 2, 3, 4, 7, 12, 38, 40, 41, 42, 43, 44, 45, 60, 91)]
    one, two = ({t for b in bases for t in (mistyped(b) for _ in range(9)) if t} for _ in range(2))
    found = title_matching.close_texts(spark.createDataFrame([(t,) for t in one], "text string"),
                                       spark.createDataFrame([(t,) for t in two], "other string")).collect()
    pairs = {(a, b): edits(a, b) for a, b in itertools.product(one, two) if abs(len(a) - len(b)) <= 2}
    assert {(r.text, r.other): r.distance for r in found} == {p: d for p, d in pairs.items() if d <= 2}
    assert len(found) == len({(r.text, r.other) for r in found})


def test_periods_are_the_best_division():
    def score(counts, starts, penalty):
        parts = [counts[a:b] for a, b in zip(starts, [*starts[1:], len(counts)], strict=True)]
        return sum(p.sum() * math.log(p.sum() / len(p)) for p in parts if p.sum()) - penalty * (len(parts) - 1)

    rng = np.random.default_rng(5)
    table = rng.poisson(rng.choice([0.2, 3, 9], (40, 9)))
    for counts, starts in zip(table, trends.best_periods(table, 2.0), strict=True):
        every = [[0, *cut] for size in range(9) for cut in itertools.combinations(range(1, 9), size)]
        assert score(counts, starts, 2.0) == pytest.approx(max(score(counts, s, 2.0) for s in every))


def test_planted_breaks_are_found_and_steady_titles_have_none(spark):
    rng = np.random.default_rng(6)
    first = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rates = {"steady": [4] * 100, "rising": [2] * 60 + [9] * 40, "late": [0] * 90 + [5] * 10}
    rows = [(title, first + dt.timedelta(days=day, seconds=int(s))) for title, own in rates.items()
            for day, rate in enumerate(own) for s in rng.integers(0, 86_400, rng.poisson(rate))]
    rows += [("once", first), ("once", first + dt.timedelta(days=99))]
    found = trends.trend_periods(spark.createDataFrame(rows, "title string, rated_at timestamp")).orderBy("first_day").collect()
    starts = {t: [(r.first_day - first.date()).days for r in found if r.title == t] for t in (*rates, "once")}
    assert starts["steady"] == starts["once"] == [0]
    assert len(starts["rising"]) == 2 and abs(starts["rising"][1] - 60) <= 2 and starts["late"] == [0, 90]
    assert sum(r.ratings for r in found) == len(rows)
    assert all(r.per_day == r.ratings / ((r.last_day - r.first_day).days + 1) for r in found)


def test_recommendations_beat_the_most_rated_titles(spark):
    rng = np.random.default_rng(7)
    # Made-up readers of three tastes; each rates half of their taste's titles and some popular ones.
    rated, hidden = [], {}
    for reader in range(90):
        own = [f"t{reader % 3}-{k}" for k in rng.permutation(24)[:14]]
        hidden[f"r{reader}"] = set(own[:4])
        rated += [(f"r{reader}", t, 5) for t in own[4:]] + [(f"r{reader}", f"hit{k}", 3) for k in range(12) if rng.random() < 0.6]
    frame = spark.createDataFrame([*rated, rated[0], (None, "t0-1", 5), ("r1", None, 5)], "name string, title string, rating int")
    found = recommendations.recommended_titles(frame, k=10, factors=4).collect()
    known = {(n, t) for n, t, _ in rated}
    assert len({(r.name, r["rank"]) for r in found}) == len(found) == 900
    assert not known & {(r.name, r.title) for r in found}
    counts = {t: sum(x == t for _, x, _ in rated) for t in {t for _, t, _ in rated}}
    popular = sorted(counts, key=counts.get, reverse=True)
    plain = sum(len(own & set([t for t in popular if (n, t) not in known][:10])) for n, own in hidden.items())
    assert sum(r.title in hidden[r.name] for r in found) > 2 * plain
    assert recommendations.recommended_titles(frame.limit(0)).count() == 0
