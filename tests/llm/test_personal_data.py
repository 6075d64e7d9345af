"""Personal data against plain regular expressions and a plain check digit."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from reportkit.llm.personal_data import document_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    own = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 13 <= len(own) <= 19 and sum(
            d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(own))) % 10 == 0
    return kind == "email" or 9 <= len(own) <= 15


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


def run(spark, folder, texts):
    spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string").write.parquet(
        f"{folder}/documents.parquet")
    return {r.doc_id: r for r in document_personal_data(spark, folder).collect()}


def test_sure_spans_equal_plain_patterns(spark, scratch):
    rng = np.random.default_rng(3)
    # Made up for this test, like all numbers and addresses here: pieces that build and break the patterns.
    pieces = ["a", "B7", "@", ".", "-", "+", "%", " ", "  ", "(", ")", "é", "𝄞", "4111 1111 1111 1111", "4111111111111112",
              "1.2.3.4", "255.256.1.1", "007", "x@y.z", "+1 (974) 555-3436", "+49", "12", "0", "9", "\n", "5500-0000-0000-0004"]
    texts = ["".join(rng.choice(pieces, rng.integers(1, 25))) for _ in range(1500)]
    texts += [None, "", "a@" + "b." * 50_000 + "c", "+1" + " (" * 50_000, "1-" * 5000, "mail me: x@y.org, " * 300, "𝄞 é a@b.c"]
    found = run(spark, scratch, texts)
    for k, text in enumerate(texts):
        spans, row = plain_spans(text), found[k]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in spans) for kind in PLAIN], text
        joined = [":".join(map(str, s)) for s in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(row.spans.split(",")) | {""}


# Made-up people and numbers. The second part of each pair is what must be found beyond the sure patterns.
LOOSE = [("Please call (974) 555-3436 today", "(974) 555-3436"), ("Tel: 030 555 1234.", "030 555 1234"),
         ("contact jo.doe (at) example.com now", "jo.doe (at) example.com"), ("said Mr. John Smith to us", "John Smith"),
         ("order 974 555 3436 was sent", None), ("version 10.200.3000", None), ("in The Big House they", None),
         ("at the Red Lion they met", None), ("visa card 4111 1111 1111 1112 ok", "4111 1111 1111 1112"),
         ("token=4111111111111112", None)]


@pytest.mark.parametrize("copies", [1, 40])
def test_labellers_add_looser_spans(spark, scratch, copies):
    found = run(spark, scratch, [text for text, _ in LOOSE] * copies + ["mail a@b.com or call +1 974 555 3436"] * copies)
    for k, (text, span) in enumerate(LOOSE):
        assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in found[k].spans.split(",") if s)] == (
            [span] if span else []), text


def test_long_runs_are_read_once(spark, scratch):
    found = run(spark, scratch, ["a" * 1_000_000, "1" * 1_000_000, "1.1-" * 200_000, "A" * 1_000_000])
    assert {r.spans for r in found.values()} == {""}


def test_a_table_without_rows_has_no_spans(spark, scratch):
    assert run(spark, scratch, []) == {}
