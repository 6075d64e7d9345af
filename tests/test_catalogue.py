"""Author lists and pairs against a brute-force count on rows built here."""

from __future__ import annotations

import itertools
from collections import Counter


from reportkit.plans import catalogue
from reportkit.sources.tables import BOOK_CATALOGUE_SCHEMA

# Made-up catalogue records covering empty, leading, repeated, padded and cased authors.
AUTHORS = ["Ann Lee-Bo Chen", "Bo Chen - Ann Lee", " ann lee-Ann Lee", "-Cy Dorn", "", None,
           "Cy Dorn-Cy Dorn-Ed Fay", "Ed Fay-Ann Lee-Bo Chen-Cy Dorn", "Solo"]


def _books(spark, base):
    rows = [(i, f"T{i}", a) + (None,) * 9 for i, a in enumerate(AUTHORS)]
    rows.append(rows[0])  # an exported-twice record
    df = spark.createDataFrame(rows, BOOK_CATALOGUE_SCHEMA)
    df.write.parquet(f"{base}/book_catalogue.parquet")


def _names(authors):
    if authors is None:
        return []
    out = []
    for part in authors.split("-"):
        part = part.strip()
        if part and part not in out:
            out.append(part)
    return out


def test_author_counts_and_pairs(spark, scratch):
    _books(spark, scratch)
    want_books, want_first, want_pairs = Counter(), Counter(), Counter()
    for authors in AUTHORS:
        names = _names(authors)
        want_books.update(names)
        if names:
            want_first[names[0]] += 1
        want_pairs.update(itertools.combinations(sorted(names), 2))
    got = {r.author: (r.books, r.first_position_books)
           for r in catalogue.author_book_counts(spark, scratch).collect()}
    assert got == {a: (want_books[a], want_first[a]) for a in want_books}
    pairs = {(r.author_a, r.author_b): r.books for r in catalogue.coauthor_pairs(spark, scratch).collect()}
    assert pairs == dict(want_pairs)


def test_main_author_keeps_every_record(spark, scratch):
    _books(spark, scratch)
    got = catalogue.main_author(spark, scratch).orderBy("book_id").select("main_author").collect()
    assert [r[0] for r in got] == ["Ann Lee", "Ann Lee", "Bo Chen ", " ann lee", "", "", None, "Cy Dorn",
                                  "Ed Fay", "Solo"]
    per_book = dict(catalogue.books_per_main_author(spark, scratch).select("main_author", "books").collect())
    assert per_book["Ann Lee"] == 1 and per_book[""] == 2 and per_book[None] == 1


def test_ingest_quarantines_unparseable_values(spark, scratch):
    # Made-up records with values that do not parse.
    rows = [(1, "t", "a", "4.12", "i", "j", "eng", "300", "12", "3", "3/6/1943", "p"),
            (2, "t", "a", "4,1", "i", "j", "eng", "ca. 300", " 7 ", "", "2/31/1987", "p"),
            (3, "t", "a", "NaN", "i", "j", "eng", "0", "five", None, " 12/1/2001 ", "p")]
    src = f"{scratch}/src"
    spark.createDataFrame(rows, BOOK_CATALOGUE_SCHEMA).write.parquet(src)
    counts = catalogue.ingest_catalogue(spark, src, f"{scratch}/table", f"{scratch}/quarantine")
    assert counts == {"books": 3, "quarantined": 5}
    bad = {(r.book_id, r.column_name) for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert bad == {(2, "average_rating"), (2, "num_pages"), (2, "publication_date"),
                   (3, "average_rating"), (3, "ratings_count")}
    typed = {r.book_id: r for r in spark.read.parquet(f"{scratch}/table").collect()}
    assert typed[2].ratings_count == 7 and typed[2].text_reviews_count is None
    assert str(typed[3].publication_date) == "2001-12-01" and typed[3].num_pages == 0


def test_works_equal_a_plain_union(spark):
    """Editions by shared ISBN, by title and author in other case or spacing, and by chains of both."""
    # Made-up records: id, title, authors, ISBN-13.
    rows = [(9, "The  Sea ", "Ann Lee-Bo Chen", "9780000000001"), (2, "the sea", "ANN LEE ", None),
            (5, "Other", None, " 9780000000001"), (7, "Alone", "Ann Lee", "9.78E+12"), (8, "Odd", "X", "9.78E+12"),
            (3, " ", "Ann Lee", None), (4, "", "Ann Lee", None), (6, None, None, None), (1, "Other", "Y", "9780000000002"),
            (10, "other", "y-Z", "123")]
    books = spark.createDataFrame(rows, "book_id long, title string, authors string, isbn13 string")
    work = {r[0]: r[0] for r in rows}

    def keys(row):
        title, author = (" ".join((t or "").lower().split()) for t in (row[1], (row[2] or "").split("-")[0]))
        isbn = (row[3] or "").strip()
        return ({isbn} if len(isbn) == 13 and isbn.isdigit() else set()) | (
            {(title, author)} if title and author else set())

    for _ in rows:
        for a, b in itertools.product(rows, rows):
            if keys(a) & keys(b):
                work[a[0]] = work[b[0]] = min(work[a[0]], work[b[0]])
    sizes = Counter(work.values())
    got = {r["book_id"]: (r["work_id"], r["editions"]) for r in catalogue.group_editions(books).collect()}
    assert got == {k: (w, sizes[w]) for k, w in work.items()}
