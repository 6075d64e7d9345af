"""Jobs over the book catalogue export.

Records sharing a ``book_id`` are identical copies, so every job that counts
books first keeps one record per ``book_id`` (one shuffle on the id) and then
aggregates. Author lists are split with array expressions inside the JVM;
exploding a book's own authors is per row and bounded by that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.parsing import (
    is_blank, parse_month_day_year, parse_unsigned_int, plain_decimal,
)
from reportkit.functions.rates import first_token
from reportkit.operators.dedup import distinct_books
from reportkit.operators.graph import components
from reportkit.operators.relational import flag_order
from reportkit.operators.reuse import scratch_path, stored
from reportkit.sources.tables import BOOK_CATALOGUE_SCHEMA, book_catalogue


def with_main_author(catalogue: DataFrame, sep: str = "-") -> DataFrame:
    """Add ``main_author``: ``authors`` up to the first ``sep``, untrimmed, case as written."""
    return catalogue.withColumn("main_author", first_token("authors", sep))


def author_list(authors: Column | str, sep: str = "-") -> Column:
    """Authors split at every ``sep``, each trimmed of white space, empty parts dropped."""
    authors = F.col(authors) if isinstance(authors, str) else authors
    parts = F.transform(F.split(authors, sep), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda p: p != F.lit(""))


def main_author(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue job: every record as stored, with its main author."""
    catalogue = book_catalogue(spark, base)
    return with_main_author(catalogue.select("book_id", "title", "authors"))


def books_per_main_author(spark: SparkSession, base: str) -> DataFrame:
    """Books per main author (authors up to the first hyphen), each book_id once."""
    books = with_main_author(distinct_books(book_catalogue(spark, base), ["authors"]))
    return books.groupBy("main_author").agg(F.count("*").alias("books"))


def author_book_counts(spark: SparkSession, base: str) -> DataFrame:
    """Books per author over every named author; and how often the author comes first."""
    books = distinct_books(book_catalogue(spark, base), ["authors"])
    listed = books.select(author_list("authors").alias("names"))
    exploded = listed.select(F.explode(F.array_distinct("names")).alias("author"),
                             F.get("names", 0).alias("first"))
    return exploded.groupBy("author").agg(
        F.count("*").alias("books"),
        F.count_if(F.col("author") == F.col("first")).alias("first_position_books"))


def coauthor_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Books per unordered pair of different authors, ``author_a < author_b``.

    Each author of a book's (distinct, sorted) list is emitted with the rest of
    the list behind it, which then gives the pairs: no row ever holds all pairs of a book.
    """
    books = distinct_books(book_catalogue(spark, base), ["authors"])
    names = books.select(F.array_sort(F.array_distinct(author_list("authors"))).alias("l"))
    first = names.select("l", F.posexplode("l").alias("at", "author_a"))
    pairs = first.select("author_a", F.explode(F.slice("l", F.col("at") + 2, F.size("l"))).alias("author_b"))
    return pairs.groupBy("author_a", "author_b").agg(F.count("*").alias("books"))


def one_spaced(text: Column | str) -> Column:
    """``text`` trimmed, lower-cased and with every run of white space as one space; null if nothing is left."""
    return F.nullif(F.trim(F.lower(F.regexp_replace(text, r"\s+", " "))), F.lit(""))


def group_editions(books: DataFrame) -> DataFrame:
    """Add ``work_id``, the smallest ``book_id`` of a book's work, and ``editions``, its number of books.

    Books that share a 13-digit ISBN, or both title and main author, are editions of one work, as
    are books joined by a chain of such links. Each book is linked with the smallest id that shares
    its key, so a key that many books share gives one link a book.
    """
    isbn = F.regexp_replace("isbn13", r"^\s+|\s+$", "")
    title, author = one_spaced("title"), one_spaced(first_token("authors", "-"))
    keys = F.array_compact(F.array(
        F.when(isbn.rlike(r"^[0-9]{13}\z"), F.struct(isbn.alias("a"), F.lit("").alias("b"))),
        F.when(title.isNotNull() & author.isNotNull(), F.struct(title.alias("a"), author.alias("b")))))
    keyed = books.select("book_id", F.explode(keys).alias("k")).select("book_id", "k.*")
    smallest = keyed.groupBy("a", "b").agg(F.min("book_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = keyed.join(smallest, ["a", "b"]).select(F.col("book_id").alias("a"), F.col("first").alias("b"))
    works = components(links).select(F.col("node").alias("book_id"), F.col("component").alias("work_id"))
    sizes = works.groupBy("work_id").agg(F.count("*").alias("editions"))
    return books.join(works.join(sizes, "work_id"), "book_id", "left").withColumns({
        "work_id": F.coalesce("work_id", "book_id"), "editions": F.coalesce("editions", F.lit(1).cast("long"))})


def catalogue_works(spark: SparkSession, base: str) -> DataFrame:
    """Which books of the catalogue are editions of the same work."""
    books = distinct_books(book_catalogue(spark, base), ["title", "authors", "isbn13"])
    return group_editions(stored(books, "books")).select("book_id", "title", "work_id", "editions")


def merge_editions(books: DataFrame) -> DataFrame:
    """One row per work of typed ``books`` with their ``work_id`` and ``editions``.

    Title, authors and publisher come from the edition with the most ratings, then the smallest id.
    """
    rated = F.col("ratings_count").isNotNull() & F.col("average_rating").isNotNull()
    first = F.min_by(F.struct("title", "authors", "publisher"), flag_order("ratings_count", "book_id"))
    return books.groupBy("work_id").agg(
        first.alias("shown"), F.first("editions").alias("editions"),
        F.array_size(F.collect_set("language_code")).cast("long").alias("languages"),
        F.min("publication_date").alias("first_published"), F.sum("ratings_count").alias("ratings"),
        F.try_divide(F.sum(F.when(rated, F.col("average_rating") * F.col("ratings_count"))),
                     F.sum(F.when(rated, F.col("ratings_count"))).cast("double")).alias("avg_rating"),
    ).select("work_id", "shown.*", "editions", "languages", "first_published", "ratings", "avg_rating")


def work_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """The whole catalogue job: type the records, merge the editions of each work and write the works as a table."""
    typed = stored(type_catalogue(book_catalogue(spark, base)).drop("rejects"), "books")
    return stored(merge_editions(group_editions(typed)), "works")


def catalogue_duplicate_isbns(spark: SparkSession, base: str) -> DataFrame:
    """ISBN-13 values (trimmed) shared by two or more books, with how many and the id range."""
    books = distinct_books(book_catalogue(spark, base), ["isbn13"])
    isbn = F.regexp_replace("isbn13", r"^\s+|\s+$", "")
    keyed = books.select("book_id", isbn.alias("isbn13")).filter(F.col("isbn13") != "")
    return (keyed.groupBy("isbn13")
            .agg(F.count("*").alias("books"), F.min("book_id").alias("min_book_id"),
                 F.max("book_id").alias("max_book_id"))
            .filter(F.col("books") >= 2))


def books_by_publication_year(spark: SparkSession, base: str) -> DataFrame:
    """Books per year of a valid M/D/YYYY publication date; NULL year for missing or invalid dates."""
    books = distinct_books(book_catalogue(spark, base), ["publication_date"])
    years = books.select(F.year(parse_month_day_year("publication_date")).alias("year"))
    return years.groupBy("year").agg(F.count("*").alias("books"))


def publisher_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per publisher: books, total ratings and the ratings-weighted average rating."""
    books = distinct_books(book_catalogue(spark, base), ["publisher", "average_rating", "ratings_count"])
    typed = books.select(
        "publisher",
        plain_decimal("average_rating", "double").alias("avg"),
        parse_unsigned_int("ratings_count", "long").alias("cnt"))
    both = F.col("avg").isNotNull() & F.col("cnt").isNotNull()
    return typed.groupBy("publisher").agg(
        F.count("*").alias("books"),
        F.sum("cnt").alias("ratings"),
        F.try_divide(F.sum(F.when(both, F.col("avg") * F.col("cnt"))),
                     F.sum(F.when(both, F.col("cnt"))).cast("double")).alias("weighted_rating"))


def language_code_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per language code as stored: books and the mean of positive page counts."""
    books = distinct_books(book_catalogue(spark, base), ["language_code", "num_pages"])
    pages = parse_unsigned_int("num_pages")
    return books.groupBy("language_code").agg(
        F.count("*").alias("books"),
        F.avg(F.when(pages > 0, pages)).alias("avg_pages"))


# ---------------------------------------------------------------------------
# Typed ingest with a quarantine.

def catalogue_parsers() -> dict[str, Column]:
    """The typed form of each text field that has one."""
    return {
        "average_rating": plain_decimal("average_rating", "double"),
        "num_pages": parse_unsigned_int("num_pages", "int"),
        "ratings_count": parse_unsigned_int("ratings_count", "long"),
        "text_reviews_count": parse_unsigned_int("text_reviews_count", "long"),
        "publication_date": parse_month_day_year("publication_date"),
    }

TYPED_CATALOGUE_COLUMNS = [
    "book_id", "title", "authors", "average_rating", "isbn", "isbn13", "language_code",
    "num_pages", "ratings_count", "text_reviews_count", "publication_date", "publisher",
]


def type_catalogue(catalogue: DataFrame) -> DataFrame:
    """One typed row per book plus ``rejects``: the non-blank values that did not parse."""
    books = distinct_books(catalogue)
    parsers = catalogue_parsers()
    rejects = F.filter(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"),
                 (~is_blank(F.col(name)) & parser.isNull()).alias("bad"))
        for name, parser in parsers.items()
    ]), lambda r: F.coalesce(r["bad"], F.lit(False)))
    typed = {name: F.when(~is_blank(F.col(name)), parser) for name, parser in parsers.items()}
    return books.select(
        *[typed.get(c, F.col(c)).alias(c) for c in TYPED_CATALOGUE_COLUMNS],
        F.transform(rejects, lambda r: F.struct(r["column_name"].alias("column_name"),
                                                r["value"].alias("value"))).alias("rejects"))


def catalogue_parse_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per typed catalogue field: distinct books, non-blank values and values that do not parse."""
    books = distinct_books(book_catalogue(spark, base))
    parsers = catalogue_parsers()
    aggs = [F.count("*").alias("books")]
    for name, parser in parsers.items():
        present = ~is_blank(F.col(name))
        aggs += [F.count_if(present).alias(f"n_{name}"),
                 F.count_if(present & parser.isNull()).alias(f"r_{name}")]
    entries = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"n_{name}").alias("non_blank"),
                                 F.col(f"r_{name}").alias("rejected")) for name in parsers])
    return (books.agg(*aggs).select("books", F.explode(entries).alias("e"))
            .select("e.column_name", "books", "e.non_blank", "e.rejected"))


def ingest_catalogue(spark: SparkSession, source: str, table: str, quarantine: str) -> dict[str, int]:
    """Type the catalogue at ``source`` into ``table``; unparseable values go to ``quarantine``.

    The typed books are written once with their rejected values, and both outputs
    are cut from that table; neither may exist yet. Returns the number of books written and of values quarantined.
    """
    raw = spark.read.schema(BOOK_CATALOGUE_SCHEMA).parquet(source)
    typed = stored(type_catalogue(raw), "typed-catalogue")
    typed.drop("rejects").write.parquet(table)
    (typed.select("book_id", F.explode("rejects").alias("r"))
     .select("book_id", "r.column_name", "r.value")
     .write.parquet(quarantine))
    return {"books": spark.read.parquet(table).count(),
            "quarantined": spark.read.parquet(quarantine).count()}


def book_catalogue_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Run the typed ingest into a fresh folder under the checkpoint folder; return the table."""
    root = scratch_path(spark, "book_catalogue_ingest")
    ingest_catalogue(spark, f"{base.rstrip('/')}/book_catalogue.parquet",
                     f"{root}/table", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/table")


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs above return.

DISTINCT_BOOKS_SQL = "SELECT DISTINCT ON (book_id) * FROM book_catalogue"
_PLAIN_DECIMAL = r"'^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$'"
_PLAIN_UINT = r"'^\s*(\d+)\s*$'"
_MDY = r"'^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$'"


def _uint_sql(c: str, t: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_PLAIN_UINT}) THEN TRY_CAST(regexp_extract({c}, {_PLAIN_UINT}, 1) AS {t}) END"


def _decimal_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_PLAIN_DECIMAL}) THEN CAST(regexp_extract({c}, {_PLAIN_DECIMAL}, 1) AS DOUBLE) END"


def _mdy_sql(c: str) -> str:
    core = f"regexp_extract({c}, {_MDY}, 1) || '/' || regexp_extract({c}, {_MDY}, 2) || '/' || regexp_extract({c}, {_MDY}, 3)"
    return f"CASE WHEN regexp_matches({c}, {_MDY}) THEN CAST(try_strptime({core}, '%m/%d/%Y') AS DATE) END"


_AUTHOR_LIST_SQL = ("list_filter(list_transform(string_split(authors, '-'), "
                    "lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')), lambda p: p <> '')")

MAIN_AUTHOR_SQL = """
SELECT book_id, title, authors,
  CASE WHEN authors IS NULL THEN NULL ELSE split_part(authors, '-', 1) END AS main_author
FROM book_catalogue
"""

BOOKS_PER_MAIN_AUTHOR_SQL = f"""
SELECT split_part(authors, '-', 1) AS main_author, count(*) AS books
FROM ({DISTINCT_BOOKS_SQL}) GROUP BY 1
"""

AUTHOR_BOOK_COUNTS_SQL = f"""
WITH b AS (SELECT book_id, {_AUTHOR_LIST_SQL} AS names FROM ({DISTINCT_BOOKS_SQL})),
e AS (SELECT book_id, unnest(list_distinct(names)) AS author, names[1] AS first FROM b)
SELECT author, count(*) AS books, count(*) FILTER (WHERE author = first) AS first_position_books
FROM e GROUP BY author
"""

COAUTHOR_PAIRS_SQL = f"""
WITH b AS (SELECT book_id, list_distinct({_AUTHOR_LIST_SQL}) AS names FROM ({DISTINCT_BOOKS_SQL})),
e AS (SELECT book_id, unnest(names) AS a FROM b)
SELECT x.a AS author_a, y.a AS author_b, count(*) AS books
FROM e x JOIN e y ON x.book_id = y.book_id AND x.a < y.a
GROUP BY 1, 2
"""

CATALOGUE_DUPLICATE_ISBNS_SQL = f"""
WITH b AS (SELECT book_id, regexp_replace(isbn13, '^\\s+|\\s+$', '', 'g') AS isbn13 FROM ({DISTINCT_BOOKS_SQL}))
SELECT isbn13, count(*) AS books, min(book_id) AS min_book_id, max(book_id) AS max_book_id
FROM b WHERE isbn13 <> '' GROUP BY isbn13 HAVING count(*) >= 2
"""

BOOKS_BY_PUBLICATION_YEAR_SQL = f"""
SELECT CAST(year({_mdy_sql("publication_date")}) AS INTEGER) AS year, count(*) AS books
FROM ({DISTINCT_BOOKS_SQL}) GROUP BY 1
"""

PUBLISHER_RATING_SUMMARY_SQL = f"""
WITH t AS (SELECT publisher, {_decimal_sql("average_rating")} AS avg,
             {_uint_sql("ratings_count", "BIGINT")} AS cnt FROM ({DISTINCT_BOOKS_SQL}))
SELECT publisher, count(*) AS books, CAST(sum(cnt) AS BIGINT) AS ratings,
  sum(avg * cnt) FILTER (WHERE avg IS NOT NULL AND cnt IS NOT NULL)
    / nullif(CAST(sum(cnt) FILTER (WHERE avg IS NOT NULL AND cnt IS NOT NULL) AS DOUBLE), 0) AS weighted_rating
FROM t GROUP BY publisher
"""

LANGUAGE_CODE_SUMMARY_SQL = f"""
WITH t AS (SELECT language_code, {_uint_sql("num_pages", "INTEGER")} AS pages FROM ({DISTINCT_BOOKS_SQL}))
SELECT language_code, count(*) AS books, avg(pages) FILTER (WHERE pages > 0) AS avg_pages
FROM t GROUP BY language_code
"""

BOOK_CATALOGUE_INGEST_SQL = f"""
SELECT book_id, title, authors, {_decimal_sql("average_rating")} AS average_rating, isbn, isbn13,
  language_code, {_uint_sql("num_pages", "INTEGER")} AS num_pages,
  {_uint_sql("ratings_count", "BIGINT")} AS ratings_count,
  {_uint_sql("text_reviews_count", "BIGINT")} AS text_reviews_count,
  {_mdy_sql("publication_date")} AS publication_date, publisher
FROM ({DISTINCT_BOOKS_SQL})
"""

CATALOGUE_PARSE_QUALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) AS books, "
    f"count(*) FILTER (WHERE {name} IS NOT NULL AND NOT regexp_matches({name}, '^\\s*$')) AS non_blank, "
    f"count(*) FILTER (WHERE {name} IS NOT NULL AND NOT regexp_matches({name}, '^\\s*$') AND ({parsed}) IS NULL) AS rejected "
    f"FROM ({DISTINCT_BOOKS_SQL})"
    for name, parsed in [
        ("average_rating", _decimal_sql("average_rating")),
        ("num_pages", _uint_sql("num_pages", "INTEGER")),
        ("ratings_count", _uint_sql("ratings_count", "BIGINT")),
        ("text_reviews_count", _uint_sql("text_reviews_count", "BIGINT")),
        ("publication_date", _mdy_sql("publication_date")),
    ])
