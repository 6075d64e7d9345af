"""Jobs over the ratings feed.

Every job counts each ``rating_id`` once, from its earliest ``received_at``
row (``first_receipts``): one shuffle on ``rating_id`` that carries only the
columns the job needs, reduced map-side first. Aggregations that follow are
hash aggregations with partial aggregation, so a title or language holding a
large share of the rows is summed inside each map task and only one row per
group and task is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.parsing import title_match_form
from reportkit.functions.rates import first_token
from reportkit.operators.dedup import distinct_books, first_receipts
from reportkit.operators.relational import count_by, top_k, union_all, with_rating
from reportkit.operators.reuse import Reuse, across_policies, materialize, pin
from reportkit.sources.tables import book_catalogue, book_ratings

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def five_star_counts(ratings: DataFrame, policy: Reuse | str = Reuse.CACHE) -> DataFrame:
    """The ratings job: keep five-star ratings once, count them per language and per year.

    The filtered first receipts are materialized under ``policy`` and read by
    both counts. Output ``dimension, value, count``: language rows first in
    ascending language order, then year rows newest first. Pinned before the
    cache is released.
    """
    kept = with_rating(first_receipts(ratings, ["rating", "lang", "year"])).select("lang", "year")
    with materialize(kept, policy) as top:
        by_lang = count_by(top, "lang", ordered=False).select(
            F.lit("lang").alias("dimension"), F.col("lang").alias("value"), "count")
        by_year = count_by(top, "year", descending=True, ordered=False).select(
            F.lit("year").alias("dimension"), F.col("year").cast("string").alias("value"), "count")
        ordered = union_all(by_lang, by_year).orderBy(
            "dimension",
            F.when(F.col("dimension") == "lang", F.col("value")).asc_nulls_first(),
            F.when(F.col("dimension") == "year", F.col("value").cast("int")).desc_nulls_last())
        return pin(ordered)


def rating_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """The ratings job with the five-star ratings cached for both counts."""
    return five_star_counts(book_ratings(spark, base), Reuse.CACHE)


def rating_breakdown_all_policies(spark: SparkSession, base: str) -> DataFrame:
    """The ratings job once per reuse policy, tagged ``policy``; the counts never differ."""
    ratings = book_ratings(spark, base)
    return across_policies(lambda policy: five_star_counts(ratings, policy))


def rating_breakdown_without_reuse(spark: SparkSession, base: str) -> DataFrame:
    """The ratings job with each count recomputing the five-star ratings."""
    return five_star_counts(book_ratings(spark, base), Reuse.NONE)


def rating_breakdown_cached(spark: SparkSession, base: str) -> DataFrame:
    """The ratings job with the five-star ratings cached."""
    return five_star_counts(book_ratings(spark, base), Reuse.CACHE)


def rating_breakdown_checkpointed(spark: SparkSession, base: str) -> DataFrame:
    """The ratings job with the five-star ratings checkpointed at once."""
    return five_star_counts(book_ratings(spark, base), Reuse.CHECKPOINT)


def rating_breakdown_lazily_checkpointed(spark: SparkSession, base: str) -> DataFrame:
    """The ratings job with the five-star ratings checkpointed by their first use."""
    return five_star_counts(book_ratings(spark, base), Reuse.LAZY_CHECKPOINT)


def five_star_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Every first receipt whose rating is 5."""
    return with_rating(first_receipts(book_ratings(spark, base)))


def top_rated_count_by_lang(spark: SparkSession, base: str) -> DataFrame:
    """Five-star ratings per language, in language order."""
    kept = with_rating(first_receipts(book_ratings(spark, base), ["rating", "lang"]))
    return count_by(kept, "lang")


def top_rated_count_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Five-star ratings per publication year, newest first."""
    kept = with_rating(first_receipts(book_ratings(spark, base), ["rating", "year"]))
    return count_by(kept, "year", descending=True)


def top_rated_share_by_lang(spark: SparkSession, base: str) -> DataFrame:
    """Per language: ratings, five-star ratings and their share."""
    firsts = first_receipts(book_ratings(spark, base), ["rating", "lang"])
    return (firsts.groupBy("lang")
            .agg(F.count("*").alias("ratings"), F.count_if(F.col("rating") == 5).alias("five_star"))
            .withColumn("share", F.col("five_star") / F.col("ratings")))


def rating_distribution_by_lang(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each rating value side by side: one conditional aggregation, one pass."""
    firsts = first_receipts(book_ratings(spark, base), ["rating", "lang"])
    rating = F.col("rating")
    return firsts.groupBy("lang").agg(
        *[F.count_if(rating == v).alias(f"r{v}") for v in (3, 4, 5, 6)],
        F.count_if(rating.isNull() | ~rating.between(3, 6)).alias("other"),
    )


def title_average_rating(spark: SparkSession, base: str) -> DataFrame:
    """Per title and language: ratings, mean rating and five-star ratings."""
    firsts = first_receipts(book_ratings(spark, base), ["title", "lang", "rating"])
    return firsts.groupBy("title", "lang").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"),
        F.count_if(F.col("rating") == 5).alias("five_star"))


def top_titles_by_ratings(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated titles with their mean rating, ties by title."""
    firsts = first_receipts(book_ratings(spark, base), ["title", "rating"])
    per_title = firsts.groupBy("title").agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"))
    return top_k(per_title, "ratings", k, tiebreak=("title",))


def reader_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per reader: ratings, distinct titles, mean rating, first and last rating time.

    Distinct titles are counted by aggregating per (name, title) first and
    then per name, instead of a distinct aggregate that expands every row.
    """
    firsts = first_receipts(book_ratings(spark, base), ["name", "title", "rating", "rated_at"])
    per_title = firsts.groupBy("name", "title").agg(
        F.count("*").alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("c"),
        F.min("rated_at").alias("lo"), F.max("rated_at").alias("hi"))
    return per_title.groupBy("name").agg(
        F.sum("n").alias("ratings"), F.count("*").alias("titles"),
        (F.sum("s") / F.sum("c")).alias("avg_rating"),
        F.min("lo").alias("first_rated_at"), F.max("hi").alias("last_rated_at"))


def approx_distinct_reader_titles(spark: SparkSession, base: str, lg_config_k: int = 16) -> DataFrame:
    """Distinct (name, title) pairs per language from HyperLogLog sketches.

    Each pair is hashed to 64 bits and fed to a DataSketches HLL sketch with
    ``2**lg_config_k`` buckets (relative standard error about
    ``1.04 / sqrt(2**lg_config_k)``, 0.4% at the default); sketches merge
    map-side, so only one small sketch per language and task is shuffled.
    """
    ratings = book_ratings(spark, base)
    pair = F.xxhash64("name", "title")
    return ratings.groupBy("lang").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_config_k)).alias("pairs_approx"))


def approx_title_counts(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all rows, with approximate counts.

    One frequent-items sketch per task is merged, so distinct titles are never shuffled.
    A count exceeds the exact one by at most about ``share / 28`` of all rows, and is never below it.
    """
    most, tracked = math.ceil(1.1 / share), math.ceil(100 / share)
    totals = book_ratings(spark, base).agg(
        F.count("*").alias("rows"), F.expr(f"approx_top_k(title, {most}, {tracked})").alias("top"))
    return (totals.select("rows", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("rows") * F.lit(share))
            .select(F.col("t.item").alias("title"), F.col("t.count").alias("count_approx")))


def ratings_by_year_lang_cube(spark: SparkSession, base: str) -> DataFrame:
    """Counts and mean rating per (year, lang), per year, per lang and overall.

    Rows are first reduced to one per (year, lang); the cube then expands
    only those few rows, not the feed.
    """
    firsts = first_receipts(book_ratings(spark, base), ["year", "lang", "rating"])
    pairs = firsts.groupBy("year", "lang").agg(
        F.count("*").alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("c"))
    cubed = pairs.cube("year", "lang").agg(
        F.sum("n").alias("ratings"), (F.sum("s") / F.sum("c")).alias("avg_rating"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "year_lang").when(F.col("gid") == 1, "year")
             .when(F.col("gid") == 2, "lang").otherwise("all"))
    return cubed.select(level.alias("level"), "year", "lang", "ratings", "avg_rating")


def book_ratings_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows in the feed and distinct rating ids."""
    ratings = book_ratings(spark, base)
    return ratings.agg(F.count("*").alias("rows"), F.count_distinct("rating_id").alias("ratings"))


def late_ratings_report(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of rating time: ratings, those received over an hour late, longest delay."""
    firsts = first_receipts(book_ratings(spark, base), ["rated_at", "received_at"])
    delay = F.unix_micros("received_at") - F.unix_micros("rated_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(MICROS_PER_DAY)).cast("int"))
    per_day = firsts.select(day.alias("day"), delay.alias("delay")).groupBy("day").agg(
        F.count("*").alias("ratings"),
        F.count_if(F.col("delay") > MICROS_PER_HOUR).alias("late"),
        F.max("delay").alias("max_delay"))
    return per_day.select("day", "ratings", "late",
                          F.expr(f"max_delay div {1_000_000}").alias("max_delay_seconds"))


def ratings_feed_health(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of receipt: rows, exact repeats and re-sent ratings in the feed.

    An exact repeat is a row beyond the first of identical (rating_id,
    received_at) copies; a re-send is a distinct receipt of a rating after its
    first one. Copies are collapsed first, and each rating's first receipt
    comes from an aggregate joined back, so a rating delivered many times is
    never gathered into one task.
    """
    feed = book_ratings(spark, base).select("rating_id", "received_at")
    receipts = feed.groupBy("rating_id", "received_at").agg(F.count("*").alias("copies"))
    firsts = receipts.groupBy("rating_id").agg(F.min("received_at").alias("first_at"))
    marked = receipts.join(firsts, "rating_id")
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(MICROS_PER_DAY)).cast("int"))
    return marked.groupBy(day.alias("day")).agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("exact_repeats"),
        F.count_if(F.col("received_at") > F.col("first_at")).alias("resent"))


def ratings_per_main_author(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Mean reader rating per main author, matching titles by their normalised form.

    Ratings are reduced to one row per title match form *before* the join, so
    a title holding a large share of the feed joins as a single row and the
    join shuffles two small inputs.
    """
    firsts = first_receipts(ratings, ["title", "rating"])
    per_form = (firsts.select(title_match_form("title").alias("form"), "rating")
                .groupBy("form").agg(F.count("*").alias("n"), F.sum("rating").alias("s"),
                                     F.count("rating").alias("c")))
    books = (distinct_books(catalogue, ["title", "authors"])
             .select("book_id", title_match_form("title").alias("form"),
                     first_token("authors").alias("main_author"))
             .filter(F.col("form").isNotNull()))
    # One row per (book, form): every book has a single form, so rows count books.
    matched = books.join(per_form, "form")
    return matched.groupBy("main_author").agg(
        F.sum("n").alias("ratings"), F.count("*").alias("books"),
        (F.sum("s") / F.sum("c")).alias("avg_rating"))


def ratings_by_main_author(spark: SparkSession, base: str) -> DataFrame:
    """Mean reader rating per main author of the catalogue books whose titles match."""
    return ratings_per_main_author(book_ratings(spark, base), book_catalogue(spark, base))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs above return.

FIRST_RECEIPTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY received_at) AS rn FROM book_ratings)
WHERE rn = 1
"""

RATING_BREAKDOWN_SQL = f"""
WITH f AS ({FIRST_RECEIPTS_SQL}), top AS (SELECT * FROM f WHERE rating = 5)
SELECT dimension, value, count FROM (
  SELECT 'lang' AS dimension, lang AS value, count(*) AS count, 0 AS part, lang AS lk, NULL::INT AS yk
  FROM top GROUP BY lang
  UNION ALL
  SELECT 'year', CAST(year AS VARCHAR), count(*), 1, NULL, year FROM top GROUP BY year)
ORDER BY part, lk ASC NULLS FIRST, yk DESC NULLS LAST
"""

RATING_BREAKDOWN_ALL_POLICIES_SQL = f"""
WITH b AS ({RATING_BREAKDOWN_SQL}),
p AS (SELECT * FROM (VALUES ('none'), ('cache'), ('checkpoint'), ('lazy_checkpoint')) AS t(policy))
SELECT policy, dimension, value, count FROM p, b
"""

TOP_RATED_COUNT_BY_LANG_SQL = f"""
WITH f AS ({FIRST_RECEIPTS_SQL})
SELECT lang, count(*) AS count FROM f WHERE rating = 5 GROUP BY lang ORDER BY lang ASC NULLS FIRST
"""

TOP_RATED_COUNT_BY_YEAR_SQL = f"""
WITH f AS ({FIRST_RECEIPTS_SQL})
SELECT year, count(*) AS count FROM f WHERE rating = 5 GROUP BY year ORDER BY year DESC NULLS LAST
"""

TOP_RATED_SHARE_BY_LANG_SQL = f"""
WITH f AS ({FIRST_RECEIPTS_SQL})
SELECT lang, count(*) AS ratings, count(*) FILTER (WHERE rating = 5) AS five_star,
  CAST(count(*) FILTER (WHERE rating = 5) AS DOUBLE) / count(*) AS share
FROM f GROUP BY lang
"""

RATING_DISTRIBUTION_BY_LANG_SQL = f"""
WITH f AS ({FIRST_RECEIPTS_SQL})
SELECT lang,
  count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
  count(*) FILTER (WHERE rating = 5) AS r5, count(*) FILTER (WHERE rating = 6) AS r6,
  count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 3 AND 6) AS other
FROM f GROUP BY lang
"""

TITLE_AVERAGE_RATING_SQL = f"""
WITH f AS ({FIRST_RECEIPTS_SQL})
SELECT title, lang, count(*) AS ratings, avg(rating) AS avg_rating,
  count(*) FILTER (WHERE rating = 5) AS five_star
FROM f GROUP BY title, lang
"""

TOP_TITLES_BY_RATINGS_SQL = f"""
WITH f AS ({FIRST_RECEIPTS_SQL}),
t AS (SELECT title, count(*) AS ratings, avg(rating) AS avg_rating FROM f GROUP BY title)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ratings DESC, title ASC) AS INTEGER) AS rank, * FROM t)
WHERE rank <= 10
"""

READER_ACTIVITY_SQL = f"""
WITH f AS ({FIRST_RECEIPTS_SQL})
SELECT name, count(*) AS ratings, count(DISTINCT title) AS titles, avg(rating) AS avg_rating,
  min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM f GROUP BY name
"""

RATINGS_BY_YEAR_LANG_CUBE_SQL = f"""
WITH f AS ({FIRST_RECEIPTS_SQL})
SELECT CASE grouping(year, lang) WHEN 0 THEN 'year_lang' WHEN 1 THEN 'year' WHEN 2 THEN 'lang'
         ELSE 'all' END AS level,
  year, lang, count(*) AS ratings, avg(rating) AS avg_rating
FROM f GROUP BY CUBE (year, lang)
"""

BOOK_RATINGS_ROW_COUNT_SQL = """
SELECT count(*) AS rows, count(DISTINCT rating_id) AS ratings FROM book_ratings
"""

LATE_RATINGS_REPORT_SQL = f"""
WITH f AS ({FIRST_RECEIPTS_SQL}),
d AS (SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day,
        epoch_us(received_at) - epoch_us(rated_at) AS delay FROM f)
SELECT day, count(*) AS ratings, count(*) FILTER (WHERE delay > 3600000000) AS late,
  CAST(trunc(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day
"""

RATINGS_BY_MAIN_AUTHOR_SQL = f"""
WITH f AS ({FIRST_RECEIPTS_SQL}),
b AS (SELECT DISTINCT ON (book_id) book_id, title, authors FROM book_catalogue),
bf AS (SELECT book_id, lower(trim(regexp_replace(title, '\\s+', ' ', 'g'))) AS form,
         split_part(authors, '-', 1) AS main_author FROM b),
rf AS (SELECT lower(trim(regexp_replace(title, '\\s+', ' ', 'g'))) AS form, rating FROM f)
SELECT main_author, count(*) AS ratings, count(DISTINCT book_id) AS books, avg(rating) AS avg_rating
FROM bf JOIN rf ON bf.form = rf.form
GROUP BY main_author
"""

FIVE_STAR_RATINGS_SQL = f"SELECT * FROM ({FIRST_RECEIPTS_SQL}) WHERE rating = 5"

RATINGS_FEED_HEALTH_SQL = """
WITH r AS (SELECT rating_id, received_at, count(*) AS copies FROM book_ratings GROUP BY 1, 2),
f AS (SELECT rating_id, min(received_at) AS first_at FROM r GROUP BY 1)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, CAST(sum(copies) AS BIGINT) AS rows,
  CAST(sum(copies - 1) AS BIGINT) AS exact_repeats, count(*) FILTER (WHERE received_at > first_at) AS resent
FROM r JOIN f USING (rating_id) GROUP BY 1
"""
