"""Rated titles matched to catalogue titles despite typing errors.

Two texts within two edits of each other become equal when up to two characters are removed
from each. All such remainders are hashed and joined, so no title is compared with all others,
and the pairs that meet are confirmed by their edit distance.

The number of remainders grows with the square of a text's length. Texts beyond ``LONG``
characters are therefore cut in halves: of two edits at most one falls into one of the halves,
so that a half with one character less is enough to meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.parsing import title_match_form
from reportkit.operators.dedup import distinct_books, first_receipts
from reportkit.operators.reuse import stored
from reportkit.sources.tables import book_catalogue, book_ratings

EDITS = 2
LONG = 40


def _without(text: Column, at: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))


def one_removed(text: Column) -> Column:
    """``text`` itself and with each of its characters removed."""
    return F.concat(F.array(text), F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: _without(text, i)))


def two_removed(text: Column) -> Column:
    """``text`` with up to two of its characters removed."""
    return F.concat(one_removed(text), F.flatten(F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.transform(
        F.sequence(i, F.greatest(F.length(text) - 1, i)), lambda j: _without(_without(text, i), j)))))


def _half_keys(text: Column, length: Column, slack: int) -> Column:
    """Keys of both halves that a text of ``length`` has, each up to ``slack`` characters longer or shorter here."""
    half = F.floor(length / 2).cast("int")

    def hashed(part: Column, side: str) -> Column:
        return F.transform(one_removed(part), lambda t: F.xxhash64(t, F.lit(side), length))

    return F.concat(*[keys for more in range(-slack, slack + 1) for keys in (
        hashed(F.left(text, half + more), "left"), hashed(F.right(text, length - half + more), "right"))])


def edit_keys(text: Column, probing: bool) -> Column:
    """Hashes of which two texts share one if they are at most two edits apart and one of them is ``probing``."""
    length = F.length(text)
    short = F.when(length <= LONG + EDITS, F.transform(two_removed(text), lambda t: F.xxhash64(t)))
    lengths = range(-EDITS, EDITS + 1) if probing else [0]
    halves = F.concat(*[_half_keys(text, length + more, int(probing)) for more in lengths])
    nothing = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(F.coalesce(short, nothing), F.when(length > LONG, halves).otherwise(nothing)))


def close_texts(one: DataFrame, two: DataFrame) -> DataFrame:
    """Pairs of ``one.text`` and ``two.other`` with a ``distance`` of at most two edits. Each text is given once."""
    def keyed(df: DataFrame, name: str, probing: bool) -> DataFrame:
        return df.select(F.xxhash64(name).alias(f"{name}_id"), F.explode(edit_keys(F.col(name), probing)).alias("key"))

    met = keyed(one, "text", True).join(keyed(two, "other", False), "key").select("text_id", "other_id").distinct()
    named = met.join(one.select("text", F.xxhash64("text").alias("text_id")), "text_id").join(
        two.select("other", F.xxhash64("other").alias("other_id")), "other_id")
    return named.select("text", "other", F.levenshtein("text", "other", EDITS).alias("distance")).where("distance >= 0")


def fuzzy_title_matches(spark: SparkSession, base: str) -> DataFrame:
    """Rated and catalogue titles that differ by at most two typing errors, with their ratings and books."""
    def forms(rows: DataFrame, name: str, count: str) -> DataFrame:
        counted = rows.groupBy("title").agg(F.count("*").alias("n"))  # repeated titles are normalised once
        return stored(counted.groupBy(title_match_form("title").alias(name)).agg(
            F.sum("n").alias(count)).where(F.col(name) != ""), count)

    rated = forms(first_receipts(book_ratings(spark, base), ["title"]), "text", "ratings")
    listed = forms(distinct_books(book_catalogue(spark, base), ["title"]), "other", "books")
    return close_texts(rated, listed).join(rated, "text").join(listed, "other").select(
        F.col("text").alias("rated_title"), F.col("other").alias("catalogue_title"), "distance", "ratings", "books")

