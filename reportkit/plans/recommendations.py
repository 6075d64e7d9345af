"""Titles to recommend to each reader, learned from what all readers rated."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators.dedup import first_receipts
from reportkit.operators.numbering import numbered
from reportkit.operators.relational import top_k_per_group
from reportkit.operators.reuse import stored
from reportkit.sources.tables import book_ratings

TITLES = 10
FACTORS = 16
LOWEST = 3


def recommended_titles(ratings: DataFrame, k: int = TITLES, factors: int = FACTORS, seed: int = 1) -> DataFrame:
    """Per ``name`` the ``k`` best titles that the reader hasn't rated: ``rank``, ``title`` and ``score``.

    ``ratings`` holds ``name``, ``title`` and ``rating``. Readers and titles get ``factors`` numbers each
    by alternating least squares, and a score is their product. What a reader rated tells their taste,
    and a high rating tells more than a low one. Readers who rated every title get no row.
    """
    rated = stored(ratings.where("name IS NOT NULL AND title IS NOT NULL").groupBy("name", "title").agg(
        F.sum(F.greatest(F.coalesce("rating", F.lit(LOWEST)) - LOWEST, F.lit(0)) + 1).cast("double").alias("weight")), "rated")
    # A reader's best titles are among the best of all, after leaving out at most 4 ** size rated ones.
    size = F.ceil(F.log(4.0, F.count("*"))).cast("int")
    readers = numbered(rated.groupBy("name").agg(size.alias("size")), "reader")
    titles = numbered(rated.select("title").distinct(), "book")
    known = stored(rated.join(readers, "name").join(titles, "title").select(
        F.col("reader").cast("int"), F.col("book").cast("int"), "weight"), "known")
    sizes = [r[0] for r in readers.select("size").distinct().collect()]
    if not sizes:
        return rated.select("name", F.lit(0).alias("rank"), "title", F.col("weight").alias("score"))
    model = ALS(rank=factors, maxIter=8, regParam=0.05, implicitPrefs=True, alpha=4.0, seed=seed,
                userCol="reader", itemCol="book", ratingCol="weight").fit(known)
    best = reduce(DataFrame.unionByName, [model.recommendForUserSubset(
        readers.where(F.col("size") == s).select(F.col("reader").cast("int")), k + 4 ** s) for s in sizes])
    fresh = best.select("reader", F.explode("recommendations").alias("r")).select(
        "reader", "r.book", F.col("r.rating").cast("double").alias("score")).join(known, ["reader", "book"], "left_anti")
    top = top_k_per_group(fresh, ["reader"], [F.desc("score"), F.col("book")], k)
    return top.join(readers, "reader").join(titles, "book").select("name", F.col("rank").cast("int").alias("rank"), "title", "score")


def title_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ten titles for every reader of the ratings feed."""
    return recommended_titles(first_receipts(book_ratings(spark, base), ["name", "title", "rating"]))
