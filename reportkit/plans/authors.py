"""The standing of authors in the network of co-authors.

An author's influence is what a reader who wanders this network meets: with a chance of
``DAMPING`` the next author is a co-author of the last one, chosen by the number of shared
books, and otherwise any author. It is the solution of a sparse linear system, found by
repeated products of the matrix with a vector. Each product is a join of the links with the
authors' values and a sum for each author, so a busy author is summed map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators.reuse import stored
from reportkit.plans.catalogue import coauthor_pairs

DAMPING = 0.85
TOLERANCE = 1e-9
STEPS_AT_ONCE = 6


def network_influence(pairs: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``author``, ``coauthors`` and ``influence`` of everyone in ``pairs`` (``author_a``, ``author_b``, ``books``).

    Influences sum to 1. Each pair is given once, and its authors differ. Links count alike in both
    directions, so all eigenvalues of the matrix are real and within ``damping``: Chebyshev's weights
    then reach the solution in about a quarter of the steps that plain repetition takes. Steps go on
    until no influence changes by more than ``tolerance`` of itself.
    """
    links = stored(pairs.select(F.explode(F.array(
        F.struct(F.col("author_a").alias("to"), F.col("author_b").alias("from"), "books"),
        F.struct(F.col("author_b").alias("to"), F.col("author_a").alias("from"), "books"))).alias("l")).select("l.*"), "links")
    totals = links.groupBy("from").agg(F.count("*").alias("coauthors"), F.sum("books").alias("total"))
    authors = stored(totals.withColumn("id", F.monotonically_increasing_id()), "authors")
    n = authors.count()
    if not n:
        return authors.select(F.col("from").alias("author"), "coauthors", F.lit(None).cast("double").alias("influence"))
    ids = authors.select(F.col("from").alias("to"), F.col("id").alias("to_id"))
    weighted = links.join(authors, "from").join(ids, "to").select(
        "to_id", F.col("id").alias("from_id"), (F.lit(damping) * F.col("books") / F.col("total")).alias("weight"))
    # A link to oneself without a weight carries an author's own values into the next step.
    matrix = stored(weighted.unionByName(authors.select(
        F.col("id").alias("to_id"), F.col("id").alias("from_id"), F.lit(None).cast("double").alias("weight"))), "matrix")
    own = F.col("weight").isNull()
    values = authors.select("id", F.lit(1 / n).alias("now"), F.lit(1 / n).alias("before"))
    factor, step = 1.0, 0
    while True:
        for _ in range(STEPS_AT_ONCE):
            factor = {0: 1.0, 1: 1 / (1 - damping ** 2 / 2)}.get(step, 1 / (1 - damping ** 2 * factor / 4))
            step += 1
            met = matrix.join(values, matrix.from_id == values.id).groupBy("to_id").agg(
                F.sum(F.col("weight") * F.col("now")).alias("product"),
                F.max(F.when(own, F.col("now"))).alias("now"), F.max(F.when(own, F.col("before"))).alias("before"))
            following = F.lit(factor) * (F.col("product") + (1 - damping) / n - F.col("before")) + F.col("before")
            values = met.select(F.col("to_id").alias("id"), following.alias("following"), "now").select(
                "id", F.col("following").alias("now"), F.col("now").alias("before"))
        values = stored(values, "influence")
        change = values.agg(F.max(F.abs(F.col("now") - F.col("before")) / F.abs("now"))).first()[0]
        if change <= tolerance or math.isnan(change):
            break
    return authors.join(values, "id").select(F.col("from").alias("author"), "coauthors", F.col("now").alias("influence"))


def author_influence(spark: SparkSession, base: str) -> DataFrame:
    """The influence of every author of the catalogue who shares a book with another one."""
    return network_influence(coauthor_pairs(spark, base))
