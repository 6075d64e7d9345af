"""Segments of cities with a similar profile, by k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.rates import ratio
from reportkit.operators.reuse import Reuse, materialize, stored
from reportkit.plans.cities import current_cities

SEGMENTS = 5
SEEDS = range(1, 5)


def indicators() -> dict[str, Column]:
    """What makes cities alike; null where an input is null or a divisor is 0."""
    return {
        "income": F.col("gdp_capita"), "development": F.col("idhm"),
        "urbanization": ratio("households_urban", "households"), "cars": ratio("cars", "pop_resident"),
    }


def segmented(rows: DataFrame, key: str, columns: Sequence[str], k: int = SEGMENTS,
              seeds: Sequence[int] = SEEDS) -> DataFrame:
    """``key``, ``segment`` from 1 to ``k`` and ``distance`` to the segment's mean, over scaled ``columns``.

    Each column is scaled to mean 0 and standard deviation 1 over the rows that have all of them; a
    constant one becomes 0. Other rows have no segment. k-means can end in a poor division, so it
    starts from several seeds and the division with the smallest squared distances counts.
    """
    values = F.array(*[F.col(c).cast("double") for c in columns])
    known = rows.where(F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v)))
    spread = known.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.avg, F.stddev_pop)]).first()
    if spread[0] is None:
        return rows.select(key, F.lit(None).cast("int").alias("segment"), F.lit(None).cast("double").alias("distance"))
    scaled = F.array(*[(F.col(c) - spread[f"avg_{c}"]) / F.lit(spread[f"stddev_pop_{c}"] or 1.0) for c in columns])
    with materialize(known.select(key, scaled.alias("at"), array_to_vector(scaled).alias("features")), Reuse.CACHE) as points:
        models = [KMeans(k=k, seed=seed, maxIter=40).fit(points) for seed in seeds]
        best = min(models, key=lambda m: m.summary.trainingCost)
        placed = stored(best.transform(points).select(key, "at", (F.col("prediction") + 1).alias("segment")), "segments")
    means = placed.groupBy("segment").agg(F.array(*[F.avg(F.get("at", F.lit(i))) for i in range(len(columns))]).alias("mean"))
    squares = F.aggregate(F.zip_with("at", "mean", lambda a, m: (a - m) * (a - m)), F.lit(0.0), lambda sum, d: sum + d)
    distances = placed.join(F.broadcast(means), "segment").select(key, "segment", F.sqrt(squares).alias("distance"))
    return rows.select(key).join(distances, key, "left")


def city_segments(spark: SparkSession, base: str, k: int = SEGMENTS) -> DataFrame:
    """Current cities in ``k`` segments of similar income, development, urbanization and car ownership."""
    current = current_cities(spark, base, ["pop_resident", "households", "households_urban", "idhm", "gdp_capita", "cars"])
    own = indicators()
    return segmented(stored(current.select("city_code", *[c.alias(n) for n, c in own.items()]), "cities"), "city_code", list(own), k)
