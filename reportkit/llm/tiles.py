"""Comparison of all members of a group, split into tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tile_pairs(members: DataFrame, keys: list[str], node: str, size: int) -> DataFrame:
    """Deal each group into tiles of about ``size`` rows and copy a row to each pair with its tile.

    Adds ``tile``, and ``low`` and ``high``, the two tiles of the pair.
    """
    tiles = members.groupBy(keys).agg(F.ceil(F.count("*") / size).alias("_tiles"))
    dealt = members.join(tiles, keys).withColumn("tile", F.pmod(F.xxhash64(node), F.col("_tiles")))
    paired = dealt.withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_tiles") - 1)))
    return paired.withColumns({"low": F.least("tile", "_with"), "high": F.greatest("tile", "_with")}).drop("_tiles", "_with")
