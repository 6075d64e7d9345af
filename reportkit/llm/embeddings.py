"""Near-duplicate embeddings within a label, found exactly.

Vectors of a label are dealt into tiles, and every pair of tiles is one task. It
multiplies int8 codes of the unit vectors. Each vector's quantisation error bounds
how far such a product can be from the cosine, so only pairs whose bound straddles
the threshold are computed again in double precision.

Equal vectors are compared once. A task returns one row a vector (its number of
links and a vertex of its component within the two tiles), never a row a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.storage import table
from reportkit.llm.tiles import tile_pairs
from reportkit.operators.graph import components
from reportkit.operators.reuse import stored

THRESHOLD = 0.93
TILE = 1024
ROUNDING = 1e-9


class Tile:
    """Unit vectors with their int8 codes and the error that these leave."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors.astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme values stay finite
        self.units = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        self.scale = np.abs(self.units).max(axis=1) / 127
        self.codes = np.rint(self.units / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.units - self.codes * self.scale[:, None], axis=1)

    def links(self, other: Tile, threshold: float) -> np.ndarray:
        """Which pairs have a cosine of at least ``threshold``."""
        # Sums of int8 products are whole numbers that float32 holds exactly up to 2^24.
        kind = np.float32 if self.codes.shape[1] * 127**2 < 1 << 24 else np.float64
        near = (self.codes.astype(kind) @ other.codes.astype(kind).T).astype(np.float64)
        near *= self.scale[:, None] * other.scale
        # |u.v - u'v'| <= |e_u| |v| + |u'| |e_v|, with |v| = 1 and |u'| <= 1 + |e_u|
        bound = self.error[:, None] + (1 + self.error[:, None]) * other.error + ROUNDING
        linked = near - bound >= threshold
        a, b = np.nonzero((near + bound >= threshold) & ~linked)
        for at in range(0, len(a), 1 << 16):
            i, j = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
            linked[i, j] = np.einsum("ij,ij->i", self.units[i], other.units[j]) >= threshold
        return linked


def local_roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A common row number for all rows and columns that links connect; rows of no link keep their own."""
    rows = np.arange(linked.shape[0])
    while True:
        columns = np.where(linked, rows[:, None], linked.shape[0]).min(axis=0)
        lower = np.minimum(rows, np.where(linked, columns, linked.shape[0]).min(axis=1))
        if (lower == rows).all():
            return rows, columns
        rows = lower


def compare_tiles(threshold: float):
    def compare(group: pa.Table) -> pa.Table:
        tile, rep = group.column("tile").to_numpy(), group.column("rep").to_numpy()
        copies = group.column("copies").to_numpy()
        flat = group.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = flat.reshape(len(rep), -1)
        first = tile == tile.min()
        same = bool(first.all())
        one = Tile(vectors[first])
        two = one if same else Tile(vectors[~first])
        a, b = rep[first], rep[first] if same else rep[~first]
        linked = one.links(two, threshold)
        if same:
            np.fill_diagonal(linked, True)  # a row and its own column are one vector
        rows, columns = local_roots(linked)
        if same:
            np.fill_diagonal(linked, False)
        sides = [(a, linked @ copies[first if same else ~first], rows)]
        if not same:
            sides.append((b, copies[first] @ linked, np.minimum(columns, len(a) - 1)))
        ids, links, roots = (np.concatenate(x) for x in zip(*((v[n > 0], n[n > 0], a[r[n > 0]])
                                                              for v, n, r in sides), strict=True))
        return pa.table({"rep": ids, "links": links.astype(np.int64), "root": roots})

    return compare


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are compared where label and length are equal. A null label, and a vector that is
    null, empty, zero or holds null or non-finite components, link with nothing. Rows that
    repeat an id count as vectors of their own.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = stored(rows.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vector-classes")
    kinds = ["label", "length"]
    paired = tile_pairs(classes.withColumn("length", F.size("embedding")), kinds, "rep", tile)
    compared = stored(paired.groupBy(*kinds, "low", "high").applyInArrow(
        compare_tiles(threshold), "rep long, links long, root long"), "vector-links")
    groups = components(compared.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    found = classes.join(links, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"), F.lit(True).alias("usable"))
    return rows.join(found, ["label", "embedding", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicate vectors of the embeddings table."""
    return similar_vectors(table(spark, folder, "embeddings"))
