"""Whitening of embeddings with distributed block matrices.

Entries become whole numbers on a grid, so that their sums, and with them the centre of
the vectors, are exact. The centred rows are indexed into blocks of a ``BlockMatrix``.
Its product with its own transpose is the scatter matrix, as wide as a vector, whose
eigenvectors the driver finds. A second product projects all rows on the components.

The scatter matrix fits in one block, but no task multiplies all blocks for it: the rows
are split into ``ROWS_A_TASK``, and only their small products meet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.storage import table
from reportkit.operators.numbering import numbered

COMPONENTS = 8
GRID, SHIFT = 1024, 100_000
BLOCK = 1024
ROWS_A_TASK = 64 * BLOCK
# Smaller eigenvalues, as parts of the largest, are rounding errors of a component without spread.
NO_SPREAD = 1e-12


def block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """Rows of ``index``, counted from 0, and ``vector``, an array of doubles, in blocks."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, 0, width).toBlockMatrix(BLOCK, BLOCK)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The product of the transpose of ``matrix`` with ``matrix``.

    Python's ``multiply`` has no argument for the number of parts in which the inner dimension is
    multiplied, so the Java method is called. Without it, one task would hold the whole matrix.
    """
    parts = -(-matrix.numRows() // ROWS_A_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


@dataclass
class Whitened:
    """Whitened rows (``vec_id``, ``deviation``, ``whitened``) and what holds for all of them."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> Whitened | None:
    """Project vectors on the unit eigenvectors of their covariance, with variance 1 along each.

    Vectors that are null or empty, or hold null or non-finite entries, are left out, as are those
    whose length isn't the most frequent one. Components are ordered by falling variance; those
    without any are left out. ``deviation`` is the exact squared distance from the mean on the
    grid, times the square of ``n``. Repeated rows count each. None if no vector or spread is left.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.where(finite & (F.size("embedding") > 0))
    width = usable.agg(F.mode(F.size("embedding"), True)).first()[0]
    if width is None:
        return None
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID) + SHIFT)
    rows = numbered(usable.where(F.size("embedding") == width).select("vec_id", grid.alias("x")))
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("*")).orderBy("pos").collect()
    n, total = sums[0][2], F.lit([s[1] for s in sums])
    centred = block_matrix(rows.select("index", F.zip_with(
        "x", total, lambda x, s: x - s / F.lit(float(n))).alias("vector")), width)
    values, axes = np.linalg.eigh(scatter(centred) / n)
    order = [k for k in np.argsort(-values)[:components] if values[k] > NO_SPREAD * values.max()]
    if not order:
        return None
    whitening = axes[:, order] / np.sqrt(values[order])
    spark = vectors.sparkSession
    projection = block_matrix(spark.createDataFrame(
        [(k, row) for k, row in enumerate(whitening.tolist())], "index long, vector array<double>"), len(order))
    projected = centred.multiply(projection)
    found = spark.createDataFrame(projected.toIndexedRowMatrix().rows.map(
        lambda r: (r.index, r.vector.toArray().tolist())), "index long, whitened array<double>")
    apart = F.zip_with("x", total, lambda x, s: (x * F.lit(n) - s).cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda sum, d: (sum + d * d).cast("decimal(38,0)"))
    return Whitened(rows.select("index", "vec_id", squares.alias("deviation")).join(found, "index").drop("index"), n,
                    (values[order] / values.sum()).tolist(),
                    float(np.abs(scatter(projected) / n - np.eye(len(order))).max()))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings table whitened, a row for each vector and component.

    ``deviation`` is null where it exceeds a long.
    """
    found = whiten(table(spark, folder, "embeddings"))
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    return found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(F.lit(found.explained), "at").alias("explained"), F.lit(found.identity_error).alias("identity_error"))
