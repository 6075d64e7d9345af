"""Filters, grouped counts and sums, ordered picks, top-k and unions.

These are thin, named compositions of DataFrame calls; Catalyst still sees one
declarative plan, so filters reach the scan and only the needed columns are
read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rating(df: DataFrame, rating: int = 5) -> DataFrame:
    """Keep rows whose ``rating`` equals ``rating`` (6 is not five-star)."""
    return df.filter(F.col("rating") == F.lit(rating))


def zero_fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULL with 0 in ``cols``; every other column is left alone."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in cols})


def count_by(df: DataFrame, key: str, descending: bool = False, ordered: bool = True) -> DataFrame:
    """``key, count`` per value of ``key``, NULL its own group.

    Ascending puts NULL first; descending puts it last. ``ordered=False``
    skips the sort, for callers that order a combined result once.
    """
    counts = df.groupBy(key).count()
    if not ordered:
        return counts
    return counts.orderBy(F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_first())


def sum_by(df: DataFrame, keys: Sequence[str] | str, measures: Mapping[str, Column | str],
           *extra: Column) -> DataFrame:
    """Sum every measure per key in one pass; sums skip NULLs (NULL if all are).

    ``extra`` aggregates (already aliased) are computed in the same pass.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = [F.sum(F.col(m) if isinstance(m, str) else m).alias(a) for a, m in measures.items()]
    return df.groupBy(*keys).agg(*extra, *aggs)


def flag_order(flag: Column | str, *tiebreak: Column | str) -> Column:
    """Ordering struct: highest ``flag`` first, NULL flags last, then ``tiebreak`` ascending."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    ties = [F.col(t) if isinstance(t, str) else t for t in tiebreak]
    return F.struct(flag.isNull(), -flag.cast("long"), *ties)


def leading_value(value: Column | str, flag: Column | str, *tiebreak: Column | str) -> Column:
    """Aggregate: ``value`` of the row with the highest ``flag``.

    NULL flags rank below every value; equal flags go to the smallest
    ``value`` in binary order, then to ``tiebreak``. A group with no flag set
    still gets a value.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.min_by(value, flag_order(flag, value, *tiebreak))


def ranking(metric: str, tiebreak: Sequence[str] = ("state",)) -> list[Column]:
    """Sort order of a report: ``metric`` descending with NULL last, ties ascending."""
    return [F.col(metric).desc_nulls_last(), *[F.col(t).asc_nulls_first() for t in tiebreak]]


def top_k(df: DataFrame, metric: str, k: int, tiebreak: Sequence[str] = ("state",),
          rank_col: str = "rank") -> DataFrame:
    """The ``k`` best rows by ``metric``, numbered from 1 in ``rank_col`` (first column).

    ``row_number <= k`` lets Spark cut each partition to its own best ``k``
    rows before they meet in one task, so only ``k`` rows per partition move.
    """
    window = Window.orderBy(*ranking(metric, tiebreak))
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) <= k).select(rank_col, *df.columns)


def top_k_each(df: DataFrame, metrics: Mapping[str, tuple[Column, int]], keep: Sequence[str],
               tiebreak: Sequence[str] = ("state",)) -> DataFrame:
    """Several rankings of the same rows in one pass, as ``report, rank, *keep, metric``.

    ``metrics`` maps a report name to its metric (a double) and its ``k``.
    Every row is expanded once per report and one window, partitioned by
    report, numbers them; the largest ``k`` is also a literal limit, so Spark
    cuts each map partition to that many rows per report before the shuffle.
    """
    if not metrics:
        raise ValueError("top_k_each needs at least one metric")
    entries = F.array(*[F.struct(F.lit(name).alias("report"), F.lit(k).alias("k"),
                                 metric.cast("double").alias("metric"))
                        for name, (metric, k) in metrics.items()])
    rows = df.select(*keep, F.explode(entries).alias("_e")).select(
        "_e.report", "_e.k", *keep, "_e.metric")
    window = Window.partitionBy("report").orderBy(*ranking("metric", tiebreak))
    ranked = rows.withColumn("rank", F.row_number().over(window))
    largest = max(k for _, k in metrics.values())
    return (ranked.filter(F.col("rank") <= largest).filter(F.col("rank") <= F.col("k"))
            .select("report", F.col("rank").cast("int").alias("rank"), *keep, "metric"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    Spark cuts every map partition to ``k`` rows per group before the
    shuffle, so a large group sends at most ``k`` rows per partition.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) <= k)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows; pass ``order_by`` for a repeatable preview."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append same-schema DataFrames by position, keeping duplicates."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.union(df)
    return out
