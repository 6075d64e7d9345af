"""Days on which readers' interest in a title changed lastingly.

Ratings are counted by title and day first, so a task sees at most one number a day for a title.
There the best division of the days into periods is found exactly, for many titles at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.parsing import utc_day
from reportkit.operators.dedup import first_receipts
from reportkit.sources.tables import book_ratings

PENALTY = 9.0
TITLES_AT_ONCE = 256


def best_periods(counts: np.ndarray, penalty: float = PENALTY) -> list[list[int]]:
    """For each row of daily ``counts`` the days on which a period begins, the first included.

    The division has the highest sum of ``n * ln(n / d)`` over its periods of ``n`` ratings in ``d``
    days, less ``penalty`` for each period after the first.
    """
    days = counts.shape[1]
    upto = np.concatenate([np.zeros((len(counts), 1)), counts.cumsum(axis=1)], axis=1)
    score = np.full_like(upto, penalty)
    begins = np.zeros(upto.shape, dtype=np.int64)
    for end in range(1, days + 1):
        n = upto[:, end:end + 1] - upto[:, :end]
        length = np.arange(end, 0, -1)
        total = score[:, :end] + n * np.log(np.where(n > 0, n, 1) / length) * (n > 0)
        begins[:, end] = total.argmax(axis=1)
        score[:, end] = total.max(axis=1) - penalty
    found = []
    for row in begins:
        starts, end = [], days
        while end:
            end = int(row[end])
            starts.append(end)
        found.append(starts[::-1])
    return found


def _divide(first: int, days: int, penalty: float) -> Callable:
    def divide(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TITLES_AT_ONCE):
                part = batch.iloc[at:at + TITLES_AT_ONCE]
                counts = np.zeros((len(part), days))
                for row, own in enumerate(part["days"]):
                    for r in own:
                        counts[row, r["day"] - first] = r["n"]
                rows = [(title, first + a, first + b - 1, int(own[a:b].sum()))
                        for title, own, starts in zip(part["title"], counts, best_periods(counts, penalty), strict=True)
                        for a, b in zip(starts, [*starts[1:], days], strict=True)]
                yield pd.DataFrame(rows, columns=["title", "first_day", "last_day", "ratings"])

    return divide


def trend_periods(ratings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per title the periods of steady interest: first and last day, ratings and ratings a day.

    ``ratings`` holds ``title`` and ``rated_at``. All titles have the same days, from the first to
    the last rating of all.
    """
    day = F.unix_date(utc_day("rated_at"))
    daily = ratings.groupBy("title", day.alias("day")).agg(F.count("*").alias("n"))
    first, last = ratings.agg(F.min(day), F.max(day)).first()
    if first is None:
        first, last = 0, 0
    periods = daily.groupBy("title").agg(F.collect_list(F.struct("day", "n")).alias("days")).mapInPandas(
        _divide(first, last - first + 1, penalty), "title string, first_day int, last_day int, ratings long")
    return periods.select("title", F.date_from_unix_date("first_day").alias("first_day"),
                          F.date_from_unix_date("last_day").alias("last_day"), "ratings",
                          (F.col("ratings") / (F.col("last_day") - F.col("first_day") + 1)).alias("per_day"))


def rating_trend_breaks(spark: SparkSession, base: str) -> DataFrame:
    """When interest in each rated title changed."""
    return trend_periods(first_receipts(book_ratings(spark, base), ["title", "rated_at"]))
