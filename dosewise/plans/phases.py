"""Phases of steady pace in each area's campaign."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.plans.daily import current, region_days

PENALTY = 3.0
PHASES_DDL = "region string, phase int, first_day date, last_day date, median_doses double"


def change_points(y: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """First positions of the segments of ``y`` with the least squared error plus a price for each segment.

    The price is ``penalty * ln(n)`` times the noise variance, taken as half the
    mean squared step between neighbours. The best division of every prefix is
    extended by one last segment (dynamic programming). Of equal divisions the
    one with the fewest segments wins, then the one that changes earliest.
    """
    n = len(y)
    if n < 2:
        return [0] * n
    price = penalty * math.log(n) * float(np.mean(np.diff(y) ** 2)) / 2
    close = 1e-9 * (1 + price + float(np.var(y)) * n)  # sums of the same terms in another order
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    for end in range(1, n + 1):
        found: tuple[float, list[int]] | None = None
        for start in range(end):
            segment = y[start:end]
            cost = best[start][0] + float(np.sum((segment - segment.mean()) ** 2)) + price
            starts = [*best[start][1], start]
            if (
                found is None
                or cost < found[0] - close
                or (cost < found[0] + close and (len(starts), starts) < (len(found[1]), found[1]))
            ):
                found = (cost, starts)
        best.append(found)
    return best[n][1]


def weekly_pace(days: DataFrame) -> DataFrame:
    """``doses`` (seven daily totals, missing days as 0) of each area's whole weeks, Monday to Sunday."""
    span = days.groupBy("region").agg(F.min("administration_date").alias("first"), F.max("administration_date").alias("last"))
    monday = F.date_sub(F.next_day("first", "Mon"), F.when(F.weekday("first") == 0, 7).otherwise(0))
    weeks = span.withColumn("monday", monday).where(F.date_add("monday", 6) <= F.col("last"))
    weeks = weeks.select("region", F.explode(F.expr("sequence(monday, date_sub(last, 6), interval 7 days)")).alias("monday"))
    dates = weeks.select("region", "monday", F.explode(F.expr("sequence(monday, date_add(monday, 6))")).alias("administration_date"))
    filled = dates.join(days, ["region", "administration_date"], "left")
    return filled.groupBy("region", "monday").agg(F.collect_list(F.coalesce("day_doses", F.lit(0))).alias("doses"))


def campaign_phases_of(days: DataFrame) -> DataFrame:
    """Divide each area's weeks into phases, from its daily doses (``region``, ``administration_date``, ``day_doses``).

    Weeks are compared by the logarithm of their median day. Only the division
    runs outside Spark's own operators, on one area's weeks at a time.
    """

    def divide(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("monday")
        doses = np.array(weeks["doses"].tolist(), dtype=np.int64)
        starts = change_points(np.log1p(np.maximum(np.median(doses, axis=1), 0)))
        ends = [*starts[1:], len(weeks)]
        monday = weeks["monday"].tolist()
        return pd.DataFrame(
            {
                "region": weeks["region"].iloc[0],
                "phase": range(1, len(starts) + 1),
                "first_day": [monday[a] for a in starts],
                "last_day": [monday[b - 1] + pd.Timedelta(days=6) for b in ends],
                "median_doses": [float(np.median(doses[a:b])) for a, b in zip(starts, ends)],
            }
        )

    return weekly_pace(days).groupBy("region").applyInPandas(divide, PHASES_DDL)


def region_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases of steady pace of each area's campaign, dated by the weeks in which the pace changed."""
    return campaign_phases_of(region_days(current(spark, data_dir)))
