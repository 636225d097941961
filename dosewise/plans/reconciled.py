"""Forecasts of areas, zones and the nation that add up.

Each series is forecast by itself. The results disagree: the areas' forecasts do
not sum to their zone's. They are reconciled by generalised least squares: every
forecast moves in proportion to its error variance, so that series that were hard
to forecast give way to those that were not. On a tree this needs no matrix; sums
go up level by level and the corrections come back down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.functions import geo_zone
from dosewise.plans.daily import current, region_days
from dosewise.sources import read_table

HORIZON = 28  # days, whole weeks


def _forecast(days: str, start: int) -> Column:
    """The ``HORIZON`` days after those from position ``start`` of the array ``days``.

    Each day gets the mean of its weekday, times how much the second half of
    the span exceeded the first, at most doubled or halved.
    """
    at = [F.get(F.col(days), F.lit(start + i)) for i in range(HORIZON)]
    half = HORIZON // 2
    pace = F.coalesce(F.try_divide(sum(at[half:]), sum(at[:half])), F.lit(1.0))
    pace = F.least(F.greatest(pace, F.lit(0.5)), F.lit(2.0))
    week = F.array(*[F.greatest(sum(at[i::7]) * 7 / HORIZON, F.lit(0.0)) for i in range(7)])
    return F.transform(F.flatten(F.array_repeat(week, HORIZON // 7)), lambda mean: mean * pace)


def own_forecasts(days: DataFrame) -> DataFrame:
    """Forecast every area, zone and the nation by itself.

    ``days`` has ``geo_zone``, ``region``, ``administration_date`` and
    ``day_doses``. Returns a row per series and day with ``own_forecast`` and
    ``variance``, the mean squared error of the same method over the last known
    ``HORIZON`` days. Zones have no ``region``, the nation has no ``geo_zone``
    either. Days without records count as 0.
    """
    last = days.agg(F.max("administration_date")).first()[0]
    last_day = F.lit(last).cast("date")
    age = F.date_diff(last_day, F.col("administration_date"))
    history = F.array(
        *[
            F.coalesce(F.sum(F.when(age == n, F.col("day_doses"))), F.lit(0)).cast("double")
            for n in reversed(range(2 * HORIZON))
        ]
    ).alias("history")
    areas = days.groupBy("geo_zone", "region").agg(history)

    def summed(*by: str) -> DataFrame:
        total = F.array(*[F.sum(F.get("history", F.lit(i))) for i in range(2 * HORIZON)]).alias("history")
        return areas.groupBy(*by).agg(total)

    series = areas.unionByName(summed("geo_zone"), allowMissingColumns=True)
    nation = summed().where(F.get("history", F.lit(0)).isNotNull())
    series = series.unionByName(nation, allowMissingColumns=True)
    known = F.slice("history", HORIZON + 1, HORIZON)
    errors = F.zip_with(known, _forecast("history", 0), lambda a, b: (a - b) * (a - b))
    variance = F.aggregate(errors, F.lit(0.0), lambda a, b: a + b) / HORIZON
    return series.select(
        "geo_zone",
        "region",
        F.greatest(variance, F.lit(1.0)).alias("variance"),
        F.posexplode(_forecast("history", HORIZON)).alias("ahead", "own_forecast"),
    ).select(
        "geo_zone", "region", F.expr("ahead + 1").alias("ahead"), "own_forecast", "variance"
    ).withColumn("forecast_date", F.date_add(last_day, F.col("ahead"))).drop("ahead")


def _agreed(own: Column, variance: Column, total: Column, total_variance: Column) -> Column:
    """A series' forecast and the sum of its parts, weighted by their precision."""
    return (own * total_variance + total * variance) / (variance + total_variance)


def reconciled(forecasts: DataFrame) -> DataFrame:
    """Add ``forecast_doses`` to :func:`own_forecasts`: the nearest forecasts that add up.

    An area that a correction would take below 0 gets 0; zones and the nation
    are then the sums of their areas, so the levels always add up.
    """
    own, variance = F.col("own_forecast"), F.col("variance")
    in_zone = Window.partitionBy("forecast_date", "geo_zone")
    in_nation = Window.partitionBy("forecast_date")
    areas = forecasts.where("region is not null").select(
        "*", F.sum(own).over(in_zone).alias("areas"), F.sum(variance).over(in_zone).alias("areas_variance")
    )
    sums = areas.select("forecast_date", "geo_zone", "areas", "areas_variance").distinct()
    zones = forecasts.where("region is null and geo_zone is not null").join(sums, ["forecast_date", "geo_zone"])
    zones = zones.select(
        "forecast_date",
        "geo_zone",
        _agreed(own, variance, F.col("areas"), F.col("areas_variance")).alias("zone"),
        (variance * F.col("areas_variance") / (variance + F.col("areas_variance"))).alias("zone_variance"),
    )
    for column in ("zone", "zone_variance"):
        zones = zones.withColumn(column.replace("zone", "zones"), F.sum(column).over(in_nation))
    nation = forecasts.where("geo_zone is null").select(
        "forecast_date", own.alias("nation"), variance.alias("nation_variance")
    )
    agreed = _agreed(*[F.col(c) for c in ("nation", "nation_variance", "zones", "zones_variance")])
    zones = zones.join(nation, "forecast_date").select(
        "forecast_date",
        "geo_zone",
        (F.col("zone") + (agreed - F.col("zones")) * F.col("zone_variance") / F.col("zones_variance")).alias("zone"),
    )
    corrected = own + (F.col("zone") - F.col("areas")) * variance / F.col("areas_variance")
    final = areas.join(zones, ["forecast_date", "geo_zone"]).select(
        "forecast_date", "geo_zone", "region", F.greatest(corrected, F.lit(0.0)).alias("forecast_doses")
    )
    levels = final
    for by in (["forecast_date", "geo_zone"], ["forecast_date"]):
        sums = final.groupBy(*by).agg(F.sum("forecast_doses").alias("forecast_doses"))
        levels = levels.unionByName(sums, allowMissingColumns=True)
    same = F.col("a.geo_zone").eqNullSafe(F.col("b.geo_zone")) & F.col("a.region").eqNullSafe(F.col("b.region"))
    return forecasts.alias("a").join(
        levels.alias("b"), (F.col("a.forecast_date") == F.col("b.forecast_date")) & same
    ).select("a.geo_zone", "a.region", "a.forecast_date", "own_forecast", "variance", "forecast_doses")


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily doses of the next 28 days per area, zone and nation, adding up, for ordering supplies.

    Returns ``geo_zone`` (NULL for the nation), ``region`` (NULL for zones and
    the nation), ``forecast_date``, ``own_forecast`` and ``forecast_doses``.
    """
    zones = read_table(spark, data_dir, "areas").select("region", "region_name")
    days = region_days(current(spark, data_dir)).join(zones, "region", "left")
    days = days.withColumn("geo_zone", geo_zone("region_name"))
    return reconciled(own_forecasts(days).checkpoint()).drop("variance")
