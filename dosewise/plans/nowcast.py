"""Estimate the final doses of recent days, whose reports are still incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.functions import calendar_date, lag_days, record_doses, sum_long
from dosewise.operators import current_records
from dosewise.schema import DOSE_COLUMNS, NATURAL_KEY
from dosewise.sources import read_administrations

RECENT_DAYS = 28
SETTLED_AFTER_DAYS = 180


def _doses(records: DataFrame) -> DataFrame:
    """Doses per area and day over current records."""
    current = current_records(records).where("region is not null and administration_date is not null")
    return current.groupBy("region", "administration_date").agg(sum_long(record_doses()).alias("doses"))


def reporting_completeness(known: DataFrame, as_of: F.Column, days: int = RECENT_DAYS) -> DataFrame:
    """Share of records that had arrived ``n`` days after their date, for ``n`` below ``days``.

    Learned from the first version of every natural key whose day lies at least
    ``SETTLED_AFTER_DAYS`` before ``as_of``. One aggregate counts all delays at once.
    """
    settled = known.where(F.col("administration_date") <= F.date_sub(as_of, SETTLED_AFTER_DAYS))
    delay = settled.groupBy(*NATURAL_KEY).agg(
        F.min("received_at").alias("received_at")
    ).select(lag_days().alias("delay"))
    counts = delay.agg(
        F.count(F.lit(1)).alias("keys"),
        F.array(*[F.count_if(F.col("delay") <= n) for n in range(days)]).alias("arrived"),
    )
    each = counts.select("keys", F.posexplode("arrived").alias("n", "arrived"))
    return each.select("n", F.try_divide("arrived", "keys").cast("double").alias("completeness"))


def nowcast_of(records: DataFrame) -> DataFrame:
    """Reported, estimated and final doses of the latest days, as seen on the day of the latest administration."""
    last = records.agg(F.max("administration_date").alias("day")).first()["day"]
    as_of = F.lit(last).cast("date")
    known = records.where(calendar_date("received_at") <= as_of)
    age = F.date_diff(as_of, F.col("administration_date"))
    reported = _doses(known.where(age < RECENT_DAYS)).withColumn("n", age).withColumnRenamed("doses", "reported_doses")
    final = _doses(records.where(age < RECENT_DAYS)).withColumnRenamed("doses", "final_doses")
    joined = reported.join(
        F.broadcast(reporting_completeness(known, as_of)), "n"
    ).join(final, ["region", "administration_date"], "left")
    return joined.select(
        "region",
        "administration_date",
        "reported_doses",
        "completeness",
        F.try_divide("reported_doses", "completeness").cast("double").alias("estimated_doses"),
        F.coalesce("final_doses", F.lit(0)).cast("long").alias("final_doses"),
    )


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated final doses of the latest 28 days per area, beside what was reported and what arrived later."""
    return nowcast_of(read_administrations(spark, data_dir))


def _version_changes(records: DataFrame) -> DataFrame:
    """What each day of receipt changed in the doses of an area and day.

    One row per (region, administration_date, n), ``n`` days after that date:
    ``doses`` and ``rows`` that current records gained or lost, and ``keys``
    heard of for the first time. A version counts from its receipt until a later
    one replaces it. All dates of the backtest derive from this small table.
    """
    order = Window.partitionBy(*NATURAL_KEY).orderBy("received_at", "record_id")
    versions = records.where("administration_date is not null").select(
        "region",
        "administration_date",
        record_doses().alias("doses"),
        lag_days().alias("n"),
        F.lead(lag_days()).over(order).alias("replaced"),
        F.when(F.row_number().over(order) == 1, 1).otherwise(0).alias("first"),
    )
    came = F.struct(F.col("n"), F.col("doses"), F.lit(1).alias("rows"), F.col("first").alias("keys"))
    went = F.struct(
        F.col("replaced").alias("n"), (-F.col("doses")).alias("doses"), F.lit(-1).alias("rows"), F.lit(0).alias("keys")
    )
    changes = versions.select(
        "region", "administration_date", F.inline(F.filter(F.array(came, went), lambda c: c["n"].isNotNull()))
    )
    return changes.groupBy("region", "administration_date", "n").agg(
        F.sum("doses").alias("doses"), F.sum("rows").alias("rows"), F.sum("keys").alias("keys")
    )


def _completeness_by_day(changes: DataFrame) -> DataFrame:
    """:func:`reporting_completeness` as it stood on every day from ``SETTLED_AFTER_DAYS`` after the first."""
    day = F.expr(f"date_add(administration_date, greatest(n, {SETTLED_AFTER_DAYS}))")
    by_delay = [F.sum(F.when(F.col("n") <= n, F.col("keys")).otherwise(0)) for n in range(RECENT_DAYS)]
    arrived = changes.groupBy(day.alias("as_of")).agg(
        F.sum("keys").alias("keys"), F.array(*by_delay).alias("by_delay")
    )
    span = changes.agg(
        F.date_add(F.min("administration_date"), SETTLED_AFTER_DAYS).alias("first"),
        F.max("administration_date").alias("last"),
    )
    days = span.where("first <= last").select(F.explode(F.sequence("first", "last")).alias("as_of"))
    delays = F.explode(F.sequence(F.lit(0), F.lit(RECENT_DAYS - 1)))
    each = days.join(arrived, "as_of", "left").select("as_of", "keys", "by_delay", delays.alias("n"))
    so_far = Window.partitionBy("n").orderBy("as_of")
    share = F.try_divide(F.sum(F.get("by_delay", F.col("n"))).over(so_far), F.sum("keys").over(so_far))
    return each.select("as_of", "n", share.cast("double").alias("completeness"))


def nowcast_backtest_of(records: DataFrame) -> DataFrame:
    """The estimates of :func:`nowcast_of` for every past day, from what was known then, beside the final doses.

    Records are sorted once by natural key; every day's view then comes from
    running sums over areas, days and delays, not from reading the records again.
    """
    changes = _version_changes(records).checkpoint()
    of_areas = changes.where("region is not null")
    reported = (
        of_areas.where(F.col("n") < RECENT_DAYS)
        .withColumn("n", F.explode(F.sequence(F.greatest("n", F.lit(0)), F.lit(RECENT_DAYS - 1))))
        .groupBy("region", "administration_date", "n")
        .agg(F.sum("doses").alias("reported_doses"), F.sum("rows").alias("rows"))
        .where("rows > 0")
        .withColumn("as_of", F.expr("date_add(administration_date, n)"))
    )
    final = of_areas.groupBy("region", "administration_date").agg(F.sum("doses").alias("final_doses"))
    return (
        reported.join(_completeness_by_day(changes), ["as_of", "n"])
        .join(final, ["region", "administration_date"])
        .select(
            "as_of",
            "region",
            "administration_date",
            "reported_doses",
            "completeness",
            F.try_divide("reported_doses", "completeness").cast("double").alias("estimated_doses"),
            "final_doses",
        )
    )


def nowcast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How :func:`late_report_nowcast` would have done on every past day, to show how far it can be trusted."""
    return nowcast_backtest_of(read_administrations(spark, data_dir))


# --------------------------------------------------------------------------
# Expected-result SQL (standard SQL, as DuckDB runs it).
# --------------------------------------------------------------------------

_KEY = ", ".join(NATURAL_KEY)
_SUM = " + ".join(f"COALESCE(CAST({c} AS BIGINT), 0)" for c in DOSE_COLUMNS)

LATE_REPORT_NOWCAST_SQL = f"""
WITH last AS (SELECT MAX(administration_date) AS as_of FROM administrations),
known AS (SELECT a.*, as_of FROM administrations a, last WHERE received_at < as_of + INTERVAL 1 DAY),
now_current AS (
  SELECT *, {_SUM} AS doses FROM known
  QUALIFY ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY received_at DESC, record_id DESC) = 1
), all_current AS (
  SELECT *, {_SUM} AS doses FROM administrations
  QUALIFY ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY received_at DESC, record_id DESC) = 1
), delays AS (
  SELECT CAST(MIN(received_at) AS DATE) - administration_date AS delay FROM known
  WHERE administration_date <= as_of - 180 GROUP BY {_KEY}
), reported AS (
  SELECT region, administration_date, ANY_VALUE(as_of) - administration_date AS n, CAST(SUM(doses) AS BIGINT) AS reported_doses
  FROM now_current WHERE region IS NOT NULL AND as_of - administration_date < 28 GROUP BY region, administration_date
), final AS (
  SELECT region, administration_date, CAST(SUM(doses) AS BIGINT) AS final_doses FROM all_current GROUP BY region, administration_date
), complete AS (
  SELECT r.*, (SELECT CAST(COUNT(*) FILTER (WHERE delay <= r.n) AS DOUBLE) / NULLIF(COUNT(*), 0) FROM delays) AS completeness FROM reported r
)
SELECT c.region, c.administration_date, reported_doses, completeness, reported_doses / NULLIF(completeness, 0) AS estimated_doses,
       COALESCE(final_doses, 0) AS final_doses
FROM complete c LEFT JOIN final f ON c.region = f.region AND c.administration_date = f.administration_date
"""

NOWCAST_BACKTEST_SQL = f"""
WITH days AS (
  SELECT CAST(UNNEST(generate_series(MIN(administration_date) + 180, MAX(administration_date), INTERVAL 1 DAY)) AS DATE) AS as_of
  FROM administrations
), then_current AS (
  SELECT a.*, as_of, {_SUM} AS doses
  FROM administrations a JOIN days ON as_of BETWEEN administration_date AND administration_date + 27
  WHERE received_at < as_of + INTERVAL 1 DAY
  QUALIFY ROW_NUMBER() OVER (PARTITION BY as_of, {_KEY} ORDER BY received_at DESC, record_id DESC) = 1
), reported AS (
  SELECT as_of, region, administration_date, as_of - administration_date AS n, CAST(SUM(doses) AS BIGINT) AS reported_doses
  FROM then_current WHERE region IS NOT NULL GROUP BY as_of, region, administration_date
), firsts AS (
  SELECT administration_date, CAST(MIN(received_at) AS DATE) AS came FROM administrations GROUP BY {_KEY}
), delays AS (
  SELECT as_of, came - administration_date AS delay, COUNT(*) AS keys
  FROM firsts JOIN days ON administration_date <= as_of - 180 AND came <= as_of GROUP BY ALL
), complete AS (
  SELECT as_of, n, CAST(SUM(keys) FILTER (WHERE delay <= n) AS DOUBLE) / SUM(keys) AS completeness
  FROM delays, range(28) t(n) GROUP BY as_of, n
), final AS (
  SELECT region, administration_date, CAST(SUM(doses) AS BIGINT) AS final_doses FROM (
    SELECT *, {_SUM} AS doses FROM administrations
    QUALIFY ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY received_at DESC, record_id DESC) = 1
  ) GROUP BY region, administration_date
)
SELECT r.as_of, r.region, r.administration_date, reported_doses, completeness,
       reported_doses / NULLIF(completeness, 0) AS estimated_doses, COALESCE(final_doses, 0) AS final_doses
FROM reported r LEFT JOIN complete c ON r.as_of = c.as_of AND r.n = c.n
LEFT JOIN final f ON r.region = f.region AND r.administration_date = f.administration_date
"""
