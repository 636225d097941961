"""Doses against people and supply: coverage, per-capita rates, stock and site ranking.

These join current-record aggregates with the population, delivery and site
tables. The record side is always aggregated to the join key first, so the
joins see one row per area, month or site rather than raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.functions import month_start, sum_long
from dosewise.operators import bounded_broadcast, current_records, rank_within
from dosewise.plans.daily import CURRENT_CTE_SQL, DOSES_SQL, current
from dosewise.schema import AGE_BANDS
from dosewise.sources import read_administrations, read_table


def coverage_by_region_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-dose coverage of the target population per area code and exact age band."""
    rows = current_records(read_administrations(spark, data_dir))
    firsts = rows.groupBy("region", "age_range").agg(sum_long("first_dose").alias("first_doses"))
    population = read_table(spark, data_dir, "target_population").select("region", "age_range", "population")
    joined = population.join(firsts, ["region", "age_range"], "left")
    first_doses = F.coalesce("first_doses", F.lit(0).cast("bigint"))
    return joined.select(
        "region",
        "age_range",
        "population",
        first_doses.alias("first_doses"),
        F.try_divide(first_doses * F.lit(100), F.col("population")).cast("double").alias("coverage_pct"),
    )


def monthly_doses_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly doses per 100,000 residents for each area code listed in the target population."""
    rows = current(spark, data_dir).filter(F.col("region").isNotNull() & F.col("administration_date").isNotNull())
    monthly = rows.groupBy("region", month_start("administration_date").alias("month")).agg(
        F.sum("doses").alias("doses")
    )
    population = (
        read_table(spark, data_dir, "target_population")
        .groupBy("region")
        .agg(F.sum("population").alias("population"))
    )
    joined = monthly.join(bounded_broadcast(population), "region", "inner")
    return joined.select(
        "region",
        "month",
        "doses",
        "population",
        F.try_divide(F.col("doses") * F.lit(100000), F.col("population")).cast("double").alias("per_100k"),
    )


def stock_on_hand_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area code and day with a delivery or a current record: delivered and administered to date, and stock."""
    delivered = (
        read_table(spark, data_dir, "deliveries")
        .groupBy("region", F.col("delivery_date").alias("day"))
        .agg(sum_long("doses_delivered").alias("_delivered"))
    )
    administered = (
        current(spark, data_dir)
        .filter(F.col("region").isNotNull() & F.col("administration_date").isNotNull())
        .groupBy("region", F.col("administration_date").alias("day"))
        .agg(F.sum("doses").alias("_administered"))
    )
    days = delivered.join(administered, ["region", "day"], "full_outer")
    w = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_date = days.select(
        "region",
        "day",
        F.sum(F.coalesce("_delivered", F.lit(0).cast("bigint"))).over(w).alias("delivered_to_date"),
        F.sum(F.coalesce("_administered", F.lit(0).cast("bigint"))).over(w).alias("administered_to_date"),
    )
    return to_date.withColumn("stock", F.col("delivered_to_date") - F.col("administered_to_date"))


def delivered_vs_administered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly doses delivered against administered per area code and supplier; missing sides are 0."""
    delivered = (
        read_table(spark, data_dir, "deliveries")
        .filter(F.col("supplier").isNotNull())
        .groupBy("region", "supplier", month_start("delivery_date").alias("month"))
        .agg(sum_long("doses_delivered").alias("delivered"))
    )
    administered = (
        current(spark, data_dir)
        .filter(
            F.col("region").isNotNull() & F.col("supplier").isNotNull() & F.col("administration_date").isNotNull()
        )
        .groupBy("region", "supplier", month_start("administration_date").alias("month"))
        .agg(F.sum("doses").alias("administered"))
    )
    both = delivered.join(administered, ["region", "supplier", "month"], "full_outer")
    d = F.coalesce("delivered", F.lit(0).cast("bigint"))
    a = F.coalesce("administered", F.lit(0).cast("bigint"))
    return both.select("region", "supplier", "month", d.alias("delivered"), a.alias("administered"), (d - a).alias("balance"))


def site_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site ranked within its area by doses given (ties to the smaller site id)."""
    per_site = current(spark, data_dir).groupBy("site_id").agg(
        F.sum("doses").alias("_doses"), F.count(F.lit(1)).alias("_records")
    )
    sites = read_table(spark, data_dir, "sites").select("site_id", "region")
    joined = sites.join(per_site, "site_id", "left").select(
        "site_id",
        "region",
        F.coalesce("_doses", F.lit(0).cast("bigint")).alias("doses"),
        F.coalesce("_records", F.lit(0).cast("bigint")).alias("records"),
    )
    return rank_within(joined, ["region"], [F.col("doses").desc(), F.col("site_id").asc()], "rank_in_region")


# --------------------------------------------------------------------------
# Expected-result SQL (standard SQL, as DuckDB runs it).
# --------------------------------------------------------------------------

COVERAGE_BY_REGION_AGE_SQL = f"""
WITH {CURRENT_CTE_SQL},
f AS (SELECT region, age_range, CAST(COALESCE(SUM(first_dose), 0) AS BIGINT) AS fd FROM cur GROUP BY 1, 2)
SELECT t.region, t.age_range, t.population, COALESCE(f.fd, 0) AS first_doses,
       CAST(COALESCE(f.fd, 0) * 100 AS DOUBLE) / NULLIF(t.population, 0) AS coverage_pct
FROM target_population t LEFT JOIN f ON f.region = t.region AND f.age_range = t.age_range
"""

MONTHLY_DOSES_PER_100K_SQL = f"""
WITH {CURRENT_CTE_SQL},
m AS (SELECT region, CAST(date_trunc('month', administration_date) AS DATE) AS month,
             CAST(SUM({DOSES_SQL}) AS BIGINT) AS doses
      FROM cur WHERE region IS NOT NULL AND administration_date IS NOT NULL GROUP BY 1, 2),
p AS (SELECT region, CAST(SUM(population) AS BIGINT) AS population FROM target_population GROUP BY region)
SELECT m.region, m.month, m.doses, p.population, CAST(m.doses * 100000 AS DOUBLE) / NULLIF(p.population, 0) AS per_100k
FROM m JOIN p ON p.region = m.region
"""

STOCK_ON_HAND_BY_REGION_SQL = f"""
WITH {CURRENT_CTE_SQL},
d AS (SELECT region, delivery_date AS day, CAST(SUM(doses_delivered) AS BIGINT) AS dv FROM deliveries GROUP BY 1, 2),
a AS (SELECT region, administration_date AS day, CAST(SUM({DOSES_SQL}) AS BIGINT) AS ad
      FROM cur WHERE region IS NOT NULL AND administration_date IS NOT NULL GROUP BY 1, 2),
days AS (SELECT COALESCE(d.region, a.region) AS region, COALESCE(d.day, a.day) AS day,
                COALESCE(dv, 0) AS dv, COALESCE(ad, 0) AS ad
         FROM d FULL OUTER JOIN a ON d.region = a.region AND d.day = a.day)
SELECT region, day,
  CAST(SUM(dv) OVER w AS BIGINT) AS delivered_to_date, CAST(SUM(ad) OVER w AS BIGINT) AS administered_to_date,
  CAST(SUM(dv) OVER w - SUM(ad) OVER w AS BIGINT) AS stock
FROM days WINDOW w AS (PARTITION BY region ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DELIVERED_VS_ADMINISTERED_SQL = f"""
WITH {CURRENT_CTE_SQL},
d AS (SELECT region, supplier, CAST(date_trunc('month', delivery_date) AS DATE) AS month,
             CAST(SUM(doses_delivered) AS BIGINT) AS delivered
      FROM deliveries WHERE supplier IS NOT NULL GROUP BY 1, 2, 3),
a AS (SELECT region, supplier, CAST(date_trunc('month', administration_date) AS DATE) AS month,
             CAST(SUM({DOSES_SQL}) AS BIGINT) AS administered
      FROM cur WHERE region IS NOT NULL AND supplier IS NOT NULL AND administration_date IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT COALESCE(d.region, a.region) AS region, COALESCE(d.supplier, a.supplier) AS supplier,
       COALESCE(d.month, a.month) AS month, COALESCE(delivered, 0) AS delivered,
       COALESCE(administered, 0) AS administered, COALESCE(delivered, 0) - COALESCE(administered, 0) AS balance
FROM d FULL OUTER JOIN a ON d.region = a.region AND d.supplier = a.supplier AND d.month = a.month
"""

SITE_ACTIVITY_RANKING_SQL = f"""
WITH {CURRENT_CTE_SQL},
per AS (SELECT site_id, CAST(SUM({DOSES_SQL}) AS BIGINT) AS doses, COUNT(*) AS records FROM cur GROUP BY site_id),
j AS (SELECT s.site_id, s.region, COALESCE(per.doses, 0) AS doses, COALESCE(per.records, 0) AS records
      FROM sites s LEFT JOIN per ON per.site_id = s.site_id)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY region ORDER BY doses DESC, site_id ASC) AS INTEGER)
          AS rank_in_region
FROM j
"""


# --------------------------------------------------------------------------
# Course completion and site peaks
# --------------------------------------------------------------------------


def second_dose_completion_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area code and standard age band: first and second doses of current records and second per first, in percent.

    Tracks how far courses started have been completed; NULL when no first
    dose was given. Only exact standard band labels count.
    """
    rows = current_records(read_administrations(spark, data_dir)).filter(
        F.col("region").isNotNull() & F.col("age_range").isin(AGE_BANDS)
    )
    per = rows.groupBy("region", "age_range").agg(
        sum_long("first_dose").alias("first_doses"), sum_long("second_dose").alias("second_doses")
    )
    return per.withColumn(
        "completion_pct",
        F.try_divide(F.col("second_doses") * F.lit(100), F.col("first_doses")).cast("double"),
    )


def site_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: its busiest day (ties to the earlier), that day's doses and the median over its active days.

    ``peak_ratio`` = peak / median day, a staffing signal; NULL when the
    median is not positive. Days are aggregated per (site, date) first, so a
    hot site contributes one row per active day.
    """
    days = (
        current(spark, data_dir)
        .filter(F.col("administration_date").isNotNull())
        .groupBy("site_id", "administration_date")
        .agg(F.sum("doses").alias("day_doses"))
    )
    peak = F.max_by("administration_date", F.struct(F.col("day_doses"), F.negative(F.unix_date("administration_date"))))
    per_site = days.groupBy("site_id").agg(
        peak.alias("peak_date"),
        F.max("day_doses").alias("peak_doses"),
        F.median("day_doses").alias("median_day_doses"),
        F.count(F.lit(1)).alias("active_days"),
    )
    ratio = F.when(F.col("median_day_doses") > 0, F.col("peak_doses") / F.col("median_day_doses"))
    return per_site.withColumn("peak_ratio", ratio)


SECOND_DOSE_COMPLETION_BY_REGION_SQL = f"""
WITH {CURRENT_CTE_SQL},
per AS (SELECT region, age_range, CAST(COALESCE(SUM(first_dose), 0) AS BIGINT) AS first_doses,
               CAST(COALESCE(SUM(second_dose), 0) AS BIGINT) AS second_doses
        FROM cur WHERE region IS NOT NULL
          AND age_range IN ('0-12', '12-19', '20-29', '30-39', '40-49', '50-59', '60-69', '70-79', '80-89', '90+')
        GROUP BY 1, 2)
SELECT *, CAST(second_doses * 100 AS DOUBLE) / NULLIF(first_doses, 0) AS completion_pct FROM per
"""

SITE_DAILY_PEAKS_SQL = f"""
WITH {CURRENT_CTE_SQL},
days AS (SELECT site_id, administration_date, CAST(SUM({DOSES_SQL}) AS BIGINT) AS day_doses
         FROM cur WHERE administration_date IS NOT NULL GROUP BY 1, 2),
per AS (SELECT site_id, arg_max(administration_date, (day_doses, -epoch(administration_date))) AS peak_date,
               MAX(day_doses) AS peak_doses, CAST(MEDIAN(day_doses) AS DOUBLE) AS median_day_doses,
               COUNT(*) AS active_days
        FROM days GROUP BY site_id)
SELECT *, CASE WHEN median_day_doses > 0 THEN peak_doses / median_day_doses END AS peak_ratio FROM per
"""


def delivery_lot_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manufacturing lot and area code: doses delivered, doses returned or transferred out, net and returned share.

    Negative delivery rows are returns or transfers. Lots with a NULL code are
    grouped together under NULL. ``returned_share`` = returned / delivered,
    NULL when nothing was delivered.
    """
    deliveries = read_table(spark, data_dir, "deliveries")
    amount = F.col("doses_delivered").cast("bigint")
    per_lot = deliveries.groupBy("lot_code", "region").agg(
        sum_long(F.when(amount > 0, amount)).alias("delivered"),
        sum_long(F.when(amount < 0, -amount)).alias("returned"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return per_lot.select(
        "lot_code",
        "region",
        "delivered",
        "returned",
        (F.col("delivered") - F.col("returned")).alias("net_doses"),
        "deliveries",
        F.try_divide(F.col("returned"), F.col("delivered")).cast("double").alias("returned_share"),
    )


DELIVERY_LOT_USAGE_SQL = """
SELECT lot_code, region, delivered, returned, delivered - returned AS net_doses, deliveries,
       CAST(returned AS DOUBLE) / NULLIF(delivered, 0) AS returned_share
FROM (
  SELECT lot_code, region,
         CAST(COALESCE(SUM(CASE WHEN doses_delivered > 0 THEN doses_delivered END), 0) AS BIGINT) AS delivered,
         CAST(COALESCE(SUM(CASE WHEN doses_delivered < 0 THEN -CAST(doses_delivered AS BIGINT) END), 0) AS BIGINT)
           AS returned,
         COUNT(*) AS deliveries
  FROM deliveries GROUP BY lot_code, region
)
"""


def delivery_to_administration_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, supplier and administration day: how many days earlier the doses given were delivered.

    Doses are used first in, first out. For each (region, supplier) the days
    with current records (positive running total of doses administered,
    ``cumulative_administered``) are matched with the first delivery date by
    which the running total delivered had reached that amount
    (``covering_delivery_date``); ``lag_days`` is the difference. NULL means
    deliveries never covered the doses (a shortfall). Supplier texts match
    exactly; deliveries with a NULL supplier are left out.

    Both running totals are per-(region, supplier) series of one row per
    day, so the match is a window over their union - no join of raw rows.
    """
    key = ["region", "supplier"]
    by_day = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    delivered = (
        read_table(spark, data_dir, "deliveries")
        .filter(F.col("supplier").isNotNull())
        .groupBy("region", "supplier", F.col("delivery_date").alias("day"))
        .agg(sum_long("doses_delivered").alias("_d"))
        .withColumn("_cum", F.sum("_d").over(by_day))
        .withColumn("_reach", F.max("_cum").over(by_day))
    )
    administered = (
        current(spark, data_dir)
        .filter(
            F.col("region").isNotNull() & F.col("supplier").isNotNull() & F.col("administration_date").isNotNull()
        )
        .groupBy("region", "supplier", F.col("administration_date").alias("day"))
        .agg(F.sum("doses").alias("day_doses"))
        .withColumn("cumulative_administered", F.sum("day_doses").over(by_day))
    )
    events = administered.select(
        *key,
        F.col("cumulative_administered").alias("_level"),
        F.lit(0).alias("_kind"),
        F.col("day").alias("administration_date"),
        "day_doses",
        "cumulative_administered",
        F.lit(None).cast("date").alias("_delivery_day"),
    ).unionByName(
        delivered.select(
            *key,
            F.col("_reach").alias("_level"),
            F.lit(1).alias("_kind"),
            F.lit(None).cast("date").alias("administration_date"),
            F.lit(None).cast("bigint").alias("day_doses"),
            F.lit(None).cast("bigint").alias("cumulative_administered"),
            F.col("day").alias("_delivery_day"),
        )
    )
    ahead = Window.partitionBy(*key).orderBy("_level", "_kind", "_delivery_day").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    matched = events.withColumn("covering_delivery_date", F.first("_delivery_day", ignorenulls=True).over(ahead))
    return matched.filter((F.col("_kind") == 0) & (F.col("cumulative_administered") > 0)).select(
        *key,
        "administration_date",
        "day_doses",
        "cumulative_administered",
        "covering_delivery_date",
        F.datediff("administration_date", "covering_delivery_date").alias("lag_days"),
    )


DELIVERY_TO_ADMINISTRATION_LAG_SQL = f"""
WITH {CURRENT_CTE_SQL},
d AS (SELECT region, supplier, delivery_date AS day, CAST(SUM(doses_delivered) AS BIGINT) AS dv
      FROM deliveries WHERE supplier IS NOT NULL GROUP BY 1, 2, 3),
dc AS (SELECT *, SUM(dv) OVER w AS cum FROM d
       WINDOW w AS (PARTITION BY region, supplier ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dr AS (SELECT *, MAX(cum) OVER w AS reach FROM dc
       WINDOW w AS (PARTITION BY region, supplier ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
a AS (SELECT region, supplier, administration_date, CAST(SUM({DOSES_SQL}) AS BIGINT) AS day_doses
      FROM cur WHERE region IS NOT NULL AND supplier IS NOT NULL AND administration_date IS NOT NULL GROUP BY 1, 2, 3),
ac AS (SELECT *, CAST(SUM(day_doses) OVER (PARTITION BY region, supplier ORDER BY administration_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_administered FROM a)
SELECT ac.region, ac.supplier, ac.administration_date, ac.day_doses, ac.cumulative_administered,
       (SELECT MIN(dr.day) FROM dr WHERE dr.region = ac.region AND dr.supplier = ac.supplier
          AND dr.reach >= ac.cumulative_administered) AS covering_delivery_date,
       CAST(ac.administration_date - (SELECT MIN(dr.day) FROM dr WHERE dr.region = ac.region
          AND dr.supplier = ac.supplier AND dr.reach >= ac.cumulative_administered) AS INTEGER) AS lag_days
FROM ac WHERE ac.cumulative_administered > 0
"""
