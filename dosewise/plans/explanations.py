"""What accounts for an area's anomalous day: a site, supplier, age band or combination of them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.functions import record_doses
from dosewise.operators import current_records
from dosewise.plans.daily import DAILY_TOTAL_ANOMALIES_SQL, DOSES_SQL, anomalous_days, region_days
from dosewise.plans.quality import CURRENT_RECORDS_SQL
from dosewise.sources import read_administrations

DIMENSIONS = ["site_id", "supplier", "age_range"]
ANOMALY = ["region", "administration_date"]
BEFORE = 28  # days that a day is compared with
NORMAL = 5.0  # a score up to this one is no anomaly
FIXED = [list(c) for n in range(len(DIMENSIONS), 0, -1) for c in combinations(DIMENSIONS, n)]


def outlier_explanations_of(current: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Combinations of ``DIMENSIONS`` without whose excess an anomalous day would have been normal.

    The excess is what the combination's doses on the day exceed its mean of the
    ``BEFORE`` days before it. Of combinations that explain the same day, those
    that only leave values of another one open are left out.

    Records are summed per day and full combination before anything is joined.
    Each anomaly meets the cells of its own 29 days by equal keys, and all
    combinations are sums of these cells (grouping sets), so a site with a large
    share of all records is a few cells a day like any other. A cell becomes a sum
    of every combination for every anomaly that it meets, so cells are dealt out to
    all shuffle partitions, however small they are before that, and stay there: the
    days of anomalies, a small table, are broadcast.
    """
    doses = F.col("doses") if "doses" in current.columns else record_doses()
    parts = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = current.select(*ANOMALY, *DIMENSIONS, doses.alias("doses")).repartition(parts, *ANOMALY, *DIMENSIONS)
    cells = cells.groupBy(*ANOMALY, *DIMENSIONS).agg(F.sum("doses").alias("doses"))
    days = F.explode(F.sequence(F.lit(0), F.lit(BEFORE)))
    days = anomalies.withColumn("back", days).withColumnRenamed("administration_date", "day")
    days = days.withColumn("administration_date", F.date_sub("day", F.col("back")))
    met = cells.join(F.broadcast(days), ANOMALY).drop("administration_date").withColumnRenamed("day", "administration_date")

    facts = ["day_doses", "baseline_median", "mad"]
    sets = [[*ANOMALY, *facts, *fixed] for fixed in FIXED]
    on_day, before = F.when(F.col("back") == 0, F.col("doses")), F.when(F.col("back") > 0, F.col("doses"))
    excess = F.coalesce(F.sum(on_day), F.lit(0)) - F.coalesce(F.sum(before), F.lit(0)) / F.lit(float(BEFORE))
    open_values = [F.grouping(c).alias(f"any_{c}") for c in DIMENSIONS]
    summed = met.groupingSets(sets, *ANOMALY, *facts, *DIMENSIONS).agg(excess.alias("excess"), *open_values)
    for c in DIMENSIONS:  # a missing value cannot be fixed
        summed = summed.where(F.col(c).isNotNull() | (F.col(f"any_{c}") == 1))
    rest = (F.col("day_doses") - F.col("excess") - F.col("baseline_median")) / (F.lit(1.4826) * F.col("mad"))
    explaining = summed.withColumn("rest_score", rest).where(F.abs("rest_score") <= NORMAL)

    # each combination also names those that leave some of its values open
    size = sum((F.col(c).isNotNull().cast("int") for c in DIMENSIONS), F.lit(0))
    wider = []
    for kept in FIXED:
        values = [F.col(c) if c in kept else F.lit(None).cast(summed.schema[c].dataType).alias(c) for c in DIMENSIONS]
        named = F.struct(*values, (size == len(kept)).alias("itself"), F.struct("excess", "rest_score").alias("found"))
        wider.append(F.when(F.array_position(F.array(*(F.col(c).isNull() for c in kept)), True) == 0, named))
    named = explaining.select(*ANOMALY, F.explode(F.array_compact(F.array(*wider))).alias("x")).select(*ANOMALY, "x.*")
    named = named.groupBy(*ANOMALY, *DIMENSIONS).agg(F.bool_and("itself").alias("last"), F.first("found").alias("found"))
    return named.where("last").select(*ANOMALY, *DIMENSIONS, "found.*")


def dose_outlier_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each anomalous daily total of an area, the most specific combinations that account for it."""
    current = current_records(read_administrations(spark, data_dir))
    return outlier_explanations_of(current, anomalous_days(region_days(current)))


# Expected-result SQL (standard SQL, as DuckDB runs it).
DOSE_OUTLIER_EXPLANATIONS_SQL = f"""
WITH anomalies AS (
  SELECT *, (day_doses - baseline_median) / score AS spread FROM ({DAILY_TOTAL_ANOMALIES_SQL})
), met AS (
  SELECT a.region, a.administration_date, a.day_doses, a.baseline_median, a.spread, c.site_id, c.supplier, c.age_range,
         c.administration_date = a.administration_date AS on_day, {DOSES_SQL} AS doses
  FROM anomalies a JOIN ({CURRENT_RECORDS_SQL}) c
    ON c.region = a.region AND c.administration_date BETWEEN a.administration_date - {BEFORE} AND a.administration_date
), summed AS (
  SELECT region, administration_date, site_id, supplier, age_range,
         GROUPING(site_id) AS g1, GROUPING(supplier) AS g2, GROUPING(age_range) AS g3,
         COALESCE(SUM(doses) FILTER (WHERE on_day), 0) - COALESCE(SUM(doses) FILTER (WHERE NOT on_day), 0) / {BEFORE}.0
           AS excess, ANY_VALUE(day_doses) AS day_doses, ANY_VALUE(baseline_median) AS base, ANY_VALUE(spread) AS spread
  FROM met GROUP BY region, administration_date, GROUPING SETS ({", ".join(f"({', '.join(f)})" for f in FIXED)})
), explaining AS (
  SELECT *, (day_doses - excess - base) / spread AS rest_score FROM summed
  WHERE (g1 = 1 OR site_id IS NOT NULL) AND (g2 = 1 OR supplier IS NOT NULL) AND (g3 = 1 OR age_range IS NOT NULL)
    AND ABS((day_doses - excess - base) / spread) <= {NORMAL}
)
SELECT region, administration_date, site_id, supplier, age_range, CAST(excess AS DOUBLE) AS excess, rest_score
FROM explaining e WHERE NOT EXISTS (
  SELECT 1 FROM explaining m WHERE m.region = e.region AND m.administration_date = e.administration_date
    AND m.g1 + m.g2 + m.g3 < e.g1 + e.g2 + e.g3 AND (e.g1 = 1 OR m.site_id = e.site_id)
    AND (e.g2 = 1 OR m.supplier = e.supplier) AND (e.g3 = 1 OR m.age_range = e.age_range))
"""
