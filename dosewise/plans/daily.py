"""Daily, weekly and monthly dose series over the current version of each record.

Every series starts from :func:`dosewise.operators.current_records` (one
shuffle on the natural key) and aggregates to one row per area and day, or
per supplier and week, before any window runs. Windows therefore partition
small aggregated rows (one per area and day), never raw records, so a hot
site or area cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.functions import month_start, record_doses, sum_long, week_start
from dosewise.operators import current_records, rank_within
from dosewise.plans.quality import CURRENT_RECORDS_SQL
from dosewise.plans.sqltext import standard_list as _sl
from dosewise.schema import AGE_BANDS, DOSE_COLUMNS
from dosewise.sources import read_administrations


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records of the data folder, with their ``doses`` column."""
    return current_records(read_administrations(spark, data_dir)).withColumn("doses", record_doses())


def region_days(current_rows: DataFrame) -> DataFrame:
    """``day_doses`` per (region, administration_date), both non-NULL, from current records.

    This small table (one row per area and day) is the input of the series
    below; compute it once and pass it to several ``*_of`` functions when
    building more than one series from the same records.
    """
    doses = F.col("doses") if "doses" in current_rows.columns else record_doses()
    return (
        current_rows.filter(F.col("region").isNotNull() & F.col("administration_date").isNotNull())
        .groupBy("region", "administration_date")
        .agg(F.sum(doses).alias("day_doses"))
    )


def daily_region_doses_of(current_rows: DataFrame) -> DataFrame:
    """Per (date, region), both non-NULL: the five dose sums, their total and the record count."""
    return (
        current_rows.filter(F.col("region").isNotNull() & F.col("administration_date").isNotNull())
        .groupBy("administration_date", "region")
        .agg(
            *[sum_long(c).alias(c) for c in DOSE_COLUMNS],
            F.sum(record_doses()).alias("total_doses"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def daily_region_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dose totals by kind for each area code, over the latest version of each record."""
    return daily_region_doses_of(current_records(read_administrations(spark, data_dir)))


def cumulative_region_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of doses per area code over its dates; corrections can make it fall."""
    return cumulative_of(region_days(current(spark, data_dir)))


def cumulative_of(days: DataFrame) -> DataFrame:
    """``cumulative_doses``: running sum of ``day_doses`` per region in date order."""
    w = Window.partitionBy("region").orderBy("administration_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return days.withColumn("cumulative_doses", F.sum("day_doses").over(w))


def daily_change_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of doses per area code against its previous date present."""
    return daily_change_of(region_days(current(spark, data_dir)))


def daily_change_of(days: DataFrame) -> DataFrame:
    """``previous_date`` and ``change`` against the region's previous date present."""
    w = Window.partitionBy("region").orderBy("administration_date")
    return days.select(
        "region",
        "administration_date",
        "day_doses",
        F.lag("administration_date").over(w).alias("previous_date"),
        (F.col("day_doses") - F.lag("day_doses").over(w)).alias("change"),
    )


def rolling_7day_average_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day moving average of daily doses per area code; missing days count as 0."""
    return rolling_average_of(region_days(current(spark, data_dir)))


def rolling_average_of(days: DataFrame) -> DataFrame:
    """``avg_7d``: the region's doses over the seven calendar days ending on the date, divided by 7."""
    days = days.withColumn("_day", F.unix_date("administration_date"))
    w = Window.partitionBy("region").orderBy("_day").rangeBetween(-6, 0)
    return days.select(
        "region", "administration_date", "day_doses", (F.sum("day_doses").over(w) / F.lit(7.0)).alias("avg_7d")
    )


def top_days_per_region(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` days with the most doses in each area code, ties to the earlier date."""
    return top_days_of(region_days(current(spark, data_dir)), k)


def top_days_of(days: DataFrame, k: int = 5) -> DataFrame:
    """Per region, ranks 1..k of its days by ``day_doses`` descending, then date ascending."""
    ranked = rank_within(days, ["region"], [F.col("day_doses").desc(), F.col("administration_date").asc()], "rank")
    return ranked.filter(F.col("rank") <= k).select("region", "rank", "administration_date", "day_doses")


def _median_of_sorted_expr(arr, length: int):
    """Median of a sorted array of ``length`` values (NULL while the array is shorter)."""
    low = F.try_element_at(arr, F.lit((length + 1) // 2))
    high = F.try_element_at(arr, F.lit(length // 2 + 1))
    return (low + high) / F.lit(2.0)


def _median_of_sorted(arr: str, length: int):
    return _median_of_sorted_expr(F.col(arr), length)


def daily_total_anomalies_of(days: DataFrame, window_days: int = 28, threshold: float = 5.0) -> DataFrame:
    """Area-days whose total departs from the previous ``window_days`` calendar days; see :func:`anomalous_days`."""
    return anomalous_days(days, window_days, threshold).drop("mad")


def anomalous_days(days: DataFrame, window_days: int = 28, threshold: float = 5.0) -> DataFrame:
    """Area-days whose total departs from the previous ``window_days`` calendar days by a robust z-score, with its MAD.

    baseline = the previous ``window_days`` calendar days, missing days as 0:
    the present days come from a range window over the day number, padded
    with zeros to ``window_days`` values. score = (day - median) /
    (1.4826 * MAD). Only days at least ``window_days`` after the area's first
    date, with MAD > 0 and |score| > ``threshold``, are returned. Everything
    runs over one row per area and day, in one window pass.
    """
    by_region = Window.partitionBy("region")
    w = by_region.orderBy("_day").rangeBetween(-window_days, -1)
    present = days.withColumn("_day", F.unix_date("administration_date")).select(
        "region",
        "administration_date",
        "day_doses",
        F.min("_day").over(by_region).alias("_first"),
        "_day",
        F.collect_list("day_doses").over(w).alias("_seen"),
    )
    eligible = present.filter(F.col("_day") >= F.col("_first") + window_days)
    padded = eligible.withColumn(
        "_base",
        F.array_sort(
            F.concat(
                "_seen",
                F.array_repeat(F.lit(0).cast("bigint"), F.lit(window_days) - F.size("_seen")),
            )
        ),
    )
    with_med = padded.withColumn("baseline_median", _median_of_sorted("_base", window_days))
    # Pair each baseline value with the median (computed once per row) before
    # taking absolute deviations, so the median is not re-evaluated per element.
    pairs = F.arrays_zip(F.col("_base").alias("v"), F.array_repeat("baseline_median", window_days).alias("m"))
    deviations = F.transform(pairs, lambda p: F.abs(p["v"] - p["m"]))
    with_mad = with_med.withColumn("_mad", _median_of_sorted_expr(F.array_sort(deviations), window_days))
    scored = with_mad.withColumn(
        "score", (F.col("day_doses") - F.col("baseline_median")) / (F.lit(1.4826) * F.col("_mad"))
    )
    return scored.filter((F.col("_mad") > 0) & (F.abs("score") > threshold)).select(
        "region", "administration_date", "day_doses", "baseline_median", "score", F.col("_mad").alias("mad")
    )


def daily_total_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-days whose dose total departs sharply from the area's previous four weeks."""
    return daily_total_anomalies_of(region_days(current(spark, data_dir)))


def weekly_supplier_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-start) dose totals and record counts per exact supplier text."""
    rows = current(spark, data_dir).filter(F.col("administration_date").isNotNull() & F.col("supplier").isNotNull())
    return rows.groupBy(week_start("administration_date").alias("week_start"), "supplier").agg(
        F.sum("doses").alias("doses"), F.count(F.lit(1)).alias("records")
    )


def supplier_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier's percentage of the doses given in each area code (NULL when the area total is 0)."""
    rows = current(spark, data_dir).filter(F.col("region").isNotNull() & F.col("supplier").isNotNull())
    per = rows.groupBy("region", "supplier").agg(F.sum("doses").alias("doses"))
    total = F.sum("doses").over(Window.partitionBy("region"))
    return per.withColumn("share_pct", F.try_divide(F.col("doses") * F.lit(100), total).cast("double"))


def band_column(label: str) -> str:
    """Column name of an age band: ``age_`` then the label with '-' as '_' and '+' as 'plus'."""
    return "age_" + label.replace("-", "_").replace("+", "_plus")


def age_band_pivot_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per area code with its doses spread over one column per standard age band."""
    rows = current(spark, data_dir).filter(F.col("region").isNotNull())
    standard = F.col("age_range").isin(AGE_BANDS)
    return rows.groupBy("region").agg(
        *[sum_long(F.when(F.col("age_range") == b, F.col("doses"))).alias(band_column(b)) for b in AGE_BANDS],
        sum_long(F.when(~standard | F.col("age_range").isNull(), F.col("doses"))).alias("other_doses"),
    )


def region_age_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose totals per (area, age band), per area and overall; ``level`` tells subtotals apart."""
    rows = current(spark, data_dir)
    rolled = rows.rollup("region", "age_range").agg(
        F.sum("doses").alias("doses"), F.count(F.lit(1)).alias("records"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "region_age").when(F.col("_gid") == 1, "region").otherwise("all")
    return rolled.select(level.alias("level"), "region", "age_range", "doses", "records")


def dose_kind_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nationwide monthly share of each dose kind among all doses of the month."""
    rows = current_records(read_administrations(spark, data_dir)).filter(F.col("administration_date").isNotNull())
    monthly = rows.groupBy(month_start("administration_date").alias("month")).agg(
        *[sum_long(c).alias(c) for c in DOSE_COLUMNS]
    )
    total = sum(F.col(c) for c in DOSE_COLUMNS)
    kinds = monthly.select(
        "month",
        total.alias("_total"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("doses")) for c in DOSE_COLUMNS])).alias(
            "_k"
        ),
    )
    return kinds.select(
        "month",
        F.col("_k.kind").alias("kind"),
        F.col("_k.doses").alias("doses"),
        F.try_divide(F.col("_k.doses"), F.col("_total")).cast("double").alias("share"),
    )


def booster_uptake_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per standard age band: primary doses, booster doses and boosters per primary dose."""
    rows = current_records(read_administrations(spark, data_dir)).filter(F.col("age_range").isin(AGE_BANDS))
    per = rows.groupBy("age_range").agg(
        F.sum(record_doses(["first_dose", "second_dose"])).alias("primary_doses"),
        F.sum(record_doses(["additional_booster_dose", "second_booster_dose"])).alias("booster_doses"),
    )
    bands = spark.createDataFrame([(b,) for b in AGE_BANDS], "age_range string")
    joined = bands.join(per, "age_range", "left")
    primary = F.coalesce("primary_doses", F.lit(0).cast("bigint"))
    boosters = F.coalesce("booster_doses", F.lit(0).cast("bigint"))
    return joined.select(
        "age_range",
        primary.alias("primary_doses"),
        boosters.alias("booster_doses"),
        F.try_divide(boosters, primary).cast("double").alias("boosters_per_primary"),
    )


# --------------------------------------------------------------------------
# Expected-result SQL (standard SQL, as DuckDB runs it) for the series above.
# --------------------------------------------------------------------------

DOSES_SQL = " + ".join(f"COALESCE(CAST({c} AS BIGINT), 0)" for c in DOSE_COLUMNS)

CURRENT_CTE_SQL = f"cur AS ({CURRENT_RECORDS_SQL})"
REGION_DAYS_CTE_SQL = f"""{CURRENT_CTE_SQL}, days AS (
  SELECT region, administration_date, CAST(SUM({DOSES_SQL}) AS BIGINT) AS day_doses
  FROM cur WHERE region IS NOT NULL AND administration_date IS NOT NULL GROUP BY 1, 2)"""

DAILY_REGION_DOSES_SQL = f"""
WITH {CURRENT_CTE_SQL}
SELECT administration_date, region,
  {", ".join(f"CAST(COALESCE(SUM({c}), 0) AS BIGINT) AS {c}" for c in DOSE_COLUMNS)},
  CAST(SUM({DOSES_SQL}) AS BIGINT) AS total_doses, COUNT(*) AS records
FROM cur WHERE region IS NOT NULL AND administration_date IS NOT NULL GROUP BY 1, 2
"""

CUMULATIVE_REGION_DOSES_SQL = f"""
WITH {REGION_DAYS_CTE_SQL}
SELECT region, administration_date, day_doses,
  CAST(SUM(day_doses) OVER (PARTITION BY region ORDER BY administration_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_doses
FROM days
"""

DAILY_CHANGE_PER_REGION_SQL = f"""
WITH {REGION_DAYS_CTE_SQL}
SELECT region, administration_date, day_doses,
  LAG(administration_date) OVER (PARTITION BY region ORDER BY administration_date) AS previous_date,
  day_doses - LAG(day_doses) OVER (PARTITION BY region ORDER BY administration_date) AS change
FROM days
"""

ROLLING_7DAY_AVERAGE_BY_REGION_SQL = f"""
WITH {REGION_DAYS_CTE_SQL}
SELECT d.region, d.administration_date, d.day_doses,
  (SELECT SUM(e.day_doses) FROM days e WHERE e.region = d.region
     AND e.administration_date BETWEEN d.administration_date - 6 AND d.administration_date) / 7.0 AS avg_7d
FROM days d
"""

TOP_DAYS_PER_REGION_SQL = f"""
WITH {REGION_DAYS_CTE_SQL}
SELECT region, rank, administration_date, day_doses FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY region ORDER BY day_doses DESC, administration_date ASC)
                 AS INTEGER) AS rank
  FROM days) WHERE rank <= 5
"""

DAILY_TOTAL_ANOMALIES_SQL = f"""
WITH {REGION_DAYS_CTE_SQL},
spans AS (SELECT region, MIN(administration_date) AS first_d, MAX(administration_date) AS last_d
          FROM days GROUP BY region),
cal AS (SELECT s.region, s.first_d, CAST(g.d AS DATE) AS administration_date
        FROM spans s, LATERAL generate_series(s.first_d, s.last_d, INTERVAL 1 DAY) AS g(d)),
dense AS (SELECT c.region, c.first_d, c.administration_date, COALESCE(d.day_doses, 0) AS v,
                 d.day_doses IS NOT NULL AS present
          FROM cal c LEFT JOIN days d USING (region, administration_date)),
based AS (SELECT *, list_sort(list(v) OVER (PARTITION BY region ORDER BY administration_date
                                            ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) AS base
          FROM dense),
med AS (SELECT *, (base[14] + base[15]) / 2.0 AS baseline_median FROM based
        WHERE present AND administration_date >= first_d + 28),
mad AS (SELECT *, list_sort(list_transform(base, lambda x: abs(x - baseline_median))) AS dev FROM med),
scored AS (SELECT *, (dev[14] + dev[15]) / 2.0 AS m,
                  (v - baseline_median) / (1.4826 * ((dev[14] + dev[15]) / 2.0)) AS score FROM mad WHERE
                  (dev[14] + dev[15]) / 2.0 > 0)
SELECT region, administration_date, v AS day_doses, baseline_median, score FROM scored WHERE abs(score) > 5
"""

WEEKLY_SUPPLIER_DOSES_SQL = f"""
WITH {CURRENT_CTE_SQL}
SELECT CAST(date_trunc('week', administration_date) AS DATE) AS week_start, supplier,
       CAST(SUM({DOSES_SQL}) AS BIGINT) AS doses, COUNT(*) AS records
FROM cur WHERE administration_date IS NOT NULL AND supplier IS NOT NULL GROUP BY 1, 2
"""

SUPPLIER_SHARE_BY_REGION_SQL = f"""
WITH {CURRENT_CTE_SQL},
per AS (SELECT region, supplier, CAST(SUM({DOSES_SQL}) AS BIGINT) AS doses
        FROM cur WHERE region IS NOT NULL AND supplier IS NOT NULL GROUP BY 1, 2)
SELECT region, supplier, doses,
       CAST(doses * 100 AS DOUBLE) / NULLIF(SUM(doses) OVER (PARTITION BY region), 0) AS share_pct
FROM per
"""

AGE_BAND_PIVOT_BY_REGION_SQL = f"""
WITH {CURRENT_CTE_SQL}
SELECT region,
  {", ".join(f"CAST(COALESCE(SUM(CASE WHEN age_range = '{b}' THEN {DOSES_SQL} END), 0) AS BIGINT) AS "
             + band_column(b) for b in AGE_BANDS)},
  CAST(COALESCE(SUM(CASE WHEN age_range IS NULL OR age_range NOT IN ({_sl(AGE_BANDS)}) THEN {DOSES_SQL} END), 0)
       AS BIGINT) AS other_doses
FROM cur WHERE region IS NOT NULL GROUP BY region
"""

REGION_AGE_ROLLUP_SQL = f"""
WITH {CURRENT_CTE_SQL}
SELECT CASE GROUPING(region, age_range) WHEN 0 THEN 'region_age' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       region, age_range, CAST(SUM({DOSES_SQL}) AS BIGINT) AS doses, COUNT(*) AS records
FROM cur GROUP BY ROLLUP (region, age_range)
"""

DOSE_KIND_MIX_BY_MONTH_SQL = f"""
WITH {CURRENT_CTE_SQL},
m AS (SELECT CAST(date_trunc('month', administration_date) AS DATE) AS month,
        {", ".join(f"CAST(COALESCE(SUM({c}), 0) AS BIGINT) AS {c}" for c in DOSE_COLUMNS)}
      FROM cur WHERE administration_date IS NOT NULL GROUP BY 1)
""" + " UNION ALL ".join(
    f"SELECT month, '{c}' AS kind, {c} AS doses, "
    f"CAST({c} AS DOUBLE) / NULLIF({' + '.join(DOSE_COLUMNS)}, 0) AS share FROM m"
    for c in DOSE_COLUMNS
)

BOOSTER_UPTAKE_BY_AGE_SQL = f"""
WITH {CURRENT_CTE_SQL},
bands AS (SELECT unnest([{_sl(AGE_BANDS)}]) AS age_range),
per AS (SELECT age_range,
          CAST(SUM(COALESCE(CAST(first_dose AS BIGINT), 0) + COALESCE(second_dose, 0)) AS BIGINT) AS p,
          CAST(SUM(COALESCE(CAST(additional_booster_dose AS BIGINT), 0) + COALESCE(second_booster_dose, 0))
               AS BIGINT) AS b
        FROM cur GROUP BY age_range)
SELECT bands.age_range, COALESCE(p, 0) AS primary_doses, COALESCE(b, 0) AS booster_doses,
       CAST(COALESCE(b, 0) AS DOUBLE) / NULLIF(COALESCE(p, 0), 0) AS boosters_per_primary
FROM bands LEFT JOIN per USING (age_range)
"""
