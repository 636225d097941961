"""Record-quality checks: field rules, NULL profile, conflicts with the area list and sites.

Checks that report individual records work on distinct records (one per
record id). Where a check keeps only a few records, the filter runs first and
duplicates are dropped afterwards, so the record-id shuffle moves only the
flagged rows instead of the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.functions import lag_days, month_start
from dosewise.operators import bounded_broadcast, current_records, distinct_records
from dosewise.plans.sqltext import standard_list as _sl
from dosewise.schema import ADMINISTRATION_COLUMNS, AGE_BANDS, COUNT_COLUMNS, DOSE_COLUMNS
from dosewise.sources import read_administrations, read_table

AREA_KEY = ["region", "region_name", "ISTAT_regional_code"]


def _any(conds):
    return reduce(lambda a, b: a | b, conds)


def _all(conds):
    return reduce(lambda a, b: a & b, conds)


def quality_flags(records: DataFrame, areas: DataFrame, keep_columns: bool = False) -> DataFrame:
    """Every record with its five rule flags and ``failed`` (any flag set).

    Returns ``record_id`` and the flags, or every record column as well with
    ``keep_columns``.

    * ``missing_field``: a column other than ``remarks`` is NULL;
    * ``negative_count``: a non-NULL head or dose count is below 0;
    * ``sex_dose_mismatch``: all seven counts present and males + females
      differs from the five doses' sum (64-bit, no overflow);
    * ``unknown_age_band``: a non-NULL label that is not a standard band;
    * ``area_mismatch``: code, name and number all present and not exactly a
      row of the area list (a bounded broadcast join).
    """
    area_rows = bounded_broadcast(areas.select(*AREA_KEY).distinct().withColumn("_known_area", F.lit(True)))
    joined = records.join(area_rows, on=AREA_KEY, how="left")
    sexes = F.col("males").cast("bigint") + F.col("females").cast("bigint")
    doses = reduce(lambda a, b: a + b, [F.col(c).cast("bigint") for c in DOSE_COLUMNS])
    kept = [F.col(c) for c in ADMINISTRATION_COLUMNS] if keep_columns else [F.col("record_id")]
    flags = joined.select(
        *kept,
        _any([F.col(c).isNull() for c in ADMINISTRATION_COLUMNS if c != "remarks"]).alias("missing_field"),
        F.coalesce(_any([F.col(c) < 0 for c in COUNT_COLUMNS]), F.lit(False)).alias("negative_count"),
        F.coalesce(sexes != doses, F.lit(False)).alias("sex_dose_mismatch"),
        (F.col("age_range").isNotNull() & ~F.col("age_range").isin(AGE_BANDS)).alias("unknown_age_band"),
        (_all([F.col(c).isNotNull() for c in AREA_KEY]) & F.col("_known_area").isNull()).alias("area_mismatch"),
    )
    names = ["missing_field", "negative_count", "sex_dose_mismatch", "unknown_age_band", "area_mismatch"]
    return flags.withColumn("failed", _any([F.col(n) for n in names]))


def failing_record_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records failing at least one field rule, one row per record id, with the rule flags (nothing stored)."""
    flags = quality_flags(read_administrations(spark, data_dir), read_table(spark, data_dir, "areas"))
    return distinct_records(flags.filter("failed")).drop("failed")


def null_profile_of(records: DataFrame) -> DataFrame:
    """Per column, NULL rows, all rows and their share; one aggregate pass over the table."""
    columns = records.columns
    counts = records.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    stacked = counts.select(
        "_total",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("_c"),
    )
    return stacked.select(
        F.col("_c.column_name").alias("column_name"),
        F.col("_c.null_rows").alias("null_rows"),
        F.col("_total").alias("total_rows"),
        F.try_divide(F.col("_c.null_rows"), F.col("_total")).cast("double").alias("null_share"),
    )


def null_profile_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of NULL values in every column of the administration records."""
    return null_profile_of(read_administrations(spark, data_dir))


def negative_correction_totals_of(records: DataFrame) -> DataFrame:
    """Per (area code, month), NULLs being values: distinct negative records and their negative doses."""
    negative = records.filter(_any([F.col(c) < 0 for c in COUNT_COLUMNS]))
    below_zero = reduce(
        lambda a, b: a + b,
        [F.when(F.col(c) < 0, F.col(c).cast("bigint")).otherwise(F.lit(0).cast("bigint")) for c in DOSE_COLUMNS],
    )
    return (
        distinct_records(negative)
        .groupBy("region", month_start("administration_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("negative_records"), F.sum(below_zero).alias("negative_doses"))
    )


def negative_correction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count and size of negative correction records per area code."""
    return negative_correction_totals_of(read_administrations(spark, data_dir))


def reporting_lag_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area code (NULL a group): records, records more than 7 days late, max and mean lag in days."""
    records = distinct_records(
        read_administrations(spark, data_dir)
        .filter(F.col("administration_date").isNotNull())
        .select("record_id", "region", "administration_date", "received_at")
    )
    lag = lag_days("administration_date", "received_at")
    return records.groupBy("region").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag > 7).alias("late_records"),
        F.max(lag).alias("max_lag"),
        F.avg(lag).alias("mean_lag"),
    )


def site_days_outside_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records dated before their site opened or after it closed (sites absent, or NULL dates, left out)."""
    records = read_administrations(spark, data_dir).select("record_id", "site_id", "administration_date")
    sites = read_table(spark, data_dir, "sites").select("site_id", "opened_on", "closed_on")
    joined = records.join(sites, "site_id", "inner").filter(
        (F.col("administration_date") < F.col("opened_on"))
        | (F.col("closed_on").isNotNull() & (F.col("administration_date") > F.col("closed_on")))
    )
    return distinct_records(joined).select("record_id", "site_id", "administration_date", "opened_on", "closed_on")


def site_region_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose area code is NULL or differs from the area of the site that reported them."""
    records = read_administrations(spark, data_dir).select("record_id", "site_id", F.col("region").alias("record_region"))
    sites = read_table(spark, data_dir, "sites").select("site_id", F.col("region").alias("site_region"))
    joined = records.join(sites, "site_id", "inner").filter(
        F.col("record_region").isNull() | (F.col("record_region") != F.col("site_region"))
    )
    return distinct_records(joined).select("record_id", "site_id", "record_region", "site_region")


def region_name_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(code, name, number) combinations, NULLs being values, that are not exactly a row of the area list."""
    records = read_administrations(spark, data_dir)
    areas = read_table(spark, data_dir, "areas")
    combos = records.groupBy(*AREA_KEY).agg(F.count(F.lit(1)).alias("rows"))
    known = bounded_broadcast(areas.select(*AREA_KEY).distinct())
    unknown = combos.join(known, on=AREA_KEY, how="left_anti")
    names = bounded_broadcast(areas.select("region", F.col("region_name").alias("expected_name")).distinct())
    return unknown.join(names, on="region", how="left").select(*AREA_KEY, "rows", "expected_name")


def redelivered_row_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Administration records with redelivered copies removed: one row per record id, all columns."""
    return distinct_records(read_administrations(spark, data_dir))


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest received version of each natural key, all columns of the kept row (nothing stored)."""
    return current_records(read_administrations(spark, data_dir))


# --------------------------------------------------------------------------
# Expected-result SQL (standard SQL, as DuckDB runs it) for the checks above.
# --------------------------------------------------------------------------

_COLS = ", ".join(ADMINISTRATION_COLUMNS)

RECORD_QUALITY_FLAGS_SQL = f"""
WITH flagged AS (
  SELECT a.record_id,
    ({' OR '.join(f'a.{c} IS NULL' for c in ADMINISTRATION_COLUMNS if c != 'remarks')}) AS missing_field,
    COALESCE({' OR '.join(f'a.{c} < 0' for c in COUNT_COLUMNS)}, FALSE) AS negative_count,
    COALESCE(CAST(a.males AS BIGINT) + a.females <> {' + '.join(f'CAST(a.{c} AS BIGINT)' for c in DOSE_COLUMNS)},
             FALSE) AS sex_dose_mismatch,
    (a.age_range IS NOT NULL AND a.age_range NOT IN ({_sl(AGE_BANDS)})) AS unknown_age_band,
    (a.region IS NOT NULL AND a.region_name IS NOT NULL AND a.ISTAT_regional_code IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM areas r WHERE r.region = a.region AND r.region_name = a.region_name
                     AND r.ISTAT_regional_code = a.ISTAT_regional_code)) AS area_mismatch
  FROM administrations a
)
SELECT DISTINCT * FROM flagged
WHERE missing_field OR negative_count OR sex_dose_mismatch OR unknown_age_band OR area_mismatch
"""

NULL_PROFILE_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows, COUNT(*) AS total_rows, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / COUNT(*) AS null_share FROM administrations"
    for c in ADMINISTRATION_COLUMNS
)

NEGATIVE_CORRECTION_TOTALS_SQL = f"""
SELECT region, CAST(date_trunc('month', administration_date) AS DATE) AS month, COUNT(*) AS negative_records,
       CAST(SUM({' + '.join(f'CASE WHEN {c} < 0 THEN {c} ELSE 0 END' for c in DOSE_COLUMNS)}) AS BIGINT)
         AS negative_doses
FROM (SELECT DISTINCT {_COLS} FROM administrations)
WHERE {' OR '.join(f'{c} < 0' for c in COUNT_COLUMNS)}
GROUP BY 1, 2
"""

REPORTING_LAG_BY_REGION_SQL = """
SELECT region, COUNT(*) AS records, COUNT(*) FILTER (WHERE lag > 7) AS late_records,
       CAST(MAX(lag) AS INTEGER) AS max_lag, AVG(lag) AS mean_lag
FROM (
  SELECT DISTINCT record_id, region, administration_date,
         CAST(CAST(received_at AS DATE) - administration_date AS INTEGER) AS lag
  FROM administrations WHERE administration_date IS NOT NULL
) GROUP BY region
"""

SITE_DAYS_OUTSIDE_SERVICE_SQL = """
SELECT DISTINCT a.record_id, a.site_id, a.administration_date, s.opened_on, s.closed_on
FROM administrations a JOIN sites s ON a.site_id = s.site_id
WHERE a.administration_date < s.opened_on
   OR (s.closed_on IS NOT NULL AND a.administration_date > s.closed_on)
"""

SITE_REGION_MISMATCH_SQL = """
SELECT DISTINCT a.record_id, a.site_id, a.region AS record_region, s.region AS site_region
FROM administrations a JOIN sites s ON a.site_id = s.site_id
WHERE a.region IS NULL OR a.region <> s.region
"""

REGION_NAME_CODE_CONFLICTS_SQL = """
SELECT c.region, c.region_name, c.ISTAT_regional_code, c.rows, n.region_name AS expected_name
FROM (SELECT region, region_name, ISTAT_regional_code, COUNT(*) AS rows FROM administrations GROUP BY 1, 2, 3) c
LEFT JOIN areas n ON n.region = c.region
WHERE NOT EXISTS (SELECT 1 FROM areas r WHERE r.region = c.region AND r.region_name = c.region_name
                  AND r.ISTAT_regional_code = c.ISTAT_regional_code)
"""

REDELIVERED_ROW_DEDUP_SQL = f"SELECT DISTINCT {_COLS} FROM administrations"

CURRENT_RECORDS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY site_id, station_no, administration_date, supplier, age_range
    ORDER BY received_at DESC, record_id DESC) AS rn
  FROM administrations
) WHERE rn = 1
"""

LATEST_RECORD_UPSERT_SQL = CURRENT_RECORDS_SQL
