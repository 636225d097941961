"""Profiles of the raw records: zones, suppliers, age bands and spellings.

These read every row of the records as given (repeats count each time) and
answer questions about the values themselves: which area names map to which
zone, which areas have several suppliers, how supplier spellings group, and
so on. All are single-pass aggregates; the ones that rank do so after the
aggregate, over one small row per group and value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.functions import geo_zone, sum_long
from dosewise.operators import eligible_keys, most_frequent, rank_within, top_k
from dosewise.plans.reports import ZONE_CASE_SQL
from dosewise.plans.sqltext import standard_list as _sl
from dosewise.schema import ALL_ADULT_BANDS, OLDEST_BANDS
from dosewise.sources import read_administrations


def region_zone_lookup_of(records: DataFrame) -> DataFrame:
    """Every area-name spelling in the records (NULL included) with its geographic zone."""
    return records.select("region_name").distinct().select("region_name", geo_zone("region_name").alias("geo_region"))


def region_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every area name spelling found in the records to its zone."""
    return region_zone_lookup_of(read_administrations(spark, data_dir))


def multi_supplier_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area codes served by more than one exact supplier text, with that count."""
    return eligible_keys(read_administrations(spark, data_dir), "region", "supplier", 1).withColumnRenamed(
        "distinct_count", "supplier_count"
    )


def rows_per_supplier_code_of(records: DataFrame) -> DataFrame:
    """Row counts per (supplier, numeric area code), NULL a value of either, ranked within supplier.

    Rank 1 has the most rows; ties go to the smaller code, NULL last, so ranks
    have no gaps or ties.
    """
    counts = records.groupBy("supplier", "ISTAT_regional_code").agg(F.count(F.lit(1)).alias("rows"))
    return rank_within(
        counts,
        ["supplier"],
        [F.col("rows").desc(), F.col("ISTAT_regional_code").asc_nulls_last()],
        "rank_in_supplier",
    )


def rows_per_supplier_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per supplier and numeric area code, ranked within each supplier."""
    return rows_per_supplier_code_of(read_administrations(spark, data_dir))


def adult_totals_of(records: DataFrame, bands=ALL_ADULT_BANDS) -> DataFrame:
    """Per exact supplier text, sums of positive males and females over the listed adult bands."""
    adult = F.col("age_range").isin(list(bands))
    return (
        records.filter(F.col("supplier").isNotNull())
        .groupBy("supplier")
        .agg(
            sum_long(F.when(adult & (F.col("males") > 0), F.col("males"))).alias("total_males"),
            sum_long(F.when(adult & (F.col("females") > 0), F.col("females"))).alias("total_females"),
        )
    )


def adult_totals_all_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier, adult male and female totals over every band from 30 to 89, 70-79 included."""
    return adult_totals_of(read_administrations(spark, data_dir))


def infected_booster_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the percentage of previously-infected rows that also have a booster dose."""
    records = read_administrations(spark, data_dir)
    infected = F.col("previous_infection") > 0
    boosted = infected & (F.col("additional_booster_dose") > 0)
    grouped = records.groupBy(geo_zone("region_name").alias("geo_region")).agg(
        F.count_if(infected).alias("infected_rows"),
        F.count_if(boosted).alias("boosted_infected_rows"),
    )
    return grouped.withColumn(
        "percentage",
        (F.try_divide(F.col("boosted_infected_rows"), F.col("infected_rows")) * F.lit(100)).cast("double"),
    )


def suppliers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area code (NULL a group), the sorted distinct supplier spellings and their number."""
    grouped = read_administrations(spark, data_dir).groupBy("region").agg(
        F.array_sort(F.collect_set("supplier")).alias("suppliers")
    )
    return grouped.withColumn("supplier_count", F.size("suppliers"))


def most_frequent_age_band_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area name (NULL a group), the age-band label with the most rows, ties to the smallest."""
    return most_frequent(read_administrations(spark, data_dir), ["region_name"], "age_range", "rows")


def zone_avg_all_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean males and females per zone and exact age band over rows with more than one additional booster."""
    kept = read_administrations(spark, data_dir).filter(
        (F.col("additional_booster_dose") > 1) & F.col("age_range").isNotNull()
    )
    return kept.groupBy(geo_zone("region_name").alias("geo_region"), "age_range").agg(
        F.avg("males").alias("avg_males"),
        F.avg("females").alias("avg_females"),
        F.count(F.lit(1)).alias("rows"),
    )


def top_k_second_booster_of(records: DataFrame, k: int = 100, bands=OLDEST_BANDS) -> DataFrame:
    """The ``k`` oldest-age records with the most second booster doses, ranked 1..k.

    Order: dose descending, then date, area and record id ascending, NULLs
    last in each. The rank is numbered over the ``k`` rows only.
    """
    order = [
        F.col("second_booster_dose").desc_nulls_last(),
        F.col("administration_date").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
        F.col("record_id").asc_nulls_last(),
    ]
    best = top_k(
        records.filter(F.col("age_range").isin(list(bands))).select(
            "record_id", "administration_date", "region", "second_booster_dose"
        ),
        order,
        k,
    )
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "record_id", "administration_date", "region", "second_booster_dose").orderBy("rank")


def top_k_second_booster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 records of people aged 80 and over with the most second booster doses."""
    return top_k_second_booster_of(read_administrations(spark, data_dir))


def supplier_active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact supplier text: first and last date, distinct active days and distinct records."""
    rows = read_administrations(spark, data_dir).filter(
        F.col("supplier").isNotNull() & F.col("administration_date").isNotNull()
    )
    return rows.groupBy("supplier").agg(
        F.min("administration_date").alias("first_date"),
        F.max("administration_date").alias("last_date"),
        F.count_distinct("administration_date").alias("active_days"),
        F.count_distinct("record_id").alias("records"),
    )


def canonical_supplier(c: str = "supplier"):
    """A supplier spelling with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def supplier_name_variants_of(records: DataFrame) -> DataFrame:
    """Group supplier spellings that differ only in case or surrounding blanks.

    One row per exact spelling with its row count; ``display_name`` is the
    spelling with the most rows among those sharing its canonical key, ties
    to the smallest in binary order. The ranking runs over one row per
    spelling, after the aggregate.
    """
    counts = (
        records.filter(F.col("supplier").isNotNull())
        .groupBy("supplier")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical_key", canonical_supplier())
    )
    w = Window.partitionBy("canonical_key").orderBy(F.col("rows").desc(), F.col("supplier").asc())
    return counts.select(
        "supplier", "canonical_key", "rows", F.first("supplier").over(w).alias("display_name")
    )


def supplier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier spellings grouped by case and surrounding blanks, with a display name per group."""
    return supplier_name_variants_of(read_administrations(spark, data_dir))


# --------------------------------------------------------------------------
# Expected-result SQL (standard SQL, as DuckDB runs it) for the profiles above.
# --------------------------------------------------------------------------

REGION_ZONE_LOOKUP_SQL = f"""
SELECT region_name, {ZONE_CASE_SQL} AS geo_region FROM (SELECT DISTINCT region_name FROM administrations)
"""

MULTI_SUPPLIER_REGIONS_SQL = """
SELECT region, COUNT(DISTINCT supplier) AS supplier_count
FROM administrations WHERE region IS NOT NULL
GROUP BY region HAVING COUNT(DISTINCT supplier) > 1
"""

ROWS_PER_SUPPLIER_CODE_SQL = """
SELECT supplier, ISTAT_regional_code, rows,
       CAST(ROW_NUMBER() OVER (PARTITION BY supplier ORDER BY rows DESC, ISTAT_regional_code ASC NULLS LAST)
            AS INTEGER) AS rank_in_supplier
FROM (SELECT supplier, ISTAT_regional_code, COUNT(*) AS rows FROM administrations GROUP BY 1, 2)
"""

ADULT_TOTALS_ALL_BANDS_SQL = f"""
SELECT supplier,
       CAST(COALESCE(SUM(CASE WHEN age_range IN ({_sl(ALL_ADULT_BANDS)}) AND males > 0 THEN males END), 0)
            AS BIGINT) AS total_males,
       CAST(COALESCE(SUM(CASE WHEN age_range IN ({_sl(ALL_ADULT_BANDS)}) AND females > 0 THEN females END), 0)
            AS BIGINT) AS total_females
FROM administrations WHERE supplier IS NOT NULL GROUP BY supplier
"""

INFECTED_BOOSTER_RATE_BY_ZONE_SQL = f"""
SELECT geo_region, infected_rows, boosted_infected_rows,
       (CAST(boosted_infected_rows AS DOUBLE) / NULLIF(infected_rows, 0)) * 100 AS percentage
FROM (
  SELECT {ZONE_CASE_SQL} AS geo_region,
         COUNT(*) FILTER (WHERE previous_infection > 0) AS infected_rows,
         COUNT(*) FILTER (WHERE previous_infection > 0 AND additional_booster_dose > 0) AS boosted_infected_rows
  FROM administrations GROUP BY 1
)
"""

SUPPLIERS_BY_REGION_SQL = """
SELECT region, suppliers, CAST(len(suppliers) AS INTEGER) AS supplier_count
FROM (
  SELECT region,
         COALESCE(list_sort(list_distinct(list(supplier) FILTER (WHERE supplier IS NOT NULL))), []::VARCHAR[])
           AS suppliers
  FROM administrations GROUP BY region
)
"""

MOST_FREQUENT_AGE_BAND_PER_REGION_SQL = """
SELECT region_name, age_range, rows FROM (
  SELECT region_name, age_range, rows,
         ROW_NUMBER() OVER (PARTITION BY region_name ORDER BY rows DESC, age_range ASC NULLS LAST) AS rn
  FROM (SELECT region_name, age_range, COUNT(*) AS rows FROM administrations GROUP BY 1, 2)
) WHERE rn = 1
"""

ZONE_AVG_ALL_BANDS_SQL = f"""
SELECT {ZONE_CASE_SQL} AS geo_region, age_range, AVG(males) AS avg_males, AVG(females) AS avg_females,
       COUNT(*) AS rows
FROM administrations WHERE additional_booster_dose > 1 AND age_range IS NOT NULL
GROUP BY 1, 2
"""

TOP_K_SECOND_BOOSTER_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY second_booster_dose DESC NULLS LAST, administration_date ASC NULLS LAST,
                               region ASC NULLS LAST, record_id ASC NULLS LAST) AS INTEGER) AS rank,
       record_id, administration_date, region, second_booster_dose
FROM administrations WHERE age_range IN ({_sl(OLDEST_BANDS)})
ORDER BY rank LIMIT 100
"""

SUPPLIER_ACTIVE_PERIODS_SQL = """
SELECT supplier, MIN(administration_date) AS first_date, MAX(administration_date) AS last_date,
       COUNT(DISTINCT administration_date) AS active_days, COUNT(DISTINCT record_id) AS records
FROM administrations WHERE supplier IS NOT NULL AND administration_date IS NOT NULL
GROUP BY supplier
"""

SUPPLIER_NAME_VARIANTS_SQL = """
WITH counts AS (
  SELECT supplier, lower(regexp_replace(supplier, '^\\s+|\\s+$', '', 'g')) AS canonical_key, COUNT(*) AS rows
  FROM administrations WHERE supplier IS NOT NULL GROUP BY supplier
)
SELECT supplier, canonical_key, rows,
       first_value(supplier) OVER (PARTITION BY canonical_key ORDER BY rows DESC, supplier ASC) AS display_name
FROM counts
"""


def supplier_zone_booster_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per geographic zone and exact supplier text: previously-infected rows, those also boosted, and the percentage.

    Rows with a NULL supplier are left out; the percentage is NULL when the
    zone and supplier have no previously-infected row.
    """
    records = read_administrations(spark, data_dir).filter(F.col("supplier").isNotNull())
    infected = F.col("previous_infection") > 0
    boosted = infected & (F.col("additional_booster_dose") > 0)
    grouped = records.groupBy(geo_zone("region_name").alias("geo_region"), "supplier").agg(
        F.count_if(infected).alias("infected_rows"), F.count_if(boosted).alias("boosted_infected_rows")
    )
    return grouped.withColumn(
        "percentage",
        (F.try_divide(F.col("boosted_infected_rows"), F.col("infected_rows")) * F.lit(100)).cast("double"),
    )


SUPPLIER_ZONE_BOOSTER_SHARE_SQL = f"""
SELECT geo_region, supplier, infected_rows, boosted_infected_rows,
       (CAST(boosted_infected_rows AS DOUBLE) / NULLIF(infected_rows, 0)) * 100 AS percentage
FROM (
  SELECT {ZONE_CASE_SQL} AS geo_region, supplier,
         COUNT(*) FILTER (WHERE previous_infection > 0) AS infected_rows,
         COUNT(*) FILTER (WHERE previous_infection > 0 AND additional_booster_dose > 0) AS boosted_infected_rows
  FROM administrations WHERE supplier IS NOT NULL GROUP BY 1, 2
)
"""
