"""The seven campaign reports.

* zone averages of young booster recipients (males and females per zone);
* top first-dose and second-dose rows among children and the oldest, and the
  date pairs of those two lists;
* the booster share among previously infected rows, per area name, for areas
  served by more than one supplier;
* each supplier's profile: areas reached, adult totals and main area code.

Each report has a DataFrame-level function with the campaign's constants as
default parameters, and a ``(spark, data_dir)`` entry that reads the records.
The documented quirks are deliberate and kept as defaults: one booster dose is
not enough for the zone averages (``> 1``) while any booster counts for the
booster share (``> 0``); the top lists hold raw rows, so dates repeat and the
pairs can mix areas; the booster share counts rows, not people; the supplier
profile's adult bands leave out 70-79.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.functions import geo_zone, sum_long
from dosewise.operators import keep_groups, pair_rankings, top_k
from dosewise.plans.sqltext import standard_list as _sl
from dosewise.schema import (
    CHILD_AND_OLDEST_BANDS,
    DEFAULT_ZONE,
    ZONE_OF_REGION_NAME,
    PROFILE_ADULT_BANDS,
    YOUNG_BANDS,
)
from dosewise.sources import read_administrations

# --------------------------------------------------------------------------
# Zone averages of young booster recipients
# --------------------------------------------------------------------------


def zone_averages(
    records: DataFrame,
    bands: Sequence[str] = YOUNG_BANDS,
    booster_more_than: int = 1,
) -> DataFrame:
    """Mean males and mean females per geographic zone over young booster rows.

    Kept rows have an age band exactly in ``bands`` and more than
    ``booster_more_than`` additional booster doses. Each row's whole head count
    is averaged; NULL counts are skipped. Zones without kept rows are absent.
    Both means come from one aggregate, so the records are scanned once.
    """
    kept = records.filter(
        F.col("age_range").isin(list(bands)) & (F.col("additional_booster_dose") > booster_more_than)
    )
    return kept.groupBy(geo_zone("region_name").alias("geo_region")).agg(
        F.avg("males").alias("avg_males"),
        F.avg("females").alias("avg_females"),
    )


def zone_avg_males(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean males per zone over young rows with more than one additional booster dose."""
    return zone_averages(read_administrations(spark, data_dir)).select("geo_region", "avg_males")


def zone_avg_females(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean females per zone over young rows with more than one additional booster dose."""
    return zone_averages(read_administrations(spark, data_dir)).select("geo_region", "avg_females")


# --------------------------------------------------------------------------
# Top doses among children and the oldest
# --------------------------------------------------------------------------


def top_doses(
    records: DataFrame,
    dose: str,
    k: int = 100,
    bands: Sequence[str] = CHILD_AND_OLDEST_BANDS,
) -> DataFrame:
    """The ``k`` rows with the most ``dose`` among rows whose age band is exactly in ``bands``.

    Ordered by the dose descending, then date and area ascending, NULLs last in
    each, which covers every output column and makes the cut deterministic.
    Output: ``administration_date``, the dose, ``region_<dose>``.
    """
    region_name = f"region_{dose}"
    candidates = records.filter(F.col("age_range").isin(list(bands))).select(
        "administration_date", dose, F.col("region").alias(region_name)
    )
    return top_k(
        candidates,
        [
            F.col(dose).desc_nulls_last(),
            F.col("administration_date").asc_nulls_last(),
            F.col(region_name).asc_nulls_last(),
        ],
        k,
    )


def dose_pairs(first: DataFrame, second: DataFrame) -> DataFrame:
    """Pair a first-dose and a second-dose list on equal date, drop duplicate pairs, sort by combined doses.

    The sum is taken in 64 bits so it cannot overflow. Both lists are bounded
    by ``k``, so the result has at most ``k * k`` rows.
    """
    score = F.col("first_dose").cast("bigint") + F.col("second_dose").cast("bigint")
    return pair_rankings(first, second, "administration_date", score).select(
        "administration_date", "first_dose", "region_first_dose", "second_dose", "region_second_dose"
    )


def top_first_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 child or oldest-age rows with the most first doses."""
    return top_doses(read_administrations(spark, data_dir), "first_dose")


def top_second_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 child or oldest-age rows with the most second doses."""
    return top_doses(read_administrations(spark, data_dir), "second_dose")


def top_dose_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two top-100 lists paired by date, duplicates dropped, by combined doses descending."""
    records = read_administrations(spark, data_dir)
    return dose_pairs(top_doses(records, "first_dose"), top_doses(records, "second_dose"))


# --------------------------------------------------------------------------
# Booster share among previously infected rows
# --------------------------------------------------------------------------


def booster_share_of(records: DataFrame, min_suppliers: int = 2, booster_more_than: int = 0) -> DataFrame:
    """Per area name, the percentage of previously-infected rows that also had a booster.

    Only rows of area codes with at least ``min_suppliers`` distinct non-NULL
    supplier texts are kept (a NULL code never is). Rows are counted, not
    people. The percentage is NULL when no kept row was previously infected.
    ``suppliers`` lists the group's distinct suppliers over all its kept rows,
    in ascending binary order. Sorted by percentage descending, NULLs last.
    """
    kept = keep_groups(records, "region", "supplier", min_suppliers - 1)
    infected = F.col("previous_infection") > 0
    boosted = infected & (F.col("additional_booster_dose") > booster_more_than)
    grouped = kept.groupBy("region_name").agg(
        F.count_if(boosted).alias("_boosted"),
        F.count_if(infected).alias("_infected"),
        F.array_sort(F.collect_set("supplier")).alias("suppliers"),
    )
    percentage = F.try_divide(F.col("_boosted"), F.col("_infected")) * F.lit(100)
    return grouped.select(
        "region_name", percentage.cast("double").alias("percentage"), "suppliers"
    ).orderBy(F.col("percentage").desc_nulls_last())


def booster_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booster share among previously infected rows per area name, for multi-supplier areas."""
    return booster_share_of(read_administrations(spark, data_dir))


# --------------------------------------------------------------------------
# Supplier profile
# --------------------------------------------------------------------------


def supplier_profile_of(records: DataFrame, adult_bands: Sequence[str] = PROFILE_ADULT_BANDS) -> DataFrame:
    """Per supplier: distinct area codes, adult male and female totals, and the code with most rows.

    One scan: rows are first aggregated per (supplier, code) with their row
    count and adult sums, then rolled up per supplier. The most frequent code
    is taken with ``max_by`` over (rows, code present, -code), so ties go to
    the smallest code and NULL, which counts as a value, loses ties.
    ``total_males``/``total_females`` add only positive counts of the listed
    bands (by default 70-79 is not one of them).
    """
    adult = F.col("age_range").isin(list(adult_bands))
    per_code = (
        records.filter(F.col("supplier").isNotNull())
        .groupBy("supplier", "ISTAT_regional_code")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(F.when(adult & (F.col("males") > 0), F.col("males").cast("bigint"))).alias("_males"),
            F.sum(F.when(adult & (F.col("females") > 0), F.col("females").cast("bigint"))).alias("_females"),
        )
    )
    code = F.col("ISTAT_regional_code")
    rank_key = F.struct(F.col("_rows"), code.isNotNull(), -code.cast("bigint"))
    profile = per_code.groupBy("supplier").agg(
        F.count(code).alias("region_count"),
        sum_long("_males").alias("total_males"),
        sum_long("_females").alias("total_females"),
        F.max_by(code, rank_key).alias("most_frequent_ISTAT"),
    )
    return profile.orderBy((F.col("total_males") + F.col("total_females")).desc())


def supplier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: areas reached, adult totals and the numeric area code with the most rows."""
    return supplier_profile_of(read_administrations(spark, data_dir))


# --------------------------------------------------------------------------
# Expected-result SQL (standard SQL, as DuckDB runs it) stating what each report
# returns over the raw ``administrations`` table; the tests compare with it.
# --------------------------------------------------------------------------

ZONE_CASE_SQL = (
    "CASE "
    + " ".join(
        f"WHEN region_name IN ({_sl(names)}) THEN '{zone}'" for zone, names in ZONE_OF_REGION_NAME.items()
    )
    + f" ELSE '{DEFAULT_ZONE}' END"
)

ZONE_AVG_MALES_SQL = f"""
SELECT {ZONE_CASE_SQL} AS geo_region, AVG(males) AS avg_males
FROM administrations
WHERE age_range IN ('12-19', '20-29') AND additional_booster_dose > 1
GROUP BY 1
"""

ZONE_AVG_FEMALES_SQL = f"""
SELECT {ZONE_CASE_SQL} AS geo_region, AVG(females) AS avg_females
FROM administrations
WHERE age_range IN ('12-19', '20-29') AND additional_booster_dose > 1
GROUP BY 1
"""

TOP_FIRST_DOSE_SQL = """
SELECT administration_date, first_dose, region AS region_first_dose
FROM administrations
WHERE age_range IN ('0-12', '90+')
ORDER BY first_dose DESC NULLS LAST, administration_date ASC NULLS LAST, region ASC NULLS LAST
LIMIT 100
"""

TOP_SECOND_DOSE_SQL = """
SELECT administration_date, second_dose, region AS region_second_dose
FROM administrations
WHERE age_range IN ('0-12', '90+')
ORDER BY second_dose DESC NULLS LAST, administration_date ASC NULLS LAST, region ASC NULLS LAST
LIMIT 100
"""

TOP_DOSE_PAIRS_SQL = f"""
WITH f AS ({TOP_FIRST_DOSE_SQL}), s AS ({TOP_SECOND_DOSE_SQL}),
pairs AS (
  SELECT DISTINCT f.administration_date, f.first_dose, f.region_first_dose, s.second_dose, s.region_second_dose
  FROM f JOIN s ON f.administration_date = s.administration_date
)
SELECT * FROM pairs
ORDER BY CAST(first_dose AS BIGINT) + CAST(second_dose AS BIGINT) DESC NULLS LAST
"""

BOOSTER_SHARE_SQL = """
WITH eligible AS (
  SELECT region FROM administrations WHERE region IS NOT NULL
  GROUP BY region HAVING COUNT(DISTINCT supplier) > 1
), kept AS (
  SELECT * FROM administrations WHERE region IN (SELECT region FROM eligible)
)
SELECT region_name,
       (CAST(COUNT(*) FILTER (WHERE additional_booster_dose > 0 AND previous_infection > 0) AS DOUBLE)
        / NULLIF(COUNT(*) FILTER (WHERE previous_infection > 0), 0)) * 100 AS percentage,
       COALESCE(list_sort(list_distinct(list(supplier) FILTER (WHERE supplier IS NOT NULL))), []::VARCHAR[])
         AS suppliers
FROM kept
GROUP BY region_name
ORDER BY percentage DESC NULLS LAST
"""

SUPPLIER_PROFILE_SQL = f"""
WITH per_code AS (
  SELECT supplier, ISTAT_regional_code AS code, COUNT(*) AS n,
         SUM(CASE WHEN age_range IN ({_sl(PROFILE_ADULT_BANDS)}) AND males > 0 THEN males ELSE 0 END) AS m,
         SUM(CASE WHEN age_range IN ({_sl(PROFILE_ADULT_BANDS)}) AND females > 0 THEN females ELSE 0 END) AS f
  FROM administrations WHERE supplier IS NOT NULL
  GROUP BY supplier, ISTAT_regional_code
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY supplier ORDER BY n DESC, code ASC NULLS LAST) AS rn
  FROM per_code
)
SELECT supplier, CAST(COUNT(code) AS BIGINT) AS region_count,
       CAST(SUM(m) AS BIGINT) AS total_males, CAST(SUM(f) AS BIGINT) AS total_females,
       MAX(CASE WHEN rn = 1 THEN code END) AS most_frequent_ISTAT
FROM ranked GROUP BY supplier
ORDER BY CAST(SUM(m) AS BIGINT) + CAST(SUM(f) AS BIGINT) DESC
"""
