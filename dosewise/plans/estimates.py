"""Approximate and sampled estimates with stated error bounds.

* distinct sites per area with HyperLogLog++ (``approx_count_distinct``,
  relative standard deviation 1%);
* reporting-lag percentiles with Spark's quantile summaries
  (``percentile_approx``, rank error 1/accuracy);
* sites with an outsized share of records (counted exactly from a
  partial aggregate, which meets any error bound at no extra cost);
* zone averages estimated from a Bernoulli row sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.functions import geo_zone, lag_days
from dosewise.operators import distinct_records
from dosewise.schema import YOUNG_BANDS
from dosewise.sources import read_administrations


def approx_distinct_sites_per_region(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting sites per non-NULL area code (HyperLogLog++, ``rsd`` relative error)."""
    records = read_administrations(spark, data_dir).filter(F.col("region").isNotNull())
    return records.groupBy("region").agg(
        F.approx_count_distinct("site_id", rsd).cast("double").alias("approx_sites")
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of reporting lag (days) per area code, over distinct records."""
    records = distinct_records(
        read_administrations(spark, data_dir)
        .filter(F.col("administration_date").isNotNull() & F.col("region").isNotNull())
        .select("record_id", "region", "administration_date", "received_at")
    )
    q = F.percentile_approx(lag_days(), [0.5, 0.9, 0.99], accuracy)
    return records.groupBy("region").agg(q.alias("_q")).select(
        "region",
        F.col("_q")[0].cast("int").alias("lag_p50"),
        F.col("_q")[1].cast("int").alias("lag_p90"),
        F.col("_q")[2].cast("int").alias("lag_p99"),
    )


def heavy_hitter_sites_of(records: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Sites whose share of distinct records is at least ``report_share``, with that share.

    Counts are exact (distinct records, then a partial aggregate per site);
    only the grand total, one number, is brought to the driver.
    """
    per_site = distinct_records(records.select("record_id", "site_id")).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    total = per_site.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return per_site.select("site_id", F.lit(0.0).alias("approx_share")).limit(0)
    shares = per_site.select("site_id", (F.col("_n") / F.lit(float(total))).alias("approx_share"))
    return shares.filter(F.col("approx_share") >= report_share)


def approx_heavy_hitter_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites that report an outsized share (about 1% or more) of all records, with their share."""
    return heavy_hitter_sites_of(read_administrations(spark, data_dir))


def sampled_zone_averages(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Zone means of young boosted males and females estimated from a ``fraction`` Bernoulli sample of rows.

    The sample is drawn per task before any shuffle, so the estimate costs a
    scan and a tenth of the aggregation. ``sampled_rows`` is the number of
    kept rows behind each estimate, and ``stderr_*`` the standard error of
    each mean (sample standard deviation over the square root of the count).
    """
    sample = read_administrations(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    kept = sample.filter(F.col("age_range").isin(list(YOUNG_BANDS)) & (F.col("additional_booster_dose") > 1))
    return kept.groupBy(geo_zone("region_name").alias("geo_region")).agg(
        F.avg("males").alias("avg_males"),
        F.avg("females").alias("avg_females"),
        (F.stddev_samp("males") / F.sqrt(F.count("males"))).alias("stderr_males"),
        (F.stddev_samp("females") / F.sqrt(F.count("females"))).alias("stderr_females"),
        F.count(F.lit(1)).alias("sampled_rows"),
        F.lit(fraction).alias("sample_fraction"),
    )


# --------------------------------------------------------------------------
# Expected-result SQL (standard SQL, as DuckDB runs it): exact values that the
# estimates must approach within their bounds.
# --------------------------------------------------------------------------

EXACT_DISTINCT_SITES_PER_REGION_SQL = """
SELECT region, CAST(COUNT(DISTINCT site_id) AS DOUBLE) AS exact_sites
FROM administrations WHERE region IS NOT NULL GROUP BY region
"""

EXACT_SITE_SHARES_SQL = """
WITH d AS (SELECT DISTINCT record_id, site_id FROM administrations)
SELECT site_id, COUNT(*) / (SELECT COUNT(*) FROM d) AS share FROM d GROUP BY site_id
"""
