"""Spark SQL forms of the booster-share and supplier-profile reports.

Both run over a caller-named view (bound with ``IDENTIFIER(:view)``), so a
team can point them at any registered table of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dosewise.plans.sqltext import spark_list
from dosewise.schema import PROFILE_ADULT_BANDS

BOOSTER_SHARE_SPARK_SQL = """
WITH eligible AS (
  SELECT region FROM IDENTIFIER(:view)
  WHERE region IS NOT NULL
  GROUP BY region
  HAVING COUNT(DISTINCT supplier) >= :min_suppliers
)
SELECT region_name,
       CAST(try_divide(COUNT_IF(additional_booster_dose > :booster_more_than AND previous_infection > 0),
                       COUNT_IF(previous_infection > 0)) * 100 AS DOUBLE) AS percentage,
       array_sort(collect_set(supplier)) AS suppliers
FROM IDENTIFIER(:view)
WHERE region IN (SELECT region FROM eligible)
GROUP BY region_name
ORDER BY percentage DESC NULLS LAST
"""

SUPPLIER_PROFILE_SPARK_SQL = """
WITH per_code AS (
  SELECT supplier, ISTAT_regional_code AS code, COUNT(*) AS code_rows,
         SUM(CASE WHEN age_range IN ({bands}) AND males > 0 THEN CAST(males AS BIGINT) ELSE 0 END) AS adult_males,
         SUM(CASE WHEN age_range IN ({bands}) AND females > 0 THEN CAST(females AS BIGINT) ELSE 0 END)
           AS adult_females
  FROM IDENTIFIER(:view)
  WHERE supplier IS NOT NULL
  GROUP BY supplier, ISTAT_regional_code
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY supplier ORDER BY code_rows DESC, code ASC NULLS LAST) AS rn
  FROM per_code
)
SELECT supplier,
       COUNT(code) AS region_count,
       SUM(adult_males) AS total_males,
       SUM(adult_females) AS total_females,
       MAX(CASE WHEN rn = 1 THEN code END) AS most_frequent_ISTAT
FROM ranked
GROUP BY supplier
ORDER BY total_males + total_females DESC
"""


def booster_share_sql(spark: SparkSession, view: str, min_suppliers: int = 2, booster_more_than: int = 0) -> DataFrame:
    """The booster-share report as a SQL statement over view ``view``."""
    return spark.sql(
        BOOSTER_SHARE_SPARK_SQL,
        args={"view": view, "min_suppliers": min_suppliers, "booster_more_than": booster_more_than},
    )


def supplier_profile_sql(
    spark: SparkSession, view: str, adult_bands: Sequence[str] = PROFILE_ADULT_BANDS
) -> DataFrame:
    """The supplier-profile report as chained CTEs over view ``view``.

    Rows are aggregated per (supplier, code) once; the main code is the
    rank-1 code of that small aggregate, so the view is scanned once.
    """
    return spark.sql(SUPPLIER_PROFILE_SPARK_SQL.format(bands=spark_list(adult_bands)), args={"view": view})
