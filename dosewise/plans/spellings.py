"""How much supplier spelling variants change the reports that read the supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.operators import bounded_broadcast
from dosewise.plans.profiles import SUPPLIER_NAME_VARIANTS_SQL, supplier_name_variants_of
from dosewise.plans.reports import BOOSTER_SHARE_SQL, SUPPLIER_PROFILE_SQL, booster_share_of, supplier_profile_of
from dosewise.sources import read_administrations

SHARE_COLUMNS = ["percentage", "suppliers"]
PROFILE_COLUMNS = ["region_count", "total_males", "total_females", "most_frequent_ISTAT"]


def fold_supplier_spellings(records: DataFrame, variants: DataFrame | None = None) -> DataFrame:
    """Records with every supplier spelling replaced by the display name of its group.

    ``variants`` has ``supplier`` and ``display_name``; by default the groups
    come from the records themselves.
    """
    names = (supplier_name_variants_of(records) if variants is None else variants).select("supplier", "display_name")
    folded = records.join(bounded_broadcast(names), "supplier", "left").withColumn("supplier", F.col("display_name"))
    return folded.select(*records.columns)


def _beside(report: str, exact: DataFrame, folded: DataFrame, item: str, columns: list[str]) -> DataFrame:
    """Both results of one report side by side, matched on ``item`` (NULL equal to NULL)."""
    exact = exact.select(F.col(item).alias("_exact"), F.lit(True).alias("_in_exact"), *columns)
    folded = folded.select(F.col(item).alias("_folded"), *[F.col(c).alias(f"folded_{c}") for c in columns])
    joined = exact.join(folded, F.col("_exact").eqNullSafe(F.col("_folded")), "full")
    name = F.when(F.col("_in_exact"), F.col("_exact")).otherwise(F.col("_folded"))
    return joined.select(
        F.lit(report).alias("report"), name.alias("item"), *[x for c in columns for x in (c, f"folded_{c}")]
    )


def spelling_impact_of(records: DataFrame) -> DataFrame:
    """Booster share and supplier profile with supplier texts as they stand and folded to display names."""
    folded = fold_supplier_spellings(records)
    share = _beside("booster_share", booster_share_of(records), booster_share_of(folded), "region_name", SHARE_COLUMNS)
    profile = _beside(
        "supplier_profile", supplier_profile_of(records), supplier_profile_of(folded), "supplier", PROFILE_COLUMNS
    )
    return share.unionByName(profile, allowMissingColumns=True)


def supplier_spelling_cleanup_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that read the supplier, beside the same reports over folded spellings."""
    return spelling_impact_of(read_administrations(spark, data_dir))


# --------------------------------------------------------------------------
# Expected-result SQL (standard SQL, as DuckDB runs it).
# --------------------------------------------------------------------------

_FOLDED = f"""
WITH variants AS ({SUPPLIER_NAME_VARIANTS_SQL}), folded AS (
  SELECT a.* REPLACE (v.display_name AS supplier) FROM administrations a LEFT JOIN variants v ON a.supplier = v.supplier
), administrations AS (SELECT * FROM folded)
"""


def _sides(report: str, item: str, sql: str, columns: list[str], missing: dict[str, str]) -> str:
    own = ", ".join(f"e.{c}, f.{c} AS folded_{c}" for c in columns)
    others = ", ".join(f"CAST(NULL AS {t}) AS {c}, CAST(NULL AS {t}) AS folded_{c}" for c, t in missing.items())
    parts = [others, own] if report == "supplier_profile" else [own, others]
    return f"""
SELECT '{report}' AS report, CASE WHEN e.present THEN e.{item} ELSE f.{item} END AS item, {", ".join(parts)}
FROM (SELECT *, TRUE AS present FROM ({sql})) e
FULL JOIN (SELECT * FROM ({_FOLDED} SELECT * FROM ({sql}))) f
  ON e.{item} IS NOT DISTINCT FROM f.{item}"""


SUPPLIER_SPELLING_CLEANUP_IMPACT_SQL = (
    _sides(
        "booster_share",
        "region_name",
        BOOSTER_SHARE_SQL,
        SHARE_COLUMNS,
        {
            "region_count": "BIGINT",
            "total_males": "BIGINT",
            "total_females": "BIGINT",
            "most_frequent_ISTAT": "INTEGER",
        },
    )
    + "\nUNION ALL"
    + _sides(
        "supplier_profile",
        "supplier",
        SUPPLIER_PROFILE_SQL,
        PROFILE_COLUMNS,
        {"percentage": "DOUBLE", "suppliers": "VARCHAR[]"},
    )
)
