"""Publish the daily dataset that report jobs load: comma-separated files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.functions import sum_long
from dosewise.jobs.files_to_reports import PUBLISHED_DOCUMENTS_SQL, published_documents
from dosewise.jobs.reports import publish_all_reports
from dosewise.operators import bounded_broadcast, current_records
from dosewise.plans.profiles import SUPPLIER_NAME_VARIANTS_SQL, supplier_name_variants_of
from dosewise.plans.quality import CURRENT_RECORDS_SQL
from dosewise.plans.spellings import fold_supplier_spellings
from dosewise.schema import COUNT_COLUMNS
from dosewise.sinks import CollectionStore
from dosewise.sources import read_administrations
from dosewise.sources.csv import read_csv_declared
from dosewise.sources.tables import read_table
from dosewise.workspace import shared_path, source_key

KEY = ["administration_date", "supplier", "region", "age_range"]
DATASET_SCHEMA = T.StructType(
    [T.StructField("administration_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in KEY[1:]]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
    + [T.StructField("ISTAT_regional_code", T.IntegerType()), T.StructField("region_name", T.StringType())]
)
# quotes double inside quoted text; blanks and line breaks are part of it
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def daily_dataset_of(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Current records summed per day, supplier, area and age band, with the area's name and number.

    Suppliers are written as their display name without surrounding white space
    and age bands without any; empty text counts as missing.
    """
    current = fold_supplier_spellings(current_records(records), supplier_name_variants_of(records))
    cleaned = current.withColumns(
        {
            "supplier": F.nullif(F.regexp_replace("supplier", r"(?U)^\s+|\s+$", ""), F.lit("")),
            "age_range": F.nullif(F.regexp_replace("age_range", r"(?U)\s+", ""), F.lit("")),
            "region": F.nullif(F.col("region"), F.lit("")),
        }
    )
    sums = cleaned.groupBy(*KEY).agg(*[F.coalesce(sum_long(c), F.lit(0)).alias(c) for c in COUNT_COLUMNS])
    names = bounded_broadcast(areas.select("region", "ISTAT_regional_code", "region_name"))
    return sums.join(names, "region", "left").select(*DATASET_SCHEMA.fieldNames())


def write_dataset(dataset: DataFrame, path: str) -> None:
    """Write the dataset as comma-separated files with a header, replacing those of an earlier run."""
    dataset.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DATASET_SCHEMA).options(**CSV_OPTIONS, multiLine="true").csv(path)


def public_daily_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the public daily dataset and return it as the files hold it."""
    path = shared_path(spark, "exports", "daily_dataset", source_key(data_dir))
    write_dataset(daily_dataset_of(read_administrations(spark, data_dir), read_table(spark, data_dir, "areas")), path)
    return read_dataset(spark, path)


def publish_from_dataset(spark: SparkSession, path: str, store: CollectionStore) -> DataFrame:
    """Load the public dataset from a folder of comma-separated files and publish all reports over it.

    Every file is bound by its own header, so files may differ in the order of
    their columns and have further ones; files that lack a column are named. The
    dataset holds sums, whose doses are 64-bit. Returns every document written.
    """
    fields = [(f.name, f.dataType) for f in DATASET_SCHEMA]
    rows = read_csv_declared(spark, path, fields, {**CSV_OPTIONS, "multiLine": "true"}, trim=False)
    publish_all_reports(rows, store)
    return published_documents(spark, store, T.LongType())


# Expected-result SQL (standard SQL, as DuckDB runs it).
PUBLIC_DAILY_DATASET_EXPORT_SQL = f"""
WITH variants AS ({SUPPLIER_NAME_VARIANTS_SQL}), cleaned AS (
  SELECT c.* REPLACE (NULLIF(regexp_replace(v.display_name, '^\\s+|\\s+$', '', 'g'), '') AS supplier,
                      NULLIF(regexp_replace(c.age_range, '\\s+', '', 'g'), '') AS age_range, NULLIF(c.region, '') AS region)
  FROM ({CURRENT_RECORDS_SQL}) c LEFT JOIN variants v ON c.supplier = v.supplier
), sums AS (
  SELECT {", ".join(KEY)}, {", ".join(f"CAST(COALESCE(SUM({c}), 0) AS BIGINT) AS {c}" for c in COUNT_COLUMNS)}
  FROM cleaned GROUP BY {", ".join(KEY)}
)
SELECT {", ".join(f"s.{c}" for c in [*KEY, *COUNT_COLUMNS])}, a.ISTAT_regional_code, a.region_name
FROM sums s LEFT JOIN areas a ON s.region = a.region
"""

PUBLIC_DATASET_TO_REPORTS_SQL = f"""
WITH dataset AS ({PUBLIC_DAILY_DATASET_EXPORT_SQL})
SELECT * FROM (WITH administrations AS (SELECT * FROM dataset) {PUBLISHED_DOCUMENTS_SQL})
"""
