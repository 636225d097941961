"""From raw export files to published reports in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.jobs import reports
from dosewise.jobs.cleaning import write_checked_lines
from dosewise.schema import (
    COLLECTION_BOOSTER_SHARE,
    COLLECTION_SUPPLIER_PROFILE,
    COLLECTION_TOP_FIRST,
    COLLECTION_TOP_PAIRS,
    COLLECTION_TOP_SECOND,
    COLLECTION_ZONE_AVERAGES,
    FEED_COLUMNS,
)
from dosewise.sinks import CollectionStore, read_collection
from dosewise.sources.feeds import INCREMENTAL_FEED_INGEST_SQL, resend_sources
from dosewise.sources.tables import read_table
from dosewise.workspace import shared_path, source_key

DOCUMENTS = {
    COLLECTION_ZONE_AVERAGES: reports.ZONE_DOC_SCHEMA,
    COLLECTION_TOP_FIRST: reports.TOP_DOC_SCHEMA,
    COLLECTION_TOP_SECOND: reports.TOP_DOC_SCHEMA,
    COLLECTION_TOP_PAIRS: reports.TOP_DOC_SCHEMA,
    COLLECTION_BOOSTER_SHARE: reports.BOOSTER_DOC_SCHEMA,
    COLLECTION_SUPPLIER_PROFILE: reports.PROFILE_DOC_SCHEMA,
}


def published_documents(
    spark: SparkSession, store: CollectionStore, dose_type: T.DataType = T.IntegerType()
) -> DataFrame:
    """The documents of all six collections, each with its collection's name; absent fields are NULL."""
    tops = reports.top_doc_schema(dose_type)
    documents = {name: tops if schema == reports.TOP_DOC_SCHEMA else schema for name, schema in DOCUMENTS.items()}
    fields = {f.name: f for schema in documents.values() for f in schema}
    whole = T.StructType(list(fields.values()))
    found = None
    for name, schema in documents.items():
        stored = read_collection(spark, store, name, schema)
        part = stored.select(
            F.lit(name).alias("collection"),
            *[F.col(f.name) if f.name in schema.names else F.lit(None).cast(f.dataType).alias(f.name) for f in whole],
        )
        found = part if found is None else found.unionByName(part)
    return found


def publish_from_files(lines: DataFrame, checked_path: str, store: CollectionStore) -> DataFrame:
    """Validate export lines, skip resent copies of earlier files, and publish all reports.

    Accepted records and rejected lines (with their reason) are stored under
    ``checked_path``; the reports read the stored records. Every step replaces
    what an earlier run left, so a rerun after a stop gives the same collections.
    """
    spark = lines.sparkSession
    first_sent = lines.join(resend_sources(lines).select("file_name"), "file_name", "left_anti")
    write_checked_lines(first_sent, checked_path)
    records = spark.read.parquet(checked_path).where("outcome = 'accepted'").select(*FEED_COLUMNS)
    reports.publish_all_reports(records, store)
    return published_documents(spark, store)


def export_files_to_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports of all export files and return every document written."""
    key = source_key(data_dir)
    store = CollectionStore(root=shared_path(spark, "collections", "files_to_reports", key))
    return publish_from_files(
        read_table(spark, data_dir, "feed_lines"), shared_path(spark, "tables", "files_to_reports", key), store
    )


# Expected-result SQL (standard SQL, as DuckDB runs it): the reports over the accepted records.
_EMPTY = {
    f.name: {
        "string": "VARCHAR",
        "double": "DOUBLE",
        "date": "DATE",
        "int": "INTEGER",
        "bigint": "BIGINT",
        "array<string>": "VARCHAR[]",
    }[f.dataType.simpleString()] for s in DOCUMENTS.values() for f in s
}


def _documents_sql(name: str, columns: list[str], sql: str) -> str:
    fields = ", ".join(c if c in columns else f"CAST(NULL AS {t}) AS {c}" for c, t in _EMPTY.items())
    collection = "collection" if name == "" else f"'{name}' AS collection"
    return f"SELECT {collection}, {fields} FROM ({sql})"


PUBLISHED_DOCUMENTS_SQL = f"""
{_documents_sql(COLLECTION_ZONE_AVERAGES, reports.ZONE_DOC_SCHEMA.names, reports.GEO_ZONE_YOUNG_BOOSTER_JOB_SQL)}
UNION ALL {_documents_sql("", reports.TOP_DOC_SCHEMA.names, reports.TOP_DOSES_CHILDREN_ELDERLY_JOB_SQL)}
UNION ALL {
    _documents_sql(COLLECTION_BOOSTER_SHARE, reports.BOOSTER_DOC_SCHEMA.names, reports.BOOSTER_SHARE_INFECTED_JOB_SQL)
}
UNION ALL {
    _documents_sql(
        COLLECTION_SUPPLIER_PROFILE, reports.PROFILE_DOC_SCHEMA.names, reports.SUPPLIER_ISTAT_PROFILE_JOB_SQL
    )
}
"""

EXPORT_FILES_TO_REPORTS_JOB_SQL = f"""
WITH administrations AS ({INCREMENTAL_FEED_INGEST_SQL})
{PUBLISHED_DOCUMENTS_SQL}
"""
