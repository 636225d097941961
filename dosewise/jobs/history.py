"""Keep every version of each record with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.functions import month_start
from dosewise.jobs.incremental import MONTH, overwrite_months, stored_months
from dosewise.operators import distinct_records
from dosewise.schema import ADMINISTRATION_COLUMNS, ADMINISTRATION_SCHEMA, NATURAL_KEY
from dosewise.sources import read_administrations
from dosewise.sources.tables import table_version
from dosewise.workspace import shared_path, source_key

HISTORY_SCHEMA = T.StructType(
    [
        *ADMINISTRATION_SCHEMA.fields,
        T.StructField("version", T.IntegerType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)


def versions_of(records: DataFrame) -> DataFrame:
    """Number the versions of each natural key in order of receipt and close each with the next one's receipt."""
    order = Window.partitionBy(*NATURAL_KEY).orderBy("received_at", "record_id")
    numbered = distinct_records(records.select(*ADMINISTRATION_COLUMNS))
    return numbered.withColumns({"version": F.row_number().over(order), "valid_to": F.lead("received_at").over(order)})


def merge_version_history(batch: DataFrame, path: str) -> None:
    """Add the rows of ``batch`` to the history at ``path`` and close the versions that they replace.

    Only the administration months that the batch touches are read and replaced.
    A record that is stored already changes nothing, so a batch can be replayed.
    """
    rows = batch.select(*ADMINISTRATION_COLUMNS)
    months = rows.select(month_start("administration_date").alias(MONTH)).distinct()
    stored = stored_months(batch.sparkSession, path, HISTORY_SCHEMA, months).select(*ADMINISTRATION_COLUMNS)
    overwrite_months(versions_of(stored.unionByName(rows)).checkpoint(), path)


def read_version_history(spark: SparkSession, path: str) -> DataFrame:
    return stored_months(spark, path, HISTORY_SCHEMA)


def valid_at(history: DataFrame, moment: F.Column) -> DataFrame:
    """The records as they stood at ``moment``."""
    open_then = F.col("valid_to").isNull() | (F.col("valid_to") > moment)
    return history.where((F.col("received_at") <= moment) & open_then).select(*ADMINISTRATION_COLUMNS)


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every record into the stored history and return all versions with their periods."""
    version = table_version(spark, data_dir, "administrations")
    path = shared_path(spark, "tables", "record_versions", source_key(data_dir), version)
    merge_version_history(read_administrations(spark, data_dir), path)
    return read_version_history(spark, path)


# Expected-result SQL (standard SQL, as DuckDB runs it).
RECORD_VERSION_HISTORY_SQL = f"""
SELECT {
    ", ".join(ADMINISTRATION_COLUMNS)
}, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, LEAD(received_at) OVER w AS valid_to
FROM (SELECT DISTINCT ON (record_id) * FROM administrations)
WINDOW w AS (PARTITION BY {", ".join(NATURAL_KEY)} ORDER BY received_at, record_id)
"""
