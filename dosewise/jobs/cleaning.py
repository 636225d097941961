"""Cleaning jobs that keep their outputs as tables: current records, checked records, checked export lines.

Each job writes under the session's shared folder, one folder per source
(:func:`dosewise.workspace.source_key`), and returns what it stored, read
back. Rerunning a job on the same source leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.jobs.incremental import merge_current_records, read_current_records
from dosewise.operators import distinct_records
from dosewise.plans.quality import quality_flags
from dosewise.schema import ADMINISTRATION_COLUMNS, FEED_COLUMNS
from dosewise.sources import read_administrations
from dosewise.sources.feeds import classify_lines
from dosewise.sources.tables import read_table, table_version
from dosewise.workspace import shared_path, source_key

FLAG_COLUMNS = ["missing_field", "negative_count", "sex_dose_mismatch", "unknown_age_band", "area_mismatch"]


def latest_record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every record into a table keyed by the natural key and return that table.

    The latest received version of each key wins (then the largest record
    id); replaying the same records, as after a restart, changes nothing.
    """
    version = table_version(spark, data_dir, "administrations")
    path = shared_path(spark, "tables", "current_records", source_key(data_dir), version)
    merge_current_records(read_administrations(spark, data_dir), path)
    return read_current_records(spark, path)


def write_checked_records(records: DataFrame, areas: DataFrame, path: str) -> None:
    """Store distinct records with their rule flags, split into ``outcome=clean`` and ``outcome=quarantine``.

    One record-id shuffle, a broadcast join with the area list and one write:
    the outcome is a partition column, so the clean table and the quarantine
    table are the two partitions of ``path``.
    """
    checked = quality_flags(distinct_records(records), areas, keep_columns=True).withColumn(
        "outcome", F.when(F.col("failed"), F.lit("quarantine")).otherwise(F.lit("clean"))
    )
    checked.drop("failed").write.mode("overwrite").partitionBy("outcome").parquet(path)


def record_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every record, store clean and quarantined records, and return the quarantined ones with their flags."""
    path = shared_path(spark, "tables", "checked_records", source_key(data_dir))
    write_checked_records(read_administrations(spark, data_dir), read_table(spark, data_dir, "areas"), path)
    stored = spark.read.parquet(path)
    return stored.filter(F.col("outcome") == "quarantine").select("record_id", *FLAG_COLUMNS)


def clean_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a checked-records folder that passed every rule."""
    return spark.read.parquet(path).filter(F.col("outcome") == "clean").select(*ADMINISTRATION_COLUMNS)


def write_checked_lines(lines: DataFrame, path: str) -> None:
    """Store every data line once: typed columns for accepted lines, reason and raw text for rejected ones.

    ``outcome=accepted`` is the typed-records table and ``outcome=rejected``
    the quarantine table; one classification and one write produce both.
    """
    classified = classify_lines(lines).select(
        "file_name",
        "line_no",
        F.when(F.col("good"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        "reason",
        F.when(~F.col("good"), F.col("line")).alias("line"),
        *[F.when(F.col("good"), F.col(c)).alias(c) for c in FEED_COLUMNS],
    )
    classified.write.mode("overwrite").partitionBy("outcome").parquet(path)


def feed_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store accepted typed records and quarantined lines; return the quarantined lines with their reason."""
    path = shared_path(spark, "tables", "checked_feed_lines", source_key(data_dir))
    write_checked_lines(read_table(spark, data_dir, "feed_lines"), path)
    stored = spark.read.parquet(path)
    return stored.filter(F.col("outcome") == "rejected").select("file_name", "line_no", "reason", "line")
