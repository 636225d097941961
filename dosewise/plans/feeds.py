"""Entry points for the export-file readers: declared, inferred, quarantine and per-file summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewise.sources import feeds
from dosewise.sources.tables import read_table


def csv_feed_read_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records from the export lines, bound by header name with declared types; bad lines skipped."""
    return feeds.read_feed_declared(read_table(spark, data_dir, "feed_lines"))


def csv_feed_read_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records from the export lines with types guessed from the values."""
    return feeds.read_feed_inferred(read_table(spark, data_dir, "feed_lines"))


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected export line with the first rule it breaks (nothing stored)."""
    return feeds.quarantine(read_table(spark, data_dir, "feed_lines"))


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: header conformance, line counts by outcome and the earlier file it repeats."""
    return feeds.feed_file_summary_of(read_table(spark, data_dir, "feed_lines"))
