"""Partitioned record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.functions import month_start
from dosewise.schema import ADMINISTRATION_SCHEMA

PARTITIONED_SCHEMA = T.StructType(
    list(ADMINISTRATION_SCHEMA.fields)
    + [T.StructField("administration_month", T.DateType())]
)


def write_by_month_and_area(records: DataFrame, path: str, spread: int = 4) -> None:
    """Store records in a folder partitioned by administration month and area code.

    Only the (month, area) partitions present in ``records`` are replaced
    (dynamic partition overwrite, committed per job), so rerunning the same
    input - also after a failed or stopped write - leaves the same content,
    and other partitions are untouched. NULL values form their own
    partitions. Rows are shuffled on (month, area, a hash of the record id
    modulo ``spread``) so that a hot area-month is written by ``spread``
    tasks instead of one.
    """
    with_month = records.withColumn("administration_month", month_start("administration_date"))
    spread_key = F.pmod(F.xxhash64("record_id"), F.lit(spread))
    (
        with_month.repartition("administration_month", "region", spread_key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("administration_month", "region")
        .parquet(path)
    )


def read_by_month_and_area(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned folder back with declared types."""
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(path)


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored per (administration_month, region) partition."""
    return read_by_month_and_area(spark, path).groupBy("administration_month", "region").agg(
        F.count(F.lit(1)).alias("rows")
    )
