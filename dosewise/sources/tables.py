"""Readers for the Parquet tables of a data folder.

Tables live as ``<data_dir>/<name>.parquet``. Columns are bound by name and
cast to declared types, so a file whose column order differs, or that carries
extra columns, reads the same; no schema-inference pass is needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.schema import ADMINISTRATION_FIELDS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder as it is stored."""
    return spark.read.parquet(table_path(data_dir, name))


def bind_declared(df: DataFrame, fields) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type."""
    return df.select([F.col(name).cast(dtype).alias(name) for name, dtype in fields])


def read_administrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The administration records, bound by column name with declared types."""
    return bind_declared(read_table(spark, data_dir, "administrations"), ADMINISTRATION_FIELDS)


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A short name for the files that a table consists of now; it changes when they are replaced."""
    files = read_table(spark, data_dir, name).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    )
    total = files.distinct().agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0] or 0
    return f"{int(total) % (1 << 64):016x}"
