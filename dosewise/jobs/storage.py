"""Storage job: the records as a month-and-area partitioned table."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from dosewise.sinks.tables import partition_counts, write_by_month_and_area
from dosewise.sources import read_administrations
from dosewise.workspace import shared_path, source_key


def administrations_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every record in a folder partitioned by month and area; rows per stored partition.

    The folder lives under the shared folder, one per source folder (named by
    a hash of its path), so rerunning on the same source replaces the same
    partitions while another source never mixes into it.
    """
    path = shared_path(spark, "tables", "administrations_by_month_area", source_key(data_dir))
    write_by_month_and_area(read_administrations(spark, data_dir), path)
    return partition_counts(spark, path)


ADMINISTRATIONS_PARTITIONED_WRITE_SQL = """
SELECT CAST(date_trunc('month', administration_date) AS DATE) AS administration_month, region, COUNT(*) AS rows
FROM administrations GROUP BY 1, 2
"""
