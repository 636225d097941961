"""Month-and-area partitioned storage: round trip, rerun and partial replacement."""

import tempfile

from pyspark.sql import functions as F

from dosewise.schema import ADMINISTRATION_COLUMNS
from dosewise.sinks.tables import partition_counts, read_by_month_and_area, write_by_month_and_area
from dosewise.sources import read_administrations
from tests.conftest import odd_dir, spark_rows


def _rows(df):
    return sorted(spark_rows(df.select(*ADMINISTRATION_COLUMNS)), key=str)


def test_round_trip_rerun_and_partial_replace(spark):
    records = read_administrations(spark, odd_dir())
    path = tempfile.mkdtemp(prefix="by-month-")
    write_by_month_and_area(records, path)
    assert _rows(read_by_month_and_area(spark, path)) == _rows(records)
    before = sorted(spark_rows(partition_counts(spark, path)), key=str)
    write_by_month_and_area(records, path)
    assert sorted(spark_rows(partition_counts(spark, path)), key=str) == before
    # Rewrite one area with half of its rows: only its partitions change.
    lmb = records.filter(F.col("region") == "LMB")
    half = lmb.filter(F.col("record_id") % 2 == 0)
    write_by_month_and_area(half, path)
    stored = read_by_month_and_area(spark, path)
    assert _rows(stored.filter(F.col("region") == "LMB")) == _rows(
        half.join(half.select(F.trunc("administration_date", "month").alias("m")).distinct(),
                  F.trunc("administration_date", "month").eqNullSafe(F.col("m")), "left_semi")
        .unionByName(lmb.join(half.select(F.trunc("administration_date", "month").alias("m")).distinct(),
                              F.trunc("administration_date", "month").eqNullSafe(F.col("m")), "left_anti"))
    )
    assert _rows(stored.filter(~F.col("region").eqNullSafe(F.lit("LMB")))) == _rows(
        records.filter(~F.col("region").eqNullSafe(F.lit("LMB")))
    )
