"""Incremental maintenance of the daily area totals as record batches arrive.

Two tables live under a state folder:

* ``versions`` - the records of every batch as they came, one partition a batch,
  so a row is written once, however often its month is touched later;
* ``totals`` - per (date, area) the five dose sums, their total and records,
  partitioned by the month of ``administration_date`` (so a partition holds a
  month of small rows, not thousands of one-day files).

A batch reads, of the stored versions of its dates, only the columns that totals
need. One shuffle by natural key (which holds the date) finds the current rows
and the (date, area) pairs that the batch touches: the pairs of its own rows and
those of the versions it replaces. Their totals are computed anew; other pairs
are carried over unchanged. A batch never reads its own earlier attempt, so a
rerun after a stop recomputes exactly the same pairs and leaves the same tables.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.functions import month_start, record_doses, sum_long
from dosewise.operators import current_records, latest_per_key
from dosewise.schema import ADMINISTRATION_COLUMNS, ADMINISTRATION_SCHEMA, DOSE_COLUMNS, NATURAL_KEY
from dosewise.streaming.ledger import read_ledger, write_batch

TOTALS_SCHEMA = T.StructType(
    [T.StructField("administration_date", T.DateType()), T.StructField("region", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in DOSE_COLUMNS]
    + [T.StructField("total_doses", T.LongType()), T.StructField("records", T.LongType())]
)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _null_safe_semi(df: DataFrame, keys: DataFrame, cols: list[str], how: str = "left_semi") -> DataFrame:
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols])
    return df.join(k, [df[c].eqNullSafe(k[f"_k_{c}"]) for c in cols], how)


MONTH = "administration_month"


def _with_month(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(MONTH, T.DateType())])


def stored_months(spark: SparkSession, path: str, schema: T.StructType, months: DataFrame | None = None) -> DataFrame:
    """A table partitioned by administration month (empty if absent), or only its ``months``."""
    stored = _read(spark, path, _with_month(schema))
    if months is not None:
        stored = _null_safe_semi(stored, months, [MONTH])
    return stored.select(*schema.fieldNames())


def overwrite_months(df: DataFrame, path: str) -> None:
    """Replace the administration months that ``df`` has."""
    if MONTH not in df.columns:
        df = df.withColumn(MONTH, month_start("administration_date"))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )


def merge_current_records(batch: DataFrame, path: str) -> DataFrame:
    """Merge record rows into the natural-key table at ``path`` and return the merged months.

    The table is partitioned by administration month; only the months the
    rows touch are read and replaced. For each natural key (NULL equal to
    NULL) the row received last, then with the largest record id, is kept, so
    merging the same rows again changes nothing. The merged months are
    checkpointed before they replace the stored ones.
    """
    spark = batch.sparkSession
    rows = batch.select(*ADMINISTRATION_COLUMNS)
    months = rows.select(month_start("administration_date").alias(MONTH)).distinct()
    stored = stored_months(spark, path, ADMINISTRATION_SCHEMA, months)
    merged = latest_per_key(stored.unionByName(rows), NATURAL_KEY, ("received_at", "record_id")).checkpoint()
    overwrite_months(merged, path)
    return merged


def read_current_records(spark: SparkSession, path: str) -> DataFrame:
    """The natural-key table kept by :func:`merge_current_records`."""
    return stored_months(spark, path, ADMINISTRATION_SCHEMA)


def touched_totals(versions: DataFrame) -> DataFrame:
    """Totals of the (date, area) pairs that ``new`` versions touch, from all versions of their dates.

    A pair is touched by its new rows and by the versions that these replace. One
    left without current records has zero ``records``.
    """
    latest_first = Window.partitionBy(*NATURAL_KEY).orderBy(F.desc("received_at"), F.desc("record_id"))
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_key = latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = versions.repartition(*NATURAL_KEY).select(
        "administration_date",
        "region",
        *DOSE_COLUMNS,
        "new",
        (F.row_number().over(latest_first) == 1).alias("current"),
        F.max("new").over(of_key).alias("key_touched"),
        F.count(F.when(~F.col("new"), 1)).over(so_far).alias("stored_so_far"),
    )
    touches = F.col("new") | (F.col("key_touched") & (F.col("stored_so_far") == 1))
    return (
        marked.where(F.col("administration_date").isNotNull() & F.col("region").isNotNull())
        .groupBy("administration_date", "region")
        .agg(
            *[sum_long(F.when(F.col("current"), F.col(c))).alias(c) for c in DOSE_COLUMNS],
            sum_long(F.when(F.col("current"), record_doses())).alias("total_doses"),
            F.count(F.when(F.col("current"), 1)).alias("records"),
            F.max(touches).alias("touched"),
        )
        .where("touched")
        .drop("touched")
    )


class DailyTotalsState:
    """The stored record versions and daily totals of an incremental refresh."""

    def __init__(self, root: str):
        self.versions = os.path.join(root, "versions")
        self.totals = os.path.join(root, "totals")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one batch of records and refresh the totals of the (date, area) pairs it touches."""
        spark = batch.sparkSession
        rows = batch.select(*ADMINISTRATION_COLUMNS)
        dates = F.broadcast(rows.select("administration_date").distinct())
        stored = read_ledger(spark, self.versions, ADMINISTRATION_SCHEMA).where(F.col("batch_id") != batch_id)
        stored = stored.join(dates, "administration_date", "left_semi")

        used = [*NATURAL_KEY, "region", *DOSE_COLUMNS, "received_at", "record_id"]
        versions = stored.select(*used, F.lit(False).alias("new")).unionByName(rows.select(*used, F.lit(True).alias("new")))
        touched = touched_totals(versions).checkpoint()

        months = touched.select(month_start("administration_date").alias(MONTH)).distinct()
        kept = stored_months(spark, self.totals, TOTALS_SCHEMA, months).join(
            touched, ["administration_date", "region"], "left_anti"
        )
        # One marker row (NULL date and area) per touched month, so that a month
        # left without totals is still replaced; readers skip marker rows.
        markers = months
        for field in TOTALS_SCHEMA.fields:
            markers = markers.withColumn(field.name, F.lit(None).cast(field.dataType))
        refreshed = (
            kept.where(F.col("administration_date").isNotNull())
            .unionByName(touched.where("records > 0"))
            .withColumn(MONTH, month_start("administration_date"))
            .unionByName(markers)
            .checkpoint()
        )
        write_batch(rows, self.versions, batch_id)
        overwrite_months(refreshed, self.totals)

    def current_records(self, spark: SparkSession) -> DataFrame:
        """The current version of every natural key seen so far (reusable by other series)."""
        return current_records(read_ledger(spark, self.versions, ADMINISTRATION_SCHEMA).select(*ADMINISTRATION_COLUMNS))

    def daily_totals(self, spark: SparkSession) -> DataFrame:
        """The stored daily totals."""
        stored = _read(spark, self.totals, _with_month(TOTALS_SCHEMA))
        return stored.filter(F.col("administration_date").isNotNull()).select(*TOTALS_SCHEMA.fieldNames())
