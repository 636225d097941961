"""Streaming jobs over administration records.

The input is a streaming DataFrame of records in receipt (``received_at``)
order. Copies of a record share every value, ``received_at`` included, so a
watermark on ``received_at`` bounds the state that drops them:
``dropDuplicatesWithinWatermark`` keeps each record id only until receipt
time has moved a day past it.

Outputs:

* daily area totals, counting each record once and leaving out rows received
  after their day's seven-day allowance (and a side table of those rows);
* the stream of distinct records;
* a table of current records, merged by natural key;
* totals per supplier spelling and receipt day;
* alerts when a site's doses for one day first reach a threshold.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dosewise.functions import calendar_date, lag_days, record_doses
from dosewise.operators import distinct_records, latest_per_key
from dosewise.operators.running import first_threshold_crossings
from dosewise.schema import ADMINISTRATION_COLUMNS, ADMINISTRATION_SCHEMA, NATURAL_KEY
from dosewise.streaming.ledger import read_ledger, write_batch

DEDUP_DELAY = "1 day"


def read_record_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Stream record files (Parquet, record schema) from ``path`` in file arrival order."""
    return (
        spark.readStream.schema(ADMINISTRATION_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def distinct_record_stream(records: DataFrame) -> DataFrame:
    """Each record id once; copies (same id, same receipt time) are dropped with watermark-bounded state.

    The watermark runs on the receipt time as an instant (``_receipt``,
    dropped afterwards), as event-time watermarks require.
    """
    return (
        records.withColumn("_receipt", F.col("received_at").cast("timestamp"))
        .withWatermark("_receipt", DEDUP_DELAY)
        .dropDuplicatesWithinWatermark(["record_id"])
        .drop("_receipt")
    )


def late(allowance_days: int = 7):
    """Received on or after 00:00 of the day ``allowance_days + 1`` after administration."""
    return F.col("received_at") >= F.date_add("administration_date", allowance_days + 1).cast("timestamp_ntz")


@dataclass(frozen=True)
class StreamPaths:
    """Output and checkpoint folders of one streaming job."""

    output: str
    checkpoint: str

    @staticmethod
    def under(root: str, name: str) -> "StreamPaths":
        return StreamPaths(os.path.join(root, name, "output"), os.path.join(root, name, "checkpoint"))


def start_writer(writer, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    """Start a stream with its checkpoint: until all that is there now has been read, or every minute."""
    writer = writer.option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --------------------------------------------------------------------------
# Daily area totals with a seven-day allowance, and the late-row audit
# --------------------------------------------------------------------------

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("administration_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("doses", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("last_received", T.TimestampNTZType()),
    ]
)


def start_daily_region_totals(
    records: DataFrame, paths: StreamPaths, allowance_days: int = 7, available_now: bool = False
) -> StreamingQuery:
    """Count each on-time record once into per-(date, area) contributions, one ledger partition per batch."""
    on_time = records.filter(
        F.col("administration_date").isNotNull() & F.col("region").isNotNull() & ~late(allowance_days)
    )

    def contribute(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("administration_date", "region").agg(
            F.sum(record_doses()).alias("doses"),
            F.count(F.lit(1)).alias("records"),
            F.max("received_at").alias("last_received"),
        )
        write_batch(sums, paths.output, batch_id)
        emit_closed_days(batch.sparkSession, paths, batch_id, allowance_days)

    return start_writer(distinct_record_stream(on_time).writeStream.foreachBatch(contribute), paths, available_now)


CLOSED_SCHEMA = T.StructType(
    [
        T.StructField("administration_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("doses", T.LongType()),
        T.StructField("records", T.LongType()),
    ]
)


def closed_path(paths: StreamPaths) -> str:
    return os.path.join(os.path.dirname(paths.output), "closed_days")


def emit_closed_days(spark: SparkSession, paths: StreamPaths, batch_id: int, allowance_days: int = 7) -> None:
    """Write, once, the totals of days whose allowance has passed by the latest receipt time counted so far.

    Reads the contributions up to ``batch_id`` and the days already emitted
    by earlier batches; a replayed batch rewrites the same partition.
    """
    ledger = read_ledger(spark, paths.output, TOTALS_SCHEMA).filter(F.col("batch_id") <= batch_id)
    now = ledger.agg(F.max("last_received")).first()[0]
    if now is None:
        return
    closes = F.date_add("administration_date", allowance_days + 1).cast("timestamp_ntz")
    totals = ledger.groupBy("administration_date", "region").agg(
        F.sum("doses").alias("doses"), F.sum("records").alias("records")
    )
    emitted = read_ledger(spark, closed_path(paths), CLOSED_SCHEMA, before=batch_id).select(
        "administration_date", "region"
    )
    newly = totals.filter(closes <= F.lit(now).cast("timestamp_ntz")).join(
        emitted, ["administration_date", "region"], "left_anti"
    )
    write_batch(newly, closed_path(paths), batch_id)


def closed_daily_region_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The day totals emitted so far, each once, when their allowance had passed."""
    return read_ledger(spark, closed_path(paths), CLOSED_SCHEMA).drop("batch_id")


def daily_region_totals(spark: SparkSession, paths: StreamPaths, allowance_days: int | None = None) -> DataFrame:
    """Fold the contributions into totals per (date, area).

    With ``allowance_days``, only days whose allowance has passed by the
    latest receipt time seen are returned: their totals are final.
    """
    ledger = read_ledger(spark, paths.output, TOTALS_SCHEMA)
    totals = ledger.groupBy("administration_date", "region").agg(
        F.sum("doses").alias("doses"), F.sum("records").alias("records")
    )
    if allowance_days is None:
        return totals
    now = ledger.agg(F.max("last_received")).first()[0]
    if now is None:
        return totals.limit(0)
    closes = F.date_add("administration_date", allowance_days + 1).cast("timestamp_ntz")
    return totals.filter(closes <= F.lit(now).cast("timestamp_ntz"))


def start_late_row_audit(
    records: DataFrame, paths: StreamPaths, allowance_days: int = 7, available_now: bool = False
) -> StreamingQuery:
    """Append each record that arrived after its day's allowance, once, to an audit table (file sink)."""
    late_rows = distinct_record_stream(records.filter(F.col("administration_date").isNotNull() & late(allowance_days)))
    audit = late_rows.select(
        "record_id",
        "region",
        "administration_date",
        "received_at",
        lag_days("administration_date", "received_at").alias("lag_days"),
    )
    return start_writer(audit.writeStream.format("parquet").option("path", paths.output), paths, available_now)


# --------------------------------------------------------------------------
# Distinct records and current records
# --------------------------------------------------------------------------


def start_dedup_records(records: DataFrame, paths: StreamPaths, available_now: bool = False) -> StreamingQuery:
    """Append each new record id once, with all columns, to an output table (file sink)."""
    deduped = distinct_record_stream(records).select(*ADMINISTRATION_COLUMNS)
    return start_writer(deduped.writeStream.format("parquet").option("path", paths.output), paths, available_now)


VERSION_SCHEMA = T.StructType(
    list(ADMINISTRATION_SCHEMA.fields) + [T.StructField("administration_month", T.DateType())]
)


def merge_latest_batch(batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    """Store, for the keys ``batch`` touches, the winner among the batch and the versions stored before it.

    Versions are partitioned by administration month (part of the natural
    key), so a batch reads only the months it touches. Only versions from
    earlier batches are read, so running the same batch again writes the
    same partitions again.
    """
    spark = batch.sparkSession
    month = F.trunc("administration_date", "month")
    rows = batch.select(*ADMINISTRATION_COLUMNS)
    months = [r[0] for r in rows.select(month).distinct().collect()]
    stored = read_ledger(spark, paths.output, VERSION_SCHEMA, before=batch_id)
    known = [m for m in months if m is not None]
    in_months = F.col("administration_month").isin(known) if known else F.lit(False)
    if None in months:
        in_months = in_months | F.col("administration_month").isNull()
    stored = stored.filter(in_months).select(*ADMINISTRATION_COLUMNS)
    keys = rows.select(*NATURAL_KEY).distinct()
    touched = stored.join(keys, [stored[k].eqNullSafe(keys[k]) for k in NATURAL_KEY], "left_semi")
    merged = latest_per_key(rows.unionByName(touched), NATURAL_KEY, ("received_at", "record_id"))
    write_batch(merged.withColumn("administration_month", month), paths.output, batch_id, ("administration_month",))


def start_latest_record_upsert(records: DataFrame, paths: StreamPaths, available_now: bool = False) -> StreamingQuery:
    """Merge each micro-batch into versions of the natural-key table; replays rewrite their own batch.

    A row wins if its (received_at, record_id) is larger; :func:`latest_records`
    folds the stored versions into the table.
    """
    return start_writer(
        records.writeStream.foreachBatch(lambda batch, batch_id: merge_latest_batch(batch, batch_id, paths)),
        paths,
        available_now,
    )


def latest_records(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The merged table: one row per natural key, the latest received version."""
    versions = read_ledger(spark, paths.output, VERSION_SCHEMA).select(*ADMINISTRATION_COLUMNS)
    return latest_per_key(versions, NATURAL_KEY, ("received_at", "record_id")).select(*ADMINISTRATION_COLUMNS)


# --------------------------------------------------------------------------
# Totals per supplier spelling and receipt day
# --------------------------------------------------------------------------

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("receipt_day", T.DateType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("doses", T.LongType()),
        T.StructField("records", T.LongType()),
    ]
)


def start_receipt_daily_supplier(records: DataFrame, paths: StreamPaths, available_now: bool = False) -> StreamingQuery:
    """Add each record once to its (receipt day, supplier) totals; no row is dropped for lateness."""
    rows = distinct_record_stream(records.filter(F.col("supplier").isNotNull()))

    def contribute(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(calendar_date("received_at").alias("receipt_day"), "supplier").agg(
            F.sum(record_doses()).alias("doses"), F.count(F.lit(1)).alias("records")
        )
        write_batch(sums, paths.output, batch_id)

    return start_writer(rows.writeStream.foreachBatch(contribute), paths, available_now)


def receipt_daily_supplier(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Totals per (receipt day, supplier) so far."""
    return (
        read_ledger(spark, paths.output, RECEIPT_SCHEMA)
        .groupBy("receipt_day", "supplier")
        .agg(F.sum("doses").alias("doses"), F.sum("records").alias("records"))
    )


# --------------------------------------------------------------------------
# Site-day threshold alerts
# --------------------------------------------------------------------------

SEEN_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType())]
)
SITE_DAY_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("administration_date", T.DateType()),
        T.StructField("doses", T.LongType()),
        T.StructField("crossing_record_id", T.LongType()),
        T.StructField("administration_month", T.DateType()),
    ]
)


def new_records(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Each record of ``batch`` once, without those of earlier batches; computed once and kept.

    The ledger at ``path`` has the ids and receipt times of all batches. Copies
    share their receipt time, so only ids received in the period of the batch are
    read; in a stream in receipt order, these are the few at its start.
    """
    period = batch.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    seen = read_ledger(batch.sparkSession, path, SEEN_SCHEMA, before=batch_id)
    first, last = period.first()
    seen = seen.where(F.col("received_at").between(F.lit(first), F.lit(last))).select("record_id")
    new = distinct_records(batch).join(seen, "record_id", "left_anti").checkpoint()
    write_batch(new.select("record_id", "received_at"), path, batch_id)
    return new


def start_site_threshold_alerts(
    records: DataFrame, paths: StreamPaths, threshold: int = 500, available_now: bool = False
) -> StreamingQuery:
    """Track each site-day's running doses and record the first record at which they reach ``threshold``.

    Each batch stores a new version of the site-days it touches: the doses so
    far and the crossing record, if any. Within a batch the running sum goes
    over the site-day's rows in (received_at, record_id) order, starting from
    the stored total, so the crossing record is the first in that order. The
    running sums are range-partitioned (:func:`first_threshold_crossings`),
    so one busy site-day does not land in a single task.

    A batch is read several times, so its copies are dropped by :func:`new_records`
    once rather than by the stream's own state, which each reading would update anew.
    """
    rows = records.filter(F.col("administration_date").isNotNull())
    key = ["site_id", "administration_date"]

    def track(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.select(*key, "record_id", "received_at", record_doses().alias("d"))
        events = new_records(events, batch_id, f"{paths.output}_seen")
        months = [r[0] for r in events.select(F.trunc("administration_date", "month")).distinct().collect()]
        versions = read_ledger(spark, paths.output, SITE_DAY_SCHEMA, before=batch_id).filter(
            F.col("administration_month").isin(months) if months else F.lit(False)
        )
        prior = latest_per_key(versions, key, ("batch_id",)).select(
            *key, F.col("doses").alias("_prior"), F.col("crossing_record_id").alias("_prior_cross")
        )
        prior = prior.join(events.select(*key).distinct(), key, "left_semi")
        fresh = first_threshold_crossings(
            events,
            key,
            ["received_at", "record_id"],
            "d",
            threshold,
            start=prior.filter(F.col("_prior_cross").isNull()).select(*key, F.col("_prior").alias("_start")),
        )
        updated = fresh.join(prior, key, "left").select(
            *key,
            F.when(F.col("_prior_cross").isNull(), F.col("_total"))
            .otherwise(F.col("_prior") + F.col("_total"))
            .alias("doses"),
            F.coalesce(F.col("_prior_cross"), F.col("_crossing").getField("record_id")).alias("crossing_record_id"),
        )
        updated = updated.withColumn("administration_month", F.trunc("administration_date", "month"))
        write_batch(updated, paths.output, batch_id, ("administration_month",))

    return start_writer(rows.writeStream.foreachBatch(track), paths, available_now)


def site_threshold_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per alerted site-day: the crossing record and the site-day's doses so far."""
    versions = read_ledger(spark, paths.output, SITE_DAY_SCHEMA)
    latest = latest_per_key(versions, ["site_id", "administration_date"], ("batch_id",))
    return latest.filter(F.col("crossing_record_id").isNotNull()).select(
        "site_id", "administration_date", "crossing_record_id", F.col("doses").alias("final_doses")
    )
