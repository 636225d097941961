"""Streaming jobs: results equal the batch definitions, also across a stop and restart and a replayed batch."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from dosewise.operators import current_records, distinct_records
from dosewise.schema import ADMINISTRATION_COLUMNS, ADMINISTRATION_SCHEMA
from dosewise.sources import read_administrations
from dosewise.streaming import records as rs
from dosewise.streaming.ledger import read_ledger
from tests.conftest import odd_dir, spark_rows


def _stage(spark, df, out_dir, first_index=0, period="yyyy-MM"):
    """Write ``df`` as one file per receipt period, in receipt order, with increasing modification times."""
    months = [r[0] for r in df.select(F.date_format("received_at", period).alias("m")).distinct().orderBy("m").collect()]
    for i, month in enumerate(months, start=first_index):
        part_dir = tempfile.mkdtemp(prefix="part-")
        df.filter(F.date_format("received_at", period) == month).coalesce(1).write.mode("overwrite").parquet(part_dir)
        (name,) = [f for f in os.listdir(part_dir) if f.endswith(".parquet")]
        target = os.path.join(out_dir, f"arrival-{i:05d}.parquet")
        os.link(os.path.join(part_dir, name), target)
        os.utime(target, (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))
    return len(months)


def _run(spark, start, source, paths, files_per_batch=4):
    query = start(rs.read_record_stream(spark, source, files_per_batch), paths, available_now=True)
    query.awaitTermination()


def _records(spark):
    return read_administrations(spark, odd_dir())


def test_stop_and_restart_gives_the_batch_result(spark):
    records = _records(spark)
    cut = dt.datetime(2021, 9, 1)
    source = tempfile.mkdtemp(prefix="src-")
    root = tempfile.mkdtemp(prefix="streams-")
    n = _stage(spark, records.filter(F.col("received_at") < F.lit(cut)), source)
    jobs = {
        "dedup": rs.start_dedup_records,
        "latest": rs.start_latest_record_upsert,
        "receipt": rs.start_receipt_daily_supplier,
        "alerts": rs.start_site_threshold_alerts,
    }
    paths = {k: rs.StreamPaths.under(root, k) for k in jobs}
    for k, start in jobs.items():
        _run(spark, start, source, paths[k])
    _stage(spark, records.filter(F.col("received_at") >= F.lit(cut)), source, first_index=n)
    for k, start in jobs.items():
        _run(spark, start, source, paths[k])

    got = spark.read.parquet(paths["dedup"].output).select(*ADMINISTRATION_COLUMNS)
    assert sorted(spark_rows(got), key=str) == sorted(spark_rows(distinct_records(records)), key=str)
    assert sorted(spark_rows(rs.latest_records(spark, paths["latest"])), key=str) == sorted(
        spark_rows(current_records(records)), key=str
    )
    distinct = distinct_records(records)
    receipt = (
        distinct.filter(F.col("supplier").isNotNull())
        .groupBy(F.to_date("received_at").alias("receipt_day"), "supplier")
        .agg(
            F.sum(F.coalesce(F.col("first_dose").cast("bigint"), F.lit(0))
                  + F.coalesce(F.col("second_dose").cast("bigint"), F.lit(0))
                  + F.coalesce(F.col("previous_infection").cast("bigint"), F.lit(0))
                  + F.coalesce(F.col("additional_booster_dose").cast("bigint"), F.lit(0))
                  + F.coalesce(F.col("second_booster_dose").cast("bigint"), F.lit(0))).alias("doses"),
            F.count(F.lit(1)).alias("records"),
        )
    )
    assert sorted(spark_rows(rs.receipt_daily_supplier(spark, paths["receipt"])), key=str) == sorted(
        spark_rows(receipt), key=str
    )


def test_replayed_batch_changes_nothing(spark):
    records = _records(spark)
    root = tempfile.mkdtemp(prefix="replay-")
    paths = rs.StreamPaths.under(root, "latest")
    source = tempfile.mkdtemp(prefix="src-")
    _stage(spark, records, source, period="yyyy")
    _run(spark, rs.start_latest_record_upsert, source, paths, files_per_batch=1)
    before = sorted(spark_rows(rs.latest_records(spark, paths)), key=str)
    # Replay the last batch by hand, as a restart after a failed commit would.
    ledger = read_ledger(spark, paths.output, rs.VERSION_SCHEMA)
    last = ledger.agg(F.max("batch_id")).first()[0]
    last_file = sorted(os.listdir(source))[-1]
    batch = spark.read.schema(ADMINISTRATION_SCHEMA).parquet(os.path.join(source, last_file))
    rs.merge_latest_batch(batch, last, paths)
    rs.merge_latest_batch(batch, last, paths)
    assert sorted(spark_rows(rs.latest_records(spark, paths)), key=str) == before


def test_daily_totals_leave_out_late_rows_and_count_records_once(spark):
    # Made-up records: one on time and repeated, one received exactly at the end of the allowance.
    base = dict(zip(ADMINISTRATION_COLUMNS, [None] * len(ADMINISTRATION_COLUMNS)))
    day = dt.date(2021, 5, 3)
    rows = []
    for rid, received, dose in [
        (1, dt.datetime(2021, 5, 4, 9), 10),
        (1, dt.datetime(2021, 5, 4, 9), 10),
        (2, dt.datetime(2021, 5, 11, 0), 7),
        (3, dt.datetime(2021, 5, 10, 23, 59), 5),
    ]:
        r = dict(base, record_id=rid, site_id=1, station_no=1, administration_date=day, region="LMB",
                 first_dose=dose, received_at=received, source_file="f")
        rows.append(tuple(r[c] for c in ADMINISTRATION_COLUMNS))
    df = spark.createDataFrame(rows, ADMINISTRATION_SCHEMA)
    source = tempfile.mkdtemp(prefix="src-")
    _stage(spark, df, source)
    root = tempfile.mkdtemp(prefix="late-")
    totals = rs.StreamPaths.under(root, "totals")
    audit = rs.StreamPaths.under(root, "audit")
    _run(spark, rs.start_daily_region_totals, source, totals)
    _run(spark, rs.start_late_row_audit, source, audit)
    assert spark_rows(rs.daily_region_totals(spark, totals)) == [(day, "LMB", 15, 2)]
    assert [r[0] for r in spark_rows(spark.read.parquet(audit.output))] == [2]
    # The latest counted receipt (05-10 23:59) is before the day closes (05-11 00:00).
    assert spark_rows(rs.daily_region_totals(spark, totals, allowance_days=7)) == []
    assert spark_rows(rs.closed_daily_region_totals(spark, totals)) == []


def test_closed_days_are_emitted_once(spark):
    records = _records(spark)
    source = tempfile.mkdtemp(prefix="src-")
    _stage(spark, records, source)
    paths = rs.StreamPaths.under(tempfile.mkdtemp(prefix="closed-"), "totals")
    _run(spark, rs.start_daily_region_totals, source, paths)
    closed = spark_rows(rs.closed_daily_region_totals(spark, paths))
    keys = [(r[0], r[1]) for r in closed]
    assert len(keys) == len(set(keys)) and len(keys) > 0
    final = {(r[0], r[1]): r for r in spark_rows(rs.daily_region_totals(spark, paths))}
    for row in closed:
        assert final[(row[0], row[1])] == row


def test_alerts_count_delayed_records_and_copies_once(spark):
    # Made-up records of one site's day: a copy and a record received days earlier arrive with the second run.
    base = dict.fromkeys(ADMINISTRATION_COLUMNS)

    def frame(*records):
        rows = [
            dict(base, record_id=rid, site_id=1, station_no=1, administration_date=dt.date(2021, 5, 3),
                 first_dose=dose, received_at=received, source_file="f")
            for rid, received, dose in records
        ]
        return spark.createDataFrame([tuple(r[c] for c in ADMINISTRATION_COLUMNS) for r in rows], ADMINISTRATION_SCHEMA)

    source = tempfile.mkdtemp(prefix="src-")
    paths = rs.StreamPaths.under(tempfile.mkdtemp(prefix="alerts-"), "alerts")
    first = (1, dt.datetime(2021, 5, 10, 9), 300)
    for arrived in (frame(first, first), frame(first, (2, dt.datetime(2021, 5, 4, 9), 250))):
        arrived.write.mode("append").parquet(source)
        _run(spark, rs.start_site_threshold_alerts, source, paths)
    assert spark_rows(rs.site_threshold_alerts(spark, paths)) == [(1, dt.date(2021, 5, 3), 2, 550)]
