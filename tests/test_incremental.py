"""Incremental jobs: batch-by-batch results equal the whole-table results, also when a batch is replayed."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from dosewise.jobs.incremental import DailyTotalsState
from dosewise.operators import current_records
from dosewise.plans.daily import daily_region_doses_of
from dosewise.sources import read_administrations
from tests.conftest import odd_dir, spark_rows


def _sorted(df):
    return sorted(spark_rows(df), key=str)


def test_daily_totals_refresh_matches_full_recompute(spark):
    records = read_administrations(spark, odd_dir())
    state = DailyTotalsState(tempfile.mkdtemp(prefix="refresh-"))
    cuts = [dt.datetime(2000, 1, 1), dt.datetime(2021, 6, 1), dt.datetime(2022, 1, 1), dt.datetime(2100, 1, 1)]
    for batch_id, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        batch = records.filter((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi)))
        state.apply_batch(batch, batch_id)
    expected = _sorted(daily_region_doses_of(current_records(records)))
    assert _sorted(state.daily_totals(spark)) == expected
    assert _sorted(state.current_records(spark)) == _sorted(current_records(records))
    # Rerun the last batch, as after a stop before its completion was recorded.
    last = records.filter(F.col("received_at") >= F.lit(cuts[2]))
    state.apply_batch(last, 2)
    assert _sorted(state.daily_totals(spark)) == expected


def test_a_month_emptied_by_a_correction_is_cleared(spark):
    from dosewise.schema import ADMINISTRATION_COLUMNS, ADMINISTRATION_SCHEMA

    # Made-up records: a record, then its correction that moves the area to NULL.
    def row(rid, region, received):
        r = dict.fromkeys(ADMINISTRATION_COLUMNS)
        r.update(record_id=rid, site_id=1, station_no=1, administration_date=dt.date(2021, 4, 2), supplier="S",
                 age_range="30-39", region=region, first_dose=5, received_at=received, source_file="f")
        return tuple(r[c] for c in ADMINISTRATION_COLUMNS)

    state = DailyTotalsState(tempfile.mkdtemp(prefix="refresh-"))
    first = spark.createDataFrame([row(1, "LMB", dt.datetime(2021, 4, 3))], ADMINISTRATION_SCHEMA)
    state.apply_batch(first, 0)
    assert [(r.region, r.total_doses) for r in state.daily_totals(spark).collect()] == [("LMB", 5)]
    fix = spark.createDataFrame([row(2, None, dt.datetime(2021, 4, 5))], ADMINISTRATION_SCHEMA)
    state.apply_batch(fix, 1)
    assert state.daily_totals(spark).count() == 0


def test_a_batch_stores_its_own_rows_only(spark):
    """Rows of a month are not written again when a later batch touches the month."""
    from dosewise.schema import ADMINISTRATION_COLUMNS, ADMINISTRATION_SCHEMA

    # Made-up records: three stations of one day, then a correction that moves one to another area.
    def row(rid, station, region):
        r = dict.fromkeys(ADMINISTRATION_COLUMNS)
        r.update(record_id=rid, site_id=1, station_no=station, administration_date=dt.date(2021, 4, 2), supplier="S",
                 age_range="30-39", region=region, first_dose=5, received_at=dt.datetime(2021, 4, 3), source_file="f")
        return tuple(r[c] for c in ADMINISTRATION_COLUMNS)

    root = tempfile.mkdtemp(prefix="refresh-")
    state = DailyTotalsState(root)
    batches = [[row(1, 1, "LMB"), row(2, 2, "LMB"), row(3, 3, "PGL")], [row(4, 1, "PGL")]]
    for batch_id in (0, 1, 1):
        state.apply_batch(spark.createDataFrame(batches[batch_id], ADMINISTRATION_SCHEMA), batch_id)
    assert [spark.read.parquet(f"{root}/versions/batch_id={i}").count() for i in (0, 1)] == [3, 1]
    got = {r.region: (r.total_doses, r.records) for r in state.daily_totals(spark).collect()}
    assert got == {"LMB": (5, 1), "PGL": (10, 2)}
