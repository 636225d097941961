"""Report jobs: published collections match the reports, reruns are idempotent, SQL and DataFrame forms agree."""

import os
import tempfile

import pytest

from dosewise.jobs import reports as jobs
from dosewise.plans import reports
from dosewise.plans.report_sql import booster_share_sql, supplier_profile_sql
from dosewise.sinks import CollectionStore
from dosewise.sources import read_administrations
from tests.conftest import assert_same, odd_dir, sf_dir, spark_rows


def _store():
    return CollectionStore(root=tempfile.mkdtemp(prefix="dosewise-store-"))


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_jobs_publish_what_the_reports_define(spark, where):
    data = sf_dir(where) if where != "odd" else odd_dir()
    records = read_administrations(spark, data)
    store = _store()
    assert_same(jobs.publish_zone_averages(records, store), jobs.GEO_ZONE_YOUNG_BOOSTER_JOB_SQL, data)
    assert_same(jobs.publish_top_doses(records, store), jobs.TOP_DOSES_CHILDREN_ELDERLY_JOB_SQL, data)
    assert_same(jobs.publish_booster_share(records, store), jobs.BOOSTER_SHARE_INFECTED_JOB_SQL, data)
    assert_same(jobs.publish_supplier_profile(records, store), jobs.SUPPLIER_ISTAT_PROFILE_JOB_SQL, data)
    assert_same(jobs.publish_all_reports(records, _store()), jobs.RUN_ALL_REPORT_JOBS_SQL, data)


def test_rerun_leaves_the_same_collections(spark):
    records = read_administrations(spark, odd_dir())
    store = _store()
    first = sorted(spark_rows(jobs.publish_zone_averages(records, store)), key=str)
    again = sorted(spark_rows(jobs.publish_zone_averages(records, store)), key=str)
    assert first == again
    counts = dict(spark_rows(jobs.publish_all_reports(records, store)))
    counts_again = dict(spark_rows(jobs.publish_all_reports(records, store)))
    assert counts == counts_again
    assert counts["GeoRegionMalesFemales"] % 2 == 0


def test_sql_forms_agree_with_dataframe_forms(spark):
    records = read_administrations(spark, odd_dir())
    records.createOrReplaceTempView("records_under_test")
    for sql_df, api_df in [
        (booster_share_sql(spark, "records_under_test"), reports.booster_share_of(records)),
        (supplier_profile_sql(spark, "records_under_test"), reports.supplier_profile_of(records)),
    ]:
        assert sorted(spark_rows(sql_df), key=str) == sorted(spark_rows(api_df), key=str)


def test_empty_result_keeps_its_shape(spark):
    records = read_administrations(spark, odd_dir()).limit(0)
    store = _store()
    out = jobs.publish_zone_averages(records, store)
    assert out.count() == 0
    assert out.columns == ["geo_region", "avg_males", "avg_females"]
    assert os.path.isdir(store.path("GeoRegionMalesFemales"))


def test_uncached_snapshot_gives_the_same_collections(spark):
    records = read_administrations(spark, odd_dir())
    cached = dict(spark_rows(jobs.publish_all_reports(records, _store())))
    uncached = dict(spark_rows(jobs.publish_all_reports(records, _store(), cache_snapshot=False)))
    assert cached == uncached


def test_checked_records_split_every_record_once(spark):
    from dosewise.jobs.cleaning import clean_records, write_checked_records
    from dosewise.sources.tables import read_table

    records = read_administrations(spark, odd_dir())
    path = tempfile.mkdtemp(prefix="checked-")
    write_checked_records(records, read_table(spark, odd_dir(), "areas"), path)
    clean = {r.record_id for r in clean_records(spark, path).select("record_id").collect()}
    stored = spark.read.parquet(path)
    quarantined = {r.record_id for r in stored.filter("outcome = 'quarantine'").select("record_id").collect()}
    every = {r.record_id for r in records.select("record_id").distinct().collect()}
    assert clean.isdisjoint(quarantined) and clean | quarantined == every
    assert stored.count() == len(every)
