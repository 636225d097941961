"""Archived reports equal the reports computed over the records that had arrived by each month's end."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dosewise.jobs.report_archive import month_end_documents, month_end_report_archive_job
from dosewise.plans import reports
from dosewise.sources import read_administrations
from tests.conftest import _sort_key, odd_dir, sf_dir, spark_rows


def rows(df):
    return sorted(spark_rows(df), key=_sort_key)


@pytest.mark.parametrize("folder", [sf_dir("sf0.01"), odd_dir()])
def test_archive_equals_reports_of_each_month_end(spark, folder):
    archive = month_end_report_archive_job(spark, folder).cache()
    records = read_administrations(spark, folder)
    first, last = records.agg(F.min("received_at"), F.max("received_at")).first()
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    ends = [r[0] for r in archive.select("month_end").distinct().orderBy("month_end").collect()]
    assert len(ends) == months
    for end in (ends[0], ends[1], ends[7], ends[-1]):
        known = records.where(F.col("received_at") < F.lit(end + dt.timedelta(1)))
        tops = [reports.top_doses(known, dose) for dose in ("first_dose", "second_dose")]
        zones = reports.zone_averages(known)
        expected = [
            ("GeoRegionMalesFemales", zones.select("geo_region", "avg_males"), "avg_females is null"),
            ("GeoRegionMalesFemales", zones.select("geo_region", "avg_females"), "avg_males is null"),
            ("MaxFirstSecond_firstDose", tops[0], "true"),
            ("MaxFirstSecond_secondDose", tops[1], "true"),
            ("MaxFirstSecond", reports.dose_pairs(*tops), "true"),
            ("PercentageBoosterPrevious", reports.booster_share_of(known), "true"),
            ("SupplierISTAT", reports.supplier_profile_of(known), "true"),
        ]
        for name, report, some in expected:
            stored = archive.where((F.col("month_end") == F.lit(end)) & (F.col("collection") == name)).where(some)
            assert rows(stored.select(*report.columns)) == rows(report), (end, name)
    archive.unpersist()


def test_month_without_new_records_repeats_the_one_before(spark):
    records = read_administrations(spark, sf_dir("sf0.001"))
    received = F.to_date("received_at")
    some = records.where(received.between("2021-03-01", "2021-03-31") | received.between("2021-05-01", "2021-05-31"))
    documents = month_end_documents(some).cache()
    march, april = (
        rows(documents.where(F.col("month_end") == end).drop("month_end")) for end in ("2021-03-31", "2021-04-30")
    )
    assert march and march == april
    assert month_end_documents(records.limit(0)).isEmpty()
    documents.unpersist()
