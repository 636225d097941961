"""Export-file parsing: expected-result SQL, the line-count law, and hand-made edge files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from dosewise.plans import feeds as feed_plans
from tests.conftest import  sf_dir


def test_accepted_plus_rejected_plus_empty_is_lines_minus_one(spark):
    summary = feed_plans.feed_file_summary(spark, sf_dir("sf0.01"))
    bad = summary.filter(F.col("accepted") + F.col("rejected") + F.col("empty") != F.col("lines") - 1)
    assert bad.count() == 0


HEADER = (
    "administration_date,supplier,region,age_range,males,females,first_dose,second_dose,"
    "previous_infection,additional_booster_dose,ISTAT_regional_code,region_name"
)
REORDERED = (
    "region,region_name,ISTAT_regional_code,administration_date,supplier,age_range,first_dose,"
    "second_dose,previous_infection,additional_booster_dose,males,females,site_code"
)
T0 = dt.datetime(2021, 3, 1, 8, 0)


def _lines(spark, files):
    rows = []
    for name, arrived, texts in files:
        for i, text in enumerate(texts, start=1):
            rows.append((name, i, text, arrived))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, arrived_at timestamp_ntz")
