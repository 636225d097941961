"""CSV files: declared mode binds by header name; inferred mode guesses types."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from dosewise.sources.csv import read_csv_declared, read_csv_inferred


def _write(text):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "part.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


# Made-up records for the test, with columns reordered and one extra column.
REORDERED = (
    "region,extra,region_name,ISTAT_regional_code,administration_date,supplier,age_range,first_dose,"
    "second_dose,previous_infection,additional_booster_dose,males,females\n"
    "LMB,x,Lombardia,33,2021-02-26,Corvexa,30-39,5,6,0,1,7,8\n"
    "LZO,y,Lazio,41,2021-02-30,Biolumen,90+,n/a,1,0,0,1,0\n"
)


def test_declared_mode_binds_by_name(spark):
    rows = read_csv_declared(spark, _write(REORDERED)).orderBy("region").collect()
    first = rows[0]
    assert (first.region, first.males, first.females, first.first_dose, first.ISTAT_regional_code) == (
        "LMB", 7, 8, 5, 33,
    )
    second = rows[1]
    assert second.administration_date is None and second.first_dose is None and second.second_dose == 1


def test_declared_mode_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match="males"):
        read_csv_declared(spark, _write("administration_date,supplier\n2021-01-01,Corvexa\n"))


def test_files_of_a_folder_are_bound_by_their_own_headers(spark, tmp_path):
    # made-up records; the second file has another order, an extra column, a byte-order mark and a blank in its name
    (tmp_path / "a.csv").write_text("males,females,supplier\n1,2,x\n3,4,\n", encoding="utf-8")
    (tmp_path / "b 1.csv").write_text('\ufefffemales,"other",supplier, males\n6,o,"y, z",5\n', encoding="utf-8")
    (tmp_path / "empty.csv").write_text("", encoding="utf-8")
    fields = [("males", T.IntegerType()), ("females", T.LongType()), ("supplier", T.StringType())]
    rows = read_csv_declared(spark, str(tmp_path), fields).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 2, "x"), (3, 4, None), (5, 6, "y, z")]

    (tmp_path / "c.csv").write_text("males,supplier\n1,x\n", encoding="utf-8")
    with pytest.raises(ValueError, match=r"c\.csv \(females\)"):
        read_csv_declared(spark, str(tmp_path), fields)


def test_inferred_mode_guesses_types(spark):
    df = read_csv_inferred(spark, _write("a,b,c\n1,2021-01-01,x\n2,2021-01-02,y\n"))
    types = dict(df.dtypes)
    assert types["a"] == "int" and types["c"] == "string"


def test_report_jobs_run_on_a_csv_export(spark):
    from dosewise.jobs.reports import publish_all_reports
    from dosewise.sinks import CollectionStore
    from tests.test_golden import EDGE

    header = (
        "administration_date,supplier,region,age_range,males,females,first_dose,second_dose,"
        "previous_infection,additional_booster_dose,ISTAT_regional_code,region_name\n"
    )
    records = read_csv_declared(spark, _write(header + EDGE))
    counts = dict(publish_all_reports(records, CollectionStore(root=tempfile.mkdtemp(prefix="csv-store-"))).collect())
    assert counts["GeoRegionMalesFemales"] == 6
    assert counts["SupplierISTAT"] == 3
    assert counts["PercentageBoosterPrevious"] == 3
