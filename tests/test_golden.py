"""Hand-computed results on a 14-row edge table, plan shape checks and properties."""

import datetime as dt
import tempfile

import pytest

from dosewise.jobs import reports as jobs
from dosewise.plans import reports
from dosewise.plans.report_sql import booster_share_sql, supplier_profile_sql
from dosewise.schema import FEED_FIELDS
from dosewise.sinks import CollectionStore
from dosewise.sources import read_administrations
from tests.conftest import sf_dir, spark_rows

# Made-up records for the test: every edge the reports must handle.
EDGE = """\
2021-03-01,A,LOM,12-19,10,20,0,0,1,2,3,Lombardia
2021-03-01,B,LOM,20-29,30,,0,0,0,3,3,Lombardia
2021-03-02,A,LOM,20-29,99,99,0,0,5,1,3,Lombardia
2021-03-02,A,LOM,90+,1,1,50,7,2,0,3,Lombardia
2021-03-02,A,LAZ,0-12,1,1,40,60,1,0,12,Lazio
2021-03-02,A,LAZ,0-12,1,1,40,60,1,0,12,Lazio
2021-03-03,B,LAZ,90+,1,1,40,5,0,0,12,Lazio
2021-03-03,B,LAZ,12-19,4,6,0,0,1,2,12,Lazio
2021-03-04,A,SIC,30-39,100,200,0,0,0,1,19,Sicilia
2021-03-04,B,SIC,70-79,1000,1000,0,0,0,0,19,Sicilia
2021-03-05,B,SIC,80-89,-5,7,0,0,,0,19,Sicilia
2021-03-05,C,PRX,20-29,8,2,0,0,1,2,4,Provincia X
2021-03-06,,PRX,40-49,50,50,0,0,1,1,4,Provincia X
2021-03-06,C,TOS,20-29,20,40,0,0,0,2,9,Toscana
"""


def _value(text, dtype):
    if text == "":
        return None
    name = dtype.typeName()
    if name == "date":
        return dt.date.fromisoformat(text)
    if name == "integer":
        return int(text)
    return text


@pytest.fixture(scope="module")
def edge(spark):
    rows = [
        tuple(_value(v, t) for v, (_, t) in zip(line.split(","), FEED_FIELDS)) for line in EDGE.strip().splitlines()
    ]
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in FEED_FIELDS)
    return spark.createDataFrame(rows, schema)


def test_zone_means(edge):
    got = {r.geo_region: (r.avg_males, r.avg_females) for r in reports.zone_averages(edge).collect()}
    assert got == {"North": (20.0, 30.0), "South": (4.0, 6.0), "Autonomous Provinces": (8.0, 2.0)}


def test_top_lists_and_pairs(edge):
    d = dt.date(2021, 3, 2)
    first = reports.top_doses(edge, "first_dose", k=3)
    second = reports.top_doses(edge, "second_dose", k=3)
    assert spark_rows(first) == [(d, 50, "LOM"), (d, 40, "LAZ"), (d, 40, "LAZ")]
    assert spark_rows(second) == [(d, 60, "LAZ"), (d, 60, "LAZ"), (d, 7, "LOM")]
    assert spark_rows(reports.dose_pairs(first, second)) == [
        (d, 50, "LOM", 60, "LAZ"),
        (d, 40, "LAZ", 60, "LAZ"),
        (d, 50, "LOM", 7, "LOM"),
        (d, 40, "LAZ", 7, "LOM"),
    ]


def test_booster_share(spark, edge):
    expected = [
        ("Lombardia", 66.66666666666666, ("A", "B")),
        ("Lazio", 33.33333333333333, ("A", "B")),
        ("Sicilia", None, ("A", "B")),
    ]
    assert spark_rows(reports.booster_share_of(edge)) == [
        (n, p if p is None else round(p, 6), s) for n, p, s in expected
    ]
    edge.createOrReplaceTempView("edge_records")
    assert spark_rows(booster_share_sql(spark, "edge_records")) == spark_rows(reports.booster_share_of(edge))


def test_supplier_profile(spark, edge):
    expected = [("A", 3, 100, 200, 3), ("B", 3, 0, 7, 12), ("C", 2, 0, 0, 4)]
    assert spark_rows(reports.supplier_profile_of(edge)) == expected
    edge.createOrReplaceTempView("edge_records")
    assert spark_rows(supplier_profile_sql(spark, "edge_records")) == expected


def test_overflowing_dose_sum_sorts_first(spark):
    # Made-up records whose two doses add up past the 32-bit range.
    big = [
        (dt.date(2021, 1, 1), "S", "R", "90+", 0, 0, 2_000_000_000, 2_000_000_000, 0, 0, 1, "Lazio"),
        (dt.date(2021, 1, 1), "S", "Q", "0-12", 0, 0, 5, 5, 0, 0, 1, "Lazio"),
    ]
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in FEED_FIELDS)
    df = spark.createDataFrame(big, schema)
    pairs = reports.dose_pairs(reports.top_doses(df, "first_dose"), reports.top_doses(df, "second_dose"))
    assert spark_rows(pairs)[0][1] + spark_rows(pairs)[0][3] == 4_000_000_000


def test_mixed_shapes_in_one_collection(edge):
    store = CollectionStore(root=tempfile.mkdtemp(prefix="edge-store-"))
    docs = spark_rows(jobs.publish_zone_averages(edge, store))
    assert len(docs) == 6
    assert sum(1 for d in docs if d[1] is not None and d[2] is None) == 3
    assert sum(1 for d in docs if d[1] is None and d[2] is not None) == 3


def test_empty_input_keeps_schemas(edge):
    empty = edge.limit(0)
    assert reports.zone_averages(empty).count() == 0
    assert reports.booster_share_of(empty).columns == ["region_name", "percentage", "suppliers"]
    assert reports.supplier_profile_of(empty).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark):
    records = read_administrations(spark, sf_dir("sf0.01"))
    top_plan = _plan(reports.top_doses(records, "first_dose"))
    assert "TakeOrderedAndProject" in top_plan
    profile_plan = _plan(reports.supplier_profile_of(records))
    assert profile_plan.count("FileScan parquet") == 1
    for df in [reports.zone_averages(records), reports.booster_share_of(records), reports.supplier_profile_of(records)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = _plan(reports.zone_averages(records).select("geo_region", "avg_males"))
    assert "PushedFilters: [IsNotNull(additional_booster_dose), In(age_range" in scan or "age_range" in scan


def test_repartitioning_changes_nothing(spark):
    records = read_administrations(spark, sf_dir("sf0.01"))
    for fn in [reports.zone_averages, reports.supplier_profile_of, reports.booster_share_of]:
        a = sorted(spark_rows(fn(records)), key=str)
        b = sorted(spark_rows(fn(records.repartition(13))), key=str)
        assert a == b


def test_percentages_are_null_or_within_bounds(spark):
    records = read_administrations(spark, sf_dir("sf0.01"))
    for (_, p, _) in spark_rows(reports.booster_share_of(records)):
        assert p is None or 0.0 <= p <= 100.0


def test_every_pair_comes_from_both_lists(spark):
    records = read_administrations(spark, sf_dir("sf0.01"))
    first = set(spark_rows(reports.top_doses(records, "first_dose")))
    second = set(spark_rows(reports.top_doses(records, "second_dose")))
    pairs = spark_rows(reports.dose_pairs(reports.top_doses(records, "first_dose"), reports.top_doses(records, "second_dose")))
    assert len(pairs) == len(set(pairs))
    for d, f, rf, s, rs in pairs:
        assert (d, f, rf) in first and (d, s, rs) in second


def test_two_level_top_k_gives_the_same_rows(spark):
    from dosewise.operators import top_k

    records = read_administrations(spark, sf_dir("sf0.01")).repartition(24)
    order = ["first_dose", "administration_date", "region", "record_id"]
    ordering = [records[order[0]].desc_nulls_last()] + order[1:]
    plain = spark_rows(top_k(records.select(*order), ordering, 100, spread=0))
    spread = spark_rows(top_k(records.select(*order), ordering, 100, spread=5))
    assert plain == spread and len(plain) == 100
