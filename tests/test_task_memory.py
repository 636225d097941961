"""Plans that keep what one task holds small, whatever the size of the input."""

import datetime as dt

from dosewise.operators import latest_per_key
from dosewise.plans.explanations import outlier_explanations_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_are_sorted_only_after_they_are_dealt_out(spark):
    rows = spark.range(10).selectExpr("id % 3 k", "id received_at", "id record_id")
    latest = latest_per_key(rows, ["k"])
    assert sorted(r.record_id for r in latest.collect()) == [7, 8, 9]
    before_shuffle = _plan(latest).split("Exchange hashpartitioning")[-1]
    assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle


def test_combinations_are_summed_where_cells_were_dealt_out(spark):
    """No exchange that may join small partitions lies between the cells and their combinations."""
    day = dt.date(2021, 5, 3)
    current = spark.createDataFrame(
        [("LMB", day, 1, "S", "30-39", 500), ("LMB", day, 2, "S", "30-39", 10)],
        "region string, administration_date date, site_id long, supplier string, age_range string, doses long",
    )
    anomalies = spark.createDataFrame(
        [("LMB", day, 510, 10.0, 2.0)],
        "region string, administration_date date, day_doses long, baseline_median double, mad double",
    )
    found = outlier_explanations_of(current, anomalies)
    assert [(r.site_id, r.supplier, r.age_range, r.excess) for r in found.collect()] == [(1, "S", "30-39", 500.0)]
    summed = _plan(found).split("Expand")[1]
    assert "REPARTITION_BY_NUM" in summed.split("Exchange hashpartitioning")[1].splitlines()[0]
