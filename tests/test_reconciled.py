"""Reconciled forecasts: they add up, and equal the least-squares solution."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from dosewise.plans.reconciled import own_forecasts, reconciled, reconciled_forecasts
from tests.conftest import odd_dir, sf_dir

DAY = dt.date(2021, 5, 3)


def test_equals_generalised_least_squares(spark):
    # made-up forecasts that disagree: three areas in one zone, two in another
    series = [("N", "a"), ("N", "b"), ("N", "c"), ("S", "d"), ("S", "e"), ("N", None), ("S", None), (None, None)]
    own = np.array([100.0, 250, 80, 400, 120, 500, 450, 1100])
    variance = np.array([30.0, 90, 10, 200, 5, 60, 400, 150])
    rows = [(*s, DAY, float(y), float(v)) for s, y, v in zip(series, own, variance)]
    table = spark.createDataFrame(
        rows, "geo_zone string, region string, forecast_date date, own_forecast double, variance double"
    )
    sums = np.vstack([np.eye(5), [1, 1, 1, 0, 0], [0, 0, 0, 1, 1], np.ones(5)])
    weighted = sums.T / variance
    expected = sums @ np.linalg.solve(weighted @ sums, weighted @ own)
    found = {(r.geo_zone, r.region): r.forecast_doses for r in reconciled(table).collect()}
    assert found == {s: pytest.approx(y) for s, y in zip(series, expected)}


def test_own_forecast_continues_a_weekly_pattern(spark):
    # made-up area with the same week over and over
    week = [10, 20, 30, 40, 50, 5, 0]
    rows = [("N", "a", DAY + dt.timedelta(d), week[d % 7]) for d in range(56)]
    table = spark.createDataFrame(rows, "geo_zone string, region string, administration_date date, day_doses long")
    found = own_forecasts(table).where("region = 'a'").orderBy("forecast_date").collect()
    assert [r.own_forecast for r in found] == pytest.approx(week * 4)
    assert found[0].forecast_date == DAY + dt.timedelta(56) and found[0].variance == 1
    assert reconciled(own_forecasts(table.limit(0))).isEmpty()


@pytest.mark.parametrize("folder", [sf_dir("sf0.01"), odd_dir()])
def test_levels_add_up(spark, folder):
    found = reconciled_forecasts(spark, folder).toPandas()
    areas = found[found.region.notna()]
    zones = found[found.region.isna() & found.geo_zone.notna()]
    nation = found[found.geo_zone.isna()]
    assert len(nation) == 28 and (found.forecast_doses >= 0).all()
    by_zone = areas.groupby(["geo_zone", "forecast_date"]).forecast_doses.sum()
    assert np.allclose(zones.set_index(["geo_zone", "forecast_date"]).forecast_doses.sort_index(), by_zone)
    by_day = areas.groupby("forecast_date").forecast_doses.sum()
    assert np.allclose(nation.set_index("forecast_date").forecast_doses.sort_index(), by_day)
