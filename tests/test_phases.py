"""Campaign phases: the division is the best of all, and phases cover the whole weeks without gaps."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from dosewise.plans.explanations import DOSE_OUTLIER_EXPLANATIONS_SQL, dose_outlier_explanations
from dosewise.plans.phases import campaign_phases_of, change_points, region_change_points
from tests.conftest import assert_same, odd_dir, sf_dir


def cheapest(y):
    """Best division by trying every one."""
    price = 3 * math.log(len(y)) * np.mean(np.diff(y) ** 2) / 2
    found = []
    for k in range(len(y)):
        for inner in combinations(range(1, len(y)), k):
            starts = [0, *inner]
            parts = [y[a:b] for a, b in zip(starts, [*inner, len(y)])]
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(parts)
            found.append((round(cost, 7), len(starts), starts))
    return min(found)[2]


def test_division_is_the_cheapest():
    rng = np.random.default_rng(2)
    for _ in range(60):
        y = np.round(rng.normal(0, 0.3, 9) + np.repeat(rng.integers(0, 4, 3), 3), 1)
        assert change_points(y) == cheapest(y)
    assert change_points(np.array([])) == []
    assert change_points(np.array([2.0])) == [0]
    assert change_points(np.full(50, 0.1)) == [0]


def test_whole_weeks_only(spark):
    # made-up days: a Monday to the second Sunday, a part of a week, and a negative day
    start = dt.date(2021, 3, 1)
    rows = [("A", start + dt.timedelta(d), 100 + d) for d in range(14) if d != 3]
    rows += [("B", start + dt.timedelta(d), 5) for d in range(1, 9)] + [("C", start, -4), ("C", start + dt.timedelta(6), 1)]
    days = spark.createDataFrame(rows, "region string, administration_date date, day_doses long")
    found = {r.region: (r.first_day, r.last_day, r.median_doses) for r in campaign_phases_of(days).collect()}
    assert found == {
        "A": (start, start + dt.timedelta(13), 106.5),
        "C": (start, start + dt.timedelta(6), 0.0),
    }


@pytest.mark.parametrize("folder", [sf_dir("sf0.001"), odd_dir()])
def test_phases_leave_no_gap(spark, folder):
    phases = {}
    for r in region_change_points(spark, folder).collect():
        phases.setdefault(r.region, []).append(r)
    assert phases
    for rows in phases.values():
        rows.sort(key=lambda r: r.phase)
        assert [r.phase for r in rows] == list(range(1, len(rows) + 1))
        assert all(b.first_day - a.last_day == dt.timedelta(1) for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("folder", [sf_dir("sf0.01"), odd_dir()])
def test_outlier_explanations(spark, folder):
    assert_same(dose_outlier_explanations(spark, folder), DOSE_OUTLIER_EXPLANATIONS_SQL, folder)
