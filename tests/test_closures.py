"""The nearest open site of every closed one, against all pairs of sites."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from dosewise.plans.closures import (
    CLOSED_SITE_ALTERNATIVES_SQL,
    closed_site_alternatives,
    closed_site_alternatives_of,
)
from tests.conftest import assert_same, odd_dir, sf_dir


@pytest.mark.parametrize("folder", [sf_dir("sf0.1"), odd_dir()])
def test_alternatives_equal_all_pairs(spark, folder):
    assert_same(closed_site_alternatives(spark, folder), CLOSED_SITE_ALTERNATIVES_SQL, folder)


def test_crowded_and_remote_positions(spark, tmp_path):
    # made-up sites: many in one town and at one position, some across the date line, some far from all others
    rng = np.random.default_rng(5)
    n = 300
    lat = np.concatenate([rng.normal(45, 0.02, 150), np.full(60, 45.0), rng.uniform(-89, 89, 90)])
    lon = np.concatenate([rng.normal(9, 0.02, 150), np.full(60, 9.0), np.where(rng.random(90) < 0.5, 179.9, -179.9)])
    opened = [dt.date(2021, 1, 1) + dt.timedelta(int(d)) for d in rng.integers(0, 300, n)]
    closed = [o + dt.timedelta(int(d)) if d < 200 else None for o, d in zip(opened, rng.integers(0, 300, n))]
    sites = pd.DataFrame({"site_id": rng.permutation(n), "latitude": lat, "longitude": lon})
    sites["opened_on"], sites["closed_on"] = opened, closed
    sites.loc[::40, "latitude"] = None
    sites.to_parquet(tmp_path / "sites.parquet")
    table = spark.read.parquet(str(tmp_path / "sites.parquet"))
    assert_same(closed_site_alternatives_of(table, crowd=8), CLOSED_SITE_ALTERNATIVES_SQL, str(tmp_path))
    assert closed_site_alternatives_of(table.limit(0)).isEmpty()
