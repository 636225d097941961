"""Estimates and models: stated error bounds against exact answers, and structural laws."""

import datetime as dt

import numpy as np
import pytest

from dosewise.plans import estimates, reports
from dosewise.sources import read_administrations
from tests.conftest import duck, odd_dir, sf_dir

WHERE = ["sf0.01", "odd"]


def _data(where):
    return sf_dir(where) if where != "odd" else odd_dir()


@pytest.mark.parametrize("where", WHERE)
def test_distinct_sites_within_five_percent(spark, where):
    data = _data(where)
    got = dict(estimates.approx_distinct_sites_per_region(spark, data).collect())
    exact = dict(duck(data).execute(estimates.EXACT_DISTINCT_SITES_PER_REGION_SQL).fetchall())
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n


@pytest.mark.parametrize("where", WHERE)
def test_lag_percentiles_within_rank_bound(spark, where):
    data = _data(where)
    got = {r.region: (r.lag_p50, r.lag_p90, r.lag_p99) for r in estimates.approx_lag_percentiles(spark, data).collect()}
    lags = duck(data).execute(
        "SELECT region, list(lag ORDER BY lag) FROM (SELECT DISTINCT record_id, region, "
        "CAST(CAST(received_at AS DATE) - administration_date AS INTEGER) AS lag FROM administrations "
        "WHERE administration_date IS NOT NULL AND region IS NOT NULL) GROUP BY region"
    ).fetchall()
    assert set(got) == {r for r, _ in lags}
    for region, values in lags:
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[region]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("where", WHERE)
def test_heavy_hitters_meet_share_bounds(spark, where):
    data = _data(where)
    got = dict(estimates.approx_heavy_hitter_sites(spark, data).collect())
    exact = dict(duck(data).execute(estimates.EXACT_SITE_SHARES_SQL).fetchall())
    for site, share in exact.items():
        if share >= 0.01:
            assert site in got
        if share < 0.005:
            assert site not in got
    for site, share in got.items():
        assert abs(share - exact[site]) <= 0.001


def test_sample_estimates_are_close_to_exact_means(spark):
    data = sf_dir("sf0.1")
    out = estimates.sampled_zone_averages(spark, data).collect()
    exact = {r.geo_region: (r.avg_males, r.avg_females) for r in reports.zone_averages(read_administrations(spark, data)).collect()}
    assert 0 < len(out) <= 4
    for r in out:
        assert r.sampled_rows > 0
        if r.sampled_rows >= 30:
            assert abs(r.avg_males - exact[r.geo_region][0]) <= 5 * r.stderr_males
            assert abs(r.avg_females - exact[r.geo_region][1]) <= 5 * r.stderr_females


def _records_from(spark, rows):
    """Records with the given (site, region, date, age band, first, second, booster) values, others 0 or fixed."""
    from dosewise.schema import ADMINISTRATION_COLUMNS, ADMINISTRATION_SCHEMA

    out = []
    for i, (site, region, day, band, first, second, booster) in enumerate(rows):
        r = dict.fromkeys(ADMINISTRATION_COLUMNS)
        r.update(record_id=i, site_id=site, station_no=1, administration_date=day, supplier="S", region=region,
                 age_range=band, first_dose=first, second_dose=second, previous_infection=0,
                 additional_booster_dose=booster, second_booster_dose=0,
                 received_at=dt.datetime.combine(day, dt.time(12)), source_file="f")
        out.append(tuple(r[c] for c in ADMINISTRATION_COLUMNS))
    return spark.createDataFrame(out, ADMINISTRATION_SCHEMA)
