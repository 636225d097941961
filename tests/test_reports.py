import pytest

from dosewise.plans import reports
from tests.conftest import assert_same, odd_dir, sf_dir

def _nulls_last(v):
    return (v is not None, v if v is not None else 0)


CASES = [
    (reports.zone_avg_males, reports.ZONE_AVG_MALES_SQL, False, None),
    (reports.zone_avg_females, reports.ZONE_AVG_FEMALES_SQL, False, None),
    (reports.top_first_dose, reports.TOP_FIRST_DOSE_SQL, True, None),
    (reports.top_second_dose, reports.TOP_SECOND_DOSE_SQL, True, None),
    (reports.top_dose_pairs, reports.TOP_DOSE_PAIRS_SQL, False, lambda r: _nulls_last(r[1] + r[3])),
    (reports.booster_share, reports.BOOSTER_SHARE_SQL, False, lambda r: _nulls_last(r[1])),
    (reports.supplier_profile, reports.SUPPLIER_PROFILE_SQL, False, lambda r: r[2] + r[3]),
]


@pytest.mark.parametrize("fn,sql,ordered,desc", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_report_matches_expected_sql(spark, fn, sql, ordered, desc, where):
    data = sf_dir(where) if where != "odd" else odd_dir()
    assert_same(fn(spark, data), sql, data, ordered=ordered, descending_by=desc)
