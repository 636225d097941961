"""Field rules on hand-made records: overflow-safe sums, exact labels and exact area rows."""

import datetime as dt

from dosewise.plans.quality import quality_flags
from dosewise.schema import ADMINISTRATION_COLUMNS, ADMINISTRATION_SCHEMA


def _record(rid, **values):
    r = dict.fromkeys(ADMINISTRATION_COLUMNS)
    r.update(
        record_id=rid, site_id=1, station_no=1, administration_date=dt.date(2021, 5, 1), supplier="S",
        region="LMB", age_range="30-39", males=1, females=1, first_dose=1, second_dose=1, previous_infection=0,
        additional_booster_dose=0, second_booster_dose=0, ISTAT_regional_code=3, region_name="Lombardia",
        received_at=dt.datetime(2021, 5, 2), source_file="f", remarks=None,
    )
    r.update(values)
    return tuple(r[c] for c in ADMINISTRATION_COLUMNS)


def test_rules(spark):
    # Made-up records, each breaking (or deliberately not breaking) one rule.
    big = 2_000_000_000
    rows = [
        _record(1),
        _record(2, males=big, females=big, first_dose=big, second_dose=big),
        _record(3, males=big, females=big, first_dose=big, second_dose=big - 1),
        _record(4, age_range=" 30-39"),
        _record(5, region_name="lombardia"),
        _record(6, remarks="free text"),
        _record(7, supplier=None),
        _record(8, first_dose=-1, second_dose=3),
        _record(9, region_name=None),
    ]
    areas = spark.createDataFrame(
        [("LMB", "Lombardia", 3, "ITC", "ITC4")],
        "region string, region_name string, ISTAT_regional_code int, nuts1_code string, nuts2_code string",
    )
    flags = {r.record_id: r for r in quality_flags(spark.createDataFrame(rows, ADMINISTRATION_SCHEMA), areas).collect()}
    assert not flags[1].failed and not flags[2].failed and not flags[6].failed
    assert flags[3].sex_dose_mismatch and not flags[3].negative_count
    assert flags[4].unknown_age_band
    assert flags[5].area_mismatch
    assert flags[7].missing_field and not flags[7].area_mismatch
    assert flags[8].negative_count and not flags[8].sex_dose_mismatch
    assert flags[9].missing_field and not flags[9].area_mismatch
