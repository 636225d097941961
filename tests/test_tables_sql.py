"""Each table query against its expected-result SQL, on sf0.01 and on the odd tables."""

import pytest

from dosewise.jobs import cleaning, files_to_reports, history, public_dataset
from dosewise.plans import daily, nowcast, profiles, quality, spellings, supply
from tests.conftest import assert_same, odd_dir, sf_dir

CASES = [
    (profiles.region_zone_lookup, profiles.REGION_ZONE_LOOKUP_SQL),
    (profiles.multi_supplier_regions, profiles.MULTI_SUPPLIER_REGIONS_SQL),
    (profiles.rows_per_supplier_code, profiles.ROWS_PER_SUPPLIER_CODE_SQL),
    (profiles.adult_totals_all_bands, profiles.ADULT_TOTALS_ALL_BANDS_SQL),
    (profiles.infected_booster_rate_by_zone, profiles.INFECTED_BOOSTER_RATE_BY_ZONE_SQL),
    (profiles.suppliers_by_region, profiles.SUPPLIERS_BY_REGION_SQL),
    (profiles.most_frequent_age_band_per_region, profiles.MOST_FREQUENT_AGE_BAND_PER_REGION_SQL),
    (profiles.zone_avg_all_bands, profiles.ZONE_AVG_ALL_BANDS_SQL),
    (profiles.top_k_second_booster, profiles.TOP_K_SECOND_BOOSTER_SQL),
    (profiles.supplier_active_periods, profiles.SUPPLIER_ACTIVE_PERIODS_SQL),
    (profiles.supplier_name_variants, profiles.SUPPLIER_NAME_VARIANTS_SQL),
    (quality.failing_record_flags, quality.RECORD_QUALITY_FLAGS_SQL),
    (cleaning.record_quality_flags, quality.RECORD_QUALITY_FLAGS_SQL),
    (quality.null_profile_by_column, quality.NULL_PROFILE_BY_COLUMN_SQL),
    (quality.negative_correction_totals, quality.NEGATIVE_CORRECTION_TOTALS_SQL),
    (quality.reporting_lag_by_region, quality.REPORTING_LAG_BY_REGION_SQL),
    (quality.site_days_outside_service, quality.SITE_DAYS_OUTSIDE_SERVICE_SQL),
    (quality.site_region_mismatch, quality.SITE_REGION_MISMATCH_SQL),
    (quality.region_name_code_conflicts, quality.REGION_NAME_CODE_CONFLICTS_SQL),
    (quality.redelivered_row_dedup, quality.REDELIVERED_ROW_DEDUP_SQL),
    (quality.latest_versions, quality.LATEST_RECORD_UPSERT_SQL),
    (cleaning.latest_record_upsert, quality.LATEST_RECORD_UPSERT_SQL),
    (daily.daily_region_doses, daily.DAILY_REGION_DOSES_SQL),
    (daily.cumulative_region_doses, daily.CUMULATIVE_REGION_DOSES_SQL),
    (daily.daily_change_per_region, daily.DAILY_CHANGE_PER_REGION_SQL),
    (daily.rolling_7day_average_by_region, daily.ROLLING_7DAY_AVERAGE_BY_REGION_SQL),
    (daily.top_days_per_region, daily.TOP_DAYS_PER_REGION_SQL),
    (daily.daily_total_anomalies, daily.DAILY_TOTAL_ANOMALIES_SQL),
    (daily.weekly_supplier_doses, daily.WEEKLY_SUPPLIER_DOSES_SQL),
    (daily.supplier_share_by_region, daily.SUPPLIER_SHARE_BY_REGION_SQL),
    (daily.age_band_pivot_by_region, daily.AGE_BAND_PIVOT_BY_REGION_SQL),
    (daily.region_age_rollup, daily.REGION_AGE_ROLLUP_SQL),
    (daily.dose_kind_mix_by_month, daily.DOSE_KIND_MIX_BY_MONTH_SQL),
    (daily.booster_uptake_by_age, daily.BOOSTER_UPTAKE_BY_AGE_SQL),
    (supply.coverage_by_region_age, supply.COVERAGE_BY_REGION_AGE_SQL),
    (supply.monthly_doses_per_100k, supply.MONTHLY_DOSES_PER_100K_SQL),
    (supply.stock_on_hand_by_region, supply.STOCK_ON_HAND_BY_REGION_SQL),
    (supply.delivered_vs_administered, supply.DELIVERED_VS_ADMINISTERED_SQL),
    (supply.site_activity_ranking, supply.SITE_ACTIVITY_RANKING_SQL),
    (supply.second_dose_completion_by_region, supply.SECOND_DOSE_COMPLETION_BY_REGION_SQL),
    (supply.site_daily_peaks, supply.SITE_DAILY_PEAKS_SQL),
    (supply.delivery_lot_usage, supply.DELIVERY_LOT_USAGE_SQL),
    (supply.delivery_to_administration_lag, supply.DELIVERY_TO_ADMINISTRATION_LAG_SQL),
    (profiles.supplier_zone_booster_share, profiles.SUPPLIER_ZONE_BOOSTER_SHARE_SQL),
    (spellings.supplier_spelling_cleanup_impact, spellings.SUPPLIER_SPELLING_CLEANUP_IMPACT_SQL),
    (nowcast.late_report_nowcast, nowcast.LATE_REPORT_NOWCAST_SQL),
    (nowcast.nowcast_backtest, nowcast.NOWCAST_BACKTEST_SQL),
    (history.record_version_history, history.RECORD_VERSION_HISTORY_SQL),
    (public_dataset.public_daily_dataset_export, public_dataset.PUBLIC_DAILY_DATASET_EXPORT_SQL),
    (files_to_reports.export_files_to_reports_job, files_to_reports.EXPORT_FILES_TO_REPORTS_JOB_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_query_matches_expected_sql(spark, fn, sql, where):
    data = sf_dir(where) if where != "odd" else odd_dir()
    ordered = fn is profiles.top_k_second_booster
    assert_same(fn(spark, data), sql, data, ordered=ordered)
