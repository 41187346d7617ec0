"""Member-grain and statement analytics against their reference SQL."""

from __future__ import annotations

import pytest

from loyalty_lens import catalog as Q
from loyalty_lens.plans import member_analytics as M
from loyalty_lens.plans import statement_analytics as S

from sql_checks import assert_matches_sql

CASES = [
    ("member_month_statement", S.MEMBER_MONTH_STATEMENT_SQL),
    ("member_points_balance", S.MEMBER_POINTS_BALANCE_SQL),
    ("points_month_over_month", S.POINTS_MONTH_OVER_MONTH_SQL),
    ("rolling_three_month_flights", S.ROLLING_THREE_MONTH_FLIGHTS_SQL),
    ("top_members_by_points", S.TOP_MEMBERS_BY_POINTS_SQL),
    ("flights_pivot_year_month", S.FLIGHTS_PIVOT_YEAR_MONTH_SQL),
    ("outstanding_points_liability", S.OUTSTANDING_POINTS_LIABILITY_SQL),
    ("activity_anomalies", S.ACTIVITY_ANOMALIES_SQL),
    ("members_by_province", M.MEMBERS_BY_PROVINCE_SQL),
    ("member_grain_clv_summary", M.MEMBER_GRAIN_CLV_SUMMARY_SQL),
    ("cancellation_rate_by_cohort", M.CANCELLATION_RATE_BY_COHORT_SQL),
    ("salary_band_clv", M.SALARY_BAND_CLV_SQL),
    ("enrollment_seasonality", M.ENROLLMENT_SEASONALITY_SQL),
    ("members_without_activity", M.MEMBERS_WITHOUT_ACTIVITY_SQL),
    ("orphan_activity", M.ORPHAN_ACTIVITY_SQL),
    ("flights_per_quarter", M.FLIGHTS_PER_QUARTER_SQL),
    ("activity_concentration", M.ACTIVITY_CONCENTRATION_SQL),
    ("companion_share_by_card", M.COMPANION_SHARE_BY_CARD_SQL),
    ("redemption_value_per_point", M.REDEMPTION_VALUE_PER_POINT_SQL),
    ("enrollment_cohort_retention", M.ENROLLMENT_COHORT_RETENTION_SQL),
    ("redemption_rate_by_province", M.REDEMPTION_RATE_BY_PROVINCE_SQL),
    ("points_rollup_province_year", M.POINTS_ROLLUP_PROVINCE_YEAR_SQL),
    ("clv_decile_activity", M.CLV_DECILE_ACTIVITY_SQL),
    ("distance_per_flight_by_province", M.DISTANCE_PER_FLIGHT_BY_PROVINCE_SQL),
    ("member_engagement_profile", M.MEMBER_ENGAGEMENT_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(Q, name)(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf_medium, name, sql):
    assert_matches_sql(getattr(Q, name)(spark, sf_medium), sql, sf_medium)
