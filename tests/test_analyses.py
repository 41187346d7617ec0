"""The ten analyses against their reference SQL, and their orderings."""

from __future__ import annotations

import pytest

from loyalty_lens import load_data
from loyalty_lens.plans import analyses as A

from sql_checks import assert_matches_sql

CASES = [
    ("avg_clv_by_gender", A.AVG_CLV_BY_GENDER_SQL, False),
    ("avg_clv_by_education", A.AVG_CLV_BY_EDUCATION_SQL, True),
    ("avg_clv_over_years", A.AVG_CLV_OVER_YEARS_SQL, True),
    ("salary_vs_clv", A.SALARY_VS_CLV_SQL, False),
    ("avg_clv_by_marital_status", A.AVG_CLV_BY_MARITAL_STATUS_SQL, False),
    ("points_over_time", A.POINTS_OVER_TIME_SQL, True),
    ("customer_distribution_by_province", A.CUSTOMER_DISTRIBUTION_BY_PROVINCE_SQL, True),
    ("total_flights_per_year", A.TOTAL_FLIGHTS_PER_YEAR_SQL, True),
    ("points_redeemed_vs_accumulated", A.POINTS_REDEEMED_VS_ACCUMULATED_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_analysis_matches_reference(spark, sf_medium, name, sql, ordered):
    data = load_data(spark, sf_medium)
    assert_matches_sql(A.run_analysis(data, name), sql, sf_medium, ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_analysis_on_odd_rows(spark, odd_dir, name, sql, ordered):
    data = load_data(spark, odd_dir)
    assert_matches_sql(A.run_analysis(data, name), sql, odd_dir, ordered)


def test_materialized_join_gives_same_results(spark, sf_small):
    data = load_data(spark, sf_small)
    materialized = data.__class__(data.members, data.activity, data.calendar, A.joined(data))
    for name, sql, ordered in CASES:
        assert_matches_sql(A.run_analysis(materialized, name), sql, sf_small, ordered)


def test_member_activity_matches_left_join(spark, odd_dir):
    data = load_data(spark, odd_dir)
    assert_matches_sql(A.joined(data), A.MEMBER_ACTIVITY_SQL, odd_dir)


def test_complete_measure_rows(spark, odd_dir):
    data = load_data(spark, odd_dir)
    assert_matches_sql(A.complete_measure_rows(data), A.COMPLETE_MEASURE_ROWS_SQL, odd_dir)
