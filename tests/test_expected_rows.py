"""Member and statement queries on small tables, with every result row worked out by hand.

All members and flights here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from loyalty_lens import catalog as Q
from loyalty_lens.schemas import ACTIVITY_COLUMNS, CALENDAR_COLUMNS, RAW_MEMBER_COLUMNS, ddl

NAN = math.nan
NEW, OLD = dt.datetime(2019, 1, 1), dt.datetime(2018, 12, 1)

# Member 1 moved from Ontario to Quebec; member 4 never flew.
MEMBERS = [
    {"loyalty_number": 1, "extracted_at": OLD, "province": "Ontario", "loyalty_card": "Star", "enrollment_year": "2016", "salary": "10", "customer_lifetime_value": 9.0},
    {"loyalty_number": 1, "extracted_at": NEW, "province": "Quebec", "loyalty_card": "Nova", "enrollment_year": "2016", "salary": "59999", "enrollment_month": 3, "enrollment_type": "Standard", "customer_lifetime_value": 100.0},
    {"loyalty_number": 2, "extracted_at": NEW, "province": "Quebec", "loyalty_card": "Nova", "enrollment_year": "2016", "salary": "-4000", "enrollment_month": 3, "enrollment_type": "Standard", "customer_lifetime_value": 300.0, "cancellation_year": 2018},
    {"loyalty_number": 3, "extracted_at": NEW, "loyalty_card": "Star", "enrollment_year": "2017.0", "salary": "40000", "enrollment_month": 4, "enrollment_type": "Standard"},
    {"loyalty_number": 4, "extracted_at": NEW, "province": "quebec", "customer_lifetime_value": 50.0},
]


def flown(number, year, month, booked, companions, distance, earned, redeemed, cost, loaded=(2018, 5, 1), file="landing/a.csv"):
    return {
        "loyalty_number": number, "year": year, "month": month, "flights_booked": booked, "flights_with_companions": companions,
        "total_flights": booked + companions, "distance": distance, "points_accumulated": earned, "points_redeemed": redeemed,
        "dollar_cost_points_redeemed": cost, "loaded_at": dt.datetime(*loaded), "source_file": file,
    }


ACTIVITY = [
    # Delivered twice, so it counts once; the next row is another one of the same month.
    flown(1, 2017, 12, 1, 1, 200.0, 20.0, 0.0, None),
    flown(1, 2017, 12, 1, 1, 200.0, 20.0, 0.0, None),
    flown(1, 2017, 12, 1, 0, 100.0, 10.0, None, None),
    # Restated twice: only the later restatement counts.
    flown(1, 2018, 1, 9, 0, 900.0, 90.0, 0.0, 0.0),
    flown(1, 2018, 1, 4, 0, 400.0, 40.0, None, None, (2018, 6, 1), "landing/restated/b.csv"),
    flown(1, 2018, 1, 5, 0, 500.0, 50.0, 70.0, 7.0, (2018, 7, 1), "landing/restated/c.csv"),
    flown(2, 2018, 1, 0, 0, 0.0, NAN, 5.0, 1.0),
    flown(2, 2018, 3, 4, 2, 900.0, 60.0, 0.0, 0.0),
    flown(3, 2017, 12, 0, 0, 0.0, 0.0, 0.0, 0.0),
    # No member line, no number, no such month.
    flown(9, 2018, 3, 7, 0, 70.0, 200.0, 10.0, 2.0),
    flown(None, 2018, 3, 100, 0, 1.0, 1000.0, 0.0, 0.0),
    flown(2, 2018, 13, 1000, 0, 1.0, 1000.0, 0.0, 0.0),
]

# The calendar knows January and March 2018 only.
CALENDAR = [("2018-01-09", "2018-01-01", "2018-01-01", "2018-01-01"), ("2018-03-05", "2018-01-01", "2018-01-01", "2018-03-01")]

# All rows of each query, in any order.
EXPECTED = {
    "member_month_statement": [
        (1, 2017, 12, 2, 3, 300.0, 30.0, 0.0, None, dt.datetime(2018, 5, 1)),
        (1, 2018, 1, 1, 5, 500.0, 50.0, 70.0, 7.0, dt.datetime(2018, 7, 1)),
        (2, 2018, 1, 1, 0, 0.0, NAN, 5.0, 1.0, dt.datetime(2018, 5, 1)),
        (2, 2018, 3, 1, 6, 900.0, 60.0, 0.0, 0.0, dt.datetime(2018, 5, 1)),
        (3, 2017, 12, 1, 0, 0.0, 0.0, 0.0, 0.0, dt.datetime(2018, 5, 1)),
        (9, 2018, 3, 1, 7, 70.0, 200.0, 10.0, 2.0, dt.datetime(2018, 5, 1)),
    ],
    "member_points_balance": [
        (1, 2017, 12, 30.0, 0.0, 30.0), (1, 2018, 1, 50.0, 70.0, 10.0), (2, 2018, 1, 0.0, 5.0, -5.0),
        (2, 2018, 3, 60.0, 0.0, 55.0), (3, 2017, 12, 0.0, 0.0, 0.0), (9, 2018, 3, 200.0, 10.0, 190.0),
    ],
    "points_month_over_month": [(2017, 12, 30.0, None, None, None), (2018, 1, 50.0, 30.0, 20.0, 20 / 30), (2018, 3, 260.0, None, None, None)],
    "rolling_three_month_flights": [(1, 2017, 12, 3, 3), (1, 2018, 1, 5, 8), (2, 2018, 1, 0, 0), (2, 2018, 3, 6, 6), (3, 2017, 12, 0, 0), (9, 2018, 3, 7, 7)],
    "top_members_by_points": [(2017, 1, 1, 30.0), (2017, 2, 3, 0.0), (2018, 1, 9, 200.0), (2018, 2, 2, 60.0), (2018, 3, 1, 50.0)],
    "flights_pivot_year_month": [(2017, *[None] * 11, 3, 3), (2018, 5, None, 13, *[None] * 9, 18)],
    "outstanding_points_liability": [(2017, 12, 30.0, 0.0, 30.0), (2018, 1, 50.0, 75.0, 5.0), (2018, 3, 260.0, 10.0, 255.0)],
    "members_by_province": [("Quebec", 2), ("quebec", 1), (None, 1)],
    "cancellation_rate_by_cohort": [(2016, "Nova", 2, 1, 0.5), (2017, "Star", 1, 0, 0.0)],
    "salary_band_clv": [(-20000.0, 1, -4000.0, 300.0), (40000.0, 2, 49999.5, 50.0)],
    "members_without_activity": [(4, "quebec", None, None)],
    "orphan_activity": [(9, 1, 7, 200.0, dt.datetime(2018, 5, 1), dt.datetime(2018, 5, 1))],
    "enrollment_cohort_retention": [(c, y, m, n, a, a / n) for c, n, a in ((2016, 2, 1), (2017, 1, 0)) for y, m in ((2017, 12), (2018, 1), (2018, 3))],
    "redemption_rate_by_province": [("Quebec", 140.0, 75.0, 8.0, 75 / 140, 2), (None, 0.0, 0.0, 0.0, None, 0)],
    "distance_per_flight_by_province": [("Quebec", 14, 1700.0, 1700 / 14), (None, 0, 0.0, None)],
    "member_engagement_profile": [
        (1, 2, 8, 80.0, 2018, 1, 2), (2, 1, 6, 60.0, 2018, 3, 0), (3, 0, 0, 0.0, None, None, None), (4, 0, 0, 0.0, None, None, None),
    ],
    "companion_share_by_card": [("Nova", 24, 3, 3 / 27), ("Star", 0, 0, None)],
    "points_rollup_province_year": [
        ("province_year", "Quebec", 2017, 30.0), ("province_year", "Quebec", 2018, 110.0), ("province_year", None, 2017, 0.0),
        ("province", "Quebec", None, 140.0), ("province", None, None, 0.0), ("year", None, 2017, 30.0), ("year", None, 2018, 110.0), ("total", None, None, 140.0),
    ],
    "clv_decile_activity": [(1, 1, 0.0, 0.0, 0.0), (2, 1, 50.0, 50.0, 0.0), (3, 1, 100.0, 100.0, 8.0), (4, 1, 300.0, 300.0, 6.0)],
    "enrollment_seasonality": [(3, "Standard", 2, 2 / 3), (4, "Standard", 1, 1 / 3), (None, None, 1, 1.0)],
    # Every delivered row counts here, also repeated, restated and impossible ones.
    "activity_concentration": [
        (1, 1, 6, 23, 6 / 11, 23 / 1036), (2, 2, 3, 1006, 3 / 11, 1006 / 1036), (3, 3, 1, 0, 1 / 11, 0.0), (4, 9, 1, 7, 1 / 11, 7 / 1036),
    ],
    "flights_per_quarter": [(dt.date(2018, 1, 1), 131, 2771.0, 7)],
    "member_grain_clv_summary": [
        *[(dimension, None, 4, 112.5) for dimension in ("gender", "education", "marital_status")],
        ("loyalty_card", "Nova", 2, 200.0), ("loyalty_card", "Star", 1, 0.0), ("loyalty_card", None, 1, 50.0),
        ("enrollment_year", "2016", 2, 200.0), ("enrollment_year", "2017", 1, 0.0), ("enrollment_year", None, 1, 50.0),
    ],
    "redemption_value_per_point": [(2018, 1, 2, 75.0, 8.0, 8 / 75), (2018, 3, 1, 10.0, 2.0, 0.2)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "loyalty_history": (ddl(RAW_MEMBER_COLUMNS), [tuple(m.get(c) for c, _ in RAW_MEMBER_COLUMNS) for m in MEMBERS]),
        "flight_activity": (ddl(ACTIVITY_COLUMNS), [tuple(a.get(c) for c, _ in ACTIVITY_COLUMNS) for a in ACTIVITY]),
        "calendar_days": (", ".join(f"{c} string" for c in CALENDAR_COLUMNS), CALENDAR),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def comparable(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_worked_out_by_hand(spark, folder, name):
    found = [comparable(r) for r in getattr(Q, name)(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(map(comparable, EXPECTED[name]), key=repr)
