"""Hand-sized edge cases: repeated rows, missing values, members without activity,
activity without a member, and the degenerate input with no lifetime values."""

from __future__ import annotations

import datetime as dt

import pytest

from loyalty_lens.model import LoyaltyData, RawTables, clean
from loyalty_lens.plans import analyses as A
from loyalty_lens.plans import chart_data as C
from loyalty_lens.schemas import ACTIVITY_COLUMNS, CALENDAR_COLUMNS, RAW_MEMBER_COLUMNS, ddl

T0 = dt.datetime(2019, 1, 15, 12, 0, 0)


def _member(n, province, gender, education, salary, marital, clv, year, month, cyear=None, cmonth=None):
    values = {
        "loyalty_number": n, "country": "Canada", "province": province, "city": "Town", "postal_code": "A1A 1A1",
        "gender": gender, "education": education, "salary": salary, "marital_status": marital,
        "loyalty_card": "Base", "customer_lifetime_value": clv, "enrollment_type": "Standard",
        "enrollment_year": year, "enrollment_month": month, "cancellation_year": cyear,
        "cancellation_month": cmonth, "extracted_at": T0,
    }
    return tuple(values[c] for c, _ in RAW_MEMBER_COLUMNS)


def _activity(n, year, month, flights, distance, earned, redeemed, cost):
    loaded = dt.datetime(2019, 1, 2, 3, 0, 0)
    return (n, year, month, flights, 0, flights, distance, earned, redeemed, cost, loaded, "landing/a.csv")


MEMBERS = [
    _member(1, "North", "Female", "Bachelor", "50000", "Married", 100.0, "2016", 2),
    _member(2, "North", "Female", "Master", None, "Single", 500.0, "2016", 7, 2018, 3),
    _member(3, "South", "Male", "Bachelor", "80000", "Married", None, "2017", 1),
    _member(4, "West", "Male", "College", "-2000", "Divorced", 300.0, None, None),
    _member(5, None, None, "College", "60000", "Single", -40.0, "2017.0", None),
]
ACTIVITY = [
    _activity(1, 2017, 1, 2, 1000.0, 100.0, 0.0, 0.0),
    _activity(1, 2017, 1, 2, 1000.0, 100.0, 0.0, 0.0),
    _activity(1, 2018, 2, 4, 3000.0, 300.5, 50.0, 9.0),
    _activity(2, 2017, 1, 1, 400.0, 40.0, None, None),
    _activity(3, 2018, 2, 3, 1500.0, 150.0, 100.0, 18.0),
    _activity(5, 2018, 12, 0, 0.0, 0.0, 0.0, 0.0),
    _activity(9, 2017, 1, 7, 7000.0, 700.0, 70.0, 13.0),
]
CALENDAR = [
    ("2016-02-29", "2016-01-01", "2016-01-01", "2016-02-01"),
    ("2017-02-30", "2017-01-01", "2017-01-01", "2017-02-01"),
    ("2018-5-7", "2018-01-01", "2018-04-01", None),
]


@pytest.fixture(scope="module")
def data(spark) -> LoyaltyData:
    raw = RawTables(
        members=spark.createDataFrame(MEMBERS, ddl(RAW_MEMBER_COLUMNS)),
        activity=spark.createDataFrame(ACTIVITY, ddl(ACTIVITY_COLUMNS)),
        calendar=spark.createDataFrame(CALENDAR, ", ".join(f"{c} string" for c in CALENDAR_COLUMNS)),
    )
    return clean(raw)


@pytest.fixture(scope="module")
def degenerate(spark) -> LoyaltyData:
    blank = [m[:10] + (None,) + m[11:12] + (None,) + m[13:] for m in MEMBERS]
    raw = RawTables(
        members=spark.createDataFrame(blank, ddl(RAW_MEMBER_COLUMNS)),
        activity=spark.createDataFrame(ACTIVITY, ddl(ACTIVITY_COLUMNS)),
        calendar=spark.createDataFrame(CALENDAR, ", ".join(f"{c} string" for c in CALENDAR_COLUMNS)),
    )
    return clean(raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_calendar_parsing(data):
    assert [r[0] for r in rows(data.calendar)] == [dt.date(2016, 2, 29), None, None]


def test_member_cleaning(data):
    by_key = {r["loyalty_number"]: r for r in data.members.collect()}
    assert by_key[5]["enrollment_year"] == 2017 and by_key[5]["enrollment_month"] is None
    assert by_key[3]["customer_lifetime_value"] == 0.0
    assert by_key[4]["salary"] == -2000.0 and by_key[2]["salary"] is None


def test_join_keeps_members_and_drops_orphans(data):
    joined = rows(A.joined(data))
    assert len(joined) == 7
    assert all(r[0] != 9 for r in joined)
    padded = [r for r in joined if r[0] == 4]
    assert len(padded) == 1 and padded[0][17] is None


@pytest.mark.parametrize("materialize,ansi", [(False, "true"), (True, "true"), (False, "false")])
def test_analyses(spark, data, materialize, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        _check_analyses(data, materialize)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def _check_analyses(data, materialize):
    d = LoyaltyData(data.members, data.activity, data.calendar, A.joined(data)) if materialize else data
    assert sorted(rows(A.avg_clv_by_gender(d)), key=str) == sorted(
        [("Female", 200.0), ("Male", 150.0), (None, -40.0)], key=str
    )
    assert rows(A.avg_clv_by_education(d)) == [("Master", 500.0), ("College", 130.0), ("Bachelor", 75.0)]
    assert rows(A.avg_clv_over_years(d)) == [(2016, 200.0), (2017, -20.0)]
    assert sorted(rows(A.salary_vs_clv(d))) == sorted([(50000.0, 100.0)] * 3 + [(-2000.0, 300.0)])
    assert sorted(rows(A.avg_clv_by_marital_status(d))) == [("Divorced", 300.0), ("Married", 75.0), ("Single", 230.0)]
    assert rows(A.points_over_time(d)) == [
        (None, None, None, None),
        (2017, 1, 240.0, 0.0),
        (2018, 2, 450.5, 150.0),
        (2018, 12, 0.0, 0.0),
    ]
    assert rows(A.customer_distribution_by_province(d)) == [("North", 4), ("South", 1), ("West", 1), (None, 1)]
    assert rows(A.total_flights_per_year(d)) == [(None, None), (2017, 5), (2018, 7)]
    assert sorted(rows(A.points_redeemed_vs_accumulated(d))) == [
        (1, 500.5, 50.0),
        (2, 40.0, None),
        (3, 150.0, 100.0),
        (4, None, None),
        (5, 0.0, 0.0),
    ]
    assert len(rows(A.complete_measure_rows(d))) == 5


def test_member_grain(data):
    assert ("Female", 300.0) in rows(A.avg_clv_by_gender(data, grain="member"))
    assert ("Bachelor", 50.0) in rows(A.avg_clv_by_education(data, grain="member"))
    assert rows(A.avg_clv_over_years(data, grain="member"))[0] == (2016, 300.0)
    assert rows(A.salary_vs_clv(data, grain="member")) == [(50000.0, 100.0)] or sorted(
        rows(A.salary_vs_clv(data, grain="member"))
    ) == sorted([(50000.0, 100.0), (-2000.0, 300.0)])
    assert ("North", 2) in rows(A.customer_distribution_by_province(data, grain="member"))


def test_correlation_properties(data):
    matrix = {r[0]: r[1:] for r in rows(A.correlation_matrix(data))}
    names = list(matrix)
    for i, n in enumerate(names):
        assert matrix[n][i] == 1.0
        for j, m in enumerate(names):
            assert matrix[n][j] == matrix[m][i]
    assert matrix["points_redeemed"][names.index("dollar_cost_points_redeemed")] == pytest.approx(1.0)


def test_degenerate_input(degenerate):
    assert all(v == 0.0 for _, v in rows(A.avg_clv_by_gender(degenerate)))
    assert all(v == 0.0 for _, v in rows(A.avg_clv_by_education(degenerate)))
    assert all(v == 0.0 for _, v in rows(A.avg_clv_by_marital_status(degenerate)))
    assert rows(A.avg_clv_over_years(degenerate)) == []
    assert rows(A.salary_vs_clv(degenerate)) == []
    matrix = {r[0]: r[1:] for r in rows(A.correlation_matrix(degenerate))}
    assert all(v is None for v in matrix["customer_lifetime_value"])
    assert all(row[1] is None for row in matrix.values())


def test_heatmap_labels(spark):
    matrix = spark.createDataFrame(
        [("a", 1.0, -0.004), ("b", -0.004, 0.915)], "variable string, a double, b double"
    )
    cells = {(r[0], r[1]): r[3] for r in C.heatmap_cells(matrix, ["a", "b"]).collect()}
    assert cells[("a", "a")] == "1.00"
    assert cells[("a", "b")] == "-0.00"
    assert cells[("b", "b")] == "0.92"
