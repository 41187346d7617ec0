"""Random small tables: the pre-aggregated analyses equal a brute-force left join in Python."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loyalty_lens.model import RawTables, clean
from loyalty_lens.plans import analyses as A
from loyalty_lens.schemas import ACTIVITY_COLUMNS, CALENDAR_COLUMNS, RAW_MEMBER_COLUMNS, ddl

T0 = dt.datetime(2019, 1, 15, 12, 0, 0)
NAN = float("nan")

# Made-up member lines and activity rows: few keys so that repeats and misses are common.
member_st = st.tuples(
    st.integers(1, 6),
    st.sampled_from(["Female", "Male", None]),
    st.sampled_from([None, 0.0, 10.5, -3.0, 100.0, NAN]),
)
activity_st = st.tuples(
    st.sampled_from([1, 2, 3, 7, None]),
    st.sampled_from([2017, 2018, None]),
    st.sampled_from([1, 2, 13, None]),
    st.sampled_from([None, 1.0, 2.5, 0.0, NAN]),
)


def _member_row(key, gender, clv):
    values = {c: None for c, _ in RAW_MEMBER_COLUMNS}
    values.update(loyalty_number=key, gender=gender, province=gender, customer_lifetime_value=clv, extracted_at=T0)
    return tuple(values[c] for c, _ in RAW_MEMBER_COLUMNS)


def _activity_row(key, year, month, points):
    return (key, year, month, 1, 0, 1, 1.0, points, points, 0.0, T0, "landing/a.csv")


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present) if present else None


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _by_key(rows, n_values):
    return {r[0]: tuple(r[1 : 1 + n_values]) for r in rows}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(members=st.lists(member_st, min_size=1, max_size=8), activity=st.lists(activity_st, max_size=12))
def test_pre_aggregated_analyses_equal_the_row_join(spark, members, activity):
    raw = RawTables(
        members=spark.createDataFrame([_member_row(*m) for m in members], ddl(RAW_MEMBER_COLUMNS)),
        activity=spark.createDataFrame([_activity_row(*a) for a in activity], ddl(ACTIVITY_COLUMNS)),
        calendar=spark.createDataFrame([], ", ".join(f"{c} string" for c in CALENDAR_COLUMNS)),
    )
    data = clean(raw)

    joined = []
    for key, gender, clv in members:
        value = 0.0 if clv is None else clv
        matches = [a for a in activity if a[0] is not None and a[0] == key]
        if not matches:
            joined.append((key, gender, value, None, None, None))
        for _, year, month, points in matches:
            joined.append((key, gender, value, year, month, points))

    expected_mean = {}
    expected_count = {}
    for _, gender, value, *_rest in joined:
        expected_mean.setdefault(gender, []).append(value)
        expected_count[gender] = expected_count.get(gender, 0) + 1
    got_mean = _by_key(A.avg_clv_by_gender(data).collect(), 1)
    assert set(got_mean) == set(expected_mean)
    for g, values in expected_mean.items():
        assert _same(got_mean[g][0], sum(values) / len(values))
    got_count = _by_key(A.customer_distribution_by_province(data).collect(), 1)
    assert {g: c[0] for g, c in got_count.items()} == expected_count

    expected_points = {}
    for key, _, _, _, _, points in joined:
        expected_points.setdefault(key, []).append(points)
    got_points = _by_key(A.points_redeemed_vs_accumulated(data).collect(), 2)
    assert set(got_points) == set(expected_points)
    for key, values in expected_points.items():
        assert _same(got_points[key][0], _sum(values)) and _same(got_points[key][1], _sum(values))

    expected_months = {}
    for _, _, _, year, month, points in joined:
        expected_months.setdefault((year, month), []).append(points)
    got_months = {(r[0], r[1]): r[2] for r in A.points_over_time(data).collect()}
    assert set(got_months) == set(expected_months)
    for period, values in expected_months.items():
        assert _same(got_months[period], _sum(values))
