"""Lifecycle queries on small tables whose results are worked out by hand or by a plain loop."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from loyalty_lens.operators.cleaning import clean_activity, clean_members
from loyalty_lens.operators.settlement import member_month_statement
from loyalty_lens.plans import lifecycle_analytics as L
from loyalty_lens.schemas import ACTIVITY_COLUMNS, RAW_MEMBER_COLUMNS, ddl

EXTRACT = dt.datetime(2018, 12, 31, 12)


def members_of(spark, *members: dict):
    rows = [tuple(({"extracted_at": EXTRACT} | m).get(c) for c, _ in RAW_MEMBER_COLUMNS) for m in members]
    return clean_members(spark.createDataFrame(rows, ddl(RAW_MEMBER_COLUMNS)))


def activity_of(spark, *rows: dict):
    usual = {"loaded_at": dt.datetime(2018, 12, 2), "source_file": "landing/a.csv"}
    return clean_activity(spark.createDataFrame([tuple((usual | r).get(c) for c, _ in ACTIVITY_COLUMNS) for r in rows], ddl(ACTIVITY_COLUMNS)))


def month(n, year, month, earned=0.0, redeemed=0.0, **more):
    return {"loyalty_number": n, "year": year, "month": month, "points_accumulated": earned, "points_redeemed": redeemed} | more


def test_redemptions_use_the_oldest_points_first(spark):
    rng = random.Random(5)
    odd = [None, math.nan, -5.0]
    rows = [month(n, 2017, m, *(rng.choice([0.0, *odd, float(rng.randint(1, 40))]) for _ in range(2))) for n in range(30) for m in range(1, 13) if rng.random() < 0.8]
    members = members_of(spark, *[{"loyalty_number": n, "enrollment_year": "unknown" if n == 29 else str(2015 + n % 2)} for n in range(30)])

    earned, matched, left = defaultdict(float), defaultdict(float), defaultdict(dict)
    for r in sorted(rows, key=lambda r: r["month"]):
        if r["loyalty_number"] == 29:
            continue
        cohort, stock = 2015 + r["loyalty_number"] % 2, left[r["loyalty_number"]]
        plus, minus = (v if v is not None and v > 0 else 0.0 for v in (r["points_accumulated"], r["points_redeemed"]))
        earned[cohort] += plus
        stock[r["month"]] = plus
        for m in sorted(stock):
            used = min(stock[m], minus)
            stock[m] -= used
            minus -= used
            matched[cohort, r["month"] - m] += used
    expected = {(c, age): sum(matched[c, a] for a in range(age + 1)) for c in earned for age in range(12)}

    result = L.redemption_cohort_curves(members, member_month_statement(activity_of(spark, *rows))).collect()
    assert {(r.enrollment_year, r.months_since_earning): r.points_redeemed for r in result} == pytest.approx(expected)
    assert all(r.redeemed_share == pytest.approx(r.points_redeemed / earned[r.enrollment_year]) for r in result)


def test_revisions_replace_points_from_their_load_month(spark):
    first = month(1, 2017, 1, 100.0, loaded_at=dt.datetime(2017, 2, 1))
    rows = [
        first, first,
        month(1, 2017, 1, 20.0, loaded_at=dt.datetime(2017, 3, 31, 23, 59)),
        month(1, 2017, 1, 60.0, loaded_at=dt.datetime(2017, 4, 1), source_file="landing/restated/b.csv"),
        month(2, 2017, 1, None, loaded_at=dt.datetime(2017, 4, 2)),
        month(None, 2017, 1, 9.0, loaded_at=dt.datetime(2017, 6, 1)),
    ]
    result = L.points_revision_triangle(activity_of(spark, *rows)).orderBy("known_month").collect()
    assert [(r.known_month.month, r.accounts, r.points, r.share_of_latest) for r in result] == [
        (2, 1, 100.0, 100 / 60), (3, 1, 120.0, 2.0), (4, 2, 60.0, 1.0), (6, 2, 60.0, 1.0),
    ]


def test_survival_counts_current_members_until_their_extract(spark):
    def member(n, year, month, left=(None, None)):
        return {"loyalty_number": n, "loyalty_card": "Plus", "enrollment_year": year, "enrollment_month": month, "cancellation_year": left[0], "cancellation_month": left[1]}

    members = members_of(
        spark, member(1, "2018", 1, (2018, 3)), member(2, "2018", 9), member(3, "2018", 1, (2018, 6)), member(4, "2018", 12),
        member(5, "2018", 13), member(6, "2018", 5, (2018, 1)), member(7, None, 1), member(8, "2018", 1, (2018, None)),
    )
    assert [tuple(r) for r in L.membership_survival_curve(members).orderBy("tenure_months").collect()] == [("Plus", 2, 3, 1, pytest.approx(2 / 3)), ("Plus", 5, 1, 1, 0.0)]


def test_group_means_are_compared_across_spellings(spark):
    values = [("Female", 1.0), (" female", 2.0), ("FEMALE", 3.0), ("Male", 2.0), ("male ", 4.0), ("male", 6.0), ("male", 8.0), ("other", 1.0), ("", 1.0), (None, 1.0)]
    members = members_of(spark, *[{"loyalty_number": n, "gender": g, "customer_lifetime_value": v} for n, (g, v) in enumerate(values)])
    (row,) = L.clv_group_significance(members).collect()
    # Variances 1 and 20/3: standard error sqrt(1/3 + 5/3), df = 4 / (1/18 + 25/27).
    assert tuple(row)[:7] == ("gender", "female", "male", 3, 4, 2.0, 5.0)
    assert (row.t, row.df) == (pytest.approx(-3 / math.sqrt(2)), pytest.approx(4 / (1 / 18 + 25 / 27)))
    assert 0.05 < row.p_value < 0.15


@pytest.mark.parametrize("t, df, p", [(12.706, 1, 0.05), (2.228, 10, 0.05), (2.576, 1e7, 0.01), (0.0, 3, 1.0), (1.0, 1, 0.5), (900.0, 1e6, 0.0)])
def test_p_values_match_published_quantiles(t, df, p):
    assert L.two_sided_p(t, df) == pytest.approx(p, abs=1e-4)


def test_unreported_months_lie_between_enrollment_and_cancellation(spark):
    members = members_of(
        spark,
        {"loyalty_number": 1, "enrollment_year": "2015", "enrollment_month": 1},
        {"loyalty_number": 2, "enrollment_year": "2017", "enrollment_month": 11, "cancellation_year": 2018, "cancellation_month": 1},
        {"loyalty_number": 3, "enrollment_year": "2019", "enrollment_month": 1},
        {"loyalty_number": 4, "enrollment_year": None, "enrollment_month": 1},
    )
    rows = [month(1, 2017, 10), month(1, 2017, 12), month(1, 2017, 12), month(None, 2018, 3), month(2, 2018, 2), month(1, 2018, 13), month(1, None, 1)]
    result = L.unreported_activity_months(members, activity_of(spark, *rows)).orderBy("loyalty_number", "first_month").collect()
    assert [tuple(r) for r in result] == [
        (1, dt.date(2017, 11, 1), dt.date(2017, 11, 1), 1), (1, dt.date(2018, 1, 1), dt.date(2018, 3, 1), 3), (2, dt.date(2017, 11, 1), dt.date(2018, 1, 1), 3),
    ]


def test_small_groups_are_generalised_or_withheld(spark):
    groups = [(("N", "F", "B", "M"), 3), (("N", "F", "B", None), 2), (("N", "F", "C", "M"), 1), (("N", "F", "D", "S"), 2), (("N", "M", "B", "M"), 2), (("S", "F", "B", "M"), 4)]
    people = [who for who, count in groups for _ in range(count)]
    names = ("province", "gender", "education", "marital_status")
    members = members_of(spark, *[dict(zip(names, who), loyalty_number=n, customer_lifetime_value=-1.0) for n, who in enumerate(people)])
    released = sorted(tuple(r) for r in L.anonymous_member_release(members, smallest=3).collect())
    assert released == sorted([("N", "F", "B", "M", -1)] * 3 + [("S", "F", "B", "M", -1)] * 4 + [("N", "F", "*", "*", -1)] * 5)
