"""Queries over accounts' months against plain loops, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile
from fractions import Fraction

import pytest

from loyalty_lens.operators.settlement import member_month_statement
from loyalty_lens.plans import lifecycle_analytics as L
from loyalty_lens.plans import models as ML
from loyalty_lens.plans.activity_summaries import active_accounts_by_period, add_to_summaries, stored_summaries

from test_lifecycle import activity_of, members_of, month


def test_points_go_to_the_card_of_their_month(spark):
    draw = random.Random(2)
    lines = [
        {"loyalty_number": n, "loyalty_card": draw.choice(["Base", "Plus", "Elite", None]), "extracted_at": dt.datetime(2017, draw.randint(1, 12), draw.randint(1, 28), draw.randint(0, 23))}
        for n in range(30) for _ in range(draw.randint(1, 3))
    ]
    # Copies of a line, a pooled account with many rows a month, and accounts without any line.
    rows = [month(draw.choice([0, 0, 0, draw.randrange(40)]), 2017, draw.randint(1, 12), draw.choice([5.25, None, math.nan]), 1.0, total_flights=k) for k in range(900)]
    stmt = member_month_statement(activity_of(spark, *rows))
    expected = {}
    for r in stmt.collect():
        known = [line for line in lines if line["loyalty_number"] == r.loyalty_number and line["extracted_at"].month <= r.month]
        card = max(known, key=lambda line: line["extracted_at"])["loyalty_card"] if known else None
        sums = expected.setdefault((r.month, card), [0, 0.0, 0.0])
        points = [0.0 if v is None or math.isnan(v) else v for v in (r.points_accumulated, r.points_redeemed)]
        expected[r.month, card] = [sums[0] + 1, sums[1] + points[0], sums[2] + points[1]]
    found = L.points_by_card_at_time(members_of(spark, *lines, *lines[:5]), stmt).collect()
    assert {(r.month, r.loyalty_card): [r.accounts, r.points_earned, r.points_redeemed] for r in found} == expected


def _change(values: list[int]) -> tuple | None:
    """The best cut of a list, with exact fractions."""
    def squares(part):
        mean = Fraction(sum(part), len(part))
        return sum((v - mean) ** 2 for v in part)

    if len(values) < 12:
        return None
    within, cut = min((squares(values[:k]) + squares(values[k:]), k) for k in range(6, len(values) - 5))
    between = squares(values) - within
    if between > 0 and between * (len(values) - 2) >= 16 * within:
        return cut, float(Fraction(sum(values[:cut]), cut)), float(Fraction(sum(values[cut:]), len(values) - cut)), float(between / (between + within))


@pytest.mark.parametrize("more", [0, 1_000_000])
def test_lasting_changes_of_flying(spark, more):
    draw, flights = random.Random(9), {}
    for n in range(150):
        length, low, rise = draw.randint(10, 24), draw.randint(0, 3), draw.choice([0, 0, 1, 2, 9])
        turn = draw.randint(3, 20)
        flights[n] = [low + draw.choice([0, 0, 1]) + rise * (k >= turn) for k in range(length)]
    flights[998], flights[999] = [4] * 24, [0] * 6 + [5] * 6
    rows = [month(n, 2017 + k // 12, k % 12 + 1, total_flights=v + more) for n, values in flights.items() for k, v in enumerate(values)]
    rows += [month(999, 2018, 5, total_flights=None)]
    found = {r.loyalty_number: tuple(r)[1:] for r in L.flying_level_changes(member_month_statement(activity_of(spark, *rows))).collect()}
    expected = {n: change for n, values in flights.items() if (change := _change(values))}
    assert found.keys() == expected.keys() and 999 in found and 998 not in found and len(found) > 20
    for n, (cut, before, after, share) in expected.items():
        assert found[n] == pytest.approx((2017 + cut // 12, cut % 12 + 1, before + more, after + more, share))


def test_any_period_is_answered_from_stored_summaries(spark):
    draw, table = random.Random(1), os.path.join(tempfile.mkdtemp(prefix="loyalty-summaries-"), "summaries")
    rows = [month(draw.choice([1, draw.randrange(4000)]), 2017, draw.choice([1, 2, 4]), total_flights=draw.choice([0, 1, 2])) for _ in range(9000)]
    rows += [month(None, 2017, 1, total_flights=1), month(5, 2017, 13, total_flights=1), month(5, None, 1, total_flights=1)]
    for part in (rows[:6000], rows[6000:], rows[:100]):
        add_to_summaries(spark, table, activity_of(spark, *part))
    summaries = stored_summaries(spark, table)
    assert summaries.count() == 3
    found = {(r.from_month, r.to_month): r.approx_active_accounts for r in active_accounts_by_period(summaries).collect()}
    assert found.keys() == {(1, 1), (1, 2), (1, 4), (2, 2), (2, 4), (4, 4)}
    for (first, last), estimate in found.items():
        exact = len({r["loyalty_number"] for r in rows[:9000] if first <= r["month"] <= last and r["total_flights"]})
        assert estimate == pytest.approx(exact, rel=0.04)


def _flights(n: int, last: int) -> list[dict]:
    """A made-up account that flies n % 4 times a month, with another number in the last month."""
    return [month(n, 2017, m, total_flights=n % 4 if m < 9 else last) for m in range(1 + n % 5, 10)] if n else [month(0, 2017, 9, total_flights=last)]


def test_forecasts_read_earlier_months_only(spark):
    def forecast(last: int) -> dict:
        stmt = member_month_statement(activity_of(spark, *[row for n in range(60) for row in _flights(n, last)]))
        return {(r.loyalty_number, r.month): (r.predicted_flights, r.actual_flights) for r in ML.flights_forecast(stmt).collect()}

    calm, busy = forecast(0), forecast(50)
    assert calm.keys() == busy.keys() == {(n, m) for n in range(60) for m in (9, 10)}
    for n in range(60):
        assert calm[n, 9][0] == busy[n, 9][0] and (calm[n, 9][1], busy[n, 9][1]) == (0, 50)
        assert 0 < calm[n, 10][0] < busy[n, 10][0] and busy[n, 10][1] is None
    assert calm[4, 9][0] < calm[5, 9][0] < calm[6, 9][0] < calm[7, 9][0]
    # An account without earlier months gets the average of the others.
    assert calm[0, 9][0] == pytest.approx(1.5, abs=0.1)


def test_forecast_quality(spark, sf_medium):
    from loyalty_lens.model import load_data

    tested = [r for r in ML.flights_forecast(member_month_statement(load_data(spark, sf_medium).activity)).collect() if r.actual_flights is not None]
    assert sum(r.predicted_flights for r in tested) == pytest.approx(sum(r.actual_flights for r in tested), rel=0.2)
    ranked = sorted(tested, key=lambda r: r.predicted_flights)
    flew = [k for k, r in enumerate(ranked) if r.actual_flights > 0]
    area = (sum(flew) - len(flew) * (len(flew) - 1) / 2) / (len(flew) * (len(ranked) - len(flew)))
    assert area >= 0.65


def test_expected_months_follow_the_profile_and_ignore_the_holdout(spark):
    draw, people = random.Random(12), []
    for n in range(1, 1500):
        value = draw.choice([500.0, 20_000.0])
        # The made-up members of low value leave at 8% a month, the others at 1%; the last extract ends what is known.
        stay = next((k for k in range(60) if draw.random() < (0.08 if value < 1000 else 0.01)), 60)
        start = draw.randint(0, 50)
        end = start + stay
        left = {"cancellation_year": 2014 + end // 12, "cancellation_month": end % 12 + 1} if end < 60 else {}
        people.append({"loyalty_number": n, "customer_lifetime_value": value, "enrollment_year": str(2014 + start // 12), "enrollment_month": start % 12 + 1} | left)

    def expected(rows):
        return {r.loyalty_number: r for r in ML.expected_months_enrolled(members_of(spark, *rows)).collect()}

    found = expected(people)
    # Sums of the survival curves 0.92^(t + 1) and 0.99^(t + 1) over t = 0 to 35.
    goal = {500.0: sum(0.92 ** (t + 1) for t in range(36)), 20_000.0: sum(0.99 ** (t + 1) for t in range(36))}
    for person in people:
        row = found[person["loyalty_number"]]
        assert row.expected_months == pytest.approx(goal[person["customer_lifetime_value"]], abs=2.5)
        assert row.in_holdout == (row.loyalty_number % 5 == 0) and row.cancelled == ("cancellation_year" in person)
    without = [{k: v for k, v in p.items() if p["loyalty_number"] % 5 or not k.startswith("cancel")} for p in people]
    changed = expected(without)
    assert all(changed[n].expected_months == pytest.approx(row.expected_months) for n, row in found.items())
