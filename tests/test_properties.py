"""Properties that hold whatever the data: totals agree across analyses, the matrix equals
numpy's, results do not depend on partitioning, and the two grains agree when they should."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loyalty_lens import load_data
from loyalty_lens.model import LoyaltyData
from loyalty_lens.plans import analyses as A
from loyalty_lens.schemas import KEY, MEASURES


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return load_data(spark, odd_dir)


def _nan_sum(values):
    return sum(v for v in values if v is not None and not math.isnan(v))


def test_province_counts_sum_to_join_size(data):
    total = sum(r[1] for r in A.customer_distribution_by_province(data).collect())
    assert total == A.joined(data).count()


def test_monthly_and_member_points_have_the_same_totals(data):
    monthly = A.points_over_time(data).collect()
    members = A.points_redeemed_vs_accumulated(data).collect()
    for i in (2, 3):
        a = _nan_sum(r[i] for r in monthly)
        b = _nan_sum(r[i - 1] for r in members)
        assert math.isclose(a, b, rel_tol=1e-12)


def test_matrix_equals_numpy_on_complete_rows(data):
    rows = np.array([tuple(r) for r in A.complete_measure_rows(data).collect()], dtype=float)
    expected = np.corrcoef(rows, rowvar=False)
    got = {r[0]: r[1:] for r in A.correlation_matrix(data).collect()}
    for i, name in enumerate(MEASURES):
        for j in range(len(MEASURES)):
            e = expected[i, j]
            if np.isnan(e):
                assert got[name][j] is None
            else:
                assert got[name][j] == pytest.approx(e, abs=1e-12)


def test_results_do_not_depend_on_partitioning(spark, data):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outputs = []
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            shuffled = LoyaltyData(
                data.members.repartition(int(partitions) + 2),
                data.activity.repartition(int(partitions) + 3),
                data.calendar,
            )
            outputs.append(
                {
                    name: sorted(
                        (tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in A.run_analysis(shuffled, name).collect()),
                        key=str,
                    )
                    for name in A.ANALYSES
                }
            )
        assert outputs[0] == outputs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_grains_agree_with_one_row_per_member(spark, data):
    single_line = data.members.groupBy(KEY).count().where("count = 1").select(KEY)
    members = data.members.join(single_line, KEY, "left_semi")
    one_row = data.activity.where(F.col(KEY).isNotNull()).groupBy(KEY).count().where("count = 1").select(KEY)
    members = members.join(one_row, KEY, "left_semi")
    activity = data.activity.join(one_row, KEY, "left_semi")
    d = LoyaltyData(members, activity, data.calendar)
    for fn in (A.avg_clv_by_gender, A.avg_clv_by_education, A.avg_clv_by_marital_status, A.customer_distribution_by_province):
        a = sorted((tuple(r) for r in fn(d).collect()), key=str)
        b = sorted((tuple(r) for r in fn(d, grain="member").collect()), key=str)
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x[0] == y[0] and (x[1] == y[1] or math.isclose(x[1], y[1], rel_tol=1e-12))


def test_liability_by_card_adds_up_to_the_programme_liability(data):
    from loyalty_lens.operators.settlement import member_month_statement
    from loyalty_lens.plans.member_analytics import points_liability_by_card
    from loyalty_lens.plans.statement_analytics import outstanding_points_liability

    stmt = member_month_statement(data.activity)
    by_card = sum(r["outstanding"] for r in points_liability_by_card(data.members, stmt).collect())
    last = outstanding_points_liability(stmt).collect()[-1]["outstanding"]
    assert math.isclose(by_card, last, rel_tol=1e-12)
