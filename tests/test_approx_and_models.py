"""Approximate views within their error bounds, chart grids against brute force,
and the member models on held-out members."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loyalty_lens import load_data, load_raw
from loyalty_lens.functions.columns import valid_period
from loyalty_lens.operators.cleaning import clean_activity, clean_members
from loyalty_lens.operators.members import latest_lines
from loyalty_lens.operators.settlement import member_month_statement
from loyalty_lens.plans import analyses as A
from loyalty_lens.plans import approximate as X
from loyalty_lens.plans import chart_data as C
from loyalty_lens.plans import models as ML
from loyalty_lens.schemas import KEY


@pytest.fixture(scope="module")
def medium(spark, sf_medium):
    return load_data(spark, sf_medium)


@pytest.fixture(scope="module")
def large(spark, data_root):
    return load_data(spark, os.path.join(data_root, "sf0.1"))


def test_active_members_estimate_within_bound(medium):
    approx = {(r[0], r[1]): r[2] for r in X.approx_active_members_per_month(medium.activity).collect()}
    a = medium.activity
    exact = (
        a.where(F.col(KEY).isNotNull() & valid_period("year", "month") & (F.col("total_flights") > 0))
        .groupBy("year", "month").agg(F.countDistinct(KEY).alias("n")).collect()
    )
    assert len(exact) == len(approx)
    for y, m, n in exact:
        assert abs(approx[(y, m)] - n) <= max(0.05 * n, 2)


def test_quantiles_are_group_values_near_their_rank(medium):
    result = X.approx_clv_quantiles_by_education(medium.members).collect()
    current = latest_lines(medium.members).where(~F.isnan("customer_lifetime_value")).toPandas()
    for row in result:
        group = current[current["education"].isna()] if row["education"] is None else current[
            current["education"] == row["education"]
        ]
        values = np.sort(group["customer_lifetime_value"].to_numpy())
        assert row["members"] == len(values)
        previous = -math.inf
        for q, name in zip(X.QUANTILES, ["p25", "p50", "p75", "p90"]):
            v = row[name]
            assert v >= previous
            previous = v
            ranks = np.nonzero(values == v)[0] + 1
            target = math.ceil(q * len(values))
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * len(values) + 1


def test_heavy_hitters_contain_every_large_account(medium):
    keyed = medium.activity.where(F.col(KEY).isNotNull())
    n = keyed.count()
    counts = {r[0]: r[1] for r in keyed.groupBy(KEY).count().collect()}
    found = {r[0]: r[1] for r in X.heavy_hitter_accounts(medium.activity).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in found
    for key, est in found.items():
        assert counts[key] >= 0.005 * n
        assert abs(est - counts[key]) <= 0.001 * n


def test_sample_is_repeatable_and_sized(spark, sf_medium, medium):
    a = {r[0] for r in X.sample_members_by_province(medium.members, seed=3).collect()}
    b = {r[0] for r in X.sample_members_by_province(medium.members, seed=3).collect()}
    c = {r[0] for r in X.sample_members_by_province(medium.members, seed=4).collect()}
    assert a == b and a != c
    sample = X.sample_members_by_province(medium.members, seed=3)
    assert sample.count() == sample.select(KEY).distinct().count()
    sizes = dict(sample.groupBy("province").count().collect())
    population = dict(latest_lines(medium.members).groupBy("province").count().collect())
    for province, n in population.items():
        got = sizes.get(province, 0)
        assert abs(got - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_scatter_grid_matches_brute_force(medium):
    grid = C.scatter_density(A.salary_vs_clv(medium), "s", "salary", "customer_lifetime_value", bins=50).toPandas()
    points = A.salary_vs_clv(medium).toPandas().dropna()
    points = points[~np.isnan(points["salary"]) & ~np.isnan(points["customer_lifetime_value"])]

    def bins(v):
        lo, hi = v.min(), v.max()
        if hi == lo:
            return np.ones(len(v), dtype=int)
        return np.minimum(np.floor(50 * (v - lo) / (hi - lo)).astype(int) + 1, 50)

    expected = (
        pd.DataFrame({"x": bins(points["salary"].to_numpy()), "y": bins(points["customer_lifetime_value"].to_numpy())})
        .value_counts()
        .to_dict()
    )
    got = {(r.x_bin, r.y_bin): r.n for r in grid.itertuples()}
    assert got == expected
    assert grid["n"].sum() == len(points)


def test_kmeans_result_is_a_fixed_point(spark, medium):
    stmt = member_month_statement(medium.activity)
    result = ML.kmeans_segments(ML.segment_features(medium.members, stmt)).toPandas()
    assert sorted(result["segment"].unique()) == [0, 1, 2, 3, 4]
    feats = result[["f1", "f2", "f3"]].to_numpy()
    centers = np.stack([feats[result["segment"] == s].mean(axis=0) for s in range(5)])
    dist = np.sqrt(((feats[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2))
    nearest = dist.argmin(axis=1)
    own = dist[np.arange(len(result)), result["segment"].to_numpy()]
    assert np.all((nearest == result["segment"].to_numpy()) | np.isclose(own, dist.min(axis=1)))
    assert np.allclose(own, result["distance"].to_numpy())


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    order = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    return (order[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


def test_churn_model_beats_chance_on_holdout(spark, large):
    stmt = member_month_statement(large.activity)
    path = os.path.join(tempfile.mkdtemp(prefix="loyalty-model-"), "churn")
    scored = ML.churn_propensity(large.members, stmt, model_path=path).toPandas()
    assert os.path.isdir(path)
    assert scored["churn_probability"].between(0, 1).all()
    holdout = scored[scored["in_holdout"]]
    assert (holdout["loyalty_number"] % 5 == 0).all()
    if min((holdout["label"] == 1).sum(), (holdout["label"] == 0).sum()) >= 50:
        assert _auc(holdout["label"].to_numpy(), holdout["churn_probability"].to_numpy()) >= 0.60


def test_clv_model_beats_the_mean_on_holdout(spark, data_root):
    raw = load_raw(spark, os.path.join(data_root, "sf0.1"))
    members = clean_members(
        raw.members.withColumn("raw_customer_lifetime_value", F.col("customer_lifetime_value")),
        extra=["raw_customer_lifetime_value"],
    )
    stmt = member_month_statement(clean_activity(raw.activity))
    scored = ML.clv_regression(members, stmt).toPandas()
    train, holdout = scored[~scored["in_holdout"]], scored[scored["in_holdout"]]
    if len(holdout) >= 200:
        model_mse = ((holdout["predicted_clv"] - holdout["actual_clv"]) ** 2).mean()
        mean_mse = ((train["actual_clv"].mean() - holdout["actual_clv"]) ** 2).mean()
        assert model_mse <= 0.95 * mean_mse


def test_promotion_uplift_shape(spark, medium):
    stmt = member_month_statement(medium.activity)
    result = {r["enrollment_type"]: r for r in ML.promotion_uplift(medium.members, stmt).collect()}
    assert "Standard" in result
    assert result["Standard"]["difference"] == pytest.approx(0.0, abs=1e-12)
    for r in result.values():
        assert r["difference_low_95"] <= r["difference"] <= r["difference_high_95"]


def test_promotion_uplift_compares_matched_months_only(spark):
    # Standard members joined in March only; the promotion also ran in May, with more flights.
    members = spark.createDataFrame(
        [(1, "Standard", 2018, 3), (2, "Promotion", 2018, 3), (3, "Promotion", 2018, 5)],
        "loyalty_number bigint, enrollment_type string, enrollment_year int, enrollment_month int",
    ).withColumn("extracted_at", F.lit("2019-01-01").cast("timestamp"))
    stmt = spark.createDataFrame([(1, 2018, 6, 2), (2, 2018, 6, 2), (3, 2018, 6, 10)], "loyalty_number bigint, year int, month int, total_flights int")
    row = ML.promotion_uplift(members, stmt).where("enrollment_type = 'Promotion'").first()
    assert (row.members, row.unmatched_members, row.difference) == (1, 1, 0.0)
