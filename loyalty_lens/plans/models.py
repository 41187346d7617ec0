"""Member models: behaviour segments, churn, lifetime value, time enrolled and coming flights.

Features are one row per member: the latest extract line joined to
per-account aggregates of the settled statement. Training and scoring are
distributed MLlib pipelines; only model parameters (a handful of centroids
or coefficients) ever reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.functions.columns import month_index, zero_if_missing
from loyalty_lens.operators.members import latest_lines
from loyalty_lens.plans.lifecycle_analytics import membership_tenures
from loyalty_lens.schemas import KEY

CATEGORICAL = ["gender", "education", "marital_status", "loyalty_card", "enrollment_type", "province"]
HOLDOUT_MODULUS = 5


def in_holdout(key: str = KEY):
    """Members whose number is divisible by 5 are held out of training."""
    return (F.col(key) % HOLDOUT_MODULUS) == 0


def activity_features(stmt: DataFrame, year: int | None = None) -> DataFrame:
    """Per-account aggregates of the statement (optionally one activity year only)."""
    rows = stmt if year is None else stmt.where(F.col("year") == year)
    return rows.groupBy(KEY).agg(
        F.sum(F.coalesce(F.col("total_flights"), F.lit(0))).cast("double").alias("flights"),
        F.sum(F.greatest(zero_if_missing("points_accumulated"), F.lit(0.0))).alias("points"),
        F.sum(zero_if_missing("points_redeemed")).alias("redeemed"),
        F.sum(zero_if_missing("distance")).alias("distance_km"),
        F.count(F.when(F.col("total_flights") > 0, 1)).cast("double").alias("active_months"),
        F.count(F.lit(1)).cast("double").alias("statement_months"),
        F.max(F.when(F.col("total_flights") > 0, F.col("year") * 12 + F.col("month"))).alias("_last_active"),
    )


NUMERIC = ["flights", "points", "redeemed", "distance_km", "active_months", "statement_months"]


def member_features(members: DataFrame, stmt: DataFrame, year: int | None = None) -> DataFrame:
    """Latest member lines with activity aggregates (0 for members without statement rows)."""
    acts = activity_features(stmt, year)
    joined = latest_lines(members).join(acts, KEY, "left")
    return joined.select(
        "*",
        *[F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0))).alias(f"log_{c}") for c in NUMERIC],
    )


# Behaviour segments.

def segment_features(members: DataFrame, stmt: DataFrame) -> DataFrame:
    """Standardized (f1, f2, f3): log flights, log points and log lifetime value per member."""
    current = latest_lines(members).where(~F.isnan("customer_lifetime_value"))
    per_account = stmt.groupBy(KEY).agg(
        F.sum("total_flights").alias("_flights"),
        F.sum(F.greatest(zero_if_missing("points_accumulated"), F.lit(0.0))).alias("_points"),
    )
    raw = current.join(per_account, KEY, "left").select(
        KEY,
        F.log1p(F.coalesce(F.col("_flights"), F.lit(0)).cast("double")).alias("r1"),
        F.log1p(F.coalesce(F.col("_points"), F.lit(0.0))).alias("r2"),
        F.log1p(F.greatest(F.col("customer_lifetime_value"), F.lit(0.0))).alias("r3"),
    )
    stats = raw.select(
        F.struct(*[F.avg(c).alias(f"m{c}") for c in ("r1", "r2", "r3")],
                 *[F.stddev_pop(c).alias(f"s{c}") for c in ("r1", "r2", "r3")])
    ).scalar()
    out = [KEY]
    for i, c in enumerate(("r1", "r2", "r3"), start=1):
        sd = stats.getField(f"s{c}")
        out.append(F.when(sd > 0, (F.col(c) - stats.getField(f"m{c}")) / sd).otherwise(F.lit(0.0)).alias(f"f{i}"))
    return raw.select(*out)


def _assign(points: DataFrame, centers: list[tuple[float, float, float]]) -> DataFrame:
    """Nearest center per point (ties to the smaller index) and the distance to it."""
    dist = [
        F.sqrt(sum((F.col(f"f{j + 1}") - F.lit(float(c[j]))) ** 2 for j in range(3))) for c in centers
    ]
    best = F.struct(dist[0].alias("d"), F.lit(0).alias("i"))
    for i in range(1, len(centers)):
        candidate = F.struct(dist[i].alias("d"), F.lit(i).alias("i"))
        best = F.when(candidate.getField("d") < best.getField("d"), candidate).otherwise(best)
    return points.withColumn("_best", best).select(
        "*", F.col("_best.i").alias("segment"), F.col("_best.d").alias("distance")
    ).drop("_best")


def kmeans_segments(features: DataFrame, k: int = 5, seed: int = 11, model_path: str | None = None) -> DataFrame:
    """Segments that are a fixed point of k-means on (f1, f2, f3).

    MLlib's k-means (k-means|| initialisation) finds the centers. Lloyd steps
    then continue until no center moves, up to the rounding of sums made in
    another order. Each step is one distributed aggregation returning k centers.
    A segment that loses all members starts again at the member farthest from
    its center. ``model_path`` receives the final centers as a table.
    """
    points = features.select(KEY, "f1", "f2", "f3").checkpoint()
    assembled = VectorAssembler(inputCols=["f1", "f2", "f3"], outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=100, tol=0.0).fit(assembled)
    centers = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    place = F.struct("f1", "f2", "f3")
    moved = True
    while moved:
        means = _assign(points, centers).groupBy("segment").agg(
            *[F.avg(f"f{j}").alias(f"f{j}") for j in (1, 2, 3)], F.max(F.struct("distance", place.alias("place"))).alias("farthest")
        ).collect()
        found = {r["segment"]: (r["f1"], r["f2"], r["f3"]) for r in means}
        spare = sorted((tuple(r["farthest"]["place"]) for r in means if r["farthest"]["distance"] > 0), reverse=True)
        refined = [found[i] if i in found else spare.pop() if spare else centers[i] for i in range(len(centers))]
        moved = any(abs(x - y) > 1e-9 for old, new in zip(centers, refined) for x, y in zip(old, new))
        centers = refined
    if model_path:
        rows = [(i, *c) for i, c in enumerate(centers)]
        points.sparkSession.createDataFrame(rows, "segment int, f1 double, f2 double, f3 double").write.mode("overwrite").parquet(model_path)
    return _assign(points, centers).select(KEY, "f1", "f2", "f3", F.col("segment").cast("int"), "distance")


# Churn.

def churn_population(members: DataFrame) -> DataFrame:
    """Members enrolled by 2017 who were active at the start of 2018, with their 2018 label."""
    current = latest_lines(members)
    eligible = current.where(
        F.col("enrollment_year").isNotNull()
        & (F.col("enrollment_year") <= 2017)
        & (F.col("cancellation_year").isNull() | (F.col("cancellation_year") == 2018))
    )
    return eligible.select(KEY, F.when(F.col("cancellation_year") == 2018, 1).otherwise(0).cast("int").alias("label"))


def _design(numeric: list[str], categorical: list[str]) -> list:
    indexer = StringIndexer(inputCols=categorical, outputCols=[f"_{c}_idx" for c in categorical], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_idx" for c in categorical], outputCols=[f"_{c}_vec" for c in categorical], handleInvalid="keep"
    )
    imputer = Imputer(inputCols=["salary", "enrollment_year_d"], outputCols=["_salary", "_enrollment_year"])
    assembler = VectorAssembler(
        inputCols=numeric + ["_salary", "_enrollment_year"] + [f"_{c}_vec" for c in categorical], outputCol="features"
    )
    return [indexer, encoder, imputer, assembler]


def churn_propensity(members: DataFrame, stmt: DataFrame, model_path: str | None = None) -> DataFrame:
    """Probability of cancelling in 2018 from the member profile and 2017 activity.

    Trained on non-holdout members only (logistic regression); every eligible
    member is scored. The cancellation columns are never features.
    """
    population = churn_population(members)
    features = (
        member_features(members, stmt, year=2017)
        .drop("cancellation_year", "cancellation_month")
        .withColumn("enrollment_year_d", F.col("enrollment_year").cast("double"))
        .withColumn("log_clv", F.log1p(F.greatest(zero_if_missing("customer_lifetime_value"), F.lit(0.0))))
    )
    # Every fitting step reads the features again, so they are computed once.
    data = population.join(features, KEY).withColumn("in_holdout", in_holdout()).checkpoint()
    numeric = [f"log_{c}" for c in NUMERIC] + ["log_clv"]
    stages = _design(numeric, CATEGORICAL) + [
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    ]
    model = Pipeline(stages=stages).fit(data.where(~F.col("in_holdout")))
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(data).select(
        KEY, "label", "in_holdout", vector_to_array("probability")[1].alias("churn_probability")
    )


# Lifetime value.

def clv_regression(members: DataFrame, stmt: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predicted lifetime value from profile and activity (gradient-boosted trees).

    Members are those whose raw value is present (neither NULL nor NaN);
    ``members`` must carry the raw value in ``raw_customer_lifetime_value``.
    Trained on non-holdout members only; every member is scored.
    """
    features = (
        member_features(members, stmt)
        .where(F.col("raw_customer_lifetime_value").isNotNull() & ~F.isnan("raw_customer_lifetime_value"))
        .withColumn("enrollment_year_d", F.col("enrollment_year").cast("double"))
        .withColumn("actual_clv", F.col("raw_customer_lifetime_value"))
        .drop("customer_lifetime_value")
        .withColumn("in_holdout", in_holdout())
        .checkpoint()
    )
    numeric = [f"log_{c}" for c in NUMERIC]
    stages = _design(numeric, CATEGORICAL) + [
        GBTRegressor(featuresCol="features", labelCol="actual_clv", maxIter=40, maxDepth=4, seed=5)
    ]
    model = Pipeline(stages=stages).fit(features.where(~F.col("in_holdout")))
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(features).select(KEY, "in_holdout", "actual_clv", F.col("prediction").alias("predicted_clv"))


# Promotion uplift.

def promotion_uplift(members: DataFrame, stmt: DataFrame, year: int = 2018, baseline: str = "Standard") -> DataFrame:
    """Flying of members enrolled in ``year`` per enrollment type, against standard enrollments.

    Members enrolled in the same months are compared: for every enrollment
    type, flights per member-month since enrollment are averaged within each
    enrollment month, and the type's estimate weights those monthly
    averages by its own members (so a promotion that ran only in spring is
    compared with standard members who also joined in spring). Months in which
    no standard member joined count on neither side; their members are
    reported as unmatched_members. The output
    gives, per enrollment type, the members and member-months used, the
    flights per member-month, the month-matched baseline, the difference
    and the relative uplift, with a normal-approximation 95% interval.
    """
    cohort = latest_lines(members).where(
        (F.col("enrollment_year") == year) & F.col("enrollment_month").between(1, 12)
    ).select(KEY, "enrollment_type", "enrollment_month")
    rows = stmt.where(F.col("year") == year).select(KEY, "month", F.col("total_flights").cast("double").alias("flights"))
    after = rows.join(cohort, KEY).where(F.col("month") >= F.col("enrollment_month"))
    per_member = after.groupBy(KEY, "enrollment_type", "enrollment_month").agg(
        F.avg("flights").alias("rate"), F.count(F.lit(1)).alias("months")
    )
    per_cell = per_member.groupBy("enrollment_type", "enrollment_month").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("months").alias("member_months"),
        F.avg("rate").alias("rate"),
        F.var_samp("rate").alias("rate_var"),
    )
    base = per_cell.where(F.col("enrollment_type") == baseline).select(
        "enrollment_month",
        F.col("rate").alias("base_rate"),
        F.col("rate_var").alias("base_var"),
        F.col("members").alias("base_members"),
    )
    matched = per_cell.join(base, "enrollment_month", "left")
    diff_var = F.coalesce(F.col("rate_var") / F.col("members"), F.lit(0.0)) + F.coalesce(
        F.col("base_var") / F.col("base_members"), F.lit(0.0)
    )
    has_base = F.col("base_members").isNotNull()
    weight = F.when(has_base, F.col("members"))
    summary = matched.groupBy("enrollment_type").agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("members"),
        F.coalesce(F.sum(F.when(has_base, F.col("member_months"))), F.lit(0)).alias("member_months"),
        (F.sum(F.col("rate") * weight) / F.sum(weight)).alias("flights_per_member_month"),
        (F.sum(F.col("base_rate") * weight) / F.sum(weight)).alias("baseline_flights_per_member_month"),
        F.sqrt(F.sum(diff_var * weight**2) / F.sum(weight) ** 2).alias("_se"),
        F.coalesce(F.sum(F.when(~has_base, F.col("members"))), F.lit(0)).alias("unmatched_members"),
    )
    diff = F.col("flights_per_member_month") - F.col("baseline_flights_per_member_month")
    return summary.select(
        "enrollment_type",
        "members",
        "member_months",
        "flights_per_member_month",
        "baseline_flights_per_member_month",
        diff.alias("difference"),
        F.try_divide(diff, F.col("baseline_flights_per_member_month")).alias("relative_uplift"),
        (diff - 1.96 * F.col("_se")).alias("difference_low_95"),
        (diff + 1.96 * F.col("_se")).alias("difference_high_95"),
        "unmatched_members",
    )


# Time enrolled.

#: Tenures, in months, at which the risk of cancelling may change.
RISK_STEPS = [0, 1, 3, 6, 12, 24, 36]


def expected_months_enrolled(members: DataFrame, model_path: str | None = None) -> DataFrame:
    """Months of the first three years that each member is expected to stay, from the member's profile.

    The monthly risk of cancelling is constant between RISK_STEPS and multiplied by
    what the profile adds. A Poisson regression fits it to cancellations and months at risk, so
    members who are still enrolled count for the months they have stayed, no more.
    Trained on non-holdout members only; members are those of ``membership_tenures``.
    """
    horizon, steps = RISK_STEPS[-1], list(zip(RISK_STEPS, RISK_STEPS[1:]))
    groups = ["loyalty_card", "enrollment_type", "education"]
    profile = membership_tenures(members, [*groups, "customer_lifetime_value"]).select(
        "*", in_holdout().alias("in_holdout"),
        F.log1p(F.greatest(zero_if_missing("customer_lifetime_value"), F.lit(0.0))).alias("log_clv"),
    ).fillna("unknown", groups).checkpoint()
    if profile.where("not in_holdout").isEmpty():
        return profile.select(KEY, "in_holdout", F.col("tenure").cast("int").alias("tenure_months"), (F.col("left") == 1).alias("cancelled"), F.lit(float(horizon)).alias("expected_months"))

    flags = [f"from_{low}" for low, _ in steps[1:]]
    spans = F.array(*[F.struct(F.lit(low).alias("low"), F.lit(high).alias("high")) for low, high in steps])
    risk = profile.select("*", F.inline(spans)).where("tenure >= low").select(
        "*", F.log(F.least(F.col("tenure") + 1, "high") - F.col("low")).alias("log_months"),
        ((F.col("left") == 1) & (F.col("tenure") < F.col("high"))).cast("double").alias("cancelled_here"),
        *[(F.col("low") == low).cast("double").alias(f"from_{low}") for low, _ in steps[1:]],
    )
    encoded = [f"{c}_{kind}" for kind in ("index", "vector") for c in groups]
    stages = [
        StringIndexer(inputCols=groups, outputCols=encoded[:3], handleInvalid="keep"),
        OneHotEncoder(inputCols=encoded[:3], outputCols=encoded[3:]),
        VectorAssembler(inputCols=["log_clv", *flags, *encoded[3:]], outputCol="features"),
        # The penalty is slight; it settles groups that have no cancellations.
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="cancelled_here", offsetCol="log_months", regParam=1e-3),
    ]
    model = Pipeline(stages=stages).fit(risk.where("not in_holdout"))
    if model_path:
        model.write().overwrite().save(model_path)

    # The profile multiplies the risk of every step alike, so one prediction per member is enough.
    start = profile.withColumns({"log_months": F.lit(0.0), **{f: F.lit(0.0) for f in flags}})
    added = [0.0, *[float(c) for c in model.stages[-1].coefficients[1 : len(steps)]]]
    factors = [next(math.exp(a) for a, (low, high) in zip(added, steps) if low <= month < high) for month in range(horizon)]
    lost = F.array(*[F.lit(sum(factors[: month + 1])) for month in range(horizon)])
    expected = F.aggregate(lost, F.lit(0.0), lambda total, so_far: total + F.exp(-so_far * F.col("prediction")))
    return model.transform(start).select(
        KEY, "in_holdout", F.col("tenure").cast("int").alias("tenure_months"), (F.col("left") == 1).alias("cancelled"), expected.alias("expected_months")
    )


# Coming flights.

def flights_forecast(stmt: DataFrame, memory: float = 0.95, prior_months: float = 3.0, season_weight: float = 1000.0) -> DataFrame:
    """Expected flights in the month after the last one, and, as a test, in the last one from the months before it.

    An account's forecast is the mean of its earlier months, each month further back weighing
    ``memory`` times as much. It leans towards the average account as if that were ``prior_months`` more
    months, and follows the season: how the same month of earlier years compared with
    the accounts' own means, where fewer than ``season_weight`` observations say little. Accounts are those with a
    statement in the last month. Both forecasts only read months before their own.
    """
    months = stmt.select(KEY, month_index("year", "month").alias("at"), F.col("total_flights").cast("double").alias("flights")).checkpoint()
    last = months.agg(F.max("at")).first()[0]
    if last is None:
        return months.select(KEY, F.lit(0).alias("year"), F.lit(0).alias("month"), F.col("flights").alias("predicted_flights"), F.lit(0).cast("bigint").alias("actual_flights"))
    accounts = months.where(F.col("at") == last).select(KEY, F.col("flights").cast("bigint").alias("actual"))

    def forecast(target: int, actual) -> DataFrame:
        known = months.where((F.col("at") < target) & F.col("flights").isNotNull())
        weight = F.pow(F.lit(memory), F.lit(target - 1) - F.col("at"))
        means = known.groupBy(KEY).agg(F.sum(weight * F.col("flights")).alias("flown"), F.sum(weight).alias("weight"), F.avg("flights").alias("mean")).checkpoint()
        # A pooled account flies far more than others and must not set the average.
        usual = means.agg(F.percentile_approx("mean", 0.999)).first()[0] or 0.0
        average = means.agg(F.avg(F.least("mean", F.lit(usual)))).first()[0] or 0.0
        same_month = known.where(F.pmod(F.lit(target) - F.col("at"), F.lit(12)) == 0).join(means.where("mean > 0"), KEY)
        observed, n = same_month.agg(F.sum(F.col("flights") / F.col("mean")), F.count(F.lit(1))).first()
        season = ((observed or 0.0) + season_weight) / (n + season_weight)
        expected = (F.coalesce("flown", F.lit(0.0)) + prior_months * average) / (F.coalesce("weight", F.lit(0.0)) + prior_months)
        return accounts.join(means, KEY, "left").select(
            KEY, F.lit(target // 12).alias("year"), F.lit(target % 12 + 1).alias("month"),
            F.greatest(season * expected, F.lit(0.0)).alias("predicted_flights"), actual.alias("actual_flights"),
        )

    return forecast(last, F.col("actual")).union(forecast(last + 1, F.lit(None).cast("bigint")))
