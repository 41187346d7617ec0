"""Approximate and sampled views for dashboards and exploration.

These trade exactness for bounded cost: distinct counts use HyperLogLog++
sketches (mergeable partial aggregates), quantiles use Spark's
approximate percentile sketch, heavy hitters are found from per-partition
candidates, and samples are hash-based so the same seed always selects the
same members, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.functions.columns import valid_period
from loyalty_lens.operators.members import latest_lines
from loyalty_lens.schemas import KEY

QUANTILES = [0.25, 0.5, 0.75, 0.9]


def approx_active_members_per_month(activity: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct accounts with flights per activity month (HyperLogLog++)."""
    rows = activity.where(F.col(KEY).isNotNull() & valid_period("year", "month") & (F.col("total_flights") > 0))
    return rows.groupBy("year", "month").agg(
        F.approx_count_distinct(KEY, rsd=relative_error).cast("bigint").alias("approx_active_accounts")
    )


def approx_clv_quantiles_by_education(members: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of lifetime value per education level.

    ``accuracy`` bounds the rank error to members / accuracy; the count is exact.
    """
    current = latest_lines(members, columns=["education", "customer_lifetime_value"]).where(~F.isnan("customer_lifetime_value"))
    q = F.percentile_approx("customer_lifetime_value", QUANTILES, accuracy)
    return (
        current.groupBy("education")
        .agg(F.count(F.lit(1)).alias("members"), q.alias("_q"))
        .select(
            "education",
            "members",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        )
    )


def heavy_hitter_accounts(activity: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of the rows with a known number, with exact counts.

    One count per account, combined before the shuffle, so the pooled account is one row a task.
    """
    keyed = activity.where(F.col(KEY).isNotNull())
    counts = keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("estimated_rows"))
    total = counts.select(F.sum("estimated_rows")).scalar()
    return counts.where(F.col("estimated_rows") >= F.lit(min_share) * total)


def sample_members_by_province(members: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of current members: each member kept with probability ``fraction``.

    The draw is a hash of (seed, loyalty_number), so it is independent across
    members, the same for the same seed, and unaffected by partitioning;
    within each province it is therefore a ``fraction`` sample as well.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(KEY)), F.lit(scale))
    return (
        latest_lines(members, columns=["province", "customer_lifetime_value"])
        .where(draw < F.lit(int(fraction * scale)))
        .select(KEY, "province", "customer_lifetime_value")
    )
