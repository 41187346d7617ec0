"""Generic grouped aggregates.

Each is one hash aggregate: Spark computes a partial aggregate in every map
task and a final one after the shuffle, so a hot group costs one row per
map task in the shuffle, not one row per input row. A NULL key forms its
own group, ``avg`` and ``sum`` skip NULLs, and a sum of only NULLs is NULL.

The optional ``weight`` column counts each input row ``weight`` times, which
lets an analysis over a one-to-many join run on pre-aggregated weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_mean(value: Column | str, weight: Column | str | None = None) -> Column:
    """Mean of ``value`` over non-null values, each counted ``weight`` times."""
    v = F.col(value) if isinstance(value, str) else value
    if weight is None:
        return F.avg(v)
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.sum(v * w) / F.sum(F.when(v.isNotNull(), w))


def weighted_sum(value: Column | str, weight: Column | str | None = None) -> Column:
    """Sum of ``value``, each row counted ``weight`` times; NULL when all values are NULL."""
    v = F.col(value) if isinstance(value, str) else value
    if weight is None:
        return F.sum(v)
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.sum(v * w)


def mean_by(df: DataFrame, keys: list[str], value: str, alias: str, weight: str | None = None) -> DataFrame:
    """Mean of ``value`` per group of ``keys``."""
    return df.groupBy(*keys).agg(weighted_mean(value, weight).alias(alias))


def totals_by(df: DataFrame, keys: list[str], values: dict[str, str], weight: str | None = None) -> DataFrame:
    """Sums per group: ``values`` maps each input column to its output name."""
    return df.groupBy(*keys).agg(*[weighted_sum(c, weight).alias(a) for c, a in values.items()])


def count_by(df: DataFrame, keys: list[str], alias: str, weight: str | None = None) -> DataFrame:
    """Number of rows per group (each row counted ``weight`` times)."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*keys).agg(measure.cast("bigint").alias(alias))
