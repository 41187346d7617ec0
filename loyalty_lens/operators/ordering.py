"""Global orderings of small aggregated results.

Sorting happens only after aggregation, so the range exchange carries one
row per group. NaN sorts above every number, as Spark orders doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_by_measure(df: DataFrame, measure: str, keys: list[str]) -> DataFrame:
    """Measure descending (NULLs last), ties by the keys ascending with NULLs last."""
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_last(k) for k in keys])


def order_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keys ascending with NULLs first."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])
