"""Row filters and projections. All are plain predicates that Catalyst pushes
toward the scan (and through the join when they name member columns only)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.functions.columns import present_number
from loyalty_lens.schemas import MEASURES


def select_measures(df: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Keep the given measure columns, in that order."""
    return df.select(*columns)


def where_present(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is not NULL."""
    return df.where(F.col(column).isNotNull())


def complete_cases(df: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Rows where every one of ``columns`` is neither NULL nor NaN.

    Written as explicit predicates (not ``dropna``) so that Catalyst can turn
    an outer join below it into an inner join and push the tests to the scan.
    """
    return df.where(reduce(lambda a, b: a & b, [present_number(c) for c in columns]))


def where_salaried_with_value(df: DataFrame, min_clv: float = 0.0) -> DataFrame:
    """Rows with a known salary and a lifetime value above ``min_clv``.

    Negative salaries pass. NaN compares above every number, so a NaN value passes.
    """
    return df.where(F.col("salary").isNotNull() & (F.col("customer_lifetime_value") > F.lit(min_clv)))
