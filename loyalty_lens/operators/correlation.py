"""Pearson correlation matrix from plain sums.

Values are centered on a first estimate of their mean (a scalar subquery), which
keeps the covariance formula (sum of products minus product of sums / n)
free of cancellation. Then the products of every pair are summed, plus the
count, the centered sums and each measure's minimum and maximum, all inside
whole-stage code generation. For the rows of a join, all these sums follow from sums per key
on either side, so the joined rows are never made. A measure whose minimum equals its maximum has zero
variance and gives NULL cells, as does a matrix of fewer than two rows,
instead of the division error ``corr`` raises in ANSI mode.

The k x k projection is written as SQL expression text, so building the
plan costs one call per column instead of one per sub-expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.schemas import MEASURES


def _co(i: int, j: int) -> str:
    a, b = min(i, j), max(i, j)
    return f"(_q{a}_{b} - try_divide(_s{a} * _s{b}, _n))"


def _cell(i: int, j: int) -> str:
    defined = f"_n >= 2 AND _varies{i} AND _varies{j}"
    if i == j:
        return f"CAST(CASE WHEN {defined} THEN 1.0 END AS DOUBLE)"
    r = f"_r{min(i, j)}_{max(i, j)}"
    # Clamp with CASE: least/greatest skip NULLs and would turn an undefined cell into a bound.
    return f"CASE WHEN {defined} THEN CASE WHEN {r} > 1.0 THEN 1.0D WHEN {r} < -1.0 THEN -1.0D ELSE {r} END END"


def _centered(df: DataFrame, columns: list[str], first: int) -> DataFrame:
    """Values of the rows that have all ``columns`` as _x0, _x1, ... (numbered from ``first``), and centered as _d0, _d1, ..."""
    numbers = range(first, first + len(columns))
    others = [c for c in df.columns if c not in columns]
    values = df.select(*others, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in zip(numbers, columns)])
    means = values.select(F.struct(*[F.coalesce(F.avg(f"_x{i}"), F.lit(0.0)).alias(f"m{i}") for i in numbers]).alias("_means"))
    return values.withColumn("_means", means.scalar()).selectExpr(*others, *[f"_x{i} - _means.m{i} AS _d{i}" for i in numbers], *[f"_x{i}" for i in numbers])


def _products(numbers: range) -> list[str]:
    return [f"sum(_d{i} * _d{j}) AS _q{i}_{j}" for i in numbers for j in numbers if i <= j]


def correlation_matrix(df: DataFrame, columns: list[str] = MEASURES, label: str = "variable") -> DataFrame:
    """Correlation of every pair of ``columns`` over the rows of ``df``.

    ``df`` should already hold complete rows only. The result has one row per
    measure in ``columns`` order: ``label`` names the row, and one double
    column per measure holds the correlation. A defined diagonal cell is
    exactly 1, every cell lies in [-1, 1], and the matrix is symmetric.
    """
    numbers = range(len(columns))
    aggs = ["CAST(count(1) AS DOUBLE) AS _n", *[f"sum(_d{i}) AS _s{i}" for i in numbers]]
    aggs += [f"min(_x{i}) < max(_x{i}) AS _varies{i}" for i in numbers]
    stats = _centered(df.select(*columns), columns, 0).agg(*map(F.expr, aggs + _products(numbers)))
    return _matrix(stats, columns, label)


def joined_correlation_matrix(left: DataFrame, right: DataFrame, key: str, left_columns: list[str], right_columns: list[str], label: str = "variable") -> DataFrame:
    """``correlation_matrix`` of the inner join of two tables with complete rows, from one row per key of each.

    A key with m rows on the left and n on the right has m * n joined rows: each left
    value counts n times, each right one m times, and products across multiply the sums.
    """
    sides = [range(len(left_columns)), range(len(left_columns), len(left_columns) + len(right_columns))]
    per_key = []
    for side, (df, columns) in zip(sides, ((left, left_columns), (right, right_columns))):
        aggs = [f"CAST(count(1) AS DOUBLE) AS _n{side[0]}", *[f"sum(_d{i}) AS _s{i}" for i in side]]
        aggs += [f"{f}(_x{i}) AS _{f}{i}" for i in side for f in ("min", "max")]
        per_key.append(_centered(df.select(key, *columns), columns, side[0]).groupBy(key).agg(*map(F.expr, aggs + _products(side))))
    rows, (a, b) = [f"_n{side[0]}" for side in sides], sides
    sums = [f"sum({rows[0]} * {rows[1]}) AS _n", *[f"sum(_s{i} * {rows[1]}) AS _s{i}" for i in a], *[f"sum(_s{i} * {rows[0]}) AS _s{i}" for i in b]]
    sums += [f"min(_min{i}) < max(_max{i}) AS _varies{i}" for side in sides for i in side]
    sums += [f"sum(_q{i}_{j} * {other}) AS _q{i}_{j}" for side, other in zip(sides, rows[::-1]) for i in side for j in side if i <= j]
    sums += [f"sum(_s{i} * _s{j}) AS _q{i}_{j}" for i in a for j in b]
    return _matrix(per_key[0].join(per_key[1], key).agg(*map(F.expr, sums)), [*left_columns, *right_columns], label)


def _matrix(stats: DataFrame, columns: list[str], label: str) -> DataFrame:
    """The labelled matrix of one row of sums."""
    k = len(columns)
    ratios = stats.selectExpr(
        "*",
        *[
            f"try_divide({_co(i, j)}, sqrt({_co(i, i)} * {_co(j, j)})) AS _r{i}_{j}"
            for i in range(k)
            for j in range(i + 1, k)
        ],
    )
    structs = ", ".join(
        "named_struct('" + label + "', '" + columns[i] + "', "
        + ", ".join(f"'{columns[j]}', {_cell(i, j)}" for j in range(k))
        + ")"
        for i in range(k)
    )
    return ratios.selectExpr(f"inline(array({structs}))")
