"""Analyses over the settled member-month statement.

The statement has one row per account and month, so a per-account window
holds at most one row per month of the activity period; programme-wide
series aggregate first and then work on one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalty_lens.functions.columns import month_index, zero_if_missing
from loyalty_lens.operators.settlement import member_month_statement
from loyalty_lens.plans.reference_sql import CLEAN_ACTIVITY_CTE, STATEMENT, with_ctes
from loyalty_lens.schemas import KEY


def statement(activity: DataFrame) -> DataFrame:
    """The settled statement of cleaned activity rows."""
    return member_month_statement(activity)


def member_points_balance(stmt: DataFrame) -> DataFrame:
    """Running points balance (earned minus redeemed to date) per account and month."""
    w = Window.partitionBy(KEY).orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        stmt.select(
            KEY,
            "year",
            "month",
            zero_if_missing("points_accumulated").alias("earned"),
            zero_if_missing("points_redeemed").alias("redeemed"),
        )
        .withColumn("balance", F.sum(F.col("earned") - F.col("redeemed")).over(w))
    )


def monthly_totals(stmt: DataFrame) -> DataFrame:
    """Programme-wide earned and redeemed points per (year, month), missing values as 0."""
    return stmt.groupBy("year", "month").agg(
        F.sum(zero_if_missing("points_accumulated")).alias("earned"),
        F.sum(zero_if_missing("points_redeemed")).alias("redeemed"),
    )


def points_month_over_month(stmt: DataFrame) -> DataFrame:
    """Points earned per month with the change from the previous calendar month.

    The previous month is looked up by its calendar month, so a gap gives NULL
    rather than the previous row's value. The window runs over the monthly
    totals, one row per month; joining them to themselves would settle the
    whole statement twice.
    """
    previous = F.max("points").over(Window.orderBy("_idx").rangeBetween(-1, -1))
    monthly = monthly_totals(stmt).select(
        "year", "month", F.col("earned").alias("points"), month_index("year", "month").alias("_idx")
    )
    change = F.col("points") - F.col("previous_points")
    return monthly.withColumn("previous_points", previous).select(
        "year",
        "month",
        "points",
        "previous_points",
        change.alias("change"),
        F.when(F.col("previous_points") != 0, change / F.col("previous_points")).alias("change_ratio"),
    )


def rolling_three_month_flights(stmt: DataFrame) -> DataFrame:
    """Flights per account over this and the two previous calendar months."""
    w = Window.partitionBy(KEY).orderBy("_idx").rangeBetween(-2, 0)
    return (
        stmt.select(KEY, "year", "month", F.col("total_flights").cast("bigint").alias("total_flights"))
        .withColumn("_idx", month_index("year", "month"))
        .withColumn("flights_3m", F.coalesce(F.sum("total_flights").over(w), F.lit(0)).cast("bigint"))
        .drop("_idx")
    )


def top_members_by_points(stmt: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` accounts by points earned in each activity year.

    ``row_number() <= top`` lets Spark insert a partial per-year limit before
    the shuffle, so each task forwards at most ``top`` rows per year.
    """
    per_year = stmt.groupBy("year", KEY).agg(F.sum(zero_if_missing("points_accumulated")).alias("points"))
    w = Window.partitionBy("year").orderBy(F.desc("points"), F.asc(KEY))
    return (
        per_year.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("year", F.col("rank").cast("int").alias("rank"), KEY, "points")
    )


def flights_pivot_year_month(stmt: DataFrame) -> DataFrame:
    """Total flights as one row per year and one column per month (m01..m12) plus year_total."""
    months = [
        F.sum(F.when(F.col("month") == m, F.col("total_flights"))).cast("bigint").alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return stmt.groupBy("year").agg(*months, F.sum("total_flights").cast("bigint").alias("year_total"))


def outstanding_points_liability(stmt: DataFrame) -> DataFrame:
    """Earned, redeemed and cumulative outstanding points at the end of each month.

    The running sum is a window over the monthly totals, one row per month of
    the activity period.
    """
    monthly = monthly_totals(stmt)
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("outstanding", F.sum(F.col("earned") - F.col("redeemed")).over(w)).orderBy(
        "year", "month"
    )


def activity_anomalies(stmt: DataFrame, min_rows: int = 6, threshold: float = 4.0) -> DataFrame:
    """Account-months whose points lie more than ``threshold`` standard deviations from the account mean.

    Mean and deviation come from Spark's merging aggregates, which stay exact for
    large values that differ little; a sum of squares would cancel. Their last digits
    depend on the order of the rows, so a month exactly at the threshold gets a hair's
    breadth of room: it is never reported.
    """
    w = Window.partitionBy(KEY)
    x = zero_if_missing("points_accumulated")
    scored = stmt.select(KEY, "year", "month", x.alias("points")).select(
        "*",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("points").over(w).alias("account_mean"),
        F.stddev_pop("points").over(w).alias("account_sd"),
    )
    distance = F.abs(F.col("points") - F.col("account_mean"))
    return scored.where(
        (F.col("_n") >= min_rows) & (F.col("account_sd") > 0) & (distance > F.lit(threshold * (1 + 1e-12)) * F.col("account_sd"))
    ).select(
        KEY,
        "year",
        "month",
        "points",
        "account_mean",
        "account_sd",
        F.try_divide(F.col("points") - F.col("account_mean"), F.col("account_sd")).alias("z"),
    )

# Reference statements (DuckDB) over the raw tables.

MEMBER_MONTH_STATEMENT_SQL = STATEMENT + """
SELECT * FROM member_month_statement"""

MEMBER_POINTS_BALANCE_SQL = STATEMENT + """
SELECT loyalty_number, year, month,
       CASE WHEN points_accumulated IS NULL OR isnan(points_accumulated) THEN 0.0 ELSE points_accumulated END AS earned,
       CASE WHEN points_redeemed IS NULL OR isnan(points_redeemed) THEN 0.0 ELSE points_redeemed END AS redeemed,
       sum(earned - redeemed) OVER (PARTITION BY loyalty_number ORDER BY year, month) AS balance
FROM member_month_statement"""

POINTS_MONTH_OVER_MONTH_SQL = STATEMENT + """,
m AS (SELECT year, month, sum(CASE WHEN points_accumulated IS NULL OR isnan(points_accumulated) THEN 0.0
                                   ELSE points_accumulated END) AS points
      FROM member_month_statement GROUP BY year, month)
SELECT a.year, a.month, a.points, b.points AS previous_points, a.points - b.points AS change,
       CASE WHEN b.points <> 0 THEN (a.points - b.points) / b.points END AS change_ratio
FROM m a LEFT JOIN m b ON a.year * 12 + a.month - 1 = b.year * 12 + b.month"""

ROLLING_THREE_MONTH_FLIGHTS_SQL = STATEMENT + """
SELECT a.loyalty_number, a.year, a.month, a.total_flights,
       CAST(coalesce(sum(b.total_flights), 0) AS BIGINT) AS flights_3m
FROM member_month_statement a JOIN member_month_statement b
  ON a.loyalty_number = b.loyalty_number
 AND (b.year * 12 + b.month) BETWEEN (a.year * 12 + a.month) - 2 AND (a.year * 12 + a.month)
GROUP BY a.loyalty_number, a.year, a.month, a.total_flights"""

TOP_MEMBERS_BY_POINTS_SQL = STATEMENT + """,
p AS (SELECT year, loyalty_number,
             sum(CASE WHEN points_accumulated IS NULL OR isnan(points_accumulated) THEN 0.0
                      ELSE points_accumulated END) AS points
      FROM member_month_statement GROUP BY year, loyalty_number)
SELECT year, CAST(rank AS INTEGER) AS rank, loyalty_number, points FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY points DESC, loyalty_number) AS rank FROM p)
WHERE rank <= 10"""

FLIGHTS_PIVOT_YEAR_MONTH_SQL = STATEMENT + """
SELECT year,
""" + ",\n".join(
    f"  CAST(sum(CASE WHEN month = {m} THEN total_flights END) AS BIGINT) AS m{m:02d}" for m in range(1, 13)
) + """,
  CAST(sum(total_flights) AS BIGINT) AS year_total
FROM member_month_statement GROUP BY year"""

OUTSTANDING_POINTS_LIABILITY_SQL = STATEMENT + """,
m AS (SELECT year, month,
             sum(CASE WHEN points_accumulated IS NULL OR isnan(points_accumulated) THEN 0.0 ELSE points_accumulated END) AS earned,
             sum(CASE WHEN points_redeemed IS NULL OR isnan(points_redeemed) THEN 0.0 ELSE points_redeemed END) AS redeemed
      FROM member_month_statement GROUP BY year, month)
SELECT year, month, earned, redeemed, sum(earned - redeemed) OVER (ORDER BY year, month) AS outstanding
FROM m ORDER BY year, month"""

ACTIVITY_ANOMALIES_SQL = STATEMENT + """,
x AS (SELECT loyalty_number, year, month,
             CASE WHEN points_accumulated IS NULL OR isnan(points_accumulated) THEN 0.0 ELSE points_accumulated END AS points
      FROM member_month_statement),
s AS (SELECT *, count(*) OVER w AS n, sum(points) OVER w AS s1, sum(points * points) OVER w AS s2,
             avg(points) OVER w AS account_mean, stddev_pop(points) OVER w AS account_sd
      FROM x WINDOW w AS (PARTITION BY loyalty_number))
SELECT loyalty_number, year, month, points, account_mean, account_sd, (points - account_mean) / account_sd AS z
FROM s WHERE n >= 6 AND n * s2 - s1 * s1 > 0 AND (n * points - s1) * (n * points - s1) > 16 * (n * s2 - s1 * s1)"""

DEDUPE_FLIGHT_ACTIVITY_SQL = with_ctes(CLEAN_ACTIVITY_CTE) + """
SELECT DISTINCT * FROM clean_activity"""
