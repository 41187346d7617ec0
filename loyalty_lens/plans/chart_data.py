"""Chart-ready tables computed in Spark.

Instead of collecting each result to draw it on one machine, these plans
reduce every chart to the small table a plotting tool needs: one row per
bar, per line point, per occupied grid cell or per heatmap cell. The
scatter charts are binned on an equal-width grid, so their size is bounded
by ``bins`` squared whatever the number of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalty_lens.functions.columns import month_start, present_number, two_decimal_label
from loyalty_lens.model import LoyaltyData
from loyalty_lens.operators.filters import where_salaried_with_value
from loyalty_lens.operators.joins import with_join_weight
from loyalty_lens.plans import analyses as A
from loyalty_lens.schemas import KEY, MEASURES


def bar_series(df: DataFrame, chart: str, category: str, value: str) -> DataFrame:
    """One bar per non-NULL category: (chart, category, value) of an aggregated result."""
    return df.where(F.col(category).isNotNull()).select(
        F.lit(chart).alias("chart"),
        F.col(category).cast("string").alias("category"),
        F.col(value).cast("double").alias("value"),
    )


def rank_bars(bars: DataFrame) -> DataFrame:
    """Position 1 for the largest value of each chart (NaN largest), ties by category.

    The window runs over the already aggregated bars, a handful per chart.
    """
    w = Window.partitionBy("chart").orderBy(F.desc("value"), F.asc("category"))
    return bars.withColumn("position", F.row_number().over(w).cast("int"))


def clv_bar_series(data: LoyaltyData) -> DataFrame:
    """Bars for the three lifetime-value averages and the province distribution."""
    bars = (
        bar_series(A.avg_clv_by_gender(data), "avg_clv_by_gender", "gender", "avg_clv")
        .unionByName(bar_series(A.avg_clv_by_education(data), "avg_clv_by_education", "education", "avg_clv"))
        .unionByName(
            bar_series(A.avg_clv_by_marital_status(data), "avg_clv_by_marital_status", "marital_status", "avg_clv")
        )
        .unionByName(
            bar_series(
                A.customer_distribution_by_province(data),
                "customer_distribution_by_province",
                "province",
                "customer_count",
            )
        )
    )
    return rank_bars(bars)


def monthly_points_dated(data: LoyaltyData) -> DataFrame:
    """points_over_time with the first day of each month as a date (NULL for invalid periods)."""
    return A.points_over_time(data).select(
        "year",
        "month",
        month_start("year", "month").alias("month_start"),
        "total_points_accumulated",
        "total_points_redeemed",
    )


def line_points(
    df: DataFrame, chart: str, values: list[str], x_year: str, x_month: str | None = None, x_date: str | None = None
) -> DataFrame:
    """Long-form line points of one chart: one row per series and time position.

    ``values`` become the series (unpivoted, each as a double, NULL and NaN
    kept); the time axis is ``x_year`` and optionally ``x_month``, with
    ``x_date`` (day 1 of the month, or of January) computed when not given.
    """
    month = F.col(x_month) if x_month else F.lit(None).cast("int")
    date = F.col(x_date) if x_date else month_start(x_year, month if x_month else F.lit(1))
    framed = df.select(
        F.col(x_year).cast("int").alias("x_year"),
        month.cast("int").alias("x_month"),
        date.alias("x_date"),
        *[F.col(v).cast("double").alias(v) for v in values],
    )
    return framed.unpivot(["x_year", "x_month", "x_date"], values, "series", "value").select(
        F.lit(chart).alias("chart"), "series", "x_year", "x_month", "x_date", "value"
    )


def line_series(data: LoyaltyData) -> DataFrame:
    """Line points of the yearly cohort, yearly flights and monthly points charts.

    Columns: chart, series, x_year, x_month, x_date, value. Points without a
    time position are left out.
    """
    yearly_clv = line_points(
        A.avg_clv_over_years(data), "avg_clv_over_years", ["avg_clv"], "enrollment_year"
    )
    yearly_flights = line_points(A.total_flights_per_year(data), "total_flights_per_year", ["total_flights"], "year")
    monthly = line_points(
        monthly_points_dated(data).where(F.col("month_start").isNotNull()),
        "points_over_time",
        ["total_points_accumulated", "total_points_redeemed"],
        "year",
        "month",
        "month_start",
    )
    return yearly_clv.unionByName(yearly_flights).unionByName(monthly).where(F.col("x_year").isNotNull())


def scatter_density(df: DataFrame, chart: str, x: str, y: str, bins: int = 50, weight: str | None = None) -> DataFrame:
    """Counts of (x, y) points on an equal-width ``bins`` x ``bins`` grid; a row stands for ``weight`` points.

    Points with a NULL or NaN coordinate are left out. Bin i of an axis
    starts at min + (i - 1) * (max - min) / bins; the maximum falls in the
    last bin, and a constant axis puts every point in bin 1. The axis ranges
    come from one scalar subquery, so no join or driver round trip is needed.
    """
    points = df.where(present_number(x) & present_number(y)).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"), (F.col(weight) if weight else F.lit(1)).alias("_points")
    )
    ranges = points.select(
        F.struct(
            F.min("_x").alias("x_min"), F.max("_x").alias("x_max"), F.min("_y").alias("y_min"), F.max("_y").alias("y_max")
        )
    ).scalar()

    def binned(v: str, lo: str, hi: str):
        low, high = ranges.getField(lo), ranges.getField(hi)
        raw = F.floor(F.lit(bins) * (F.col(v) - low) / (high - low)) + 1
        return F.when(high > low, F.least(raw, F.lit(bins))).otherwise(F.lit(1)).cast("int")

    def lower_edge(b: str, lo: str, hi: str):
        low, high = ranges.getField(lo), ranges.getField(hi)
        return low + (F.col(b) - 1) * (high - low) / F.lit(bins)

    cells = (
        points.select(binned("_x", "x_min", "x_max").alias("x_bin"), binned("_y", "y_min", "y_max").alias("y_bin"), "_points")
        .groupBy("x_bin", "y_bin")
        .agg(F.sum("_points").cast("bigint").alias("n"))
    )
    return cells.select(
        F.lit(chart).alias("chart"),
        "x_bin",
        "y_bin",
        lower_edge("x_bin", "x_min", "x_max").alias("x_low"),
        lower_edge("y_bin", "y_min", "y_max").alias("y_low"),
        "n",
    )


def scatter_charts(data: LoyaltyData, bins: int = 50) -> DataFrame:
    """Grids of the two scatter analyses: salary against value, and points redeemed against earned.

    Member lines stand for all their joined rows, and the totals per member are kept, as the
    axis ranges and the cells both read them.
    """
    pair = ["salary", "customer_lifetime_value"]
    lines = with_join_weight(where_salaried_with_value(data.members).select(KEY, *pair), data.activity).checkpoint()
    salary = scatter_density(lines, "salary_vs_clv", *pair, bins, weight="weight")
    points = scatter_density(
        A.points_redeemed_vs_accumulated(data).checkpoint(),
        "points_redeemed_vs_accumulated",
        "total_points_accumulated",
        "total_points_redeemed",
        bins,
    )
    return salary.unionByName(points)


def heatmap_cells(matrix: DataFrame, columns: list[str] = MEASURES, label: str = "variable") -> DataFrame:
    """A labelled matrix as one row per ordered pair, with a two-decimal text label."""
    return matrix.unpivot(label, columns, "other", "correlation").select(
        label, "other", F.col("correlation").cast("double").alias("correlation"),
        two_decimal_label("correlation").alias("label"),
    )


def correlation_heatmap_cells(data: LoyaltyData) -> DataFrame:
    """The 49 cells of the correlation matrix heatmap."""
    return heatmap_cells(A.correlation_matrix(data))


# Reference statements (DuckDB) over the raw tables.

MONTHLY_POINTS_DATED_SQL = A.BASE + """
SELECT year, month,
       CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS month_start,
       sum(points_accumulated) AS total_points_accumulated, sum(points_redeemed) AS total_points_redeemed
FROM member_activity GROUP BY year, month"""

CLV_BAR_SERIES_SQL = A.BASE + """,
bars AS (
  SELECT 'avg_clv_by_gender' AS chart, gender AS category, avg(customer_lifetime_value) AS value
  FROM member_activity WHERE gender IS NOT NULL GROUP BY gender
  UNION ALL
  SELECT 'avg_clv_by_education', education, avg(customer_lifetime_value)
  FROM member_activity WHERE education IS NOT NULL GROUP BY education
  UNION ALL
  SELECT 'avg_clv_by_marital_status', marital_status, avg(customer_lifetime_value)
  FROM member_activity WHERE marital_status IS NOT NULL GROUP BY marital_status
  UNION ALL
  SELECT 'customer_distribution_by_province', province, CAST(count(*) AS DOUBLE)
  FROM member_activity WHERE province IS NOT NULL GROUP BY province)
SELECT chart, category, value,
       CAST(row_number() OVER (PARTITION BY chart ORDER BY value DESC, category) AS INTEGER) AS position
FROM bars"""

LINE_SERIES_SQL = A.BASE + """
SELECT 'avg_clv_over_years' AS chart, 'avg_clv' AS series, enrollment_year AS x_year, CAST(NULL AS INTEGER) AS x_month,
       make_date(enrollment_year, 1, 1) AS x_date, avg(customer_lifetime_value) AS value
FROM member_activity WHERE enrollment_year IS NOT NULL GROUP BY enrollment_year
UNION ALL
SELECT 'total_flights_per_year', 'total_flights', year, NULL, make_date(year, 1, 1), CAST(sum(total_flights) AS DOUBLE)
FROM member_activity WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT 'points_over_time', 'total_points_accumulated', year, month, make_date(year, month, 1), sum(points_accumulated)
FROM member_activity WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY year, month
UNION ALL
SELECT 'points_over_time', 'total_points_redeemed', year, month, make_date(year, month, 1), sum(points_redeemed)
FROM member_activity WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY year, month"""

CORRELATION_HEATMAP_CELLS_SQL = (
    "WITH matrix AS (\n"
    + A.CORRELATION_MATRIX_SQL
    + "\n),\ncells AS (SELECT variable, other, CASE other "
    + " ".join(f"WHEN '{m}' THEN {m}" for m in MEASURES)
    + " END AS correlation FROM matrix, (VALUES "
    + ", ".join(f"('{m}')" for m in MEASURES)
    + ") AS o(other))\n"
    + """SELECT variable, other, correlation,
       CASE WHEN correlation IS NOT NULL THEN
         (CASE WHEN correlation < 0 THEN '-' ELSE '' END) || printf('%.2f', round(CAST(abs(correlation) AS DECIMAL(38, 18)), 2))
       END AS label
FROM cells"""
)

SCATTER_DENSITY_SQL = A.BASE + """,
pts AS (
  SELECT 'salary_vs_clv' AS chart, salary AS x, customer_lifetime_value AS y FROM member_activity
  WHERE salary IS NOT NULL AND (customer_lifetime_value > 0 OR isnan(customer_lifetime_value))
  UNION ALL
  SELECT 'points_redeemed_vs_accumulated', sum(points_accumulated), sum(points_redeemed)
  FROM member_activity GROUP BY loyalty_number),
ok AS (SELECT * FROM pts WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
r AS (SELECT chart, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM ok GROUP BY chart),
b AS (
  SELECT chart, x0, x1, y0, y1,
         CASE WHEN x1 > x0 THEN least(CAST(floor(50 * (x - x0) / (x1 - x0)) AS INTEGER) + 1, 50) ELSE 1 END AS x_bin,
         CASE WHEN y1 > y0 THEN least(CAST(floor(50 * (y - y0) / (y1 - y0)) AS INTEGER) + 1, 50) ELSE 1 END AS y_bin
  FROM ok JOIN r USING (chart))
SELECT chart, x_bin, y_bin, x0 + (x_bin - 1) * (x1 - x0) / 50 AS x_low, y0 + (y_bin - 1) * (y1 - y0) / 50 AS y_low,
       count(*) AS n
FROM b GROUP BY chart, x_bin, y_bin, x0, x1, y0, y1"""
