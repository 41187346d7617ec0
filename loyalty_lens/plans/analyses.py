"""The ten programme analyses over the member-to-activity join.

Every analysis is defined over the rows of ``member_activity``: a member line
counts once per joined activity row (once when it has none). When ``data``
carries a materialized join, the analyses aggregate its rows directly. When
it does not, they avoid shuffling the row-level join wherever the activity
only acts as a weight or a per-member total:

* category averages and counts join per-key activity counts to member lines
  (``with_join_weight``) and aggregate ``value * weight``;
* per-member totals multiply per-key activity sums by the member's number of
  lines;
* analyses that need activity columns per row use the skew-safe
  ``member_activity`` union join, pruned to the columns they read.

``grain="member"`` runs the same operator once per member at its latest
extract line instead, for readers who want each customer counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.model import LoyaltyData
from loyalty_lens.operators.aggregates import count_by, mean_by, totals_by
from loyalty_lens.operators.correlation import correlation_matrix as _correlation
from loyalty_lens.operators.correlation import joined_correlation_matrix
from loyalty_lens.operators.filters import complete_cases, select_measures, where_present, where_salaried_with_value
from loyalty_lens.operators.joins import matched_activity, member_activity, member_line_counts, with_join_weight
from loyalty_lens.operators.members import latest_lines
from loyalty_lens.operators.ordering import order_by_keys, order_by_measure
from loyalty_lens.plans.reference_sql import BASE
from loyalty_lens.schemas import KEY, MEASURES

CLV = "customer_lifetime_value"


def joined(data: LoyaltyData) -> DataFrame:
    """The member_activity rows: the materialized table if present, else the lazy join."""
    if data.joined is not None:
        return data.joined
    return member_activity(data.members, data.activity)


def _weighted_lines(data: LoyaltyData, grain: str) -> tuple[DataFrame, str | None]:
    """Member lines with their join weight, or the joined rows themselves."""
    if grain == "member":
        return latest_lines(data.members), None
    if grain != "activity":
        raise ValueError(f"grain must be 'activity' or 'member', not {grain!r}")
    if data.joined is not None:
        return data.joined, None
    return with_join_weight(data.members, data.activity), "weight"


def avg_clv_by(data: LoyaltyData, column: str, grain: str = "activity") -> DataFrame:
    """Mean lifetime value per value of ``column`` (NULL is its own group)."""
    rows, weight = _weighted_lines(data, grain)
    return mean_by(rows, [column], CLV, "avg_clv", weight)


def avg_clv_by_gender(data: LoyaltyData, grain: str = "activity") -> DataFrame:
    """Mean lifetime value per gender text. Unordered."""
    return avg_clv_by(data, "gender", grain)


def avg_clv_by_education(data: LoyaltyData, grain: str = "activity") -> DataFrame:
    """Mean lifetime value per education level, highest first (NaN first), ties by level."""
    return order_by_measure(avg_clv_by(data, "education", grain), "avg_clv", ["education"])


def avg_clv_over_years(data: LoyaltyData, grain: str = "activity") -> DataFrame:
    """Mean lifetime value per known enrollment year cohort, oldest first."""
    rows, weight = _weighted_lines(data, grain)
    result = mean_by(where_present(rows, "enrollment_year"), ["enrollment_year"], CLV, "avg_clv", weight)
    return order_by_keys(result, "enrollment_year")


def salary_vs_clv(data: LoyaltyData, grain: str = "activity") -> DataFrame:
    """(salary, lifetime value) of every joined row with a known salary and a value above 0.

    Repeats are kept: a member line with five activity rows gives five pairs.
    """
    pair = ["salary", CLV]
    if grain == "member":
        return where_salaried_with_value(latest_lines(data.members)).select(*pair)
    if data.joined is not None:
        return where_salaried_with_value(data.joined).select(*pair)
    lines = where_salaried_with_value(data.members).select(KEY, *pair)
    return member_activity(lines, data.activity.select(KEY)).select(*pair)


def avg_clv_by_marital_status(data: LoyaltyData, grain: str = "activity") -> DataFrame:
    """Mean lifetime value per marital status text. Unordered."""
    return avg_clv_by(data, "marital_status", grain)


def _period_rows(data: LoyaltyData, columns: list[str]) -> DataFrame:
    if data.joined is not None:
        return data.joined.select(*columns)
    return member_activity(data.members.select(KEY), data.activity.select(KEY, *columns)).select(*columns)


def points_over_time(data: LoyaltyData) -> DataFrame:
    """Points earned and redeemed per activity (year, month), in time order, NULLs first.

    Members without activity form the (NULL, NULL) group.
    """
    rows = _period_rows(data, ["year", "month", "points_accumulated", "points_redeemed"])
    result = totals_by(
        rows,
        ["year", "month"],
        {"points_accumulated": "total_points_accumulated", "points_redeemed": "total_points_redeemed"},
    )
    return order_by_keys(result, "year", "month")


def complete_measure_rows(data: LoyaltyData, columns: list[str] = MEASURES) -> DataFrame:
    """The measures of every joined row that has all of them (neither NULL nor NaN).

    A member without activity has NULL activity measures, so only matched
    rows can qualify and the inner join alone is enough.
    """
    rows = data.joined if data.joined is not None else matched_activity(data.members, data.activity)
    return select_measures(complete_cases(rows, columns), columns)


def correlation_matrix(data: LoyaltyData, columns: list[str] = MEASURES) -> DataFrame:
    """Pearson correlations of the measures over complete joined rows, one labelled row per measure.

    A joined row is complete if its member line and its activity row are.
    """
    if data.joined is not None:
        return _correlation(complete_measure_rows(data, columns), columns)
    own = [c for c in columns if c in data.members.columns]
    if own != columns[: len(own)] or not 0 < len(own) < len(columns):
        return _correlation(complete_measure_rows(data, columns), columns)
    flown = columns[len(own) :]
    return joined_correlation_matrix(complete_cases(data.members, own), complete_cases(data.activity, flown), KEY, own, flown)


def customer_distribution_by_province(data: LoyaltyData, grain: str = "activity") -> DataFrame:
    """Joined rows per province text, largest first, ties by province (NULL last)."""
    rows, weight = _weighted_lines(data, grain)
    return order_by_measure(count_by(rows, ["province"], "customer_count", weight), "customer_count", ["province"])


def total_flights_per_year(data: LoyaltyData) -> DataFrame:
    """Sum of total_flights per activity year (bigint), oldest first, NULL first."""
    rows = _period_rows(data, ["year", "total_flights"])
    result = rows.groupBy("year").agg(F.sum("total_flights").cast("bigint").alias("total_flights"))
    return order_by_keys(result, "year")


def points_redeemed_vs_accumulated(data: LoyaltyData) -> DataFrame:
    """Points earned and redeemed per member over the joined rows. Unordered.

    A member with m lines sees each of its activity rows m times, so its
    totals are m times its per-key activity sums; both sides are aggregated
    per key first, so a pooled account's rows never meet in one task.
    """
    values = {"points_accumulated": "total_points_accumulated", "points_redeemed": "total_points_redeemed"}
    if data.joined is not None:
        return totals_by(data.joined, [KEY], values)
    lines = member_line_counts(data.members, name="_lines")
    sums = data.activity.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        *[F.sum(c).alias(f"_{c}") for c in values]
    )
    return lines.join(sums, KEY, "left").select(
        KEY, *[(F.col(f"_{c}") * F.col("_lines")).alias(a) for c, a in values.items()]
    )


# Shorter names for three of the analyses.
customers_by_province = customer_distribution_by_province
flights_per_year = total_flights_per_year
points_by_member = points_redeemed_vs_accumulated

# Names of the ten analyses, in the programme's order.
ANALYSES = [
    "avg_clv_by_gender",
    "avg_clv_by_education",
    "avg_clv_over_years",
    "salary_vs_clv",
    "avg_clv_by_marital_status",
    "points_over_time",
    "correlation_matrix",
    "customer_distribution_by_province",
    "total_flights_per_year",
    "points_redeemed_vs_accumulated",
]


def run_analysis(data: LoyaltyData, name: str) -> DataFrame:
    """One of the ten analyses by name."""
    return {
        "avg_clv_by_gender": avg_clv_by_gender,
        "avg_clv_by_education": avg_clv_by_education,
        "avg_clv_over_years": avg_clv_over_years,
        "salary_vs_clv": salary_vs_clv,
        "avg_clv_by_marital_status": avg_clv_by_marital_status,
        "points_over_time": points_over_time,
        "correlation_matrix": correlation_matrix,
        "customer_distribution_by_province": customer_distribution_by_province,
        "total_flights_per_year": total_flights_per_year,
        "points_redeemed_vs_accumulated": points_redeemed_vs_accumulated,
    }[name](data)


# Reference statements for the analyses, over the raw tables.
AVG_CLV_BY_GENDER_SQL = BASE + """
SELECT gender, avg(customer_lifetime_value) AS avg_clv FROM member_activity GROUP BY gender"""

AVG_CLV_BY_EDUCATION_SQL = BASE + """
SELECT education, avg(customer_lifetime_value) AS avg_clv FROM member_activity GROUP BY education
ORDER BY avg_clv DESC NULLS LAST, education ASC NULLS LAST"""

AVG_CLV_OVER_YEARS_SQL = BASE + """
SELECT enrollment_year, avg(customer_lifetime_value) AS avg_clv FROM member_activity
WHERE enrollment_year IS NOT NULL GROUP BY enrollment_year ORDER BY enrollment_year"""

SALARY_VS_CLV_SQL = BASE + """
SELECT salary, customer_lifetime_value FROM member_activity
WHERE salary IS NOT NULL AND (customer_lifetime_value > 0 OR isnan(customer_lifetime_value))"""

AVG_CLV_BY_MARITAL_STATUS_SQL = BASE + """
SELECT marital_status, avg(customer_lifetime_value) AS avg_clv FROM member_activity GROUP BY marital_status"""

POINTS_OVER_TIME_SQL = BASE + """
SELECT year, month, sum(points_accumulated) AS total_points_accumulated,
       sum(points_redeemed) AS total_points_redeemed
FROM member_activity GROUP BY year, month ORDER BY year NULLS FIRST, month NULLS FIRST"""

COMPLETE_MEASURE_ROWS_SQL = BASE + """
SELECT salary, customer_lifetime_value, total_flights, distance, points_accumulated, points_redeemed,
       dollar_cost_points_redeemed
FROM member_activity
WHERE salary IS NOT NULL AND NOT isnan(salary) AND NOT isnan(customer_lifetime_value)
  AND total_flights IS NOT NULL AND distance IS NOT NULL AND NOT isnan(distance)
  AND points_accumulated IS NOT NULL AND NOT isnan(points_accumulated)
  AND points_redeemed IS NOT NULL AND NOT isnan(points_redeemed)
  AND dollar_cost_points_redeemed IS NOT NULL AND NOT isnan(dollar_cost_points_redeemed)"""

CUSTOMER_DISTRIBUTION_BY_PROVINCE_SQL = BASE + """
SELECT province, count(*) AS customer_count FROM member_activity GROUP BY province
ORDER BY customer_count DESC, province ASC NULLS LAST"""

TOTAL_FLIGHTS_PER_YEAR_SQL = BASE + """
SELECT year, CAST(sum(total_flights) AS BIGINT) AS total_flights FROM member_activity
GROUP BY year ORDER BY year NULLS FIRST"""

POINTS_REDEEMED_VS_ACCUMULATED_SQL = BASE + """
SELECT loyalty_number, sum(points_accumulated) AS total_points_accumulated,
       sum(points_redeemed) AS total_points_redeemed
FROM member_activity GROUP BY loyalty_number"""

MEMBER_ACTIVITY_SQL = BASE + """
SELECT * FROM member_activity"""


def _correlation_sql(columns: list[str]) -> str:
    """DuckDB statement for the correlation matrix of ``columns`` over complete rows."""
    k = len(columns)
    stats = ", ".join(
        [f"stddev_samp({c}) AS sd{i}" for i, c in enumerate(columns)]
        + [
            f"covar_samp({columns[i]}, {columns[j]}) AS cov{i}_{j}"
            for i in range(k)
            for j in range(i + 1, k)
        ]
    )

    def cell(i: int, j: int) -> str:
        if i == j:
            return f"CASE WHEN sd{i} > 0 THEN 1.0 END"
        a, b = min(i, j), max(i, j)
        r = f"(cov{a}_{b} / NULLIF(sd{a} * sd{b}, 0))"
        return f"CASE WHEN {r} > 1 THEN 1.0 WHEN {r} < -1 THEN -1.0 ELSE {r} END"

    rows = "\nUNION ALL\n".join(
        "SELECT '" + columns[i] + "' AS variable, "
        + ", ".join(f"{cell(i, j)} AS {columns[j]}" for j in range(k))
        + " FROM stats"
        for i in range(k)
    )
    complete = COMPLETE_MEASURE_ROWS_SQL[len(BASE):]
    return BASE + ",\ncomplete AS (" + complete + "),\nstats AS (SELECT " + stats + " FROM complete)\n" + rows


CORRELATION_MATRIX_SQL = _correlation_sql(MEASURES)


def joined_measures(data: LoyaltyData, columns: list[str] = MEASURES) -> DataFrame:
    """The seven measures of every joined row, before any completeness filter."""
    return select_measures(joined(data), columns)


def rows_with_enrollment_year(data: LoyaltyData) -> DataFrame:
    """Loyalty number, enrollment year and value of the joined rows whose cleaned year is known."""
    rows = data.joined if data.joined is not None else member_activity(
        data.members.select(KEY, "enrollment_year", CLV), data.activity.select(KEY)
    )
    return where_present(rows, "enrollment_year").select(KEY, "enrollment_year", CLV)


JOINED_MEASURES_SQL = BASE + """
SELECT salary, customer_lifetime_value, total_flights, distance, points_accumulated, points_redeemed,
       dollar_cost_points_redeemed
FROM member_activity"""

ROWS_WITH_ENROLLMENT_YEAR_SQL = BASE + """
SELECT loyalty_number, enrollment_year, customer_lifetime_value FROM member_activity
WHERE enrollment_year IS NOT NULL"""
