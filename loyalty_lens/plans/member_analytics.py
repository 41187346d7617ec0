"""Member-level analytics: each member counted once, at its latest extract line.

Activity enters these plans through the settled statement or through
per-account aggregates, joined to current members on the key. Both sides
then hold at most one row per account (or per account and month), so no
join here meets a hot key with many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalty_lens.functions.columns import month_index, month_start, present_number, valid_period, zero_if_missing
from loyalty_lens.operators.joins import activity_keys
from loyalty_lens.operators.members import latest_lines
from loyalty_lens.operators.ranking import equal_groups, global_row_number
from loyalty_lens.operators.settlement import dedupe_activity
from loyalty_lens.plans.reference_sql import CLEAN_CALENDAR_CTE, CLEAN_MEMBERS_CTE, CURRENT, STATEMENT_AND_MEMBERS, with_ctes
from loyalty_lens.schemas import KEY

DIMENSIONS = ["gender", "education", "marital_status", "loyalty_card", "enrollment_year"]


def members_by_province(members: DataFrame) -> DataFrame:
    """Distinct members per province text of their latest line."""
    return latest_lines(members, columns=["province"]).groupBy("province").agg(F.count(F.lit(1)).alias("members"))


def member_grain_clv_summary(members: DataFrame) -> DataFrame:
    """Members and mean lifetime value per value of each demographic dimension.

    One aggregation over grouping sets (one set per dimension), so the
    current members are read and shuffled once for all five dimensions.
    """
    current = latest_lines(members, columns=[*DIMENSIONS, "customer_lifetime_value"]).select(
        *[F.col(d).cast("string").alias(d) for d in DIMENSIONS], "customer_lifetime_value"
    )
    grouped = current.groupingSets([[d] for d in DIMENSIONS], *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("customer_lifetime_value").alias("avg_clv"),
        F.grouping_id(*DIMENSIONS).alias("_gid"),
    )
    n = len(DIMENSIONS)
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(DIMENSIONS):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dimension = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dimension)
        value = F.when(F.col("_gid") == gid, F.col(d)).otherwise(value)
    return grouped.select(dimension.alias("dimension"), value.alias("value"), "members", "avg_clv")


def _current_with(members: DataFrame, *columns: str) -> DataFrame:
    return latest_lines(members, columns=list(columns)).select(KEY, *columns)


def enrollment_cohort_retention(members: DataFrame, stmt: DataFrame) -> DataFrame:
    """Share of each enrollment-year cohort that flew in each statement month (zero rows included)."""
    cohort = _current_with(members, "enrollment_year").where(F.col("enrollment_year").isNotNull())
    sizes = cohort.groupBy("enrollment_year").agg(F.count(F.lit(1)).alias("cohort_members"))
    months = stmt.select("year", "month").distinct()
    active = (
        stmt.where(F.col("total_flights") > 0)
        .select(KEY, "year", "month")
        .join(cohort, KEY)
        .groupBy("enrollment_year", "year", "month")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    # The grid pairs every month with every cohort; the cohort list is one
    # value per enrollment year, read once by a scalar subquery.
    cohort_list = sizes.select(F.collect_list("enrollment_year")).scalar()
    grid = months.select("year", "month", F.explode(cohort_list).alias("enrollment_year"))
    return (
        grid.join(sizes, "enrollment_year")
        .join(active, ["enrollment_year", "year", "month"], "left")
        .select(
            "enrollment_year",
            "year",
            "month",
            "cohort_members",
            F.coalesce("active_members", F.lit(0)).cast("bigint").alias("active_members"),
        )
        .withColumn("active_share", F.col("active_members") / F.col("cohort_members"))
    )


def cancellation_rate_by_cohort(members: DataFrame) -> DataFrame:
    """Members, cancellations and their ratio per enrollment year and card tier."""
    return (
        latest_lines(members)
        .where(F.col("enrollment_year").isNotNull())
        .groupBy("enrollment_year", "loyalty_card")
        .agg(F.count(F.lit(1)).alias("members"), F.count("cancellation_year").alias("cancelled"))
        .withColumn("cancellation_rate", F.col("cancelled") / F.col("members"))
    )


def _account_totals(stmt: DataFrame) -> DataFrame:
    """Per-account sums of the statement, missing points and costs as 0."""
    return stmt.groupBy(KEY).agg(
        F.sum(zero_if_missing("points_accumulated")).alias("points_accumulated"),
        F.sum(zero_if_missing("points_redeemed")).alias("points_redeemed"),
        F.sum(zero_if_missing("dollar_cost_points_redeemed")).alias("dollar_cost"),
        F.max(F.when(zero_if_missing("points_redeemed") > 0, 1).otherwise(0)).alias("_redeeming"),
        F.sum("total_flights").cast("bigint").alias("total_flights"),
        F.sum("distance").alias("distance"),
    )


def redemption_rate_by_province(members: DataFrame, stmt: DataFrame) -> DataFrame:
    """Points earned, redeemed, their ratio and redeeming members per province of residence."""
    per_account = _account_totals(stmt).join(_current_with(members, "province"), KEY)
    return (
        per_account.groupBy("province")
        .agg(
            F.sum("points_accumulated").alias("points_accumulated"),
            F.sum("points_redeemed").alias("points_redeemed"),
            F.sum("dollar_cost").alias("dollar_cost"),
            F.sum("_redeeming").cast("bigint").alias("redeeming_members"),
        )
        .select(
            "province",
            "points_accumulated",
            "points_redeemed",
            "dollar_cost",
            F.when(F.col("points_accumulated") != 0, F.col("points_redeemed") / F.col("points_accumulated")).alias(
                "redemption_rate"
            ),
            "redeeming_members",
        )
    )


def points_rollup_province_year(members: DataFrame, stmt: DataFrame) -> DataFrame:
    """Points by province and year with per-province, per-year and overall subtotals (a cube)."""
    per_account_year = stmt.groupBy(KEY, "year").agg(F.sum(zero_if_missing("points_accumulated")).alias("points"))
    rows = per_account_year.join(_current_with(members, "province"), KEY)
    cube = rows.cube("province", "year").agg(F.sum("points").alias("points"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, "province_year")
        .when(F.col("_gid") == 1, "province")
        .when(F.col("_gid") == 2, "year")
        .otherwise("total")
    )
    return cube.select(level.alias("level"), "province", "year", "points")


def clv_decile_activity(members: DataFrame, stmt: DataFrame) -> DataFrame:
    """Ten equal member groups by lifetime value, with their mean flights.

    Members are ranked by (value, loyalty_number) with a distributed global
    row number, then cut by the NTILE rule.
    """
    current = _current_with(members, "customer_lifetime_value").where(~F.isnan("customer_lifetime_value"))
    flights = stmt.groupBy(KEY).agg(F.sum("total_flights").alias("_flights"))
    ranked = global_row_number(current, [F.col("customer_lifetime_value"), F.col(KEY)], "_pos")
    total = current.select(F.count(F.lit(1))).scalar()
    return (
        ranked.join(flights, KEY, "left")
        .withColumn("decile", equal_groups(F.col("_pos"), total, 10))
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.min("customer_lifetime_value").alias("min_clv"),
            F.max("customer_lifetime_value").alias("max_clv"),
            F.avg(F.coalesce(F.col("_flights"), F.lit(0))).alias("avg_flights"),
        )
    )


def salary_band_clv(members: DataFrame, band: float = 20000.0) -> DataFrame:
    """Members, mean salary and mean lifetime value per salary band of ``band``."""
    return (
        latest_lines(members)
        .where(F.col("salary").isNotNull())
        .withColumn("band_low", (F.floor(F.col("salary") / band) * band).cast("double"))
        .groupBy("band_low")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.avg("salary").alias("avg_salary"),
            F.avg("customer_lifetime_value").alias("avg_clv"),
        )
    )


def _valid_distinct_activity(activity: DataFrame) -> DataFrame:
    return dedupe_activity(activity.where(F.col(KEY).isNotNull() & valid_period("year", "month")))


def companion_share_by_card(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Share of flights booked with companions per card tier of the latest member line."""
    per_account = _valid_distinct_activity(activity).groupBy(KEY).agg(
        F.sum("flights_booked").cast("bigint").alias("flights_booked"),
        F.sum("flights_with_companions").cast("bigint").alias("flights_with_companions"),
    )
    per_card = (
        per_account.join(_current_with(members, "loyalty_card"), KEY)
        .groupBy("loyalty_card")
        .agg(
            F.sum("flights_booked").cast("bigint").alias("flights_booked"),
            F.sum("flights_with_companions").cast("bigint").alias("flights_with_companions"),
        )
    )
    both = F.col("flights_booked") + F.col("flights_with_companions")
    return per_card.withColumn(
        "companion_share", F.when(both != 0, F.col("flights_with_companions") / both)
    )


def distance_per_flight_by_province(members: DataFrame, stmt: DataFrame) -> DataFrame:
    """Flights, distance and km per flight per province of residence."""
    per_account = stmt.groupBy(KEY).agg(
        F.sum("total_flights").cast("bigint").alias("total_flights"), F.sum("distance").alias("distance")
    )
    return (
        per_account.join(_current_with(members, "province"), KEY)
        .groupBy("province")
        .agg(F.sum("total_flights").cast("bigint").alias("total_flights"), F.sum("distance").alias("distance"))
        .withColumn(
            "km_per_flight", F.when(F.col("total_flights") != 0, F.col("distance") / F.col("total_flights"))
        )
    )


def redemption_value_per_point(activity: DataFrame) -> DataFrame:
    """Dollar cost per redeemed point per activity month, over distinct redemption rows."""
    rows = _valid_distinct_activity(activity).where(
        (F.col("points_redeemed") > 0) & ~F.isnan("points_redeemed") & present_number("dollar_cost_points_redeemed")
    )
    return (
        rows.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("redemptions"),
            F.sum("points_redeemed").alias("points_redeemed"),
            F.sum("dollar_cost_points_redeemed").alias("dollar_cost"),
        )
        .withColumn("cad_per_point", F.col("dollar_cost") / F.col("points_redeemed"))
    )


def enrollment_seasonality(members: DataFrame) -> DataFrame:
    """Enrollments per enrollment month and type, with each month's share of its type."""
    counts = latest_lines(members, columns=["enrollment_month", "enrollment_type"]).groupBy("enrollment_month", "enrollment_type").agg(
        F.count(F.lit(1)).alias("members")
    )
    # The window runs over the aggregated (month, type) rows only.
    per_type = Window.partitionBy("enrollment_type")
    return counts.withColumn("share", F.col("members") / F.sum("members").over(per_type))


def member_engagement_profile(members: DataFrame, stmt: DataFrame) -> DataFrame:
    """Per member: active months, flights, points and months since last active."""
    idx = month_index("year", "month")
    per_account = stmt.groupBy(KEY).agg(
        F.count(F.when(F.col("total_flights") > 0, 1)).alias("active_months"),
        F.sum("total_flights").cast("bigint").alias("_flights"),
        F.sum(zero_if_missing("points_accumulated")).alias("_points"),
        F.max(F.when(F.col("total_flights") > 0, idx)).alias("_last"),
    )
    latest = stmt.select(F.max(idx)).scalar()
    keys = members.select(KEY).distinct()
    return keys.join(per_account, KEY, "left").select(
        KEY,
        F.coalesce("active_months", F.lit(0)).cast("bigint").alias("active_months"),
        F.coalesce("_flights", F.lit(0)).cast("bigint").alias("total_flights"),
        F.coalesce("_points", F.lit(0.0)).alias("total_points"),
        F.floor(F.col("_last") / 12).cast("int").alias("last_active_year"),
        (F.col("_last") % 12 + 1).cast("int").alias("last_active_month"),
        (F.lit(latest) - F.col("_last")).cast("int").alias("months_since_active"),
    )


def orphan_activity(activity: DataFrame, members: DataFrame) -> DataFrame:
    """Activity under loyalty numbers that no member line has, per number.

    Member lines are grouped together with the activity. Spark may move an anti join
    below the grouping, where it sorts all rows of a pooled account in one task.
    """
    rows = activity.select(KEY, "total_flights", "points_accumulated", "loaded_at", F.lit(False).alias("_member"))
    lines = members.select(KEY, F.lit(True).alias("_member"))
    return (
        rows.unionByName(lines, allowMissingColumns=True)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("activity_rows"),
            F.sum("total_flights").cast("bigint").alias("total_flights"),
            F.sum("points_accumulated").alias("points_accumulated"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.bool_or("_member").alias("_member"),
        )
        .where(~F.col("_member"))
        .drop("_member")
    )


def members_without_activity(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Members that no activity row carries, with details of their latest line."""
    return (
        _current_with(members, "province", "enrollment_year", "cancellation_year")
        .join(activity_keys(activity), KEY, "left_anti")
    )


def flights_per_quarter(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Flights, distance and rows per calendar quarter, months mapped by the calendar.

    The month map has one row per calendar month, a size fixed by the
    calendar rather than by the activity, so it is broadcast.
    """
    month_map = (
        calendar.where(F.col("start_of_the_month").isNotNull() & F.col("start_of_the_quarter").isNotNull())
        .select(F.col("start_of_the_month").alias("_month_start"), F.col("start_of_the_quarter").alias("quarter_start"))
        .distinct()
    )
    rows = activity.where(valid_period("year", "month")).withColumn(
        "_month_start", month_start("year", "month")
    )
    return (
        rows.join(F.broadcast(month_map), "_month_start")
        .groupBy("quarter_start")
        .agg(
            F.sum("total_flights").cast("bigint").alias("total_flights"),
            F.sum("distance").alias("distance"),
            F.count(F.lit(1)).alias("activity_rows"),
        )
    )


def activity_concentration(activity: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` accounts by activity rows, with their share of rows and flights."""
    keyed = activity.where(F.col(KEY).isNotNull())
    totals = keyed.select(
        F.struct(F.count(F.lit(1)).alias("rows"), F.sum("total_flights").alias("flights"))
    ).scalar()
    per_key = keyed.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_flights").cast("bigint").alias("flights")
    )
    # A global ORDER BY ... LIMIT is a distributed top-k: each task keeps its
    # own best ``top`` rows, and only those meet in the final merge.
    leaders = per_key.orderBy(F.desc("rows"), F.asc(KEY)).limit(top)
    w = Window.orderBy(F.desc("rows"), F.asc(KEY))
    return leaders.select(
        F.row_number().over(w).cast("int").alias("rank"),
        KEY,
        "rows",
        "flights",
        F.try_divide(F.col("rows"), totals.getField("rows")).alias("row_share"),
        F.try_divide(F.col("flights"), totals.getField("flights")).alias("flight_share"),
    )


# Reference statements (DuckDB) over the raw tables.

_ZERO = "CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"

MEMBERS_BY_PROVINCE_SQL = CURRENT + """
SELECT province, count(*) AS members FROM current_members GROUP BY province"""

MEMBER_GRAIN_CLV_SUMMARY_SQL = CURRENT + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(*) AS members, "
    f"avg(customer_lifetime_value) AS avg_clv FROM current_members GROUP BY {d}"
    for d in DIMENSIONS
)

CANCELLATION_RATE_BY_COHORT_SQL = CURRENT + """
SELECT enrollment_year, loyalty_card, count(*) AS members, count(cancellation_year) AS cancelled,
       count(cancellation_year) / count(*) AS cancellation_rate
FROM current_members WHERE enrollment_year IS NOT NULL GROUP BY enrollment_year, loyalty_card"""

SALARY_BAND_CLV_SQL = CURRENT + """
SELECT floor(salary / 20000) * 20000 AS band_low, count(*) AS members, avg(salary) AS avg_salary,
       avg(customer_lifetime_value) AS avg_clv
FROM current_members WHERE salary IS NOT NULL GROUP BY band_low"""

ENROLLMENT_SEASONALITY_SQL = CURRENT + """
SELECT enrollment_month, enrollment_type, count(*) AS members,
       count(*) / sum(count(*)) OVER (PARTITION BY enrollment_type) AS share
FROM current_members GROUP BY enrollment_month, enrollment_type"""

MEMBERS_WITHOUT_ACTIVITY_SQL = CURRENT + """
SELECT loyalty_number, province, enrollment_year, cancellation_year FROM current_members
WHERE loyalty_number NOT IN (SELECT loyalty_number FROM flight_activity WHERE loyalty_number IS NOT NULL)"""

ORPHAN_ACTIVITY_SQL = """
SELECT loyalty_number, count(*) AS activity_rows, CAST(sum(total_flights) AS BIGINT) AS total_flights,
       sum(points_accumulated) AS points_accumulated, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM flight_activity
WHERE loyalty_number IS NOT NULL AND loyalty_number NOT IN (SELECT loyalty_number FROM loyalty_history)
GROUP BY loyalty_number"""

FLIGHTS_PER_QUARTER_SQL = with_ctes(CLEAN_CALENDAR_CTE) + """,
map AS (SELECT DISTINCT start_of_the_month, start_of_the_quarter FROM clean_calendar
        WHERE start_of_the_month IS NOT NULL AND start_of_the_quarter IS NOT NULL)
SELECT start_of_the_quarter AS quarter_start, CAST(sum(total_flights) AS BIGINT) AS total_flights,
       sum(distance) AS distance, count(*) AS activity_rows
FROM flight_activity a JOIN map ON map.start_of_the_month = make_date(a.year, a.month, 1)
WHERE a.month BETWEEN 1 AND 12 GROUP BY start_of_the_quarter"""

ACTIVITY_CONCENTRATION_SQL = """
WITH k AS (SELECT loyalty_number, count(*) AS rows, CAST(sum(total_flights) AS BIGINT) AS flights
           FROM flight_activity WHERE loyalty_number IS NOT NULL GROUP BY loyalty_number),
t AS (SELECT sum(rows) AS r, sum(flights) AS f FROM k)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, loyalty_number) AS INTEGER) AS rank, loyalty_number, rows, flights,
       rows / t.r AS row_share, flights / t.f AS flight_share
FROM k, t ORDER BY rows DESC, loyalty_number LIMIT 20"""

COMPANION_SHARE_BY_CARD_SQL = CURRENT + """,
d AS (SELECT DISTINCT * FROM flight_activity
      WHERE loyalty_number IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12)
SELECT c.loyalty_card, CAST(sum(d.flights_booked) AS BIGINT) AS flights_booked,
       CAST(sum(d.flights_with_companions) AS BIGINT) AS flights_with_companions,
       CASE WHEN sum(d.flights_booked) + sum(d.flights_with_companions) <> 0
            THEN sum(d.flights_with_companions) / (sum(d.flights_booked) + sum(d.flights_with_companions)) END
         AS companion_share
FROM d JOIN current_members c USING (loyalty_number) GROUP BY c.loyalty_card"""

REDEMPTION_VALUE_PER_POINT_SQL = """
WITH d AS (SELECT DISTINCT * FROM flight_activity
           WHERE loyalty_number IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
             AND points_redeemed > 0 AND NOT isnan(points_redeemed)
             AND dollar_cost_points_redeemed IS NOT NULL AND NOT isnan(dollar_cost_points_redeemed))
SELECT year, month, count(*) AS redemptions, sum(points_redeemed) AS points_redeemed,
       sum(dollar_cost_points_redeemed) AS dollar_cost,
       sum(dollar_cost_points_redeemed) / sum(points_redeemed) AS cad_per_point
FROM d GROUP BY year, month"""

ENROLLMENT_COHORT_RETENTION_SQL = STATEMENT_AND_MEMBERS + """,
cohort AS (SELECT loyalty_number, enrollment_year FROM current_members WHERE enrollment_year IS NOT NULL),
sizes AS (SELECT enrollment_year, count(*) AS cohort_members FROM cohort GROUP BY enrollment_year),
months AS (SELECT DISTINCT year, month FROM member_month_statement),
active AS (SELECT c.enrollment_year, s.year, s.month, count(*) AS active_members
           FROM member_month_statement s JOIN cohort c USING (loyalty_number)
           WHERE s.total_flights > 0 GROUP BY ALL)
SELECT z.enrollment_year, m.year, m.month, z.cohort_members, coalesce(a.active_members, 0) AS active_members,
       coalesce(a.active_members, 0) / z.cohort_members AS active_share
FROM sizes z CROSS JOIN months m
LEFT JOIN active a ON a.enrollment_year = z.enrollment_year AND a.year = m.year AND a.month = m.month"""

REDEMPTION_RATE_BY_PROVINCE_SQL = STATEMENT_AND_MEMBERS + f"""
SELECT c.province, sum({_ZERO.format(c='s.points_accumulated')}) AS points_accumulated,
       sum({_ZERO.format(c='s.points_redeemed')}) AS points_redeemed,
       sum({_ZERO.format(c='s.dollar_cost_points_redeemed')}) AS dollar_cost,
       CASE WHEN sum({_ZERO.format(c='s.points_accumulated')}) <> 0
            THEN sum({_ZERO.format(c='s.points_redeemed')}) / sum({_ZERO.format(c='s.points_accumulated')}) END
         AS redemption_rate,
       count(DISTINCT CASE WHEN {_ZERO.format(c='s.points_redeemed')} > 0 THEN s.loyalty_number END)
         AS redeeming_members
FROM member_month_statement s JOIN current_members c USING (loyalty_number) GROUP BY c.province"""

POINTS_ROLLUP_PROVINCE_YEAR_SQL = STATEMENT_AND_MEMBERS + f"""
SELECT CASE grouping(c.province, s.year) WHEN 0 THEN 'province_year' WHEN 1 THEN 'province'
                                         WHEN 2 THEN 'year' ELSE 'total' END AS level,
       c.province, s.year, sum({_ZERO.format(c='s.points_accumulated')}) AS points
FROM member_month_statement s JOIN current_members c USING (loyalty_number)
GROUP BY CUBE (c.province, s.year)"""

CLV_DECILE_ACTIVITY_SQL = STATEMENT_AND_MEMBERS + """,
f AS (SELECT loyalty_number, sum(total_flights) AS flights FROM member_month_statement GROUP BY loyalty_number),
r AS (SELECT c.loyalty_number, c.customer_lifetime_value AS clv, coalesce(f.flights, 0) AS flights,
             ntile(10) OVER (ORDER BY c.customer_lifetime_value, c.loyalty_number) AS decile
      FROM current_members c LEFT JOIN f USING (loyalty_number)
      WHERE NOT isnan(c.customer_lifetime_value))
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS members, min(clv) AS min_clv, max(clv) AS max_clv,
       avg(flights) AS avg_flights
FROM r GROUP BY decile"""

DISTANCE_PER_FLIGHT_BY_PROVINCE_SQL = STATEMENT_AND_MEMBERS + """
SELECT c.province, CAST(sum(s.total_flights) AS BIGINT) AS total_flights, sum(s.distance) AS distance,
       CASE WHEN sum(s.total_flights) <> 0 THEN sum(s.distance) / sum(s.total_flights) END AS km_per_flight
FROM member_month_statement s JOIN current_members c USING (loyalty_number) GROUP BY c.province"""

MEMBER_ENGAGEMENT_PROFILE_SQL = STATEMENT_AND_MEMBERS + f""",
latest AS (SELECT max(year * 12 + month - 1) AS idx FROM member_month_statement),
per AS (SELECT loyalty_number, count(CASE WHEN total_flights > 0 THEN 1 END) AS active_months,
               CAST(sum(total_flights) AS BIGINT) AS total_flights,
               sum({_ZERO.format(c='points_accumulated')}) AS total_points,
               max(CASE WHEN total_flights > 0 THEN year * 12 + month - 1 END) AS last_idx
        FROM member_month_statement GROUP BY loyalty_number)
SELECT k.loyalty_number, coalesce(p.active_months, 0) AS active_months,
       coalesce(p.total_flights, 0) AS total_flights, coalesce(p.total_points, 0.0) AS total_points,
       CAST(p.last_idx // 12 AS INTEGER) AS last_active_year, CAST(p.last_idx % 12 + 1 AS INTEGER) AS last_active_month,
       CAST(latest.idx - p.last_idx AS INTEGER) AS months_since_active
FROM (SELECT DISTINCT loyalty_number FROM loyalty_history) k LEFT JOIN per p USING (loyalty_number), latest"""

CURRENT_MEMBERS_SQL = CURRENT + """
SELECT * FROM current_members"""

MEMBER_HISTORY_SCD2_SQL = with_ctes(CLEAN_MEMBERS_CTE) + """,
versions AS (SELECT DISTINCT ON (loyalty_number, extracted_at) * FROM clean_members)
SELECT loyalty_number, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY loyalty_number ORDER BY extracted_at) AS valid_to,
       lead(extracted_at) OVER (PARTITION BY loyalty_number ORDER BY extracted_at) IS NULL AS is_current,
       province, loyalty_card, customer_lifetime_value, cancellation_year, cancellation_month
FROM versions"""


def member_tier_migration(members: DataFrame) -> DataFrame:
    """Card-tier moves between a member's consecutive extracts.

    One row per (from_card, to_card), NULL a tier of its own, counting the
    consecutive pairs of distinct extracts (transitions, same tier included)
    and the members making them. The window is per member, one row per extract.
    """
    versions = members.select(KEY, "extracted_at", "loyalty_card").dropDuplicates([KEY, "extracted_at"])
    w = Window.partitionBy(KEY).orderBy("extracted_at")
    pairs = versions.select(
        KEY,
        F.lag("loyalty_card").over(w).alias("from_card"),
        F.col("loyalty_card").alias("to_card"),
        F.row_number().over(w).alias("_n"),
    ).where(F.col("_n") > 1)
    return pairs.groupBy("from_card", "to_card").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct(KEY).alias("members")
    )


MEMBER_TIER_MIGRATION_SQL = """
WITH v AS (SELECT DISTINCT ON (loyalty_number, extracted_at) loyalty_number, extracted_at, loyalty_card
           FROM loyalty_history),
p AS (SELECT loyalty_number, lag(loyalty_card) OVER w AS from_card, loyalty_card AS to_card,
             row_number() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY loyalty_number ORDER BY extracted_at))
SELECT from_card, to_card, count(*) AS transitions, count(DISTINCT loyalty_number) AS members
FROM p WHERE n > 1 GROUP BY from_card, to_card"""


def points_liability_by_card(members: DataFrame, stmt: DataFrame) -> DataFrame:
    """Outstanding points (earned minus redeemed over the whole statement) per card tier.

    Accounts are matched to the card of their latest member line; accounts
    without a member line are reported under the tier 'no member line' so
    the total still equals the programme-wide liability. Missing points count as 0.
    """
    per_account = stmt.groupBy(KEY).agg(
        F.sum(zero_if_missing("points_accumulated")).alias("earned"),
        F.sum(zero_if_missing("points_redeemed")).alias("redeemed"),
    )
    cards = _current_with(members, "loyalty_card").withColumn("_member", F.lit(True))
    joined = per_account.join(cards, KEY, "left")
    tier = F.when(F.col("_member").isNull(), F.lit("no member line")).otherwise(F.col("loyalty_card"))
    return (
        joined.groupBy(tier.alias("loyalty_card"))
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("earned").alias("earned"),
            F.sum("redeemed").alias("redeemed"),
        )
        .withColumn("outstanding", F.col("earned") - F.col("redeemed"))
    )


POINTS_LIABILITY_BY_CARD_SQL = STATEMENT_AND_MEMBERS + f""",
per_account AS (SELECT loyalty_number, sum({_ZERO.format(c='points_accumulated')}) AS earned,
                       sum({_ZERO.format(c='points_redeemed')}) AS redeemed
                FROM member_month_statement GROUP BY loyalty_number)
SELECT CASE WHEN c.loyalty_number IS NULL THEN 'no member line' ELSE c.loyalty_card END AS loyalty_card,
       count(*) AS accounts, sum(p.earned) AS earned, sum(p.redeemed) AS redeemed,
       sum(p.earned) - sum(p.redeemed) AS outstanding
FROM per_account p LEFT JOIN current_members c USING (loyalty_number)
GROUP BY 1"""
