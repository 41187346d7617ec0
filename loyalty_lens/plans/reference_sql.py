"""Reference SQL (DuckDB dialect) for the cleaned tables and the joined view.

Each analysis module builds its own reference statement on these common
table expressions; tests run the statement in DuckDB over the same Parquet
tables and compare it with the Spark plan. The raw tables are visible under
their own names: loyalty_history, flight_activity, calendar_days.
"""

# Member lines typed as the cleaning step types them.
CLEAN_MEMBERS_CTE = r"""
clean_members AS (
  SELECT CAST(loyalty_number AS BIGINT) AS loyalty_number, country, province, city, postal_code,
         gender, education,
         CASE WHEN regexp_full_match(regexp_replace(salary, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(regexp_replace(salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS salary,
         marital_status, loyalty_card,
         coalesce(CAST(customer_lifetime_value AS DOUBLE), 0.0) AS customer_lifetime_value,
         enrollment_type,
         CASE WHEN NOT isnan(TRY_CAST(trim(enrollment_year) AS DOUBLE))
              THEN TRY_CAST(trunc(TRY_CAST(trim(enrollment_year) AS DOUBLE)) AS INTEGER) END AS enrollment_year,
         CAST(enrollment_month AS INTEGER) AS enrollment_month,
         CAST(cancellation_year AS INTEGER) AS cancellation_year,
         CAST(cancellation_month AS INTEGER) AS cancellation_month,
         extracted_at
  FROM loyalty_history
)"""

# Activity rows typed as the cleaning step types them.
CLEAN_ACTIVITY_CTE = r"""
clean_activity AS (
  SELECT CAST(loyalty_number AS BIGINT) AS loyalty_number, CAST(year AS INTEGER) AS year,
         CAST(month AS INTEGER) AS month, CAST(flights_booked AS INTEGER) AS flights_booked,
         CAST(flights_with_companions AS INTEGER) AS flights_with_companions,
         CAST(total_flights AS INTEGER) AS total_flights, CAST(distance AS DOUBLE) AS distance,
         CAST(points_accumulated AS DOUBLE) AS points_accumulated,
         CAST(points_redeemed AS DOUBLE) AS points_redeemed,
         CAST(dollar_cost_points_redeemed AS DOUBLE) AS dollar_cost_points_redeemed,
         loaded_at, source_file
  FROM flight_activity
)"""

# Calendar text parsed as dates; unpadded or impossible days give NULL.
CLEAN_CALENDAR_CTE = r"""
clean_calendar AS (
  SELECT """ + ",\n         ".join(
    f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END AS {c}"
    for c in ("date", "start_of_the_year", "start_of_the_quarter", "start_of_the_month")
) + """
  FROM calendar_days
)"""

# The left join of member lines to activity rows.
MEMBER_ACTIVITY_CTE = r"""
member_activity AS (
  SELECT m.*, a.year, a.month, a.flights_booked, a.flights_with_companions, a.total_flights,
         a.distance, a.points_accumulated, a.points_redeemed, a.dollar_cost_points_redeemed,
         a.loaded_at, a.source_file
  FROM clean_members m LEFT JOIN clean_activity a ON m.loyalty_number = a.loyalty_number
)"""

# Latest line per member.
CURRENT_MEMBERS_CTE = r"""
current_members AS (
  SELECT * FROM clean_members
  QUALIFY row_number() OVER (PARTITION BY loyalty_number ORDER BY extracted_at DESC) = 1
)"""

# Settled member-month statement: distinct rows, restatements applied.
STATEMENT_CTE = r"""
valid_activity AS (
  SELECT DISTINCT * FROM clean_activity
  WHERE loyalty_number IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
),
flagged AS (
  SELECT *, source_file LIKE '%/restated/%' AS restated,
         max(CASE WHEN source_file LIKE '%/restated/%' THEN loaded_at END)
           OVER (PARTITION BY loyalty_number, year, month) AS last_restated
  FROM valid_activity
),
member_month_statement AS (
  SELECT loyalty_number, year, month, count(*) AS rows_used,
         CAST(sum(total_flights) AS BIGINT) AS total_flights, sum(distance) AS distance,
         sum(points_accumulated) AS points_accumulated, sum(points_redeemed) AS points_redeemed,
         sum(dollar_cost_points_redeemed) AS dollar_cost_points_redeemed,
         max(loaded_at) AS last_loaded_at
  FROM flagged
  WHERE last_restated IS NULL OR (restated AND loaded_at = last_restated)
  GROUP BY loyalty_number, year, month
)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause of the given common table expressions."""
    return "WITH " + ",".join(ctes)


BASE = with_ctes(CLEAN_MEMBERS_CTE, CLEAN_ACTIVITY_CTE, MEMBER_ACTIVITY_CTE)
CURRENT = with_ctes(CLEAN_MEMBERS_CTE, CURRENT_MEMBERS_CTE)
STATEMENT = with_ctes(CLEAN_ACTIVITY_CTE, STATEMENT_CTE)
STATEMENT_AND_MEMBERS = with_ctes(CLEAN_MEMBERS_CTE, CURRENT_MEMBERS_CTE, CLEAN_ACTIVITY_CTE, STATEMENT_CTE)
