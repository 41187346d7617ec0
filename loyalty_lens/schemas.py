"""Column names and types of the raw and cleaned tables."""

from __future__ import annotations

KEY = "loyalty_number"

# Raw member extract, in table order, with the type each column has after cleaning.
MEMBER_COLUMNS: list[tuple[str, str]] = [
    ("loyalty_number", "bigint"),
    ("country", "string"),
    ("province", "string"),
    ("city", "string"),
    ("postal_code", "string"),
    ("gender", "string"),
    ("education", "string"),
    ("salary", "double"),
    ("marital_status", "string"),
    ("loyalty_card", "string"),
    ("customer_lifetime_value", "double"),
    ("enrollment_type", "string"),
    ("enrollment_year", "int"),
    ("enrollment_month", "int"),
    ("cancellation_year", "int"),
    ("cancellation_month", "int"),
    ("extracted_at", "timestamp"),
]

# Monthly flight activity, in table order, with types after cleaning.
ACTIVITY_COLUMNS: list[tuple[str, str]] = [
    ("loyalty_number", "bigint"),
    ("year", "int"),
    ("month", "int"),
    ("flights_booked", "int"),
    ("flights_with_companions", "int"),
    ("total_flights", "int"),
    ("distance", "double"),
    ("points_accumulated", "double"),
    ("points_redeemed", "double"),
    ("dollar_cost_points_redeemed", "double"),
    ("loaded_at", "timestamp"),
    ("source_file", "string"),
]

# The calendar: four date columns, received as text.
CALENDAR_COLUMNS: list[str] = ["date", "start_of_the_year", "start_of_the_quarter", "start_of_the_month"]

# Columns that the landing adds to the programme's exports.
LANDING_COLUMNS: list[str] = ["extracted_at", "loaded_at", "source_file"]

# The seven numeric measures of the correlation matrix, in matrix order.
MEASURES: list[str] = [
    "salary",
    "customer_lifetime_value",
    "total_flights",
    "distance",
    "points_accumulated",
    "points_redeemed",
    "dollar_cost_points_redeemed",
]

# Raw member columns that arrive as text and are typed by cleaning.
MEMBER_TEXT_COLUMNS = {"salary", "enrollment_year"}

MEMBER_NAMES = [c for c, _ in MEMBER_COLUMNS]
ACTIVITY_NAMES = [c for c, _ in ACTIVITY_COLUMNS]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as 'a bigint, b string'."""
    return ", ".join(f"{c} {t}" for c, t in columns)


# The raw member extract as landed: salary and enrollment year are text.
RAW_MEMBER_COLUMNS: list[tuple[str, str]] = [
    (c, "string" if c in MEMBER_TEXT_COLUMNS else t) for c, t in MEMBER_COLUMNS
]
