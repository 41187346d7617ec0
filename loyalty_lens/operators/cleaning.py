"""Typing of the three raw tables.

Cleaning removes no rows and changes no text. Every conversion is a
``try_*`` expression, so malformed values become NULL in both ANSI and
legacy mode, and each table is typed in one projection that Catalyst
collapses into its scan. The same functions type tables read from Parquet
(already partly typed) and from CSV (all text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalty_lens.functions.columns import as_double, as_integer, default_if_null, parse_date
from loyalty_lens.schemas import ACTIVITY_COLUMNS, ACTIVITY_NAMES, CALENDAR_COLUMNS, KEY, MEMBER_COLUMNS, MEMBER_NAMES


def _typed(df: DataFrame, name: str, type_name: str) -> Column:
    """A column in its type. Integers that arrive as text may have a fraction, as '2017.0' does."""
    c = F.col(name)
    if type_name == "string":
        return c.cast("string").alias(name)
    if type_name in ("int", "bigint") and df.schema[name].dataType.typeName() in ("string", "double", "float"):
        return as_integer(name, type_name).alias(name)
    return c.try_cast(type_name).alias(name)


def clean_members(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Type the member extract.

    salary: outer white space removed, then a decimal number or NULL.
    enrollment_year: a number with the fraction cut toward zero, or NULL.
    customer_lifetime_value: NULL becomes 0.0. Other columns keep their values.
    ``extra`` names further columns to carry through unchanged after them.
    """
    exprs = []
    for name, type_name in MEMBER_COLUMNS:
        if name == "salary":
            exprs.append(as_double(name).alias(name))
        elif name == "enrollment_year":
            exprs.append(as_integer(name).alias(name))
        elif name == "customer_lifetime_value":
            exprs.append(default_if_null(F.col(name).try_cast("double"), 0.0).alias(name))
        else:
            exprs.append(_typed(df, name, type_name))
    return df.select(*exprs, *(extra or []))


def clean_activity(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Type the activity rows: periods and flight counts as int, measures as double.

    Values are not corrected: NULL, NaN, negative points and months outside
    1 to 12 all stay. ``extra`` names further columns to carry through unchanged.
    """
    return df.select(*[_typed(df, name, type_name) for name, type_name in ACTIVITY_COLUMNS], *(extra or []))


def clean_with_others(members: DataFrame, activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables typed, with any further columns of the exports carried along after their own ones.

    A further column that both tables have is called ``activity_<name>`` on the activity side.
    """
    shared = {c: f"activity_{c}" for c in activity.columns if c in members.columns and c != KEY}
    activity = activity.withColumnsRenamed(shared)
    own = {*MEMBER_NAMES, *ACTIVITY_NAMES}
    others = [[f"`{c.replace('`', '``')}`" for c in df.columns if c not in own] for df in (members, activity)]
    return clean_members(members, extra=others[0]), clean_activity(activity, extra=others[1])


def clean_calendar(df: DataFrame) -> DataFrame:
    """Parse the four calendar columns as dates; malformed or impossible days give NULL."""
    return df.select(*[parse_date(name).alias(name) for name in CALENDAR_COLUMNS])
