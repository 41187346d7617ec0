"""Scalar column functions.

Every function takes and returns a ``Column`` built from Spark's own
expressions, so the plans stay inside whole-stage code generation. All of
them give NULL on malformed input instead of raising, whether or not the
session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written in plain digits: optional sign, digits, optional fraction.
# A number as exports write it, an exponent included.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A calendar day written with zero padding, such as 2016-02-09.
PADDED_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Leading and trailing white space.
OUTER_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Text to a date; unpadded, impossible or malformed text gives NULL."""
    c = _col(c)
    text = c.cast("string")
    return F.when(text.rlike(PADDED_DATE_PATTERN), F.try_to_date(text, pattern))


def decimal_text(c: Column | str) -> Column:
    """Text with outer white space removed, or NULL unless it is a decimal number."""
    trimmed = F.regexp_replace(_col(c).cast("string"), OUTER_SPACE_PATTERN, "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed)


def as_double(c: Column | str) -> Column:
    """Text or number to a double; text that is not a decimal number gives NULL, and numbers keep their value."""
    c = _col(c)
    return F.when(F.typeof(c) == "string", decimal_text(c).try_cast("double")).otherwise(c.try_cast("double"))


def as_integer(c: Column | str, type_name: str = "int") -> Column:
    """Text or number to an integer, the fraction cut off toward zero.

    '2016.0' gives 2016. Text that is no number ('2016d'), NaN, infinities and
    values outside the type's range give NULL. Decimals keep all digits of a
    long account number, which a double would not.
    """
    text = F.regexp_replace(_col(c).cast("string"), OUTER_SPACE_PATTERN, "")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,6)").try_cast(type_name))


def default_if_null(c: Column | str, default) -> Column:
    """The default where the value is NULL; NaN is kept."""
    return F.coalesce(_col(c), F.lit(default))


def present_number(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def zero_if_missing(c: Column | str) -> Column:
    """NULL and NaN become 0.0."""
    c = _col(c)
    return F.when(is_missing(c), F.lit(0.0)).otherwise(c.cast("double"))


def valid_period(year: Column | str, month: Column | str) -> Column:
    """True when year and month are present and name a calendar month: years 1 to 9999, months 1 to 12."""
    year, month = _col(year), _col(month)
    return year.isNotNull() & month.isNotNull() & year.between(1, 9999) & month.between(1, 12)


def month_start(year: Column | str, month: Column | str) -> Column:
    """Day 1 of the given year and month, or NULL outside 1-9999 and 1-12."""
    year, month = _col(year), _col(month)
    ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by 1."""
    return _col(year).cast("int") * 12 + _col(month).cast("int") - 1


def two_decimal_label(c: Column | str) -> Column:
    """A value rounded half away from zero and written with two decimals.

    A negative value keeps its minus sign even when it rounds to zero.
    """
    c = _col(c)
    magnitude = F.format_string("%.2f", F.round(F.abs(c), 2))
    return F.when(c.isNotNull(), F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), magnitude))
