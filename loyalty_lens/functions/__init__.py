"""Column expressions used by the cleaning and analysis plans."""

from loyalty_lens.functions.columns import (
    as_double,
    as_integer,
    decimal_text,
    default_if_null,
    is_missing,
    month_index,
    month_start,
    parse_date,
    present_number,
    two_decimal_label,
    valid_period,
)

__all__ = [
    "as_double",
    "as_integer",
    "decimal_text",
    "default_if_null",
    "is_missing",
    "month_index",
    "month_start",
    "parse_date",
    "present_number",
    "two_decimal_label",
    "valid_period",
]
