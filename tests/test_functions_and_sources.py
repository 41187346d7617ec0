"""Column functions and CSV sources on odd values."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from loyalty_lens.functions import as_double, as_integer, default_if_null, month_start, parse_date, two_decimal_label


def _values(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_parse_date(spark):
    got = _values(spark, ["2016-02-29", "2017-02-30", "2016-3-9", "2018-06-31", None, "junk", "2018-12-01"], "v string", parse_date)
    assert got == [dt.date(2016, 2, 29), None, None, None, None, None, dt.date(2018, 12, 1)]


def test_as_integer_cuts_fractions_and_rejects_text(spark):
    got = _values(spark, ["2016", "2016.0", " 2017 ", "unknown", "", None, "-2016.7", "3e10", "NaN"], "v string", as_integer)
    assert got == [2016, 2016, 2017, None, None, None, -2016, None, None]


def test_as_double_reads_decimal_text_only(spark):
    got = _values(spark, ["72000", "72000.0", " 72000 ", "n/a", "", None, "-53097", ".5", "1e5"], "v string", as_double)
    assert got == [72000.0, 72000.0, 72000.0, None, None, None, -53097.0, 0.5, None]


def test_as_double_keeps_numbers(spark):
    assert _values(spark, [12500000.0, 1e-9, None], "v double", as_double) == [12500000.0, 1e-9, None]
    assert _values(spark, [12500000, -3], "v bigint", as_double) == [12500000.0, -3.0]


def test_default_if_null_keeps_nan(spark):
    got = _values(spark, [None, float("nan"), -3.0], "v double", lambda c: default_if_null(c, 0.0))
    assert got[0] == 0.0 and got[1] != got[1] and got[2] == -3.0


def test_month_start(spark):
    df = spark.createDataFrame([(2017, 1), (2018, 12), (2018, 0), (2018, 13), (None, 5), (0, 5)], "y int, m int")
    got = [r[0] for r in df.select(month_start("y", "m")).collect()]
    assert got == [dt.date(2017, 1, 1), dt.date(2018, 12, 1), None, None, None, None]


def test_two_decimal_labels(spark):
    got = _values(spark, [0.915, -0.004, 1.0, -1.0, None, 0.125, -0.999], "v double", two_decimal_label)
    assert got == ["0.92", "-0.00", "1.00", "-1.00", None, "0.13", "-1.00"]


def test_integers_written_with_a_fraction(spark):
    from loyalty_lens.operators.cleaning import clean_activity
    from loyalty_lens.schemas import ACTIVITY_NAMES

    text = {name: "7.0" for name in ACTIVITY_NAMES} | {"year": " 2017.0 ", "month": "2d", "loaded_at": "2017-02-01", "total_flights": "many"}
    df = spark.createDataFrame([tuple(text.values())], ", ".join(f"{n} string" for n in ACTIVITY_NAMES))
    row = clean_activity(df).first()
    assert (row.loyalty_number, row.year, row.month, row.flights_booked, row.total_flights) == (7, 2017, None, 7, None)
