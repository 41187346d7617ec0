"""The cleaned tables of one run, and how to load them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loyalty_lens.operators.cleaning import clean_calendar, clean_with_others
from loyalty_lens.sources.tables import read_table


@dataclass(frozen=True)
class RawTables:
    """The three landing tables as received."""

    members: DataFrame
    activity: DataFrame
    calendar: DataFrame


@dataclass(frozen=True)
class LoyaltyData:
    """Cleaned member lines, activity rows and calendar days.

    ``joined`` optionally holds a materialized member_activity table; when
    it is absent, plans build the join lazily from ``members`` and ``activity``.
    """

    members: DataFrame
    activity: DataFrame
    calendar: DataFrame
    joined: DataFrame | None = field(default=None)


def load_raw(spark: SparkSession, folder: str) -> RawTables:
    """Read the raw member, activity and calendar tables from a folder of Parquet tables."""
    return RawTables(
        members=read_table(spark, folder, "loyalty_history"),
        activity=read_table(spark, folder, "flight_activity"),
        calendar=read_table(spark, folder, "calendar_days"),
    )


def clean(raw: RawTables) -> LoyaltyData:
    """Type the three raw tables. Further columns of the member and activity tables are kept."""
    members, activity = clean_with_others(raw.members, raw.activity)
    return LoyaltyData(members=members, activity=activity, calendar=clean_calendar(raw.calendar))


def load_data(spark: SparkSession, folder: str) -> LoyaltyData:
    """Read and clean the three tables of a folder."""
    return clean(load_raw(spark, folder))
