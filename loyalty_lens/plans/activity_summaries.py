"""How many accounts flew in any span of months, from small stored summaries.

A month's summary is a distinct-count sketch of the accounts that flew: a few kilobytes,
however many there were. Sketches merge, so late rows join their month without its
earlier rows, and a span of months needs nothing but its summaries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalty_lens.functions.columns import month_index, valid_period
from loyalty_lens.schemas import KEY
from loyalty_lens.sources.folders import committed, subfolders

#: The sketch has 2^14 counters: its standard error is 0.8%.
LOG_COUNTERS = 14


def monthly_summaries(activity: DataFrame) -> DataFrame:
    """One sketch per month of the accounts with flights: year, month, accounts."""
    flown = activity.where(F.col(KEY).isNotNull() & valid_period("year", "month") & (F.col("total_flights") > 0))
    return flown.groupBy("year", "month").agg(F.hll_sketch_agg(KEY, LOG_COUNTERS).alias("accounts"))


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the completely written versions of a summary table."""
    numbers = [int(name.split("=")[1]) for name in subfolders(spark, table_dir) if name.startswith("version=")]
    return sorted(n for n in numbers if committed(spark, os.path.join(table_dir, f"version={n}")))


def stored_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of a summary table."""
    return spark.read.parquet(os.path.join(table_dir, f"version={_versions(spark, table_dir)[-1]}"))


def add_to_summaries(spark: SparkSession, table_dir: str, activity: DataFrame) -> None:
    """Merge newly loaded rows into the summary table, as a new version of it. Adding rows twice changes nothing."""
    versions, new = _versions(spark, table_dir), monthly_summaries(activity)
    if versions:
        new = new.unionByName(stored_summaries(spark, table_dir)).groupBy("year", "month").agg(F.hll_union_agg("accounts").alias("accounts"))
    new.coalesce(1).write.mode("overwrite").parquet(os.path.join(table_dir, f"version={versions[-1] + 1 if versions else 0}"))


def active_accounts_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated accounts that flew in each period from one summarised month to the same or a later one.

    Rows and work depend on the number of months alone.
    """
    months = summaries.select("accounts", F.struct(month_index("year", "month").alias("at"), "year", "month").alias("m"))
    # Each month belongs to every period that starts at or before it and ends at or after it.
    span = Window.orderBy("m")
    firsts = F.collect_list("m").over(span.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lasts = F.collect_list("m").over(span.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    periods = months.select("accounts", firsts.alias("firsts"), lasts.alias("lasts"))
    periods = periods.select("accounts", F.explode("firsts").alias("from"), "lasts").select("accounts", "from", F.explode("lasts").alias("to"))
    return periods.groupBy("from", "to").agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("estimate")).select(
        F.col("from.year").alias("from_year"), F.col("from.month").alias("from_month"), F.col("to.year").alias("to_year"), F.col("to.month").alias("to_month"),
        F.col("estimate").cast("bigint").alias("approx_active_accounts"),
    )
