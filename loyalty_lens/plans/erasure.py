"""Erases members who asked for it from stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalty_lens.schemas import KEY

#: Up to so many requests, about 20 MB in memory, are sent to every executor.
FEW_REQUESTS = 500_000


def searched_by_hash(requests: DataFrame) -> DataFrame:
    """The same requests, marked so that tables are searched for them with a hash join.

    A merge join would sort whole tables, and all rows of a pooled account in one task.
    """
    return requests.hint("broadcast" if requests.count() <= FEW_REQUESTS else "shuffle_hash")


def _erase(spark: SparkSession, path: str, requests: DataFrame, staging: str) -> DataFrame:
    """Rewrite one table without the requested members. Returns rows erased per member."""
    table = spark.read.parquet(path)
    # Counted before the rows go.
    counts = table.join(requests, KEY, "left_semi").groupBy(KEY).agg(F.count(F.lit(1)).alias("rows_erased")).checkpoint()
    if not counts.isEmpty():
        table.join(requests, KEY, "left_anti").select(*table.columns).write.option("compression", "zstd").parquet(staging)
        # An overwrite removes the table's old files. If it is cut short, the staged copy is complete.
        spark.read.parquet(staging).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return counts


def erase_members(spark: SparkSession, tables: dict[str, str], requests: DataFrame, staging: str) -> DataFrame:
    """Erase every row of the requested members from Parquet tables, and give receipts.

    ``tables`` maps names to folders, ``requests`` holds loyalty numbers, and ``staging`` is a new
    folder for copies of the remaining rows. All other rows stay as they are, repeats
    and rows without a number included. No file that held an erased member is left in a
    table's folder; a table without any is not touched, so running requests again changes
    nothing. Returns loyalty_number, table_name and rows_erased, one row per request and
    table.
    """
    # Written, so that they are found and counted once: few are broadcast, and no table is shuffled to find their rows.
    requests.select(KEY).where(F.col(KEY).isNotNull()).distinct().write.parquet(f"{staging}/_requests")
    asked = spark.read.schema(f"{KEY} bigint").parquet(f"{staging}/_requests")
    wanted, receipts = searched_by_hash(asked), []
    for name, path in tables.items():
        counts = _erase(spark, path, wanted, f"{staging}/{name}")
        receipts.append(asked.join(counts, KEY, "left").select(KEY, F.lit(name).alias("table_name"), F.coalesce("rows_erased", F.lit(0)).alias("rows_erased")))
    return reduce(DataFrame.union, receipts)
