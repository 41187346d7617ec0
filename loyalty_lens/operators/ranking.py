"""Distributed ranking without a single-partition window.

A window with no PARTITION BY moves every row into one task. These helpers
rank rows over the whole table in parallel instead: a global sort (range
exchange) spreads ordered ranges over partitions, each partition numbers its
own rows, and a tiny table of per-partition counts (one row per partition,
broadcast) turns local numbers into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add a 0-based position in ``order`` over the whole DataFrame.

    ``order`` must be a total order (end it with a unique key). The sorted
    and numbered rows are checkpointed once, so the counts and the final
    numbering read the same partitions even if tasks are retried.
    """
    numbered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        numbered.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
        .drop("_pid", "_mid", "_offset", "_first")
    )


def equal_groups(position: Column, total: Column, groups: int) -> Column:
    """Group number 1..groups of a 0-based ``position`` among ``total`` rows.

    Groups are consecutive; the first ``total mod groups`` groups hold one
    row more than the others (the NTILE rule).
    """
    q = F.floor(total / groups)
    rem = total - q * groups
    big = rem * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
        rem + F.floor((position - big) / q) + 1
    ).cast("int")
