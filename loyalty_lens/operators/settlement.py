"""Settling the activity feed: removing repeated deliveries and applying restatements.

Activity arrives in load files. The same row can be delivered twice, and a
member-month can be restated later by a file under a ``/restated/`` path.
The settled statement has one row per (loyalty_number, year, month).

Both steps are hash aggregates, never a window over a member-month: a pooled
account with many rows per month is first collapsed map-side into one
partial row per load time, so no task ever holds a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalty_lens.functions.columns import valid_period
from loyalty_lens.schemas import KEY

PERIOD_KEY = [KEY, "year", "month"]
RESTATED_MARKER = "/restated/"
MEASURE_SUMS = ["distance", "points_accumulated", "points_redeemed", "dollar_cost_points_redeemed"]


def dealt_by(rows: DataFrame, *columns: str, times: int = 1) -> DataFrame:
    """The same rows, dealt by ``columns`` to ``times`` as many partitions as the session's shuffles have.

    Adaptive execution would merge partitions up to a compressed size. Activity compresses
    so well that a task would then hold many millions of rows in its hash tables.
    """
    return rows.repartition(times * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def gather_copies(rows: DataFrame, columns: list[str] | None = None, times: int = 1) -> DataFrame:
    """The same rows, with those that are equal in ``columns`` (by default in all) in one partition.

    Few rows are copies, so combining them before the shuffle would only hold all rows of
    a well compressed input split in memory. Grouping by these columns after this needs no
    other shuffle. Fractions are left out: 0.0 and -0.0 are equal, but may be dealt apart.
    ``times`` is that of ``dealt_by``.
    """
    dealt = [c for c, kind in rows.select(*(columns or rows.columns)).dtypes if kind not in ("double", "float")]
    return dealt_by(rows, *dealt, times=times)


def dedupe_activity(activity: DataFrame) -> DataFrame:
    """One row per distinct activity row (NULL equals NULL and NaN equals NaN)."""
    return gather_copies(activity).distinct()


def is_restated(source_file: Column | str = "source_file") -> Column:
    """True for rows that came in a restatement file."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return c.contains(RESTATED_MARKER)


def settleable(activity: DataFrame) -> DataFrame:
    """Rows that can enter the statement: a key and a valid period."""
    return activity.where(F.col(KEY).isNotNull() & valid_period("year", "month"))


def unsettleable(activity: DataFrame) -> DataFrame:
    """Rows that cannot enter the statement: no key, or no valid period (repeats kept)."""
    return activity.where(~(F.col(KEY).isNotNull() & valid_period("year", "month")))


def partial_statement(activity: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Sums per member-month and restatement load time, over distinct rows.

    ``_restated_at`` is the load time of restated rows and NULL for ordinary
    rows, so all ordinary rows of a member-month share one partial row.
    """
    keys = PERIOD_KEY + (extra_keys or [])
    # Copies are equal in all keys. Dealt by keys that no account fills, rows need no second shuffle for their sums.
    # One task then holds its rows in four hash tables, two each for copies and sums, so it gets a quarter of the rows.
    rows = gather_copies(settleable(activity), keys if extra_keys else None, times=4 if extra_keys else 1).distinct().withColumn(
        "_restated_at", F.when(is_restated("source_file"), F.col("loaded_at"))
    )
    return rows.groupBy(*keys, "_restated_at").agg(*partial_sums())


def partial_sums() -> list[Column]:
    """The additive statement measures of a group of rows."""
    return [
        F.count(F.lit(1)).alias("rows_used"),
        F.sum("total_flights").cast("bigint").alias("total_flights"),
        *[F.sum(F.col(c).cast("double")).alias(c) for c in MEASURE_SUMS],
        F.max("loaded_at").alias("last_loaded_at"),
    ]


def combine_partials(partials: DataFrame) -> DataFrame:
    """Merge partial rows that share member-month and ``_restated_at`` (sums add up)."""
    return partials.groupBy(*PERIOD_KEY, "_restated_at").agg(
        F.sum("rows_used").alias("rows_used"),
        F.sum("total_flights").cast("bigint").alias("total_flights"),
        *[F.sum(c).alias(c) for c in MEASURE_SUMS],
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def settle_partials(partials: DataFrame) -> DataFrame:
    """Pick each member-month's counting rows from its partial sums.

    With restated rows present, only the restated rows of the latest load
    time count; otherwise all ordinary rows count. The partial with the
    greatest ``_restated_at`` (ordinary rows lowest) is exactly that choice.
    The rank is unique within a member-month, so each value is taken with
    ``max_by``, whose fixed-width buffers keep this a hash aggregate.
    """
    values = ["rows_used", "total_flights", *MEASURE_SUMS, "last_loaded_at"]
    rank = F.coalesce(F.unix_micros(F.col("_restated_at")), F.lit(-(2**62)).cast("bigint"))
    return partials.withColumn("_rank", rank).groupBy(*PERIOD_KEY).agg(
        *[F.max_by(c, "_rank").alias(c) for c in values]
    )


def member_month_statement(activity: DataFrame) -> DataFrame:
    """Settled totals per (loyalty_number, year, month).

    Columns: loyalty_number, year, month, rows_used, total_flights (bigint),
    distance, points_accumulated, points_redeemed,
    dollar_cost_points_redeemed (sums of non-NULL values, NaN if any is NaN)
    and last_loaded_at. Accounts without a member line are included.
    """
    # Summed by load file first: an account's month has few such sums, so one shuffle serves both steps that follow.
    # They again hold a task's rows in four hash tables, two for each step, so it gets a quarter of the rows.
    by_file = dealt_by(partial_statement(activity, extra_keys=["source_file"]), *PERIOD_KEY, times=4)
    return settle_partials(combine_partials(by_file))
