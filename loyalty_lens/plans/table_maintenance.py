"""Keeping tables current: member upserts, versioned history and incremental activity merges.

Spark cannot overwrite a folder it is reading, so a table that is updated
from its own content is kept as numbered versions (``v000001``, ...); a
version counts once its write has committed. Tables that grow by
partition (the member-month table) are updated with dynamic partition
overwrite instead, touching only the partitions a batch changes.
"""

from __future__ import annotations

import os
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalty_lens.operators.members import latest_lines
from loyalty_lens.operators.ranking import global_row_number
from loyalty_lens.operators.settlement import (
    PERIOD_KEY,
    combine_partials,
    partial_statement,
    settle_partials,
    settleable,
    unsettleable,
)
from loyalty_lens.schemas import KEY
from loyalty_lens.sources.folders import committed, exists, subfolders

VERSION_PREFIX = "v"


STATEMENT_COLUMNS = [
    KEY, "year", "month", "rows_used", "total_flights", "distance", "points_accumulated", "points_redeemed",
    "dollar_cost_points_redeemed", "last_loaded_at",
]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a versioned table, or None."""
    versions = [v for v in subfolders(spark, table_dir) if v.startswith(VERSION_PREFIX)]
    for v in reversed(versions):
        path = os.path.join(table_dir, v)
        if committed(spark, path):
            return path
    return None


def _next_version(spark: SparkSession, table_dir: str) -> str:
    versions = [v for v in subfolders(spark, table_dir) if v.startswith(VERSION_PREFIX)]
    number = int(versions[-1][len(VERSION_PREFIX):]) + 1 if versions else 1
    return os.path.join(table_dir, f"{VERSION_PREFIX}{number:06d}")


def upsert_latest(current: DataFrame | None, updates: DataFrame, key: str = KEY, order: str = "extracted_at") -> DataFrame:
    """Merge member lines into a current-member table keyed by ``key``.

    A new key is inserted; an existing row is replaced only by a line with a
    greater ``order`` value. Merging the same lines again, in any order or in
    any batches, gives the same table.
    """
    candidates = latest_lines(updates, key, order)
    if current is None:
        return candidates
    return latest_lines(current.unionByName(candidates), key, order)


def merge_current_members(spark: SparkSession, table_dir: str, updates: DataFrame) -> DataFrame:
    """Upsert cleaned member lines into the versioned current-member table and return it."""
    current_path = latest_version(spark, table_dir)
    current = spark.read.parquet(current_path) if current_path else None
    target = _next_version(spark, table_dir)
    upsert_latest(current, updates).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


HISTORY_TRACKED = ["province", "loyalty_card", "customer_lifetime_value", "cancellation_year", "cancellation_month"]


def history_versions(members: DataFrame) -> DataFrame:
    """One version per distinct (loyalty_number, extracted_at) with the tracked columns."""
    return members.select(KEY, F.col("extracted_at").alias("valid_from"), *HISTORY_TRACKED).dropDuplicates(
        [KEY, "valid_from"]
    )


def close_versions(versions: DataFrame) -> DataFrame:
    """Set valid_to to the member's next version start and flag the open version as current.

    The window is per member and holds one row per extract of that member.
    """
    w = Window.partitionBy(KEY).orderBy("valid_from")
    return versions.select(
        KEY,
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        *HISTORY_TRACKED,
    ).select(KEY, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *HISTORY_TRACKED)


def merge_member_history(spark: SparkSession, table_dir: str, members: DataFrame) -> DataFrame:
    """Add new member extracts to the versioned history table, closing superseded versions."""
    current_path = latest_version(spark, table_dir)
    incoming = history_versions(members)
    if current_path:
        existing = spark.read.parquet(current_path).select(KEY, "valid_from", *HISTORY_TRACKED)
        incoming = existing.unionByName(incoming).dropDuplicates([KEY, "valid_from"])
    target = _next_version(spark, table_dir)
    close_versions(incoming).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Incremental merge of activity load files into the member-month table.

def _partition_months(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """The (year, month) partitions written under ``folder``, from the folder names."""
    months = []
    for year in subfolders(spark, folder):
        if not year.startswith("year="):
            continue
        for month in subfolders(spark, os.path.join(folder, year)):
            if month.startswith("month="):
                months.append((int(year.split("=", 1)[1]), int(month.split("=", 1)[1])))
    return months


def plan_batches(activity: DataFrame, files_per_wave: int, batch_column: str = "source_file") -> DataFrame:
    """Number the load files in order of their latest load time (ties by name) and group consecutive
    files into waves of ``files_per_wave``: (source_file, first_loaded_at, last_loaded_at, batch, wave)."""
    files = activity.groupBy(batch_column).agg(F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    numbered = global_row_number(files, [F.col("last_loaded_at"), F.col(batch_column)], "batch")
    wave = F.floor(F.col("batch") / files_per_wave).cast("bigint").alias("wave")
    return numbered.select(batch_column, "first_loaded_at", "last_loaded_at", "batch", wave)


def rows_of_files(activity: DataFrame, files: DataFrame, first: int | None, last: int | None) -> DataFrame:
    """The activity rows of ``files``, all loaded from ``first`` to ``last`` (microseconds since 1970) or at an unknown time.

    Activity is mostly stored in load order, so the scan can skip the parts that were loaded at other times.
    """
    bounds = [F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, last)]
    loaded_then = F.col("loaded_at").isNull() | F.col("loaded_at").between(*bounds)
    # One name per load file: small enough to broadcast, so that no activity row is shuffled to find its wave.
    return activity.where(loaded_then).join(F.broadcast(files), "source_file", "left_semi")


def _waves(spark: SparkSession, folder: str) -> list[int]:
    return [int(name.split("=")[1]) for name in subfolders(spark, folder) if name.startswith("wave=")]


def _settle_new_waves(spark: SparkSession, table_dir: str) -> None:
    """Bring the member-month table up to date with all applied waves that it lacks, also those of a run that was stopped.

    Waves share most of their months, so each month is settled once for all of them.
    """
    ledger_dir, settled_dir = os.path.join(table_dir, "ledger"), os.path.join(table_dir, "settled")
    settled = [w for w in _waves(spark, settled_dir) if committed(spark, os.path.join(settled_dir, f"wave={w}"))]
    new = [w for w in _waves(spark, os.path.join(table_dir, "applied")) if w > max(settled, default=-1)]
    if not new:
        return
    # The months that waves touch are their partition folders (bounded by the
    # calendar); as a literal filter they prune the ledger at planning time.
    months = sorted({m for w in new for m in _partition_months(spark, os.path.join(ledger_dir, f"wave={w}"))})
    ledger = spark.read.parquet(ledger_dir).drop("wave") if months else None
    # A year at a time, so that the rows a task holds do not grow with the years.
    for year, touched in groupby(months, key=lambda m: m[0]):
        rows = ledger.where((F.col("year") == year) & F.col("month").isin([month for _, month in touched]))
        # An account's month has at most a few rows per load file, so all steps can share one shuffle.
        rows = rows.repartition(*PERIOD_KEY).distinct()
        (
            settle_partials(combine_partials(rows.drop("source_file")))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(os.path.join(table_dir, "table"))
        )
    spark.range(1).write.mode("overwrite").parquet(os.path.join(settled_dir, f"wave={max(new)}"))


def incremental_activity_merge(
    spark: SparkSession, activity: DataFrame, table_dir: str, files_per_wave: int = 2000, max_waves: int | None = None
) -> DataFrame:
    """Apply activity load files, in load order, to the member-month table by upsert.

    State under ``table_dir``:

    * ``ledger/wave=K``: per (member-month, load file, restatement time) sums
      of the distinct valid rows of the files applied in wave K;
    * ``applied/wave=K``: the files of each wave in the ledger, so a restart skips
      them; re-applying a file changes nothing, because its ledger rows are
      the same and the table is recomputed from the distinct ledger rows;
    * ``table``: the member-month table, partitioned by year and month. When the
      waves of a run are in the ledger, the partitions they touch are rewritten once;
    * ``settled/wave=K``: marks that the table has all waves up to K;
    * ``quarantine/wave=K``: rows with a NULL key or an invalid period.

    ``max_waves`` stops after that many waves (to resume later). Returns the table.
    """
    applied_dir = os.path.join(table_dir, "applied")
    ledger_dir = os.path.join(table_dir, "ledger")
    table_path = os.path.join(table_dir, "table")
    done_waves = _waves(spark, applied_dir)
    pending = activity
    if done_waves:
        applied_files = spark.read.parquet(applied_dir).select("source_file")
        pending = activity.join(applied_files, "source_file", "left_anti")
    first_wave = max(done_waves) + 1 if done_waves else 0

    plan = plan_batches(pending, files_per_wave)
    spans = plan.groupBy("wave").agg(F.unix_micros(F.min("first_loaded_at")), F.unix_micros(F.max("last_loaded_at")))

    for n, (wave, first, last) in enumerate(sorted(spans.collect())):
        if max_waves is not None and n >= max_waves:
            break
        wave_id = first_wave + wave
        files = plan.where(F.col("wave") == wave).select("source_file")
        rows = rows_of_files(activity, files, first, last)
        valid = settleable(rows)
        unsettleable(rows).write.mode("overwrite").parquet(os.path.join(table_dir, "quarantine", f"wave={wave_id}"))
        partials = partial_statement(valid, extra_keys=["source_file"])
        partials.write.mode("overwrite").partitionBy("year", "month").parquet(
            os.path.join(ledger_dir, f"wave={wave_id}")
        )
        files.write.mode("overwrite").parquet(
            os.path.join(applied_dir, f"wave={wave_id}")
        )
    _settle_new_waves(spark, table_dir)
    if not exists(spark, table_path):
        # No row was ever valid: an empty table of the same form.
        return settle_partials(combine_partials(partial_statement(settleable(activity)))).where(F.lit(False)).select(*STATEMENT_COLUMNS)
    return spark.read.parquet(table_path).select(*STATEMENT_COLUMNS)
