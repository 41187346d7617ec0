"""Jobs that write: the loyalty report, views, exports and the CSV round trip."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loyalty_lens.model import LoyaltyData, RawTables, clean
from loyalty_lens.operators.cleaning import clean_activity, clean_calendar, clean_members, clean_with_others
from loyalty_lens.operators.joins import member_activity
from loyalty_lens.operators.settlement import gather_copies, member_month_statement
from loyalty_lens.plans import analyses as A
from loyalty_lens.plans.reference_sql import BASE, STATEMENT
from loyalty_lens.schemas import ACTIVITY_NAMES, CALENDAR_COLUMNS, MEMBER_NAMES
from loyalty_lens.sources.csv import (
    read_activity,
    read_calendar,
    read_matrix_csv,
    read_members,
    read_text_csv,
    write_csv,
    write_matrix_csv,
    write_table_csv,
)

VIEW_NAMES = ("member_activity", "calendar")


def register_views(data: LoyaltyData) -> DataFrame:
    """Create or replace the session views ``member_activity`` and ``calendar``.

    Returns one row per view with the row count a full scan of it gives.
    """
    A.joined(data).createOrReplaceTempView("member_activity")
    data.calendar.createOrReplaceTempView("calendar")
    spark = data.members.sparkSession
    counts = [
        spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
        for v in VIEW_NAMES
    ]
    return counts[0].unionByName(counts[1])


def materialize_join(spark: SparkSession, data: LoyaltyData, folder: str) -> LoyaltyData:
    """Write the member_activity join once and return data that reads it back.

    The written table cuts the lineage: every analysis afterwards reads its
    files instead of recomputing the join, and a lost executor costs a
    re-read, not a re-join.
    """
    member_activity(data.members, data.activity).write.mode("overwrite").parquet(folder)
    return LoyaltyData(data.members, data.activity, data.calendar, spark.read.parquet(folder))


def run_report(spark: SparkSession, raw: RawTables, output_dir: str, work_dir: str) -> DataFrame:
    """Clean, join once, register views, run the ten analyses and write them.

    Nine results become ``<output_dir>/<name>.csv`` folders of header CSV
    part files; the correlation matrix becomes one labelled CSV file in
    ``<output_dir>/correlation_matrix.csv``. A rerun replaces everything.
    Returns (result, row_count) per analysis, counted from the written files.
    """
    data = materialize_join(spark, clean(raw), os.path.join(work_dir, "member_activity"))
    register_views(data)
    counts = []
    for name in A.ANALYSES:
        path = os.path.join(output_dir, f"{name}.csv")
        result = A.run_analysis(data, name)
        if name == "correlation_matrix":
            write_matrix_csv(result, path)
        else:
            write_csv(result, path)
        written = spark.read.option("header", "true").csv(path)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("result"), "row_count"))
    # One lazy union: the ten counts run as parallel scans of the written files.
    return reduce(DataFrame.unionByName, counts)


def export_correlation_matrix(spark: SparkSession, data: LoyaltyData, path: str) -> DataFrame:
    """Write the correlation matrix as one labelled CSV file and read it back."""
    write_matrix_csv(A.correlation_matrix(data), path)
    return read_matrix_csv(spark, path)


def export_statement_partitioned(spark: SparkSession, activity: DataFrame, path: str) -> DataFrame:
    """Write the settled statement partitioned by year and month.

    Only the partitions present in the new data are replaced (dynamic
    partition overwrite); other partitions stay as they were, and writing
    the same data twice leaves the same content. Returns the rows per
    written partition, read back from the folder.
    """
    stmt = member_month_statement(activity)
    (
        stmt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )
    written = stmt.select("year", "month").distinct()
    return (
        spark.read.parquet(path)
        .join(written, ["year", "month"], "left_semi")
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _shuffled(columns: list[str]) -> list[str]:
    """A fixed reordering of the columns (odd positions first, then even ones reversed)."""
    return columns[1::2] + columns[0::2][::-1]


def _text_equal_form(df: DataFrame) -> DataFrame:
    """Empty strings as NULL, so CSV and Parquet forms of a row compare equal."""
    return df.select(
        *[
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def multiset_overlap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Size of the multiset intersection of two frames with the same columns (one row)."""
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = gather_copies(tagged, cols).groupBy(*cols).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    return per_row.agg(F.sum(F.least("_l", "_r")).cast("bigint").alias("rows_matching"))


def csv_round_trip(spark: SparkSession, raw: RawTables, folder: str) -> DataFrame:
    """Write each raw table as header CSV with shuffled columns, read it back by header
    name as text, clean it, and count rows read and rows equal to the directly cleaned table."""
    tables = [
        ("calendar_days", raw.calendar, CALENDAR_COLUMNS, clean_calendar),
        ("loyalty_history", raw.members, MEMBER_NAMES, clean_members),
        ("flight_activity", raw.activity, ACTIVITY_NAMES, clean_activity),
    ]
    parts = []
    for name, df, columns, cleaner in tables:
        path = os.path.join(folder, f"{name}.csv")
        write_table_csv(df, path, _shuffled(columns))
        from_csv = cleaner(read_text_csv(spark, path, columns, multi_line=True))
        direct = cleaner(df)
        overlap = multiset_overlap(_text_equal_form(from_csv), _text_equal_form(direct))
        rows_read = read_text_csv(spark, path, multi_line=True).select(F.count(F.lit(1))).scalar()
        parts.append(
            overlap.select(F.lit(name).alias("table_name"), rows_read.cast("bigint").alias("rows_read"), "rows_matching")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def csv_scan(spark: SparkSession, raw: DataFrame, columns: list[str], cleaner, folder: str) -> DataFrame:
    """A raw table received as header CSV files: written with its columns in another
    order, read back by header name as text, and cleaned."""
    write_table_csv(raw, folder, _shuffled(columns))
    return cleaner(read_text_csv(spark, folder, columns, multi_line=True))


def join_exports(spark: SparkSession, members_path: str, activity_path: str) -> DataFrame:
    """The joined table from header CSV exports whose layout may change from file to file.

    Columns may move, and integers may have a fraction. Columns beyond those of the
    tables are kept as text after their table's own ones, NULL for files that lack them. A file
    without one of the tables' own columns is an error.
    """
    read = {"multi_line": True, "keep_others": True}
    return member_activity(*clean_with_others(read_members(spark, members_path, **read), read_activity(spark, activity_path, **read)))


# File names under which the programme delivers its three tables.
CSV_INPUT_NAMES = {
    "calendar": "calendar.csv",
    "members": "customer_loyalty_history.csv",
    "activity": "customer_flight_activity.csv",
}


def read_csv_inputs(spark: SparkSession, input_dir: str, strict: bool = False, multi_line: bool = False) -> RawTables:
    """The three tables from their header CSV files in ``input_dir``, as text, further columns included.

    Only the columns that the landing adds may be absent, unless ``strict`` forbids that too.
    """
    how = {"multi_line": multi_line, "keep_others": True}
    return RawTables(
        members=read_members(spark, os.path.join(input_dir, CSV_INPUT_NAMES["members"]), strict, **how),
        activity=read_activity(spark, os.path.join(input_dir, CSV_INPUT_NAMES["activity"]), strict, **how),
        calendar=read_calendar(spark, os.path.join(input_dir, CSV_INPUT_NAMES["calendar"]), strict),
    )


# Reference statements (DuckDB) over the raw tables.

REGISTER_VIEWS_SQL = BASE + """
SELECT 'member_activity' AS view_name, count(*) AS row_count FROM member_activity
UNION ALL SELECT 'calendar', count(*) FROM calendar_days"""

CSV_ROUND_TRIP_INGEST_SQL = """
SELECT 'calendar_days' AS table_name, count(*) AS rows_read, count(*) AS rows_matching FROM calendar_days
UNION ALL SELECT 'loyalty_history', count(*), count(*) FROM loyalty_history
UNION ALL SELECT 'flight_activity', count(*), count(*) FROM flight_activity"""

EXPORT_STATEMENT_PARTITIONED_SQL = STATEMENT + """
SELECT year, month, count(*) AS rows FROM member_month_statement GROUP BY year, month"""

LOYALTY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS result, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in [
        ("avg_clv_by_gender", A.AVG_CLV_BY_GENDER_SQL),
        ("avg_clv_by_education", A.AVG_CLV_BY_EDUCATION_SQL),
        ("avg_clv_over_years", A.AVG_CLV_OVER_YEARS_SQL),
        ("salary_vs_clv", A.SALARY_VS_CLV_SQL),
        ("avg_clv_by_marital_status", A.AVG_CLV_BY_MARITAL_STATUS_SQL),
        ("points_over_time", A.POINTS_OVER_TIME_SQL),
        ("correlation_matrix", A.CORRELATION_MATRIX_SQL),
        ("customer_distribution_by_province", A.CUSTOMER_DISTRIBUTION_BY_PROVINCE_SQL),
        ("total_flights_per_year", A.TOTAL_FLIGHTS_PER_YEAR_SQL),
        ("points_redeemed_vs_accumulated", A.POINTS_REDEEMED_VS_ACCUMULATED_SQL),
    ]
)
