"""Reading the raw landing tables from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The three raw tables of the programme, by their landing names.
RAW_TABLES = ("loyalty_history", "flight_activity", "calendar_days")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table as a DataFrame; Parquet keeps filter and column pushdown."""
    return spark.read.parquet(table_path(folder, name))
