"""Loading the stored tables of a data folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def if_stored(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or nothing when its files do not exist."""
    try:
        return read()
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_records")


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def read_report_targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_targets")


def read_airspace_views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airspace_views")


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_csv_lines")
