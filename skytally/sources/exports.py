"""Route and position files: JSON lines written and read with explicit schemas."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUTE_SCHEMA = (
    "flight_id bigint, tail_number string, flight_number int, origin_lat double, origin_lon double, "
    "destination_lat double, destination_lon double, origin_airport string, destination_airport string, "
    "origin_city string, destination_city string, origin_state string, destination_state string, "
    "airtime_in_minutes bigint, distance_in_miles double, wheels_off_utc_datetime timestamp_ntz, "
    "wheels_on_utc_datetime timestamp_ntz, flight_code string, wheels_off_parts array<int>, wheels_on_parts array<int>"
)

POSITION_SCHEMA = "minute bigint, flight_id bigint, longitude double, latitude double, utc_date date"

_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def write_routes(routes: DataFrame, path: str) -> None:
    """Routes as JSON lines, one per flight, replacing earlier output."""
    routes.write.mode("overwrite").option("timestampNTZFormat", _NTZ_FORMAT).json(path)


def write_positions(positions: DataFrame, path: str) -> None:
    """Positions as JSON lines partitioned by UTC date, replacing earlier output.

    Each task writes a file for every date it holds; routes ordered by takeoff
    before their expansion keep those few.
    """
    positions.write.mode("overwrite").partitionBy("utc_date").json(path)


def window_folder(root: str, start: dt.datetime, end: dt.datetime) -> str:
    """Where the routes and positions of a UTC window lie below the folder of all exports."""
    return os.path.join(root, f"{start:%Y%m%dT%H%M%S}-{end:%Y%m%dT%H%M%S}")


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROUTE_SCHEMA).option("timestampNTZFormat", _NTZ_FORMAT).json(path)


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Positions with their declared types; ``utc_date`` comes from the folder names."""
    df = spark.read.schema(POSITION_SCHEMA).json(path)
    return df.select("minute", "flight_id", "longitude", "latitude", F.col("utc_date").cast("date"))
