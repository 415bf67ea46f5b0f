"""Column names and types of the flight-record export and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The on-time export's flight columns, in export order, with their types.
FLIGHT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("FL_DATE", "date"),
    ("QUARTER", "int"),
    ("MONTH", "int"),
    ("DAY_OF_MONTH", "int"),
    ("DAY_OF_WEEK", "int"),
    ("OP_UNIQUE_CARRIER", "string"),
    ("OP_CARRIER_AIRLINE_ID", "int"),
    ("TAIL_NUM", "string"),
    ("OP_CARRIER_FL_NUM", "int"),
    ("ORIGIN_AIRPORT_ID", "int"),
    ("ORIGIN_AIRPORT_SEQ_ID", "int"),
    ("ORIGIN", "string"),
    ("ORIGIN_CITY_NAME", "string"),
    ("ORIGIN_STATE_ABR", "string"),
    ("ORIGIN_STATE_NM", "string"),
    ("DEST_AIRPORT_ID", "int"),
    ("DEST_AIRPORT_SEQ_ID", "int"),
    ("DEST", "string"),
    ("DEST_CITY_NAME", "string"),
    ("DEST_STATE_ABR", "string"),
    ("DEST_STATE_NM", "string"),
    ("CRS_DEP_TIME", "int"),
    ("DEP_DELAY", "double"),
    ("TAXI_OUT", "double"),
    ("WHEELS_OFF", "int"),
    ("WHEELS_ON", "int"),
    ("TAXI_IN", "double"),
    ("CRS_ARR_TIME", "int"),
    ("ARR_DELAY", "double"),
    ("CANCELLED", "double"),
    ("CANCELLATION_CODE", "string"),
    ("DIVERTED", "double"),
    ("CRS_ELAPSED_TIME", "double"),
    ("AIR_TIME", "double"),
    ("DISTANCE", "double"),
    ("DISTANCE_GROUP", "int"),
    ("CARRIER_DELAY", "double"),
    ("WEATHER_DELAY", "double"),
    ("NAS_DELAY", "double"),
    ("SECURITY_DELAY", "double"),
    ("LATE_AIRCRAFT_DELAY", "double"),
)

FLIGHT_COLUMN_NAMES: tuple[str, ...] = tuple(name for name, _ in FLIGHT_COLUMNS)

_SPARK_TYPES = {
    "date": T.DateType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type for a short type name used in this module."""
    return _SPARK_TYPES[name]


def flight_schema() -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in FLIGHT_COLUMNS])


# The five delay causes, in the order the export lists them.
CAUSES: tuple[str, ...] = (
    "CARRIER_DELAY",
    "WEATHER_DELAY",
    "NAS_DELAY",
    "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
)

# Measures of a delay report, in report column order: the cause total first,
# then the causes led by weather.
REPORT_MEASURES: tuple[str, ...] = (
    "ALL_DELAYS",
    "WEATHER_DELAY",
    "CARRIER_DELAY",
    "NAS_DELAY",
    "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
)

# Statistics per measure, in report column order.
REPORT_STATISTICS: tuple[str, ...] = ("SUM", "AVERAGE", "MIN", "MAX")


def report_measure_columns() -> list[str]:
    """The 24 statistic column names of a delay report, in order."""
    return [f"{s}_OF_{m}" for m in REPORT_MEASURES for s in REPORT_STATISTICS]


# Columns of the airport table, for reading it from CSV.
AIRPORT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("AIRPORT_SEQ_ID", "int"),
    ("AIRPORT_ID", "int"),
    ("AIRPORT", "string"),
    ("DISPLAY_AIRPORT_NAME", "string"),
    ("DISPLAY_AIRPORT_CITY_NAME_FULL", "string"),
    ("AIRPORT_STATE_NM", "string"),
    ("LATITUDE", "double"),
    ("LONGITUDE", "double"),
    ("UTC_LOCAL_TIME_VARIATION", "int"),
    ("AIRPORT_START_DATE", "date"),
    ("AIRPORT_THRU_DATE", "date"),
)

# Airport attributes attached to each flight end by preparation.
AIRPORT_ATTRIBUTES: tuple[str, ...] = ("LATITUDE", "LONGITUDE", "UTC_LOCAL_TIME_VARIATION")

# Columns the prepared table adds after the flight columns.
PREPARED_EXTRA_COLUMNS: tuple[tuple[str, str], ...] = (
    ("ORIGIN_LATITUDE", "double"),
    ("ORIGIN_LONGITUDE", "double"),
    ("ORIGIN_UTC_LOCAL_TIME_VARIATION", "int"),
    ("DEST_LATITUDE", "double"),
    ("DEST_LONGITUDE", "double"),
    ("DEST_UTC_LOCAL_TIME_VARIATION", "int"),
    ("WHEELS_OFF_UTC_DATETIME", "timestamp_ntz"),
    ("WHEELS_ON_UTC_DATETIME", "timestamp_ntz"),
)

PREPARED_COLUMN_NAMES: tuple[str, ...] = FLIGHT_COLUMN_NAMES + tuple(n for n, _ in PREPARED_EXTRA_COLUMNS)

# Flight columns left out of the model input.
MODEL_EXCLUDED: tuple[str, ...] = (
    "FL_DATE",
    "WHEELS_OFF",
    "WHEELS_ON",
    "AIR_TIME",
    "TAXI_IN",
    "CANCELLED",
    "CANCELLATION_CODE",
    "DIVERTED",
)

MODEL_COLUMNS: tuple[str, ...] = tuple(n for n in FLIGHT_COLUMN_NAMES if n not in MODEL_EXCLUDED)

# Numeric model features, in feature-vector order.
NUMERIC_FEATURES: tuple[str, ...] = (
    "QUARTER",
    "MONTH",
    "ARR_DELAY",
    "DEP_DELAY",
    "DAY_OF_MONTH",
    "DAY_OF_WEEK",
    "TAXI_OUT",
    "DISTANCE",
    "OP_CARRIER_AIRLINE_ID",
    "OP_CARRIER_FL_NUM",
    "ORIGIN_AIRPORT_ID",
    "ORIGIN_AIRPORT_SEQ_ID",
    "DEST_AIRPORT_ID",
    "DEST_AIRPORT_SEQ_ID",
    "CRS_DEP_TIME",
    "CRS_ARR_TIME",
    "CARRIER_DELAY",
    "NAS_DELAY",
    "SECURITY_DELAY",
    "WEATHER_DELAY",
    "LATE_AIRCRAFT_DELAY",
)

# Categorical model features, in feature-vector order.
CATEGORICAL_FEATURES: tuple[str, ...] = (
    "ORIGIN_CITY_NAME",
    "DEST_CITY_NAME",
    "OP_UNIQUE_CARRIER",
    "TAIL_NUM",
    "ORIGIN",
    "ORIGIN_STATE_ABR",
    "ORIGIN_STATE_NM",
    "DEST",
    "DEST_STATE_ABR",
    "DEST_STATE_NM",
)

# Columns that reveal the label: the arrival delay defines it and the causes are
# filled only for late arrivals. A forecasting model must leave them out.
LEAKING_FEATURES: tuple[str, ...] = ("ARR_DELAY",) + CAUSES

FORECAST_NUMERIC_FEATURES: tuple[str, ...] = tuple(
    n for n in NUMERIC_FEATURES if n not in LEAKING_FEATURES
)
