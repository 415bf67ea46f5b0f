"""Preparation jobs: prepared flights, their rejects, the row funnel and airport checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import prepare as PR
from skytally.operators.aircraft import aircraft_daily_legs as daily_legs
from skytally.operators.aircraft import active_fleet, late_aircraft_sources, store_fleet_summaries
from skytally.schema import PREPARED_COLUMN_NAMES
from skytally.session import scratch_folder
from skytally.sources import feed as FD
from skytally.sources.files import read_airports_csv, read_export_lines
from skytally.sources.tables import read_airports, read_feed_lines, read_flights

# The trajectory job's standard window: one UTC day.
DAY_START = dt.datetime(2019, 4, 10, 0, 0, 0)
DAY_END = dt.datetime(2019, 4, 10, 23, 59, 59)


def prepared(spark: SparkSession, folder: str, roll_overnight: bool = False) -> DataFrame:
    return PR.prepare_flights(read_flights(spark, folder), read_airports(spark, folder), roll_overnight=roll_overnight)


def prepared_near(spark: SparkSession, folder: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Prepared flights of the dates that can reach a UTC window, for jobs that look at it alone."""
    airports = read_airports(spark, folder)
    return PR.prepare_flights(PR.flights_near_window(read_flights(spark, folder), airports, start, end), airports)


def prepare_flights(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Cleaned flights with airport coordinates, offsets and UTC wheel instants, stored as table and CSV.

    Both go below ``output``, or below a scratch folder that lasts as long as the application.
    """
    out = output or scratch_folder(spark, "prepared")
    return prepare_job(read_flights(spark, folder), read_airports(spark, folder), f"{out}/table", f"{out}/csv")


def prepare_flights_overnight(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared flights with each landing moved to the day nearest takeoff plus air time."""
    return prepared(spark, folder, roll_overnight=True)


def prepare_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flight rows that preparation drops, with the first failing check."""
    return PR.prepare_rejects(read_flights(spark, folder), read_airports(spark, folder))


def prepare_row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each step of the trajectory job for the standard day."""
    return PR.row_funnel(read_flights(spark, folder), read_airports(spark, folder), DAY_START, DAY_END)


def negative_duration_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared flights whose UTC landing precedes takeoff."""
    return PR.negative_duration_flights(prepared(spark, folder))


def airport_reference_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Airport ids cited by flights that the airport table cannot serve cleanly."""
    return PR.airport_reference_problems(read_flights(spark, folder), read_airports(spark, folder))


def rescue_unknown_airport_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights dropped for an unknown airport id, prepared with the airport version valid on their date.

    Prints how many flights found both airports and how many still lack one.
    """
    rescued = PR.rescue_unknown_airports(read_flights(spark, folder), read_airports(spark, folder))
    lacking = F.col("ORIGIN_VERSION_SEQ_ID").isNull() | F.col("DEST_VERSION_SEQ_ID").isNull()
    counts = rescued.agg(F.count_if(~lacking).alias("rescued"), F.count_if(lacking).alias("lacking")).first()
    print(f"Flights rescued: {counts['rescued']}")
    print(f"Flights that still lack an airport: {counts['lacking']}")
    return rescued


def correct_prepared_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store the prepared flights as ``prepared_data``, then replace April 2019 by the flights of the export lines.

    The table is read back by its name; rejected lines are stored beside its files.
    """
    out = scratch_folder(spark, "named-table")
    PR.save_prepared_table(prepared(spark, folder), "prepared_data", f"{out}/table")
    correct_month(read_feed_lines(spark, folder), read_airports(spark, folder), "prepared_data", "2019-04", out)
    return PR.read_prepared_table(spark, "prepared_data")


def correct_month(lines: DataFrame, airports: DataFrame, table: str, month: str, output: str) -> None:
    """Replace one month of a named prepared table by the flights of corrected export lines.

    The lines are parsed once and stored below ``output`` by status, the
    rejected ones with their reasons as ``feed_rejects``.
    """
    flights = FD.parsed_flights(FD.store_lines(FD.annotate_lines(lines), output)).drop("source_file", "source_line")
    PR.replace_month(PR.prepare_flights(flights, airports), table, month)


def aircraft_daily_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Legs of each aircraft per UTC day, in order, with ground time between them."""
    return daily_legs(prepared(spark, folder))


def active_fleet_by_day(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """Aircraft that each carrier, and all together, used in the 30 days up to each date.

    Stores one summary for each carrier and date in ``summaries`` and answers from these.
    """
    path = summaries or scratch_folder(spark, "fleet")
    store_fleet_summaries(read_flights(spark, folder), path)
    return active_fleet(spark, path)


def late_aircraft_delay_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Late-aircraft minutes by the departure airport of the flight before the delay began."""
    return late_aircraft_sources(prepared(spark, folder))


def prepare_job(
    flights: DataFrame,
    airports: DataFrame,
    table_path: str,
    csv_path: str | None = None,
    roll_overnight: bool = False,
) -> DataFrame:
    """Prepare flights, print the rows left after each step and store the result.

    Writes the prepared table partitioned by UTC takeoff date and, if
    ``csv_path`` is given, a CSV copy with a header. Returns the stored table.
    """
    for step, rows in PR.cleaning_counts(flights, airports).first().asDict().items():
        print(f"{step}: {rows} rows")
    data = PR.prepare_flights(flights, airports, roll_overnight=roll_overnight)
    PR.write_prepared(data, table_path)
    schema = PR.with_partition_date(data).schema
    stored = flights.sparkSession.read.schema(schema).parquet(table_path).drop(PR.PARTITION_COLUMN)
    if csv_path:
        PR.write_prepared_csv(stored, csv_path)
    return stored


def prepare_export_files(spark: SparkSession, exports: str, airports: str, output: str) -> DataFrame:
    """Prepare the flights of all export files that match ``exports``, with airports from a CSV file.

    Every line is parsed once and stored below ``output``: ``lines`` by status,
    ``rejects`` with their reasons, and the prepared flights as ``table`` and ``csv``.
    """
    lines = FD.store_lines(FD.annotate_lines(read_export_lines(spark, exports)), output, "rejects")
    flights = FD.parsed_flights(lines).drop("source_file", "source_line")
    return prepare_job(flights, read_airports_csv(spark, airports), f"{output}/table", f"{output}/csv")


def prepared_flights_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Store the prepared table, then read back the flights airborne in the standard day.

    The read touches only the takeoff-date partitions that can overlap the day.
    """
    path = scratch_folder(spark, "prepared")
    PR.write_prepared(prepared(spark, folder), path)
    return PR.read_prepared_window(spark, path, DAY_START, DAY_END)


# Reference SQL (DuckDB).

_LOCAL = "CAST(FL_DATE AS TIMESTAMP) + to_minutes(CAST(({c} // 100) * 60 + {c} % 100 AS BIGINT))"


def _utc(clock: str, offset: str) -> str:
    local = _LOCAL.format(c=clock)
    return f"CASE WHEN {clock} % 100 <= 59 AND {offset} IS NOT NULL THEN {local} - to_seconds(CAST(36 * {offset} AS BIGINT)) END"


PREPARE_FLIGHTS_SQL = f"""
SELECT f.*,
  o.LATITUDE AS ORIGIN_LATITUDE, o.LONGITUDE AS ORIGIN_LONGITUDE, o.UTC_LOCAL_TIME_VARIATION AS ORIGIN_UTC_LOCAL_TIME_VARIATION,
  d.LATITUDE AS DEST_LATITUDE, d.LONGITUDE AS DEST_LONGITUDE, d.UTC_LOCAL_TIME_VARIATION AS DEST_UTC_LOCAL_TIME_VARIATION,
  {_utc("f.WHEELS_OFF", "o.UTC_LOCAL_TIME_VARIATION")} AS WHEELS_OFF_UTC_DATETIME,
  {_utc("f.WHEELS_ON", "d.UTC_LOCAL_TIME_VARIATION")} AS WHEELS_ON_UTC_DATETIME
FROM flight_records f
JOIN airports o ON o.AIRPORT_SEQ_ID = f.ORIGIN_AIRPORT_SEQ_ID
JOIN airports d ON d.AIRPORT_SEQ_ID = f.DEST_AIRPORT_SEQ_ID
WHERE f.AIR_TIME IS NOT NULL AND f.WHEELS_OFF BETWEEN 0 AND 2359 AND f.WHEELS_ON BETWEEN 0 AND 2359
"""

PREPARE_FLIGHTS_OVERNIGHT_SQL = f"""
SELECT * REPLACE (
  CASE WHEN WHEELS_OFF_UTC_DATETIME IS NOT NULL AND WHEELS_ON_UTC_DATETIME IS NOT NULL THEN
    WHEELS_ON_UTC_DATETIME + to_seconds(CAST(86400 * ceil(
      (epoch(WHEELS_OFF_UTC_DATETIME) + AIR_TIME * 60 - epoch(WHEELS_ON_UTC_DATETIME)) / 86400 - 0.5) AS BIGINT))
  END AS WHEELS_ON_UTC_DATETIME)
FROM ({PREPARE_FLIGHTS_SQL}) p
"""

PREPARE_REJECTS_SQL = """
SELECT CASE WHEN AIR_TIME IS NULL THEN 'unflown'
            WHEN WHEELS_OFF IS NULL OR WHEELS_OFF NOT BETWEEN 0 AND 2359 THEN 'bad_takeoff_clock'
            WHEN WHEELS_ON IS NULL OR WHEELS_ON NOT BETWEEN 0 AND 2359 THEN 'bad_landing_clock'
            WHEN ORIGIN_AIRPORT_SEQ_ID NOT IN (SELECT AIRPORT_SEQ_ID FROM airports WHERE AIRPORT_SEQ_ID IS NOT NULL) THEN 'unknown_origin_airport'
            WHEN DEST_AIRPORT_SEQ_ID NOT IN (SELECT AIRPORT_SEQ_ID FROM airports WHERE AIRPORT_SEQ_ID IS NOT NULL) THEN 'unknown_dest_airport'
       END AS reason, *
FROM flight_records
WHERE reason IS NOT NULL
"""

_WINDOW_SQL = (
    "WHEELS_OFF_UTC_DATETIME IS NOT NULL AND WHEELS_ON_UTC_DATETIME IS NOT NULL "
    "AND WHEELS_ON_UTC_DATETIME >= TIMESTAMP '2019-04-10 00:00:00' AND WHEELS_OFF_UTC_DATETIME <= TIMESTAMP '2019-04-10 23:59:59'"
)

# Epoch minute of a timestamp, half to even.
_EPOCH_MINUTE = "CAST(round_even(epoch({t}) / 60.0, 0) AS BIGINT)"

PREPARED_FLIGHTS_IN_WINDOW_SQL = f"SELECT * FROM ({PREPARE_FLIGHTS_SQL}) p WHERE {_WINDOW_SQL}"

PREPARE_ROW_FUNNEL_SQL = f"""
WITH f AS (SELECT * FROM flight_records),
c AS (SELECT * FROM f WHERE AIR_TIME IS NOT NULL AND WHEELS_OFF BETWEEN 0 AND 2359 AND WHEELS_ON BETWEEN 0 AND 2359),
p AS ({PREPARE_FLIGHTS_SQL})
SELECT 1 AS step_order, 'raw' AS step, (SELECT count(*) FROM f) AS rows
UNION ALL SELECT 2, 'flown', (SELECT count(*) FROM f WHERE AIR_TIME IS NOT NULL)
UNION ALL SELECT 3, 'valid_takeoff', (SELECT count(*) FROM f WHERE AIR_TIME IS NOT NULL AND WHEELS_OFF BETWEEN 0 AND 2359)
UNION ALL SELECT 4, 'valid_landing', (SELECT count(*) FROM c)
UNION ALL SELECT 5, 'origin_joined', (SELECT count(*) FROM c JOIN airports o ON o.AIRPORT_SEQ_ID = c.ORIGIN_AIRPORT_SEQ_ID)
UNION ALL SELECT 6, 'dest_joined', (SELECT count(*) FROM p)
UNION ALL SELECT 7, 'in_window', (SELECT count(*) FROM p WHERE {_WINDOW_SQL})
UNION ALL SELECT 8, 'long_enough', (SELECT count(*) FROM p WHERE {_WINDOW_SQL}
  AND {_EPOCH_MINUTE.format(t="WHEELS_ON_UTC_DATETIME")} - {_EPOCH_MINUTE.format(t="WHEELS_OFF_UTC_DATETIME")} >= 10)
"""

NEGATIVE_DURATION_FLIGHTS_SQL = f"""
SELECT FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, WHEELS_OFF, WHEELS_ON, AIR_TIME,
  WHEELS_OFF_UTC_DATETIME, WHEELS_ON_UTC_DATETIME,
  CAST(floor((epoch(WHEELS_OFF_UTC_DATETIME) - epoch(WHEELS_ON_UTC_DATETIME)) / 60) AS BIGINT) AS minutes_negative
FROM ({PREPARE_FLIGHTS_SQL}) p
WHERE WHEELS_OFF_UTC_DATETIME IS NOT NULL AND WHEELS_ON_UTC_DATETIME IS NOT NULL AND WHEELS_ON_UTC_DATETIME < WHEELS_OFF_UTC_DATETIME
"""

AIRPORT_REFERENCE_PROBLEMS_SQL = """
WITH used AS (
  SELECT id AS airport_seq_id, CAST(sum(o) AS BIGINT) AS origin_flights, CAST(sum(d) AS BIGINT) AS dest_flights FROM (
    SELECT ORIGIN_AIRPORT_SEQ_ID AS id, 1 AS o, 0 AS d FROM flight_records
    UNION ALL SELECT DEST_AIRPORT_SEQ_ID, 0, 1 FROM flight_records) u
  GROUP BY id),
st AS (
  SELECT AIRPORT_SEQ_ID, count(*) AS n,
    count(*) FILTER (WHERE LATITUDE IS NULL OR LONGITUDE IS NULL) AS nc,
    count(*) FILTER (WHERE UTC_LOCAL_TIME_VARIATION IS NULL) AS no
  FROM airports GROUP BY AIRPORT_SEQ_ID),
j AS (SELECT u.*, st.n, st.nc, st.no FROM used u LEFT JOIN st ON st.AIRPORT_SEQ_ID = u.airport_seq_id)
SELECT airport_seq_id, 'missing' AS problem, origin_flights, dest_flights FROM j WHERE n IS NULL
UNION ALL SELECT airport_seq_id, 'repeated', origin_flights, dest_flights FROM j WHERE n > 1
UNION ALL SELECT airport_seq_id, 'no_coordinates', origin_flights, dest_flights FROM j WHERE nc > 0
UNION ALL SELECT airport_seq_id, 'no_offset', origin_flights, dest_flights FROM j WHERE no > 0
"""

AIRCRAFT_DAILY_LEGS_SQL = f"""
SELECT tail_number, utc_date,
  CAST(row_number() OVER w AS INTEGER) AS leg, carrier, flight_number, origin, destination,
  wheels_off_utc_datetime, wheels_on_utc_datetime,
  CAST((epoch(wheels_off_utc_datetime) - epoch(lag(wheels_on_utc_datetime) OVER w)) / 60.0 AS DOUBLE) AS ground_minutes
FROM (
  SELECT TAIL_NUM AS tail_number, CAST(WHEELS_OFF_UTC_DATETIME AS DATE) AS utc_date, OP_UNIQUE_CARRIER AS carrier,
    OP_CARRIER_FL_NUM AS flight_number, ORIGIN AS origin, DEST AS destination,
    WHEELS_OFF_UTC_DATETIME AS wheels_off_utc_datetime, WHEELS_ON_UTC_DATETIME AS wheels_on_utc_datetime
  FROM ({PREPARE_FLIGHTS_SQL}) p WHERE TAIL_NUM IS NOT NULL AND WHEELS_OFF_UTC_DATETIME IS NOT NULL
) l
WINDOW w AS (PARTITION BY tail_number, utc_date ORDER BY wheels_off_utc_datetime, wheels_on_utc_datetime NULLS FIRST,
  carrier NULLS FIRST, flight_number NULLS FIRST, origin NULLS FIRST, destination NULLS FIRST)
"""

LATE_AIRCRAFT_DELAY_SOURCES_SQL = f"""
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY TAIL_NUM ORDER BY WHEELS_OFF_UTC_DATETIME, FL_DATE NULLS FIRST,
    OP_UNIQUE_CARRIER NULLS FIRST, OP_CARRIER_FL_NUM NULLS FIRST, ORIGIN NULLS FIRST, DEST NULLS FIRST,
    CRS_DEP_TIME NULLS FIRST, {", ".join(f"{c} NULLS FIRST" for c in PREPARED_COLUMN_NAMES)}) AS n
  FROM (SELECT DISTINCT * FROM ({PREPARE_FLIGHTS_SQL}) p WHERE TAIL_NUM IS NOT NULL AND WHEELS_OFF_UTC_DATETIME IS NOT NULL) d),
s AS (
  SELECT *, max(CASE WHEN coalesce(LATE_AIRCRAFT_DELAY, 0) <= 0 THEN n END) OVER (PARTITION BY TAIL_NUM ORDER BY n) AS source
  FROM f)
SELECT o.ORIGIN AS source_airport, count(DISTINCT (o.TAIL_NUM, o.n)) FILTER (WHERE o.n IS NOT NULL) AS source_flights,
  count(*) AS late_flights, sum(s.LATE_AIRCRAFT_DELAY) AS late_aircraft_minutes
FROM s LEFT JOIN f o ON o.TAIL_NUM = s.TAIL_NUM AND o.n = s.source
WHERE s.LATE_AIRCRAFT_DELAY > 0
GROUP BY o.ORIGIN
"""

_VERSION_SQL = """
  LEFT JOIN (SELECT DISTINCT * FROM airports) {e}x ON {e}x.AIRPORT_SEQ_ID = f.{role}_AIRPORT_SEQ_ID
  LEFT JOIN LATERAL (
    SELECT * FROM airports a WHERE a.AIRPORT_ID = f.{role}_AIRPORT_ID AND a.AIRPORT_START_DATE <= f.FL_DATE
      AND (a.AIRPORT_THRU_DATE IS NULL OR f.FL_DATE <= a.AIRPORT_THRU_DATE)
    ORDER BY a.AIRPORT_START_DATE DESC, a.AIRPORT_SEQ_ID DESC LIMIT 1) {e}v ON TRUE
"""

# The airport rows that serve each flight dropped for an unknown airport id.
RESCUED_VERSIONS_SQL = f"""
SELECT f.FL_DATE, f.OP_UNIQUE_CARRIER, f.OP_CARRIER_FL_NUM, f.ORIGIN, f.DEST, f.WHEELS_OFF,
  coalesce(ox.AIRPORT_SEQ_ID, ov.AIRPORT_SEQ_ID) AS ORIGIN_VERSION_SEQ_ID,
  coalesce(dx.AIRPORT_SEQ_ID, dv.AIRPORT_SEQ_ID) AS DEST_VERSION_SEQ_ID,
  CASE WHEN ox.AIRPORT_SEQ_ID IS NULL THEN ov.LATITUDE ELSE ox.LATITUDE END AS ORIGIN_LATITUDE,
  CASE WHEN dx.AIRPORT_SEQ_ID IS NULL THEN dv.LONGITUDE ELSE dx.LONGITUDE END AS DEST_LONGITUDE
FROM ({PREPARE_REJECTS_SQL}) f
{_VERSION_SQL.format(role="ORIGIN", e="o")} {_VERSION_SQL.format(role="DEST", e="d")}
WHERE reason IN ('unknown_origin_airport', 'unknown_dest_airport')
"""

# Exact numbers of aircraft in the 30 days up to each date.
ACTIVE_FLEET_BY_DAY_SQL = """
SELECT d.FL_DATE AS date, f.OP_UNIQUE_CARRIER AS carrier, count(DISTINCT f.TAIL_NUM) AS aircraft
FROM (SELECT DISTINCT FL_DATE FROM flight_records) d
JOIN (SELECT DISTINCT FL_DATE, OP_UNIQUE_CARRIER, TAIL_NUM FROM flight_records) f
  ON f.FL_DATE BETWEEN d.FL_DATE - 29 AND d.FL_DATE
GROUP BY GROUPING SETS ((d.FL_DATE, f.OP_UNIQUE_CARRIER), (d.FL_DATE))
"""
