"""Trajectory jobs: routes of a window, their positions, frames, paths and exports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import trajectories as TR
from skytally.operators.encounters import close_encounters as find_encounters
from skytally.operators.joins import sized_broadcast
from skytally.plans.prepare import DAY_END, DAY_START, PREPARE_FLIGHTS_SQL, prepared, prepared_near
from skytally.session import scratch_folder
from skytally.sources import exports as EX

# The minute the example views look at, and the half hour after it.
VIEW_INSTANT = dt.datetime(2019, 4, 10, 18, 0, 0)
VIEW_END = dt.datetime(2019, 4, 10, 18, 30, 0)


def day_routes(spark: SparkSession, folder: str) -> DataFrame:
    return TR.window_routes(prepared_near(spark, folder, DAY_START, DAY_END), DAY_START, DAY_END)


def window_routes(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Numbered route records, with flight code and time parts, of the standard day, stored as JSON lines."""
    path = output or scratch_folder(spark, "routes")
    EX.write_routes(TR.with_route_exports(day_routes(spark, folder)).select(*TR.ROUTE_EXPORT_COLUMNS), path)
    return EX.read_routes(spark, path)


def window_positions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Great-circle positions of the day's routes at each airborne minute in the day, stored by UTC date."""
    path = output or scratch_folder(spark, "positions")
    positions = TR.window_positions(TR.by_takeoff(day_routes(spark, folder)), DAY_START, DAY_END)
    EX.write_positions(TR.with_utc_date(positions), path)
    return EX.read_positions(spark, path).drop("utc_date")


def minute_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Each minute of the day with its aircraft positions, empty when nothing flies."""
    positions = TR.window_positions(day_routes(spark, folder), DAY_START, DAY_END)
    return TR.minute_frames(positions, TR.python_minute(DAY_START), TR.python_minute(DAY_END))


def route_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The whole great-circle path of each route of the day."""
    return TR.route_paths(day_routes(spark, folder))


def route_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Source and destination points of each route of the day."""
    return TR.route_endpoints(day_routes(spark, folder))


def flight_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Airport, city, state and tail labels of each route of the day."""
    return TR.flight_tags(day_routes(spark, folder))


def positions_at_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Every position in the minute of 2019-04-10 18:00 UTC."""
    return TR.positions_at(day_routes(spark, folder), DAY_START, DAY_END, VIEW_INSTANT)


def positions_between_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Positions from 18:00 to 18:30 UTC on 2019-04-10, both minutes included."""
    return TR.positions_between(day_routes(spark, folder), DAY_START, DAY_END, VIEW_INSTANT, VIEW_END)


def routes_airborne_at_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Route records of the flights airborne in the minute of 18:00 UTC."""
    return TR.routes_airborne_at(day_routes(spark, folder), DAY_START, DAY_END, VIEW_INSTANT)


def all_year_positions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per-minute positions of every prepared flight, stored as Parquet by UTC date."""
    path = output or scratch_folder(spark, "year-positions")
    positions = TR.with_utc_date(TR.expand_positions(TR.by_takeoff(TR.all_routes(prepared(spark, folder)))))
    positions.write.mode("overwrite").partitionBy("utc_date").parquet(path)
    return spark.read.schema(positions.schema).parquet(path)


def airspace_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """How crowded the sky is in every one-degree cell over the whole data set."""
    return TR.density_grid(prepared(spark, folder))


def airborne_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft in the air, takeoffs and landings for every minute of each date with traffic."""
    return TR.airborne_by_minute(prepared(spark, folder))


def close_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of flights whose ground tracks come within five nautical miles in one minute."""
    return find_encounters(prepared(spark, folder))


def scale_window_job(
    prepared_flights: DataFrame, start: dt.datetime, end: dt.datetime, output_folder: str
) -> DataFrame:
    """Write the routes and per-minute positions of a window and count them.

    Replaces ``routes`` and ``positions`` below ``output_folder``, prints the
    flights left after the window and duration filters, and returns one row
    per route with its airtime and the number of positions written.
    """
    spark = prepared_flights.sparkSession
    in_window = prepared_flights.where(TR.in_window(start, end))
    routes = TR.window_routes(prepared_flights, start, end)
    counts = (
        in_window.agg(F.count(F.lit(1)).alias("w"), F.count_if(TR.airborne_minutes() >= 10).alias("d")).first()
    )
    print(f"Flights in the window: {counts['w']}")
    print(f"Flights of at least 10 minutes: {counts['d']}")
    routes_path = os.path.join(output_folder, "routes")
    positions_path = os.path.join(output_folder, "positions")
    EX.write_routes(TR.with_route_exports(routes).select(*TR.ROUTE_EXPORT_COLUMNS), routes_path)
    EX.write_positions(TR.with_utc_date(TR.window_positions(TR.by_takeoff(EX.read_routes(spark, routes_path)), start, end)), positions_path)
    stored_routes = EX.read_routes(spark, routes_path)
    per_route = EX.read_positions(spark, positions_path).groupBy("flight_id").agg(F.count(F.lit(1)).cast("long").alias("positions"))
    return (
        stored_routes.select("flight_id", "airtime_in_minutes")
        .join(per_route, "flight_id", "left")
        .select("flight_id", "airtime_in_minutes", F.coalesce("positions", F.lit(0)).cast("long").alias("positions"))
    )


def scale_window(spark: SparkSession, folder: str) -> DataFrame:
    """Run the trajectory job for the standard day into a fresh folder."""
    return scale_window_job(prepared_near(spark, folder, DAY_START, DAY_END), DAY_START, DAY_END, scratch_folder(spark, "scaled"))


def reload_exports(spark: SparkSession, output_folder: str) -> DataFrame:
    """Positions read back from a window export, with their route's airports and tail."""
    routes = EX.read_routes(spark, os.path.join(output_folder, "routes")).select(
        "flight_id", "origin_airport", "destination_airport", "tail_number"
    )
    positions = EX.read_positions(spark, os.path.join(output_folder, "positions"))
    return positions.join(sized_broadcast(routes), "flight_id").select(
        "minute", "flight_id", "longitude", "latitude", "origin_airport", "destination_airport", "tail_number"
    )


def reload_window_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export the standard day, then rebuild its positions with route details from the files."""
    out = scratch_folder(spark, "scaled")
    scale_window_job(prepared_near(spark, folder, DAY_START, DAY_END), DAY_START, DAY_END, out).count()
    return reload_exports(spark, out)


# Reference SQL (DuckDB), brute force: every minute of every route, then filters.

_EM = "CAST(round_even(epoch({t}) / 60.0, 0) AS BIGINT)"
_M_START = 25914240  # epoch minute of 2019-04-10 00:00:00
_M_END = 25915680  # epoch minute of 2019-04-10 23:59:59, rounded up to the next day
_M_VIEW = 25915320  # epoch minute of 2019-04-10 18:00:00
_M_VIEW_END = 25915350  # epoch minute of 2019-04-10 18:30:00

WINDOW_ROUTES_BASE_SQL = f"""
SELECT * FROM (
  SELECT FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME,
    TAIL_NUM AS tail_number, OP_CARRIER_FL_NUM AS flight_number,
    ORIGIN_LATITUDE AS origin_lat, ORIGIN_LONGITUDE AS origin_lon, DEST_LATITUDE AS destination_lat, DEST_LONGITUDE AS destination_lon,
    ORIGIN AS origin_airport, DEST AS destination_airport, ORIGIN_CITY_NAME AS origin_city, DEST_CITY_NAME AS destination_city,
    ORIGIN_STATE_NM AS origin_state, DEST_STATE_NM AS destination_state,
    {_EM.format(t="WHEELS_ON_UTC_DATETIME")} - {_EM.format(t="WHEELS_OFF_UTC_DATETIME")} AS airtime_in_minutes,
    DISTANCE AS distance_in_miles, WHEELS_OFF_UTC_DATETIME AS wheels_off_utc_datetime, WHEELS_ON_UTC_DATETIME AS wheels_on_utc_datetime
  FROM ({PREPARE_FLIGHTS_SQL}) p
  WHERE WHEELS_OFF_UTC_DATETIME IS NOT NULL AND WHEELS_ON_UTC_DATETIME IS NOT NULL
    AND WHEELS_ON_UTC_DATETIME >= TIMESTAMP '2019-04-10 00:00:00' AND WHEELS_OFF_UTC_DATETIME <= TIMESTAMP '2019-04-10 23:59:59'
) r WHERE airtime_in_minutes >= 10
"""

ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY FL_DATE NULLS FIRST, OP_UNIQUE_CARRIER NULLS FIRST, OP_CARRIER_FL_NUM NULLS FIRST,
    ORIGIN NULLS FIRST, DEST NULLS FIRST, CRS_DEP_TIME NULLS FIRST, tail_number NULLS FIRST, flight_number NULLS FIRST,
    origin_lat NULLS FIRST, origin_lon NULLS FIRST, destination_lat NULLS FIRST, destination_lon NULLS FIRST,
    origin_airport NULLS FIRST, destination_airport NULLS FIRST, origin_city NULLS FIRST, destination_city NULLS FIRST,
    origin_state NULLS FIRST, destination_state NULLS FIRST, airtime_in_minutes NULLS FIRST, distance_in_miles NULLS FIRST,
    wheels_off_utc_datetime NULLS FIRST, wheels_on_utc_datetime NULLS FIRST) AS BIGINT) AS flight_id,
  tail_number, flight_number, origin_lat, origin_lon, destination_lat, destination_lon, origin_airport, destination_airport,
  origin_city, destination_city, origin_state, destination_state, airtime_in_minutes, distance_in_miles,
  wheels_off_utc_datetime, wheels_on_utc_datetime
FROM ({WINDOW_ROUTES_BASE_SQL}) b
"""


def _parts(t: str) -> str:
    return (
        f"[year({t}), month({t}), day({t}), hour({t}), minute({t}), CAST(second({t}) AS INTEGER), "
        f"(dayofweek({t}) + 6) % 7, dayofyear({t}), -1]::INTEGER[]"
    )


WINDOW_ROUTES_SQL = f"""
SELECT *, coalesce(tail_number, 'None') || '-' || coalesce(CAST(flight_number AS VARCHAR), 'None') AS flight_code,
  {_parts("wheels_off_utc_datetime")} AS wheels_off_parts, {_parts("wheels_on_utc_datetime")} AS wheels_on_parts
FROM ({ROUTES_SQL}) r
"""

# Point at fraction f along the arc; endpoints exact, identical endpoints at the origin.
_ARC_SQL = """
  SELECT *, CASE WHEN d < 1e-12 OR f = 0 THEN origin_lat WHEN f = 1 THEN destination_lat
                 ELSE degrees(atan2(z, sqrt(x * x + y * y))) END AS latitude,
            CASE WHEN d < 1e-12 OR f = 0 THEN origin_lon WHEN f = 1 THEN destination_lon
                 ELSE degrees(atan2(y, x)) END AS longitude
  FROM (SELECT *, a * cos(p1) * cos(l1) + b * cos(p2) * cos(l2) AS x, a * cos(p1) * sin(l1) + b * cos(p2) * sin(l2) AS y,
               a * sin(p1) + b * sin(p2) AS z
        FROM (SELECT *, sin((1 - f) * d) / sin(d) AS a, sin(f * d) / sin(d) AS b
              FROM (SELECT *, 2 * asin(least(1, sqrt(pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin((l2 - l1) / 2), 2)))) AS d
                    FROM (SELECT *, radians(origin_lat) AS p1, radians(origin_lon) AS l1,
                                    radians(destination_lat) AS p2, radians(destination_lon) AS l2 FROM ({src}) s0) s1) s2) s3) s4
"""

_ALL_MINUTES_SQL = f"""
SELECT r.*, m.minute, CAST(m.minute - t0 AS DOUBLE) / airtime_in_minutes AS f
FROM (SELECT *, {_EM.format(t="wheels_off_utc_datetime")} AS t0 FROM ({ROUTES_SQL}) x) r,
     LATERAL (SELECT unnest(range(t0, t0 + airtime_in_minutes + 1)) AS minute) m
"""

_POSITIONS_SQL = f"SELECT minute, flight_id, longitude, latitude FROM ({_ARC_SQL.format(src=_ALL_MINUTES_SQL)}) p"

WINDOW_POSITIONS_SQL = f"SELECT * FROM ({_POSITIONS_SQL}) p WHERE minute BETWEEN {_M_START} AND {_M_END}"

POSITIONS_AT_MINUTE_SQL = f"SELECT * FROM ({WINDOW_POSITIONS_SQL}) p WHERE minute = {_M_VIEW}"

POSITIONS_BETWEEN_MINUTES_SQL = f"SELECT * FROM ({WINDOW_POSITIONS_SQL}) p WHERE minute BETWEEN {_M_VIEW} AND {_M_VIEW_END}"

ROUTES_AIRBORNE_AT_MINUTE_SQL = f"SELECT * FROM ({ROUTES_SQL}) r WHERE flight_id IN (SELECT flight_id FROM ({POSITIONS_AT_MINUTE_SQL}) p)"

_YEAR_MINUTES_SQL = f"""
SELECT r.*, m.minute, CAST(m.minute - t0 AS DOUBLE) / airtime_in_minutes AS f
FROM (
  SELECT row_number() OVER () AS flight_id, ORIGIN_LATITUDE AS origin_lat, ORIGIN_LONGITUDE AS origin_lon,
    DEST_LATITUDE AS destination_lat, DEST_LONGITUDE AS destination_lon, {_EM.format(t="WHEELS_OFF_UTC_DATETIME")} AS t0,
    {_EM.format(t="WHEELS_ON_UTC_DATETIME")} - {_EM.format(t="WHEELS_OFF_UTC_DATETIME")} AS airtime_in_minutes
  FROM ({PREPARE_FLIGHTS_SQL}) p
) r, LATERAL (SELECT unnest(range(t0, t0 + airtime_in_minutes + 1)) AS minute) m
WHERE airtime_in_minutes >= 10
"""

AIRSPACE_DENSITY_GRID_SQL = f"""
WITH cells AS (
  SELECT CAST(floor(round(latitude, 6)) AS INTEGER) AS south,
    CAST(floor(CASE WHEN round(longitude, 6) = 180 THEN -180 ELSE round(longitude, 6) END) AS INTEGER) AS west, flight_id, minute
  FROM ({_ARC_SQL.format(src=_YEAR_MINUTES_SQL)}) p WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
minutes AS (SELECT south, west, minute, count(*) AS n FROM cells GROUP BY ALL),
peaks AS (SELECT * FROM minutes QUALIFY row_number() OVER (PARTITION BY south, west ORDER BY n DESC, minute) = 1)
SELECT c.south, c.west, count(*) AS aircraft_minutes, count(DISTINCT flight_id) AS flights,
  any_value(k.n) AS peak_aircraft, any_value(k.minute) AS peak_minute
FROM cells c JOIN peaks k ON k.south = c.south AND k.west = c.west GROUP BY c.south, c.west
"""

MINUTE_FRAMES_SQL = f"""
SELECT s.minute, strftime(TIMESTAMP '1970-01-01' + to_minutes(s.minute), '%Y-%m-%d %H:%M:%S') AS minute_label,
  coalesce(list({{'flight_id': p.flight_id, 'longitude': p.longitude, 'latitude': p.latitude}} ORDER BY p.flight_id)
           FILTER (WHERE p.flight_id IS NOT NULL), []) AS positions
FROM (SELECT unnest(range({_M_START}, {_M_END} + 1)) AS minute) s
LEFT JOIN ({WINDOW_POSITIONS_SQL}) p ON p.minute = s.minute
GROUP BY s.minute
"""

_PATH_POINTS_SQL = f"""
SELECT r.*, k.point_index, CAST(k.point_index AS DOUBLE) / (airtime_in_minutes - 1) AS f
FROM ({ROUTES_SQL}) r, LATERAL (SELECT CAST(unnest(range(0, airtime_in_minutes)) AS INTEGER) AS point_index) k
"""

ROUTE_PATHS_SQL = f"SELECT flight_id, point_index, latitude, longitude FROM ({_ARC_SQL.format(src=_PATH_POINTS_SQL)}) p"

ROUTE_ENDPOINTS_SQL = f"""
SELECT flight_id, 'Source' AS point, origin_lat AS latitude, origin_lon AS longitude FROM ({ROUTES_SQL}) r
UNION ALL SELECT flight_id, 'Destination', destination_lat, destination_lon FROM ({ROUTES_SQL}) r
"""

FLIGHT_TAGS_SQL = f"""
SELECT flight_id, origin_airport || '->' || destination_airport AS airport_tag, origin_city || '->' || destination_city AS city_tag,
  origin_state || '->' || destination_state AS state_tag, tail_number AS tail_tag
FROM ({ROUTES_SQL}) r
"""

# Aircraft in the air for every minute, counted over each flight's whole time.
AIRBORNE_BY_MINUTE_SQL = f"""
WITH f AS (
  SELECT * FROM (SELECT {_EM.format(t="WHEELS_OFF_UTC_DATETIME")} AS off, {_EM.format(t="WHEELS_ON_UTC_DATETIME")} AS landed
    FROM ({PREPARE_FLIGHTS_SQL}) p WHERE WHEELS_OFF_UTC_DATETIME IS NOT NULL AND WHEELS_ON_UTC_DATETIME IS NOT NULL) t
  WHERE landed - off >= 10),
air AS (SELECT minute, count(*) AS n FROM (SELECT unnest(range(off, landed + 1)) AS minute FROM f) m GROUP BY minute),
spine AS (SELECT day * 1440 + unnest(range(0, 1440)) AS minute FROM (SELECT DISTINCT minute // 1440 AS day FROM air) d)
SELECT minute, coalesce(n, 0) AS aircraft, coalesce(o, 0) AS takeoffs, coalesce(l, 0) AS landings FROM spine
LEFT JOIN air USING (minute)
LEFT JOIN (SELECT off AS minute, count(*) AS o FROM f GROUP BY off) x USING (minute)
LEFT JOIN (SELECT landed AS minute, count(*) AS l FROM f GROUP BY landed) y USING (minute)
"""
