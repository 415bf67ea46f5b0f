"""Airspace jobs: regional views of the standard day's traffic and stored view requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import airspace as A
from skytally.operators.crossings import box_crossings
from skytally.operators.trajectories import airborne_routes, all_routes, python_minute
from skytally.plans.prepare import DAY_END, DAY_START, PREPARE_FLIGHTS_SQL, prepared, prepared_near
from skytally.plans.trajectories import (
    _ARC_SQL,
    ROUTES_SQL,
    VIEW_END,
    VIEW_INSTANT,
    WINDOW_POSITIONS_SQL,
    _M_END,
    _M_START,
    _M_VIEW,
    _M_VIEW_END,
    day_routes,
)
from skytally.sources import exports as EX
from skytally.sources.tables import if_stored, read_airspace_views

# Example regions of the view requests.
COLORADO = A.Box(north=42.0, south=36.0, east=-101.0, west=-110.0)
CONTIGUOUS_US = A.Box(north=50.0, south=23.0, east=-65.0, west=-127.0)


def _view_minutes() -> tuple[int, int]:
    return max(python_minute(DAY_START), python_minute(VIEW_INSTANT)), min(python_minute(DAY_END), python_minute(VIEW_END))


def _day_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return airborne_routes(prepared_near(spark, folder, DAY_START, DAY_END), DAY_START, DAY_END)


def positions_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Positions over Colorado from 18:00 to 18:30 UTC on the standard day."""
    return A.positions_in_region(day_routes(spark, folder), COLORADO, *_view_minutes())


def traffic_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft over Colorado from 18:00 to 18:30 UTC, classified and tagged by airports."""
    return A.traffic_classes(day_routes(spark, folder), COLORADO, *_view_minutes(), tag="AIRPORT")


def traffic_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft per class for each minute of the Colorado view, zeros included."""
    first, last = _view_minutes()
    classes = A.traffic_classes(_day_traffic(spark, folder), COLORADO, first, last)
    return A.traffic_class_counts(classes, first, last)


def region_occupancy_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft over Colorado for every minute of the standard day."""
    return A.region_occupancy(_day_traffic(spark, folder), COLORADO, python_minute(DAY_START), python_minute(DAY_END))


def busiest_region_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten minutes of the standard day with most aircraft over the contiguous US."""
    return A.busiest_minutes(_day_traffic(spark, folder), CONTIGUOUS_US, python_minute(DAY_START), python_minute(DAY_END))


def airspace_view_traffic(spark: SparkSession, folder: str, exports: str | None = None) -> DataFrame:
    """Every stored view request: positions in its box and window, classified and tagged.

    A view whose window is stored below ``exports`` (see ``window_folder``) is
    answered from there, the others in one pass over the flights. Views with an
    unknown tag are reported and give no rows.
    """
    views, rejected = A.views_from_table(read_airspace_views(spark, folder))
    for name, why in rejected:
        print(f"Rejected airspace view {name}: {why}")
    stored, fresh = [], []
    for view in views:
        export = exports and EX.window_folder(exports, view.start, view.end)
        routes = if_stored(lambda: EX.read_routes(spark, f"{export}/routes")) if export else None
        positions = if_stored(lambda: EX.read_positions(spark, f"{export}/positions")) if export else None
        if routes is None or positions is None:
            fresh.append(view)
        else:
            stored.append(A.stored_view_traffic(routes, positions, view))
    if fresh or not stored:
        stored.append(A.view_traffic(prepared(spark, folder), fresh))
    return reduce(DataFrame.unionByName, stored)


def airspace_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """When each flight of the whole data set enters and leaves each stored airspace box."""
    routes = all_routes(prepared(spark, folder), keep=("OP_UNIQUE_CARRIER",)).withColumnsRenamed(
        {"OP_UNIQUE_CARRIER": "carrier", "origin_airport": "origin", "destination_airport": "destination"}
    )
    return box_crossings(routes, read_airspace_views(spark, folder), keep=("carrier", "origin", "destination"))


# Reference SQL (DuckDB).

_BOX = "latitude BETWEEN 36 AND 42 AND longitude BETWEEN -110 AND -101"

POSITIONS_IN_REGION_SQL = f"SELECT * FROM ({WINDOW_POSITIONS_SQL}) p WHERE minute BETWEEN {_M_VIEW} AND {_M_VIEW_END} AND {_BOX}"

TRAFFIC_CLASSES_SQL = f"""
SELECT p.minute, p.flight_id, p.longitude, p.latitude,
  CASE WHEN oi AND di THEN 'Inside' WHEN di THEN 'Incoming' WHEN oi THEN 'Outgoing' ELSE 'Passing' END AS traffic_class,
  r.origin_airport || '->' || r.destination_airport AS tag
FROM ({POSITIONS_IN_REGION_SQL}) p
JOIN (SELECT *, coalesce(origin_lat BETWEEN 36 AND 42 AND origin_lon BETWEEN -110 AND -101, false) AS oi,
             coalesce(destination_lat BETWEEN 36 AND 42 AND destination_lon BETWEEN -110 AND -101, false) AS di
      FROM ({ROUTES_SQL}) x) r ON r.flight_id = p.flight_id
"""

TRAFFIC_CLASS_COUNTS_SQL = f"""
SELECT s.minute, strftime(TIMESTAMP '1970-01-01' + to_minutes(s.minute), '%Y-%m-%d %H:%M:%S') AS minute_label,
  c.traffic_class, CAST(count(t.flight_id) AS BIGINT) AS aircraft
FROM (SELECT unnest(range({_M_VIEW}, {_M_VIEW_END} + 1)) AS minute) s
CROSS JOIN (SELECT unnest(['Inside', 'Incoming', 'Outgoing', 'Passing']) AS traffic_class) c
LEFT JOIN ({TRAFFIC_CLASSES_SQL}) t ON t.minute = s.minute AND t.traffic_class = c.traffic_class
GROUP BY s.minute, c.traffic_class
"""

REGION_OCCUPANCY_BY_MINUTE_SQL = f"""
SELECT s.minute, CAST(count(p.flight_id) AS BIGINT) AS aircraft
FROM (SELECT unnest(range({_M_START}, {_M_END} + 1)) AS minute) s
LEFT JOIN (SELECT * FROM ({WINDOW_POSITIONS_SQL}) q WHERE {_BOX}) p ON p.minute = s.minute
GROUP BY s.minute
"""

BUSIEST_REGION_MINUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY aircraft DESC, minute) AS INTEGER) AS rank, minute, aircraft
FROM (SELECT m.minute, count(p.minute) AS aircraft FROM (SELECT unnest(range({_M_START}, {_M_END} + 1)) AS minute) m
      LEFT JOIN (SELECT minute FROM ({WINDOW_POSITIONS_SQL}) q
                 WHERE latitude BETWEEN 23 AND 50 AND longitude BETWEEN -127 AND -65) p USING (minute) GROUP BY m.minute) c
ORDER BY rank LIMIT 10
"""

_VIEW_ROUTES_SQL = f"""
SELECT v.view_name, v.north, v.south, v.east, v.west, v.tag, v.window_start, v.window_end,
  CAST(row_number() OVER (PARTITION BY v.view_name ORDER BY FL_DATE NULLS FIRST, OP_UNIQUE_CARRIER NULLS FIRST,
    OP_CARRIER_FL_NUM NULLS FIRST, ORIGIN NULLS FIRST, DEST NULLS FIRST, CRS_DEP_TIME NULLS FIRST, TAIL_NUM NULLS FIRST,
    OP_CARRIER_FL_NUM NULLS FIRST, ORIGIN_LATITUDE NULLS FIRST, ORIGIN_LONGITUDE NULLS FIRST, DEST_LATITUDE NULLS FIRST,
    DEST_LONGITUDE NULLS FIRST, ORIGIN NULLS FIRST, DEST NULLS FIRST, ORIGIN_CITY_NAME NULLS FIRST, DEST_CITY_NAME NULLS FIRST,
    ORIGIN_STATE_NM NULLS FIRST, DEST_STATE_NM NULLS FIRST, n NULLS FIRST, DISTANCE NULLS FIRST,
    WHEELS_OFF_UTC_DATETIME NULLS FIRST, WHEELS_ON_UTC_DATETIME NULLS FIRST) AS BIGINT) AS flight_id,
  TAIL_NUM AS tail_number, ORIGIN_LATITUDE AS origin_lat, ORIGIN_LONGITUDE AS origin_lon,
  DEST_LATITUDE AS destination_lat, DEST_LONGITUDE AS destination_lon, ORIGIN AS origin_airport, DEST AS destination_airport,
  ORIGIN_CITY_NAME AS origin_city, DEST_CITY_NAME AS destination_city, ORIGIN_STATE_NM AS origin_state, DEST_STATE_NM AS destination_state,
  n AS airtime_in_minutes, t0
FROM (
  SELECT *, CAST(round_even(epoch(WHEELS_ON_UTC_DATETIME) / 60.0, 0) AS BIGINT) - CAST(round_even(epoch(WHEELS_OFF_UTC_DATETIME) / 60.0, 0) AS BIGINT) AS n,
    CAST(round_even(epoch(WHEELS_OFF_UTC_DATETIME) / 60.0, 0) AS BIGINT) AS t0
  FROM ({PREPARE_FLIGHTS_SQL}) p WHERE WHEELS_OFF_UTC_DATETIME IS NOT NULL AND WHEELS_ON_UTC_DATETIME IS NOT NULL
) f
JOIN airspace_views v ON f.WHEELS_ON_UTC_DATETIME >= v.window_start AND f.WHEELS_OFF_UTC_DATETIME <= v.window_end
WHERE f.n >= 10 AND v.tag IN ('AIRPORT', 'CITY', 'STATE', 'TAIL_NUMBER')
"""

_VIEW_MINUTES_SQL = f"""
SELECT r.*, m.minute, CAST(m.minute - t0 AS DOUBLE) / airtime_in_minutes AS f
FROM ({_VIEW_ROUTES_SQL}) r,
  LATERAL (SELECT unnest(range(greatest(t0, CAST(round_even(epoch(window_start) / 60.0, 0) AS BIGINT)),
                               least(t0 + airtime_in_minutes, CAST(round_even(epoch(window_end) / 60.0, 0) AS BIGINT)) + 1)) AS minute) m
"""

AIRSPACE_VIEW_TRAFFIC_SQL = f"""
SELECT view_name, minute, flight_id, longitude, latitude,
  CASE WHEN oi AND di THEN 'Inside' WHEN di THEN 'Incoming' WHEN oi THEN 'Outgoing' ELSE 'Passing' END AS traffic_class,
  CASE tag WHEN 'AIRPORT' THEN origin_airport || '->' || destination_airport
           WHEN 'CITY' THEN origin_city || '->' || destination_city
           WHEN 'STATE' THEN origin_state || '->' || destination_state
           ELSE tail_number END AS tag
FROM (
  SELECT *, coalesce(origin_lat BETWEEN south AND north AND origin_lon BETWEEN west AND east, false) AS oi,
    coalesce(destination_lat BETWEEN south AND north AND destination_lon BETWEEN west AND east, false) AS di
  FROM ({_ARC_SQL.format(src=_VIEW_MINUTES_SQL)}) a
) x
WHERE latitude BETWEEN south AND north AND longitude BETWEEN west AND east
"""
