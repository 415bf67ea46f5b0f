"""Crossings, encounters and aircraft in the air against brute force."""

import math

import pytest
from pyspark.sql import functions as F

from skytally.operators import trajectories as TR
from skytally.operators.crossings import box_crossings
from skytally.plans import trajectories as TP
from skytally.plans.prepare import prepared
from tests.conftest import duck, rows_equal

# Made-up flights: over the pole, across longitude 180, along the equator, in place, westward, and with an unknown origin.
ARCS = [
    (1, 60.0, 10.0, 60.0, -160.0, 300), (2, 10.0, 170.0, -5.0, -170.0, 240), (3, 0.0, -30.0, 0.0, 40.0, 400),
    (4, 45.0, -100.0, 45.0, -100.0, 30), (5, 35.0, -80.0, 48.0, -122.0, 320), (6, None, 10.0, 45.0, -100.0, 60),
    (7, 52.0, -130.0, 52.0, -60.0, 500),
]
BOXES = [
    ("north", 90.0, 55.0, 180.0, -180.0), ("pacific", 20.0, -20.0, 180.0, 150.0), ("plains", 50.0, 37.0, -95.0, -110.0),
    ("turned", 50.0, 30.0, -110.0, -95.0), ("arch", 55.0, 50.0, -65.0, -125.0), ("west_edge", 20.0, -20.0, -172.0, -180.0),
]


def _place(lat1, lon1, lat2, lon2, f):
    a, b = ([math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)),
             math.sin(math.radians(p))] for p, q in ((lat1, lon1), (lat2, lon2)))
    d = math.acos(max(-1, min(1, sum(x * y for x, y in zip(a, b)))))
    if d < 1e-9:
        return lat1, lon1
    x, y, z = ((math.sin((1 - f) * d) * u + math.sin(f * d) * v) / math.sin(d) for u, v in zip(a, b))
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def test_crossings_equal_a_walk_in_seconds(spark):
    routes = spark.createDataFrame(
        ARCS, "flight_id long, origin_lat double, origin_lon double, destination_lat double, destination_lon double, airtime_in_minutes long"
    ).withColumn("wheels_off_utc_datetime", F.lit("2019-04-10 12:00:00").cast("timestamp_ntz"))
    boxes = spark.createDataFrame(BOXES, "view_name string, north double, south double, east double, west double")
    got = {}
    for r in box_crossings(routes, boxes).collect():
        got[r["view_name"], r["flight_id"], r["visit"]] = (r["enters_after"], r["leaves_after"])
    want = {}
    for name, north, south, east, west in BOXES:
        for flight, *arc, n in ARCS:
            if None in arc:
                continue
            inside, visit = False, 0
            for second in range(n * 60 + 1):
                lat, lon = _place(*arc, second / (n * 60))
                now = south - 1e-9 <= lat <= north + 1e-9 and west - 1e-9 <= lon <= east + 1e-9
                visit += now and not inside
                if now:
                    want[name, flight, visit] = (want.get((name, flight, visit), (second / 60,))[0], second / 60)
                inside = now
    assert got.keys() == want.keys() and max(k[2] for k in want) > 1
    for key, times in want.items():
        assert got[key] == pytest.approx(times, abs=2 / 60), key
    assert box_crossings(routes, boxes.limit(0)).count() == 0


def _encounters(flights):
    """All pairs of positions of each minute, by the haversine distance."""
    routes = TR.all_routes(flights).where("origin_lat is not null")
    twins = {}
    for r in TR.all_routes(flights.withColumn("whole", F.to_json(F.struct("*"))), keep=("whole",)).collect():
        twins[r["whole"]] = min(r["flight_id"], twins.get(r["whole"], r["flight_id"]))
    first, by_minute = set(twins.values()), {}
    for r in TR.expand_positions(routes).where("latitude is not null and longitude is not null").collect():
        if r["flight_id"] in first:
            by_minute.setdefault(r["minute"], []).append((r["flight_id"], math.radians(r["latitude"]), math.radians(r["longitude"])))
    found = {}
    for minute, here in by_minute.items():
        for i, (a, p1, l1) in enumerate(here):
            for b, p2, l2 in here[:i]:
                h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
                apart = math.degrees(2 * math.asin(math.sqrt(h))) * 60
                if apart <= 5:
                    found.setdefault((min(a, b), max(a, b)), []).append((minute, apart))
    return [(*k, min(v)[0], len(v), round(min(x for _, x in v), 3)) for k, v in found.items()]


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_aircraft_in_the_air(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows_equal(TP.airborne_by_minute(spark, path).collect(), duck(path, TP.AIRBORNE_BY_MINUTE_SQL))
