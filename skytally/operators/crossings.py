"""When flights enter and leave latitude/longitude boxes, without expanding their positions.

A flight's place is ``cos(t) * p + sin(t) * q`` after it has flown the angle
``t`` of its great circle, where ``p`` is its origin and ``q`` lies a quarter
circle further on. Its path can pass an edge of a box only where it meets the
edge's parallel or meridian, and these angles have closed forms. Between two of
them the flight is either inside or outside all the way, which the point halfway
decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clocks import epoch_minute
from skytally.functions.geo import in_box, with_arc_terms


def _parallel_angles(latitude: Column) -> list[Column]:
    """Angles at which the path meets a parallel; null if it never does."""
    highest = F.sqrt(F.col("_gc_z1") ** 2 + F.col("qz") ** 2)
    level = F.sin(F.radians(latitude)) / F.nullif(highest, F.lit(0.0))
    top, away = F.atan2(F.col("qz"), F.col("_gc_z1")), F.when(F.abs(level) <= 1, F.acos(level))
    return [F.pmod(top + away, F.lit(2 * math.pi)), F.pmod(top - away, F.lit(2 * math.pi))]


def _meridian_angle(longitude: Column) -> Column:
    """The angle, below a half circle, at which the path meets a meridian or the opposite one."""
    sin, cos = F.sin(F.radians(longitude)), F.cos(F.radians(longitude))
    start, quarter = (F.col(f"{v}x{k}") * sin - F.col(f"{v}y{k}") * cos for v, k in (("_gc_", "1"), ("q", "")))
    return F.pmod(F.atan2(-start, quarter), F.lit(math.pi))


def box_crossings(routes: DataFrame, boxes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each box, flight and unbroken stretch of time inside the box.

    ``routes`` are numbered route records; ``boxes`` is a small table of
    ``view_name`` and the edges ``north``, ``south``, ``east`` and ``west`` in
    degrees, edges included. Times are minutes after takeoff. A box with ``west``
    greater than ``east`` holds nothing, and neither do flights without
    coordinates or between opposite points, whose path is unknown.
    """
    edges = ("view_name", "north", "south", "east", "west")
    listed = [F.struct(*[F.lit(r[c]).alias(c) for c in edges]) for r in boxes.select(*edges).distinct().collect()]
    if not listed:
        listed = [F.struct(*[F.lit(None).cast("string" if c == "view_name" else "double").alias(c) for c in edges])]
    known = routes.where("airtime_in_minutes > 0")
    arcs = with_arc_terms(known, "origin_lat", "origin_lon", "destination_lat", "destination_lon")
    angle = F.col("_gc_d")
    arcs = arcs.where(angle < math.pi - 1e-9)
    # Between equal endpoints the flight stays where it is.
    turn = F.nullif(F.sin(angle), F.lit(0.0))
    for axis in "xyz":
        ahead = (F.col(f"_gc_{axis}2") - F.cos(angle) * F.col(f"_gc_{axis}1")) / turn
        arcs = arcs.withColumn(f"q{axis}", F.coalesce(ahead, F.lit(0.0)))
    arcs = arcs.withColumn("takeoff_minute", epoch_minute(F.col("wheels_off_utc_datetime")))
    flown = ("flight_id", "takeoff_minute", "airtime_in_minutes", *keep, "_gc_d", "_gc_x1", "_gc_y1", "_gc_z1", "qx", "qy", "qz")
    met = arcs.select(*flown, F.inline(F.array(*listed))).where("west <= east and south <= north")
    met_at = F.array(
        *_parallel_angles(F.col("north")),
        *_parallel_angles(F.col("south")),
        _meridian_angle(F.col("west")),
        _meridian_angle(F.col("east")),
        # Longitudes jump where the path passes 180 degrees.
        _meridian_angle(F.lit(180.0)),
    )
    between = F.array_sort(F.array_distinct(F.filter(met_at, lambda t: (t > 0) & (t < angle))))
    # One-row generators keep the cuts and the stretches from being worked out again for each use.
    cut = met.withColumn("cuts", F.explode(F.array(F.concat(F.array(F.lit(0.0)), between, F.array(angle)))))

    def inside(t: Column) -> Column:
        x, y, z = (F.cos(t) * F.col(f"_gc_{a}1") + F.sin(t) * F.col(f"q{a}") for a in "xyz")
        latitude, longitude = F.degrees(F.atan2(z, F.sqrt(x * x + y * y))), F.degrees(F.atan2(y, x))
        # Points on an edge, such as an airport where a flight stays, may be off by a rounding error.
        slack = 1e-9
        return in_box(
            latitude, longitude, F.col("north") + slack, F.col("south") - slack, F.col("east") + slack, F.col("west") - slack
        )

    stretches = F.transform(
        F.sequence(F.lit(1), F.size("cuts") - 1), lambda i: inside((F.element_at("cuts", i) + F.element_at("cuts", i + 1)) / 2)
    )
    judged = cut.withColumn("inside", F.explode(F.array(stretches))).where(F.exists("inside", lambda i: i))
    places = F.sequence(F.lit(1), F.size("inside"))
    before = F.filter(places, lambda i: F.element_at("inside", i) & ((i == 1) | ~F.get("inside", i - 2)))
    after = F.filter(places, lambda i: F.element_at("inside", i) & ((i == F.size("inside")) | ~F.get("inside", i)))
    visits = judged.select("*", F.posexplode(F.arrays_zip(before.alias("first"), after.alias("last"))).alias("visit", "at"))

    def minutes(place: Column, whole: Column) -> Column:
        """Minutes flown at a cut; the last one is the landing, also for a flight that stays in place."""
        return F.when(place == F.size("cuts"), whole).otherwise(F.element_at("cuts", place) / F.nullif(angle, F.lit(0.0)) * whole)

    whole = F.col("airtime_in_minutes").cast("double")
    return visits.select(
        "view_name",
        "flight_id",
        (F.col("visit") + 1).cast("int").alias("visit"),
        "takeoff_minute",
        F.when(F.col("at.first") == 1, 0.0).otherwise(minutes(F.col("at.first"), whole)).alias("enters_after"),
        minutes(F.col("at.last") + 1, whole).alias("leaves_after"),
        *keep,
    )
