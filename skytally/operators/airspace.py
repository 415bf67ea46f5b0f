"""Airspace queries: aircraft in a latitude/longitude box over time, classified and tagged.

An aircraft in the box is ``Inside`` traffic when both its airports lie in
the box, ``Incoming`` when only its destination does, ``Outgoing`` when only
its origin does and ``Passing`` otherwise. Route attributes travel with each
position through the expansion, so classifying needs no join back to routes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clocks import epoch_minute, minute_label
from skytally.functions.geo import in_box
from skytally.operators import trajectories as TR
from skytally.operators.prepare import airborne_minutes, in_window

TRAFFIC_CLASSES: tuple[str, ...] = ("Inside", "Incoming", "Outgoing", "Passing")

# How aircraft can be labelled: route columns joined as origin->destination, or the tail.
TAG_MODES: dict[str, tuple[str, ...]] = {
    "AIRPORT": ("origin_airport", "destination_airport"),
    "CITY": ("origin_city", "destination_city"),
    "STATE": ("origin_state", "destination_state"),
    "TAIL_NUMBER": ("tail_number",),
}

_ROUTE_KEEP = (
    "origin_lat", "origin_lon", "destination_lat", "destination_lon", "origin_airport", "destination_airport",
    "origin_city", "destination_city", "origin_state", "destination_state", "tail_number",
)


@dataclass(frozen=True)
class Box:
    """A latitude/longitude box, edges included. West greater than east matches nothing."""

    north: float
    south: float
    east: float
    west: float

    def contains(self, lat: Column, lon: Column) -> Column:
        return in_box(lat, lon, self.north, self.south, self.east, self.west)


def flight_tag(mode: str) -> Column:
    """Aircraft label for a tag mode; an unknown mode is an error."""
    if mode not in TAG_MODES:
        raise ValueError(f"unknown tag {mode!r}; expected one of {sorted(TAG_MODES)}")
    cols = TAG_MODES[mode]
    if len(cols) == 1:
        return F.col(cols[0])
    return F.concat(F.col(cols[0]), F.lit("->"), F.col(cols[1]))


def _tag_by_column(tag: Column) -> Column:
    expr = None
    for mode in TAG_MODES:
        expr = (F.when if expr is None else expr.when)(tag == mode, flight_tag(mode))
    return expr


def traffic_class(origin_inside: Column, dest_inside: Column) -> Column:
    o = F.coalesce(origin_inside, F.lit(False))
    d = F.coalesce(dest_inside, F.lit(False))
    return (
        F.when(o & d, "Inside").when(d, "Incoming").when(o, "Outgoing").otherwise("Passing")
    )


def region_positions(
    routes: DataFrame, box: Box, first_minute: int, last_minute: int
) -> DataFrame:
    """Positions inside the box in a closed minute range, with their route attributes."""
    pos = TR.expand_positions(routes, first_minute, last_minute, keep=_ROUTE_KEEP)
    return pos.where(box.contains(F.col("latitude"), F.col("longitude")))


def positions_in_region(routes: DataFrame, box: Box, first_minute: int, last_minute: int) -> DataFrame:
    return region_positions(routes, box, first_minute, last_minute).select("minute", "flight_id", "longitude", "latitude")


def traffic_classes(
    routes: DataFrame, box: Box, first_minute: int, last_minute: int, tag: str = "AIRPORT"
) -> DataFrame:
    """Positions in the box, each with its traffic class and label."""
    return _classified(region_positions(routes, box, first_minute, last_minute), box, tag)


def _classified(positions: DataFrame, box: Box, tag: str) -> DataFrame:
    cls = traffic_class(
        box.contains(F.col("origin_lat"), F.col("origin_lon")),
        box.contains(F.col("destination_lat"), F.col("destination_lon")),
    )
    return positions.select(
        "minute", "flight_id", "longitude", "latitude", cls.alias("traffic_class"), flight_tag(tag).alias("tag")
    )


def traffic_class_counts(classes: DataFrame, first_minute: int, last_minute: int) -> DataFrame:
    """Aircraft per minute and class, every minute and class listed, zeros included."""
    spark = classes.sparkSession
    counts = classes.groupBy("minute", "traffic_class").agg(F.count(F.lit(1)).cast("long").alias("aircraft"))
    spine = TR.minute_spine(spark, first_minute, last_minute).select(
        "minute", F.explode(F.array(*[F.lit(c) for c in TRAFFIC_CLASSES])).alias("traffic_class")
    )
    return (
        spine.join(counts, ["minute", "traffic_class"], "left")
        .select(
            "minute",
            minute_label(F.col("minute")).alias("minute_label"),
            "traffic_class",
            F.coalesce("aircraft", F.lit(0)).cast("long").alias("aircraft"),
        )
        .orderBy("minute", "traffic_class")
    )


def occupancy_counts(positions: DataFrame, box: Box) -> DataFrame:
    """Aircraft inside the box per minute, for minutes with at least one."""
    return (
        positions.where(box.contains(F.col("latitude"), F.col("longitude")))
        .groupBy("minute")
        .agg(F.count(F.lit(1)).cast("long").alias("aircraft"))
    )


def region_occupancy(routes: DataFrame, box: Box, first_minute: int, last_minute: int) -> DataFrame:
    """Aircraft inside the box for every minute of the range, zeros included."""
    counts = occupancy_counts(TR.expand_positions(routes, first_minute, last_minute), box)
    spine = TR.minute_spine(routes.sparkSession, first_minute, last_minute)
    return (
        spine.join(counts, "minute", "left")
        .select("minute", F.coalesce("aircraft", F.lit(0)).cast("long").alias("aircraft"))
        .orderBy("minute")
    )


def busiest_minutes(routes: DataFrame, box: Box, first_minute: int, last_minute: int, n: int = 10) -> DataFrame:
    """The ``n`` minutes with most aircraft in the box, empty ones included; ties go to the earlier minute."""
    counts = region_occupancy(routes, box, first_minute, last_minute)
    top = counts.orderBy(F.desc("aircraft"), F.asc("minute")).limit(n)
    w = Window.orderBy(F.desc("aircraft"), F.asc("minute"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "minute", "aircraft").orderBy("rank")


@dataclass(frozen=True)
class AirspaceView:
    name: str
    box: Box
    start: dt.datetime
    end: dt.datetime
    tag: str


def views_from_table(views: DataFrame) -> tuple[list[AirspaceView], list[tuple[str, str]]]:
    """Read stored view requests, separating valid ones from rejected ones with the reason.

    The view table is a small request list, so it is read on the driver.
    """
    valid, rejected = [], []
    for r in views.orderBy("view_name").collect():
        if r["tag"] not in TAG_MODES:
            rejected.append((r["view_name"], f"unknown tag {r['tag']}"))
            continue
        if r["window_start"] is None or r["window_end"] is None:
            rejected.append((r["view_name"], "missing window"))
            continue
        valid.append(
            AirspaceView(r["view_name"], Box(r["north"], r["south"], r["east"], r["west"]), r["window_start"], r["window_end"], r["tag"])
        )
    return valid, rejected


def stored_view_traffic(routes: DataFrame, positions: DataFrame, view: AirspaceView) -> DataFrame:
    """What :func:`view_traffic` gives for one view, from the stored export of the view's window."""
    inside = positions.where(view.box.contains(F.col("latitude"), F.col("longitude")))
    known = inside.join(routes.select("flight_id", *_ROUTE_KEEP), "flight_id")
    return _classified(known, view.box, view.tag).select(F.lit(view.name).alias("view_name"), "*")


def view_traffic(prepared: DataFrame, views: Sequence[AirspaceView], min_minutes: int = 10) -> DataFrame:
    """Classified, tagged positions for many view requests from one scan of the flights.

    Flights are matched to views by an equi-join on UTC dates: each flight is
    expanded to the dates it is airborne, each view to the dates it covers,
    and a pair is kept only on the first date both share, so every
    overlapping (flight, view) pair meets exactly once without a theta join.
    The per-view route numbering, the clipped expansion, the box test and the
    class all run per row with the view's own parameters.
    """
    spark = prepared.sparkSession
    schema = (
        "view_order int, view_name string, north double, south double, east double, west double, "
        "window_start timestamp_ntz, window_end timestamp_ntz, tag string"
    )
    vdf = spark.createDataFrame(
        [(i, v.name, v.box.north, v.box.south, v.box.east, v.box.west, v.start, v.end, v.tag) for i, v in enumerate(views)],
        schema,
    )
    vdays = vdf.withColumn(
        "_day", F.explode(F.sequence(F.to_date("window_start"), F.to_date("window_end")))
    )
    off, on = F.col("WHEELS_OFF_UTC_DATETIME"), F.col("WHEELS_ON_UTC_DATETIME")
    flights = prepared.where(off.isNotNull() & on.isNotNull() & (airborne_minutes() >= min_minutes))
    fdays = flights.withColumn("_day", F.explode(F.sequence(off.cast("date"), on.cast("date"))))
    # The view list is a handful of requests times the days they span: broadcast.
    matched = fdays.join(F.broadcast(vdays), "_day").where(
        (F.col("_day") == F.greatest(off.cast("date"), F.to_date("window_start")))
        & (on >= F.col("window_start"))
        & (off <= F.col("window_end"))
    )
    view_cols = ("view_order", "view_name", "north", "south", "east", "west", "window_start", "window_end", "tag")
    routes = matched.select(*view_cols, *TR.route_record_columns())
    ided = TR.number_routes(routes, group_cols=view_cols)
    pos = TR.expand_positions(
        ided,
        epoch_minute(F.col("window_start")),
        epoch_minute(F.col("window_end")),
        keep=_ROUTE_KEEP + view_cols,
    )
    inside = in_box(F.col("latitude"), F.col("longitude"), F.col("north"), F.col("south"), F.col("east"), F.col("west"))
    o_in = in_box(F.col("origin_lat"), F.col("origin_lon"), F.col("north"), F.col("south"), F.col("east"), F.col("west"))
    d_in = in_box(F.col("destination_lat"), F.col("destination_lon"), F.col("north"), F.col("south"), F.col("east"), F.col("west"))
    return pos.where(inside).select(
        "view_name", "minute", "flight_id", "longitude", "latitude",
        traffic_class(o_in, d_in).alias("traffic_class"),
        _tag_by_column(F.col("tag")).alias("tag"),
    )
