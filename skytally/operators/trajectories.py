"""Flight trajectories: window routes, per-minute great-circle positions and frames.

A route is a prepared flight airborne during a UTC window and at least ten
epoch minutes long. A route of ``n`` minutes taking off in minute ``t0`` is at
fraction ``i/n`` of its great-circle arc in minute ``t0 + i``. Positions are
generated by exploding a ``sequence`` of minutes per route after clipping its
bounds to the window, so no minute outside the request is ever produced, and
the per-route trigonometric terms are computed once before the explode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clocks import epoch_minute, minute_date, minute_label, time_parts
from skytally.functions.geo import with_arc_point, with_arc_terms
from skytally.operators.ids import with_dense_ids
from skytally.operators.prepare import airborne_minutes, in_window

ROUTE_COLUMNS: tuple[str, ...] = (
    "flight_id",
    "tail_number",
    "flight_number",
    "origin_lat",
    "origin_lon",
    "destination_lat",
    "destination_lon",
    "origin_airport",
    "destination_airport",
    "origin_city",
    "destination_city",
    "origin_state",
    "destination_state",
    "airtime_in_minutes",
    "distance_in_miles",
    "wheels_off_utc_datetime",
    "wheels_on_utc_datetime",
)

ROUTE_EXPORT_COLUMNS: tuple[str, ...] = ROUTE_COLUMNS + ("flight_code", "wheels_off_parts", "wheels_on_parts")

# Flight key that orders flight ids, before the route columns themselves.
FLIGHT_KEY: tuple[str, ...] = ("FL_DATE", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME")


def python_minute(instant: dt.datetime) -> int:
    """Epoch minute (half to even) of a fixed instant, computed on the driver."""
    s = int((instant - dt.datetime(1970, 1, 1)).total_seconds())
    q, r = divmod(s, 60)
    return q + (1 if r > 30 or (r == 30 and q % 2 == 1) else 0)


def route_records(flights: DataFrame) -> DataFrame:
    """Route attributes of prepared flights, keeping the flight key for numbering."""
    return flights.select(*route_record_columns())


def route_record_columns() -> list[Column]:
    return [
        *[F.col(c) for c in FLIGHT_KEY],
        F.col("TAIL_NUM").alias("tail_number"),
        F.col("OP_CARRIER_FL_NUM").alias("flight_number"),
        F.col("ORIGIN_LATITUDE").alias("origin_lat"),
        F.col("ORIGIN_LONGITUDE").alias("origin_lon"),
        F.col("DEST_LATITUDE").alias("destination_lat"),
        F.col("DEST_LONGITUDE").alias("destination_lon"),
        F.col("ORIGIN").alias("origin_airport"),
        F.col("DEST").alias("destination_airport"),
        F.col("ORIGIN_CITY_NAME").alias("origin_city"),
        F.col("DEST_CITY_NAME").alias("destination_city"),
        F.col("ORIGIN_STATE_NM").alias("origin_state"),
        F.col("DEST_STATE_NM").alias("destination_state"),
        airborne_minutes().alias("airtime_in_minutes"),
        F.col("DISTANCE").alias("distance_in_miles"),
        F.col("WHEELS_OFF_UTC_DATETIME").alias("wheels_off_utc_datetime"),
        F.col("WHEELS_ON_UTC_DATETIME").alias("wheels_on_utc_datetime"),
    ]


def route_order() -> list[Column]:
    """Flight-id order: the flight key, then every route column, nulls first."""
    names = list(FLIGHT_KEY) + [c for c in ROUTE_COLUMNS if c != "flight_id"]
    return [F.col(c).asc_nulls_first() for c in names]


def number_routes(routes: DataFrame, group_cols: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Give routes dense ``flight_id`` values 1..N in flight-key order.

    With ``group_cols`` the numbering restarts for each group (the first
    column identifies the group; the others travel along). ``keep`` names
    further columns to return.
    """
    ided = with_dense_ids(routes, route_order(), "flight_id", group_cols=group_cols[:1])
    return ided.select(*group_cols, *ROUTE_COLUMNS, *keep)


def with_route_exports(routes: DataFrame) -> DataFrame:
    """Add ``flight_code`` (tail-number, a null tail written None) and the instants' parts."""
    code = F.concat(
        F.coalesce(F.col("tail_number"), F.lit("None")),
        F.lit("-"),
        F.coalesce(F.col("flight_number").cast("string"), F.lit("None")),
    )
    return routes.withColumns(
        {
            "flight_code": code,
            "wheels_off_parts": time_parts(F.col("wheels_off_utc_datetime")),
            "wheels_on_parts": time_parts(F.col("wheels_on_utc_datetime")),
        }
    )


def airborne_routes(prepared: DataFrame, start: dt.datetime, end: dt.datetime, min_minutes: int = 10) -> DataFrame:
    """Route records of a closed UTC window without numbers (``flight_id`` is null), for counting aircraft."""
    flights = prepared.where(in_window(start, end) & (airborne_minutes() >= min_minutes))
    return route_records(flights).withColumn("flight_id", F.lit(None).cast("long"))


def window_routes(
    prepared: DataFrame, start: dt.datetime, end: dt.datetime, min_minutes: int = 10
) -> DataFrame:
    """Numbered route records of the flights airborne in a closed UTC window."""
    return number_routes(airborne_routes(prepared, start, end, min_minutes).drop("flight_id"))


def _long_enough(prepared: DataFrame, min_minutes: int) -> DataFrame:
    off, on = F.col("WHEELS_OFF_UTC_DATETIME"), F.col("WHEELS_ON_UTC_DATETIME")
    return prepared.where(off.isNotNull() & on.isNotNull() & (airborne_minutes() >= min_minutes))


def all_routes(prepared: DataFrame, min_minutes: int = 10, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numbered route records of every prepared flight with both instants and enough airtime.

    ``keep`` names further columns of ``prepared`` to return.
    """
    flights = _long_enough(prepared, min_minutes)
    extra = [c for c in keep if c not in FLIGHT_KEY]
    return number_routes(flights.select(*route_record_columns(), *extra), keep=keep)


def by_takeoff(routes: DataFrame) -> DataFrame:
    """Routes in ranges of their takeoff, so that each task expands them into few dates.

    Moving the routes costs about a hundredth of moving their positions. The
    fixed number of ranges keeps small inputs, which grow as much, on all cores.
    """
    ranges = int(routes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return routes.repartitionByRange(ranges, "wheels_off_utc_datetime")


def _takeoff_minute() -> Column:
    return epoch_minute(F.col("wheels_off_utc_datetime"))


def expand_positions(
    routes: DataFrame,
    first_minute: Column | int | None = None,
    last_minute: Column | int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per route and airborne minute in ``[first_minute, last_minute]``.

    Bounds may be literals or per-row columns; ``None`` means unbounded. The
    fraction flown always counts from takeoff. Columns: ``minute``,
    ``flight_id``, ``longitude``, ``latitude`` and any ``keep`` columns.
    """
    t0 = _takeoff_minute()
    n = F.col("airtime_in_minutes")
    lo = t0 if first_minute is None else F.greatest(t0, F.lit(first_minute) if isinstance(first_minute, int) else first_minute)
    hi = t0 + n if last_minute is None else F.least(t0 + n, F.lit(last_minute) if isinstance(last_minute, int) else last_minute)
    bounded = routes.withColumns({"_t0": t0, "_lo": lo, "_hi": hi}).where(
        (F.col("_lo") <= F.col("_hi")) & (n > 0)
    )
    terms = with_arc_terms(bounded, "origin_lat", "origin_lon", "destination_lat", "destination_lon")
    exploded = terms.withColumn("minute", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
    fraction = (F.col("minute") - F.col("_t0")) / F.col("airtime_in_minutes")
    placed = with_arc_point(exploded, fraction, "origin_lat", "origin_lon", "destination_lat", "destination_lon")
    return placed.select(F.col("minute").cast("long").alias("minute"), "flight_id", "longitude", "latitude", *keep)


def window_positions(routes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Positions of window routes at each airborne minute inside the window."""
    return expand_positions(routes, python_minute(start), python_minute(end))


def positions_between(
    routes: DataFrame, start: dt.datetime, end: dt.datetime, first: dt.datetime, last: dt.datetime
) -> DataFrame:
    """Window positions in the closed minute range of ``first``..``last``.

    The range is intersected with the window before expansion, so only the
    requested minutes are generated.
    """
    lo = max(python_minute(start), python_minute(first))
    hi = min(python_minute(end), python_minute(last))
    return expand_positions(routes, lo, hi)


def positions_at(routes: DataFrame, start: dt.datetime, end: dt.datetime, instant: dt.datetime) -> DataFrame:
    """Every position in the minute of ``instant``; a minute outside the window gives no rows."""
    return positions_between(routes, start, end, instant, instant)


def routes_airborne_at(routes: DataFrame, start: dt.datetime, end: dt.datetime, instant: dt.datetime) -> DataFrame:
    """Route records of the flights with a position in the minute of ``instant``.

    A route has a position in minute ``m`` exactly when ``m`` lies in both its
    airborne minutes and the window, so this is a filter, not an expansion.
    """
    m = python_minute(instant)
    if not python_minute(start) <= m <= python_minute(end):
        return routes.select(*ROUTE_COLUMNS).limit(0)
    t0 = _takeoff_minute()
    return routes.where((t0 <= m) & (t0 + F.col("airtime_in_minutes") >= m)).select(*ROUTE_COLUMNS)


def minute_spine(spark: SparkSession, first_minute: int, last_minute: int) -> DataFrame:
    """Every minute of a closed range, as ``minute``."""
    return spark.range(first_minute, last_minute + 1).select(F.col("id").alias("minute"))


def minute_frames(positions: DataFrame, first_minute: int, last_minute: int) -> DataFrame:
    """One row per minute of the range with its positions sorted by flight id.

    A frame holds the aircraft airborne in one minute, so its size is bounded
    by the traffic in the air at once. Each minute also brings one null, which
    the list leaves out, so minutes with nothing in the air get an empty list.
    A join to the minutes could send all frames through Spark's driver, as
    their size is easily underestimated.
    """
    place = F.struct("flight_id", "longitude", "latitude").alias("place")
    spine = minute_spine(positions.sparkSession, first_minute, last_minute)
    places = positions.where(F.col("minute").between(first_minute, last_minute)).select("minute", place)
    return (
        places.unionByName(spine, allowMissingColumns=True)
        .groupBy("minute")
        .agg(F.sort_array(F.collect_list("place")).alias("positions"))
        .select("minute", minute_label(F.col("minute")).alias("minute_label"), "positions")
        .orderBy("minute")
    )


def route_paths(routes: DataFrame) -> DataFrame:
    """The whole path of each route as ``n`` evenly spaced points, ``n`` its airtime."""
    n = F.col("airtime_in_minutes")
    terms = with_arc_terms(routes.where(n >= 2), "origin_lat", "origin_lon", "destination_lat", "destination_lon")
    exploded = terms.withColumn("point_index", F.explode(F.sequence(F.lit(0), (n - 1).cast("int"))))
    fraction = F.col("point_index") / (n - 1)
    placed = with_arc_point(exploded, fraction, "origin_lat", "origin_lon", "destination_lat", "destination_lon")
    return placed.select("flight_id", F.col("point_index").cast("int"), "latitude", "longitude")


def route_endpoints(routes: DataFrame) -> DataFrame:
    """Two rows per route: its ``Source`` and ``Destination`` coordinates."""
    pts = F.array(
        F.struct(F.lit("Source").alias("point"), F.col("origin_lat").alias("latitude"), F.col("origin_lon").alias("longitude")),
        F.struct(
            F.lit("Destination").alias("point"), F.col("destination_lat").alias("latitude"), F.col("destination_lon").alias("longitude")
        ),
    )
    return routes.select("flight_id", F.inline(pts))


def flight_tags(routes: DataFrame) -> DataFrame:
    """Labels of each route: airports, cities and states as ``origin->destination``, and the tail."""

    def pair(a: str, b: str) -> Column:
        return F.concat(F.col(a), F.lit("->"), F.col(b))

    return routes.select(
        "flight_id",
        pair("origin_airport", "destination_airport").alias("airport_tag"),
        pair("origin_city", "destination_city").alias("city_tag"),
        pair("origin_state", "destination_state").alias("state_tag"),
        F.col("tail_number").alias("tail_tag"),
    )


def with_utc_date(positions: DataFrame) -> DataFrame:
    """Add ``utc_date``, the UTC date of each position's minute."""
    return positions.withColumn("utc_date", minute_date(F.col("minute")))


def airborne_by_minute(prepared: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Aircraft in the air, takeoffs and landings in every minute of each UTC date with traffic.

    A flight changes the number in the air twice: in the minute it takes off and
    in the one after it lands. So two small events for each flight, summed by
    minute, replace its positions. Each date then adds up its own minutes, from
    the balance of the dates before it.
    """
    flights = _long_enough(prepared, min_minutes).select(
        epoch_minute(F.col("WHEELS_OFF_UTC_DATETIME")).alias("off"), epoch_minute(F.col("WHEELS_ON_UTC_DATETIME")).alias("on")
    )

    def event(minute: Column, change: int, takeoffs: int, landings: int) -> Column:
        counts = {"change": change, "takeoffs": takeoffs, "landings": landings}
        return F.struct(minute.alias("minute"), *[F.lit(n).alias(name) for name, n in counts.items()])

    off, on = F.col("off"), F.col("on")
    events = flights.select(F.inline(F.array(event(off, 1, 1, 0), event(on, 0, 0, 1), event(on + 1, -1, 0, 0))))
    sums = [F.sum(c).alias(c) for c in ("change", "takeoffs", "landings")]
    day = F.floor(F.col("minute") / 1440).alias("day")
    by_minute = events.groupBy("minute").agg(*sums).select(day, "*")
    # One row for each date, so this window stays small however many flights there are.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    balance = by_minute.groupBy("day").agg(F.sum("change").alias("change"))
    balance = balance.select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    dates = flights.select(F.explode(F.sequence(F.floor(off / 1440), F.floor(on / 1440))).alias("day")).distinct()
    minutes = dates.join(balance, "day", "left").select(
        "day", F.coalesce("before", F.lit(0)).alias("before"), F.explode(F.sequence(F.lit(0), F.lit(1439))).alias("of_day")
    )
    minutes = minutes.select("day", "before", (F.col("day") * 1440 + F.col("of_day")).alias("minute"))
    so_far = Window.partitionBy("day").orderBy("minute")
    return minutes.join(by_minute.drop("day"), "minute", "left").select(
        "minute",
        (F.col("before") + F.sum(F.coalesce("change", F.lit(0))).over(so_far)).alias("aircraft"),
        F.coalesce("takeoffs", F.lit(0)).alias("takeoffs"),
        F.coalesce("landings", F.lit(0)).alias("landings"),
    )


def density_grid(prepared: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Traffic of every one-degree cell: aircraft minutes, flights and the busiest minute.

    A cell is named by its south and west edges and owns them. Only routes move
    between tasks, never their many positions: once by flight, to count flights,
    and once by the hours in which they fly, to count aircraft in each minute.
    Flights need no dense numbers here, only distinct ones.
    """
    routes = route_records(_long_enough(prepared, min_minutes)).select(
        F.monotonically_increasing_id().alias("flight_id"),
        "origin_lat", "origin_lon", "destination_lat", "destination_lon", "airtime_in_minutes", "wheels_off_utc_datetime",
    )
    # A fixed number, as few bytes of routes become many positions.
    tasks = int(prepared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    longitude = F.round("longitude", 6)

    def cells(positions: DataFrame, *keep: str) -> DataFrame:
        return positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
            F.floor(F.round("latitude", 6)).cast("int").alias("south"),
            F.floor(F.when(longitude == 180, -180.0).otherwise(longitude)).cast("int").alias("west"),
            *keep,
        )

    count = F.count(F.lit(1)).alias("positions")
    by_flight = cells(expand_positions(routes.repartition(tasks, "flight_id")), "flight_id").groupBy("flight_id", "south", "west")
    flights = by_flight.agg(count).groupBy("south", "west").agg(
        F.sum("positions").alias("aircraft_minutes"), F.count(F.lit(1)).alias("flights")
    )
    takeoff = _takeoff_minute()
    hours = F.sequence(F.floor(takeoff / 60), F.floor((takeoff + F.col("airtime_in_minutes")) / 60))
    hourly = routes.withColumn("hour", F.explode(hours)).repartition(tasks, "hour")
    hourly = expand_positions(hourly, F.col("hour") * 60, F.col("hour") * 60 + 59, keep=("hour",))
    by_minute = cells(hourly, "hour", "minute").groupBy("hour", "minute", "south", "west").agg(count)
    peaks = by_minute.groupBy("south", "west").agg(F.max(F.struct("positions", (-F.col("minute")).alias("earlier"))).alias("peak"))
    return flights.join(peaks, ["south", "west"]).select(
        "south", "west", "aircraft_minutes", "flights",
        F.col("peak.positions").alias("peak_aircraft"), (-F.col("peak.earlier")).alias("peak_minute"),
    )
