"""Flight preparation: clean raw flights, attach airports and convert clocks to UTC.

A flight is kept when it was flown (``AIR_TIME`` present) and both wheel
clocks are valid ``HHMM`` values in 0..2359. It is then joined to the airport
row of its departure and of its arrival sequence id (an inner join: unknown
ids drop the flight and a repeated airport row repeats it), and its wheels-off
and wheels-on clocks become zone-less UTC instants. The airport dimension is
broadcast after a size check, so the flights are never shuffled for the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clocks import epoch_minute, epoch_seconds, local_instant, to_utc, valid_clock
from skytally.operators.joins import DEFAULT_BROADCAST_ROWS, sized_broadcast
from skytally.schema import PREPARED_COLUMN_NAMES
from skytally.sources.tables import if_stored

ROLES = ("ORIGIN", "DEST")

# Partition column of the stored prepared table: the UTC date of takeoff.
PARTITION_COLUMN = "WHEELS_OFF_UTC_DATE"

# Partition column of the named prepared table: the month of the local departure date.
MONTH_COLUMN = "FL_MONTH"

# Folder inside the stored table that keeps the latest landing per takeoff date.
# File listings skip names with a leading underscore, so it is no part of the table.
LANDINGS = "_latest_landing"


def drop_unflown(flights: DataFrame) -> DataFrame:
    """Keep flights that were flown: ``AIR_TIME`` is not null."""
    return flights.where(F.col("AIR_TIME").isNotNull())


def keep_valid_clocks(flights: DataFrame) -> DataFrame:
    """Keep flights whose wheels-off and wheels-on clocks both lie in 0..2359."""
    return flights.where(valid_clock(F.col("WHEELS_OFF")) & valid_clock(F.col("WHEELS_ON")))


def airport_role(airports: DataFrame, role: str) -> DataFrame:
    """Key, coordinates and offset of the airport dimension, named for one flight end."""
    return airports.select(
        F.col("AIRPORT_SEQ_ID").alias(f"_{role}_KEY"),
        F.col("LATITUDE").alias(f"{role}_LATITUDE"),
        F.col("LONGITUDE").alias(f"{role}_LONGITUDE"),
        F.col("UTC_LOCAL_TIME_VARIATION").alias(f"{role}_UTC_LOCAL_TIME_VARIATION"),
    )


def join_airports(
    flights: DataFrame, airports: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Inner-join each flight end to the airport rows of its sequence id."""
    out = flights
    for role in ROLES:
        dim = sized_broadcast(airport_role(airports, role), broadcast_rows)
        out = out.join(dim, F.col(f"{role}_AIRPORT_SEQ_ID") == F.col(f"_{role}_KEY"), "inner").drop(f"_{role}_KEY")
    return out


def takeoff_utc(offset_format: str = "decimal_hours") -> Column:
    return to_utc(
        local_instant(F.col("FL_DATE"), F.col("WHEELS_OFF")),
        F.col("ORIGIN_UTC_LOCAL_TIME_VARIATION"),
        offset_format,
    )


def landing_utc(offset_format: str = "decimal_hours") -> Column:
    """Landing instant on the departure's date, whatever the clock says."""
    return to_utc(
        local_instant(F.col("FL_DATE"), F.col("WHEELS_ON")),
        F.col("DEST_UTC_LOCAL_TIME_VARIATION"),
        offset_format,
    )


def roll_landing(takeoff: Column, landing: Column, air_time: Column) -> Column:
    """Shift the landing by whole days to lie closest to takeoff plus air time.

    The shift ``k`` is the nearest whole number of days, the smaller one on an
    exact tie; a null instant gives null.
    """
    gap = epoch_seconds(takeoff).cast("double") + air_time * 60 - epoch_seconds(landing).cast("double")
    k = F.ceil(gap / 86400 - 0.5).cast("long")
    return F.when(takeoff.isNotNull() & landing.isNotNull(), F.timestamp_add("SECOND", k * 86400, landing))


def prepare_flights(
    flights: DataFrame,
    airports: DataFrame,
    offset_format: str = "decimal_hours",
    roll_overnight: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Cleaned flights with airport coordinates, offsets and UTC wheel instants.

    Output: every input column unchanged, then ``ORIGIN_LATITUDE``,
    ``ORIGIN_LONGITUDE``, ``ORIGIN_UTC_LOCAL_TIME_VARIATION``, the same three
    for ``DEST``, ``WHEELS_OFF_UTC_DATETIME`` and ``WHEELS_ON_UTC_DATETIME``.
    With ``roll_overnight`` the landing moves to the day closest to takeoff
    plus air time, which recovers flights landing after local midnight.
    """
    cols = list(flights.columns)
    joined = join_airports(keep_valid_clocks(drop_unflown(flights)), airports, broadcast_rows)
    off = takeoff_utc(offset_format)
    on = landing_utc(offset_format)
    out = joined.select(
        *cols,
        *[F.col(f"{r}_{a}") for r in ROLES for a in ("LATITUDE", "LONGITUDE", "UTC_LOCAL_TIME_VARIATION")],
        off.alias("WHEELS_OFF_UTC_DATETIME"),
        on.alias("WHEELS_ON_UTC_DATETIME"),
    )
    if roll_overnight:
        out = out.withColumn(
            "WHEELS_ON_UTC_DATETIME",
            roll_landing(F.col("WHEELS_OFF_UTC_DATETIME"), F.col("WHEELS_ON_UTC_DATETIME"), F.col("AIR_TIME")),
        )
    return out


def _airport_keys(airports: DataFrame, role: str, broadcast_rows: int) -> DataFrame:
    keys = airports.select(F.col("AIRPORT_SEQ_ID").alias(f"_{role}_KNOWN")).distinct()
    return sized_broadcast(keys, broadcast_rows)


def prepare_rejects(
    flights: DataFrame, airports: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Raw flight rows that preparation drops, with the first check each fails.

    Reasons in order: ``unflown``, ``bad_takeoff_clock``, ``bad_landing_clock``,
    ``unknown_origin_airport``, ``unknown_dest_airport``. The airport test is a
    left join to the distinct known sequence ids, so every raw row appears at
    most once here.
    """
    cols = list(flights.columns)
    tagged = flights
    for role in ROLES:
        keys = _airport_keys(airports, role, broadcast_rows)
        tagged = tagged.join(keys, F.col(f"{role}_AIRPORT_SEQ_ID") == F.col(f"_{role}_KNOWN"), "left")
    reason = (
        F.when(F.col("AIR_TIME").isNull(), "unflown")
        .when(~valid_clock(F.col("WHEELS_OFF")), "bad_takeoff_clock")
        .when(~valid_clock(F.col("WHEELS_ON")), "bad_landing_clock")
        .when(F.col("_ORIGIN_KNOWN").isNull(), "unknown_origin_airport")
        .when(F.col("_DEST_KNOWN").isNull(), "unknown_dest_airport")
    )
    return tagged.select(reason.alias("reason"), *cols).where(F.col("reason").isNotNull())


def _with_version(flights: DataFrame, airports: DataFrame, role: str) -> DataFrame:
    """Add the airport row for one flight end as the struct ``{role}_VERSION``, null if none fits.

    The row of the flight's sequence id is taken if there is one, otherwise the
    version of its airport that is valid on ``FL_DATE``. An airport has few
    versions, so they travel as one array per airport and the join stays an
    equi-join on the airport.
    """
    # Latest start first, then the highest sequence id: the order in which structs compare.
    version = F.struct(
        "AIRPORT_START_DATE", "AIRPORT_SEQ_ID", "AIRPORT_THRU_DATE", "LATITUDE", "LONGITUDE", "UTC_LOCAL_TIME_VARIATION"
    )
    exact = airports.groupBy(F.col("AIRPORT_SEQ_ID").alias("_SEQ")).agg(F.max(version).alias("_EXACT"))
    by_airport = airports.groupBy(F.col("AIRPORT_ID").alias("_AIRPORT")).agg(F.collect_set(version).alias("_VERSIONS"))
    date = F.col("FL_DATE")
    valid = F.filter(
        "_VERSIONS",
        lambda v: (v["AIRPORT_START_DATE"] <= date) & (v["AIRPORT_THRU_DATE"].isNull() | (date <= v["AIRPORT_THRU_DATE"])),
    )
    return (
        flights.join(exact, F.col(f"{role}_AIRPORT_SEQ_ID") == F.col("_SEQ"), "left")
        .join(by_airport, F.col(f"{role}_AIRPORT_ID") == F.col("_AIRPORT"), "left")
        .withColumn(f"{role}_VERSION", F.coalesce("_EXACT", F.array_max(valid)))
        .drop("_SEQ", "_EXACT", "_AIRPORT", "_VERSIONS")
    )


def rescue_unknown_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights dropped for an unknown airport sequence id, prepared with the version valid on their date.

    Returns the columns of :func:`prepare_flights` and the sequence id of the
    airport row used for each end. An end without a valid version has null
    there, and in its coordinates, offset and UTC instant.
    """
    dropped = prepare_rejects(flights, airports).where(F.col("reason").isin("unknown_origin_airport", "unknown_dest_airport"))
    for role in ROLES:
        dropped = _with_version(dropped, airports, role)
        for name in ("LATITUDE", "LONGITUDE", "UTC_LOCAL_TIME_VARIATION"):
            dropped = dropped.withColumn(f"{role}_{name}", F.col(f"{role}_VERSION.{name}"))
        dropped = dropped.withColumn(f"{role}_VERSION_SEQ_ID", F.col(f"{role}_VERSION.AIRPORT_SEQ_ID"))
    timed = dropped.withColumns({"WHEELS_OFF_UTC_DATETIME": takeoff_utc(), "WHEELS_ON_UTC_DATETIME": landing_utc()})
    return timed.select(*PREPARED_COLUMN_NAMES, "ORIGIN_VERSION_SEQ_ID", "DEST_VERSION_SEQ_ID")


def in_window(start: dt.datetime, end: dt.datetime) -> Column:
    """Airborne during the closed window: both instants known, landing >= start, takeoff <= end."""
    off, on = F.col("WHEELS_OFF_UTC_DATETIME"), F.col("WHEELS_ON_UTC_DATETIME")
    return (
        off.isNotNull()
        & on.isNotNull()
        & (on >= F.lit(start).cast("timestamp_ntz"))
        & (off <= F.lit(end).cast("timestamp_ntz"))
    )


def flights_near_window(flights: DataFrame, airports: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Flights whose ``FL_DATE`` allows them to be airborne in a closed UTC window.

    A clock adds up to 24 hours to ``FL_DATE`` and an offset takes 36 seconds a
    unit away, so the smallest and the largest offset of the airport table bound
    the dates. Fixed dates reach the scan, which then skips the rest of the year.
    Landings must be on the departure's date, so this does not suit flights
    prepared with ``roll_overnight``.
    """
    offset = F.col("UTC_LOCAL_TIME_VARIATION")
    least, most = airports.agg(F.min(offset), F.max(offset)).first()
    if least is None:
        return flights.where(F.lit(False))
    first = start - dt.timedelta(days=1) + dt.timedelta(seconds=36 * least)
    last = end + dt.timedelta(seconds=36 * most)
    return flights.where(F.col("FL_DATE").between(F.lit(first.date()), F.lit(last.date())))


def airborne_minutes() -> Column:
    """Epoch minute of landing minus epoch minute of takeoff."""
    return epoch_minute(F.col("WHEELS_ON_UTC_DATETIME")) - epoch_minute(F.col("WHEELS_OFF_UTC_DATETIME"))


def cleaning_counts(
    flights: DataFrame, airports: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """One row with the flights left after each cleaning and join step.

    The airport table is reduced to the number of rows per sequence id, by which
    a join multiplies a flight, so one narrow scan counts all six steps.
    """
    tagged = flights
    for role in ROLES:
        copies = airports.groupBy(F.col("AIRPORT_SEQ_ID").alias(f"_{role}_KEY")).agg(F.count(F.lit(1)).alias(f"_{role}_ROWS"))
        dim = sized_broadcast(copies, broadcast_rows)
        tagged = tagged.join(dim, F.col(f"{role}_AIRPORT_SEQ_ID") == F.col(f"_{role}_KEY"), "left")
    flown = F.col("AIR_TIME").isNotNull()
    takeoff = flown & valid_clock(F.col("WHEELS_OFF"))
    landing = takeoff & valid_clock(F.col("WHEELS_ON"))

    def joined(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(landing, rows)), F.lit(0))

    return tagged.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(flown).alias("flown"),
        F.count_if(takeoff).alias("valid_takeoff"),
        F.count_if(landing).alias("valid_landing"),
        joined(F.col("_ORIGIN_ROWS")).alias("origin_joined"),
        joined(F.col("_ORIGIN_ROWS") * F.col("_DEST_ROWS")).alias("dest_joined"),
    )


def row_funnel(
    flights: DataFrame,
    airports: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    min_minutes: int = 10,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows left after each cleaning, join, window and duration step, cumulatively.

    One scan counts the steps up to the joins, a second one, limited to the
    dates near the window, the last two.
    """
    near = flights_near_window(flights, airports, start, end)
    airborne = prepare_flights(near, airports, broadcast_rows=broadcast_rows).where(in_window(start, end))
    later = airborne.agg(
        F.count(F.lit(1)).alias("in_window"),
        F.count_if(airborne_minutes() >= min_minutes).alias("long_enough"),
    )

    def stacked(counts: DataFrame, first: int) -> DataFrame:
        steps = [
            F.struct(F.lit(i).alias("step_order"), F.lit(s).alias("step"), F.col(s).cast("long").alias("rows"))
            for i, s in enumerate(counts.columns, first)
        ]
        return counts.select(F.inline(F.array(*steps)))

    return stacked(cleaning_counts(flights, airports, broadcast_rows), 1).unionByName(stacked(later, 7)).orderBy("step_order")


def negative_duration_flights(prepared: DataFrame) -> DataFrame:
    """Prepared flights whose UTC landing precedes takeoff, with the whole minutes between."""
    off, on = F.col("WHEELS_OFF_UTC_DATETIME"), F.col("WHEELS_ON_UTC_DATETIME")
    gap = epoch_seconds(off) - epoch_seconds(on)
    return prepared.where(off.isNotNull() & on.isNotNull() & (on < off)).select(
        "FL_DATE", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "WHEELS_OFF", "WHEELS_ON", "AIR_TIME",
        "WHEELS_OFF_UTC_DATETIME", "WHEELS_ON_UTC_DATETIME",
        F.floor(gap / 60).cast("long").alias("minutes_negative"),
    )


def airport_reference_problems(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport sequence ids cited by flights that the airport table cannot serve cleanly.

    Problems: ``missing`` (no row), ``repeated`` (several rows),
    ``no_coordinates`` (a row lacks latitude or longitude) and ``no_offset``
    (a row lacks the UTC offset). Citing flights are counted per role with a
    map-side partial aggregate, so a hub airport costs one row per partition.
    """
    usage = (
        flights.select(
            F.inline(
                F.array(
                    F.struct(F.col("ORIGIN_AIRPORT_SEQ_ID").alias("airport_seq_id"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                    F.struct(F.col("DEST_AIRPORT_SEQ_ID").alias("airport_seq_id"), F.lit(0).alias("o"), F.lit(1).alias("d")),
                )
            )
        )
        .groupBy("airport_seq_id")
        .agg(F.sum("o").cast("long").alias("origin_flights"), F.sum("d").cast("long").alias("dest_flights"))
    )
    stats = airports.groupBy(F.col("AIRPORT_SEQ_ID").alias("airport_seq_id")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("LATITUDE").isNull() | F.col("LONGITUDE").isNull()).alias("_no_coord"),
        F.count_if(F.col("UTC_LOCAL_TIME_VARIATION").isNull()).alias("_no_offset"),
    )
    joined = usage.join(stats, "airport_seq_id", "left")
    problems = F.array(
        F.when(F.col("_rows").isNull(), "missing"),
        F.when(F.col("_rows") > 1, "repeated"),
        F.when(F.col("_no_coord") > 0, "no_coordinates"),
        F.when(F.col("_no_offset") > 0, "no_offset"),
    )
    return (
        joined.select("airport_seq_id", F.explode(problems).alias("problem"), "origin_flights", "dest_flights")
        .where(F.col("problem").isNotNull())
        .orderBy("airport_seq_id", "problem")
    )


def with_partition_date(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn(PARTITION_COLUMN, F.col("WHEELS_OFF_UTC_DATETIME").cast("date"))


def write_prepared(prepared: DataFrame, path: str) -> None:
    """Store prepared flights as Parquet partitioned by UTC takeoff date, replacing the table.

    Rows are range-partitioned by takeoff date and instant, so each task
    writes few date folders and a busy date is split over several tasks, and
    sorted by takeoff inside them so range filters on the instants skip row
    groups. The latest landing of each takeoff date is stored beside the rows.
    """
    data = with_partition_date(prepared)
    (
        data.repartitionByRange(PARTITION_COLUMN, "WHEELS_OFF_UTC_DATETIME")
        .sortWithinPartitions(PARTITION_COLUMN, "WHEELS_OFF_UTC_DATETIME")
        .write.mode("overwrite")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    table = prepared.sparkSession.read.schema(data.schema).parquet(path)
    _latest_landings(table).coalesce(1).write.mode("overwrite").parquet(f"{path}/{LANDINGS}")


def _latest_landings(table: DataFrame) -> DataFrame:
    return table.groupBy(PARTITION_COLUMN).agg(F.max("WHEELS_ON_UTC_DATETIME").alias("latest_landing"))


def _with_month(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn(MONTH_COLUMN, F.date_format("FL_DATE", "yyyy-MM"))


def save_prepared_table(prepared: DataFrame, name: str, path: str | None = None) -> None:
    """Store prepared flights as the table ``name``, partitioned by the month of ``FL_DATE``.

    Replaces a table of that name. Its files lie in the warehouse, or in ``path``.
    Rows are sorted by takeoff inside each month, so that filters on dates skip
    row groups.
    """
    data = _with_month(prepared).repartitionByRange(MONTH_COLUMN, "WHEELS_OFF_UTC_DATETIME")
    writer = data.sortWithinPartitions(MONTH_COLUMN, "WHEELS_OFF_UTC_DATETIME").write.mode("overwrite").partitionBy(MONTH_COLUMN)
    (writer.option("path", path) if path else writer).format("parquet").saveAsTable(name)


def replace_month(prepared: DataFrame, name: str, month: str) -> None:
    """Replace the flights of one month (``yyyy-MM`` of ``FL_DATE``) in the table ``name``.

    Rows of ``prepared`` with another month are ignored. Only the month's own
    files are rewritten; if no row is left for it, the month becomes empty. The
    same correction may run again.
    """
    rows = _with_month(prepared).where(F.col(MONTH_COLUMN) == month).select(*PREPARED_COLUMN_NAMES)
    rows = rows.repartitionByRange("WHEELS_OFF_UTC_DATETIME").sortWithinPartitions("WHEELS_OFF_UTC_DATETIME")
    prepared.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION ({MONTH_COLUMN} = '{month}') SELECT * FROM {{rows}}", rows=rows
    )


def read_prepared_table(spark: SparkSession, name: str) -> DataFrame:
    """The prepared flights stored as the table ``name``."""
    return spark.table(name).select(*PREPARED_COLUMN_NAMES)


def write_prepared_csv(prepared: DataFrame, path: str, single_file: bool = False) -> None:
    """A CSV copy of the prepared flights with a header; one part only on request."""
    data = prepared.repartition(1) if single_file else prepared
    data.write.mode("overwrite").option("header", True).csv(path)


def read_prepared_window(spark: SparkSession, path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Prepared flights airborne during a closed UTC window, read from the stored table.

    Only the takeoff dates up to the window's end whose latest landing reaches
    its start are read, however long their flights lasted. A table stored
    without its latest landings is asked for them first.
    """
    table = spark.read.parquet(path)
    landings = if_stored(lambda: spark.read.parquet(f"{path}/{LANDINGS}")) or _latest_landings(table)
    reaching = landings.where(
        (F.col(PARTITION_COLUMN) <= F.lit(end.date())) & (F.col("latest_landing") >= F.lit(start).cast("timestamp_ntz"))
    )
    # One value for each calendar date at most.
    dates = [r[0] for r in reaching.select(PARTITION_COLUMN).collect()]
    return table.where(F.col(PARTITION_COLUMN).isin(dates) & in_window(start, end)).drop(PARTITION_COLUMN)
