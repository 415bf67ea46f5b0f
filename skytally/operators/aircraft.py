"""Aircraft rotations, the legs and ground times of each aircraft, and the size of the active fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clocks import epoch_seconds


def aircraft_daily_legs(prepared: DataFrame) -> DataFrame:
    """Each aircraft's legs per UTC takeoff date, in takeoff order, with ground minutes.

    Flights without a tail number or a takeoff instant are not aircraft legs.
    The window is partitioned by aircraft and day, so a group holds one
    aircraft's legs of one day however the flights are distributed.
    ``ground_minutes`` is the time from the previous leg's landing to this
    takeoff (null for the first leg of the day).
    """
    legs = prepared.where(F.col("TAIL_NUM").isNotNull() & F.col("WHEELS_OFF_UTC_DATETIME").isNotNull()).select(
        F.col("TAIL_NUM").alias("tail_number"),
        F.col("WHEELS_OFF_UTC_DATETIME").cast("date").alias("utc_date"),
        F.col("OP_UNIQUE_CARRIER").alias("carrier"),
        F.col("OP_CARRIER_FL_NUM").alias("flight_number"),
        F.col("ORIGIN").alias("origin"),
        F.col("DEST").alias("destination"),
        F.col("WHEELS_OFF_UTC_DATETIME").alias("wheels_off_utc_datetime"),
        F.col("WHEELS_ON_UTC_DATETIME").alias("wheels_on_utc_datetime"),
    )
    order = [
        F.col("wheels_off_utc_datetime").asc(),
        F.col("wheels_on_utc_datetime").asc_nulls_first(),
        F.col("carrier").asc_nulls_first(),
        F.col("flight_number").asc_nulls_first(),
        F.col("origin").asc_nulls_first(),
        F.col("destination").asc_nulls_first(),
    ]
    w = Window.partitionBy("tail_number", "utc_date").orderBy(*order)
    prev_on = F.lag("wheels_on_utc_datetime").over(w)
    ground = (epoch_seconds(F.col("wheels_off_utc_datetime")) - epoch_seconds(prev_on)) / 60.0
    return legs.select(
        "tail_number",
        "utc_date",
        F.row_number().over(w).cast("int").alias("leg"),
        "carrier",
        "flight_number",
        "origin",
        "destination",
        "wheels_off_utc_datetime",
        "wheels_on_utc_datetime",
        ground.cast("double").alias("ground_minutes"),
    )


def late_aircraft_sources(prepared: DataFrame) -> DataFrame:
    """Late-aircraft minutes by the airport where each chain of late flights began.

    The source of a late flight is the nearest earlier flight of its aircraft
    that was not late. It is looked for within the aircraft's UTC day first; the
    last punctual flight of each day, one small row, then serves the days after
    it. No task therefore sorts more than one aircraft's day. Exact repeats count
    once; late flights without a source share the row of no airport.
    """
    takeoff = "WHEELS_OFF_UTC_DATETIME"
    key = [takeoff, "FL_DATE", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME"]
    order = [F.col(c).asc_nulls_first() for c in key + [c for c in prepared.columns if c not in key]]
    late = F.coalesce(F.col("LATE_AIRCRAFT_DELAY") > 0, F.lit(False))
    day = Window.partitionBy("TAIL_NUM", "day")
    flights = (
        prepared.where(F.col("TAIL_NUM").isNotNull() & F.col(takeoff).isNotNull())
        .withColumn("day", F.to_date(takeoff))
        # Repeats share their aircraft's day, so whole flights move once for all that follows.
        .repartition("TAIL_NUM", "day")
        .distinct()
        .select(
            "TAIL_NUM", "day", "LATE_AIRCRAFT_DELAY", late.alias("late"),
            F.struct("day", F.row_number().over(day.orderBy(*order)).alias("leg"), "ORIGIN").alias("flight"),
        )
    )
    punctual = F.when(~F.col("late"), F.col("flight"))
    same_day = F.last(punctual, ignorenulls=True).over(day.orderBy("flight.leg").rowsBetween(Window.unboundedPreceding, -1))
    # Few small rows for each day: its late flights by source, and its last punctual flight.
    days = (
        flights.withColumn("same_day", F.when(F.col("late"), same_day))
        .groupBy("TAIL_NUM", "day", "same_day")
        .agg(
            F.count_if("late").alias("late_flights"),
            F.sum(F.when(F.col("late"), F.col("LATE_AIRCRAFT_DELAY"))).alias("minutes"),
            F.max(punctual).alias("last"),
        )
    )
    before = Window.partitionBy("TAIL_NUM").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        days.withColumn("carried", F.max("last").over(before))
        .where("late_flights > 0")
        .groupBy("TAIL_NUM", F.coalesce("same_day", "carried").alias("source"))
        .agg(F.sum("late_flights").alias("late_flights"), F.sum("minutes").alias("minutes"))
        .groupBy(F.col("source.ORIGIN").alias("source_airport"))
        .agg(
            F.count("source").alias("source_flights"),
            F.sum("late_flights").alias("late_flights"),
            F.sum("minutes").alias("late_aircraft_minutes"),
        )
    )


#: Accuracy of fleet summaries: a standard error of 1.1 %, in at most 8 KB for each carrier and date.
SKETCH_BITS = 13


def store_fleet_summaries(flights: DataFrame, path: str) -> None:
    """Store which aircraft each carrier, and all together, used on each date, as one small sketch each.

    Summaries are added to those already in ``path``, so a new day costs only its
    own flights. Aircraft counted before change nothing, so flights may come
    again, or a date in several deliveries.
    """
    by_day = flights.groupingSets(
        [["FL_DATE", "OP_UNIQUE_CARRIER"], ["FL_DATE"]], "FL_DATE", "OP_UNIQUE_CARRIER"
    ).agg(F.hll_sketch_agg("TAIL_NUM", F.lit(SKETCH_BITS)).alias("aircraft"), F.grouping("OP_UNIQUE_CARRIER").cast("boolean").alias("all_carriers"))
    named = by_day.withColumnsRenamed({"FL_DATE": "date", "OP_UNIQUE_CARRIER": "carrier"})
    named.write.mode("append").parquet(path)


def active_fleet(spark: SparkSession, path: str, days: int = 30) -> DataFrame:
    """Distinct aircraft per carrier in the ``days`` days up to each stored date, from the summaries alone.

    The row whose carrier is null counts all carriers together, each aircraft once.
    """
    stored = spark.read.schema("date date, carrier string, aircraft binary, all_carriers boolean").parquet(path)
    ends = F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("end")
    reaching = stored.select("carrier", "all_carriers", "aircraft", ends)
    dates = stored.select(F.col("date").alias("end")).distinct()
    merged = reaching.join(dates, "end", "left_semi").groupBy("end", "carrier", "all_carriers")
    found = merged.agg(F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("aircraft"))
    return found.select(F.col("end").alias("date"), "carrier", "aircraft")
