import datetime as dt

import pytest
from pyspark.sql import functions as F

from skytally.functions.clocks import epoch_minute, local_instant, to_utc
from skytally.operators import prepare as PR
from skytally.operators.aircraft import active_fleet, late_aircraft_sources, store_fleet_summaries
from skytally.plans import prepare as P
from skytally.sources.tables import  read_flights
from tests.conftest import duck, rows_equal


@pytest.mark.parametrize(
    "job,sql",
    [
        (P.prepare_flights, P.PREPARE_FLIGHTS_SQL),
        (P.prepare_flights_overnight, P.PREPARE_FLIGHTS_OVERNIGHT_SQL),
        (P.prepare_rejects, P.PREPARE_REJECTS_SQL),
        (P.prepare_row_funnel, P.PREPARE_ROW_FUNNEL_SQL),
        (P.negative_duration_flights, P.NEGATIVE_DURATION_FLIGHTS_SQL),
        (P.airport_reference_problems, P.AIRPORT_REFERENCE_PROBLEMS_SQL),
        (P.prepared_flights_in_window, P.PREPARED_FLIGHTS_IN_WINDOW_SQL),
        (P.aircraft_daily_legs, P.AIRCRAFT_DAILY_LEGS_SQL),
        (P.late_aircraft_delay_sources, P.LATE_AIRCRAFT_DELAY_SOURCES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    rows_equal(job(spark, path).collect(), duck(path, sql))


def test_each_row_is_either_rejected_or_prepared(spark, odd):
    flights = spark.read.parquet(f"{odd}/flight_records.parquet")
    numbered = flights.coalesce(1).withColumn("row", F.monotonically_increasing_id())
    airports = spark.read.parquet(f"{odd}/airports.parquet")
    rejected = [r[0] for r in PR.prepare_rejects(numbered, airports).select("row").collect()]
    kept = {r[0] for r in PR.prepare_flights(numbered, airports).select("row").collect()}
    assert len(rejected) == len(set(rejected)) and not kept & set(rejected)
    assert len(kept) + len(rejected) == flights.count()


def test_clock_cases(spark):
    df = spark.createDataFrame([(dt.date(2019, 4, 10), c) for c in (5, 45, 930, 1275, 0, 2359)], "d date, c int")
    got = [r[0] for r in df.select(local_instant(F.col("d"), F.col("c"))).collect()]
    assert got[:4] == [dt.datetime(2019, 4, 10, 0, 5), dt.datetime(2019, 4, 10, 0, 45), dt.datetime(2019, 4, 10, 9, 30), None]


def test_utc_offsets(spark):
    df = spark.createDataFrame([(dt.date(2019, 4, 10), 2330, -500), (dt.date(2019, 4, 10), 1200, 530)], "d date, c int, o int")
    local = local_instant(F.col("d"), F.col("c"))
    rows = df.select(to_utc(local, F.col("o")), to_utc(local, F.col("o"), "hhmm")).collect()
    assert rows[0][0] == dt.datetime(2019, 4, 11, 4, 30)
    assert rows[1][0] == dt.datetime(2019, 4, 10, 6, 42)
    assert rows[1][1] == dt.datetime(2019, 4, 10, 6, 30)


def test_epoch_minute_half_even(spark):
    ts = [dt.datetime(2019, 4, 10, 0, 0, 0), dt.datetime(2019, 4, 10, 0, 0, 30), dt.datetime(2019, 4, 10, 0, 1, 30)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    assert [r[0] for r in df.select(epoch_minute(F.col("t"))).collect()] == [25914240, 25914240, 25914242]


def test_results_do_not_depend_on_session_zone(spark, odd):
    before = P.prepare_flights_overnight(spark, odd).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        after = P.prepare_flights_overnight(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows_equal(before, after)


def test_overnight_roll(spark):
    row = [(dt.datetime(2019, 4, 10, 23, 30), dt.datetime(2019, 4, 10, 1, 30), 120.0)]
    df = spark.createDataFrame(row, "off timestamp_ntz, on timestamp_ntz, air double")
    got = df.select(PR.roll_landing(F.col("off"), F.col("on"), F.col("air"))).first()[0]
    assert got == dt.datetime(2019, 4, 11, 1, 30)


def test_window_read_prunes_partitions(spark, odd, workdir):
    path = f"{workdir}/prepared"
    PR.write_prepared(P.prepared(spark, odd), path)
    df = PR.read_prepared_window(spark, path, P.DAY_START, P.DAY_END)
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "WHEELS_OFF_UTC_DATE" in filters


def _airborne(spark, odd, takeoff, landing):
    one = P.prepared(spark, odd).limit(1)
    return one.withColumns(
        {"WHEELS_OFF_UTC_DATETIME": F.lit(takeoff).cast("timestamp_ntz"), "WHEELS_ON_UTC_DATETIME": F.lit(landing).cast("timestamp_ntz")}
    )


@pytest.mark.parametrize("landings_stored", [True, False])
def test_window_read_finds_a_flight_of_five_days(spark, odd, workdir, landings_stored):
    long = _airborne(spark, odd, dt.datetime(2019, 4, 6, 12), dt.datetime(2019, 4, 11, 12))
    early = _airborne(spark, odd, dt.datetime(2019, 4, 7, 12), dt.datetime(2019, 4, 7, 15))
    path = f"{workdir}/long"
    if landings_stored:
        PR.write_prepared(long.union(early), path)
    else:
        PR.with_partition_date(long.union(early)).write.partitionBy(PR.PARTITION_COLUMN).parquet(path)
    found = PR.read_prepared_window(spark, path, P.DAY_START, P.DAY_END)
    assert [r["WHEELS_ON_UTC_DATETIME"] for r in found.collect()] == [dt.datetime(2019, 4, 11, 12)]


def test_dates_near_a_window_keep_flights_at_both_edges(spark):
    airports = spark.createDataFrame([(1, 0.0, 0.0, 1400), (2, 0.0, 0.0, -1200)], "AIRPORT_SEQ_ID int, LATITUDE double, LONGITUDE double, UTC_LOCAL_TIME_VARIATION int")
    rows = [(dt.date(2019, 4, d), o, a, off, on, 60.0) for d in range(5, 16) for o in (1, 2) for a in (1, 2) for off in (0, 2359) for on in (0, 2359)]
    flights = spark.createDataFrame(
        rows, "FL_DATE date, ORIGIN_AIRPORT_SEQ_ID int, DEST_AIRPORT_SEQ_ID int, WHEELS_OFF int, WHEELS_ON int, AIR_TIME double"
    )
    near = PR.flights_near_window(flights, airports, P.DAY_START, P.DAY_END)
    window = PR.in_window(P.DAY_START, P.DAY_END)
    rows_equal(PR.prepare_flights(near, airports).where(window).collect(), PR.prepare_flights(flights, airports).where(window).collect())
    assert near.count() < flights.count()


def test_one_day_jobs_filter_the_scan_by_date(spark, odd):
    plan = P.prepared_near(spark, odd, P.DAY_START, P.DAY_END)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(FL_DATE" in plan and "LessThanOrEqual(FL_DATE" in plan


def test_airport_join_is_broadcast(spark, odd):
    plan = P.prepared(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_prepare_job_writes_table_and_csv(spark, odd, workdir, capsys):
    flights = spark.read.parquet(f"{odd}/flight_records.parquet")
    airports = spark.read.parquet(f"{odd}/airports.parquet")
    stored = P.prepare_job(flights, airports, f"{workdir}/t", f"{workdir}/csv")
    assert "dest_joined" in capsys.readouterr().out
    rows_equal(stored.select(*PR.prepare_flights(flights, airports).columns).collect(), PR.prepare_flights(flights, airports).collect())
    back = spark.read.option("header", True).csv(f"{workdir}/csv")
    assert back.count() == stored.count()


def test_rescued_flights_use_the_version_of_their_date(spark, sf001, odd):
    for folder in (sf001, odd):
        got = P.rescue_unknown_airport_flights(spark, folder)
        names = [
            "FL_DATE", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "WHEELS_OFF",
            "ORIGIN_VERSION_SEQ_ID", "DEST_VERSION_SEQ_ID", "ORIGIN_LATITUDE", "DEST_LONGITUDE",
        ]
        rows_equal(got.select(*names).collect(), duck(folder, P.RESCUED_VERSIONS_SQL))


def test_rescue_prefers_the_latest_valid_version(spark, odd):
    flights = read_flights(spark, odd).where("AIR_TIME is not null and WHEELS_OFF = 1000 or WHEELS_OFF = 1001").limit(1)
    flights = flights.withColumn("FL_DATE", F.lit("2019-04-10").cast("date")).withColumns(
        {c: F.lit(v) for c, v in {"ORIGIN_AIRPORT_ID": 1, "ORIGIN_AIRPORT_SEQ_ID": 19, "DEST_AIRPORT_ID": 2, "DEST_AIRPORT_SEQ_ID": 29}.items()}
    ).withColumns({"WHEELS_OFF": F.lit(1000), "WHEELS_ON": F.lit(1200), "AIR_TIME": F.lit(100.0)})
    # Made-up versions: ended, two valid from one day on, one that starts later; the second airport has none that is valid.
    rows = [
        (10, 1, "2010-01-01", "2019-04-09", 1.0), (11, 1, "2018-01-01", "2019-04-10", 2.0), (12, 1, "2018-01-01", None, 3.0),
        (12, 1, "2018-01-01", None, 3.0), (13, 1, "2019-04-11", None, 4.0), (20, 2, "2020-01-01", None, 5.0),
    ]
    airports = spark.createDataFrame(rows, "AIRPORT_SEQ_ID int, AIRPORT_ID int, s string, t string, LATITUDE double").selectExpr(
        "AIRPORT_SEQ_ID", "AIRPORT_ID", "date(s) AIRPORT_START_DATE", "date(t) AIRPORT_THRU_DATE", "LATITUDE", "LATITUDE LONGITUDE",
        "-500 UTC_LOCAL_TIME_VARIATION",
    )
    [row] = PR.rescue_unknown_airports(flights, airports).collect()
    assert (row["ORIGIN_VERSION_SEQ_ID"], row["ORIGIN_LATITUDE"]) == (12, 3.0)
    assert row["WHEELS_OFF_UTC_DATETIME"] == dt.datetime(2019, 4, 10, 15) and row["WHEELS_ON_UTC_DATETIME"] is None
    assert row["DEST_VERSION_SEQ_ID"] is None and row["DEST_LONGITUDE"] is None


def test_a_correction_replaces_its_month_alone(spark, odd, workdir):
    flights = P.prepared(spark, odd)
    PR.save_prepared_table(flights, "corrected_flights", f"{workdir}/table")
    rows_equal(PR.read_prepared_table(spark, "corrected_flights").collect(), flights.collect())
    april = flights.where("date_trunc('month', FL_DATE) = '2019-04-01'")
    correction = april.where("WHEELS_OFF < 1200").union(flights.where("MONTH = 7"))
    want = flights.exceptAll(april).unionAll(april.where("WHEELS_OFF < 1200")).collect()
    for _ in range(2):  # the same correction twice
        PR.replace_month(correction, "corrected_flights", "2019-04")
        rows_equal(PR.read_prepared_table(spark, "corrected_flights").collect(), want)
    PR.replace_month(correction.limit(0), "corrected_flights", "2019-04")
    rows_equal(PR.read_prepared_table(spark, "corrected_flights").collect(), flights.exceptAll(april).collect())
    spark.sql("DROP TABLE corrected_flights")


def test_active_fleet_from_daily_summaries(spark, odd, workdir):
    exact = {(r[0], r[1]): r[2] for r in duck(odd, P.ACTIVE_FLEET_BY_DAY_SQL)}
    flights = read_flights(spark, odd)
    # Deliveries that overlap: the second half comes with flights that were counted before.
    store_fleet_summaries(flights.where("MONTH <= 7"), f"{workdir}/fleet")
    store_fleet_summaries(flights.where("MONTH >= 6"), f"{workdir}/fleet")
    got = {(r["date"], r["carrier"]): r["aircraft"] for r in active_fleet(spark, f"{workdir}/fleet").collect()}
    assert got.keys() == exact.keys()
    off = [abs(got[k] - n) for k, n in exact.items()]
    assert sum(o > max(1, 0.05 * n) for o, n in zip(off, exact.values())) <= len(off) / 100
    assert all(o <= max(2, 0.1 * n) for o, n in zip(off, exact.values()))


def test_late_aircraft_sources_move_whole_flights_once(spark, tiny):
    flights = P.prepared(spark, tiny)

    def scans(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")

    assert scans(late_aircraft_sources(flights)) == scans(flights)
