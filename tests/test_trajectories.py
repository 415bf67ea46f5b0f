import datetime as dt

import pytest
from pyspark.sql import functions as F

from skytally.functions.geo import with_arc_point, with_arc_terms
from skytally.operators import trajectories as TR
from skytally.operators.ids import with_dense_ids
from skytally.plans import trajectories as P
from tests.conftest import duck, rows_equal

CASES = [
    (P.window_routes, P.WINDOW_ROUTES_SQL),
    (P.window_positions, P.WINDOW_POSITIONS_SQL),
    (P.positions_at_minute, P.POSITIONS_AT_MINUTE_SQL),
    (P.positions_between_minutes, P.POSITIONS_BETWEEN_MINUTES_SQL),
    (P.routes_airborne_at_minute, P.ROUTES_AIRBORNE_AT_MINUTE_SQL),
    (P.minute_frames, P.MINUTE_FRAMES_SQL),
    (P.route_paths, P.ROUTE_PATHS_SQL),
    (P.route_endpoints, P.ROUTE_ENDPOINTS_SQL),
    (P.flight_tags, P.FLIGHT_TAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_brute_force_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    rows_equal(job(spark, path).collect(), duck(path, sql), digits=6)


def _point(spark, lat1, lon1, lat2, lon2, f):
    df = spark.createDataFrame([(lat1, lon1, lat2, lon2, f)], "a double, b double, c double, d double, f double")
    df = with_arc_terms(df, "a", "b", "c", "d")
    return with_arc_point(df, F.col("f"), "a", "b", "c", "d").select("latitude", "longitude").first()


@pytest.mark.parametrize(
    "args,expected",
    [
        ((0.0, 0.0, 0.0, 90.0, 0.5), (0.0, 45.0)),
        ((45.0, -120.0, 45.0, -60.0, 0.5), (49.106605, -90.0)),
        ((10.0, 170.0, 10.0, -170.0, 0.25), (10.113235, 174.998826)),
        ((10.0, 170.0, 10.0, -170.0, 0.75), (10.113235, -174.998826)),
        ((40.0, -100.0, 40.0, -100.0, 0.3), (40.0, -100.0)),
    ],
)
def test_great_circle_cases(spark, args, expected):
    lat, lon = _point(spark, *args)
    assert abs(lat - expected[0]) < 1e-6 and abs(lon - expected[1]) < 1e-6


def test_antipodal_gives_null(spark):
    lat, lon = _point(spark, 0.0, 0.0, 0.0, 180.0, 0.5)
    assert lat is None and lon is None


def test_equal_and_opposite_endpoints_anywhere(spark):
    ends = spark.range(2000).select((F.rand(1) * 178 - 89).alias("a"), (F.rand(2) * 360 - 180).alias("b"))
    same = with_arc_terms(ends.withColumns({"c": F.col("a"), "d": F.col("b")}), "a", "b", "c", "d")
    points = with_arc_point(same, F.lit(0.4), "a", "b", "c", "d")
    assert points.where("latitude = a and longitude = b").count() == 2000
    away = ends.withColumns({"c": -F.col("a"), "d": F.col("b") + F.when(F.col("b") > 0, -180).otherwise(180)})
    points = with_arc_point(with_arc_terms(away, "a", "b", "c", "d"), F.lit(0.4), "a", "b", "c", "d")
    assert points.where("latitude is null and longitude is null").count() == 2000


def test_unclipped_route_has_n_plus_one_points(spark):
    routes = spark.createDataFrame(
        [(1, 10, 30.0, -100.0, 40.0, -80.0, dt.datetime(2019, 4, 10, 12, 0))],
        "flight_id long, airtime_in_minutes long, origin_lat double, origin_lon double, destination_lat double, "
        "destination_lon double, wheels_off_utc_datetime timestamp_ntz",
    )
    pts = TR.expand_positions(routes).orderBy("minute").collect()
    assert len(pts) == 11
    assert (pts[0]["latitude"], pts[0]["longitude"]) == (30.0, -100.0)
    assert (pts[-1]["latitude"], pts[-1]["longitude"]) == (40.0, -80.0)
    assert pts[-1]["minute"] - pts[0]["minute"] == 10


def test_dense_ids_are_ordered_and_gapless(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    df = df.union(df.limit(50))  # repeated rows get consecutive ids
    got = with_dense_ids(df, [F.col("v")], "rid", partitions=7).collect()
    ids = sorted(r["rid"] for r in got)
    assert ids == list(range(1, len(got) + 1))
    by_v = sorted(got, key=lambda r: r["rid"])
    assert [r["v"] for r in by_v] == sorted(r["v"] for r in got)
    grouped = with_dense_ids(df, [F.col("v")], "rid", group_cols=["g"], partitions=5).collect()
    for g in range(3):
        rows = sorted((r["rid"], r["v"]) for r in grouped if r["g"] == g)
        assert [i for i, _ in rows] == list(range(1, len(rows) + 1))
        assert [v for _, v in rows] == sorted(v for _, v in rows)


def test_frames_cover_every_minute(spark, odd):
    frames = P.minute_frames(spark, odd)
    assert frames.count() == 1441
    assert frames.agg(F.sum(F.size("positions"))).first()[0] == P.window_positions(spark, odd).count()


def test_scale_window_counts_and_exports(spark, odd, workdir):
    prepared = P.prepared(spark, odd)
    out = P.scale_window_job(prepared, P.DAY_START, P.DAY_END, workdir)
    rows = out.collect()
    start, end = TR.python_minute(P.DAY_START), TR.python_minute(P.DAY_END)
    routes = {r["flight_id"]: r for r in P.day_routes(spark, odd).collect()}
    assert len(rows) == len(routes)
    for r in rows:
        route = routes[r["flight_id"]]
        t0 = TR.python_minute(route["wheels_off_utc_datetime"])
        lo, hi = max(t0, start), min(t0 + route["airtime_in_minutes"], end)
        assert r["positions"] == hi - lo + 1
    back = P.reload_exports(spark, workdir)
    rows_equal(
        back.select("minute", "flight_id", "longitude", "latitude").collect(),
        P.window_positions(spark, odd).collect(),
    )
    routes_back = spark.read.schema("flight_id bigint, wheels_off_utc_datetime timestamp_ntz").json(f"{workdir}/routes")
    rows_equal(
        routes_back.collect(),
        P.day_routes(spark, odd).select("flight_id", "wheels_off_utc_datetime").collect(),
    )


def test_all_year_positions_cover_every_route(spark, tiny):
    pos = P.all_year_positions(spark, tiny)
    per = pos.groupBy("flight_id").count()
    routes = TR.all_routes(P.prepared(spark, tiny))
    bad = routes.join(per, "flight_id").where(F.col("count") != F.col("airtime_in_minutes") + 1)
    assert bad.count() == 0
    assert per.count() == routes.count()
    assert pos.where(F.col("utc_date") != F.to_date(F.timestamp_add("MINUTE", "minute", F.lit("1970-01-01").cast("timestamp_ntz")))).count() == 0


def test_jobs_write_their_files(spark, odd, workdir):
    routes = P.window_routes(spark, odd, f"{workdir}/routes").count()
    assert spark.read.json(f"{workdir}/routes").count() == routes > 0
    positions = P.window_positions(spark, odd, f"{workdir}/positions").count()
    assert spark.read.json(f"{workdir}/positions").select("utc_date", "minute", "flight_id").distinct().count() == positions > 0
    year = P.all_year_positions(spark, odd, f"{workdir}/year")
    assert spark.read.parquet(f"{workdir}/year").where("utc_date = '2019-04-10'").count() == year.where("utc_date = '2019-04-10'").count() > 0


def test_density_grid(spark, odd):
    rows_equal(P.airspace_density_grid(spark, odd).collect(), duck(odd, P.AIRSPACE_DENSITY_GRID_SQL))


def test_density_grid_moves_no_positions(spark):
    text = ["OP_UNIQUE_CARRIER", "ORIGIN", "DEST", "TAIL_NUM", "ORIGIN_CITY_NAME", "DEST_CITY_NAME", "ORIGIN_STATE_NM", "DEST_STATE_NM"]
    places = [f"{value}D AS {end}_{name}" for end in ("ORIGIN", "DEST") for name, value in (("LATITUDE", 40.5), ("LONGITUDE", -100.3))]
    clocks = [f"TIMESTAMP_NTZ '2019-04-10 {clock}:00' AS WHEELS_{end}_UTC_DATETIME" for end, clock in (("OFF", "17:50"), ("ON", "18:10"))]
    numbers = ["1 AS OP_CARRIER_FL_NUM", "1750 AS CRS_DEP_TIME", "0D AS DISTANCE", "DATE '2019-04-10' AS FL_DATE"]
    grid = TR.density_grid(spark.range(2).selectExpr(*[f"'x' AS {name}" for name in text], *places, *clocks, *numbers))
    takeoff = TR.python_minute(dt.datetime(2019, 4, 10, 17, 50))
    assert [tuple(row) for row in grid.collect()] == [(40, -101, 42, 2, 2, takeoff)]
    exchanges = [line for line in grid._jdf.queryExecution().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("minute#" in line for line in exchanges)


def test_frames_do_not_pass_through_the_driver(spark):
    rows = [(5, 2, 1.0, 2.0), (5, 1, 3.0, None), (7, 1, 0.0, 0.0), (9, 1, 0.0, 0.0)]
    positions = spark.createDataFrame(rows, "minute long, flight_id long, longitude double, latitude double")
    frames = TR.minute_frames(positions, 5, 7)
    found = [(r["minute"], [tuple(p) for p in r["positions"]]) for r in frames.collect()]
    assert found == [(5, [(1, 3.0, None), (2, 1.0, 2.0)]), (6, []), (7, [(1, 0.0, 0.0)])]
    assert "Broadcast" not in frames._jdf.queryExecution().executedPlan().toString()
