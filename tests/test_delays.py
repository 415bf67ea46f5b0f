import glob
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skytally.functions.delays import composite_key, delay_category, delay_status
from skytally.operators import delays as D
from skytally.plans import delays as P
from tests.conftest import duck, rows_equal

REPORTS = [
    (P.delay_by_aircraft, P.DELAY_BY_AIRCRAFT_SQL),
    (P.delay_by_dest_state, P.DELAY_BY_DEST_STATE_SQL),
    (P.delay_by_dest_city, P.DELAY_BY_DEST_CITY_SQL),
    (P.delay_by_dest_airport, P.DELAY_BY_DEST_AIRPORT_SQL),
    (P.delay_by_origin_state, P.DELAY_BY_ORIGIN_STATE_SQL),
    (P.delay_by_origin_city, P.DELAY_BY_ORIGIN_CITY_SQL),
    (P.delay_by_origin_airport, P.DELAY_BY_ORIGIN_AIRPORT_SQL),
    (P.delay_by_state_route, P.DELAY_BY_STATE_ROUTE_SQL),
    (P.delay_by_city_route, P.DELAY_BY_CITY_ROUTE_SQL),
    (P.delay_by_airport_route, P.DELAY_BY_AIRPORT_ROUTE_SQL),
    (P.delay_by_month, P.DELAY_BY_MONTH_SQL),
    (P.delay_by_carrier_route, P.DELAY_BY_CARRIER_ROUTE_SQL),
    (P.delay_by_carrier, P.DELAY_BY_CARRIER_SQL),
    (P.delay_by_day_of_week, P.DELAY_BY_DAY_OF_WEEK_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_sql_in_order(spark, odd, job, sql):
    rows_equal(job(spark, odd).collect(), duck(odd, sql), ordered=True)


def test_reports_share_grand_total(spark, sf001):
    totals = {
        job.__name__: job(spark, sf001).agg(F.sum("SUM_OF_ALL_DELAYS")).first()[0] for job, _ in REPORTS
    }
    assert len(set(totals.values())) == 1, totals


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_delay_reports_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows_equal(P.delay_reports(spark, path).collect(), duck(path, P.DELAY_REPORTS_SQL))


def test_delay_reports_equal_single_reports(spark, odd):
    combined = P.delay_reports(spark, odd).where(F.col("target_name") == "by_month").drop("target_name")
    single = P.delay_by_month(spark, odd).withColumn("MONTH", F.col("MONTH").cast("string"))
    rows_equal(combined.collect(), single.collect())


def test_group_counts(spark, odd):
    rows_equal(P.report_group_counts(spark, odd).collect(), duck(odd, P.REPORT_GROUP_COUNTS_SQL))


def test_top_routes(spark, odd):
    rows_equal(P.top_delay_routes(spark, odd).collect(), duck(odd, P.TOP_DELAY_ROUTES_SQL), ordered=True)


@pytest.mark.parametrize(
    "job,sql",
    [
        (P.delay_categories, P.DELAY_CATEGORIES_SQL),
        (P.delay_status_counts, P.DELAY_STATUS_COUNTS_SQL),
        (P.delay_category_counts, P.DELAY_CATEGORY_COUNTS_SQL),
    ],
)
def test_bands_match_sql(spark, odd, job, sql):
    rows_equal(job(spark, odd).collect(), duck(odd, sql))


def test_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in (-1.0, 0.0, 5.0, 6.0, 11.0, 16.0, 20.0, 21.0, 15.0)], "t double")
    got = df.select(delay_category(F.col("t")), delay_status(F.col("t"))).collect()
    assert [r[0] for r in got] == ["E", "A", "A", "B", "C", "D", "D", "E", "C"]
    assert got[-1][1] == "Not Delayed" and got[-2][1] == "Delayed"


def test_composite_key_fold(spark):
    df = spark.createDataFrame([("A", None, None), (None, None, None), (None, None, "C")], "a string, b string, c string")
    two = [r[0] for r in df.select(composite_key(["a", "b"], ">")).collect()]
    three = [r[0] for r in df.select(composite_key(["a", "b", "c"], ">")).collect()]
    assert two == ["A", "", ""]
    assert three[2] == ">C"


def test_one_group_statistics(spark):
    rows = [("k", 10.0, 20.0, None, None, None), ("k", 10.0, None, None, None, None), ("k", None, None, None, None, None)]
    df = spark.createDataFrame(
        rows, "K string, CARRIER_DELAY double, WEATHER_DELAY double, NAS_DELAY double, SECURITY_DELAY double, LATE_AIRCRAFT_DELAY double"
    )
    r = D.delay_stats(df, F.col("K"), "K").first()
    assert r["SUM_OF_ALL_DELAYS"] == 40.0
    assert abs(r["AVERAGE_OF_ALL_DELAYS"] - 13.333333) < 1e-6
    assert r["MIN_OF_ALL_DELAYS"] == 0.0 and r["MAX_OF_ALL_DELAYS"] == 30.0


def test_percentiles_within_rank_error(spark, sf001):
    got = {r["route"]: r for r in P.approx_delay_percentiles_by_route(spark, sf001).collect()}
    exact = duck(
        sf001,
        "SELECT concat_ws(' -> ', ORIGIN, DEST) r, list(ARR_DELAY ORDER BY ARR_DELAY) FROM flight_records "
        "WHERE ARR_DELAY IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(exact)
    for route, values in exact:
        n = len(values)
        g = got[route]
        assert g["flights"] == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, g["p50"]), (0.9, g["p90"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol


def test_distinct_aircraft_within_five_percent(spark, sf001):
    got = {r["carrier"]: r["aircraft"] for r in P.approx_distinct_aircraft_by_carrier(spark, sf001).collect()}
    exact = dict(duck(sf001, "SELECT OP_UNIQUE_CARRIER, count(DISTINCT TAIL_NUM) FROM flight_records GROUP BY 1"))
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * max(v, 1)


def _lines(folder):
    parts = glob.glob(os.path.join(folder, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as file:
        return file.read().splitlines()


def test_single_report_is_written_twice(spark, odd, workdir, capsys):
    report = P.delay_by_month(spark, odd, workdir).collect()
    assert f"by_month: {len(report)} groups" in capsys.readouterr().out
    headed = _lines(f"{workdir}/with_header")
    assert headed[0].startswith("MONTH,SUM OF ALL DELAYS,AVERAGE OF ALL DELAYS")
    assert _lines(f"{workdir}/plain") == headed[1:]
    assert [float(line.split(",")[1]) for line in headed[1:]] == [r["SUM_OF_ALL_DELAYS"] for r in report]


def test_configured_reports_are_written_to_their_paths(spark, odd, workdir):
    targets = [
        replace(D.BY_MONTH, hdfs_path="hdfs://m", local_path="out/m"),
        D.ReportTarget("broken", "NOTHING", "merged"),
        replace(D.BY_STATE_ROUTE, hdfs_path="hdfs://s", local_path="out/s"),
    ]
    flights = spark.read.parquet(os.path.join(odd, "flight_records.parquet"))
    reports = D.run_delay_reports(flights, targets, f"{workdir}/groups", lambda p: f"{workdir}/{p.replace('://', '_')}")
    sizes = {r["target_name"]: r["count"] for r in reports.groupBy("target_name").count().collect()}
    for name, short, key in (("by_month", "m", "MONTH"), ("by_state_route", "s", "ROUTE BETWEEN STATES")):
        headed = _lines(f"{workdir}/out/{short}")
        assert headed[0].startswith(f"{key},SUM OF ALL DELAYS")
        assert _lines(f"{workdir}/hdfs_{short}") == headed[1:]
        assert len(headed) - 1 == sizes[name]


def test_route_trend(spark, odd):
    rows_equal(P.route_delay_trend_by_month(spark, odd).collect(), duck(odd, P.ROUTE_DELAY_TREND_BY_MONTH_SQL), ordered=True)


def test_route_trend_compares_with_the_month_before(spark):
    days = [("2018-12-31", 10.0), ("2019-02-01", None), ("2019-02-28", 40.0), ("2019-12-01", 5.0)]
    flights = spark.createDataFrame(
        [("A", "B", day, minutes, None, None, None, None) for day, minutes in days],
        "ORIGIN string, DEST string, d string, CARRIER_DELAY double, WEATHER_DELAY double, NAS_DELAY double, "
        "SECURITY_DELAY double, LATE_AIRCRAFT_DELAY double",
    ).withColumn("FL_DATE", F.col("d").cast("date"))
    got = D.route_trend(flights).select(F.col("month").cast("string"), "flights", "AVERAGE_OF_ALL_DELAYS", "change_in_average")
    assert [tuple(r) for r in got.collect()] == [
        ("2018-12-01", 1, 10.0, None), ("2019-02-01", 2, 20.0, 10.0), ("2019-12-01", 1, 5.0, -15.0),
    ]
