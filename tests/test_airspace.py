import datetime as dt

import pytest
from pyspark.sql import functions as F

from skytally.operators import airspace as A
from skytally.operators import trajectories as TR
from skytally.plans import airspace as P
from skytally.plans.prepare import prepared
from tests.conftest import duck, rows_equal

CASES = [
    (P.positions_in_region, P.POSITIONS_IN_REGION_SQL),
    (P.traffic_classes, P.TRAFFIC_CLASSES_SQL),
    (P.traffic_class_counts, P.TRAFFIC_CLASS_COUNTS_SQL),
    (P.region_occupancy_by_minute, P.REGION_OCCUPANCY_BY_MINUTE_SQL),
    (P.busiest_region_minutes, P.BUSIEST_REGION_MINUTES_SQL),
    (P.airspace_view_traffic, P.AIRSPACE_VIEW_TRAFFIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    rows_equal(job(spark, path).collect(), duck(path, sql))


def test_edges_are_inside_and_inverted_box_is_empty(spark):
    df = spark.createDataFrame([(42.0, -110.0), (36.0, -101.0), (41.0, -100.9)], "lat double, lon double")
    got = [r[0] for r in df.select(P.COLORADO.contains(F.col("lat"), F.col("lon"))).collect()]
    assert got == [True, True, False]
    inverted = A.Box(40.0, 30.0, -110.0, -90.0)
    assert df.where(inverted.contains(F.col("lat"), F.col("lon"))).count() == 0


def test_view_traffic_equals_single_view_runs(spark, sf001):
    views, rejected = A.views_from_table(spark.read.parquet(f"{sf001}/airspace_views.parquet"))
    assert [n for n, _ in rejected] == ["unknown_tag"]
    flights = prepared(spark, sf001)
    combined = A.view_traffic(flights, views)
    for v in views:
        routes = TR.window_routes(flights, v.start, v.end)
        lo, hi = TR.python_minute(v.start), TR.python_minute(v.end)
        single = A.traffic_classes(routes, v.box, lo, hi, tag=v.tag)
        got = combined.where(F.col("view_name") == v.name).drop("view_name")
        rows_equal(got.collect(), single.collect())


def test_every_position_has_one_class(spark, sf001):
    classes = P.traffic_classes(spark, sf001)
    assert classes.where(~F.col("traffic_class").isin(*A.TRAFFIC_CLASSES)).count() == 0
    assert classes.count() == classes.select("minute", "flight_id").distinct().count()


def test_views_use_stored_exports(spark, odd, workdir):
    from skytally.plans.trajectories import scale_window_job
    from skytally.plans.prepare import prepared
    from skytally.sources.exports import window_folder

    views = spark.read.parquet(f"{odd}/airspace_views.parquet")
    windows = {(v["window_start"], v["window_end"]) for v in views.collect() if v["window_start"] and v["window_end"]}
    start, end = min(windows)
    scale_window_job(prepared(spark, odd), start, end, window_folder(workdir, start, end))
    rows_equal(P.airspace_view_traffic(spark, odd, workdir).collect(), P.airspace_view_traffic(spark, odd).collect())
    read = P.airspace_view_traffic(spark, odd, workdir).inputFiles()
    assert any(workdir in name for name in read)
