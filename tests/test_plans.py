"""Physical-plan checks: pruned scans, map-side aggregation, no Python in the hot path."""

import re

from pyspark.sql import functions as F

from skytally.operators import delays as D
from skytally.operators import trajectories as TR
from skytally.plans import airspace as AP
from skytally.plans import trajectories as TP
from skytally.plans.prepare import DAY_END, DAY_START
from skytally.sources.tables import read_flights

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan):
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_report_scan_reads_only_needed_columns(spark, odd):
    plan = _plan(D.delay_stats(read_flights(spark, odd), F.col("MONTH"), "MONTH"))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans, plan
    cols = {c.split("#")[0] for c in scans[0].split(",")}
    assert cols == {"MONTH", "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"}
    _no_python(plan)


def test_reports_aggregate_before_the_shuffle(spark, odd):
    plan = D.delay_report_groups(read_flights(spark, odd), D.PRESETS)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_sum" in plan and "partial_avg" in plan
    _no_python(plan)


def test_trajectory_and_airspace_plans_stay_in_the_jvm(spark, odd):
    for df in (TP.window_positions(spark, odd), AP.traffic_classes(spark, odd), TP.minute_frames(spark, odd)):
        plan = _plan(df)
        _no_python(plan)
    routes = TP.day_routes(spark, odd)
    assert "Generate" in _plan(TR.window_positions(routes, DAY_START, DAY_END))


def test_broadcast_only_below_the_size_limit(spark):
    from skytally.operators.joins import sized_broadcast

    dim = spark.range(0, 50).withColumnRenamed("id", "k")
    small = sized_broadcast(dim, max_rows=100)
    large = sized_broadcast(dim, max_rows=10)
    assert "ResolvedHint" in small._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in large._jdf.queryExecution().analyzed().toString()


def test_spread_leaves_partitioned_input_alone(spark):
    from skytally.operators.joins import spread

    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(many) is many
    one = spark.range(0, 1000, numPartitions=1)
    assert spread(one).rdd.getNumPartitions() == cores


def test_counting_jobs_do_not_number_flights(spark, odd):
    for df in (AP.region_occupancy_by_minute(spark, odd), AP.busiest_region_minutes(spark, odd), AP.traffic_class_counts(spark, odd)):
        plan = _plan(df)
        assert "FL_DATE" in plan and "Scan ExistingRDD" not in plan
