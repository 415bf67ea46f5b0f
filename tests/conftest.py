import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "flight_records",
    "flight_csv_lines",
    "airports",
    "report_targets",
    "airspace_views",
)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("skytally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skytally-ckpt-"))
    yield s


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="skytally-test-")


def duck(folder, sql):
    """Run reference SQL in DuckDB over the folder's tables registered as views."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')"
            )
    return con.execute(sql).fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_equal(spark_rows, duck_rows, digits=6, ordered=False):
    """Compare Spark and DuckDB results, rounding floats to ``digits``."""
    a = [tuple(_norm(x, digits) for x in r) for r in spark_rows]
    b = [tuple(_norm(x, digits) for x in r) for r in duck_rows]
    if not ordered:
        a = sorted(a, key=repr)
        b = sorted(b, key=repr)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
