"""Column profiles, previews, the punctuality cube and the backtest of delay forecasts."""

import datetime as dt
from collections import Counter

import pytest
from skytally.operators.profile import preview, profile_columns
from skytally.plans import delays as P
from skytally.sources.tables import read_flights
from tests.conftest import duck, rows_equal


def _text(value):
    return value.isoformat() if isinstance(value, dt.date) else str(value)


def test_profile_equals_a_plain_count(spark, odd, capsys):
    flights = read_flights(spark, odd)
    rows, want = flights.collect(), []
    for i, name in enumerate(flights.columns):
        values = [r[i] for r in rows if r[i] is not None]
        often = Counter(values)
        top = min(often, key=lambda v: (-often[v], v)) if often else None
        ends = (min(values), max(values), top) if often else ()
        blank = sum(isinstance(v, str) and not v.strip(" ") for v in values)
        counts = (len(rows), len(rows) - len(values), blank, len(often))
        want.append((i + 1, name, *counts, *(map(_text, ends) if often else [None] * 3), often[top] if often else 0))
    assert [tuple(r) for r in P.profile_flight_columns(spark, odd).collect()] == want
    assert "FL_DATE" in capsys.readouterr().out


def test_profile_of_unusual_values(spark):
    rows = [(-0.0, None, " "), (0.0, None, ""), (1.5e9, None, "Z"), (2.5e-5, None, "é"), (-3.0, None, "a")]
    got = profile_columns(spark.createDataFrame(rows, "x double, `no.thing` string, t string")).collect()
    assert tuple(got[0]) == (1, "x", 5, 0, 0, 4, "-3.0", "1500000000.0", "0.0", 2)
    assert tuple(got[1]) == (2, "no.thing", 5, 5, 0, 0, None, None, None, 0)
    assert tuple(got[2]) == (3, "t", 5, 0, 2, 5, "", "é", "", 1)


def test_preview_does_not_depend_on_row_order(spark):
    rows = spark.range(100).selectExpr("id % 7 AS a", "id AS b")
    assert preview(rows).collect() == preview(rows.repartition(9)).collect() == rows.orderBy("a", "b").limit(5).collect()


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_punctuality_cube(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows_equal(P.punctuality_cube(spark, path).collect(), duck(path, P.PUNCTUALITY_CUBE_SQL))
