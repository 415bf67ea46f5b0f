"""Delay statistics jobs: the configured reports, their group counts, top routes and bands.

Jobs that write files put them below ``output``, or below a scratch folder that
lasts as long as the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import delays as D
from skytally.operators.profile import preview, profile_columns
from skytally.schema import REPORT_MEASURES
from skytally.session import scratch_folder
from skytally.sources.tables import read_flights, read_report_targets


def _report(spark: SparkSession, folder: str, target: D.ReportTarget, output: str | None) -> DataFrame:
    return D.run_delay_report(read_flights(spark, folder), target, output or scratch_folder(spark, target.name))


def delay_by_aircraft(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per aircraft tail number."""
    return _report(spark, folder, D.BY_TAIL, output)


def delay_by_dest_state(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per arrival state."""
    return _report(spark, folder, D.BY_DEST_STATE, output)


def delay_by_dest_city(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per arrival city."""
    return _report(spark, folder, D.BY_DEST_CITY, output)


def delay_by_dest_airport(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per arrival airport."""
    return _report(spark, folder, D.BY_DEST_AIRPORT, output)


def delay_by_origin_state(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per departure state."""
    return _report(spark, folder, D.BY_ORIGIN_STATE, output)


def delay_by_origin_city(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per departure city."""
    return _report(spark, folder, D.BY_ORIGIN_CITY, output)


def delay_by_origin_airport(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per departure airport."""
    return _report(spark, folder, D.BY_ORIGIN_AIRPORT, output)


def delay_by_state_route(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per ordered (departure, arrival) state pair."""
    return _report(spark, folder, D.BY_STATE_ROUTE, output)


def delay_by_city_route(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per ordered (departure, arrival) city pair."""
    return _report(spark, folder, D.BY_CITY_ROUTE, output)


def delay_by_airport_route(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per ordered (departure, arrival) airport pair."""
    return _report(spark, folder, D.BY_AIRPORT_ROUTE, output)


def delay_by_month(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per calendar month."""
    return _report(spark, folder, D.BY_MONTH, output)


def delay_by_carrier_route(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per carrier and ordered airport pair."""
    return _report(spark, folder, D.BY_CARRIER_ROUTE, output)


def delay_by_carrier(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per operating carrier."""
    return _report(spark, folder, D.BY_CARRIER, output)


def delay_by_day_of_week(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Delay cause statistics per weekday (Monday = 1)."""
    return _report(spark, folder, D.BY_DAY_OF_WEEK, output)


def delay_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every report of the stored report-target table, from one scan of the flights.

    Each configured path, without its scheme, is taken below ``output``.
    """
    out = output or scratch_folder(spark, "delay-reports")
    targets = D.targets_from_table(read_report_targets(spark, folder))
    return D.run_delay_reports(
        read_flights(spark, folder), targets, f"{out}/groups", lambda path: f"{out}/{path.split('://')[-1].lstrip('/')}"
    )


def report_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of groups in each configured report, a null group counted once."""
    targets = D.targets_from_table(read_report_targets(spark, folder))
    groups = D.delay_report_groups(read_flights(spark, folder), targets)
    return D.report_group_counts(groups, targets)


def punctuality_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuality by carrier, departure airport and month with all subtotals, for a dashboard."""
    return D.punctuality_cube(read_flights(spark, folder))


def profile_flight_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Print five flights and describe every column of the flight records, to check an export before its use."""
    flights = read_flights(spark, folder)
    preview(flights).show(truncate=False)
    return profile_columns(flights)


def top_delay_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten airport pairs with most delay minutes, with their statistics."""
    report = D.delay_stats(read_flights(spark, folder), D.BY_AIRPORT_ROUTE.key(), D.BY_AIRPORT_ROUTE.column)
    return D.top_ranked(report, D.BY_AIRPORT_ROUTE.column, 10)


def delay_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight's filled causes, cause total, band A-E and delayed status."""
    flights = read_flights(spark, folder)
    D.delay_status_counts(flights).show()
    return D.with_delay_bands(flights)


def route_delay_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cause minutes per airport pair and month, to see whether a route is getting worse."""
    return D.route_trend(read_flights(spark, folder))


def delay_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per delayed / not-delayed status."""
    return D.delay_status_counts(read_flights(spark, folder))


def delay_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per delay band A-E."""
    return D.delay_category_counts(read_flights(spark, folder))


def approx_delay_percentiles_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile arrival delay per airport pair."""
    return D.approx_delay_percentiles(read_flights(spark, folder), D.BY_AIRPORT_ROUTE.key())


def approx_distinct_aircraft_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct aircraft flown by each carrier."""
    return D.approx_distinct_aircraft(read_flights(spark, folder))


# Reference SQL (DuckDB) for the reports, built from one template per key.

_MEASURE_SQL = {
    "ALL_DELAYS": "coalesce(CARRIER_DELAY, 0) + coalesce(WEATHER_DELAY, 0) + coalesce(NAS_DELAY, 0)"
    " + coalesce(SECURITY_DELAY, 0) + coalesce(LATE_AIRCRAFT_DELAY, 0)",
    **{m: f"coalesce({m}, 0)" for m in REPORT_MEASURES[1:]},
}


def _stats_sql() -> str:
    return ",\n  ".join(
        f"CAST(SUM({m}) AS DOUBLE) AS SUM_OF_{m}, CAST(AVG({m}) AS DOUBLE) AS AVERAGE_OF_{m}, "
        f"CAST(MIN({m}) AS DOUBLE) AS MIN_OF_{m}, CAST(MAX({m}) AS DOUBLE) AS MAX_OF_{m}"
        for m in REPORT_MEASURES
    )


def _report_sql(key_sql: str, key_name: str) -> str:
    measures = ", ".join(f"{v} AS {k}" for k, v in _MEASURE_SQL.items())
    return (
        f"SELECT {key_name},\n  {_stats_sql()}\n"
        f"FROM (SELECT {key_sql} AS {key_name}, {measures} FROM flight_records) t\n"
        f"GROUP BY {key_name}\nORDER BY SUM_OF_ALL_DELAYS DESC, {key_name} ASC NULLS FIRST"
    )


DELAY_BY_AIRCRAFT_SQL = _report_sql("TAIL_NUM", "TAIL_NUM")
DELAY_BY_DEST_STATE_SQL = _report_sql("DEST_STATE_NM", "DEST_STATE_NM")
DELAY_BY_DEST_CITY_SQL = _report_sql("DEST_CITY_NAME", "DEST_CITY_NAME")
DELAY_BY_DEST_AIRPORT_SQL = _report_sql("DEST", "DEST")
DELAY_BY_ORIGIN_STATE_SQL = _report_sql("ORIGIN_STATE_NM", "ORIGIN_STATE_NM")
DELAY_BY_ORIGIN_CITY_SQL = _report_sql("ORIGIN_CITY_NAME", "ORIGIN_CITY_NAME")
DELAY_BY_ORIGIN_AIRPORT_SQL = _report_sql("ORIGIN", "ORIGIN")
DELAY_BY_STATE_ROUTE_SQL = _report_sql("concat_ws(' -> ', ORIGIN_STATE_NM, DEST_STATE_NM)", "ROUTE_BETWEEN_STATES")
DELAY_BY_CITY_ROUTE_SQL = _report_sql("concat_ws(' -> ', ORIGIN_CITY_NAME, DEST_CITY_NAME)", "ROUTE_BETWEEN_CITIES")
DELAY_BY_AIRPORT_ROUTE_SQL = _report_sql("concat_ws(' -> ', ORIGIN, DEST)", "ROUTE_BETWEEN_AIRPORTS")
DELAY_BY_MONTH_SQL = _report_sql("MONTH", "MONTH")
DELAY_BY_CARRIER_ROUTE_SQL = _report_sql(
    "concat_ws(' | ', concat_ws(' | ', OP_UNIQUE_CARRIER, ORIGIN), DEST)", "CARRIER_ROUTE"
)

DELAY_BY_CARRIER_SQL = _report_sql("OP_UNIQUE_CARRIER", "OP_UNIQUE_CARRIER")
DELAY_BY_DAY_OF_WEEK_SQL = _report_sql("DAY_OF_WEEK", "DAY_OF_WEEK")

_TREND_STATISTICS = ", ".join(
    f"CAST(SUM({m}) AS DOUBLE) AS SUM_OF_{m}, CAST(AVG({m}) AS DOUBLE) AS AVERAGE_OF_{m}" for m in REPORT_MEASURES
)

ROUTE_DELAY_TREND_BY_MONTH_SQL = f"""
SELECT *, AVERAGE_OF_ALL_DELAYS - lag(AVERAGE_OF_ALL_DELAYS) OVER (PARTITION BY ROUTE_BETWEEN_AIRPORTS ORDER BY month) AS change_in_average
FROM (
  SELECT ROUTE_BETWEEN_AIRPORTS, month, count(*) AS flights, {_TREND_STATISTICS}
  FROM (SELECT concat_ws(' -> ', ORIGIN, DEST) AS ROUTE_BETWEEN_AIRPORTS, CAST(date_trunc('month', FL_DATE) AS DATE) AS month,
          {", ".join(f"{v} AS {k}" for k, v in _MEASURE_SQL.items())} FROM flight_records) t
  GROUP BY ALL) g
ORDER BY ROUTE_BETWEEN_AIRPORTS, month
"""

TOP_DELAY_ROUTES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY SUM_OF_ALL_DELAYS DESC, ROUTE_BETWEEN_AIRPORTS ASC NULLS FIRST) AS INTEGER)"
    f" AS rank, *\nFROM ({DELAY_BY_AIRPORT_ROUTE_SQL}) r\nORDER BY rank LIMIT 10"
)

_TOTAL_SQL = _MEASURE_SQL["ALL_DELAYS"]

DELAY_CATEGORIES_SQL = f"""
SELECT coalesce(CARRIER_DELAY, 0) AS CARRIER_DELAY, coalesce(WEATHER_DELAY, 0) AS WEATHER_DELAY,
  coalesce(NAS_DELAY, 0) AS NAS_DELAY, coalesce(SECURITY_DELAY, 0) AS SECURITY_DELAY,
  coalesce(LATE_AIRCRAFT_DELAY, 0) AS LATE_AIRCRAFT_DELAY, TOTAL,
  CASE WHEN TOTAL >= 0 AND TOTAL < 6 THEN 'A' WHEN TOTAL >= 6 AND TOTAL < 11 THEN 'B'
       WHEN TOTAL >= 11 AND TOTAL < 16 THEN 'C' WHEN TOTAL >= 16 AND TOTAL < 21 THEN 'D' ELSE 'E' END AS category,
  CASE WHEN TOTAL > 15 THEN 'Delayed' ELSE 'Not Delayed' END AS STATUS
FROM (SELECT *, {_TOTAL_SQL} AS TOTAL FROM flight_records) t
"""

DELAY_STATUS_COUNTS_SQL = f"""
SELECT STATUS, CAST(count(*) AS BIGINT) AS count FROM ({DELAY_CATEGORIES_SQL}) c GROUP BY STATUS ORDER BY STATUS
"""

DELAY_CATEGORY_COUNTS_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS flights FROM ({DELAY_CATEGORIES_SQL}) c GROUP BY category ORDER BY category
"""


def _reports_sql() -> str:
    """All configured reports, driven by the report_targets table itself."""
    measures = ", ".join(f"{v} AS {k}" for k, v in _MEASURE_SQL.items())
    # Keys for the flight columns a normal target may name are generated from
    # the flight schema; merged targets fold their components.
    from skytally.schema import FLIGHT_COLUMN_NAMES

    normal = " ".join(f"WHEN '{c}' THEN CAST(f.{c} AS VARCHAR)" for c in FLIGHT_COLUMN_NAMES)
    comp = (
        "list_reduce(list_transform(t.target_components, lambda x: "
        "CASE x " + " ".join(f"WHEN '{c}' THEN coalesce(CAST(f.{c} AS VARCHAR), chr(0))" for c in FLIGHT_COLUMN_NAMES)
        + " END), lambda a, b: concat_ws(t.target_separator, nullif(a, chr(0)), nullif(b, chr(0))))"
    )
    return f"""
SELECT target_name, group_key,
  {_stats_sql()}
FROM (
  SELECT t.target_name,
    CASE WHEN t.target_type = 'merged' THEN {comp} ELSE CASE t.target_column {normal} END END AS group_key,
    {measures}
  FROM flight_records f CROSS JOIN report_targets t
  WHERE t.target_type = 'normal' OR coalesce(len(t.target_components), 0) > 0
) x
GROUP BY target_name, group_key
ORDER BY target_name, SUM_OF_ALL_DELAYS DESC, group_key ASC NULLS FIRST
"""


DELAY_REPORTS_SQL = _reports_sql()

REPORT_GROUP_COUNTS_SQL = f"""
SELECT t.target_name, CAST(count(r.target_name) AS BIGINT) AS groups
FROM report_targets t LEFT JOIN ({DELAY_REPORTS_SQL}) r ON r.target_name = t.target_name
GROUP BY t.target_name
"""

PUNCTUALITY_CUBE_SQL = """
SELECT OP_UNIQUE_CARRIER AS carrier, ORIGIN AS origin, CAST(date_trunc('month', FL_DATE) AS DATE) AS month,
  count(*) AS flights, count(*) FILTER (WHERE CANCELLED = 1) AS cancelled, count(*) FILTER (WHERE DIVERTED = 1) AS diverted,
  count(ARR_DELAY) AS arrived, count(*) FILTER (WHERE ARR_DELAY > 15) AS late,
  count(*) FILTER (WHERE ARR_DELAY > 15) / nullif(count(ARR_DELAY), 0) AS late_share, avg(ARR_DELAY) AS average_delay
FROM flight_records GROUP BY CUBE (OP_UNIQUE_CARRIER, ORIGIN, CAST(date_trunc('month', FL_DATE) AS DATE))
"""
