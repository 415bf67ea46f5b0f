"""Delay-cause statistics per grouping, configured report targets and delay bands.

A report groups flights by one column or by a composite key and gives, for the
cause total and each cause, the sum, mean, minimum and maximum minutes. Every
flight row counts, cancelled and repeated ones included, with null causes read
as zero. All reports of a configuration are computed from one scan: each
flight row is expanded into one (target, key) row per target inside the scan
stage and partially aggregated there, so the shuffle carries at most one row
per group per partition whatever the skew of the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.delays import cause_total, composite_key, delay_category, delay_status, filled_cause
from skytally.schema import CAUSES, REPORT_MEASURES, report_measure_columns


@dataclass(frozen=True)
class ReportTarget:
    """One configured delay report.

    ``kind`` is ``normal`` (group by the flight column ``column``) or
    ``merged`` (group by ``components`` joined by ``separator``, named
    ``column``). The two paths are where the written report goes: the first
    without a header, the second with one.
    """

    name: str
    column: str
    kind: str = "normal"
    components: tuple[str, ...] = ()
    separator: str | None = None
    description: str = ""
    hdfs_path: str | None = None
    local_path: str | None = None

    def key(self) -> Column:
        if self.kind == "normal":
            return F.col(self.column)
        if self.kind == "merged":
            return composite_key(list(self.components), self.separator or "")
        raise ValueError(f"unknown report target type {self.kind!r} for {self.name}")


# Built-in report presets: the eleven standard delay reports plus the carrier
# route. Key names and separators are the report column names users know.
BY_TAIL = ReportTarget("by_tail", "TAIL_NUM", description="Delay minutes per aircraft tail number")
BY_DEST_STATE = ReportTarget("by_dest_state", "DEST_STATE_NM", description="Delay minutes per arrival state")
BY_DEST_CITY = ReportTarget("by_dest_city", "DEST_CITY_NAME", description="Delay minutes per arrival city")
BY_DEST_AIRPORT = ReportTarget("by_dest_airport", "DEST", description="Delay minutes per arrival airport")
BY_ORIGIN_STATE = ReportTarget("by_origin_state", "ORIGIN_STATE_NM", description="Delay minutes per departure state")
BY_ORIGIN_CITY = ReportTarget("by_origin_city", "ORIGIN_CITY_NAME", description="Delay minutes per departure city")
BY_ORIGIN_AIRPORT = ReportTarget("by_origin_airport", "ORIGIN", description="Delay minutes per departure airport")
BY_STATE_ROUTE = ReportTarget(
    "by_state_route", "ROUTE_BETWEEN_STATES", "merged", ("ORIGIN_STATE_NM", "DEST_STATE_NM"), " -> ",
    "Delay minutes per state pair, departure first",
)
BY_CITY_ROUTE = ReportTarget(
    "by_city_route", "ROUTE_BETWEEN_CITIES", "merged", ("ORIGIN_CITY_NAME", "DEST_CITY_NAME"), " -> ",
    "Delay minutes per city pair, departure first",
)
BY_AIRPORT_ROUTE = ReportTarget(
    "by_airport_route", "ROUTE_BETWEEN_AIRPORTS", "merged", ("ORIGIN", "DEST"), " -> ",
    "Delay minutes per airport pair, departure first",
)
BY_MONTH = ReportTarget("by_month", "MONTH", description="Delay minutes per calendar month")
BY_CARRIER_ROUTE = ReportTarget(
    "by_carrier_route", "CARRIER_ROUTE", "merged", ("OP_UNIQUE_CARRIER", "ORIGIN", "DEST"), " | ",
    "Delay minutes per carrier and airport pair",
)

# Further groupings of the same statistics: per operating carrier and per weekday.
BY_CARRIER = ReportTarget("by_carrier", "OP_UNIQUE_CARRIER", description="Delay minutes per operating carrier")
BY_DAY_OF_WEEK = ReportTarget("by_day_of_week", "DAY_OF_WEEK", description="Delay minutes per weekday, Monday = 1")

PRESETS: tuple[ReportTarget, ...] = (
    BY_TAIL, BY_DEST_STATE, BY_DEST_CITY, BY_DEST_AIRPORT, BY_ORIGIN_STATE, BY_ORIGIN_CITY,
    BY_ORIGIN_AIRPORT, BY_STATE_ROUTE, BY_CITY_ROUTE, BY_AIRPORT_ROUTE, BY_MONTH, BY_CARRIER_ROUTE,
)


def targets_from_table(targets: DataFrame) -> list[ReportTarget]:
    """Read a report-target table (one row per report) into target objects.

    The table is configuration, a handful of rows, so it is brought to the
    driver to build the plan.
    """
    rows = targets.collect()
    out = []
    for r in rows:
        paths = r["csv_writing_paths"]
        out.append(
            ReportTarget(
                name=r["target_name"],
                column=r["target_column"],
                kind=r["target_type"],
                components=tuple(r["target_components"] or ()),
                separator=r["target_separator"],
                description=r["description"] or "",
                hdfs_path=paths["hdfs"] if paths is not None else None,
                local_path=paths["local"] if paths is not None else None,
            )
        )
    return out


def split_valid_targets(
    targets: Sequence[ReportTarget], columns: Sequence[str]
) -> tuple[list[ReportTarget], list[tuple[ReportTarget, str]]]:
    """Separate targets that can be computed from those that cannot, with the reason.

    A normal target must name a flight column; a merged target needs at least
    one component, each a flight column. Rejected targets produce no report.
    """
    cols = set(columns)
    valid, rejected = [], []
    for t in targets:
        if t.kind == "normal":
            problem = None if t.column in cols else f"unknown column {t.column}"
        elif t.kind == "merged":
            if not t.components:
                problem = "merged target without components"
            else:
                missing = [c for c in t.components if c not in cols]
                problem = f"unknown components {missing}" if missing else None
        else:
            problem = f"unknown target type {t.kind}"
        if problem:
            rejected.append((t, problem))
        else:
            valid.append(t)
    return valid, rejected


def _measure_inputs() -> dict[str, Column]:
    """The six report measures per flight, null causes as zero."""
    m = {"ALL_DELAYS": cause_total()}
    for c in REPORT_MEASURES[1:]:
        m[c] = filled_cause(c)
    return m


def _statistics() -> list[Column]:
    aggs = []
    for m in REPORT_MEASURES:
        c = F.col(m)
        aggs += [
            F.sum(c).cast("double").alias(f"SUM_OF_{m}"),
            F.avg(c).cast("double").alias(f"AVERAGE_OF_{m}"),
            F.min(c).cast("double").alias(f"MIN_OF_{m}"),
            F.max(c).cast("double").alias(f"MAX_OF_{m}"),
        ]
    return aggs


def delay_stats(flights: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Cause statistics per key, one row per distinct key (null is one group)."""
    measures = _measure_inputs()
    return (
        flights.select(key.alias(key_name), *[v.alias(k) for k, v in measures.items()])
        .groupBy(key_name)
        .agg(*_statistics())
    )


def rank_by_total_delay(report: DataFrame, key_name: str) -> DataFrame:
    """Order a report by total delay minutes, largest first, ties by key."""
    return report.orderBy(F.desc("SUM_OF_ALL_DELAYS"), F.asc_nulls_first(key_name))


def delay_report_groups(flights: DataFrame, targets: Sequence[ReportTarget]) -> DataFrame:
    """Every valid target's groups from one scan: (target_order, target_name, group_key, statistics).

    Each flight is expanded into one row per target with its key as text; the
    expansion and the partial aggregation run in the same stage, so only
    partial sums per group cross the shuffle. Works on streaming input too.
    """
    targets, rejected = split_valid_targets(targets, flights.columns)
    for t, why in rejected:
        print(f"Skipping report target {t.name}: {why}")
    if not targets:
        raise ValueError("no valid report targets")
    measures = _measure_inputs()
    base = flights.select(
        *[t.key().cast("string").alias(f"_k{i}") for i, t in enumerate(targets)],
        *[v.alias(k) for k, v in measures.items()],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("target_order"), F.lit(t.name).alias("target_name"), F.col(f"_k{i}").alias("group_key"))
            for i, t in enumerate(targets)
        ]
    )
    expanded = base.select(F.inline(pairs), *[F.col(k) for k in measures])
    return expanded.groupBy("target_order", "target_name", "group_key").agg(*_statistics())


def order_reports(groups: DataFrame) -> DataFrame:
    """Targets in configuration order, each by total delay descending, then key."""
    return groups.orderBy("target_order", F.desc("SUM_OF_ALL_DELAYS"), F.asc_nulls_first("group_key")).drop(
        "target_order"
    )


def report_group_counts(reports: DataFrame, targets: Sequence[ReportTarget]) -> DataFrame:
    """Number of groups in each target's report, a null group included."""
    counts = reports.groupBy("target_name").agg(F.count(F.lit(1)).cast("long").alias("groups"))
    order = reports.sparkSession.createDataFrame(
        [(t.name, i) for i, t in enumerate(targets)], "target_name string, target_order int"
    )
    return (
        F.broadcast(order)
        .join(counts, "target_name", "left")
        .select("target_name", F.coalesce("groups", F.lit(0)).cast("long").alias("groups"), "target_order")
        .orderBy("target_order")
        .drop("target_order")
    )


def route_trend(flights: DataFrame) -> DataFrame:
    """Flights and cause minutes per airport pair and month, with the change since the month before.

    A month is its first day, so the same month of two years stays apart. The
    change compares the mean of all delays with that of the route's latest
    earlier month that has flights. The window runs over the groups, at most one
    row per route and month.
    """
    route = BY_AIRPORT_ROUTE.column
    statistics = [
        F.expr(f"CAST({how}({m}) AS DOUBLE)").alias(f"{name}_OF_{m}")
        for m in REPORT_MEASURES
        for how, name in (("sum", "SUM"), ("avg", "AVERAGE"))
    ]
    months = (
        flights.select(
            BY_AIRPORT_ROUTE.key().alias(route),
            F.trunc("FL_DATE", "month").alias("month"),
            *[v.alias(k) for k, v in _measure_inputs().items()],
        )
        .groupBy(route, "month")
        .agg(F.count(F.lit(1)).alias("flights"), *statistics)
    )
    mean = F.col("AVERAGE_OF_ALL_DELAYS")
    change = mean - F.lag(mean).over(Window.partitionBy(route).orderBy("month"))
    return months.withColumn("change_in_average", change).orderBy(route, "month")


def top_ranked(report: DataFrame, key_name: str, n: int = 10) -> DataFrame:
    """The ``n`` groups with most delay minutes, numbered 1..n.

    ``orderBy().limit()`` is planned as a distributed top-k: each partition
    keeps its best ``n`` rows and only those reach the final merge.
    """
    top = report.orderBy(F.desc("SUM_OF_ALL_DELAYS"), F.asc_nulls_first(key_name)).limit(n)
    w = Window.orderBy(F.desc("SUM_OF_ALL_DELAYS"), F.asc_nulls_first(key_name))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *report.columns).orderBy("rank")


def report_headings(report: DataFrame) -> DataFrame:
    """Rename every column with blanks where the name has underscores."""
    return report.toDF(*[c.replace("_", " ") for c in report.columns])


def write_report(report: DataFrame, key_name: str, path: str, header: bool) -> None:
    """Write one report as a single CSV part, ordered by total delay then key.

    A report has one row per group, so one part is small; the sort runs after
    the move to one partition so the file order is the report order.
    """
    single = report.repartition(1).sortWithinPartitions(F.desc("SUM_OF_ALL_DELAYS"), F.asc_nulls_first(key_name))
    report_headings(single).write.mode("overwrite").option("header", header).csv(path)


def publish_report(report: DataFrame, target: ReportTarget, place: Callable[[str], str] = str) -> None:
    """Print a stored report's number of groups and write it to the target's two paths.

    The first file has no header, the second has one. ``place`` maps a
    configured path to the one written, for example below a given folder.
    """
    print(f"{target.name}: {report.count()} groups")
    if target.hdfs_path:
        write_report(report, target.column, place(target.hdfs_path), header=False)
    if target.local_path:
        write_report(report, target.column, place(target.local_path), header=True)


def run_delay_report(flights: DataFrame, target: ReportTarget, output: str) -> DataFrame:
    """Compute one report, store it below ``output`` and publish it there.

    ``groups`` holds the report as Parquet; the CSV files go to ``plain`` and
    ``with_header`` unless the target names other places.
    """
    delay_stats(flights, target.key(), target.column).write.mode("overwrite").parquet(f"{output}/groups")
    report = flights.sparkSession.read.parquet(f"{output}/groups")
    plain, headed = target.hdfs_path or f"{output}/plain", target.local_path or f"{output}/with_header"
    publish_report(report, replace(target, hdfs_path=plain, local_path=headed))
    return rank_by_total_delay(report, target.column)


def run_delay_reports(
    flights: DataFrame, targets: Sequence[ReportTarget], output: str, place: Callable[[str], str] = str
) -> DataFrame:
    """Compute every configured report in one scan, store all and publish each.

    ``output`` receives the groups of all reports as one Parquet table. See
    :func:`publish_report` for the CSV files and ``place``.
    """
    delay_report_groups(flights, targets).write.mode("overwrite").parquet(output)
    groups = flights.sparkSession.read.parquet(output)
    types = dict(flights.dtypes)
    for i, t in enumerate(split_valid_targets(targets, flights.columns)[0]):
        key = F.col("group_key").cast(types[t.column] if t.kind == "normal" else "string")
        publish_report(groups.where(F.col("target_order") == i).select(key.alias(t.column), *report_measure_columns()), t, place)
    return order_reports(groups)


def with_delay_bands(flights: DataFrame) -> DataFrame:
    """Filled causes, their TOTAL, the band A-E and the delayed status of each flight."""
    filled = [filled_cause(c).alias(c) for c in CAUSES]
    total = cause_total()
    return flights.select(
        *filled,
        total.alias("TOTAL"),
        delay_category(total).alias("category"),
        delay_status(total).alias("STATUS"),
    )


def delay_status_counts(flights: DataFrame) -> DataFrame:
    """Flights per delayed / not-delayed status."""
    return (
        flights.select(delay_status(cause_total()).alias("STATUS"))
        .groupBy("STATUS")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
        .orderBy("STATUS")
    )


def delay_category_counts(flights: DataFrame) -> DataFrame:
    """Flights per delay band."""
    return (
        flights.select(delay_category(cause_total()).alias("category"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).cast("long").alias("flights"))
        .orderBy("category")
    )


def approx_delay_percentiles(flights: DataFrame, key: Column, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile arrival delay per key, from mergeable sketches.

    ``percentile_approx`` keeps a quantile summary per group that is combined
    map-side, so a hot route costs one summary per partition. The rank error
    is at most ``1/accuracy`` of the group's rows.
    """
    return (
        flights.where(F.col("ARR_DELAY").isNotNull())
        .select(key.alias("route"), "ARR_DELAY")
        .groupBy("route")
        .agg(
            F.count(F.lit(1)).cast("long").alias("flights"),
            F.percentile_approx("ARR_DELAY", [0.5, 0.9], accuracy).alias("_p"),
        )
        .select("route", "flights", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))
    )


def approx_distinct_aircraft(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tail numbers per carrier (HyperLogLog++)."""
    return (
        flights.groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"))
        .agg(F.approx_count_distinct("TAIL_NUM", rsd).cast("double").alias("aircraft"))
        .orderBy("carrier")
    )


def punctuality_cube(flights: DataFrame) -> DataFrame:
    """Flights, cancellations, diversions and late arrivals by carrier, origin and month, with all subtotals.

    A dimension that a subtotal drops is null. Flights are counted once, at the
    finest level; the seven kinds of subtotals add up those counts.
    """
    month = F.trunc("FL_DATE", "month").alias("month")
    keys = [F.col("OP_UNIQUE_CARRIER").alias("carrier"), F.col("ORIGIN").alias("origin"), month]
    counts = {
        "flights": F.count(F.lit(1)),
        "cancelled": F.count_if(F.col("CANCELLED") == 1),
        "diverted": F.count_if(F.col("DIVERTED") == 1),
        "arrived": F.count("ARR_DELAY"),
        "late": F.count_if(F.col("ARR_DELAY") > 15),
    }
    cells = flights.groupBy(*keys).agg(*[n.alias(c) for c, n in counts.items()], F.sum("ARR_DELAY").alias("delay"))
    sums = cells.cube("carrier", "origin", "month").agg(*[F.sum(c).alias(c) for c in counts], F.sum("delay").alias("delay"))
    return sums.select(
        "carrier",
        "origin",
        "month",
        *counts,
        F.try_divide("late", "arrived").alias("late_share"),
        F.try_divide("delay", "arrived").alias("average_delay"),
    )
