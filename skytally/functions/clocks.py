"""Clock decoding, UTC conversion and epoch minutes on zone-less timestamps.

All instants are ``timestamp_ntz`` values holding UTC wall-clock time. The
expressions below use only date arithmetic, ``timestamp_add`` and field
extraction, which do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_start() -> Column:
    """1970-01-01 00:00:00 as a zone-less instant."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def valid_clock(clock: Column) -> Column:
    """True for an ``HHMM`` clock in 0..2359; null and 2400 fail."""
    return clock.isNotNull() & clock.between(0, 2359)


def local_instant(date: Column, clock: Column) -> Column:
    """The local instant of an ``HHMM`` clock on a date.

    Hours are ``clock div 100`` and minutes ``clock mod 100``; a clock whose
    minutes exceed 59 gives null.
    """
    minutes = F.floor(clock / 100) * 60 + F.pmod(clock, F.lit(100))
    return F.when(
        clock.isNotNull() & (F.pmod(clock, F.lit(100)) <= 59),
        F.timestamp_add("MINUTE", minutes, date.cast("timestamp_ntz")),
    )


def offset_seconds(offset: Column, offset_format: str = "decimal_hours") -> Column:
    """Seconds east of UTC for an airport offset.

    ``decimal_hours`` reads the value as hours times 100, so ``530`` is 5.3 hours
    (36 seconds per unit), which is how the export's offsets have always been
    applied. ``hhmm`` reads it as signed hours and minutes, so ``530`` is 5:30.
    """
    if offset_format == "decimal_hours":
        return offset.cast("long") * 36
    if offset_format == "hhmm":
        a = F.abs(offset).cast("long")
        return F.signum(offset).cast("long") * (F.floor(a / 100) * 3600 + F.pmod(a, F.lit(100)) * 60)
    raise ValueError(f"unknown offset format: {offset_format}")


def to_utc(local: Column, offset: Column, offset_format: str = "decimal_hours") -> Column:
    """Local instant minus the airport's UTC offset; a null offset gives null."""
    return F.when(
        offset.isNotNull(),
        F.timestamp_add("SECOND", -offset_seconds(offset, offset_format), local),
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less instant.

    The difference of two zone-less instants is an interval that does not
    depend on the session time zone; read as seconds it is the epoch second.
    The instant appears once in the expression, which keeps plans small when
    the instant is itself a computed column.
    """
    return (ts - epoch_start()).cast("interval second").cast("long")


def epoch_minute(ts: Column) -> Column:
    """Epoch seconds divided by 60, rounded half to even, as a long."""
    # Whole seconds divided by 60 are exact in a double, and bround rounds
    # half to even on their exact decimal value.
    return F.bround(epoch_seconds(ts) / 60.0).cast("long")


def minute_instant(minute: Column) -> Column:
    """The zone-less instant at the start of an epoch minute."""
    return F.timestamp_add("MINUTE", minute, epoch_start())


def minute_label(minute: Column) -> Column:
    """An epoch minute written as ``yyyy-MM-dd HH:mm:ss``."""
    return minute_instant(minute).cast("string")


def minute_date(minute: Column) -> Column:
    """UTC date of an epoch minute."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(minute / 1440).cast("int"))


def time_parts(ts: Column) -> Column:
    """``[year, month, day, hour, minute, second, weekday (Monday 0), day of year, -1]``."""
    return F.array(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.minute(ts),
        F.second(ts),
        F.weekday(ts.cast("date")),
        F.dayofyear(ts),
        F.lit(-1),
    ).cast("array<int>")
