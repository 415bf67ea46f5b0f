"""Delay-cause arithmetic, delay bands and composite report keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.schema import CAUSES


def filled_cause(name: str) -> Column:
    """A delay cause with null read as zero minutes."""
    return F.coalesce(F.col(name), F.lit(0.0))


def with_filled_causes(flights: DataFrame) -> DataFrame:
    """Replace null cause minutes by 0; causes are filled only for late arrivals."""
    return flights.fillna(0.0, subset=list(CAUSES))


def cause_total(filled: bool = False) -> Column:
    """Sum of the five causes; nulls count as zero unless ``filled`` says they are gone."""
    parts = [F.col(c) if filled else filled_cause(c) for c in CAUSES]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def delay_category(total: Column) -> Column:
    """Band of a cause total: A [0,6), B [6,11), C [11,16), D [16,21), else E (negatives too)."""
    return (
        F.when((total >= 0) & (total < 6), "A")
        .when((total >= 6) & (total < 11), "B")
        .when((total >= 11) & (total < 16), "C")
        .when((total >= 16) & (total < 21), "D")
        .otherwise("E")
    )


def delay_status(total: Column, threshold: float = 15.0) -> Column:
    """``Delayed`` when strictly above the threshold, otherwise ``Not Delayed``."""
    return F.when(total > threshold, "Delayed").otherwise("Not Delayed")


def delay_label(arrival_delay: Column, threshold: float = 15.0) -> Column:
    """1 when the arrival delay is strictly above the threshold, else 0."""
    return F.when(arrival_delay > threshold, 1).otherwise(0).cast("int")


def composite_key(components: Sequence[str | Column], separator: str) -> Column:
    """Join columns left to right, skipping nulls at each step.

    The fold joins the first two with ``concat_ws`` and then joins the running
    text with each further column, so ``(null, null, C)`` gives the separator
    followed by ``C`` while two nulls give an empty string.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in components]
    cols = [c.cast("string") for c in cols]
    if not cols:
        raise ValueError("a composite key needs at least one component")
    key = F.concat_ws(separator, *cols[:2])
    for c in cols[2:]:
        key = F.concat_ws(separator, key, c)
    return key
