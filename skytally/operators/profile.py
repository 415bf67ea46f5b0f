"""Look at a table before using it: a repeatable preview and a profile of every column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the order of all columns, the same ones on every run."""
    return df.orderBy(*[F.col(f"`{c}`") for c in df.columns]).limit(n)


def _plain_decimal(value: Column) -> Column:
    """A double as text without an exponent, with one digit or more after the point."""
    text = value.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0*$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: gaps, distinct values, range and the most frequent value.

    Each value is counted next to the data first, so that only distinct values
    move and a column of one value costs no task of its own. Numbers compare by
    value, text by code points. Of equally frequent values the smallest is taken.
    """
    cells = []
    for position, field in enumerate(df.schema.fields, 1):
        value, number = F.col(f"`{field.name}`"), F.lit(None).cast("double")
        if isinstance(field.dataType, NumericType):
            value = value + F.lit(0).cast(field.dataType)  # -0.0 is 0.0
            number = value.cast("double")
        text = _plain_decimal(value) if isinstance(field.dataType, (DoubleType, FloatType)) else value.cast("string")
        blank = text.rlike("^ *$") if isinstance(field.dataType, StringType) else F.lit(False)
        cells.append(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(field.name).alias("column_name"),
                number.alias("number"),
                text.alias("text"),
                F.coalesce(blank, F.lit(False)).alias("blank"),
            )
        )
    keys = ["position", "column_name"]
    counted = df.select(F.inline(F.array(*cells))).groupBy(*keys, "number", "text", "blank").agg(F.count(F.lit(1)).alias("n"))
    there = F.col("text").isNotNull()
    value = F.when(there, F.struct("number", "text"))
    most = F.min(F.when(there, F.struct((-F.col("n")).alias("less"), "number", "text")))
    found = counted.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(there, 0).otherwise(F.col("n"))).alias("missing"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
        F.count("text").alias("distinct_values"),
        F.min(value)["text"].alias("smallest"),
        F.max(value)["text"].alias("largest"),
        most["text"].alias("most_frequent"),
        F.coalesce(-most["less"], F.lit(0)).cast("long").alias("most_frequent_rows"),
    )
    return found.orderBy("position")
