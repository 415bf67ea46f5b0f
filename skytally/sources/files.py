"""Reading flight exports and the airport table from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.schema import AIRPORT_COLUMNS
from skytally.sources.feed import typed_value


def read_export_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """The raw lines of all export files that match a path pattern, for ``annotate_lines``.

    Large files are read in blocks by many tasks, so lines have no plain number.
    ``line_number`` is a pair that orders the lines of a file: where their block
    starts and their place in the scan.
    """
    text = spark.read.option("lineSep", "\n").text(pattern)
    scanned = text.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
    return scanned.select("line_id", "file_name", F.struct("block", "line_id").alias("line_number"), "line")


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The airport table from CSV with a header; columns go by name, blank fields are null."""
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    present = [(name, kind) for name, kind in AIRPORT_COLUMNS if name in raw.columns]
    return raw.select(*[typed_value(F.nullif(F.trim(name), F.lit("")), kind).alias(name) for name, kind in present])
