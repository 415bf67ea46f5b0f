"""Streaming jobs over a data folder, run until the input available now is consumed.

Each call keeps its checkpoint and output in a fresh folder below the
session's checkpoint root and returns the final result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import delays as D
from skytally.plans.airspace import COLORADO
from skytally.plans.prepare import DAY_END, DAY_START
from skytally.session import scratch_folder
from skytally.sources.tables import read_airports, read_report_targets


def _run_folder(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_folder(spark, name)
    return os.path.join(root, "checkpoint"), os.path.join(root, "output")
