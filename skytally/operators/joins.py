"""Join helpers: broadcast a dimension only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task. A few narrow
# columns per row keep this well under the executor memory a broadcast needs.
DEFAULT_BROADCAST_ROWS = 2_000_000


def sized_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast if it has at most ``max_rows`` rows.

    The count is one small scan of the dimension. Beyond the limit the frame
    is returned as is and the join is left to a shuffle (sort-merge) join,
    where adaptive execution can still split skewed keys.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least as many partitions as the cluster has cores.

    A small input read from one file arrives as a single partition, which
    leaves CPU-heavy per-row work (parsing, key expansion) to one task. Such
    an input is redistributed round-robin; an input that already has enough
    partitions, as any large scan does, is left alone and costs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
