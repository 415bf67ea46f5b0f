"""Dense sequential ids in a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here rows are range-partitioned on the order (Spark samples the keys to
balance the ranges, so a busy key range is split over tasks), sorted inside
each partition and tagged with their position; per-partition row counts,
one small row per (partition, group), are turned into running offsets and
broadcast back. The offsets table is bounded by partitions plus groups.

The tagged rows are stored below the session's checkpoint folder before
they are counted, so the counts and the numbered rows come from one
computation even if a task is retried or the input is not repeatable. These
files go when the application ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.session import scratch_folder

_POS_BITS = 33


def with_dense_ids(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str,
    group_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows 1..N in ``order`` (restarting per group).

    The order should be total up to identical rows; identical rows get
    consecutive ids. Ids are repeatable: range bounds come from a seeded
    sample and each partition is fully sorted before numbering.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(g) for g in group_cols]
    keys = [*groups, *order]
    # The range bounds are sampled in one job and the rows moved in another;
    # keeping the input cached between them computes it once.
    source = df.persist()
    tagged = (
        source.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POS_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
    )
    path = scratch_folder(df.sparkSession, "numbered")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    source.unpersist()
    sizes = tagged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", *group_cols, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    joined = tagged.join(F.broadcast(offsets), ["_part", *group_cols])
    return joined.withColumn(
        id_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    ).drop("_mid", "_part", "_pos", "_first", "_offset")
