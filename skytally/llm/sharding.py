"""Range-partition a corpus into shards of nearly equal bytes.

Records are ordered by a hash of their text, so that a shard is a fair sample
and equal texts lie together. Keys are drawn with a chance in proportion to
their record's size; quantiles of the draw are the boundaries of many ranges of
like size. Ranges that turn out overfull, as where one text has countless
copies, are subdivided. Running sums inside each range and over the ranges then
give every record its exact place, and thereby its shard and slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.rows import stored, whole_text

SHARDS = 24
#: Text bytes in one range, at most about twice as many; and keys drawn for each range.
RANGE_BYTES = 256 << 20
DRAWS = 32
_RECORD_BYTES = 8


def _boundaries(records: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Keys that cut the records into ``ranges`` of about as many bytes each.

    A record is drawn with chance size x rate, and more than once if that
    exceeds 1, so the draw weighs records by size. Its length is about
    ``DRAWS`` keys for each range.
    """
    rate = DRAWS * ranges / max(total, 1)
    chance = F.pmod(F.xxhash64("key", "doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = records.select("key", F.floor(F.col("size") * rate + chance).cast("int").alias("times")).where("times > 0")
    sample = drawn.toPandas()
    keys = np.sort(np.repeat(sample["key"].to_numpy("int64"), sample["times"].to_numpy("int64")))
    if not len(keys):
        return keys
    return np.unique(keys[np.arange(1, ranges) * len(keys) // ranges])


def shard_documents(documents: DataFrame, shards: int = SHARDS, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Put every row of ``documents`` (``doc_id``, ``text``) into a shard of 0 to ``shards`` - 1.

    A record takes its text's UTF-8 bytes and 8 more; a null text has none.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the
    record's number in its shard. Shards differ by the size of a record or two.
    Rows repeated in full are placed one by one. Other columns are ignored.
    """
    text = whole_text()
    records = stored(
        documents.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64(text).alias("key"),
            (F.octet_length(text) + _RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
    )
    total = records.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = max(4 * shards, -(-total // range_bytes))
    edges = _boundaries(records, total, ranges)

    @F.pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(), side="right"))

    ranged = records.withColumn("range", range_of("key"))
    fill = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    # Parts of an overfull range are drawn by row, since its records may all be equal.
    parts = fill.select("range", F.ceil(F.col("bytes") * ranges / (2.0 * max(total, 1))).alias("parts"))
    placed = ranged.join(F.broadcast(parts), "range").withColumn(
        "part", F.pmod(F.xxhash64("row"), F.greatest("parts", F.lit(1)))
    )
    within = Window.partitionBy("range", "part").orderBy("key", "doc_id", "row")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first"))
    middle = F.col("first") + F.sum("size").over(upto) - F.col("size") / 2
    sharded = stored(
        placed.join(F.broadcast(starts), ["range", "part"])
        .withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.row_number().over(Window.partitionBy("range", "part", "shard").orderBy("key", "doc_id", "row")))
        .select("doc_id", "size", "text_crc32", "shard", "range", "part", "place")
    )
    counts = sharded.groupBy("shard", "range", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "shard", "range", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    return sharded.join(F.broadcast(offsets), ["shard", "range", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")
    )
