"""Exact deduplication against an index of all texts seen before.

The index holds each distinct digest of earlier deliveries once: a minimal
perfect hash leads a digest to its slot, and the slot keeps the full digest,
which is compared byte by byte, and a locator of the row that stays. A new
delivery is first reduced to distinct digests; members of the index are repeats
and may replace the row that stays, all others form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm import perfect_hash
from skytally.llm.rows import GAP, stored, whole_text

#: Distinct digests in one shard of the index, about 10 MB of memory.
SHARD_KEYS = 100_000
#: Of equal texts, the row that stays: longest original, then smallest id (null last), then first read.
_BEST = "struct(n_points, doc_id is not null, -doc_id, -row)"
_GROUPS = "digest binary, n_points long, doc_id long, row long, group_size long"
_INDEX = "shard int, levels array<binary>, digests binary, n_points binary, doc_ids binary, rows binary, sizes binary"
#: Stands for a null id inside the index.
_NO_ID = np.iinfo(np.int64).max


def digest_of(text: Column) -> Column:
    """SHA-256 of the text without white space."""
    return F.unhex(F.sha2(F.regexp_replace(text, GAP, ""), 256))


def _groups(rows: DataFrame) -> DataFrame:
    """One row per distinct digest: how many rows have it and which of them stays."""
    grouped = rows.groupBy("digest").agg(
        F.max_by(F.struct("n_points", "doc_id", "row"), F.expr(_BEST)).alias("best"),
        F.count(F.lit(1)).alias("group_size"),
    )
    return grouped.select("digest", "best.*", "group_size")


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """The index over ``history`` (``digest``, ``n_points``, ``doc_id``, ``row``), one row per shard."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = perfect_hash.words(group["digest"])
        levels = perfect_hash.build(keys)
        order = np.argsort(perfect_hash.slots(levels, keys))
        column = lambda name: group[name].fillna(_NO_ID).to_numpy("int64")[order].tobytes()
        packed = {
            "shard": group["shard"].iloc[0],
            "levels": [np.packbits(bits).tobytes() + len(bits).to_bytes(8, "little") for bits in levels],
            "digests": keys[order].tobytes(),
            "n_points": column("n_points"),
            "doc_ids": column("doc_id"),
            "rows": column("row"),
            "sizes": column("group_size"),
        }
        return pd.DataFrame([packed])

    groups = _groups(history).withColumn("doc_id", F.coalesce("doc_id", F.lit(int(_NO_ID))))
    return _sharded(groups, shards).groupBy("shard").applyInPandas(build, _INDEX)


def _look_up(new: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """All groups of one shard after the new ones have met the index."""
    names = ["n_points", "doc_id", "row", "group_size"]
    new = new[["digest", *names]]
    if index.empty:
        return new
    entry = index.iloc[0]
    levels = [
        np.unpackbits(np.frombuffer(x[:-8], "u1"), count=int.from_bytes(x[-8:], "little")).astype(bool)
        for x in entry["levels"]
    ]
    held = np.frombuffer(entry["digests"], dtype="<u8").reshape(-1, 4)
    raw = entry["digests"]
    old = pd.DataFrame(
        {name: np.frombuffer(entry[at], "int64") for name, at in zip(names, ("n_points", "doc_ids", "rows", "sizes"))}
    )
    old.insert(0, "digest", [raw[k : k + 32] for k in range(0, len(raw), 32)])
    if new.empty:
        return old
    keys = perfect_hash.words(new["digest"])
    at = perfect_hash.slots(levels, keys)
    member = (at >= 0) & (held[at] == keys).all(axis=1)
    mine, theirs = new[member].reset_index(drop=True), old.iloc[at[member]].reset_index()
    less = lambda name: mine[name] < theirs[name]
    same = lambda name: mine[name] == theirs[name]
    better = (mine["n_points"] > theirs["n_points"]) | same("n_points") & (
        less("doc_id") | same("doc_id") & less("row")
    )
    sizes = mine["group_size"] + theirs["group_size"]
    merged = theirs[["digest", *names]].where(~better, mine)
    merged["group_size"] = sizes
    merged.index = theirs["index"]
    old.loc[merged.index] = merged
    return pd.concat([old, new[~member]])


def merge_delivery(delivery: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Groups over the index and a new delivery together, one row per distinct digest."""
    fresh = _groups(delivery).withColumn("doc_id", F.coalesce("doc_id", F.lit(int(_NO_ID))))
    met = (
        _sharded(fresh, shards).groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(_look_up, _GROUPS)
    )
    return met.withColumn("doc_id", F.nullif("doc_id", F.lit(int(_NO_ID))))


def deduplicate(documents: DataFrame, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """Groups of equal texts over every row of ``documents`` (``doc_id``, ``text``).

    Texts are equal if they match without white space; null counts as empty.
    The row with the longest original text stays, then that with the smallest
    id; of rows repeated in full, one stays. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``digest`` and ``text_hash`` for every row; other
    columns are ignored, and an empty table gives an empty result.

    Half of the rows, by a hash of their id, serve as the earlier deliveries
    that the index is built from, and the other half as the new delivery.
    """
    text = whole_text()
    rows = stored(
        documents.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.length(text).cast("long").alias("n_points"),
            digest_of(text).alias("digest"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    shards = max(1, -(-rows.count() // shard_keys))
    earlier = F.xxhash64("doc_id", "row") < 0
    index = stored(build_index(rows.where(earlier), shards))
    groups = merge_delivery(rows.where(~earlier), index, shards)
    winners = groups.select(
        "digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), "group_size"
    )
    return rows.join(winners, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest", "text_hash"
    )
