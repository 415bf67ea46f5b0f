"""Near-duplicate groups by an LSH forest over five-word shingles.

Each text gets minhash values, arranged as several keys of eight values. Texts
whose keys begin alike form a region. In small regions every pair becomes a
candidate. In crowded ones, such as a group of thousands of copies, a text first
meets only the most central text of the region, which joins most of the group.
Whatever still lies apart in a crowded region is then compared by its rarest
shingles, which any two texts that are alike enough must share. Candidates are
confirmed on full shingle sets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.components import connected
from skytally.llm.rows import scratch, stored, whole_text

SHINGLE = 5
PERCENT = 75
TREES = 20
DEPTH = 8
#: Values that candidates share at least, and the most texts in a region that all meet each other.
SHARED = 4
CROWD = 12
#: Counters from which the order of shingles by frequency is read.
COUNTERS = 1 << 16
_GAPS = re.compile(r"[\x20\x09-\x0D]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_ODD = np.random.default_rng(3).integers(0, 1 << 63, (2, TREES * DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Hashes(dict):
    """64-bit hashes of words, bounded in number."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return found


def shingle_hashes(text: str, hashes: _Hashes) -> np.ndarray:
    """The distinct shingles of a text, as sorted 64-bit hashes; fewer than five words are one shingle."""
    words = [w for w in _GAPS.split(text.translate(_LOWER)) if w]
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    if not len(h):
        return h
    width = min(SHINGLE, len(h))
    run = np.full(len(h) - width + 1, len(h) if len(h) < SHINGLE else SHINGLE, dtype=np.uint64)
    for k in range(width):
        run = (run ^ h[k : len(h) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(29)
    return np.unique(run)


def _signature(shingles: np.ndarray) -> bytes:
    """TREES x DEPTH minhash values, big-endian, so that keys sort as bytes."""
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        mixed = (shingles[at : at + 4096, None] * _ODD[0] + _ODD[1]) >> np.uint64(32)
        least = np.minimum(least, mixed.min(axis=0))
    return least.astype(">u4").tobytes()


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _Hashes()
    for batch in batches:
        sets = [shingle_hashes(t, hashes) for t in batch["text"]]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"].astype("Int64"),
                "text_hash": batch["text_hash"],
                "n_shingles": [len(s) for s in sets],
                "content": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "signature": [_signature(s) if len(s) else None for s in sets],
            }
        )


def _regions(nodes: DataFrame, folder: str) -> DataFrame:
    """The regions of two nodes or more that each node lies in, at SHARED and at all DEPTH values of a key."""
    trees = nodes.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    depths = trees.withColumn("depth", F.explode(F.array(F.lit(SHARED), F.lit(DEPTH))))
    prefix = F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, 4 * depth)")
    keys = depths.select(F.xxhash64("tree", "depth", prefix).alias("region"), "depth", "node")
    sizes = stored(keys.groupBy("region").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), folder)
    return stored(keys.join(sizes, "region"), folder)


def _candidates(regions: DataFrame, folder: str) -> DataFrame:
    """Pairs of nodes that meet in a region, likeliest links with the highest ``shared``.

    The most central node of a crowded region is the one whose regions hold the
    most nodes: an original shares more with its copies than they do with each
    other.
    """
    small = regions.where(F.col("size") <= CROWD).groupBy("region", "depth").agg(F.collect_list("node").alias("all"))
    pairs = small.select("depth", "all", F.explode("all").alias("b")).select(
        F.explode(F.filter("all", lambda x: x > F.col("b"))).alias("a"), "b", "depth"
    )
    crowded = regions.where(F.col("size") > CROWD)
    weights = crowded.groupBy("node").agg(F.sum("size").alias("weight"))
    central = crowded.join(weights, "node").groupBy("region").agg(F.max(F.struct("weight", "node")).alias("most"))
    central = stored(central.select("region", F.col("most.node").alias("b")), folder)
    spokes = crowded.join(central, "region").where("node <> b").select(F.col("node").alias("a"), "b", "depth")
    return pairs.unionByName(spokes).groupBy("a", "b").agg(F.sum("depth").alias("shared"))


def _rare_shingles(apart: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """The rarest shingles of each node of ``apart`` (``node``, ``root``), with their places in its order.

    Two sets that overlap enough share one of these, whatever the order is, as
    long as it is the same for all; rare ones first leaves the fewest pairs.
    """
    known = stored(apart.join(sets, "node"), folder)
    counter = F.explode("shingles").alias("shingle")
    counted = known.select(counter).groupBy(F.col("shingle").bitwiseAND(F.lit(COUNTERS - 1)).alias("at")).count().toPandas()
    often = np.zeros(COUNTERS, dtype=np.int64)
    often[counted["at"].to_numpy("int64")] = counted["count"].to_numpy("int64")

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, root, shingles in zip(batch["node"], batch["root"], batch["shingles"]):
                size = len(shingles)
                most = size - -(-PERCENT * size // 100) + 1
                order = np.lexsort((shingles, often[shingles & (COUNTERS - 1)]))[:most]
                yield pd.DataFrame(
                    {"shingle": shingles[order], "node": node, "root": root, "size": size, "at": np.arange(most)}
                )

    return known.mapInPandas(rarest, "shingle long, node long, root long, size long, at long")


def _apart(regions: DataFrame, roots: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Candidates between the components that share a crowded region: all pairs that can overlap enough."""
    crowded = regions.where((F.col("size") > CROWD) & (F.col("depth") == SHARED)).select("region", "node")
    rooted = stored(crowded.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), folder)
    several = F.min("root") < F.max("root")
    mixed = stored(rooted.groupBy("region").agg(several.alias("mixed")).where("mixed").select("region"), folder)
    apart = rooted.join(mixed, "region").select("node", "root").distinct()
    rare = stored(_rare_shingles(apart, sets, folder), folder)
    met = stored(rare.groupBy("shingle").agg(several.alias("mixed")).where("mixed").select("shingle"), folder)
    rare = stored(rare.join(met, "shingle"), folder)
    a, b = (rare.select("shingle", *[F.col(c).alias(c + end) for c in ("node", "root", "size", "at")]) for end in "ab")
    # Of the smaller set, fewer shingles need to be looked up. What follows a shared shingle bounds the overlap.
    a = a.where((100 + PERCENT) * (F.col("sizea") - F.col("ata")) >= 2 * PERCENT * F.col("sizea"))
    left = F.least(F.col("sizea") - F.col("ata"), F.col("sizeb") - F.col("atb"))
    fits = (
        (F.col("roota") != F.col("rootb"))
        & (F.struct("sizea", "nodea") < F.struct("sizeb", "nodeb"))
        & ((100 + PERCENT) * left >= PERCENT * (F.col("sizea") + F.col("sizeb")))
    )
    pairs = a.join(b, (a["shingle"] == b["shingle"]) & fits)
    return pairs.select(F.col("nodea").alias("a"), F.col("nodeb").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs whose full sets overlap by PERCENT of their union or more."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    met = pairs.select("a", "b").join(a, "a").join(b, "b")
    both = F.size(F.array_intersect("sa", "sb"))
    enough = (100 + PERCENT) * both >= PERCENT * (F.size("sa") + F.size("sb"))
    return met.where(enough).select("a", "b")


def _links(candidates: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Roots of all nodes with links, after every candidate between two components was checked.

    Most candidates lie inside a group that few links already join. So each
    node's likeliest candidate is checked first, then its next eight, and last
    all that still lie between two components.
    """
    left, links, roots = candidates, None, None
    for most in (1, 8, None):
        order = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
        ranked = stored(left.withColumn("rank", F.row_number().over(order)), folder)
        chosen = ranked if most is None else ranked.where(F.col("rank") <= most)
        found = _confirmed(chosen, sets)
        links = stored(found if links is None else links.unionByName(found), folder)
        roots = connected(links, folder)
        if most is None:
            return roots
        ra = roots.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        rb = roots.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        apart = F.coalesce("ra", "a") != F.coalesce("rb", "b")
        rest = ranked.where(F.col("rank") > most).join(ra, "a", "left").join(rb, "b", "left").where(apart)
        left = rest.select("a", "b", "shared")


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Near-duplicate groups over every row of ``documents`` (``doc_id``, ``text``).

    A-Z are read as a-z. Two texts are linked if their sets of five-word
    shingles overlap by 75 % of their union; a text of fewer words is one
    shingle, and one without words (or null) is linked with nothing. Returns
    ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id
    reachable by links), ``kept`` (whether that is its own id) and ``stays``
    (true for one row of each group, also where ids repeat) for every row.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", whole_text().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    with scratch(spark) as folder:
        signed = texts.mapInPandas(
            _signed, "doc_id long, text_hash long, n_shingles long, content binary, signature binary"
        )
        rows = stored(signed.withColumn("row", F.monotonically_increasing_id()), folder)
        nodes = stored(
            rows.where("content is not null")
            .groupBy("content")
            .agg(
                F.min("row").alias("node"),
                F.min_by(F.struct("doc_id", "text_hash", "signature"), "row").alias("one"),
                F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("least"),
            )
            .select("content", "node", "least", "one.*"),
            folder,
        )
        regions = _regions(nodes, folder)
        candidates = stored(_candidates(regions, folder), folder)
        involved = candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = nodes.join(involved, "node").select("node", F.col("doc_id").alias("id"), F.col("text_hash").alias("th"))

        def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            hashes = _Hashes()
            for batch in batches:
                sets = [shingle_hashes(t, hashes).view("int64") for t in batch["text"]]
                yield pd.DataFrame({"node": batch["node"], "shingles": sets})

        chosen = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("th")))
        sets = stored(
            chosen.select("node", "text").mapInPandas(full_sets, "node long, shingles array<long>").dropDuplicates(["node"]),
            folder,
        )
        roots = _links(candidates, sets, folder)
        found = stored(_confirmed(_apart(regions, roots, sets, folder), sets), folder)
        if not found.isEmpty():
            roots = connected(found.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))), folder)
        rooted = nodes.select("content", "node", "least").join(roots, "node", "left")
        rooted = stored(rooted.select("content", "least", F.coalesce("root", "node").alias("root")), folder)
        # Read from a table of known size, the groups are broadcast if they are few; else both
        # sides of the join are plain shuffles, in which Spark can split a large group.
        least = stored(rooted.groupBy("root").agg(F.min("least").alias("first")), folder)
        named = rooted.join(least, "root").select("content", "first")
        alone = F.col("content").isNull()
        result = rows.join(named, "content", "left").select(
            "doc_id",
            "text_hash",
            "n_shingles",
            F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
            (alone | (F.col("row") == F.col("first.row"))).alias("stays"),
        )
        return stored(result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
