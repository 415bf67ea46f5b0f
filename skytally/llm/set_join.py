"""Join all texts that share most of their four-word shingles, exactly.

The shingles of all texts are put in one order, rarest first. Two sets that
overlap enough share a shingle among the first few of each: their prefixes.
Texts with the same prefix and the same number of shingles form one group.
Groups whose prefixes meet are filtered as a whole, by size and by the place of
the shared shingle; only then are they expanded into their members, and those
compared in full.

A family of thousands of edited copies would still make millions of pairs, of
which few are needed to know that it belongs together. So every group first
meets the most central group that shares a shingle with it. After that, only
members that are not yet connected are paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.components import connected
from skytally.llm.rows import scratch, stored, whole_text
from skytally.llm.shingles import WordHashes, shingle_hashes

SHINGLE = 4
PERCENT = 85
#: Counters from which the order of shingles by frequency is read. Their number affects speed only.
COUNTERS = 1 << 18
#: 64-bit words of the parity sketch of sets up to 1,024 shingles. Larger sets have longer sketches.
SKETCH = 16
#: 64-bit words of the table that tells which texts are worth moving.
MARKS = 1 << 18


def _content(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each text and, at the end, one for each counter that the task used."""
    hashes, often = WordHashes(), np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        sizes, contents = [], []
        # The shingles of one text at a time, as those of a whole batch take more memory than its texts.
        for text in batch["text"]:
            shingles = shingle_hashes(text, hashes, SHINGLE)
            np.add.at(often, (shingles & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
            sizes.append(len(shingles))
            contents.append(_content(shingles))
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"].astype("Int64"),
                "text_hash": batch["text_hash"],
                "n_shingles": sizes,
                "content": contents,
                "counter": pd.array([None] * len(sizes), dtype="Int64"),
            }
        )
    used = np.flatnonzero(often)
    none = pd.array([None] * len(used), dtype="Int64")
    yield pd.DataFrame(
        {"doc_id": none, "text_hash": none, "n_shingles": often[used], "content": [None] * len(used), "counter": used}
    )


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each class of shingles, whether the set has an odd number of them.

    There are 1,024 classes, doubled until they are as many as the shingles. In
    fewer classes, the many differences of two long texts would cancel out.
    """
    classes = 64 * SKETCH
    while classes < len(shingles):
        classes *= 2
    # Numbered by the upper bits, as a hash's place in the order of shingles depends on its lower ones.
    odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % classes, minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _enough(overlap: Column) -> Column:
    """Whether sets of the sizes ``size_a`` and ``size_b`` are alike enough with this overlap."""
    return (100 + PERCENT) * overlap >= PERCENT * (F.col("size_a") + F.col("size_b"))


def _may_link() -> Column:
    """Whether the sizes and sketches (``bits_a``, ``bits_b``) of two sets leave room for enough overlap.

    Every class whose parity differs holds a shingle that only one set has.
    Sketches of sets that are close enough in size are equally long, or one is
    twice as long; its halves are then laid over each other, which gives the
    sketch in half as many classes.
    """
    a, b = F.col("bits_a"), F.col("bits_b")
    words = F.least(F.size(a), F.size(b))

    def differing(x: Column, y: Column) -> Column:
        return F.bit_count(x.bitwiseXOR(y))

    def folded(bits: Column) -> Column:
        halves = F.slice(bits, 1, words), F.slice(bits, words + 1, words)
        return F.when(F.size(bits) > words, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(bits)

    short = sum(differing(a[i], b[i]) for i in range(SKETCH))
    long = F.aggregate(F.zip_with(folded(a), folded(b), differing), F.lit(0), lambda total, n: total + n)
    differ = F.when(F.greatest(F.size(a), F.size(b)) == SKETCH, short).otherwise(long)
    return _enough(F.least("size_a", "size_b")) & _enough((F.col("size_a") + F.col("size_b") - differ) / 2)


def _members(documents: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Each distinct set as a ``node``, with its size, sketch, prefix and group."""
    counted = rows.where("counter is not null").groupBy("counter").agg(F.sum("n_shingles").alias("n")).toPandas()
    often = np.zeros(COUNTERS, dtype=np.int64)
    often[counted["counter"].to_numpy("int64")] = counted["n"].to_numpy("int64")

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            out = []
            for text in batch["text"]:
                shingles = shingle_hashes(text, hashes, SHINGLE)
                size = len(shingles)
                if size:
                    most = size - -(-PERCENT * size // 100) + 1
                    # Shingles come in the order of their hashes, which a stable sort keeps among equals.
                    order = np.argsort(often[shingles & np.uint64(COUNTERS - 1)], kind="stable")[:most]
                    prefix = shingles[order].view(np.int64)
                    group = np.uint64(xxhash.xxh3_64_intdigest(prefix.tobytes() + size.to_bytes(8, "little"))).view(np.int64)
                    out.append((_content(shingles), size, group, prefix, _sketch(shingles)))
            yield pd.DataFrame(out, columns=["content", "size", "group", "prefix", "bits"])

    found = documents.select("text").mapInPandas(
        prefixes, "content binary, size long, group long, prefix array<long>, bits array<long>"
    )
    named = rows.where("content is not null").groupBy("content").agg(F.min("row").alias("node"))
    return stored(found.dropDuplicates(["content"]).join(named, "content"), folder)


def _marked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose hash may be among those of ``wanted``, found without moving any text.

    Each wanted hash sets one bit of a table that is as small for any number of
    texts. A few others share a bit; the join that follows drops these.
    """

    def bit(hashed: str) -> Column:
        return F.shiftright(hashed, 18).bitwiseAND(F.lit(63)).cast("int")

    word = F.col("hash").bitwiseAND(F.lit(MARKS - 1)).alias("word")
    places = wanted.select(word, bit("hash").alias("bit")).distinct()
    marks = places.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    near = texts.join(F.broadcast(marks), F.col("text_hash").bitwiseAND(F.lit(MARKS - 1)) == F.col("word"))
    return near.where(F.getbit("marks", bit("text_hash")) == 1).select(texts.columns)


def _confirmed(pairs: DataFrame, documents: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Those ``pairs`` of nodes (``a``, ``b``) whose full sets overlap enough.

    Many nodes share one partner ``b``. Its text goes to those that are compared
    with it, and texts that are in no pair stay where they are.
    """
    names = rows.select(F.col("row").alias("node"), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    texts = documents.select("doc_id", "text_hash", "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, last, b = WordHashes(), None, None
        for batch in batches:
            enough = []
            for text, partner in zip(batch["text"], batch["partner"]):
                # Pairs come in the order of their partners.
                if partner != last:
                    last, b = partner, shingle_hashes(partner, hashes, SHINGLE)
                a = shingle_hashes(text, hashes, SHINGLE)
                both = len(np.intersect1d(a, b, assume_unique=True))
                enough.append((100 + PERCENT) * both >= PERCENT * (len(a) + len(b)))
            yield batch.loc[enough, ["a", "b"]]

    wanted = stored(names.join(pairs.select(F.col("b").alias("node")).distinct(), "node"), folder)
    partners = _marked(texts, wanted).join(wanted, same).select(F.col("node").alias("b"), F.col("text").alias("partner"))
    wanted = stored(names.join(pairs.withColumnRenamed("a", "node"), "node").withColumnRenamed("node", "a"), folder)
    met = _marked(texts, wanted).join(wanted, same).select("a", "b", "text").join(partners, "b").select("a", "b", "text", "partner")
    # A row that the table repeats is compared more than once.
    return stored(met.mapInPandas(compare, "a long, b long").distinct(), folder)


def _side(df: DataFrame, end: str) -> DataFrame:
    """The columns of ``df`` with ``end`` behind their names, for one side of a join with itself."""
    return df.select(*[F.col(name).alias(name + end) for name in df.columns])


def _postings(nodes: DataFrame, folder: str) -> DataFrame:
    """The place ``at`` of every prefix shingle in each group that has it, where two nodes or more share it."""
    several = nodes.groupBy("group").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("members")).where("members > 1")
    # Few groups have several members, so that the prefixes of all mostly stay where they are.
    groups = nodes.join(stored(several, folder), "group", "left").where("first is null or node = first")
    groups = groups.select("group", F.coalesce("members", F.lit(1)).alias("members"), "size", "prefix")
    shared = groups.select("members", F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.sum("members").alias("met"))
    shared = stored(shared.where("met > 1"), folder)
    posts = groups.select("group", F.col("size").cast("int").alias("size"), F.posexplode("prefix").alias("at", "shingle"))
    return stored(posts.join(shared, "shingle"), folder)


def _central_pairs(nodes: DataFrame, posts: DataFrame, folder: str) -> DataFrame:
    """Pair every node with the first of its group, and that one with the most central groups it meets.

    The most central group of a shingle is the one whose whole prefix is the most
    common: an original has no rare shingles of its own, its edited copies do.
    """
    weights = posts.groupBy("group").agg(F.sum("met").alias("weight"))
    central = posts.join(weights, "group").groupBy("shingle").agg(F.max(F.struct("weight", "group")).alias("most"))
    met = posts.join(central, "shingle").select(F.col("group").alias("group_a"), F.col("most.group").alias("group_b"))
    first = F.min(F.struct("node", "size", "bits")).alias("first")
    firsts = stored(nodes.groupBy("group").agg(first).select("group", "first.*"), folder)
    a, b = _side(firsts, "_a"), _side(firsts, "_b")
    between = met.where("group_a <> group_b").distinct().join(a, "group_a").join(b, "group_b")
    members = _side(nodes.select("group", "node", "size", "bits"), "_a")
    within = members.join(b, F.col("group_a") == F.col("group_b")).where("node_a <> node_b")
    pairs = between.select(within.columns).union(within).where(_may_link())
    return stored(pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), folder)


def _apart(nodes: DataFrame, posts: DataFrame, roots: DataFrame, folder: str) -> DataFrame:
    """All pairs of nodes of different components that can overlap enough.

    A group takes part once for each component that its members belong to.
    """
    rooted = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = stored(rooted.select("node", "group", "root", "size", "bits"), folder)
    parts = posts.join(rooted.select("group", "root").distinct(), "group")
    several = (F.min("root") < F.max("root")).alias("several")
    mixed = stored(parts.groupBy("shingle").agg(several).where("several").select("shingle"), folder)
    parts = stored(parts.join(mixed, "shingle").drop("met"), folder)
    left = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    fits = (F.col("shingle_a") == F.col("shingle_b")) & (F.col("root_a") < F.col("root_b")) & _enough(left)
    keys = ["group_a", "root_a"], ["group_b", "root_b"]
    met = _side(parts, "_a").join(_side(parts, "_b"), fits).select(*keys[0], *keys[1]).distinct()
    pairs = met.join(_side(rooted, "_a"), keys[0]).join(_side(rooted, "_b"), keys[1]).where(_may_link())
    return stored(pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), folder)


def join_similar(documents: DataFrame) -> DataFrame:
    """Classes of texts that share 85 % of their four-word shingles, directly or through others.

    Reads every row of ``documents`` (``doc_id``, ``text``), with A-Z as a-z. Two
    texts are linked if the overlap of their shingle sets is 85 % of their union
    or more. A text of fewer than four words is one shingle; one without words
    (or null) is linked with nothing. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links, for every row, repeated
    rows included; null ids come last. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", whole_text().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    with scratch(spark) as folder:
        read = texts.mapInPandas(_read, "doc_id long, text_hash long, n_shingles long, content binary, counter long")
        rows = stored(read.withColumn("row", F.monotonically_increasing_id()), folder)
        nodes = _members(texts, rows, folder)
        posts = _postings(nodes, folder)
        pairs = _central_pairs(nodes, posts, folder)
        links = _confirmed(pairs, texts, rows, folder)
        roots = connected(links, folder)
        pairs = _apart(nodes, posts, roots, folder)
        if not pairs.isEmpty():
            found = _confirmed(pairs, texts, rows, folder)
            roots = connected(found.union(roots.select("node", "root")), folder)
        rows = rows.where("counter is null")
        least = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")).alias("least")
        named = nodes.select("content", "node").join(roots, "node", "left")
        named = stored(named.select("content", F.coalesce("root", "node").alias("root")), folder)
        # Least ids first by content, then by component, so that a class of many rows is one entry in each task.
        own = stored(rows.where("content is not null").groupBy("content").agg(least), folder)
        first = stored(named.join(own, "content").groupBy("root").agg(F.min("least").alias("least")), folder)
        named = stored(named.join(first, "root").select("content", F.col("least.doc_id").alias("component")), folder)
        found = rows.join(named, "content", "left")
        component = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component"))
        return stored(found.select("doc_id", "n_shingles", component.alias("component_id")))
