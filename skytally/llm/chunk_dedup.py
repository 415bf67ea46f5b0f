"""Remove passages that repeat across a corpus, by content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk ends at a blank where
the hash is small. Since the hash knows only the last 32 bytes, the same passage
falls into the same chunks wherever it stands, whatever was inserted before it.
Chunks are compared by digest over the whole corpus; each stays where it occurs
first. Repeated chunks that follow each other in one other text as well are an
anchor, which is extended on both sides as far as the two texts agree. Only
passages of 50 words or more count, so that common phrases are left alone, also
where several from different texts stand side by side.
"""

from __future__ import annotations

import os.path
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.rows import scratch, stored, whole_text

_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A chunk ends at about one blank in three, and after 24 bytes at least.
_AT_BLANK = np.uint32((1 << 32) // 3)
LEAST_CHUNK = 24
#: Where no blank ends a chunk for this many bytes, about one character in 256 may.
_LONG = 2048
_ANYWHERE = np.uint32((1 << 32) // 256)
#: Words that a repeated passage needs to be removed. In scripts without blanks, each character is one.
LEAST_WORDS = 50
_WORD = re.compile(rb"[\xe3-\xed][\x80-\xbf]{2}|[^\s\xe3-\xed]+")
#: Bytes on each side of a chunk in which its passage may go on.
AROUND = 400


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a text end, in bytes; the last end is its length."""
    byte = np.frombuffer(data, dtype=np.uint8)
    rolled = _GEAR[byte]
    for step in (1, 2, 4, 8, 16):  # doubles the bytes that each hash covers, up to 32
        rolled[step:] += rolled[:-step] << np.uint32(step)
    ends = np.flatnonzero(_BLANK[byte] & (rolled < _AT_BLANK)) + 1
    gaps = np.diff(ends, prepend=0, append=len(data))
    if len(data) and gaps.max() > _LONG:
        starts_next = np.append(byte[1:] & 0xC0 != 0x80, True)
        more = np.flatnonzero(starts_next & (rolled < _ANYWHERE)) + 1
        ends = np.union1d(ends, more[gaps[np.searchsorted(ends, more)] > _LONG])
    chosen, last = [], 0
    for end in ends.tolist():
        if end - last >= LEAST_CHUNK:
            chosen.append(end)
            last = end
    if last < len(data):
        chosen.append(len(data))
    return chosen


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, hashes, at, digests = [], [], [], []
        for doc_id, text_hash, text in zip(batch["doc_id"].astype("Int64"), batch["text_hash"], batch["text"]):
            data, last = text.encode("utf-8", "replace"), 0
            ends = chunk_ends(data)
            for end in ends:
                digests.append(xxhash.xxh3_64_intdigest(data[last:end].strip()))
                last = end
            at.extend(range(len(ends)))
            ids.extend([doc_id] * len(ends))
            hashes.extend([text_hash] * len(ends))
        yield pd.DataFrame(
            {
                "id": pd.array(ids, dtype="Int64"),
                "th": np.array(hashes, dtype="int64"),
                "at": np.array(at, dtype="int32"),
                "digest": np.array(digests, dtype="uint64").view("int64"),
            }
        )


def _sides(data: bytes, start: int, end: int) -> tuple[bytes, bytes]:
    """What stands before a chunk, read backwards, and after it; a line feed marks the end of the text."""
    before, after = data[max(start - AROUND, 0) : start][::-1], data[end : end + AROUND]
    return before + b"\n" * (start < AROUND), after + b"\n" * (end + AROUND > len(data))


def _agreed(ours: bytes, theirs: bytes, back: int) -> int:
    """How many bytes of whole words two sides have in common; ``back`` is 1 for those read backwards."""

    def edge(side: bytes, n: int) -> bool:
        return _BLANK[side[n - 1]] or (n < len(side) and (_BLANK[side[n]] or 0xE3 <= side[n - back] <= 0xED))

    n = len(os.path.commonprefix([ours, theirs]))
    while n and not (edge(ours, n) and edge(theirs, n)):
        n -= 1
    return n


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, places, needs, keys in zip(*[batch[c] for c in ("text", "places", "needs", "keys")]):
            data = text.encode("utf-8", "replace")
            ends = [0, *chunk_ends(data)]
            for at, need, key in zip(places, needs, keys):
                before, after = _sides(data, ends[at], ends[at + 1])
                out.append((key, before if need & 4 else b"", after if need & 2 else b""))
        yield pd.DataFrame(out, columns=["other", "before", "after"])


def _without_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop the repeated passages.

    ``marks`` name the first and last chunk of each anchor: 8 x place, + 4 if one
    begins there, + 2 if one ends there, + 1 if it stays here. ``before`` and
    ``after`` are what surrounds the other copy of that chunk.
    """
    for batch in batches:
        out = []
        for text, marks, before, after in zip(*[batch[c] for c in ("text", "marks", "before", "after")]):
            data = text.encode("utf-8", "replace")
            if marks is None or not len(marks):
                out.append((text, 0, 0, ""))
                continue
            ends = [0, *chunk_ends(data)]
            shared, gone = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
            for k in np.argsort(marks):
                mark = int(marks[k])
                start, end = ends[mark // 8], ends[mark // 8 + 1]
                ours = _sides(data, start, end)
                if mark & 4:
                    low = max(start - _agreed(ours[0], before[k], 1), 0)
                    while low < start and _BLANK[data[low]]:  # stays between the words around the passage
                        low += 1
                if mark & 6 == 4:
                    begun = low
                if mark & 2:
                    low = low if mark & 4 else begun
                    high = min(end + _agreed(ours[1], after[k], 0), len(data))
                    if len(_WORD.findall(data[low:high])) >= LEAST_WORDS:
                        shared[low:high] = True
                        gone[low:high] |= not mark & 1
            edge = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            spans = list(zip(edge[::2], edge[1::2]))
            kept = b"".join(data[a:b] for a, b in zip([0, *edge[1::2]], [*edge[::2], len(data)]))
            shared = int(shared.sum())
            out.append((kept.decode("utf-8"), shared, len(data) - len(kept), ",".join(f"{a}:{b}" for a, b in spans)))
        frame = pd.DataFrame(out, columns=["text", "shared_bytes", "removed_bytes", "removed_spans"])
        frame.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
        yield frame.astype({"doc_id": "Int64"})


def _with_copies(chunks: DataFrame, folder: str) -> DataFrame:
    """Those ``chunks`` whose digest stands elsewhere too, each with one other ``copy``: the first, or for that the last."""
    place = F.struct(F.col("id").isNull().alias("none"), "id", "th", "at")
    ends = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    stays = place == F.col("first")
    copy = F.when(stays, F.col("last")).otherwise(F.col("first")).dropFields("none")
    copied = chunks.join(stored(ends, folder), "digest").select(
        "id", "th", "at", "digest", stays.cast("int").alias("stays"), copy.alias("copy")
    )
    return copied.dropDuplicates(["id", "th", "at"])


def _anchors(texts: DataFrame, folder: str) -> DataFrame:
    """The first and last chunk of each run that stands in one other text in the same order, as ``mark``.

    Most chunks stand once. Their bare digests tell so before any place is moved.
    Where two runs from different texts touch, the two chunks at their border are
    looked up together, since a third text may hold both runs.
    """
    chunks = stored(texts.mapInPandas(_chunks, "id long, th long, at int, digest long"), folder)
    often = chunks.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    copied = _with_copies(stored(chunks.join(stored(often, folder), "digest"), folder), folder)
    row = Window.partitionBy("id", "th").orderBy("at")
    # Along a run these stay the same: the other text, and how far the two places are apart.
    run = F.xxhash64("stays", "copy.id", "copy.th", F.col("at") - F.col("copy.at"))
    copied = copied.withColumn("run", run)
    follows = F.coalesce(F.lag("at").over(row) == F.col("at") - 1, F.lit(False))
    leads = F.coalesce(F.lead("at").over(row) == F.col("at") + 1, F.lit(False))
    goes_on, comes_on = follows & (F.lag("run").over(row) == F.col("run")), leads & (F.lead("run").over(row) == F.col("run"))
    ends = stored(
        copied.select(
            "id",
            "th",
            "at",
            "copy",
            (8 * F.col("at").cast("long") + F.when(goes_on, 0).otherwise(4) + F.when(comes_on, 0).otherwise(2) + F.col("stays")).alias("mark"),
            F.when(follows & ~goes_on, F.xxhash64(F.lag("digest").over(row), "digest")).alias("digest"),
        ).where(F.col("mark").bitwiseAND(F.lit(6)) > 0),
        folder,
    )
    borders = _with_copies(ends.where("digest is not null").select("id", "th", "at", "digest"), folder)
    borders = borders.select("id", "th", "copy", (8 * F.col("at").cast("long") + 6 + F.col("stays")).alias("mark"))
    need = F.col("mark").bitwiseAND(F.lit(6))  # what surrounds the copy, at the ends of the run only
    found = ends.select("id", "th", "copy", "mark").union(borders).withColumn("need", need)
    return found.withColumn("other", F.xxhash64("copy", "need"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut passages that stand elsewhere from every row of ``documents`` (``doc_id``, ``text``).

    The copy with the smallest id (null last), and there the first, stays.
    Returns ``doc_id``, the ``text`` that is left, ``shared_bytes`` (bytes in
    passages that also stand elsewhere, removed or not), ``removed_bytes`` and
    ``removed_spans`` (start:end in bytes of the UTF-8 text). A null text counts
    as empty. Rows repeated in full count as one and get the same result. Other
    columns are ignored.
    """
    texts = documents.select("doc_id", whole_text().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("th"))
    with scratch(documents.sparkSession) as folder:
        with scratch(documents.sparkSession) as early:  # chunks go before texts move
            anchors = stored(_anchors(texts, early), folder)
        wanted = anchors.select("copy.*", "need", "other").distinct()
        wanted = wanted.groupBy("id", "th").agg(
            F.collect_list("at").alias("places"), F.collect_list("need").alias("needs"), F.collect_list("other").alias("keys")
        )
        sides = stored(
            texts.join(stored(wanted, folder), same)
            .select("text", "places", "needs", "keys")
            .mapInPandas(_surroundings, "other long, before binary, after binary")
            .dropDuplicates(["other"]),
            folder,
        )
        marks = stored(
            anchors.select("id", "th", "mark", "other")
            .join(sides, "other")
            .groupBy("id", "th")
            .agg(*[F.collect_list(c).alias(name) for c, name in (("mark", "marks"), ("before", "before"), ("after", "after"))])
        )
    return (
        texts.join(marks, same, "left")
        .select("doc_id", "text", "marks", "before", "after")
        .mapInPandas(
            _without_repeats,
            "doc_id long, text string, shared_bytes long, removed_bytes long, removed_spans string",
        )
    )
