"""Align the tokens of two tokenizers over the same texts.

Both token sequences of a text cut the same bytes. Wherever a token of each
ends at the same byte, a group ends; tokens in one group are linked. To find
these places, the two sorted lists of ends are merged. Binary searches along
diagonals of the merge path divide that work into pieces of equal size, whatever
the lengths of the texts. Each piece is merged on its own; a group that is open
where a piece stops is stitched to the tokens that open the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.rows import stored, whole_text
from skytally.llm.tokens import byte_tokenizer, lengths, piece_tokenizer

#: Merge steps of a piece, links expanded at once, and characters of text encoded at once.
PIECE = 1 << 16
LINKS = 1 << 21
TEXT = 1 << 20


def merge_splits(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``size`` merge steps begin in two sorted lists, the end included.

    Equal values in ``a`` and ``b`` stay in one piece, which may so gain a step.
    """
    steps = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        first = a[middle] <= b[steps[open_] - middle - 1]
        low[open_[first]] = middle[first] + 1
        high[open_[~first]] = middle[~first]
    other = steps - low
    tied = np.flatnonzero((low > 0) & (other < len(b)))
    other[tied] += a[low[tied] - 1] == b[other[tied]]
    return low, other


def _closing(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each of ``ends`` is also one of ``others``."""
    if not len(others):
        return np.zeros(len(ends), dtype=bool)
    return others[np.minimum(np.searchsorted(others, ends), len(others) - 1)] == ends


def group_tokens(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from the ends of two token sequences over the same bytes."""
    groups_a, groups_b = np.empty(len(a), dtype=np.int64), np.empty(len(b), dtype=np.int64)
    at_a, at_b = merge_splits(a, b, size)
    before = 0
    for a0, a1, b0, b1 in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:]):
        ends_a, ends_b = a[a0:a1], b[b0:b1]
        for groups, closes in ((groups_a[a0:a1], _closing(ends_a, ends_b)), (groups_b[b0:b1], _closing(ends_b, ends_a))):
            np.cumsum(closes, out=groups)
            groups += before - closes
            closed = int(closes.sum())
        before += closed
    return groups_a, groups_b


def _tally(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of their times."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times, first) if len(first) else times


def linked_pairs(
    a: np.ndarray, b: np.ndarray, groups_a: np.ndarray, groups_b: np.ndarray, text_of: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of linked ids in each text, and how many links each has.

    A pair is ``a * 65536 + b``; ``text_of`` gives the text of each group. Equal
    ids of a group are counted before they are paired, so that a long group of
    few ids stays small.
    """
    keys_a, times_a = _tally(groups_a << 16 | a, np.ones(len(a), dtype=np.int64))
    keys_b, times_b = _tally(groups_b << 16 | b, np.ones(len(b), dtype=np.int64))
    start = np.searchsorted(keys_b >> 16, np.arange(len(text_of) + 1))
    of = keys_a >> 16
    width = start[of + 1] - start[of]
    total = np.cumsum(width)
    found, at = [], 0
    while at < len(keys_a):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + LINKS)))
        wide, group = width[at:to], of[at:to]
        partner = np.arange(wide.sum()) - np.repeat(np.cumsum(wide) - wide - start[group], wide)
        pair = np.repeat((text_of[group] << 32) | ((keys_a[at:to] & 0xFFFF) << 16), wide) | (keys_b[partner] & 0xFFFF)
        found.append(_tally(pair, np.repeat(times_a[at:to], wide) * times_b[partner]))
        at = to
    keys, times = _tally(*map(np.concatenate, zip(*found)))
    return keys >> 32, keys & 0xFFFFFFFF, times


class _Aligner:
    """Both tokenizers, and the texts of all ids with the sign that follows them."""

    def __init__(self, byte_file: str, piece_model: bytes):
        self.a, self.b = byte_tokenizer(byte_file, False), piece_tokenizer(piece_model)
        self.length_a, self.length_b = lengths(self.a.bytes), lengths(self.b.bytes)
        most = max(len(self.length_a), len(self.length_b))
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(most)]
        self.most = most

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of a text by both tokenizers; none if either does not give back its bytes."""
        if not text:
            return [], []
        whole, a, b = (" " + text).encode(), self.a.encode(" " + text), self.b.encode(text)
        same = b"".join(map(self.a.bytes.__getitem__, a)) == whole == b"".join(map(self.b.bytes.__getitem__, b))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str]) -> pd.DataFrame:
        """One row for each text, with its groups, its linked pairs and their number."""
        both = [self.tokens(text) for text in texts]
        counts_a, counts_b = (np.array([len(t[side]) for t in both], dtype=np.int64) for side in (0, 1))
        a, b = (np.array([i for t in both for i in t[side]], dtype=np.int64) for side in (0, 1))
        frame = pd.DataFrame({"n_a": counts_a, "n_b": counts_b, "n_groups": 0, "n_links": 0, "groups": ""})
        pairs = times = np.empty(0, dtype=np.int64)
        text = pairs
        if len(a):
            groups_a, groups_b = group_tokens(self.length_a[a].cumsum(), self.length_b[b].cumsum())
            wide_a, wide_b = np.bincount(groups_a), np.bincount(groups_b)
            text_of = np.repeat(np.arange(len(texts)), counts_a)[np.cumsum(wide_a) - 1]
            frame["n_groups"] = np.bincount(text_of, minlength=len(texts))
            text, pairs, times = linked_pairs(a, b, groups_a, groups_b, text_of)
            frame["n_links"] = np.bincount(text_of, wide_a * wide_b, minlength=len(texts)).astype(np.int64)
            # Each group writes its ids of both sides; the last one of a side has another sign behind it.
            before_a, before_b = np.cumsum(wide_a), np.cumsum(wide_b)
            written = np.empty(len(a) + len(b), dtype=np.int64)
            places_a = np.arange(len(a)) + (before_b - wide_b)[groups_a]
            places_b = np.arange(len(b)) + before_a[groups_b]
            written[places_a], written[places_b] = a, b
            written[before_a + before_b - wide_b - 1] += self.most
            written[before_a + before_b - 1] += 2 * self.most
            ends = np.cumsum(counts_a + counts_b)
            frame["groups"] = [
                "".join(map(self.written.__getitem__, written[start:end].tolist()))[:-1]
                for start, end in zip(ends - counts_a - counts_b, ends)
            ]
        cuts = np.searchsorted(text, np.arange(1, len(texts)))
        frame["pairs"], frame["times"] = np.split(pairs, cuts), np.split(times, cuts)
        return frame


def align_tokens(documents: DataFrame, byte_file: str, piece_model: bytes) -> DataFrame:
    """Align two tokenizers over every row of ``documents`` (``doc_id``, ``text``).

    ``byte_file`` is the JSON text of a byte-level BPE tokenizer (A), which reads
    a blank and the text; ``piece_model`` is a SentencePiece model (B), which adds
    that blank itself. Returns for each row ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links, ``groups`` (``a1,a2|b1;a3|b2``:
    the ids of A and B in each group), and the distinct linked ids as ``pairs``
    (``a * 65536 + b``) with the ``times`` each is linked. Texts that are null or
    empty, or that a tokenizer does not give back byte by byte, have no tokens.
    Repeated rows are aligned as often as they occur; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _Aligner(byte_file, piece_model)
        for batch in batches:
            part = (batch["text"].str.len().cumsum() // TEXT).to_numpy()
            for _, some in batch.groupby(part, sort=False):
                found = aligner.align(some["text"].tolist())
                found.insert(0, "doc_id", some["doc_id"].astype("Int64").to_numpy())
                yield found

    return documents.select("doc_id", whole_text().alias("text")).mapInPandas(
        run,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "pairs array<long>, times array<long>",
    )


def link_frequencies(aligned: DataFrame) -> DataFrame:
    """Compare the links of each row of ``align_tokens`` with the whole corpus.

    The count of a pair of ids is the number of rows that have it linked. Adds
    ``n_best``, the links whose count is the highest of their A id (ties
    included), and ``count_sum``, the counts summed over all links; both are 0 in
    rows without links. Only distinct pairs are counted and looked up, so that a
    pair that most rows share costs one entry for each row.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = stored(links.groupBy("pair").agg(F.count(F.lit(1)).alias("count")))
    side = F.shiftright("pair", 16).alias("a")
    most = counts.groupBy(side).agg(F.max("count").alias("most"))
    counts = stored(counts.select("*", side).join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best")))
    summed = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    joined = rows.drop("pairs", "times").join(summed, "row", "left").drop("row")
    return joined.fillna(0, ["n_best", "count_sum"])
