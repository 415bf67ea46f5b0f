"""Pack documents into token sequences of one length, with little padding.

Texts become token ids and are cut into pieces no longer than a sequence.
Pieces are dealt at random into groups of bounded size, and each group is packed
on its own by first-fit decreasing: longest pieces first, each into the first
sequence with room. A tournament tree over the room left in each sequence finds
that one in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.rows import stored, whole_text
from skytally.llm.tokens import byte_tokenizer

SEQUENCE = 2048
END_OF_TEXT = 1
GROUP_PIECES = 20_000
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pieces(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Cut every row's ids, closed by END_OF_TEXT, into pieces of at most ``sequence``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_tokenizer(tokenizer, True)
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(encoding.encode(text), dtype="<u4").tobytes() + end
                for at in range(0, len(ids), 4 * sequence):
                    piece = ids[at : at + 4 * sequence]
                    out.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            frame = pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield frame.astype({"doc_id": "Int64"})

    return documents.select("doc_id", whole_text().alias("text")).mapInPandas(cut, _PIECES)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset there of each piece."""
    order = np.argsort(-lengths, kind="stable")
    full = int((lengths == capacity).sum())
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    bins[order[:full]] = np.arange(full)
    leaves = 1 << max(len(lengths) - full - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # room[1] is the most any bin has, the last half are the bins
    for piece in order[full:].tolist():
        need, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[piece], offsets[piece] = full + node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_documents(
    documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Place every token of every row of ``documents`` (``doc_id``, ``text``) in one sequence.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer; its special
    tokens are found in texts, as its library does. Returns one row per piece: its document and place there, its checksum, its sequence and
    the offset there. A null or empty text is one END_OF_TEXT. Repeated rows
    are packed as often as they occur. Other columns are ignored.
    """
    cut = stored(pieces(documents, tokenizer, sequence).withColumn("piece", F.monotonically_increasing_id()))
    groups = max(1, -(-cut.count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece", ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), sequence)
        group["sequence_id"], group["offset"] = (int(group["pack"].iloc[0]) << 32) + bins, offsets
        return group[["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]]

    dealt = cut.withColumn("pack", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    return dealt.groupBy("pack").applyInPandas(pack, _PIECES + ", sequence_id long, offset long")
