"""Compress vectors to one byte for each of four parts, with codebooks learned from all of them.

Each part of a vector is coded as the nearest entry of that part's codebook.
Codebooks and codes are improved in turn, in whole numbers, so that the result
does not depend on how rows are spread. Most codes do not change from one round
to the next. To see this without comparing a part with every entry, each part
keeps lower bounds on its distance to groups of entries, and the round in which
each bound was measured. The codebooks of all rounds are kept as well: a bound
of an earlier round still holds if it is reduced by the farthest that an entry
of the group has come since then. That is the length of its whole way as the
crow flies, which is at most the sum of the steps it took.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.rows import scratch, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Entries that share a lower bound.
GROUP = 16
#: Whole numbers beyond this size are read as this size, so that sums of squares stay exact.
LARGEST = 1 << 20
_STATE = "vec_id long, label string, whole array<int>, codes binary, bounds binary, stamps binary"


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Usable vectors, each component as ``floor(1024 * x)``; those with a null or non-finite one are left out."""
    x = F.col("embedding")
    usable = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.floor(F.greatest(F.least(v.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))))
    return embeddings.where(usable).select(
        "vec_id", F.col("label").cast("string").alias("label"), scaled.cast("array<int>").alias("whole")
    )


def _cut(whole: pd.Series) -> np.ndarray:
    """The parts of vectors of one length, as rows x parts x components."""
    vectors = np.stack(whole.to_list()).astype(np.float64)
    return vectors.reshape(len(vectors), PARTS, -1)


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between parts and entries; exact, since all numbers are whole and below 2 ** 53."""
    return (parts**2).sum(axis=1)[:, None] - 2 * parts @ entries.T + (entries**2).sum(axis=1)


def nearest(
    parts: np.ndarray, history: list[np.ndarray], codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray
) -> int:
    """Update the codes of one part position to the nearest entry of the latest codebook.

    ``bounds`` holds for each part and group of entries a distance that no entry
    of the group but the coded one undercut in the round of ``stamps``. Groups
    whose bound no longer rules them out are measured again, exactly; of equally
    near entries the first is taken. Returns how many groups were measured.
    """
    now, latest = len(history) - 1, history[-1]
    own = ((parts - latest[codes]) ** 2).sum(axis=1)
    best, best_code, measured = own.copy(), codes.astype(np.int64), 0
    others = np.full(len(parts), np.inf)
    moved = np.stack([np.sqrt(((latest - old) ** 2).sum(axis=1)) for old in history])
    for g, start in enumerate(range(0, len(latest), GROUP)):
        left = bounds[:, g] - moved[:, start : start + GROUP].max(axis=1)[stamps[:, g]]
        # The margin covers the rounding of square roots; a group that is as near as the coded entry is measured.
        again = np.flatnonzero(left <= np.sqrt(own) * (1 + 1e-6) + 1e-3)
        measured += len(again)
        if not len(again):
            continue
        far = _squared(parts[again], latest[start : start + GROUP])
        nearest_here = far.argmin(axis=1)
        found = far[np.arange(len(again)), nearest_here]
        code = nearest_here + start
        better = (found < best[again]) | ((found == best[again]) & (code < best_code[again]))
        best[again[better]], best_code[again[better]] = found[better], code[better]
        coded = codes[again].astype(np.int64) - start
        inside = np.flatnonzero((coded >= 0) & (coded < far.shape[1]))
        far[inside, coded[inside]] = np.inf
        bounds[again, g] = np.sqrt(far.min(axis=1)) * (1 - 1e-6)
        stamps[again, g] = now
        far[better, nearest_here[better]] = np.inf
        others[again[better]] = far[better].min(axis=1)
    # Where the code changes, the new entry leaves the others of its group, and the old one joins those of its own.
    changed = np.flatnonzero(best_code != codes)
    bounds[changed, best_code[changed] // GROUP] = np.sqrt(others[changed]) * (1 - 1e-6)
    group = codes[changed].astype(np.int64) // GROUP
    reduced = np.empty(len(changed))
    for g in np.unique(group):
        here = group == g
        rows = changed[here]
        reduced[here] = bounds[rows, g] - moved[:, g * GROUP : (g + 1) * GROUP].max(axis=1)[stamps[rows, g]]
    bounds[changed, group] = np.minimum(reduced, np.sqrt(own[changed]) * (1 - 1e-6))
    stamps[changed, group] = now
    codes[:] = best_code
    return measured


def _assign(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Code all vectors by the latest of the codebooks in ``history`` (parts x entries x components)."""
    groups = -(-history[0].shape[1] // GROUP)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            parts = _cut(batch["whole"])
            codes = np.frombuffer(b"".join(batch["codes"]), dtype=np.uint8).reshape(n, PARTS).copy()
            bounds = np.frombuffer(b"".join(batch["bounds"]), dtype=np.float32).reshape(n, PARTS, groups).copy()
            stamps = np.frombuffer(b"".join(batch["stamps"]), dtype=np.uint8).reshape(n, PARTS, groups).copy()
            for p in range(PARTS):
                nearest(parts[:, p], [books[p] for books in history], codes[:, p], bounds[:, p], stamps[:, p])
            batch["codes"] = [row.tobytes() for row in codes]
            batch["bounds"] = [row.tobytes() for row in bounds]
            batch["stamps"] = [row.tobytes() for row in stamps]
            yield batch

    return state.mapInPandas(run, _STATE)


def _averages(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; an entry without parts stays."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(books.shape[:2], dtype=np.int64)
        total = np.zeros(books.shape, dtype=np.int64)
        for batch in batches:
            if len(batch):
                parts = _cut(batch["whole"]).astype(np.int64)
                codes = np.frombuffer(b"".join(batch["codes"]), dtype=np.uint8).reshape(-1, PARTS)
                for p in range(PARTS):
                    count[p] += np.bincount(codes[:, p], minlength=books.shape[1])
                    np.add.at(total[p], codes[:, p], parts[:, p])
        part, entry = np.nonzero(count)
        yield pd.DataFrame({"part": part, "entry": entry, "n": count[part, entry], "total": list(total[part, entry])})

    sums = state.select("whole", "codes").mapInPandas(add, "part int, entry int, n long, total array<long>")
    each = [F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(books.shape[2])]
    found = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *each).toPandas().to_numpy(dtype=np.int64)
    new = books.copy()
    new[found[:, 0], found[:, 1]] = found[:, 3:] // found[:, 2:3]
    return new


def encode_vectors(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from ``embeddings`` (``vec_id``, ``embedding``, ``label``) and code every vector.

    All vectors have one length, a multiple of four. Rows whose vector is null,
    is empty or has a null or non-finite component are left out; components beyond 1,024 are
    read as 1,024. Codebooks start from the vectors of the 256 smallest ids (of
    all, if there are fewer; equal ids in the order of their vectors) and are
    improved in four rounds. Returns ``vec_id``, ``label``, ``code`` (four bytes
    in hex) and ``error`` (squared distance to the coded vector, in units of
    1 / 1,024) for each row, and the codebooks as parts x entries x components.
    An empty table gives no rows and no entries. Repeated rows count as often as
    they occur; other columns are ignored.
    """
    spark = embeddings.sparkSession
    with scratch(spark) as folder, ExitStack() as kept:
        vectors = stored(whole_vectors(embeddings), folder)
        first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(ENTRIES).select("whole").toPandas()
        if first.empty:
            none = vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
            return stored(none), np.empty((PARTS, 0, 0))
        history = [_cut(first["whole"]).transpose(1, 0, 2)]
        cells = PARTS * -(-len(first) // GROUP)
        # Bounds of zero rule nothing out, so the first round measures every group.
        start = {"codes": bytes(PARTS), "bounds": bytes(4 * cells), "stamps": bytes(cells)}
        state = vectors.select("*", *[F.lit(value).alias(name) for name, value in start.items()])
        for _ in range(ROUNDS):
            # Once a round is stored, the codes and bounds of the one before it are deleted.
            with kept.pop_all():
                state = stored(_assign(state, history), kept.enter_context(scratch(spark)))
            history.append(_averages(state, history[-1]))
        books = history[-1]

        def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    codes = np.frombuffer(b"".join(batch["codes"]), dtype=np.uint8).reshape(-1, PARTS)
                    coded = books[np.arange(PARTS), codes]
                    error = ((_cut(batch["whole"]) - coded) ** 2).sum(axis=(1, 2)).astype(np.int64)
                    yield pd.DataFrame(
                        {
                            "vec_id": batch["vec_id"].astype("Int64"),
                            "label": batch["label"],
                            "code": [row.tobytes().hex() for row in codes],
                            "error": error,
                        }
                    )

        coded = _assign(state, history).mapInPandas(finish, "vec_id long, label string, code string, error long")
        return stored(coded), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
