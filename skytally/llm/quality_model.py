"""Quality classifier: random-indexing word vectors and a small numpy network.

A word's vector is the sum of the random index vectors of the words around it,
so words used alike get like vectors without any matrix factorisation. Words
are hashed into a fixed number of rows. A document is the mean and the spread
of its words' vectors; a network of two layers turns that into a logit, and a
temperature, fitted on labelled rows that the network has not seen, turns the
logit into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.rows import stored, whole_text

#: Labelled rows the model learns from, at most; more of them no longer change it much.
MAX_LABELLED = 10_000
#: Tasks that gather word vectors from those rows; each passes on 4 MB.
FIT_TASKS = 8
ROWS = 1 << 14
SIZE = 64
POOLED = 2 * SIZE + 3
REACH = 2
HIDDEN = 32
_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


class _Rows(dict):
    """The row of each word, worked out once per word and bounded in number."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        row = self[word] = zlib.crc32(word.encode("utf-8", "replace")) % ROWS
        return row


def _index_vectors() -> np.ndarray:
    """A sparse random vector of -1, 0 and 1 for each row."""
    draw = np.random.default_rng(7).integers(0, 10, (ROWS, SIZE))
    return (draw == 0).astype(np.int64) - (draw == 1)


def _word_rows(text: str, rows: _Rows) -> np.ndarray:
    words = _TOKEN.findall(text)
    return np.fromiter(map(rows.__getitem__, words), dtype=np.int64, count=len(words))


def _context_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row: the summed index vectors around each word, over the texts of a task."""
    sums, index, rows = np.zeros((ROWS, SIZE), dtype=np.int64), _index_vectors(), _Rows()
    for batch in batches:
        for text in batch["text"]:
            at = _word_rows(text, rows)
            for step in range(1, REACH + 1):
                pairs = np.concatenate([at[:-step] * ROWS + at[step:], at[step:] * ROWS + at[:-step]])
                if len(pairs):
                    pair, n = np.unique(pairs, return_counts=True)
                    word, first = np.unique(pair // ROWS, return_index=True)
                    sums[word] += np.add.reduceat(index[pair % ROWS] * n[:, None], first)
    yield pd.DataFrame({"sums": [sums.astype(np.int32).tobytes()]})


def _pooled(text: str, vectors: np.ndarray, rows: _Rows) -> np.ndarray:
    """What the network sees of a text: POOLED numbers, all 0 without words.

    These are the mean and the standard deviation of its words' vectors, and
    how much the words repeat: the shares of words equal to the one before or
    to the one two before, and the chance that two words drawn are equal.
    """
    words = _word_rows(text, rows)
    row, n = np.unique(words, return_counts=True)
    if not len(row):
        return np.zeros(POOLED)
    share, used = n / n.sum(), vectors[row]
    mean = share @ used
    again = [np.mean(words[k:] == words[:-k]) if len(words) > k else 0.0 for k in (1, 2)]
    return np.concatenate([mean, np.sqrt(np.maximum(share @ used**2 - mean**2, 0)), again, [share @ share]])


@dataclass
class QualityModel:
    """Everything a task needs to score texts, about 8 MB."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, texts: pd.Series, rows: _Rows) -> np.ndarray:
        pooled = np.array([_pooled(t, self.vectors, rows) for t in texts]).reshape(-1, POOLED)
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def _train(x: np.ndarray, y: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, ...]:
    """Fit the two layers by Adam on all rows at once, with a light weight penalty."""
    rng = np.random.default_rng(11)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, rounds + 1):
        hidden = np.tanh(x @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            layers[k] -= 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The word vectors of all tasks, summed."""
    total = np.zeros(ROWS * SIZE, dtype=np.int32)
    for batch in batches:
        for part in batch["sums"]:
            total += np.frombuffer(part, dtype=np.int32)
    yield pd.DataFrame({"sums": [total.tobytes()]})


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits that makes the labels likeliest."""
    sign = np.where(y == 1, -1.0, 1.0)
    tried = np.geomspace(0.25, 8, 61)
    return float(tried[np.argmin([np.logaddexp(0, sign * logits / t).mean() for t in tried])])


def _learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Train on the pooled texts of the labelled sample, which one task holds easily.

    Only the weights leave the task: mean and deviation of the inputs, then the layers.
    """
    none = pd.DataFrame({"doc_id": [], "quality": [], "pooled": []})
    got = pd.concat([none, *batches]).sort_values(["doc_id", "pooled"])
    layers = np.zeros((POOLED, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)
    centre, scale, temperature = np.zeros(POOLED), np.ones(POOLED), 1.0
    if len(got):
        x = np.frombuffer(b"".join(got["pooled"])).reshape(len(got), -1)
        y = (got["quality"].to_numpy() == 1).astype(float)
        centre, scale = x.mean(0), x.std(0) + 1e-6
        aside = np.array([zlib.crc32(b"calibrate %d" % i) % 5 == 0 for i in got["doc_id"].astype("int64")])
        if aside.all():
            aside[:] = False
        layers = _train((x[~aside] - centre) / scale, y[~aside])
        if aside.any():
            logits = QualityModel(np.empty(0), centre, scale, layers, 1.0).logits(x[aside])
            temperature = _temperature(logits, y[aside])
    weights = np.concatenate([w.ravel() for w in (centre, scale, *layers)])
    yield pd.DataFrame({"weights": [weights.tobytes()], "temperature": [temperature]})


def held_out():
    """True for the third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``quality``) and their texts.

    Rows are chosen by a hash of their id, leaving out those held out. An id
    with several labels counts as good only if all say so. Without labelled
    texts the model gives every document 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out())
    chosen = (
        known.groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_labelled)
    )
    texts = documents.select("doc_id", whole_text().alias("text"))
    sample = stored(
        texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        .select("doc_id", "text", "quality")
    )
    parts = sample.select("text").coalesce(FIT_TASKS).mapInPandas(_context_sums, "sums binary")
    total = parts.repartition(1).mapInPandas(_added, "sums binary").first()
    sums = np.frombuffer(total["sums"] if total else bytes(4 * ROWS * SIZE), dtype=np.int32).reshape(ROWS, SIZE)
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = _Rows()
        for b in batches:
            pooled = [_pooled(t, vectors, rows).tobytes() for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"], "pooled": pooled})

    pooled = sample.mapInPandas(pool, "doc_id long, quality int, pooled binary").repartition(1)
    found = pooled.mapInPandas(_learned, "weights binary, temperature double").first()
    learned = found or next(_learned(iter(()))).iloc[0]
    weights = np.frombuffer(learned["weights"])
    shapes = (POOLED,), (POOLED,), (POOLED, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    centre, scale, *layers = (w.reshape(shape) for w, shape in zip(np.split(weights, ends[:-1]), shapes))
    return QualityModel(vectors, centre, scale, tuple(layers), learned["temperature"])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` to every row: the probability that its text is good.

    All columns stay; one of the same name is replaced. A null text counts as
    empty, and an empty one gets the score of no words. Repeated rows score
    alike, and an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows = _Rows()
        for texts in batches:
            yield pd.Series(shared.value.probabilities(texts, rows))

    return documents.withColumn("quality_score", score(whole_text()))
