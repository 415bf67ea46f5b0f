"""Quality rules: text statistics and a likelihood ratio against trusted text.

Each document gets counts of words, symbols and repetition, and a score: the
mean over its words and word pairs of log(p / q), where p is the n-gram's share
in trusted text and q its share in the whole corpus. N-grams are hashed into a
fixed number of buckets, so both distributions are arrays of known size. Every
document is scored and compared with one fixed threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.rows import bound, stored, whole_text, words_of
from skytally.operators.joins import sized_broadcast

SYMBOLS = "#*$%&|<>"
WINDOW = 5
BUCKETS = 1 << 15
MIN_LOG_RATIO = -0.1


def _ngram_buckets(rows: DataFrame, buckets: int, *keep: str) -> DataFrame:
    """One row per word of ``words``: the bucket of the word and of the pair it begins.

    The last word begins no pair; its ``pair`` is null.
    """
    each = rows.select(*keep, "words", F.posexplode("words").alias("at", "word"))
    after = F.get("words", F.col("at") + 1)
    return each.select(
        *keep,
        F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int").alias("single"),
        F.when(after.isNotNull(), F.pmod(F.xxhash64("word", after), F.lit(buckets))).cast("int").alias("pair"),
    )


def _with_trust(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The ``text`` of every document and whether it is ``trusted``, 1 or 0.

    Ids are far smaller than texts, so up to two million of them go to the texts,
    which then stay where they are.
    """
    ids = sized_broadcast(stored(trusted_ids.select(F.col("doc_id").alias("trusted_id")).distinct()))
    marked = documents.select("doc_id", whole_text().alias("text")).join(ids, F.col("doc_id") == F.col("trusted_id"), "left")
    return marked.select("text", F.col("trusted_id").isNotNull().cast("long").alias("trusted"))


def log_ratios(documents: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """The smoothed log(p / q) of every bucket: ``buckets`` numbers, however large the corpus.

    q counts every document. p counts those whose ``doc_id`` is in
    ``trusted_ids``. Without trusted text all ratios are 0.
    """
    words = bound(_with_trust(documents, trusted_ids), "words", words_of(F.col("text")))
    grams = _ngram_buckets(words, buckets, "trusted").select(
        "trusted", F.explode(F.array("single", "pair")).alias("bucket")
    )
    counts = (
        grams.where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("raw"), F.sum("trusted").alias("good"))
    )
    known = {r["bucket"]: (r["raw"], r["good"]) for r in counts.toLocalIterator()}
    all_raw = sum(raw for raw, _ in known.values())
    all_good = sum(good for _, good in known.values())
    if not all_good:
        return [0.0] * buckets
    cells = (known.get(b, (0, 0)) for b in range(buckets))
    return [
        round(math.log((good + 1) / (all_good + buckets)) - math.log((raw + 1) / (all_raw + buckets)), 4)
        for raw, good in cells
    ]


def _windows(hashes: str) -> Column:
    """The hash of each run of WINDOW adjacent words."""
    last = F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))
    shifted = [F.slice(hashes, k + 1, last).alias(f"h{k}") for k in range(WINDOW)]
    return F.transform(F.arrays_zip(*shifted), lambda run: F.xxhash64(run))


def _covered_words(windows: str) -> Column:
    """How many words lie in windows that occur twice or more.

    Windows are sorted with their positions, so that equal ones are neighbours.
    """
    order = F.array(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))

    def repeated(s: Column) -> Column:
        return F.filter(
            s,
            lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"]),
        )

    starts = F.sort_array(F.transform(F.transform(order, repeated)[0], lambda x: x["i"]))
    total = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, s: F.struct(
            (s + WINDOW).alias("end"), (a["n"] + s + WINDOW - F.greatest(s, a["end"])).alias("n")
        ),
    )
    return total["n"].cast("long")


def score_documents(
    documents: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = BUCKETS,
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Statistics, score and verdict of every row of ``documents`` (``doc_id``, ``text``).

    Other columns are ignored. A null text counts as empty; a text of no words
    scores 0 and fails the base rules. Repeated rows are scored alike. An empty
    table gives an empty result. ``kept`` needs 10 words or more, at most a
    fifth of the words in repeated windows, and a score of ``min_log_ratio``.
    """
    numbers = ",".join(map(str, log_ratios(documents, trusted_ids, buckets)))
    ratios = F.split(F.lit(numbers), ",").cast("array<double>")
    rows = bound(documents.select("doc_id", whole_text().alias("text")), "words", words_of(F.col("text")))
    rows = bound(rows, "hashes", F.transform("words", lambda w: F.xxhash64(w)))
    rows = bound(rows, "windows", _windows("hashes"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = [F.octet_length("text") - F.octet_length(F.replace("text", F.lit(c), F.lit(""))) for c in SYMBOLS]
    counted = rows.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        sum(symbols, F.lit(0)).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
        .cast("long")
        .alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered_words("windows"))
        .otherwise(F.lit(0).cast("long"))
        .alias("n_repeat_words"),
        F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit(None).cast("string"))).alias("words"),
    )
    facts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ratio = F.coalesce(F.get(ratios, F.col("single")), F.lit(0.0)) + F.coalesce(
        F.get(ratios, F.col("pair")), F.lit(0.0)
    )
    scored = (
        _ngram_buckets(counted, buckets, "row", *facts)
        .groupBy("row")
        .agg(*[F.first(c).alias(c) for c in facts], F.sum(ratio).alias("total"))
    )
    grams = F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.select(
        *facts,
        failed.alias("base_failed"),
        (~failed & (F.col("total") / grams >= min_log_ratio)).alias("kept"),
        F.when(F.col("n_words") > 0, F.col("total") / grams).otherwise(0.0).alias("log_ratio"),
    )


def labelled_good(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good."""
    return labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
