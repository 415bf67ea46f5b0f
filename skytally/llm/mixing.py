"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed 64-bit hash, and a source takes those below its
threshold. The threshold follows from histograms: words summed by source and
hash bucket show in which bucket the budget is reached, and only documents of
that one boundary bucket are summed again, into finer buckets. A source whose
target exceeds its size is taken whole as often as it fits, and a threshold
holds for the rest; smaller budgets thus always take a subset of larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.rows import stored, whole_text, words_of

MAX_REPEATS = 3
#: Bits of the hash that each histogram resolves, and the number of histograms.
BITS = 12
LEVELS = 4


def mix_hash() -> Column:
    """48 bits that decide the order in which a source's documents are taken."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BITS * LEVELS)


def word_count(text: Column) -> Column:
    """Words in a text; null has none."""
    return F.size(words_of(text)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, in order of code points with null last, the weights of ``cycle`` in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(cycle)
    return sources.select("source", F.get(F.array(*map(F.lit, cycle)), turn).alias("weight"))


def targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    All sizes together are shared out by weight. No source gives more than
    ``max_repeats`` times its size; what it cannot give goes to the others by
    weight. Sources are few, so one task orders them by size for their weight:
    up to some place they are full, and all later ones get the same ``level``
    of words for each unit of weight.
    """
    named = weights.select(F.col("source").alias("of"), "weight")
    known = sizes.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", "weight", (max_repeats * F.col("source_size")).alias("most")
    )
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = known.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))
    return levels.select(
        "source",
        "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.max(fits).over(every)).alias("target"),
    )


def thresholds(sized: DataFrame, goals: DataFrame) -> DataFrame:
    """Add to each source of ``goals`` its number of whole ``passes`` and its ``threshold``.

    ``sized`` holds ``source``, ``size`` and ``hash``. Each level reads only the
    documents of the buckets that the level before left open. In the last one,
    a bucket is taken if that brings the sum closer to the target.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = goals.select(
        "*",
        passes.cast("int").alias("passes"),
        F.lit(0).cast("long").alias("prefix"),
        (F.col("target") - passes * F.col("source_size")).alias("left"),
    )
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        at = F.shiftrightunsigned("hash", shift)
        open_rows = sized.join(
            state.select(F.col("source").alias("of"), "prefix"),
            F.col("source").eqNullSafe(F.col("of")) & (F.shiftrightunsigned("hash", shift + BITS) == F.col("prefix")),
        )
        sums = open_rows.groupBy("of", at.alias("bucket")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.withColumn("below", F.coalesce(F.sum("words").over(upto), F.lit(0)))
        joined = state.join(
            sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("below") <= F.col("left")), "left"
        )
        last = F.max_by(F.struct("bucket", "below", "words"), "bucket")
        kept = [c for c in state.columns if c not in ("prefix", "left")]
        state = stored(
            joined.groupBy(*kept, "prefix", "left")
            .agg(last.alias("last"))
            .select(
                *kept,
                F.coalesce("last.bucket", F.shiftleft("prefix", BITS)).alias("prefix"),
                (F.col("left") - F.coalesce("last.below", F.lit(0))).alias("left"),
                F.coalesce("last.words", F.lit(0)).alias("words"),
            )
            .drop(*(["words"] if level < LEVELS else []))
        )
    closer = F.when(2 * F.col("left") >= F.col("words"), 1).otherwise(0)
    return state.select(
        "source", "source_size", "target", "passes", (F.col("prefix") + closer).alias("threshold")
    )


def mix_sources(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """How often each row of ``documents`` (``doc_id``, ``source``, ``text``) enters the mix.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target``,
    ``repeats`` (0 to MAX_REPEATS) and ``taken`` = size x repeats for every row.
    ``weights`` has a positive ``weight`` for each ``source``; without it the
    weights 5, 2 and 1 go round. A null text has size 0, and null is a source
    of its own. Rows equal in id and text are taken together. Other columns are
    ignored; an empty table gives an empty result.
    """
    sized = stored(
        documents.select("doc_id", "source", word_count(whole_text()).alias("size"), mix_hash().alias("hash"))
    )
    plan = mix_plan(sized, weights)
    return with_repeats(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"
    )


def mix_plan(sized: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """One row per source: its size, target, whole passes and hash threshold."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return thresholds(sized, stored(targets(sizes, weights or cycled_weights(sizes))))


def with_repeats(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan of its source and ``repeats`` to each row, by its ``hash``."""
    named = plan.withColumnRenamed("source", "of")
    repeats = F.col("passes") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    return rows.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "repeats", F.least(repeats, F.lit(MAX_REPEATS)).cast("int")
    )


def mixed_documents(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The mix itself: rows of ``documents``, each as often as it is taken, all columns as they were."""
    columns = documents.columns
    sized = stored(documents.select("source", word_count(whole_text()).alias("size"), mix_hash().alias("hash")))
    kept = with_repeats(
        documents.select(F.struct(*columns).alias("document"), "source", mix_hash().alias("hash")),
        mix_plan(sized, weights),
    )
    return kept.select("document", F.explode(F.array_repeat(F.lit(1), F.col("repeats")))).select("document.*")
