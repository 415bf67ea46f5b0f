"""Secret scan: credential-like strings, told apart by who else has them.

Three fixed patterns find assignments, access keys and long hex strings. A
fourth, much looser one finds any long token that mixes digits with small and
capital letters. On its own it would flag sample keys that everyone copies from
the same manual, so the corpus decides: the hash of each candidate is counted
over distinct owners and repositories, and a loose token counts as a credential
only where few owners have it, in few repositories. The same counts mark the other spans as widely
copied examples or as live-looking.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.rows import bound, stored, whole_text


class Pattern(NamedTuple):
    """What one kind of candidate looks like; ``least`` characters are needed in ``group``."""

    kind: str
    regex: str
    group: int
    least: int


#: Ordered as spans with the same start are listed.
PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    Pattern("hex", r"[0-9a-f]{24,}", 0, 24),
    Pattern("owned", r"[A-Za-z0-9+/_-]{24,}", 0, 24),
)
MAX_OWNERS = 3
MAX_REPOSITORIES = 20


def _hits(kind: int, pattern: Pattern) -> Column:
    """Matches of one pattern in ``text``, each with the characters since the last match.

    The pieces between matches come from a split, so that the positions follow
    from lengths. Secrets themselves are not kept, only their hashes.
    """
    regex = F.lit(pattern.regex)
    pieces = F.split("text", pattern.regex, -1)
    mixed = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"

    def described(gaps: Column) -> Column:
        whole = F.regexp_extract_all("text", regex, F.lit(0))
        value = F.regexp_extract_all("text", regex, F.lit(pattern.group)) if pattern.group else whole
        parts = F.arrays_zip(F.slice(gaps, 1, F.size(gaps) - 1), whole, value)
        return F.transform(
            parts,
            lambda x, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("at"),
                (F.length(x["0"]) + F.length(x["1"])).alias("step"),
                F.length(x["1"]).alias("length"),
                (x["2"].rlike(mixed) if pattern.kind == "owned" else F.length(x["2"]) >= pattern.least).alias("fits"),
                F.xxhash64(x["2"]).alias("secret"),
            ),
        )

    none = F.array().cast("array<struct<kind:int,at:int,step:int,length:int,fits:boolean,secret:bigint>>")
    return F.transform(F.array(pieces), lambda p: F.when(F.size(p) > 1, described(p)).otherwise(none))[0]


def _spans(found: Column) -> Column:
    """Spans as ``kind:start:end`` by start, then kind, joined by commas."""
    names = F.array(*[F.lit(p.kind) for p in PATTERNS])
    return F.array_join(
        F.transform(
            F.sort_array(found),
            lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]),
        ),
        ",",
    )


def scan_secrets(
    documents: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """Find credentials in every row of ``documents`` (``doc_id``, ``text`` and the owner columns).

    Returns a row for each input row: counts of the three fixed kinds, all
    spans in code points, how many of them hold a secret that more than
    ``max_owners`` owners or ``max_repositories`` repositories share
    (``n_examples``) and how many do not (``n_live``). A null text counts as empty and has no spans; a null owner or
    repository counts as one more of its kind. Repeated rows each get the same
    spans. Other columns are ignored.
    """
    texts = documents.select(
        "doc_id",
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        whole_text().alias("text"),
    )
    found = stored(
        bound(texts, "hits", F.concat(*[_hits(k, p) for k, p in enumerate(PATTERNS)]))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "repository", "hits")
    )
    before = Window.partitionBy("row", "kind").orderBy("at")
    hits = (
        found.select("row", "owner", "repository", F.inline("hits"))
        .withColumn("end", F.sum("step").over(before).cast("int"))
        .where("fits")
        .withColumn("start", (F.col("end") - F.col("length")).cast("int"))
    )
    spread = (
        hits.select("secret", "owner", "repository")
        .distinct()
        .groupBy("secret", "owner")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("secret")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))
    )
    loose = len(PATTERNS) - 1
    judged = hits.join(spread, "secret").withColumn(
        "live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    )
    span = F.struct("start", "kind", "end")
    per_row = (
        judged.where(F.col("live") | (F.col("kind") != loose))
        .groupBy("row")
        .agg(
            *[F.count_if(F.col("kind") == k).alias(f"n_{p.kind}") for k, p in enumerate(PATTERNS)],
            F.count_if("live").alias("n_live"),
            F.count_if(~F.col("live")).alias("n_examples"),
            F.max("repositories").alias("most_repositories"),
            F.collect_list(span).alias("all"),
        )
        .withColumn("base", F.filter("all", lambda s: s["kind"] != loose))
    )
    counts = [*[f"n_{p.kind}" for p in PATTERNS], "n_live", "n_examples", "most_repositories"]
    return (
        found.select("row", "doc_id")
        .join(per_row, "row", "left")
        .select(
            "doc_id",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
            F.sha2(F.coalesce(_spans(F.col("base")), F.lit("")), 256).alias("base_sha256"),
            F.coalesce(_spans(F.col("all")), F.lit("")).alias("spans"),
        )
    )
