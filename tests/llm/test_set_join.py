"""The similarity join against a comparison of all pairs."""

import re
from collections import Counter

import numpy as np

from skytally.llm.set_join import _marked, _may_link, _sketch, join_similar

GAP = re.compile(r"[\x20\x09-\x0D]+")


def _shingles(text):
    words = [w for w in GAP.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def _families():
    """Made-up texts: copies with few or many edits, at both ends or anywhere, and some that only share a passage."""
    rng, texts = np.random.default_rng(8), []
    for family in range(8):
        base = [f"f{family}w{k}" for k in range(rng.integers(20, 260))]
        for copy in range(40):
            words = list(base)
            for _ in range(rng.integers(0, 1 + len(base) // 25)):
                at = rng.integers(0, len(words))
                words[at : at + rng.integers(0, 2)] = [f"n{copy}x{at}"] * rng.integers(0, 2)
            texts.append(" ".join(words[: len(words) - rng.integers(0, 1 + len(base) // 20)]))
    shared = " ".join(f"passage{k}" for k in range(60))
    return texts + [shared + " " + " ".join(f"own{i}y{k}" for k in range(3 * i)) for i in range(30)]


def test_components_equal_all_pairs(spark, odd_documents, odd_rows, no_documents):
    rows = odd_rows + [(5000 - i, text, *odd_rows[0][2:]) for i, text in enumerate(_families())]
    got = join_similar(spark.createDataFrame(rows, odd_documents.schema).repartition(4)).collect()
    sets, group = [_shingles(r[1]) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, *_), g in zip(rows, group):
        least[g] = min(least.get(g, 1 << 60), 1 << 60 if doc_id is None else doc_id)
    want = Counter((r[0], len(s), least[g] if least[g] < 1 << 60 else None) for r, s, g in zip(rows, sets, group))
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want
    assert join_similar(no_documents).count() == 0


def test_only_texts_of_candidate_pairs_are_moved(spark):
    texts = spark.range(20_000).selectExpr("id as doc_id", "xxhash64(id) as text_hash", "'some text' as text")
    wanted = texts.where("doc_id % 100 = 0").selectExpr("doc_id as id", "text_hash as hash")
    near = {row["doc_id"] for row in _marked(texts, wanted).collect()}
    assert near >= set(range(0, 20_000, 100))
    assert len(near) < 220


def test_sketches_tell_long_texts_apart(spark):
    rng, rows = np.random.default_rng(5), []
    for size in (40, 1000, 1100, 4000, 4200, 30_000):
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        # 91.9 % of each of two equal sets in common make 85 % of their union.
        close, other = a.copy(), rng.integers(0, 1 << 63, size, dtype=np.uint64)
        close[: int(0.08 * size)] = other[: int(0.08 * size)]
        for b, linked in ((close, True), (a[: -(-85 * size // 100)], True), (other, False), (a[: size // 2], False)):
            rows.append((linked, len(a), len(b), _sketch(a).tolist(), _sketch(b).tolist()))
    pairs = spark.createDataFrame(rows, "linked boolean, size_a long, size_b long, bits_a array<long>, bits_b array<long>")
    assert [r["may"] for r in pairs.select(_may_link().alias("may")).collect()] == [r[0] for r in rows]
