"""Exact, near and chunk deduplication against plain Python over the same rows."""

import re
from collections import Counter

import numpy as np

from skytally.llm import perfect_hash
from skytally.llm.chunk_dedup import chunk_ends, remove_repeated_passages
from skytally.llm.exact_dedup import deduplicate
from skytally.llm.near_dedup import group_near_duplicates
from tests.llm.conftest import prose

GAP = re.compile(r"[\x20\x09-\x0D]+")


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    levels = perfect_hash.build(keys)
    assert sorted(perfect_hash.slots(levels, keys)) == list(range(5000))


def test_exact_groups(odd_documents, no_documents, odd_rows):
    groups = {}
    for doc_id, text, *_ in odd_rows:
        groups.setdefault(GAP.sub("", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    want = Counter(
        (None if i[1] else i[2], None if min(g)[1] else min(g)[2], len(g)) for g in groups.values() for i in g
    )
    got = deduplicate(odd_documents, shard_keys=7).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)
    assert deduplicate(no_documents).count() == 0


def _shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in GAP.split(lower) if w]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_groups(spark, odd_documents, no_documents, odd_rows):
    # A made-up crowd of near copies, each with words of its own, and a text just below the threshold.
    base = prose(3, 200).split()
    crowd = [(1000 + i, " ".join(base[:150] + [f"own{i}"] + base[151:]), *odd_rows[0][2:]) for i in range(60)]
    below = [(2000, " ".join(base[:165] + prose(90, 35).split()), *odd_rows[0][2:])]
    rows = odd_rows + crowd + below
    got = group_near_duplicates(spark.createDataFrame(rows, odd_documents.schema)).collect()
    sets, group = [_shingles(r[1]) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, *_), g in zip(rows, group):
        least[g] = min(least.get(g, 1 << 60), 1 << 60 if doc_id is None else doc_id)
    want = Counter((r[0], len(s), least[g] if least[g] < 1 << 60 else None) for r, s, g in zip(rows, sets, group))
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want
    assert sum(r["stays"] for r in got) == len(least)
    assert group_near_duplicates(no_documents).count() == 0


def test_copies_meet_through_their_original(spark, odd_documents, odd_rows):
    # Made-up copies, each with edits of its own: like the original, but not like each other.
    base, rng = [f"w{k}" for k in range(400)], np.random.default_rng(4)
    texts = [" ".join(base)]
    for i in range(300):
        at = rng.integers(0, 80, 9) % 44 + np.arange(9) * 44
        texts.append(" ".join(f"own{i}x{k}" if k in at else w for k, w in enumerate(base)))
    # Made-up pages that share much of their text, and one close twin of each tenth page.
    frame = " ".join(f"frame{k}" for k in range(300))
    pages = [f"{frame} " + " ".join(f"page{i}x{k}" for k in range(90)) for i in range(200)]
    twins = [page + " twin" for page in pages[::10]]
    rows = [(9000 - i, t, *odd_rows[0][2:]) for i, t in enumerate(texts + pages + twins)]
    got = {r["doc_id"]: r["component_id"] for r in group_near_duplicates(spark.createDataFrame(rows, odd_documents.schema)).collect()}
    assert {got[9000 - i] for i in range(301)} == {8700}
    assert all(got[8699 - 10 * i] == 8499 - i for i in range(20))
    assert len(set(got.values())) == 201


def test_few_texts_meet_whatever_the_number_of_partitions(spark, odd_documents, odd_rows):
    rows = [(i, prose(i // 2, 120) + " end" * (i % 2), *odd_rows[0][2:]) for i in range(6)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = group_near_duplicates(spark.createDataFrame(rows, odd_documents.schema)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i // 2 * 2 for i in range(6)}


def test_chunks_resist_insertions():
    text = prose(8, 400).encode()
    moved = b"some words put before it " + text
    cut = lambda data: {data[a:b] for a, b in zip([0, *chunk_ends(data)], chunk_ends(data))}
    assert len(cut(text) & cut(moved)) >= len(cut(text)) - 3
    assert b"".join(text[a:b] for a, b in zip([0, *chunk_ends(text)], chunk_ends(text))) == text


def test_repeated_passages_go(spark, odd_documents, no_documents, odd_rows):
    passage = prose(77, 60)
    texts = {1: prose(50, 80), 2: f"{prose(51, 40)} {passage} {prose(52, 40)}", 3: f"{prose(53, 33)} {passage} {prose(54, 9)}"}
    rows = [(i, t, *odd_rows[0][2:]) for i, t in texts.items()]
    got = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, odd_documents.schema)).collect()}
    assert got[1]["text"] == texts[1] and got[2]["text"] == texts[2] and got[1]["shared_bytes"] == 0
    assert got[2]["shared_bytes"] > 120 and got[3]["removed_bytes"] > 120
    left, data = texts[3].encode(), b""
    last = 0
    for span in got[3]["removed_spans"].split(","):
        a, b = map(int, span.split(":"))
        data, last = data + left[last:a], b
    assert (data + left[last:]).decode() == got[3]["text"]
    assert remove_repeated_passages(odd_documents).count() == len(odd_rows)
    assert remove_repeated_passages(no_documents).count() == 0


def test_passages_just_over_the_least_length_go(spark, odd_documents, odd_rows):
    # Made-up texts of short words: each passage of 51 words stands in two of them, each phrase of 40 words as well.
    rng, rows, want = np.random.default_rng(6), [], {}
    draw = lambda n: " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(3, 8))) for _ in range(n))
    for i in range(300):
        shared = draw(51 if i % 3 else 40)
        for k in (0, 1):
            before, after = draw(30), draw(30)
            rows.append((2 * i + k, f"{before} {shared} {after}", *odd_rows[0][2:]))
            want[2 * i + k] = [*before.split(), *([] if k and i % 3 else shared.split()), *after.split()]
    got = remove_repeated_passages(spark.createDataFrame(rows, odd_documents.schema)).collect()
    assert [r["doc_id"] for r in got if r["text"].split() != want[r["doc_id"]]] == []


def test_only_passages_of_one_other_text_go(spark, odd_documents, odd_rows):
    # Made-up texts from 25 blocks of 10 to 70 words; a plain search finds the runs of 50 words that two places share.
    rng = np.random.default_rng(9)
    draw = lambda n: ["".join(rng.choice(list("abcdefghij"), rng.integers(3, 9))) for _ in range(n)]
    blocks = [draw(int(n)) for n in rng.integers(10, 70, 25)]
    texts = []
    for _ in range(120):
        parts = [blocks[k] if rng.random() < 0.4 else draw(int(rng.integers(5, 40))) for k in rng.integers(0, 25, 6)]
        texts.append([word for part in parts for word in part])
    rows = [(i, " ".join(words), *odd_rows[0][2:]) for i, words in enumerate(texts)]
    got = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, odd_documents.schema)).collect()}
    seen, later = set(), {}
    for i, words in enumerate(texts):
        covered = set()
        for k in range(len(words) - 49):
            run = tuple(words[k : k + 50])
            if run in seen:
                covered.update(range(k, k + 50))
            seen.add(run)
        later[i] = [w for k, w in enumerate(words) if k not in covered]
    assert any(len(later[i]) < len(words) for i, words in enumerate(texts))
    assert [i for i in later if got[i]["text"].split() != later[i]] == []


def test_short_neighbours_from_two_texts_stay(spark, odd_documents, odd_rows):
    # Two made-up phrases of 30 words, each from a text of its own, side by side in a third.
    rng = np.random.default_rng(8)
    draw = lambda n: " ".join("".join(rng.choice(list("klmnopqrst"), 6)) for _ in range(n))
    one, two = draw(30), draw(30)
    texts = [f"{draw(20)} {one} {draw(20)}", f"{draw(20)} {two} {draw(20)}", f"{draw(20)} {one} {two} {draw(20)}"]
    rows = [(i, text, *odd_rows[0][2:]) for i, text in enumerate(texts)]
    got = remove_repeated_passages(spark.createDataFrame(rows, odd_documents.schema)).collect()
    assert {r["doc_id"]: (r["text"], r["shared_bytes"]) for r in got} == {i: (t, 0) for i, t in enumerate(texts)}
    # Once a fourth text holds both phrases side by side as well, they are one passage of 60 words.
    start, end = draw(20), draw(20)
    rows.append((3, f"{start} {one} {two} {end}", *odd_rows[0][2:]))
    got = remove_repeated_passages(spark.createDataFrame(rows, odd_documents.schema)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(enumerate([*texts, f"{start} {end}"]))
