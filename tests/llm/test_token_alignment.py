"""Token alignment against a plain walk over the ends of both tokenizers."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from skytally.llm.token_alignment import align_tokens, group_tokens, link_frequencies, merge_splits


@pytest.fixture(scope="module")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _ends(rng, n, last):
    return np.append(np.sort(rng.choice(np.arange(1, last), n, replace=False)), last)


def test_pieces_of_any_size_give_the_same_groups():
    rng = np.random.default_rng(2)
    for _ in range(40):
        a, b = _ends(rng, rng.integers(0, 60), 100), _ends(rng, rng.integers(0, 60), 100)
        common = np.intersect1d(a, b)
        for size in (1, 2, 7, 1000):
            at_a, at_b = merge_splits(a, b, size)
            assert (np.diff(at_a + at_b) <= size + 1).all() and (np.diff(at_a) >= 0).all() and (np.diff(at_b) >= 0).all()
            groups_a, groups_b = group_tokens(a, b, size)
            assert (groups_a == np.searchsorted(common, a)).all() and (groups_b == np.searchsorted(common, b)).all()


def _plain(text, first, second):
    """Groups of one text, found by walking along its bytes."""
    if not text:
        return []
    encoded, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    a, width = encoded.ids, [len(t) for t in encoded.tokens]  # one letter for each byte
    token = [second.id_to_piece(i) for i in b]
    token = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in token]
    if b"".join(token) != (" " + text).encode():
        return []
    i = j = at_a = at_b = 0
    groups = [([], [])]
    while i < len(a) or j < len(b):
        if at_a <= at_b:
            groups[-1][0].append(a[i])
            at_a += width[i]
            i += 1
        else:
            groups[-1][1].append(b[j])
            at_b += len(token[j])
            j += 1
        if at_a == at_b:
            groups.append(([], []))
    return groups[:-1]


def test_links_and_corpus_counts(spark, odd_documents, odd_rows, no_documents, tokenizer, piece_model):
    # Made-up texts: a special token as plain text, the sign that stands for a blank, and long runs.
    extra = ["a<|endoftext|>b </s>", "x▁y", " " * 3000 + "z" * 3000, "naïve café 漢字 \U0001f600\n\n\tend", " lead"]
    rows = odd_rows + [(900 + i, t, *odd_rows[0][2:]) for i, t in enumerate(extra)]
    documents = spark.createDataFrame(rows, odd_documents.schema)
    got = link_frequencies(align_tokens(documents, tokenizer, piece_model)).collect()
    first = Tokenizer.from_str(tokenizer)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    groups = [_plain(text, first, second) for _, text, *_ in rows]
    links = [Counter((a, b) for ga, gb in g for a in ga for b in gb) for g in groups]
    count = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    want = Counter(
        (
            row[0],
            sum(len(a) for a, _ in g),
            sum(len(b) for _, b in g),
            len(g),
            sum(found.values()),
            sum(n for pair, n in found.items() if count[pair] == most[pair[0]]),
            sum(n * count[pair] for pair, n in found.items()),
            ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g),
        )
        for row, g, found in zip(rows, groups, links)
    )
    names = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert Counter(tuple(r[n] for n in names) for r in got) == want
    assert link_frequencies(align_tokens(no_documents, tokenizer, piece_model)).count() == 0
