"""Vector codes against the same rounds with every distance measured."""

from collections import Counter

import numpy as np

from skytally.llm.vector_codes import GROUP, encode_vectors, nearest

COLUMNS = "vec_id long, embedding array<float>, label int, codes string, whole int"


def _distances(parts, entries):
    return ((parts[:, None, :].astype(np.int64) - entries[None].astype(np.int64)) ** 2).sum(axis=2)


def _plain(vectors):
    """Codes, errors and codebooks of whole vectors that are sorted by id."""
    parts = vectors.reshape(len(vectors), 4, -1)
    books = [parts[:256, p].copy() for p in range(4)]
    for _ in range(4):
        for p in range(4):
            codes = _distances(parts[:, p], books[p]).argmin(axis=1)
            for entry in range(len(books[p])):
                if (codes == entry).any():
                    books[p][entry] = parts[codes == entry, p].sum(axis=0) // (codes == entry).sum()
    far = [_distances(parts[:, p], books[p]) for p in range(4)]
    codes = np.stack([f.argmin(axis=1) for f in far], axis=1).astype(np.uint8)
    return [row.tobytes().hex() for row in codes], sum(f.min(axis=1) for f in far), np.stack(books)


def _rows(n, seed):
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(size=(20, 16))[rng.integers(0, 20, n)] + rng.normal(size=(n, 16)) / 4).astype(np.float32)
    vectors[n // 2 :: 7] = vectors[3]  # repeated vectors, so that entries tie
    return vectors


def test_codes_and_codebooks(spark):
    vectors = _rows(900, 1)
    rows = [(i * 3, v.tolist(), None if i % 5 == 0 else i % 3, "x", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [None] + [0.5] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    rows += [(-i - 1, v, None, None, None) for i, v in enumerate(odd)]
    coded, books = encode_vectors(spark.createDataFrame(rows, COLUMNS).repartition(5))
    codes, errors, want_books = _plain(np.floor(vectors.astype(np.float64) * 1024).astype(np.int64))
    assert (books == want_books).all()
    want = {i * 3: (code, int(error), None if i % 5 == 0 else str(i % 3)) for i, (code, error) in enumerate(zip(codes, errors))}
    assert {r["vec_id"]: (r["code"], r["error"], r["label"]) for r in coded.collect()} == want


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.1] * 8, 1, None, None)] * 3 + [(2, [1e30] * 8, 1, None, None)]
    coded, books = encode_vectors(spark.createDataFrame(rows, COLUMNS))
    assert books.shape == (4, 4, 2)
    assert Counter((r["vec_id"], r["code"], r["error"]) for r in coded.collect()) == {(1, "00000000", 0): 3, (2, "03030303", 0): 1}
    coded, books = encode_vectors(spark.createDataFrame([], COLUMNS))
    assert coded.count() == 0 and books.size == 0


def test_bounds_save_measurements_and_change_nothing():
    parts = np.floor(_rows(3000, 2)[:, :4].astype(np.float64) * 1024)
    book = parts[:256].copy()
    codes, groups = np.zeros(len(parts), dtype=np.uint8), 256 // GROUP
    bounds, stamps = np.zeros((len(parts), groups), dtype=np.float32), np.zeros((len(parts), groups), dtype=np.uint8)
    history, measured = [], []
    for _ in range(12):
        history.append(book)
        measured.append(nearest(parts, history, codes, bounds, stamps))
        assert (codes == _distances(parts, book).argmin(axis=1)).all()
        book = book.copy()
        for entry in np.unique(codes):
            book[entry] = parts[codes == entry].sum(axis=0) // (codes == entry).sum()
    assert measured[0] == len(parts) * groups and max(measured[2:]) < measured[0] / 4
