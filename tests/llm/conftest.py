import os

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row long, hash long, digest string"

WORDS = "amber basin cedar delta ember fjord grove heron inlet jetty knoll larch maple niche otter pearl quartz ridge".split()


def prose(seed: int, n: int) -> str:
    """Made-up words in an order that depends on the seed."""
    return " ".join(WORDS[(seed * 7 + k * k * (seed % 5 + 1) + k // 3) % len(WORDS)] + str((seed * k) % 97) for k in range(n))


def row(doc_id, text, source="a"):
    # The last three columns clash with names that operators might use themselves.
    return (doc_id, text, None, source, None, 1, 1, "x")


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, empty and blank texts, repeated rows and ids, copies, and one long text."""
    base = prose(1, 120)
    near = base.replace("amber", "topaz", 1)
    rows = [row(i, prose(i + 10, 40 + i), "abc"[i % 3]) for i in range(30)]
    rows += [row(100, base), row(101, base.upper(), "b"), row(102, near, "b"), row(103, base + " \n"), row(104, base, None)]
    rows += [row(200, None), row(201, ""), row(202, " \n\t"), row(None, None, None), row(None, "one two"), row(203, "one two")]
    rows += [row(300, prose(5, 60))] * 3 + [row(301, prose(6, 50)), row(301, prose(7, 50))]
    rows += [row(400, "é漢 " * 30_000, "c")]
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3).persist()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
