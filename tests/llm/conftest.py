import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="session")
def ranks():
    from placecraft.llm.tokens import rank_file

    return rank_file(os.environ["TOKENIZER_DIR"])


#: Made-up rows with everything that a table may hold by accident.
ODD_TEXTS = [
    (1, None),
    (2, ""),
    (3, "  \n\t "),
    (4, "one"),
    (5, "one two three"),
    (5, "one two three"),
    (5, "a different text under the same id, long enough for some shingles"),
    (None, "a text without an id"),
    (6, "word " * 30_000),
    (7, "ünï cödé \U0001f600 <|endoftext|> \x00 end"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """The odd rows, with extra columns named like those that operators add."""
    rows = [(i, t, "src", 0.5, "x", 1, 2) for i, t in ODD_TEXTS]
    names = "doc_id long, text string, source string, score double, fingerprint string, n_chars long, mix_epoch int"
    return spark.createDataFrame(rows, names)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
