import os

import pytest


@pytest.fixture(scope="session")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


#: Texts invented for these tests: odd ones that every operator has to take.
ODD_TEXTS = [None, "", " ", "\n\n", "!!! ??? ***", "a", "Ünïcödé \U0001F600 语言", "x" * 5000, "word " * 3000,
             "\t mixed\r\n lines \x0b\n", "a", "a\u0000b"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, a repeated row, and columns named as the operators' results."""
    rows = [(k, text, "old", 7, 0.5) for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, kept string, n_lines int, quality double")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
