import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


# Made up for the tests: nulls, empty and odd texts, repeated rows, and one text of many chunks.
ODD_TEXTS = [None, "", " ", "\n\n  \t", "it's 'LL  do\r\n", "naïve Ünïcode ßtraße 12345", "日本語のテキスト 🙂🙂", "\x1c\x1f x y",
             "a" * 700, " " * 900 + "b", "<|endoftext|> and <|endoftext|>", "don't stop " * 400, "don't stop " * 400]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with extra columns whose names operators might use themselves; the last row stands twice."""
    rows = [(i, text, "en", None if i % 3 == 0 else f"s{i % 3}", 1, "x", 2) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, key int, part string, score int")
