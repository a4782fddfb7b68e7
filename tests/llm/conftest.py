import os

import pytest

WORDS = [f"word{k}" for k in range(400)]


def passage(start: int, count: int) -> str:
    return " ".join(WORDS[(start + 7 * k) % 400] for k in range(count))


@pytest.fixture(scope="session")
def odd(spark):
    """Null, empty, blank, repeated and very long texts, a null id, and columns with clashing names."""
    texts = [None, "", " \t\n ", "Ab cd", "ab CD", passage(0, 60), passage(0, 60).upper(), passage(3, 60), passage(3, 60),
             "x" * 50_000, passage(11, 30_000), "é 中文 🙂 <|endoftext|> ▁ a  b"]
    rows = [(k, text, "s", len(text or ""), 1, "ids") for k, text in enumerate(texts)]
    rows.append((None, "no id here", None, None, None, None))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, n long, ids string")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("false")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
