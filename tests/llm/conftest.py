import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, site string, page long, key string, label string, size string, node string"
"""The columns of documents, and others that a careless implementation might use itself."""


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(rows):
        """rows of (doc_id, text, lang, source); the clashing columns are filled with other values."""
        return spark.createDataFrame(
            [(i, text, lang, source, 0, "r", "s", 7, "k", "l", "z", "n") for i, text, lang, source in rows], COLUMNS
        )

    return make


@pytest.fixture(scope="session")
def tokenizer_file():
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sentence(seed: int, words: int = 60) -> str:
    """Made-up words, the same for the same seed."""
    import random

    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, empty, blank and very long texts, repeated rows and repeated ids."""
    long_text = "\n".join(sentence(i, 40) for i in range(400))
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \n\t ", "en", None),
        (4, "é", "fr", "b"),
        (5, long_text, "en", "b"),
        (6, long_text, "en", "b"),
        (7, sentence(1), "en", "a"),
        (7, sentence(1), "en", "a"),
        (7, sentence(2), "fr", "a"),
        (None, sentence(3), "fr", "a"),
        (8, "same line here again\n" * 30, "en", "a"),
    ]


@pytest.fixture(scope="session")
def words_of():
    return sentence
