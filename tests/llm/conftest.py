import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, id long, n long, lines string"


def made_up_texts() -> list:
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)

    def word():
        return "".join(rng.choice("abcdefghijklmnoprstuvwxyz") for _ in range(rng.randint(2, 8)))

    def prose(n):
        return " ".join(word() for _ in range(n))

    passage, lines = prose(90), "\n".join(prose(8) for _ in range(5))
    texts = [prose(rng.randint(1, 300)) for _ in range(30)]
    texts += [f"{prose(20)} {passage} {prose(k)}" for k in range(6)] + [f"{prose(5)}\n{lines}\n{prose(6)}" for _ in range(3)]
    texts += [texts[3], texts[3].upper(), texts[4] + " more", *(" ".join(w for i, w in enumerate(texts[5].split()) if i % 60 != k) for k in range(5))]
    return texts + [None, "", "", " \n\t ", "one", "One", "é ß 漢字 😀 " * 60, "a" * 1500, "ab " * 900, "x  y\n\n\n\nz", "line\r\nline\r\nline\r\nline\r\nline"]


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", None, None, "k", 1, 2, "l") for i, t in texts.items()], COLUMNS).repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
