import os
import random

import pytest

DOCS = "doc_id long, text string, kept string, id string, bucket int"


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def texts():
    """Invented texts: odd ones, exact copies, near copies and a very long one."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "né", "Zu") for b in ("ra", "to", "Ly", "", "ß9")]
    prose = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40)]
    near = [" ".join(p.split() + ["end"]) for p in prose[:15]]
    return [None, "", " ", " \n\t ", "one", "  two  words ", "x" * 5000, "a|b </turn> \\ ### User: c", "日本語 テスト😀",
            *prose, *prose[:8], *near, " ".join(rng.choices(words, k=20_000))]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids, extra columns whose names could clash, a repeated row and null ids."""
    rows = [(i, t, "x", "y", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], (None, texts[21], None, None, None), (None, "only here", None, None, None)], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
