import os
import random

import pytest

TEXT_SCHEMA = "doc_id long, text string, lang string, source string, kept string, `a.b` int"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from texts, with columns whose names clash with what the
    operators add. Ids are the positions."""

    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "en", f"s{k % 3}" if k % 5 else None, "x", k) for k, (i, t) in enumerate(zip(ids, texts))]
        return spark.createDataFrame(rows, TEXT_SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, one word, repeated, very long, and in
    several scripts."""
    rng = random.Random(5)
    words = ["alpha", "beta", "Gamma", "delta,", "ΣΑΣ", "naïve", "日本語", "👍🏽", "it's", "42", "é"]
    prose = [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(30)]
    return [None, "", " \n\t", "word", "word", "x" * 5000, " ".join(rng.choices(words, k=60_000)), *prose, prose[0]]
