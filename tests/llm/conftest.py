import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, words: int) -> str:
    """Made-up sentences."""
    out = []
    while len(out) < words:
        sentence = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(4, 12))]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out[:words])


@pytest.fixture(scope="session")
def docs(spark):
    """Small documents with copies, near copies, empty, null, white and very long texts, null ids and repeated rows."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(55, 160)) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1].replace(".", "!", 1), "", None, " \t\n ", "one", "two words", prose(rng, 30_000), "x" * 200_000]
    texts += ["spam eggs ham " * 40, "Ünï 漢字   text\n\nwith\x1eodd marks. " * 20]
    rows = [(i, t, "en", None if i % 7 == 3 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    rows += [rows[2], rows[2], (None, "no id here", None, "s1", None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def crowded(docs):
    """The documents with further columns whose names the operators use inside."""
    names = ["digest", "key", "position", "size", "_id", "_lines", "fingerprint", "length", "host", "features", "keep_id", "version", "meta.lang"]
    return docs.withColumns({n: F.lit("clash") for n in names})
