"""Toxicity scores on made-up texts in which a few words decide; the insults are invented."""

import random

import pytest

from pyspark.sql import functions as F

from tindahan.llm import toxicity

INSULTS = ["grumblefoot", "snotwurst", "pelmazo", "zutnik"]
FREQUENT = {n: words.split() for n, words in toxicity.LANGUAGES.items()}


def text(rng, language, toxic, words):
    common = [f"{language}{i}" for i in range(60)]
    out = [rng.choice(FREQUENT[language] if rng.random() < 0.4 else common) for _ in range(words)]
    if toxic:
        out[rng.randrange(words)] = rng.choice(INSULTS) + rng.choice([",", ".", "!", ""])
    return " ".join(out)


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(9)
    rows = [(i, text(rng, rng.choice(list(FREQUENT)), i % 5 == 0, rng.randint(5, 120)), "clash") for i in range(1200)]
    odd = [(2000, None, None), (2001, "", None), (2002, " \n", None), (2003, "x" * 300_000, None), (None, "no id", None)]
    long = [(2004, text(rng, "en", False, 150_000), None), (2005, text(rng, "en", True, 150_000), None)]
    docs = spark.createDataFrame(rows + odd + long + [rows[0]], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1200)] + [(3, None), (9999, 1), (None, 1)], "doc_id bigint, toxic int")
    return toxicity.learn_and_score(docs, labels, F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False))).toPandas()


def test_held_out_texts_are_told_apart(scored):
    known = scored[scored.held_out & (scored.doc_id < 1200)]
    wrong = (known.score >= toxicity.THRESHOLD) != (known.doc_id % 5 == 0)
    assert len(known) == 400
    assert wrong.mean() < 0.02


def test_one_word_decides_in_a_very_long_text(scored):
    by_id = scored.set_index("doc_id").score
    assert by_id[2004] < toxicity.THRESHOLD <= by_id[2005]


def test_every_row_has_a_score(scored):
    assert len(scored) == 1208
    assert scored.score.between(0, 1).all()
    assert (scored[scored.doc_id.isin([2000, 2001, 2002])].score < toxicity.THRESHOLD).all()
    assert (scored.doc_id == 0).sum() == 2


def test_language_is_told_from_the_text(scored):
    assert scored[scored.doc_id.isin([2004, 2005])].language.tolist() == ["en", "en"]
    assert scored[scored.doc_id == 2000].language.isna().all()


def test_responses_equal_plain_windows():
    """The strongest response, by a loop over every window, also where a text is cut into parts."""
    import numpy as np

    rng = np.random.default_rng(1)
    embeddings, filters = rng.normal(size=(50, 4)), rng.normal(size=(3, 4, 6))
    embeddings[0] = 0
    bias = rng.normal(size=6).astype(np.float32)
    texts = [rng.integers(0, 50, n).astype(np.int32) for n in (1, 0, 2, 500, 3)]
    plain = []
    for t in texts:
        padded = np.append(t if len(t) else [0], [0, 0])
        windows = [sum(embeddings[padded[i + o]] @ filters[o] for o in range(3)) for i in range(len(padded) - 2)]
        plain.append(np.max(windows, axis=0) + bias)
    for at_once in (1 << 16, 40):
        with pytest.MonkeyPatch.context() as patched:
            patched.setattr(toxicity, "WORDS_AT_ONCE", at_once)
            found = toxicity.strongest(toxicity.contributions(embeddings, filters), bias, texts)
        assert np.allclose(found, plain, atol=1e-4)


def test_without_both_labels_all_scores_are_equal(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id bigint, toxic int")
    scores = toxicity.learn_and_score(docs, labels, F.lit(False)).collect()
    assert len({r["score"] for r in scores}) == 1
    assert toxicity.learn_and_score(docs.limit(0), labels, F.lit(False)).collect() == []


def told_apart(spark, rng, count, words):
    """Share of held-out texts on the right side, each of ``words`` words in two languages."""
    rows = [(i, text(rng, rng.choice(["en", "de"]), i % 4 == 0, words)) for i in range(count)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(count)], "doc_id bigint, toxic int")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    scores = toxicity.learn_and_score(docs, labels, F.col("doc_id") % 3 == 1).where("held_out").toPandas()
    return ((scores.score >= toxicity.THRESHOLD) == (scores.doc_id % 4 == 0)).mean()


def test_long_texts_are_learnt_from(spark):
    assert told_apart(spark, random.Random(3), 300, 5500) > 0.95


def test_all_shares_are_learnt_from(spark, monkeypatch):
    """Texts dealt into several shares, whose weights are averaged, are told apart as well."""
    monkeypatch.setattr(toxicity, "SHARE_TEXTS", 200)
    assert told_apart(spark, random.Random(4), 1800, 40) > 0.97
