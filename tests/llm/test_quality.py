"""Quality rules, quality scores and personal data."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tindahan.llm import line_quality, personal_data, quality_classifier

from .conftest import SCHEMA, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_counts(crowded):
    got = line_quality.assess(crowded).collect()
    want = Counter((r.doc_id, *plain_counts(r.text)) for r in crowded.collect())
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in got)


def test_boilerplate_goes_but_copies_do_not_count(spark):
    """Made-up pages: one notice on all, some pages of little else, and one page copied thirty times."""
    rng = random.Random(3)
    notice = "\n".join(prose(rng, 15) for _ in range(4))
    full = [(i, f"{notice}\n{prose(rng, 20)}\n{prose(rng, 70)}", "", "a", 0) for i in range(30)]
    thin = [(100 + i, f"{notice}\nNo {i}", "", "a", 0) for i in range(5)]
    copied = "\n".join(prose(rng, 15) for _ in range(8))
    copies = [(200 + i, copied, "", "a", 0) for i in range(30)]
    other = [(300, f"{notice}\nalone on its host", "", "b", 0)]
    docs = spark.createDataFrame(full + thin + copies + other, SCHEMA)
    kept = {r.doc_id for r in line_quality.assess(docs).where("kept").collect()}
    assert kept == {r[0] for r in full + copies + other}
    texts = {r.doc_id: r.text for r in line_quality.clean(docs).collect()}
    assert set(texts) == kept and texts[200] == copied and texts[300] == other[0][1]
    assert texts[3] == full[3][1].removeprefix(f"{notice}\n")


def test_long_notice_on_every_page(spark):
    """Made-up pages that share one long notice and a menu; their own lines are all shorter than the notice."""
    rng = random.Random(7)
    notice, menu = prose(rng, 60), "Home and news and contact"
    own = ["\n".join(prose(rng, 15) for _ in range(8)) for _ in range(30)]
    docs = spark.createDataFrame([(i, f"{menu}\n{notice}\n{text}", "", "a", 0) for i, text in enumerate(own)], SCHEMA)
    assert {r.doc_id: r.text for r in line_quality.clean(docs).collect()} == dict(enumerate(own))


def test_many_long_notices_on_every_page(spark):
    """Made-up pages with a menu and more long notices than own lines: all of what they share goes."""
    rng = random.Random(8)
    shared = "\n".join(["Home and news and contact", *[prose(rng, 25) for _ in range(5)]])
    own = [f"{prose(rng, 40)}\n{prose(rng, 30)}" for _ in range(40)]
    docs = spark.createDataFrame([(i, f"{shared}\n{text}", "", "a", 0) for i, text in enumerate(own)], SCHEMA)
    assert {r.doc_id: r.text for r in line_quality.clean(docs).collect()} == dict(enumerate(own))


def test_near_copies_keep_their_lines(spark):
    """A made-up page in three hundred copies, each with one line changed."""
    rng = random.Random(9)
    lines = [prose(rng, 15) for _ in range(20)]
    docs = [(i, "\n".join([*lines[: i % 20], f"changed {i} {prose(rng, 10)}", *lines[i % 20 + 1 :]]), "", "a", 0) for i in range(300)]
    assert {r.doc_id: r.text for r in line_quality.clean(spark.createDataFrame(docs, SCHEMA)).collect()} == {r[0]: r[1] for r in docs}


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(4)
    good = [(i, prose(rng, rng.randint(20, 200))) for i in range(300)]
    bad = [(300 + i, re.sub(r" ", " ### $$$ ", prose(rng, rng.randint(20, 200))).upper()) for i in range(100)]
    docs = spark.createDataFrame([*good, *bad, (None, None), (900, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400)] + [(900, None)], "doc_id bigint, quality int")
    scores = quality_classifier.learn_and_score(docs, labels, F.coalesce(F.col("doc_id") % 4 == 2, F.lit(False))).collect()
    assert len(scores) == 402 and all(0 <= r.score <= 1 for r in scores)
    tested = [(r.score >= 0.7) == (r.doc_id < 300) for r in scores if r.held_out and r.doc_id < 400]
    assert len(tested) > 90 and np.mean(tested) > 0.95


def test_classifier_without_labels(spark, crowded):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in quality_classifier.learn_and_score(crowded, none, F.lit(False)).collect()} == {0.5}


def plain_spans(text):
    def digits(s):
        return [int(c) for c in s if c.isdigit()]

    def card(s):
        d = digits(s)[::-1]
        return 14 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", card),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), list(rules).index(k), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m.group())]
    return sorted(found)


def test_strict_spans_match_the_patterns():
    """Random strings of the characters that the patterns are made of; no real data."""
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choices("ab12345@@..-- +()é", k=rng.randint(1, 40)))
        assert personal_data.strict_spans(text) == plain_spans(text), text


def test_personal_data(spark, crowded):
    """Addresses and numbers made up for the test."""
    texts = ["Mail ann@example.org or call +1 (319) 555-0132.", "Server 10.20.30.40, card 4111 1111 1111 1111", "Version 2.0, nothing here"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 20)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert got[0].spans == "email:5:20,phone:29:46" and (got[0].n_email, got[0].n_phone) == (1, 1)
    assert got[1].spans.startswith("ip:7:18,card:25:44") and got[2].spans == ""
    assert personal_data.find_personal_data(crowded).count() == crowded.count()


def test_votes_separate_real_spans():
    patterns = np.array([[1, 1, 1], [1, 1, -1], [0, 0, -1], [0, 1, -1]])
    real, _ = personal_data.estimate(patterns, np.array([50.0, 100, 80, 10]))
    assert real[0] > 0.9 and real[1] > 0.9 and real[2] < 0.1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert line_quality.assess(none).count() == line_quality.clean(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
