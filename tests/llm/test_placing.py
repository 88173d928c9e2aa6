"""Mixing, sharding, packing, page text and the whole pipeline."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tindahan.llm import jobs, mixing, packing, page_text, sharding

from .conftest import SCHEMA


@pytest.mark.parametrize("weights, blocks", [
    ({"a": 0.5004, "b": 0.4996}, 50_000),
    ({"a": 0.61, "b": 0.3, "c": 0.05, "d": 0.0399, "e": 0.0001}, 5),
    ({f"s{i}": 1 / (i + 1) ** 2 for i in range(300)}, 1),
    ({f"s{i}": 1.0 for i in range(7)}, 100),
])
def test_schedule_stays_within_a_block(weights, blocks):
    """Every source is within one block of its exact share after every slot, and no slot is left out."""
    slots = mixing.schedule(weights, dict.fromkeys(weights, blocks))
    length = sum(map(len, slots.values()))
    assert sorted(t for at in slots.values() for t in at) == list(range(length)) and min(map(len, slots.values())) >= blocks
    for source, at in slots.items():
        served = np.bincount(at, minlength=length).cumsum()
        assert np.abs(served - np.arange(1, length + 1) * weights[source] / sum(weights.values())).max() < 1 + 1e-6


def test_mix(spark, crowded):
    rows = mixing.mix(crowded, block=2).collect()
    assert sorted(r.position for r in rows) == list(range(len(rows)))
    assert {(r.doc_id, r.source) for r in rows} == {(r.doc_id, r.source) for r in crowded.collect()}
    assert 0 in Counter(r.epoch for r in rows)
    known = spark.createDataFrame([(i, "x" if i % 4 else "y") for i in range(400)], "doc_id bigint, source string")
    rows = sorted(mixing.mix(known, {"x": 0.5, "y": 0.5}, block=10).collect(), key=lambda r: r.position)
    lead = np.cumsum([1 if r.source == "x" else -1 for r in rows])
    assert np.abs(lead).max() / 2 < 10 and {r.doc_id for r in rows} == set(range(400))


def test_mix_of_many_uneven_sources(spark):
    """Made-up weights: more than a thousand light sources, and one with most of the weight."""
    weights = {"big": 3000.0} | {f"s{i}": 0.1 + i % 7 for i in range(1200)}
    rows = [(i, "big") for i in range(2000)] + [(5000 + i, f"s{i}") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string")
    places = sorted(mixing.mix(docs, weights, block=1).collect(), key=lambda r: r.position)
    assert [r.position for r in places] == list(range(len(places)))
    assert {r.doc_id for r in places} == {i for i, _ in rows}
    total = sum(weights.values())
    for source in ("big", "s0", "s6", "s1199"):
        served = np.cumsum([r.source == source for r in places])
        assert np.abs(served - np.arange(1, len(places) + 1) * weights[source] / total).max() < 1 + 1e-6


def test_blocks_grow_where_a_mix_would_need_too_many(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS", 10)
    docs = spark.createDataFrame([(i, "x" if i % 4 else "y") for i in range(400)], "doc_id bigint, source string")
    rows = sorted(mixing.mix(docs, {"x": 0.5, "y": 0.5}, block=1).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(540)) and {r.doc_id for r in rows} == set(range(400))
    assert np.abs(np.cumsum([1 if r.source == "x" else -1 for r in rows])).max() / 2 < 60


def test_sequences_follow_the_mix(spark, scratch):
    """Source shares over the packed sequences, from the start to any later point, are those of the mix."""
    rng = np.random.default_rng(2)
    rows = [(i, "word " * int(n), "en", "x" if i % 5 else "y", 0) for i, n in enumerate(rng.integers(5, 400, 6000))]
    mixing.mixed(spark.createDataFrame(rows, SCHEMA), {"x": 0.7, "y": 0.3}).write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(packing, "WINDOW", 500)
        packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    in_mix = sorted(packed, key=lambda r: (r.place, r.start))
    assert len({r.place for r in packed}) == mixed.count() > 6000
    in_sequences = sorted(packed, key=lambda r: (r.sequence_id, r.offset))
    of = {r[0]: r[3] == "x" for r in rows}
    shares = np.cumsum([of[r.doc_id] for r in in_sequences]) / np.arange(1, len(packed) + 1)
    assert np.abs(shares[1000:] - 0.7).max() < 0.05
    places = {id(r): n for n, r in enumerate(in_mix)}
    assert max(abs(places[id(r)] - n) for n, r in enumerate(in_sequences)) < 500


def test_short_texts_leave_no_padding(spark):
    docs = spark.createDataFrame([(i, "word " * 9, "en", "x", 0) for i in range(4000)], SCHEMA)
    rows = packing.pack_documents(docs.coalesce(1), jobs.ranks_path()).collect()
    assert sum(r.length for r in rows) / (2048 * len({r.sequence_id for r in rows})) > 0.8


def test_shards(crowded):
    rows = sharding.shard_by_bytes(crowded, 8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in crowded.collect()
    )
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    even = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert max(even) - sum(even) / 8 <= max(r.size for r in rows)


def test_pieces_hold_the_tokenizer_ids(crowded):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(crowded, jobs.ranks_path(), packing.Limits(tokens=512, segments=8, loss_tokens=512)).collect()
    want = Counter()
    for r in crowded.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want.update((r.doc_id, at, zlib.crc32(ids[at : at + 512].tobytes()), len(ids)) for at in range(0, len(ids), 512))
    assert Counter((r.doc_id, r.start, r.ids_crc32, r.doc_tokens) for r in rows) == want
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        held = sequences.setdefault(r.sequence_id, [])
        assert r.offset == sum(held)
        held.append(r.length)
    assert all(sum(s) <= 512 and len(s) <= 8 for s in sequences.values())


@pytest.mark.parametrize("text", ["a  b", " lead", "tail ", "a \n b", "it's 5,000.5 Ünï—x", "\n\n", "a.b. ,c", "x  y", "don't. we'll", "a<|endoftext|> b", "x <|endoftext|><|endoftext|>", "<|endoftext"])
def test_ids_of_odd_texts(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packing._words(jobs.ranks_path()).ids(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_keeps_all_limits():
    rng = np.random.default_rng(8)
    tokens = rng.integers(1, 900, 3000)
    loss = (tokens * rng.random(3000)).astype(int)
    limits = packing.Limits(1024, 6, 500)
    loss = np.minimum(loss, 500)
    sequence, offset = packing.fill(tokens, loss, limits)
    for s in range(sequence.max() + 1):
        own = np.flatnonzero(sequence == s)
        assert tokens[own].sum() <= 1024 and 1 <= len(own) <= 6 and loss[own].sum() <= 500
        order = own[np.argsort(offset[own])]
        assert (offset[order] == np.cumsum(tokens[order]) - tokens[order]).all()


PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body><nav><li>Home</li></nav>"
    "<div class='cookie-notice'>We use cookies</div>{open}<h1>Head &amp; {n}</h1><p>First  <b>bold</b>\n text<br>next<p>Second</p>{more}"
    "<section id=comments><p>Nice!</p></section>{close}<footer>End</footer>"
)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_page_text(spark, tag):
    """Pages made up for the test, with and without an article element."""
    more = [f"<ul>{'<li>item</li>' * k}</ul>" if k else "" for k in range(4)]
    html = [PAGE.format(open=f"<{tag}>", close=f"</{tag}>", n=i, more=m) for i, m in enumerate(more)]
    rows = [(i, f"http://a.example/{i}", h, 1) for i, h in enumerate(html)]
    rows += [(8, None, None, 1), (9, "http://b.example", "", 1), (9, "odd", "plain text", 1), (9, "http://c.example", "<p>cut <b of", 1)]
    got = page_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string, host int")).collect()
    texts = {r.page_id: r.text for r in got if r.page_id < 9}
    for i in range(4):
        assert texts[i] == "\n".join([f"Head & {i}", "First bold text next", "Second", *["item"] * i])
    assert texts[8] == "" and Counter(r.text for r in got if r.page_id == 9) == Counter(["", "plain text", "cut"])
    assert all(r.n_chars == len(r.text) for r in got)


def test_page_text_of_mixed_templates(spark):
    """Pages made up for the test: one host with templates with and without an article element, and a rare layout."""
    article = [f"<body><nav>Menu</nav><article><p>New text {i} {'word ' * 90}</article></body>" for i in range(9)]
    plain = [f"<body><nav>Menu</nav><div><p>Old text {i} {'word ' * 30}</div></body>" for i in range(3)]
    rare = ["<body><section><p>Rare text</section></body>"]
    html = article + plain + rare
    for url in ("http://a.example/", None):
        pages = spark.createDataFrame([(i, url, h) for i, h in enumerate(html)], "page_id int, url string, html string")
        texts = [r.text for r in page_text.extract(pages).orderBy("page_id").collect()]
        assert [t.split(" word")[0] for t in texts] == [*(f"New text {i}" for i in range(9)), *(f"Old text {i}" for i in range(3)), "Rare text"]


@pytest.mark.parametrize("around", ["body class='has-sidebar'", "article class='post has-comments'", "div class='no-sidebar'"])
def test_page_text_in_elements_named_like_asides(spark, around):
    """Pages made up for the test; the notice is longer than the text but the same on all pages."""
    notice = f"<div class='cookie-notice'><p>{'We use cookies. ' * 20}</div>"
    html = [f"<{around}>{notice}<p>Text {i} is {'abcdefgh'[i] * 200}</{around.split()[0]}>" for i in range(8)]
    if around.startswith("div"):
        html = [h.replace(notice, "") for h in html]
    pages = spark.createDataFrame([(i, "http://a.example", h) for i, h in enumerate(html)], "page_id int, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract(pages).collect()} == {i: f"Text {i} is {'abcdefgh'[i] * 200}" for i in range(8)}


def test_comments_are_never_text(spark):
    """Pages made up for the test: the comments, different on every page, are longer than the article around them."""
    for tag in ("article", "div"):
        html = [
            f"<{tag}><p>Text {i}</p><div class='comments'>{''.join(f'<p>Reader {i} says {k} {chr(97 + i) * 90}</p>' for k in range(9))}</div></{tag}>"
            for i in range(10)
        ]
        pages = spark.createDataFrame([(i, "http://a.example", h) for i, h in enumerate(html)], "page_id int, url string, html string")
        assert {r.page_id: r.text for r in page_text.extract(pages).collect()} == {i: f"Text {i}" for i in range(10)}


def test_elements_inside_a_paragraph_do_not_end_it():
    html = "<p>one <script>var a = '<p>';</script>two <input type=text> <svg><path/></svg>three<p>four"
    assert [text for _, text in page_text.blocks_of(html)] == ["one two three", "four"]


def test_wrapper_generalises():
    one, two = page_text.fold(["h", "p", "p", "p", "f"]), page_text.fold(["h", "i", "p", "f"])
    merged = page_text.generalise(one, two)
    assert [(g.blocks, g.repeated, g.optional) for g in merged] == [
        (("h",), False, False), (("i",), False, True), (("p",), True, False), (("f",), False, False)
    ]
    assert page_text.fold(list("abababc")) == [page_text.Group(("a", "b"), True), page_text.Group(("c",))]


def test_stages_take_odd_rows(spark, crowded):
    for docs in (crowded, spark.createDataFrame([], SCHEMA)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, "")
            assert kept.columns == docs.columns
            kept.collect()
        corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()


def test_pipeline(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    used = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert 0 < len(used) < documents.count()
