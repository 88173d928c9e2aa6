"""Exact copies, near-duplicates and shared passages against plain Python."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tindahan.llm import exact_dedup, line_chunks, simhash
from tindahan.llm.components import connected_components

from .conftest import SCHEMA, prose


def test_exact_groups(spark, crowded):
    got = exact_dedup.deduplicate(crowded, exact_dedup.new_index(spark)).collect()
    rows = [(r.doc_id, r.text or "") for r in crowded.collect()]
    best, size = {}, Counter(t for _, t in rows)
    for i, t in rows:
        best[t] = max((x for x in (best.get(t), i) if x is not None), default=None)
    want = Counter((i, best[t], size[t], i == best[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    assert Counter(map(tuple, got)) == want


def test_index_remembers_earlier_batches(spark):
    index = exact_dedup.new_index(spark, buckets=3)
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id int, text string")
    second = spark.createDataFrame([(9, "a"), (8, "c")], "doc_id int, text string")
    again = [exact_dedup.deduplicate(first, index).orderBy("doc_id").collect() for _ in range(2)]
    assert again[0] == again[1]
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.deduplicate(second, index).collect()} == {(9, 2, False), (8, 8, True)}
    assert spark.table(index.table(spark)).count() == 3


def test_one_row_stays_of_each_text(spark, crowded):
    left = exact_dedup.without_copies(crowded, exact_dedup.new_index(spark))
    assert left.columns == crowded.columns
    assert Counter(r.text or "" for r in left.collect()) == Counter({r.text or "" for r in crowded.collect()})


def brute_fingerprint(text, words):
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    """Least node reachable from each, over all pairs."""
    least = {n: n for n in nodes}
    while True:
        new = {n: min(least[m] for m in nodes if n == m or linked(n, m)) for n in nodes}
        if new == least:
            return least
        least = new


def test_near_duplicates_match_all_pairs(crowded):
    got = simhash.near_duplicates(crowded, 3).collect()
    rows = crowded.collect()
    assert len(got) == len(rows)
    prints = [(r.doc_id, brute_fingerprint(r.text, 3)) for r in rows if len(r.text or "") < 100_000 or " " not in r.text]
    codes = {int(r.fingerprint, 16) for r in got}
    assert {(i, f"{c:016x}") for i, c in prints} <= {(r.doc_id, r.fingerprint) for r in got}
    least = roots(codes, lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for r in got:
        if r.doc_id is not None:
            root = least[int(r.fingerprint, 16)]
            first[root] = min(first.get(root, r.doc_id), r.doc_id)
    assert all(r.component_id == first.get(least[int(r.fingerprint, 16)]) for r in got)


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_tree_finds_every_close_code(limit):
    rng = np.random.default_rng(limit)
    codes = [int(c) for c in rng.integers(0, 2**64, 40, dtype=np.uint64)]
    codes += [c ^ (1 << int(a)) ^ (1 << int(b)) for c in codes for a, b in rng.integers(0, 64, (8, 2))]
    codes = np.unique(np.array(codes, np.uint64))
    query, place = simhash.GrayTree(codes).near(codes, np.uint64(0), limit)
    close = np.argwhere(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= limit)
    assert set(zip(query.tolist(), place.tolist(), strict=True)) == set(map(tuple, close.tolist()))


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100 + i, 100) for i in range(50)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    nodes = {n for e in edges for n in e}
    pairs = {*edges, *((b, a) for a, b in edges)}
    want = {(n, r) for n, r in roots(nodes, lambda a, b: (a, b) in pairs).items() if n != r}
    assert {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()} == want


def test_shared_passages_go(spark, crowded):
    rng = random.Random(2)
    passage = prose(rng, 200)
    hosts = [f"{prose(rng, 40)}\n{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(6)]
    extra = spark.createDataFrame([(1000 + i, t, None, None, None) for i, t in enumerate(hosts)], SCHEMA)
    got = {r.doc_id: r for r in line_chunks.remove_repeated(extra).collect()}
    assert got[1000].text == hosts[0] and got[1000].removed_chunks == 0
    for i in range(1, 6):
        left = got[1000 + i].text
        assert hosts[i].split("\n")[0] in left and hosts[i][-60:] in left
        assert len(hosts[i]) - len(left) > 0.5 * len(passage) and got[1000 + i].removed_chars == len(hosts[i]) - len(left)
    odd = line_chunks.remove_repeated(crowded).collect()
    before = {(r.doc_id, r.text or "") for r in crowded.collect()}
    assert len(odd) == crowded.count()
    assert {(r.doc_id, r.text) for r in odd if not r.removed_chunks} <= before
    assert all(r.removed_chars > 2 * len(r.text) for r in odd if r.doc_id in (40, 41))


def test_only_runs_of_lines_go(spark):
    """Made-up texts that share one line, at their start, inside and at their end, next to a very common passage."""
    rng = random.Random(11)
    line, passage = "A single line that many texts have in common.", prose(rng, 120)
    texts = [f"{line} {prose(rng, 40)}\n{line}\n{prose(rng, 40)} {line}" for _ in range(30)]
    texts += [f"{prose(rng, 40)}\n{passage}\n{prose(rng, 40)}" for _ in range(300)]
    got = line_chunks.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    left = {r.doc_id: r.text for r in got}
    assert len(got) == len(texts)
    assert all(left[i] == texts[i] for i in range(31))
    assert all(passage[100:-100] not in left[i] for i in range(31, 330))


def test_removal_matches_a_plain_loop(spark, crowded):
    """Every chunk taken out has an equal one before it, and every chunk left that has one is a single line."""
    rows = crowded.select("doc_id", line_chunks.chunks(F.col("text")).alias("chunks")).where("doc_id is not null").distinct().collect()
    got = {r.doc_id: r for r in line_chunks.remove_repeated(crowded).collect() if r.doc_id is not None}
    seen = set()
    for r in sorted(rows, key=lambda r: r.doc_id):
        again = []
        for c in r.chunks:
            again.append(c.key is not None and c.text in seen)
            seen.add(c.text)
        runs = [a and any(again[j] for j in (i - 1, i + 1) if 0 <= j < len(again)) for i, a in enumerate(again)]
        kept_at_most = sum(len(c.text) for c, run in zip(r.chunks, runs, strict=True) if not run)
        kept_at_least = sum(len(c.text) for c, a in zip(r.chunks, again, strict=True) if not a)
        assert kept_at_least <= len(got[r.doc_id].text) <= kept_at_most


def test_shared_short_lines_go(spark):
    """Made-up lists of short lines, and sentences without spaces, that two texts share amid lines of their own."""
    rng = random.Random(9)
    verse = "".join(f"{prose(rng, 3)}\n" for _ in range(80))
    unspaced = "".join("".join(rng.choices("山川雨雪花鳥風月春夏秋冬", k=rng.randint(8, 30))) + "。" for _ in range(60))
    for passage in (verse, unspaced):
        texts = [f"{prose(rng, 30)}\n{passage}{prose(rng, 30)}" for _ in range(2)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        first, second = line_chunks.remove_repeated(docs).orderBy("doc_id").collect()
        assert first.text == texts[0]
        assert second.removed_chars > 0.7 * len(passage) and second.text.startswith(texts[1].split("\n")[0])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.deduplicate(none, exact_dedup.new_index(spark)).count() == 0
    assert simhash.near_duplicates(none, 3).count() == 0
    assert line_chunks.remove_repeated(none).count() == 0
