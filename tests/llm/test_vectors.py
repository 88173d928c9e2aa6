"""Clusters and hard negatives against plain loops over the same vectors."""

import hashlib
import math
import random

import pytest

from pyspark.sql import functions as F

from tindahan.llm import centroids, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, score string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in loose groups, with copies, ties, zero vectors and rows that cannot be used."""
    rng = random.Random(3)
    middles = [[rng.gauss(0, 0.3) for _ in range(64)] for _ in range(6)]
    out = []
    for i in range(600):
        label = rng.randrange(6)
        out.append((i, [m + rng.gauss(0, 0.25) for m in middles[label]], label))
    out += [(600 + i, list(out[5][1]), i % 6) for i in range(60)]
    out += [(700, [0.0] * 64, 1), (701, [0.0] * 64, 2), (702, None, 1), (703, [0.1] * 63, 1), (704, [0.1] * 63 + [None], 1)]
    out += [(705, [0.1] * 63 + [math.nan], 2), (706, [0.1] * 63 + [-math.inf], 2), (707, [0.2] * 64, None), (708, [], 3)]
    return out


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)


def usable(spark, rows, scale):
    """Whole-number vectors from the stored single-precision values."""
    kept = [r for r in rows if r[1] is not None and len(r[1]) == 64 and all(x is not None and math.isfinite(x) for x in r[1])]
    single = spark.createDataFrame([(r[0], r[1], r[2]) for r in kept], "i bigint, v array<float>, label int").collect()
    return {r["i"]: ([math.floor(scale * x) for x in r["v"]], r["label"]) for r in single}


def test_clusters_equal_plain_k_means(spark, rows, vectors):
    points = {i: v for i, (v, _) in usable(spark, rows, 64).items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    middles = [points[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(middles))

    for _ in range(3):
        groups = {}
        for v in points.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for c, members in groups.items():
            middles[c] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    expected = {i: nearest(v)[::-1] for i, v in points.items()}
    found = centroids.with_inertia(*centroids.cluster(vectors)).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected
    for r in found:
        assert r["inertia"] == sum(d for _, d in expected.values())
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, middles[r["cluster"]])).encode()).hexdigest()


def test_clusters_of_few_no_and_repeated_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [1.5] * 64)], "vec_id bigint, embedding array<float>")
    assigned, middles = centroids.cluster(few)
    assert len(middles) == 3
    assert sorted(r["distance"] for r in assigned.collect()) == [0, 0, 0]
    assert centroids.with_inertia(*centroids.cluster(few.limit(0))).collect() == []


def plain_negatives(points, anchors, positives=5, negatives=10):
    found = set()
    for a in anchors:
        va, la = points[a]
        scored = sorted((-sum(x * y for x, y in zip(va, v, strict=True)), i, label) for i, (v, label) in points.items() if i != a)
        for low, p, _ in [s for s in scored if s[2] == la][:positives]:
            inside = [(i, -s) for s, i, label in scored if label != la and 30 * -low <= 100 * -s <= 90 * -low]
            found |= {(a, p, n + 1, i, -low, s) for n, (i, s) in enumerate(inside[:negatives])}
    return found


@pytest.mark.parametrize("block", [8192, 7])
def test_negatives_equal_plain_search(spark, rows, vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    points = {i: p for i, p in usable(spark, rows, 256).items() if p[1] is not None}
    expected = plain_negatives(points, [i for i in points if i % 35 == 0])
    found = hard_negatives.mine(vectors, F.col("vec_id") % 35 == 0).collect()
    assert len(found) == len(expected) > 500
    assert {tuple(r) for r in found} == expected


def test_negatives_of_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    alone = spark.createDataFrame([(0, [1.0] * 64, 1), (1, [0.5] * 64, 2), (None, [0.5] * 64, 1)], schema)
    assert hard_negatives.mine(alone, F.col("vec_id") == 0).collect() == []
    assert hard_negatives.mine(alone.limit(0), F.lit(True)).collect() == []
    repeated = spark.createDataFrame([(0, [1.0] * 64, 1), (0, [1.0] * 64, 1), (1, [1.0] * 64, 1), (2, [0.5] * 64, 2)], schema)
    assert [r["negative_id"] for r in hard_negatives.mine(repeated, F.col("vec_id") == 0).collect()] == [2]
