"""Bit-plane products and clusters against plain arithmetic."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from nearspark.llm import bit_clusters


@pytest.mark.parametrize("largest", [1, 900, bit_clusters.LARGEST])
def test_products_are_exact(largest):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-largest, largest, (50, 64)), rng.integers(-largest, largest, (7, 64))
    a[0], b[0] = -largest, largest - 1
    planes = largest.bit_length() + 1
    packed = bit_clusters.pack_planes(a, planes)
    assert np.array_equal(bit_clusters.unpack_planes(packed), a)
    assert np.array_equal(bit_clusters.products(packed, bit_clusters.pack_planes(b, planes)), a @ b.T)


def _expected(rows, clusters, rounds):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and abs(x) < 131_072 for x in v)]
    points = np.array([np.floor(np.array(v) * 1024) for _, v in kept]).astype(np.int64)
    lots = [(i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest()) for i, _ in kept]
    centroids = points[sorted(range(len(kept)), key=lambda i: (lots[i], points[i].tolist()))[:clusters]]
    for round_no in range(rounds + 1):
        distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if round_no < rounds:
            centroids = np.array([points[nearest == c].sum(0) // max(1, (nearest == c).sum()) if (nearest == c).any() else old for c, old in enumerate(centroids)])
    least = distances.min(axis=1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return [(i, c, d, least[nearest == c].sum(), least.sum(), names[c]) for (i, _), c, d in zip(kept, nearest, least, strict=True)]


@pytest.mark.parametrize("n", [300, 4])
def test_clusters_match_plain_arithmetic(spark, n):
    rng = np.random.default_rng(2)
    # float32 holds these exactly, so both sides see the same numbers.
    points = (rng.normal(size=(n, 64)) + rng.integers(0, 4, (n, 1))).astype(np.float32).astype(float)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [rows[0], rows[0], (None, rows[1][1]), (900, None), (901, [1.0] * 63), (902, [None] + [0.5] * 63), (903, [1e30] + [0.5] * 63)]
    rows += [(904, [float("nan")] + [0.5] * 63), (905, [float("-inf")] + [0.5] * 63), (906, [])]
    # The last two columns clash with names that the operator uses itself.
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id bigint, embedding array<float>, cluster int, planes string")
    got = bit_clusters.cluster_vectors(vectors, clusters=5, rounds=3).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr(tuple(int(x) if isinstance(x, np.integer) else x for x in r)) for r in _expected(rows, 5, 3))


def test_no_usable_vector(spark):
    vectors = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id bigint, embedding array<float>")
    assert bit_clusters.cluster_vectors(vectors).collect() == []
