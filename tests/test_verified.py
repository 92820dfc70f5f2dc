"""Overlap of LSH candidate pairs against brute force over made-up sets."""

from __future__ import annotations

import itertools
import random

import numpy as np

from nearspark.operators import minhash
from nearspark.operators.banding import bucket_concat_mod
from nearspark.plans import corpus_jobs, matrix_jobs


def _family_sets(n_docs, seed=3):
    """Made-up sets: one large family of similar documents, small ones and loners."""
    rng = random.Random(seed)
    family = rng.sample(range(1000), 30)
    sets = {}
    for d in range(n_docs):
        base = family if d % 2 else rng.sample(range(1000, 3000), 20) if d % 3 else sets.get(d - 6, family)
        sets[d * 7] = [s for s in base if rng.random() > 0.1] + [5000 + d]
    return sets


def _tables(spark, sets):
    docs = spark.createDataFrame([(d, sorted(s)) for d, s in sets.items()], "doc_id bigint, shingle_ids array<bigint>")
    sigs = minhash.minhash_signature_arrays(minhash.explode_ids(docs, "shingle_ids"))
    return docs, sigs, minhash.band_buckets_of_arrays(sigs, 5)


def _expected(sets, buckets, sigs):
    own, values = {}, {r.doc_id: r.signature for r in sigs.collect()}
    for r in buckets.collect():
        own.setdefault(r.doc_id, set()).add((r.band, r.bucket))
    for a, b in itertools.combinations(sorted(sets), 2):
        n_bands = len(own[a] & own[b])
        if n_bands:
            equal = sum(x == y for x, y in zip(values[a], values[b], strict=True))
            yield a, b, n_bands, equal, len(sets[a]), len(sets[b]), len(set(sets[a]) & set(sets[b]))


def test_candidate_features_equal_those_of_given_pairs(spark):
    sets = _family_sets(40)
    shingles = spark.createDataFrame([(d, s) for d, ss in sets.items() for s in ss], "doc_id bigint, shingle_id bigint")
    got = matrix_jobs.candidate_features(shingles)
    want = matrix_jobs.pair_features(shingles, spark.createDataFrame(got.select("doc_a", "doc_b").collect()))
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []


def test_buckets_of_a_large_modulus(spark):
    sets = _family_sets(60)
    docs, sigs, exact = _tables(spark, sets)
    buckets = bucket_concat_mod(minhash.band_keys_of_arrays(sigs, 5), 20, 5, 2147483647, reject_negative_runs=False)
    found, least = (
        {(r.doc_a, r.doc_b): r.n_bands for r in corpus_jobs.verify_candidates(docs.withColumnRenamed("shingle_ids", "ids"), b).collect()}
        for b in (buckets, exact)
    )
    assert least and all(found[pair] >= n for pair, n in least.items())


def test_threshold_is_strict(spark):
    # Made-up sets that share 3 of 10 and 7 of 23 shingles; all are in one bucket.
    sets = {1: range(10), 2: range(3), 3: range(100, 123), 4: range(100, 107)}
    docs = spark.createDataFrame([(d, list(s)) for d, s in sets.items()], "doc_id bigint, ids array<bigint>")
    buckets = spark.createDataFrame([(d, 1, 5) for d in sets], "doc_id bigint, band bigint, bucket bigint")
    assert [tuple(r) for r in corpus_jobs.verify_candidates(docs, buckets).collect()] == [(3, 4, 1, 0.3)]
