"""Exact Jaccard operators against hand-worked cases and brute force."""

from __future__ import annotations

import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from nearspark.operators import similarity


def _shingles(spark, sets):
    rows = [(d, s) for d, ss in sets.items() for s in ss]
    return spark.createDataFrame(rows, "doc_id bigint, shingle_id bigint")


def _brute(sets, t):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = set(sets[a]), set(sets[b])
        union = len(sa | sb)
        j = len(sa & sb) / union if union else 0.0
        if j > t:
            out[(a, b)] = j
    return out


FIXTURE = {0: [1, 2, 3, 4], 1: [1, 2, 3, 4], 2: [3, 4, 5, 6], 3: [1, 2, 3, 7, 8, 9, 10, 11, 12], 8: [1, 2, 3, 4]}


def test_exact_job_list_and_matrix(spark):
    shingles = _shingles(spark, FIXTURE)
    listed = similarity.pair_jaccard(
        similarity.select_documents(shingles, 6), similarity.document_pairs(spark, 6)
    ).where("jaccard > 0.3")
    assert sorted((r.doc_a, r.doc_b, r.similarity) for r in listed.collect()) == [(0, 1, 1.0), (0, 2, 0.33), (1, 2, 0.33)]
    matrix = {(r.doc_a, r.doc_b): r.similarity for r in similarity.similarity_matrix(shingles, 6).collect()}
    expected = [
        [1.0, 1.0, 0.33, 0.3, 0.0, 0.0],
        [0.0, 1.0, 0.33, 0.3, 0.0, 0.0],
        [0.0, 0.0, 1.0, 0.08, 0.0, 0.0],
        [0.0, 0.0, 0.0, 1.0, 0.0, 0.0],
        [0.0, 0.0, 0.0, 0.0, 1.0, 0.0],
        [0.0, 0.0, 0.0, 0.0, 0.0, 1.0],
    ]
    assert [[matrix[(a, b)] for b in range(6)] for a in range(6)] == expected


def test_repeated_rows_change_nothing(spark):
    base = similarity.similar_pairs(_shingles(spark, FIXTURE)).collect()
    doubled = {d: s + s for d, s in FIXTURE.items()}
    assert sorted(base) == sorted(similarity.similar_pairs(_shingles(spark, doubled)).collect())


def test_rounding_and_strict_threshold(spark):
    sets = {
        1: list(range(23)) + list(range(100, 117)),  # 23 of 40 shared with 2
        2: list(range(23)),
        3: list(range(200, 207)) + list(range(300, 316)),  # 7 of 23 shared with 4
        4: list(range(200, 207)),
        5: list(range(400, 403)) + list(range(500, 507)),  # 3 of 10 shared with 6
        6: list(range(400, 403)),
        7: [900] + list(range(901, 908)),  # 1 of 8 shared with 8
        8: [900],
    }
    pairs = {(r.doc_a, r.doc_b): r.similarity for r in similarity.similar_pairs(_shingles(spark, sets), 0.1).collect()}
    assert pairs[(1, 2)] == 0.57
    assert pairs[(3, 4)] == 0.3
    assert pairs[(7, 8)] == 0.13
    strict = {(r.doc_a, r.doc_b) for r in similarity.similar_pairs(_shingles(spark, sets), 0.3).collect()}
    assert (3, 4) in strict and (5, 6) not in strict


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.sampled_from([0.3, 0.5, 0.8]))
def test_similarity_join_equals_brute_force(spark, seed, t):
    rng = random.Random(seed)
    base = [rng.sample(range(60), rng.randint(1, 25)) for _ in range(6)]
    sets = {}
    for d in range(40):
        src = base[d % len(base)]
        keep = [s for s in src if rng.random() > 0.2]
        sets[d] = (keep or src[:1]) + [rng.randrange(60, 90) for _ in range(rng.randint(0, 4))]
    sets[99] = list(range(60))  # one large document holding every common shingle
    got = {(r.doc_a, r.doc_b): r.jaccard for r in similarity.similarity_join(_shingles(spark, sets), t).collect()}
    want = _brute(sets, t)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_top_k_ranks_by_raw_jaccard_then_id(spark):
    sets = {1: [1, 2, 3, 4], 2: [1, 2, 3, 4], 3: [1, 2, 3, 4], 4: [1, 2, 3, 5]}
    pairs = similarity.similarity_join(_shingles(spark, sets), 0.3)
    top = [(r.rank, r.other_id) for r in similarity.top_k_similar(pairs, 2).where("doc_id = 1").orderBy("rank").collect()]
    assert top == [(1, 2), (2, 3)]


def test_pair_overlap_with_missing_documents(spark):
    pairs = spark.createDataFrame([(0, 2), (2, 0), (4, 5), (3, 3)], "doc_a bigint, doc_b bigint")
    got = sorted(tuple(r) for r in similarity.pair_overlap(_shingles(spark, FIXTURE), pairs).collect())
    assert got == [(0, 2, 2, 6), (4, 5, 0, 0)]
