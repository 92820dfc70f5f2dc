"""Similar pairs of documents with frequent shingles, found in blocks."""

from __future__ import annotations

import functools
import itertools
import random

import numpy as np
import pytest

from nearspark.operators import blocks, similarity


def _template_pages(rng: random.Random) -> dict[int, set[int]]:
    """Pages of three templates, short texts of common shingles only, and unrelated texts."""
    pages = {}
    for d in range(150):
        template = range(100 * (d % 3), 100 * (d % 3) + rng.choice([12, 30]))
        pages[d] = {s for s in template if rng.random() > 0.15} | {1000 + d, rng.randrange(2000, 2020)}
    pages |= {200 + d: {0, 100, 2000 + d % 3} for d in range(20)}
    return pages | {300 + d: set(range(5000 + 10 * d, 5010 + 10 * d)) | {0} for d in range(10)}


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_blocks_find_every_similar_pair_once(spark, monkeypatch, threshold):
    pages = _template_pages(random.Random(7))
    rows = spark.createDataFrame([(d, s) for d, ss in pages.items() for s in ss], "doc_id bigint, shingle_id bigint")
    want = {
        (a, b, len(pages[a] & pages[b]), len(pages[a] | pages[b]))
        for a, b in itertools.combinations(sorted(pages), 2)
        if len(pages[a] & pages[b]) / len(pages[a] | pages[b]) > threshold
    }
    monkeypatch.setattr(similarity, "deal_into_blocks", functools.partial(blocks.deal_into_blocks, block_rows=30))
    by_shingle = []
    list_pairs = similarity.pairs_within_groups
    monkeypatch.setattr(similarity, "pairs_within_groups", lambda items, *a, **k: by_shingle.append(items) or list_pairs(items, *a, **k))
    found = similarity.similarity_join(rows, threshold, frequent_docs=4)
    got = [tuple(r) for r in found.select("doc_a", "doc_b", "n_common", "n_union").collect()]
    assert len(got) == len(set(got)) and set(got) == want
    # No shingle of a whole template is left to be listed pair by pair.
    assert by_shingle[0].groupBy("shingle_id").count().where("count > 40").isEmpty()

    asked = spark.createDataFrame([(d,) for d in range(0, 150, 40)], "doc_id bigint")
    found = similarity.similarity_join(rows, threshold, touching=asked, frequent_docs=4)
    got = sorted(tuple(r) for r in found.select("doc_a", "doc_b", "n_common", "n_union").collect())
    assert got == sorted(w for w in want if {w[0], w[1]} & set(range(0, 150, 40)))


def _numbered_copies(spark, n: int):
    """``n`` documents that are all similar to each other."""
    return spark.range(n).selectExpr("id as doc_id", "explode(array(1, 2, 3, 4, 5, 6, 7, 8, 100 + id % 7)) as shingle_id").selectExpr(
        "doc_id", "cast(shingle_id as bigint) as shingle_id"
    )


def test_links_of_a_large_family_are_fewer_than_its_pairs(spark):
    links = similarity.similarity_join(_numbered_copies(spark, 300), 0.3, links_only=True).select("doc_a", "doc_b").collect()
    groups = {d: {d} for d in range(300)}
    for a, b in links:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    assert len(groups[0]) == 300 and len(links) == 299


def test_best_partners_are_found_without_all_pairs(spark):
    rows = _numbered_copies(spark, 300)
    pairs = similarity.similarity_join(rows, 0.3)
    few = similarity.similarity_join(rows, 0.3, best=5)
    assert few.count() < pairs.count() / 10
    got, want = (sorted(map(tuple, similarity.top_k_similar(p, 5).collect())) for p in (few, pairs))
    assert got == want and len(got) == 1500


def test_a_set_is_sent_to_few_blocks():
    # As many blocks for ten times the documents, until they no longer fit in a task's memory.
    assert blocks.number_of_blocks(24_000, 2_000_000) == blocks.number_of_blocks(240_000, 20_000_000) == 8
    assert blocks.number_of_blocks(24_000, 1 << 30) == 128


def test_common_counts_of_frequent_and_rare_values(monkeypatch):
    monkeypatch.setattr(blocks, "_SLICE", 50)
    rng = random.Random(3)
    sides = [[{0, 1} | {rng.randrange(2, 400) for _ in range(20)} for _ in range(n)] for n in (40, 25)]
    flat = [(np.repeat(np.arange(len(s)), [len(x) for x in s]), np.array([v for x in s for v in sorted(x)])) for s in sides]
    counts = blocks.common_counts(*flat, (40, 25))
    assert counts.tolist() == [[len(a & b) for b in sides[1]] for a in sides[0]]


def test_sets_are_not_sent_to_every_block_they_meet(spark, capsys):
    n = 8
    dealt = spark.createDataFrame([(d, 3, True, d // 2) for d in range(n)], "doc_id bigint, n bigint, asked boolean, block int")
    met = spark.createDataFrame(list(itertools.combinations_with_replacement(range(n // 2), 2)), "block_a int, block_b int")
    shared = spark.createDataFrame([(d, [1, 2, 3]) for d in range(n)], "doc_id bigint, shared array<bigint>")
    found = blocks.similar_in_blocks(dealt, met, shared, 0.3)
    found.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    # Only the list of blocks is shuffled, by its first column.
    assert all("doc_id" not in line and "block_b" not in line for line in shuffles)
    assert sorted((r.doc_a, r.doc_b) for r in found.collect()) == list(itertools.combinations(range(n), 2))


def test_pairs_left_out_where_they_are_found(spark):
    # Made-up sets, all similar: found in blocks with a low limit, by shingle with a high one.
    shingles = spark.createDataFrame([(d, s) for d in range(30) for s in [*range(9), 100 + d]], "doc_id bigint, shingle_id bigint")
    without = spark.createDataFrame([(1, 2), (1, 7), (5, 29), (5, 99)], "doc_a bigint, doc_b bigint")
    want = {(a, b) for a in range(30) for b in range(a + 1, 30)} - {(1, 2), (1, 7), (5, 29)}
    for frequent_docs in (2, 1000):
        pairs = similarity.similarity_join(shingles, 0.3, frequent_docs=frequent_docs, without=without).collect()
        assert len(pairs) == len(want) and {(r.doc_a, r.doc_b) for r in pairs} == want
