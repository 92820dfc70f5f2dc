"""Jobs whose result has no single exact statement, checked by the properties they promise."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from nearspark.plans import corpus_jobs, matrix_jobs, signature_jobs

from .test_hashing import model_buckets


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_within_bounds(spark, tables):
    est = matrix_jobs.approx_distinct_shingles_job(spark, tables)
    exact = matrix_jobs.shingle_sets_job(spark, tables).select("doc_id", "n_shingles")
    rows = est.join(exact, "doc_id", "full").collect()
    errors = [abs(r.n_distinct_est - r.n_shingles) / r.n_shingles for r in rows]
    assert len(rows) == exact.count()
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_approx_frequent_shingles_cover_the_frequent_ones(spark, tables):
    freq = matrix_jobs.shingle_document_frequency_job(spark, tables)
    n = matrix_jobs.shingle_sets_job(spark, tables).count()
    got = {r.shingle_id: r.est_docs for r in matrix_jobs.approx_frequent_shingles_job(spark, tables).collect()}
    exact = {r.shingle_id: r.n_docs for r in freq.collect()}
    assert {s for s, d in exact.items() if d >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.005 * n and abs(v - exact[s]) <= 0.05 * exact[s] for s, v in got.items())


def test_quantiles_have_the_promised_rank(spark, tables):
    sims = sorted(r.similarity for r in matrix_jobs.similar_pairs_job(spark, tables).collect())
    n = len(sims)
    for r in matrix_jobs.approx_similarity_quantiles_job(spark, tables).collect():
        at_or_below = sum(s <= r.value for s in sims) / n
        below = sum(s < r.value for s in sims) / n
        assert r.value in sims and at_or_below >= r.q - 0.01 and below <= r.q + 0.01


def test_per_cell_methods_match_the_python_model(spark, tables):
    cells = signature_jobs.assign_bands_job(spark, tables).select("line_no", "batch_id", "signature")
    for method, job in enumerate(
        [signature_jobs.bucket_rotate_xor_job, signature_jobs.bucket_byte_sum_job,
         signature_jobs.bucket_murmur_variant_job, signature_jobs.bucket_poly31_job], start=1
    ):
        got = job(spark, tables).join(cells, ["batch_id", "line_no"]).select("signature", "bucket").distinct()
        for r in got.collect():
            assert model_buckets(r.signature)[method - 1] == r.bucket


def test_assign_buckets_equals_one_method(spark, tables):
    drawn = sorted(map(tuple, signature_jobs.assign_buckets_job(spark, tables, seed=11).collect()))
    outputs = [sorted(map(tuple, signature_jobs.bucket_concat_mod_job(spark, tables).collect()))]
    for job in (signature_jobs.bucket_rotate_xor_job, signature_jobs.bucket_byte_sum_job,
                signature_jobs.bucket_murmur_variant_job, signature_jobs.bucket_poly31_job):
        outputs.append(sorted(map(tuple, job(spark, tables).select("batch_id", "band", "doc_id", "bucket").collect())))
    assert sum(drawn == o for o in outputs) == 1


def test_band_shape_choice_is_unique(spark, tables):
    rows = matrix_jobs.learn_band_shape_job(spark, tables).collect()
    assert len(rows) == 9 and sum(r.chosen for r in rows) == 1
    assert all(r.n_bands * r.rows_per_band == 100 for r in rows)


def test_classifier_beats_the_majority_label_on_held_out_pairs(spark, tables):
    metrics = {r.split: r for r in matrix_jobs.train_duplicate_classifier_job(spark, tables).collect()}
    labels = matrix_jobs.judged_pair_consensus_job(spark, tables).where(F.col("is_duplicate").isNotNull())
    share = labels.agg(F.avg(F.col("is_duplicate").cast("double"))).first()[0]
    assert metrics["held_out"].accuracy >= max(share, 1 - share)


def test_signature_index_merge_equals_current_signatures(spark, tables):
    merged = sorted(map(tuple, corpus_jobs.signature_index_merge_job(spark, tables).collect()))
    assert merged == sorted(map(tuple, corpus_jobs.minhash_signatures_job(spark, tables).collect()))
