"""Physical plans: no Python evaluation and no cartesian products in the core jobs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from nearspark.plans import corpus_jobs, matrix_jobs, signature_jobs

def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JOBS = [
    signature_jobs.bucket_members_job,
    signature_jobs.count_groups_job,
    matrix_jobs.similar_pairs_job,
    matrix_jobs.pair_jaccard_job,
    corpus_jobs.candidate_pairs_job,
    corpus_jobs.text_candidate_groups_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_in_the_jvm(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scan_prunes_columns(spark, data_root):
    df = matrix_jobs.select_documents_job(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "mark" not in read_schema
    assert "GreaterThanOrEqual(doc_id,0)" in plan and "LessThanOrEqual(doc_id,228)" in plan
