"""Streaming jobs fed file by file, stopped and resumed from their checkpoints."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nearspark.operators import corpus, similarity
from nearspark.plans import corpus_jobs
from nearspark.sources import signatures as sigsrc
from nearspark.streaming import jobs

T0 = dt.datetime(2026, 3, 1)
DOC_SCHEMA = "doc_id bigint, origin string, lang string, body string, fetched_at timestamp, ingested_at timestamp"
LINE_SCHEMA = "batch_id bigint, line_no bigint, line string"


def _t(hours):
    return T0 + dt.timedelta(hours=hours)


# Rows in arrival order; doc 1 gets a newer version and then a late older one.
DOC_ROWS = [
    (1, "news", "en", "red green blue yellow", _t(1), _t(1.2)),
    (2, "news", "en", "red green blue yellow", _t(1.5), _t(1.6)),
    (2, "news", "en", "red green blue yellow", _t(1.5), _t(1.6)),
    (1, "news", "en", "red green blue purple", _t(3), _t(3.1)),
    (3, None, None, "", _t(3.5), _t(3.6)),
    (4, "blog", "fr", "red green blue yellow orange", _t(4), _t(4.1)),
    (1, "news", "en", "an old draft", _t(0.5), _t(30)),
    (3, None, None, "now with words here", _t(40), _t(40.5)),
]


def _write_parts(spark, rows, schema, folder, sizes):
    start = 0
    for i, n in enumerate(sizes):
        part = rows[start : start + n]
        start += n
        spark.createDataFrame(part, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"p{i}"))
        # each part folder's file is moved up so the stream sees one new file per part
        for name in os.listdir(os.path.join(folder, f"p{i}")):
            if name.endswith(".parquet"):
                os.replace(os.path.join(folder, f"p{i}", name), os.path.join(folder, f"part-{i:03d}.parquet"))


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*.parquet")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_latest_documents_resume(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write_parts(spark, DOC_ROWS[:4], DOC_SCHEMA, src, [2, 2])
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    _run(jobs.start_latest_documents(_stream(spark, DOC_SCHEMA, src), out, ck))
    _write_parts(spark, DOC_ROWS, DOC_SCHEMA, src, [2, 2, 2, 2])
    _run(jobs.start_latest_documents(_stream(spark, DOC_SCHEMA, src), out, ck))
    got = sorted(jobs.read_latest_documents(spark, out).collect())
    want = sorted(corpus.latest_versions(spark.createDataFrame(DOC_ROWS, DOC_SCHEMA)).collect())
    assert got == want


def test_out_of_order_and_dedup(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write_parts(spark, DOC_ROWS, DOC_SCHEMA, src, [3, 3, 2])
    _run(jobs.start_out_of_order_versions(_stream(spark, DOC_SCHEMA, src), scratch + "/ooo", scratch + "/ck1"))
    late = [(r.doc_id, r.delay) for r in jobs.read_out_of_order_versions(spark, scratch + "/ooo").collect()]
    assert late == [(1, (30 - 3.1) * 3600)]
    _run(jobs.start_resent_row_dedup(_stream(spark, DOC_SCHEMA, src), scratch + "/dd", scratch + "/ck2"))
    assert jobs.read_passed_rows(spark, scratch + "/dd").count() == len(set(DOC_ROWS))


def test_near_duplicate_alerts_match_batch_similarity(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write_parts(spark, DOC_ROWS, DOC_SCHEMA, src, [1, 2, 3, 2])
    _run(jobs.start_near_duplicate_alerts(_stream(spark, DOC_SCHEMA, src), scratch + "/out", scratch + "/ck"))
    got = sorted((r.doc_id, r.earlier_id, r.similarity) for r in jobs.read_near_duplicate_alerts(spark, scratch + "/out").collect())
    # First arrivals: doc 1 (first text), 2, 3 (empty), 4.
    first = spark.createDataFrame(DOC_ROWS, DOC_SCHEMA).where(F.col("ingested_at") < _t(5)).where(
        ~((F.col("doc_id") == 1) & (F.col("fetched_at") == _t(3)))
    )
    ids = corpus_jobs.with_shingle_ids(first.dropDuplicates(["doc_id"]), "body")
    batch = similarity.similarity_join(corpus_jobs.long_shingles(ids), 0.3).collect()
    want = sorted((r.doc_b, r.doc_a, r.similarity) for r in batch)
    assert got == want and got


def test_alerts_do_not_list_pairs_by_frequent_shingles(spark, scratch, monkeypatch):
    # Made-up texts of one template, in two files.
    rows = [(d, "a", "en", f"one two three four five six seven {d}", _t(1), _t(2 + d // 40)) for d in range(60)]
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write_parts(spark, rows, DOC_SCHEMA, src, [40, 20])
    listed, list_pairs = [], similarity.pairs_within_groups
    monkeypatch.setattr(similarity, "pairs_within_groups", lambda items, *a, **k: listed.append(items) or list_pairs(items, *a, **k))
    _run(jobs.start_near_duplicate_alerts(_stream(spark, DOC_SCHEMA, src), scratch + "/out", scratch + "/ck"))
    got = {(r.doc_id, r.earlier_id) for r in jobs.read_near_duplicate_alerts(spark, scratch + "/out").collect()}
    assert got == {(b, a) for b in range(60) for a in range(b)}
    assert listed and all(items.where("early").groupBy("shingle_id").count().where("count > 32").isEmpty() for items in listed)


def test_signature_ingest_and_groups_do_not_depend_on_cuts(spark, scratch):
    lines = [(1, i + 1, f"{i % 4},{i // 4},{(i * 7) % 3}") for i in range(40)] + [
        (2, 1, "1,1,1"),
        (2, 2, "1,2,1"),
        (2, 3, "bad line"),
    ]
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write_parts(spark, lines, LINE_SCHEMA, src, [10, 15, 16, 2])
    _run(jobs.start_signature_ingest(_stream(spark, LINE_SCHEMA, src), scratch + "/ing", scratch + "/ck1"))
    assert jobs.read_ingested_cells(spark, scratch + "/ing").count() == 42
    assert [r.line for r in jobs.read_quarantine(spark, scratch + "/ing").collect()] == ["bad line"]
    _run(jobs.start_candidate_groups(_stream(spark, LINE_SCHEMA, src), scratch + "/grp", scratch + "/ck2"))
    got = sorted((r.batch_id, tuple(r.doc_ids), r.n_buckets) for r in jobs.read_candidate_groups(spark, scratch + "/grp").collect())
    from nearspark.operators import candidates

    cells = sigsrc.read_signatures(spark.createDataFrame(lines, LINE_SCHEMA), reject_negative=True)
    want = sorted(
        (r.batch_id, tuple(r.doc_ids), r.n_buckets)
        for r in candidates.lsh_candidate_groups(cells, 20, 5, scope=["batch_id"]).collect()
    )
    assert got == want and all(b == 1 for b, _, _ in got)


def _replay_last_batch(checkpoint):
    """Forget that the newest micro-batch was committed, as when a run stops before the commit."""
    commits = os.path.join(checkpoint, "commits")
    newest = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(newest), f".{newest}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.mark.parametrize(
    "start, read",
    [
        (jobs.start_near_duplicate_alerts, jobs.read_near_duplicate_alerts),
        (jobs.start_resent_row_dedup, jobs.read_passed_rows),
        (jobs.start_out_of_order_versions, jobs.read_out_of_order_versions),
        (jobs.start_bucket_index_upsert, jobs.read_bucket_index),
        (jobs.start_latest_documents, jobs.read_latest_documents),
    ],
)
def test_a_replayed_micro_batch_changes_nothing(spark, scratch, start, read):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write_parts(spark, DOC_ROWS, DOC_SCHEMA, src, [3, 5])
    out, checkpoint = scratch + "/out", scratch + "/ck"
    _run(start(_stream(spark, DOC_SCHEMA, src), out, checkpoint))
    before = sorted(map(str, read(spark, out).collect()))
    _replay_last_batch(checkpoint)
    _run(start(_stream(spark, DOC_SCHEMA, src), out, checkpoint))
    assert before and sorted(map(str, read(spark, out).collect())) == before


def test_late_first_rows_pass_and_late_copies_are_reported_once(spark, scratch):
    # Newest arrivals first: the other two files come days late, one row twice.
    rows = [(1, "a", "en", "new", _t(90), _t(91)), (1, "a", "en", "old", _t(1), _t(99)), (1, "a", "en", "old", _t(1), _t(99)), (2, "a", "en", "x", _t(2), _t(3))]
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write_parts(spark, rows, DOC_SCHEMA, src, [1, 1, 2])
    _run(jobs.start_resent_row_dedup(_stream(spark, DOC_SCHEMA, src), scratch + "/dd", scratch + "/ck1"))
    assert sorted(r.body for r in jobs.read_passed_rows(spark, scratch + "/dd").collect()) == ["new", "old", "x"]
    _run(jobs.start_out_of_order_versions(_stream(spark, DOC_SCHEMA, src), scratch + "/ooo", scratch + "/ck2"))
    assert [(r.doc_id, r.delay) for r in jobs.read_out_of_order_versions(spark, scratch + "/ooo").collect()] == [(1, 8 * 3600.0)]
