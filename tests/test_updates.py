"""Stored tables that are updated, and the files and comparisons of document versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from nearspark.plans import corpus_jobs, matrix_jobs, signature_jobs
from nearspark.sources import shingles

DOCS = "doc_id bigint, fetched_at timestamp, body string"


def _t(hour):
    return dt.datetime(2026, 3, 1, hour)


def test_ingest_skips_finished_files_and_ignores_a_stopped_update(spark, scratch):
    # Made-up signature files: 1 and 3 are clean, 2 has a broken line.
    lines = spark.createDataFrame(
        [(1, 1, "1,1,5"), (2, 1, "1,1,5"), (2, 2, "1;1;5"), (3, 1, "(2,1,6)")], "batch_id bigint, line_no bigint, line string"
    )
    first = signature_jobs.signature_ingest(spark, lines.where("batch_id < 3"), scratch)
    assert [tuple(r) for r in first.collect()] == [(1, 1, 1, 1, 5)]
    # What an update leaves that stopped before its end.
    first.write.parquet(f"{scratch}/cells/update=n00000001-stopped")
    for _ in range(2):
        got = signature_jobs.signature_ingest(spark, lines, scratch)
        assert sorted(map(tuple, got.collect())) == [(1, 1, 1, 1, 5), (3, 1, 2, 1, 6)]
    rejects = spark.read.parquet(f"{scratch}/rejects").collect()
    assert [(r.batch_id, r.line_no, r.line) for r in rejects] == [(2, 2, "1;1;5")]


def test_pairs_follow_new_versions(spark, scratch):
    rows = [
        (1, _t(1), "a b c d e"),
        (2, _t(1), "a b c d e"),
        (3, _t(1), "a b c d f"),
        (4, _t(1), None),
        (2, _t(3), "v w x y z"),  # no longer similar to 1 and 3
        (2, _t(2), "a b c d e"),  # an older version that comes late
        (4, _t(2), "v w x y z"),
    ]
    table = f"{scratch}/pairs"
    want = [[(1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5)], [(1, 3, 0.5)], [(1, 3, 0.5)], [(1, 3, 0.5), (2, 4, 1.0)], [(1, 3, 0.5), (2, 4, 1.0)]]
    for part, pairs in zip((rows[:4], rows[4:5], rows[5:6], rows[6:], rows), want, strict=True):
        got = corpus_jobs.merge_similar_pairs(spark, spark.createDataFrame(part, DOCS), table)
        assert sorted(map(tuple, got.collect())) == pairs


def test_the_last_pair_can_go(spark, scratch):
    both = spark.createDataFrame([(1, _t(1), "a b c"), (2, _t(1), "a b c")], DOCS)
    assert corpus_jobs.merge_similar_pairs(spark, both.limit(0), scratch).count() == 0
    assert corpus_jobs.merge_similar_pairs(spark, both, scratch).count() == 1
    later = spark.createDataFrame([(1, _t(2), "x y z")], DOCS)
    assert corpus_jobs.merge_similar_pairs(spark, later, scratch).count() == 0
    assert corpus_jobs.merge_similar_pairs(spark, both, scratch).count() == 0


def test_excerpts_are_found_in_every_longer_text(spark):
    sets = [(1, [*range(20)]), (2, [*range(20)]), (3, [1, 2, 3, 4, 5]), (4, [1, 2, 3, 4, 99]), (5, [5, 4, 3, 2, 1]), (6, []), (7, [77])]
    df = spark.createDataFrame(sets, "doc_id bigint, ids array<bigint>")
    got = sorted(tuple(r) for r in corpus_jobs.contained_documents(df).collect())
    # Four of five shingles, as in document 4, are exactly 0.8 and not enough.
    assert got == [(part, whole, 5, 5, 1.0) for part in (3, 5) for whole in (1, 2)]


def test_versions_are_compared_with_the_one_before(spark):
    rows = [(1, _t(3), "a b c d"), (1, _t(1), "a b  c"), (1, _t(1), "a b  c"), (1, _t(2), "a b c"), (2, _t(1), "a"), (3, _t(1), None), (3, _t(2), " ")]
    got = corpus_jobs.version_similarity(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.fetched_at.hour, r.previous_fetched_at.hour, r.n_added, r.n_removed, r.jaccard) for r in got) == [
        (1, 2, 1, 0, 0, 1.0),
        (1, 3, 2, 1, 0, 0.5),
        (3, 2, 1, 0, 0, 0.0),
    ]


def test_matrix_files_become_signature_files_that_can_be_banded(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/matrix.txt", "w") as file:
        file.write("(5, 7, 1)\n5,7,0\n(5, 8)\n(6, 9)\n")
    lines = matrix_jobs.write_signature_files(spark, f"{scratch}/in", f"{scratch}/signatures")
    got = {(r.doc_id, r.row_id): r.line for r in lines.collect()}
    assert len(got) == 300 and got[7, 1] == "((1, 7), 196770509)"
    # All part files of the folder are one matrix, named by the folder.
    groups = signature_jobs.band_signature_files(spark, f"{scratch}/signatures", f"{scratch}/out", name_pattern="([^/]*)/[^/]*$")
    assert [7, 8] in [r.doc_ids for r in groups.collect()]


def test_a_broken_matrix_line_fails(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/matrix.txt", "w") as file:
        file.write("5,7\n5;8\n")
    with pytest.raises(Exception, match="not a line of a shingle matrix: 5;8"):
        shingles.read_shingle_files(spark, f"{scratch}/in").collect()
