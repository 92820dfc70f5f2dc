"""Current versions, exact duplicates and dedup on rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from nearspark.operators import candidates, corpus, minhash
from nearspark.plans import corpus_jobs

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)
SCHEMA = "doc_id bigint, origin string, lang string, body string, fetched_at timestamp, ingested_at timestamp"


def _t(hours):
    return T0 + dt.timedelta(hours=hours)


ROWS = [
    (1, "news", "en", "alpha beta gamma delta", _t(1), _t(1.1)),
    (1, "news", "en", "alpha beta gamma delta", _t(1), _t(1.1)),  # re-sent copy
    (1, "news", "EN", "alpha beta gamma epsilon", _t(5), _t(5.1)),
    (1, "news", "en", "older version arriving late", _t(0), _t(200)),
    (2, None, "", "alpha beta gamma epsilon", _t(2), _t(2.1)),
    (3, "forum", None, "   \t\r\n", _t(2), _t(2.2)),
    (4, "forum", "de", None, _t(3), _t(3.1)),
    (5, "forum", "de", "ALPHA BETA GAMMA EPSILON", _t(3), _t(3.2)),
]


def test_latest_versions_newest_fetch_wins(spark):
    latest = {r.doc_id: r for r in corpus.latest_versions(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert latest[1].body == "alpha beta gamma epsilon" and latest[1].lang == "EN"
    assert len(latest) == 5 and latest[4].body is None


def test_latest_versions_is_idempotent(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    once = corpus.latest_versions(rows)
    again = corpus.latest_versions(once.unionByName(rows.limit(3)))
    assert sorted(once.collect()) == sorted(again.collect())


def test_exact_duplicate_bodies_ignore_blank_and_case(spark):
    docs = corpus.latest_versions(spark.createDataFrame(ROWS, SCHEMA))
    got = [(tuple(r.doc_ids), r.n_docs) for r in corpus.exact_duplicate_bodies(docs).collect()]
    assert got == [((1, 2), 2)]


def test_dedup_keeps_smallest_id_per_cluster(spark, scratch):
    docs = corpus.latest_versions(spark.createDataFrame(ROWS, SCHEMA))
    kept = corpus_jobs.dedup_corpus(spark, docs, scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    dropped = [(r.doc_id, r.cluster_id) for r in spark.read.parquet(f"{scratch}/dropped").collect()]
    assert dropped == [(2, 1)]
    again = corpus_jobs.dedup_corpus(spark, kept, scratch + "-again")
    assert again.count() == kept.count()


def test_copies_follow_the_cluster_of_one_of_them(spark):
    # 3,000 copies of one text, a similar text with a smaller id, a pair of copies and two texts alone.
    ids = [(i, [1, 2, 3, 4] if i % 2 else [4, 3, 2, 1]) for i in range(10, 3010)]
    ids += [(5, [1, 2, 3, 9]), (6, [50, 51]), (7, [51, 50]), (8, [60]), (9, [])]
    df = spark.createDataFrame(ids, "doc_id bigint, ids array<bigint>")
    got = {r.doc_id: r.cluster_id for r in corpus_jobs.near_duplicate_clusters(df).collect()}
    assert got == {5: 5, 6: 6, 7: 6} | dict.fromkeys(range(10, 3010), 5)


def test_current_documents_are_updated_in_place(spark, scratch):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    table = f"{scratch}/current"
    corpus_jobs.update_current_documents(spark, rows.where("doc_id < 4 and hour(fetched_at) < 5"), table, 0)
    want = sorted(map(str, corpus.latest_versions(rows).collect()))
    for run in (1, 1, 2):  # new rows, the same update repeated, and rows that are all known
        got = corpus_jobs.update_current_documents(spark, rows, table, run)
        assert sorted(map(str, got.collect())) == want


def test_large_sets_from_a_small_table_are_not_broadcast(spark, scratch, capsys):
    spark.range(2000).write.parquet(f"{scratch}/docs")
    ids = F.transform(F.sequence(F.lit(1), F.lit(2000)), lambda i: F.xxhash64("id", i))
    sets = corpus_jobs.materialise(spark.read.parquet(f"{scratch}/docs").select(F.col("id").alias("doc_id"), ids.alias("ids")))
    sets.join(sets.withColumnRenamed("ids", "other"), "doc_id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_current_origins_are_found_without_reading_texts(spark, scratch, capsys):
    rows = [(1, "mail", "a b c", 1), (1, "forum", "a b d", 2), (2, None, None, 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, origin string, body string, fetched_at bigint")
    table.write.parquet(f"{scratch}/corpus_docs.parquet")
    origins = corpus_jobs.current_origins(spark, scratch)
    origins.explain()
    assert "body" not in capsys.readouterr().out
    assert sorted(map(tuple, origins.collect())) == [(1, "forum"), (2, None)]


def test_candidate_pairs_are_counted_without_shuffling_them(spark, capsys):
    rows = [(d, [d % 2, d % 3, d % 2, d % 5]) for d in range(60)]
    signatures = spark.createDataFrame(rows, "doc_id bigint, signature array<bigint>")
    shapes = [(4, 1), (2, 2), (1, 4)]
    counted = candidates.count_candidate_pairs(signatures, shapes)
    counted.explain()
    assert "doc_a" not in capsys.readouterr().out
    got = {(r.shape_bands, r.shape_rows): r.n_candidates for r in counted.collect()}
    for n_bands, r in shapes:
        listed = candidates.candidate_pairs(minhash.band_buckets_of_arrays(signatures, r))
        assert got[n_bands, r] == listed.count() > 0
