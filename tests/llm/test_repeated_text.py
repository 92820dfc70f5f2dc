"""Removal of repeated passages against a search for every string."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from nearspark.llm import repeated_text

LENGTH = 50


def _expected(rows):
    """Bytes removed, spans and what stays, by looking up every string of every row."""
    first = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - LENGTH + 1 if doc_id is not None else 0):
            own = raw[i : i + LENGTH]
            first[own] = min(doc_id, first.get(own, doc_id))
    out = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - LENGTH + 1 if doc_id is not None else 0):
            if first[raw[i : i + LENGTH]] < doc_id:
                gone[i : i + LENGTH] = [True] * LENGTH
        spans = sum(now and not before for before, now in zip([False, *gone], gone, strict=False))
        out.append((doc_id, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone, strict=True) if not g)))
    return out


def _rows():
    """Made-up texts with copies, shared passages, periodic stretches, short texts, nulls and repeated ids."""
    pick = random.Random(4)
    words = ["alpha", "beta", "gämma", "delta", "語", "zeta", "eta"]

    def prose(n):
        return " ".join(pick.choices(words, k=n)) + str(pick.random())

    passage = prose(40)
    texts = [prose(30) + passage + prose(30) for _ in range(30)] + [prose(60) for _ in range(10)]
    texts += [texts[3], texts[3], texts[7][20:-20], "a" * 700, "b" + "a" * 900, "ab" * 300, passage[:49], "", None, " ", passage + passage]
    ids = list(range(len(texts)))
    pick.shuffle(ids)
    rows = [(i * 1_000_003 - 7_000_000, t) for i, t in zip(ids, texts, strict=True)]
    return [*rows, rows[0], (rows[1][0], texts[3]), (None, texts[3]), (None, None)]


def _key(row):
    return (row[0] is None, row[0] or 0, *row[1:])


@pytest.mark.parametrize("common", [20, 2])
def test_removed_bytes_match_a_full_search(spark, monkeypatch, common):
    # Small sizes make most marks common, every batch a few texts and every shard a few pieces.
    monkeypatch.setattr(repeated_text, "_LEAST_COMMON", common)
    if common == 2:
        monkeypatch.setattr(repeated_text, "_BATCH_BYTES", 2000)
        monkeypatch.setattr(repeated_text, "_SHARD_BYTES", 500)
        monkeypatch.setattr(repeated_text, "_MARKS_A_TASK", 100)
        monkeypatch.setattr(repeated_text, "_BLOCK", 400)
    rows = _rows()
    # The last two columns clash with names that the operator uses itself.
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, packed string, starts int")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeated_text(docs).collect()]
    assert sorted(got, key=_key) == sorted(_expected(rows), key=_key)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_text.remove_repeated_text(docs).collect() == []


def test_short_strings_are_refused(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id bigint, text string")
    with pytest.raises(ValueError, match="at least 32"):
        repeated_text.remove_repeated_text(docs, length=20)


def test_job_reports_a_hash_of_what_stays(spark, tmp_path):
    rows = [(1, "x" * 10 + "common passage of more than fifty bytes, in both texts"), (2, "common passage of more than fifty bytes, in both texts!")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = repeated_text.repeated_text_job(spark, str(tmp_path)).orderBy("doc_id")
    want = spark.createDataFrame([(1, 64, 0, 0, rows[0][1]), (2, 55, 54, 1, "!")], "a long, b long, c long, d long, e string")
    assert got.collect() == want.select("a", "b", "c", "d", F.sha2("e", 256)).collect()
