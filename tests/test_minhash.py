"""Shingling and MinHash against a plain-Python model."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from nearspark.operators import minhash

P = 2147483647


def _py_shingles(text):
    toks = re.findall(r"[^ \t\r\n]+", text or "")
    if not toks:
        return set()
    if len(toks) < 3:
        grams = [" ".join(toks)]
    else:
        grams = [" ".join(toks[i : i + 3]) for i in range(len(toks) - 2)]
    return {int(hashlib.md5(g.encode()).hexdigest()[:15], 16) for g in grams}


TEXTS = {
    1: "The quick  brown\tfox jumps",
    2: "  two words ",
    3: "",
    4: None,
    5: "Ünïcödé ελληνικά 漢字 — glued,punctuation!\r\nnext line",
    6: "one",
    7: "THE QUICK BROWN FOX JUMPS",
}


def test_coefficients_are_stable():
    a1, b1 = minhash.minhash_coefficients()[0]
    assert (a1, b1) == (720595612, 888759743)


def test_shingles_match_python(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string")
    got = {}
    for r in minhash.shingle_documents(docs).collect():
        got.setdefault(r.doc_id, set()).add(r.shingle_id)
    want = {d: _py_shingles(t) for d, t in TEXTS.items() if _py_shingles(t)}
    assert got == want


def test_signatures_match_python(spark):
    coeffs = minhash.minhash_coefficients()
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string")
    sigs = minhash.minhash_signatures(minhash.shingle_documents(docs))
    got = {(r.doc_id, r.row_id): r.signature for r in sigs.collect()}
    for d, text in TEXTS.items():
        ids = _py_shingles(text)
        for i, (a, b) in enumerate(coeffs, 1):
            if ids:
                assert got[(d, i)] == min((a * (s % P) + b) % P for s in ids)
            else:
                assert (d, i) not in got


def test_array_and_long_paths_agree(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string")
    ids = minhash.with_shingle_id_arrays(docs, "text").where(F.size("ids") > 0)
    in_place = ids.select("doc_id", minhash.signature_arrays_of(F.col("ids")).alias("signature"))
    grouped = minhash.minhash_signature_arrays(minhash.shingle_documents(docs))
    assert sorted(map(tuple, in_place.collect())) == sorted(map(tuple, grouped.collect()))


def test_whole_band_buckets_meet_only_on_equal_bands(spark):
    sigs = spark.createDataFrame(
        [(1, [1, 2, 3, 4]), (2, [1, 2, 9, 9]), (3, [7, 2, 3, 4])], "doc_id bigint, signature array<bigint>"
    )
    buckets = {(r.doc_id, r.band): r.bucket for r in minhash.band_buckets_of_arrays(sigs, 2).collect()}
    assert buckets[(1, 1)] == buckets[(2, 1)] and buckets[(1, 2)] != buckets[(2, 2)]
    assert buckets[(1, 2)] == buckets[(3, 2)] and buckets[(1, 1)] != buckets[(3, 1)]
    keys = {(r.doc_id, r.band): r.band_key for r in minhash.band_keys_of_arrays(sigs, 2).collect()}
    assert keys[(2, 2)] == "99"
