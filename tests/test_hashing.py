"""Bucketing hashes against hand-checked vectors and a plain-Python model."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nearspark.functions import hashing as H

P = 101
# value -> expected buckets of methods 1 to 4 at p = 101
VECTORS = {
    0: (32, 48, 48, 33),
    1: (33, 49, 74, 32),
    7: (37, 55, 87, 36),
    12: (37, 99, 82, 69),
    21: (33, 99, 67, 64),
    -5: (5, 98, 46, 97),
    2147483646: (37, 20, 55, 68),
}


def _w(x: int) -> int:
    x &= 0xFFFFFFFF
    return x - (1 << 32) if x >= 1 << 31 else x


def _jmod(a: int, m: int) -> int:
    r = abs(a) % m
    return -r if a < 0 else r


def model_buckets(value: int, p: int = P) -> tuple[int, int, int, int]:
    codes = [ord(c) for c in str(value)]
    h = 0
    for c in codes:
        h = _w(h << 5) ^ (h >> 27) ^ c
    m1 = _jmod(h, p) & p
    m2 = sum(codes) % p
    h = p
    for c in codes:
        k = _w(c * -862048943)
        k = _w((_w(k << 15) | (h >> 17)) * 461845907)
        g = h ^ k
        h = _w((_w(g << 13) | (g >> 19)) * 5 - 430675100)
    h ^= len(codes)
    h = _w((h ^ (h >> 16)) * -2048144789)
    h = _w((h ^ (h >> 13)) * -1028477387)
    m3 = _jmod(h ^ (h >> 16), p)
    h = 0
    for c in codes:
        h = _w(31 * h + c)
    g = h ^ (h >> 20) ^ (h >> 12)
    m4 = (g ^ (g >> 7) ^ (g >> 4)) & p
    return m1, m2, m3, m4


def _spark_buckets(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    t = H.decimal_text("v")
    rows = df.select(
        "v",
        (H.rotate_xor_hash(t) % P).bitwiseAND(P),
        H.byte_sum(t) % P,
        H.murmur_variant_hash(t, P) % P,
        H.poly31_hash(t).bitwiseAND(P),
    ).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def test_check_vectors(spark):
    assert _spark_buckets(spark, list(VECTORS)) == VECTORS


def test_python_model_matches_vectors():
    assert {v: model_buckets(v) for v in VECTORS} == VECTORS


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=40))
def test_hashes_match_model(spark, values):
    got = _spark_buckets(spark, values)
    assert got == {v: model_buckets(v) for v in values}


def test_fold_of_long_key_matches_big_integer(spark):
    keys = ["1234567890" * 5, "0007", "9" * 77, "0"]
    got = spark.createDataFrame([(k,) for k in keys], "k string").select("k", H.fold_decimal_mod("k", 101)).collect()
    assert {r[0]: r[1] for r in got} == {k: int(k) % 101 for k in keys}
    assert (int("1234567890" * 5) % 101 + 20) % 101 == 66


@pytest.mark.parametrize("n,p", [(1, 1), (6, 7), (7, 7), (100, 101)])
def test_default_modulus(n, p):
    assert H.smallest_prime_at_least(n) == p
