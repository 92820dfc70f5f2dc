"""Shingling of text and MinHash signatures.

Text is cut into tokens (maximal runs of characters other than space, tab,
CR and LF), tokens into overlapping three-token shingles, and each shingle
is hashed to a 60-bit id with MD5.  A document that is one row of the input
table is shingled entirely inside its row, so shingling needs no shuffle.

MinHash uses the universal hashes ``h_i(x) = (a_i * (x mod P) + b_i) mod P``
with ``P = 2^31 - 1``; row ``i`` of a signature is the minimum of ``h_i`` over
the document's shingles.  Products stay below 2^62, so BIGINT arithmetic is
exact.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearspark.functions.hashing import md5_prefix_int

MERSENNE_PRIME = 2147483647
DEFAULT_NUM_HASHES = 100
DEFAULT_SEED = 42
SHINGLE_SIZE = 3
TOKEN_PATTERN = r"[^ \t\r\n]+"


def tokens(text: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, CR and LF; empty for null text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def shingles_of_tokens(toks: Column, size: int = SHINGLE_SIZE) -> Column:
    """Every ``size`` consecutive tokens joined by one space.

    A text with fewer tokens than ``size`` (but at least one) is one shingle
    of all its tokens; a text without tokens has none.  The windows are built
    by zipping ``size`` shifted slices of the token array, so no lambda reads
    the token array and the tokenizer runs once per text even after Catalyst
    inlines it.
    """
    n = F.size(toks)
    count = n - (size - 1)
    shifted = [F.slice(toks, k + 1, F.greatest(count, F.lit(1))) for k in range(size)]
    windows = F.transform(
        F.arrays_zip(*shifted),
        lambda z: F.concat_ws(" ", *[z[str(k)] for k in range(size)]),
    )
    return (
        F.when(n == 0, F.array().cast("array<string>"))
        .when(n < size, F.array(F.array_join(toks, " ")))
        .otherwise(windows)
    )


def shingle_ids_of_tokens(toks: Column, size: int = SHINGLE_SIZE) -> Column:
    """Distinct 60-bit shingle ids (first 15 hex digits of the shingle's MD5) of a token array."""
    return F.array_distinct(F.transform(shingles_of_tokens(toks, size), lambda s: md5_prefix_int(s)))


def with_shingle_id_arrays(docs: DataFrame, text_col: str, id_col: str = "doc_id", size: int = SHINGLE_SIZE) -> DataFrame:
    """``doc_id`` and an array ``ids`` of the document's distinct shingle ids, one row per input row.

    Tokens are materialised in a first projection so each text is scanned by
    the tokenizer once.
    """
    toks = docs.select(F.col(id_col).alias("doc_id"), tokens(text_col).alias("_tokens"))
    return toks.select("doc_id", shingle_ids_of_tokens(F.col("_tokens"), size).alias("ids"))


def explode_ids(df: DataFrame, array_col: Column | str = "ids", out_col: str = "shingle_id", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per element of ``array_col``, keeping the ``keep`` columns.

    ``explode`` makes the optimizer infer a ``size(array) > 0`` filter and
    push it below the projection that builds the array, down to the scan,
    where the whole tokenizer and hashing expression would run again inside
    the filter (and before any repartition).  ``explode_outer`` with a null
    check after the generator keeps the array built once per row.
    """
    out = df.select(*keep, F.explode_outer(array_col).alias(out_col))
    return out.where(F.col(out_col).isNotNull())


def shingle_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Long table ``(doc_id, shingle_id)``, one row per distinct shingle of each document.

    Expects one row per document; each row is shingled in place.
    """
    return explode_ids(with_shingle_id_arrays(docs, text_col, id_col))


def minhash_coefficients(num_hashes: int = DEFAULT_NUM_HASHES, seed: int = DEFAULT_SEED) -> list[tuple[int, int]]:
    """``(a_i, b_i)`` for ``i = 1 .. num_hashes`` derived from MD5 of ``'a:<seed>:<i>'`` and ``'b:<seed>:<i>'``."""

    def h(s: str) -> int:
        return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)

    p = MERSENNE_PRIME
    return [(h(f"a:{seed}:{i}") % (p - 1) + 1, h(f"b:{seed}:{i}") % p) for i in range(1, num_hashes + 1)]


def _hash_value(shingle: Column, a: int, b: int) -> Column:
    return (F.lit(a).cast("bigint") * F.pmod(shingle, F.lit(MERSENNE_PRIME)) + F.lit(b).cast("bigint")) % MERSENNE_PRIME


def _hasher(a: int, b: int):
    return lambda s: _hash_value(s, a, b)


def signature_arrays_of(ids: Column, num_hashes: int = DEFAULT_NUM_HASHES, seed: int = DEFAULT_SEED) -> Column:
    """MinHash signature of an array of shingle ids, as an array (null when the array is empty)."""
    coeffs = minhash_coefficients(num_hashes, seed)
    sig = F.array(*[F.array_min(F.transform(ids, _hasher(a, b))) for a, b in coeffs])
    return F.when(F.size(ids) > 0, sig)


def minhash_signature_arrays(
    shingles: DataFrame, num_hashes: int = DEFAULT_NUM_HASHES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``(doc_id, signature array)`` from a long ``(doc_id, shingle_id)`` table.

    One aggregation with a ``min`` per hash function: partial minima are
    combined map-side, so each document ships ``num_hashes`` numbers per
    partition through the shuffle however many shingles it has.
    """
    coeffs = minhash_coefficients(num_hashes, seed)
    mins = [F.min(_hash_value(F.col("shingle_id"), a, b)).alias(f"h{i}") for i, (a, b) in enumerate(coeffs, 1)]
    agg = shingles.groupBy("doc_id").agg(*mins)
    return agg.select("doc_id", F.array(*[F.col(f"h{i}") for i in range(1, num_hashes + 1)]).alias("signature"))


def explode_signatures(arrays: DataFrame, array_col: str = "signature") -> DataFrame:
    """Long ``(doc_id, row_id, signature)`` from signature arrays, ``row_id`` from 1."""
    return arrays.select("doc_id", F.posexplode(array_col).alias("pos", "signature")).select(
        "doc_id", (F.col("pos") + 1).cast("bigint").alias("row_id"), F.col("signature").cast("bigint")
    )


def minhash_signatures(shingles: DataFrame, num_hashes: int = DEFAULT_NUM_HASHES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Long MinHash signatures ``(doc_id, row_id, signature)`` of a ``(doc_id, shingle_id)`` table."""
    return explode_signatures(minhash_signature_arrays(shingles, num_hashes, seed))


def band_buckets_of_arrays(arrays: DataFrame, rows_per_band: int, array_col: str = "signature") -> DataFrame:
    """Whole-band buckets ``(doc_id, band, bucket)`` straight from signature arrays.

    Band ``j`` holds rows ``(j - 1) * r + 1 .. j * r``; its bucket is the
    first 15 hex digits of the MD5 of its values joined with ',' (the same
    buckets as :func:`nearspark.operators.banding.bucket_exact` on the long
    table, without a shuffle).
    """
    r = int(rows_per_band)
    sig = F.col(array_col)
    n_bands = F.ceil(F.size(sig) / F.lit(r)).cast("int")
    per_band = F.transform(
        F.sequence(F.lit(0), n_bands - 1),
        lambda j: md5_prefix_int(F.array_join(F.transform(F.slice(sig, j * r + 1, r), lambda v: v.cast("string")), ",")),
    )
    return arrays.where(F.size(sig) > 0).select("doc_id", F.posexplode(per_band).alias("pos", "bucket")).select(
        "doc_id", (F.col("pos") + 1).cast("bigint").alias("band"), "bucket"
    )


def band_keys_of_arrays(arrays: DataFrame, rows_per_band: int, array_col: str = "signature") -> DataFrame:
    """Method-0 band keys ``(band, doc_id, band_key, n_cells)`` straight from signature arrays.

    Band ``j`` concatenates rows ``(j - 1) * r + 1 .. j * r`` in row order
    without separator; the same keys as
    :func:`nearspark.operators.banding.band_keys` on the long table with
    ``first_row = 1``, without a shuffle.
    """
    r = int(rows_per_band)
    sig = F.col(array_col)
    n_bands = F.ceil(F.size(sig) / F.lit(r)).cast("int")
    per_band = F.transform(F.sequence(F.lit(0), n_bands - 1), lambda j: F.slice(sig, j * r + 1, r))
    return (
        arrays.where(F.size(sig) > 0)
        .select("doc_id", F.posexplode(per_band).alias("pos", "cells"))
        .select(
            (F.col("pos") + 1).cast("bigint").alias("band"),
            "doc_id",
            F.array_join(F.transform("cells", lambda v: v.cast("string")), "").alias("band_key"),
            F.size("cells").cast("bigint").alias("n_cells"),
        )
    )
