"""Banding: cut signatures into bands and hash each band (or cell) to a bucket.

Signature cells are rows ``(scope..., row_id, doc_id, signature)``, where the
optional ``scope`` columns (for example ``batch_id``) separate independent
runs, such as one signature file each.  Bands never share buckets: a bucket
is always identified together with its band.

Five bucketing methods are offered:

* ``0`` (:func:`bucket_concat_mod`) concatenates a document's values in one
  band and reads them as one integer modulo ``p``; documents meet when that
  remainder is equal.
* ``1`` to ``4`` hash **every cell alone** with a string hash of its decimal
  text.  These are not textbook banding: one equal value anywhere in a band
  is a collision, and a document can collide with itself.
* :func:`bucket_exact` is textbook banding: documents meet only when all
  values of the band are equal.

``p`` defaults to the smallest prime at or above ``b * r``; pass ``modulus``
for a larger bucket space.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearspark.functions import hashing as H

PER_CELL_METHODS = {1: "rotate_xor", 2: "byte_sum", 3: "murmur_variant", 4: "poly31"}


def _check_shape(b: int, r: int) -> None:
    if b < 1 or r < 1:
        raise ValueError("the number of bands and rows per band must both be at least 1")


def bucket_modulus(b: int, r: int, modulus: int | None = None) -> int:
    """``modulus`` if given, else the smallest prime at or above ``b * r``."""
    _check_shape(b, r)
    if modulus is not None:
        if modulus < 1:
            raise ValueError("modulus must be positive")
        return modulus
    return H.smallest_prime_at_least(b * r)


def band_expr(rows_per_band: int, first_row: int = 1, row_col: str = "row_id") -> Column:
    """Band number ``(row - first_row) / r + 1`` with the division truncated toward zero.

    With ``first_row=1`` and rows starting at 0, row 0 falls in band 1, which
    then holds ``r + 1`` rows (band 0 when ``r = 1``).
    """
    if rows_per_band < 1:
        raise ValueError("rows_per_band must be at least 1")
    return (F.expr(f"({row_col} - {int(first_row)}) div {int(rows_per_band)}") + 1).cast("bigint")


def assign_bands(cells: DataFrame, rows_per_band: int, first_row: int = 1) -> DataFrame:
    """Add ``band`` to every signature cell; all other columns pass through."""
    return cells.withColumn("band", band_expr(rows_per_band, first_row))


def band_keys(banded: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Concatenate each document's values within each band into one digit string.

    One row per ``(scope..., band, doc_id)``: ``band_key`` joins the values'
    decimal text without separator, ordered by ``row_id`` and then value;
    repeated cells are all included.  ``n_cells`` counts them.  A band holds
    at most a few rows per document, so the gathered list stays small.
    """
    keys = [*scope, "band", "doc_id"]
    return banded.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("row_id", "signature"))).alias("_cells")
    ).select(
        *keys,
        F.array_join(F.transform("_cells", lambda c: c["signature"].cast("string")), "").alias("band_key"),
        F.size("_cells").cast("bigint").alias("n_cells"),
    )


def _with_scope(df: DataFrame, scope: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    if scope:
        return df, list(scope), False
    return df.withColumn("_run", F.lit(0)), ["_run"], True


def bucket_concat_mod(
    keys: DataFrame,
    b: int,
    r: int,
    modulus: int | None = None,
    scope: Sequence[str] = (),
    reject_negative_runs: bool = True,
) -> DataFrame:
    """Method 0: ``bucket = (band_key as an integer + b) % p`` per (band, document).

    The key is folded digit by digit, so keys of any length are exact.  A run
    (scope) holding a negative value has no integer key and yields no rows.
    Callers whose values are known to be non-negative (MinHash values, or
    cells read with ``reject_negative``) pass ``reject_negative_runs=False``
    to skip that check and the second pass over the keys it needs.
    """
    p = bucket_modulus(b, r, modulus)
    df, sc, added = _with_scope(keys, scope)
    ok = df
    if reject_negative_runs:
        negative_runs = df.where(F.col("band_key").contains("-")).select(*sc).distinct()
        ok = df.join(negative_runs, sc, "left_anti")
    out = ok.select(
        *sc,
        "band",
        "doc_id",
        ((H.fold_decimal_mod("band_key", p) + F.lit(b)) % F.lit(p)).cast("bigint").alias("bucket"),
    )
    return out.drop("_run") if added else out


def _per_cell_bucket(method: int, value: Column, p: int) -> Column:
    text = H.decimal_text(value)
    if method == 1:
        return (H.rotate_xor_hash(text) % p).bitwiseAND(p)
    if method == 2:
        return H.byte_sum(text) % p
    if method == 3:
        return H.murmur_variant_hash(text, p) % p
    if method == 4:
        return H.poly31_hash(text).bitwiseAND(p)
    raise ValueError(f"unknown per-cell bucketing method {method}")


def bucket_per_cell(banded: DataFrame, method: int, b: int, r: int, modulus: int | None = None) -> DataFrame:
    """Methods 1 to 4: one bucket per signature cell, hashed from its decimal text.

    Keeps every input column except ``row_id`` and ``signature`` and adds
    ``bucket``.  Method 1 is the shift-and-xor hash ANDed with ``p``, method 2
    the character-code sum modulo ``p``, method 3 the Murmur-like mix seeded
    with ``p`` modulo ``p`` and method 4 the base-31 hash with bit spreading
    ANDed with ``p``.  Methods 1 and 4 reach only ``2**popcount(p)`` buckets.
    """
    p = bucket_modulus(b, r, modulus)
    bucket = _per_cell_bucket(method, F.col("signature"), p).cast("bigint").alias("bucket")
    keep = [c for c in banded.columns if c not in ("row_id", "signature")]
    return banded.select(*keep, bucket)


def bucket_by_methods(banded: DataFrame, methods: Sequence[int], b: int, r: int, modulus: int | None = None) -> DataFrame:
    """Several per-cell methods in one pass: a row per cell and method, with ``method`` and ``bucket``."""
    p = bucket_modulus(b, r, modulus)
    buckets = [
        F.struct(
            F.lit(m).cast("bigint").alias("method"), _per_cell_bucket(m, F.col("signature"), p).cast("bigint").alias("bucket")
        )
        for m in methods
    ]
    keep = [c for c in banded.columns if c not in ("row_id", "signature")]
    return banded.select(*keep, F.inline(F.array(*buckets)))


def bucket_rotate_xor(banded: DataFrame, b: int, r: int, modulus: int | None = None) -> DataFrame:
    """Method 1 (see :func:`bucket_per_cell`)."""
    return bucket_per_cell(banded, 1, b, r, modulus)


def bucket_byte_sum(banded: DataFrame, b: int, r: int, modulus: int | None = None) -> DataFrame:
    """Method 2 (see :func:`bucket_per_cell`); there is no seed."""
    return bucket_per_cell(banded, 2, b, r, modulus)


def bucket_murmur_variant(banded: DataFrame, b: int, r: int, modulus: int | None = None) -> DataFrame:
    """Method 3 (see :func:`bucket_per_cell`)."""
    return bucket_per_cell(banded, 3, b, r, modulus)


def bucket_poly31(banded: DataFrame, b: int, r: int, modulus: int | None = None) -> DataFrame:
    """Method 4 (see :func:`bucket_per_cell`)."""
    return bucket_per_cell(banded, 4, b, r, modulus)


def choose_method(method: int, seed: int | None = None) -> int:
    """Resolve a method id; a negative id draws one of 0 to 4, reproducibly for a seed."""
    if method > 4:
        raise ValueError(f"unknown bucketing method {method}; use 0 to 4 or a negative id")
    if method < 0:
        return random.Random(seed).randrange(5)
    return method


def assign_buckets(
    banded: DataFrame,
    b: int,
    r: int,
    method: int = 0,
    modulus: int | None = None,
    seed: int | None = None,
    scope: Sequence[str] = (),
    reject_negative_runs: bool = True,
) -> DataFrame:
    """Bucket a banded table by method id: ``(scope..., band, doc_id, bucket)``.

    Method 0 gives one row per (band, document), methods 1 to 4 one row per
    cell.  A negative id picks one method once for the whole call.
    """
    chosen = choose_method(method, seed)
    if chosen == 0:
        return bucket_concat_mod(band_keys(banded, scope), b, r, modulus, scope, reject_negative_runs)
    return bucket_per_cell(banded, chosen, b, r, modulus).select(*scope, "band", "doc_id", "bucket")


def bucket_exact(signatures: DataFrame, rows_per_band: int, first_row: int = 1, scope: Sequence[str] = ()) -> DataFrame:
    """Textbook banding: one bucket per (document, band) from the whole band.

    ``bucket`` is the first 15 hex digits of the MD5 of the band's values in
    row order, joined with ',', read as an integer, so two documents share a
    bucket exactly when their values in that band are equal (up to a 60-bit
    hash collision).
    """
    banded = assign_bands(signatures, rows_per_band, first_row)
    keys = [*scope, "doc_id", "band"]
    return banded.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("row_id", "signature"))).alias("_cells")
    ).select(
        *keys,
        H.md5_prefix_int(F.array_join(F.transform("_cells", lambda c: c["signature"].cast("string")), ",")).alias(
            "bucket"
        ),
    )
