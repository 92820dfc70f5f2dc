"""From buckets to candidate groups and candidate pairs.

A bucket is identified by ``(scope..., band, bucket)``.  Its members are the
documents hashed into it, one entry per bucket row, so the per-cell methods
can list one document twice.  The banding job reports every distinct sorted
member list of the shared buckets with the number of buckets holding exactly
that list; whole groups are counted, never pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearspark.operators import banding
from nearspark.operators.pairs import pairs_within_groups


def bucket_members(buckets: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Documents of every bucket, numerically sorted with repeats kept.

    One row per ``(scope..., band, bucket)``: ``doc_ids`` and
    ``n_members``.  The list is gathered with a partial aggregate, so map-side
    combining happens before the shuffle.
    """
    return buckets.groupBy(*scope, "band", "bucket").agg(
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
        F.count(F.lit(1)).alias("n_members"),
    )


def shared_buckets(members: DataFrame) -> DataFrame:
    """Buckets with at least two entries (a document listed twice counts twice)."""
    return members.where(F.col("n_members") >= 2)


def canonical_groups(members: DataFrame) -> DataFrame:
    """Add ``members``: the ids in ascending numeric order joined with ';'.

    Numeric order puts 9 before 10, so equal member multisets get equal keys
    whatever order the documents arrived in.
    """
    return members.withColumn("members", F.array_join(F.sort_array("doc_ids"), ";"))


def count_groups(members: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count the buckets holding exactly the same sorted member list.

    One row per ``(scope..., doc_ids)`` with ``n_buckets``.  ``[2, 9]`` and
    ``[2, 9, 10]`` are different lists and are counted apart.
    """
    return members.groupBy(*scope, F.sort_array("doc_ids").alias("doc_ids")).agg(
        F.count(F.lit(1)).alias("n_buckets")
    )


def bucket_size_profile(members: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Number of buckets of each size, singletons included."""
    return members.groupBy(*scope, "n_members").agg(F.count(F.lit(1)).alias("n_buckets"))


def oversized_buckets(buckets: DataFrame, max_bucket_size: int = 20, scope: Sequence[str] = ()) -> DataFrame:
    """Buckets with more than ``max_bucket_size`` entries and their distinct documents, by counts alone."""
    per_doc = buckets.groupBy(*scope, "band", "bucket", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_doc.groupBy(*scope, "band", "bucket").agg(F.sum("n").alias("n_members"), F.count(F.lit(1)).alias("n_distinct"))
    return sizes.where(F.col("n_members") > max_bucket_size)


def lsh_candidate_groups(
    cells: DataFrame,
    b: int,
    r: int,
    method: int = 0,
    modulus: int | None = None,
    first_row: int = 1,
    scope: Sequence[str] = (),
    seed: int | None = None,
) -> DataFrame:
    """The banding job: counted candidate groups from signature cells.

    Bands the cells, buckets them by ``method``, gathers bucket members,
    keeps shared buckets and counts identical sorted member lists.  The whole
    job is one lazy plan with three aggregations (two for the per-cell
    methods).
    """
    banded = banding.assign_bands(cells, r, first_row)
    buckets = banding.assign_buckets(banded, b, r, method, modulus, seed, scope)
    return count_groups(shared_buckets(bucket_members(buckets, scope)), scope)


def candidate_pairs(buckets: DataFrame, scope: Sequence[str] = (), chunk_rows: int | None = None) -> DataFrame:
    """Distinct document pairs sharing a bucket in at least one band.

    One row per ``(scope..., doc_a, doc_b)`` with ``doc_a < doc_b`` and
    ``n_bands``, the number of bands in which they share a bucket.  Large
    buckets are split over several tasks (see :mod:`nearspark.operators.pairs`).
    """
    distinct = buckets.select(*scope, "band", "bucket", "doc_id").distinct()
    kwargs = {} if chunk_rows is None else {"chunk_rows": chunk_rows}
    pairs = pairs_within_groups(distinct, [*scope, "band", "bucket"], "doc_id", **kwargs)
    return pairs.groupBy(*scope, F.col("a").alias("doc_a"), F.col("b").alias("doc_b")).agg(
        F.count_distinct("band").alias("n_bands")
    )


def count_candidate_pairs(signatures: DataFrame, shapes: Sequence[tuple[int, int]]) -> DataFrame:
    """Number of distinct whole-band candidate pairs for each ``(n_bands, rows_per_band)`` of ``shapes``.

    ``signatures`` holds ``doc_id, signature``, a row for each document.  Returns
    ``shape_bands, shape_rows, n_candidates`` for shapes with candidates.  A pair
    counts only in the first band it shares, which the task that lists it can tell
    from the earlier bands' buckets.  So pairs are neither shuffled nor stored.
    """
    items = None
    for n_bands, r in shapes:
        bands = F.array(*[F.xxhash64(F.lit(j), *[F.get("signature", F.lit(j * r + k)) for k in range(r)]) for j in range(n_bands)])
        listed = signatures.select("doc_id", bands.alias("_bands"), F.posexplode(bands).alias("band", "bucket"))
        of_shape = listed.select(
            F.lit(n_bands).alias("shape_bands"),
            F.lit(r).alias("shape_rows"),
            "band",
            "bucket",
            "doc_id",
            F.slice("_bands", F.lit(1), F.col("band")).alias("earlier"),
        )
        items = of_shape if items is None else items.unionByName(of_shape)
    pairs = pairs_within_groups(
        items,
        ["shape_bands", "shape_rows", "band", "bucket"],
        "doc_id",
        carry=["earlier"],
        condition=lambda left, right: ~F.arrays_overlap(left["earlier"], right["earlier"]),
    )
    return pairs.groupBy("shape_bands", "shape_rows").agg(F.count(F.lit(1)).alias("n_candidates"))


def group_links(groups: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Edges linking each grouped document to the smallest id of its group.

    A star per group connects exactly the same documents as all pairs of the
    group, with one edge per member instead of a quadratic number.
    """
    exploded = groups.select(*scope, F.array_min("doc_ids").alias("hub"), F.explode("doc_ids").alias("doc_id"))
    return exploded.select(*scope, F.col("hub").alias("src"), F.col("doc_id").alias("dst")).distinct()
