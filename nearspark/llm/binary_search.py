"""Exact nearest neighbours of binary codes by multi-index hashing.

An embedding's code is the signs of its components.  Codes are cut into 16-bit
segments, and every code is posted once under the value of each segment.  Two
codes that differ by more than ``r`` bits in every one of ``m`` segments differ
by ``m * (r + 1)`` bits at least.  So the search runs in rounds of growing
radius ``r``: a round looks up the values that differ from the query's segment by
exactly ``r`` bits and computes the true distance of every code posted there.
A query leaves once its k-th best distance is below ``m * (r + 1)``, for then
nothing that it hasn't met can be nearer.

The index is divided by segment and by the leading bits of the value, so a query
is sent only to the parts that its radius reaches.  Equal codes are searched and
held as one.  Parts with many codes or many queries are split, so no task holds
more than about ``BLOCK_CODES`` of the one and ``BLOCK_QUERIES`` of the other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearspark.plans.tables import load
from nearspark.session import checkpoint_root

SEGMENT_BITS = 16
BLOCK_CODES = 1 << 16
BLOCK_QUERIES = 1 << 16
_COPY_SPLITS = 32

_VALUES = np.arange(1 << SEGMENT_BITS, dtype=np.int64)
_FLIPS = [_VALUES[np.bitwise_count(_VALUES) == radius] for radius in range(SEGMENT_BITS + 1)]
_FOUND = "asked binary, vec_id bigint, distance bigint"


def sign_code(vector: np.ndarray, bits: int) -> bytes:
    """Bit i tells whether component i is positive; missing components and padding are zero bits."""
    signs = np.zeros(math.ceil(bits / SEGMENT_BITS) * SEGMENT_BITS, dtype=bool)
    own = np.asarray(vector[:bits], dtype=float)
    signs[: len(own)] = own > 0
    return np.packbits(signs).tobytes()


def _sign_codes(bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"vec_id": batch["vec_id"], "code": [sign_code(v, bits) for v in batch["embedding"]]})

    return encode


def _segments(codes: pd.Series) -> np.ndarray:
    """One row of segment values per code."""
    return np.frombuffer(b"".join(codes), dtype=">u2").reshape(len(codes), -1).astype(np.int64)


def _search(radius: int, part_bits: int, k: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Looks up one part of the index for the queries sent to it; returns the ``k`` best ids for each."""
    low_bits = SEGMENT_BITS - part_bits
    flips = [f[f < 1 << low_bits] for f in _FLIPS]

    def search(key: tuple, queries: pd.DataFrame, codes: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"asked": [], "vec_id": [], "distance": []})]
        if len(queries) and len(codes):
            segment, part = key[:2]
            held, ids = _segments(codes["code"]), codes["ids"].to_numpy()
            low = held[:, segment] & ((1 << low_bits) - 1)
            order = np.argsort(low, kind="stable")
            held, ids = held[order], ids[order]
            starts = np.searchsorted(low[order], np.arange((1 << low_bits) + 1))
            for asked, query in zip(queries["code"], _segments(queries["code"]), strict=True):
                top, rest = divmod(int(query[segment]), 1 << low_bits)
                values = rest ^ flips[radius - (top ^ part).bit_count()]
                first, count = starts[values], starts[values + 1] - starts[values]
                rows = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                if not len(rows):
                    continue
                distances = np.bitwise_count(held[rows] ^ query).sum(axis=1, dtype=np.int64)
                if len(rows) > k:  # all that tie with the last stay, since ids decide among them
                    near = distances <= np.partition(distances, k - 1)[k - 1]
                    rows, distances = rows[near], distances[near]
                distances = np.repeat(distances, [len(i) for i in ids[rows]])
                found = np.concatenate(ids[rows])
                best = np.lexsort((found, distances))[:k]
                out.append(pd.DataFrame({"asked": asked, "vec_id": found[best], "distance": distances[best]}))
        return pd.concat(out[1:] or out)

    return search


def _by_segment(codes: DataFrame, bits: int) -> DataFrame:
    """One row per code and segment, with the segment's number and ``value``."""

    def value(segment: int) -> Column:
        return F.conv(F.hex(F.substring("code", 2 * segment + 1, 2)), 16, 10).cast("int")

    values = F.array(*[value(s) for s in range(math.ceil(bits / SEGMENT_BITS))])
    return codes.select("*", F.posexplode(values).alias("segment", "value"))


def _splits(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Into how many pieces of about ``size`` rows to cut each part."""
    return rows.groupBy("segment", "part").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))


def _each(n: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(n) - 1))


def nearest_by_code(codes: DataFrame, queries: DataFrame, k: int, bits: int) -> DataFrame:
    """The ``k`` nearest ids of every query code: ``asked, vec_id, distance``, ties by id.

    ``codes`` holds ``vec_id, code`` and ``queries`` distinct values of ``code``.
    """
    spark = codes.sparkSession
    segments = math.ceil(bits / SEGMENT_BITS)
    wanted = min(k, codes.count())
    # More than k ids of one code can never all be among the k nearest.
    first = Window.partitionBy("code").orderBy("vec_id")
    copies = codes.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k)
    held = copies.groupBy("code").agg(F.collect_list("vec_id").alias("ids")).checkpoint()
    part_bits = min(SEGMENT_BITS, math.ceil(math.log2(max(1, held.count() / BLOCK_CODES))))
    low_bits = SEGMENT_BITS - part_bits
    posted = _by_segment(held, bits).withColumn("part", F.shiftright("value", low_bits))
    code_splits = _splits(posted, BLOCK_CODES, "n_c").checkpoint()

    waiting = queries.checkpoint()
    best = spark.createDataFrame([], _FOUND)
    rank = Window.partitionBy("asked").orderBy("distance", "vec_id")
    for radius in range(SEGMENT_BITS + 1):
        if not wanted or waiting.isEmpty():
            break
        reached = [top for top in range(1 << part_bits) if radius - low_bits <= top.bit_count() <= radius]
        asked = _by_segment(waiting, bits).withColumn("top", F.explode(F.lit(reached)))
        asked = asked.withColumn("part", F.shiftright("value", low_bits).bitwiseXOR(F.col("top")))
        # One row per part of the index: 65,536 a segment at most, however many codes there are.
        splits = F.broadcast(_splits(asked, BLOCK_QUERIES, "n_q").join(code_splits, ["segment", "part"]))
        sent = asked.join(splits, ["segment", "part"]).select(
            "segment", "part", F.pmod(F.xxhash64("code"), "n_q").cast("int").alias("q"), _each("n_c").alias("c"), "code"
        )
        index = posted.join(splits, ["segment", "part"]).select(
            "segment", "part", _each("n_q").alias("q"), F.pmod(F.xxhash64("code"), "n_c").cast("int").alias("c"), "code", "ids"
        )
        place = ["segment", "part", "q", "c"]
        found = sent.groupBy(*place).cogroup(index.groupBy(*place)).applyInPandas(_search(radius, part_bits, k), _FOUND)
        # A code may be met under several segments and in several rounds.
        met = best.unionByName(found).distinct()
        best = met.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k).drop("rank").checkpoint()
        reach = best.groupBy("asked").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("last"))
        covered = reach.where((F.col("n") >= wanted) & (F.col("last") < segments * (radius + 1)))
        waiting = waiting.join(covered.select(F.col("asked").alias("code")), "code", "left_anti").checkpoint()
    return best


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = 10, bits: int | None = None) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each of ``queries`` (both vec_id, embedding).

    Returns ``query_id, rank, vec_id, distance``: the Hamming distance of the
    sign codes, smallest first, ties by id.  Codes cover the first ``bits``
    components, by default all of the longest vector.  A query doesn't find its own
    id.  Rows with a null id or vector are left out, missing components are zero
    bits, and of rows with equal ids the one with the smallest code counts.
    """
    checkpoint_root(vectors.sparkSession)
    if bits is None:
        longest = vectors.select(F.size("embedding").alias("n")).unionByName(queries.select(F.size("embedding").alias("n")))
        bits = longest.agg(F.max("n")).first()[0] or 0
    bits = max(1, bits)

    def coded(rows: DataFrame) -> DataFrame:
        known = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select("vec_id", "embedding")
        codes = known.mapInPandas(_sign_codes(bits), "vec_id bigint, code binary")
        return codes.groupBy("vec_id").agg(F.min("code").alias("code")).checkpoint()

    asking = coded(queries)
    # One more than k, since a query meets itself.
    nearest = nearest_by_code(coded(vectors), asking.select("code").distinct(), k + 1, bits)
    # Many queries may share one code, so each code's answer is spread over several tasks.
    asking = asking.withColumn("copy", F.pmod(F.xxhash64("vec_id"), F.lit(_COPY_SPLITS)).cast("int"))
    asking = asking.select(F.col("vec_id").alias("query_id"), F.col("code").alias("asked"), "copy")
    answers = nearest.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(_COPY_SPLITS - 1))))
    best = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (
        asking.join(answers, ["asked", "copy"])
        .where(F.col("vec_id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "distance")
    )


def nearest_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest embeddings, by sign code, of every embedding whose id is divisible by 50."""
    vectors = load(spark, tables_dir, "embeddings")
    return nearest_codes(vectors, vectors.where("vec_id % 50 = 0"))
