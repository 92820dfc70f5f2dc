"""Clusters of vectors around centroids, with distances from bit planes.

Components are turned into whole numbers, and the vectors are stored as bit
planes: one 64-bit word holds the same bit of all 64 components.  The product of
two vectors is then a weighted sum of the bits that two planes share, which is
exact, and squared distances follow from it.  Each round reads the packed
vectors once; a task sends only counts and sums of its part, so clusters of any
size are no burden, and the driver holds nothing but the centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.plans.tables import load
from nearspark.session import checkpoint_root, stored

COMPONENTS = 64
SCALE = 1024
# Squared distances of components below this fit in 64 bits.
LARGEST = 1 << 27


def pack_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 whole numbers as ``planes`` words each; word ``i`` has their bits of weight ``2 ** i``, the last their signs."""
    bits = (numbers[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack_planes(words: np.ndarray) -> np.ndarray:
    """The whole numbers again, one row of 64 for each row of words."""
    raw = np.ascontiguousarray(words.astype("<u8")).view(np.uint8).reshape(len(words), words.shape[1], 8)
    bits = np.unpackbits(raw, axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits, _weights(words.shape[1]))


def _weights(planes: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot product of every packed row of ``a`` with every packed row of ``b``."""
    weights = _weights(a.shape[1])
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for plane, weight in enumerate(weights):
        shared = np.bitwise_count(a[:, plane, None, None] & b[None])
        total += weight * (shared @ weights)
    return total


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller of equally near ones) and its squared distance."""
    weights = _weights(vectors.shape[1])
    shared = np.bitwise_count(vectors[:, :, None] & vectors[:, None, :])
    squares = (shared @ weights) @ weights
    own = np.diagonal(products(centroids, centroids))
    distances = squares[:, None] + own[None] - 2 * products(vectors, centroids)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(vectors)), nearest]


def _words(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype="<u8").reshape(len(column), -1)


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Number and component sums of this task's vectors by cluster (component -1 has the number)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centroids), COMPONENTS + 1), dtype=np.int64)
        for batch in batches:
            if len(batch):
                vectors = _words(batch["planes"])
                nearest, _ = _nearest(vectors, centroids)
                np.add.at(total, nearest, np.pad(unpack_planes(vectors), ((0, 0), (1, 0)), constant_values=1))
        cluster, component = np.nonzero(total)
        yield pd.DataFrame({"cluster": cluster, "component": component - 1, "total": total[cluster, component]})

    return scan


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster and squared distance of every vector (vec_id, embedding) with 64 finite components.

    Components count as ``floor(1024 * x)``.  The first centroids are the vectors
    whose ids have the smallest hashes with ``seed``; each round assigns all
    vectors and moves every centroid to the rounded-down mean of its own.
    Returns ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256``; the inertias sum distances over a cluster and over all,
    and are null if 64 bits can't hold them.

    Left out are null vectors, those of another length, and those with a null
    or non-finite component or one of 131,072 or more either way, whose
    distances 64 bits may not hold.  Repeated rows count each.  Vectors without
    an id are assigned, and start a cluster only if there are too few others.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    # A null or NaN fails the comparison.
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST // SCALE, F.lit(False)))
    numbers = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    usable = F.when(F.size("embedding") == COMPONENTS, fits).otherwise(False)
    kept = vectors.where(usable).select("vec_id", numbers.alias("numbers"))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    largest = kept.agg(F.max(F.array_max(F.transform("numbers", lambda x: F.greatest(x, -x - 1))))).first()[0]
    first = kept.orderBy(lot.asc_nulls_last(), "numbers").limit(clusters).collect()
    # One more plane than the largest number needs, for signs.
    planes = int(largest or 0).bit_length() + 1

    def pack(column: pd.Series) -> pd.Series:
        return pd.Series([words.tobytes() for words in pack_planes(np.stack(column.to_numpy()), planes)], dtype=object)

    packed = stored(kept.select("vec_id", F.pandas_udf(pack, "binary")("numbers").alias("planes")), "vector-planes")
    centroids = np.array([row["numbers"] for row in first], dtype=np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds if len(centroids) else 0):
        parts = packed.select("planes").mapInPandas(_sums(pack_planes(centroids, planes)), "cluster int, component int, total bigint")
        moved = np.zeros((len(centroids), COMPONENTS + 1), dtype=np.int64)
        for row in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():
            moved[row["cluster"], row["component"] + 1] = row["total"]
        counts = moved[:, :1]
        centroids = np.where(counts > 0, moved[:, 1:] // np.maximum(counts, 1), centroids)

    final = pack_planes(centroids, planes)

    def assign(column: pd.Series) -> pd.DataFrame:
        nearest, distance = _nearest(_words(column), final)
        return pd.DataFrame({"cluster": nearest, "distance": distance})

    assigned = packed.select("vec_id", F.pandas_udf(assign, "cluster int, distance bigint")("planes").alias("a")).select("vec_id", "a.*")
    names = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    hashes = spark.createDataFrame(names, "cluster int, centroid_sha256 string")
    by_cluster = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    overall = by_cluster.agg(F.try_sum("cluster_inertia").alias("inertia"))
    # One row a cluster: small whatever the number of vectors.
    totals = hashes.join(by_cluster, "cluster").join(F.broadcast(overall))
    return assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return cluster_vectors(load(spark, tables_dir, "embeddings"))
