"""Document corpus operations: current versions, exact duplicates and dedup.

Fetched rows may repeat (re-sent copies) and a document may have several
versions; the current version is the one with the greatest ``fetched_at``,
whatever order the rows arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK_PATTERN = r"\A[ \t\r\n]*\z"


def _pick_version(rows: DataFrame, latest: bool, key: str = "doc_id", order: str = "fetched_at") -> DataFrame:
    others = [c for c in rows.columns if c not in (key, order)]
    packed = F.struct(F.col(order), *[F.col(c) for c in others])
    agg = F.max(packed) if latest else F.min(packed)
    return rows.groupBy(key).agg(agg.alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in [order, *others]]).select(
        *rows.columns
    )


def latest_versions(rows: DataFrame, key: str = "doc_id", order: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    A max over a struct led by ``order`` is combined map-side, so a document
    with very many rows still ships one row per partition through the shuffle.
    Rows equal in key and order are copies, so ties cannot disagree.  The
    result is idempotent: adding any already-seen rows changes nothing.
    """
    return _pick_version(rows, True, key, order)


def earliest_versions(rows: DataFrame, key: str = "doc_id", order: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value."""
    return _pick_version(rows, False, key, order)


def has_text(body: str = "body"):
    """True for a body that is neither null nor made only of space, tab, CR and LF."""
    return F.col(body).isNotNull() & ~F.col(body).rlike(BLANK_PATTERN)


def exact_duplicate_bodies(docs: DataFrame, body: str = "body") -> DataFrame:
    """Sets of documents whose bodies are exactly the same string.

    Blank and null bodies take no part.  One row per repeated body:
    ``doc_ids`` ascending and ``n_docs``.
    """
    return (
        docs.where(has_text(body))
        .groupBy(body)
        .agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids"), F.count(F.lit(1)).alias("n_docs"))
        .where(F.col("n_docs") >= 2)
        .select("doc_ids", "n_docs")
    )


def dedup_by_clusters(docs: DataFrame, clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep one document per cluster (the one whose id is the cluster id).

    ``clusters`` holds ``doc_id, cluster_id`` for clustered documents only.
    Returns ``(kept, dropped)``; ``dropped`` is ``doc_id, cluster_id``.
    """
    dropped = clusters.where(F.col("doc_id") != F.col("cluster_id"))
    kept = docs.join(dropped.select("doc_id"), "doc_id", "left_anti")
    return kept, dropped
