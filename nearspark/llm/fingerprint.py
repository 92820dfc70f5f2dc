"""Document fingerprints: bottom-k sketches of hashed five-word shingles.

A sketch keeps the ``k`` smallest shingle hashes of a text.  Sketches of parts
merge into the sketch of the whole, and two of them estimate resemblance
(Jaccard similarity), containment and the number of distinct shingles.  With
256 hashes the standard error of a resemblance is at most 0.03.

To see how fingerprints react to edits, every document is also compared with an
edited version, its last quarter replaced by the start of the next document,
and with that next document.  Neighbours are brought together by cutting the
ids into ranges and giving each range a copy of the first document of the next,
so each text is shuffled once and tasks read them in order, one at a time.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.llm.shingle_hash import shingle_set
from nearspark.plans.tables import load

SKETCH_SIZE = 256
_RANGE_DOCS = 500
_MAX_RANGES = 50_000
_RANGES_A_TASK = 8
_KEPT_BYTES = 6


def sketch(text: str, k: int = SKETCH_SIZE) -> np.ndarray:
    """The ``k`` smallest shingle hashes of a text, ascending, cut to 48 bits."""
    return shingle_set(text.encode())[:k] >> np.uint64(64 - 8 * _KEPT_BYTES)


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of both shingle sets together."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0 ** (8 * _KEPT_BYTES) / (float(a[k - 1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated Jaccard similarity; 1 for two empty texts, exact when both sets fit in a sketch."""
    both = merge(a, b, k)
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), both, True)) / len(both)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 for an empty ``a``."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, common / distinct_shingles(a, k))


def as_text(a: np.ndarray) -> str:
    """A sketch as text: 8 characters a hash."""
    raw = a.astype(">u8").tobytes()
    return base64.b64encode(np.frombuffer(raw, np.uint8).reshape(-1, 8)[:, 8 - _KEPT_BYTES :].tobytes()).decode()


def _with_next(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare every document with the one after it, in rows sorted by range and id."""
    held = None

    def result(row: tuple, after: tuple | None) -> tuple:
        text, own = row[3], row[4]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + (after[3][:cut] if after else "")
        changed = sketch(edited)
        return (
            row[2],
            len(text),
            hashlib.sha256(edited.encode()).hexdigest(),
            as_text(own),
            as_text(changed),
            resemblance(own, changed),
            resemblance(own, after[4]) if after else None,
        )

    for batch in batches:
        out = []
        for part, copied, doc_id, text in zip(batch["part"], batch["copied"], batch["doc_id"], batch["text"], strict=True):
            row = (part, copied, doc_id, text, sketch(text))
            if part < 0:
                out.append(result(row, None))
                continue
            if held and not held[1]:
                out.append(result(held, row))
            held = row
        yield pd.DataFrame(out, columns=_COLUMNS)


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _range_starts(docs: DataFrame) -> np.ndarray:
    """Ids that start each range of about ``_RANGE_DOCS`` documents, ascending."""
    ids = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"))
    ranges = min(_MAX_RANGES, math.ceil(ids.count() / _RANGE_DOCS))
    if not ranges:
        return np.empty(0, dtype=np.int64)
    shares = [i / ranges for i in range(ranges)]
    near = np.unique(np.array(ids.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0], dtype=np.int64))
    place = F.pandas_udf(lambda i: pd.Series(np.searchsorted(near, i, side="right")), "bigint")
    starts = ids.groupBy(place("doc_id").alias("part")).agg(F.min("doc_id").alias("start"))
    return np.sort(starts.toPandas()["start"].to_numpy(dtype=np.int64))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every row of ``docs`` (doc_id, text), of its edited text, and their likeness.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  The next document is the one with the next higher
    id (rows with equal ids follow each other by text), after the last the first.
    A null text counts as empty.  A row without an id has no next document: its
    edited text just lacks the last quarter and ``near_next`` is null.  Ids must
    be whole numbers.
    """
    starts = _range_starts(docs)

    def parts(ids: pd.Series) -> pd.Series:
        """The range of an id and, for an id that starts one, the range before it (the last for the first)."""
        own = np.searchsorted(starts, ids, side="right") - 1
        first = starts[own] == ids
        return pd.Series([[int(p), int((p - 1) % len(starts))] if f else [int(p)] for p, f in zip(own, first, strict=True)])

    text = F.coalesce("text", F.lit("")).alias("text")
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    known = docs.where(F.col("doc_id").isNotNull()).select(doc_id, text)
    placed = known.select(F.posexplode(F.pandas_udf(parts, "array<bigint>")("doc_id")).alias("copied", "part"), "*")
    placed = placed.withColumn("copied", F.col("copied") > 0).select("part", "copied", "doc_id", "text")
    lone = docs.where(F.col("doc_id").isNull()).select(
        (-1 - F.pmod(F.xxhash64("text"), F.lit(1 << 20))).alias("part"), F.lit(False).alias("copied"), doc_id, text
    )
    tasks = 1 + len(starts) // _RANGES_A_TASK
    rows = placed.unionByName(lone).repartition(tasks, "part").sortWithinPartitions("part", "copied", "doc_id", "text")
    return rows.mapInPandas(
        _with_next,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they react to an edit."""
    return fingerprints(load(spark, tables_dir, "documents"))
