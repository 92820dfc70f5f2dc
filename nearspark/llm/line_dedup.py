"""Removal of lines that many documents share, without shuffling every line.

A line's key is the line without surrounding white space, with A-Z lower-cased.
Two Bloom filters of fixed size describe the keys of the whole corpus: one bit
array marks positions seen once, the other those seen in a second document.
Every key sets two positions, so a key of two documents always has both of its
positions in the second filter, and only keys that pass it (true repeats and a
few false alarms) are shuffled, counted exactly and looked up again.

Each task sends the positions of its own lines, four bytes a line at most; the
filters are merged segment by segment and only the finished second filter,
``filter_bytes`` long whatever the corpus, is given to all tasks.  With more
than about ten lines a byte it lets more and more unrepeated lines through to
the exact count, which makes the job slower but never changes its result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.plans.tables import load
from nearspark.session import checkpoint_root

FILTER_BYTES = 1 << 24
MIN_DOCUMENTS = 10
_SEGMENT_BITS = 1 << 16


def line_keys(text: bytes) -> list[bytes]:
    """A 16-byte hash of every line's key, in order; empty bytes for a blank line."""
    lines = text.lower().split(b"\n")
    return [hashlib.blake2b(k, digest_size=16).digest() if (k := line.strip()) else b"" for line in lines]


def _positions(keys: list[bytes], bits: int) -> np.ndarray:
    """The two filter positions of every key, one row a key."""
    halves = np.frombuffer(b"".join(keys), dtype="<u8").reshape(-1, 2)
    return (halves % np.uint64(bits)).astype(np.int64)


def _seen_positions(bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Positions that one task's documents set once and more often, by filter segment."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [k for text in batch["text"] for k in set(line_keys(text)) if k]
            if not keys:
                continue
            at, times = np.unique(_positions(keys, bits), return_counts=True)
            starts = np.flatnonzero(np.diff(at // _SEGMENT_BITS, prepend=-1))
            offsets = (at % _SEGMENT_BITS).astype("<u2")
            parts = [(offsets[a:b], times[a:b] > 1) for a, b in zip(starts, [*starts[1:], len(at)], strict=True)]
            yield pd.DataFrame(
                {
                    "segment": (at[starts] // _SEGMENT_BITS).astype(np.int32),
                    "seen": [p.tobytes() for p, _ in parts],
                    "again": [p[more].tobytes() for p, more in parts],
                }
            )

    return scan


def _merge_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The twice-seen bits of every segment that this task holds."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, seen, again in zip(batch["segment"], batch["seen"], batch["again"], strict=True):
            if segment not in once:
                once[segment], twice[segment] = np.zeros((2, _SEGMENT_BITS), dtype=bool)
            at = np.frombuffer(seen, dtype="<u2")
            twice[segment][at[once[segment][at]]] = True
            twice[segment][np.frombuffer(again, dtype="<u2")] = True
            once[segment][at] = True
    if twice:
        yield pd.DataFrame({"segment": list(twice), "bits": [np.packbits(b).tobytes() for b in twice.values()]})


def twice_seen_filter(texts: DataFrame, filter_bytes: int = FILTER_BYTES) -> np.ndarray:
    """The second filter as packed bits, from ``texts`` (text as UTF-8 binary)."""
    bits = filter_bytes * 8
    parts = texts.select("text").mapInPandas(_seen_positions(bits), "segment int, seen binary, again binary")
    merged = parts.repartition("segment").mapInPandas(_merge_segments, "segment int, bits binary")
    packed = np.zeros(filter_bytes, dtype=np.uint8)
    for row in merged.toLocalIterator():
        start = row["segment"] * _SEGMENT_BITS // 8
        packed[start : start + _SEGMENT_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return packed


def _suspects(packed: Column, bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Every document's distinct keys that pass the filter, one row a key."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = packed.value
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch["text"]):
                own = {k for k in line_keys(text) if k}
                keys.extend(own)
                rows.extend([row] * len(own))
            if keys:
                at = _positions(keys, bits)
                hit = ((filled[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)
                picked = batch.iloc[np.array(rows)[hit]]
                yield picked[["row_key", "doc_id"]].assign(key=np.array(keys, dtype=object)[hit])

    return scan


def _rewrite(texts: pd.Series, repeated: pd.Series, first_here: pd.Series) -> pd.DataFrame:
    """Each text without its repeated lines, its number of lines and of dropped lines."""
    out = []
    for text, drop, keep_first in zip(texts, repeated, first_here, strict=True):
        lines = text.split(b"\n")
        if drop is None or not len(drop):
            out.append((text.decode(), len(lines), 0))
            continue
        drop, once = set(drop), set(keep_first)
        kept = []
        for line, key in zip(lines, line_keys(text), strict=True):
            if key not in drop or key in once:
                kept.append(line)
                once.discard(key)
        out.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """``docs`` without the lines whose key occurs in ``min_documents`` rows or more.

    Returns a struct ``doc`` (the row as it came), ``text`` (the lines that
    stay, joined by line breaks), ``n_lines`` and ``n_dropped``.  With
    ``keep_first`` the document with the smallest id keeps the first
    occurrence of each repeated line; rows that share that id each keep one.

    Every row counts as a document, repeated rows too.  Blank lines always
    stay, and a null or empty text is one empty line.  ``min_documents`` must be at
    least 2.  Rows are matched by a hash of id and text: rows that are equal in
    both lose the same lines, so nulls and repeats need no special care.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), text.alias("text"))
    packed = spark.sparkContext.broadcast(twice_seen_filter(rows, filter_bytes))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    suspects = (
        rows.select("row_key", "doc_id", "text")
        .mapInPandas(_suspects(packed, filter_bytes * 8), f"row_key bigint, doc_id {id_type}, key binary")
        .checkpoint()
    )
    counted = suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
    repeated = counted.where(F.col("n") >= min_documents).select("key", "first_id").checkpoint()
    here = F.lit(keep_first) & (F.col("doc_id") == F.col("first_id"))
    by_row = (
        suspects.join(repeated, "key")
        .groupBy("row_key")
        .agg(F.collect_set("key").alias("drop"), F.collect_set(F.when(here, F.col("key"))).alias("once"))
    )
    rewrite = F.pandas_udf(_rewrite, "text string, n_lines bigint, n_dropped bigint")
    return (
        rows.join(by_row, "row_key", "left")
        .select("doc", rewrite("text", "drop", "once").alias("new"))
        .select("doc", "new.*")
    )


def without_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with all columns, ``text`` without its repeated lines, and ``n_chars``, if there, counted anew.

    A document that loses no line stays as it came, and none is removed.
    """
    cleaned = drop_repeated_lines(docs, min_documents)
    changed = F.col("n_dropped") > 0
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cleaned.select(
        *[F.when(changed, new[c]).otherwise(F.col("doc")[c]).alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns]
    )


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has, how many it loses, and a hash of the text that stays."""
    cleaned = drop_repeated_lines(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
