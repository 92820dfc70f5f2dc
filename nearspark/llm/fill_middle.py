"""Fill-in-the-middle training texts by scattering bytes to new places.

A text is cut twice, and its middle moves to the end behind a marker, so that a
model learns to fill gaps from both sides.  All texts of a batch are rewritten
together: what each byte moves by changes only at cuts, so the changes are noted
there, their running sum gives every byte's displacement, and one scatter builds
all outputs.  Restoring finds the markers and gathers the bytes back the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.plans.tables import load

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
_MARKER = len(PREFIX)
# Bytes whose displacements are held at a time, and texts rewritten together.
_WINDOW = 1 << 18
_BATCH_BYTES = 1 << 22


def _displaced(n_bytes: int, at: np.ndarray, moves: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Windows of positions with the places they move to; byte ``at[i]`` and those after it move by ``moves[i]`` more."""
    reached = 0
    for low in range(0, n_bytes, _WINDOW):
        high = min(low + _WINDOW, n_bytes)
        changes = np.zeros(high - low, dtype=np.int64)
        a, b = np.searchsorted(at, (low, high))
        np.add.at(changes, at[a:b] - low, moves[a:b])
        changes[0] += reached
        shift = np.cumsum(changes)
        reached = int(shift[-1])
        yield slice(low, high), np.arange(low, high) + shift


def _moves(starts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Changes of displacement at ``starts`` that take every section to its place."""
    return np.diff(places - starts, prepend=0)


def rearrange(texts: list[bytes], first: np.ndarray, second: np.ndarray, suffix_first: np.ndarray) -> list[bytes]:
    """Texts cut before bytes ``first`` and ``second``: prefix, suffix, middle, each behind its marker.

    With ``suffix_first`` the suffix comes before the prefix.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    begins = starts + 3 * _MARKER * np.arange(len(texts))
    suffixes = sizes - second
    prefix_at = begins + _MARKER + np.where(suffix_first, suffixes + _MARKER, 0)
    suffix_at = begins + _MARKER + np.where(suffix_first, 0, first + _MARKER)
    middle_at = begins + first + suffixes + 3 * _MARKER
    cuts = np.stack((starts, starts + first, starts + second), axis=1).ravel()
    moves = _moves(cuts, np.stack((prefix_at, middle_at, suffix_at), axis=1).ravel())
    source = np.frombuffer(b"".join(texts), dtype=np.uint8)
    out = np.empty(len(source) + 3 * _MARKER * len(texts), dtype=np.uint8)
    for marker, places in ((PREFIX, prefix_at), (SUFFIX, suffix_at), (MIDDLE, middle_at)):
        for i, byte in enumerate(marker.encode()):
            out[places - _MARKER + i] = byte
    for own, places in _displaced(len(source), cuts, moves):
        out[places] = source[own]
    ends = begins + sizes + 3 * _MARKER
    return [out[a:b].tobytes() for a, b in zip(begins, ends, strict=True)]


def restore(outputs: list[bytes]) -> list[bytes]:
    """The texts that ``rearrange`` got; no text may have held a marker."""
    source = np.frombuffer(b"".join(outputs), dtype=np.uint8)
    found = [_marker_places(source, marker) for marker in (PREFIX, SUFFIX, MIDDLE)]
    prefix_at, suffix_at, middle_at = (places + _MARKER for places in found)
    sizes = np.array([len(o) for o in outputs], dtype=np.int64) - 3 * _MARKER
    starts = np.cumsum(sizes) - sizes
    suffix_first = suffix_at < prefix_at
    first = np.where(suffix_first, middle_at, suffix_at) - _MARKER - prefix_at
    suffixes = np.where(suffix_first, prefix_at, middle_at) - _MARKER - suffix_at
    cuts = np.stack((starts, starts + first, starts + sizes - suffixes), axis=1).ravel()
    moves = _moves(cuts, np.stack((prefix_at, middle_at, suffix_at), axis=1).ravel())
    text = np.empty(int(sizes.sum()), dtype=np.uint8)
    for own, places in _displaced(len(text), cuts, moves):
        text[own] = source[places]
    return [text[a : a + n].tobytes() for a, n in zip(starts, sizes, strict=True)]


def _marker_places(source: np.ndarray, marker: str) -> np.ndarray:
    a, b, c = marker.encode()
    return np.flatnonzero((source[:-2] == a) & (source[1:-1] == b) & (source[2:] == c))


def _in_batches(rewrite: Callable[..., list[bytes]], texts: pd.Series, *columns: pd.Series) -> pd.Series:
    """``rewrite`` over groups of texts of bounded size."""
    out, low, size = [], 0, 0
    sizes = [len(t) for t in texts]
    for i, own in enumerate(sizes):
        size += own
        if size >= _BATCH_BYTES or i + 1 == len(sizes):
            out += rewrite(texts[low : i + 1].tolist(), *[c[low : i + 1].to_numpy() for c in columns])
            low, size = i + 1, 0
    return pd.Series([t.decode() for t in out], dtype=object)


def _rearranged(texts: pd.Series, first: pd.Series, second: pd.Series, forms: pd.Series) -> pd.Series:
    """Rewritten texts, from cuts in characters; plain ones stay."""
    moved = (forms != "plain").to_numpy()
    own, a, b = texts[moved], first[moved], second[moved]
    raw = pd.Series([t.encode() for t in own], dtype=object)

    def in_bytes(cuts: pd.Series) -> pd.Series:
        return pd.Series([c if len(r) == len(t) else len(t[:c].encode()) for t, r, c in zip(own, raw, cuts, strict=True)], dtype="int64")

    out = texts.copy()
    out[moved] = _in_batches(rearrange, raw, in_bytes(a), in_bytes(b), (forms[moved] == "spm").reset_index(drop=True)).to_numpy()
    return out


def _restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
    moved = (forms != "plain").to_numpy()
    out = outputs.copy()
    out[moved] = _in_batches(restore, pd.Series([t.encode() for t in outputs[moved]], dtype=object)).to_numpy()
    return out


def restored_text(output: Column, form: Column) -> Column:
    """The exact text that an output of ``fill_in_middle`` was made from."""
    return F.pandas_udf(_restored, "string")(output, form)


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    rearranged_percent: int = REARRANGED_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """``docs`` (doc_id, text) as fill-in-the-middle examples.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``; lengths count
    code points.  Form ``psm`` puts the prefix first, ``spm`` the suffix.  Texts
    stay ``plain``, with null lengths, if they are empty or null, if they hold a
    marker, or by lot.  Lots and cuts are drawn from a hash of seed and id alone,
    so reruns agree and rows with equal ids share them; a null id counts as an
    empty one.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def drawn(i: int) -> Column:
        return F.conv(F.substring(key, 8 * i + 1, 8), 16, 10).cast("bigint")

    text, n = F.col("text"), F.col("n")
    whole = (n == 0) | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (drawn(2) % 100 >= rearranged_percent)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.length("text").cast("bigint").alias("n")
    )
    cut = rows.select(
        "doc_id",
        "text",
        "n",
        F.when(whole, "plain").when(drawn(3) % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
        F.least(drawn(0) % (n + 1), drawn(1) % (n + 1)).alias("first"),
        F.greatest(drawn(0) % (n + 1), drawn(1) % (n + 1)).alias("second"),
    )
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "n",
        "form",
        F.when(moved, F.col("first")).alias("prefix_chars"),
        F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
        F.pandas_udf(_rearranged, "string")("text", "first", "second", "form").alias("output"),
    )


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle examples: form, cuts, and hashes of output and restored text."""
    examples = fill_in_middle(load(spark, tables_dir, "documents"))
    return examples.withColumn("restored", restored_text(F.col("output"), F.col("form"))).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
