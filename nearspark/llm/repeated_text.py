"""Removal of passages that an earlier document already has, found with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  No task sees all texts, so documents are first cut
into *pieces* that bring equal strings together:

1. Every string of ``length`` bytes has an anchor, the one of its 16-byte parts
   with the smallest hash.  Neighbouring strings mostly share theirs; a run of them
   is a piece, and the anchor's hash is its mark.  Equal strings have equal anchors
   at equal places.
2. Marks are dealt out by value, about one for 17 bytes of text, with a hash of
   the piece.  A piece that a smaller document has as well is repeated as a
   whole, and one whose mark nobody else has is not.  Most text ends here.
3. What is left are different pieces with the same mark.  Two of them can have a
   string in common only if they agree for half a string on one side of the anchor,
   so those that don't are sorted out by small hashes of both sides.
4. The rest are the edges of copied passages, and edits within them.  They are dealt
   out by mark and joined to shards.  Each shard's suffix array is built by induced
   sorting, and common prefixes of neighbours in it show which strings are equal,
   and which document has each first.

Copies are no burden, however many: a task announces each piece once, for the
first of its documents that has it.  Pieces at the edges of a very common passage
all differ, so marks that are common in a sample are replaced by hashes of the
single strings, which spread.  The sample decides only how work is dealt out.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.llm.shingle_hash import mix64
from nearspark.llm.suffix_array import common_prefixes, suffix_array
from nearspark.plans.tables import load
from nearspark.session import checkpoint_root

LENGTH = 50
# Documents looked at for common marks, and the share of their marks that makes one common.
SAMPLE_DOCUMENTS = 20_000
COMMON_SHARE = 1e-5
_LEAST_COMMON = 20
_PART = 16
# Bytes of text for one mark, on average.
_MARK_EVERY = 17
_MARKS_A_TASK = 1 << 20
_MARK_BYTES = 4
# Bytes of text worked through together; places in such a block, with its overlap, fit in `_PLACE_BITS`.
_BLOCK = 1 << 17
_PLACE_BITS = 19
_BATCH_BYTES = 1 << 22
_SHARD_BYTES = 1 << 20

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_INVERSES = tuple(pow(base, -1, 1 << 64) for base in _BASES)
_BYTES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASES[0]))


@functools.lru_cache(maxsize=64)
def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < count``."""
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of ranges of ``values``, from differences of two running sums."""
    room = 1 << max(12, len(values).bit_length())
    out = np.zeros(len(starts), dtype=np.uint64)
    for base, inverse in zip(_BASES, _INVERSES, strict=True):
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(base, room)[: len(values)], out=sums[1:])
        out = mix64(out + (sums[stops] - sums[starts]) * _powers(inverse, room)[starts])
    return out


class Pieces(NamedTuple):
    """Runs of strings with one anchor: number of their text, mark, sides, hash, first start, and start after the last."""

    rows: np.ndarray
    marks: np.ndarray
    sides: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def _blocks(texts: Iterable[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts joined to blocks of bounded size: number of the text, place in it, and bytes.

    A long text comes in parts that overlap, so that every string is in one of them.
    """
    held, size = [], 0
    for row, text in enumerate(texts):
        for low in range(0, len(text) - length + 1, _BLOCK):
            held.append((row, low, text[low : low + _BLOCK + length - 1]))
            size += len(held[-1][2])
            if size >= _BLOCK:
                yield held
                held, size = [], 0
    if held:
        yield held


def _anchors(mixed: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` neighbours, the place of the smallest hash, the first of equal ones."""
    places = np.uint64((1 << _PLACE_BITS) - 1)
    least, width = mixed & ~places | np.arange(len(mixed), dtype=np.uint64), 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - window + width], least[window - width :])
    return (least & places).astype(np.int64)


def pieces(texts: Iterable[bytes], common: np.ndarray, length: int = LENGTH) -> Iterator[Pieces]:
    """The strings of ``length`` bytes in ``texts`` as pieces, block by block.

    A piece whose mark is in ``common`` (sorted) comes as single strings, marked
    by their hash.  ``sides`` has a small hash of half a string's bytes before the
    anchor and one of those after it, 0 where no string of the piece has them.
    """
    half = (length - _PART + 1) // 2
    for block in _blocks(texts, length):
        text_of, low, parts = zip(*block, strict=True)
        sizes = np.array([len(p) for p in parts])
        ends = np.cumsum(sizes)
        values, factor = _BYTES[np.frombuffer(b"".join(parts), dtype=np.uint8)], _BASES[0]
        grams = values
        for width in (1, 2, 4, 8):
            grams = grams[:-width] * np.uint64(factor) + grams[width:]
            factor = factor * factor % (1 << 64)
        mixed = mix64(grams)
        anchors = _anchors(mixed, length - _PART + 1)
        # A run also ends with its text; what starts too close to the end of a text is no string.
        new = np.concatenate(([True], anchors[1:] != anchors[:-1]))
        after = ends - length + 1
        new[ends[:-1]] = new[after[:-1]] = True
        starts = np.flatnonzero(new)
        stops = np.append(starts[1:], len(anchors))
        part = np.searchsorted(ends, starts, side="right")
        real = starts < after[part]
        starts, stops, part = starts[real], stops[real], part[real]
        at = anchors[starts]
        marks = mixed[at]

        near, top = min(half, _PART), len(grams) - 1
        sides = np.zeros((len(at), 2), dtype=np.uint8)
        for side, (sign, there) in enumerate(((-1, starts <= at - half), (1, stops - 1 + length >= at + _PART + half))):
            far, close = (grams[np.clip(at + sign * step, 0, top)] for step in (half, near))
            sides[:, side] = np.where(there, mix64(far * np.uint64(_BASES[1]) + close) % np.uint64(255) + np.uint64(1), 0)

        single = np.isin(marks, common) if len(common) else np.zeros(len(marks), dtype=bool)
        if single.any():
            counts = np.where(single, stops - starts, 1)
            starts, stops, part, marks, sides, single = (
                np.repeat(c, counts, axis=0) for c in (starts, stops, part, marks, sides, single)
            )
            starts = starts + np.arange(len(single)) - np.repeat(np.cumsum(counts) - counts, counts)
            stops = np.where(single, starts + 1, stops)
            sides[single] = 0
        keys = _hashes(values, starts, stops + length - 1)
        shift = np.array(low)[part] - (ends - sizes)[part]
        yield Pieces(np.array(text_of)[part], np.where(single, keys, marks), sides, keys, starts + shift, stops + shift)


def _marks_of(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Every document's distinct marks."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = np.empty(0, dtype=np.uint64)
        for batch in batches:
            for found in pieces(batch["text"], nothing, length):
                own = pd.DataFrame({"row": found.rows, "mark": found.marks.view(np.int64)})
                yield own.drop_duplicates()[["mark"]]

    return scan


def _common_marks(texts: DataFrame, n_docs: int, n_bytes: int, length: int) -> np.ndarray:
    """Marks that take more than ``COMMON_SHARE`` of all in a sample, which bounds their number."""
    if not n_docs:
        return np.empty(0, dtype=np.uint64)
    share = min(1.0, SAMPLE_DOCUMENTS / n_docs)
    least = max(_LEAST_COMMON, COMMON_SHARE * share * n_bytes / _MARK_EVERY)
    marks = texts.select("text").sample(share, seed=1).mapInPandas(_marks_of(length), "mark bigint")
    found = marks.groupBy("mark").count().where(F.col("count") > least).toPandas()
    return np.sort(found["mark"].to_numpy(dtype=np.int64).view(np.uint64))


def _announced(tasks: int, common: np.ndarray, length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Packed pieces by task: mark, sides, hash and document, or without a mark if an earlier document at hand has the piece."""

    def rows(held: list[tuple[np.ndarray, ...]]) -> Iterator[dict]:
        marks, sides, keys, docs = (np.concatenate(c) for c in zip(*held, strict=True))
        by = np.lexsort((docs, keys))
        marks, sides, keys, docs = marks[by], sides[by], keys[by], docs[by]
        first = np.concatenate(([True], keys[1:] != keys[:-1]))
        later = ~first & np.concatenate(([False], docs[1:] != docs[:-1]))
        # Of equal neighbours in one document the first stands for all.
        task = (marks[first] % np.uint64(tasks)).astype(np.int64)
        by = np.lexsort((docs[first], task))
        told = np.flatnonzero(first)[by]
        cuts = np.searchsorted(task[by], np.arange(tasks + 1))
        rest = (marks // np.uint64(tasks)).view(np.uint8).reshape(-1, 8)[:, :_MARK_BYTES]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if a < b:
                own = told[a:b]
                yield {"task": i} | {name: c[own].tobytes() for name, c in zip(_TOLD, (rest, sides, keys, docs), strict=True)}
        if later.any():
            yield {"task": int(docs[0] % tasks), "marks": b"", "sides": b"", "keys": keys[later].tobytes(), "docs": docs[later].tobytes()}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for found in pieces(batch["text"], common, length):
                held.append((found.marks, found.sides, found.keys, ids[found.rows]))
                size += len(found.marks)
                if size * _MARK_EVERY >= _BATCH_BYTES:
                    yield pd.DataFrame(list(rows(held)))
                    held, size = [], 0
        if held:
            yield pd.DataFrame(list(rows(held)))

    return scan


_TOLD = ("marks", "sides", "keys", "docs")


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the sorted columns."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _differing(groups: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Whether the group of each row has two values or more in every column; ``groups`` tells where they start."""
    starts = np.flatnonzero(groups)
    several = np.ones(len(starts), dtype=bool)
    for c in columns if len(starts) else ():
        several &= np.minimum.reduceat(c, starts) != np.maximum.reduceat(c, starts)
    return np.repeat(several, np.diff(starts, append=len(groups)))


def _answered(rows: pd.DataFrame) -> pd.DataFrame:
    """Pieces that an earlier document has (``whole``), and those that may share a string with others only."""

    def column(name: str, own: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name][own]), "<i8")

    told = rows["marks"].str.len() > 0
    ids, found = [column("docs", ~told)], [column("keys", ~told)]
    whole = [np.ones(len(ids[0]), dtype=bool)]
    if told.any():
        marks = np.frombuffer(b"".join(rows["marks"][told]), "<u4")
        sides = np.frombuffer(b"".join(rows["sides"][told]), np.uint8).reshape(-1, 2)
        keys, docs = column("keys", told), column("docs", told)
        by = np.lexsort((docs, keys, marks))
        marks, sides, keys, docs = marks[by], sides[by], keys[by], docs[by]
        new_key = _runs(marks, keys)
        earliest = docs[np.maximum.accumulate(np.where(new_key, np.arange(len(docs)), 0))]
        repeated = docs > earliest
        shown = repeated.copy()
        mixed = np.flatnonzero(_differing(_runs(marks), keys, docs))
        for side in sides.T:
            own = mixed[side[mixed] > 0]
            own = own[np.lexsort((side[own], marks[own]))]
            shown[own[_differing(_runs(marks[own], side[own]), keys[own], docs[own])]] = True
        ids.append(docs[shown])
        found.append(keys[shown])
        whole.append(repeated[shown])
    return pd.DataFrame({"doc_id": np.concatenate(ids), "key": np.concatenate(found), "whole": np.concatenate(whole)})


def _of_rows(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys that differ between rows."""
    return keys.view(np.uint64) ^ mix64(rows.astype(np.uint64) + np.uint64(1))


def _lookup(lists: pd.Series) -> Callable[[np.ndarray], np.ndarray]:
    """Tells which keys (see ``_of_rows``) are in the lists of their rows."""
    known = np.sort(_of_rows(np.concatenate(lists.tolist()).astype(np.int64), np.repeat(np.arange(len(lists)), lists.str.len())))

    def among(keys: np.ndarray) -> np.ndarray:
        return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(keys), dtype=bool)

    return among


def _sent(common: np.ndarray, length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Repeated ranges of bytes (without a piece), and pieces to compare with others of their mark."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, row_keys = batch["doc_id"].to_numpy(), batch["row_key"].to_numpy()
            is_whole, is_partly = _lookup(batch["whole"]), _lookup(batch["partly"])
            texts: dict[int, bytes] = {}

            def unpacked(packed=batch["packed"], n_bytes=batch["n_bytes"], texts=texts) -> Iterator[bytes]:
                for i, (data, size) in enumerate(zip(packed, n_bytes, strict=True)):
                    texts[i] = pa.decompress(data, size, "zstd", asbytes=True)
                    yield texts[i]

            for found in pieces(unpacked(), common, length):
                keys = _of_rows(found.keys, found.rows)
                whole = is_whole(keys)
                partly = np.flatnonzero(~whole & is_partly(keys))
                whole = np.flatnonzero(whole)
                # Repeated pieces that follow each other in a text make one range.
                joined = (np.diff(whole) == 1) & (np.diff(found.rows[whole]) == 0)
                first, last = whole[np.append(True, ~joined)[: len(whole)]], whole[np.append(~joined, True)[: len(whole)]]
                rows = np.concatenate((found.rows[first], found.rows[partly]))
                starts = np.concatenate((found.starts[first], found.starts[partly]))
                stops = np.concatenate((found.stops[last], found.stops[partly])) + length - 1
                cut = zip(found.rows[partly].tolist(), starts[len(first) :].tolist(), stops[len(first) :].tolist(), strict=True)
                yield pd.DataFrame(
                    {
                        # Ranges are final: they are dealt out by text.
                        "mark": np.concatenate((row_keys[found.rows[first]], found.marks[partly].view(np.int64))),
                        "doc_id": docs[rows],
                        "row_key": row_keys[rows],
                        "start": starts,
                        "length": stops - starts,
                        "piece": [b""] * len(first) + [texts[i][a:b] for i, a, b in cut],
                    }
                )
                for i in [i for i in texts if i < found.rows[-1]]:
                    del texts[i]

    return scan


def first_holders(texts: list[bytes], docs: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text and each string of ``length`` bytes in it, the smallest of ``docs`` that has the string."""
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int32) + 2
    ends = np.cumsum(sizes + 1) - 1
    joined[ends] = 1
    joined[-1] = 0
    order = suffix_array(joined)
    shared = common_prefixes(joined, order, length)[order]
    owner = np.repeat(docs, sizes + 1)
    groups = np.flatnonzero(shared < length)
    least = np.minimum.reduceat(owner[order], groups)
    first = np.empty(len(joined), dtype=np.int64)
    first[order] = np.repeat(least, np.diff(groups, append=len(order)))
    return [first[e - s : e - length + 1] for e, s in zip(ends, sizes, strict=True)]


def _covered(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Ranges of bytes that an earlier document has, from pieces sorted by mark."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        texts, docs = rows["piece"].to_numpy(), rows["doc_id"].to_numpy()
        kinds, distinct = pd.factorize(texts)
        least = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(least, kinds, docs)
        # Strings of one mark can only be equal to others of that mark.
        per_mark = pd.DataFrame({"mark": rows["mark"].to_numpy(), "kind": kinds}).drop_duplicates()
        mixed = per_mark["kind"][per_mark["mark"].duplicated(keep=False)].unique()
        first: dict[int, np.ndarray] = {}
        if len(mixed):
            first = dict(zip(mixed, first_holders([distinct[k] for k in mixed], least[mixed], length), strict=True))
        found = []
        for kind, doc_id, row_key, start, size in zip(kinds, docs, rows["row_key"], rows["start"], rows["length"], strict=True):
            if least[kind] < doc_id:
                ranges = [(0, size - length + 1)]
            elif kind in first and (earlier := first[kind] < doc_id).any():
                edges = np.flatnonzero(np.diff(earlier, prepend=False, append=False))
                ranges = edges.reshape(-1, 2).tolist()
            else:
                continue
            found += [(doc_id, row_key, start + a, start + b + length - 1) for a, b in ranges]
        return pd.DataFrame(found, columns=["doc_id", "row_key", "start", "stop"], dtype="int64")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            done = batch["length"] > batch["piece"].str.len()
            yield batch[done].assign(stop=batch["start"] + batch["length"])[["doc_id", "row_key", "start", "stop"]]
            batch = batch[~done]
            if not len(batch):
                continue
            held.append(batch)
            size += int(batch["length"].sum())
            if size >= _SHARD_BYTES:
                rows = pd.concat(held)
                whole = (rows["mark"] != rows["mark"].iloc[-1]).to_numpy()
                if whole.any():
                    yield search(rows[whole])
                held = [rows[~whole]]
                size = int(held[0]["length"].sum())
        if held:
            yield search(pd.concat(held))

    return scan


def _without(row_keys: pd.Series, packed: pd.Series, n_bytes: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    """Each text without the bytes in those of ``ranges`` that are its own, how many went, and in how many spans."""
    out = []
    for row_key, data, size, found in zip(row_keys, packed, n_bytes, ranges, strict=True):
        text = pa.decompress(data, size, "zstd", asbytes=True) if size else b""
        own = sorted((r["start"], r["stop"]) for r in (() if found is None else found) if r["row_key"] == row_key)
        kept, end, spans = [], 0, 0
        for start, stop in own:
            if start > end or not spans:
                kept.append(text[end:start])
                spans += 1
            end = max(end, stop)
        kept.append(text[end:])
        rest = b"".join(kept)
        out.append((rest, size - len(rest), spans))
    return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])


def remove_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes that lie in a repeated string of ``length`` bytes.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` is binary,
    since a cut can fall within a character.  Strings are repeated if a document
    with a smaller id has them anywhere; they overlap freely, don't cross
    documents, and are judged on the texts as they came.  A null text counts as
    empty.  Rows with equal ids don't take text from each other, and a row
    without an id neither loses text nor counts as another's earlier document.
    """
    if length < 2 * _PART:
        raise ValueError(f"length must be at least {2 * _PART}")
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit("")).cast("binary")
    pack = F.pandas_udf(lambda texts: texts.map(lambda t: pa.compress(t, "zstd", asbytes=True)), "binary")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), text.alias("text"))
    known = rows.where(F.col("doc_id").isNotNull() & (F.length("text") >= length))
    n_docs, n_bytes = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    common = _common_marks(known, n_docs, n_bytes, length)

    tasks = max(1, math.ceil(n_bytes / _MARK_EVERY / _MARKS_A_TASK))
    announced = known.select("doc_id", "text").mapInPandas(
        _announced(tasks, common, length), "task int, marks binary, sides binary, keys binary, docs binary"
    )
    # Never null and different for every id, so both joins below use one shuffle of the texts.
    lot = F.xxhash64("doc_id").alias("lot")
    answers = (
        announced.groupBy("task")
        .applyInPandas(_answered, "doc_id bigint, key bigint, whole boolean")
        .groupBy(lot)
        .agg(
            F.collect_list(F.when(F.col("whole"), F.col("key"))).alias("whole"),
            F.collect_list(F.when(~F.col("whole"), F.col("key"))).alias("partly"),
        )
    )
    packed = rows.select(lot, "doc_id", "row_key", F.length("text").alias("n_bytes"), pack("text").alias("packed"))
    sent = (
        packed.join(answers, "lot")
        .select("doc_id", "row_key", "n_bytes", "packed", "whole", "partly")
        .mapInPandas(_sent(common, length), "mark bigint, doc_id bigint, row_key bigint, start int, length int, piece binary")
    )
    ranges = (
        sent.repartition("mark")
        .sortWithinPartitions("mark")
        .mapInPandas(_covered(length), "doc_id bigint, row_key bigint, start bigint, stop bigint")
        .groupBy(lot)
        .agg(F.collect_set(F.struct("row_key", "start", "stop")).alias("ranges"))
    )
    without = F.pandas_udf(_without, "kept binary, n_removed bigint, n_spans bigint")
    return (
        packed.join(ranges, "lot", "left")
        .select("doc_id", F.col("n_bytes").cast("bigint").alias("n_bytes"), without("row_key", "packed", "n_bytes", "ranges").alias("new"))
        .select("doc_id", "n_bytes", "new.n_removed", "new.n_spans", "new.kept")
    )


def repeated_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it earlier documents already have, and a hash of the rest."""
    removed = remove_repeated_text(load(spark, tables_dir, "documents"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
