"""Near-duplicate documents by joining MinHash signatures coordinate by coordinate.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; linked texts, directly or through others, form one
component.  The links are found in these steps:

1. Texts with equal shingle sets collapse to one representative.
2. A representative's signature has 64 coordinates, the minima of its shingles
   under 64 hash functions.  It is posted under its coordinate-value pairs, in
   an order that puts the rarest first.  Two texts that agree in at least
   ``MATCHES`` coordinates must share one of the rarest ``64 - MATCHES + 1``, so
   only this prefix is posted, and pairs that nobody else holds are skipped.
   Passages that many documents quote stay out of the prefixes that way.
3. Within a posting list, collisions are counted coordinate by coordinate, and
   members that can't reach ``MATCHES`` any more are skipped.  Texts that reach it
   are joined into families.  A pair at 0.75 agrees in 48 coordinates on average and
   misses ``MATCHES`` about once in two million.
4. Pages of one template reach it too.  So within a family finer sketches, the
   smallest shingle of each of 256 ranges of hashes, pick the candidates: pairs
   within five standard errors of 0.75.  Only these are compared on their full
   shingle sets, unless others connect them already, and only true links lead to
   the components.

Steps 3 and 4 walk each group as a graph search that compares a text with the
members not reached yet, so a group of n mutual copies takes about n
comparisons and emits fewer than n links instead of all its pairs.  A group
too large for a task is cut into parts, and every pair of parts is searched by
a task of its own, so no group, however large, is held in one place.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.llm.shingle_hash import mix64, shingle_set
from nearspark.operators.components import connected_components
from nearspark.plans.tables import load
from nearspark.session import checkpoint_root

COORDINATES = 64
MATCHES = 30
PERCENT = 75
RANGES = 256
STANDARD_ERRORS = 5
# A task holds two parts of a group at a time: at most this many signatures
# (64 bytes each) or shingles (8 bytes each) a part.
PART_SIGNATURES = 4096
PART_SHINGLES = 1 << 21
_STRIDE = 16

_FACTORS = mix64(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix64(np.arange(1001, COORDINATES + 1001, dtype=np.uint64))
_RANGE_STARTS = np.arange(RANGES, dtype=np.uint64) << np.uint64(56)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a shingle set under each of 64 hash functions (32 bits each)."""
    out = np.empty(COORDINATES, dtype=np.uint64)
    for i in range(COORDINATES):
        out[i] = (shingles * _FACTORS[i] + _SHIFTS[i]).min()
    return out >> np.uint64(32)


def range_minima(shingles: np.ndarray) -> np.ndarray:
    """One byte for the smallest shingle in each of 256 equal ranges of hashes, 0 for none; ``shingles`` are sorted."""
    first = np.searchsorted(shingles, _RANGE_STARTS)
    filled = first < np.append(first[1:], len(shingles))
    return np.where(filled, mix64(shingles[np.minimum(first, len(shingles) - 1)]) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)


def _describe(texts: pd.Series) -> pd.DataFrame:
    """Set size, a hash of the whole set, and the signature: coordinate-value pairs and low bytes."""
    out = []
    for text in texts:
        shingles = shingle_set(text)
        if len(shingles):
            values = signature(shingles)
            pairs = values | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32))
            set_key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
            out.append((len(shingles), set_key, pairs.astype(np.int64), values.astype(np.uint8).tobytes()))
        else:
            out.append((0, None, None, None))
    return pd.DataFrame(out, columns=["n_shingles", "set_key", "pairs", "marks"])


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of consecutive rows with equal ``part`` from batches sorted by it."""
    held: list[dict[str, np.ndarray]] = []

    def whole() -> dict[str, np.ndarray]:
        return held[0] if len(held) == 1 else {c: np.concatenate([h[c] for h in held]) for c in held[0]}

    for batch in batches:
        columns = {c: batch[c].to_numpy() for c in batch.columns}
        part = columns["part"]
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if held and held[0]["part"][0] != part[a]:
                yield whole()
                held = []
            held.append({c: values[a:b] for c, values in columns.items()})
    if held:
        yield whole()


def _search(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[np.ndarray]:
    """The sets of two or more members that links connect, as a full comparison would find them.

    ``linked(i, others)`` tells which of ``others`` member ``i`` is linked with.
    """
    waiting = np.arange(size)
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        done = 0
        while done < len(reached) and len(waiting):
            hit = linked(reached[done], waiting)
            reached.extend(waiting[hit].tolist())
            waiting = waiting[~hit]
            done += 1
        if len(reached) > 1:
            yield np.array(reached)


def _stars(groups: Iterator[tuple[np.ndarray, Iterator[np.ndarray]]]) -> Iterator[pd.DataFrame]:
    """Edges from the smallest id of each linked set to the others, for groups of ids and their sets.

    Groups with much the same members give much the same edges, which collapse.
    """
    hubs: list[np.ndarray] = []
    others: list[np.ndarray] = []

    def edges() -> pd.DataFrame:
        return pd.DataFrame({"src": np.concatenate(hubs), "dst": np.concatenate(others)}).drop_duplicates()

    for ids, found in groups:
        for members in found:
            own = np.sort(ids[members])
            hubs.append(np.repeat(own[:1], len(own) - 1))
            others.append(own[1:])
        if len(hubs) >= 10_000:
            yield edges()
            hubs, others = [], []
    if hubs:
        yield edges()


def colliding(columns: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` agree with member ``i`` in ``MATCHES`` of the signatures' ``columns``."""
    counts = np.zeros(len(others), dtype=np.int16)
    left = np.arange(len(others))
    # Short lists are counted in one go.
    stride = _STRIDE if len(others) > 100 else COORDINATES
    for first in range(0, COORDINATES, stride):
        some = columns[first : first + stride]
        counts[left] += (some[:, others[left]] == some[:, i, None]).sum(axis=0, dtype=np.int16)
        left = left[counts[left] + COORDINATES - first - stride >= MATCHES]
        if not len(left):
            break
    return counts >= MATCHES


def close_enough(minima: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` may be similar enough to member ``i``, going by the ranges in which either has a shingle."""
    own, theirs = minima[i], minima[others]
    ranges = ((theirs > 0) | (own > 0)).sum(axis=1)
    equal = ((theirs == own) & (own > 0)).sum(axis=1)
    share = PERCENT / 100
    return equal >= share * ranges - STANDARD_ERRORS * np.sqrt(share * (1 - share) * ranges)


def _agreeing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges between members of a posting list whose signatures agree in ``MATCHES`` coordinates."""

    def searched() -> Iterator[tuple[np.ndarray, Iterator[np.ndarray]]]:
        for group in _groups(batches):
            marks = np.frombuffer(b"".join(group["marks"]), dtype=np.uint8).reshape(-1, COORDINATES)
            yield group["node"], _search(len(marks), functools.partial(colliding, np.ascontiguousarray(marks.T)))

    return _stars(searched())


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges between members of a family whose full shingle sets are similar enough."""
    return _stars((group["node"], _connected_sets(group["shingles"])) for group in _groups(batches))


def similar_sets(shingles: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which members are similar enough, from the sorted shingles of each as bytes."""
    sets = [np.frombuffer(s, dtype=np.uint64) for s in shingles]

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        if not len(others):
            return np.zeros(0, dtype=bool)
        own, sizes = sets[i], np.array([len(sets[o]) for o in others])
        theirs = np.concatenate([sets[o] for o in others])
        found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
        return 100 * common >= PERCENT * (len(own) + sizes - common)

    return linked


def _connected_sets(shingles: np.ndarray) -> Iterator[np.ndarray]:
    """The sets of members that similarity connects; only candidates are compared in full."""
    similar = similar_sets(shingles)
    minima = np.stack([range_minima(np.frombuffer(s, dtype=np.uint64)) for s in shingles])

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        hit = close_enough(minima, i, others)
        hit[hit] = similar(i, others[hit])
        return hit

    return _search(len(shingles), linked)


def _in_parts(members: DataFrame, group: str, parts: Column, payload: str) -> DataFrame:
    """Rows ``part, node, payload``: each group once, or once for every pair of its parts.

    A member of a group in ``n`` parts goes to the ``n`` pairs that hold its own
    part.  ``part`` is a hash; two groups that share one are searched together,
    which adds comparisons and no false links.
    """
    own = F.pmod(F.xxhash64("node"), F.col("_parts"))
    pair = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1),
        lambda other: F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)),
    )
    return (
        members.withColumn("_parts", F.greatest(F.lit(1), F.ceil(parts)).cast("bigint"))
        .select(F.explode(pair).alias("part"), "node", payload)
        .repartition("part")
        .sortWithinPartitions("part")
    )


def _families(nodes: DataFrame) -> DataFrame:
    """``node, component``: representatives joined by signatures that agree often enough."""
    pairs = nodes.select("node", F.explode("pairs").alias("pair"))
    held = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").checkpoint()
    ranked = (
        pairs.join(held, "pair")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "pair"))).alias("shared"))
    )
    # Pairs nobody else holds are the rarest, so they fill the prefix first.
    room = F.size("shared") - (MATCHES - 1)
    prefix = ranked.where(room > 0).select("node", F.explode(F.slice("shared", F.lit(1), room)).alias("post"))
    posted = prefix.select("node", "post.*").join(nodes.select("node", "marks"), "node")
    lists = _in_parts(posted, "pair", F.col("holders") / PART_SIGNATURES, "marks")
    id_type = nodes.schema["node"].dataType.simpleString()
    return connected_components(lists.mapInPandas(_agreeing, f"src {id_type}, dst {id_type}"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its component of near duplicates.

    Returns ``doc_id, n_shingles, component_id, kept`` and ``content``, a hash of
    the text.  ``component_id`` is the smallest id in the component and ``kept``
    marks that document.  A null, empty or blank text has no shingles and is a
    component of its own.  A row with a null id is always kept, has a null
    component and links no others; rows with equal ids count as one document
    where that id is the smallest of their sets.  Ids must be whole numbers.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    describe = F.pandas_udf(_describe, "n_shingles bigint, set_key binary, pairs array<bigint>, marks binary")
    described = docs.select("doc_id", F.xxhash64("text").alias("content"), describe(text).alias("d")).select(
        "doc_id", "content", "d.*"
    )
    described = described.checkpoint()
    sets = (
        described.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("pairs", "marks", "n_shingles")])
        .checkpoint()
    )
    family = _families(sets)
    members = family.join(sets.select("node", "n_shingles"), "node")
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("total")).checkpoint()
    shingles = F.pandas_udf(lambda texts: texts.map(lambda t: shingle_set(t).tobytes()), "binary")
    # Another row with the id of a representative may have no words.
    full = (
        docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .select(F.col("doc_id").alias("node"), text.alias("text"))
        .join(members.join(sizes, "component"), "node")
        .select("node", "component", "total", shingles("text").alias("shingles"))
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    links = _in_parts(full, "component", F.col("total") / PART_SHINGLES, "shingles").mapInPandas(
        _similar, f"src {id_type}, dst {id_type}"
    )
    components = connected_components(links)
    by_set = (
        sets.select("set_key", "node")
        .join(components, "node", "left")
        .select("set_key", F.coalesce("component", "node").alias("component"))
        .checkpoint()
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        described.select("doc_id", "n_shingles", "set_key", "content")
        .join(by_set, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), "content")
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
        .select("doc_id", "n_shingles", "component_id", "kept", "content")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, and all columns as they came.

    Rows equal in id and text count as one; rows without an id stay.
    """
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id", "content").distinct()
    row = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("content"))
    kept = row.join(dropped, ["doc_id", "content"], "left_anti")
    return kept.dropDuplicates(["doc_id", "content"]).select("doc.*")


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near duplicates that each document belongs to."""
    return near_duplicates(load(spark, tables_dir, "documents")).drop("content")
