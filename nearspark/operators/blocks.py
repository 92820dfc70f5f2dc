"""Similar pairs among documents that share frequent shingles, compared block by block.

A shingle that thousands of documents have in their prefixes makes every two of
them a candidate, once for each such shingle they share.  Listing, counting and
verifying these pairs in shuffles would move far more rows than the result has.

Here the documents are dealt into blocks of similar ones and two blocks that share a
frequent shingle are read by one task, which counts what all their documents have in
common and returns the similar pairs.  Every block is stored once, however many
others it meets, so the disk space follows the size of the sets and not the number
of blocks.  Every pair is looked at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearspark.session import stored

# A block is read once for each one that it meets, so there are no more blocks than it
# takes to keep all cores busy and two of them in a task's memory.
BLOCK_ROWS = 32768
BLOCK_SHINGLES = 1 << 23
_LEAST_BLOCKS = 8
PART_ROWS = 1024
_PACKED = pa.schema({"block": pa.int32(), "sets": pa.binary()})
_PAIR_SCHEMA = "doc_a bigint, doc_b bigint, n_common bigint, n_union bigint"
_SLICE = 1 << 22


def common_counts(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """How many values each left row has in common with each right row.

    A side is ``(row numbers, values)``, each value once in a row.  Values of many
    rows are counted with a matrix product, the others pair by pair.
    """
    codes = np.unique(np.concatenate([left[1], right[1]]), return_inverse=True)[1]
    (rows_l, codes_l), (rows_r, codes_r) = (left[0], codes[: len(left[1])]), (right[0], codes[len(left[1]) :])
    n_codes = int(codes.max()) + 1 if len(codes) else 0
    in_left, in_right = np.bincount(codes_l, minlength=n_codes), np.bincount(codes_r, minlength=n_codes)
    many = in_left * in_right > shape[0] * shape[1] / 128
    column = np.cumsum(many) - 1
    sides = []
    for rows, of_side, n in ((rows_l, codes_l, shape[0]), (rows_r, codes_r, shape[1])):
        side = np.zeros((n, int(many.sum())), dtype=np.float32)
        dense = many[of_side]
        side[rows[dense], column[of_side[dense]]] = 1
        sides.append(side)
    counts = (sides[0] @ sides[1].T).astype(np.int64)
    order = np.argsort(codes_r, kind="stable")
    starts = np.cumsum(in_right) - in_right
    few = np.flatnonzero(~many[codes_l] & (in_right[codes_l] > 0))
    total = int(in_right[codes_l[few]].sum())
    for part in np.array_split(few, total // _SLICE + 1):
        times = in_right[codes_l[part]]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        met = rows_r[order[np.repeat(starts[codes_l[part]], times) + within]]
        cells = np.repeat(rows_l[part], times) * shape[1] + met
        counts += np.bincount(cells, minlength=shape[0] * shape[1]).reshape(shape)
    return counts


def flat_values(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of a column of arrays."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False)


def connecting(found: np.ndarray, left: np.ndarray, right: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Those of the ``found`` pairs that connect rows not connected before.

    ``groups`` names the connected group of every row and is brought up to date;
    ``left`` and ``right`` are the rows' places in it.
    """
    kept = np.zeros_like(found)
    for i in np.flatnonzero(found.any(axis=1)):
        partners = np.flatnonzero(found[i])
        others, first = np.unique(groups[right[partners]], return_index=True)
        own = groups[left[i]]
        new = others != own
        if new.any():
            kept[i, partners[first[new]]] = True
            groups[np.isin(groups, others[new])] = own
    return kept


def best_partners(found: np.ndarray, scores: np.ndarray, left: np.ndarray, right: np.ndarray, best: int) -> np.ndarray:
    """Those of the ``found`` pairs that are among the ``best`` first of one of their documents.

    Highest score first, then smallest partner id; ``left`` and ``right`` are the ids.
    """
    kept = np.zeros_like(found)
    for pairs, of_pairs, partners, out in ((found, scores, right, kept), (found.T, scores.T, left, kept.T)):
        many = pairs.sum(axis=1) > best
        out[~many] |= pairs[~many]
        rows, by_id = np.flatnonzero(many), np.argsort(partners)
        ranked = np.where(pairs[rows][:, by_id], -of_pairs[rows][:, by_id], np.inf)
        out[rows[:, None], by_id[np.argsort(ranked, axis=1, kind="stable")[:, :best]]] = True
    return kept


def leave_out(found: np.ndarray, left: pa.Table, right: pa.Table) -> None:
    """Clear the ``found`` pairs whose right document is listed in the left one's ``without``."""
    rows, partners = flat_values(left["without"])
    ids = right["doc_id"].to_numpy()
    order = np.argsort(ids)
    places = order[np.minimum(np.searchsorted(ids, partners, sorter=order), len(ids) - 1)]
    here = ids[places] == partners
    found[rows[here], places[here]] = False


def _similar_parts(
    left: pa.Table, right: pa.Table, same: bool, threshold: float, strict: bool, groups: np.ndarray | None, best: int | None
) -> pa.RecordBatch:
    shape = (len(left), len(right))
    common = common_counts(flat_values(left["shared"]), flat_values(right["shared"]), shape)
    union = left["n"].to_numpy()[:, None] + right["n"].to_numpy()[None, :] - common
    jaccard = common / union
    found = jaccard > threshold if strict else jaccard >= threshold
    found &= left["asked"].to_numpy()[:, None] | right["asked"].to_numpy()[None, :]
    found = np.triu(found, 1) if same else found
    if "without" in left.column_names:
        leave_out(found, left, right)
        leave_out(found.T, right, left)
    if groups is not None:
        found = connecting(found, left["place"].to_numpy(), right["place"].to_numpy(), groups)
    if best is not None:
        found = best_partners(found, jaccard, left["doc_id"].to_numpy(), right["doc_id"].to_numpy(), best)
    i, j = np.nonzero(found)
    a, b = left["doc_id"].to_numpy()[i], right["doc_id"].to_numpy()[j]
    columns = {"doc_a": np.minimum(a, b), "doc_b": np.maximum(a, b), "n_common": common[i, j], "n_union": union[i, j]}
    return pa.RecordBatch.from_pydict(columns)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one block as a single value, those with the same ``near`` side by side."""
    rows = pa.Table.from_batches(batches)
    rows = rows.sort_by("near") if "near" in rows.column_names else rows
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    yield pa.RecordBatch.from_pydict({"block": rows["block"][:1].combine_chunks(), "sets": [sink.getvalue().to_pybytes()]}, _PACKED)


def met_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table, bool]]:
    """The documents of both blocks in each row of :func:`pack_blocks`, and whether they are one block."""
    for batch in batches:
        for i in range(len(batch)):
            left, right = (pa.ipc.open_stream(batch[side][i].as_buffer()).read_all() for side in ("sets_a", "sets_b"))
            yield left, right, batch["block_a"][i] == batch["block_b"][i]


def _comparer(
    threshold: float, strict: bool, links_only: bool, best: int | None
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare_blocks(left: pa.Table, right: pa.Table, one_block: bool) -> Iterator[pa.RecordBatch]:
        left = left.append_column("place", pa.array(np.arange(len(left))))
        right = left if one_block else right.append_column("place", pa.array(len(left) + np.arange(len(right))))
        groups = np.arange(len(left) + len(right)) if links_only else None
        # Part by part, so that only the pairs of two parts are held at once.
        for i in range(0, len(left), PART_ROWS):
            for j in range(i if one_block else 0, len(right), PART_ROWS):
                parts = left.slice(i, PART_ROWS), right.slice(j, PART_ROWS)
                yield _similar_parts(*parts, one_block and i == j, threshold, strict, groups, best)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, one_block in met_blocks(batches):
            yield from compare_blocks(left, right, one_block)

    return compare


def number_of_blocks(docs: int, shingles: int, block_rows: int = BLOCK_ROWS) -> int:
    """Blocks for so many documents with so many shingles in all."""
    return max(-(-docs // block_rows), -(-shingles // BLOCK_SHINGLES), min(_LEAST_BLOCKS, -(-docs // PART_ROWS)), 1)


def deal_into_blocks(docs: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Deal documents into blocks of similar ones, and find the blocks to compare.

    ``docs`` is a stored table ``doc_id, n, frequent, near, asked``: the size of the set,
    its frequent prefix shingles (``shingle_id, early``), the value that similar documents
    mostly agree in, and whether pairs of the document are wanted (one of a pair is
    enough).  The smaller of two similar documents has a common one ``early``.  Returns
    ``doc_id, n, asked, block`` and ``block_a, block_b`` (``block_a <= block_b``).  Documents
    that share a frequent shingle and may be similar are in one block or in two to compare.
    """
    size = docs.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("shingles")).first()
    n_blocks = number_of_blocks(size["docs"], size["shingles"], block_rows)
    # Documents without an early shingle are never compared with each other, so they are kept apart.
    late = ~F.exists("frequent", lambda s: s["early"])
    dealt = docs.withColumn("late", late).repartitionByRange(n_blocks, "late", "near", "n", "doc_id")
    dealt = stored(dealt.drop("near", "late").withColumn("block", F.spark_partition_id()), "document-blocks")
    held = dealt.select("block", "n", "asked", F.inline("frequent")).groupBy("shingle_id", "block")
    early = F.when(F.col("early"), F.col("n"))
    held = held.agg(
        F.min("n").alias("low"),
        F.max("n").alias("high"),
        F.min(early).alias("early_low"),
        F.max(early).alias("early_high"),
        F.max("asked").alias("asked"),
    )
    held = stored(held, "block-shingles")
    a, b = held.alias("a"), held.alias("b")

    def smaller_in(x: str, y: str) -> Column:
        fits = F.col(f"{x}.early_high") >= F.col(f"{y}.low") * (threshold - 1e-9)
        return F.coalesce(fits & (F.col(f"{x}.early_low") <= F.col(f"{y}.high")), F.lit(False))

    meet = (
        (F.col("a.shingle_id") == F.col("b.shingle_id"))
        & (F.col("a.block") <= F.col("b.block"))
        & (F.col("a.asked") | F.col("b.asked"))
        & (smaller_in("a", "b") | smaller_in("b", "a"))
    )
    met = a.join(b, meet).select(F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b")).distinct()
    return dealt.drop("frequent"), stored(met, "block-pairs")


def similar_in_blocks(
    dealt: DataFrame,
    met: DataFrame,
    shared: DataFrame,
    threshold: float,
    strict: bool = True,
    links_only: bool = False,
    best: int | None = None,
) -> DataFrame:
    """All pairs in the blocks ``met`` whose Jaccard similarity passes ``threshold``.

    ``dealt`` and ``met`` come from :func:`deal_into_blocks`; ``shared`` holds ``doc_id,
    shared``: the document's shingles that others have too, and may hold ``without``:
    documents that it forms no pair with.  Returns ``doc_a, doc_b, n_common, n_union``.  With ``links_only`` a task leaves out pairs that its other
    pairs connect already, so it returns fewer pairs than it has documents.  With
    ``best`` it leaves out most pairs that are not among the ``best`` first of either document.
    """
    sets = dealt.join(shared, "doc_id").select("block", "n", "asked", *shared.columns)
    return pack_blocks(sets, met).mapInArrow(_comparer(threshold, strict, links_only, best), _PAIR_SCHEMA)


def pack_blocks(sets: DataFrame, met: DataFrame) -> DataFrame:
    """A row for each two blocks in ``met``, to be read with :func:`met_blocks`.

    ``sets`` are the documents with their ``block`` and whatever the comparison needs.
    """
    packed = stored(sets.groupBy("block").applyInArrow(_pack, "block int, sets binary"), "packed-blocks", "block")
    # A row for each block, so that no block is sent anywhere to find its partners.
    partners = met.groupBy(F.col("block_a").alias("block")).agg(F.collect_list("block_b").alias("partners"))
    left = packed.join(F.broadcast(partners), "block").select(F.col("block").alias("block_a"), F.col("sets").alias("sets_a"), "partners")
    right = packed.select(F.col("block").alias("block_b"), F.col("sets").alias("sets_b"))
    # Tasks read both blocks of a pair where they are stored: nothing is shuffled.
    together = left.hint("shuffle_replicate_nl").join(right, F.array_contains("partners", F.col("block_b")))
    return together.drop("partners")
