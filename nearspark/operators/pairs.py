"""Pair enumeration inside groups, spread over many tasks when a group is large.

Both the LSH candidate step (documents sharing a bucket) and the prefix
filter of the exact similarity join (documents sharing a prefix shingle) must
list the pairs of items that share a key.  A plain self-join would hand every
group to one task, so one hot bucket (for example a large set of copies of one
document) would serialise the whole job on one core.

Here a group of more than ``chunk_rows`` items is cut into ``k`` parts and the
pairs are listed by ``k * k`` tasks, one for each combination of a left and a
right part.  Every pair ``a < b`` meets in exactly one of them, and none holds
more than two parts, however large the group.  Only the sizes of groups that
need cutting are kept, so attaching them moves no whole group either.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearspark.session import stored

DEFAULT_CHUNK_ROWS = 4096


def pairs_within_groups(
    items: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    carry: Sequence[str] = (),
    condition: Callable[[Column, Column], Column] | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Every pair of items ``a < b`` sharing all of ``group_cols``.

    Returns ``group_cols..., a, b`` plus ``<c>_a`` / ``<c>_b`` for each
    column in ``carry``.  ``condition(left, right)`` receives two structs with
    ``item_col`` and the carried columns and can prune pairs inside the join
    (for example a length filter), so rejected pairs are never materialised.
    """
    group_cols = list(group_cols)
    fields = [item_col, *carry]
    sizes = items.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    large = stored(sizes.where(F.col("_n") > chunk_rows), "large-groups")
    parts = F.coalesce(F.ceil(F.col("_n") / F.lit(chunk_rows)), F.lit(1)).cast("bigint")
    sized = items.select(*group_cols, *fields).join(large, group_cols, "left").select(
        *group_cols,
        F.struct(*fields).alias("item"),
        F.pmod(F.xxhash64(item_col), parts).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("other"),
    )
    left = sized.select(*group_cols, F.col("item").alias("l"), F.col("own").alias("_row"), F.col("other").alias("_column"))
    right_keys = [f"_rk{i}" for i in range(len(group_cols))]
    right = sized.select(
        *[F.col(g).alias(rk) for g, rk in zip(group_cols, right_keys, strict=True)],
        F.col("item").alias("r"),
        F.col("other").alias("_rrow"),
        F.col("own").alias("_rcolumn"),
    )
    cond = F.col(f"l.{item_col}") < F.col(f"r.{item_col}")
    if condition is not None:
        cond = cond & condition(F.col("l"), F.col("r"))
    on = [F.col(g) == F.col(rk) for g, rk in zip(group_cols, right_keys, strict=True)]
    joined = left.join(right, [*on, F.col("_row") == F.col("_rrow"), F.col("_column") == F.col("_rcolumn"), cond])
    return joined.select(
        *group_cols,
        F.col(f"l.{item_col}").alias("a"),
        F.col(f"r.{item_col}").alias("b"),
        *[F.col(f"l.{c}").alias(f"{c}_a") for c in carry],
        *[F.col(f"r.{c}").alias(f"{c}_b") for c in carry],
    )
