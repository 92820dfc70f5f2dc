"""Text renderings of results and their writers.

Lines use plain decimal integers and the shortest decimal form of doubles
with at least one digit after the point (``1.0``, ``0.33``), which is what a
double-to-string cast gives for these values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_lines(groups: DataFrame, scope: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """``(d1;d2;...,n)`` lines of counted candidate groups, ids in ascending numeric order."""
    return groups.select(
        *scope,
        F.concat(
            F.lit("("),
            F.array_join(F.sort_array("doc_ids"), ";"),
            F.lit(","),
            F.col("n_buckets").cast("string"),
            F.lit(")"),
        ).alias("line"),
    )


def write_group_lines(lines: DataFrame, path: str, scope_col: str = "batch_id") -> None:
    """Write one text file per scope value under ``path/<scope_col>=<value>/``."""
    lines.repartition(scope_col).write.mode("overwrite").partitionBy(scope_col).text(path)


def pair_lines(pairs: DataFrame) -> DataFrame:
    """``(a,b,sim)`` lines numbered from 1 in ascending ``(doc_a, doc_b)`` order.

    Numbering is distributed: each ``doc_a`` gets the number of lines of all
    smaller ``doc_a`` as an offset (a running sum over one row per document),
    and lines are numbered within their ``doc_a`` from there.
    """
    per_doc = pairs.groupBy("doc_a").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_doc.select(
        "doc_a",
        F.coalesce(
            F.sum("n").over(Window.orderBy("doc_a").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
    )
    within = Window.partitionBy("doc_a").orderBy("doc_b")
    line = F.concat(
        F.lit("("),
        F.col("doc_a").cast("string"),
        F.lit(","),
        F.col("doc_b").cast("string"),
        F.lit(","),
        F.col("similarity").cast("string"),
        F.lit(")"),
    )
    return pairs.join(offsets, "doc_a").select(
        (F.col("offset") + F.row_number().over(within)).cast("bigint").alias("line_no"), line.alias("line")
    )


def matrix_lines(cells: DataFrame) -> DataFrame:
    """One line per matrix row: its cells in column order joined by one space."""
    rows = cells.groupBy("doc_a").agg(F.sort_array(F.collect_list(F.struct("doc_b", "similarity"))).alias("cells"))
    return rows.select(
        F.col("doc_a").alias("row_id"),
        F.array_join(F.transform("cells", lambda c: c["similarity"].cast("string")), " ").alias("line"),
    )


def write_ordered_lines(lines: DataFrame, path: str, order_col: str) -> None:
    """Write the ``line`` column in ``order_col`` order; part files follow the order."""
    lines.orderBy(order_col).select("line").write.mode("overwrite").text(path)
