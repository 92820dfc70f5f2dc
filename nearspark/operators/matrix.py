"""Delimited text matrices: transposition and shape checks.

A matrix is a set of lines ``(matrix_id, row_id, line)``.  A line splits on
every comma into text cells; empty cells are kept and a trailing comma adds
one empty cell.  Cells are never converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_cells(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``cells``: the line split on every comma, empty cells kept."""
    return lines.withColumn("cells", F.split(F.col(line_col), ",", -1))


def transpose_matrix(lines: DataFrame, scope: tuple[str, ...] = ("matrix_id",)) -> DataFrame:
    """Columns of every matrix as rows: ``(scope..., col_id, cells)``.

    ``cells`` joins the column's cells with ';' in ascending ``row_id`` order.
    Lines shorter than a column contribute nothing to it (no padding).
    """
    exploded = split_cells(lines).select(*scope, "row_id", F.posexplode("cells").alias("col_id", "cell"))
    cols = exploded.groupBy(*scope, F.col("col_id").cast("bigint").alias("col_id")).agg(
        F.array_sort(F.collect_list(F.struct("row_id", "cell"))).alias("_cells")
    )
    return cols.select(*scope, "col_id", F.array_join(F.transform("_cells", lambda c: c["cell"]), ";").alias("cells"))


def matrix_shape_report(lines: DataFrame, scope: tuple[str, ...] = ("matrix_id",)) -> DataFrame:
    """Per matrix: line count, fewest and most cells per line, empty cells, raggedness and row-number gaps."""
    sized = split_cells(lines).select(
        *scope,
        "row_id",
        F.size("cells").alias("n_cells"),
        F.size(F.filter("cells", lambda c: c == "")).alias("n_empty"),
    )
    agg = sized.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("n_cells").cast("bigint").alias("min_cells"),
        F.max("n_cells").cast("bigint").alias("max_cells"),
        F.sum("n_empty").cast("bigint").alias("n_empty"),
        F.min("row_id").alias("_lo"),
        F.max("row_id").alias("_hi"),
    )
    return agg.select(
        *scope,
        "n_lines",
        "min_cells",
        "max_cells",
        "n_empty",
        (F.col("min_cells") != F.col("max_cells")).alias("ragged"),
        (F.col("_hi") - F.col("_lo") + 1 - F.col("n_lines")).alias("n_gaps"),
    )
