"""Delimited matrix transpose and shape report."""

from __future__ import annotations

from nearspark.operators import matrix

SCHEMA = "matrix_id bigint, row_id bigint, line string"


def test_transpose_ragged_rows(spark):
    lines = spark.createDataFrame([(1, 1, "4,5"), (1, 0, "1,2,3")], SCHEMA)
    got = sorted((r.col_id, r.cells) for r in matrix.transpose_matrix(lines).collect())
    assert got == [(0, "1;4"), (1, "2;5"), (2, "3")]


def test_transpose_twice_restores_rectangle(spark):
    rows = [(7, i, ",".join(f"{i}{j}" for j in range(4))) for i in range(3)]
    once = matrix.transpose_matrix(spark.createDataFrame(rows, SCHEMA))
    back_lines = once.selectExpr("matrix_id", "col_id as row_id", "replace(cells, ';', ',') as line")
    back = sorted((r.col_id, r.cells) for r in matrix.transpose_matrix(back_lines).collect())
    assert back == [(i, ";".join(f"{i}{j}" for j in range(4))) for i in range(3)]


def test_shape_report(spark):
    lines = spark.createDataFrame([(1, 1, "a,,b,"), (1, 2, " x"), (1, 5, "p,q")], SCHEMA)
    r = matrix.matrix_shape_report(lines).collect()[0]
    assert (r.n_lines, r.min_cells, r.max_cells, r.n_empty, r.ragged, r.n_gaps) == (3, 1, 4, 2, True, 2)
