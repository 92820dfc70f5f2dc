"""Jobs over comma-delimited matrices stored one line per row (``matrix_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearspark.operators import matrix
from nearspark.plans.tables import load


def transpose_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matrix's columns turned into ';'-joined rows in row order."""
    return matrix.transpose_matrix(load(spark, tables_dir, "matrix_lines"))


def matrix_shape_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-matrix checks before transposing."""
    return matrix.matrix_shape_report(load(spark, tables_dir, "matrix_lines"))
