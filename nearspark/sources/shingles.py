"""Readers for the sparse shingle-by-document matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.sources.signatures import integer_field


def read_shingle_matrix(cells: DataFrame, validate: bool = False) -> DataFrame:
    """``(doc_id, shingle_id)`` rows, one per matrix entry, repeats kept.

    The optional third field (``mark``) carries no meaning and is dropped: a
    row means "present" whatever its mark.  With ``validate``, a row whose
    document or shingle is missing fails the job.
    """
    doc, shingle = F.col("doc_id").cast("bigint"), F.col("shingle_id").cast("bigint")
    if validate:
        bad = doc.isNull() | shingle.isNull()
        doc = F.when(bad, F.raise_error(F.lit("shingle matrix row without document or shingle id"))).otherwise(doc)
    return cells.select(doc.alias("doc_id"), shingle.alias("shingle_id"))


def read_shingle_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, shingle_id)`` rows of the text files in ``folder``, one per line, repeats kept.

    A line is ``shingle, document`` with or without parentheses and further
    fields, which carry no meaning.  A line whose first two fields are not whole
    numbers of 64 bits fails the job.
    """
    fields = F.split(F.translate("value", "() ", ""), ",")
    read = spark.read.text(folder).select("value", integer_field(fields, 0).alias("shingle_id"), integer_field(fields, 1).alias("doc_id"))
    bad = F.col("shingle_id").isNull() | F.col("doc_id").isNull()
    problem = F.raise_error(F.concat(F.lit("not a line of a shingle matrix: "), F.left("value", F.lit(200))))
    return read.select(F.when(bad, problem).otherwise(F.col("doc_id")).cast("bigint").alias("doc_id"), "shingle_id")
