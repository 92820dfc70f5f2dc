"""Readers for MinHash signature matrices stored as text lines.

A signature file holds one matrix cell per line in one of the forms
``((row, doc), value)``, ``row,doc,value``, ``(row,doc,value)`` or
``row,doc,value,extra``.  Lines arrive as a table of
``(batch_id, line_no, line)``: one batch per file.  Parsing deletes every
``(``, ``)`` and space, splits on commas and reads the first three fields as
64-bit integers; further fields are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearspark.session import scratch_path

INTEGER_PATTERN = r"\A-?[0-9]+\z"
CELL_COLUMNS = ["row_id", "doc_id", "signature"]


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def integer_field(fields: Column, i: int) -> Column:
    """Field ``i`` as a BIGINT, or null when it is missing, not decimal or too big."""
    f = _field(fields, i)
    return F.when(f.rlike(INTEGER_PATTERN), f.try_cast("bigint"))


def parse_signature_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line, keeping all input columns and adding the typed fields.

    Adds ``row_id``, ``doc_id``, ``signature`` (null when the line is bad) and
    ``is_bad``.  A line is bad when it has fewer than three fields or one of
    the first three is not a decimal integer that fits 64 bits; a blank line
    is bad.
    """
    fields = F.split(F.translate(F.col(line_col), "() ", ""), ",")
    parsed = lines.withColumn("_fields", fields).select(
        "*",
        *[integer_field(F.col("_fields"), i).alias(name) for i, name in enumerate(CELL_COLUMNS)],
    )
    is_bad = (F.size("_fields") < 3) | F.col("row_id").isNull() | F.col("doc_id").isNull() | F.col("signature").isNull()
    return parsed.withColumn("is_bad", is_bad).drop("_fields")


def signature_rejects(lines: DataFrame, scope: Sequence[str] = ("batch_id",), order_col: str = "line_no") -> DataFrame:
    """The first bad line of every batch that has one: ``scope..., line_no, line``.

    Grouping uses a partial aggregate, so a batch holding a large share of all
    lines is still reduced map-side before the shuffle.
    """
    parsed = parse_signature_lines(lines)
    bad_at = F.when(F.col("is_bad"), F.col(order_col))
    firsts = parsed.groupBy(*scope).agg(
        F.min(bad_at).alias(order_col),
        F.min_by("line", bad_at).alias("line"),
    )
    return firsts.where(F.col(order_col).isNotNull())


def read_signatures(
    lines: DataFrame,
    scope: Sequence[str] = ("batch_id",),
    on_bad: str = "drop_batch",
    reject_negative: bool = False,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Typed signature cells of every batch that parses completely.

    ``on_bad="drop_batch"`` (the default) leaves out every batch holding a bad
    line and writes a table naming each with its first bad line to
    ``rejects_dir`` (by default a new folder under the checkpoint root).  ``on_bad="fail"`` stops the job at the first bad line instead,
    naming the batch and line in the error.  Repeated lines and cells given
    twice stay as separate rows; negative values are returned as read unless
    ``reject_negative`` also leaves out batches holding one, named with its line (the digit keys
    of bucketing method 0 need non-negative values).  The batches to leave out
    are found first and stored: Spark then knows how short the list is and need
    not shuffle the cells to apply it.
    """
    parsed = parse_signature_lines(lines)
    keep = [c for c in lines.columns if c != "line"]
    if on_bad == "fail":
        where = F.concat_ws(":", *[F.col(c).cast("string") for c in [*scope, "line_no"]])
        checked = parsed.withColumn(
            "is_bad",
            F.when(F.col("is_bad"), F.raise_error(F.concat(F.lit("unparsable signature line "), where))).otherwise(
                F.lit(False)
            ),
        )
        return checked.where(~F.col("is_bad")).select(*keep, *CELL_COLUMNS)
    if on_bad != "drop_batch":
        raise ValueError("on_bad must be 'drop_batch' or 'fail'")
    excluded = F.col("is_bad")
    if reject_negative:
        excluded = excluded | F.coalesce(F.col("signature") < 0, F.lit(False))
    # Every line of a batch that is not excluded parses, so the cells need no
    # per-line filter: the batch flags alone decide what is kept.
    place = F.col("line_no") if "line_no" in lines.columns else F.monotonically_increasing_id()
    # Lines that don't parse come before negative values.
    first = F.min(F.when(excluded, F.struct(~F.col("is_bad"), place.alias("line_no"), "line")))
    flags = parsed.groupBy(*scope).agg(first.alias("first")).select(*scope, "first.line_no", "first.line")
    rejects_dir = rejects_dir or scratch_path(lines.sparkSession, "signature-rejects")
    flags.where(F.col("line_no").isNotNull()).write.parquet(rejects_dir)
    failed = lines.sparkSession.read.parquet(rejects_dir).select(*scope)
    return parsed.select(*keep, *CELL_COLUMNS).join(failed, list(scope), "left_anti")


FILE_NAME = r"([^/.]*)[^/]*$"


def read_signature_folder(spark: SparkSession, folder: str, name_pattern: str = FILE_NAME) -> DataFrame:
    """Lines of every text file in ``folder``: ``file``, ``line_no``, ``line``.

    ``file`` is group 1 of ``name_pattern`` in the file's path, by default its
    name without suffix; it must differ from file to file.

    LF, CR or CRLF ends a line.  Large files are read in blocks; a line's
    number is its place in the block after the lines of the blocks before.
    """
    raw = spark.read.text(folder).select(
        F.regexp_extract("_metadata.file_path", name_pattern, 1).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = raw.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("file", "block").orderBy("place"))
    return (
        raw.withColumn("inside", inside)
        .join(blocks, ["file", "block"])
        .select("file", (F.col("before") + F.col("inside")).alias("line_no"), "line")
    )


def signature_validation_report(lines: DataFrame) -> DataFrame:
    """Per-batch checks to run before banding.

    One row per batch: ``n_lines``; ``n_bad`` and ``first_bad_line``;
    ``n_negative`` parsed lines with a negative value; ``n_docs`` distinct
    documents; ``n_repeated`` parsed lines whose cell and value already occur
    on an earlier line; ``n_conflicting`` cells given two or more different
    values; ``min_rows``/``max_rows`` distinct signature rows per document.
    Counts over parsed lines use the good lines of every batch.
    """
    parsed = parse_signature_lines(lines)
    per_batch = parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("is_bad"), 1)).alias("n_bad"),
        F.min(F.when(F.col("is_bad"), F.col("line_no"))).alias("first_bad_line"),
        F.count(F.when(~F.col("is_bad") & (F.col("signature") < 0), 1)).alias("n_negative"),
        F.count_distinct(F.when(~F.col("is_bad"), F.col("doc_id"))).alias("n_docs"),
    )
    good = parsed.where(~F.col("is_bad"))
    # A line is a repeat when its exact (row, doc, value) occurred on an
    # earlier line: every occurrence but the first of each triple.
    triples = good.groupBy("batch_id", "row_id", "doc_id", "signature").agg(F.count(F.lit(1)).alias("n"))
    cells = triples.groupBy("batch_id", "row_id", "doc_id").agg(
        F.sum(F.col("n") - 1).alias("n_repeated"),
        F.count(F.lit(1)).alias("n_values"),
    )
    per_doc = cells.groupBy("batch_id", "doc_id").agg(F.count(F.lit(1)).alias("n_rows"))
    cell_stats = cells.groupBy("batch_id").agg(
        F.sum("n_repeated").alias("n_repeated"),
        F.count(F.when(F.col("n_values") > 1, 1)).alias("n_conflicting"),
    )
    doc_stats = per_doc.groupBy("batch_id").agg(F.min("n_rows").alias("min_rows"), F.max("n_rows").alias("max_rows"))
    out = per_batch.join(cell_stats, "batch_id", "left").join(doc_stats, "batch_id", "left")
    return out.select(
        "batch_id",
        "n_lines",
        "n_bad",
        "first_bad_line",
        "n_negative",
        "n_docs",
        F.coalesce(F.col("n_repeated"), F.lit(0)).cast("bigint").alias("n_repeated"),
        F.coalesce(F.col("n_conflicting"), F.lit(0)).cast("bigint").alias("n_conflicting"),
        "min_rows",
        "max_rows",
    )
