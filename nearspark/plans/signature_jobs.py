"""Jobs over signature matrix files (the ``sig_lines`` table).

Every batch is one signature file and one independent banding run with
20 bands of 5 rows and ``p = 101``.  Cells come from
:func:`nearspark.sources.signatures.read_signatures`, so a batch holding a
line that does not parse takes part in nothing.  Each function takes the
session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.operators import banding, candidates, components
from nearspark.plans.tables import load
from nearspark.session import scratch_path, stored
from nearspark.sources import signatures as sigsrc
from nearspark.sources import textout, updates

BANDS = 20
ROWS_PER_BAND = 5
LARGE_MODULUS = 2147483647
SCOPE = ("batch_id",)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "sig_lines")


def _cells(spark: SparkSession, tables_dir: str, reject_negative: bool = False) -> DataFrame:
    return sigsrc.read_signatures(_lines(spark, tables_dir), SCOPE, reject_negative=reject_negative)


def _banded(spark: SparkSession, tables_dir: str, reject_negative: bool = False) -> DataFrame:
    return banding.assign_bands(_cells(spark, tables_dir, reject_negative), ROWS_PER_BAND)


def _method0_buckets(spark: SparkSession, tables_dir: str, modulus: int | None = None) -> DataFrame:
    # Batches with a bad line or a negative value are left out while reading,
    # in one pass, so the bucketing needs no second check.
    keys = banding.band_keys(_banded(spark, tables_dir, reject_negative=True), SCOPE)
    return banding.bucket_concat_mod(keys, BANDS, ROWS_PER_BAND, modulus, SCOPE, reject_negative_runs=False)


def _method0_members(spark: SparkSession, tables_dir: str, modulus: int | None = None) -> DataFrame:
    return candidates.bucket_members(_method0_buckets(spark, tables_dir, modulus), SCOPE)


def read_signatures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cells of every signature file without a bad line."""
    return _cells(spark, tables_dir).select("batch_id", "line_no", "row_id", "doc_id", "signature")


def signature_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load signature files into one typed cell table, setting aside files that fail to parse.

    Adds to ``<out_dir>/cells`` (every line of every clean file) and
    ``<out_dir>/rejects`` (each failed file's first bad line number and text).
    Files that an earlier call has finished are skipped, so calling it again
    after a stop, or with more files, continues where the table stands and no
    row comes twice.  Returns the whole cell table.
    """
    finished = updates.finished_updates(spark, out_dir)

    def written(table: str) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/{table}").where(F.col("update").isin(finished)).drop("update")

    if finished:
        known = written("cells").select("batch_id").union(written("rejects").select("batch_id")).distinct()
        lines = lines.join(stored(known, "known-batches"), "batch_id", "left_anti")
    update = updates.next_update(finished)
    cells = sigsrc.read_signatures(lines, SCOPE, rejects_dir=f"{out_dir}/rejects/update={update}")
    cells.select("batch_id", "line_no", "row_id", "doc_id", "signature").write.parquet(f"{out_dir}/cells/update={update}")
    updates.finish_update(spark, out_dir, update)
    finished.append(update)
    return written("cells")


def signature_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all signature files into a fresh folder under the checkpoint root."""
    return signature_ingest(spark, _lines(spark, tables_dir), scratch_path(spark, "signature-ingest"))


def signature_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first bad line (number and text) of every signature file that fails to parse."""
    return sigsrc.signature_rejects(_lines(spark, tables_dir), SCOPE)


def signature_validation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file checks before banding: counts of lines, bad lines, negatives, repeats, conflicts, rows per document."""
    return sigsrc.signature_validation_report(_lines(spark, tables_dir))


def assign_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells with their band number for 5 rows per band."""
    return _banded(spark, tables_dir).select("batch_id", "line_no", "row_id", "doc_id", "signature", "band")


def band_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's concatenated values per band (the method-0 key)."""
    return banding.band_keys(_banded(spark, tables_dir), SCOPE)


def bucket_concat_mod_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method-0 bucket of every (file, band, document)."""
    return _method0_buckets(spark, tables_dir)


def _per_cell_job(spark: SparkSession, tables_dir: str, method: int) -> DataFrame:
    out = banding.bucket_per_cell(_banded(spark, tables_dir), method, BANDS, ROWS_PER_BAND)
    return out.select("batch_id", "line_no", "band", "doc_id", "bucket")


def bucket_rotate_xor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method-1 bucket of every cell."""
    return _per_cell_job(spark, tables_dir, 1)


def bucket_byte_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method-2 bucket of every cell."""
    return _per_cell_job(spark, tables_dir, 2)


def bucket_murmur_variant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method-3 bucket of every cell."""
    return _per_cell_job(spark, tables_dir, 3)


def bucket_poly31_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method-4 bucket of every cell."""
    return _per_cell_job(spark, tables_dir, 4)


def assign_buckets_job(spark: SparkSession, tables_dir: str, method: int = -1, seed: int = 7) -> DataFrame:
    """Buckets by a method drawn once from ``seed`` (or the given method id)."""
    return banding.assign_buckets(_banded(spark, tables_dir), BANDS, ROWS_PER_BAND, method, seed=seed, scope=SCOPE)


def bucket_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted members of every method-0 bucket, singletons included."""
    return _method0_members(spark, tables_dir)


def shared_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method-0 buckets holding at least two entries."""
    return candidates.shared_buckets(_method0_members(spark, tables_dir))


def canonical_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared buckets with their canonical ';'-joined member key."""
    shared = candidates.shared_buckets(_method0_members(spark, tables_dir))
    return candidates.canonical_groups(shared).select("batch_id", "band", "bucket", "members")


def lsh_candidate_groups(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The banding job: counted candidate groups of every signature file (method 0, p = 101).

    Writes ``<out_dir>/groups`` (the groups table), ``<out_dir>/lines``
    (one text file of ``(d1;d2;...,n)`` lines per file) and
    ``<out_dir>/rejects`` (each file left out, with its first line that doesn't
    parse or else its first negative value) and returns the groups.
    """
    cells = sigsrc.read_signatures(lines, SCOPE, reject_negative=True, rejects_dir=f"{out_dir}/rejects")
    keys = banding.band_keys(banding.assign_bands(cells, ROWS_PER_BAND), SCOPE)
    buckets = banding.bucket_concat_mod(keys, BANDS, ROWS_PER_BAND, scope=SCOPE, reject_negative_runs=False)
    groups = candidates.count_groups(candidates.shared_buckets(candidates.bucket_members(buckets, SCOPE)), SCOPE)
    groups.write.mode("overwrite").parquet(f"{out_dir}/groups")
    written = spark.read.parquet(f"{out_dir}/groups")
    textout.write_group_lines(textout.group_lines(written), f"{out_dir}/lines")
    return written


def band_signature_files(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    b: int = BANDS,
    r: int = ROWS_PER_BAND,
    name_pattern: str = sigsrc.FILE_NAME,
) -> DataFrame:
    """The banding job on a folder of signature text files, with ``b`` bands of ``r`` rows (method 0).

    Writes ``<out_dir>/lines`` (each file's groups as text) and
    ``<out_dir>/rejects`` (each file that fails, with its first bad line) and
    returns ``file, doc_ids, n_buckets``.
    """
    scope = ("file",)
    lines = sigsrc.read_signature_folder(spark, in_dir, name_pattern)
    cells = sigsrc.read_signatures(lines, scope, reject_negative=True, rejects_dir=f"{out_dir}/rejects")
    keys = banding.band_keys(banding.assign_bands(cells, r), scope)
    buckets = banding.bucket_concat_mod(keys, b, r, scope=scope, reject_negative_runs=False)
    members = candidates.shared_buckets(candidates.bucket_members(buckets, scope))
    groups = stored(candidates.count_groups(members, scope), "candidate-groups")
    textout.write_group_lines(textout.group_lines(groups, scope), f"{out_dir}/lines", "file")
    return groups


def lsh_candidate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the banding job over every signature file into a fresh folder under the checkpoint root."""
    return lsh_candidate_groups(spark, _lines(spark, tables_dir), scratch_path(spark, "lsh-candidate-groups"))


def _groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared = candidates.shared_buckets(_method0_members(spark, tables_dir))
    return candidates.count_groups(shared, SCOPE)


def count_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted candidate groups with method 0 over the modulus 2147483647."""
    shared = candidates.shared_buckets(_method0_members(spark, tables_dir, LARGE_MODULUS))
    return candidates.count_groups(shared, SCOPE)


def write_candidate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The banding job's groups as text lines, written as one text file per signature file."""
    lines = stored(textout.group_lines(_groups(spark, tables_dir)), "candidate-group-rows")
    out = scratch_path(spark, "candidate-group-lines")
    textout.write_group_lines(lines, out)
    return lines


def _per_cell_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    buckets = banding.bucket_by_methods(_banded(spark, tables_dir), (1, 2, 3, 4), BANDS, ROWS_PER_BAND)
    return candidates.bucket_members(buckets, ("batch_id", "method"))


def candidate_groups_by_method_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted candidate groups of every file under each per-cell method 1 to 4."""
    shared = candidates.shared_buckets(_per_cell_members(spark, tables_dir))
    return candidates.count_groups(shared, ("batch_id", "method"))


def bucket_method_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and method 0 to 4: shared buckets, largest bucket and distinct groups."""
    m0 = _method0_members(spark, tables_dir).withColumn("method", F.lit(0).cast("bigint"))
    members = m0.unionByName(_per_cell_members(spark, tables_dir))
    shared = F.col("n_members") >= 2
    return members.groupBy("batch_id", "method").agg(
        F.count(F.when(shared, 1)).alias("n_shared"),
        F.max("n_members").alias("max_members"),
        F.count_distinct(F.when(shared, F.col("doc_ids"))).alias("n_groups"),
    )


def self_collision_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose own cells share a bucket within a band, per file and per-cell method."""
    buckets = banding.bucket_by_methods(_banded(spark, tables_dir), (1, 2, 3, 4), BANDS, ROWS_PER_BAND)
    repeats = (
        buckets.groupBy("batch_id", "method", "band", "doc_id", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )
    return repeats.groupBy("batch_id", "method", "doc_id").agg(F.count_distinct("band").alias("n_bands"))


def bucket_size_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of method-0 buckets of each size per file."""
    return candidates.bucket_size_profile(_method0_members(spark, tables_dir), SCOPE)


def oversized_buckets_job(spark: SparkSession, tables_dir: str, max_bucket_size: int = 20) -> DataFrame:
    """Method-0 buckets with more than ``max_bucket_size`` entries."""
    return candidates.oversized_buckets(_method0_buckets(spark, tables_dir), max_bucket_size, SCOPE)


def candidate_group_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of documents linked by the banding job's groups, per file."""
    groups = _groups(spark, tables_dir)
    links = candidates.group_links(groups, SCOPE)
    labels = components.connected_components(links, SCOPE)
    sizes = labels.groupBy("batch_id", "component").agg(F.count(F.lit(1)).alias("n_docs"))
    return labels.join(sizes, ["batch_id", "component"]).select(
        "batch_id", F.col("node").alias("doc_id"), F.col("component").alias("component_id"), "n_docs"
    )
