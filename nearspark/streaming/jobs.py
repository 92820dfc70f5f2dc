"""Structured Streaming jobs over arriving signature lines and document rows.

Every ``start_*`` function takes a streaming DataFrame, an output root and a
checkpoint folder and returns the running :class:`StreamingQuery`.  Restarting
a query with the same checkpoint resumes where it stopped; micro-batch sinks
write epoch folders (see :mod:`nearspark.streaming.tables`) and built-in file
sinks keep their own commit log, so no row is lost or written twice.  The
matching ``read_*`` function returns the current result from the output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearspark.operators import candidates, corpus, minhash, similarity
from nearspark.plans import signature_jobs
from nearspark.sources import signatures as sigsrc
from nearspark.streaming.tables import (
    TOMBSTONE,
    merge_buckets,
    read_appended,
    read_before,
    read_buckets,
    read_latest_per_key,
    write_epoch,
)

CELLS_SCHEMA = "batch_id bigint, line_no bigint, row_id bigint, doc_id bigint, signature bigint"
QUARANTINE_SCHEMA = "batch_id bigint, line_no bigint, line string"
DOC_SCHEMA = "doc_id bigint, origin string, lang string, body string, fetched_at timestamp, ingested_at timestamp"
GROUPS_SCHEMA = "batch_id bigint, doc_ids array<bigint>, n_buckets bigint"
ALERT_SCHEMA = "doc_id bigint, earlier_id bigint, similarity double"
INDEX_SCHEMA = "doc_id bigint, band bigint, bucket bigint"
SEEN_SCHEMA = "doc_id bigint, fetched_at timestamp, ingested_at timestamp"
LATE_SCHEMA = "doc_id bigint, fetched_at timestamp, newer_fetched_at timestamp, delay double"
THRESHOLD = 0.3


def _start(df: DataFrame, checkpoint: str, sink, trigger: dict | None, output_mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if callable(sink):
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(sink)


# Signature lines -----------------------------------------------------------


def start_signature_ingest(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Type arriving signature lines line by line; bad lines go to quarantine.

    Writes ``<out_root>/cells`` and ``<out_root>/quarantine``.  Unlike the
    batch reader, one bad line does not reject its file.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        parsed = sigsrc.parse_signature_lines(batch)
        write_epoch(
            parsed.where(~F.col("is_bad")).select("batch_id", "line_no", "row_id", "doc_id", "signature"),
            f"{out_root}/cells",
            epoch_id,
        )
        write_epoch(parsed.where("is_bad").select("batch_id", "line_no", "line"), f"{out_root}/quarantine", epoch_id)

    return _start(lines, checkpoint, sink, trigger)


def read_ingested_cells(spark: SparkSession, out_root: str) -> DataFrame:
    """Typed cells written so far by :func:`start_signature_ingest`."""
    return read_appended(spark, f"{out_root}/cells", CELLS_SCHEMA)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Quarantined lines written so far by :func:`start_signature_ingest`."""
    return read_appended(spark, f"{out_root}/quarantine", QUARANTINE_SCHEMA)


def start_candidate_groups(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain the banding job's counted groups per signature file as lines arrive.

    Arriving lines are kept in ``<out_root>/lines``; each micro-batch
    recomputes the groups of the files it touched from all their lines so far
    and replaces those files' groups in ``<out_root>/groups`` (a tombstone row
    clears a file that no longer has groups, for example after a bad line).
    The result never depends on how the stream is cut.
    """
    spark = lines.sparkSession

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select("batch_id", "line_no", "line"), f"{out_root}/lines", epoch_id)
        touched = batch.select("batch_id").distinct()
        history = read_appended(spark, f"{out_root}/lines").join(touched, "batch_id", "left_semi")
        cells = sigsrc.read_signatures(history, reject_negative=True)
        banded = signature_jobs.banding.assign_bands(cells, signature_jobs.ROWS_PER_BAND)
        keys = signature_jobs.banding.band_keys(banded, signature_jobs.SCOPE)
        buckets = signature_jobs.banding.bucket_concat_mod(
            keys, signature_jobs.BANDS, signature_jobs.ROWS_PER_BAND, scope=signature_jobs.SCOPE, reject_negative_runs=False
        )
        groups = candidates.count_groups(
            candidates.shared_buckets(candidates.bucket_members(buckets, signature_jobs.SCOPE)), signature_jobs.SCOPE
        ).withColumn(TOMBSTONE, F.lit(False))
        tombstones = touched.select(
            "batch_id",
            F.lit(None).cast("array<bigint>").alias("doc_ids"),
            F.lit(None).cast("bigint").alias("n_buckets"),
            F.lit(True).alias(TOMBSTONE),
        )
        write_epoch(groups.unionByName(tombstones), f"{out_root}/groups", epoch_id)

    return _start(lines, checkpoint, sink, trigger)


def read_candidate_groups(spark: SparkSession, out_root: str) -> DataFrame:
    """Current counted groups of every signature file seen so far."""
    return read_latest_per_key(spark, f"{out_root}/groups", ["batch_id"], GROUPS_SCHEMA + f", {TOMBSTONE} boolean")


# Document rows --------------------------------------------------------------


def start_latest_documents(docs: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert arriving document rows into a current-version table (newest fetch wins).

    Each micro-batch is merged into the stored key buckets that it touches, so late
    older versions and re-sent rows never replace a newer row.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        merge_buckets(batch, out_root, epoch_id, "doc_id", corpus.latest_versions)

    return _start(docs, checkpoint, sink, trigger)


def read_latest_documents(spark: SparkSession, out_root: str) -> DataFrame:
    """The current table: one row per document, its newest fetch."""
    current = read_buckets(spark, out_root)
    return spark.createDataFrame([], DOC_SCHEMA) if current is None else current


def start_resent_row_dedup(docs: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass document rows through once, dropping re-sent copies.

    Each micro-batch writes the rows whose ``(doc_id, fetched_at)`` no earlier
    one had.  The keys written so far are the state, so a first copy is passed
    on however late its file arrives.
    """
    spark = docs.sparkSession

    def sink(batch: DataFrame, epoch_id: int) -> None:
        key = ["doc_id", "fetched_at"]
        earlier = read_before(spark, out_path, epoch_id, DOC_SCHEMA).select(*key)
        write_epoch(batch.dropDuplicates(key).join(earlier, key, "left_anti").select(*batch.columns), out_path, epoch_id)

    return _start(docs, checkpoint, sink, trigger)


def read_passed_rows(spark: SparkSession, out_path: str) -> DataFrame:
    """Every document row passed on so far, once."""
    return read_appended(spark, out_path, DOC_SCHEMA)


def start_fetch_key_log(docs: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Log distinct ``(origin, doc_id, fetched_at)`` keys of arriving rows for exact hourly counts."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select("origin", "doc_id", "fetched_at").distinct(), out_root, epoch_id)

    return _start(docs, checkpoint, sink, trigger)


def read_hourly_fetch_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Distinct fetches and documents per collection and hour of fetch time, late rows included."""
    keys = read_appended(spark, out_root, "origin string, doc_id bigint, fetched_at timestamp")
    # Windows start at full hours in UTC, whatever the session's time zone.
    counts = keys.groupBy("origin", F.window("fetched_at", "1 hour")).agg(
        F.count_distinct("doc_id", "fetched_at").alias("n_fetches"),
        F.count_distinct("doc_id").alias("n_docs"),
    )
    return counts.select("origin", F.col("window.start").alias("window_start"), "n_fetches", "n_docs")


def start_hourly_counts_watermarked(docs: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hourly fetch counts per collection, each hour final once the watermark passes it.

    The watermark trails the newest ``fetched_at`` by one day; rows whose
    fetch hour closed before that are dropped.  Re-sent copies are removed
    first, so a count is the number of distinct fetches in the hour.
    """
    watermarked = docs.withWatermark("fetched_at", "1 day").dropDuplicates(["doc_id", "fetched_at"])
    counts = watermarked.groupBy("origin", F.window("fetched_at", "1 hour")).agg(F.count(F.lit(1)).alias("n_fetches"))
    out = counts.select(
        "origin",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n_fetches",
    )
    return _start(out, checkpoint, out_path, trigger)


def start_out_of_order_versions(docs: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Report versions that arrived after a newer version of the same document.

    ``<out_path>/seen`` keeps the fetch and arrival time of every version.  Each
    micro-batch compares its documents' versions with all that arrived strictly
    earlier and writes newly found ones to ``<out_path>/late``, once each, with the
    newest fetch that preceded them and the delay in seconds since its arrival.
    """
    spark = docs.sparkSession

    def sink(batch: DataFrame, epoch_id: int) -> None:
        key = ["doc_id", "fetched_at"]
        write_epoch(batch.select(*key, "ingested_at").distinct(), f"{out_path}/seen", epoch_id)
        history = read_before(spark, f"{out_path}/seen", epoch_id + 1, SEEN_SCHEMA)
        arrived = F.unix_micros("ingested_at")
        before = Window.partitionBy("doc_id").orderBy(arrived).rangeBetween(Window.unboundedPreceding, -1)
        newest = F.max(F.struct("fetched_at", arrived.alias("at"))).over(before)
        late = (
            history.join(batch.select("doc_id").distinct(), "doc_id", "left_semi")
            .withColumn("newest", newest)
            .where(F.col("newest.fetched_at") > F.col("fetched_at"))
            .select(*key, F.col("newest.fetched_at").alias("newer_fetched_at"), ((arrived - F.col("newest.at")) / 1e6).alias("delay"))
        )
        reported = read_before(spark, f"{out_path}/late", epoch_id, LATE_SCHEMA).select(*key)
        write_epoch(late.dropDuplicates(key).join(reported, key, "left_anti"), f"{out_path}/late", epoch_id)

    return _start(docs, checkpoint, sink, trigger)


def read_out_of_order_versions(spark: SparkSession, out_path: str) -> DataFrame:
    """All versions reported so far."""
    return read_appended(spark, f"{out_path}/late", LATE_SCHEMA)


def start_near_duplicate_alerts(
    docs: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, threshold: float = THRESHOLD
) -> StreamingQuery:
    """Alert on each newly arrived document that is a near duplicate of an earlier one.

    Keeps an index of seen documents (first arrival and shingle set) under
    ``<out_root>/index``.  Each micro-batch takes every unseen document's first
    row, joins these documents with the index by the exact similarity join,
    which looks for them through their rarest shingles, and writes the pairs
    with Jaccard above ``threshold`` to ``<out_root>/alerts``, oriented by
    arrival (arrival time, then smaller id).
    """
    spark = docs.sparkSession
    index_schema = "doc_id bigint, arrived_us bigint, first_fetch_us bigint, ids array<bigint>, n bigint"

    def sink(batch: DataFrame, epoch_id: int) -> None:
        arrival = F.struct(
            F.unix_micros("ingested_at").alias("arrived_us"),
            F.unix_micros("fetched_at").alias("first_fetch_us"),
            F.col("body"),
        )
        first = batch.groupBy("doc_id").agg(F.min(arrival).alias("f")).select("doc_id", "f.*")
        seen = read_before(spark, f"{out_root}/index", epoch_id, index_schema)
        fresh = first.join(seen.select("doc_id"), "doc_id", "left_anti")
        ids = minhash.with_shingle_id_arrays(fresh, "body").join(fresh.select("doc_id", "arrived_us", "first_fetch_us"), "doc_id")
        fresh_index = ids.select("doc_id", "arrived_us", "first_fetch_us", "ids", F.size("ids").cast("bigint").alias("n"))
        write_epoch(fresh_index, f"{out_root}/index", epoch_id)
        current = read_before(spark, f"{out_root}/index", epoch_id + 1, index_schema).where(F.col("n") > 0)
        fresh_now = spark.read.parquet(f"{out_root}/index/epoch={int(epoch_id)}").where(F.col("n") > 0)
        sets = current.select("doc_id", F.col("ids").alias("shingle_ids"))
        pairs = similarity.similarity_join(minhash.explode_ids(current), threshold, sets=sets, touching=fresh_now)
        for end, time in (("doc_a", "t_a"), ("doc_b", "t_b")):
            pairs = pairs.join(current.select(F.col("doc_id").alias(end), F.col("arrived_us").alias(time)), end)
        a_first = (F.col("t_a") < F.col("t_b")) | ((F.col("t_a") == F.col("t_b")) & (F.col("doc_a") < F.col("doc_b")))
        alerts = pairs.select(
            F.when(a_first, F.col("doc_b")).otherwise(F.col("doc_a")).alias("doc_id"),
            F.when(a_first, F.col("doc_a")).otherwise(F.col("doc_b")).alias("earlier_id"),
            "similarity",
        )
        write_epoch(alerts, f"{out_root}/alerts", epoch_id)

    return _start(docs, checkpoint, sink, trigger)


def read_near_duplicate_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """All alerts raised so far."""
    return read_appended(spark, f"{out_root}/alerts", ALERT_SCHEMA)


def start_bucket_index_upsert(
    docs: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, rows_per_band: int = 5
) -> StreamingQuery:
    """Keep a whole-band LSH bucket index of current documents up to date.

    Each micro-batch takes the newest version of every document it holds and
    merges that version's band buckets (or a tombstone when its body has no
    shingles) into the stored index.  A new version replaces all of a
    document's rows and late older versions change nothing.
    """
    by_doc = Window.partitionBy("doc_id")

    def newest_only(rows: DataFrame) -> DataFrame:
        newest = rows.withColumn("newest", F.max("fetched_at").over(by_doc)).where(F.col("fetched_at") == F.col("newest"))
        return newest.drop("newest").distinct()

    def sink(batch: DataFrame, epoch_id: int) -> None:
        newest = corpus.latest_versions(batch.select("doc_id", "body", "fetched_at"))
        ids = minhash.with_shingle_id_arrays(newest, "body")
        sigs = minhash.minhash_signature_arrays(minhash.explode_ids(ids))
        buckets = minhash.band_buckets_of_arrays(sigs, rows_per_band).withColumn(TOMBSTONE, F.lit(False))
        stamped = buckets.join(newest.select("doc_id", "fetched_at"), "doc_id")
        empty = newest.join(sigs.select("doc_id"), "doc_id", "left_anti").select(
            "doc_id", F.lit(None).cast("bigint").alias("band"), F.lit(None).cast("bigint").alias("bucket"),
            F.lit(True).alias(TOMBSTONE), "fetched_at",
        )
        # Stored once, since its keys are read before its rows.
        merge_buckets(stamped.unionByName(empty).checkpoint(), out_root, epoch_id, "doc_id", newest_only)

    return _start(docs, checkpoint, sink, trigger)


def read_bucket_index(spark: SparkSession, out_root: str) -> DataFrame:
    """Current index: the band buckets of each document's newest version."""
    index = read_buckets(spark, out_root)
    if index is None:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return index.where(~F.col(TOMBSTONE)).select("doc_id", "band", "bucket")
