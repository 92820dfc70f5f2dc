"""Jobs over fetched text documents (``corpus_docs``) and the shared ``documents`` table.

The current corpus holds the latest fetched version of every document.  Text
is shingled in place (one row per document), MinHash signatures are computed
from each row's shingle ids, and whole-band LSH buckets (20 bands of 5 rows)
propose candidate pairs, which exact Jaccard similarity verifies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearspark.operators import banding, candidates, components, corpus, learning, minhash, similarity, verified
from nearspark.plans.tables import load
from nearspark.session import scratch_path, stored
from nearspark.sources import updates
from nearspark.streaming.tables import merge_buckets, read_buckets

THRESHOLD = 0.3
CONTAINED = 0.8
BANDS, ROWS_PER_BAND = 20, 5
LARGE_MODULUS = 2147483647
SWEEP_SHAPES = ((10, 10), (20, 5), (25, 4), (50, 2))
CORPUS_COLUMNS = ["doc_id", "origin", "lang", "body", "fetched_at", "ingested_at"]


def current_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every document of ``corpus_docs``."""
    return corpus.latest_versions(load(spark, tables_dir, "corpus_docs").select(*CORPUS_COLUMNS))


def current_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, origin`` of the current documents, found without moving their texts."""
    rows = load(spark, tables_dir, "corpus_docs").select("doc_id", "origin", "fetched_at")
    return corpus.latest_versions(rows).select("doc_id", "origin")


def with_shingle_ids(docs: DataFrame, text_col: str) -> DataFrame:
    """``doc_id`` and the document's distinct shingle ids as an array column ``ids``."""
    return minhash.with_shingle_id_arrays(docs, text_col)


def long_shingles(ids: DataFrame) -> DataFrame:
    """Long ``(doc_id, shingle_id)`` table from shingle id arrays."""
    return minhash.explode_ids(ids)


def whole_sets(ids: DataFrame) -> DataFrame:
    """Shingle id arrays as sets for the similarity operators: ``doc_id, shingle_ids``."""
    return ids.select("doc_id", F.col("ids").alias("shingle_ids"))


def signature_arrays(ids: DataFrame) -> DataFrame:
    """MinHash signature arrays of the documents with at least one shingle.

    The id arrays are exploded and reduced with one ``min`` per hash
    function; a document's rows sit in one partition, so the map-side partial
    aggregate already yields its final signature and the shuffle carries one
    row per document.
    """
    return minhash.minhash_signature_arrays(long_shingles(ids))


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back with a short lineage.

    The shingle arrays feed several branches of a plan (prefixes, frequencies,
    sets, signatures); without this each branch would merge versions and
    tokenize every text again.  Its real size is known to later joins: guessed
    from the compressed texts, large sets would pass for small and be broadcast.
    """
    return stored(df, "materialised")


def _current_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialise(with_shingle_ids(current_documents(spark, tables_dir), "body"))


def _document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialise(with_shingle_ids(load(spark, tables_dir, "documents").select("doc_id", "text"), "text"))


def update_current_documents(spark: SparkSession, rows: DataFrame, table_dir: str, run: int) -> DataFrame:
    """Upsert fetched rows into the stored table of current documents and return it.

    ``run`` numbers the updates of ``table_dir`` from 0.  An update that was
    stopped is repeated under its number; rows merged before change nothing.
    """
    merge_buckets(rows.select(*CORPUS_COLUMNS), table_dir, run, "doc_id", corpus.latest_versions)
    current = read_buckets(spark, table_dir)
    return rows.select(*CORPUS_COLUMNS).limit(0) if current is None else current


def corpus_latest_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all fetched rows into a new table with one current row per document (newest fetch wins)."""
    return update_current_documents(spark, load(spark, tables_dir, "corpus_docs"), scratch_path(spark, "current-documents"), 0)


def shingle_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hashed three-word shingles of every current document."""
    return long_shingles(_current_ids(spark, tables_dir))


def minhash_signatures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 MinHash values of every current document with at least one shingle."""
    return minhash.explode_signatures(signature_arrays(_current_ids(spark, tables_dir)))


def bucket_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-band buckets (20 bands of 5 rows) of every current document."""
    return minhash.band_buckets_of_arrays(signature_arrays(_current_ids(spark, tables_dir)), ROWS_PER_BAND)


def candidate_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs of current documents sharing a whole-band bucket, with the number of shared bands."""
    return candidates.candidate_pairs(_lsh_buckets(_current_ids(spark, tables_dir)))


def verify_candidates(ids: DataFrame, buckets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs that share one of the LSH ``buckets`` and whose exact Jaccard is strictly above ``threshold``."""
    pairs = verified.candidate_overlap(whole_sets(ids), buckets, threshold)
    return pairs.select("doc_a", "doc_b", "n_bands", "similarity")


def _lsh_buckets(ids: DataFrame) -> DataFrame:
    return minhash.band_buckets_of_arrays(signature_arrays(ids), ROWS_PER_BAND)


def verified_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LSH candidates of current documents kept when exact Jaccard exceeds 0.3."""
    ids = _current_ids(spark, tables_dir)
    return verify_candidates(ids, _lsh_buckets(ids))


def verified_pairs_large_modulus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified pairs whose candidates come from method-0 buckets over a modulus of 31 bits."""
    ids = _current_ids(spark, tables_dir)
    keys = minhash.band_keys_of_arrays(signature_arrays(ids), ROWS_PER_BAND)
    return verify_candidates(ids, banding.bucket_concat_mod(keys, BANDS, ROWS_PER_BAND, LARGE_MODULUS, reject_negative_runs=False))


def documents_verified_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate pairs of the ``documents`` table: whole-band LSH candidates verified above 0.3."""
    ids = _document_ids(spark, tables_dir)
    return verify_candidates(ids, _lsh_buckets(ids))


def _truth(ids: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return similarity.similarity_join(long_shingles(ids), threshold, sets=whole_sets(ids))


def candidate_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the LSH candidates against all pairs above 0.3 Jaccard."""
    ids = _current_ids(spark, tables_dir)
    # All three sets are counted in the tasks that find them: pairs grow with the square of a family.
    cands = verified.candidate_overlap(whole_sets(ids), _lsh_buckets(ids))
    counted = cands.agg(F.count(F.lit(1)).alias("n_candidates"), F.count_if(F.col("jaccard") > THRESHOLD).alias("n_found"))
    out = stored(counted, "candidate-counts").crossJoin(stored(_truth(ids).agg(F.count(F.lit(1)).alias("n_similar")), "similar-pair-counts"))
    return out.select(
        "n_candidates",
        "n_similar",
        "n_found",
        F.try_divide(F.col("n_found").cast("double"), F.col("n_candidates").cast("double")).alias("precision"),
        F.try_divide(F.col("n_found").cast("double"), F.col("n_similar").cast("double")).alias("recall"),
    )


def band_parameter_sweep_job(spark: SparkSession, tables_dir: str, shapes: Sequence[tuple[int, int]] = SWEEP_SHAPES) -> DataFrame:
    """Candidate counts, precision and recall of whole-band LSH for several band shapes."""
    ids = _current_ids(spark, tables_dir)
    sigs = stored(signature_arrays(ids), "signatures")
    counted = candidates.count_candidate_pairs(sigs, shapes)
    # Similar pairs are few next to the candidates of short bands, so it is they that are looked up.
    truth = _truth(ids).select("doc_a", "doc_b")
    for end in ("doc_a", "doc_b"):
        truth = truth.join(sigs.select(F.col("doc_id").alias(end), F.col("signature").alias(f"sig_{end[-1]}")), end)
    hits = [F.count_if(learning.any_band_equal(F.col("sig_a"), F.col("sig_b"), nb, r)).alias(f"n_{nb}_{r}") for nb, r in shapes]
    found = stored(truth.agg(F.count(F.lit(1)).alias("n_similar"), *hits), "similar-pair-counts")
    per_shape = [F.struct(F.lit(nb).alias("shape_bands"), F.lit(r).alias("shape_rows"), F.col(f"n_{nb}_{r}").alias("n_found")) for nb, r in shapes]
    out = (
        found.select("n_similar", F.inline(F.array(*per_shape)))
        .join(counted, ["shape_bands", "shape_rows"], "left")
        .select(
            F.col("shape_bands").cast("bigint").alias("n_bands"),
            F.col("shape_rows").cast("bigint").alias("rows_per_band"),
            F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
            "n_found",
            "n_similar",
        )
    )
    return out.select(
        "*",
        F.try_divide(F.col("n_found").cast("double"), F.col("n_candidates").cast("double")).alias("precision"),
        F.try_divide(F.col("n_found").cast("double"), F.col("n_similar").cast("double")).alias("recall"),
    )


def candidate_recall_by_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall of the LSH candidates per exact-similarity bin of width 0.1 (the banding S-curve)."""
    ids = _current_ids(spark, tables_dir)
    bins = (F.floor(F.col("jaccard") * 10) / F.lit(10.0)).alias("bin")
    truth = _truth(ids).groupBy(bins).agg(F.count(F.lit(1)).alias("n_pairs"))
    found = verified.candidate_overlap(whole_sets(ids), _lsh_buckets(ids), THRESHOLD).groupBy(bins).agg(F.count(F.lit(1)).alias("n"))
    return (
        truth.join(found, "bin", "left")
        .select("bin", "n_pairs", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_found"))
        .withColumn("recall", F.col("n_found") / F.col("n_pairs"))
    )


def _copies(ids: DataFrame) -> DataFrame:
    """``doc_id, first_id`` of all documents with shingles: the smallest id with the same set, null if no other has it."""
    set_key = F.sha2(F.array_join(F.array_sort("ids"), ","), 256)
    keyed = materialise(ids.where(F.col("doc_id").isNotNull() & (F.size("ids") > 0)).select("doc_id", set_key.alias("set_key")))
    repeated = keyed.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeated = stored(repeated.where("first_id < last_id").select("set_key", "first_id"), "repeated-sets")
    return materialise(keyed.join(repeated, "set_key", "left").select("doc_id", "first_id"))


def _without_copies(ids: DataFrame, members: DataFrame) -> DataFrame:
    """``ids`` with one document of each set, going by ``members`` (see :func:`_copies`)."""
    return materialise(ids.join(members.where(F.col("doc_id") > F.col("first_id")), "doc_id", "left_anti"))


def near_duplicate_clusters(ids: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Connected components of documents linked by Jaccard above ``threshold``: ``doc_id, cluster_id``.

    Documents with equal shingle sets are represented by the smallest id among
    them, so thousands of copies of a text are compared as one document and
    follow its cluster.  Documents without any link get no row.
    """
    members = _copies(ids)
    firsts = _without_copies(ids, members)
    links = similarity.similarity_join(long_shingles(firsts), threshold, sets=whole_sets(firsts), links_only=True)
    labels = components.connected_components(links.select(F.col("doc_a").alias("src"), F.col("doc_b").alias("dst")))
    return (
        members.withColumn("node", F.coalesce("first_id", "doc_id"))
        .join(labels, "node", "left")
        .select("doc_id", F.coalesce("component", "first_id").alias("cluster_id"))
        .where(F.col("cluster_id").isNotNull())
    )


def near_duplicate_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of current documents linked by chains of pairs above 0.3 Jaccard."""
    return near_duplicate_clusters(_current_ids(spark, tables_dir))


def near_duplicate_clusters_by_origin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters whose documents come from several collections, with those collections."""
    clusters = near_duplicate_clusters(_current_ids(spark, tables_dir))
    per_origin = (
        clusters.join(current_origins(spark, tables_dir), "doc_id")
        .groupBy("cluster_id", "origin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = per_origin.groupBy("cluster_id").agg(
        F.sort_array(F.collect_list("origin")).alias("origins"), F.sum("n").alias("n_docs")
    )
    return named.where(F.size("origins") > 1)


def cluster_size_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicate clusters of current documents have each size."""
    clusters = near_duplicate_clusters(_current_ids(spark, tables_dir))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_docs"))
    return sizes.groupBy("n_docs").agg(F.count(F.lit(1)).alias("n_clusters"))


def contained_documents(ids: DataFrame, threshold: float = CONTAINED) -> DataFrame:
    """Documents with more than ``threshold`` of their shingles in a larger document.

    Returns ``part_id, whole_id, n_common, n_part, containment``.  Documents with
    equal sets are compared as one and get the same rows; they don't contain each other.
    """
    members = _copies(ids)
    distinct = _without_copies(ids, members)
    pairs = similarity.containment_join(long_shingles(distinct), whole_sets(distinct), threshold)
    for end in ("part_id", "whole_id"):
        same = members.select(F.coalesce("first_id", "doc_id").alias(end), F.col("doc_id").alias("_own"))
        pairs = pairs.join(same, end).drop(end).withColumnRenamed("_own", end)
    return pairs.select("part_id", "whole_id", "n_common", "n_part", "containment")


def contained_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents that lie largely inside a longer one, such as excerpts."""
    return contained_documents(_current_ids(spark, tables_dir))


def version_similarity(rows: DataFrame) -> DataFrame:
    """How much every refetched document changed since the version fetched before it.

    ``rows`` holds ``doc_id, fetched_at, body``; rows equal in the first two are
    copies.  Returns ``doc_id, fetched_at, previous_fetched_at, n_added,
    n_removed, jaccard`` by distinct shingles, a row for each version but a
    document's first.  Only texts of documents with several versions are read in full.
    """
    before = F.lag("fetched_at").over(Window.partitionBy("doc_id").orderBy("fetched_at"))
    steps = rows.select("doc_id", "fetched_at").distinct().withColumn("previous_fetched_at", before)
    steps = stored(steps.where(F.col("previous_fetched_at").isNotNull()), "version-steps")
    needed = steps.select("doc_id", F.explode(F.array("fetched_at", "previous_fetched_at")).alias("fetched_at")).distinct()
    texts = rows.join(needed, ["doc_id", "fetched_at"], "left_semi").dropDuplicates(["doc_id", "fetched_at"])
    version = F.struct("doc_id", "fetched_at").alias("version")
    sets = materialise(minhash.with_shingle_id_arrays(texts.select(version, "body"), "body", "version").select("doc_id.*", "ids"))
    old = sets.select("doc_id", F.col("fetched_at").alias("previous_fetched_at"), F.col("ids").alias("old"))
    common = F.size(F.array_intersect("ids", "old")).cast("bigint")
    counted = steps.join(sets, ["doc_id", "fetched_at"]).join(old, ["doc_id", "previous_fetched_at"]).select(
        "doc_id",
        "fetched_at",
        "previous_fetched_at",
        (F.size("ids") - common).alias("n_added"),
        (F.size("old") - common).alias("n_removed"),
        common.alias("n_common"),
    )
    jaccard = similarity.jaccard_from_overlap(F.col("n_common"), F.col("n_common") + F.col("n_added") + F.col("n_removed"))
    return counted.withColumn("jaccard", jaccard).drop("n_common")


def version_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of every refetched document against its previous version."""
    return version_similarity(load(spark, tables_dir, "corpus_docs").select("doc_id", "fetched_at", "body"))


def merge_similar_pairs(spark: SparkSession, rows: DataFrame, table_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Apply fetched rows to the stored pairs of similar documents in ``table_dir`` and return all pairs.

    ``rows`` holds ``doc_id, fetched_at, body``.  Only documents that are new or
    have a newer version lose their old pairs and are compared with the others;
    older versions and rows merged before change nothing.  A call that was stopped
    can be repeated.  The table holds each update's pairs and shingle sets.
    """
    finished = updates.finished_updates(spark, table_dir)
    newest = corpus.latest_versions(rows.select("doc_id", "fetched_at", "body"))
    if finished:
        known = spark.read.parquet(f"{table_dir}/sets/update={finished[-1]}")
        have = known.select("doc_id", F.col("fetched_at").alias("known_at"))
        newer = F.col("known_at").isNull() | (F.col("fetched_at") > F.col("known_at"))
        newest = newest.join(have, "doc_id", "left").where(newer).drop("known_at")
    version = F.struct("doc_id", "fetched_at").alias("version")
    changed = minhash.with_shingle_id_arrays(newest.select(version, "body"), "body", "version").select("doc_id.*", "ids")
    changed = stored(changed, "changed-documents")
    update = updates.next_update(finished)
    sets = changed if not finished else known.join(changed, "doc_id", "left_anti").unionByName(changed)
    sets.write.parquet(f"{table_dir}/sets/update={update}")
    sets = spark.read.parquet(f"{table_dir}/sets/update={update}")
    pairs = similarity.similarity_join(
        long_shingles(sets), threshold, sets=whole_sets(sets), touching=changed if finished else None
    ).select("doc_a", "doc_b", "similarity")
    if finished:
        kept = spark.read.parquet(f"{table_dir}/pairs/update={finished[-1]}")
        for end in ("doc_a", "doc_b"):
            kept = kept.join(changed.select(F.col("doc_id").alias(end)), end, "left_anti")
        pairs = pairs.unionByName(kept)
    pairs.write.parquet(f"{table_dir}/pairs/update={update}")
    updates.finish_update(spark, table_dir, update)
    return spark.read.parquet(f"{table_dir}/pairs/update={update}")


def similar_pairs_merge_job(
    spark: SparkSession, tables_dir: str, cut: dt.datetime = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Similar current documents: pairs of the rows that arrived before ``cut``, then updated with the others."""
    rows = load(spark, tables_dir, "corpus_docs")
    early = F.col("ingested_at") < F.lit(cut)
    table = scratch_path(spark, "similar-pairs")
    merge_similar_pairs(spark, rows.where(early), table)
    return merge_similar_pairs(spark, rows.where(~early), table)


def dedup_corpus(spark: SparkSession, docs: DataFrame, out_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Write the corpus with near duplicates removed, one document kept per cluster.

    Writes ``<out_dir>/kept`` (the deduplicated corpus) and
    ``<out_dir>/dropped`` (``doc_id, cluster_id``) and returns the kept table.
    Documents without shingles are always kept.
    """
    clusters = near_duplicate_clusters(materialise(with_shingle_ids(docs, "body")), threshold)
    clusters.write.mode("overwrite").parquet(f"{out_dir}/clusters")
    kept, dropped = corpus.dedup_by_clusters(docs, spark.read.parquet(f"{out_dir}/clusters"))
    dropped.write.mode("overwrite").parquet(f"{out_dir}/dropped")
    kept.write.mode("overwrite").parquet(f"{out_dir}/kept")
    return spark.read.parquet(f"{out_dir}/kept")


def dedup_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the current corpus into a fresh folder under the checkpoint root."""
    out = dedup_corpus(spark, current_documents(spark, tables_dir), scratch_path(spark, "dedup-corpus"))
    return out.select("doc_id", "origin", "lang", "body", "fetched_at")


def dedup_rate_by_origin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: current documents, clustered documents, dropped documents and the drop rate."""
    clusters = near_duplicate_clusters(_current_ids(spark, tables_dir))
    tagged = current_origins(spark, tables_dir).join(clusters, "doc_id", "left")
    return tagged.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count("cluster_id").alias("n_clustered"),
        F.count(F.when(F.col("cluster_id") != F.col("doc_id"), 1)).alias("n_dropped"),
    ).withColumn("drop_rate", F.col("n_dropped") / F.col("n_docs"))


def exact_duplicate_bodies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of current documents with exactly identical bodies."""
    return corpus.exact_duplicate_bodies(current_documents(spark, tables_dir))


def signature_index_merge(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Build a signature table from each document's earliest version, then merge in later versions.

    Writes ``<out_dir>/initial`` and ``<out_dir>/merged``.  The merge replaces
    all rows of every document whose current version is newer than the
    stored one, and removes documents whose current body has no tokens.
    Returns the merged table ``doc_id, row_id, signature``.
    """
    earliest = corpus.earliest_versions(rows)
    latest = corpus.latest_versions(rows)
    initial = minhash.explode_signatures(signature_arrays(with_shingle_ids(earliest, "body")))
    initial.write.mode("overwrite").parquet(f"{out_dir}/initial")
    before = spark.read.parquet(f"{out_dir}/initial")
    changed = latest.join(
        earliest.select("doc_id", F.col("fetched_at").alias("stored_at")), "doc_id"
    ).where(F.col("fetched_at") > F.col("stored_at"))
    updates = minhash.explode_signatures(signature_arrays(with_shingle_ids(changed, "body")))
    merged = before.join(changed.select("doc_id"), "doc_id", "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(f"{out_dir}/merged")
    return spark.read.parquet(f"{out_dir}/merged")


def signature_index_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial signatures from earliest versions, merged with later versions, in a fresh folder."""
    rows = load(spark, tables_dir, "corpus_docs").select(*CORPUS_COLUMNS)
    return signature_index_merge(spark, rows, scratch_path(spark, "signature-index"))


def text_candidate_groups(docs: DataFrame, text_col: str = "text", b: int = BANDS, r: int = ROWS_PER_BAND) -> DataFrame:
    """The banding job on raw text: shingle, sign with 100 MinHash rows, count method-0 groups.

    Shingling, signatures and band keys are computed inside each document's
    row; only the bucket gathering and the group count shuffle.
    """
    sigs = signature_arrays(with_shingle_ids(docs, text_col))
    keys = minhash.band_keys_of_arrays(sigs, r)
    buckets = banding.bucket_concat_mod(keys, b, r, reject_negative_runs=False)
    groups = candidates.count_groups(candidates.shared_buckets(candidates.bucket_members(buckets)))
    return groups.select(F.array_join("doc_ids", ";").alias("doc_ids"), "n_buckets")


def text_candidate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted candidate groups of the ``documents`` table (20 bands of 5 rows, method 0)."""
    return text_candidate_groups(load(spark, tables_dir, "documents").select("doc_id", "text"))
