"""Jobs over the sparse shingle-by-document matrix (``shingle_cells``) and people's verdicts.

Documents are the ``doc_id`` values of the matrix; a document's set is its
distinct shingle ids, whatever the optional mark says.  The exact job works
on the document ids ``0 .. 228`` and writes a pair list and a full matrix;
the other jobs work on every document of the table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearspark.operators import learning, minhash, similarity, verified
from nearspark.operators.components import connected_components
from nearspark.plans.tables import load
from nearspark.session import scratch_path, stored
from nearspark.sources import textout
from nearspark.sources.shingles import read_shingle_files, read_shingle_matrix

EXACT_JOB_DOCS = 229
THRESHOLD = 0.3
TOP_K = 5
QUANTILES = (0.5, 0.9, 0.99)
BANDS, ROWS_PER_BAND = 20, 5


def _matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_shingle_matrix(load(spark, tables_dir, "shingle_cells"))


def _judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "dup_judgments")


def read_shingle_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(doc_id, shingle_id)`` rows of the matrix, repeats kept, mark dropped."""
    return _matrix(spark, tables_dir)


def write_signature_files(spark: SparkSession, matrix_dir: str, out_dir: str) -> DataFrame:
    """Read a shingle matrix from text files and write its MinHash signatures as text the banding job reads.

    Returns ``doc_id, row_id, line``.  All files of ``out_dir`` hold one signature matrix.
    """
    signatures = minhash.minhash_signatures(read_shingle_files(spark, matrix_dir))
    line = F.format_string("((%d, %d), %d)", "row_id", "doc_id", "signature")
    lines = stored(signatures.select("doc_id", "row_id", line.alias("line")), "signature-lines")
    lines.select("line").write.text(out_dir)
    return lines


def select_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matrix rows of the exact job's documents ``0 .. 228``."""
    return similarity.select_documents(_matrix(spark, tables_dir), EXACT_JOB_DOCS)


def shingle_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct shingle ids and set size of every document."""
    return similarity.shingle_sets(_matrix(spark, tables_dir))


def judged_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct unordered pairs named in the verdicts (smaller id first, self pairs left out)."""
    return learning.judged_pair_consensus(_judgments(spark, tables_dir)).select("doc_a", "doc_b")


def pair_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intersection and union sizes of every judged pair."""
    return similarity.pair_overlap(_matrix(spark, tables_dir), judged_pairs(spark, tables_dir))


def pair_jaccard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and rounded Jaccard similarity of every judged pair."""
    return similarity.pair_jaccard(_matrix(spark, tables_dir), judged_pairs(spark, tables_dir))


def _similar(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    return similarity.similarity_join(_matrix(spark, tables_dir), threshold)


def similar_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of matrix documents with Jaccard strictly above 0.3 (exact similarity join)."""
    return _similar(spark, tables_dir).select("doc_a", "doc_b", "similarity")


def similarity_join_at_threshold_job(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """All pairs of matrix documents with Jaccard strictly above a chosen threshold."""
    return _similar(spark, tables_dir, threshold).select("doc_a", "doc_b", "similarity")


def approx_similarity_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs above 0.5 Jaccard.

    The prefix-filtered join is both fast and exact here: at 0.5 the prefixes
    are half the sets, so it returns every qualifying pair and no false one.
    """
    return _similar(spark, tables_dir, 0.5).select("doc_a", "doc_b", "similarity")


def top_k_similar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar partners above 0.3 of every document."""
    pairs = similarity.similarity_join(_matrix(spark, tables_dir), THRESHOLD, best=TOP_K)
    return similarity.top_k_similar(pairs, TOP_K)


def similarity_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pairs above 0.3 at each rounded similarity."""
    return _similar(spark, tables_dir).groupBy("similarity").agg(F.count(F.lit(1)).alias("n_pairs"))


def approx_similarity_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the rounded similarity of pairs above 0.3.

    ``percentile_approx`` with accuracy 10000 returns values that occur in
    the data with a rank error of at most 1/10000 of the pairs.
    """
    sims = _similar(spark, tables_dir)
    qs = sims.agg(F.percentile_approx("similarity", list(QUANTILES), 10000).alias("v"))
    rows = [
        F.struct(F.lit(float(q)).alias("q"), F.get("v", F.lit(i)).cast("double").alias("value"))
        for i, q in enumerate(QUANTILES)
    ]
    return qs.select(F.inline(F.array(*rows)))


def similarity_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upper-triangular similarity matrix over documents ``0 .. 228``, one row per cell."""
    return similarity.similarity_matrix(_matrix(spark, tables_dir), EXACT_JOB_DOCS)


def _require_ids(shingles: DataFrame) -> DataFrame:
    return read_shingle_matrix(shingles, validate=True)


def exact_similarity_report(
    spark: SparkSession,
    cells: DataFrame,
    out_dir: str,
    num_docs: int = EXACT_JOB_DOCS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The exact job: Jaccard of every pair of documents ``0 .. num_docs - 1``.

    Writes ``<out_dir>/pairs`` (the table of all pair similarities),
    ``<out_dir>/list`` (lines ``(a,b,sim)`` of the pairs strictly above
    ``threshold``, ascending by pair) and ``<out_dir>/matrix`` (one line per
    matrix row).  Returns the list as ``doc_a, doc_b, similarity``.
    """
    shingles = similarity.select_documents(_require_ids(cells), num_docs)
    scored = similarity.pair_jaccard(shingles, similarity.document_pairs(spark, num_docs))
    scored.write.mode("overwrite").parquet(f"{out_dir}/pairs")
    pairs = spark.read.parquet(f"{out_dir}/pairs")
    listed = pairs.where(F.col("jaccard") > threshold).select("doc_a", "doc_b", "similarity")
    textout.write_ordered_lines(textout.pair_lines(listed), f"{out_dir}/list", "line_no")
    cells = similarity.matrix_of_pairs(pairs, num_docs)
    textout.write_ordered_lines(textout.matrix_lines(cells), f"{out_dir}/matrix", "row_id")
    return listed


def exact_similarity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the exact job into a fresh folder under the checkpoint root; return its pair list."""
    out_dir = scratch_path(spark, "exact-similarity-report")
    return exact_similarity_report(spark, load(spark, tables_dir, "shingle_cells"), out_dir)


def write_similar_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact job's pair list as numbered ``(a,b,sim)`` lines."""
    listed = exact_similarity_report_job(spark, tables_dir)
    return textout.pair_lines(listed)


def write_similarity_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 229 x 229 similarity matrix as one text line per row, written in row order."""
    cells = similarity.similarity_matrix(_matrix(spark, tables_dir), EXACT_JOB_DOCS)
    lines = stored(textout.matrix_lines(cells), "similarity-matrix-lines")
    textout.write_ordered_lines(lines, scratch_path(spark, "similarity-matrix"), "row_id")
    return lines


def shingle_document_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents holding each shingle and its total number of rows."""
    cells = _matrix(spark, tables_dir)
    per_doc = cells.groupBy("shingle_id", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("shingle_id").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n").cast("bigint").alias("n_rows")
    )


def approx_distinct_shingles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate (1% relative standard error) of each document's distinct shingles.

    The sketches start small and grow with the document, up to 2**13 registers.
    """
    sketch = F.hll_sketch_agg("shingle_id", 13)
    return _matrix(spark, tables_dir).groupBy("doc_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_distinct_est"))


def approx_frequent_shingles_job(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Shingles found in at least ``min_share`` of the documents, with their document counts.

    Counts come from one map-side-combined pass over distinct
    (shingle, document) pairs, so they are exact (well within the allowed
    error) and the cut-off is applied to exact frequencies.
    """
    freq = shingle_document_frequency_job(spark, tables_dir)
    n_docs = _matrix(spark, tables_dir).agg(F.count_distinct("doc_id").alias("n_all"))
    joined = freq.withColumn("_k", F.lit(0)).join(F.broadcast(n_docs.withColumn("_k", F.lit(0))), "_k")
    return joined.where(F.col("n_docs") >= F.col("n_all") * F.lit(min_share)).select(
        "shingle_id", F.col("n_docs").cast("double").alias("est_docs")
    )


def _signatures_of_pairs(spark: SparkSession, tables_dir: str, pairs: DataFrame) -> DataFrame:
    shingles = similarity.rows_of_pairs(_matrix(spark, tables_dir), pairs)
    return minhash.minhash_signature_arrays(similarity.distinct_shingles(shingles))


def _pairs_with_signatures(pairs: DataFrame, sigs: DataFrame) -> DataFrame:
    return pairs.join(sigs.select(F.col("doc_id").alias("doc_a"), F.col("signature").alias("sig_a")), "doc_a", "left").join(
        sigs.select(F.col("doc_id").alias("doc_b"), F.col("signature").alias("sig_b")), "doc_b", "left"
    )


def minhash_jaccard_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MinHash estimate of the Jaccard similarity of every judged pair."""
    judged = judged_pairs(spark, tables_dir)
    pairs = _pairs_with_signatures(judged, _signatures_of_pairs(spark, tables_dir, judged))
    n_equal = F.size(F.filter(F.arrays_zip("sig_a", "sig_b"), lambda z: z["sig_a"] == z["sig_b"])).cast("bigint")
    known = F.col("sig_a").isNotNull() & F.col("sig_b").isNotNull()
    return pairs.select(
        "doc_a",
        "doc_b",
        F.when(known, n_equal).alias("n_equal"),
        F.when(known, n_equal / F.lit(100.0)).alias("estimate"),
    )


def judged_pair_consensus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One consensus verdict per judged pair."""
    return learning.judged_pair_consensus(_judgments(spark, tables_dir))


def learned_threshold(shingles: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: the threshold that best separates ``labels`` (doc_a, doc_b, is_duplicate), and its quality."""
    scored = similarity.pair_jaccard(shingles, labels.select("doc_a", "doc_b"))
    return learning.learn_threshold(scored.join(labels.select("doc_a", "doc_b", "is_duplicate"), ["doc_a", "doc_b"]))


def learn_similarity_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Jaccard threshold that best separates people's duplicate and distinct verdicts."""
    return learned_threshold(_matrix(spark, tables_dir), learning.judged_pair_consensus(_judgments(spark, tables_dir)))


def learn_band_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The band shape of 100 MinHash rows whose collisions best match people's verdicts."""
    labels = learning.judged_pair_consensus(_judgments(spark, tables_dir))
    pairs = _pairs_with_signatures(labels, _signatures_of_pairs(spark, tables_dir, labels))
    return learning.band_shape_agreement(pairs, learning.band_shapes(minhash.DEFAULT_NUM_HASHES))


FEATURES = ["jaccard", "estimate", "shared_bands", "n_a", "n_b", "size_ratio", "n_common"]


def pair_features(shingles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Similarity features of document pairs.

    ``jaccard``, ``n_common`` and set sizes from the exact sets, the MinHash
    ``estimate`` and the number of whole bands of 5 rows the two signatures
    share (0 to 20).
    """
    shingles = similarity.rows_of_pairs(shingles, pairs)
    sets = similarity.shingle_sets(shingles)
    sigs = minhash.minhash_signature_arrays(similarity.distinct_shingles(shingles))
    left = sets.join(sigs, "doc_id", "left").select(
        F.col("doc_id").alias("doc_a"), F.col("shingle_ids").alias("set_a"), F.col("signature").alias("sig_a")
    )
    right = sets.join(sigs, "doc_id", "left").select(
        F.col("doc_id").alias("doc_b"), F.col("shingle_ids").alias("set_b"), F.col("signature").alias("sig_b")
    )
    empty = F.array().cast("array<bigint>")
    joined = pairs.join(left, "doc_a", "left").join(right, "doc_b", "left")
    set_a, set_b = F.coalesce("set_a", empty), F.coalesce("set_b", empty)
    common = F.size(F.array_intersect(set_a, set_b)).cast("double")
    n_a, n_b = F.size(set_a).cast("double"), F.size(set_b).cast("double")
    sig_a = F.coalesce("sig_a", F.array_repeat(F.lit(-1).cast("bigint"), minhash.DEFAULT_NUM_HASHES))
    sig_b = F.coalesce("sig_b", F.array_repeat(F.lit(-2).cast("bigint"), minhash.DEFAULT_NUM_HASHES))
    equal = F.size(F.filter(F.arrays_zip(sig_a.alias("x"), sig_b.alias("y")), lambda z: z["x"] == z["y"]))
    bands = F.size(
        F.filter(
            F.sequence(F.lit(0), F.lit(BANDS - 1)),
            lambda j: F.slice(sig_a, j * ROWS_PER_BAND + 1, ROWS_PER_BAND) == F.slice(sig_b, j * ROWS_PER_BAND + 1, ROWS_PER_BAND),
        )
    )
    return joined.select(
        *[c for c in pairs.columns],
        F.coalesce(F.try_divide(common, n_a + n_b - common), F.lit(0.0)).alias("jaccard"),
        (equal / F.lit(float(minhash.DEFAULT_NUM_HASHES))).alias("estimate"),
        bands.cast("double").alias("shared_bands"),
        n_a.alias("n_a"),
        n_b.alias("n_b"),
        F.coalesce(F.try_divide(F.least(n_a, n_b), F.greatest(n_a, n_b)), F.lit(0.0)).alias("size_ratio"),
        common.alias("n_common"),
    )


def _held_out(df: DataFrame) -> DataFrame:
    """Deterministic 80/20 split by a hash of the pair."""
    return df.withColumn("held_out", F.pmod(F.xxhash64("doc_a", "doc_b"), F.lit(5)) == 0)


def train_duplicate_classifier(shingles: DataFrame, judgments: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit a logistic regression on pair features against consensus verdicts.

    Returns the pipeline fitted to all verdicts and a metrics table (``split``, ``n_pairs``,
    ``accuracy``, ``precision``, ``recall``, ``auc``) of a
    model fitted to four fifths of the pairs, on these and on the held-out fifth.
    """
    labels = learning.judged_pair_consensus(judgments).where(F.col("is_duplicate").isNotNull())
    feats = pair_features(shingles, labels).withColumn("label", F.col("is_duplicate").cast("double"))
    feats = stored(_held_out(feats), "pair-features")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(feats.where(~F.col("held_out")))
    scored = model.transform(feats)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    rows = []
    for split, part in (("train", scored.where(~F.col("held_out"))), ("held_out", scored.where(F.col("held_out")))):
        m = part.agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.try_divide(
                F.sum(((F.col("prediction") == 1) & (F.col("label") == 1)).cast("double")),
                F.sum((F.col("prediction") == 1).cast("double")),
            ).alias("precision"),
            F.try_divide(
                F.sum(((F.col("prediction") == 1) & (F.col("label") == 1)).cast("double")),
                F.sum((F.col("label") == 1).cast("double")),
            ).alias("recall"),
        )
        n_classes = part.select("label").distinct().count()
        area = auc.evaluate(part) if n_classes == 2 else None
        rows.append(m.select(F.lit(split).alias("split"), "*", F.lit(area).cast("double").alias("auc")))
    return pipeline.fit(feats), rows[0].unionByName(rows[1])


def train_duplicate_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the duplicate classifier, save it under the checkpoint root and return its metrics."""
    model, metrics = train_duplicate_classifier(_matrix(spark, tables_dir), _judgments(spark, tables_dir))
    model.write().overwrite().save(scratch_path(spark, "duplicate-classifier"))
    return metrics


def candidate_features(shingles: DataFrame) -> DataFrame:
    """The features of :func:`pair_features` for all whole-band LSH candidate pairs (20 bands of 5 MinHash rows).

    They are counted in the tasks that find the pairs, so no set is sent to each of its pairs.
    """
    sets = stored(similarity.shingle_sets(shingles), "shingle-sets")
    sigs = stored(minhash.minhash_signature_arrays(minhash.explode_ids(sets, "shingle_ids")), "signatures")
    pairs = verified.candidate_overlap(sets, minhash.band_buckets_of_arrays(sigs, ROWS_PER_BAND), signatures=sigs)
    n_a, n_b = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    return pairs.select(
        "doc_a",
        "doc_b",
        "jaccard",
        (F.col("n_equal") / F.lit(float(minhash.DEFAULT_NUM_HASHES))).alias("estimate"),
        F.col("n_bands").cast("double").alias("shared_bands"),
        n_a.alias("n_a"),
        n_b.alias("n_b"),
        (F.least(n_a, n_b) / F.greatest(n_a, n_b)).alias("size_ratio"),
        F.col("n_common").cast("double").alias("n_common"),
    )


def predict_duplicate_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score LSH candidate pairs with the trained classifier and keep the predicted duplicates."""
    shingles = _matrix(spark, tables_dir)
    model, _ = train_duplicate_classifier(shingles, _judgments(spark, tables_dir))
    scored = model.transform(candidate_features(shingles))
    return scored.where(F.col("prediction") == 1).select(
        "doc_a",
        "doc_b",
        "jaccard",
        vector_to_array("probability")[1].alias("probability"),
    )


def judged_duplicate_clusters(judgments: DataFrame, conflicts_dir: str) -> DataFrame:
    """Documents linked by chains of duplicate verdicts, and how many verdicts contradict them.

    Returns ``doc_id, cluster_id, n_docs, n_conflicts``.  A conflict is another
    document of the cluster that people judged distinct; all such pairs are written
    to ``conflicts_dir`` as ``doc_a, doc_b, cluster_id``, to be judged again.
    """
    labels = learning.judged_pair_consensus(judgments).where(F.col("is_duplicate").isNotNull())
    labels = stored(labels.select("doc_a", "doc_b", "is_duplicate"), "verdicts")
    links = labels.where("is_duplicate").select(F.col("doc_a").alias("src"), F.col("doc_b").alias("dst"))
    members = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster_id"))
    of_a = members.select(F.col("doc_id").alias("doc_a"), "cluster_id")
    of_b = members.select(F.col("doc_id").alias("doc_b"), F.col("cluster_id").alias("other"))
    apart = labels.where("not is_duplicate").join(of_a, "doc_a").join(of_b, "doc_b").where("cluster_id = other")
    apart.select("doc_a", "doc_b", "cluster_id").write.parquet(conflicts_dir)
    conflicts = judgments.sparkSession.read.parquet(conflicts_dir)
    per_doc = conflicts.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = stored(members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_docs")), "cluster-sizes")
    return (
        members.join(sizes, "cluster_id")
        .join(per_doc, "doc_id", "left")
        .select("doc_id", "cluster_id", "n_docs", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_conflicts"))
    )


def judged_duplicate_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference clusters from people's duplicate verdicts, with their contradictions."""
    return judged_duplicate_clusters(_judgments(spark, tables_dir), scratch_path(spark, "contradictory-verdicts"))


def pairs_to_judge(shingles: DataFrame, judgments: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Similar pairs that people haven't settled: never judged, judged without a clear verdict, or tied.

    Returns ``doc_a, doc_b, jaccard, n_votes, margin``.  The margin is the distance
    from the learned duplicate threshold, null without verdicts to learn from: the
    smaller it is, the more a verdict tells.
    """
    labels = stored(learning.judged_pair_consensus(judgments), "verdicts")
    learned = learned_threshold(shingles, labels).select("threshold")
    # Judged pairs are compared apart, so that the others needn't be joined with the verdicts.
    never = similarity.similarity_join(shingles, threshold, without=labels).select("doc_a", "doc_b", "jaccard", F.lit(0).alias("n_votes"))
    unsettled = labels.where(F.col("is_duplicate").isNull()).select("doc_a", "doc_b", "n_votes")
    judged = similarity.pair_jaccard(shingles, unsettled).where(F.col("jaccard") > threshold).join(unsettled, ["doc_a", "doc_b"])
    # The threshold is one row.
    return (
        never.unionByName(judged.select("doc_a", "doc_b", "jaccard", "n_votes"))
        .join(F.broadcast(learned), how="left")
        .select(
            "doc_a",
            "doc_b",
            "jaccard",
            F.col("n_votes").cast("bigint").alias("n_votes"),
            F.abs(F.col("jaccard") - F.col("threshold")).alias("margin"),
        )
    )


def pairs_to_judge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar matrix documents whose verdict is open, with what a verdict would tell."""
    return pairs_to_judge(_matrix(spark, tables_dir), _judgments(spark, tables_dir))
