"""Exact Jaccard similarity of shingle sets.

Input is a long table of ``(doc_id, shingle_id)`` rows; repeats are allowed
and collapse to one.  The all-pairs join (:func:`similarity_join`) is exact
and avoids comparing every pair of documents that share some shingle:

1. Shingles are ordered globally by document frequency (rarest first).
2. A document of ``n`` shingles keeps a *prefix* of its ``n - ceil(t n) + 1``
   rarest shingles.  Two sets with Jaccard >= ``t`` always share a shingle
   in their prefixes (prefix filtering), so only documents meeting in a
   prefix shingle become candidates; frequent boilerplate shingles sit at the
   end of the order and almost never reach a prefix.
3. A length filter (``t |A| <= |B| <= |A| / t``) prunes pairs inside the join.
4. Candidates are verified with the exact intersection of their sorted sets.

Documents that share a prefix shingle with very many others, such as a template's
pages, are compared by :mod:`nearspark.operators.blocks` instead of steps 3 and 4.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearspark.operators.blocks import deal_into_blocks, similar_in_blocks
from nearspark.operators.pairs import pairs_within_groups
from nearspark.session import stored

# Slack for float rounding in the prefix and length bounds; it only ever
# widens the candidate set, never narrows it.
_EPS = 1e-9

# A prefix shingle that makes more candidates than this for each of its documents is
# frequent: its pairs are found in blocks.
FREQUENT_DOCS = 32


def rounded_similarity(jaccard: Column | str) -> Column:
    """``floor(j * 100 + 0.5) / 100`` on the binary double (23/40 gives 0.57)."""
    j = F.col(jaccard) if isinstance(jaccard, str) else jaccard
    return F.floor(j * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def distinct_shingles(shingles: DataFrame) -> DataFrame:
    """Distinct ``(doc_id, shingle_id)`` rows."""
    return shingles.select("doc_id", "shingle_id").distinct()


def shingle_sets(shingles: DataFrame) -> DataFrame:
    """Each document's sorted distinct shingle ids and their number."""
    return (
        distinct_shingles(shingles)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("shingle_id")).alias("shingle_ids"))
        .withColumn("n_shingles", F.size("shingle_ids").cast("bigint"))
    )


def select_documents(shingles: DataFrame, num_docs: int) -> DataFrame:
    """Rows of documents ``0 .. num_docs - 1`` (pushed down to the scan)."""
    return shingles.where(F.col("doc_id").between(0, num_docs - 1))


def document_pairs(spark, num_docs: int) -> DataFrame:
    """Every unordered pair ``doc_a < doc_b`` of the ids ``0 .. num_docs - 1``.

    Generated row by row (each ``doc_a`` expands to its larger partners), so
    no join is involved and the work is spread over the id range.
    """
    ids = spark.range(num_docs).select(F.col("id").alias("doc_a"))
    return ids.where(F.col("doc_a") < num_docs - 1).select(
        "doc_a", F.explode(F.sequence(F.col("doc_a") + 1, F.lit(num_docs - 1).cast("bigint"))).alias("doc_b")
    )


def _normalised_pairs(pairs: DataFrame) -> DataFrame:
    a, b = F.col("doc_a"), F.col("doc_b")
    return (
        pairs.where(a != b)
        .select(F.least(a, b).alias("doc_a"), F.greatest(a, b).alias("doc_b"))
        .distinct()
    )


def rows_of_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``rows`` (doc_id, ...) of documents that ``pairs`` (doc_a, doc_b) name."""
    named = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct()
    return rows.join(named, "doc_id", "left_semi")


def pair_overlap(shingles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Intersection and union sizes for given document pairs.

    Pairs are unordered and deduplicated (smaller id first); a pair naming
    one document twice is dropped.  A document without rows has the empty set.
    ``shingles`` may also hold whole sets, one row per document, in an array
    column ``shingle_ids``.  Only sets of documents in ``pairs`` are gathered.
    """
    shingles = rows_of_pairs(shingles, pairs)
    sets = shingles if "shingle_ids" in shingles.columns else shingle_sets(shingles)
    left = sets.select(F.col("doc_id").alias("doc_a"), F.col("shingle_ids").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("doc_b"), F.col("shingle_ids").alias("set_b"))
    empty = F.array().cast("array<bigint>")
    joined = _normalised_pairs(pairs).join(left, "doc_a", "left").join(right, "doc_b", "left")
    set_a = F.coalesce("set_a", empty)
    set_b = F.coalesce("set_b", empty)
    common = F.size(F.array_intersect(set_a, set_b)).cast("bigint")
    return joined.select(
        "doc_a",
        "doc_b",
        common.alias("n_common"),
        (F.size(set_a) + F.size(set_b) - common).cast("bigint").alias("n_union"),
    )


def jaccard_from_overlap(n_common: Column, n_union: Column) -> Column:
    """``n_common / n_union`` as a double, 0.0 for two empty sets."""
    return F.coalesce(F.try_divide(n_common.cast("double"), n_union.cast("double")), F.lit(0.0))


def pair_jaccard(shingles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Raw and rounded Jaccard similarity of given pairs."""
    overlap = pair_overlap(shingles, pairs)
    j = jaccard_from_overlap(F.col("n_common"), F.col("n_union"))
    return overlap.select("doc_a", "doc_b", j.alias("jaccard"), rounded_similarity(j).alias("similarity"))


def shared_shingles(shingles: DataFrame) -> DataFrame:
    """Shingles of several documents, with their number ``df``, as a stored table.

    Joined as a plain table, the rows of a very common one can be spread over many tasks.
    """
    freq = distinct_shingles(shingles).groupBy("shingle_id").agg(F.count(F.lit(1)).alias("df"))
    return stored(freq.where("df > 1 and shingle_id is not null"), "shingle-frequencies")


def _prefix_lengths(n: Column, threshold: float) -> tuple[Column, Column]:
    """How many of a set's ``n`` shingles are in its prefix, and how many of them are early.

    Two similar sets share at least 2t / (1 + t) of the smaller one, so that one's
    prefix may be shorter: its shingles are marked early.
    """
    keep = n - F.ceil(n * F.lit(float(threshold)) - F.lit(_EPS)) + 1
    return keep, n - F.ceil(n * F.lit(2 * threshold / (1 + threshold)) - F.lit(_EPS)) + 1


def prefix_tokens(shingles: DataFrame, threshold: float) -> DataFrame:
    """Prefix shingles of every document for threshold ``threshold``.

    Returns ``doc_id, shingle_id, n, pos, early`` (``n`` the size of the set,
    ``pos`` the 1-based rank in the global order) for the
    ``n - ceil(threshold * n) + 1`` rarest shingles of each document, rarest
    by document frequency with ties broken by shingle id.
    """
    distinct = distinct_shingles(shingles).where(F.col("shingle_id").isNotNull())
    ranked = distinct.join(shared_shingles(shingles), "shingle_id", "left").fillna(1, ["df"])
    per_doc = Window.partitionBy("doc_id")
    ordered = per_doc.orderBy("df", "shingle_id")
    ranked = ranked.select(
        "doc_id",
        "shingle_id",
        F.count(F.lit(1)).over(per_doc).alias("n"),
        F.row_number().over(ordered).alias("pos"),
    )
    keep, early = _prefix_lengths(F.col("n"), threshold)
    return ranked.where(F.col("pos") <= keep).select("doc_id", "shingle_id", "n", "pos", (F.col("pos") <= early).alias("early"))


def ranked_sets(sets: DataFrame) -> DataFrame:
    """``doc_id, n, shared``: the size of each set and its shingles that others have too, rarest first.

    ``sets`` is a stored table ``doc_id, shingle_ids``.  Ranked as in :func:`prefix_tokens`;
    a shingle that no other document has leads to no pair, so it isn't sent any further.
    """
    shingles = sets.select("doc_id", F.explode("shingle_ids").alias("shingle_id"))
    freq = shingles.groupBy("shingle_id").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    ranked = shingles.join(stored(freq, "shingle-frequencies"), "shingle_id").groupBy("doc_id")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("df", "shingle_id")))["shingle_id"].alias("shared"))
    sizes = sets.select("doc_id", F.size("shingle_ids").cast("bigint").alias("n"))
    return stored(ranked.join(sizes, "doc_id").select("doc_id", "n", "shared"), "ranked-sets")


def _shared_prefixes(ranked: DataFrame, threshold: float) -> DataFrame:
    """The :func:`prefix_tokens` that several documents have, from :func:`ranked_sets`."""
    n, place = F.col("n"), F.col("n") - F.size("shared") + F.col("_i") + 1
    listed = ranked.select("doc_id", "n", "shared", F.posexplode("shared").alias("_i", "shingle_id"))
    keep, early = _prefix_lengths(n, threshold)
    return listed.where(place <= keep).select("doc_id", "shingle_id", "n", place.alias("pos"), (place <= early).alias("early"))


def _frequent_documents(prefixes: DataFrame, frequent: DataFrame) -> DataFrame:
    """The documents with ``frequent`` prefix shingles (shingle_id, n_early), as :func:`deal_into_blocks` takes them."""
    return (
        prefixes.join(frequent, "shingle_id")
        .groupBy("doc_id")
        .agg(
            F.first("n").alias("n"),
            F.collect_list(F.struct("shingle_id", "early")).alias("frequent"),
            F.max(F.struct("early", "n_early", "shingle_id"))["shingle_id"].alias("near"),
            F.first("asked").alias("asked"),
        )
    )


def similarity_join(
    shingles: DataFrame,
    threshold: float,
    strict: bool = True,
    sets: DataFrame | None = None,
    touching: DataFrame | None = None,
    frequent_docs: int = FREQUENT_DOCS,
    links_only: bool = False,
    best: int | None = None,
    without: DataFrame | None = None,
) -> DataFrame:
    """All pairs of documents whose Jaccard similarity passes ``threshold``.

    Exact: every pair with ``jaccard > threshold`` (``>=`` when ``strict`` is
    false) is returned, once, as ``doc_a < doc_b`` with ``n_common``,
    ``n_union``, ``jaccard`` and the rounded ``similarity``.  The threshold
    must be positive, since pairs with nothing in common are never compared.
    ``sets`` are the same documents' sets (``doc_id, shingle_ids``) if they are
    stored already; otherwise they are gathered from ``shingles``.  With
    ``touching`` (doc_id) only pairs with at least one of its documents are
    looked for, through the prefix shingles that these documents have.  Pairs that
    share a prefix shingle with more than about ``frequent_docs`` others are found
    in blocks, the rest shingle by shingle; the result is the same.  With ``links_only``
    pairs may be missing whose documents other pairs connect: enough to find clusters,
    without listing every pair of a large one.  With ``best`` pairs may be missing that
    are not among the ``best`` first of either document (see :func:`top_k_similar`).
    Pairs in ``without`` (``doc_a < doc_b``) are left out where they are found.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    t = float(threshold)
    sets = stored(shingle_sets(shingles), "shingle-sets") if sets is None else sets
    ranked = ranked_sets(sets)
    prefixes = _shared_prefixes(ranked, t)
    if touching is None:
        prefixes = stored(prefixes.withColumn("asked", F.lit(True)), "prefixes")
    else:
        asked = touching.select("doc_id").distinct().withColumn("asked", F.lit(True))
        prefixes = stored(prefixes.join(asked, "doc_id", "left").fillna(False, ["asked"]), "prefixes")
        prefixes = stored(prefixes.join(prefixes.where("asked").select("shingle_id").distinct(), "shingle_id", "left_semi"), "prefixes")
    sizes = prefixes.groupBy("shingle_id").agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("early").alias("n_early"))
    frequent = stored(sizes.where(F.col("n_docs") * F.col("n_early") > frequent_docs**2), "frequent-shingles")
    if frequent.isEmpty():
        scored = _unlisted(_similar_by_shingle(prefixes, ranked, t), without)
    else:
        together = stored(_frequent_documents(prefixes, frequent), "frequent-documents")
        dealt, met = deal_into_blocks(together, t)
        others = prefixes.join(frequent, "shingle_id", "left_anti").join(dealt.select("doc_id", "block"), "doc_id", "left")
        shared = ranked.select("doc_id", "shared")
        if without is not None:
            listed = without.groupBy(F.col("doc_a").alias("doc_id")).agg(F.collect_list("doc_b").alias("without"))
            none = F.array().cast("array<bigint>")
            shared = shared.join(listed, "doc_id", "left").withColumn("without", F.coalesce("without", none))
        scored = _unlisted(_similar_by_shingle(others, ranked, t, met), without).unionByName(
            similar_in_blocks(dealt, met, shared, t, strict, links_only, best)
        )
    scored = scored.withColumn("jaccard", jaccard_from_overlap(F.col("n_common"), F.col("n_union")))
    passes = F.col("jaccard") > t if strict else F.col("jaccard") >= t
    return scored.where(passes).withColumn("similarity", rounded_similarity("jaccard"))


def _unlisted(pairs: DataFrame, without: DataFrame | None) -> DataFrame:
    return pairs if without is None else pairs.join(without.select("doc_a", "doc_b"), ["doc_a", "doc_b"], "left_anti")


def _similar_by_shingle(prefixes: DataFrame, ranked: DataFrame, t: float, met: DataFrame | None = None) -> DataFrame:
    """Overlap of the candidate pairs that meet in a shingle of ``prefixes``, but not in the blocks ``met``."""

    def may_match(left: Column, right: Column) -> Column:
        na, nb = left["n"].cast("double"), right["n"].cast("double")
        smaller_early = ((na <= nb) & left["early"]) | ((nb <= na) & right["early"])
        return (nb >= na * t - _EPS) & (na >= nb * t - _EPS) & smaller_early & (left["asked"] | right["asked"])

    carry = ["n", "pos", "early", "asked"] if met is None else ["n", "pos", "early", "asked", "block"]
    shared = pairs_within_groups(prefixes, ["shingle_id"], "doc_id", carry=carry, condition=may_match)
    if met is not None:
        met = met.toDF("_low", "_high")
        # Null, so never met, when a document is in no block: least() alone would skip nulls.
        low = F.when(F.col("block_a").isNotNull() & F.col("block_b").isNotNull(), F.least("block_a", "block_b"))
        shared = shared.join(met, (low == F.col("_low")) & (F.greatest("block_a", "block_b") == F.col("_high")), "left_anti")
    # Positional bound: with c shared prefix shingles, the last of them at
    # ranks (i, j), every other shared shingle comes later in both orders,
    # so the overlap is at most c + min(n_a - i, n_b - j).  A pair below the
    # least overlap that the threshold needs cannot qualify.
    bounds = shared.groupBy(F.col("a").alias("doc_a"), F.col("b").alias("doc_b")).agg(
        F.count(F.lit(1)).alias("c"),
        F.max("pos_a").alias("i"),
        F.max("pos_b").alias("j"),
        F.first("n_a").alias("n_a"),
        F.first("n_b").alias("n_b"),
    )
    need = F.ceil((F.col("n_a") + F.col("n_b")).cast("double") * F.lit(t / (1.0 + t)) - F.lit(_EPS))
    reach = F.col("c") + F.least(F.col("n_a") - F.col("i"), F.col("n_b") - F.col("j"))
    candidates = bounds.where(reach >= need).select("doc_a", "doc_b")
    left, right = ranked.toDF("doc_a", "n_a", "shared_a"), ranked.toDF("doc_b", "n_b", "shared_b")
    common = F.size(F.array_intersect("shared_a", "shared_b")).cast("bigint")
    return candidates.join(left, "doc_a").join(right, "doc_b").select(
        "doc_a", "doc_b", common.alias("n_common"), (F.col("n_a") + F.col("n_b") - common).alias("n_union")
    )


def containment_join(shingles: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """All pairs of a document and a larger one that holds more than ``threshold`` of its shingles.

    Exact: ``part_id, whole_id, n_common, n_part, containment``.  ``sets`` are the
    documents' sets (``doc_id, shingle_ids``) and ``shingles`` the same as long
    rows.  A part shares one of its ``n - ceil(threshold * n) + 1`` rarest
    shingles with every whole, so only those are looked up among all sets.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie in (0, 1)")
    rare = prefix_tokens(shingles, threshold).select("shingle_id", F.col("doc_id").alias("part_id"), F.col("n").alias("n_part"))
    postings = sets.select(
        F.col("doc_id").alias("whole_id"), F.size("shingle_ids").alias("n_whole"), F.explode("shingle_ids").alias("shingle_id")
    )
    met = rare.join(postings, "shingle_id").where("n_part < n_whole").select("part_id", "whole_id").distinct()
    part = sets.select(F.col("doc_id").alias("part_id"), F.col("shingle_ids").alias("part"))
    whole = sets.select(F.col("doc_id").alias("whole_id"), F.col("shingle_ids").alias("whole"))
    return (
        met.join(part, "part_id")
        .join(whole, "whole_id")
        .select(
            "part_id",
            "whole_id",
            F.size(F.array_intersect("part", "whole")).cast("bigint").alias("n_common"),
            F.size("part").cast("bigint").alias("n_part"),
        )
        .withColumn("containment", F.col("n_common") / F.col("n_part"))
        .where(F.col("containment") > float(threshold))
    )


def similar_pairs(shingles: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Pairs ``doc_a < doc_b`` with Jaccard strictly above ``threshold`` and their rounded similarity."""
    return similarity_join(shingles, threshold).select("doc_a", "doc_b", "similarity")


def top_k_similar(pairs: DataFrame, k: int = 5) -> DataFrame:
    """For every document, its ``k`` most similar partners among ``pairs``.

    ``pairs`` holds ``doc_a, doc_b, jaccard, similarity``; each pair counts
    in both directions.  Ranked by raw Jaccard, highest first, ties to the
    smaller partner id.
    """
    ends = [F.struct(F.col(a).alias("doc_id"), F.col(b).alias("other_id")) for a, b in (("doc_a", "doc_b"), ("doc_b", "doc_a"))]
    both = pairs.select(F.inline(F.array(*ends)), "jaccard", "similarity")
    w = Window.partitionBy("doc_id").orderBy(F.col("jaccard").desc(), F.col("other_id").asc())
    return (
        both.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("doc_id", "rank", "other_id", "similarity")
    )


def similarity_matrix(shingles: DataFrame, num_docs: int) -> DataFrame:
    """Upper-triangular similarity matrix of documents ``0 .. num_docs - 1``, one row per cell.

    1.0 on the diagonal, the rounded Jaccard above it (0.0 for two empty
    sets) and 0.0 below it; ids without rows are empty sets.
    """
    selected = select_documents(shingles, num_docs)
    return matrix_of_pairs(pair_jaccard(selected, document_pairs(shingles.sparkSession, num_docs)), num_docs)


def matrix_of_pairs(pairs: DataFrame, num_docs: int) -> DataFrame:
    """The cells of :func:`similarity_matrix` from ``pairs`` (doc_a, doc_b, similarity) with ``doc_a < doc_b``."""
    spark = pairs.sparkSession
    cells = spark.range(num_docs).select(
        F.col("id").alias("doc_a"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_docs - 1).cast("bigint"))).alias("doc_b"),
    )
    value = (
        F.when(F.col("doc_a") == F.col("doc_b"), F.lit(1.0))
        .when(F.col("doc_a") < F.col("doc_b"), F.coalesce(F.col("similarity"), F.lit(0.0)))
        .otherwise(F.lit(0.0))
    )
    upper = pairs.select("doc_a", "doc_b", "similarity")
    return cells.join(upper, ["doc_a", "doc_b"], "left").select("doc_a", "doc_b", value.alias("similarity"))
