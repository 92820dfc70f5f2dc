"""Mixing sources to target weights with a low-discrepancy schedule.

A mixture takes words from every source until the source's target is met:
small sources are repeated, large ones cut.  The steps, all in built-in
DataFrame functions:

1. A source's documents are put in a shuffled order (by a hash) and laid end to
   end; every ``block_words`` words of that line are a block.  A source read
   through once is a pass; its target says how many passes and blocks it needs.
2. The needed blocks of all sources, laid side by side, form the cumulative
   weights 0 .. N.  Slot ``i`` of the schedule takes the point ``i * g mod N``,
   with ``g`` next to N over the golden ratio and without common factors, so the
   points spread evenly in any stretch of slots and hit every number once.
3. A source's slots, ranked by position, take its blocks in order: the first
   pass comes before the second.

Everything hot is divided: document order is a running sum over hash buckets
and then within each bucket, slots are ranked in stretches, and blocks are
joined by source and number.  Only sources themselves are handled in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearspark.plans.tables import load
from nearspark.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
MAX_BLOCK_WORDS = 2048
_BUCKET_DOCS = 20_000
_STRETCH = 1 << 16
_BIN = 1 << 12
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets of ``sizes`` (source, source_size): adds ``source_no`` and ``target``.

    Weights repeat over the sources in code-point order, null last.  The sum of
    all sizes is shared by weight; no target exceeds ``max_repeats`` times its
    source, and what is cut off is shared among the others in the same way.
    That fills all sources to one common level per unit of weight, the
    highest one found when sources are left out in the order they fill up.
    """
    everyone = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("source_no", (F.row_number().over(everyone) - 1).cast("bigint")).withColumn(
        "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights)).cast("int"))
    )
    cap = F.col("source_size") * max_repeats
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    full = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(full), F.lit(0))) / F.sum("weight").over(rest)
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(whole))
        .select("source", "source_size", "source_no", F.least(cap.cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def _ceil_div(a: Column, b: Column) -> Column:
    return F.ceil(a / b).cast("bigint")


def _schedule(needs: DataFrame, total: int) -> DataFrame:
    """One row per slot: ``source_no, slot, rank``, from ``needs`` (source_no, slots, first)."""
    spark = needs.sparkSession
    step = max(1, round(total * (math.sqrt(5) - 1) / 2))
    while math.gcd(step, total) != 1:
        step += 1
    back = pow(step, -1, total) if total > 1 else 0
    points = spark.range(total).select(
        F.col("id").alias("point"),
        F.floor(F.col("id") / _BIN).alias("bin"),
        ((F.col("id").cast("decimal(19,0)") * F.lit(Decimal(back))) % F.lit(Decimal(total))).cast("bigint").alias("slot"),
    )
    last = F.col("first") + F.col("slots") - 1
    ranges = needs.where("slots > 0").select(
        "source_no",
        "first",
        last.alias("last"),
        F.explode(F.sequence(F.floor(F.col("first") / _BIN), F.floor(last / _BIN))).alias("bin"),
    )
    placed = (
        points.join(ranges, "bin")
        .where(F.col("point").between(F.col("first"), F.col("last")))
        .select("source_no", "slot", F.floor(F.col("slot") / _STRETCH).alias("stretch"))
    )
    before = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (
        placed.groupBy("source_no", "stretch")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("source_no", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    inside = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("slot"))
    return (
        placed.withColumn("inside", inside)
        .join(stretches, ["source_no", "stretch"])
        .select("source_no", "slot", (F.col("before") + F.col("inside") - 1).alias("rank"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How much of every row of ``docs`` (doc_id, text, source) the mixture takes.

    Returns ``doc_id, size, source_size, target, taken, first_slot`` and
    ``content``, a hash of id and text.  Sizes are in words (runs without white
    space); a null text has none.  ``taken`` counts words with repeats, at most
    ``max_repeats`` times ``size``, and adds up to each source's target, rounded.
    ``first_slot`` is the row's first place in the schedule, null if not taken.
    A null source is a source of its own.  Rows equal in source, id and text share
    what is taken from them evenly.  Reruns give equal results.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("bigint")
    counted = (
        docs.select("source", "doc_id", F.xxhash64("doc_id", "text").alias("content"), size.alias("size"))
        .groupBy("source", "doc_id", "content", "size")
        .agg(F.count(F.lit(1)).alias("copies"))
        .checkpoint()
    )
    length = F.col("size") * F.col("copies")
    sizes = counted.groupBy("source").agg(F.sum(length).alias("source_size"), F.sum("copies").alias("n_docs"))
    totals = sizes.agg(F.sum("source_size"), F.sum("n_docs")).first()
    words, n_docs = totals[0] or 0, totals[1] or 0
    block = max(1, min(MAX_BLOCK_WORDS, words // 100_000))
    targets = source_targets(sizes.select("source", "source_size"), weights, max_repeats)
    quota = F.round("target").cast("bigint")
    used = F.when(F.col("source_size") > 0, F.col("source_size"))
    plan = targets.withColumns(
        {
            "pass_blocks": F.coalesce(_ceil_div(used, F.lit(block)), F.lit(0)),
            "passes": F.coalesce(F.floor(quota / used), F.lit(0)),
            "rest": F.coalesce(quota % used, F.lit(0)),
        }
    ).withColumn("slots", F.col("passes") * F.col("pass_blocks") + _ceil_div(F.col("rest"), F.lit(block)))
    earlier = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumn("first", F.coalesce(F.sum("slots").over(earlier), F.lit(0))).checkpoint()
    slots = plan.agg(F.sum("slots")).first()[0] or 0

    bucket = F.pmod(F.col("content"), F.lit(max(1, math.ceil(n_docs / _BUCKET_DOCS))))
    placed = (
        counted.withColumnRenamed("source", "own_source")
        .join(plan, F.col("own_source").eqNullSafe(F.col("source")))
        .drop("own_source", "source", "slots", "first")
        .withColumn("bucket", bucket)
    )
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        placed.groupBy("source_no", "bucket")
        .agg(F.sum(length).alias("words"))
        .select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy("source_no", "bucket").orderBy("content", "doc_id", "size")
    start = F.col("before") + F.coalesce(F.col("inside"), F.lit(0))
    pieces = (
        placed.withColumn("inside", F.sum(length).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
        .join(buckets, ["source_no", "bucket"])
        .withColumn("start", start)
        .withColumn("end", F.col("start") + length)
        .withColumn(
            "block",
            F.explode_outer(
                F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block)))
            ),
        )
    )
    turns = (
        _schedule(plan.select("source_no", "slots", "first"), slots)
        .join(plan.select("source_no", "pass_blocks"), "source_no")
        .select(
            "source_no",
            "slot",
            (F.col("rank") % F.col("pass_blocks")).alias("block"),
            F.floor(F.col("rank") / F.col("pass_blocks")).alias("pass"),
        )
    )
    stop = F.when(F.col("pass") < F.col("passes"), F.col("source_size")).otherwise(F.col("rest"))
    until = F.least("end", (F.col("block") + 1) * block, stop)
    overlap = F.greatest(until - F.greatest("start", F.col("block") * block), F.lit(0))
    item = ["doc_id", "content", "size", "copies", "source_size", "target", "source_no"]
    return (
        pieces.join(turns, ["source_no", "block"], "left")
        .groupBy(*item)
        .agg(
            F.coalesce(F.sum(overlap), F.lit(0)).alias("total"), F.min(F.when(overlap > 0, F.col("slot"))).alias("first_slot")
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1)))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.floor((F.col("total") + F.col("copy")) / F.col("copies")).alias("taken"),
            "first_slot",
            "content",
        )
    )


def mixed_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixture as rows of ``docs``: each as often as the mixture takes it.

    A document taken two and a half times or more, but not three, appears three
    times: the few documents at which a source's last pass ends are not cut.
    Documents without words are not part of a mixture.
    """
    taken = (
        mix_sources(docs, weights, max_repeats)
        .groupBy("content")
        .agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("times"))
        .withColumn("times", F.round("times").cast("int"))
        .where("times > 0")
    )
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("content"))
    times = F.sequence(F.lit(1), F.col("times"))
    return rows.join(taken, "content").select("doc", F.explode(times).alias("time")).select("doc.*")


def source_mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mixture of all sources takes."""
    return mix_sources(load(spark, tables_dir, "documents")).drop("content")
