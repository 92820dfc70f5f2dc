"""Connected components of an edge table, computed with distributed joins.

Min-label propagation with pointer jumping: every node starts with its own id
as label; each round a node takes the smallest label among itself and its
neighbours, then jumps to its label's label.  Labels only ever decrease and
stay inside the component, so the fixed point labels every node with the
smallest id of its component.  Pointer jumping makes long chains converge in
a logarithmic number of rounds instead of one round per hop.

Each round is a pair of aggregations and joins over the whole graph; the
label table is checkpointed into the cluster's checkpoint folder every round
so the lineage (and the plan) stays short however many rounds are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearspark.session import checkpoint_root


def connected_components(
    edges: DataFrame,
    scope: Sequence[str] = (),
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Label every node of ``edges`` with the smallest node id of its component.

    ``edges`` holds ``(scope..., src, dst)``; direction does not matter and
    ``scope`` columns separate independent graphs.  Returns
    ``(scope..., node, component)`` with one row per node.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    sc = list(scope)
    # Both directions come from one pass over the edges: computed twice, edges
    # that depend on row order could differ and leave one-way links.
    ends = [F.struct(F.col(a).alias("node"), F.col(b).alias("nbr")) for a, b in ((src, dst), (dst, src))]
    sym = edges.select(*sc, F.inline(F.array(*ends))).distinct().checkpoint()
    both = sym.where(F.col("node") != F.col("nbr"))

    labels = sym.groupBy(*sc, "node").agg(F.least(F.first("node"), F.min("nbr")).alias("label")).checkpoint()
    total = _label_total(labels)
    while True:
        offered = (
            both.join(labels.withColumnRenamed("node", "nbr").withColumnRenamed("label", "nbr_label"), [*sc, "nbr"])
            .groupBy(*sc, "node")
            .agg(F.min("nbr_label").alias("offered"))
        )
        lowered = labels.join(offered, [*sc, "node"], "left").select(
            *sc, "node", F.least("label", F.coalesce("offered", "label")).alias("label")
        )
        parents = lowered.select(*sc, F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = lowered.join(parents, [*sc, "label"], "left").select(
            *sc, "node", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        labels = jumped.checkpoint()
        # Labels never increase, so an unchanged total means no label moved.
        new_total = _label_total(labels)
        if new_total == total:
            return labels.withColumnRenamed("label", "component")
        total = new_total


def _label_total(labels: DataFrame) -> int:
    """Sum of all labels in exact decimal arithmetic (one partial aggregate, no join)."""
    row = labels.agg(F.sum(F.col("label").cast("decimal(38,0)")).alias("t")).first()
    return 0 if row is None or row["t"] is None else int(row["t"])
