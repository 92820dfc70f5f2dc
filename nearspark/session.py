"""Session settings and the shared work folder used to cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library is written against: adaptive execution
# (runtime coalescing and skew-join splitting), UTC timestamps and ANSI
# arithmetic so integer overflow fails loudly instead of wrapping.  MinHash
# aggregates 100 minima per document; whole-stage code generation stays on
# for rows that wide only when the field limit is raised above its default.
RECOMMENDED_CONF = {
    "spark.sql.codegen.maxFields": "256",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "nearspark", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative jobs write intermediate tables there to cut lineage, and
    streaming jobs keep their checkpoints and output tables under it.  The
    folder must be visible to every executor, so it is never guessed: set
    ``spark.checkpoint.dir`` (or call ``setCheckpointDir``) first.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "no checkpoint folder is configured; set spark.checkpoint.dir to a "
            "folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/nearspark/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """``df`` written under the checkpoint root and read back.

    The plan that uses it knows its real size and can split skewed joins on it.
    With ``by`` each value of that column has files of its own.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.parquet(path)
