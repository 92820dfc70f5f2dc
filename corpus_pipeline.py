"""From raw documents to a tokenised training mixture, in five stages.

Bad documents go, then the lines that many documents share, then all but one of
each group of near duplicates; what is left is mixed to the sources' target
weights and encoded.  Each stage takes the session, the documents that the stage
before it left, and the folder of tables, and returns documents with the same
columns; the last returns their tokens.  Results are written between stages, so
a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearspark.llm.bpe import encode_documents, with_digests
from nearspark.llm.line_dedup import without_repeated_lines
from nearspark.llm.mixing import mixed_documents
from nearspark.llm.near_dup import keep_one_of_each
from nearspark.llm.quality import keep_good
from nearspark.plans.tables import load
from nearspark.session import scratch_path


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, load(spark, sf_dir, "labels"))


def lines_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return without_repeated_lines(docs)


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mixture_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mixture of sources takes them."""
    return mixed_documents(docs)


def tokens_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return with_digests(encode_documents(docs))


STAGES = [
    ("quality", quality_stage),
    ("lines", lines_stage),
    ("near_duplicates", near_duplicates_stage),
    ("mixture", mixture_stage),
    ("tokens", tokens_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing each result to the shared checkpoint folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
