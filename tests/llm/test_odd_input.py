"""Every operator on nulls, empty and long texts, repeated rows, extra columns and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nearspark.llm import binary_search, bpe, fingerprint, language_id, line_dedup, mixing, near_dup, pii, quality, secrets

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, doc string, content bigint, size string, target string"
LONG = "alpha beta gamma delta epsilon zeta " * 20_000
ROWS = [
    (1, "one two three four five six seven", "en", "a"),
    (1, "one two three four five six seven", "en", "a"),
    (2, "one two three four five six seven", None, None),
    (3, None, "en", "a"),
    (4, "", "de", "b"),
    (5, " \n\t ", "de", "b"),
    (6, LONG, "en", None),
    (None, "no id but some words here", None, "b"),
    (None, None, None, None),
]
OPERATORS = {
    "secrets": lambda docs: secrets.scan_secrets(docs, "source", "doc_id"),
    "lines": line_dedup.drop_repeated_lines,
    "personal data": pii.find_personal_data,
    "near duplicates": near_dup.near_duplicates,
    "tokens": bpe.encode_documents,
    "mixture": mixing.mix_sources,
    "quality": lambda docs: quality.score_quality(docs, docs.select("doc_id", F.lit(1).alias("quality"))),
    "fingerprints": fingerprint.fingerprints,
}


def _docs(spark, rows):
    # The last four columns clash with names that operators use themselves.
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", 7, "y", "z") for r in rows], SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, name):
    # Collected, not counted: counting would skip what the columns need.
    assert len(OPERATORS[name](_docs(spark, ROWS)).collect()) == len(ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_empty_result(spark, name):
    assert OPERATORS[name](_docs(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [ROWS, []])
def test_pipeline_stages_keep_the_columns(spark, tmp_path, rows):
    docs = _docs(spark, rows)
    spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.schema.simpleString() == docs.schema.simpleString()
        docs = result.checkpoint()
    assert len(corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()) == docs.count()


def test_pages_and_vectors(spark):
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (None, "http://[", "<p>")], "page_id bigint, url string, html string")
    known = spark.createDataFrame([("some words", "en"), (None, "en"), ("x", None)], "text string, lang string")
    assert language_id.identify_languages(pages, known).count() == 3
    assert {r.language for r in language_id.identify_languages(pages, known.limit(0)).collect()} == {"und"}
    assert language_id.identify_languages(pages.limit(0), known).count() == 0
    vectors = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (2, None), (3, [-1.0, 2.0]), (None, [1.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in binary_search.nearest_codes(vectors, vectors).orderBy("query_id").collect()] == [(1, 1, 3, 2), (3, 1, 1, 2)]
    assert binary_search.nearest_codes(vectors.limit(0), vectors).count() == 0
