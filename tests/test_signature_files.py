"""Signature files read from a folder and banded with chosen parameters."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from nearspark.operators import banding, pairs
from nearspark.plans import signature_jobs
from nearspark.sources import signatures


def test_folder_of_files_goes_through_the_banding_job(spark, scratch):
    # Made-up matrices: in "good" documents 1 and 2 agree in band 1 only, "bad" has a broken third line.
    os.makedirs(scratch + "/in")
    good = "".join(f"{row},{doc},{7 if row < 3 else doc}\r\n" for doc in (1, 2) for row in (1, 2, 3, 4))
    for name, text in (("good", good), ("bad", "1,1,5\n2,1,5\n1;2;5\n")):
        with open(f"{scratch}/in/{name}.txt", "w", newline="") as file:
            file.write(text)
    groups = signature_jobs.band_signature_files(spark, scratch + "/in", scratch + "/out", b=2, r=2)
    assert [tuple(r) for r in groups.collect()] == [("good", [1, 2], 1)]
    assert [tuple(r) for r in spark.read.parquet(scratch + "/out/rejects").collect()] == [("bad", 3, "1;2;5")]
    assert [r.value for r in spark.read.text(scratch + "/out/lines/file=good").collect()] == ["(1;2,1)"]


def test_a_carriage_return_makes_a_line_bad(spark):
    lines = spark.createDataFrame([("3,7,2\r",), ("3,7,2",)], "line string")
    assert [r.is_bad for r in signatures.parse_signature_lines(lines).collect()] == [True, False]


def test_pairs_of_a_large_group_are_listed_once_by_many_tasks(spark):
    items = spark.range(60).select(F.lit(1).alias("g"), F.col("id").alias("item"))
    got = pairs.pairs_within_groups(items, ["g"], "item", chunk_rows=7)
    assert sorted((r.a, r.b) for r in got.collect()) == [(a, b) for a in range(60) for b in range(a + 1, 60)]


def test_all_per_cell_methods_in_one_pass_give_the_same_buckets(spark):
    cells = spark.range(300).selectExpr("1 + id % 10 as row_id", "id % 30 as doc_id", "id * 7919 as signature")
    banded = banding.assign_bands(cells, 5)
    got = sorted(map(tuple, banding.bucket_by_methods(banded, (1, 2, 3, 4), 20, 5).select("method", "doc_id", "band", "bucket").collect()))
    want = [(m, *r) for m in (1, 2, 3, 4) for r in banding.bucket_per_cell(banded, m, 20, 5).select("doc_id", "band", "bucket").collect()]
    assert got == sorted(want)
