"""Banding job semantics on small hand-worked inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nearspark.operators import banding, candidates
from nearspark.sources import signatures as sigsrc


def _cells(spark, rows):
    return spark.createDataFrame(rows, "row_id bigint, doc_id bigint, signature bigint")


def _matrix(spark, docs):
    return _cells(spark, [(i + 1, d, v) for d, values in docs.items() for i, v in enumerate(values)])


def _groups(df):
    return sorted((tuple(r.doc_ids), r.n_buckets) for r in df.collect())


def test_method0_groups_count_whole_groups(spark):
    docs = {
        2: [1, 2, 3, 4, 5, 6],
        9: [1, 2, 3, 4, 0, 1],
        10: [1, 9, 0, 0, 0, 1],
        11: [0, 2, 0, 0, 0, 2],
        12: [0, 2, 0, 1, 0, 2],
    }
    groups = candidates.lsh_candidate_groups(_matrix(spark, docs), b=3, r=2)
    assert _groups(groups) == [((2, 9), 1), ((2, 9, 10), 1), ((9, 10), 1), ((10, 11), 1), ((11, 12), 2)]


def test_band_numbers_truncate_toward_zero(spark):
    cells = _cells(spark, [(r, 1, 0) for r in (0, 1, 5, 6, 95, 96, 99)])
    got = [r.band for r in banding.assign_bands(cells, 5).orderBy("row_id").collect()]
    assert got == [1, 1, 1, 2, 19, 20, 20]
    one = [r.band for r in banding.assign_bands(_cells(spark, [(0, 1, 0), (1, 1, 0)]), 1).orderBy("row_id").collect()]
    assert one == [0, 1]


def test_band_keys_concatenate_in_row_order(spark):
    cells = _cells(spark, [(2, 1, 23), (1, 1, 1), (1, 2, 12), (2, 2, 3), (1, 3, -4), (2, 3, 0)])
    keys = banding.band_keys(banding.assign_bands(cells, 2))
    assert {r.doc_id: r.band_key for r in keys.collect()} == {1: "123", 2: "123", 3: "-40"}


def test_negative_values_drop_their_run(spark):
    cells = _cells(spark, [(1, 1, 5), (2, 1, -1), (1, 2, 5), (2, 2, 6)]).withColumn("batch_id", F.lit(1))
    other = _cells(spark, [(1, 1, 5), (2, 1, 6)]).withColumn("batch_id", F.lit(2))
    keys = banding.band_keys(banding.assign_bands(cells.unionByName(other), 2), ["batch_id"])
    out = banding.bucket_concat_mod(keys, 1, 2, scope=["batch_id"])
    assert {r.batch_id for r in out.collect()} == {2}


def test_per_cell_method_self_collision(spark):
    cells = _cells(spark, [(1, 5, 0), (2, 5, 0)])
    buckets = banding.bucket_per_cell(banding.assign_bands(cells, 2), 2, 3, 2)
    assert [r.bucket for r in buckets.collect()] == [6, 6]
    groups = candidates.lsh_candidate_groups(cells, b=3, r=2, method=2)
    assert _groups(groups) == [((5, 5), 1)]


def test_unknown_method_is_refused_and_random_draw_is_reproducible():
    with pytest.raises(ValueError):
        banding.choose_method(5)
    assert banding.choose_method(-1, seed=3) == banding.choose_method(-1, seed=3)
    assert 0 <= banding.choose_method(-1, seed=3) <= 4


def test_line_forms_and_bad_batches(spark):
    lines = spark.createDataFrame(
        [
            (1, 1, "((3, 7), 2)"),
            (1, 2, "3,7,2"),
            (1, 3, "(3,7,2)"),
            (1, 4, "3,7,2,9"),
            (2, 1, "1,1,1"),
            (2, 2, "3,7"),
            (2, 3, "   "),
            (3, 1, "x,7,2"),
            (4, 1, "99999999999999999999,1,1"),
        ],
        "batch_id bigint, line_no bigint, line string",
    )
    cells = sigsrc.read_signatures(lines)
    assert sorted((r.batch_id, r.row_id, r.doc_id, r.signature) for r in cells.collect()) == [(1, 3, 7, 2)] * 4
    rejects = sorted((r.batch_id, r.line_no, r.line) for r in sigsrc.signature_rejects(lines).collect())
    assert rejects == [(2, 2, "3,7"), (3, 1, "x,7,2"), (4, 1, "99999999999999999999,1,1")]


def test_fail_mode_names_the_line(spark):
    lines = spark.createDataFrame([(8, 4, "3;7;2")], "batch_id bigint, line_no bigint, line string")
    with pytest.raises(Exception, match="8:4"):
        sigsrc.read_signatures(lines, on_bad="fail").collect()


def test_groups_do_not_depend_on_row_order_or_partitions(spark):
    docs = {d: [(d * 7 + i) % 3 for i in range(10)] for d in range(30)}
    cells = _matrix(spark, docs)
    a = _groups(candidates.lsh_candidate_groups(cells, b=5, r=2))
    b = _groups(candidates.lsh_candidate_groups(cells.repartition(7).orderBy(F.rand(1)), b=5, r=2))
    assert a == b and a
