"""Fill-in-the-middle texts against plain slicing, and their exact way back."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearspark.llm import fill_middle

TEXTS = st.text(st.sampled_from("<>PSMé語a \n"), max_size=30).filter(lambda t: not any(m in t for m in ("<P>", "<S>", "<M>")))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(TEXTS, st.floats(0, 1), st.floats(0, 1), st.booleans()), min_size=1, max_size=8), st.sampled_from([5, 1 << 18]))
def test_sections_move_and_come_back(rows, window):
    before, fill_middle._WINDOW = fill_middle._WINDOW, window
    texts = [t.encode() for t, *_ in rows]
    cuts = np.array([sorted((int(a * len(t)), int(b * len(t)))) for t, (_, a, b, _) in zip(texts, rows, strict=True)])
    suffix_first = np.array([r[3] for r in rows])
    out = fill_middle.rearrange(texts, cuts[:, 0], cuts[:, 1], suffix_first)
    back = fill_middle.restore(out)
    fill_middle._WINDOW = before
    for text, (a, b), last, got in zip(texts, cuts, suffix_first, out, strict=True):
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        want = b"<S>" + suffix + b"<P>" + prefix if last else b"<P>" + prefix + b"<S>" + suffix
        assert got == want + b"<M>" + middle
    assert back == texts


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    lots = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or lots[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    a, b = sorted(lot % (len(text) + 1) for lot in lots[:2])
    if lots[3] % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("batch_bytes", [50, 1 << 22])
def test_examples_follow_the_hash_of_the_id(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(fill_middle, "_BATCH_BYTES", batch_bytes)
    rows = [(i, f"täxt {i} 語 " * (i % 7)) for i in range(60)]
    rows += [(3, "again"), (3, "again"), (None, "no id"), (None, None), (70, "has <M> in it"), (71, None), (72, "long 語 " * 50_000)]
    # The last two columns clash with names that the operator uses itself.
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id bigint, text string, n int, form string")
    got = fill_middle.fill_in_middle(docs)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr(_expected(*r)) for r in rows)
    back = got.select(fill_middle.restored_text(got["output"], got["form"])).collect()
    assert sorted(r[0] for r in back) == sorted(t or "" for _, t in rows)
    assert fill_middle.fill_in_middle(docs.where("doc_id < 0")).collect() == []


def test_job_hashes_output_and_restored_text(spark, tmp_path):
    rows = [(i, f"some text {i}") for i in range(20)] + [(20, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r) for r in fill_middle.fill_in_middle_job(spark, str(tmp_path)).collect()}
    for doc_id, text in rows:
        *head, output = _expected(doc_id, text)
        assert got[doc_id] == (*head, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text or "")))
