"""Time and memory on very long texts, and equal results however they are cut."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearspark.llm import language_id, pii, secrets, shingle_hash
from nearspark.llm.spans import free_of

# Made-up hashes, addresses, numbers and pages that never close what they open.
LINES = {
    "secrets": (secrets.find_candidates, "0123456789abcdef" * 4 + "\nsee https://user:s3cretWord@host/\n"),
    "personal data": (pii.find_candidates, "a.b@example.org\n212 555 0100\n"),
    "scripts": (lambda html: language_id.page_evidence(None, html), "<script "),
    "tags": (lambda html: language_id.page_evidence(None, html), "<html <!-- <head> <"),
}


@pytest.mark.parametrize("name", LINES)
def test_time_follows_the_length(name):
    work, line = LINES[name]

    def seconds(copies):
        text, before = line * copies, time.process_time()
        work(text)
        return time.process_time() - before

    seconds(100)
    # Eight times the text may take sixteen times as long, not sixty-four.
    assert seconds(32_000) < 16 * max(seconds(4_000), 0.02)


SPANS = st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9)).map(lambda s: ("x", s[0], s[0] + s[1])), max_size=8)


@given(SPANS, SPANS)
def test_free_ranges_touch_no_span(taken, asked):
    free = free_of(taken)
    for _, start, stop in asked:
        assert free(start, stop) == all(b <= start or stop <= a for _, a, b in taken)


@given(st.text(st.sampled_from("aB \n\tcé"), max_size=80), st.integers(1, 12))
def test_windows_do_not_change_a_set(text, window):
    whole = shingle_hash.shingle_set(text.encode(), 3)
    before, shingle_hash._WINDOW = shingle_hash._WINDOW, window + 20
    cut = shingle_hash.shingle_set(text.encode(), 3) if max(map(len, text.encode().split()), default=0) <= window + 20 else whole
    shingle_hash._WINDOW = before
    assert np.array_equal(whole, cut)


def test_hashing_a_long_text_takes_bounded_memory():
    text = b"alpha beta gamma delta epsilon zeta eta theta " * 400_000 + b"x" * (8 << 20) + b" end"
    tracemalloc.start()
    shingle_hash.shingle_set(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20


def test_visible_text():
    page = "<html class=x LANG='de-AT'><head><title>t</title></head><body>a<!-- b --><script>c</SCRIPT >d<b>e</b> < f"
    assert language_id.page_evidence("http://www.example.de/x", page)[:4] == ("www.example.de", "example.de", "de", "de")
    assert language_id.visible_text(page).split() == ["a", "d", "e", "<", "f"]
    assert language_id.visible_text("a<script>b<!--c").split() == ["a", "b", "<!--c"]
    assert language_id.declared_language("<html") == language_id.declared_language("<p lang=en>") == ""
