"""Suffix orders and common prefixes against plain sorting."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearspark.llm.suffix_array import common_prefixes, suffix_array


@settings(max_examples=400, deadline=None)
@given(st.integers(1, 300).flatmap(lambda top: st.lists(st.integers(1, top), max_size=60)), st.integers(1, 9), st.integers(1, 12))
def test_order_and_common_prefixes(symbols, limit, stride):
    text = [*symbols, 0]
    order = suffix_array(np.array(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(np.array(text), order, limit, stride)
    for a, b in zip(order[:-1], order[1:], strict=True):
        same = next(n for n in range(len(text)) if text[a + n] != text[b + n])
        assert shared[b] == min(same, limit)


@pytest.mark.parametrize("symbols", [np.ones(3000, int), np.tile([1, 2], 2000), np.tile([3, 1, 2, 2], 900)])
def test_periodic_texts(symbols):
    text = np.append(symbols, 0)
    order = suffix_array(text)
    as_bytes = text.astype(np.uint8).tobytes()
    assert order.tolist() == sorted(range(len(text)), key=lambda i: as_bytes[i:])
