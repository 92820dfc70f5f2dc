"""Suffix arrays by induced sorting, with whole-array arithmetic.

A suffix is *smaller* or *larger* than the one that starts a symbol later.
Sorting only the leftmost smaller suffix of every run is enough: the larger
suffixes follow from these in one pass over the order, and the smaller ones from
the larger ones in a second pass.  The leftmost ones are sorted by naming the
pieces of text between them and sorting the string of names in the same way.

A pass fills the order from the left.  All entries up to the first gap are
final, so they place their predecessors together; the gap is filled by then.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order.

    ``symbols`` are whole numbers; the last must be 0 and occur nowhere else.
    """
    if len(symbols) == 1:
        return np.zeros(1, dtype=np.int64)
    changes = np.flatnonzero(symbols[1:] != symbols[:-1])
    rises = symbols[changes] < symbols[changes + 1]
    smaller = np.append(np.repeat(rises, np.diff(changes, prepend=-1)), True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    roughly = _induced(symbols, smaller, leftmost[np.argsort(symbols[leftmost], kind="stable")])
    is_leftmost = np.zeros(len(symbols), dtype=bool)
    is_leftmost[leftmost] = True
    ordered = roughly[is_leftmost[roughly]]
    names = np.empty(len(symbols), dtype=np.int64)
    names[ordered] = _names(symbols, leftmost, ordered)
    names = names[leftmost]
    if names.max() + 1 < len(names):
        ordered = leftmost[suffix_array(names)]
    return _induced(symbols, smaller, ordered)


def _names(symbols: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Ascending numbers for the sorted pieces between leftmost suffixes; equal pieces share one."""
    length = np.zeros(len(symbols), dtype=np.int64)
    length[leftmost[:-1]] = np.diff(leftmost)
    a, b = ordered[:-1], ordered[1:]
    same = length[a] == length[b]
    left = np.flatnonzero(same)
    at = 0
    while len(left):
        equal = symbols[a[left] + at] == symbols[b[left] + at]
        same[left[~equal]] = False
        left = left[equal & (length[a[left]] > at)]
        at += 1
    return np.concatenate(([0], np.cumsum(~same)))


def _induced(symbols: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes from that of the leftmost smaller ones."""
    upward = _placed(symbols, ~smaller, leftmost)
    larger = upward[~smaller[upward]]
    end = len(symbols) - 1
    others = smaller.copy()
    others[end] = False
    # From the largest down, the smaller suffixes follow from the larger in the same way.
    return _placed(symbols.max() - symbols, others, np.append(larger[::-1], end))[::-1]


def _placed(symbols: np.ndarray, wanted: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Order of the ``wanted`` and the ``known`` suffixes, where the wanted come first among equal first symbols."""
    n_wanted = np.bincount(symbols[wanted], minlength=int(symbols.max()) + 1)
    up_to = np.cumsum(n_wanted)
    order = np.full(up_to[-1] + len(known), -1, dtype=np.int64)
    first = symbols[known]
    n_known = np.bincount(first, minlength=len(n_wanted))
    places = np.arange(len(order))
    order[places[: len(known)] + up_to[first]] = known
    room = up_to - n_wanted + np.cumsum(n_known) - n_known
    at, look = 0, 1024
    while at < len(order):
        block = order[at : at + look]
        gap = block.argmin()
        if block[gap] < 0:
            block = block[:gap]
        at += len(block)
        look = 2 * len(block) + 1024
        # Nothing precedes position 0: it looks up the last suffix, which is never wanted.
        before = block - 1
        before = before[wanted[before]]
        own = symbols[before]
        by = own.argsort(kind="stable")
        own = own[by]
        to = room[own] + places[: len(own)] - own.searchsorted(own)
        order[to] = before[by]
        # Of equal symbols the last assignment counts.
        room[own] = to + 1
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, limit: int, stride: int = 64) -> np.ndarray:
    """By text position, how many symbols (``limit`` at most) a suffix shares with the one before it in ``order``.

    A suffix shares at most one symbol less than the suffix to its left, so
    comparing goes on where it stopped there.  Stretches of ``stride`` positions
    are worked through side by side.
    """
    before = np.zeros(len(symbols), dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(symbols), dtype=np.int64)
    if len(symbols) == 1:
        return shared
    starts = np.arange(0, len(symbols), stride)
    length = np.zeros(len(starts), dtype=np.int64)
    for step in range(min(stride, len(symbols))):
        here = starts[starts + step < len(symbols)] + step
        length = np.maximum(length[: len(here)] - 1, 0)
        other = before[here]
        left = np.arange(len(here))
        while len(left):
            left = left[symbols[here[left] + length[left]] == symbols[other[left] + length[left]]]
            length[left] += 1
            left = left[length[left] < limit]
        shared[here] = length
    return shared
