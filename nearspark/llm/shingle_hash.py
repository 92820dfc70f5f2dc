"""Hashed word shingles of one text, computed with whole-array arithmetic.

Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``, with
A-Z lower-cased.  A shingle is ``width`` consecutive words; a text with fewer
words is one shingle.  Every shingle gets a 64-bit value: the text's bytes are
looked up in a table of random numbers and weighted by powers of an odd base,
so that differences of one running sum give the value of any word range.  Long
texts are read in windows, which bounds the memory besides the result.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
_WINDOW = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v = v * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@functools.lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and ``base ** -i`` modulo 2**64 for ``i < length``."""
    out = []
    for base in (_BASE, _INVERSE):
        powers = np.full(length, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _windows(text: bytes, width: int) -> Iterator[list[bytes]]:
    """The words of a text in windows that repeat ``width - 1`` words of the one before, so that each shingle is in one.

    A word longer than a window is replaced by a digest.
    """
    words: list[bytes] = []
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + _WINDOW) if at + _WINDOW < len(text) else None
        end = space.end() if space else len(text)
        own = text[at:end].lower().split()
        if end - at > _WINDOW:
            own = [w if len(w) <= _WINDOW else hashlib.blake2b(w).hexdigest().encode() for w in own]
        words = words[len(words) - min(len(words), width - 1) :] + own
        at = end
        if len(words) >= width or at == len(text):
            yield words


def _hashes(words: list[bytes], width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive words."""
    joined = np.frombuffer(b" ".join(words), dtype=np.uint8)
    powers, inverses = _powers(1 << max(12, int(len(joined)).bit_length()))
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[joined] * powers[: len(joined)], out=sums[1:])
    spaces = np.flatnonzero(joined == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(joined)]))
    first, last = starts[: len(words) - width + 1], ends[width - 1 :]
    return mix64((sums[last] - sums[first]) * inverses[first])


def shingle_set(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a UTF-8 text; empty when it has no words."""
    found: list[np.ndarray] = []
    for words in _windows(text, width):
        if len(words) >= width:
            found.append(np.unique(_hashes(words, width)))
        elif words and not found:
            found.append(_hashes(words, len(words)))
    if len(found) == 1:
        return found[0]
    return np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.uint64)
