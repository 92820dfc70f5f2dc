"""Finding text spans by kind, and summarising them per document."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def free_of(taken: Sequence[tuple]) -> Callable[[int, int], bool]:
    """Tells whether a range touches none of the spans ``taken`` (kind, start, stop, ...)."""
    spans = sorted((s[1], s[2]) for s in taken)
    starts = [start for start, _ in spans]
    # A span that starts before the range ends touches it if it stops after the range starts.
    furthest = list(accumulate((stop for _, stop in spans), max))

    def free(start: int, stop: int) -> bool:
        before = bisect_left(starts, stop)
        return not before or furthest[before - 1] <= start

    return free


def span_strings(spans: Column) -> Column:
    """``kind:start:end`` of an array of span structs, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def count_columns(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """One column ``n_<kind>`` for each kind."""
    found = F.transform(spans, lambda s: s["kind"])
    return [F.size(F.filter(found, F.lit(kind).__eq__)).cast("bigint").alias(f"n_{kind}") for kind in kinds]
