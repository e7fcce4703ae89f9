"""Find all maximal scoring segments of a sequence using the linear-time Ruzzo-Tompa algorithm."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive index range from ``first`` to ``last`` and its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    sum_before: float
    sum_after: float
    nearest_lower: int


def maximal_segments(prefix_sums: Iterable[tuple[float, float]]) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those to its left and right, in sequence order.

    ``prefix_sums`` holds the cumulative sum before and after each positive item. Other items are omitted because a
    maximal segment always starts and ends with a positive one. Each candidate points to the nearest earlier
    candidate with a lower starting sum, so no range of candidates is scanned twice.
    """
    stack: list[_Candidate] = []
    for last, (sum_before, sum_after) in enumerate(prefix_sums):
        first, lower_index = last, len(stack) - 1
        while lower_index >= 0:
            previous = stack[lower_index]
            if previous.sum_before < sum_before:
                if previous.sum_after >= sum_after:
                    break
                first = previous.first
                sum_before = previous.sum_before
                del stack[lower_index:]
            lower_index = previous.nearest_lower
        stack.append(_Candidate(first, last, sum_before, sum_after, lower_index))
    return [
        Segment(
            candidate.first, candidate.last, candidate.sum_after - candidate.sum_before
        )
        for candidate in stack
    ]
