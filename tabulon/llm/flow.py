"""Data mixture planning: compute each source's target size and allocate words from documents to meet it.

The plan needs only one word count per membership pattern, i.e. per set of sources that documents belong to.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from itertools import accumulate, pairwise

Source = str | None
Pattern = tuple[Source, ...]

# Each epoch over a pattern is divided into this many steps, and the cost per word increases after each step.
_STEPS_PER_EPOCH = 8


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess to other sources until none exceeds its cap."""
    targets = dict.fromkeys(weights, 0.0)
    sorted_sources = sorted(
        (source for source in weights if weights[source]),
        key=lambda source: caps[source] / weights[source],
    )
    remaining_weights = list(
        accumulate(weights[source] for source in reversed(sorted_sources))
    )
    for source in sorted_sources:
        targets[source] = float(
            min(caps[source], total * weights[source] / remaining_weights.pop())
        )
        total -= targets[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Compute how many words each pattern contributes to each of its sources, using min-cost max-flow.

    Words flow from a pattern to any of its sources, and from there into the source's quota. They enter through
    parallel arcs whose increasing costs penalize repetition. Only these entry arcs have a cost, so the shortest
    augmenting path always starts with the cheapest arc that can still reach an unfilled quota. Filling the arcs
    in cost order therefore yields the successive shortest paths.
    """
    network = _ResidualNetwork(quotas)
    for step in range(max_epochs * _STEPS_PER_EPOCH):
        for pattern, size in sizes.items():
            network.push(
                pattern,
                size * (step + 1) // _STEPS_PER_EPOCH - size * step // _STEPS_PER_EPOCH,
            )
    return {
        pattern: {source: network.given[source].get(pattern, 0) for source in pattern}
        for pattern in sizes
    }


class _ResidualNetwork:
    """Tracks the flow from each pattern to each source (``given``) and each source's remaining quota."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.given: dict[Source, dict[Pattern, int]] = {
            source: defaultdict(int) for source in quotas
        }
        self._lacking = dict(quotas)
        self._closed: set[Source] = set()

    def push(self, pattern: Pattern, num_words: int) -> None:
        """Push up to ``num_words`` from a pattern, rerouting existing flow to other sources to free capacity."""
        while num_words and (path := self._path_from(pattern)):
            last_source = path[-1][1]
            reverse_arcs = [
                (source, rerouted) for (_, source), (rerouted, _) in pairwise(path)
            ]
            bottleneck = min(
                num_words,
                self._lacking[last_source],
                *(self.given[source][rerouted] for source, rerouted in reverse_arcs),
            )
            for supply_pattern, source in path:
                self.given[source][supply_pattern] += bottleneck
            for source, rerouted in reverse_arcs:
                self.given[source][rerouted] -= bottleneck
            self._lacking[last_source] -= bottleneck
            num_words -= bottleneck

    def _path_from(self, pattern: Pattern) -> list[tuple[Pattern, Source]]:
        """Find the shortest augmenting path using BFS. Sources with no such path are skipped in later searches."""
        paths = {
            source: [(pattern, source)]
            for source in pattern
            if source not in self._closed
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self._lacking[source]:
                return paths[source]
            for supply_pattern in (
                candidate for candidate, flow in self.given[source].items() if flow
            ):
                for neighbor in supply_pattern:
                    if neighbor not in paths and neighbor not in self._closed:
                        paths[neighbor] = [*paths[source], (supply_pattern, neighbor)]
                        queue.append(neighbor)
        self._closed.update(paths)
        return []
