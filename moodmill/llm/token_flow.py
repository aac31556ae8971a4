"""Token allocation for source mixing: weighted targets and a min-cost flow solver to meet them."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of repetition cost increments per pass over a pattern's documents.
COST_STEPS = 8


def capped_targets(
    caps: Mapping[Source, int], weights: Mapping[Source, float], budget: int
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's cap to the rest."""
    exact_weights = {source: Fraction(weights.get(source, 0)) for source in caps}
    if any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("Source weights must not be negative")
    targets = dict.fromkeys(caps, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        filter(exact_weights.get, caps),
        key=lambda name: caps[name] / exact_weights[name],
    ):
        targets[source] = min(
            Fraction(caps[source]),
            remaining_budget * exact_weights[source] / remaining_weight,
        )
        remaining_budget -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


def min_cost_max_flow(
    supplies: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Allocate each pattern's tokens to its sources by solving a min-cost max-flow problem.

    Each pattern has parallel incoming arcs, each with capacity 1 / ``COST_STEPS`` of its tokens.
    The n-th arc has unit cost n, so cost grows quadratically with the number of passes. All other
    arcs have zero cost. The shortest augmenting paths therefore start on the cheapest unsaturated
    arc, and enabling the arcs in cost order is the successive shortest path algorithm.
    """
    graph = _ResidualGraph(quotas)
    allocated = Counter()
    for step in range(1, max_repeats * COST_STEPS + 1):
        for pattern, supply in supplies.items():
            capacity = supply * step // COST_STEPS
            while allocated[pattern] < capacity and (
                flow := graph.push(pattern, capacity - allocated[pattern])
            ):
                allocated[pattern] += flow
    return {
        pattern: {
            name: flow for name in pattern if (flow := graph.received[name][pattern])
        }
        for pattern in supplies
        if allocated[pattern]
    }


class _ResidualGraph:
    """The residual graph between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.unmet = dict(quotas)
        self.received: dict[Source, Counter] = defaultdict(Counter)
        self.exhausted: set[Source] = set()

    def push(self, pattern: Pattern, max_tokens: int) -> int:
        """Push up to ``max_tokens`` to an unmet quota, rerouting other patterns' flow as needed."""
        path = self._path_from(pattern)
        if not path:
            return 0
        reverse_arcs = [
            (next_pattern, source)
            for (next_pattern, _), (_, source) in zip(path, path[1:])
        ]
        end = path[0][1]
        bottleneck = min(
            max_tokens,
            self.unmet[end],
            *(self.received[name][supplier] for supplier, name in reverse_arcs),
        )
        self.unmet[end] -= bottleneck
        for supplier, source in path:
            self.received[source][supplier] += bottleneck
        for supplier, source in reverse_arcs:
            self.received[source][supplier] -= bottleneck
        return bottleneck

    def _path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path by breadth-first search.

        Returns its forward (pattern, source) arcs in reverse order, or an empty list if no unmet
        quota is reachable.
        """
        queue = deque([(start, [])])
        visited_patterns = {start}
        visited_sources = set()
        while queue:
            pattern, path = queue.popleft()
            unvisited = [
                name
                for name in pattern
                if name not in visited_sources and name not in self.exhausted
            ]
            for source in unvisited:
                if self.unmet[source]:
                    return [(pattern, source), *path]
            visited_sources.update(unvisited)
            for source in unvisited:
                suppliers = [
                    supplier
                    for supplier in +self.received[source]
                    if supplier not in visited_patterns
                ]
                visited_patterns.update(suppliers)
                queue.extend(
                    (supplier, [(pattern, source), *path]) for supplier in suppliers
                )
        self.exhausted |= visited_sources
        return []
