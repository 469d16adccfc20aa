"""Compute per-source token quotas for a data mix, and allocate tokens to them when sources overlap."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping

type Source = str | None
type Pattern = tuple[Source, ...]


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess.

    If every weighted source reaches its cap, the targets sum to less than the budget.
    """
    if budget < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the budget and the weights must not be negative")
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = sorted(
        (source for source in sizes if weights.get(source)),
        key=lambda source: sizes[source] / weights[source],
    )
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in weighted_sources:
        targets[source] = min(
            float(max_epochs * sizes[source]),
            budget * weights[source] / remaining_weight,
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


class _FlowNetwork:
    """Bipartite flow network that routes tokens from membership patterns to the sources they belong to."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.unmet = defaultdict(int, quotas)
        self.inflow: dict[Source, dict[Pattern, int]] = defaultdict(dict)
        self._saturated: set[Hashable] = set()

    def push(self, pattern: Pattern, tokens: int) -> None:
        """Push up to ``tokens`` more flow from a pattern, rerouting other patterns' flow to free up capacity."""
        while tokens and (path := self._augmenting_path(pattern)):
            end_source = path[0][2]
            residual_capacities = [
                self.inflow[from_source][path_pattern]
                for path_pattern, from_source, _ in path[:-1]
            ]
            bottleneck = min(tokens, self.unmet[end_source], *residual_capacities)
            for path_pattern, _, to_source in path:
                self.inflow[to_source][path_pattern] = (
                    self.inflow[to_source].get(path_pattern, 0) + bottleneck
                )
            for path_pattern, from_source, _ in path[:-1]:
                self.inflow[from_source][path_pattern] -= bottleneck
            self.unmet[end_source] -= bottleneck
            tokens -= bottleneck

    def _augmenting_path(
        self, pattern: Pattern
    ) -> list[tuple[Pattern, Source, Source]]:
        """Find the shortest augmenting path to an unmet quota, as (pattern, from, to) steps in reverse order."""
        paths = {
            source: [(pattern, None, source)]
            for source in pattern
            if source not in self._saturated
        }
        queue = deque(paths)
        while queue:
            if unmet_sources := [source for source in queue if self.unmet[source]]:
                return paths[unmet_sources[0]]
            from_source = queue.popleft()
            for path_pattern in (
                candidate
                for candidate, tokens in self.inflow[from_source].items()
                if tokens
            ):
                for source in path_pattern:
                    if source not in paths and source not in self._saturated:
                        paths[source] = [
                            (path_pattern, from_source, source),
                            *paths[from_source],
                        ]
                        queue.append(source)
        self._saturated.update(paths)
        return []


def solve_token_flow(
    sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int = 16,
) -> dict[Pattern, dict[Source, int]]:
    """Compute a min-cost maximum flow of tokens from membership patterns to source quotas.

    Each pattern supplies its tokens up to ``max_epochs`` times, over parallel arcs with a capacity of
    ``1 / steps_per_epoch`` epochs. Each arc costs more per token than the previous one, so the cost of repeating a
    pattern is convex. All other arcs have zero cost, so a path's cost is that of its first arc, and the successive
    shortest paths are found by filling the arcs in cost order. The flow is optimal for any increasing costs. Ties are
    broken in favour of the earlier pattern.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_epochs * steps_per_epoch):
        for pattern, size in sizes.items():
            network.push(
                pattern,
                size * (step + 1) // steps_per_epoch - size * step // steps_per_epoch,
            )
    return {
        pattern: {
            source: tokens
            for source in pattern
            if (tokens := network.inflow[source].get(pattern))
        }
        for pattern in sizes
    }
