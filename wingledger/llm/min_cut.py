"""Minimum-cost binary labelling of a small graph via maximum flow (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def find_source_partition(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the source side of a minimum cut, breaking ties by the smallest source side.

    A positive terminal capacity runs from the source to the node, and a negative one from the node to the sink. Its
    magnitude is the cost of giving the node the opposite label. An edge ``(u, v, cost)`` gives the cost of labelling
    ``u`` and ``v`` differently.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost
    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            _augment_flow(start, excess, residual, on_source_side)
    return on_source_side


def _augment_flow(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> None:
    """Push flow along a shortest augmenting path. If none exists, assign all visited nodes to the source side."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            path, current = [], node
            while current != start:
                path.append((predecessors[current], current))
                current = predecessors[current]
            flow = min(excess[start], -excess[node], *(residual[u][v] for u, v in path))
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
            excess[start] -= flow
            excess[node] += flow
            return
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    for node in queue:
        on_source_side[node] = True
