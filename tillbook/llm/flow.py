"""Minimum-cost flow from suppliers to receivers, using successive shortest paths."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def solve_min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the supplier-by-receiver flow matrix that allocates all supply at minimum cost.

    ``costs`` holds the integer unit cost for each (supplier, receiver) pair.
    """
    excess = np.array(supplies, np.int64)
    spare_capacity = np.array(capacities, np.int64)
    if excess.sum() > spare_capacity.sum():
        raise ValueError(
            f"capacities of {spare_capacity.sum()} in all cannot hold {excess.sum()}"
        )
    flow = np.zeros((len(excess), len(spare_capacity)), np.int64)
    while excess.any():
        suppliers, receivers = _find_augmenting_path(
            costs, flow, excess > 0, spare_capacity > 0
        )
        reverse_edges = suppliers[:-1], receivers[1:]
        bottleneck = min(
            excess[suppliers[-1]], spare_capacity[receivers[0]], *flow[reverse_edges]
        )
        flow[suppliers, receivers] += bottleneck
        flow[reverse_edges] -= bottleneck
        excess[suppliers[-1]] -= bottleneck
        spare_capacity[receivers[0]] -= bottleneck
    return flow


def _find_augmenting_path(
    costs: np.ndarray,
    flow: np.ndarray,
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Return the forward edges of the cheapest augmenting path, last edge first.

    The path runs from any supplier with excess to any receiver with spare capacity. Consecutive
    forward edges are linked by a reverse edge, which cancels existing flow at negated cost.
    Distances are computed with Bellman-Ford.
    """
    supplier_dist = np.where(has_supply, 0, np.inf)
    receiver_dist = np.full(len(has_capacity), np.inf)
    supplier_pred = np.full(len(has_supply), -1)
    receiver_pred = np.full(len(has_capacity), -1)
    reverse_costs = np.where(flow > 0, -costs, np.inf).T
    while _relax(supplier_dist[:, None] + costs, receiver_dist, receiver_pred):
        _relax(receiver_dist[:, None] + reverse_costs, supplier_dist, supplier_pred)

    suppliers, receivers = [], []
    receiver = np.where(has_capacity, receiver_dist, np.inf).argmin()
    while receiver >= 0:
        receivers.append(receiver)
        suppliers.append(receiver_pred[receiver])
        receiver = supplier_pred[suppliers[-1]]
    return suppliers, receivers


def _relax(
    candidate_dist: np.ndarray, distances: np.ndarray, predecessors: np.ndarray
) -> bool:
    """Relax each distance in place using its column minimum; return whether any improved."""
    min_dist = candidate_dist.min(axis=0)
    is_shorter = min_dist < distances
    distances[is_shorter] = min_dist[is_shorter]
    predecessors[is_shorter] = candidate_dist[:, is_shorter].argmin(axis=0)
    return bool(is_shorter.any())
