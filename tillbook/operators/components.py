"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillbook.skew import lookup_pair_values, lookup_join
from tillbook.sources.scratch import materialize, staged

_EDGE_COLUMNS = ("node_a", "node_b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in a two-column edge list with its ``component`` id.

    Each iteration merges every node into its lowest-hash neighbour, removing a constant fraction
    of the nodes on average. Even a long path needs only a logarithmic number of iterations.
    The result is materialized and the intermediate tables are deleted.
    """
    with ExitStack() as stack:
        components, edges = None, stack.enter_context(
            staged(edges.toDF(*_EDGE_COLUMNS))
        )
        for seed in count():
            merges = stack.enter_context(staged(_find_merge_targets(edges, seed)))
            components = (
                merges
                if components is None
                else _relabel_components(components, merges)
            )
            edges = stack.enter_context(staged(_contract_edges(edges, merges)))
            if edges.isEmpty():
                return materialize(components)


def _relabel_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    label_mapping = merges.toDF("component", "moved_to")
    return lookup_join(components, label_mapping, ["component"], "left").select(
        "node", coalesce("moved_to", "component").alias("component")
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into: itself or a neighbour."""
    hashed_nodes = (
        struct(xxhash64(lit(seed), column).alias("lot"), col(column).alias("node"))
        for column in _EDGE_COLUMNS
    )
    endpoints = edges.select(
        explode(array(*_EDGE_COLUMNS)).alias("node"),
        least(*hashed_nodes).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("component"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the distinct edges between merged nodes, excluding self-loops."""
    a, b = col("component_a"), col("component_b")
    merged = lookup_pair_values(edges, merges, "node").filter(a != b)
    return merged.select(least(a, b), greatest(a, b)).toDF(*_EDGE_COLUMNS).distinct()
