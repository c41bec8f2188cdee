"""Distributed connected components for graphs too large for a single machine.

Nodes are hash-partitioned. In each iteration, a partition receives all edges incident to its nodes
and rewires each local component: a node points to the smallest connected node in its own partition,
which points to the smallest overall (the star operation of Kim, Han and Park, 2022). Only one node
per partition points to the root, so even a component with a third of all nodes causes no skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_distinct,
    count_if,
    explode,
    lit,
    pmod,
    xxhash64,
)

from scoremill.sources.scratch import checkpoint

_REWIRED_EDGE_SCHEMA = (
    "node long, target long, root long, is_own boolean, has_moved boolean"
)


def connected_components(
    edges: DataFrame, edges_per_partition: int = 250_000
) -> DataFrame:
    """Map each ``node`` to its smallest reachable node, ``root``. Edges are two non-null longs."""
    edges = checkpoint(edges.toDF("node", "target").distinct())
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(edges.count() / edges_per_partition), parallelism)
    partition_columns = {
        f"{endpoint}_part": pmod(xxhash64(endpoint), lit(num_partitions))
        for endpoint in ("node", "target")
    }
    exploded_partitions = explode(array_distinct(array(*partition_columns)))
    while True:
        keyed_edges = edges.withColumns(partition_columns).withColumn(
            "part", exploded_partitions
        )
        rewired = (
            keyed_edges.repartition(num_partitions, "part")
            .groupBy("part")
            .applyInArrow(_rewire_edges, _REWIRED_EDGE_SCHEMA)
        )
        observation = Observation()
        rewired = checkpoint(
            rewired.observe(observation, count_if("has_moved").alias("moved"))
        )
        if not observation.get["moved"]:
            return rewired.filter("is_own").select("node", "root")
        edges = rewired.filter("node != target OR is_own").select("node", "target")


def update_component_labels(
    labels: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return ``labels`` (smallest reachable node) updated with new edges between nodes 0 .. n-1."""
    labels = labels.copy()
    while (needs_merge := labels[sources] != labels[targets]).any():
        sources = labels[sources[needs_merge]]
        targets = labels[targets[needs_merge]]
        np.minimum.at(
            labels, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _rewire_edges(edges: pa.Table) -> pa.Table:
    def concat_endpoints(suffix: str) -> np.ndarray:
        return np.concatenate(
            [edges[endpoint + suffix].to_numpy() for endpoint in ("node", "target")]
        )

    nodes, first_indices, endpoint_indices = np.unique(
        concat_endpoints(""), return_index=True, return_inverse=True
    )
    partition_ids, (sources, old_targets) = concat_endpoints("_part")[
        first_indices
    ], np.split(endpoint_indices, 2)
    node_indices = np.arange(len(nodes))
    roots = update_component_labels(node_indices, sources, old_targets)
    _, local_roots, group_ids = np.unique(
        partition_ids * len(nodes) + roots, return_index=True, return_inverse=True
    )
    targets = np.where(
        local_roots[group_ids] == node_indices, roots, local_roots[group_ids]
    )
    has_moved = np.zeros(len(nodes), bool)
    has_moved[sources[targets[sources] != old_targets]] = True
    is_local = partition_ids == edges["part"][0].as_py()
    columns = [nodes, nodes[targets], nodes[roots], is_local, has_moved]
    return pa.table(columns, ["node", "target", "root", "is_own", "has_moved"])
