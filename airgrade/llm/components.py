"""Compute connected components from an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from airgrade.llm.batches import map_partitions
from airgrade.sources.workspace import ScratchFolder

EDGES_PER_TASK = 1_000_000


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Contract a partition's edges so each non-root node points to its component's minimum ID."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique([edges["node"], edges["root"]], return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    yield [nodes[is_non_root], nodes[parent[is_non_root]]]


def _has_converged(edges: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root points to another root."""
    by_id = edges.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    counts = by_id.agg(
        count_if(col("role") == "node").alias("as_node"), count("*").alias("n")
    )
    return counts.filter((col("as_node") > 0) & (col("n") > 1)).isEmpty()


def connected_components(
    edges: DataFrame, scratch: ScratchFolder, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in a materialized two-column edge list.

    The root is the smallest ID in a component. Each iteration contracts the edges within each
    partition, then applies pointer jumping to halve long paths. Edges are partitioned by their
    larger endpoint to avoid skew from high-degree roots.
    """
    edges = edges.toDF("node", "root")
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    edges = edges.repartition(num_partitions)
    while True:
        contracted = scratch.keep(
            map_partitions(edges, _contract_edges, "node long, root long")
        )
        if num_partitions == 1 or _has_converged(contracted):
            return contracted
        parents = scratch.keep(
            contracted.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        edges = (
            contracted.join(parents, "root", "left")
            .select("node", coalesce("above", "root").alias("root"))
            .repartition(num_partitions, "node")
        )
