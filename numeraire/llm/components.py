"""Distributed connected components using local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

In each round, every node merges into the neighbour with the lowest random priority, which may be itself. This
shrinks even a path graph by a constant factor. Neighbours are only aggregated, so high-degree nodes cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.llm.tasks import Columns, map_batches
from numeraire.locations import materialize

# Contract until at most this many edges (8 MB) remain; at that size a single task is faster than a shuffle.
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the (``left``, ``right``) edges to its ``component``'s smallest id, ignoring self-loops."""
    mappings, edges = [], _materialize_edges(edges)
    while edges.count() > edges_per_task:
        endpoints = F.array("left", "right")
        neighbours = edges.select(
            F.explode(endpoints).alias("node"), endpoints.alias("ends")
        )
        neighbours = neighbours.select("node", F.explode("ends").alias("neighbour"))
        priority = F.xxhash64("neighbour", F.lit(len(mappings)))
        mappings.append(
            materialize(
                neighbours.groupBy("node").agg(
                    F.min_by("neighbour", priority).alias("component")
                )
            )
        )
        edges = _materialize_edges(
            relabel(relabel(edges, "left", mappings[-1]), "right", mappings[-1])
        )

    components = materialize(
        map_batches(
            edges.coalesce(1),
            _compute_local_components,
            "node bigint, component bigint",
        )
    )
    if not mappings:
        return components
    for mapping in reversed(mappings):
        components = materialize(relabel(mapping, "component", components))
    min_nodes = (
        components.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return materialize(relabel(components, "component", materialize(min_nodes)))


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids, leaving unmatched nodes unchanged."""
    joined = df.join(
        components.select(
            F.col("node").alias(column), F.col("component").alias("_new")
        ),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("_new", column)).select(df.columns)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return materialize(normalized.where(F.col("left") != F.col("right")).distinct())


def _compute_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Link each root to its smallest neighbouring root and compress paths until no edge connects two trees."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, node_indices = np.unique(endpoints.ravel(), return_inverse=True)
    roots, (left, right) = np.arange(len(nodes)), node_indices.reshape(2, -1)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    yield nodes, nodes[roots]
