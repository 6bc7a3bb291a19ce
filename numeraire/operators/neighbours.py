"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

A k-d tree partitions the points into cells of similar size. A first pass finds each position's nearest
neighbours within its own cell, giving an upper bound on the search radius. The query is then replicated
only to the other cells within that radius, and the top results from all searched cells are merged.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from numeraire.locations import materialize
from numeraire.operators.lookup import lookup

# Serialize this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_CELL = 100_000
MIN_POINTS_PER_CORE = 2_000
MAX_CELLS = 16_384
SAMPLE_PER_CELL = 32
QUERIES_PER_SCAN = 64


def find_nearest_neighbours(
    points: DataFrame,
    key: str,
    axes: Sequence[str],
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each point, excluding the point itself.

    The output columns are ``key``, ``rank`` (1-based), ``neighbour`` and ``distance``.
    ``key`` must be a unique string column and breaks distance ties; ``axes`` must hold finite doubles.
    """
    axes = list(axes)
    points = materialize(points.select(key, *axes))

    # Points at the same position share one query, for k + 1 results to allow for the self-match. Only the
    # first k + 1 points at a position can therefore appear in any result, however many duplicates exist.
    search_k = k + 1
    row_number = F.row_number().over(Window.partitionBy(*axes).orderBy(key))
    candidates = points.withColumn("place", row_number).where(
        F.col("place") <= search_k
    )
    candidates = candidates.select(
        *axes, F.col(key).alias("neighbour"), (F.col("place") == 1).alias("asks")
    )

    num_points = points.count()
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(num_cores, 1 + num_points // MIN_POINTS_PER_CORE)
    num_cells = min(
        max(math.ceil(num_points / points_per_cell), usable_cores), MAX_CELLS
    )
    tree = _fit_cells(points.select(axes), num_points, num_cells)
    matches = _search_cells(
        candidates, axes, tree, search_k, tasks=max(num_cells, num_cores)
    )

    top_matches = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "neighbour"))), 1, search_k
    )
    neighbours = F.slice(
        F.filter("best", lambda match: match["neighbour"] != F.col(key)), 1, k
    )
    return (
        lookup(
            points, matches.groupBy(*axes).agg(top_matches.alias("best")), axes, "inner"
        )
        .select(key, F.posexplode(neighbours).alias("position", "answer"))
        .select(
            key,
            (F.col("position") + 1).alias("rank"),
            "answer.neighbour",
            "answer.distance",
        )
    )


@dataclass(frozen=True)
class _KdNode:
    """A splitting plane in a k-d tree. Each child is another node or a leaf cell ID."""

    axis: int
    at: float
    below: _KdNode | int
    above: _KdNode | int


def _fit_cells(positions: DataFrame, num_points: int, num_cells: int) -> _KdNode | int:
    """Fit a k-d tree on about ``SAMPLE_PER_CELL`` positions per cell. Sampling only affects cell balance."""
    if num_cells == 1:
        return 0
    sample = (
        positions.sample(min(1.0, num_cells * SAMPLE_PER_CELL / num_points), seed=0)
        .distinct()
        .collect()
    )
    return _build_kd_tree(np.array(sample), 0, num_cells)


def _build_kd_tree(
    sample: np.ndarray, first_cell: int, num_cells: int
) -> _KdNode | int:
    if num_cells == 1 or len(sample) < 2:
        return first_cell
    axis = int(np.ptp(sample, axis=0).argmax())
    cells_below = num_cells // 2
    split = float(np.quantile(np.unique(sample[:, axis]), cells_below / num_cells))
    is_below = sample[:, axis] <= split
    below = _build_kd_tree(sample[is_below], first_cell, cells_below)
    return _KdNode(
        axis,
        split,
        below,
        _build_kd_tree(
            sample[~is_below], first_cell + cells_below, num_cells - cells_below
        ),
    )


def _find_candidate_cells(
    tree: _KdNode | int, positions: np.ndarray, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired row indices and cell IDs for cells that may lie within each position's radius ``reach``."""
    matches = [np.empty((2, 0), "int32")]
    stack = [(tree, np.arange(len(positions), dtype="int32"))]
    while stack:
        node, indices = stack.pop()
        if isinstance(node, int):
            matches.append(np.stack([indices, np.full_like(indices, node)]))
        elif len(indices):
            offset = positions[indices, node.axis] - node.at
            stack += [
                (node.below, indices[offset <= reach[indices]]),
                (node.above, indices[offset > -reach[indices]]),
            ]
    return tuple(np.hstack(matches))


def _search_cells(
    candidates: DataFrame, axes: list[str], tree: _KdNode | int, k: int, tasks: int
) -> DataFrame:
    """For each query position, return the ``k`` nearest candidates in every cell that may hold a neighbour."""

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            indices, cell_ids = _find_candidate_cells(
                tree, batch[axes].to_numpy(), reach=np.zeros(len(batch))
            )
            yield batch.iloc[indices].assign(cell=cell_ids)

    def replicate_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        queries = cell_pdf[cell_pdf["asks"]]
        positions = queries[axes].to_numpy()
        reach = np.full(len(queries), np.inf)
        if len(cell_pdf) >= k:
            reach = _find_k_nearest(positions, cell_pdf[axes].to_numpy(), k)[1][
                :, -1
            ] * (1 + 1e-9)
        indices, cell_ids = _find_candidate_cells(tree, positions, reach)
        is_remote = cell_ids != cell_pdf["cell"].iat[0]
        return pd.concat(
            [
                cell_pdf,
                queries.iloc[indices[is_remote]].assign(
                    cell=cell_ids[is_remote], neighbour=None
                ),
            ]
        )

    def search_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        queries = cell_pdf.loc[cell_pdf["asks"], axes]
        points = cell_pdf.dropna(subset="neighbour").sort_values("neighbour")
        indices, distances = _find_k_nearest(
            queries.to_numpy(), points[axes].to_numpy(), min(k, len(points))
        )
        repeated = queries.iloc[np.repeat(np.arange(len(queries)), indices.shape[1])]
        return repeated.assign(
            neighbour=points["neighbour"].to_numpy()[indices.ravel()],
            distance=distances.ravel(),
        )

    position_schema = ", ".join(f"{axis} double" for axis in axes)
    cell_schema = f"{position_schema}, neighbour string, asks boolean, cell int"
    # Repartition explicitly: Spark would underestimate the cost of these narrow rows and put many cells in one task.
    return (
        candidates.mapInPandas(assign_cells, cell_schema)
        .repartitionById(tasks, "cell")
        .groupBy("cell")
        .applyInPandas(replicate_queries, cell_schema)
        .repartitionById(tasks, "cell")
        .groupBy("cell")
        .applyInPandas(
            search_cell, f"{position_schema}, neighbour string, distance double"
        )
    )


def _find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest candidates, breaking ties by lowest index.

    Large query sets are split in half recursively, pruning each half's candidates by the triangle inequality.
    """
    if len(queries) <= QUERIES_PER_SCAN or len(candidates) <= k:
        distances = np.linalg.norm(queries[:, None] - candidates[None], axis=2)
        indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
        return indices, np.take_along_axis(distances, indices, axis=1)

    indices = np.empty((len(queries), k), int)
    distances = np.empty((len(queries), k))
    for half in np.array_split(
        np.argsort(queries[:, np.ptp(queries, axis=0).argmax()]), 2
    ):
        box_min = queries[half].min(axis=0)
        box_max = queries[half].max(axis=0)
        centre_distances = np.linalg.norm(candidates - (box_min + box_max) / 2, axis=1)
        upper_bound = (
            np.partition(centre_distances, k - 1)[k - 1]
            + np.linalg.norm(box_max - box_min) / 2
        )
        box_distances = np.linalg.norm(
            candidates - candidates.clip(box_min, box_max), axis=1
        )
        (nearby_indices,) = np.nonzero(box_distances <= upper_bound * (1 + 1e-9))
        local_indices, distances[half] = _find_k_nearest(
            queries[half], candidates[nearby_indices], k
        )
        indices[half] = nearby_indices[local_indices]
    return indices, distances
