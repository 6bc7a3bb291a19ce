"""Deterministic k-means clustering on standardised features."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.locations import materialize

ROWS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 8
MAX_STARTS = 5

log = logging.getLogger(__name__)


def with_clusters(
    df: DataFrame,
    key_col: str,
    features: Sequence[str],
    k: int,
    max_unexplained_ratio: float = 0.5,
) -> DataFrame:
    """Add ``cluster_id``, from 0 to ``k - 1``, after scaling each feature to unit variance.

    Retries with a new seed if a run ends in a poor local optimum: an empty cluster, or a within-cluster share
    of variance above ``max_unexplained_ratio``. If every run is poor, logs a warning and uses the best one.
    """
    df = materialize(df)
    row_count, means, stddevs = df.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(features, means, stddevs)
        if stddev
    ]
    if not scaled:
        return df.withColumn("cluster_id", F.lit(0))

    points = df.withColumn("point", array_to_vector(F.array(*scaled)))
    # Seeded initialisation samples per partition, so partition contents must depend only on the data.
    num_partitions = max(MIN_PARTITIONS, math.ceil(row_count / ROWS_PER_PARTITION))
    partitioned = points.repartition(num_partitions, key_col).sortWithinPartitions(
        key_col
    )
    model = _fit_best_kmeans(
        partitioned, k, good_cost=max_unexplained_ratio * row_count * len(scaled)
    )
    return model.transform(points).drop("point")


def _fit_best_kmeans(points: DataFrame, k: int, good_cost: float) -> KMeansModel:
    attempts = []
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=k,
            seed=seed,
            maxIter=100,
            tol=2e-3,
            featuresCol="point",
            predictionCol="cluster_id",
        )
        model = kmeans.fit(points)
        num_empty = k - sum(map(bool, model.summary.clusterSizes))
        cost = model.summary.trainingCost
        attempts.append((num_empty, cost, seed, model))
        if not num_empty and cost <= good_cost:
            return model
    log.warning(
        "None of %d starts found %d good clusters; the best of them is used",
        MAX_STARTS,
        k,
    )
    return min(attempts)[-1]
