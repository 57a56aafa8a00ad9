"""Deterministic k-means clustering for 2D points.

Points are first aggregated into a fixed-size grid to find good initial centres cheaply. Lloyd's
algorithm then runs on Spark over all points and usually converges in one iteration. Input rows
are never randomly sampled, so the result is independent of partitioning.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    floor,
    struct,
)

Centre = tuple[float, float]

_GRID_CELLS_PER_AXIS = 128
_NUM_RESTARTS = 8
_MAX_GRID_ITERATIONS = 100


def nearest_centre(x: Column, y: Column, centres: Sequence[Centre]) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and ``cluster`` index."""
    distances = array(
        *((x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in centres)
    )
    min_distance = array_min(distances)
    cluster = (array_position(distances, min_distance) - 1).cast("int")
    return struct(min_distance.alias("distance"), cluster.alias("cluster"))


def fit_centres(points: DataFrame, k: int, tolerance: float = 0.01) -> list[Centre]:
    """Fit k non-empty clusters to the ``x`` and ``y`` columns and return their centres.

    Returns fewer than k centres only if there are fewer than k distinct points. Converges when the
    fraction of points closer to another cluster's mean than to their own is at most ``tolerance``.
    ``points`` is scanned several times, so it should be materialized.
    """
    centres = _init_centres(points, k)
    x, y = col("x"), col("y")
    while centres:
        nearest = nearest_centre(x, y, centres)
        assigned_df = points.select(x, y, nearest.alias("nearest")).select(
            x, y, "nearest.*"
        )
        clusters = assigned_df.groupBy("cluster").agg(avg(x), avg(y)).collect()
        means = {
            cluster: (mean_x, mean_y) for cluster, mean_x, mean_y in sorted(clusters)
        }

        if len(means) < k:
            centres = [centres[cluster] for cluster in means]
            farthest_point = assigned_df.orderBy(desc("distance"), x, y).first()
            if farthest_point.distance == 0:
                break
            centres.append((farthest_point.x, farthest_point.y))
            continue

        is_reassigned = nearest_centre(x, y, list(means.values()))["cluster"] != col(
            "cluster"
        )
        if assigned_df.agg(avg(is_reassigned.cast("int"))).first()[0] <= tolerance:
            break
        centres = list(means.values())
    return centres


def _init_centres(points: DataFrame, k: int) -> list[Centre]:
    """Return initial centres from the best of several weighted k-means runs on non-empty cells."""
    min_x, max_x, min_y, max_y = points.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()
    if min_x is None:
        return []
    cell_width = max(max_x - min_x, max_y - min_y) / _GRID_CELLS_PER_AXIS or 1.0
    grid = points.groupBy(floor(col("x") / cell_width), floor(col("y") / cell_width))
    cells = np.array(sorted(grid.agg(avg("x"), avg("y"), count("*")).collect()))
    coords, weights = cells[:, 2:4], cells[:, 4]
    runs = [
        _weighted_k_means(coords, weights, min(k, len(cells)), seed)
        for seed in range(_NUM_RESTARTS)
    ]
    _, best_centres = min(runs, key=lambda run: run[0])
    return [(float(cx), float(cy)) for cx, cy in best_centres]


def _weighted_k_means(
    coords: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialization and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((coords[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centre_indices, sampling_weights = [], weights
    for _ in range(k):
        centre_indices.append(
            rng.choice(len(coords), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(coords[centre_indices]).min(
            axis=1
        )

    centres = coords[centre_indices]
    for _ in range(_MAX_GRID_ITERATIONS):
        membership = np.eye(k)[squared_distances(centres).argmin(axis=1)].T * weights
        sizes = membership.sum(axis=1, keepdims=True)
        means = np.divide(
            membership @ coords, sizes, out=centres.copy(), where=sizes > 0
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return float(weights @ squared_distances(centres).min(axis=1)), centres
