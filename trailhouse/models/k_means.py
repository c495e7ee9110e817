"""K-means with multiple initialisations that share each pass over the data.

K-means only finds local optima, so a reliable result needs many initialisations. MLlib's
estimator would need separate passes for each run; here one aggregation updates all runs.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.errors import ConvergenceError

NUM_INITIALISATIONS = 16
# After the first iterations, only the lowest-cost runs are worth refining.
TRIAL_ITERATIONS = 5
NUM_FINAL_CANDIDATES = 3
MAX_PASSES = 300
# Training converges when no centroid coordinate of the best run changes by more than this.
TOLERANCE = 0.01


def cluster(points: DataFrame, key: str, k: int, dimensions: int) -> DataFrame:
    """Add a 0-based ``cluster`` to rows with a unique ``key`` and a standardised ``point`` array.

    ``points`` is scanned once per iteration, so it should be persisted or checkpointed. Raises
    :class:`~trailhouse.errors.ConvergenceError` if not converged after ``MAX_PASSES`` iterations.
    """
    nearest = _find_nearest_cluster(k, dimensions)
    centroids = np.zeros((NUM_INITIALISATIONS, k, dimensions))

    def assign_clusters() -> DataFrame:
        run_centroids = F.posexplode(_array_literal(centroids)).alias(
            "start", "centres"
        )
        return points.select("*", run_centroids).withColumn("nearest", nearest)

    # K-means++ initialisation: sample points with probability proportional to squared distance.
    for centroid_idx in range(k):
        uniform = (F.hash(key, "start", F.lit(centroid_idx)) + 2.0**31 + 1) / 2.0**32
        sampled_point = F.min_by(
            "point", F.try_divide(-F.log(uniform), "nearest.distance")
        ).alias("drawn")
        for run_idx, point in (
            assign_clusters().groupBy("start").agg(sampled_point).dropna().collect()
        ):
            centroids[run_idx, centroid_idx] = point

    mean = F.array(*(F.avg(F.col("point")[axis]) for axis in range(dimensions)))
    for iteration in range(1, MAX_PASSES + 1):
        prev_centroids = centroids.copy()
        costs = np.zeros(len(centroids))
        clusters = assign_clusters().groupBy("start", "nearest.cluster")
        for run_idx, cluster_id, centroid, cost in clusters.agg(
            mean, F.sum("nearest.distance")
        ).collect():
            centroids[run_idx, cluster_id] = centroid
            costs[run_idx] += cost
        best_runs = costs.argsort(kind="stable")[
            : (
                NUM_INITIALISATIONS
                if iteration < TRIAL_ITERATIONS
                else NUM_FINAL_CANDIDATES
            )
        ]
        centroids = centroids[best_runs]
        if (
            iteration >= TRIAL_ITERATIONS
            and np.abs(centroids[0] - prev_centroids[best_runs[0]]).max() <= TOLERANCE
        ):
            break
    else:
        raise ConvergenceError(f"the centres still move after {MAX_PASSES} passes")
    points_with_centroids = points.withColumn("centres", _array_literal(centroids[0]))
    return points_with_centroids.withColumn("cluster", nearest["cluster"]).drop(
        "centres"
    )


def _find_nearest_cluster(k: int, dimensions: int) -> Column:
    """Return the ``cluster`` in ``centres`` nearest to ``point``, with its squared ``distance``."""

    def build_candidate(cluster_id: int) -> Column:
        deltas = [
            f"(point[{axis}] - centres[{cluster_id}][{axis}])"
            for axis in range(dimensions)
        ]
        distance = " + ".join(f"{delta} * {delta}" for delta in deltas)
        return F.expr(f"named_struct('distance', {distance}, 'cluster', {cluster_id})")

    return F.least(*map(build_candidate, range(k)))


def _array_literal(values: np.ndarray) -> Column:
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), schema)
