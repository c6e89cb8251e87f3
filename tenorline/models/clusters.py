"""Cluster curve shapes with k-means on log prices relative to the front month.

A single k-means run often converges to a poor local optimum, so multiple runs are trained together and
share each pass over the table: first for k-means++ initialization, then for Lloyd's iterations, where
successive halving drops the runs with the highest cost. Every pass scans all curves.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.keys import PRODUCT_CURVE_KEYS
from tenorline.models.factors import front_prices

Centroids = list[list[float]]

_PASSES_PER_HALVING = 3
_MAX_PASSES = 300


class _LloydIteration(NamedTuple):
    """Result of one Lloyd iteration: the cost, and the input centroids and means of the non-empty clusters."""

    cost: float
    centres: Centroids
    means: Centroids


def curve_shapes(settlements: DataFrame, length: int = 6) -> DataFrame:
    """Compute each curve's ``shape``: the log ratios of prices 2 through ``length`` to the first price."""
    ratios = ", ".join(f"ln(prices[{n}] / prices[0])" for n in range(1, length))
    return front_prices(settlements, length).selectExpr(
        *PRODUCT_CURVE_KEYS, f"array({ratios}) AS shape"
    )


def train_centroids(
    shapes: DataFrame,
    k: int = 5,
    seed: int = 42,
    tolerance: float = 2e-4,
    n_runs: int = 32,
) -> Centroids:
    """Train up to ``k`` centroids, each within ``tolerance`` of the mean of its cluster.

    ``shapes`` is scanned once per pass, so it should be materialized. Its partitioning does not affect
    the result.
    """
    runs = _init_centroids(shapes, [[] for _ in range(n_runs)], k, seed)
    for n_passes in range(1, _MAX_PASSES + 1):
        if not runs[0]:
            return []
        best, *others = sorted(_run_lloyd_iteration(shapes, runs))
        max_shift = np.linalg.norm(np.subtract(best.means, best.centres), axis=1).max()
        if not others and max_shift <= tolerance and len(best.centres) == len(runs[0]):
            return sorted(best.centres)
        if n_passes % _PASSES_PER_HALVING == 0:
            others = others[: len(others) // 2]
        runs = _init_centroids(
            shapes, [result.means for result in (best, *others)], len(runs[0]), seed
        )
    raise RuntimeError(f"The centres still moved after {_MAX_PASSES} passes")


def assign_clusters(shapes: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign each shape to its nearest centroid, adding ``cluster_no``, ``centre`` and ``distance``."""
    squared_distances = F.array(*map(_squared_distance, centroids)).cast(
        "array<double>"
    )
    return (
        shapes.withColumn("_squares", squared_distances)
        .withColumn(
            "cluster_no",
            F.expr("int(array_position(_squares, array_min(_squares))) - 1"),
        )
        .withColumn(
            "centre", F.get(F.lit(centroids).cast("array<array<double>>"), "cluster_no")
        )
        .withColumn("distance", F.sqrt(F.array_min("_squares")))
        .drop("_squares")
    )


def _squared_distance(centre: list[float]) -> Column:
    return F.expr(
        " + ".join(f"pow(shape[{n}] - ({x!r}D), 2)" for n, x in enumerate(centre))
    )


def _init_centroids(
    shapes: DataFrame, runs: list[Centroids], k: int, seed: int
) -> list[Centroids]:
    """Extend each run to ``k`` centroids with k-means++, or to all distinct shapes if there are fewer."""
    while sampled := _sample_next_centroids(
        shapes,
        {run: centroids for run, centroids in enumerate(runs) if len(centroids) < k},
        seed,
    ):
        runs = [
            [*centroids, sampled[run]] if run in sampled else centroids
            for run, centroids in enumerate(runs)
        ]
    return runs


def _sample_next_centroids(
    shapes: DataFrame, runs: dict[int, Centroids], seed: int
) -> dict[int, list[float]]:
    """Sample one shape per run, weighted by its squared distance to the run's nearest centroid.

    The shape with the highest ratio of weight to an exponential variate is selected. The variates are
    derived from hashes of the curve keys, so sampling is deterministic.
    """
    if not runs:
        return {}

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["shape"])
            batch_candidates = []
            exp_variates = -np.log(
                ((_to_matrix(batch["lots"]).view(np.uint64) >> 12) + 0.5) / 2**52
            )
            for (run, centroids), run_variates in zip(runs.items(), exp_variates.T):
                priority = (
                    _pairwise_squared_distances(points, centroids).min(axis=1)
                    if centroids
                    else 1
                ) / run_variates
                batch_candidates.append(
                    {
                        "run": run,
                        "speed": priority.max(),
                        "shape": points[priority.argmax()].tolist(),
                    }
                )
            yield pa.RecordBatch.from_pylist(batch_candidates)

    run_hashes = ", ".join(
        f"xxhash64(lot, {run}, {len(centroids)})" for run, centroids in runs.items()
    )
    hashed = shapes.withColumn(
        "lot", F.xxhash64(F.lit(seed), *PRODUCT_CURVE_KEYS)
    ).selectExpr("shape", f"array({run_hashes}) lots")
    candidates = hashed.mapInArrow(
        sample_partition, "run long, speed double, shape array<double>"
    ).filter("speed > 0")
    return dict(
        candidates.groupBy("run")
        .agg(F.max(F.struct("speed", "shape"))["shape"])
        .collect()
    )


def _run_lloyd_iteration(
    shapes: DataFrame, runs: list[Centroids]
) -> Iterator[_LloydIteration]:
    """Run one Lloyd iteration per run, rounding the results so they do not depend on summation order."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Per run and cluster: the number of shapes, their cost, and the sum of each coordinate.
        sums = np.zeros((len(runs), len(runs[0]), 2 + len(runs[0][0])))
        for batch in batches:
            points = _to_matrix(batch["shape"])
            for run_sums, centroids in zip(sums, runs):
                squared_distances = _pairwise_squared_distances(points, centroids)
                membership = (
                    squared_distances.argmin(axis=1)
                    == np.arange(len(centroids))[:, None]
                )
                run_sums += membership @ np.column_stack(
                    [np.ones(len(points)), squared_distances.min(axis=1), points]
                )
        yield pa.record_batch(
            [*np.indices(sums.shape).reshape(3, -1), sums.ravel()],
            ["run", "cluster", "n", "sum"],
        )

    partial_sums = shapes.select("shape").mapInArrow(
        aggregate_partition, "run long, cluster long, n long, sum double"
    )
    totals: dict[int, dict[int, list[float]]] = defaultdict(lambda: defaultdict(list))
    for run, cluster, _, total in sorted(
        partial_sums.groupBy("run", "cluster", "n").sum("sum").collect()
    ):
        totals[run][cluster].append(total)
    for run, clusters in totals.items():
        non_empty = {cluster: sums for cluster, sums in clusters.items() if sums[0]}
        means = [
            [round(x / size, 9) for x in coordinate_sums]
            for size, _, *coordinate_sums in non_empty.values()
        ]
        cost = sum(sums[1] for sums in non_empty.values())
        yield _LloydIteration(
            float(f"{cost:.9g}"), [runs[run][cluster] for cluster in non_empty], means
        )


def _pairwise_squared_distances(points: np.ndarray, centroids: Centroids) -> np.ndarray:
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
