"""How good and how stable clusterings are: silhouettes and agreement between runs.

Neither compares points in pairs.  The mean squared distance from a point to a
whole cluster follows from the cluster's mean and spread, and two runs agree as
far as a table of their shared counts says.  Both take one pass over the points
and send at most runs x k, or pairs x k x k, rows from each task.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.operators import nearest
from centrum.operators.nearest import nearest_centres, squared_distances

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def point_silhouettes(distances: np.ndarray, own: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Silhouette of each point from its mean squared distance to every non-empty cluster, itself included in its own.

    0 for a point alone in its cluster and where all distances are 0.
    """
    rows = np.arange(len(own))
    size = sizes[own]
    inner = distances[rows, own] * size / np.maximum(size - 1, 1)
    others = distances.copy()
    others[rows, own] = np.inf
    outer = others.min(axis=1)
    largest = np.maximum(inner, outer)
    return np.where((size > 1) & (largest > 0), (outer - inner) / np.where(largest > 0, largest, 1), 0.0)


def silhouettes(points_x: DataFrame, runs: Sequence, d: int) -> dict[int, tuple[int, float | None]]:
    """{run_id: (non-empty clusters, mean silhouette)}, every point in the cluster of its nearest centre.

    Distances are squared Euclidean.  The mean is None with fewer than two non-empty clusters.
    """
    clusters = {r.run_id: [] for r in runs}
    for row in nearest.cluster_partials(points_x, runs, d).collect():
        clusters[row["run_id"]].append(row)
    models = []
    for run in runs:
        rows = sorted(clusters[run.run_id], key=lambda r: r["cluster"])
        if len(rows) < 2:
            continue
        n = np.array([r["n"] for r in rows])
        means = np.array([[r[f"_s{i}"] for i in range(d)] for r in rows]) / n[:, None]
        centers = np.asarray(run.centers, dtype=np.float64)
        own = np.array([r["cluster"] for r in rows])
        # The spread around a cluster's mean is that around its centre less the distance between the two.
        spread = np.maximum(0.0, np.array([r["sse"] for r in rows]) / n - ((means - centers[own]) ** 2).sum(axis=1))
        models.append((int(run.run_id), centers, own, n, means, spread))

    def kernel(batches):
        total = {m[0]: 0.0 for m in models}
        for x in (points[:, :d] for batch in batches for points in nearest.matrices(batch, d)):
            for run_id, centers, own, n, means, spread in models:
                step = max(1, nearest.TILE_VALUES // len(centers))
                for start in range(0, len(x), step):
                    tile = x[start:start + step]
                    (best,), _ = nearest_centres(tile, centers, [(run_id, 0, len(centers))], d)
                    distances = squared_distances(tile, means, d) + spread
                    total[run_id] += float(point_silhouettes(distances, np.searchsorted(own, best), n).sum())
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.float64())], ["run_id", "total"])

    found = {}
    if models:
        summed = nearest.coordinates(points_x, d).mapInArrow(kernel, "run_id int, total double")
        found = {r["run_id"]: r["total"] for r in summed.groupBy("run_id").agg(F.sum("total").alias("total")).collect()}
    sizes = {m[0]: int(m[3].sum()) for m in models}
    return {r.run_id: (len(clusters[r.run_id]), found[r.run_id] / sizes[r.run_id] if r.run_id in found else None) for r in runs}


def adjusted_rand(table: np.ndarray) -> float:
    """Adjusted Rand index of two clusterings from the counts of points they share; 1 where it isn't defined."""
    pairs = lambda counts: sum(int(n) * (int(n) - 1) // 2 for n in counts)
    both, first, second = pairs(table.ravel()), pairs(table.sum(axis=1)), pairs(table.sum(axis=0))
    every = pairs([table.sum()])
    above, most = 2 * (both * every - first * second), (first + second) * every - 2 * first * second
    return above / most if most else 1.0


def agreement(points_x: DataFrame, runs: Sequence, d: int) -> list[tuple[int, int, int, float]]:
    """(k, run_id, other run_id, adjusted Rand index) of all pairs of runs with the same label k."""
    runs = sorted(runs, key=lambda r: r.run_id)
    pairs = [(a, b) for a, b in combinations(range(len(runs)), 2) if runs[a].k == runs[b].k]
    if not pairs:
        return []
    sizes = [len(r.centers) for r in runs]
    centers = np.vstack([np.asarray(r.centers, dtype=np.float64) for r in runs])
    ends = np.cumsum(sizes)
    bounds = [(i, int(end - size), int(end)) for i, (size, end) in enumerate(zip(sizes, ends))]

    def kernel(batches):
        tables = [np.zeros(sizes[a] * sizes[b], np.int64) for a, b in pairs]
        for x in (points[:, :d] for batch in batches for points in nearest.matrices(batch, d)):
            best, _ = nearest_centres(x, centers, bounds, d)
            for table, (a, b) in zip(tables, pairs):
                table += np.bincount(best[a] * sizes[b] + best[b], minlength=len(table))
        for i, table in enumerate(tables):
            cells = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), i, np.int32)), pa.array(cells), pa.array(table[cells])], ["pair", "cell", "n"])

    counts = nearest.coordinates(points_x, d).mapInArrow(kernel, "pair int, cell long, n long")
    tables = [np.zeros((sizes[a], sizes[b]), np.int64) for a, b in pairs]
    for row in counts.groupBy("pair", "cell").agg(F.sum("n").alias("n")).collect():
        tables[row["pair"]].flat[row["cell"]] = row["n"]
    return [(runs[a].k, runs[a].run_id, runs[b].run_id, adjusted_rand(t)) for (a, b), t in zip(pairs, tables)]
