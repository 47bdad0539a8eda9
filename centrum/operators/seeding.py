"""Initial centres and weighted samples drawn by distance, for tables too large to cluster many times.

``distance_seeds`` spreads the initial centres over the data: a few rounds
each draw points with a chance that grows with the squared distance to all
points drawn before, and the draws, weighted by the points nearest to them,
are clustered into k centres.

``draw_coreset`` is a weighted sample on which any clustering costs about what
it costs on all points: half of a point's chance is the same for all, half
grows with its squared distance from the mean.  ``fit_coreset`` clusters it.

A point's draw is a hash of the seed and its id, so results don't depend on partitioning.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.operators import kmeans as km
from centrum.operators.nearest import assign_points, nearest_centres, xcol
from centrum.operators.sampling import uniform

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Local clusterings of a weighted sample start this often; the cheapest one counts.
STARTS = 4


def weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int, seed: int, max_iter: int = 100) -> np.ndarray:
    """k centres of a few weighted points, of which k or more must differ; the cheapest of several starts."""
    best_cost, best_centers, d = np.inf, None, points.shape[1]
    for start in range(STARTS):
        rng = np.random.default_rng([seed, start])
        centers = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centers) < k:
            _, d2 = nearest_centres(points, centers, [(0, 0, len(centers))], d)
            chance = weights * d2[0]
            centers = np.vstack([centers, points[rng.choice(len(points), 1, p=chance / chance.sum())]])
        for _ in range(max_iter):
            best, _ = nearest_centres(points, centers, [(0, 0, k)], d)
            total = np.bincount(best[0], weights, k)
            sums = np.column_stack([np.bincount(best[0], weights * points[:, i], k) for i in range(d)])
            moved = np.where(total[:, None] > 0, sums / np.where(total > 0, total, 1.0)[:, None], centers)
            if np.array_equal(moved, centers):
                break
            centers = moved
        cost = float((weights * nearest_centres(points, centers, [(0, 0, k)], d)[1][0]).sum())
        if cost < best_cost:
            best_cost, best_centers = cost, centers
    return best_centers


def distance_seeds(points_x: DataFrame, d: int, k: int, seed: int, id_col: str = "record_id", rounds: int = 5) -> list[tuple[float, ...]]:
    """k initial centres, far apart where points are.  Each round draws 2k points; fewer than k distinct points are an error."""
    x = [xcol(i) for i in range(d)]
    first = points_x.orderBy(uniform(seed, F.col(id_col)), id_col).select(*x).limit(1).collect()
    drawn = dict.fromkeys(tuple(r) for r in first)
    step = 0
    while drawn and (step < rounds or len(drawn) < k):
        step += 1
        near = assign_points(points_x, [km.Run(0, len(drawn), tuple(drawn))], d, keep=(id_col, *x)).where("d2 > 0")
        # The smallest of these keys are a draw without repeats, with chances in proportion to d2.
        key = -F.log1p(-uniform(seed, F.lit(step), F.col(id_col))) / F.col("d2")
        rows = near.orderBy(key, id_col).select(*x).limit(2 * k).collect()
        if not rows:
            break
        drawn.update(dict.fromkeys(tuple(r) for r in rows))
    if len(drawn) < k:
        raise ValueError(f"fewer than {k} distinct points")
    candidates = np.array(list(drawn))
    near = km.cluster_totals(points_x, [km.Run(0, len(candidates), tuple(drawn))], d)[0]
    weights = np.array([near[j][0] if j in near else 0.0 for j in range(len(candidates))])
    return [tuple(map(float, c)) for c in weighted_kmeans(candidates, weights, k, seed)]


def draw_coreset(points_x: DataFrame, d: int, size: int, seed: int, id_col: str = "record_id") -> DataFrame:
    """About ``size`` points with the weight each stands for: the id, the coordinates and ``weight``."""
    zero = km.cluster_totals(points_x, [km.Run(0, 1, ((0.0,) * d,))], d)[0]
    if not zero:
        return points_x.select(id_col, *[xcol(i) for i in range(d)], F.lit(1.0).alias("weight"))
    n, mean = zero[0][0], tuple(float(v) for v in zero[0][1:d + 1] / zero[0][0])
    spread = km.run_costs(points_x, [km.Run(0, 1, (mean,))], d).first()["sse"]
    far = F.lit(0.0)
    for i, m in enumerate(mean):
        far = far + (F.col(xcol(i)) - F.lit(m)) * (F.col(xcol(i)) - F.lit(m))
    chance = F.least(F.lit(1.0), size * (0.5 / n + (0.5 * far / spread if spread > 0 else F.lit(0.5 / n))))
    return points_x.withColumn("weight", 1.0 / chance).where(uniform(seed, F.col(id_col)) * F.col("weight") < 1.0)


def fit_coreset(coreset: DataFrame, d: int, ks: Sequence[int], seed: int, id_col: str = "record_id") -> list[km.Run]:
    """One clustering of the weighted sample for each k, run ids by position; each is fitted by a task of its own."""
    x = [xcol(i) for i in range(d)]

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(id_col)
        run_id, k = int(rows["run_id"].iloc[0]), int(rows["k"].iloc[0])
        points = rows[x].to_numpy()
        if len(np.unique(points, axis=0)) < k:
            raise ValueError(f"the sample has fewer than {k} distinct points")
        centers = weighted_kmeans(points, rows["weight"].to_numpy(), k, seed)
        return pd.DataFrame({"run_id": [run_id], "k": [k], "centers": [centers.tolist()]})

    runs = F.array(*[F.struct(F.lit(i).alias("run_id"), F.lit(int(k)).alias("k")) for i, k in enumerate(ks)])
    fitted = coreset.select(id_col, *x, "weight", F.inline(runs)).groupBy("run_id").applyInPandas(fit, "run_id int, k int, centers array<array<double>>")
    return [km.Run(r["run_id"], r["k"], tuple(map(tuple, r["centers"]))) for r in sorted(fitted.collect())]
