"""Nearest-centre search over partitions of points, vectorized with NumPy.

Why a kernel
------------
The assignment step compares every point with every centre: k x d
subtract-multiply-add terms per point and run.  Written as Spark SQL
expressions, k = 25 and d = 13 already produce a generated method too large
for the JVM to compile, and the pass runs interpreted.  So the comparison
runs in ``mapInArrow``: Spark hands each task Arrow batches of its
partition, NumPy compares the points of a batch, and the task emits
either one row per point or, for fitting, only per-(run, cluster) partial
sums.  Spark then shuffles and adds those partials.

Every active run is evaluated against the same batch, so a multi-run fit is
one scan of the points per iteration with no row fan-out.  The model (runs
x centres x dimensions) travels with the task; its size is checked.
Passes that repeat read ``packed_points``: whole matrices instead of rows.

The nearest centre is the one the SQL definition gives: squared differences
added in dimension order, the lowest cluster id on ties.  A matrix product
ranks the centres first.  Where its rounding could hide another answer, the
squared differences decide.
"""

from __future__ import annotations

from collections.abc import Sequence

import sys

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The kernels below run in executor Python workers, which need only NumPy and
# PyArrow: this module is shipped with each task by value, so the package
# itself does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances held at once by a task: a tile fits the processor's cache.
TILE_VALUES = 65_536

# Multiplications in one matrix product.  Tasks already fill the cores, and
# products up to this size start no threads of their own.
PRODUCT_SIZE = 262_144

# The column of packed points, and how many of them a matrix has at most.
BLOCK_COLUMN = "_block"
PACKED_TOGETHER = 5_000

# Partial sums of this many neighbouring partitions are added at a time.
BLOCK = 256

# Upper bound on runs x clusters x dimensions shipped with each task.
MAX_MODEL_VALUES = 4_000_000


def xcol(i: int) -> str:
    return f"_x{i}"


def check_model_size(n_values: int) -> None:
    if n_values > MAX_MODEL_VALUES:
        raise ValueError(
            f"model of {n_values} values exceeds the bound of {MAX_MODEL_VALUES}; fit the runs in smaller groups")


def model_groups(runs: Sequence, d: int) -> list[list]:
    """The runs in groups whose centres can travel with a task together."""
    groups, size = [], 0
    for run in runs:
        values = len(run.centers) * d
        if not groups or size + values > MAX_MODEL_VALUES:
            groups.append([])
            size = 0
        groups[-1].append(run)
        size += values
    return groups


def squared_distances(x: np.ndarray, centers: np.ndarray, dims: int) -> np.ndarray:
    """(n, m) squared distances over the first ``dims`` coordinates, added in order.

    Each coordinate's term is formed in a reused buffer and added to the
    total, so the sum is exactly ``((t0 + t1) + t2) + ...`` per pair.
    """
    out = np.zeros((x.shape[0], centers.shape[0]))
    term = np.empty_like(out)
    for i in range(dims):
        np.subtract(x[:, i, None], centers[None, :, i], out=term)
        np.multiply(term, term, out=term)
        np.add(out, term, out=out)
    return out


def nearest_hits(points: np.ndarray, centers: np.ndarray, dims: int, largest: float):
    """Tiles of the points, each with a matrix that has a 1 where a centre (row) is a point's (column) nearest, else 0.

    The last column of ``points`` holds ones; no value in them exceeds ``largest``.  Points are handled in tiles, so memory depends on neither their number
    nor that of the centres.  The matrix is overwritten by the next tile's.
    """
    m, width = centers.shape[0], points.shape[1]
    step = max(1, min(TILE_VALUES // m, PRODUCT_SIZE // (m * width)))
    # A point's score is its squared distance less its own squared length, which is the same for all centres.
    weights = np.zeros((m, width))
    weights[:, :dims] = -2.0 * centers[:, :dims]
    weights[:, -1] = (centers[:, :dims] ** 2).sum(axis=1)
    largest = max(largest, _largest(centers))
    info = np.finfo(np.float64)
    # More than the rounding errors of two scores and two squared distances together.
    slack = 8.0 * dims * (dims + 4) * largest * largest * info.eps + info.tiny
    scores, hits = np.empty(m * step), np.empty(m * step)
    for start in range(0, points.shape[0], step):
        tile = points[start:start + step]
        n = tile.shape[0]
        score = np.matmul(weights, tile.T, out=scores[:m * n].reshape(m, n))
        hit = np.less_equal(score, score.min(axis=0) + slack, out=hits[:m * n].reshape(m, n), casting="unsafe")
        if hit.sum() != n or not np.isfinite(slack):
            unsure = np.flatnonzero(hit.sum(axis=0) != 1) if np.isfinite(slack) else np.arange(n)
            hit[:, unsure] = 0.0
            hit[squared_distances(tile[unsure], centers, dims).argmin(axis=1), unsure] = 1.0
        yield tile, hit


def _largest(values: np.ndarray) -> float:
    return max(float(values.max(initial=0.0)), -float(values.min(initial=0.0)))


def _with_ones(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(x.shape[0])])


def _nearest(points: np.ndarray, centers: np.ndarray, dims: int, largest: float):
    """Each point's nearest centre and its squared distance; the last column of ``points`` holds ones."""
    ids = np.arange(centers.shape[0], dtype=np.float64)
    found = [(ids @ hit).astype(np.int64) for _, hit in nearest_hits(points, centers, dims, largest)]
    best = np.concatenate(found) if found else np.zeros(0, np.int64)
    d2 = np.zeros(points.shape[0])
    for i in range(dims):
        diff = points[:, i] - centers[best, i]
        d2 += diff * diff
    return best, d2


def nearest_centres(x: np.ndarray, centers: np.ndarray, bounds: Sequence[tuple[int, int, int]], dims: int):
    """Per run of ``bounds`` (id and range of rows in ``centers``): each point's nearest centre and its squared distance."""
    points, largest = _with_ones(x), _largest(x)
    found = [_nearest(points, centers[lo:hi], dims, largest) for _, lo, hi in bounds]
    return np.array([best for best, _ in found]), np.array([d2 for _, d2 in found])


def _matrix(batch: pa.RecordBatch, d: int) -> np.ndarray:
    cols = [batch.column(xcol(i)).to_numpy(zero_copy_only=False) for i in range(d)]
    return np.column_stack(cols).astype(np.float64, copy=False) if cols else np.zeros((batch.num_rows, 0))


def _models(runs, d: int) -> list[tuple[int, np.ndarray]]:
    models = [(int(r.run_id), np.asarray(r.centers, dtype=np.float64).reshape(len(r.centers), d)) for r in runs]
    check_model_size(sum(c.size for _, c in models))
    return models


def packed_points(points_x: DataFrame, d: int) -> DataFrame:
    """The coordinates as matrices of up to PACKED_TOGETHER points each, in the same partitions.

    Handing a task its points takes longer than comparing them with a few
    centres; a matrix is handed over as one value.
    """
    def pack(batches):
        for batch in batches:
            points = _with_ones(_matrix(batch, d))
            blocks = [points[i:i + PACKED_TOGETHER].tobytes() for i in range(0, len(points), PACKED_TOGETHER)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], names=[BLOCK_COLUMN])

    return points_x.select(*[xcol(i) for i in range(d)]).mapInArrow(pack, f"{BLOCK_COLUMN} binary")


def matrices(batch: pa.RecordBatch, d: int):
    """The points of a batch, packed or not, with a last column of ones."""
    if batch.schema.names != [BLOCK_COLUMN]:
        yield _with_ones(_matrix(batch, d))
        return
    for block in batch.column(0):
        yield np.frombuffer(block.as_buffer(), np.float64).reshape(-1, d + 1)


def is_packed(points_x: DataFrame) -> bool:
    return points_x.columns == [BLOCK_COLUMN]


def coordinates(points_x: DataFrame, d: int) -> DataFrame:
    """What ``matrices`` reads of points, packed or not."""
    return points_x if is_packed(points_x) else points_x.select(*[xcol(i) for i in range(d)])


def cluster_partials(points_x: DataFrame, runs: Sequence, d: int, dims: int | None = None,
                     combine: bool = True, costs: bool = True) -> DataFrame:
    """Per (run_id, cluster): n, coordinate sums ``_s{i}`` and, with ``costs``, sum_dist and sse.

    The points may be packed.  Each task reduces its partition to at most runs
    x k rows; with ``combine`` a final ``groupBy`` adds the partials of all
    tasks, otherwise the per-task partials are returned with their partition ``part``.
    """
    models = _models(runs, d)
    dd = d if dims is None else dims
    names = [*[f"_s{i}" for i in range(d)], *(["sum_dist", "sse"] if costs else [])]

    def kernel(batches):
        sums = {rid: np.zeros((c.shape[0], d + 1)) for rid, c in models}
        spent = {rid: np.zeros((c.shape[0], 2)) for rid, c in models}
        for batch in batches:
            for points in matrices(batch, d):
                largest = _largest(points)
                for rid, centers in models:
                    for tile, hit in nearest_hits(points, centers, dd, largest):
                        sums[rid] += hit @ tile
                    if costs:
                        best, d2 = _nearest(points, centers, dd, largest)
                        for i, cost in enumerate((np.sqrt(d2), d2)):
                            spent[rid][:, i] += np.bincount(best, weights=cost, minlength=centers.shape[0])
        part = TaskContext.get().partitionId()
        for rid, _ in models:
            n = sums[rid][:, -1].astype(np.int64)
            used = np.flatnonzero(n)
            values = np.hstack([sums[rid][:, :-1], *([spent[rid]] if costs else [])])[used]
            same = lambda value: pa.array(np.full(len(used), value, np.int32))
            arrays = [same(rid), pa.array(used.astype(np.int32)), same(part), pa.array(n[used])]
            arrays += [pa.array(np.ascontiguousarray(v)) for v in values.T]
            yield pa.RecordBatch.from_arrays(arrays, names=["run_id", "cluster", "part", "n", *names])

    schema = "run_id int, cluster int, part int, n long, " + ", ".join(f"{c} double" for c in names)
    partials = coordinates(points_x, d).mapInArrow(kernel, schema)
    if not combine:
        return partials
    return partials.groupBy("run_id", "cluster").agg(*[F.sum(c).alias(c) for c in ("n", *names)])


def add_blocks(partials: DataFrame) -> DataFrame:
    """Per-task partials with those of each ``BLOCK`` neighbouring partitions added, in partition order."""
    names = [c for c in partials.columns if c not in ("run_id", "cluster", "part")]
    blocks = partials.groupBy("run_id", "cluster", F.floor(F.col("part") / BLOCK).cast("int").alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("part", *names))).alias("rows"))
    types = dict(partials.dtypes)
    return blocks.select("run_id", "cluster", "part", *[
        F.aggregate(F.col(f"rows.{c}"), F.lit(0).cast(types[c]), lambda total, value: total + value).alias(c) for c in names])


def _keep_schema(points_x: DataFrame, keep: Sequence[str]) -> str:
    fields = {f.name: f.dataType.simpleString() for f in points_x.schema.fields}
    return "".join(f"`{c}` {fields[c]}, " for c in keep)


def assign_points(points_x: DataFrame, runs: Sequence, d: int, keep: Sequence[str] = (),
                  dims: int | None = None, updated: dict | None = None) -> DataFrame:
    """Per point and run: ``keep`` columns, run_id, cluster (nearest centre) and ``d2``.

    With ``updated`` (run_id -> centres) the cluster is still chosen among the
    run's centres, but ``d2`` is the squared distance to the same cluster's
    centre in ``updated``.
    """
    models = _models(runs, d)
    upd = None
    if updated is not None:
        upd = {rid: np.asarray(updated[rid], dtype=np.float64).reshape(-1, d) for rid, _ in models}
    dd = d if dims is None else dims
    keep = list(keep)

    def kernel(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch, d)
            points, largest = _with_ones(x), _largest(x)
            for rid, centers in models:
                best, bd2 = _nearest(points, centers, dd, largest)
                if upd is not None:
                    diff = x[:, :dd] - upd[rid][best, :dd]
                    bd2 = np.zeros(x.shape[0])
                    for i in range(dd):
                        bd2 += diff[:, i] * diff[:, i]
                arrays = [batch.column(c) for c in keep]
                arrays += [pa.array(np.full(x.shape[0], rid, np.int32)), pa.array(best.astype(np.int32)),
                           pa.array(bd2)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "run_id", "cluster", "d2"])

    schema = _keep_schema(points_x, keep) + "run_id int, cluster int, d2 double"
    columns = dict.fromkeys([*keep, *[xcol(i) for i in range(d)]])  # coordinates may be kept as well
    return points_x.select(*columns).mapInArrow(kernel, schema)


def all_distances(points_x: DataFrame, run, d: int, keep: Sequence[str] = ()) -> DataFrame:
    """Per point and centre of ``run``: ``keep`` columns, cluster and Euclidean ``distance``."""
    (_, centers), = _models([run], d)
    keep = list(keep)
    m = centers.shape[0]

    def kernel(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch, d)
            dist = np.sqrt(squared_distances(x, centers, d))
            n = x.shape[0]
            take = np.repeat(np.arange(n), m)
            arrays = [batch.column(c).take(pa.array(take)) for c in keep]
            arrays += [pa.array(np.tile(np.arange(m, dtype=np.int32), n)), pa.array(dist.reshape(-1))]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "cluster", "distance"])

    schema = _keep_schema(points_x, keep) + "cluster int, distance double"
    return points_x.select(*keep, *[xcol(i) for i in range(d)]).mapInArrow(kernel, schema)
