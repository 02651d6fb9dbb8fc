"""Self-organizing map on Spark.

A map is a W x H grid of nodes, each with a weight vector. A training step
finds every batch row's best-matching node (BMU) and moves every node j:

    w_j <- w_j + lr * (1/n) * sum_i h(b_i, j) * (x_i - w_j)

where b_i is row i's BMU, h the Gaussian neighborhood exp(-g / (2 sigma^2))
of the squared grid distance g, and n the batch size. The divisor is the
batch size, not the sum of h; with sigma = 0 a node moves only n_j/n of the
way to its members' mean. The sum only needs the per-node count n_b and
feature sum S_b of the rows each node wins:

    sum_i h(b_i, j) (x_i - w_j) = sum_b h_bj S_b - w_j sum_b h_bj n_b

so one distributed pass (:func:`training_pass`) per step suffices and the
k x k neighborhood algebra runs on the k-row summary. A fit runs exactly
``max_iter`` steps with no convergence test; step t (from 0) uses
``lr0 * f_lr(t, T)`` and ``sigma0 * f_sigma(t, T)``.

Grid: node c sits at x = c mod W, y = floor(c / W). On a hexagonal grid the
columns whose distance from the right edge (W - 1 - x) is even are lowered by
half a step; no other spacing changes. Any topology other than
``"hexagonal"`` is rectangular.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentary.functions.distances import check_metric
from segmentary.functions.hashing import seeded_key
from segmentary.functions.schedules import resolve, schedule_name
from segmentary.operators.centroids import CLUSTER_ID, Centroids
from segmentary.operators.init import init_sample
from segmentary.operators.nearest import assign
from segmentary.operators.training import training_pass


def grid_size(k: int | None = None, w: int | None = None, h: int | None = None) -> tuple[int, int]:
    """(W, H); only ``k`` gives a k x k grid. One of w, h alone is an error."""
    if w is None and h is None:
        if k is None:
            raise ValueError("give k, or both w and h")
        W = H = int(k)
    elif w is None or h is None:
        raise ValueError("give both w and h")
    else:
        W, H = int(w), int(h)
    if W <= 0 or H <= 0:
        raise ValueError("grid sizes must be positive")
    return W, H


def grid_coordinates(W: int, H: int, topology: str = "rectangular") -> np.ndarray:
    """(W*H, 2) node coordinates."""
    c = np.arange(W * H)
    x = (c % W).astype(np.float64)
    y = np.floor(c / W).astype(np.float64)
    if topology == "hexagonal":
        y = y - np.where(((W - 1) - x) % 2 == 0, 0.5, 0.0)
    return np.stack([x, y], axis=1)


def grid_columns(cluster_id: Column, W: Column, topology: Column) -> tuple[Column, Column]:
    """Node coordinates as column expressions."""
    x = (cluster_id % W).cast("double")
    y = F.floor(cluster_id / W).cast("double")
    y = F.when(
        topology.eqNullSafe(F.lit("hexagonal")) & (((W - 1) - x) % 2 == 0), y - F.lit(0.5)
    ).otherwise(y)
    return x, y


def squared_grid_distances(coords: np.ndarray) -> np.ndarray:
    dx = coords[:, None, 0] - coords[None, :, 0]
    dy = coords[:, None, 1] - coords[None, :, 1]
    return dx * dx + dy * dy


def influence(g: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian neighborhood; the identity when sigma <= 0."""
    if sigma > 0:
        return np.exp(-g / (2.0 * sigma**2))
    return np.where(g == 0.0, 1.0, 0.0) * np.eye(g.shape[0])


def influence_column(g: Column, sigma: Column, same_node: Column) -> Column:
    return F.when(sigma > 0, F.exp(-g / (F.lit(2.0) * sigma * sigma))).otherwise(
        F.when(same_node, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def apply_step(weights: np.ndarray, counts: np.ndarray, sums: np.ndarray, h: np.ndarray,
               lr: float, n: int) -> np.ndarray:
    """New weights from the per-node summary of one batch of n rows."""
    if n <= 0:
        return weights.copy()
    pull = h.T @ sums                # (k, d): sum_b h_bj S_b
    mass = h.T @ counts.astype(np.float64)  # (k,): sum_b h_bj n_b
    return weights + (lr / n) * (pull - weights * mass[:, None])


@dataclass
class SOMModel:
    centroids: Centroids
    W: int
    H: int
    topology: str
    metric: str
    steps: int
    history: list[Centroids] = field(default_factory=list)
    run_id: str | None = None

    @property
    def coordinates(self) -> np.ndarray:
        return grid_coordinates(self.W, self.H, self.topology)

    def bmu(self, df: DataFrame, id_col: str) -> DataFrame:
        """(id, bmu_id, distance)."""
        return assign(df, id_col, self.centroids, self.metric).withColumnRenamed(CLUSTER_ID, "bmu_id")

    def transform(self, df: DataFrame, id_col: str) -> DataFrame:
        """(id, cluster_id): best-matching node of every row."""
        return assign(df, id_col, self.centroids, self.metric).select(id_col, CLUSTER_ID)


@dataclass(frozen=True)
class SOM:
    k: int | None = None
    w: int | None = 3
    h: int | None = 3
    sigma: float = 1.0
    lr: float = 1.0
    topology: str = "rectangular"
    metric: str = "euclidean"
    lr_func: object = "step"
    sigma_func: object = "step"
    max_iter: int = 5
    batch_size: int | None = None
    seed: int = 42

    def grid(self) -> tuple[int, int]:
        return grid_size(self.k, self.w, self.h)

    def plan_steps(self, n_rows: int) -> float:
        """T: max_iter, scaled by n_rows / batch_size for mini-batches."""
        if self.max_iter is None:
            raise ValueError("max_iter is required for a map")
        if self.batch_size is None:
            return float(self.max_iter)
        return self.max_iter * (n_rows / self.batch_size)

    def fit(self, df: DataFrame, id_col: str, features: Sequence[str],
            initial: Centroids | None = None,
            on_step: Callable[[int, Centroids], None] | None = None) -> SOMModel:
        """Train from ``initial`` weights (warm start) or seeded sample rows."""
        check_metric(self.metric)
        f_lr, f_sigma = resolve(self.lr_func), resolve(self.sigma_func)
        W, H = self.grid()
        k = W * H
        g = squared_grid_distances(grid_coordinates(W, H, self.topology))
        cached = df.select(id_col, *features).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if initial is None:
                current, _ = init_sample(cached, id_col, features, k, self.seed, base=0)
            else:
                if initial.k != k:
                    raise ValueError(f"initial weights have {initial.k} nodes, the grid {k}")
                current = initial
            n_rows = cached.count() if self.batch_size is not None else None
            T = self.plan_steps(n_rows or 0)
            steps = math.ceil(T) if T > 0 else 0
            history = []
            cuts = batch_cuts(cached, id_col, self.seed, steps, self.batch_size) if self.batch_size and steps else []
            for t in range(steps):
                lr_t = self.lr * f_lr(t, T)
                sigma_t = self.sigma * f_sigma(t, T)
                where = None
                if self.batch_size is not None:
                    where = batch_predicate(id_col, self.seed, t, cuts[t])
                stats = training_pass(cached, current, self.metric, where=where)
                n = stats.n_rows
                new_w = apply_step(current.weights, stats.counts, stats.sums, influence(g, sigma_t), lr_t, n)
                current = current.with_weights(new_w)
                history.append(current)
                if on_step is not None:
                    on_step(t + 1, current)
            return SOMModel(current, W, H, self.topology, self.metric, steps, history)
        finally:
            cached.unpersist()

    def params(self) -> dict:
        W, H = self.grid()
        return {
            "model_name": "som",
            "w": W,
            "h": H,
            "maxIter": self.max_iter,
            "sigma": self.sigma,
            "lr": self.lr,
            "topology": self.topology,
            "activation_distance": self.metric,
            "lr_func": schedule_name(self.lr_func),
            "sigma_func": schedule_name(self.sigma_func),
        }


# Half the width of the first key range searched for a batch's last row, in standard deviations of where it lies.
_SPREAD = 6.0


def _key_at(share: float) -> str:
    """The MD5 key below which ``share`` of all keys lie."""
    return f"{min(max(int(share * 2**64), 0), 2**64 - 1):016x}" if share < 1 else "g"


def batch_cuts(df: DataFrame, id_col: str, seed: int, steps: int, batch_size: int) -> list:
    """The exact last row (key, id) of every step's mini-batch; None where every row is in the batch.

    Step t's batch is the ``batch_size`` rows with the smallest MD5 of
    ``seed:t:id``, ties by id. Keys are spread evenly, so the last one lies in
    a narrow range that is known beforehand. One pass counts the rows below
    each step's range and ranks those inside, about the square root of a
    batch. A row takes part only in the steps whose batch it may belong to, so
    the rows made grow with the rows trained on, not with rows times steps.
    Where a range misses its row, it is widened and searched again.
    """
    n = df.count()
    if n <= batch_size:
        return [None] * steps
    share, cuts, spread = batch_size / n, [None] * steps, _SPREAD
    open_steps = list(range(steps))
    while open_steps:
        half = spread * math.sqrt(share * (1 - share) / n) + spread / n
        low, high = _key_at(share - half), _key_at(share + half)
        key = lambda t: seeded_key(seed, t, F.col(id_col))
        asked = F.array(*[F.lit(t) for t in open_steps]) if len(open_steps) < steps else F.sequence(F.lit(0), F.lit(steps - 1))
        keyed = df.select(id_col, F.explode(F.filter(asked, lambda t: key(t) < F.lit(high))).alias("_t")).withColumn("_key", key(F.col("_t")))
        inside = F.when(F.col("_key") >= F.lit(low), F.struct("_key", F.col(id_col).alias("_id")))
        found = keyed.groupBy("_t").agg(F.count_if(F.col("_key") < F.lit(low)).alias("below"), F.array_sort(F.collect_list(inside)).alias("inside"))
        place = F.lit(batch_size) - F.col("below")
        last = F.when(place > 0, F.get("inside", (place - 1).cast("int"))).alias("last")
        for r in found.select("_t", last).where("last is not null").collect():
            cuts[r["_t"]] = (r["last"]["_key"], r["last"]["_id"])
        open_steps = [t for t in open_steps if cuts[t] is None]
        spread *= 8
    return cuts


def batch_predicate(id_col: str, seed: int, t: int, cut) -> Column:
    """Predicate selecting step t's batch given its cut from :func:`batch_cuts`."""
    if cut is None:
        return F.lit(True)
    last_key, last_id = cut
    key = seeded_key(seed, t, F.col(id_col))
    return (key < F.lit(last_key)) | ((key == F.lit(last_key)) & (F.col(id_col) <= F.lit(last_id)))
