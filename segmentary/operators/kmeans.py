"""Lloyd's k-means on Spark.

Assignment is by squared Euclidean distance with ties to the lower cluster
id. Each iteration is one distributed pass (:func:`training_pass`) that
assigns every row under the new centroids and sums the members per
centroid. Rows whose centroid changed are counted only when every cluster
kept its size, since a changed size shows a changed row. The fit stops when an update changes no assignment or
after ``max_iter`` updates (``None`` means no cap); at least one update
runs unless ``max_iter == 0``. A centroid that wins no rows keeps its
previous position. Each fit starts from scratch: nothing of an earlier fit
is reused.

Only the k-row summary reaches the driver, so the loop's driver work does
not grow with the data. The features are packed once and kept for the
duration of the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from segmentary.operators.batched import ModelSlot, feature_blocks, multi_model_pass
from segmentary.operators.centroids import CLUSTER_ID, Centroids
from segmentary.operators.init import init_sample
from segmentary.operators.nearest import assign
from segmentary.operators.training import PassStats, training_pass

ASSIGN_METRIC = "sqeuclidean"


def update_centroids(centroids: Centroids, stats: PassStats) -> Centroids:
    """Members' mean for centroids with members; the old value otherwise."""
    w = centroids.weights.copy()
    has = stats.counts > 0
    w[has] = stats.sums[has] / stats.counts[has, None]
    return centroids.with_weights(w)


@dataclass
class KMeansModel:
    centroids: Centroids
    iterations: int
    converged: bool
    history: list[Centroids] = field(default_factory=list)
    run_id: str | None = None

    @property
    def features(self) -> list[str]:
        return list(self.centroids.features)

    def transform(self, df: DataFrame, id_col: str) -> DataFrame:
        """(id, cluster_id): nearest final centroid of every row."""
        return assign(df, id_col, self.centroids, ASSIGN_METRIC).select(id_col, CLUSTER_ID)


@dataclass(frozen=True)
class KMeans:
    k: int = 4
    seed: int = 42
    max_iter: int | None = None

    def fit(self, df: DataFrame, id_col: str, features: Sequence[str],
            initial: Centroids | None = None,
            on_update: Callable[[int, Centroids], None] | None = None) -> KMeansModel:
        """Fit from ``initial`` centroids, or from k seeded sample rows."""
        if self.max_iter is not None and self.max_iter < 0:
            raise ValueError("max_iter must be >= 0 or None")
        current = init_sample(df, id_col, features, self.k, self.seed, base=1)[0] if initial is None else initial
        cached = feature_blocks(df, features).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stats = training_pass(cached, current, ASSIGN_METRIC)
            iterations, converged, history = 0, False, []
            while self.max_iter is None or iterations < self.max_iter:
                new = update_centroids(current, stats)
                iterations += 1
                history.append(new)
                if on_update is not None:
                    on_update(iterations, new)
                sizes = stats.counts
                stats = training_pass(cached, new, ASSIGN_METRIC)
                settled = (stats.counts == sizes).all() and training_pass(cached, new, ASSIGN_METRIC, previous=current).changed == 0
                current = new
                if settled:
                    converged = True
                    break
            return KMeansModel(current, iterations, converged, history)
        finally:
            cached.unpersist()



def fit_each(df: DataFrame, id_col: str, features: Sequence[str], ks: Sequence[int], seed: int = 42) -> dict[int, KMeansModel]:
    """One k-means fit for every k, all advancing in the same passes over ``df``; each stops by itself.

    A model is the one that :class:`KMeans` finds for its k alone.
    """
    features = list(features)
    if not ks:
        return {}
    # The seeded sample of a smaller k is the start of that of a larger one.
    first, _ = init_sample(df, id_col, features, max(ks), seed, base=1)
    live = {k: Centroids(first.features, first.ids[:k], first.weights[:k]) for k in ks}
    slots = lambda models, before=None: [ModelSlot(k, c, ASSIGN_METRIC, previous=before and before[k]) for k, c in models.items()]
    blocks = feature_blocks(df, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_live(blocks, features, live, slots)
    finally:
        blocks.unpersist()


def _fit_live(blocks: DataFrame, features: list[str], live: dict[int, Centroids], slots: Callable) -> dict[int, KMeansModel]:
    stats, updates, done = multi_model_pass(blocks, features, slots(live)), 0, {}
    while live:
        moved = {k: update_centroids(c, stats[k]) for k, c in live.items()}
        updates += 1
        now = multi_model_pass(blocks, features, slots(moved))
        # Only where every cluster kept its size may no row have changed.
        still = {k: c for k, c in moved.items() if (now[k].counts == stats[k].counts).all()}
        if still:
            changes = multi_model_pass(blocks, features, slots(still, live))
            done |= {k: KMeansModel(c, updates, True) for k, c in still.items() if changes[k].changed == 0}
        live, stats = {k: c for k, c in moved.items() if k not in done}, now
    return done
