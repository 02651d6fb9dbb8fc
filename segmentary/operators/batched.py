"""One pass over the data for many models at once.

A hyperparameter search trains dozens of small maps on the same rows. Giving
each map its own pass would scan the table once per trial and step; here
every live model advances in the same scan. Each task turns its Arrow
batches into a NumPy matrix, finds every row's nearest centroid under every
model, and accumulates per (model, centroid) counts and feature sums -- a
map-side combiner. Only those partial sums (sum of k over models, per task)
cross the shuffle, and a grouped sum brings the totals to the driver.

A single Spark expression covering every model would hold tens of thousands
of terms and fall out of generated code, which is why this pass uses
``mapInArrow``. The arithmetic mirrors :mod:`segmentary.functions.distances`
operation for operation (sums folded in feature order, ties to the lower
id), so both kernels pick the same centroid for every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentary.functions.distances import COSINE_EPSILON, check_metric
from segmentary.operators.centroids import Centroids
from segmentary.operators.training import PassStats


# Rows measured at once, so that their distances to a few dozen centroids stay in the processor's cache.
ROWS_AT_ONCE = 2048
# The columns of a table of packed blocks, and the one that lists the ids of a block's rows where they are kept.
BLOCK_COLUMNS = ["_block_rows", "_block"]
BLOCK_IDS = "_block_ids"


def nearest_np(dist: np.ndarray) -> np.ndarray:
    """Position of each row's nearest centroid; NaN (unknown) distances lose."""
    return np.argmin(np.where(np.isnan(dist), np.inf, dist), axis=1)


def distances_np(x: np.ndarray, w: np.ndarray, metric: str) -> np.ndarray:
    """(n, k) distances, with the same operation order as the SQL kernel.

    A NaN centroid coordinate gives a NaN distance, except under Chebyshev,
    where it is skipped like SQL ``greatest`` skips nulls."""
    dist = np.empty((w.shape[0], x.shape[0]))
    for start in range(0, x.shape[0], ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        dist[:, part] = _distances(x[part].T, w.T[:, :, None], metric)
    return dist.T


def _distances(x: np.ndarray, w: np.ndarray, metric: str) -> np.ndarray:
    """(k, n) distances of features by row, (d, n), and by centroid, (d, k, 1)."""
    if metric == "cosine":
        dot, nx, nw = x[0] * w[0], x[0] * x[0], w[0] * w[0]
        for f in range(1, len(x)):
            dot += x[f] * w[f]
            nx += x[f] * x[f]
            nw = nw + w[f] * w[f]
        return 1.0 - dot / (np.sqrt(nx) * np.sqrt(nw) + COSINE_EPSILON)
    squared = metric in ("sqeuclidean", "euclidean")
    add = np.fmax if metric == "chebyshev" else np.add
    acc, t = None, np.empty((w.shape[1], x.shape[1]))
    for f in range(len(x)):
        np.subtract(x[f], w[f], out=t)
        np.multiply(t, t, out=t) if squared else np.abs(t, out=t)
        acc = t.copy() if acc is None else add(acc, t, out=acc)
    return np.sqrt(acc) if metric == "euclidean" else acc


def winners(x: np.ndarray, w: np.ndarray, metric: str) -> np.ndarray:
    """Position of each row's nearest centroid, as :func:`nearest_np` finds it from :func:`distances_np`.

    Where one matrix product gives the distances up to rounding, only rows
    whose two nearest centroids are closer than that are measured in full.
    Features that are only 0 or 1 need no measuring one by one under the
    Manhattan and Chebyshev distances either.
    """
    if len(w) < 2 or not len(x):
        return nearest_np(distances_np(x, w, metric))
    error = 8.0 * (x.shape[1] + 8) * np.finfo(np.float64).eps
    if metric in ("manhattan", "chebyshev"):
        # Rows of the transposed matrix lie together in memory.
        by_feature = x.T
        flags = (by_feature * by_feature == by_feature).all(axis=1)
        if flags.sum() < 8:
            return nearest_np(distances_np(x, w, metric))
        others, marks = by_feature[~flags], by_feature[flags]
        rest = distances_np(others.T, w[:, ~flags], metric).T if len(others) else np.zeros((len(w), len(x)))
        if metric == "chebyshev":
            return nearest_np(np.fmax(rest, _greatest_of_flags(marks, w[:, flags])).T)
        at_zero, at_one = np.abs(w[:, flags]), np.abs(1.0 - w[:, flags])
        near = (at_one - at_zero) @ marks
        near += rest
        near += at_zero.sum(axis=1)[:, None]
        error = error * (np.abs(others).sum(axis=0) + len(marks) + 3.0 * np.abs(w).sum(axis=1).max())
    else:
        xx, ww = np.einsum("ij,ij->i", x, x), np.einsum("ij,ij->i", w, w)
        near = w @ x.T
        if metric == "cosine":
            near /= -(np.sqrt(ww)[:, None] * np.sqrt(xx) + COSINE_EPSILON)
        else:
            near *= -2.0
            near += ww[:, None]
            error = error * (xx + ww.max())
    won = near.argmin(axis=0)
    rows = np.arange(len(x))
    least = near[won, rows]
    near[won, rows] = np.inf
    unclear = np.flatnonzero(~(near.min(axis=0) - least > error))
    if len(unclear):
        won[unclear] = nearest_np(distances_np(x[unclear], w, metric))
    return won


def _greatest_of_flags(marks: np.ndarray, w: np.ndarray) -> np.ndarray:
    """(k, n) greatest difference in features that are 0 or 1, given by feature and row; eight are looked up at once."""
    octets = np.packbits(marks.astype(bool), axis=0)
    # Missing features and coordinates are NaN, which fmax skips.
    padded = np.full((len(w), 8 * len(octets)), np.nan)
    padded[:, :w.shape[1]] = w
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    found = None
    for i, octet in enumerate(octets):
        part = padded[:, None, 8 * i:8 * i + 8]
        here = np.take(np.fmax.reduce(np.abs(bits - part), axis=2), octet, axis=1)
        found = here if found is None else np.fmax(found, here, out=found)
    return found


def distances_to(x: np.ndarray, w: np.ndarray, won: np.ndarray, metric: str) -> np.ndarray:
    """Each row's distance to its own centroid ``won``, as :func:`distances_np` gives it."""
    dist = np.empty(len(x))
    for start in range(0, len(x), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        dist[part] = _distances(x[part].T, w[won[part]].T[:, None, :], metric)[0]
    return dist


def two_nearest(dist: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the second least distance of each row; unknown ones are infinite."""
    known = np.where(np.isnan(dist), np.inf, dist)
    rows, first = np.arange(len(known)), known.argmin(axis=1)
    least = known[rows, first]
    known[rows, first] = np.inf
    return least, known.min(axis=1)


def _matrix(batch, d: int, first: int = 0) -> np.ndarray:
    """(n, d) matrix of ``d`` columns of an Arrow batch, laid out by column."""
    return np.array([batch.column(first + i).to_numpy(zero_copy_only=False) for i in range(d)], dtype=np.float64).reshape(d, -1).T


def feature_blocks(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """The feature rows packed for many passes: one compressed matrix for each Arrow batch.

    Every pass over single rows converts each value again; a block is read as it is.
    Rows that are packed already stay so.
    """
    import pyarrow as pa

    if BLOCK_IDS in df.columns:
        return df.select(*BLOCK_COLUMNS)
    d = len(features)

    def kernel(batches):
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays(packed_block(_matrix(b, d).T), names=BLOCK_COLUMNS)

    return df.select(*feature_inputs(df, features)).mapInArrow(kernel, f"{BLOCK_COLUMNS[0]} int, {BLOCK_COLUMNS[1]} binary")


def packed_block(values: np.ndarray) -> list:
    """The Arrow columns of one block, from its values by feature and row."""
    import pyarrow as pa

    return [pa.array([values.shape[1]], pa.int32()), pa.array([pa.compress(values.tobytes(), codec="lz4", asbytes=True)], pa.binary())]


def _unpacked(batches, d: int):
    """The matrices of packed blocks."""
    import pyarrow as pa

    for b in batches:
        for n, block in zip(b.column(0).to_pylist(), b.column(1)):
            yield np.frombuffer(pa.decompress(block.as_buffer(), n * d * 8, codec="lz4")).reshape(d, n).T


def _with_ids(batches, d: int, packed: bool):
    """(ids, matrix) of Arrow batches of an id and features, or of packed blocks with ids."""
    for b in batches:
        if packed:
            yield from zip((ids.values for ids in b.column(2)), _unpacked([b], d))
        else:
            yield b.column(0), _matrix(b, d, 1)


def feature_inputs(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """The feature columns as doubles, under their own names.

    Renaming the features (``f AS _f0``) would let the optimizer's
    constraint inference substitute every combination of the renames into
    any constraint over all features (such as the validity filter), which
    grows as 2^d; casts are added only where a column is not double already.
    """
    types = dict(df.dtypes)
    return [F.col(f) if types.get(f) == "double" else F.col(f).cast("double").alias(f) for f in features]


@dataclass(frozen=True)
class ModelSlot:
    key: int
    centroids: Centroids
    metric: str
    where: Column | None = None  # rows this model sees; None means all
    previous: Centroids | None = None  # count rows whose winner differs under these


def _pass_schema(d: int) -> T.StructType:
    return T.StructType(
        [T.StructField("_m", T.IntegerType()), T.StructField("_c", T.IntegerType()),
         T.StructField("_n", T.LongType()), T.StructField("_chg", T.LongType())]
        + [T.StructField(f"_s{i}", T.DoubleType()) for i in range(d)]
    )


def multi_model_pass(df: DataFrame, features: Sequence[str], slots: Sequence[ModelSlot]) -> dict[int, PassStats]:
    """Counts and feature sums per (model, winning centroid) in one scan of feature rows, or of their :func:`feature_blocks`."""
    import pyarrow as pa

    feats = list(features)
    d = len(feats)
    for s in slots:
        check_metric(s.metric)
        if list(s.centroids.features) != feats:
            raise ValueError("every model must use the same features")
    packed = df.columns == BLOCK_COLUMNS
    if packed and any(s.where is not None for s in slots):
        raise ValueError("a model that sees some rows only needs them unpacked")
    if len(slots) == 1 and slots[0].where is not None:
        # A lone model's mini-batch is picked before any row leaves the JVM.
        df, slots = df.where(slots[0].where), [replace(slots[0], where=None)]
    # A mask is a column after the features, for the models that have one.
    masked = [m for m, s in enumerate(slots) if s.where is not None]
    masks = {m: d + i for i, m in enumerate(masked)}
    src = df if packed else df.select(*feature_inputs(df, feats), *[slots[m].where.alias(f"_w{m}") for m in masked])
    models = [(s.key, np.asarray(s.centroids.weights), np.asarray(s.centroids.ids, dtype=np.int32), s.metric)
              for s in slots]
    previous = [None if s.previous is None else
                (np.asarray(s.previous.weights), np.asarray(s.previous.ids, dtype=np.int32)) for s in slots]

    def kernel(batches):
        acc_n = [np.zeros(len(ids), dtype=np.int64) for _, _, ids, _ in models]
        acc_c = [np.zeros(len(ids), dtype=np.int64) for _, _, ids, _ in models]
        acc_s = [np.zeros((len(ids), d)) for _, _, ids, _ in models]
        for b, x in ((None, x) for x in _unpacked(batches, d)) if packed else ((b, _matrix(b, d)) for b in batches):
            for m, (_, w, ids, metric) in enumerate(models):
                xm = x[b.column(masks[m]).to_numpy(zero_copy_only=False).astype(bool)] if m in masks else x
                if xm.shape[0] == 0:
                    continue
                win = winners(xm, w, metric)
                acc_n[m] += np.bincount(win, minlength=len(ids))
                if previous[m] is not None:
                    pw, pids = previous[m]
                    was = pids[winners(xm, pw, metric)]
                    acc_c[m] += np.bincount(win, weights=(was != ids[win]), minlength=len(ids)).astype(np.int64)
                onehot = np.zeros((xm.shape[0], len(ids)))
                onehot[np.arange(xm.shape[0]), win] = 1.0
                acc_s[m] += onehot.T @ xm
        cols = {"_m": [], "_c": [], "_n": [], "_chg": []}
        sums = [[] for _ in range(d)]
        for m, (key, _, ids, _) in enumerate(models):
            for j, cid in enumerate(ids):
                if acc_n[m][j] == 0:
                    continue
                cols["_m"].append(key)
                cols["_c"].append(int(cid))
                cols["_n"].append(int(acc_n[m][j]))
                cols["_chg"].append(int(acc_c[m][j]))
                for i in range(d):
                    sums[i].append(float(acc_s[m][j, i]))
        arrays = [pa.array(cols["_m"], pa.int32()), pa.array(cols["_c"], pa.int32()),
                  pa.array(cols["_n"], pa.int64()), pa.array(cols["_chg"], pa.int64())]
        arrays += [pa.array(s, pa.float64()) for s in sums]
        yield pa.RecordBatch.from_arrays(arrays, names=["_m", "_c", "_n", "_chg"] + [f"_s{i}" for i in range(d)])

    partial = src.mapInArrow(kernel, _pass_schema(d))
    rows = partial.groupBy("_m", "_c").agg(
        F.sum("_n").alias("_n"), F.sum("_chg").alias("_chg"), *[F.sum(f"_s{i}").alias(f"_s{i}") for i in range(d)]
    ).collect()
    out = {}
    for s in slots:
        out[s.key] = (np.zeros(s.centroids.k, dtype=np.int64), np.zeros((s.centroids.k, d)), [0])
    index = {s.key: {c: j for j, c in enumerate(s.centroids.ids)} for s in slots}
    for r in rows:
        n, sm, chg = out[r["_m"]]
        j = index[r["_m"]][r["_c"]]
        n[j] = r["_n"]
        chg[0] += int(r["_chg"])
        sm[j] = [r[f"_s{i}"] for i in range(d)]
    return {s.key: PassStats(s.centroids.ids, out[s.key][0], out[s.key][1],
                             out[s.key][2][0] if s.previous is not None else None) for s in slots}


def means_by_id(blocks: DataFrame, d: int) -> tuple[tuple[int, ...], np.ndarray]:
    """The few different ids of packed blocks, and the mean of the d features of the rows of each."""
    import pyarrow as pa

    def kernel(batches):
        sums, counts = {}, {}
        for keys, x in _with_ids(batches, d, True):
            found, at = np.unique(keys.to_numpy(zero_copy_only=False), return_inverse=True)
            for i, key in enumerate(found.tolist()):
                rows = x[at == i]
                sums[key] = sums.get(key, 0.0) + rows.sum(axis=0)
                counts[key] = counts.get(key, 0) + len(rows)
        places = np.tile(np.arange(d, dtype=np.int32), len(sums))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(list(sums), dtype=np.int32), d)), pa.array(places), pa.array(np.concatenate([*sums.values(), np.zeros(0)])),
             pa.array(np.repeat(np.array(list(counts.values()), dtype=np.int64), d))], names=["_c", "_place", "_s", "_n"])

    partial = blocks.select(*BLOCK_COLUMNS, BLOCK_IDS).mapInArrow(kernel, "_c int, _place int, _s double, _n long")
    rows = partial.groupBy("_c", "_place").agg((F.sum("_s") / F.sum("_n")).alias("mean")).collect()
    ids = tuple(sorted({r["_c"] for r in rows}))
    means = np.zeros((len(ids), d))
    for r in rows:
        means[ids.index(r["_c"]), r["_place"]] = r["mean"]
    return ids, means


def multi_model_silhouette(df: DataFrame, features: Sequence[str], slots: Sequence[ModelSlot]) -> dict[int, tuple[float | None, int]]:
    """(score, n_rows) of the simplified silhouette of every model, one scan."""
    return {key: found[:2] for key, found in multi_model_quality(df, features, slots).items()}


def multi_model_quality(df: DataFrame, features: Sequence[str], slots: Sequence[ModelSlot]) -> dict[int, tuple[float | None, int, float]]:
    """(silhouette, n_rows, sum of squared distances to the nearest centroid) of every model, one scan."""
    import pyarrow as pa

    feats = list(features)
    d = len(feats)
    packed = df.columns == BLOCK_COLUMNS
    src = df if packed else df.select(*feature_inputs(df, feats))
    models = [(s.key, np.asarray(s.centroids.weights), s.metric) for s in slots]

    def kernel(batches):
        tot, squares = np.zeros(len(models)), np.zeros(len(models))
        cnt = 0
        for x in _unpacked(batches, d) if packed else (_matrix(b, d) for b in batches if b.num_rows):
            cnt += x.shape[0]
            for m, (_, w, metric) in enumerate(models):
                dist = distances_np(x, w, metric)
                squares[m] += np.square(np.nanmin(dist, axis=1)).sum()
                if w.shape[0] < 2:
                    continue
                a, bb = two_nearest(dist)
                top = np.maximum(a, bb)
                s = np.where(top == 0, 0.0, (bb - a) / np.where(top == 0, 1.0, top))
                tot[m] += s.sum()
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _, _ in models], pa.int32()), pa.array(list(tot), pa.float64()),
             pa.array([cnt] * len(models), pa.int64()), pa.array(list(squares), pa.float64())],
            names=["_m", "_t", "_n", "_q"],
        )

    schema = T.StructType([T.StructField("_m", T.IntegerType()), T.StructField("_t", T.DoubleType()),
                           T.StructField("_n", T.LongType()), T.StructField("_q", T.DoubleType())])
    rows = src.mapInArrow(kernel, schema).groupBy("_m").agg(*[F.sum(c).alias(c) for c in ("_t", "_n", "_q")]).collect()
    res = {}
    for r in rows:
        slot = next(s for s in slots if s.key == r["_m"])
        n = int(r["_n"] or 0)
        res[r["_m"]] = (None if slot.centroids.k < 2 or n == 0 else r["_t"] / n, n, r["_q"])
    return res


def multi_model_labels(df: DataFrame, id_col: str, slots: Sequence[ModelSlot]) -> DataFrame:
    """(id, label_0, label_1, ...): each row's nearest centroid under every model, one scan."""
    import pyarrow as pa

    features = list(slots[0].centroids.features)
    models = [(np.asarray(s.centroids.weights), np.asarray(s.centroids.ids, dtype=np.int32), s.metric) for s in slots]
    names = [id_col, *[f"label_{i}" for i in range(len(slots))]]

    def kernel(batches):
        for b in batches:
            if b.num_rows:
                x = _matrix(b, len(features), 1)
                labels = [pa.array(ids[winners(x, w, metric)], pa.int32()) for w, ids, metric in models]
                yield pa.RecordBatch.from_arrays([b.column(0), *labels], names=names)

    schema = T.StructType([df.schema[id_col]] + [T.StructField(n, T.IntegerType()) for n in names[1:]])
    return df.select(F.col(id_col), *feature_inputs(df, features)).mapInArrow(kernel, schema)


def _ship_kernel_by_value() -> None:
    """Serialize this module's kernels by value, so Python workers need no
    copy of the package on their path."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_kernel_by_value()


def assign_np(df: DataFrame, id_col: str, centroids: Centroids, metric: str) -> DataFrame:
    """(id, cluster_id, distance) per row of features, or of packed blocks with ids, computed by the NumPy kernel.

    Its code does not grow with k * d, as one SQL expression's would.
    """
    import pyarrow as pa

    check_metric(metric)
    feats = list(centroids.features)
    d = len(feats)
    w = np.asarray(centroids.weights)
    ids = np.asarray(centroids.ids, dtype=np.int32)
    packed = BLOCK_IDS in df.columns
    src = df.select(*BLOCK_COLUMNS, BLOCK_IDS) if packed else df.select(F.col(id_col), *feature_inputs(df, feats))
    id_type = df.schema[BLOCK_IDS].dataType.elementType if packed else df.schema[id_col].dataType

    def kernel(batches):
        for keys, x in _with_ids(batches, d, packed):
            if len(x):
                pos = winners(x, w, metric)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(ids[pos], pa.int32()), pa.array(distances_to(x, w, pos, metric), pa.float64(), from_pandas=True)],
                    names=[id_col, "cluster_id", "distance"],
                )

    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("cluster_id", T.IntegerType()),
                           T.StructField("distance", T.DoubleType())])
    return src.mapInArrow(kernel, schema)


def nearest_two_np(df: DataFrame, id_col: str, centroids: Centroids, metric: str) -> DataFrame:
    """(id, first_id, a, second_id, b) per row, computed by the NumPy kernel."""
    import pyarrow as pa

    check_metric(metric)
    feats = list(centroids.features)
    d = len(feats)
    w = np.asarray(centroids.weights)
    ids = np.asarray(centroids.ids, dtype=np.int32)
    src = df.select(F.col(id_col), *feature_inputs(df, feats))
    id_type = df.schema[id_col].dataType

    def kernel(batches):
        for b in batches:
            n = b.num_rows
            x = _matrix(b, d, 1)
            dist = distances_np(x, w, metric) if n else np.zeros((0, len(ids)))
            key = np.where(np.isnan(dist), np.inf, dist)
            order = np.argsort(key, axis=1, kind="stable")
            rows = np.arange(n)
            first = order[:, 0] if n else np.zeros(0, dtype=np.int64)
            a = dist[rows, first] if n else np.zeros(0)
            cols = [b.column(0), pa.array(ids[first], pa.int32()), pa.array(a, pa.float64(), from_pandas=True)]
            if len(ids) > 1 and n:
                second = order[:, 1]
                cols += [pa.array(ids[second], pa.int32()), pa.array(dist[rows, second], pa.float64(), from_pandas=True)]
            else:
                cols += [pa.nulls(n, pa.int32()), pa.nulls(n, pa.float64())]
            yield pa.RecordBatch.from_arrays(cols, names=[id_col, "first_id", "a", "second_id", "b"])

    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("first_id", T.IntegerType()),
                           T.StructField("a", T.DoubleType()), T.StructField("second_id", T.IntegerType()),
                           T.StructField("b", T.DoubleType())])
    return src.mapInArrow(kernel, schema)


def cluster_distances(df: DataFrame, centroids: Centroids, metric: str) -> DataFrame:
    """(cluster_id, other_id, n, total): for the n rows of each cluster, the sum of their distances to every centroid.

    Each task sends at most k * k sums; a centroid without distances has none.
    """
    import pyarrow as pa

    w, ids = np.asarray(centroids.weights), np.asarray(centroids.ids, dtype=np.int32)
    k, d = w.shape

    def kernel(batches):
        counts, totals = np.zeros(k, dtype=np.int64), np.zeros((k, k))
        for b in batches:
            if b.num_rows:
                x = _matrix(b, d)
                dist = distances_np(x, w, metric)
                won = nearest_np(dist)
                counts += np.bincount(won, minlength=k)
                np.add.at(totals, won, dist)
        at, other = np.nonzero((counts[:, None] > 0) & ~np.isnan(totals))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[at]), pa.array(ids[other]), pa.array(counts[at]), pa.array(totals[at, other])], names=["cluster_id", "other_id", "n", "total"])

    sums = df.select(*feature_inputs(df, list(centroids.features))).mapInArrow(kernel, "cluster_id int, other_id int, n long, total double")
    return sums.groupBy("cluster_id", "other_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
