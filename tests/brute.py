"""Row-by-row NumPy and pandas models of the library's rules, for testing."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd


def dist_matrix(x: np.ndarray, w: np.ndarray, metric: str) -> np.ndarray:
    out = np.zeros((x.shape[0], w.shape[0]))
    for i in range(x.shape[0]):
        for j in range(w.shape[0]):
            a, b = x[i], w[j]
            if metric == "sqeuclidean":
                out[i, j] = sum((a[f] - b[f]) * (a[f] - b[f]) for f in range(len(a)))
            elif metric == "euclidean":
                out[i, j] = math.sqrt(sum((a[f] - b[f]) * (a[f] - b[f]) for f in range(len(a))))
            elif metric == "manhattan":
                out[i, j] = sum(abs(a[f] - b[f]) for f in range(len(a)))
            elif metric == "chebyshev":
                out[i, j] = max(abs(a[f] - b[f]) for f in range(len(a)))
            else:
                dot = sum(a[f] * b[f] for f in range(len(a)))
                na = math.sqrt(sum(v * v for v in a))
                nb = math.sqrt(sum(v * v for v in b))
                out[i, j] = 1.0 - dot / (na * nb + 1e-8)
    return out


def seeded_order(ids, seed, *middle) -> list:
    key = lambda i: (hashlib.md5(":".join([str(seed), *map(str, middle), str(i)]).encode()).hexdigest(), i)
    return sorted(ids, key=key)


def kmeans(x: np.ndarray, start: np.ndarray, max_iter=None):
    def labels(c):
        return np.argmin(dist_matrix(x, c, "sqeuclidean"), axis=1)

    c = start.copy()
    lab = labels(c)
    it, conv, history = 0, False, []
    while max_iter is None or it < max_iter:
        new = c.copy()
        for j in range(c.shape[0]):
            m = lab == j
            if m.any():
                new[j] = x[m].mean(axis=0)
        it += 1
        history.append(new.copy())
        new_lab = labels(new)
        c = new
        if np.array_equal(new_lab, lab):
            conv = True
            break
        lab = new_lab
    return c, it, conv, history


def som(x: np.ndarray, start: np.ndarray, coords: np.ndarray, sigma0, lr0, f_lr, f_sigma, T, metric, batches=None):
    """Row-by-row map: w_j += lr * mean_i h(b_i, j) (x_i - w_j)."""
    w = start.copy()
    g = ((coords[:, None, :] - coords[None, :, :]) ** 2).sum(axis=2)
    steps = math.ceil(T)
    for t in range(steps):
        lr = lr0 * f_lr(t, T)
        sigma = sigma0 * f_sigma(t, T)
        h = np.exp(-g / (2 * sigma * sigma)) if sigma > 0 else np.eye(len(w))
        xb = x if batches is None else x[batches[t]]
        b = np.argmin(dist_matrix(xb, w, metric), axis=1)
        delta = np.zeros_like(w)
        for i in range(xb.shape[0]):
            delta += h[b[i]][:, None] * (xb[i][None, :] - w)
        w = w + lr * delta / xb.shape[0]
    return w


def snapshot(raw: pd.DataFrame) -> pd.DataFrame:
    d = raw.drop_duplicates()
    mx = d.groupby("universal_id")["updated_at"].transform("max")
    latest = d[d["updated_at"] == mx]
    n = latest.groupby("universal_id")["universal_id"].transform("size")
    return latest[n == 1]
