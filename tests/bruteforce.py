"""Brute-force NumPy versions of the clustering rules, used only as test oracles.

They follow the rules literally on small inputs: a full distance matrix, a
plain greedy loop and a plain radius-doubling loop.
"""

from __future__ import annotations

import math

import numpy as np


def sq_dists_to(points: np.ndarray, c: np.ndarray) -> np.ndarray:
    acc = np.zeros(len(points))
    for i in range(points.shape[1]):
        d = points[:, i] - c[i]
        acc = acc + d * d
    return acc


def dist_matrix(points: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(sq_dists_to(points, p)) for p in points])


def farthest_first(points: np.ndarray, k: int) -> list[int]:
    """Indices of the picks; the first is index 0, ties to the lower index."""
    chosen = [0]
    d2 = sq_dists_to(points, points[0])
    while len(chosen) < k:
        nxt = int(np.argmax(d2))
        if d2[nxt] == 0:
            break
        chosen.append(nxt)
        d2 = np.minimum(d2, sq_dists_to(points, points[nxt]))
    return chosen


def nearest(points: np.ndarray, centers: np.ndarray, squared: bool = False):
    ds = np.stack([sq_dists_to(points, c) for c in centers], axis=1)
    if not squared:
        ds = np.sqrt(ds)
    idx = np.argmin(ds, axis=1)
    return idx, ds[np.arange(len(points)), idx]


def greedy_cover(points, weights, k, r, alpha, dm=None):
    dm = dist_matrix(points) if dm is None else dm
    r1, r2 = (1 + 2 * alpha) * r, (3 + 4 * alpha) * r
    covered = np.zeros(len(points), dtype=bool)
    weights = np.asarray(weights, dtype=float)
    centers = []
    while len(centers) < k and weights[~covered].sum() > 0:
        ball = ((dm <= r1) & ~covered[None, :]) @ weights
        best = int(np.argmax(ball))
        centers.append(best)
        covered |= dm[best] <= r2
    return centers, float(weights[~covered].sum())


def initial_radius(points, k, z, dm=None):
    m = min(k + z + 1, len(points))
    if m < 2:
        return 0.0
    sub = dist_matrix(points[:m]) if dm is None else dm[:m, :m]
    iu = np.triu_indices(m, 1)
    return float(sub[iu].min()) / 2


def radius_search(points, weights, k, z, alpha):
    """Returns (centers, trace) with trace rows (radius, centers, uncovered)."""
    dm = dist_matrix(points)
    r = initial_radius(points, k, z, dm)
    trace = []
    while True:
        centers, left = greedy_cover(points, weights, k, r, alpha, dm)
        trace.append((r, len(centers), left))
        if left <= z:
            return centers, trace
        if r == 0:
            _, first = np.unique(points, axis=0, return_index=True)
            distinct = np.sort(first)[: k + z + 1]
            sub = points[distinct]
            r = initial_radius(sub, len(sub), 0) if len(sub) > 1 else 0.0
        else:
            r = 2 * r


def objective(points, centers, z):
    _, d = nearest(points, centers)
    d = np.sort(d)[::-1]
    return float(d[z]) if z < len(d) else 0.0


def coreset(points, ids, buckets, m):
    """(bucket, rank, id, weight) rows of the per-bucket farthest-first coreset."""
    out = []
    for b in range(buckets):
        sel = np.where(ids % buckets == b)[0]
        if len(sel) == 0:
            continue
        order = sel[np.argsort(ids[sel], kind="stable")]
        pts = points[order]
        picks = farthest_first(pts, m)
        idx, _ = nearest(pts, pts[picks], squared=True)
        w = np.bincount(idx, minlength=len(picks))
        for rank, p in enumerate(picks):
            out.append((b, rank, int(ids[order[p]]), int(w[rank])))
    return out


def isclose(a, b, tol=1e-9):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
