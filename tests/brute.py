"""Small NumPy and pure-Python versions of the operators, written from their definitions."""

from __future__ import annotations

import numpy as np


def distances(a: np.ndarray, b: np.ndarray, metric: str) -> np.ndarray:
    out = np.empty((len(a), len(b)))
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            if metric == "euclidean":
                out[i, j] = np.sqrt(((x - y) ** 2).sum())
            elif metric == "manhattan":
                out[i, j] = np.abs(x - y).sum()
            elif metric == "chebyshev":
                out[i, j] = np.abs(x - y).max()
            else:
                nx, ny = np.sqrt((x * x).sum()), np.sqrt((y * y).sum())
                out[i, j] = np.nan if nx == 0 or ny == 0 else 1 - (x * y).sum() / (nx * ny)
    return out


def knn(q_ids, q, t_ids, t, k, metric):
    """{query id: [(rank, train id, distance)]}, ties to the lower train id."""
    d = distances(q, t, metric)
    out = {}
    for i, qid in enumerate(q_ids):
        cand = sorted((d[i, j], t_ids[j]) for j in range(len(t_ids)) if not np.isnan(d[i, j]))
        out[qid] = [(r + 1, tid, dist) for r, (dist, tid) in enumerate(cand[:k])]
    return out


def dbscan(ids, pts, eps, min_samples):
    """{id: (cluster, role)} for one set."""
    n = len(ids)
    d = distances(pts, pts, "euclidean")
    nbrs = [[j for j in range(n) if j != i and d[i, j] < eps] for i in range(n)]
    core = [len(nb) >= min_samples for nb in nbrs]
    comp = list(range(n))

    def find(i):
        while comp[i] != i:
            comp[i] = comp[comp[i]]
            i = comp[i]
        return i
    for i in range(n):
        if core[i]:
            for j in nbrs[i]:
                if core[j]:
                    a, b = find(i), find(j)
                    if a != b:
                        comp[max(a, b)] = min(a, b)
    groups = {}
    for i in range(n):
        if core[i]:
            groups.setdefault(find(i), []).append(ids[i])
    order = sorted(groups.values(), key=min)
    number = {}
    for c, members in enumerate(order, start=1):
        for m in members:
            number[m] = c
    out = {}
    for i in range(n):
        if core[i]:
            out[ids[i]] = (number[ids[i]], "core")
        else:
            adj = [number[ids[j]] for j in nbrs[i] if core[j]]
            out[ids[i]] = (min(adj), "border") if adj else (len(order) + 1, "noise")
    return out


def centroid_linkage(ids, pts, n_clusters):
    """{id: cluster} by merging the two closest means (first pair in list order), list kept by least id."""
    order = np.argsort(ids, kind="stable")
    clusters = [[int(i)] for i in order]
    while len(clusters) > n_clusters:
        means = [pts[c].mean(axis=0) for c in clusters]
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                dist = np.sqrt(((means[i] - means[j]) ** 2).sum())
                if best is None or dist < best[0]:
                    best = (dist, i, j)
        _, i, j = best
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    return {ids[m]: c for c, members in enumerate(clusters) for m in members}


def histogram_edges(x, bins):
    """Per column: the bins-1 inner equal-width edges, or None when it has at most ``bins`` values."""
    out = []
    for j in range(x.shape[1]):
        col = x[:, j]
        if len(np.unique(col)) <= bins:
            out.append(None)
        else:
            lo, hi = col.min(), col.max()
            out.append([lo + i * (hi - lo) / bins for i in range(1, bins)])
    return out


def grow_tree(x, y, features, criterion, max_depth, max_leafs, min_split=2, edges=None):
    """Greedy tree with a pre-order leaf budget. Returns {path: node dict}.

    ``edges`` (from :func:`histogram_edges`) gives fixed candidate thresholds per
    column; a column without edges uses midpoints of its distinct values in the node.
    """
    budget = max(1, max_leafs - 1)
    nodes = {}
    used = [0]

    def impurity(v):
        if criterion == "variance":
            return v.var() if len(v) else 0.0
        p = v.mean()
        if criterion == "gini":
            return 1 - p * p - (1 - p) ** 2
        return sum(-q * np.log2(q) for q in (p, 1 - p) if q > 0)

    def best_split(rows):
        best = None
        parent = impurity(y[rows])
        for fi, f in enumerate(features):
            vals = np.unique(x[rows, fi])
            if edges is not None and edges[fi] is not None:
                thresholds = list(edges[fi])
            else:
                thresholds = [vals[0]] if len(vals) == 1 else list((vals[:-1] + vals[1:]) / 2)
            for t in thresholds:
                left = rows[x[rows, fi] <= t]
                right = rows[x[rows, fi] > t]
                if len(left) == 0 or len(right) == 0:
                    gain = 0.0
                elif criterion == "variance":
                    nl, nr, n = len(left), len(right), len(rows)
                    apart = abs(y[left].mean() - y[right].mean())
                    gain = nl * nr / n / n * apart ** 2 if apart > 1e-12 * abs(y[rows].mean()) else 0.0
                else:
                    gain = parent - len(left) / len(rows) * impurity(y[left]) - len(right) / len(rows) * impurity(y[right])
                gain = max(gain, 0.0)
                if best is None or gain > best[0] + abs(best[0]) * 1e-10:
                    best = (gain, fi, t, left, right)
        return best

    def build(path, rows, depth):
        v = y[rows]
        leaf = {"path": path, "depth": depth, "is_leaf": True, "value": float(v.mean()), "n": len(rows)}
        stop = len(rows) <= 1 or len(rows) < min_split or depth >= max_depth
        if criterion != "variance" and (v.min() == v.max()):
            stop = True
        if stop or used[0] >= budget:
            nodes[path] = leaf
            return
        b = best_split(rows)
        if b is None or len(b[3]) == 0 or len(b[4]) == 0:
            nodes[path] = leaf
            return
        used[0] += 1
        nodes[path] = {"path": path, "depth": depth, "is_leaf": False, "feature": features[b[1]],
                       "threshold": float(b[2]), "n": len(rows)}
        build(path + "L", b[3], depth + 1)
        build(path + "R", b[4], depth + 1)
    build("", np.arange(len(y)), 0)
    return nodes
