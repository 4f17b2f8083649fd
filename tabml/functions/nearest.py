"""The nearest rows of one NumPy block for every row of another, exactly and without measuring all distances.

Lower bounds of all distances are cheap: a matrix product in single precision for Euclidean and cosine distance, sums
or maxima of small integers otherwise.  They are worked out in tiles that stay in the processor's cache, and only the
least bound of each run of points is kept.  The runs with the least bounds give a distance within which every query finds
enough neighbours.  Only runs whose least bound is within it are measured in double precision, and those distances decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tabml.functions.distance import block_distances

CHUNK_CELLS = 4_000_000  # distances held at once where bounds don't help
QUERIES = 64  # that share a pass over the points
TILE = 4096  # points whose bounds are worked out at once
ROWS = 16  # queries of a tile of integer bounds, which is passed once per dimension
RUN = 16  # points of which only the least bound is kept
PAIRS = 65_536  # measured exactly at once
LARGEST = 1e15  # beyond it squares leave single precision
STRIPES = 32


def pair_distances(a: np.ndarray, b: np.ndarray, metric: str) -> np.ndarray:
    """Distance of each row of ``a`` to the same row of ``b``; entries missing in ``a`` are left out."""
    if metric == "cosine":
        lengths = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        return 1.0 - (a * b).sum(axis=1) / lengths
    apart = a - b
    if metric == "euclidean":
        apart[np.isnan(a)] = 0.0
        return np.sqrt((apart * apart).sum(axis=1))
    return np.abs(apart).sum(axis=1) if metric == "manhattan" else np.abs(apart).max(axis=1)


class _Bounds:
    """Lower bounds of distances between queries and a block of points, in units that :meth:`limit` translates to."""

    def __init__(self, points: np.ndarray, metric: str):
        self.metric, self.n, self.dims = metric, len(points), points.shape[1]
        self.width = min(TILE, -(-self.n // RUN) * RUN)
        size = -(-self.n // self.width) * self.width
        self.error = (self.dims + 8) * 2.0 ** -22
        if metric in ("euclidean", "cosine"):
            self.centre = 0.0 if metric == "cosine" else np.median(points[::1 + self.n // TILE], axis=0)
            points = points - self.centre
            if metric == "cosine":
                points = points / np.sqrt((points * points).sum(axis=1))[:, None]
            self.columns = np.zeros((self.dims, size), np.float32)
            self.columns[:, :self.n] = points.T
            if metric == "euclidean":
                squares = np.zeros((self.dims, size))
                squares[:, :self.n] = points.T ** 2 * (1 - self.error)
                self.with_squares = np.vstack([self.columns, squares]).astype(np.float32)
                self.with_sum = np.vstack([self.columns, squares.sum(axis=0)]).astype(np.float32)
            self.far, kind = np.inf, np.float32
        else:  # the distance of two points never grows when both are moved into a box, here one around nearly all points
            kind = np.int16 if self.dims <= 256 else np.int32
            self.far = np.iinfo(kind).max
            self.levels = self.far // self.dims if metric == "manhattan" else self.far
            self.low, high = np.quantile(points[::1 + self.n // TILE], [0.001, 0.999], axis=0)
            self.unit = (high - self.low).max() / self.levels or 1.0
            self.columns = np.zeros((self.dims, size), kind)
            self.columns[:, :self.n] = self._levels(points).T
        self.kind = kind

    def _levels(self, rows: np.ndarray) -> np.ndarray:
        return np.rint(np.clip((rows - self.low) / self.unit, 0, self.levels)).astype(self.columns.dtype)

    def least(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(the least bound of every run, one row per query; what to add to each row)."""
        if self.metric in ("euclidean", "cosine"):
            queries = queries - self.centre
            if self.metric == "cosine":
                factors, columns = -queries / np.sqrt((queries * queries).sum(axis=1))[:, None], self.columns
                rest = np.full(len(queries), 1 - self.error)
            else:
                present = ~np.isnan(queries)
                queries, whole = np.where(present, queries, 0.0), present.all()
                factors = np.hstack([-2 * queries, np.ones((len(queries), 1)) if whole else present])
                columns = self.with_sum if whole else self.with_squares
                rest = (queries * queries).sum(axis=1) * (1 - self.error)
            factors = factors.astype(np.float32)
        else:  # rounding to levels moves each entry by half a level at most
            factors, columns, rest = self._levels(queries), self.columns, np.zeros(len(queries))
        least = np.empty((len(queries), columns.shape[1] // RUN), self.kind)
        bounds = np.empty((len(queries), self.width), self.kind)
        for start in range(0, columns.shape[1], self.width):
            tile = columns[:, start:start + self.width]
            if self.metric in ("euclidean", "cosine"):
                np.matmul(factors, tile, out=bounds)
            else:
                self._pass(factors, tile, bounds)
            bounds[:, max(0, self.n - start):] = self.far
            # a run's points lie apart, so that whole rows are compared at once
            least[:, start // RUN:(start + self.width) // RUN] = bounds.reshape(len(queries), RUN, -1).min(axis=1)
        return least, rest

    def _pass(self, queries: np.ndarray, tile: np.ndarray, bounds: np.ndarray) -> None:
        add = np.add if self.metric == "manhattan" else np.maximum
        apart = np.empty((ROWS, tile.shape[1]), self.kind)
        for row in range(0, len(queries), ROWS):
            total = bounds[row:row + ROWS]
            room = apart[:len(total)]
            total[:] = 0
            for values, column in zip(queries[row:row + ROWS].T, tile):
                np.subtract(values[:, None], column, out=room)
                np.abs(room, out=room)
                add(total, room, out=total)

    def limit(self, distances: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """The bound that no point within a distance of its query exceeds."""
        if self.metric in ("euclidean", "cosine"):
            distances = distances * distances if self.metric == "euclidean" else distances
            limit = distances * (1 + 1e-6) + 1e-30 - rest
            return (limit + np.abs(limit) * 2.0 ** -22).astype(np.float32)
        return distances / self.unit * (1 + 1e-9) + (self.dims if self.metric == "manhattan" else 1) + 1e-3

    def runs(self, rows: np.ndarray) -> np.ndarray:
        """``rows``, one per point, by run; the last runs are filled up with zeros."""
        whole = np.zeros((self.columns.shape[1], *rows.shape[1:]), rows.dtype)
        whole[:self.n] = rows
        whole = whole.reshape(-1, RUN, self.width // RUN, *rows.shape[1:]).swapaxes(1, 2)
        return np.ascontiguousarray(whole).reshape(-1, RUN, *rows.shape[1:])


def _within(distances: np.ndarray, draws: np.ndarray, asked: np.ndarray, k: int) -> np.ndarray:
    """Per query, the distance within which each sample asked for has ``k`` draws among these rows, or infinity."""
    order = np.argsort(distances, axis=1, kind="stable")
    filled = np.cumsum(np.take_along_axis(draws, order[:, :, None], axis=1), axis=1) >= k
    enough = (filled | ~asked[:, None, :]).all(axis=2)
    at = enough.argmax(axis=1)
    each = np.arange(len(distances))
    return np.where(enough[each, at], distances[each, order[each, at]], np.inf)


def _slots(rows, cols, distances, k, draws, asked):
    """Of measured pairs, those that fill a slot: (query, point, sample, slots filled, distance)."""
    order = np.lexsort((cols, distances, rows))
    rows, cols, distances = rows[order], cols[order], distances[order]
    drawn = draws[cols]
    before = np.cumsum(drawn, axis=0) - drawn
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else np.zeros(0, int)
    before -= np.repeat(before[starts], np.diff(np.r_[starts, len(rows)]), axis=0)
    pair, sample = np.nonzero((drawn > 0) & (before < k) & asked[rows])
    return (rows[pair], cols[pair], sample.astype(np.int32), np.minimum(drawn, k - before)[pair, sample].astype(np.int32),
            distances[pair])


def nearest_rows(queries: np.ndarray, points: np.ndarray, metric: str, k: int, draws: np.ndarray,
                 asked: np.ndarray) -> Iterator[tuple]:
    """Arrays (query, point, sample, slots filled, distance) that hold the ``k`` nearest draws of every query and sample.

    ``draws`` tells how often each sample drew each point, ``asked`` which samples a query wants.  Equal distances go to
    the earlier point.  Rows with very large or non-finite entries are measured apart from the others, and those of both
    kinds are returned, so a query may get up to ``2 k`` draws.
    """
    asked = np.broadcast_to(asked, (len(queries), draws.shape[1]))
    plain_q = ~(np.abs(queries) > LARGEST).any(axis=1)
    if metric != "euclidean":
        plain_q &= ~np.isnan(queries).any(axis=1)
    plain_p = (np.abs(points) <= LARGEST).all(axis=1)
    if metric == "cosine":  # lengths that neither vanish nor overflow
        plain_q &= np.abs(queries).max(axis=1) > 1 / LARGEST
        plain_p &= np.abs(points).max(axis=1) > 1 / LARGEST
    odd_q, odd_p = np.flatnonzero(~plain_q), np.flatnonzero(~plain_p)
    for some, others in ((odd_q, np.arange(len(points))), (np.flatnonzero(plain_q), odd_p)):
        step = max(1, CHUNK_CELLS // max(1, len(others) * points.shape[1]))
        for at in range(0, len(some) if len(others) else 0, step):
            chunk = some[at:at + step]
            if metric == "euclidean":
                with np.errstate(invalid="ignore", over="ignore"):
                    distances = pair_distances(np.repeat(queries[chunk], len(others), axis=0),
                                               np.tile(points[others], (len(chunk), 1)), metric).reshape(len(chunk), -1)
            else:
                with np.errstate(invalid="ignore", over="ignore"):
                    distances = block_distances(queries[chunk], points[others], metric)
            row, col = np.nonzero(~np.isnan(distances))
            yield _slots(chunk[row], others[col], distances[row, col], k, draws, asked)

    kept = np.flatnonzero(plain_p)
    if len(kept):  # of equal points only the first k can be among the nearest, in any sample
        mixed = pd.Series((points[kept] * np.sqrt(np.arange(2, points.shape[1] + 2))).sum(axis=1))  # equal for equal points
        alike = kept[mixed.duplicated(keep=False)]
        copies = pd.DataFrame(points[alike]).groupby(list(range(points.shape[1])), sort=False).ngroup().to_numpy()
        drawn = pd.DataFrame(draws[alike]).groupby(copies).cumsum().to_numpy() - draws[alike]
        spare = alike[~((drawn < k) & (draws[alike] > 0)).any(axis=1)]
        kept = np.setdiff1d(kept[(draws[kept] > 0).any(axis=1)], spare, assume_unique=True)
    some = np.flatnonzero(plain_q)
    if not len(kept) or not len(some):
        return
    bounds = _Bounds(points[kept], metric)
    members, place = bounds.runs(points[kept]), bounds.runs(np.arange(1, len(kept) + 1)) - 1  # -1: no point

    def measured(query: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Distances of queries to all points of a run each."""
        step, out = PAIRS // RUN, np.empty((len(query), RUN))
        for at in range(0, len(query), step):
            some_runs = members[run[at:at + step]]
            with np.errstate(invalid="ignore", divide="ignore"):
                out[at:at + step] = pair_distances(np.repeat(queries[query[at:at + step]], RUN, axis=0),
                                                   some_runs.reshape(-1, points.shape[1]), metric).reshape(-1, RUN)
        out[place[run] < 0] = np.inf
        return out

    simple = draws.shape[1] == 1 and bool((draws[kept] > 0).all())
    for at in range(0, len(some), QUERIES):
        chunk = some[at:at + QUERIES]
        least, rest = bounds.least(queries[chunk])
        # the best run of each of some stripes, and of those the best
        stripes = min(least.shape[1], max(STRIPES, 4 * k))
        width, each = least.shape[1] // stripes, np.arange(len(chunk))[:, None]
        first = least[:, :stripes * width].reshape(len(chunk), stripes, width).argmin(axis=2) + np.arange(stripes) * width
        if simple and k < stripes:
            first = first[each, np.argpartition(least[each, first], k, axis=1)[:, :k + 1]]
        found = measured(np.repeat(chunk, first.shape[1]), first.ravel()).reshape(len(chunk), -1)
        points_of = kept[np.maximum(place[first].reshape(len(chunk), -1), 0)]
        within = _within(found, draws[points_of], asked[chunk], k)
        query, run = np.nonzero(least <= bounds.limit(within, rest)[:, None])
        for i in range(0, len(query), CHUNK_CELLS // RUN):
            of, runs = query[i:i + CHUNK_CELLS // RUN], run[i:i + CHUNK_CELLS // RUN]
            distances = measured(chunk[of], runs)
            pair, member = np.nonzero((distances <= within[of, None]) & (place[runs] >= 0))
            yield _slots(chunk[of[pair]], kept[place[runs[pair], member]], distances[pair, member], k, draws, asked)
