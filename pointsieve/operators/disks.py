"""Weights of the points within a radius of each query, over arrays.

Points are sorted into the rows of a fine grid.  A disk cuts each row in one
stretch: cells that lie wholly inside it count by a difference of running
totals, only the points of cells on its rim are measured.  So a query costs
about the square root of the number of points inside its disk.

Distances are computed as ``sqrt(dx*dx + dy*dy)``, as a plain join would; cells count
whole only where they are inside by more than any rounding.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Queries that are worked on at once, and points on the rims of their disks.
QUERIES = 1 << 15
RIM_POINTS = 1 << 21
# The finest grid has so many rows in a radius, and a table of at most so many cells.
FINEST = 512
TABLE_CELLS = 1 << 24
ROUNDING = 1e-9

# The kernel ships to Python workers with its code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class PointGrid:
    """Weighted points, sorted for disks of the radius ``eps``."""

    def __init__(self, x: np.ndarray, y: np.ndarray, w: np.ndarray, eps: float):
        self.eps, self.left, self.low = eps, x.min(), y.min()
        wide, high = x.max() - self.left, y.max() - self.low
        # Points that a disk around a point holds on average set the fineness.
        coarse = np.floor((y - self.low) / eps) * (np.floor(wide / eps) + 1) + np.floor((x - self.left) / eps)
        counts = np.unique(coarse, return_counts=True)[1].astype(float)
        self.fine = int(np.clip(np.sqrt(0.6 * (counts**2).sum() / len(x)), 1, FINEST))
        self.side = eps / self.fine
        self.columns, self.rows = int(wide / self.side) + 1, int(high / self.side) + 1
        cell = self._place(y, self.low, self.rows) * self.columns + self._place(x, self.left, self.columns)
        order = np.argsort(cell, kind="stable")
        self.cell, self.x, self.y, self.w = cell[order], x[order], y[order], w[order]
        self.upto = np.concatenate([[0], np.cumsum(self.w)])
        cells = self.rows * self.columns
        self.first = np.searchsorted(self.cell, np.arange(cells + 1)) if cells <= TABLE_CELLS else None

    def _place(self, v: np.ndarray, begin: float, count: int) -> np.ndarray:
        return np.clip(np.floor((v - begin) / self.side), 0, count - 1).astype(np.int64)

    def _begin(self, cell: np.ndarray) -> np.ndarray:
        """Where the points of a cell and of those after it begin."""
        return np.searchsorted(self.cell, cell) if self.first is None else self.first[cell]

    def weights(self, x: np.ndarray, y: np.ndarray, slack: float = 0.0) -> np.ndarray:
        """Weight within the radius of each query.  With ``slack``, cells that lie
        within ``eps * (1 + slack)`` count whole."""
        total = np.zeros(len(x), np.int64)
        # Neighbouring queries read the same parts of the tables.
        order = np.lexsort((x, np.floor(y / self.side)))
        for begin in range(0, len(x), QUERIES):
            some = order[begin : begin + QUERIES]
            total[some] = self._weights(x[some], y[some], slack)
        return total

    def _weights(self, x: np.ndarray, y: np.ndarray, slack: float) -> np.ndarray:
        total = np.zeros(len(x), np.int64)
        margin = ROUNDING * self.eps
        outer, inner = self.eps + margin, self.eps * (1 + slack) - margin
        middle = np.floor((y - self.low) / self.side).astype(np.int64)
        for step in range(-self.fine - 1, self.fine + 2):
            row = middle + step
            bottom = self.low + row * self.side
            near = np.maximum(np.maximum(bottom - y, y - bottom - self.side), 0)
            at = np.flatnonzero((row >= 0) & (row < self.rows) & (near <= outer))
            if not len(at):
                continue
            far = np.maximum(np.abs(y[at] - bottom[at]), np.abs(y[at] - bottom[at] - self.side)) + margin
            reach = np.sqrt(np.maximum(outer**2 - near[at] ** 2, 0)) + margin
            sure = np.sqrt(np.maximum(inner**2 - far**2, 0)) - margin
            place = x[at] - self.left
            lo = np.clip(np.floor((place - reach) / self.side), 0, self.columns).astype(np.int64)
            hi = np.clip(np.floor((place + reach) / self.side) + 1, 0, self.columns).astype(np.int64)
            whole_lo = np.clip(np.ceil((place - sure) / self.side), lo, hi).astype(np.int64)
            whole_hi = np.clip(np.floor((place + sure) / self.side), whole_lo, hi).astype(np.int64)
            whole_hi = np.where((far < inner) & (sure > 0), whole_hi, whole_lo)
            first = row[at] * self.columns
            a, b, c, d = (self._begin(first + cell) for cell in (lo, whole_lo, whole_hi, hi))
            total[at] += self.upto[c] - self.upto[b]
            self._add_rim(total, np.concatenate([at, at]), np.concatenate([a, c]), np.concatenate([b - a, d - c]), x, y)
        return total

    def _add_rim(self, total: np.ndarray, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray, x: np.ndarray, y: np.ndarray):
        """Adds the points of each stretch that are within the radius of its query."""
        held = lengths > 0
        query, starts, lengths = query[held], starts[held], lengths[held]
        upto = np.cumsum(lengths)
        begin = 0
        while begin < len(query):
            done = upto[begin - 1] if begin else 0
            end = max(begin + 1, np.searchsorted(upto, done + RIM_POINTS, "right"))
            point = _stretches(starts[begin:end], lengths[begin:end])
            asked = np.repeat(query[begin:end], lengths[begin:end])
            dx, dy = x[asked] - self.x[point], y[asked] - self.y[point]
            within = np.sqrt(dx * dx + dy * dy) <= self.eps
            np.add.at(total, asked[within], self.w[point[within]])
            begin = end


# Points of a leaf, and distances that its queries may measure before it is halved.
LEAF = 32
MEASURED = 1 << 16


def _halves(x: np.ndarray, y: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
    """The points ``own``, cut in two across the longer side of their box."""
    along = x[own] if np.ptp(x[own]) > np.ptp(y[own]) else y[own]
    middle = len(own) // 2
    order = np.argpartition(along, middle)
    return [own[order[:middle]], own[order[middle:]]]


def _leaves(x: np.ndarray, y: np.ndarray, size: int) -> list[np.ndarray]:
    """Numbers of the points, in leaves of up to ``size`` that lie close together."""
    todo, leaves = [np.arange(len(x))], []
    while todo:
        own = todo.pop()
        if len(own) > size:
            todo += _halves(x, y, own)
        else:
            leaves.append(own)
    return leaves


def _reach(qx: np.ndarray, qy: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray, need: int) -> np.ndarray:
    """Squared distance within which each query has the weight ``need``; infinite where
    there is less."""
    dx, dy = qx[:, None] - x, qy[:, None] - y
    squares = dx * dx + dy * dy
    last = min(need, len(x)) - 1
    if len(x) >= need and (w == 1).all():
        return np.partition(squares, last, 1)[:, last]
    nearest = np.argpartition(squares, last, 1)[:, : last + 1]
    squares = np.take_along_axis(squares, nearest, 1)
    ranks = np.argsort(squares, 1)
    reached = np.cumsum(w[np.take_along_axis(nearest, ranks, 1)], 1) >= need
    at = np.take_along_axis(ranks, reached.argmax(1)[:, None], 1)
    return np.where(reached[:, -1], np.take_along_axis(squares, at, 1)[:, 0], np.inf)


def ranked_distances(
    qx: np.ndarray, qy: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray, need: int, eps: float
) -> np.ndarray:
    """The smallest radius around each query that holds the weight ``need``; NaN where
    that is more than ``eps``.

    Queries are worked on in leaves.  The nearest leaves of points tell how far a leaf
    of queries has to look, whatever the density around it; only points of leaves
    within that reach are measured.
    """
    found = np.full(len(qx), np.inf)
    size = max(LEAF, need)
    leaves = _leaves(x, y, size)
    ends = np.cumsum([len(leaf) for leaf in leaves])
    starts = ends - [len(leaf) for leaf in leaves]
    order = np.concatenate(leaves)
    x, y, w = x[order], y[order], w[order]
    left, right, low, high = (f.reduceat(v, starts) for v in (x, y) for f in (np.minimum, np.maximum))
    todo = _leaves(qx, qy, size) if len(qx) else []
    while todo:
        own = todo.pop()
        ax, ay = qx[own], qy[own]
        gap_x = np.maximum(np.maximum(left - ax.max(), ax.min() - right), 0)
        gap_y = np.maximum(np.maximum(low - ay.max(), ay.min() - high), 0)
        gaps = gap_x * gap_x + gap_y * gap_y
        # A leaf holds at least half as many points as are needed, unless it is the only one.
        nearest = np.argpartition(gaps, 3)[:4] if len(gaps) > 4 else np.arange(len(gaps))
        point = _stretches(starts[nearest], ends[nearest] - starts[nearest])
        reach = min(_reach(ax, ay, x[point], y[point], w[point], need).max(), eps * eps) * (1 + ROUNDING)
        near = np.flatnonzero(gaps <= reach)
        lengths = ends[near] - starts[near]
        if len(own) > 1 and lengths.sum() * len(own) > max(MEASURED, 16 * size * len(own)):
            todo += _halves(qx, qy, own)
            continue
        point = _stretches(starts[near], lengths)
        if len(point):
            found[own] = _reach(ax, ay, x[point], y[point], w[point], need)
    found = np.sqrt(found)
    return np.where(found <= eps, found, np.nan)
