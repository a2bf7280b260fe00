"""The greedy ball cover by branch and bound over a tree of boxes.

At a radius r the cover repeats, up to k times: pick the candidate with the
most uncovered weight within ``r1 = (1+2*alpha)*r`` (closed ball, ties to the
lowest order key), then cover everything within ``r2 = (3+4*alpha)*r`` of
it.  Points with identical coordinates are merged first (weights add, the
lowest order key represents them).

Space is halved again and again, by the medians of a bounded sample, into at most ``CELLS`` pieces
that hold about equally many points, once for all radii.  The driver knows each piece's
bounding box, size and weight, and keeps two numbers up to date while centers are
chosen: the weight that is certainly still uncovered and the weight that may be.
From the distances between boxes follow a lower and an upper bound for the balls of every piece.  They are
found from the whole of space downwards, and only pieces that can still hold the heaviest ball are followed.

Spark jobs measure the candidates of these pieces, the most promising first, reading
only the points of pieces that their balls cut, and return the heaviest ball of each piece.  A ball only
loses weight while centers are chosen, so what was measured stays an upper bound, and
it stays exact for pieces that the new center's reach does not touch.

Bounds are exact in floating point: each box corner differs from a point by
no more than the point's own coordinate gap, and subtraction, squaring,
summation in dimension order and square root are all monotone under
rounding, so a piece classified as inside or outside is so for every point
in it.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lodestar.functions.geometry import checked_point

log = logging.getLogger(__name__)

# Pieces that the points are cut into at most (a power of two), and points that a piece should hold.
CELLS = 65_536
CELL_POINTS = 64
# Points that the cuts are chosen by, at most about.
SAMPLED_POINTS = 500_000
# One job measures about this many distances at most,
MAX_DISTANCES = 4_000_000_000
# and the driver keeps this many pairs of pieces at most.
MAX_PAIRS = 500_000
# A job is split into groups of neighbouring pieces: at most so many, each with at least about so many distances.
GROUPS = 64
GROUP_DISTANCES = 20_000_000
# Level of the tree whose boxes bound what a cover must leave.
COARSE_LEVEL = 11


def _xs(prefix: str, dim: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(dim)]


def merge_points(points: DataFrame, dim: int, weight_col: str | None,
                 order_col: str) -> DataFrame:
    """``cid, pid, x0.., w``: one row per distinct coordinate."""
    w = F.col(weight_col) if weight_col else F.lit(1)
    coords = checked_point("coords", dim)
    flat = points.select(F.col(order_col).alias("key"), "point_id", w.alias("_w"),
                         *[coords[i].alias(f"x{i}") for i in range(dim)])
    merged = flat.groupBy(*_xs("x", dim)).agg(
        F.min(F.struct("key", "point_id")).alias("_m"),
        F.sum("_w").cast("long").alias("w"))
    return merged.select(F.col("_m.key").cast("long").alias("cid"), F.col("_m.point_id").cast("long").alias("pid"),
                         *_xs("x", dim), "w")


def _length(gaps) -> np.ndarray:
    """Euclidean length of the per-dimension gaps, summed in dimension order."""
    total = 0.0
    for gap in gaps:
        total = total + gap * gap
    return np.sqrt(total)


def _uncovered(x: np.ndarray, centers: list, r2: float) -> np.ndarray:
    """True where the point in the columns of ``x`` is beyond r2 of every center."""
    is_open = np.ones(x.shape[1], dtype=bool)
    for _, c in centers:
        is_open &= _length(a - v for a, v in zip(x, c)) > r2
    return is_open


def _largest_square(radius: float) -> float:
    """The largest number whose square root is at most ``radius``."""
    square = np.float64(radius) * radius
    while np.sqrt(square) > radius:
        square = np.nextafter(square, 0.0)
    while np.sqrt(np.nextafter(square, np.inf)) <= radius:
        square = np.nextafter(square, np.inf)
    return float(square)


class Cuts(NamedTuple):
    """A tree of cuts, each by one coordinate, into ``2 ** depth`` pieces."""

    axes: np.ndarray
    places: np.ndarray
    depth: int

    @classmethod
    def by_medians(cls, sample: np.ndarray, depth: int) -> Cuts:
        each = math.ceil(len(sample) / (1 << depth))
        held = np.resize(sample, (1, each << depth, sample.shape[1]))
        axes, places = [], []
        for _ in range(depth):
            axis = np.argmax(held.max(axis=1) - held.min(axis=1), axis=1)[:, None]
            order = np.argsort(np.take_along_axis(held, axis[:, None], 2)[..., 0], axis=1)
            held = np.take_along_axis(held, order[..., None], 1)
            half = held.shape[1] // 2
            axes.append(axis[:, 0])
            places.append(np.take_along_axis(held[:, half - 1], axis, 1)[:, 0])
            held = held.reshape(-1, half, held.shape[2])
        return cls(np.concatenate(axes), np.concatenate(places), depth)

    def piece(self, xs: list[str]) -> Column:
        """The number of a point's piece; halves of the same piece have neighbouring numbers."""
        @F.arrow_udf(IntegerType())
        def find(*columns: pa.Array) -> pa.Array:
            x = np.stack([c.to_numpy() for c in columns])
            node, each = np.zeros(x.shape[1], np.int64), np.arange(x.shape[1])
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[self.axes[node], each] > self.places[node])
            return pa.array((node - len(self.axes)).astype(np.int32))

        return find(*xs)


class Boxes(NamedTuple):
    """Bounding boxes of the pieces on one level of the tree; ``inf`` to ``-inf`` where no point is."""

    low: np.ndarray
    high: np.ndarray

    def halved(self) -> Boxes:
        """The boxes one level up."""
        return Boxes(np.minimum(self.low[::2], self.low[1::2]), np.maximum(self.high[::2], self.high[1::2]))

    def reach(self, a: np.ndarray, b: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """For pairs of pieces with points: may some points, and must all points, be within ``radius``?"""
        dims = range(self.low.shape[1])
        nearest = _length(np.maximum(np.maximum(self.low[b, i] - self.high[a, i],
                                                self.low[a, i] - self.high[b, i]), 0.0) for i in dims)
        farthest = _length(np.maximum(self.high[a, i] - self.low[b, i],
                                      self.high[b, i] - self.low[a, i]) for i in dims)
        return nearest <= radius, farthest <= radius

    def distances(self, c: list[float]) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest distance that a point of each piece can have to ``c``."""
        gaps = [(self.low[:, i] - v, v - self.high[:, i]) for i, v in enumerate(c)]
        return (_length(np.maximum(np.maximum(a, b), 0.0) for a, b in gaps),
                _length(np.maximum(-a, -b) for a, b in gaps))


class Pieces(NamedTuple):
    """Pieces to measure: the weight each ball holds for certain, and the pieces that it may cut."""

    rows: np.ndarray
    known: np.ndarray
    at: np.ndarray       # pairs: place in ``rows``, ascending,
    cut: np.ndarray      # and the piece to compare with

    def first(self, wanted: np.ndarray) -> Pieces:
        """Only the ``wanted`` rows, given as a mask."""
        kept = wanted[self.at]
        return Pieces(self.rows[wanted], self.known[wanted], (np.cumsum(wanted) - 1)[self.at[kept]], self.cut[kept])


def _best_within(bound: np.ndarray, cost: np.ndarray, limit: int) -> np.ndarray:
    """Mask of the rows with the highest bounds that cost at most ``limit`` together, one at least."""
    order = np.argsort(-bound, kind="stable")
    wanted = np.zeros(len(bound), dtype=bool)
    wanted[order[:max(1, np.searchsorted(np.cumsum(cost[order]), limit, side="right"))]] = True
    return wanted


class PointIndex:
    """Merged points with the pieces of space that bound their balls.

    Close it when no more covers are needed.
    """

    def __init__(self, points: DataFrame, dim: int, weight_col: str | None, order_col: str):
        self.spark = points.sparkSession
        self.dim = dim
        self.xs = _xs("x", dim)
        merged = merge_points(points, dim, weight_col, order_col).persist()
        try:
            n = merged.count()
            if not n:
                raise ValueError("no points")
            self.depth = min(CELLS.bit_length() - 1, max(1, math.ceil(math.log2(n / CELL_POINTS))))
            sample = (merged.where(F.pmod(F.xxhash64("cid"), F.lit(math.ceil(n / SAMPLED_POINTS))) == 0)
                      .select(*self.xs).toArrow())
            cuts = Cuts.by_medians(np.stack([sample[x].to_numpy() for x in self.xs], axis=1), self.depth)
            # One row per piece, so that a job reads few rows to find the pieces it needs.
            self.pieces = (merged.withColumn("cell", cuts.piece(self.xs)).groupBy("cell")
                           .agg(*[F.collect_list(c).alias(c) for c in ("cid", "pid", *self.xs, "w")]).persist())
            self._measure_pieces()
        finally:
            merged.unpersist()

    def _measure_pieces(self) -> None:
        rows = self.pieces.select(
            "cell", F.size("w").alias("n"), F.aggregate("w", F.lit(0).cast("long"), lambda a, w: a + w).alias("w"),
            *[F.array_min(x).alias(f"low{i}") for i, x in enumerate(self.xs)],
            *[F.array_max(x).alias(f"high{i}") for i, x in enumerate(self.xs)]).toArrow()
        at, size = rows["cell"].to_numpy(), 1 << self.depth
        self.n, self.weight = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.n[at], self.weight[at] = rows["n"].to_numpy(), rows["w"].to_numpy()
        low, high = np.full((size, self.dim), np.inf), np.full((size, self.dim), -np.inf)
        for i in range(self.dim):
            low[at, i], high[at, i] = rows[f"low{i}"].to_numpy(), rows[f"high{i}"].to_numpy()
        self.levels = [Boxes(low, high)]
        for _ in range(self.depth):
            self.levels.insert(0, self.levels[0].halved())

    def close(self) -> None:
        self.pieces.unpersist()

    def _listed(self, table: dict[str, np.ndarray]) -> DataFrame:
        """The pieces in column ``cell`` of a small table, with its other columns."""
        small = pd.DataFrame({name: numbers.astype(np.int32) for name, numbers in table.items()})
        schema = ", ".join(f"{name} int" for name in table)
        return self.pieces.join(F.broadcast(self.spark.createDataFrame(small, schema)), "cell")

    def distances(self, pieces: Pieces) -> np.ndarray:
        """The distances that each of the pieces needs."""
        return self.n[pieces.rows] * np.bincount(pieces.at, self.n[pieces.cut], len(pieces.rows)).astype(np.int64)

    def heaviest(self, pieces: Pieces, centers: list, r1: float, r2: float) -> pa.Table:
        """``cell, cid, pid, x0.., ball``: the heaviest uncovered ball among each piece's candidates."""
        rows = pieces.rows
        groups = int(np.clip(self.distances(pieces).sum() // GROUP_DISTANCES, 1, GROUPS))
        shift = 0
        while len(np.unique(rows >> shift)) > groups:
            shift += 1
        # Neighbouring pieces share the points that their balls cut.
        pairs = np.unique((rows[pieces.at] >> shift) << self.depth | pieces.cut)
        candidates = self._listed({"cell": rows, "part": rows >> shift}).select("part", "cell", "cid", "pid", *self.xs)
        targets = (self._listed({"cell": pairs & ((1 << self.depth) - 1), "side": pairs >> self.depth})
                   .select("side", F.col("cell").alias("held"), F.col("w").alias("tw"),
                           *[F.col(x).alias(t) for x, t in zip(self.xs, _xs("t", self.dim))]))
        sides = (candidates.repartition(groups, "part").groupBy("part")
                 .cogroup(targets.repartition(groups, "side").groupBy("side")))
        schema = ", ".join(["cell int, cid long, pid long", *[f"{x} double" for x in self.xs], "ball long"])
        return sides.applyInArrow(_ball_weights(pieces, self.xs, centers, r1, r2), schema).toArrow()

    def uncovered_weight(self, cells: np.ndarray, centers: list, r2: float) -> int:
        """Weight of the points of some pieces that are beyond r2 of every center."""
        def add(batches):
            for batch in batches:
                x = np.stack([batch[c].flatten().to_numpy() for c in _xs("x", len(batch.schema) - 1)])
                weight = batch["w"].flatten().to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([weight[_uncovered(x, centers, r2)].sum()])], ["w"])

        parts = self._listed({"cell": cells}).select(*self.xs, "w").mapInArrow(add, "w long")
        return int(parts.agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0])

    def cover(self, k: int, radius: float, alpha: float, allowed: int | None = None,
              wanted: Callable[[], bool] = lambda: True) -> tuple[list, int | None]:
        """The greedy cover's centers, as ``(point_id, coords)``, and the weight left.

        With ``allowed``, a cover that must leave more than that is given up as soon as this is
        certain, and the weight left is None.  So is one that is no longer ``wanted``.
        """
        start = time.perf_counter()
        search = _Cover(self, float((1 + 2 * alpha) * radius), float((3 + 4 * alpha) * radius))
        while len(search.centers) < k and search.most.any():
            if not wanted() or allowed is not None and search.must_leave(k - len(search.centers)) > allowed:
                log.info("cover at r=%g: given up after %d centers", radius, len(search.centers))
                return search.centers, None
            if not search.pick():
                break
        left = search.left()
        log.info("cover at r=%g: %d centers, %d left, %d jobs, %.2f s", radius, len(search.centers), left,
                 search.jobs, time.perf_counter() - start)
        return search.centers, left


def _ball_weights(pieces: Pieces, xs: list[str], centers: list, r1: float, r2: float):
    """Measures the candidates of some pieces against the points of the pieces that their balls cut."""
    limit = _largest_square(r1)
    starts = np.searchsorted(pieces.at, np.arange(len(pieces.rows) + 1))

    def measure(candidates: pa.Table, targets: pa.Table) -> pa.Table:
        candidates, targets = candidates.sort_by("cell").combine_chunks(), targets.sort_by("held").combine_chunks()

        def flat(table: pa.Table, column: str) -> np.ndarray:
            return pc.list_flatten(table[column]).to_numpy()

        def bounds(table: pa.Table, column: str) -> np.ndarray:
            return np.concatenate([[0], np.cumsum(pc.list_value_length(table[column]).to_numpy())])

        x, t = (np.stack([flat(table, c) for c in columns])
                for table, columns in ((candidates, xs), (targets, _xs("t", len(xs)))))
        cid, pid, weight = flat(candidates, "cid"), flat(candidates, "pid"), flat(targets, "tw").astype(float)
        cells, firsts, held = candidates["cell"].to_numpy(), bounds(candidates, "cid"), targets["held"].to_numpy()
        is_open = _uncovered(t, centers, r2) & (weight > 0)
        ends = np.concatenate([[0], np.cumsum(is_open)])[bounds(targets, "tw")]
        t, weight = t[:, is_open], weight[is_open]
        best, balls = [], []
        for cell, first, end in zip(cells, firsts, firsts[1:]):
            row = np.searchsorted(pieces.rows, cell)
            cut = np.searchsorted(held, pieces.cut[starts[row]:starts[row + 1]])
            begin, sizes = ends[cut], ends[cut + 1] - ends[cut]
            near = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            tx, tw = t[:, near], weight[near]
            ball = np.full(end - first, pieces.known[row])
            step = max(1, 250_000 // max(1, len(near)))
            for i in range(first, end, step):
                d2 = 0.0
                for a, b in zip(x[:, i:min(i + step, end)], tx):
                    gap = a[:, None] - b
                    gap *= gap
                    d2 = d2 + gap
                ball[i - first:i - first + step] += ((d2 <= limit).astype(float) @ tw).astype(np.int64)
            at = np.lexsort((cid[first:end], -ball))[0]
            best.append(first + at)
            balls.append(ball[at])
        return pa.table({"cell": candidates["cell"], "cid": cid[best], "pid": pid[best],
                         **dict(zip(xs, x[:, best])), "ball": pa.array(balls, pa.int64())})

    return measure


class _Cover:
    """A greedy cover in the making."""

    def __init__(self, index: PointIndex, r1: float, r2: float):
        self.index, self.r1, self.r2 = index, r1, r2
        self.centers: list = []
        self.jobs = 0
        # Uncovered weight of every piece: what is certain, and what may be.
        self.least, self.most = index.weight.copy(), index.weight.copy()
        # No ball of a piece is heavier than ``upper``; where ``measured``, ``best`` has the heaviest.
        self.upper = np.where(index.n > 0, index.weight.sum(), -1)
        self.measured = index.n == 0
        self.best: dict = {}
        self._wide = None

    def must_leave(self, picks: int) -> int:
        """Weight that so many more centers leave at least."""
        level = min(self.index.depth, COARSE_LEVEL)
        size = 1 << level
        if self._wide is None:
            every = np.arange(size)
            self._wide = np.stack([self.index.levels[level].reach(np.full(size, a), every, self.r2)[0] for a in every])
        return int(self.least.sum() - picks * (self._wide @ self.most.reshape(size, -1).sum(axis=1)).max())

    def _promising(self, floor: int) -> tuple[Pieces, np.ndarray]:
        """Pieces not measured that may hold a ball of at least ``floor``, and their upper bounds.

        Where these are too many, the most promising are returned.
        """
        index = self.index
        wanted = ~self.measured & (self.upper >= floor)
        rows, known, at, b = (np.zeros(1, np.int64) for _ in range(4))
        bound = np.zeros(1, np.int64)
        for level in range(1, index.depth + 1):
            size = 1 << level
            active = wanted.reshape(size, -1).any(axis=1)
            least, most = (w.reshape(size, -1).sum(axis=1) for w in (self.least, self.most))
            rows, known = np.stack([2 * rows, 2 * rows + 1], axis=1).ravel(), np.repeat(known, 2)
            at = (2 * at[:, None] + [0, 0, 1, 1]).ravel()
            b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
            kept = active[rows[at]] & (most[b] > 0)
            at, b = at[kept], b[kept]
            near, inner = index.levels[level].reach(rows[at], b, self.r1)
            sure = inner & (least[b] == most[b])

            def summed(pairs: np.ndarray, weight: np.ndarray) -> np.ndarray:
                return np.bincount(at[pairs], weight[b[pairs]], minlength=len(rows)).astype(np.int64)

            known = known + summed(sure, least)
            cut = near & ~sure
            bound = known + summed(cut, most)
            floor = max(floor, (known + summed(inner & ~sure, least))[active[rows]].max(initial=0))
            upper = self.upper.reshape(size, -1)
            mine = rows[active[rows]]
            upper[mine] = np.minimum(upper[mine], bound[active[rows], None])
            kept = active[rows] & (bound >= floor)
            if not kept.any():
                return Pieces(*(np.zeros(0, np.int64) for _ in range(4))), bound[:0]
            pieces, bound = Pieces(rows, known, at[cut], b[cut]).first(kept), bound[kept]
            if len(pieces.at) > MAX_PAIRS:
                kept = _best_within(bound, np.bincount(pieces.at, minlength=len(bound)), MAX_PAIRS)
                pieces, bound = pieces.first(kept), bound[kept]
            rows, known, at, b = pieces
        order = np.argsort(at, kind="stable")
        return Pieces(rows, known, at[order], b[order]), bound

    def pick(self) -> bool:
        """Adds the center with the heaviest ball; False if nothing is uncovered."""
        # A few candidates are measured first: what they hold rules out most others.
        distances = MAX_DISTANCES // 100
        while True:
            floor = max([1, *[ball for ball, *_ in self.best.values()]])
            pieces, bound = self._promising(floor)
            if not len(pieces.rows):
                if not (~self.measured & (self.upper >= floor)).any():
                    break
                continue
            self._measure(pieces.first(_best_within(bound, self.index.distances(pieces), distances)))
            distances = min(10 * distances, MAX_DISTANCES)
        if not self.best:
            return False
        ball, cid, pid, c = min(self.best.values(), key=lambda found: (-found[0], found[1]))
        if ball == 0:
            return False
        self.centers.append((pid, c))
        nearest, farthest = self.index.levels[-1].distances(c)
        self.least[nearest <= self.r2] = 0
        self.most[farthest <= self.r2] = 0
        # Balls that hold nothing of what was covered keep their weight.
        touched = (nearest <= (self.r1 + self.r2) * (1 + 1e-9)) & (self.index.n > 0)
        self.measured[touched] = False
        self.best = {cell: found for cell, found in self.best.items() if not touched[cell]}
        return True

    def _measure(self, pieces: Pieces) -> None:
        self.jobs += 1
        for row in self.index.heaviest(pieces, self.centers, self.r1, self.r2).to_pylist():
            self.best[row["cell"]] = (row["ball"], row["cid"], row["pid"], [row[x] for x in self.index.xs])
            self.upper[row["cell"]] = row["ball"]
        self.measured[pieces.rows] = True

    def left(self) -> int:
        """The uncovered weight."""
        unsure = np.flatnonzero(self.most != self.least)
        left = int(self.least.sum())
        return left + self.index.uncovered_weight(unsure, self.centers, self.r2) if len(unsure) else left
