"""k-center clustering with outliers: farthest-first traversal, weighted
coresets, greedy covers and the radius-doubling search.

Point tables have ``point_id long, coords array<double>``.  Ties follow one
rule everywhere: the earliest candidate wins, where "earliest" is the lowest
``point_id`` (or the lowest ``order_key`` for a coreset, which is ordered by
bucket and pick).

Work proportional to the number of points always runs as Spark jobs; the
driver only sees bounded results: the farthest points of a pass, a cover's
k centers, or a coreset of at most ``buckets * (k + z + 1)`` rows.
Published background: Gonzalez (1985) for farthest-first traversal;
Charikar, Khuller, Mount and Narasimhan (SODA 2001) for the greedy cover;
Ceccarello, Pietracaprina and Pucci (PVLDB 2019) for the two-round coreset.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lodestar.functions.geometry import (checked_point, distance, require_valid_points,
                                         squared_distance)
from lodestar.operators.geometry import point_dimension
from lodestar.operators import cover
from lodestar.session import cut_lineage

# Iterative operators checkpoint their running state this often.
CHECKPOINT_EVERY = 8
# The farthest points that one pass of a farthest-first traversal brings to the driver.
FAR_POINTS = 2_000
# A bucket is summarised in one task only up to this many points
# (7-D doubles: about 110 MB); larger buckets use distributed passes.
MAX_BUCKET_POINTS = 2_000_000
# A coreset is solved in one task only up to this many rows (its distance
# matrix then takes at most 288 MB); larger ones use the distributed search.
MAX_LOCAL_SOLVE = 6_000
# The direct search tries so many radii at the same time.
RADII_AT_ONCE = 5


def validate(k: int | None = None, z: int | None = None, buckets: int | None = None,
             alpha: float | None = None) -> None:
    if k is not None and k < 1:
        raise ValueError("k must be >= 1")
    if z is not None and z < 0:
        raise ValueError("z must be >= 0")
    if buckets is not None and buckets < 1:
        raise ValueError("buckets must be >= 1")
    if alpha is not None and alpha < 0:
        raise ValueError("alpha must be >= 0")


def checked_points(points: DataFrame, *extra: str) -> tuple[DataFrame, int]:
    dim = point_dimension(points)
    return points.select("point_id", checked_point("coords", dim).alias("coords"), *extra), dim


def bucket_of(buckets: int, seed: int | None = None) -> Column:
    """The bucket of ``point_id``: its remainder, or with a ``seed`` that of its hash."""
    key = F.col("point_id") if seed is None else F.xxhash64("point_id", F.lit(seed))
    return F.pmod(key, F.lit(buckets)).cast("int")


def bucket_points(points: DataFrame, buckets: int, seed: int | None = None) -> DataFrame:
    """``point_id, bucket``: ``point_id`` modulo ``buckets``, never negative.

    The bucket depends only on the id, so results never depend on how the
    input happens to be partitioned.  Ids with a common stride share few
    remainders; a ``seed`` spreads them by a hash instead.
    """
    validate(buckets=buckets)
    return points.select("point_id", bucket_of(buckets, seed).alias("bucket"))


# --------------------------------------------------------------------------
# Farthest-first traversal, run as distributed passes
# --------------------------------------------------------------------------

@dataclass
class Traversal:
    """Picks per group and the final per-point state (``near`` = rank of nearest pick)."""
    picks: dict = field(default_factory=dict)   # group -> [(point_id, coords)]
    state: DataFrame | None = None


def _start_key(seed: int | None) -> Column:
    """What the first pick has least of: its id, or with a ``seed`` its hash."""
    return (F.col("point_id") if seed is None else F.xxhash64("point_id", F.lit(seed))).alias("key")


def farthest_first_passes(points: DataFrame, k: int, group_col: str | None = None,
                          seed: int | None = None) -> Traversal:
    """Farthest-first traversal inside every group, one Spark pass per pick.

    Each pass finds, per group, the point whose squared distance to its
    nearest pick is largest (ties to the lower ``point_id``) with a map-side
    combined aggregate, then updates the running distance by a broadcast
    join with the new picks (one row per group).  A group stops at ``k``
    picks or when that distance is 0.  The running state is checkpointed
    every few passes, so a lost executor never replays the whole loop.
    """
    validate(k=k)
    g = F.col(group_col) if group_col else F.lit(0)
    pts = points.select(g.alias("_g"), "point_id", "coords")
    spark = points.sparkSession

    firsts = pts.groupBy("_g").agg(F.min(F.struct(_start_key(seed), "point_id", "coords")).alias("_s")).collect()
    trav = Traversal({r["_g"]: [(r["_s"]["point_id"], list(r["_s"]["coords"]))] for r in firsts})
    if not trav.picks:
        trav.state = pts.withColumn("d2", F.lit(0.0)).withColumn("near", F.lit(0))
        return trav

    def pick_table(new):
        return F.broadcast(spark.createDataFrame(
            [(grp, rank, coords) for grp, (rank, coords) in new.items()],
            "_g int, _rank int, _c array<double>"))

    first = pick_table({grp: (0, p[0][1]) for grp, p in trav.picks.items()})
    state = (pts.join(first, "_g")
             .select("_g", "point_id", "coords",
                     squared_distance("coords", "_c").alias("d2"), F.lit(0).alias("near"))
             .persist())
    previous = None
    for step in range(1, k):
        best = (state.groupBy("_g")
                .agg(F.max(F.struct("d2", (-F.col("point_id")).alias("neg_id"), "coords"))
                     .alias("_b"))
                .collect())
        if previous is not None:
            previous.unpersist()
            previous = None
        new = {}
        for r in best:
            grp, b = r["_g"], r["_b"]
            if len(trav.picks[grp]) < k and b["d2"] > 0:
                trav.picks[grp].append((-b["neg_id"], list(b["coords"])))
                new[grp] = (step, list(b["coords"]))
        if not new:
            break
        upd = state.join(pick_table(new), "_g", "left").withColumn(
            "_nd", F.when(F.col("_c").isNotNull(), squared_distance("coords", "_c")))
        closer = F.col("_nd").isNotNull() & (F.col("_nd") < F.col("d2"))
        nxt = upd.select("_g", "point_id", "coords",
                         F.when(closer, F.col("_nd")).otherwise(F.col("d2")).alias("d2"),
                         F.when(closer, F.col("_rank")).otherwise(F.col("near")).alias("near"))
        nxt = cut_lineage(nxt) if step % CHECKPOINT_EVERY == 0 else nxt.persist()
        previous, state = state, nxt
    trav.state = state
    return trav


def _squared_distance_to_nearest(xs: list[str], picks: list) -> Column:
    """Squared distance of the point in columns ``xs`` to the nearest pick."""
    centers = np.array([c for _, c in picks])

    @F.arrow_udf(DoubleType())
    def nearest(*columns: pa.Array) -> pa.Array:
        x = np.stack([c.to_numpy() for c in columns], axis=1)
        d2 = _sq_to(x, centers[0])
        for c in centers[1:]:
            np.minimum(d2, _sq_to(x, c), out=d2)
        return pa.array(d2)

    return nearest(*xs)


def _spread_picks(pts: DataFrame, k: int, dim: int, seed: int | None = None) -> list:
    """Farthest-first picks as ``(point_id, coords)``, several from each pass over the points.

    A pass brings the ``FAR_POINTS`` points that are farthest from the picks so far.  Distances only
    shrink, so while one of these is farther than the last of them was, no other point can be the next pick.
    """
    xs = [f"x{i}" for i in range(dim)]
    flat = pts.select("point_id", *[F.coalesce(F.col("coords")[i], F.lit(0.0)).alias(x) for i, x in enumerate(xs)])
    flat = flat.persist()
    try:
        first = flat.agg(F.min(F.struct(_start_key(seed), "point_id", *xs))).first()[0]
        picks = [(first["point_id"], [float(first[x]) for x in xs])]
        while len(picks) < k:
            far = (flat.withColumn("d2", _squared_distance_to_nearest(xs, picks))
                   .orderBy(F.desc("d2"), "point_id").limit(FAR_POINTS).toPandas())
            others = far["d2"].iloc[-1] if len(far) == FAR_POINTS else 0.0
            far = far.sort_values("point_id")
            ids, x, d2 = far["point_id"].to_numpy(), far[xs].to_numpy(float), far["d2"].to_numpy(copy=True)
            at = int(np.argmax(d2))
            if d2[at] == 0:
                break
            while True:
                picks.append((int(ids[at]), x[at].tolist()))
                np.minimum(d2, _sq_to(x, x[at]), out=d2)
                at = int(np.argmax(d2))
                if len(picks) == k or d2[at] <= others:
                    break
        return picks
    finally:
        flat.unpersist()


def farthest_first(points: DataFrame, k: int, seed: int | None = None) -> DataFrame:
    """``center_rank, point_id, coords``: k spread-out centers.

    Starts at the lowest ``point_id``, or with a ``seed`` at a point drawn by
    it; each next center is the point
    farthest (squared distance) from its nearest chosen center, ties to the
    lower ``point_id``; stops early when that distance is 0.
    """
    validate(k=k)
    pts, dim = checked_points(points)
    picks = _spread_picks(pts, k, dim, seed)
    return points.sparkSession.createDataFrame(
        [(rank, pid, coords) for rank, (pid, coords) in enumerate(picks)],
        "center_rank int, point_id long, coords array<double>")


# --------------------------------------------------------------------------
# Round 1: weighted coreset per bucket
# --------------------------------------------------------------------------

CORESET_SCHEMA = "bucket int, center_rank int, point_id long, coords array<double>, weight long"


def _sq_to(X: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distances of every row of X to c, summed in dimension order."""
    acc = np.zeros(X.shape[0])
    for i in range(X.shape[1]):
        d = X[:, i] - c[i]
        acc = acc + d * d
    return acc


def _bucket_coresets(sizes: tuple[int, ...], xs: list[str]):
    """Per-bucket farthest-first with the weighted picks at every wanted size.

    Picks are prefix-consistent (the first s picks of a longer traversal are
    the traversal for s), so one traversal to the largest size gives every
    smaller coreset; its weights are taken when the traversal reaches it.
    Coordinates come as plain columns ``xs``: arrays would take several times the memory.
    """
    wanted = sorted(set(sizes))
    m = wanted[-1]

    def summarize(points: pa.Table) -> pa.Table:
        order = np.argsort(points["point_id"].to_numpy(), kind="stable")
        ids = points["point_id"].to_numpy()[order]
        X = np.empty((len(xs), len(ids))).T
        for i, x in enumerate(xs):
            X[:, i] = points[x].to_numpy()[order]
        first = int(np.argmin(points["key"].to_numpy()[order]))
        d2 = _sq_to(X, X[first])
        near = np.zeros(len(X), dtype=np.int64)
        picks = [first]
        taken = {}
        if 1 in wanted:
            taken[1] = np.bincount(near, minlength=1)
        while len(picks) < m:
            j = int(np.argmax(d2))
            if d2[j] == 0:
                break
            nd = _sq_to(X, X[j])
            closer = nd < d2
            near[closer] = len(picks)
            np.minimum(d2, nd, out=d2)
            picks.append(j)
            if len(picks) in wanted:
                taken[len(picks)] = np.bincount(near, minlength=len(picks))
        final = np.bincount(near, minlength=len(picks))
        frames = []
        for size in wanted:
            weights = taken.get(size, final)
            chosen = picks[:len(weights)]
            frames.append(pa.table({
                "size": pa.array([size] * len(chosen), pa.int32()),
                "bucket": pa.array([points["bucket"][0].as_py()] * len(chosen), pa.int32()),
                "center_rank": np.arange(len(chosen), dtype=np.int32),
                "point_id": ids[chosen],
                "coords": [X[p].tolist() for p in chosen],
                "weight": weights.astype(np.int64),
            }))
        return pa.concat_tables(frames)
    return summarize


CORESETS_SCHEMA = "size int, " + CORESET_SCHEMA


def weighted_coresets(points: DataFrame, sizes: list[int], buckets: int,
                      seed: int | None = None) -> DataFrame:
    """``size`` plus the columns of :func:`weighted_coreset`, for several sizes.

    When the buckets fit one task each, a single traversal per bucket yields
    every size; otherwise each size is computed by the distributed passes.
    """
    for m in sizes:
        validate(k=m, buckets=buckets)
    pts, dim = checked_points(points)
    keyed = pts.withColumn("bucket", bucket_of(buckets, seed))
    largest = keyed.groupBy("bucket").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    if largest <= MAX_BUCKET_POINTS:
        xs = [f"x{i}" for i in range(dim)]
        spread = (keyed.select("bucket", "point_id", _start_key(seed),
                               *[F.col("coords")[i].alias(x) for i, x in enumerate(xs)])
                  .repartitionById(buckets, "bucket"))
        return spread.groupBy("bucket").applyInArrow(_bucket_coresets(tuple(sizes), xs), CORESETS_SCHEMA)
    frames = [_coreset_by_passes(keyed, m, seed).select(F.lit(m).alias("size"), "*")
              for m in sorted(set(sizes))]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def weighted_coreset(points: DataFrame, m: int, buckets: int,
                     seed: int | None = None) -> DataFrame:
    """``bucket, center_rank, point_id, coords, weight``: m weighted picks per bucket.

    Each non-empty bucket (see :func:`bucket_points`) runs farthest-first
    traversal from its lowest id (with a ``seed``, from a point drawn by it); a pick's weight is the number of the
    bucket's points whose nearest pick (squared distance, ties to the lower
    rank) it is.  Buckets small enough for one task (their sizes are counted
    first) are summarised there with NumPy, one ``applyInArrow`` group per
    bucket placed one per task by ``repartitionById``; otherwise the
    traversal runs as distributed passes.  Weights sum to the number of
    points.
    """
    return weighted_coresets(points, [m], buckets, seed).drop("size")


def _coreset_by_passes(keyed: DataFrame, m: int, seed: int | None = None) -> DataFrame:
    trav = farthest_first_passes(keyed, m, group_col="bucket", seed=seed)
    spark = keyed.sparkSession
    picks = spark.createDataFrame(
        [(grp, rank, pid, coords) for grp, ps in trav.picks.items()
         for rank, (pid, coords) in enumerate(ps)],
        "bucket int, center_rank int, point_id long, coords array<double>")
    weights = (trav.state.groupBy(F.col("_g").alias("bucket"), F.col("near").alias("center_rank"))
               .agg(F.count(F.lit(1)).alias("weight")))
    return picks.join(weights, ["bucket", "center_rank"], "left").select(
        "bucket", "center_rank", "point_id", "coords",
        F.coalesce("weight", F.lit(0)).cast("long").alias("weight"))


def ordered_coreset(coreset: DataFrame) -> DataFrame:
    """The coreset with ``order_key``: its place in (bucket, center_rank) order.

    A coreset has at most ``buckets * m`` rows, so one ordered window is fine.
    """
    w = Window.orderBy("bucket", "center_rank")
    return coreset.withColumn("order_key", (F.row_number().over(w) - 1).cast("long"))


# --------------------------------------------------------------------------
# Round 2: greedy cover and radius search
# --------------------------------------------------------------------------

@dataclass
class Solution:
    centers: list            # [(point_id, coords)] in choice order
    initial_radius: float
    final_radius: float
    guesses: int
    uncovered_weight: int
    trace: list              # [(radius, centers, uncovered_weight)] per guess


def _first_distinct(X: np.ndarray, m: int) -> np.ndarray:
    _, first = np.unique(X, axis=0, return_index=True)
    return np.sort(first)[:m]


def half_min_gap(X: np.ndarray) -> float:
    """Half the smallest distance between two of the points; 0 for fewer than two."""
    n = len(X)
    if n < 2:
        return 0.0
    best = np.inf
    for i in range(n - 1):
        best = min(best, float(np.sqrt(_sq_to(X[i + 1:], X[i])).min()))
    return best / 2


def solve_in_memory(X: np.ndarray, w: np.ndarray, k: int, z: int, alpha: float) -> Solution:
    """The radius-doubling greedy cover on points already in one task.

    Rows of ``X`` are in order (earliest first); used for coresets, whose
    size is bounded by the parameters.
    """
    n = len(X)
    w = np.asarray(w, dtype=np.int64)
    dm = np.stack([np.sqrt(_sq_to(X, X[i])) for i in range(n)]) if n else np.zeros((0, 0))
    m = min(k + z + 1, n)
    r = half_min_gap(X[:m])
    r0 = r
    trace = []
    while True:
        r1, r2 = (1 + 2 * alpha) * r, (3 + 4 * alpha) * r
        covered = np.zeros(n, dtype=bool)
        centers = []
        left = int(w.sum())
        while len(centers) < k and left > 0:
            ball = ((dm <= r1) & ~covered[None, :]).astype(np.int64) @ w
            best = int(np.argmax(ball))
            centers.append(best)
            covered |= dm[best] <= r2
            left = int(w[~covered].sum())
        trace.append((r, len(centers), left))
        if left <= z:
            return Solution(centers, r0, r, len(trace), left, trace)
        r = half_min_gap(X[_first_distinct(X, k + z + 1)]) if r == 0 else 2 * r


SOLUTION_SCHEMA = ("center_rank int, point_id long, coords array<double>, "
                   "initial_radius double, final_radius double, guesses int, "
                   "uncovered_weight long, trace array<struct<radius:double,centers:int,"
                   "uncovered_weight:long>>")


def _solve_group(k: int, z: int, alpha: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("order_key", kind="stable")
        X = np.stack(pdf["coords"].to_numpy()).astype(float)
        sol = solve_in_memory(X, pdf["weight"].to_numpy(), k, z, alpha)
        trace = [{"radius": float(r), "centers": int(c), "uncovered_weight": int(u)}
                 for r, c, u in sol.trace]
        return pd.DataFrame({
            "center_rank": np.arange(len(sol.centers), dtype=np.int32),
            "point_id": pdf["point_id"].to_numpy()[sol.centers],
            "coords": [X[c].tolist() for c in sol.centers],
            "initial_radius": sol.initial_radius,
            "final_radius": sol.final_radius,
            "guesses": sol.guesses,
            "uncovered_weight": sol.uncovered_weight,
            "trace": [trace] * len(sol.centers),
        })
    return solve


def _solution_from_rows(rows) -> Solution:
    rows = sorted(rows, key=lambda r: r["center_rank"])
    r0 = rows[0]
    return Solution([(r["point_id"], list(r["coords"])) for r in rows],
                    r0["initial_radius"], r0["final_radius"], r0["guesses"],
                    r0["uncovered_weight"],
                    [(t["radius"], t["centers"], t["uncovered_weight"]) for t in r0["trace"]])


def initial_radius(points: DataFrame, k: int, z: int, order_col: str = "point_id") -> float:
    """Half the smallest distance among the first ``k + z + 1`` points (all if fewer)."""
    first = points.orderBy(order_col).limit(k + z + 1).select(order_col, "coords")
    a = first.select(F.col(order_col).alias("_a"), F.col("coords").alias("_ca"))
    b = first.select(F.col(order_col).alias("_b"), F.col("coords").alias("_cb"))
    row = (a.join(b, F.col("_a") < F.col("_b"))
           .agg(F.min(distance("_ca", "_cb")).alias("d")).first())
    return 0.0 if row is None or row["d"] is None else float(row["d"]) / 2


def _restart_radius(points: DataFrame, k: int, z: int, order_col: str) -> float:
    """Half the smallest gap among the first k+z+1 distinct coordinates."""
    distinct = points.groupBy("coords").agg(F.min(order_col).alias(order_col))
    return initial_radius(distinct, k, z, order_col)


def greedy_cover(points: DataFrame, k: int, radius: float, alpha: float = 0.0, *,
                 weight_col: str | None = None, order_col: str = "point_id",
                 dim: int | None = None) -> tuple[list, int]:
    """Up to ``k`` heaviest balls chosen greedily at a fixed radius, as Spark jobs.

    All points start uncovered.  While fewer than ``k`` centers are chosen and
    weight is uncovered, the point (covered or not) with the most uncovered
    weight within ``(1+2*alpha)*radius`` becomes a center (ties to the lowest
    ``order_col``), and everything within ``(3+4*alpha)*radius`` of it is
    covered.  Returns ``([(point_id, coords)], uncovered_weight)``.  See
    :mod:`lodestar.operators.cover` for how ball weights are computed.
    """
    validate(k=k, alpha=alpha)
    index = cover.PointIndex(points, dim or point_dimension(points), weight_col, order_col)
    try:
        return index.cover(k, radius, alpha)
    finally:
        index.close()


def _covers(index: cover.PointIndex, radii: Iterator[float], k: int, z: int, alpha: float,
            full_trace: bool) -> Iterator[tuple[float, tuple[list, int | None]]]:
    """Each radius with its cover, up to the first cover that leaves at most ``z``."""
    enough = [math.inf]

    def attempt(r: float) -> tuple[list, int | None]:
        # Covers at radii above one that is enough are not needed.
        found = index.cover(k, r, alpha, None if full_trace else z, wanted=lambda: r <= min(enough))
        if found[1] is not None and found[1] <= z:
            enough.append(r)
        return found

    started: deque = deque()
    with ThreadPoolExecutor(RADII_AT_ONCE) as pool:
        try:
            while True:
                while len(started) < RADII_AT_ONCE:
                    r = next(radii)
                    started.append((r, pool.submit(inheritable_thread_target(index.spark)(attempt), r)))
                r, running = started.popleft()
                found = running.result()
                yield r, found
                if found[1] is not None and found[1] <= z:
                    return
        finally:
            enough.append(-math.inf)
            pool.shutdown(cancel_futures=True)


def radius_search(points: DataFrame, k: int, z: int, alpha: float = 0.0, *,
                  weight_col: str | None = None, order_col: str = "point_id",
                  full_trace: bool = True) -> Solution:
    """k-center with z outliers by radius doubling over greedy covers.

    Guess 1 is ``initial_radius``; a cover leaving weight <= z is accepted,
    otherwise the radius doubles.  A failed radius of 0 restarts from half
    the smallest gap among the first k+z+1 distinct coordinates.  The points are
    indexed once for all covers, and a few radii are tried at the same time, because
    each cover is a chain of short jobs.  Without ``full_trace``, a cover is given up as soon
    as it is certain to fail (its trace row then has k centers and an
    unknown uncovered weight, ``None``).
    """
    validate(k=k, z=z, alpha=alpha)
    cached_before = points.is_cached
    pts = points if cached_before else points.persist()
    index = None
    try:
        index = cover.PointIndex(pts, point_dimension(pts), weight_col, order_col)
        r0 = initial_radius(pts, k, z, order_col)

        def radii() -> Iterator[float]:
            r = r0
            while True:
                yield r
                r = _restart_radius(pts, k, z, order_col) if r == 0 else 2 * r

        trace = []
        for r, (centers, left) in _covers(index, radii(), k, z, alpha, full_trace):
            trace.append((r, k if left is None else len(centers), left))
        return Solution(centers, r0, r, len(trace), left, trace)
    finally:
        if index is not None:
            index.close()
        if not cached_before:
            pts.unpersist()


def _solve_in_one_task(points: DataFrame, k: int, z: int, alpha: float,
                       weight_col: str | None, order_col: str) -> Solution:
    """The radius search on an input whose size the caller has bounded."""
    w = F.col(weight_col) if weight_col else F.lit(1)
    one = points.select("point_id", "coords", w.cast("long").alias("weight"),
                        F.col(order_col).alias("order_key"))
    rows = (one.groupBy(F.lit(0).alias("_one"))
            .applyInPandas(_solve_group(k, z, alpha), SOLUTION_SCHEMA).collect())
    return _solution_from_rows(rows)


def solve_coreset(coreset: DataFrame, k: int, z: int, alpha: float,
                  max_local: int = MAX_LOCAL_SOLVE) -> Solution:
    """Round 2: the radius search on a weighted coreset ordered by (bucket, rank).

    A coreset has at most ``buckets * (k + z + 1)`` rows; up to
    ``max_local`` it is solved in one task, beyond that by the distributed
    search.
    """
    ordered = ordered_coreset(coreset).select("point_id", "coords", "weight", "order_key")
    if ordered.count() <= max_local:
        return _solve_in_one_task(require_valid_points(ordered, point_dimension(ordered)), k, z, alpha,
                                  "weight", "order_key")
    return radius_search(ordered, k, z, alpha, weight_col="weight", order_col="order_key")


def kcenter_outliers(points: DataFrame, k: int, z: int, buckets: int,
                     alpha: float = 2.0, seed: int | None = None) -> tuple[Solution, DataFrame]:
    """Two-round k-center with z outliers: coreset per bucket, then round 2.

    Returns the solution and the coreset (checkpointed in the shared folder).
    The coreset's weights are checked to sum to the number of points.
    """
    validate(k=k, z=z, buckets=buckets, alpha=alpha)
    coreset = cut_lineage(weighted_coreset(points, k + z + 1, buckets, seed))
    total = coreset.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    n = points.count()
    if total != n:
        raise AssertionError(f"coreset weights sum to {total}, expected {n}")
    return solve_coreset(coreset, k, z, alpha), coreset


def solution_frame(spark, sol: Solution, with_coords: bool = True) -> DataFrame:
    rows = [(rank, pid, coords, sol.initial_radius, sol.final_radius, sol.guesses,
             sol.uncovered_weight) for rank, (pid, coords) in enumerate(sol.centers)]
    df = spark.createDataFrame(rows, "center_rank int, point_id long, coords array<double>, "
                                     "initial_radius double, final_radius double, guesses int, "
                                     "uncovered_weight long")
    return df if with_coords else df.drop("coords")


def centers_list(sol: Solution) -> list:
    """``[(center_rank, point_id, coords)]`` for the geometry operators."""
    return [(rank, pid, coords) for rank, (pid, coords) in enumerate(sol.centers)]


def trace_frame(spark, sol: Solution) -> DataFrame:
    n = len(sol.trace)
    rows = [(i + 1, float(r), int(c), int(u), i == n - 1) for i, (r, c, u) in enumerate(sol.trace)]
    return spark.createDataFrame(
        rows, "guess int, radius double, centers int, uncovered_weight long, accepted boolean")
