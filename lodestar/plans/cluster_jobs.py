"""Distance and clustering jobs over ``feature_points`` (7-D) and
``geo_points`` (2-D) in a tables folder.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Defaults are
the usual parameters of the clustering report: k = 10 centers, z = 150
outliers, L = 16 buckets, alpha = 2 for the two-round method and alpha = 0
for the direct one.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import clustering as C
from lodestar.operators import geometry as G
from lodestar.operators import neighbours, rangejoin, retail
from lodestar.session import cut_lineage, read_table, scratch_path, table_exists, write_report
from lodestar.sources import points as points_src
from lodestar.streaming.jobs import LINE_COLUMNS

log = logging.getLogger(__name__)

K, Z, BUCKETS, ALPHA_TWO_ROUND, ALPHA_DIRECT = 10, 150, 16, 2.0, 0.0
FIXED_CENTERS = 10


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 7-D ``feature_points`` table."""
    return read_table(spark, tables_dir, "feature_points").select("point_id", "coords")


def geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2-D ``geo_points`` table."""
    return read_table(spark, tables_dir, "geo_points").select("point_id", "coords")


def lowest_id_centers(points: DataFrame, n: int = FIXED_CENTERS) -> DataFrame:
    """The ``n`` points with the lowest ids as centers ranked 0..n-1."""
    first = points.orderBy("point_id").limit(n).collect()
    spark = points.sparkSession
    return spark.createDataFrame([(i, r["point_id"], list(r["coords"])) for i, r in enumerate(first)],
                                 "center_rank int, point_id long, coords array<double>")


# -- raw point files ---------------------------------------------------------

def point_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``point_feed`` table: one line of a point file per row."""
    return read_table(spark, tables_dir, "point_feed")


def scan_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses the raw point files; rejected lines are quarantined with a reason.

    Writes ``rejects`` and ``points`` under ``out_dir`` (a fresh folder in
    the checkpoint location by default) and returns the written points.
    """
    raw = point_feed(spark, tables_dir)
    out = out_dir or scratch_path(spark, "points")
    points_src.point_rejects(raw).write.mode("errorifexists").parquet(f"{out}/rejects")
    points_src.parse_points(raw).write.mode("errorifexists").parquet(f"{out}/points")
    return spark.read.parquet(f"{out}/points")


def point_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw point line the parser rejects, with its reason."""
    return points_src.point_rejects(point_feed(spark, tables_dir))


def point_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point file: dimension, accepted lines and rejects by reason."""
    return points_src.point_file_summary(point_feed(spark, tables_dir))


# -- distances -------------------------------------------------------------

def distance_to_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared and plain distance of every 7-D point to the origin."""
    return G.with_distance(features(spark, tables_dir), [0.0] * 7)


def pairwise_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every unordered pair of 2-D points (quadratic by definition)."""
    return G.pairwise_distances(geo(spark, tables_dir))


def nearest_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 7-D point's nearest center among the ten lowest ids, and the distance."""
    pts = features(spark, tables_dir)
    return G.nearest_center(pts, lowest_id_centers(pts))


def ball_weights(spark: SparkSession, tables_dir: str, radius: float = 0.01) -> DataFrame:
    """Points within ``radius`` of every 2-D point (closed ball, itself included)."""
    return rangejoin.ball_weights(geo(spark, tables_dir), radius, dim=2)


def nearest_neighbours(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest other points of every 2-D point, to find dense and lonely places."""
    return neighbours.nearest_neighbours(geo(spark, tables_dir), k, dim=2)


def uncovered_points(spark: SparkSession, tables_dir: str, radius: float = 0.05) -> DataFrame:
    """2-D points farther than ``radius`` from all ten lowest-id centers."""
    pts = geo(spark, tables_dir)
    return G.uncovered_points(pts, lowest_id_centers(pts), radius)


def center_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points nearest to each of the ten lowest-id centers, zero included."""
    pts = features(spark, tables_dir)
    return G.center_weights(pts, lowest_id_centers(pts))


def farthest_points(spark: SparkSession, tables_dir: str, n: int = Z + 1) -> DataFrame:
    """The ``n`` points farthest from their nearest fixed center, ranked."""
    pts = features(spark, tables_dir)
    return G.farthest_points(pts, lowest_id_centers(pts), n)


def kcenter_objective(spark: SparkSession, tables_dir: str, z: int = Z) -> DataFrame:
    """The (z+1)-th largest nearest-center distance for the fixed centers."""
    pts = features(spark, tables_dir)
    return G.kcenter_objective(pts, lowest_id_centers(pts), z)


def objective_by_z(spark: SparkSession, tables_dir: str, z_max: int = Z) -> DataFrame:
    """The fixed centers' objective for every outlier budget 0..z_max."""
    pts = features(spark, tables_dir)
    return G.objective_by_z(pts, lowest_id_centers(pts), z_max)


def bucket_points(spark: SparkSession, tables_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Every point's bucket: ``point_id`` modulo ``buckets``."""
    return C.bucket_points(features(spark, tables_dir), buckets)


# -- farthest-first and coresets ---------------------------------------------

def farthest_first(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """k spread-out centers of the 7-D points by farthest-first traversal."""
    return C.farthest_first(features(spark, tables_dir), k)


def weighted_coreset(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z,
                     buckets: int = BUCKETS) -> DataFrame:
    """Round 1 on its own, with the weights checked against the point count."""
    pts = features(spark, tables_dir)
    coreset = cut_lineage(C.weighted_coreset(pts, k + z + 1, buckets))
    total = coreset.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    n = pts.count()
    if total != n:
        raise AssertionError(f"coreset weights sum to {total}, expected {n}")
    return coreset


def farthest_first_report(spark: SparkSession, tables_dir: str, k: int = K,
                          z: int = Z) -> DataFrame:
    """Plain k-center by farthest-first, with its objective at z = 0 and at z."""
    pts = features(spark, tables_dir).persist()
    centers = C.farthest_first(pts, k).collect()
    cs = [(r["center_rank"], r["point_id"], list(r["coords"])) for r in centers]
    top = G.farthest_points(pts, cs, z + 1).collect()
    pts.unpersist()
    z0 = top[0]["distance"] if top else 0.0
    zz = top[z]["distance"] if len(top) > z else 0.0
    return spark.createDataFrame([(len(cs), float(z0), float(zz))],
                                 f"centers int, objective_z0 double, objective_z{z} double")


def initial_radius(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z) -> DataFrame:
    """Half the smallest distance among the k+z+1 lowest-id points."""
    r = C.initial_radius(features(spark, tables_dir), k, z)
    return spark.createDataFrame([(r,)], "initial_radius double")


# -- the direct solver on 2-D points -----------------------------------------

def greedy_cover(spark: SparkSession, tables_dir: str, k: int = K, radius: float = 0.01,
                 alpha: float = ALPHA_DIRECT) -> DataFrame:
    """The greedy cover of the 2-D points at a fixed radius and its uncovered weight."""
    centers, left = C.greedy_cover(geo(spark, tables_dir), k, radius, alpha, dim=2)
    return spark.createDataFrame([(i, pid, left) for i, (pid, _) in enumerate(centers)],
                                 "center_rank int, point_id long, uncovered_weight long")


def _direct(spark, tables_dir, k, z, alpha, full_trace=False) -> C.Solution:
    return C.radius_search(geo(spark, tables_dir), k, z, alpha, full_trace=full_trace)


def weighted_kcenter_outliers(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z,
                              alpha: float = ALPHA_DIRECT) -> DataFrame:
    """k-center with z outliers solved directly on the 2-D points."""
    sol = _direct(spark, tables_dir, k, z, alpha)
    return C.solution_frame(spark, sol, with_coords=False)


def radius_search_trace(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z,
                        alpha: float = ALPHA_DIRECT) -> DataFrame:
    """Every radius guess of the direct search with its cover's outcome."""
    return C.trace_frame(spark, _direct(spark, tables_dir, k, z, alpha, full_trace=True))


def sequential_kcenter_report(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z,
                              alpha: float = ALPHA_DIRECT) -> DataFrame:
    """The direct solution's report row: radii, guesses and objective."""
    pts = geo(spark, tables_dir).persist()
    try:
        n = pts.count()
        sol = C.radius_search(pts, k, z, alpha, full_trace=False)
        obj = G.kcenter_objective(pts, C.centers_list(sol), z).first()["objective"]
    finally:
        pts.unpersist()
    return spark.createDataFrame(
        [(n, k, z, sol.initial_radius, sol.final_radius, sol.guesses, float(obj))],
        "n long, k int, z int, initial_radius double, final_radius double, guesses int, "
        "objective double")


def cluster_assignments_direct(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z,
                               alpha: float = ALPHA_DIRECT) -> DataFrame:
    """Every 2-D point with its nearest center of the direct solution and an outlier flag."""
    sol = _direct(spark, tables_dir, k, z, alpha)
    return assignments(geo(spark, tables_dir), C.centers_list(sol), z)


# -- the two-round method on 7-D points --------------------------------------

@dataclass
class KCenterRun:
    report: DataFrame
    timings: dict
    solution: C.Solution


def kcenter_job(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z,
                buckets: int = BUCKETS, alpha: float = ALPHA_TWO_ROUND) -> KCenterRun:
    """The whole two-round job: read and cache, round 1, round 2, objective.

    Phase times (seconds) are logged and returned with the one-row report.
    """
    t0 = time.perf_counter()
    pts = features(spark, tables_dir).persist()
    n = pts.count()
    t1 = time.perf_counter()
    coreset = cut_lineage(C.weighted_coreset(pts, k + z + 1, buckets))
    total = coreset.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    if total != n:
        raise AssertionError(f"coreset weights sum to {total}, expected {n}")
    t2 = time.perf_counter()
    sol = C.solve_coreset(coreset, k, z, alpha)
    t3 = time.perf_counter()
    obj = G.kcenter_objective(pts, C.centers_list(sol), z).first()["objective"]
    t4 = time.perf_counter()
    pts.unpersist()
    timings = {"read": t1 - t0, "round1": t2 - t1, "round2": t3 - t2, "objective": t4 - t3}
    log.info("kcenter phases (s): %s", timings)
    report = spark.createDataFrame(
        [(n, k, z, buckets, sol.initial_radius, sol.final_radius, sol.guesses, float(obj), *timings.values())],
        "n long, k int, z int, buckets int, initial_radius double, final_radius double, "
        "guesses int, objective double, read_seconds double, round1_seconds double, "
        "round2_seconds double, objective_seconds double")
    return KCenterRun(report, timings, sol)


def kcenter_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   k: int = K, z: int = Z, buckets: int = BUCKETS,
                   alpha: float = ALPHA_TWO_ROUND) -> DataFrame:
    """The two-round job's report row with the seconds of each phase, written under
    ``out_dir`` and returned."""
    return write_report(kcenter_job(spark, tables_dir, k, z, buckets, alpha).report, "kcenter_report", out_dir)


def kcenter_phase_timings(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          k: int = K, z: int = Z, buckets: int = BUCKETS,
                          alpha: float = ALPHA_TWO_ROUND) -> DataFrame:
    """Seconds of every phase of one two-round run, with its size and parameters.

    They are added to the table ``kcenter_phase_timings`` under ``out_dir``, with the run's
    id and start time, so that runs can be compared.
    """
    started, run_id = datetime.now(timezone.utc), uuid.uuid4().hex
    run = kcenter_job(spark, tables_dir, k, z, buckets, alpha)
    n = run.report.first()["n"]
    names = {"read": "read", "round1": "round_1", "round2": "round_2", "objective": "objective"}
    rows = [(names[p], float(s), n, k, z, buckets) for p, s in run.timings.items()]
    timings = spark.createDataFrame(rows, "phase string, seconds double, n long, k int, z int, buckets int")
    path = f"{out_dir or scratch_path(spark, 'timings')}/kcenter_phase_timings"
    (timings.withColumns({"run_id": F.lit(run_id), "started": F.lit(started)}).coalesce(1)
     .write.mode("append").parquet(path))
    return spark.read.parquet(path).where(F.col("run_id") == run_id).drop("run_id", "started")


# -- a stored solution for points that arrive later ---------------------------

def write_model(spark: SparkSession, tables_dir: str, model_dir: str, k: int = K, z: int = Z,
                buckets: int = BUCKETS, alpha: float = ALPHA_TWO_ROUND) -> None:
    """Writes the two-round solution's centers, and the largest distance that is no outlier's."""
    run = kcenter_job(spark, tables_dir, k, z, buckets, alpha)
    limit = run.report.first()["objective"]
    (C.solution_frame(spark, run.solution).select("center_rank", "point_id", "coords", F.lit(limit).alias("limit"))
     .coalesce(1).write.mode("errorifexists").parquet(model_dir))


def label_points(points: DataFrame, model: DataFrame, keep: tuple[str, ...] = ("source", "line_no")) -> DataFrame:
    """``keep`` columns, nearest center, distance and outlier flag of every point.

    ``model`` is the table of :func:`write_model`.  A point farther from its center than the limit
    fits no cluster.
    """
    limit = model.first()["limit"]
    return (G.nearest_center(points, model, keep=keep).select(*keep, "center_rank", "distance")
            .withColumn("is_outlier", F.col("distance") > F.lit(limit)))


def cluster_new_points(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Labels the 7-D points of the raw point files with the centers of ``feature_points``.

    The solution is read from ``model_dir``, and computed and written there only if there is none.
    Rejected lines are quarantined as in :func:`scan_points`.
    """
    model = model_dir or scratch_path(spark, "kcenter-model")
    if not table_exists(spark, model):
        write_model(spark, tables_dir, model)
    centers = spark.read.parquet(model)
    new = scan_points(spark, tables_dir, out_dir).where(F.size("coords") == len(centers.first()["coords"]))
    return label_points(new, centers)


def coreset_size_by_buckets(spark: SparkSession, tables_dir: str,
                            bucket_counts: tuple[int, ...] = (2, 4, 8, 16), k: int = K, z: int = Z,
                            alpha: float = ALPHA_TWO_ROUND) -> DataFrame:
    """Coreset rows, radius guesses and objective for several bucket counts, to choose one."""
    pts = features(spark, tables_dir).persist()
    try:
        rows = []
        for buckets in bucket_counts:
            sol, coreset = C.kcenter_outliers(pts, k, z, buckets, alpha)
            obj = G.kcenter_objective(pts, C.centers_list(sol), z).first()["objective"]
            rows.append((buckets, coreset.count(), sol.guesses, float(obj)))
    finally:
        pts.unpersist()
    return spark.createDataFrame(
        rows, "buckets int, coreset_rows long, guesses int, objective double")


def kcenter_by_seed(spark: SparkSession, tables_dir: str, seeds: tuple[int, ...] = (1, 2, 3, 4, 5),
                    k: int = K, z: int = Z, buckets: int = BUCKETS,
                    alpha: float = ALPHA_TWO_ROUND) -> DataFrame:
    """The two-round solution and its objective for several random splits of the points."""
    pts = features(spark, tables_dir).persist()
    try:
        rows = []
        for seed in seeds:
            sol, coreset = C.kcenter_outliers(pts, k, z, buckets, alpha, seed)
            # A bucket's weights add up to its points.
            largest = (coreset.groupBy("bucket").agg(F.sum("weight").alias("n"))
                       .agg(F.max("n")).first()[0])
            obj = G.kcenter_objective(pts, C.centers_list(sol), z).first()["objective"]
            rows.append((seed, [pid for pid, _ in sol.centers], largest, float(obj)))
    finally:
        pts.unpersist()
    return spark.createDataFrame(
        rows, "seed int, centers array<long>, largest_bucket long, objective double")


def _two_round(spark, tables_dir, k=K, z=Z, buckets=BUCKETS, alpha=ALPHA_TWO_ROUND):
    pts = features(spark, tables_dir)
    sol, _ = C.kcenter_outliers(pts, k, z, buckets, alpha)
    return pts, sol


def kcenter_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-round solution's centers with its radii and guesses."""
    _, sol = _two_round(spark, tables_dir)
    return C.solution_frame(spark, sol)


def cluster_assignments(spark: SparkSession, tables_dir: str, z: int = Z) -> DataFrame:
    """Every point with its nearest center and an outlier flag (the z farthest)."""
    pts, sol = _two_round(spark, tables_dir)
    return assignments(pts, C.centers_list(sol), z)


def assignments(pts: DataFrame, centers: list, z: int) -> DataFrame:
    """Nearest center of every point and an outlier flag for the ``z`` farthest."""
    near = G.nearest_center(pts, centers)
    spark = pts.sparkSession
    if z == 0:
        return near.withColumn("is_outlier", F.lit(False))
    far = G.farthest_points(pts, centers, z).select("point_id", F.lit(True).alias("_o"))
    return (near.join(F.broadcast(far), "point_id", "left")
            .select("point_id", "center_rank", "distance",
                    F.coalesce("_o", F.lit(False)).alias("is_outlier")))


def cluster_summary(spark: SparkSession, tables_dir: str, z: int = Z) -> DataFrame:
    """Members, radius and outliers of every cluster of the two-round solution."""
    pts, sol = _two_round(spark, tables_dir)
    cs = C.centers_list(sol)
    a = assignments(pts, cs, z)
    stats = a.groupBy("center_rank").agg(
        F.count(F.when(~F.col("is_outlier"), 1)).alias("members"),
        F.max(F.when(~F.col("is_outlier"), F.col("distance"))).alias("radius"),
        F.count(F.when(F.col("is_outlier"), 1)).alias("outliers"))
    table = spark.createDataFrame([(r, p) for r, p, _ in cs], "center_rank int, point_id long")
    return table.join(stats, "center_rank", "left").select(
        "center_rank", "point_id",
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        F.coalesce("radius", F.lit(0.0)).alias("radius"),
        F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))


def kcenter_objective_by_k(spark: SparkSession, tables_dir: str, k_max: int = K, z: int = Z,
                           buckets: int = BUCKETS, alpha: float = ALPHA_TWO_ROUND) -> DataFrame:
    """The two-round objective for every k in 1..k_max, to choose k.

    Round 1 runs once: one traversal per bucket gives the coresets of every
    size k + z + 1 (the picks of a shorter traversal are a prefix of the
    longer one), checkpointed and checked against the point count.
    """
    pts = features(spark, tables_dir).persist()
    rows = []
    try:
        n = pts.count()
        sizes = [k + z + 1 for k in range(1, k_max + 1)]
        coresets = cut_lineage(C.weighted_coresets(pts, sizes, buckets))
        totals = dict(coresets.groupBy("size").agg(F.sum("weight")).collect())
        if any(totals.get(m) != n for m in sizes):
            raise AssertionError(f"coreset weights {totals} do not all sum to {n}")
        for k in range(1, k_max + 1):
            coreset = coresets.where(F.col("size") == k + z + 1).drop("size")
            sol = C.solve_coreset(coreset, k, z, alpha)
            obj = G.kcenter_objective(pts, C.centers_list(sol), z).first()["objective"]
            rows.append((k, len(sol.centers), sol.final_radius, float(obj)))
    finally:
        pts.unpersist()
    return spark.createDataFrame(rows, "k int, centers int, final_radius double, objective double")


def kcenter_quality(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z,
                    buckets: int = BUCKETS, alpha: float = ALPHA_TWO_ROUND) -> DataFrame:
    """The two-round objective beside a bound that no choice of ``k`` centers can beat.

    Of k + z + 1 points, two that are no outliers share a center, so one of them is at least half their
    distance away from it.  Farthest-first picks are such points with large distances.
    """
    pts, sol = _two_round(spark, tables_dir, k, z, buckets, alpha)
    objective = G.kcenter_objective(pts, C.centers_list(sol), z).first()["objective"]
    picks = np.array([r["coords"] for r in C.farthest_first(pts, k + z + 1).collect()])
    bound = C.half_min_gap(picks) if len(picks) == k + z + 1 else 0.0
    return spark.createDataFrame([(float(objective), bound, objective / bound if bound else None)],
                                 "objective double, lower_bound double, ratio double")


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 5, z: int = 50, buckets: int = 4,
                      alpha: float = ALPHA_TWO_ROUND) -> DataFrame:
    """Customers in ``k`` groups by invoices, products and units bought, and those that fit no group.

    Sizes are compared by their logarithms.  Lines loaded twice or sent again count once.
    """
    lines = read_table(spark, tables_dir, "retail_rows").select(*LINE_COLUMNS).distinct()
    customers = cut_lineage(retail.customer_volumes(lines))
    logs = [F.round(F.log(c), 6) for c in ("invoices", "products", "units")]
    pts = customers.select(F.col("customer_id").alias("point_id"), F.array(*logs).alias("coords"))
    sol, _ = C.kcenter_outliers(pts, k, z, buckets, alpha)
    labels = assignments(pts, C.centers_list(sol), z).withColumnRenamed("point_id", "customer_id")
    return customers.join(labels, "customer_id")
