"""Clustering operators against brute-force NumPy versions of the same rules,
plus a small point set and edge cases."""

from __future__ import annotations

import itertools
import threading
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import bruteforce as B
from lodestar.operators import clustering as C
from lodestar.operators import geometry as G
from lodestar.plans import cluster_jobs
from conftest import data_dir

# Two loose groups, a tight one with a repeated point, and two strays.
SMALL = [(0.0, 0.0), (0.5, 0.25), (0.25, 0.75), (0.75, 0.5),
         (6.0, 0.5), (6.5, 0.0), (6.25, 1.0),
         (3.0, 7.0), (3.0, 7.0), (3.125, 7.0), (3.0, 7.125),
         (12.0, 9.0), (-5.0, 3.5)]


def points_df(spark, coords, ids=None):
    ids = list(range(len(coords))) if ids is None else ids
    return spark.createDataFrame([(int(i), [float(v) for v in c]) for i, c in zip(ids, coords)],
                                 "point_id long, coords array<double>")


def load(tables, name):
    import duckdb
    rows = duckdb.sql(f"SELECT point_id, coords FROM '{tables}/{name}.parquet' "
                      "ORDER BY point_id").fetchall()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)


@pytest.mark.parametrize("z", [0, 1, 2])
def test_small_set_direct(spark, z):
    X = np.array(SMALL)
    centers, trace = B.radius_search(X, np.ones(len(X)), 3, z, 0.0)
    sol = C.radius_search(points_df(spark, SMALL), 3, z, 0.0)
    assert [pid for pid, _ in sol.centers] == centers
    assert sol.guesses == len(trace) and B.isclose(sol.final_radius, trace[-1][0])
    got = G.kcenter_objective(points_df(spark, SMALL), C.centers_list(sol), z).first()[0]
    assert B.isclose(got, B.objective(X, X[centers], z))


def test_invalid_point_fails(spark):
    bad = points_df(spark, [*SMALL, (float("nan"), 1.0)])
    with pytest.raises(Exception):
        C.radius_search(bad, 3, 0, 0.0)


@pytest.mark.parametrize("buckets", [1, 2])
def test_small_set_coreset(spark, buckets):
    rows = C.weighted_coreset(points_df(spark, SMALL), 4, buckets).collect()
    got = sorted((r["bucket"], r["center_rank"], r["point_id"], r["weight"]) for r in rows)
    assert got == sorted(B.coreset(np.array(SMALL), np.arange(len(SMALL)), buckets, 4))


def test_farthest_first_matches_bruteforce(spark):
    tables = data_dir("sf0.01")
    ids, X = load(tables, "feature_points")
    want = [int(ids[i]) for i in B.farthest_first(X, 10)]
    got = cluster_jobs.farthest_first(spark, tables).orderBy("center_rank").collect()
    assert [r["point_id"] for r in got] == want


def test_coreset_matches_bruteforce(spark, monkeypatch):
    tables = data_dir("sf0.01")
    ids, X = load(tables, "feature_points")
    want = sorted(B.coreset(X, ids, 16, 161))
    got = cluster_jobs.weighted_coreset(spark, tables).collect()
    assert sorted((r["bucket"], r["center_rank"], r["point_id"], r["weight"]) for r in got) == want
    # The distributed traversal gives the same coreset.
    monkeypatch.setattr(C, "MAX_BUCKET_POINTS", 0)
    pts = cluster_jobs.features(spark, tables)
    got = C.weighted_coreset(pts, 40, 4).collect()
    assert sorted((r["bucket"], r["center_rank"], r["point_id"], r["weight"]) for r in got) \
        == sorted(B.coreset(X, ids, 4, 40))


def test_two_round_matches_bruteforce(spark):
    tables = data_dir("sf0.01")
    ids, X = load(tables, "feature_points")
    core = sorted(B.coreset(X, ids, 16, 161))
    index = {int(i): n for n, i in enumerate(ids)}
    CX = np.array([X[index[r[2]]] for r in core])
    CW = np.array([r[3] for r in core])
    centers, trace = B.radius_search(CX, CW, 10, 150, 2.0)
    report = cluster_jobs.kcenter_report(spark, tables).first()
    assert report["guesses"] == len(trace)
    assert B.isclose(report["final_radius"], trace[-1][0])
    assert B.isclose(report["objective"], B.objective(X, CX[centers], 150))
    got = cluster_jobs.kcenter_outliers(spark, tables).orderBy("center_rank").collect()
    assert [r["point_id"] for r in got] == [core[c][2] for c in centers]


def test_direct_search_matches_bruteforce(spark):
    tables = data_dir("sf0.001")
    ids, X = load(tables, "geo_points")
    centers, trace = B.radius_search(X, np.ones(len(X)), 10, 150, 0.0)
    pts = cluster_jobs.geo(spark, tables)
    sol = C.radius_search(pts, 10, 150, 0.0)
    assert [pid for pid, _ in sol.centers] == [int(ids[c]) for c in centers]
    assert [(t[1], t[2]) for t in sol.trace] == [(t[1], int(t[2])) for t in trace]
    assert all(B.isclose(a[0], b[0]) for a, b in zip(sol.trace, trace))


@pytest.mark.parametrize("radius", [0.003, 0.01, 0.05])
def test_pieces_are_cut_until_little_is_left_to_measure(spark, monkeypatch, radius):
    from lodestar.operators import cover
    monkeypatch.setattr(cover, "CELLS", 16)
    monkeypatch.setattr(cover, "MAX_DISTANCES", 500)
    tables = data_dir("sf0.001")
    ids, X = load(tables, "geo_points")
    want, left = B.greedy_cover(X, np.ones(len(X)), 10, radius, 0.0)
    got, got_left = C.greedy_cover(cluster_jobs.geo(spark, tables), 10, radius, 0.0)
    assert [pid for pid, _ in got] == [int(ids[c]) for c in want]
    assert got_left == left


def test_the_driver_keeps_few_pairs_of_pieces(spark, monkeypatch):
    from lodestar.operators import cover
    monkeypatch.setattr(cover, "CELL_POINTS", 8)
    monkeypatch.setattr(cover, "MAX_PAIRS", 200)
    seen = []
    heaviest = cover.PointIndex.heaviest
    monkeypatch.setattr(cover.PointIndex, "heaviest",
                        lambda index, pieces, *rest: seen.append(len(pieces.at)) or heaviest(index, pieces, *rest))
    X = np.random.default_rng(3).random((600, 2)).round(3)
    want, left = B.greedy_cover(X, np.ones(len(X)), 3, 0.1, 0.0)
    got, got_left = C.greedy_cover(points_df(spark, X.tolist()), 3, 0.1, 0.0)
    assert ([pid for pid, _ in got], got_left) == (want, left)
    assert 0 < max(seen) <= 200


def test_pieces_out_of_reach_are_measured_once(spark, monkeypatch):
    from lodestar.operators import cover
    monkeypatch.setattr(cover, "CELL_POINTS", 8)
    measured = []
    heaviest = cover.PointIndex.heaviest
    monkeypatch.setattr(cover.PointIndex, "heaviest",
                        lambda index, pieces, *rest: measured.extend(pieces.rows) or heaviest(index, pieces, *rest))
    # Places so far apart that no ball reaches two of them; every ball in a place holds all its points.
    X = np.random.default_rng(4).random((160, 2)).round(3) + 4000.0 * (np.arange(160) // 40)[:, None]
    want, left = B.greedy_cover(X, np.ones(len(X)), 4, 2.0, 0.0)
    got, got_left = C.greedy_cover(points_df(spark, X.tolist()), 4, 2.0, 0.0)
    assert ([pid for pid, _ in got], got_left) == (want, left) and left == 0
    assert len(measured) == len(set(measured))


def test_radii_are_tried_at_the_same_time(spark, monkeypatch):
    from lodestar.operators import cover
    calls, second, one = itertools.count(), threading.Event(), cover.PointIndex.cover

    def first_waits_for_second(*args, **kwargs):
        if next(calls):
            second.set()
        assert second.wait(30)
        return one(*args, **kwargs)

    monkeypatch.setattr(cover.PointIndex, "cover", first_waits_for_second)
    X = np.random.default_rng(5).random((40, 2)).round(3)
    centers, trace = B.radius_search(X, np.ones(len(X)), 3, 2, 0.0)
    sol = C.radius_search(points_df(spark, X.tolist()), 3, 2, 0.0)
    assert [pid for pid, _ in sol.centers] == centers
    assert [(t[1], t[2]) for t in sol.trace] == [(t[1], int(t[2])) for t in trace]


def test_direct_search_on_weighted_7d(spark):
    tables = data_dir("sf0.001")
    ids, X = load(tables, "feature_points")
    rng = np.random.default_rng(7)
    w = rng.integers(1, 5, len(X))
    centers, trace = B.radius_search(X, w, 4, 20, 2.0)
    pts = points_df(spark, X.tolist(), ids.tolist()).join(
        spark.createDataFrame([(int(i), int(v)) for i, v in zip(ids, w)], "point_id long, weight long"),
        "point_id")
    sol = C.radius_search(pts, 4, 20, 2.0, weight_col="weight")
    assert [pid for pid, _ in sol.centers] == [int(ids[c]) for c in centers]
    assert [(t[1], t[2]) for t in sol.trace] == [(t[1], int(t[2])) for t in trace]


def test_greedy_cover_matches_bruteforce(spark):
    tables = data_dir("sf0.001")
    ids, X = load(tables, "geo_points")
    want, left = B.greedy_cover(X, np.ones(len(X)), 10, 0.01, 0.0)
    got = cluster_jobs.greedy_cover(spark, tables).orderBy("center_rank").collect()
    assert [r["point_id"] for r in got] == [int(ids[c]) for c in want]
    assert all(r["uncovered_weight"] == left for r in got)


def test_initial_radius_matches_bruteforce(spark):
    tables = data_dir("sf0.01")
    _, X = load(tables, "feature_points")
    got = cluster_jobs.initial_radius(spark, tables).first()[0]
    assert B.isclose(got, B.initial_radius(X, 10, 150))


def test_duplicates_restart_from_distinct_points(spark):
    # Leading duplicates make the first radius 0; the search must restart
    # from the distinct points and terminate.
    coords = [(0.0, 0.0)] * 4 + [(5.0, 0.0), (0.0, 5.0), (5.0, 5.0), (9.0, 9.0)]
    pts = points_df(spark, coords)
    sol = C.radius_search(pts, 2, 1, 0.0)
    assert sol.initial_radius == 0.0 and sol.trace[0][0] == 0.0
    assert sol.uncovered_weight <= 1
    want, trace = B.radius_search(np.array(coords), np.ones(len(coords)), 2, 1, 0.0)
    assert [pid for pid, _ in sol.centers] == want
    assert len(sol.trace) == len(trace)


def test_few_points_and_large_z(spark):
    pts = points_df(spark, [(0.0, 0.0), (3.0, 4.0)])
    sol = C.radius_search(pts, 5, 0, 0.0)
    assert B.isclose(sol.initial_radius, 2.5) and len(sol.centers) >= 1
    assert G.kcenter_objective(pts, C.centers_list(sol), 5).first()[0] == 0.0


def test_parameter_checks(spark):
    pts = points_df(spark, SMALL)
    with pytest.raises(ValueError):
        C.radius_search(pts, 0, 1)
    with pytest.raises(ValueError):
        C.weighted_coreset(pts, 5, 0)


def test_coreset_weights_sum_to_points(spark):
    tables = data_dir("odd")
    core = cluster_jobs.weighted_coreset(spark, tables).collect()
    n = cluster_jobs.features(spark, tables).count()
    assert sum(r["weight"] for r in core) == n


def test_cluster_assignments_and_summary(spark):
    tables = data_dir("sf0.001")
    a = cluster_jobs.cluster_assignments(spark, tables).collect()
    s = cluster_jobs.cluster_summary(spark, tables).collect()
    report = cluster_jobs.kcenter_report(spark, tables).first()
    assert sum(r["is_outlier"] for r in a) == min(150, len(a))
    inliers = [r["distance"] for r in a if not r["is_outlier"]]
    assert abs(max(inliers, default=0.0) - report["objective"]) < 1e-12
    assert sum(r["members"] + r["outliers"] for r in s) == len(a)


def test_nearest_center_ties_go_to_lower_rank(spark):
    pts = points_df(spark, [(0.0, 0.0), (2.0, 0.0), (1.0, 0.0)])
    centers = [(0, 0, [0.0, 0.0]), (1, 1, [2.0, 0.0])]
    rows = {r["point_id"]: r for r in G.nearest_center(pts, centers).collect()}
    assert rows[2]["center_rank"] == 0 and rows[2]["distance"] == 1.0


def test_invalid_points_fail(spark):
    pts = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0])], "point_id long, coords array<double>")
    with pytest.raises(Exception):
        G.with_distance(pts, [0.0, 0.0]).collect()


def test_failure_bound_skips_only_failing_guesses(spark):
    tables = data_dir("sf0.001")
    pts = cluster_jobs.geo(spark, tables)
    full = C.radius_search(pts, 10, 150, 0.0, full_trace=True)
    quick = C.radius_search(pts, 10, 150, 0.0, full_trace=False)
    assert quick.centers == full.centers and quick.guesses == full.guesses
    assert quick.final_radius == full.final_radius
    for (r, c, u), (fr, fc, fu) in zip(quick.trace, full.trace):
        assert r == fr and c == fc and (u is None or u == fu)


def test_one_traversal_gives_every_coreset_size(spark):
    tables = data_dir("sf0.001")
    ids, X = load(tables, "feature_points")
    got = C.weighted_coresets(cluster_jobs.features(spark, tables), [3, 20, 40], 4).collect()
    for size in (3, 20, 40):
        rows = sorted((r["bucket"], r["center_rank"], r["point_id"], r["weight"])
                      for r in got if r["size"] == size)
        assert rows == sorted(B.coreset(X, ids, 4, size))


def test_objective_by_k_matches_separate_runs(spark):
    tables = data_dir("sf0.001")
    by_k = {r["k"]: r for r in cluster_jobs.kcenter_objective_by_k(spark, tables, k_max=3).collect()}
    pts = cluster_jobs.features(spark, tables)
    for k in (1, 2, 3):
        sol, _ = C.kcenter_outliers(pts, k, 150, 16, 2.0)
        obj = G.kcenter_objective(pts, C.centers_list(sol), 150).first()[0]
        assert by_k[k]["centers"] == len(sol.centers)
        assert by_k[k]["final_radius"] == sol.final_radius and by_k[k]["objective"] == obj


def test_bucket_is_summarised_in_little_memory():
    n, xs = 200_000, [f"x{i}" for i in range(7)]
    rng = np.random.default_rng(5)
    points = pa.table({"bucket": pa.array(np.zeros(n, np.int32)), "point_id": np.arange(n), "key": np.arange(n),
                       **{x: rng.random(n) for x in xs}})
    tracemalloc.start()
    coreset = C._bucket_coresets((5,), xs)(points)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(coreset["weight"].to_pylist()) == n
    assert peak < 200 * n   # seven coordinates take 56 bytes a point
