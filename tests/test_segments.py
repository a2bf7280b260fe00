"""Customer segments and the quality bound against brute-force clustering."""

from __future__ import annotations

import numpy as np
import pytest

import bruteforce as B
from lodestar.plans import cluster_jobs

from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kcenter_quality(spark, scale):
    tables = data_dir(scale)
    x = np.array([r["coords"] for r in cluster_jobs.features(spark, tables).orderBy("point_id").collect()])
    picks = x[B.farthest_first(x, 161)]
    bound = min(float(np.sqrt(B.sq_dists_to(picks[i + 1:], picks[i])).min()) for i in range(len(picks) - 1)) / 2
    got = cluster_jobs.kcenter_quality(spark, tables).first()
    assert got["objective"] == cluster_jobs.kcenter_report(spark, tables).first()["objective"]
    assert got["lower_bound"] == (bound if len(picks) == 161 else 0.0)
    assert got["objective"] >= bound and got["ratio"] == got["objective"] / bound


def test_many_picks_from_few_passes(spark, monkeypatch):
    """Ties on a grid, repeated points, and fewer far points per pass than picks."""
    from lodestar.operators import clustering

    monkeypatch.setattr(clustering, "FAR_POINTS", 7)
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, (400, 2)).astype(float)
    points = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "point_id long, coords array<double>")
    for k in (1, 20, 60):
        got = clustering.farthest_first(points, k).orderBy("center_rank").collect()
        assert [r["point_id"] for r in got] == B.farthest_first(x, k)
