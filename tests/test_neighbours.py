"""Nearest neighbours against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lodestar.operators import neighbours
from lodestar.plans import cluster_jobs

from conftest import assert_rows_equal, data_dir, duck

SCHEMA = "point_id long, coords array<double>"


def by_all_pairs(x: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for p in range(len(x)):
        gaps = x - x[p]
        d = np.sqrt(sum((gaps[:, i] * gaps[:, i] for i in range(x.shape[1])), np.zeros(len(x))))
        others = [q for q in np.lexsort((np.arange(len(x)), d)) if q != p][:k]
        rows += [(p, rank, int(q), float(d[q])) for rank, q in enumerate(others, 1)]
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    tables = data_dir(scale)
    got = cluster_jobs.nearest_neighbours(spark, tables).collect()
    assert_rows_equal(got, duck(tables).execute(neighbours.NEAREST_NEIGHBOURS_SQL).fetchall(), tol=0)


@pytest.mark.parametrize("dim", [1, 3])
def test_many_tiles_ties_and_crowds(spark, monkeypatch, dim):
    """A coarse grid gives ties, one place holds a third of all points, and some lie far away."""
    monkeypatch.setattr(neighbours, "TILE_PLACES", 10)
    monkeypatch.setattr(neighbours, "ASKING_PLACES", 7)
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.integers(0, 9, (300, dim)) / 4, np.zeros((200, dim)), rng.normal(0, 1, (90, dim)),
                        rng.normal(0, 1e4, (10, dim))])
    x = x[rng.permutation(len(x))]
    points = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], SCHEMA)
    got = neighbours.nearest_neighbours(points, 4, dim).collect()
    assert sorted(map(tuple, got)) == by_all_pairs(x, 4)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_points_than_neighbours(spark, n):
    x = np.arange(2.0 * n).reshape(n, 2)
    points = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], SCHEMA)
    assert sorted(map(tuple, neighbours.nearest_neighbours(points, 10, 2).collect())) == by_all_pairs(x, 10)
