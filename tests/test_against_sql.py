"""Every query with a SQL statement of the same result is compared with
DuckDB on the same Parquet tables."""

from __future__ import annotations

import pytest

from lodestar.operators import geometry, text
from lodestar.plans import cluster_jobs

from conftest import assert_rows_equal, duck


def test_pairwise_distances_small(spark, sf0001):
    got = cluster_jobs.pairwise_distances(spark, sf0001).collect()
    want = duck(sf0001).execute(geometry.PAIRWISE_DISTANCES_SQL).fetchall()
    assert_rows_equal(got, want)
