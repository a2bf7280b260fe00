"""Seeds, job parameters, many centers and repeated deliveries."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir, duck
from lodestar.__main__ import parameters
from lodestar.operators import clustering as C
from lodestar.operators import geometry as G
from lodestar.plans import cluster_jobs, retail_jobs


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def strided(spark, n=400):
    return spark.range(n).selectExpr("id * 16 as point_id",
                                     "array(cast(id % 20 as double), cast(id as double)) as coords")


def test_seed_fills_all_buckets_whatever_the_stride(spark):
    pts = strided(spark)
    assert C.bucket_points(pts, 16).select("bucket").distinct().count() == 1
    sizes = [r["count"] for r in C.bucket_points(pts, 16, seed=3).groupBy("bucket").count().collect()]
    assert len(sizes) == 16 and max(sizes) <= 50


def test_seeded_coreset_is_repeatable_and_whole(spark):
    def rows(seed, parts):
        found = C.weighted_coreset(strided(spark).repartition(parts), 5, 4, seed).collect()
        return sorted((r["bucket"], r["center_rank"], r["point_id"], r["weight"]) for r in found)

    one = rows(1, 2)
    assert one == rows(1, 7) != rows(2, 2)
    assert sum(r[3] for r in one) == 400


def test_seeded_traversal_is_the_same_by_both_ways(spark):
    pts = strided(spark)
    direct = [r["point_id"] for r in C.farthest_first(pts, 5, seed=2).orderBy("center_rank").collect()]
    passes = [p for p, _ in C.farthest_first_passes(pts, 5, seed=2).picks[0]]
    assert direct == passes


@pytest.mark.parametrize("n", [1, 2, 16, 17, 60])
def test_nearest_of_few_and_many_centers(spark, n):
    X = np.array([(i % 20, i) for i in range(400)], dtype=float)
    centers = [(i, i, [float(i % 7), float(i // 2 * 9)]) for i in range(n)]
    d = np.sqrt(((X[:, None, :] - np.array([c for _, _, c in centers])[None]) ** 2).sum(axis=2))
    got = G.nearest_center(strided(spark), centers).orderBy("point_id").collect()
    assert [r["center_rank"] for r in got] == d.argmin(axis=1).tolist()
    assert np.allclose([r["distance"] for r in got], d.min(axis=1), rtol=1e-12)


@pytest.mark.parametrize("bad", [[1.0], [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0], None])
def test_nearest_center_refuses_invalid_points(spark, bad):
    pts = spark.createDataFrame([(1, [0.0, 0.0]), (2, bad)], "point_id long, coords array<double>")
    for n in (2, 20):
        with pytest.raises(Exception, match="invalid point"):
            G.nearest_center(pts, [(i, i, [float(i), 0.0]) for i in range(n)]).collect()


def test_nearest_center_compiles_to_short_methods(spark, tables):
    plan = cluster_jobs.nearest_center(spark, tables)._jdf.queryExecution().executedPlan()
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(plan)
    sizes = [code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())]
    assert sizes and max(sizes) < 8000   # longer ones are never compiled to machine code


def test_refresh_counts_known_buyers_once(spark, tables):
    got = {r["product_id"]: (r["popularity_before"], r["popularity_after"])
           for r in retail_jobs.popularity_refresh(spark, tables).collect()}
    before = dict(duck(tables).execute(retail_jobs.POPULARITY_BEFORE_SQL).fetchall())
    assert {p: b for p, (b, _) in got.items() if b} == before
    both = set()
    from lodestar.sources.transactions import parse_transactions
    for rows in (retail_jobs.sales(spark, tables),
                 parse_transactions(retail_jobs.feed(spark, tables))):
        both |= {(r["product_id"], r["customer_id"]) for r in rows.collect()
                 if r["quantity"] is not None and r["quantity"] > 0 and r["customer_id"] is not None}
    after = {}
    for product, _ in both:
        after[product] = after.get(product, 0) + 1
    assert {p: a for p, (_, a) in got.items()} == after


def test_runs_with_several_splits(spark, tables):
    rows = cluster_jobs.coreset_size_by_buckets(spark, tables, (2, 16)).collect()
    report = cluster_jobs.kcenter_report(spark, tables).first()
    assert (rows[1]["guesses"], rows[1]["objective"]) == (report["guesses"], report["objective"])
    seeded = cluster_jobs.kcenter_by_seed(spark, tables, (1, 2)).collect()
    assert all(1 <= len(set(r["centers"])) <= 10 for r in seeded)


def test_direct_assignments_match_the_report(spark, tables):
    rows = cluster_jobs.cluster_assignments_direct(spark, tables).collect()
    inside = [r["distance"] for r in rows if not r["is_outlier"]]
    assert len(rows) - len(inside) == min(150, len(rows))
    report = cluster_jobs.sequential_kcenter_report(spark, tables).first()
    assert max(inside, default=0.0) == report["objective"]


def test_settings_become_typed_arguments():
    assert parameters(cluster_jobs.kcenter_report, ["k=5", "alpha=1.5"]) == {"k": 5, "alpha": 1.5}
    assert parameters(retail_jobs.popularity_report, ["h=0", "country=Germany"]) == {
        "h": 0, "country": "Germany"}
    with pytest.raises(ValueError):
        parameters(cluster_jobs.kcenter_report, ["size=5"])
