"""Physical-plan checks: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import pytest

from lodestar.plans import cluster_jobs, retail_jobs, text_jobs
from conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.mark.parametrize("job", [text_jobs.word_count, text_jobs.corpus_report,
                                 text_jobs.top_words, retail_jobs.product_popularity,
                                 retail_jobs.top_products, retail_jobs.popularity_by_country,
                                 retail_jobs.transaction_rejects, cluster_jobs.nearest_center,
                                 cluster_jobs.ball_weights])
def test_no_python_in_plan(spark, tables, job):
    p = plan(job(spark, tables))
    assert "Python" not in p and "ArrowEval" not in p


def test_top_n_without_full_sort(spark, tables):
    for job in (retail_jobs.top_products, text_jobs.top_words, cluster_jobs.farthest_points):
        p = plan(job(spark, tables))
        assert "TakeOrderedAndProject" in p


def test_nearest_center_does_not_shuffle_points(spark, tables):
    p = plan(cluster_jobs.nearest_center(spark, tables))
    assert "Exchange" not in p
    assert "WholeStageCodegen" in p or "*(" in p


def test_popularity_combines_before_each_shuffle(spark, tables):
    p = plan(retail_jobs.product_popularity(spark, tables))
    assert p.count("Exchange hashpartitioning") == 2
    assert "partial_count" in p
    # The filter and the column pruning reach the Parquet scan.
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,0)" in p
    assert "ReadSchema: struct<product_id:string,quantity:int,customer_id:bigint>" in p


def test_top_per_country_limits_before_shuffle(spark, tables):
    p = plan(retail_jobs.top_products_per_country(spark, tables))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_popularity_report_reuses_pair_shuffle(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(retail_jobs.popularity_report_plan(retail_jobs.feed(spark, tables)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in p
