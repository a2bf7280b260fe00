"""Global positions computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodestar.operators.ordering import with_position


def test_positions_follow_sort_order_across_partitions(spark):
    ids = [f"p{(i * 7919) % 5003:05d}" for i in range(5003)]
    df = spark.createDataFrame([(i,) for i in ids], "product_id string").repartition(13)
    rows = with_position(df, ["product_id"], "position").collect()
    got = sorted((r["position"], r["product_id"]) for r in rows)
    assert got == list(enumerate(sorted(ids), start=1))


def test_positions_start_at_zero_and_handle_one_partition(spark):
    df = spark.range(10).select((F.col("id") * 3).alias("v")).coalesce(1)
    rows = with_position(df, ["v"], "pos", start=0).collect()
    assert sorted((r["pos"], r["v"]) for r in rows) == [(i, 3 * i) for i in range(10)]


def test_positions_of_empty_input(spark):
    df = spark.createDataFrame([], "v long")
    assert with_position(df, ["v"], "pos").count() == 0
