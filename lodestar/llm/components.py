"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id.

    ``links`` has two columns of one orderable type; self-links and repeated
    links do no harm, links with a null end are dropped.  Every round points
    each id's neighbours to its smallest neighbour, first the larger ones,
    then the smaller ones, until nothing changes.  A hub's links are merged
    before the shuffle and spread over tasks by adaptive skew handling.
    """
    a, b = links.columns
    now = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                 .distinct(), "links")
    size = _size(now)
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, now.select(F.col("v").alias("at"), F.col("u").alias("to"))
                             .unionByName(now.select(F.col("u").alias("at"), F.col("u").alias("to"))))
        small = _to_smallest(large, large.select(F.col("u").alias("at"), F.col("v").alias("to"))
                             .unionByName(large.select(F.col("u").alias("at"), F.col("u").alias("to"))))
        after = stored(small, "links")
        new_size = _size(after)
        if new_size == size:
            break
        now, size = after, new_size
    roots = after.select(F.col("v").alias("id")).distinct()
    return (after.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .unionByName(roots.withColumn("component", F.col("id"))))


def _to_smallest(around: DataFrame, moved: DataFrame) -> DataFrame:
    """Links every ``to`` of ``moved`` to the smallest id next to its ``at``."""
    least = (around.groupBy("u").agg(F.min("v").alias("m"))
             .select(F.col("u").alias("k"), F.least("k", "m").alias("m")))
    return (moved.join(least, F.col("at") == F.col("k"))
            .where(F.col("to") > F.col("m")).select(F.col("to").alias("u"), F.col("m").alias("v"))
            .distinct())


def _size(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
