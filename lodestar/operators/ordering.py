"""Dense positions in a global sort order, computed without one big task.

A window such as ``row_number() OVER (ORDER BY key)`` moves every row into a
single partition.  Instead, rows are range-partitioned and sorted, each task
numbers its own rows, and a tiny table of per-partition counts (one row per
partition, a bound set by configuration) turns those numbers into global
positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import cut_lineage


def with_position(df: DataFrame, order_cols: list[str], name: str = "position",
                  start: int = 1) -> DataFrame:
    """Adds ``name``: the row's place in ``order_cols`` order, counted from ``start``.

    ``order_cols`` should identify rows uniquely; otherwise tied rows get
    distinct positions in an arbitrary order.
    """
    tagged = (df.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    # monotonically_increasing_id() puts the partition index in the upper 31 bits
    # and the row index within the partition in the lower 33 bits.
    tagged = tagged.withColumn(
        "_row", F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33))
    tagged = cut_lineage(tagged)

    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset",
                           F.coalesce(F.sum("_n").over(
                               Window.orderBy("_part").rowsBetween(
                                   Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_part", "_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_row") + F.lit(start))
            .drop("_part", "_row", "_offset"))
