"""Intermediate tables and bounded filters that several operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from lodestar.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared checkpoint folder and reads it back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before, and work shared by several steps is done once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a table that is needed inside the ``with`` block only."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


class HashFilter:
    """Says for 64-bit hashes whether they may belong to a set.

    A member always passes.  Others pass more often the fuller the filter is,
    so it only thins out rows before an exact step.  Its size is fixed by
    ``bits`` (2 ** bits / 8 bytes), whatever the size of the set, and so it can
    be broadcast.
    """

    def __init__(self, hashes: DataFrame, column: str, bits: int = 24):
        slot = F.shiftrightunsigned(column, 64 - bits)
        words = (hashes.select(F.shiftrightunsigned(slot, 6).cast("int").alias("word"),
                               slot.alias("slot"))
                 .groupBy("word")
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
                 .toArrow())   # at most 2 ** (bits - 6) rows
        table = np.zeros(1 << (bits - 6), dtype=np.uint64)
        table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
        self._bits = bits
        self._table = hashes.sparkSession.sparkContext.broadcast(table)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - self._bits)
        found = self._table.value[slots >> np.uint64(6)] >> (slots & np.uint64(63))
        return (found & np.uint64(1)).astype(bool)

    def may_hold(self, hashes: Column) -> Column:
        """The same answer for a column of 64-bit hashes."""
        @F.arrow_udf(BooleanType())
        def test(h: pa.Array) -> pa.Array:
            return pa.array(self(h.to_numpy(zero_copy_only=False).view(np.uint64)))

        return test(hashes)


def texts_by_id(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; rows without a ``doc_id`` are left out."""
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
            .where(F.col("doc_id").isNotNull()))


def as_text(column: str) -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
