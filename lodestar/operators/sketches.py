"""Bounded-memory estimates: distinct counts and heavy hitters.

* Distinct counts use Spark's HyperLogLog++ aggregate
  (``approx_count_distinct``), whose buffer has a fixed size per group.
* Heavy hitters use the Misra-Gries summary: each task keeps at most
  ``m`` counters, and summaries merge by adding counters (Agarwal et al.,
  "Mergeable summaries", PODS 2012).  Every dropped decrement is tracked, so
  the reported count is an upper bound that exceeds the true count by at
  most N / (m + 1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import token_array
from lodestar.operators.text import rank_rows
from lodestar.session import cut_lineage

# Relative standard deviation of the HyperLogLog++ estimates (16,384
# registers, about 13 KB per group); 5% is five standard deviations.
DISTINCT_RSD = 0.01


def approx_vocabulary_size(docs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row, ``distinct_words_estimate``: the estimated number of distinct tokens."""
    words = docs.select(F.explode(token_array("text")).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double")
                     .alias("distinct_words_estimate"))


def approx_popularity(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``product_id, popularity_estimate``: estimated distinct buyers per product.

    Kept rows are those of ``product_popularity``.  Each task holds one
    fixed-size sketch per product, and only sketches cross the shuffle.
    """
    kept = sales.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
    return kept.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("popularity_estimate"))


_SUMMARY_SCHEMA = "word string, c long, delta long"


def _misra_gries(m: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        delta = 0
        for batch in batches:
            counts = batch["word"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > m:
                cut = int(summary.nlargest(m + 1).iloc[-1])
                summary = summary - cut
                summary = summary[summary > 0]
                delta += cut
        yield pd.DataFrame({"word": summary.index.astype(object),
                            "c": summary.values.astype("int64"),
                            "delta": 0})
        yield pd.DataFrame({"word": [None], "c": [0], "delta": [delta]})
    return summarize


def heavy_hitter_summary(words: DataFrame, eps: float) -> DataFrame:
    """Merged Misra-Gries counters ``word, n_estimate`` over a ``word`` column.

    ``n_estimate`` is at least the true count and at most the true count
    plus ``eps * N`` for every word kept; a word not kept occurs at most
    ``eps * N`` times.
    """
    m = math.ceil(1.0 / eps)
    # Written once: both steps below read the same small summaries.
    summaries = cut_lineage(words.select("word").mapInPandas(_misra_gries(m), _SUMMARY_SCHEMA))
    delta = summaries.agg(F.coalesce(F.sum("delta"), F.lit(0)).alias("_delta"))
    counters = (summaries.where(F.col("word").isNotNull())
                .groupBy("word").agg(F.sum("c").alias("_c")))
    return counters.crossJoin(delta).select(
        "word", (F.col("_c") + F.col("_delta")).cast("long").alias("n_estimate"))


def approx_top_words(docs: DataFrame, n: int = 20, eps: float = 0.0005) -> DataFrame:
    """``rank, word, n_estimate``: the ``n`` most frequent words, estimated in one pass."""
    words = docs.select(F.explode(token_array("text")).alias("word"))
    order = [F.desc("n_estimate"), F.asc("word")]
    top = heavy_hitter_summary(words, eps).orderBy(*order).limit(n)
    return rank_rows(top, order).select("rank", "word", "n_estimate")
