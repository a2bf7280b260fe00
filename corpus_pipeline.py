"""From raw documents to packed training sequences, in five stages.

Every stage takes what the one before it kept, written as Parquet and read
again, so a stage can be repeated without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import decontamination, near_copies, packing, quality, repeated_lines
from lodestar.llm.scratch import stored
from lodestar.llm.tokens import default_vocabulary
from lodestar.session import read_table

#: Words of the shortest benchmark items that are looked for.
LEAST_WORDS = 5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality ranking rejects, and rows without a ``doc_id``."""
    return quality.accepted(docs.where("doc_id IS NOT NULL"), read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that earlier lines match.

    A document that consisted of such lines alone is dropped; one that was
    empty before stays.
    """
    left = repeated_lines.remove_repeated_lines(docs)
    left = left.where((F.col("n_removed") == 0) | (F.regexp_replace("text", r"\s", "") != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars"))
                               .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near-duplicates."""
    later = near_copies.near_copies(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share ten neighbouring words, or a whole shorter item, with the benchmark.

    Items of fewer than five words are not looked for: ordinary text holds them too.
    """
    hits = decontamination.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"),
                                          least_words=LEAST_WORDS)
    hit = hits.where("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.training_sequences(docs, default_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
