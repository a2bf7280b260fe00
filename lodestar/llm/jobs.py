"""Whole jobs over a folder of corpus tables, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (decontamination, exact_copies, filter_audit, near_copies, packing, quality,
                          repeated_lines, repeated_spans, secret_scan, source_divergence, token_counts,
                          toxicity, url_filter)
from lodestar.llm.tokens import default_vocabulary
from lodestar.session import read_table

#: Blocked and allowed hosts with path prefixes.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
             ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of at most 2,048 tokens."""
    return packing.packed_documents(read_table(spark, tables_dir, "documents"), default_vocabulary())


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents whose texts are equal apart from white space."""
    return exact_copies.exact_copies(read_table(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and lists the secrets in every document."""
    return secret_scan.secrets_by_document(read_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures how much of every document comes from benchmark items."""
    hits = decontamination.benchmark_hits(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))
    listed = F.encode(F.array_join("item_ids", ","), "UTF-8")
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                       F.sha2(listed, 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents that share 85 % of their five-word shingles, directly or in a chain."""
    found = near_copies.near_copies(read_table(spark, tables_dir, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks every page by rules for it or for its aliases."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"),
                                 spark.createDataFrame(URL_RULES, url_filter.RULES))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that earlier lines match."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(docs)


def count_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding per document."""
    return token_counts.tokens_by_section(read_table(spark, tables_dir, "documents"),
                                          default_vocabulary())


def drop_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures every document after 50-byte strings of earlier documents are removed."""
    left = repeated_spans.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document's quality with a model learned from the labels."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"),
                                 read_table(spark, tables_dir, "labels"))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compares the vocabulary of every source with the others of its language."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shows what five document filters remove in every order of applying them."""
    return filter_audit.filter_interactions(read_table(spark, tables_dir, "documents"),
                                            read_table(spark, tables_dir, "labels"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document's toxicity with a model learned from the labels."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"),
                                   read_table(spark, tables_dir, "labels"))
