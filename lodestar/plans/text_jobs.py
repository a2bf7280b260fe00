"""Word-statistics jobs over the ``text_lines`` table of a tables folder.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; every row of
``text_lines`` is one document.  Only the columns a job needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import sketches, text
from lodestar.session import read_table, write_report


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``text_lines`` table: one document per row, blank and null-text rows included."""
    return read_table(spark, tables_dir, "text_lines")


def _docs(spark, tables_dir):
    return documents(spark, tables_dir).select("doc_id", "text")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every document with its 0-based position (U+0020 split only)."""
    return text.tokenize(_docs(spark, tables_dir))


def word_count_per_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term frequencies: occurrences of each word within each document."""
    return text.term_frequencies(_docs(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct word over the whole corpus."""
    return text.word_count(_docs(spark, tables_dir))


def word_count_salted(spark: SparkSession, tables_dir: str, salts: int = 8) -> DataFrame:
    """Corpus word counts aggregated in two rounds over ``salts`` hashed keys;
    equal to ``word_count``, for vocabularies with very hot words."""
    return text.word_count_salted(_docs(spark, tables_dir), salts)


def word_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial ``(source, word, n)`` tables: one per source file."""
    return text.word_counts_by_source(documents(spark, tables_dir).select("source", "text"))


def word_count_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the per-source partial counts into corpus counts."""
    return text.merge_counts(word_counts_by_source(spark, tables_dir))


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size: the exact number of distinct tokens."""
    return text.vocabulary_size(_docs(spark, tables_dir))


def avg_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean code-point length over distinct words (null for an empty corpus)."""
    return text.avg_word_length(_docs(spark, tables_dir))


def document_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents each word occurs in at least once."""
    return text.document_frequencies(_docs(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ranked, ties to the smaller word."""
    return text.top_words(_docs(spark, tables_dir), n)


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words and tokens per word length in code points."""
    return text.word_length_histogram(_docs(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and distinct words of every document (no shuffle)."""
    return text.document_token_counts(_docs(spark, tables_dir))


def corpus_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole word-count job: every line one document, blank lines kept;
    the one-row report is written under ``out_dir`` and returned."""
    return write_report(text.corpus_report(_docs(spark, tables_dir)), "corpus_report", out_dir)


def corpus_report_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus report computed per source file."""
    return text.corpus_report_by_source(
        documents(spark, tables_dir).select("doc_id", "source", "text"))


def approx_distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size estimated with a fixed-size HyperLogLog++ sketch."""
    return sketches.approx_vocabulary_size(_docs(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, n: int = 20,
                     eps: float = 0.0005) -> DataFrame:
    """The most frequent words from mergeable Misra-Gries counters; each
    estimate is at least the true count and at most ``eps`` times the token
    count above it."""
    return sketches.approx_top_words(_docs(spark, tables_dir), n=n, eps=eps)


def document_keywords(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` words that tell each document from the rest of the corpus."""
    return text.document_keywords(_docs(spark, tables_dir), n)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rows of text_lines, retail_rows and feature_points as read."""
    def n(name):
        return read_table(spark, tables_dir, name).agg(F.count(F.lit(1)))

    docs = n("text_lines").toDF("documents")
    sales = n("retail_rows").toDF("sales")
    points = n("feature_points").toDF("points")
    return docs.crossJoin(sales).crossJoin(points)


# DuckDB statement over views of the three tables that states ``row_count``.
ROW_COUNT_SQL = """
SELECT (SELECT count(*) FROM text_lines)::BIGINT AS documents,
       (SELECT count(*) FROM retail_rows)::BIGINT AS sales,
       (SELECT count(*) FROM feature_points)::BIGINT AS points
"""
