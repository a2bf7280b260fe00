"""Corpus word statistics over a table of documents ``(doc_id, text, ...)``.

Every operator tokenizes with :func:`lodestar.functions.text.token_array`
(split on U+0020 only, empty tokens kept, null text gives no tokens) and lets
Spark aggregate: counts are combined inside each map task before the shuffle,
so a word that holds a third of all tokens still sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import code_point_length, token_array
from lodestar.session import cut_lineage

# A word is common if it makes up more than one in this many (document, word) pairs, so
# there are always fewer common words than this.
COMMON_WORDS = 10_000


def tokenize(docs: DataFrame) -> DataFrame:
    """One row per token: ``doc_id, position, token`` (position is 0-based).

    Joining a document's tokens in position order with single spaces gives
    its text back exactly.
    """
    return docs.select(
        "doc_id",
        F.posexplode(token_array("text")).alias("position", "token"),
    ).select(F.col("doc_id"), F.col("position").cast("int"), F.col("token"))


def _words(docs: DataFrame, *keep: str) -> DataFrame:
    return docs.select(*keep, F.explode(token_array("text")).alias("word"))


def term_frequencies(docs: DataFrame) -> DataFrame:
    """``doc_id, word, n``: how often each word occurs in each document."""
    return _words(docs, "doc_id").groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(docs: DataFrame) -> DataFrame:
    """``word, n``: corpus word counts (one shuffle, map-side combined)."""
    return _words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_salted(docs: DataFrame, salts: int = 8) -> DataFrame:
    """Corpus word counts in two aggregation rounds over ``salts`` keys.

    The intermediate key is a hash of the token's (document, position), so it
    spreads one hot word over ``salts`` reducers and is the same on every
    retry of a task, unlike a random draw.  The result equals ``word_count``.
    """
    if salts < 1:
        raise ValueError("salts must be >= 1")
    tokens = docs.select("doc_id", F.posexplode(token_array("text")).alias("position", "word"))
    salted = tokens.withColumn("salt", F.pmod(F.xxhash64("doc_id", "position"), F.lit(salts)))
    partial = salted.groupBy("salt", "word").agg(F.count(F.lit(1)).alias("n"))
    return partial.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def word_counts_by_source(docs: DataFrame) -> DataFrame:
    """``source, word, n``: one partial word-count table per source file."""
    return _words(docs, "source").groupBy("source", "word").agg(F.count(F.lit(1)).alias("n"))


def merge_counts(partials: DataFrame) -> DataFrame:
    """Adds up partial ``(word, n)`` tables, whatever extra keys they carry."""
    return partials.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def vocabulary_size(docs: DataFrame) -> DataFrame:
    """One row, ``distinct_words``: the exact number of distinct tokens."""
    return word_count(docs).agg(F.count(F.lit(1)).alias("distinct_words"))


def avg_word_length(docs: DataFrame) -> DataFrame:
    """One row: mean code-point length over distinct words (null if none)."""
    return word_count(docs).agg(F.avg(code_point_length("word")).alias("avg_word_length"))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``word, docs``: number of documents each word occurs in."""
    return term_frequencies(docs).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))


def top_words(docs: DataFrame, n: int = 20) -> DataFrame:
    """``rank, word, n``: the ``n`` most frequent words, ties to the smaller word.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    The ordering runs as a per-task top-n followed by one merge of n rows
    per task, never a full sort.
    """
    counts = word_count(docs)
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(n)
    return rank_rows(top, [F.desc("n"), F.asc("word")]).select("rank", "word", "n")


def rank_rows(small: DataFrame, order: list) -> DataFrame:
    """Adds a 1-based ``rank`` to a result already cut to a bounded size."""
    return small.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def word_length_histogram(docs: DataFrame) -> DataFrame:
    """``length, words, tokens`` per code-point length."""
    return (word_count(docs)
            .groupBy(code_point_length("word").cast("int").alias("length"))
            .agg(F.count(F.lit(1)).alias("words"), F.sum("n").cast("long").alias("tokens")))


def document_token_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, tokens, distinct_words`` for every document, without a shuffle."""
    toks = token_array("text")
    return docs.select(
        "doc_id",
        F.coalesce(F.size(toks), F.lit(0)).cast("long").alias("tokens"),
        F.coalesce(F.size(F.array_distinct(toks)), F.lit(0)).cast("long").alias("distinct_words"),
    )


def _stats(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.avg(code_point_length("word")).alias("avg_word_length"),
    )


def corpus_report(docs: DataFrame) -> DataFrame:
    """One row: ``documents, tokens, distinct_words, avg_word_length``.

    Every row of ``docs`` is one document, blank and null-text rows included.
    """
    documents = docs.agg(F.count(F.lit(1)).alias("documents"))
    stats = _stats(word_count(docs))
    return documents.crossJoin(stats).select(
        "documents",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.col("distinct_words").cast("long"),
        "avg_word_length",
    )


def corpus_report_by_source(docs: DataFrame) -> DataFrame:
    """The corpus report per ``source`` (sources without tokens included)."""
    documents = docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"))
    stats = _stats(word_counts_by_source(docs), "source")
    return documents.join(stats, "source", "left").select(
        "source",
        "documents",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
        "avg_word_length",
    )


def document_keywords(docs: DataFrame, n: int = 5) -> DataFrame:
    """``doc_id, rank, word, n, docs, score``: words frequent in a document and rare elsewhere.

    The score is ``n * ln(D / docs)``, rounded to 6 decimals, with ``docs`` of all ``D`` documents
    holding the word; ties go to the smaller word.  The empty word is left out.

    Common words, a bounded number, are looked up in every task, so their many rows are not sent to one.
    """
    counts = cut_lineage(term_frequencies(docs).where(F.col("word") != ""))
    spread = cut_lineage(counts.groupBy("word").agg(F.count(F.lit(1)).alias("docs")))
    documents, pairs = docs.count(), spread.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
    is_common = F.col("docs") * COMMON_WORDS > pairs
    common = F.broadcast(spread.where(is_common))
    held = counts.join(common, "word").unionByName(
        counts.join(common, "word", "left_anti").join(spread.where(~is_common), "word"))
    scored = held.withColumn("score", F.round(F.col("n") * F.log(F.lit(float(documents)) / F.col("docs")), 6))
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("doc_id", "rank", "word", "n", "docs", "score"))


# DuckDB statements over a view ``text_lines`` that state the same results.
WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM text_lines)
GROUP BY word
"""

TOKENIZE_SQL = """
SELECT doc_id, (generate_subscripts(string_split(text, ' '), 1) - 1)::INT AS position,
       unnest(string_split(text, ' ')) AS token
FROM text_lines WHERE text IS NOT NULL
"""

WORD_COUNTS_BY_SOURCE_SQL = """
SELECT source, word, count(*)::BIGINT AS n
FROM (SELECT source, unnest(string_split(text, ' ')) AS word FROM text_lines)
GROUP BY source, word
"""

TERM_FREQUENCIES_SQL = """
SELECT doc_id, word, count(*)::BIGINT AS n
FROM (SELECT doc_id, unnest(string_split(text, ' ')) AS word FROM text_lines)
GROUP BY doc_id, word
"""

VOCABULARY_SIZE_SQL = f"SELECT count(*)::BIGINT AS distinct_words FROM ({WORD_COUNT_SQL})"

AVG_WORD_LENGTH_SQL = (
    f"SELECT avg(length(word))::DOUBLE AS avg_word_length FROM ({WORD_COUNT_SQL})")

DOCUMENT_FREQUENCIES_SQL = f"""
SELECT word, count(*)::BIGINT AS docs FROM ({TERM_FREQUENCIES_SQL}) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 20
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT length(word)::INT AS length, count(*)::BIGINT AS words, sum(n)::BIGINT AS tokens
FROM ({WORD_COUNT_SQL}) GROUP BY 1
"""

DOCUMENT_TOKEN_COUNTS_SQL = """
SELECT doc_id,
       coalesce(len(string_split(text, ' ')), 0)::BIGINT AS tokens,
       coalesce(len(list_distinct(string_split(text, ' '))), 0)::BIGINT AS distinct_words
FROM text_lines
"""

CORPUS_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM text_lines)::BIGINT AS documents,
       coalesce(sum(n), 0)::BIGINT AS tokens,
       count(*)::BIGINT AS distinct_words,
       avg(length(word))::DOUBLE AS avg_word_length
FROM ({WORD_COUNT_SQL})
"""

CORPUS_REPORT_BY_SOURCE_SQL = """
WITH d AS (SELECT source, count(*) AS documents FROM text_lines GROUP BY source),
w AS (SELECT source, word, count(*) AS n
      FROM (SELECT source, unnest(string_split(text, ' ')) AS word FROM text_lines)
      GROUP BY source, word),
s AS (SELECT source, sum(n) AS tokens, count(*) AS distinct_words,
             avg(length(word)) AS avg_word_length FROM w GROUP BY source)
SELECT d.source, d.documents::BIGINT AS documents,
       coalesce(s.tokens, 0)::BIGINT AS tokens,
       coalesce(s.distinct_words, 0)::BIGINT AS distinct_words,
       s.avg_word_length::DOUBLE AS avg_word_length
FROM d LEFT JOIN s USING (source)
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH counts AS (SELECT * FROM ({TERM_FREQUENCIES_SQL}) WHERE word <> ''),
spread AS (SELECT word, count(*) AS docs FROM counts GROUP BY word)
SELECT doc_id, rank::INT AS rank, word, n, docs::BIGINT AS docs, score FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank FROM (
    SELECT *, round(n * ln((SELECT count(*) FROM text_lines) / docs), 6) AS score
    FROM counts JOIN spread USING (word)))
WHERE rank <= 5
"""
