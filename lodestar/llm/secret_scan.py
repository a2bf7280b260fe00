"""Secrets in whole texts: known forms, and strings that look drawn at random.

Known forms are found by pattern.  Any other long token is tested for
randomness over the alphabet of its likely encoding: evenly used characters,
runs above and below the middle, and correlation of neighbours.  How random is
random enough is set per length class from the corpus itself, by comparing how
many tokens pass with how many ordinary words of that length would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.scratch import as_text, stored, texts_by_id

#: The characters after the sign are the secret.
ASSIGNED = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
#: Kind, its pattern, the part of a match that is measured, and its least length.
KINDS = {
    "assign": (ASSIGNED, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
#: Encodings from the smallest alphabet to the largest.
ALPHABETS = (DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER,
             DIGITS + UPPER, DIGITS + UPPER + LOWER, "+/-_" + DIGITS + UPPER + LOWER)


def matches(docs: DataFrame, pattern: str) -> DataFrame:
    """``doc_id``, ``start``, ``end`` and ``hit`` of every match, left to right.

    Positions count code points; ``end`` is exclusive.
    """
    quoted = F.lit(pattern)
    found = (docs.select("doc_id", as_text("text").alias("text")).where(F.col("text").rlike(pattern))
             .select("doc_id", F.split("text", pattern, -1).alias("gaps"),
                     F.regexp_extract_all("text", quoted, F.lit(0)).alias("hits"))
             .select("doc_id", F.transform("gaps", lambda g: F.length(g)).alias("gaps"), "hits")
             .select("doc_id", F.posexplode(F.arrays_zip("gaps", "hits")).alias("nth", "x"))
             .where("x.hits is not null")
             .select("doc_id", "nth", F.col("x.gaps").alias("gap"), F.col("x.hits").alias("hit")))
    so_far = Window.partitionBy("doc_id").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("hit")).over(so_far)
    return (found.withColumn("end", end)
            .select("doc_id", (F.col("end") - F.length("hit")).alias("start"), "end", "hit"))


def known_forms(docs: DataFrame) -> DataFrame:
    """Spans of the known forms: ``doc_id``, ``kind``, ``start``, ``end``, ``hit``."""
    parts = [matches(docs, pattern)
             .where(F.length(F.regexp_extract("hit", pattern, part)) >= least)
             .withColumn("kind", F.lit(kind))
             for kind, (pattern, part, least) in KINDS.items()]
    return reduce(DataFrame.unionByName, parts)


def randomness(tokens: DataFrame) -> DataFrame:
    """Adds ``deviation``: the worst of three tests, in standard deviations from random.

    Moments follow the token's length, so short and long tokens compare.
    """
    token = F.col("hit")
    fits = [F.when(F.translate(token, a, "") == "", F.lit(a)) for a in ALPHABETS]
    df = (tokens.withColumn("_alphabet", F.coalesce(*fits))
          .withColumn("_k", F.length("_alphabet").cast("double"))
          .withColumn("_n", F.length(token).cast("double"))
          .withColumn("_at", F.transform(F.split(token, ""), lambda c: F.instr(F.col("_alphabet"), c)
                                         - (F.col("_k") + 1) / 2)))
    squares = F.aggregate(F.split("_alphabet", ""), F.lit(0.0), lambda total, c: total + F.pow(
        F.length(token) - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    even = ((F.col("_k") / F.col("_n") * squares - F.col("_n") - (F.col("_k") - 1))
            / F.sqrt(2 * (F.col("_k") - 1) * (F.col("_n") - 1) / F.col("_n")))
    pairs = F.zip_with(F.slice("_at", F.lit(1), F.size("_at") - 1),
                       F.slice("_at", F.lit(2), F.size("_at") - 1), lambda a, b: a * b)
    changes = F.size(F.filter(pairs, lambda x: x < 0))
    runs = (2 * changes - (F.col("_n") - 1)) / F.sqrt(F.col("_n") - 1)
    variance = (F.col("_k") * F.col("_k") - 1) / 12
    serial = (F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)
              / variance / F.sqrt(F.col("_n") - 1))
    return (df.withColumn("deviation", F.greatest(even, F.abs(runs), F.abs(serial)))
            .drop("_alphabet", "_k", "_n", "_at"))


def random_tokens(docs: DataFrame, false_share: float = 0.05, most: float = 4.0) -> DataFrame:
    """Spans of tokens that pass as random, with at most ``false_share`` ordinary words.

    Tokens of letters in word-like case stand for ordinary writing.  In each
    length class the limit is the largest deviation up to ``most`` at which
    they are no more than ``false_share`` of the other tokens that pass.
    """
    word = F.col("hit").rlike(r"^(?:[A-Za-z]?[a-z]*|[A-Z]*)$")
    tested = stored(randomness(matches(docs, CANDIDATE))
                    .withColumn("word", word)
                    .withColumn("size_class", F.floor(2 * F.log2(F.length("hit")))), "tokens")
    step = F.ceil(F.greatest(F.col("deviation"), F.lit(0.0)) * 10).alias("step")
    counts = (tested.where(F.col("deviation") <= most).groupBy("size_class", step)
              .agg(F.sum(F.col("word").cast("int")).alias("words"),
                   F.sum((~F.col("word")).cast("int")).alias("others")))   # few rows per class
    up_to = Window.partitionBy("size_class").orderBy("step")
    limits = (counts.withColumn("words", F.sum("words").over(up_to))
              .withColumn("others", F.sum("others").over(up_to))
              .where(F.col("words") <= false_share * F.col("others"))
              .groupBy("size_class").agg((F.max("step") / 10).alias("limit")))
    return (tested.join(limits, "size_class").where("not word and deviation <= limit")
            .select("doc_id", F.lit("random").alias("kind"), "start", "end", "hit"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """All secret spans of ``docs`` (``doc_id``, ``text``), one row each.

    Spans of different kinds may overlap.  Null and empty texts have none.
    """
    docs = texts_by_id(docs)
    return known_forms(docs).unionByName(random_tokens(docs))


def secrets_by_document(docs: DataFrame) -> DataFrame:
    """One row per document: spans per known form, their digest, and all spans as text."""
    order = F.expr("array_position(array('assign', 'access', 'hex', 'random'), kind)")
    label = F.concat_ws(":", "kind", "start", "end")
    base = F.col("kind") != "random"

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: s["label"]), ",")

    rows = find_secrets(docs).select("doc_id", "kind", F.struct(
        "start", order.alias("order"), label.alias("label")).alias("span"))
    none = texts_by_id(docs).select("doc_id", F.lit(None).cast("string").alias("kind"),
                       F.lit(None).cast(rows.schema["span"].dataType).alias("span"))
    counts = [F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in KINDS]
    return (rows.unionByName(none).groupBy("doc_id")
            .agg(*counts, F.collect_list(F.when(base, F.col("span"))).alias("known"),
                 F.collect_list("span").alias("all"))
            .select("doc_id", *[f"n_{k}" for k in KINDS],
                    F.sha2(F.encode(listed(F.col("known")), "UTF-8"), 256).alias("base_sha256"),
                    listed(F.col("all")).alias("spans")))
