"""Exact duplicates found by comparing content-defined chunk recipes.

A text is cut where its own content says so, so equal texts have equal chunks.
Every distinct chunk gets a verified identifier: chunks that share a hash are
told apart by their bytes.  A document is then its ordered list of identifiers,
and only those short lists are compared and moved from there on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.scratch import as_text, stored, texts_by_id

#: Deleted before texts are compared: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: A chunk has 256 characters and ends after the next "e" or "n" that a "t",
#: "d" or "r" follows, or at 2,048 characters, or with the text.
CHUNK = r"(?s).{256}.{0,1791}?(?:[en](?=[tdr])|$)|.{2048}|.+"


def normalised(column: str) -> Column:
    return F.regexp_replace(as_text(column), WHITE_SPACE, "")


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars``, ``text_sha256`` and the chunks of every normalised text."""
    text = docs.select(F.col("doc_id"), F.length(as_text("text")).cast("bigint").alias("n_chars"),
                       normalised("text").alias("body"))
    return text.select("doc_id", "n_chars", F.sha2(F.encode("body", "UTF-8"), 256).alias("text_sha256"),
                       F.expr(f"regexp_extract_all(body, r'{CHUNK}', 0)").alias("chunks"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document with the document of equal text that stays.

    Needs ``doc_id`` (unique) and ``text``; a null text equals the empty one.
    Of equal texts the longest original stays, then the smallest ``doc_id``.
    An empty table gives no rows.
    """
    cut = chunk_recipes(texts_by_id(docs))
    recipes = stored(cut.select("doc_id", "n_chars", "text_sha256",
                                F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe")),
                     "recipes")
    # Map-side grouping sends a chunk once per task, however often it repeats.
    contents = (cut.select(F.explode("chunks").alias("chunk"))
                .select(F.xxhash64("chunk").alias("hash"), "chunk").distinct())
    shared = stored(contents.select("hash").groupBy("hash").count().where("count > 1")
                    .select("hash"), "shared-hashes")
    if not shared.isEmpty():
        recipes = _tell_apart(cut, recipes, contents, shared)
    return _keep_one(recipes)


def _tell_apart(cut: DataFrame, recipes: DataFrame, contents: DataFrame,
                shared: DataFrame) -> DataFrame:
    """Numbers different chunks of one hash and writes the numbers into the recipes."""
    numbered = (contents.join(shared, "hash", "left_semi")
                .withColumn("nth", F.row_number().over(Window.partitionBy("hash").orderBy("chunk"))))
    places = (cut.select("doc_id", F.posexplode("chunks").alias("at", "chunk"))
              .join(numbered, "chunk").where("nth > 1")
              .groupBy("doc_id").agg(F.map_from_entries(
                  F.collect_list(F.struct("at", "nth"))).alias("nths")))
    own = F.transform("recipe", lambda h, i: F.coalesce(
        F.xxhash64(h, F.element_at("nths", i)), h))
    return (recipes.join(places, "doc_id", "left")
            .select("doc_id", "n_chars", "text_sha256", own.alias("recipe")))


def _keep_one(recipes: DataFrame) -> DataFrame:
    groups = recipes.groupBy("recipe").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"))).alias("best"))
    groups = groups.select(F.col("recipe").alias("_recipe"), "group_size",
                           (-F.col("best.order")).alias("keep_id"))
    return (recipes.join(groups, F.col("recipe") == F.col("_recipe"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))
