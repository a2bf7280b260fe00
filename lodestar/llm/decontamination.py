"""Benchmark passages in documents, found by winnowed word fingerprints.

Of every window of ten words the smallest hash of five neighbouring words is
its fingerprint.  Equal windows have equal fingerprints, so every shared span
of at least ten words is met.  A bounded filter of the benchmark's fingerprints
drops nearly all windows where they are computed; the others are joined with
the benchmark and extended to the whole window, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.scratch import HashFilter, stored, texts_by_id
from lodestar.llm.textscan import ALNUM_WORDS, grams, runs, words

GRAM = 5
WINDOW = 10
FOUND = "id bigint, n_words bigint, at bigint, size int, fingerprint bigint, words string"


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every window of ``size`` words: its smallest gram hash."""
    gram = min(GRAM, size)
    least = grams(hashes, gram)
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = least[:count].copy()
    for j in range(1, size - gram + 1):
        np.minimum(out, least[j:j + count], out=out)
    return out


def _windows(texts: DataFrame, sizes: list[int], keep: HashFilter | None, whole_short: bool):
    """Rows of FOUND: one with ``n_words`` per text, and one per window that ``keep`` lets by.

    With ``whole_short`` a text shorter than the window is one window itself.
    """
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("at", pa.int64()),
                        ("size", pa.int32()), ("fingerprint", pa.int64()), ("words", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for run in runs(batch.column(1)):
                found = words(run, ALNUM_WORDS)
                own = ids[run.first:run.first + len(found.counts)]
                first = np.cumsum(found.counts) - found.counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(found.counts), *(pa.nulls(len(own), f.type)
                                                              for f in list(schema)[2:])], schema=schema)
                text = None
                for size in sizes:
                    marks = fingerprints(found.hashes, size)
                    fits = found.rows[:len(marks)] == found.rows[size - 1:][:len(marks)]
                    if whole_short and size < WINDOW:
                        fits &= found.counts[found.rows[:len(marks)]] == size
                    if keep is not None:
                        fits &= keep(marks)
                    at = np.flatnonzero(fits)
                    if not len(at):
                        continue
                    text = text or run.data.tobytes().lower()   # lower-cases A to Z only
                    spans = [b" ".join(text[a:b] for a, b in zip(
                        found.starts[i:i + size].tolist(), found.ends[i:i + size].tolist()))
                        for i in at.tolist()]
                    rows = found.rows[at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[rows]), pa.nulls(len(at), pa.int64()), pa.array(at - first[rows]),
                         pa.array(np.full(len(at), size, np.int32)), pa.array(marks[at].view(np.int64)),
                         pa.array([s.decode() for s in spans])], schema=schema)

    return texts.mapInArrow(scan, FOUND)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """One row per document: words, words inside benchmark windows, and the items met.

    Needs ``doc_id`` and ``text``, and ``item_id`` and ``text``.  A window is
    ten neighbouring words of an item; an item with fewer words is one window,
    one without words (or with null text) has none, nor has one with fewer than
    ``least_words``.  ``item_ids`` is sorted as strings.
    """
    # Items with the same words are one item until the end.
    items = (benchmark.where("item_id is not null")
             .groupBy("text").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
             .withColumn("id", F.xxhash64("text")))
    tests = stored(_windows(items.select("id", "text"), list(range(least_words, WINDOW + 1)), None, True)
                   .where("words is not null").select("id", "size", "fingerprint", "words").distinct(),
                   "benchmark-windows")
    sizes = sorted(r["size"] for r in tests.select("size").distinct().collect())   # ten at most
    keep = HashFilter(tests.select("fingerprint"), "fingerprint")
    found = stored(_windows(texts_by_id(docs), sizes, keep, False),
                   "document-windows")
    same = ["fingerprint", "size", "words"]
    shared = found.where("words is not null").join(
        tests.groupBy(*same).agg(F.collect_set("id").alias("met")), same)
    inside = F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("at", "size")),
        lambda w: F.sequence(w["at"], w["at"] + w["size"] - 1))))
    hits = shared.groupBy("id").agg(F.size(inside).cast("bigint").alias("n_hit"),
                                    F.array_distinct(F.flatten(F.collect_set("met"))).alias("met"))
    named = (hits.select("id", F.explode("met").alias("item"))
             .join(items.select(F.col("id").alias("item"), "item_ids"), "item")
             .groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("item_ids"))).alias("item_ids")))
    return (found.where("n_words is not null").select("id", "n_words")
            .join(hits.select("id", "n_hit"), "id", "left").join(named, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_words",
                    F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
