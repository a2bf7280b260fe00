"""Toxicity scores from a sparse linear model of words and short phrases.

Logistic regression over hashed single words, word pairs, and pairs with one word
between them, learned by the FTRL-proximal rule: every weight has a learning rate of its own, which falls
with the gradients it has seen, and stays exactly zero until the evidence outweighs
the L1 penalty.  Few weights remain, so the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lodestar.llm.scratch import as_text, texts_by_id
from lodestar.llm.textscan import ALNUM_WORDS, LOWER, Run, mix, runs, words

#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Bytes of a longer word that form a feature of their own.
_STEM = 5
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def phrases(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all words, pairs and skipping pairs of a run, and the text of each."""
    found = words(run, ALNUM_WORDS)
    hashes, rows = [found.hashes], [found.rows]
    # Inflected forms share their beginning.
    text = np.concatenate([LOWER[run.data], np.zeros(8, np.uint8)])
    long = np.flatnonzero(found.ends - found.starts > _STEM)
    stems = np.ndarray(len(run.data) + 1, dtype="<u8", buffer=text, strides=(1,))[found.starts[long]]
    hashes.append(mix((stems & np.uint64((1 << 8 * _STEM) - 1)) + np.uint64(1)))
    rows.append(found.rows[long])
    for gap, factor in enumerate(_FACTORS, start=1):
        one = found.rows[:-gap] == found.rows[gap:]
        hashes.append(mix(found.hashes[:-gap] * factor + found.hashes[gap:])[one])
        rows.append(found.rows[gap:][one])
    return (np.concatenate(hashes) >> np.uint64(32)).astype(np.uint32), np.concatenate(rows)


class Model(NamedTuple):
    features: np.ndarray   # uint32, ascending
    weights: np.ndarray
    limit: float           # sum of weights that becomes TOXIC

    def raw(self, run: Run) -> np.ndarray:
        """The sum of the weights of every text's different features."""
        hashes, rows = phrases(run)
        if not len(self.features):
            return np.zeros(len(run.lengths))
        # A table of the upper 20 bits leaves few features to look up.
        known = np.zeros(1 << 20, dtype=bool)
        known[self.features >> np.uint32(12)] = True
        may = known[hashes >> np.uint32(12)]
        hashes, rows = hashes[may], rows[may]
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        hit = self.features[at] == hashes
        pairs = np.unique(rows[hit] * len(self.features) + at[hit])
        return np.bincount(pairs // len(self.features), self.weights[pairs % len(self.features)],
                           minlength=len(run.lengths))

    def scores(self, raw: np.ndarray) -> np.ndarray:
        odds = TOXIC / (1 - TOXIC)
        return 1 / (1 + np.exp(np.clip(self.limit - raw, -500, 500)) / odds)


def learn(texts: list[np.ndarray], toxic: np.ndarray, least_docs: int = 3, passes: int = 5,
          alpha: float = 0.5, beta: float = 1.0, l1: float = 8.0, l2: float = 0.1) -> Model:
    """Fits weights to texts given as their different features.

    Features of fewer than ``least_docs`` texts are left out.  The limit lies midway
    between the scores where the fewest texts are on the wrong side.
    """
    if not toxic.any() or toxic.all():
        everything = bool(len(toxic)) and bool(toxic.all())
        return Model(np.empty(0, np.uint32), np.empty(0), -50.0 if everything else 50.0)
    features, n = np.unique(np.concatenate(texts), return_counts=True)
    features = features[n >= least_docs]
    held = []
    for text in texts:
        at = np.minimum(np.searchsorted(features, text), max(len(features) - 1, 0))
        held.append(np.append(at[features[at] == text] if len(features) else [], len(features)).astype(np.int64))
    z, squares = np.zeros(len(features) + 1), np.zeros(len(features) + 1)   # the last is the base rate

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    for _ in range(passes):
        for at, label in zip(held, toxic):
            w = weights(at)
            gradient = 1 / (1 + np.exp(np.clip(-w.sum(), -50, 50))) - label
            rate = (np.sqrt(squares[at] + gradient ** 2) - np.sqrt(squares[at])) / alpha
            z[at] += gradient - rate * w
            squares[at] += gradient ** 2
    w = weights(slice(None))
    w[-1] = 0   # moves every score alike, as the limit does
    raw = np.array([w[at].sum() for at in held])
    order = np.argsort(raw, kind="stable")
    steps, marks = raw[order], toxic[order].astype(np.int64)
    wrong = np.cumsum(marks)[:-1] + (1 - marks)[::-1].cumsum()[::-1][1:]
    wrong = np.where(steps[1:] > steps[:-1], wrong, len(raw) + 1)
    best = int(np.argmin(wrong)) if len(wrong) else 0
    limit = float(steps[best:best + 2].mean()) if len(wrong) and wrong[best] <= len(raw) else 50.0
    kept = np.flatnonzero(w[:-1])
    return Model(features[kept], w[kept], limit)


def held_out(column: str) -> Column:
    """A third of all documents, chosen by id, whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(3)) == 1


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 15_000, max_bytes: int = 1 << 26) -> Model:
    """Learns in one task from labelled documents, those first in hash order.

    At most ``max_labelled`` documents are taken, and no more once their texts have
    ``max_bytes`` bytes, which bounds the task's memory.  ``labels`` has ``doc_id`` and
    ``toxic`` (1 or 0; others are left out).  Repeated or unmatched labels do no harm.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id"))
             .groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id")   # over max_labelled rows at most
    texts = texts_by_id(docs).join(F.broadcast(known), "doc_id")
    sizes = (texts.select("doc_id", F.octet_length(as_text("text")).alias("size"))
             .withColumn("before", F.sum("size").over(order) - F.col("size"))
             .where(F.col("before") < max_bytes).select("doc_id"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch["text"]):
                hashes, rows = phrases(run)
                both = np.unique(rows.astype(np.uint64) << np.uint64(32) | hashes)
                bounds = np.searchsorted(both, np.arange(len(run.lengths) + 1, dtype=np.uint64) << np.uint64(32))
                rows = batch.slice(run.first, len(run.lengths))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["toxic"].cast(pa.int32()),
                     pa.array([both[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["doc_id", "toxic", "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, toxic = [], []
        for batch in batches:
            held += [np.frombuffer(x.as_py(), "<u4") for x in batch["features"]]
            toxic += batch["toxic"].to_pylist()
        model = learn(held, np.array(toxic, dtype=bool))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.features.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([model.limit])],
            names=["features", "weights", "level"])

    model = (texts.join(F.broadcast(sizes), "doc_id", "left_semi")
             .mapInArrow(features, "doc_id bigint, toxic int, features binary")
             .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
             .mapInArrow(train, "features binary, weights binary, level double").collect())
    if not model:
        return learn([], np.empty(0, bool))
    return Model(np.frombuffer(model[0]["features"], np.uint32), np.frombuffer(model[0]["weights"]), model[0]["level"])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1: toxic).

    Every document of ``docs`` is scored by its whole text alone, null as empty; rows without a
    ``doc_id`` are left out, and repeated rows get the same score.  Without a toxic label to
    learn from, no document is toxic.  Other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        raw = [model.value.raw(run) for run in runs(texts)]
        return pa.array(model.value.scores(np.concatenate(raw or [np.empty(0)])))

    return (texts_by_id(docs).select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))
