"""How document filters overlap: what each removes in every order of applying them.

One pass over the bytes of a text measures all that the filters ask for.  It is a
transducer with two states, between words and in a word.  The next state depends on
the byte alone, so table look-ups give the states of all bytes at once, and a second
table says what a byte means in the state before it.  Words go into a hash
table whose entries are compared byte by byte, so that different words never count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.scratch import as_text
from lodestar.llm.textscan import SPACED_WORDS, Run, mix, runs

#: Conditions under which a document fails, on the columns of ``text_measures``.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
}
SYMBOLS = b"#$%&*|"

# What a byte says: a word starts or has ended, a character, capital or symbol.
_STARTS, _ENDED, _CHAR, _CAPITAL, _SYMBOL = 1, 2, 4, 8, 16
_SAYS = np.zeros((2, 256), dtype=np.uint8)
_SAYS[:, [b for b in range(256) if b >> 6 != 2]] |= _CHAR
_SAYS[:, 65:91] |= _CAPITAL
_SAYS[:, list(SYMBOLS)] |= _SYMBOL
_SAYS[0, SPACED_WORDS] |= _STARTS
_SAYS[1, ~SPACED_WORDS] |= _ENDED
_SAYS = _SAYS.ravel()
_NEXT = SPACED_WORDS.astype(np.uint8)
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
#: Longer words are compared by Python, one by one.
_LONG = 64


class _WordTable:
    """Hash table of the words of some texts, by open addressing, all words at once."""

    def __init__(self, data: np.ndarray, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        padded = np.concatenate([data, np.zeros(_LONG + 8, np.uint8)])
        self._at = np.ndarray(len(data) + _LONG + 1, dtype="<u8", buffer=padded, strides=(1,))
        self._rows, self._starts, self._lengths = rows, starts, lengths

    def _eight(self, words: np.ndarray, i: int) -> np.ndarray:
        """Bytes ``8 * i`` to ``8 * i + 7`` of each word, zero beyond its end."""
        return self._at[self._starts[words] + 8 * i] & _FIRST[np.clip(self._lengths[words] - 8 * i, 0, 8)]

    def _same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (self._rows[a] == self._rows[b]) & (self._lengths[a] == self._lengths[b])
        left, i = np.flatnonzero(same), 0
        while len(left):
            equal = self._eight(a[left], i) == self._eight(b[left], i)
            same[left[~equal]] = False
            i += 1
            left = left[equal & (self._lengths[a[left]] > 8 * i)]
        return same

    def new(self) -> np.ndarray:
        """The words that are not in their text before; any one of equal words."""
        words = np.arange(len(self._rows))
        hashes = mix(self._rows.astype(np.uint64) << np.uint64(32) | self._lengths.astype(np.uint64))
        left, i = words, 0
        while len(left):
            hashes[left] = mix(hashes[left] ^ self._eight(left, i))
            i += 1
            left = left[self._lengths[left] > 8 * i]
        size = 1 << (2 * len(words) + 1).bit_length()
        table = np.full(size, -1, dtype=np.int64)
        slots = (hashes & np.uint64(size - 1)).astype(np.int64)
        owner = np.zeros(len(words), dtype=bool)
        while len(words):
            free = table[slots] < 0
            table[slots[free]] = words[free]
            held = table[slots]
            owner[words[held == words]] = True
            other = ~self._same(words, held)
            words, slots = words[other], (slots[other] + 1) & (size - 1)
        return np.flatnonzero(owner)


def run_measures(run: Run) -> np.ndarray:
    """Words, distinct words, capitals, characters and symbols of every text of a run."""
    texts = len(run.lengths)
    out = np.zeros((texts, 5), dtype=np.int64)
    filled = np.flatnonzero(run.lengths)
    if not len(filled):
        return out
    first, end = run.offsets[filled], run.offsets[filled + 1]
    state = _NEXT[run.data]
    before = np.zeros(len(state), dtype=np.uint16)
    before[1:] = state[:-1]
    before[first] = 0
    says = _SAYS[before << np.uint16(8) | run.data]
    for column, what in ((2, _CAPITAL), (3, _CHAR), (4, _SYMBOL)):
        out[filled, column] = np.add.reduceat((says & what) != 0, first, dtype=np.int64)
    starts = np.flatnonzero(says & _STARTS)
    ended = np.zeros(len(says) + 1, dtype=bool)
    ended[:-1] = (says & _ENDED) != 0
    ended[end] |= state[end - 1] == 1
    lengths = np.flatnonzero(ended) - starts
    rows = np.searchsorted(run.offsets, starts, side="right") - 1
    out[:, 0] = np.bincount(rows, minlength=texts)
    short = lengths <= _LONG
    found = rows[short][_WordTable(run.data, rows[short], starts[short], lengths[short]).new()]
    out[:, 1] = np.bincount(found, minlength=texts)
    long = {(r, run.data[s:s + n].tobytes()) for r, s, n in zip(rows[~short], starts[~short], lengths[~short])}
    np.add.at(out[:, 1], np.array([r for r, _ in long], dtype=np.int64), 1)
    return out


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with the measures of the whole text; null is empty.

    Adds ``n_words``, ``n_distinct``, ``n_capitals``, ``n_chars`` and ``n_symbols``.  Words
    are split at white space, and upper and lower case differ.
    """
    others = [f for f in docs.schema if f.name != "text"]
    names = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([run_measures(run) for run in runs(batch["text"])] or [np.zeros((0, 5), np.int64)])
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in others), *map(pa.array, found.T.copy())],
                                             names=[*(f.name for f in others), *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), *(f"{n} bigint" for n in names)])
    return docs.mapInArrow(measure, schema)


def filter_interactions(docs: DataFrame, labels: DataFrame, filters: dict[str, str] | None = None,
                        copies: str = "E") -> DataFrame:
    """What every filter does at every step of every order, for each language.

    ``filters`` names conditions under which a document fails, on the measures of
    ``text_measures``; the filter ``copies`` fails documents whose text a document
    with a smaller ``doc_id`` has, in any language.  Columns: ``part`` (the language), ``filter_order``,
    ``step`` (from 1), and counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail it, but were removed before), ``unique_fails`` (fail no other
    filter), ``good_lost`` and ``toxic_lost`` (removed here though labelled good, or labelled
    toxic), and ``shapley`` (removed by the step's filter, summed over all orders).

    Null ``lang`` and ``text`` are empty.  A document without ``doc_id`` comes after all
    others.  Of repeated rows, all but one fail as copies.  Repeated labels count once.
    An empty table gives no rows.  Other columns are not read.
    """
    filters = FILTERS if filters is None else filters
    names = [*filters, copies]
    copy = 1 << len(filters)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), as_text("lang").alias("part"),
                        F.unhex(F.sha2(as_text("text"), 256)).alias("digest"), as_text("text").alias("text"))
    fails = sum((F.when(F.expr(fail), 1 << i).otherwise(0) for i, fail in enumerate(filters.values())), F.lit(0))
    marked = (labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
              .agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(n)
                     for c, n in (("quality", "good"), ("toxic", "toxic"))]))
    # Equal texts fail alike, so groups of copies shrink to a few rows before they meet.
    same = (text_measures(texts).select("doc_id", "part", "digest", fails.alias("fails"))
            .join(marked, "doc_id", "left").fillna(False, ["good", "toxic"])
            .groupBy("digest", "part", "fails", "good", "toxic")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min(F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("first")))
    original = F.when(F.col("first") == F.min("first").over(Window.partitionBy("digest")), 1).otherwise(0)
    counts = (same.withColumn("originals", original.cast("bigint"))
              .select("part", "good", "toxic", F.explode(F.array(
                  F.struct("fails", F.col("originals").alias("n")),
                  F.struct(F.col("fails").bitwiseOR(F.lit(copy)).alias("fails"),
                           (F.col("n") - F.col("originals")).alias("n")))).alias("c"))
              .groupBy("part", "good", "toxic", "c.fails").agg(F.sum("c.n").alias("n")))

    # A step is its filter's bit and the bits of those before it.
    bits = [1 << i for i in range(len(names))]
    steps = [bit << len(names) | sum(before) for bit in bits for size in range(len(names))
             for before in combinations([b for b in bits if b != bit], size)]
    bit = F.shiftright("at", len(names))
    fail = F.col("fails").bitwiseAND(bit) != 0
    gone = F.col("fails").bitwiseAND(F.col("at").bitwiseAND(F.lit((1 << len(names)) - 1))) != 0

    def total(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).cast("bigint")

    found = (counts.withColumn("at", F.explode(F.lit(steps))).groupBy("part", "at")
             .agg(total(~fail & ~gone).alias("kept"), total(fail & ~gone).alias("removed"),
                  total(fail & gone).alias("redundant"), total(F.col("fails") == bit).alias("unique_fails"),
                  total(fail & ~gone & F.col("good")).alias("good_lost"),
                  total(fail & ~gone & F.col("toxic")).alias("toxic_lost")))
    orders = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order):
            orders.append(("".join(names[j] for j in order), step + 1, i, bits[i] << len(names) | before))
            before |= bits[i]
    table = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, filter int, at int")
    whole = Window.partitionBy("part", "filter")
    return (found.join(F.broadcast(table), "at")   # one row per order and step
            .withColumn("shapley", F.sum("removed").over(whole))
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                    "good_lost", "toxic_lost", "shapley"))
