"""Removes lines whose words an earlier line of the corpus already had.

An exact set-similarity join over all lines.  Lines with the same words are one
set.  The words of a set are ordered by rarity; two sets that are similar enough
must share one of their few rarest words, at places that leave room for the
overlap, and must be of similar size.  What passes is verified on the full sets.
Sets of very few words are similar only when equal, and need no search.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.scratch import HashFilter, passing, stored, texts_by_id
from lodestar.llm.textscan import SPACED_WORDS, Run, mix, runs, words


class LineSets(NamedTuple):
    rows: np.ndarray      # text of each line, within the run
    numbers: np.ndarray   # line number in its text, from 0
    names: np.ndarray     # uint64, equal for equal word sets
    bounds: np.ndarray    # where each line's words start in ``words``, and the end
    words: np.ndarray     # uint64, distinct within a line, ascending there


def line_sets(run: Run) -> LineSets:
    """The word sets of all lines that have words."""
    breaks = np.flatnonzero(run.data == 10) + 1
    offsets = np.unique(np.concatenate([run.offsets, breaks]))
    found = words(Run(0, run.data, offsets), SPACED_WORDS)
    order = np.lexsort((found.hashes, found.rows))
    hashes, rows = found.hashes[order], found.rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    sizes = np.bincount(rows, minlength=len(offsets) - 1)
    filled = sizes > 0
    bounds = np.concatenate([[0], np.cumsum(sizes[filled])])
    names = (np.add.reduceat(mix(hashes), bounds[:-1]) if len(hashes)
             else np.empty(0, np.uint64)) + sizes[filled].astype(np.uint64)
    text = np.searchsorted(run.offsets, offsets[:-1], side="right") - 1
    number = np.arange(len(text)) - np.searchsorted(text, text)
    return LineSets(text[filled], number[filled], names, bounds, hashes)


def _scan(texts: DataFrame, emit, schema: str) -> DataFrame:
    """Runs ``emit(ids, line_sets)`` over all texts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for run in runs(batch.column(1)):
                sets = line_sets(run)
                if len(sets.rows):
                    yield emit(ids[run.first + sets.rows], sets)

    return texts_by_id(texts).mapInArrow(scan, schema)


#: Columns of a parity of 256 bits.
PARITIES = ("p0", "p1", "p2", "p3")


def _release(df: DataFrame) -> None:
    """Lets Spark remove the files of finished shuffles.

    It does so when the driver's garbage collector finds their plans unused.
    """
    df.sparkSession.sparkContext._jvm.System.gc()


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``stored``; the shuffles behind the table are needed no more."""
    table = stored(df, name)
    _release(df)
    return table


def frequent_words(docs: DataFrame, most: int = 1 << 18, locally: int = 8) -> DataFrame:
    """The ``most`` most frequent words with their counts over all lines.

    A word counts where it comes up ``locally`` times in some 16 MB of text; all
    other words are rare.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted():
            found, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= locally
            return pa.RecordBatch.from_arrays(
                [pa.array(found[often].view(np.int64)), pa.array(n[often])], names=["word", "n"])

        for batch in batches:
            for run in runs(batch.column(0)):
                held.append(words(run, SPACED_WORDS).hashes)
                size += len(run.data)
                if size > 1 << 24:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return (docs.select("text").mapInArrow(scan, "word bigint, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most))


def _lines(docs: DataFrame, frequent: DataFrame, percent: int) -> DataFrame:
    """All lines with words: ``doc_id, line, name, parity, size, prefix``.

    ``name`` and ``parity`` are equal for equal word sets; a bit of ``parity`` tells whether the
    words it stands for are even or odd in number, so two sets differ in at least as many words as
    bits.  ``prefix`` has the rarest words, as many as a similar set must share one of.  Sets too
    small to be similar to a set with one word more have none.
    """
    table = frequent.toArrow().sort_by("word")   # bounded by frequent_words
    known = docs.sparkSession.sparkContext.broadcast(
        (table["word"].to_numpy(), table["n"].to_numpy()))

    def emit(ids: np.ndarray, sets: LineSets) -> pa.RecordBatch:
        names, counts = known.value
        signed = sets.words.view(np.int64)
        if len(names):
            at = np.minimum(np.searchsorted(names, signed), len(names) - 1)
            often = np.where(names[at] == signed, counts[at], 0)
        else:
            often = np.zeros(len(signed), np.int64)
        sizes = np.diff(sets.bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((sets.words, often, owner))
        place = np.arange(len(owner)) - np.repeat(sets.bounds[:-1], sizes)
        length = np.where(100 * sizes >= percent * (sizes + 1), sizes + percent * -sizes // 100 + 1, 0)
        prefix = (sets.words[order][place < length[owner]] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        parity = np.bitwise_xor.reduceat(np.uint64(1) << (sets.words >> np.uint64(8) & np.uint64(63)), sets.bounds[:-1])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(sets.numbers), pa.array(sets.names.view(np.int64)), pa.array(parity.view(np.int64)),
             pa.array(sizes.astype(np.int32)),
             pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(length)]).astype(np.int32), prefix)],
            names=["doc_id", "line", "name", "parity", "size", "prefix"])

    return _scan(docs, emit, "doc_id bigint, line bigint, name bigint, parity bigint, size int, prefix array<int>")


def _similar_pairs(earlier: DataFrame, later: DataFrame, percent: int) -> DataFrame:
    """``earlier, later, apart``: pairs that share a rare word and pass all filters.

    Size, position and parity drop no similar pair.  ``apart`` is the number of words in which
    the two differ at least.
    """
    both = F.col("a.size") + F.col("b.size")
    overlap = F.ceil(percent * both / (100 + percent))
    room = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    apart = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
    return (earlier.alias("a").join(later.alias("b"), (F.col("a.word") == F.col("b.word")) & (F.col("a.id") < F.col("b.id"))
                                    & (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
                                    & (room >= overlap) & (apart <= both - 2 * overlap))
            .select(F.col("a.id").alias("earlier"), F.col("b.id").alias("later"), apart.alias("apart")))


def _verified(pairs: DataFrame, firsts: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``id`` of the later sets of those pairs that are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(1), batch.column(2)):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["id"]).filter(pa.array(similar, pa.bool_()))

    def sides(table: DataFrame, columns: list[str]) -> DataFrame:
        """``table`` with the given columns of the earlier and of the later set."""
        for side, prefix in (("earlier", "x_"), ("later", "y_")):
            table = table.join(sets.select(F.col("id").alias(side), *[F.col(c).alias(prefix + c) for c in columns]), side)
        return table

    wanted = pairs.select(F.col("later").alias("id")).union(pairs.select("earlier")).distinct()
    with passing(firsts.select("id", "name", "doc_id", "line").join(wanted, "id"), "wanted-sets") as wanted, \
            passing(_word_sets(docs, wanted), "sets") as sets:
        _release(docs)
        # A longer parity spares most pairs that differ too much the way of all their words.
        both = F.col("x_size") + F.col("y_size")
        apart = sum((F.bit_count(F.col(f"x_{p}").bitwiseXOR(F.col(f"y_{p}"))) for p in PARITIES), F.lit(0))
        close = (sides(pairs.select("earlier", "later"), ["size", *PARITIES])
                 .where(apart <= both - 2 * F.ceil(percent * both / (100 + percent))).select("earlier", "later"))
        return _kept(sides(close, ["words"]).select(F.col("later").alias("id"), "x_words", "y_words")
                     .mapInArrow(check, "id bigint").distinct(), "matched")


def _word_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id``, ``size``, ``words`` and a longer parity of the wanted sets."""
    keep = HashFilter(wanted, "name")

    def emit(ids: np.ndarray, sets: LineSets) -> pa.RecordBatch:
        first = np.flatnonzero(keep(sets.names))
        bit = np.uint64(1) << (sets.words >> np.uint64(16) & np.uint64(63))
        part = sets.words >> np.uint64(22) & np.uint64(len(PARITIES) - 1)
        parities = [np.bitwise_xor.reduceat(np.where(part == i, bit, np.uint64(0)), sets.bounds[:-1])[first]
                    for i in range(len(PARITIES))]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[first]), pa.array(sets.numbers[first]), pa.array(np.diff(sets.bounds)[first]),
             *[pa.array(p.view(np.int64)) for p in parities],
             pa.array([sets.words[sets.bounds[i]:sets.bounds[i + 1]].tobytes() for i in first], pa.binary())],
            names=["doc_id", "line", "size", *PARITIES, "words"])

    schema = ", ".join(f"{c} bigint" for c in ("doc_id", "line", "size", *PARITIES))
    return (_scan(docs, emit, f"{schema}, words binary")
            .join(wanted.select("id", "doc_id", "line"), ["doc_id", "line"]).drop("doc_id", "line"))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that an earlier line matches.

    Lines match when the Jaccard similarity of their word sets is at least
    ``percent`` / 100; earlier means a smaller ``doc_id``, then a smaller line.
    """
    lines = _kept(_lines(docs, frequent_words(docs), percent), "lines")
    # The first line of every word set stands for the set; ids follow the order of the corpus.
    firsts = _kept(lines.groupBy("name", "parity").agg(F.min(F.struct("doc_id", "line", "size", "prefix")).alias("f"))
                   .select("name", "parity", "f.*").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "line")
                   .withColumn("id", F.monotonically_increasing_id()), "first-lines")
    entries = firsts.select("id", "size", "parity", F.posexplode("prefix").alias("place", "word"))

    # Most later sets match the first one that has one of their rare words.  These pairs are
    # no more than the rare words, however many sets share one.
    heads = entries.groupBy("word").agg(F.min(F.struct("id", "size", "place", "parity")).alias("h")).select("word", "h.*")
    nearest = F.min(F.shiftleft(F.least("apart", F.lit(63)).cast("bigint"), 57).bitwiseOR(F.col("earlier")))
    near = _kept(_similar_pairs(heads, entries, percent).groupBy("later").agg(nearest.alias("n"))
                 .select("later", F.col("n").bitwiseAND(F.lit((1 << 57) - 1)).alias("earlier")), "nearest-sets")
    matched = _verified(near, firsts, docs, percent)
    # The rest is compared with every earlier set that passes the filters.
    late = entries.join(matched, "id", "left_anti")
    more = _kept(_similar_pairs(entries, late, percent).select("earlier", "later").distinct()
                 .join(near, ["earlier", "later"], "left_anti"), "other-pairs")
    matched = matched.union(_verified(more, firsts, docs, percent)).withColumn("hit", F.lit(True))
    first = firsts.join(matched, "id", "left").select("name", "parity", "hit", F.struct("doc_id", "line").alias("first"))
    return _kept(lines.select("doc_id", "line", "name", "parity").join(first, ["name", "parity"])
                 .where(F.col("hit") | (F.struct("doc_id", "line") != F.col("first"))).select("doc_id", "line"), "repeated")


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """All columns of ``docs``, with matched later lines taken out of ``text``, and ``n_removed``.

    Needs ``doc_id`` (unique) and ``text``.  Lines end at a line feed; lines
    without words, and texts without a repeated line, stay byte for byte.  A null text
    stays null.
    """
    gone = repeated_lines(docs, percent).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))

    @F.pandas_udf("string")
    def without(texts, gone):
        def cut(text, numbers):
            if numbers is None:
                return text
            numbers = set(numbers.tolist())
            return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in numbers)
        return texts.combine(gone, cut)

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"))
    return (rows.join(gone, "doc_id", "left")
            .select(*[without("row.text", "gone").alias(c) if c == "text" else F.col("row")[c].alias(c)
                      for c in docs.columns],
                    F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_removed")))
