"""Removes long byte strings that an earlier document already holds.

A suffix array over the whole corpus would not fit anywhere, and most suffixes
have no twin.  So every string of ``length`` bytes is filed under its smallest
hashed 16-byte gram, a choice that depends on the string alone.  Short grams
recur by chance, ever more often in a larger corpus, so a string goes on only if
the 32 bytes around its gram occur in two documents.  Neighbouring strings of
one gram travel as one piece of text, equal pieces are merged, and each gram's pieces
are suffix-sorted together, eight bytes at a time; beyond a shallow depth, only
groups of suffixes that differ in the next eight bytes are sorted on.
Where a common passage ends, nearly every text adds a piece of its own to one gram;
the pieces of such a crowded gram are split into single strings, each filed under
a hash of the whole string, so that no group grows with the corpus.
Later copies of a whole text are known by their hash and stay out of all this.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.scratch import HashFilter, as_text, stored, texts_by_id
from lodestar.llm.textscan import Run, mix, runs

GRAM = 16
_ONE, _TWO, _THREE = (np.uint64(x) for x in
                      (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
#: Bits of a packed gram that hold its place in a run (below 2 GB); the others are its hash.
_PLACE = np.uint64((1 << 31) - 1)
#: Bytes of text per emitted set of contexts.
_FLUSH = 1 << 24
#: A gram with more different pieces is crowded.
MOST_PIECES = 10_000
PIECES = "mark bigint, first bigint, last bigint, body binary"


def _words(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from every position on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype=f"{order}u8", buffer=padded, strides=(1,))


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from every position on."""
    w = _words(data)
    out = w[:len(w) - 8] * _ONE
    out += w[8:] * _TWO
    out ^= out >> np.uint64(32)
    out *= _THREE
    return out[:len(data) - GRAM + 1]


class Stretches(NamedTuple):
    """Neighbouring strings that have one mark and one context."""

    contexts: np.ndarray   # uint64, hash of a longer piece of text that each string holds
    marks: np.ndarray      # uint64, the strings' smallest hashed gram
    rows: np.ndarray       # text of each stretch, within the run
    first: np.ndarray      # where its first string starts
    counts: np.ndarray     # strings in it

    def where(self, which: np.ndarray) -> Stretches:
        return Stretches(*(x[which] for x in self))


def stretches(run: Run, length: int) -> Stretches:
    """All strings of ``length`` bytes that lie in one text.

    A string's mark is its smallest gram, the leftmost if that repeats.  Its
    context is that gram with the ``reach`` bytes before it, if the string has
    so many there, or else with those after it.  Both depend on the string alone.
    """
    whole = np.zeros(len(run.data) + 1, dtype=bool)
    for a, b in zip(run.offsets[:-1].tolist(), run.offsets[1:].tolist()):
        whole[a:max(a, b - length + 1)] = True
    at = np.flatnonzero(whole)
    if not len(at):
        none = np.empty(0, np.int64)
        return Stretches(none.view(np.uint64), none.view(np.uint64), none, none, none)
    grams = _grams(run.data)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= length - GRAM + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = length - GRAM + 1 - width
    if rest:
        least = np.minimum(least[:-rest], least[rest:])

    found = least[at]
    head = np.ones(len(at), dtype=bool)
    head[1:] = found[1:] != found[:-1]   # places differ between texts
    heads = np.flatnonzero(head)
    counts = np.diff(np.append(heads, len(at)))
    first, gram = at[heads], (found[heads] & _PLACE).astype(np.int64)
    reach = min(GRAM, (length - GRAM + 1) // 2)
    before = np.clip(gram - reach + 1 - first, 0, counts)
    both = Stretches(np.stack([gram - reach, gram], 1).ravel(), np.repeat(grams[gram], 2),
                     np.repeat(np.searchsorted(run.offsets, first, side="right") - 1, 2),
                     np.stack([first, first + before], 1).ravel(),
                     np.stack([before, counts - before], 1).ravel())
    both = both.where(both.counts > 0)
    return both._replace(contexts=mix(grams[both.contexts] * _ONE + grams[both.contexts + reach]))


def _first_texts(batches: Iterator[pa.RecordBatch], first: HashFilter) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id``, ``text`` and the id's hash, without most later copies."""
    for batch in batches:
        hashes = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
        yield batch.filter(pa.array(first(hashes)))


def shared_contexts(docs: DataFrame, first: HashFilter, length: int,
                    parts_log2: int = 8) -> DataFrame:
    """Contexts (``context``, their first bits) that occur in two or more documents.

    They are sent packed, four bytes each, to ``2 ** parts_log2`` groups.
    """
    low = np.uint64(32 - parts_log2)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        found = np.sort(np.concatenate(held))
        cuts = np.searchsorted(found >> np.uint64(64 - parts_log2), np.arange((1 << parts_log2) + 1))
        short = (found >> low).astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(1 << parts_log2, dtype=np.int32)),
             pa.array([short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
            names=["part", "contexts"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in _first_texts(batches, first):
            for run in runs(batch.column(1)):
                found, _, rows, _, _ = stretches(run, length)
                order = np.lexsort((found, rows))
                found, rows = found[order], rows[order]
                new = np.ones(len(found), dtype=bool)
                new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
                held.append(found[new])   # once per document
                size += len(run.data)
                if size > _FLUSH:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def repeated(key: tuple, table: pa.Table) -> pa.Table:
        found = np.sort(np.frombuffer(b"".join(table["contexts"].to_pylist()), np.uint32))
        twice = np.unique(found[1:][found[1:] == found[:-1]]).astype(np.uint64)
        part = np.uint64(key[0].as_py()) << np.uint64(64 - parts_log2)
        return pa.table({"context": (part | twice << low).view(np.int64)})

    return (docs.mapInArrow(scan, "part int, contexts binary")
            .groupBy("part").applyInArrow(repeated, "context bigint"))


def _split(found: Stretches, which: np.ndarray) -> tuple[Stretches, np.ndarray]:
    """Makes every string of some stretches a stretch; also says which ones are such."""
    times = np.where(which, found.counts, 1)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    single = np.repeat(which, times)
    found = found.where(np.repeat(np.arange(len(times)), times))
    return found._replace(first=found.first + nth, counts=np.where(single, 1, found.counts)), single


def _shared_pieces(batch: pa.RecordBatch, keep: HashFilter, length: int, crowded: np.ndarray | None = None):
    """Stretches of text with a shared context: mark, document, start, and the bytes.

    Strings with a ``crowded`` mark come one by one.
    """
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for run in runs(batch.column(1)):
        found = stretches(run, length)
        found = found.where(keep(found.contexts))
        if not len(found.marks):
            continue
        single = np.zeros(len(found.marks), dtype=bool)
        if crowded is not None and len(crowded):
            found, single = _split(found, np.isin(found.marks, crowded))
        _, mark, rows, at, counts = found
        head = np.ones(len(at), dtype=bool)
        head[1:] = (single[1:] | (mark[1:] != mark[:-1]) | (rows[1:] != rows[:-1])
                    | (at[1:] != at[:-1] + counts[:-1]))
        heads = np.flatnonzero(head)
        mark, rows, at = mark[heads], rows[heads], at[heads]
        sizes = np.add.reduceat(counts, heads) + length - 1
        text = run.data.tobytes()
        bodies = [text[a:a + n] for a, n in zip(at.tolist(), sizes.tolist())]
        yield mark, ids[run.first + rows], at - run.offsets[rows], bodies


def _name(body: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(body, digest_size=8).digest(), "little", signed=True)


def _places(docs: DataFrame, first: HashFilter, keep: HashFilter, crowded: DataFrame,
            length: int) -> DataFrame:
    """Where each shared piece lies; ``name`` is a hash of its bytes."""
    marks = docs.sparkSession.sparkContext.broadcast(   # one per MOST_PIECES pieces at most
        crowded.toArrow()["mark"].to_numpy().view(np.uint64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _first_texts(batches, first):
            for _, doc_ids, starts, bodies in _shared_pieces(batch, keep, length, marks.value):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_name(b) for b in bodies], pa.int64()), pa.array(doc_ids, pa.int64()),
                     pa.array(starts, pa.int64()), pa.array([len(b) for b in bodies], pa.int64())],
                    names=["name", "doc_id", "start", "size"])

    return docs.mapInArrow(scan, "name bigint, doc_id bigint, start bigint, size bigint")


def _listed(held: dict[bytes, list[int]]) -> pa.RecordBatch:
    """Rows of PIECES from the mark and the first and last document of each body."""
    columns = [pa.array(c, pa.int64()) for c in zip(*held.values())]
    return pa.RecordBatch.from_arrays([*columns, pa.array(list(held), pa.binary())],
                                      names=["mark", "first", "last", "body"])


def _bodies(docs: DataFrame, first: HashFilter, keep: HashFilter, length: int) -> DataFrame:
    """The shared pieces' bytes, once per few thousand, with the first and last document there."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _first_texts(batches, first):
            held: dict[bytes, list[int]] = {}
            for found, doc_ids, _, bodies in _shared_pieces(batch, keep, length):
                for mark, doc_id, body in zip(found.view(np.int64).tolist(), doc_ids.tolist(), bodies):
                    known = held.setdefault(body, [mark, doc_id, doc_id])
                    known[1], known[2] = min(known[1], doc_id), max(known[2], doc_id)
                if len(held) > 30_000:
                    yield _listed(held)
                    held = {}
            if held:
                yield _listed(held)

    return docs.mapInArrow(scan, PIECES)


def crowded_marks(bodies: DataFrame, most: int = MOST_PIECES) -> DataFrame:
    """Marks (``mark``) with more than ``most`` different bodies."""
    # A body may have many rows, so those of marks with many rows are counted again.
    often = bodies.groupBy("mark").count().where(F.col("count") > most).select("mark")
    return (bodies.join(F.broadcast(often), "mark", "left_semi")
            .select("mark", F.xxhash64("body").alias("name")).distinct()
            .groupBy("mark").count().where(F.col("count") > most).select("mark"))


def spread_out(bodies: DataFrame, crowded: DataFrame, length: int) -> DataFrame:
    """The bodies, those of crowded marks as single strings marked by their own hash."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list[int]] = {}
        for batch in batches:
            for low, high, body in zip(*(batch.column(c).to_pylist() for c in ("first", "last", "body"))):
                for i in range(len(body) - length + 1):
                    string = body[i:i + length]
                    known = held.get(string)
                    if known is None:
                        held[string] = [_name(string), low, high]
                    else:
                        known[1], known[2] = min(known[1], low), max(known[2], high)
                    if len(held) > 100_000:
                        yield _listed(held)
                        held = {}
        if held:
            yield _listed(held)

    crowded = F.broadcast(crowded)
    strings = bodies.join(crowded, "mark", "left_semi").select(*bodies.columns).mapInArrow(scan, PIECES)
    return bodies.join(crowded, "mark", "left_anti").select(*bodies.columns).unionByName(strings)


def sorted_suffixes(data: np.ndarray, at: np.ndarray, depth: int,
                    shallow: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` from ``at``, ordered by their first ``depth`` bytes.

    Returns the order and where each group of equal strings starts in it.
    ``depth`` is at least 8.  The first ``shallow`` bytes are sorted eight at a
    time, among ties only.  Groups that still tie share a long prefix; each skips
    the eight bytes in which its members are equal and is sorted where they differ.
    """
    view = _words(data, ">")
    steps = [*range(0, depth - 7, 8)]
    if steps[-1] + 8 < depth:
        steps.append(depth - 8)   # overlaps what is known to be equal
    order = np.argsort(view[at], kind="stable")
    key = view[at[order]]
    head = np.ones(len(at), dtype=bool)
    head[1:] = key[1:] != key[:-1]
    for step in steps[1:]:
        starts = np.flatnonzero(head)
        sizes = np.diff(np.append(starts, len(at)))
        group = np.repeat(np.arange(len(starts)), sizes)
        open_ = sizes[group] > 1
        if step >= shallow:
            leader = np.repeat(order[starts], sizes)
            differs = view[at[order] + step] != view[at[leader] + step]
            open_ &= np.logical_or.reduceat(differs, starts)[group]
        tied = np.flatnonzero(open_)
        if not len(tied):
            continue
        keys = view[at[order[tied]] + step]
        again = np.lexsort((keys, group[tied]))
        order[tied] = order[tied[again]]
        keys, groups = keys[again], group[tied]
        head[tied[1:]] |= (keys[1:] != keys[:-1]) & (groups[1:] == groups[:-1])
    return order, np.flatnonzero(head)


def _covered(flags: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte ranges under the flagged strings, joined where they touch."""
    out: list[tuple[int, int]] = []
    for p in np.flatnonzero(flags).tolist():
        if out and p <= out[-1][1]:
            out[-1] = (out[-1][0], p + length)
        else:
            out.append((p, p + length))
    return out


def _held_before(bodies: DataFrame, length: int) -> DataFrame:
    """For each distinct body, what documents before its first one hold of it.

    ``ranges`` are relative to the body.  Bodies of one document that no earlier
    document holds any part of are left out.
    """
    kind = pa.list_(pa.struct([("lo", pa.int64()), ("hi", pa.int64())]))

    def sift(table: pa.Table) -> pa.RecordBatch:
        merged: dict[bytes, list[int]] = {}
        for body, low, high in zip(*(table[c].to_pylist() for c in ("body", "first", "last"))):
            known = merged.setdefault(body, [low, high])
            known[0], known[1] = min(known[0], low), max(known[1], high)
        texts = list(merged)
        first, last = np.array(list(merged.values())).T
        sizes = np.array([len(t) for t in texts])
        begins = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        ends = np.cumsum(counts)
        owner = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(len(owner)) - np.repeat(ends - counts, counts)
        order, groups = sorted_suffixes(np.frombuffer(b"".join(texts), np.uint8),
                                        begins[owner] + nth, length)
        earliest = np.minimum.reduceat(first[owner[order]], groups)
        before = np.empty(len(owner), dtype=bool)
        before[order] = np.repeat(earliest, np.diff(np.append(groups, len(owner)))) < first[owner[order]]
        partly = np.logical_or.reduceat(before, ends - counts)
        told = np.flatnonzero(partly | (first < last))
        ranges = [[{"lo": a, "hi": b} for a, b in _covered(before[ends[i] - counts[i]:ends[i]], length)]
                  if partly[i] else [] for i in told]
        return pa.RecordBatch.from_arrays(
            [pa.array([_name(texts[i]) for i in told], pa.int64()), pa.array(first[told]),
             pa.array(ranges, kind)], names=["name", "first", "ranges"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            found = held["mark"].to_numpy()
            last = int(np.searchsorted(found, found[-1]))   # the last mark may go on
            if last:
                yield sift(held.slice(0, last))
                held = held.slice(last)
        if held is not None and len(held):
            yield sift(held)

    return (bodies.repartition("mark").sortWithinPartitions("mark").mapInArrow(
        scan, "name bigint, first bigint, ranges array<struct<lo:bigint,hi:bigint>>"))


def repeated_ranges(docs: DataFrame, length: int = 50, most_pieces: int = MOST_PIECES) -> DataFrame:
    """``doc_id`` and the byte ranges (``lo``, ``hi``) that a smaller ``doc_id`` also holds."""
    docs = texts_by_id(docs)
    text = as_text("text")
    digests = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("size"),
                          F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two"))
    same = ["size", "one", "two"]
    firsts = stored(digests.groupBy(*same).agg(F.min("doc_id").alias("first"),
                                               F.count("*").alias("n")), "first-texts")
    copies = (digests.join(firsts.where("n > 1"), same).where("doc_id > first")
              .where(F.col("size") >= length)
              .select("doc_id", F.lit(0).cast("bigint").alias("lo"), F.col("size").alias("hi")))
    first = HashFilter(firsts.select(F.xxhash64("first").alias("h")), "h", bits=25)

    docs = docs.withColumn("h", F.xxhash64("doc_id"))
    keep = HashFilter(shared_contexts(docs, first, length), "context", bits=27)
    bodies = stored(_bodies(docs, first, keep, length), "pieces")
    crowded = stored(crowded_marks(bodies, most_pieces), "crowded-marks")
    known = _held_before(spread_out(bodies, crowded, length), length)
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("lo"), F.col("size").alias("hi")))
    parts = (_places(docs, first, keep, crowded, length).join(known, "name")
             .select("doc_id", "start", F.explode(F.when(F.col("doc_id") > F.col("first"), whole)
                                                  .otherwise(F.col("ranges"))).alias("r"))
             .select("doc_id", (F.col("start") + F.col("r.lo")).alias("lo"),
                     (F.col("start") + F.col("r.hi")).alias("hi")))
    return parts.unionByName(copies)


def remove_repeats(docs: DataFrame, length: int = 50, most_pieces: int = MOST_PIECES) -> DataFrame:
    """Every document without the bytes under strings that earlier documents hold.

    Needs ``doc_id`` (unique) and ``text``; a null text is empty.  A byte goes
    when a string of ``length`` bytes over it also starts in a document with a
    smaller ``doc_id``; strings are judged on the input.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary: a cut may
    split a character).  ``most_pieces`` bounds the pieces sorted together and
    changes no result.
    """
    docs = texts_by_id(docs)
    cuts = stored(repeated_ranges(docs, length, most_pieces).groupBy("doc_id")
                  .agg(F.sort_array(F.collect_list(F.struct("lo", "hi"))).alias("cuts"))
                  .select("doc_id", "cuts.lo", "cuts.hi"), "cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, len(b), 256)):
            rows = []
            for text, lo, hi in zip(*(batch.column(i) for i in (1, 2, 3))):
                text = (text.as_py() or "").encode()
                kept, at, spans, removed = [], 0, 0, 0
                for a, b in zip(lo.as_py() or (), hi.as_py() or ()):
                    if a > at or not spans:
                        kept.append(text[at:a])
                        spans += 1
                        removed += b - a
                        at = b
                    elif b > at:
                        removed += b - at
                        at = b
                kept.append(text[at:])
                rows.append((len(text), removed, spans, b"".join(kept)))
            n_bytes, removed, spans, kept = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Only texts that may lose something travel to their cuts.
    touched = HashFilter(cuts.select(F.xxhash64("doc_id").alias("h")), "h", bits=25)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
            rest = batch.filter(pa.array(~touched(hashes)))
            none = pa.nulls(len(rest), pa.list_(pa.int64()))
            yield from cut([pa.RecordBatch.from_arrays([rest.column(0), rest.column(1), none, none],
                                                       names=["doc_id", "text", "lo", "hi"])])

    # One Python step per stage: a second one would double the workers that hold memory.
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    changed = docs.where(touched.may_hold(F.xxhash64("doc_id"))).join(cuts, "doc_id", "left")
    return (changed.mapInArrow(cut, schema)
            .unionByName(docs.withColumn("h", F.xxhash64("doc_id")).mapInArrow(keep, schema)))
