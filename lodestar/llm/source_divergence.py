"""How far the sources of a language differ in their vocabulary, and by which terms.

Terms are runs of letters.  Every task counts the terms of its texts by sorting:
terms of up to 16 bytes become one or two 64-bit words, which are sorted by
16-bit digits, as many as the length bucket needs; longer terms lie in one bucket
for each length and are sorted as bytes.  Spark adds up what the tasks counted.

Frequencies are whole numbers per billion, with two added to every count, and the
difference of two frequencies p and q is (p - q)^2 / (p + q), rounded down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.scratch import as_text, stored
from lodestar.llm.textscan import LOWER, runs

#: Texts are counted in runs of about this many bytes.
COUNTED_BYTES = 1 << 23
#: Term lengths up to which 1, 2, ... 16-bit digits are sorted.
_BUCKETS = (2, 4, 6, 8, 12, 16)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Keeps the first n bytes of a little-endian word.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def _merge(keys: list[np.ndarray], texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and number of different texts of every run of equal keys."""
    new = np.ones(len(texts), dtype=bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    other = new.copy()
    other[1:] |= texts[1:] != texts[:-1]
    return first, np.diff(first, append=len(texts)), np.add.reduceat(other.astype(np.int64), first)


def count_terms(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray):
    """Counts the terms of texts that lie one after another in ``data``.

    ``groups`` has a number below 65,536 for every text.  Yields arrays with one
    entry per group and term: the group, where the term starts and ends, how often
    it occurs, and in how many texts.  ``data`` must be in lower case.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _LETTER[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    texts = np.repeat(np.arange(len(groups)), np.diff(np.searchsorted(starts, offsets)))
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    at = np.ndarray(len(data) + 9, dtype="<u8", buffer=padded, strides=(1,))   # 8 bytes from every byte on

    def merged(chosen: np.ndarray, keys: list[np.ndarray]):
        first, n, n_texts = _merge([groups[texts[chosen]], *keys], texts[chosen])
        found = chosen[first]
        return groups[texts[found]], starts[found], ends[found], n, n_texts

    shortest = 0
    for longest in _BUCKETS:
        chosen = np.flatnonzero((lengths > shortest) & (lengths <= longest))
        shortest = longest
        if not len(chosen):
            continue
        packed = [at[starts[chosen] + 8 * i] & _FIRST[np.clip(lengths[chosen] - 8 * i, 0, 8)]
                  for i in range(1 + (longest > 8))]
        digits = [word.view("<u2").reshape(-1, 4)[:, i] for word in packed for i in range(4)]
        order = np.arange(len(chosen))
        # Stable sorts of 16-bit numbers are radix sorts; texts stay in order.
        for digit in [*digits[:longest // 2], groups[texts[chosen]].astype(np.uint16)]:
            order = order[np.argsort(digit[order], kind="stable")]
        yield merged(chosen[order], [word[order] for word in packed])
    long = np.flatnonzero(lengths > _BUCKETS[-1])
    for length in np.unique(lengths[long]):
        chosen = long[lengths[long] == length]
        terms = np.stack([data[s:s + length] for s in starts[chosen]]).view(f"S{length}").ravel()
        order = np.argsort(terms, kind="stable")
        order = order[np.argsort(groups[texts[chosen[order]]].astype(np.uint16), kind="stable")]
        yield merged(chosen[order], [terms[order]])


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given pieces of ``data`` as Arrow strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    picked = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(picked))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs``: occurrences and documents of every term.

    Terms are the longest runs of letters and non-ASCII characters, with A to Z in
    lower case.  Every row is a document; null ``lang``, ``source`` and ``text`` are empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(2), COUNTED_BYTES):
                rows = batch.slice(run.first, len(run.lengths))   # at most 10,000: Spark's batch size
                place = pc.rank(pa.array(pc.binary_join_element_wise(
                    rows.column(0), rows.column(1), "\0")), tiebreaker="dense").to_numpy() - 1
                _, member = np.unique(place, return_index=True)
                data = LOWER[run.data]
                for group, starts, ends, n, n_docs in count_terms(data, run.offsets, place.astype(np.int64)):
                    of = pa.array(member[group])
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(of), rows.column(1).take(of), _strings(data, starts, ends),
                         pa.array(n), pa.array(n_docs)], names=["lang", "source", "term", "n", "n_docs"])

    return (docs.select(as_text("lang"), as_text("source"), as_text("text"))
            .mapInArrow(count, "lang string, source string, term string, n bigint, n_docs bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))


def per_billion(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + the whole part of 10^9 * (count + 2) / (total + 2 * terms), for totals below 10^15.

    A long division, three decimal digits at a time, so that no product overflows.
    """
    rest, whole, out = counts + 2, total + 2 * terms, 0
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digit
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compared(terms: pa.Array, counts: np.ndarray, names: pa.Array, totals: np.ndarray, size: int, best: int):
    """Pair sums and the best terms of some terms of one language, as source, part, item, value."""
    p = per_billion(counts, totals, size)
    for i in range(len(totals) - 1):
        sums = difference(p[:, i:i + 1], p[:, i + 1:]).sum(axis=0)
        one, others = names.take(pa.array(np.full(len(sums), i))), names.slice(i + 1)
        yield one, "pair", others, sums
        yield others, "pair", one, sums
    q = per_billion(counts.sum(axis=1), totals.sum(), size)
    for i in range(len(totals)):
        more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
        value = difference(p[more, i], q[more])
        if len(value) > best:   # with all that tie at the end
            top = value >= np.partition(value, -best)[-best]
            more, value = more[top], value[top]
        yield names.take(pa.array(np.full(len(more), i))), "term", terms.take(pa.array(more)), value


def source_divergence(docs: DataFrame, least_docs: int = 10, best: int = 10,
                      broadcast_groups: int = 100_000) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks the language's other sources by the sum of the differences
    over all kept terms; part ``term`` has the ``best`` terms that are more frequent in the source than in its whole
    language.  A language keeps the terms that ``least_docs`` of its documents
    hold; without any, all pair values are 0.  Equal values are ranked by item.
    Null ``lang``, ``source`` and ``text`` count as empty, every row as a document
    of its own, and an empty table gives an empty result.  Other columns are not read.

    Work grows with kept terms times pairs of sources, as the result has a row per pair.
    """
    kept = stored(term_counts(docs).groupBy("lang", "term")
                  .agg(F.sum("n_docs").alias("n_docs"), F.collect_list("source").alias("sources"),
                       F.collect_list("n").alias("counts"))
                  .where(F.col("n_docs") >= least_docs).drop("n_docs"), "kept-terms")
    totals = (kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("c"))
              .groupBy("lang", F.col("c.sources").alias("source")).agg(F.sum("c.counts").alias("total")))
    groups = stored(docs.select(as_text("lang").alias("lang"), as_text("source").alias("source")).distinct()
                    .join(totals, ["lang", "source"], "left").fillna(0, ["total"]), "groups")
    langs = (groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"))
             .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("size")), "lang")
             .select("lang", "size", F.col("groups.source").alias("names"), F.col("groups.total").alias("totals")))
    if groups.count() <= broadcast_groups:
        langs = F.broadcast(langs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                rows = batch.filter(pc.equal(batch["lang"], lang))
                names = rows["names"][0].values
                totals = rows["totals"][0].values.to_numpy()
                step = max(1, (1 << 21) // len(names))
                for part in (rows.slice(i, step) for i in range(0, len(rows), step)):
                    counts = np.zeros((len(part), len(names)), dtype=np.int64)
                    row = pc.list_parent_indices(part["sources"]).to_numpy()
                    place = pc.index_in(part["sources"].flatten(), value_set=names).to_numpy()
                    counts[row, place] = part["counts"].flatten().to_numpy()
                    for source, kind, item, value in _compared(part["term"], counts, names, totals,
                                                               rows["size"][0].as_py(), best):
                        n = len(value)
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, n), source, pa.repeat(kind, n), item, pa.array(value)],
                            names=["lang", "source", "part", "item", "value"])

    found = kept.join(langs, "lang").mapInArrow(
        compare, "lang string, source string, part string, item string, value bigint")
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item",
                                             F.lit(0).cast("bigint").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= best)))
