"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of MinHash groups are kept per document.  Every pair of
one group from each collection is a table key, so 24 groups serve 144 tables.
Documents that meet in a table are candidates; links are confirmed on the full
shingle sets.  First each one is compared with the first document of its
tables only, which joins large groups without forming all their pairs; then
only candidates still in different components are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import components
from lodestar.llm.scratch import HashFilter, stored, texts_by_id
from lodestar.llm.textscan import mix, runs, shingle_sets

GROUPS = 12        # per collection
GROUP_SIZE = 3     # MinHash values per group
_HASHES = 2 * GROUPS * GROUP_SIZE
#: One bit each of so many more MinHash values estimates similarity to about 0.01.
SKETCH_BITS = 2048
_FACTORS = mix(np.arange(1, _HASHES + SKETCH_BITS + 1, dtype=np.uint64)) | np.uint64(1)

SIGNATURES = ("doc_id bigint, n_shingles bigint, set_sum bigint, set_xor bigint, "
              "groups array<bigint>")


def signatures(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Size, identity and MinHash groups of every document's shingle set.

    Documents without words have no groups.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                sets = shingle_sets(run, shingle_words)
                n = len(sets.counts)
                full = np.flatnonzero(sets.counts)
                starts = sets.bounds[:-1][full]
                least = np.zeros((_HASHES, len(full)), dtype=np.uint64)
                sums = np.zeros((2, n), dtype=np.uint64)
                if len(full):
                    for row, factor in zip(least, _FACTORS[:_HASHES]):
                        row[:] = np.minimum.reduceat(sets.hashes * factor, starts)
                    sums[0, full] = np.add.reduceat(sets.hashes, starts)
                    sums[1, full] = np.bitwise_xor.reduceat(mix(sets.hashes), starts)
                parts = least.reshape(2 * GROUPS, GROUP_SIZE, len(full))
                groups = np.arange(2 * GROUPS, dtype=np.uint64)[:, None] * np.ones(len(full), np.uint64)
                for j in range(GROUP_SIZE):
                    groups = mix(groups ^ parts[:, j])
                listed = np.zeros(n + 1, dtype=np.int32)
                listed[1:][full] = 2 * GROUPS
                groups = pa.ListArray.from_arrays(np.cumsum(listed, dtype=np.int32),
                                                  groups.T.reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(run.first, n), pa.array(sets.counts),
                     pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), groups],
                    names=["doc_id", "n_shingles", "set_sum", "set_xor", "groups"])

    return texts_by_id(docs).mapInArrow(scan, SIGNATURES)


def _shingles(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``shingles`` (sorted hashes) and ``sketch`` of the documents in ``wanted``, by ``doc_id``."""
    keep = HashFilter(wanted.select(F.xxhash64("doc_id").alias("h")), "h")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = keep(batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64))
            batch = batch.filter(pa.array(passed))
            for run in runs(batch.column(1)):
                sets = shingle_sets(run, shingle_words)
                b = sets.bounds.tolist()
                full = np.flatnonzero(sets.counts)
                bits = np.zeros((SKETCH_BITS, len(sets.counts)), dtype=bool)
                if len(full):
                    for row, factor in zip(bits, _FACTORS[_HASHES:]):
                        least = np.minimum.reduceat(sets.hashes * factor, sets.bounds[full])
                        row[full] = mix(least) & np.uint64(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(run.first, len(sets.counts)),
                     pa.array([sets.hashes[x:y].tobytes() for x, y in zip(b[:-1], b[1:])], pa.binary()),
                     pa.array([row.tobytes() for row in np.packbits(bits, axis=0).T], pa.binary())],
                    names=["doc_id", "shingles", "sketch"])

    texts = texts_by_id(docs).withColumn("h", F.xxhash64("doc_id"))
    return (texts.mapInArrow(scan, "doc_id bigint, shingles binary, sketch binary")
            .join(wanted, "doc_id", "left_semi"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets reach the similarity."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one, other = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"of_{c}"))
                  for c in "ab")
    return (pairs.join(one, "a").join(other, "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(check, "a bigint, b bigint"))


def _alike_in_tables(members: DataFrame, percent: int, block_rows: int = 1000) -> DataFrame:
    """Pairs of one table, in different components, whose sketches may reach the similarity.

    ``members``: ``key``, ``size`` (rows of the key), ``one`` and ``two`` (its
    groups' numbers), ``doc_id``, ``n_shingles``, ``component``, ``groups`` and
    ``sketch``.  A pair comes from the first table that it shares only.  Large
    tables are split into pairs of blocks, so no task holds a whole one.
    """
    share = (1 - percent / 100) / 2   # of bits that differ at the limit
    most = math.ceil(SKETCH_BITS * share + 4.5 * math.sqrt(SKETCH_BITS * share * (1 - share)))
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (members.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     "one", "two", "doc_id", "n_shingles", "component", "groups", "sketch"))

    def compare(one, two, ids, sizes, parts, groups, sketches) -> list[tuple[int, int]]:
        found = []
        for i in range(len(ids) - 1):
            rest = slice(i + 1, None)
            near = (parts[rest] != parts[i]) & (100 * np.minimum(sizes[rest], sizes[i])
                                                >= percent * np.maximum(sizes[rest], sizes[i]))
            at = np.flatnonzero(near) + i + 1
            if len(at):
                at = at[np.bitwise_count(sketches[at] ^ sketches[i]).sum(axis=1) <= most]
                shared = groups[at] == groups[i]
                at = at[(shared[:, :GROUPS].argmax(axis=1) == one)
                        & (shared[:, GROUPS:].argmax(axis=1) + GROUPS == two)]
                found.extend((min(ids[i], ids[j]), max(ids[i], ids[j])) for j in at)
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables(
                    [held, pa.Table.from_batches([batch])])
            if held is None or not len(held):
                return
            cells = held["cell"].to_numpy()
            cuts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True])
            whole = cuts if batch is None else cuts[:-1]   # the last cell may go on
            one, two, ids, sizes, parts = (held[c].to_numpy() for c in (
                "one", "two", "doc_id", "n_shingles", "component"))
            groups = held["groups"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * GROUPS)
            sketches = np.frombuffer(b"".join(held["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
            pairs = set()
            for x, y in zip(whole[:-1], whole[1:]):
                pairs.update(compare(one[x], two[x], ids[x:y], sizes[x:y], parts[x:y],
                                     groups[x:y], sketches[x:y]))
            held = held.slice(int(whole[-1]))
            if pairs:
                a, b = zip(*pairs)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                                 names=["a", "b"])

    return (dealt.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(scan, "a bigint, b bigint").distinct())


def _with_end(batches):
    yield from batches
    yield None


def near_copies(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest ``doc_id``
    reachable.  Null, empty and blank texts are linked with nothing.  A link at
    the limit itself is missed with a probability of a few in 10,000.
    """
    signed = stored(signatures(docs, shingle_words), "signatures")
    same = ["n_shingles", "set_sum", "set_xor"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    members = signed.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
    members = stored(members, "members")
    firsts = members.where("doc_id = first and n_shingles > 0").select("doc_id")
    signed = signed.join(firsts, "doc_id", "left_semi")

    groups = signed.select("doc_id", F.posexplode("groups").alias("nth", "value"))
    met = groups.join(groups.groupBy("value").count().where("count > 1"), "value", "left_semi")
    side = F.col("nth") < GROUPS
    group = F.struct("nth", "value")
    tables = (met.groupBy("doc_id").agg(F.collect_list(F.when(side, group)).alias("one"),
                                        F.collect_list(F.when(~side, group)).alias("two"))
              .select("doc_id", F.explode("one").alias("one"), "two")
              .select("doc_id", "one", F.explode("two").alias("two"))
              .select("doc_id", F.xxhash64("one.value", "two.value").alias("key"),
                      F.col("one.nth").alias("one"), F.col("two.nth").alias("two")))
    tables = stored(tables.join(members.select("doc_id", "n_shingles"), "doc_id"), "tables")
    heads = (tables.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("head"),
                                       F.count("*").alias("size")).where("size > 1"))
    sets = stored(_shingles(docs, tables.join(heads, "key", "left_semi").select("doc_id").distinct(),
                            shingle_words), "shingle-sets")

    sizes = F.col("n_shingles"), F.col("head.n_shingles")
    to_head = (tables.join(heads, "key").where(F.col("doc_id") != F.col("head.doc_id"))
               .where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
               .select(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = stored(_confirmed(to_head, sets, percent), "links-to-heads")
    parts = stored(components(links), "components")

    placed = (tables.join(parts, F.col("doc_id") == F.col("id"), "left")
              .select("key", "one", "two", "doc_id", "n_shingles",
                      F.coalesce("component", "doc_id").alias("component")))
    mixed = (placed.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("low"),
                                       F.max("component").alias("high"))
             .where("low < high").select("key", "size"))
    apart = (placed.join(mixed, "key").join(signed.select("doc_id", "groups"), "doc_id")
             .join(sets.select("doc_id", "sketch"), "doc_id"))
    more = stored(_confirmed(_alike_in_tables(apart, percent), sets, percent), "links-across")
    joined = components(links.unionByName(more))
    return (members.join(joined, F.col("first") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))
