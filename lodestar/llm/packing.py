"""Best-fit packing of documents into training sequences by bin completion.

Documents are cut into pieces no longer than a sequence.  Pieces of equal
length are interchangeable, so the search works on the number of pieces per
length: a table with at most ``capacity`` rows, whatever the corpus size.  It
yields patterns (a filling and how many sequences use it), and a distributed
ranking of the pieces within each length turns the patterns into places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.scratch import stored, texts_by_id
from lodestar.llm.tokens import Encoder

PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
          "ids array<int>")


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Token ids of every document, closed by ``end_id``, in pieces that fit a sequence.

    Reads ``doc_id`` and ``text``; a null text is empty and has only the end
    id.  A document longer than ``capacity`` has its short piece first and full
    pieces after it.  ``ids`` is null unless ``with_ids``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64()),
                        ("ids", pa.list_(pa.int32()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    part = ids[a:b]
                    rows.append((doc_id.as_py(), k, a, b - a, zlib.crc32(part.tobytes()),
                                 part.astype(np.int32) if with_ids else None))
                    held += b - a if with_ids else 1
                if held > 1_000_000:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return texts_by_id(docs).mapInArrow(cut, PIECES)


class Pattern(NamedTuple):
    lengths: tuple[int, ...]   # descending, repeats stay
    times: int                 # sequences filled this way


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest piece first, then always the longest one that still fits."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    out = []
    for top in range(capacity, 0, -1):
        while left[top]:
            out.append(_take(left, _greedy(left, top, capacity)))
    return out


def _greedy(left: np.ndarray, top: int, capacity: int) -> list[int]:
    used, room = [top], capacity - top
    left[top] -= 1
    while room:
        fits = np.flatnonzero(left[1:room + 1])
        if not len(fits):
            break
        pick = int(fits[-1]) + 1
        left[pick] -= 1
        used.append(pick)
        room -= pick
    np.add.at(left, used, 1)
    return used


def _take(left: np.ndarray, filling: list[int]) -> Pattern:
    """Uses a filling as often as the pieces allow."""
    lengths, need = np.unique(filling, return_counts=True)
    times = int((left[lengths] // need).min())
    left[lengths] -= times * need
    return Pattern(tuple(sorted(filling, reverse=True)), times)


def _fillings(left: np.ndarray, room: int, most: int, waste: int,
              budget: list[int]) -> Iterator[list[int]]:
    """Undominated ways to fill ``room`` with pieces up to ``most``, at most ``waste`` free.

    Long pieces come first.  A single piece that fills the room exactly
    dominates every other filling, as any of them could take its place.
    """
    chosen: list[int] = []
    levels = []   # the room of every open choice, and the lengths yet to try there
    entered = (room, most)
    try:
        while True:
            if entered:
                budget[0] -= 1
                if budget[0] < 0:
                    return
                room, most = entered
                entered, fits = None, []
                if room <= most and left[room]:
                    yield [*chosen, room]
                else:
                    fits = (np.flatnonzero(left[1:min(room, most) + 1]) + 1)[::-1].tolist()
                    if not fits and room <= waste:
                        yield chosen.copy()
                levels.append((room, iter(fits)))
            room, lengths = levels[-1]
            for length in lengths:
                rest = room - length
                if rest <= waste and not left[1:min(rest, length) + 1].any():
                    yield [*chosen, length]
                    continue
                left[length] -= 1
                chosen.append(length)
                entered = (rest, min(length, rest))
                break
            else:
                levels.pop()
                if not levels:
                    return
                left[chosen.pop()] += 1
    finally:
        np.add.at(left, chosen, 1)


def complete_bins(counts: dict[int, int], capacity: int, nodes: int = 5_000) -> list[Pattern]:
    """Patterns that use as few sequences as the search can prove or find.

    Best fit gives the first incumbent.  For each smaller number of sequences,
    from the lower bound up, a depth-first search fills sequences around the
    longest piece left; the space that this number leaves free bounds the waste
    of all fillings together, which prunes the rest.  ``nodes`` bounds the work
    spent on each number; a search that runs out leaves the incumbent.
    """
    counts = {length: n for length, n in counts.items() if n}
    incumbent = best_fit(counts, capacity)
    used = sum(p.times for p in incumbent)
    total = sum(length * n for length, n in counts.items())
    half = sum(n for length, n in counts.items() if 2 * length > capacity)
    bound = max(-(-total // capacity), half)
    tried = 0
    for target in range(bound, used):
        found = _search(counts, capacity, target * capacity - total, [nodes])
        if found is not None:
            return found
        tried += 1
        if tried >= 4:   # leap towards the incumbent where the bound is loose
            break
    low, high = bound + tried, used
    while low < high:
        middle = (low + high) // 2
        found = _search(counts, capacity, middle * capacity - total, [nodes])
        if found is None:
            low = middle + 1
        else:
            incumbent, high = found, middle
    return incumbent


def _search(counts: dict[int, int], capacity: int, waste: int,
            budget: list[int]) -> list[Pattern] | None:
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    path: list[Pattern] = []
    choices = []
    while True:
        tops = np.flatnonzero(left)
        if not len(tops):
            return path
        top = int(tops[-1])
        left[top] -= 1
        options = []
        allowed = min(waste, capacity)
        with closing(_fillings(left, capacity - top, top, allowed, budget)) as fillings:
            for filling in fillings:
                options.append(filling)
                if len(options) == 4 or sum(filling) == capacity - top:
                    break
        left[top] += 1
        options.sort(key=sum)
        choices.append((top, options))
        while choices and not choices[-1][1]:
            choices.pop()
            if path:
                undone = path.pop()
                np.add.at(left, list(undone.lengths), undone.times)
                waste += undone.times * (capacity - sum(undone.lengths))
        if not choices or budget[0] < 0:
            return None
        top, options = choices[-1]
        filling = [top, *options.pop()]
        free = capacity - sum(filling)
        lengths, need = np.unique(filling, return_counts=True)
        times = int((left[lengths] // need).min())
        if free:
            times = min(times, waste // free)
        left[lengths] -= times * need
        waste -= times * free
        path.append(Pattern(tuple(sorted(filling, reverse=True)), times))


def _slots(patterns: list[Pattern]) -> pd.DataFrame:
    """Where the pieces of each length go, in order of their rank."""
    rows, sequence = [], 0
    for pattern in patterns:
        offset = 0
        lengths, copies = np.unique(pattern.lengths, return_counts=True)
        for length, n in zip(lengths.tolist(), copies.tolist()):
            rows.append((length, n * pattern.times, n, sequence, offset))
            offset += n * length
        sequence += pattern.times
    table = pd.DataFrame(rows, columns=["length", "pieces", "copies", "sequence", "offset"],
                         dtype="int64")
    table = table[table["pieces"] > 0].sort_values(["length", "sequence"], ignore_index=True)
    table["first"] = table.groupby("length")["pieces"].cumsum() - table["pieces"]
    return table


def pack(pieces: DataFrame, capacity: int = 2048, block_rows: int = 50_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a table of pieces.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other
    columns stay.  Pieces in a sequence lie without gaps from offset 0.  An
    empty table stays empty.  Ties are broken by document and piece, so equal
    input packs equally.  A length that many pieces share is ranked in blocks
    of about ``block_rows`` rows, so no task holds all of them.
    """
    per_length = pieces.groupBy("length").count().collect()  # one row per length at most
    counts = {int(r["length"]): r["count"] for r in per_length}
    blocks = max(1, sum(counts.values()) // block_rows)
    slots = _slots(complete_bins(counts, capacity))
    span = max([1, *counts.values()])
    starts = (slots["length"] * span + slots["first"]).to_numpy(np.int64)
    first, copies, sequence, offset = (slots[c].to_numpy(np.int64)
                                       for c in ("first", "copies", "sequence", "offset"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (length * span + rank).to_numpy(np.int64), side="right") - 1
        nth = rank.to_numpy(np.int64) - first[at]
        return pd.DataFrame({
            "sequence_id": sequence[at] + nth // copies[at],
            "offset": offset[at] + nth % copies[at] * length.to_numpy(np.int64)})

    keyed = pieces.select(F.struct("*").alias("row"), F.col("length").cast("bigint").alias("length"),
                          F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).alias("block"))
    sizes = (keyed.groupBy("length", "block").agg(F.count("*").alias("n"))
             .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("block"))
                         - F.col("n")).drop("n"))
    within = Window.partitionBy("length", "block").orderBy("row.doc_id", "row.piece")
    ranked = (keyed.withColumn("rank", F.row_number().over(within) - 1)
              .join(sizes, ["length", "block"]))
    return (ranked.select("row", place("length", F.col("rank") + F.col("before")).alias("place"))
            .select("row.*", "place.*"))


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its place in a packed sequence."""
    pieces = stored(token_pieces(docs, vocabulary, capacity).drop("ids"), "pieces")
    return pack(pieces, capacity)


def training_sequences(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """One row per packed sequence: its token ids and the pieces in it.

    ``doc_ids``, ``pieces`` and ``offsets`` list what lies in the sequence in
    order.  A sequence holds at most ``capacity`` tokens, so no group grows.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity, with_ids=True), "pieces")
    placed = (pack(pieces.select("doc_id", "piece", "length"), capacity)
              .join(pieces.select("doc_id", "piece", "ids").dropDuplicates(["doc_id", "piece"]),
                    ["doc_id", "piece"]))
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"),
                    F.col("parts.piece").alias("pieces"), F.col("parts.offset").alias("offsets"),
                    F.flatten("parts.ids").alias("input_ids"))
            .withColumn("n_tokens", F.size("input_ids").cast("bigint")))
