"""The k nearest other points of every point, without listing all pairs.

Points at one place share their neighbours, so places are searched, each with its lowest
``k + 1`` ids only: no list needs more of them.  Space is cut into tiles of about equally many places.
Every place first looks at its own tile, which bounds how far its neighbours can be.  Then it asks
only those other tiles whose bounding box lies within that bound, and the shortest distances of all answers
are its neighbours.  For a lonely place the bound is lowered first: any tile with enough points
holds its neighbours or nearer ones.

Box corners differ from a place by no more than the points inside, and rounding keeps that order, so
no neighbour is missed, ties included.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.geometry import require_valid_points
from lodestar.operators.cover import Cuts
from lodestar.operators.rangejoin import coordinate_columns
from lodestar.session import cut_lineage

# Places that a tile should hold,
TILE_PLACES = 1_000
# and the most tiles: their boxes are known to every task (a power of two).  Beyond, tiles hold more places.
MAX_TILES = 65_536
# Sampled places per tile that the cuts are chosen by.
SAMPLED_PER_TILE = 32
# Distances held in memory at once.
BLOCK_DISTANCES = 4_000_000
# Places that ask one tile in one task; more are dealt over several tasks.
ASKING_PLACES = 20_000


def _length(gaps) -> np.ndarray:
    total = 0.0
    for gap in gaps:
        total = total + gap * gap
    return np.sqrt(total)


def _search(asking: np.ndarray, held: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances and ids of the ``k`` points nearest to every asking place, by distance and id."""
    k = min(k, len(held))
    distances, found = [np.empty((0, k))], [np.empty((0, k), np.int64)]
    step = max(1, BLOCK_DISTANCES // len(held))
    for start in range(0, len(asking), step):
        block = asking[start:start + step]
        d = _length(block[:, i, None] - held[:, i] for i in range(held.shape[1]))
        row, at = np.nonzero(d <= np.partition(d, k - 1, axis=1)[:, k - 1:k])
        order = np.lexsort((ids[at], d[row, at], row))
        row, at = row[order], at[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        distances.append(d[row[first], at[first]].reshape(-1, k))
        found.append(ids[at[first]].reshape(-1, k))
    return np.concatenate(distances), np.concatenate(found)


def _other_tiles(x: np.ndarray, limit: np.ndarray, own: int, tiles: pd.DataFrame, k: int) -> list[np.ndarray]:
    """For every place, the other tiles that may hold points within its limit."""
    dims = range(x.shape[1])
    low, high = (tiles[[f"{side}{i}" for i in dims]].to_numpy() for side in ("low", "high"))
    number, full = tiles["tile"].to_numpy(), tiles["n"].to_numpy() >= k
    asked = [None] * len(x)
    # Places with like limits go together, so that a lonely one does not widen the others' search.
    for rows in np.array_split(np.argsort(limit, kind="stable"), -(-len(x) // 128)):
        part = x[rows]
        start, end = part.min(axis=0), part.max(axis=0)
        near = _length(np.maximum(np.maximum(low[:, i] - end[i], start[i] - high[:, i]), 0.0) for i in dims)
        at = np.flatnonzero(near <= limit[rows].max())
        far = _length(np.maximum(high[at, i] - part[:, i, None], part[:, i, None] - low[at, i]) for i in dims)
        bound = np.minimum(limit[rows], np.where(full[at], far, np.inf).min(axis=1))
        near = _length(np.maximum(np.maximum(low[at, i] - part[:, i, None], part[:, i, None] - high[at, i]), 0.0)
                       for i in dims)
        reached = (near <= bound[:, None]) & (number[at] != own)
        for row, hit in zip(rows, reached):
            asked[row] = number[at[hit]]
    return asked


def _points_of(places: pd.DataFrame, xs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row per point of the places, and their ids."""
    times = places["ids"].map(len).to_numpy()
    return np.repeat(places[xs].to_numpy(float), times, axis=0), np.concatenate(places["ids"].to_numpy())


def _answer(places: pd.DataFrame, xs: list[str], distances: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    return places[xs].assign(distances=list(distances), found=list(ids))


def _search_own(xs: list[str], tiles: pd.DataFrame, k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(places: pd.DataFrame) -> pd.DataFrame:
        x = places[xs].to_numpy(float)
        distances, ids = _search(x, *_points_of(places, xs), k)
        limit = distances[:, -1] if distances.shape[1] == k else np.full(len(x), np.inf)
        return _answer(places, xs, distances, ids).assign(
            asked=_other_tiles(x, limit, places["tile"].iloc[0], tiles, k))
    return search


def _search_other(xs: list[str], k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(asking: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        return _answer(asking, xs, *_search(asking[xs].to_numpy(float), *_points_of(places, xs), k))
    return search


def _tiled(places: DataFrame, xs: list[str]) -> DataFrame:
    """``places`` with the number of their ``tile``."""
    depth = max(0, min(MAX_TILES, places.count() // TILE_PLACES).bit_length() - 1)
    if depth == 0:
        return places.withColumn("tile", F.lit(0))
    sample = (places.select(*xs, F.xxhash64(*xs).alias("h")).orderBy("h").limit(SAMPLED_PER_TILE << depth)
              .drop("h").toPandas().to_numpy(float))
    cuts = Cuts.by_medians(sample, depth)
    return places.withColumn("tile", cuts.piece(xs))


def nearest_neighbours(points: DataFrame, k: int, dim: int) -> DataFrame:
    """``point_id, rank, neighbour_id, distance``: the ``k`` nearest other points of every point.

    Ties go to the lower ``point_id``.  Points with equal coordinates are each other's neighbours at
    distance 0.  With ``k`` points or fewer, every point has all others.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    xs = [f"x{i}" for i in range(dim)]
    flat = require_valid_points(points, dim).select("point_id", *coordinate_columns("coords", "x", dim))
    # A point finds itself as well.
    wanted = k + 1
    lowest = flat.withColumn("n", F.row_number().over(Window.partitionBy(*xs).orderBy("point_id")))
    places = cut_lineage(lowest.where(F.col("n") <= wanted).groupBy(*xs).agg(F.collect_list("point_id").alias("ids")))
    places = cut_lineage(_tiled(places, xs))
    tiles = places.groupBy("tile").agg(
        F.sum(F.size("ids")).alias("n"), *[F.min(x).alias(f"low{i}") for i, x in enumerate(xs)],
        *[F.max(x).alias(f"high{i}") for i, x in enumerate(xs)]).toPandas()

    columns = ", ".join(f"{x} double" for x in xs) + ", distances array<double>, found array<long>"
    own = cut_lineage(places.groupBy("tile").applyInPandas(_search_own(xs, tiles, wanted),
                                                           columns + ", asked array<int>"))
    asking = own.select(*xs, F.explode("asked").alias("tile"))
    parts = asking.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / ASKING_PLACES).alias("parts"))
    asking = (asking.join(F.broadcast(parts), "tile")
              .select(*xs, "tile", F.pmod(F.xxhash64(*xs), "parts").alias("part")))
    asked = (places.join(F.broadcast(parts.toDF("tile", "copies")), "tile")
             .select(*xs, "ids", "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("part")))
    others = (asking.groupBy("tile", "part").cogroup(asked.groupBy("tile", "part"))
              .applyInPandas(_search_other(xs, wanted), columns))

    answers = own.drop("asked").unionByName(others).select(*xs, F.arrays_zip("distances", "found").alias("answer"))
    nearest = answers.groupBy(*xs).agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("answer"))), 1, wanted).alias("nearest"))
    return (flat.join(nearest, xs)
            .select("point_id", F.posexplode(F.slice(
                F.filter("nearest", lambda n: n["found"] != F.col("point_id")), 1, k)).alias("at", "n"))
            .select("point_id", (F.col("at") + 1).alias("rank"), F.col("n.found").alias("neighbour_id"),
                    F.col("n.distances").alias("distance")))


# DuckDB statement over the view ``geo_points``: all pairs, ranked.
NEAREST_NEIGHBOURS_SQL = """
SELECT point_id, rank::INT AS rank, neighbour_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY distance, neighbour_id) AS rank FROM (
    SELECT a.point_id, b.point_id AS neighbour_id,
           sqrt((a.coords[1] - b.coords[1]) * (a.coords[1] - b.coords[1])
                + (a.coords[2] - b.coords[2]) * (a.coords[2] - b.coords[2])) AS distance
    FROM geo_points a JOIN geo_points b ON a.point_id <> b.point_id))
WHERE rank <= 10
"""
