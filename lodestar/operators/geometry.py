"""Distance operators over point tables ``(point_id, coords array<double>)``.

Centers are a small table ``(center_rank, point_id, coords)`` whose size is
bounded by a parameter (k), so they are collected once and written into the
plan as literals: every point is then scored by plain arithmetic inside
whole-stage code generation, and the points are never shuffled.  Above
``MAX_LITERAL_CENTERS`` the centers travel as one broadcast array row
instead.

Ties: the nearest center is the one at the smallest Euclidean distance,
ties to the lowest ``center_rank``; ranked points tie to the lowest
``point_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.geometry import distance, require_valid_points, squared_distance_to

# Centers are unrolled into literal arithmetic up to this many.
MAX_LITERAL_CENTERS = 16
# Centers are collected to the driver only up to this many.
MAX_CENTERS = 100_000


def point_dimension(points: DataFrame) -> int:
    """The dimension of the first point (points are validated against it)."""
    row = points.select(F.size("coords").alias("d")).first()
    if row is None:
        raise ValueError("no points")
    return int(row["d"])


def with_distance(points: DataFrame, target: Sequence[float]) -> DataFrame:
    """``point_id, d2, distance`` to a fixed ``target``.

    A point whose length differs from the target's, or that holds a null or
    non-finite value, fails the query rather than giving a row.
    """
    d2 = squared_distance_to("coords", target)
    return (require_valid_points(points, len(target))
            .select("point_id", d2.alias("d2")).withColumn("distance", F.sqrt("d2")))


def collect_centers(centers: DataFrame) -> list[tuple[int, int, list[float]]]:
    """The centers as ``(center_rank, point_id, coords)`` in rank order (bounded)."""
    rows = centers.select("center_rank", "point_id", "coords").limit(MAX_CENTERS + 1).collect()
    if len(rows) > MAX_CENTERS:
        raise ValueError(f"more than {MAX_CENTERS} centers")
    if not rows:
        raise ValueError("no centers")
    return sorted((int(r[0]), int(r[1]), list(r[2])) for r in rows)


def _score_literals(flat: DataFrame, xs: list[str], centers: list, squared: bool,
                    keep: Sequence[str]) -> DataFrame:
    """Adds the nearest center's distance and rank, one distance column per center."""
    dists = {}
    for i, (_, _, c) in enumerate(centers):
        d2 = F.lit(0.0)
        for x, value in zip(xs, c):
            diff = F.col(x) - F.lit(float(value))
            d2 = d2 + diff * diff
        dists[f"_d{i}"] = d2 if squared else F.sqrt(d2)
    scored = flat.select("point_id", *keep, *[d.alias(name) for name, d in dists.items()])
    names = list(dists)
    least = F.least(*names) if len(names) > 1 else F.col(names[0])
    found = scored.select("point_id", *keep, *names, least.alias("distance"))
    rank = F.lit(centers[-1][0])
    for name, (r, _, _) in reversed(list(zip(names[:-1], centers[:-1]))):
        rank = F.when(F.col(name) == F.col("distance"), F.lit(r)).otherwise(rank)
    return found.select("point_id", *keep, rank.cast("int").alias("center_rank"), "distance")


def _score_broadcast(flat: DataFrame, xs: list[str], centers: list, squared: bool,
                     keep: Sequence[str]) -> DataFrame:
    """The same from one broadcast row that holds all centers."""
    row = flat.sparkSession.createDataFrame(
        [([(r, [float(v) for v in c]) for r, _, c in centers],)],
        "_centers array<struct<center_rank:int,coords:array<double>>>")

    def score(center: Column) -> Column:
        d2 = F.lit(0.0)
        for i, x in enumerate(xs):
            diff = F.col(x) - center["coords"][i]
            d2 = d2 + diff * diff
        return F.struct((d2 if squared else F.sqrt(d2)).alias("dist"), center["center_rank"])

    best = F.array_min(F.transform("_centers", score))
    return (flat.crossJoin(F.broadcast(row)).select("point_id", *keep, best.alias("_b"))
            .select("point_id", *keep, F.col("_b.center_rank").alias("center_rank"),
                    F.col("_b.dist").alias("distance")))


def nearest_center(points: DataFrame, centers: DataFrame | list, *,
                   squared: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """``point_id, center_rank, distance`` (+ ``keep`` columns) for every point.

    ``distance`` is Euclidean, or squared when ``squared`` is set; the
    comparison uses the same value, so ties resolve on the reported number.
    """
    cs = sorted(centers) if isinstance(centers, list) else collect_centers(centers)
    dim = len(cs[0][2])
    xs = [f"_x{i}" for i in range(dim)]
    # Coordinates become plain columns that are never null (the check comes
    # first), so the arithmetic on them compiles to short methods.
    flat = require_valid_points(points, dim).select(
        "point_id", *keep, *[F.coalesce(F.col("coords")[i], F.lit(0.0)).alias(x)
                             for i, x in enumerate(xs)])
    score = _score_literals if len(cs) <= MAX_LITERAL_CENTERS else _score_broadcast
    out = score(flat, xs, cs, squared, keep)
    return out.select("point_id", *keep, "center_rank", "distance")


def pairwise_distances(points: DataFrame) -> DataFrame:
    """``left_id, right_id, distance`` for every unordered pair (left < right).

    The output is quadratic by definition; Spark runs it as a partitioned
    cartesian product, never collecting either side.
    """
    points = require_valid_points(points, point_dimension(points))
    a = points.select(F.col("point_id").alias("left_id"), F.col("coords").alias("_a"))
    b = points.select(F.col("point_id").alias("right_id"), F.col("coords").alias("_b"))
    return (a.join(b, F.col("left_id") < F.col("right_id"))
            .select("left_id", "right_id", distance("_a", "_b").alias("distance")))


def center_weights(points: DataFrame, centers: DataFrame | list) -> DataFrame:
    """``center_rank, point_id, weight``: points nearest to each center, zero included."""
    cs = centers if isinstance(centers, list) else collect_centers(centers)
    counts = nearest_center(points, cs).groupBy("center_rank").agg(
        F.count(F.lit(1)).alias("weight"))
    spark = points.sparkSession
    table = spark.createDataFrame([(r, p) for r, p, _ in cs], "center_rank int, point_id long")
    return (table.join(counts, "center_rank", "left")
            .select("center_rank", "point_id",
                    F.coalesce("weight", F.lit(0)).cast("long").alias("weight")))


def farthest_points(points: DataFrame, centers: DataFrame | list, n: int) -> DataFrame:
    """``rank, point_id, distance``: the ``n`` points farthest from their nearest center.

    Runs as a per-task top-n and one merge; never a full sort.
    """
    order = [F.desc("distance"), F.asc("point_id")]
    top = nearest_center(points, centers).orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "point_id", "distance"))


def kcenter_objective(points: DataFrame, centers: DataFrame | list, z: int) -> DataFrame:
    """One row, ``objective``: the (z+1)-th largest nearest-center distance.

    Ties count separately; 0.0 when ``z`` is at least the number of points.
    """
    top = farthest_points(points, centers, z + 1)
    return top.agg(F.when(F.count(F.lit(1)) > z, F.min("distance"))
                   .otherwise(F.lit(0.0)).alias("objective"))


def objective_by_z(points: DataFrame, centers: DataFrame | list, z_max: int) -> DataFrame:
    """``z, objective`` for every outlier budget z in ``0..z_max``."""
    top = farthest_points(points, centers, z_max + 1)
    spark = points.sparkSession
    zs = spark.range(0, z_max + 1).select(F.col("id").cast("int").alias("z"))
    return (zs.join(top.select((F.col("rank") - 1).alias("z"), "distance"), "z", "left")
            .select("z", F.coalesce("distance", F.lit(0.0)).alias("objective")))


def uncovered_points(points: DataFrame, centers: DataFrame | list, radius: float) -> DataFrame:
    """``point_id, coords`` of points farther than ``radius`` from every center.

    A range anti-join written as "nearest distance > radius": with a bounded
    center set no join or shuffle is needed.
    """
    near = nearest_center(points, centers, keep=["coords"])
    return near.where(F.col("distance") > F.lit(float(radius))).select("point_id", "coords")


# DuckDB statements over a view ``feature_points`` or ``geo_points``.

def _sq_sql(a: str, b: str | None, dim: int) -> str:
    """Squared distance written out term by term, summed in dimension order."""
    terms = []
    for i in range(1, dim + 1):
        diff = f"({a}[{i}] - {b}[{i}])" if b else f"{a}[{i}]"
        terms.append(f"{diff} * {diff}")
    return "(" + " + ".join(terms) + ")"


DISTANCE_TO_ORIGIN_SQL = f"""
SELECT point_id, {_sq_sql('coords', None, 7)} AS d2, sqrt({_sq_sql('coords', None, 7)}) AS distance
FROM feature_points
"""

NEAREST_CENTER_SQL = f"""
WITH c AS (SELECT (row_number() OVER (ORDER BY point_id) - 1)::INT AS center_rank, coords AS cc
           FROM feature_points ORDER BY point_id LIMIT 10),
d AS (SELECT p.point_id, c.center_rank, sqrt({_sq_sql('p.coords', 'c.cc', 7)}) AS distance
      FROM feature_points p CROSS JOIN c)
SELECT point_id, center_rank, distance FROM d
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, center_rank) = 1
"""

CENTER_WEIGHTS_SQL = f"""
WITH n AS ({NEAREST_CENTER_SQL}),
c AS (SELECT (row_number() OVER (ORDER BY point_id) - 1)::INT AS center_rank, point_id
      FROM feature_points ORDER BY point_id LIMIT 10)
SELECT c.center_rank, c.point_id, count(n.point_id)::BIGINT AS weight
FROM c LEFT JOIN n ON n.center_rank = c.center_rank GROUP BY 1, 2
"""

FARTHEST_POINTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY distance DESC, point_id))::INT AS rank, point_id, distance
FROM ({NEAREST_CENTER_SQL}) ORDER BY distance DESC, point_id LIMIT 151
"""

KCENTER_OBJECTIVE_SQL = f"""
SELECT coalesce((SELECT distance FROM ({FARTHEST_POINTS_SQL}) WHERE rank = 151), 0.0) AS objective
"""

OBJECTIVE_BY_Z_SQL = f"""
SELECT r.z::INT AS z, coalesce(f.distance, 0.0) AS objective
FROM range(0, 151) r(z) LEFT JOIN ({FARTHEST_POINTS_SQL}) f ON f.rank = r.z + 1
"""

PAIRWISE_DISTANCES_SQL = f"""
SELECT a.point_id AS left_id, b.point_id AS right_id,
       sqrt({_sq_sql('a.coords', 'b.coords', 2)}) AS distance
FROM geo_points a JOIN geo_points b ON a.point_id < b.point_id
"""

UNCOVERED_POINTS_SQL = f"""
WITH c AS (SELECT coords AS cc FROM geo_points ORDER BY point_id LIMIT 10)
SELECT p.point_id, p.coords FROM geo_points p
WHERE NOT EXISTS (SELECT 1 FROM c WHERE sqrt({_sq_sql('p.coords', 'c.cc', 2)}) <= 0.05)
"""

BALL_WEIGHTS_SQL = f"""
SELECT a.point_id, count(*)::BIGINT AS ball_weight
FROM geo_points a JOIN geo_points b
  ON abs(a.coords[1] - b.coords[1]) <= 0.01 AND abs(a.coords[2] - b.coords[2]) <= 0.01
 AND sqrt({_sq_sql('a.coords', 'b.coords', 2)}) <= 0.01
GROUP BY a.point_id
"""

BUCKET_POINTS_SQL = """
SELECT point_id, ((point_id % 16 + 16) % 16)::INT AS bucket FROM feature_points
"""
