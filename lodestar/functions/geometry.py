"""Column expressions for Euclidean geometry on ``array<double>`` points.

Squared differences are summed in dimension order, left to right, in double
precision, so every operator that compares distances sees the same bits.
Farthest-first traversal and coreset weights compare squared distances;
covers and objectives compare the roots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum over dimensions, in index order, of the squared difference.

    Both arrays must have the same length; ``zip_with`` would pad a shorter
    one with nulls, so callers validate points first (see ``checked_point``).
    """
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, d: acc + d)


def distance(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance: the square root of ``squared_distance``."""
    return F.sqrt(squared_distance(a, b))


def squared_distance_to(a: Column | str, target: Sequence[float]) -> Column:
    """Squared distance to a fixed point, unrolled over its dimensions.

    Unrolling keeps the expression inside whole-stage code generation, which
    higher-order array functions leave.
    """
    coords = _col(a)
    total = F.lit(0.0)
    for i, value in enumerate(target):
        diff = coords[i] - F.lit(float(value))
        total = total + diff * diff
    return total


def squared_distance_unrolled(a: Column | str, b: Column | str, dim: int) -> Column:
    """``squared_distance`` for a known dimension, without lambda functions."""
    ca, cb = _col(a), _col(b)
    total = F.lit(0.0)
    for i in range(dim):
        diff = ca[i] - cb[i]
        total = total + diff * diff
    return total


def is_valid_point(coords: Column | str, dim: int | Column) -> Column:
    """True when ``coords`` has ``dim`` values, none null, NaN or infinite."""
    c = _col(coords)

    def finite(x: Column) -> Column:
        # NaN counts as larger than infinity.
        return F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))

    if isinstance(dim, Column):
        return c.isNotNull() & (F.size(c) == dim) & F.forall(c, finite)
    # A known dimension is checked element by element, which stays inside
    # generated code (a lambda function would not).
    ok = c.isNotNull() & (F.size(c) == F.lit(dim))
    for i in range(dim):
        ok = ok & finite(c[i])
    return ok


def checked_point(coords: Column | str, dim: int | Column) -> Column:
    """``coords`` unchanged, or a query failure for a ragged or non-finite point."""
    c = _col(coords)
    return F.when(is_valid_point(c, dim), c).otherwise(
        F.raise_error(F.concat(F.lit("invalid point: "),
                               F.coalesce(F.to_json(c), F.lit("null")))))


def require_valid_points(df, dim: int, coords: str = "coords"):
    """``df`` unchanged, failing the query on a ragged or non-finite point.

    The check is a filter of its own, evaluated once per row, so the
    distance arithmetic that follows reads the raw coordinates and stays
    small in generated code.
    """
    c = F.col(coords)
    return df.where(F.when(is_valid_point(c, dim), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid point: "),
                               F.coalesce(F.to_json(c), F.lit("null"))))))
