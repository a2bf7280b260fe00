"""Raw point files, one comma-separated point per line, to coordinate arrays.

Each field, with surrounding white space removed, must be a decimal number
(optional sign, optional fraction, optional exponent).  A line is rejected,
with the first reason that applies, when it is

* ``empty``        -- empty or only white space;
* ``not_a_number`` -- some field is not a number (a header, ``N/A``, the
  empty field after a trailing comma);
* ``not_finite``   -- some value is NaN or infinite (``nan``, ``inf``,
  ``-inf`` in any case, or a value too large for a double);
* ``ragged``       -- its field count differs from its file's dimension.

A file's dimension is the most common field count among its all-finite
lines, ties to the smaller count.  Accepted points get a 0-based
``point_id`` in ``(source, line_no)`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordering import with_position

_WS_EDGES = r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NON_FINITE = r"^[+-]?((?i)nan|inf|infinity)\z"

# Above this many files the per-file dimensions are joined by a shuffle.
MAX_BROADCAST_FILES = 200_000

EMPTY = "empty"
NOT_A_NUMBER = "not_a_number"
NOT_FINITE = "not_finite"
RAGGED = "ragged"
REASONS = (EMPTY, NOT_A_NUMBER, NOT_FINITE, RAGGED)


def _fields(raw: DataFrame) -> DataFrame:
    trimmed = F.transform(F.split(F.col("line"), ",", -1),
                          lambda f: F.regexp_replace(f, _WS_EDGES, ""))
    df = raw.withColumn("_f", trimmed).withColumn("_nf", F.size("_f").cast("int"))
    numeric = F.forall("_f", lambda f: f.rlike(_DECIMAL) | f.rlike(_NON_FINITE))
    values = F.transform("_f", lambda f: F.when(f.rlike(_DECIMAL), f.try_cast("double"))
                         .otherwise(F.lit(float("nan"))))
    finite = F.forall("_v", lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    df = df.withColumn("_v", F.when(numeric, values))
    return df.withColumn(
        "_early",
        F.when(F.regexp_replace("line", _WS_EDGES, "") == "", F.lit(EMPTY))
        .when(~numeric, F.lit(NOT_A_NUMBER))
        .when(~finite, F.lit(NOT_FINITE)))


def _dimensions(classified: DataFrame) -> DataFrame:
    """``source, dimension``: the modal field count of each file's finite lines."""
    counts = (classified.where(F.col("_early").isNull())
              .groupBy("source", "_nf").agg(F.count(F.lit(1)).alias("_c")))
    return (counts.groupBy("source")
            .agg(F.max(F.struct(F.col("_c"), (-F.col("_nf")).alias("_neg"))).alias("_m"))
            .select("source", (-F.col("_m._neg")).cast("int").alias("dimension")))


def _classified(raw: DataFrame) -> DataFrame:
    df = _fields(raw)
    dims = _dimensions(df)
    # One row per file: broadcast it when the file count is modest, so a file
    # holding most of the lines is never gathered into one join task.
    if dims.count() <= MAX_BROADCAST_FILES:
        dims = F.broadcast(dims)
    return df.join(dims, "source", "left").withColumn(
        "reason",
        F.coalesce(F.col("_early"),
                   F.when(F.col("_nf") != F.col("dimension"), F.lit(RAGGED))))


def parse_points(raw: DataFrame) -> DataFrame:
    """``point_id, source, line_no, coords`` for every accepted line."""
    accepted = (_classified(raw).where(F.col("reason").isNull())
                .select("source", "line_no", F.col("_v").alias("coords")))
    return with_position(accepted, ["source", "line_no"], "point_id", start=0) \
        .select("point_id", "source", "line_no", "coords")


def point_rejects(raw: DataFrame) -> DataFrame:
    """``source, line_no, line, reason`` for every rejected line."""
    return (_classified(raw).where(F.col("reason").isNotNull())
            .select("source", "line_no", "line", "reason"))


def point_file_summary(raw: DataFrame) -> DataFrame:
    """Per source: dimension, lines, accepted lines and rejects by reason."""
    c = _classified(raw)
    return c.groupBy("source").agg(
        F.first("dimension").alias("dimension"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS],
    )
