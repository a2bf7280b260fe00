"""Whole jobs over folders of raw files, as they are delivered.

Each job takes ``(spark, folder)``, reads every file in the folder, puts rejected lines
aside with their reason and writes its report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import clustering as C
from lodestar.operators import geometry as G
from lodestar.operators import retail, text
from lodestar.operators.ordering import with_position
from lodestar.session import cut_lineage, scratch_path, write_report
from lodestar.sources import points as points_src
from lodestar.sources import transactions
from lodestar.sources.text import list_files, read_lines


def corpus_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Files, lines, tokens, vocabulary size and mean word length of a folder of text files."""
    report = text.corpus_report(read_lines(spark, folder).select("doc_id", "text"))
    files = F.lit(len(list_files(spark, folder))).cast("bigint").alias("files")
    return write_report(report.select(files, "*"), "corpus_report", out_dir)


def popularity_report(spark: SparkSession, folder: str, h: int = 10, country: str = retail.ALL_COUNTRIES,
                      out_dir: str | None = None) -> DataFrame:
    """The ``h`` most popular products in a folder of invoice files, or with 0 all of them by id.

    Adds the run's parameters, the lines read and the distinct buyer pairs to every row.
    """
    if h < 0:
        raise ValueError("h must be >= 0")
    out = out_dir or scratch_path(spark, "popularity")
    raw = cut_lineage(read_lines(spark, folder, any_end=True).select("source", "line_no", F.col("text").alias("line")))
    transactions.transaction_rejects(raw).write.mode("errorifexists").parquet(f"{out}/rejects")
    pairs = cut_lineage(retail.buyer_pairs(transactions.parse_transactions(raw), country))
    popularity = retail.popularity_from_pairs(pairs)
    ranked = (retail.top_products(popularity, h) if h
              else with_position(popularity, ["product_id"], "rank"))
    return write_report(
        ranked.select(F.lit(h).alias("h"), F.lit(country).alias("country"), F.col("rank").cast("int"), "product_id",
                      "popularity", F.lit(raw.count()).cast("bigint").alias("rows_read"),
                      F.lit(pairs.count()).cast("bigint").alias("pairs")), "popularity_report", out)


def kcenter_report(spark: SparkSession, folder: str, k: int = 10, z: int = 150, buckets: int = 4,
                   alpha: float = 2.0, out_dir: str | None = None) -> DataFrame:
    """The two-round clustering of a folder of point files, one row for each dimension found."""
    out = out_dir or scratch_path(spark, "kcenter")
    raw = cut_lineage(read_lines(spark, folder, any_end=True).select("source", "line_no", F.col("text").alias("line")))
    points_src.point_rejects(raw).write.mode("errorifexists").parquet(f"{out}/rejects")
    points = cut_lineage(points_src.parse_points(raw).select("point_id", "coords"))
    sizes = (points_src.point_file_summary(raw).where("accepted > 0").groupBy("dimension")
             .agg(F.sum("accepted").alias("n"), F.sum(F.col("lines") - F.col("accepted")).alias("rejected"))
             .orderBy("dimension").collect())
    rows = []
    for size in sizes:
        same = points.where(F.size("coords") == size["dimension"])
        solution, _ = C.kcenter_outliers(same, k, z, buckets, alpha)
        objective = G.kcenter_objective(same, C.centers_list(solution), z).first()["objective"]
        rows.append((*size, k, z, buckets, solution.initial_radius, solution.final_radius, solution.guesses,
                     float(objective)))
    return write_report(spark.createDataFrame(
        rows, "dimension int, n long, rejected long, k int, z int, buckets int, initial_radius double, "
              "final_radius double, guesses int, objective double"), "kcenter_report", out)
