"""Product-popularity jobs over ``retail_rows`` and the raw ``retail_feed``.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import retail, sketches
from lodestar.sources import transactions
from lodestar.session import read_table, scratch_path, table_exists, write_report


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ``retail_rows`` table as loaded (repeats and late rows included)."""
    return read_table(spark, tables_dir, "retail_rows")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``retail_feed`` table: one invoice line per row with file and line number."""
    return read_table(spark, tables_dir, "retail_feed")


def filter_sales(spark: SparkSession, tables_dir: str, country: str = "Germany") -> DataFrame:
    """Sales rows with a positive quantity in ``country`` (exact match)."""
    return retail.filter_sales(sales(spark, tables_dir), country)


def project_product_customer(spark: SparkSession, tables_dir: str,
                             country: str = retail.ALL_COUNTRIES) -> DataFrame:
    """(product, customer) of every kept sale with a known buyer, repeats kept."""
    return retail.purchases(sales(spark, tables_dir), country)


def product_customer_pairs(spark: SparkSession, tables_dir: str,
                           country: str = retail.ALL_COUNTRIES) -> DataFrame:
    """Distinct (product, customer) buyer pairs among positive sales."""
    return retail.buyer_pairs(sales(spark, tables_dir), country)


def product_popularity(spark: SparkSession, tables_dir: str,
                       country: str = retail.ALL_COUNTRIES) -> DataFrame:
    """Distinct buyers per product among positive sales."""
    return retail.product_popularity(sales(spark, tables_dir), country)


def popularity_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product by id, with its 1-based position (the H = 0 listing)."""
    return retail.popularity_sorted(product_popularity(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str, h: int = 10) -> DataFrame:
    """The ``h`` products with the most distinct buyers, ties to the smaller id."""
    return retail.top_products(product_popularity(spark, tables_dir), h)


def popularity_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per product within each country."""
    return retail.popularity_by_country(sales(spark, tables_dir))


def top_products_per_country(spark: SparkSession, tables_dir: str, h: int = 5) -> DataFrame:
    """The ``h`` most popular products of each country."""
    return retail.top_products_per_country(popularity_by_country(spark, tables_dir), h)


def country_popularity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows, distinct buyer pairs and products per country and overall."""
    return retail.country_popularity_summary(sales(spark, tables_dir))


def monthly_product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per product per invoice month (late rows in their month)."""
    return retail.monthly_product_popularity(sales(spark, tables_dir))


def related_products(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` products whose buyers overlap most with each product's own."""
    return retail.related_products(product_customer_pairs(spark, tables_dir), n)


def approx_product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per product estimated with a fixed-size sketch per product."""
    return sketches.approx_popularity(sales(spark, tables_dir))


def scan_transactions(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Parses the raw feed; rejected lines are quarantined with a reason.

    Writes ``rejects`` and ``sales`` under ``out_dir`` (a fresh folder in the
    checkpoint location by default) and returns the written sales table.
    """
    raw = feed(spark, tables_dir)
    out = out_dir or scratch_path(spark, "transactions")
    transactions.transaction_rejects(raw).write.mode("errorifexists").parquet(f"{out}/rejects")
    transactions.parse_transactions(raw).write.mode("errorifexists").parquet(f"{out}/sales")
    return spark.read.parquet(f"{out}/sales")


def transaction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw invoice line the parser rejects, with its reason."""
    return transactions.transaction_rejects(feed(spark, tables_dir))


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice file: lines, deliveries, accepted and rejected rows."""
    return transactions.feed_file_summary(feed(spark, tables_dir))


def popularity_report_plan(raw: DataFrame, h: int = 10,
                           country: str = retail.ALL_COUNTRIES) -> DataFrame:
    """The ranked report over raw feed rows, as one lazy plan.

    The parsed feed feeds three aggregates; the pair shuffle is shared by
    the ranking and the pair count, and each aggregate is map-side
    combined, so nothing proportional to the input reaches the driver.
    """
    parsed = transactions.parse_transactions(raw)
    pairs = retail.buyer_pairs(parsed, country)
    top = retail.top_products(retail.popularity_from_pairs(pairs), h)
    rows_read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    n_pairs = pairs.agg(F.count(F.lit(1)).alias("pairs"))
    return (top.crossJoin(rows_read).crossJoin(n_pairs)
            .select("rank", "product_id", "popularity", "rows_read", "pairs"))


def popularity_report(spark: SparkSession, tables_dir: str, h: int = 10,
                      country: str = retail.ALL_COUNTRIES,
                      quarantine_dir: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """The whole popularity job from the raw feed: the top ``h`` products
    with ``rows_read`` (every feed row) and ``pairs`` (distinct buyer pairs)
    repeated on each row.  Rejected feed lines are written with their
    reason to ``quarantine_dir`` and the ranked report to ``out_dir`` (fresh
    folders in the checkpoint location by default).
    """
    raw = feed(spark, tables_dir)
    out = quarantine_dir or scratch_path(spark, "popularity-rejects")
    transactions.transaction_rejects(raw).write.mode("errorifexists").parquet(out)
    return write_report(popularity_report_plan(raw, h, country), "popularity_report", out_dir)


def popularity_refresh(spark: SparkSession, tables_dir: str, pairs_dir: str | None = None,
                       delivery: str = "feed", quarantine_dir: str | None = None) -> DataFrame:
    """Distinct buyers per product before and after the feed's lines are added.

    The feed is the ``delivery`` of that name.  See :func:`add_delivery` for the table of
    buyer pairs in ``pairs_dir``, which starts from ``retail_rows`` when it is new.
    Rejected lines go to ``quarantine_dir`` with their reason.
    """
    raw = feed(spark, tables_dir)
    rejects = quarantine_dir or scratch_path(spark, "refresh-rejects")
    transactions.transaction_rejects(raw).write.mode("errorifexists").parquet(rejects)
    path = pairs_dir or scratch_path(spark, "buyer-pairs")
    if not table_exists(spark, path):
        add_delivery(retail.buyer_pairs(sales(spark, tables_dir)), path, HISTORY)
    add_delivery(retail.buyer_pairs(transactions.parse_transactions(raw)), path, delivery)
    return popularity_by_delivery(spark, path, delivery)


HISTORY = "history"


def add_delivery(pairs: DataFrame, pairs_dir: str, delivery: str) -> None:
    """Appends those buyer pairs to the table in ``pairs_dir`` that it does not hold yet.

    Every pair stays under the delivery that brought it first, so sending a delivery again, or going
    on after a run that stopped halfway, adds nothing twice.
    """
    spark = pairs.sparkSession
    if table_exists(spark, pairs_dir):
        known = spark.read.parquet(pairs_dir).select("product_id", "customer_id")
        pairs = pairs.join(known, ["product_id", "customer_id"], "left_anti")
    pairs.withColumn("delivery", F.lit(delivery)).write.mode("append").parquet(pairs_dir)


def popularity_by_delivery(spark: SparkSession, pairs_dir: str, delivery: str) -> DataFrame:
    """Every product's distinct buyers without and with the pairs that ``delivery`` brought."""
    return (spark.read.parquet(pairs_dir).groupBy("product_id")
            .agg(F.count(F.when(F.col("delivery") != delivery, 1)).alias("popularity_before"),
                 F.count(F.lit(1)).alias("popularity_after")))


# DuckDB statement over the view ``retail_rows``: what a refresh starts from.
POPULARITY_BEFORE_SQL = """
SELECT product_id, count(DISTINCT customer_id)::BIGINT AS popularity_before
FROM retail_rows WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY product_id
"""
