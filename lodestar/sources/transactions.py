"""Raw comma-separated invoice lines to typed sales rows.

Lines are split on every comma by position: quotes are not special, there is
no header handling and fields past the eighth are ignored.  A line is
rejected when it has fewer than eight fields (``too_few_fields``) or when its
quantity field, stripped of surrounding white space, is not an optional sign
followed by ASCII digits within int range (``bad_quantity``).  Other fields
never reject a line; an unreadable timestamp, price or customer is null.

Spark's CSV reader is not used on purpose: it honours quotes, skips blank
lines and turns empty fields into null, which would change the results.

The raw table holds ``source, line_no, line`` (see :func:`read_feed_files`
for reading such a table from a folder of files).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field positions of the eight-field invoice line.
FIELDS = ("invoice_id", "product_id", "description", "quantity",
          "invoice_ts", "unit_price", "customer_id", "country")
MIN_FIELDS = 8

# ASCII white space stripped around numeric fields.
_WS_EDGES = r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+\z"
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

TOO_FEW_FIELDS = "too_few_fields"
BAD_QUANTITY = "bad_quantity"


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, _WS_EDGES, "")


def whole_number(c: Column, type_name: str) -> Column:
    """``c`` stripped and cast to ``type_name`` when it is sign plus digits in range."""
    s = strip_ws(c)
    return F.when(s.rlike(_WHOLE_NUMBER), s.try_cast(type_name))


def _split(raw: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), ",", -1)
    return raw.withColumn("_f", fields).withColumn("_nf", F.size("_f"))


def _classified(raw: DataFrame) -> DataFrame:
    df = _split(raw)
    quantity = whole_number(F.col("_f")[3], "int")
    return df.withColumn("quantity", F.when(F.col("_nf") >= MIN_FIELDS, quantity)).withColumn(
        "reason",
        F.when(F.col("_nf") < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(F.col("quantity").isNull(), F.lit(BAD_QUANTITY)))


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Accepted lines as typed rows, ``source`` and ``line_no`` carried along.

    Text fields are kept exactly as written (spaces and carriage returns
    included).  The timestamp must read ``YYYY-MM-DD HH:MM:SS``; the price
    must be a decimal number; the customer must be a whole number in bigint
    range.  Repeated lines stay repeated.
    """
    df = _classified(raw).where(F.col("reason").isNull())
    f = F.col("_f")
    ts = strip_ws(f[4])
    price = strip_ws(f[5])
    return df.select(
        "source",
        "line_no",
        f[0].alias("invoice_id"),
        f[1].alias("product_id"),
        f[2].alias("description"),
        F.col("quantity"),
        F.when(ts.rlike(_TIMESTAMP), ts.try_cast("timestamp_ntz")).alias("invoice_ts"),
        F.when(price.rlike(_DECIMAL), price.try_cast("double")).alias("unit_price"),
        whole_number(f[6], "bigint").alias("customer_id"),
        f[7].alias("country"),
    )


def transaction_rejects(raw: DataFrame) -> DataFrame:
    """``source, line_no, line, reason`` for every rejected line."""
    return (_classified(raw).where(F.col("reason").isNotNull())
            .select("source", "line_no", "line", "reason"))


def feed_file_summary(raw: DataFrame) -> DataFrame:
    """Per source: distinct lines, deliveries, accepted and rejected rows.

    ``deliveries`` is the largest number of rows sharing one ``line_no``:
    a file delivered twice has every line twice.
    """
    per_line = (_classified(raw)
                .groupBy("source", "line_no")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.count(F.when(F.col("reason").isNull(), 1)).alias("ok")))
    return per_line.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("copies").cast("long").alias("deliveries"),
        F.sum("ok").cast("long").alias("accepted"),
        (F.sum("copies") - F.sum("ok")).cast("long").alias("rejected"),
    )


def read_feed_files(spark, folder: str) -> DataFrame:
    """A folder of invoice files as ``source, line_no, line`` rows."""
    from lodestar.sources.text import read_lines

    return read_lines(spark, folder).withColumnRenamed("text", "line").drop("doc_id")


# DuckDB statements over a view ``retail_feed`` that state the same results.
_FEED_CLASSIFIED_SQL = r"""
WITH s AS (SELECT source, line_no, line, string_split(line, ',') AS f FROM retail_feed),
c AS (
  SELECT *, len(f) AS nf,
         regexp_replace(CASE WHEN len(f) >= 8 THEN f[4] END,
                        '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS q
  FROM s),
k AS (
  SELECT *, CASE WHEN nf >= 8 AND regexp_matches(q, '^[+-]?[0-9]+$') THEN TRY_CAST(q AS INTEGER) END AS quantity
  FROM c)
SELECT *, CASE WHEN nf < 8 THEN 'too_few_fields'
               WHEN quantity IS NULL THEN 'bad_quantity' END AS reason
FROM k
"""

TRANSACTION_REJECTS_SQL = f"""
SELECT source, line_no, line, reason FROM ({_FEED_CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""

FEED_FILE_SUMMARY_SQL = f"""
WITH l AS (SELECT source, line_no, count(*) AS copies,
                  count(*) FILTER (WHERE reason IS NULL) AS ok
           FROM ({_FEED_CLASSIFIED_SQL}) GROUP BY source, line_no)
SELECT source, count(*)::BIGINT AS lines, max(copies)::BIGINT AS deliveries,
       sum(ok)::BIGINT AS accepted, (sum(copies) - sum(ok))::BIGINT AS rejected
FROM l GROUP BY source
"""
