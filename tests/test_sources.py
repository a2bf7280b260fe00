"""Raw-line parsers: invoice lines, point files and text folders."""

from __future__ import annotations

import os

from lodestar.sources import points, transactions
from lodestar.sources.text import read_lines


def raw_df(spark, lines, source="f.csv"):
    return spark.createDataFrame([(source, i + 1, l) for i, l in enumerate(lines)],
                                 "source string, line_no long, line string")


# Made-up invoice lines covering the parsing rules.
FEED = [
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
    "1,A,LAMP,6,2029-01-02 10:00:00,1.50,100,United_Kingdom",
    "2,B,\"RED, LAMP\",6,2029-01-02 10:00:00,1.50,100,France",
    "3,C,LAMP, 7 ,2029-01-02 10:00:00,abc,N/A,EIRE,extra",
    "4,D,LAMP,6.0,2029-01-02 10:00:00,1.5,100,EIRE",
    "5,E,LAMP,six,2029-01-02 10:00:00,1.5,100,EIRE",
    "6,F,LAMP,1e3,2029-01-02 10:00:00,1.5,100,EIRE",
    "",
    "7,G,LAMP,3",
    "8,H,LAMP,-2,not a time,1.5,104045.0,Spain\r",
    "9,I,LAMP,99999999999,2029-01-02 10:00:00,1.5,1,EIRE",
]


def test_transaction_scan_rules(spark):
    raw = raw_df(spark, FEED)
    rejects = {r["line_no"]: r["reason"] for r in transactions.transaction_rejects(raw).collect()}
    assert rejects == {1: "bad_quantity", 3: "bad_quantity", 5: "bad_quantity",
                       6: "bad_quantity", 7: "bad_quantity", 8: "too_few_fields",
                       9: "too_few_fields", 11: "bad_quantity"}
    rows = {r["line_no"]: r for r in transactions.parse_transactions(raw).collect()}
    assert sorted(rows) == [2, 4, 10]
    assert rows[4]["quantity"] == 7 and rows[4]["unit_price"] is None
    assert rows[4]["customer_id"] is None and rows[4]["country"] == "EIRE"
    assert rows[10]["invoice_ts"] is None and rows[10]["customer_id"] is None
    assert rows[10]["country"] == "Spain\r" and rows[10]["quantity"] == -2
    assert rows[2]["customer_id"] == 100 and rows[2]["unit_price"] == 1.5
    summary = transactions.feed_file_summary(raw).first()
    assert (summary["lines"], summary["accepted"], summary["rejected"]) == (11, 3, 8)


# Made-up point files: a header, blank and whitespace lines, nan/inf, a
# trailing comma, a ragged line, spaces after commas, exponents and \r.
POINTS = ["x,y", "1.0,2.0", "", "  \t", "nan,1", "1,-INF", "1.0,2.0,", "3,4,5",
          " 5.5, 6e1", "7,8\r", "N/A,1", "1e999,2"]


def test_point_scan_rules(spark):
    raw = raw_df(spark, POINTS, "p.csv")
    rejects = {r["line_no"]: r["reason"] for r in points.point_rejects(raw).collect()}
    assert rejects == {1: "not_a_number", 3: "empty", 4: "empty", 5: "not_finite",
                       6: "not_finite", 7: "not_a_number", 8: "ragged", 11: "not_a_number",
                       12: "not_finite"}
    got = [(r["point_id"], r["line_no"], r["coords"]) for r in
           points.parse_points(raw).orderBy("point_id").collect()]
    assert got == [(0, 2, [1.0, 2.0]), (1, 9, [5.5, 60.0]), (2, 10, [7.0, 8.0])]
    summary = points.point_file_summary(raw).first()
    assert (summary["dimension"], summary["accepted"], summary["ragged"]) == (2, 3, 1)


def test_point_ids_follow_source_and_line(spark):
    lines = [("b.txt", 2, "1,1"), ("a.txt", 5, "2,2"), ("b.txt", 1, "3,3"), ("a.txt", 1, "4,4")]
    raw = spark.createDataFrame(lines, "source string, line_no long, line string").repartition(3)
    got = [(r["source"], r["line_no"]) for r in points.parse_points(raw).orderBy("point_id").collect()]
    assert got == [("a.txt", 1), ("a.txt", 5), ("b.txt", 1), ("b.txt", 2)]


def test_read_lines_round_trip(spark, tmp_path):
    texts = {"one/a.txt": ["first", "", "  spaced\t", "café\r"], "b.txt": [""] * 3 + ["end"]}
    for name, lines in texts.items():
        path = tmp_path / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes("".join(l + "\n" for l in lines).encode("utf-8"))
    rows = read_lines(spark, str(tmp_path)).collect()
    got = {(r["source"], r["line_no"]): r["text"] for r in rows}
    want = {(name, i + 1): l for name, lines in texts.items() for i, l in enumerate(lines)}
    assert got == want
    assert len({r["doc_id"] for r in rows}) == len(rows)


def test_read_lines_numbers_lines_across_splits(spark, tmp_path):
    # A file far larger than the split size is read by many tasks; line
    # numbers must still follow the file.
    lines = [f"line {i} " + "x" * (i % 37) for i in range(6000)]
    (tmp_path / "big.txt").write_bytes("".join(l + "\n" for l in lines).encode("utf-8"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 10
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r["line_no"], r["text"]) for r in rows) == [(i + 1, l) for i, l in enumerate(lines)]


def test_invoice_time_ignores_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:   # this hour does not exist in Rome
        raw = raw_df(spark, ["1,A,LAMP,6,2029-03-25 02:30:00,1.5,1,EIRE"])
        row = transactions.parse_transactions(raw).selectExpr("cast(invoice_ts as string) t").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["t"] == "2029-03-25 02:30:00"


def test_line_terminator_after_a_number_is_rejected(spark):
    raw = raw_df(spark, ["1,2", "1,2\u0085", "1,nan\u2028"])
    assert {r["line_no"]: r["reason"] for r in points.point_rejects(raw).collect()} \
        == {2: "not_a_number", 3: "not_a_number"}


def test_read_lines_keeps_odd_file_names(spark, tmp_path):
    folder = tmp_path / "it's a folder"
    folder.mkdir()
    for name in ("a b.txt", "c+d%20.txt"):
        (folder / name).write_text("x\n")
    assert sorted(r["source"] for r in read_lines(spark, str(folder)).collect()) == ["a b.txt", "c+d%20.txt"]
