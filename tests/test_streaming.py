"""Streaming jobs: final tables equal the batch answers, across a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter

from lodestar.operators import text
from lodestar.streaming import jobs

SALES_SCHEMA = ("invoice_id string, product_id string, description string, quantity int, "
                "invoice_ts timestamp_ntz, unit_price double, customer_id long, country string, "
                "loaded_at timestamp_ntz, batch string")


def _t(day, hour=0):
    return dt.datetime(2029, 1, day, hour)


# Made-up sales rows in arrival order: a double load, a re-sent row with a
# later loaded_at, a late row inside the two-day allowance and one beyond it,
# a null customer and a cancellation.
SALES = [
    ("1", "A", "LAMP", 1, _t(1, 9), 1.0, 10, "UK", _t(1, 10), "b1"),
    ("1", "A", "LAMP", 1, _t(1, 9), 1.0, 10, "UK", _t(1, 10), "b1"),
    ("2", "A", "LAMP", 2, _t(1, 11), 1.0, 11, "UK", _t(1, 12), "b1"),
    ("3", "B", None, 1, _t(2, 8), None, None, None, _t(2, 9), "b2"),
    ("1", "A", "LAMP", 1, _t(1, 9), 1.0, 10, "UK", _t(3, 1), "b3"),
    ("4", "B", "CUP", 3, _t(1, 20), 2.0, 12, "UK", _t(3, 23), "b3"),
    ("5", "B", "CUP", 3, _t(1, 21), 2.0, 13, "UK", _t(4, 1), "b4"),
    ("C6", "A", "LAMP", -1, _t(4, 8), 1.0, 14, "UK", _t(4, 9), "b4"),
    ("7", "C", "PEN", 1, _t(5, 8), 1.0, 10, "FR", _t(5, 9), "b5"),
]


def _run(spark, tmp_path, rows, schema, job, chunks):
    landing, ckpt, out = (str(tmp_path / d) for d in ("landing", "ckpt", "out"))
    os.makedirs(landing)
    df_all = spark.createDataFrame(rows, schema)
    for n, chunk in enumerate(chunks):
        # A new file per chunk, then a stop and a restart from the checkpoint.
        part = spark.createDataFrame([rows[i] for i in chunk], schema)
        part.coalesce(1).write.parquet(os.path.join(str(tmp_path), f"stage{n}"))
        for f in os.listdir(os.path.join(str(tmp_path), f"stage{n}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(str(tmp_path), f"stage{n}", f),
                          os.path.join(landing, f"chunk{n}-{f}"))
        job(spark, landing, df_all.schema, ckpt, out)
    return out


def test_windowed_popularity_drops_late_rows(spark, tmp_path):
    out = _run(spark, tmp_path, SALES, SALES_SCHEMA, jobs.windowed_popularity_stream,
               [range(0, 5), range(5, 9)])
    got = {(r["window_start"].day, r["product_id"]): r["popularity"]
           for r in jobs.read_windowed_popularity(spark, out, str(tmp_path / "ckpt")).collect()}
    # Day 1: A bought by 10 and 11; B by 12 (loaded day 3, in time); the
    # day-4 load of B by 13 is too late.  Day 5: C by 10.
    assert got == {(1, "A"): 2, (1, "B"): 1, (5, "C"): 1}
    # Day 5 shows that day 1 is over; day 5 itself is open and not written yet.
    written = jobs.read_windowed_popularity(spark, out).collect()
    assert sorted((r[0].day, r[1], r[2]) for r in written) == [(1, "A", 2), (1, "B", 1)]


def test_a_line_dated_ahead_closes_no_other_day(spark, tmp_path):
    # Made-up rows; the second has an invoice date two years ahead.
    ahead = dt.datetime(2031, 1, 1, 9)
    rows = [("1", "A", None, 1, _t(1, 9), 1.0, 10, "UK", _t(1, 10), "b1"),
            ("2", "A", None, 1, ahead, 1.0, 11, "UK", _t(1, 11), "b1"),
            ("3", "A", None, 1, _t(1, 12), 1.0, 12, "UK", _t(1, 13), "b2"),
            ("4", "A", None, 1, _t(2, 12), 1.0, 13, "UK", _t(2, 13), "b3"),
            ("5", "A", None, 1, _t(9, 12), 1.0, 14, "UK", _t(9, 13), "b4")]
    out = _run(spark, tmp_path, rows, SALES_SCHEMA, jobs.windowed_popularity_stream, [[0, 1], [2], [3], [4]])
    got = {r["window_start"]: r["popularity"]
           for r in jobs.read_windowed_popularity(spark, out, str(tmp_path / "ckpt")).collect()}
    assert got == {_t(1): 2, _t(2): 1, _t(9): 1, dt.datetime(2031, 1, 1): 1}
    written = jobs.read_windowed_popularity(spark, out).collect()
    assert sorted(r["window_start"] for r in written) == [_t(1), _t(2)]


def test_dedup_stream_keeps_earliest_copy(spark, tmp_path):
    out = _run(spark, tmp_path, SALES, SALES_SCHEMA, jobs.dedup_stream,
               [range(0, 3), range(3, 9)])
    rows = jobs.read_clean_lines(spark, out).collect()
    assert len(rows) == 7
    first = [r for r in rows if r["invoice_id"] == "1"][0]
    assert first["loaded_at"] == _t(1, 10) and first["batch"] == "b1"
    assert any(r["customer_id"] is None and r["description"] is None for r in rows)


def test_failure_inside_a_batch_repeats_it(spark, tmp_path, monkeypatch):
    write = DataFrameWriter.parquet

    def write_and_fail(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if path.endswith("batch_id=1"):
            raise OSError("made up for the test: lost after writing")

    chunks = [range(0, 3), range(3, 5), range(5, 9)]
    landing, ckpt, out = (str(tmp_path / d) for d in ("landing", "ckpt", "out"))
    schema = spark.createDataFrame(SALES, SALES_SCHEMA).schema
    for n, chunk in enumerate(chunks):
        (spark.createDataFrame([SALES[i] for i in chunk], SALES_SCHEMA).coalesce(1)
         .write.mode("append").parquet(landing))
        if n == 1:
            with monkeypatch.context() as patch, pytest.raises(Exception):
                patch.setattr(DataFrameWriter, "parquet", write_and_fail)
                jobs.dedup_stream(spark, landing, schema, ckpt, out)
        jobs.dedup_stream(spark, landing, schema, ckpt, out)
    lines = jobs.read_clean_lines(spark, out).collect()
    assert sorted(r["invoice_id"] for r in lines) == ["1", "2", "3", "4", "5", "7", "C6"]


def test_word_count_stream_with_restart(spark, tmp_path):
    # Made-up lines, odd spacing included.
    lines = [(i, "s", t) for i, t in enumerate(["a b", "b  c", "", None, "a", " c"])]
    schema = "doc_id long, source string, text string"
    out = _run(spark, tmp_path, lines, schema, jobs.word_count_stream,
               [range(0, 2), range(2, 4), range(4, 6)])
    got = sorted(tuple(r) for r in jobs.current_table(spark, out, ["word"]).collect())
    want = sorted(tuple(r) for r in text.word_count(spark.createDataFrame(lines, schema)).collect())
    assert got == want


def test_continuous_trigger_returns_running_query(spark, tmp_path):
    lines = [(0, "s", "a b a")]
    schema = "doc_id long, source string, text string"
    landing = str(tmp_path / "landing")
    spark.createDataFrame(lines, schema).write.parquet(landing)
    query = jobs.word_count_stream(spark, landing, spark.createDataFrame(lines, schema).schema,
                                   str(tmp_path / "ckpt"), str(tmp_path / "out"), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(tuple(r) for r in jobs.current_table(spark, str(tmp_path / "out"), ["word"]).collect())
    assert got == [("a", 2), ("b", 1)]
