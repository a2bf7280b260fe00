"""Reports from folders of raw files, repeated deliveries and stored solutions."""

from __future__ import annotations

import pytest
from conftest import data_dir

import bruteforce as B
from lodestar.plans import cluster_jobs, file_jobs, retail_jobs
from lodestar.sources.text import read_lines

import numpy as np

# Names that file readers tend to stumble over.
NAMES = ["plain.txt", "_leading", ".dotted", "with space", "a=b", "_a=b", 'quote"d\'s', "50%+1", "_folder/inner.txt", "ünï"]


@pytest.fixture
def folder(tmp_path):
    for i, name in enumerate(NAMES):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(f"a b\n\n é {i}\r\nlast".encode())
    (tmp_path / "_empty").write_bytes(b"")
    return tmp_path


def test_every_name_is_read(spark, folder):
    rows = read_lines(spark, str(folder)).collect()
    want = {(name, n + 1, text) for i, name in enumerate(NAMES) for n, text in enumerate(["a b", "", f" é {i}\r", "last"])}
    assert {(r["source"], r["line_no"], r["text"]) for r in rows} == want
    assert len({r["doc_id"] for r in rows}) == len(rows) == len(want)


def test_lines_end_at_any_line_end(spark, tmp_path):
    for name in ("seen", "_hidden"):
        (tmp_path / name).write_bytes(b"a\r\nb\rc\n\r\n\rd\r")
    rows = read_lines(spark, str(tmp_path), any_end=True).orderBy("source", "line_no").collect()
    assert [r["text"] for r in rows] == ["a", "b", "c", "", "", "d"] * 2


def test_corpus_report(spark, folder):
    report = file_jobs.corpus_report(spark, str(folder)).first()
    words = {"a", "b", "", "é", "last", *(f"{i}\r" for i in range(len(NAMES)))}
    assert report["files"] == len(NAMES) + 1 and report["documents"] == 4 * len(NAMES)
    assert (report["tokens"], report["distinct_words"]) == (7 * len(NAMES), len(words))
    assert B.isclose(report["avg_word_length"], sum(map(len, words)) / len(words))


def test_popularity_report(spark, tmp_path):
    # Made-up invoice lines: invoice, product, text, quantity, time, price, customer, country.
    lines = [f"1,{p},x,{q},2029-01-01 10:00:00,1.0,{c},{where}" for p, q, c, where in [
        ("B", 1, 1, "Germany"), ("B", 2, 2, "Spain"), ("A", 1, 1, "Germany"), ("A", 1, 3, "Germany"),
        ("C", -1, 1, "Germany"), ("C", 1, "", "Germany"), ("B", 1, 1, "Germany")]] + ["short", ""]
    for name in ("one", "_again"):
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n", newline="")
    got = file_jobs.popularity_report(spark, str(tmp_path), h=1).collect()
    assert [tuple(r) for r in got] == [(1, "all", 1, "A", 2, 18, 4)]
    got = file_jobs.popularity_report(spark, str(tmp_path), h=0, country="Germany").orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, "Germany", 1, "A", 2, 18, 3), (0, "Germany", 2, "B", 1, 18, 3)]


def test_deliveries_can_be_repeated(spark, tmp_path):
    def pairs(*rows):
        return spark.createDataFrame(rows, "product_id string, customer_id long")

    path = str(tmp_path / "pairs")
    retail_jobs.add_delivery(pairs(("a", 1), ("b", 1)), path, retail_jobs.HISTORY)
    for _ in range(2):
        retail_jobs.add_delivery(pairs(("a", 1), ("a", 2)), path, "monday")
        retail_jobs.add_delivery(pairs(("a", 2), ("c", 2)), path, "tuesday")
        got = {tuple(r) for r in retail_jobs.popularity_by_delivery(spark, path, "tuesday").collect()}
        assert got == {("a", 2, 2), ("b", 1, 1), ("c", 0, 1)}


def test_refresh_can_run_again(spark, tmp_path):
    tables, path = data_dir("odd"), str(tmp_path / "pairs")
    first, second = (sorted(map(tuple, retail_jobs.popularity_refresh(spark, tables, path).collect())) for _ in range(2))
    assert first == second


def test_new_points_use_the_stored_solution(spark, tmp_path):
    tables, model = data_dir("odd"), str(tmp_path / "model")
    first = {(r["source"], r["line_no"]): r for r in cluster_jobs.cluster_new_points(spark, tables, model).collect()}
    report = cluster_jobs.kcenter_report(spark, tables).first()
    assert first and all(r["is_outlier"] == (r["distance"] > report["objective"]) for r in first.values())
    # No old points are needed once a solution is stored.
    (tmp_path / "new").mkdir()
    cluster_jobs.point_feed(spark, tables).write.parquet(str(tmp_path / "new" / "point_feed.parquet"))
    again = cluster_jobs.cluster_new_points(spark, str(tmp_path / "new"), model).collect()
    assert {(r["source"], r["line_no"]): r for r in again} == first


def test_timings_of_every_run_are_kept(spark, tmp_path):
    for runs in (1, 2):
        phases = cluster_jobs.kcenter_phase_timings(spark, data_dir("odd"), str(tmp_path)).collect()
        assert len(phases) == 4 and all(r["seconds"] > 0 for r in phases)
        kept = spark.read.parquet(str(tmp_path / "kcenter_phase_timings"))
        assert kept.count() == 4 * runs and kept.select("run_id").distinct().count() == runs


def test_farthest_first_report(spark):
    tables = data_dir("odd")
    pts = sorted((r["point_id"], r["coords"]) for r in cluster_jobs.features(spark, tables).collect())
    X = np.array([c for _, c in pts])
    centers = X[B.farthest_first(X, 10)]
    got = cluster_jobs.farthest_first_report(spark, tables).first()
    assert got["centers"] == len(centers)
    assert B.isclose(got["objective_z0"], B.objective(X, centers, 0))
    assert B.isclose(got["objective_z150"], B.objective(X, centers, 150))
