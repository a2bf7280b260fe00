"""Bounded-memory estimates stay within their stated error on real tables."""

from __future__ import annotations

import pytest

from lodestar.plans import retail_jobs, text_jobs
from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vocabulary_estimate(spark, scale):
    tables = data_dir(scale)
    exact = text_jobs.distinct_word_count(spark, tables).first()[0]
    est = text_jobs.approx_distinct_word_count(spark, tables).first()[0]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_popularity_estimate(spark, scale):
    tables = data_dir(scale)
    exact = dict(retail_jobs.product_popularity(spark, tables).collect())
    est = dict(retail_jobs.approx_product_popularity(spark, tables).collect())
    assert set(est) == set(exact)
    errors = [abs(est[p] - n) / n for p, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_words_estimate(spark, scale):
    tables = data_dir(scale)
    counts = dict(text_jobs.word_count(spark, tables).collect())
    total = sum(counts.values())
    eps = 0.0005
    rows = text_jobs.approx_top_words(spark, tables).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert counts[r["word"]] <= r["n_estimate"] <= counts[r["word"]] + eps * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    must = {w for w, n in counts.items() if n > twentieth + eps * total}
    assert must <= {r["word"] for r in rows}
