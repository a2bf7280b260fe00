"""Word statistics and popularity on small inputs built here, odd rows included."""

from __future__ import annotations

import pytest

from lodestar.operators import sketches, text


def docs_df(spark, texts):
    return spark.createDataFrame([(i, "a.txt", t) for i, t in enumerate(texts)],
                                 "doc_id long, source string, text string")


# Six short documents with no repeated word inside a line.
SIX = ["harbor lantern", "oak harbor mist", "lantern", "mist oak fern reed", "fern", "harbor reed"]

# Odd lines: repeated words, double/leading/trailing spaces, a blank line, a
# tab, mixed case, decomposed and composed accents, an emoji, null text.
ODD = ["the the  The", " lead", "trail ", "", "tab\there", "café café",
       "\U0001F44D\U0001F3FD ok", None]


def test_six_documents(spark):
    row = text.corpus_report(docs_df(spark, SIX)).first()
    assert (row["documents"], row["tokens"], row["distinct_words"]) == (6, 13, 6)
    # harbor 6, lantern 7, oak 3, mist 4, fern 4, reed 4
    assert row["avg_word_length"] == pytest.approx(28 / 6)


def test_odd_tokens(spark):
    counts = dict(text.word_count(docs_df(spark, ODD)).collect())
    assert counts["the"] == 2 and counts["The"] == 1
    # "the the  The" has one empty token, " lead" one, "trail " one, "" one.
    assert counts[""] == 4
    assert counts["tab\there"] == 1
    assert counts["café"] == 1 and counts["café"] == 1
    lengths = {w: len(w) for w in counts}
    avg = text.avg_word_length(docs_df(spark, ODD)).first()[0]
    assert avg == pytest.approx(sum(lengths.values()) / len(lengths))


def test_tokens_round_trip(spark):
    rows = text.tokenize(docs_df(spark, ODD)).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append((r["position"], r["token"]))
    for i, t in enumerate(ODD):
        if t is None:
            assert i not in by_doc
        else:
            assert " ".join(tok for _, tok in sorted(by_doc[i])) == t


def test_salted_and_merged_equal_plain(spark):
    docs = docs_df(spark, ODD * 3 + SIX)
    plain = sorted(text.word_count(docs).collect())
    for salts in (1, 3, 8):
        assert sorted(text.word_count_salted(docs, salts).collect()) == plain
    assert sorted(text.merge_counts(text.word_counts_by_source(docs)).collect()) == plain


def test_document_token_counts(spark):
    rows = {r["doc_id"]: r for r in text.document_token_counts(docs_df(spark, ODD)).collect()}
    assert (rows[0]["tokens"], rows[0]["distinct_words"]) == (4, 3)
    assert (rows[3]["tokens"], rows[3]["distinct_words"]) == (1, 1)
    assert (rows[7]["tokens"], rows[7]["distinct_words"]) == (0, 0)


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    row = text.corpus_report(docs).first()
    assert (row["documents"], row["tokens"], row["distinct_words"]) == (0, 0, 0)
    assert row["avg_word_length"] is None
    assert text.top_words(docs).count() == 0


def test_top_words_ties_to_smaller_word(spark):
    docs = docs_df(spark, ["b a", "a b", "c"])
    rows = text.top_words(docs, 2).collect()
    assert [(r["rank"], r["word"], r["n"]) for r in rows] == [(1, "a", 2), (2, "b", 2)]


def test_histogram_matches_average(spark):
    docs = docs_df(spark, ODD + SIX)
    hist = text.word_length_histogram(docs).collect()
    avg = text.avg_word_length(docs).first()[0]
    assert sum(r["length"] * r["words"] for r in hist) / sum(r["words"] for r in hist) \
        == pytest.approx(avg)


def test_heavy_hitters_bounds(spark):
    words = ["w%d" % (i % 50) for i in range(3000)] + ["hot"] * 900 + ["x%d" % i for i in range(2000)]
    docs = docs_df(spark, [" ".join(words[i:i + 7]) for i in range(0, len(words), 7)])
    exact = dict(text.word_count(docs).collect())
    n_tokens = sum(exact.values())
    eps = 0.01
    rows = sketches.approx_top_words(docs, n=5, eps=eps).collect()
    assert rows[0]["word"] == "hot"
    for r in rows:
        assert exact[r["word"]] <= r["n_estimate"] <= exact[r["word"]] + eps * n_tokens


def sales_df(spark, rows):
    return spark.createDataFrame(rows, "product_id string, quantity int, customer_id long, "
                                       "country string")


# Made-up sales: a cancellation, a zero quantity, a null customer, a null
# quantity, 'Italy ' with a trailing space, ids '9' and '10'.
SALES = [("10", 2, 1, "Italy"), ("10", 1, 1, "Italy"), ("10", 5, 2, "Germany"),
         ("9", 1, 3, "Italy"), ("9", -1, 4, "Italy"), ("9", 0, 5, "Italy"),
         ("9", 1, None, "Italy"), ("8", None, 6, "Italy"), ("8", 3, 7, "Italy "),
         ("7", 1, 8, None)]
