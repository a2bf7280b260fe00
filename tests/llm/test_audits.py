"""Source and filter audits and toxicity scores against plain Python versions of their rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lodestar.llm import filter_audit, source_divergence, toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, source string, n long, words string"


def made_up_rows():
    """Texts of random words of all lengths, with null and empty values, copies and a long word."""
    rng = random.Random(3)
    letters = "abcDEfé漢"
    vocabulary = ["".join(rng.choices(letters, k=n)) for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 15, 16, 17, 20, 20, 40, 90)]
    rows = []
    for i in range(150):
        text = " ".join(rng.choices(vocabulary, k=rng.choice([0, 3, 60, 250]))) + rng.choice(["", " 5% off", "\n|a b\t"])
        rows.append((i, text, rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "b", None, "c"]), i, "x"))
    rows += [(i + 1000, rows[7][1], "en", "a", 0, None) for i in range(40)]   # copies
    rows += [(2000, None, "fr", "a", 0, None), (2001, "", "fr", "b", 0, None), (2002, "x" * 50_000 + " y", "de", "b", 0, None),
             (2003, "many words " * 40_000, "en", None, 0, None)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def divergence(rows, least_docs, best):
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    for lang, sources in groups.items():
        terms = [t for t, n in held[lang].items() if n >= least_docs]

        def frequencies(of):
            total = sum(of[t] for t in terms)
            return {t: 1 + 10 ** 9 * (of[t] + 2) // (total + 2 * len(terms)) for t in terms}

        p = {s: frequencies(counts[lang, s]) for s in sources}
        q = frequencies(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in terms), o.encode()) for o in sources - {s}]
            own = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in terms
                   if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:best])):
                yield from ((lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found))


@pytest.mark.parametrize("least_docs,best", [(10, 10), (1, 3), (10_000, 10)])
def test_source_divergence(docs, rows, least_docs, best):
    found = [tuple(r) for r in source_divergence.source_divergence(docs, least_docs, best).collect()]
    assert sorted(found) == sorted(divergence(rows, least_docs, best))


def test_frequencies_stay_exact_for_large_counts():
    import numpy as np
    counts = np.array([0, 3, 10 ** 14 + 7])
    found = source_divergence.per_billion(counts, 2 * 10 ** 14 + 1, 12345)
    assert found.tolist() == [1 + 10 ** 9 * (int(c) + 2) // (2 * 10 ** 14 + 1 + 2 * 12345) for c in counts]


def interactions(rows, good, toxic):
    failed, first = {}, {}
    for i, text, lang, *_ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[i] = (lang or "", {f for f, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first.setdefault(text, i) != i}.items() if bad})
    for part in {p for p, _ in failed.values()}:
        docs = {i: f for i, (p, f) in failed.items() if p == part}
        out, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left = set(docs)
            for step, name in enumerate(order, start=1):
                fail = {i for i in docs if name in docs[i]}
                gone = fail & left
                shapley[name] += len(gone)
                left -= gone
                out.append((part, "".join(order), step, len(left), len(gone), len(fail - gone),
                            sum(docs[i] == {name} for i in docs), len(gone & good), len(gone & toxic)))
        yield from ((*row, shapley[row[1][row[2] - 1]]) for row in out)


def test_filter_interactions(spark, docs, rows):
    labels = [(i, i % 3 % 2, i % 5 % 2) for i in range(0, 1100, 2)] + [(None, 1, 1), (4, None, None), (2000, 1, 1)]
    good, toxic = ({r[0] for r in labels if r[c] == 1} for c in (1, 2))
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in filter_audit.filter_interactions(docs, table).collect()]
    assert sorted(found) == sorted(interactions(rows, good, toxic))


def test_different_words_never_count_as_one():
    import numpy as np
    from lodestar.llm.textscan import Run
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(n)) for n in (3000, 0, 5, 3000)]
    data = [t.encode() for t in texts]
    run = Run(0, np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    assert filter_audit.run_measures(run)[:, 1].tolist() == [len(set(t.split())) for t in texts]


def test_copies_without_an_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (5, "a", "en"), (5, "a", "en"), (7, "b", "en")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(docs, labels, {}).collect()
    assert [(r["kept"], r["removed"]) for r in found] == [(2, 2)]


def test_toxicity_of_unseen_documents(spark):
    rng = random.Random(5)
    plain = ["".join(rng.choices("etaoins", k=5)) for _ in range(300)]
    rows, labels = [], []
    for i in range(3000):
        toxic = i % 6 == 0
        words = rng.choices(plain, k=rng.choice([5, 40, 200]))
        if toxic:   # made-up insults, one of them a phrase of harmless words
            words.insert(rng.randrange(len(words)), rng.choice(["Grumbolt", "grumbolts!", f"{plain[0]} {plain[1]} {plain[2]}"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows += [(5000, None), (5001, ""), (None, "grumbolt"), (5002, "grumbolt " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("toxic", F.lit("x"))
    table = spark.createDataFrame(labels + [(0, 1), (9999, 1), (None, 0)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, table).collect()}
    assert len(found) == 3003 and all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[i]["predicted"] for i in (5000, 5001, 5002)] == [0, 0, 1]
    unseen = [(found[i]["predicted"], toxic) for i, toxic in labels if found[i]["held_out"]]
    assert 900 < len(unseen) < 1100
    assert sum(p == t for p, t in unseen) / len(unseen) > 0.95
    nothing = toxicity.score_toxicity(docs, table.where("toxic = 0"))
    assert nothing.where("predicted = 1").count() == 0


def test_empty_tables(spark, docs):
    none, labels = docs.where("false"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert source_divergence.source_divergence(none).count() == 0
    assert filter_audit.filter_interactions(none, labels).count() == 0
    assert toxicity.score_toxicity(none, labels).count() == 0
