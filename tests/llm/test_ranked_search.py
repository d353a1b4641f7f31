"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    all_docs, all_terms = len(counts), sum(c.total() for _, c in counts)
    having, asked, result = Counter(t for _, c in counts for t in c), defaultdict(set), []
    weight = {t: math.floor(1000 * math.log((2 * all_docs + 2) / (2 * n + 1))) for t, n in having.items()}
    for i, text in queries:
        asked[i].update(terms(text))
    for i, own in asked.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * all_docs // all_terms
            scores.append((sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c), doc))
        best = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1]))[:k]
        result += [(i, rank, doc, score) for rank, (score, doc) in enumerate(best, 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def docs():
    random.seed(3)
    words = [w for i in range(60) for w in [f"w{i}", f"W{i}", f"ä{i}!"] for _ in range(60 - i)]
    made = [" ".join(random.choices(words, k=random.choice([1, 3, 3, 3, 20, 200]))) for _ in range(1500)]
    made += [None, "", " .-", "w1_w2", "İ K w1", "w3 " * 30_000] + ["w5 w6 w7"] * 300
    return list(enumerate(made))


QUERIES = [(1, "w1 w2, W3"), (2, "ä50! w59 w58 w0"), (3, None), (4, "nothing"), (5, "w5 w6 w7"), (5, "w40"), (6, "w0 w0"), (7, "")]


@pytest.mark.parametrize("per_pass", [500_000, 4])
def test_same_as_plain_scores(spark, docs, monkeypatch, per_pass):
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", per_pass)
    monkeypatch.setattr(ranked_search, "VISIT", 64)
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    found = ranked_search.search(table, spark.createDataFrame(QUERIES, "query_id long, text string"), 20)
    assert sorted(map(tuple, found.collect())) == plain(docs, QUERIES, 20)


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "query_id long, text string")
    some = spark.createDataFrame(docs[:5], "doc_id long, text string"), spark.createDataFrame(QUERIES, "query_id long, text string")
    assert ranked_search.search(none[0], some[1]).collect() == ranked_search.search(some[0], none[1]).collect() == []
