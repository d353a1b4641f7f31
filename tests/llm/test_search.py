import math
import random
import tracemalloc

import pytest

from tessera.llm import search


def bm25(docs, query, k):
    """Plain scoring of every document."""
    words = {i: (t or "").lower().split() for i, t in docs}
    mean = sum(map(len, words.values())) / len(words)
    scores = []
    for i, own in words.items():
        score = 0.0
        for term in set((query or "").lower().split()):
            n, tf = sum(term in w for w in words.values()), own.count(term)
            idf = math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) if n else 0
            score += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(own) / mean))
        if score > 0:
            scores.append((-round(score, 5), i))
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize("shard_bytes", [2_000, 16_000_000])
def test_matches_scoring_every_document(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(search, "SHARD_BYTES", shard_bytes)
    rng = random.Random(6)
    word = lambda: f"w{int(rng.paretovariate(0.6))}"
    rows = [(i, " ".join(word() for _ in range(rng.randrange(1, 60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "w1 " * 5000), (303, rows[7][1]), (304, rows[7][1])]
    docs = spark.createDataFrame([r + ("clash",) for r in rows], "doc_id long, text string, score string")
    queries = [(1, rows[7][1]), (2, "W1 w2 w1"), (3, None), (4, "unknown"), (5, rows[9][1] + " w3")]
    got = {}
    for r in search.search(docs, spark.createDataFrame(queries, "query_id long, text string"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    for i, text in queries:
        want = bm25(rows, text, 5)
        assert [s for _, s in got.get(i, [])] == pytest.approx([s for _, s in want], abs=2e-5)
        assert [d for d, _ in got.get(i, [])] == [d for d, _ in want]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert search.search(docs, spark.createDataFrame([(1, "a")], "query_id long, text string")).count() == 0


def test_a_shard_is_indexed_in_little_memory():
    texts = [f"w{i} " * 3000 for i in range(1000)]
    size = sum(map(len, texts))
    search.postings(texts[:1])
    tracemalloc.start()
    terms, owner, counts, lengths = search.postings(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(terms) == 1000 and set(counts) == {3000} and set(lengths) == {3000}
    assert peak < 20 * size
