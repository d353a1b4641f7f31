"""Token alignment against a plain version that compares the byte positions of whole texts."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tessera.llm import alignment
from tessera.llm.tables import stage

random.seed(5)
CHARACTERS = "ab é日🙂\n\t 　 '1.“\x00ñ\r\x1c"
TEXTS = [
    None, "", " ", "  ", "a", "tail ", "two  spaces", "naïve—“quoted” 日本語 🙂🙂", "<|endoftext|> <s> x", "a ▁ b", "x;\r\ny",
    "same words here", "same words here", "word " * 5000,
    *("".join(random.choices(CHARACTERS, k=random.randint(1, 30))) for _ in range(400)),
]


@pytest.fixture(scope="module")
def aligner():
    return alignment.worker_aligner(None)


def plain(aligner, text):
    """Groups of a text as pairs of id lists."""
    if not text:
        return []
    a, b = aligner.first.encode(" " + text, add_special_tokens=False).ids, aligner.second.encode(text)
    a_bytes, b_bytes = [aligner.first_bytes[i] for i in a], [aligner.second_bytes[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    a_ends, b_ends = ({end: n for n, end in enumerate(accumulate(map(len, t)), 1)} for t in (a_bytes, b_bytes))
    cuts = [(0, 0), *((a_ends[e], b_ends[e]) for e in sorted(a_ends.keys() & b_ends.keys()))]
    return [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]


def test_same_as_plain_alignment(spark, aligner):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("n_a", F.lit("clashes"))
    aligned = stage(alignment.align_tokens(docs), "aligned")
    rows = {r.doc_id: r for r in aligned.collect()}
    links, documents = {}, Counter()
    for i, text in enumerate(TEXTS):
        groups = plain(aligner, text)
        named = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (rows[i].groups, rows[i].n_groups) == (named, len(groups)), repr(text)
        assert (rows[i].n_a, rows[i].n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        links[i] = Counter((x, y) for a, b in groups for x in a for y in b)
        documents.update(links[i].keys())
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    expected = {
        (i, sum(own.values()), sum(n for p, n in own.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in own.items()))
        for i, own in links.items() if own
    }
    assert set(map(tuple, alignment.link_scores(aligned, "doc_id").collect())) == expected


def test_large_link_tables_are_joined_alike(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    aligned = stage(alignment.align_tokens(docs), "aligned")
    expected = set(map(tuple, alignment.link_scores(aligned, "doc_id").collect()))
    monkeypatch.setattr(alignment, "BROADCAST_LINKS", 0)
    assert set(map(tuple, alignment.link_scores(aligned, "doc_id").collect())) == expected


def test_empty_table(spark):
    aligned = stage(alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string")), "aligned")
    assert aligned.collect() == alignment.link_scores(aligned, "doc_id").collect() == []
