import random

import numpy as np

from tessera.llm import cotraining, toxicity


def test_severity_orders_held_out_texts(spark):
    # Made-up texts; "vile", "nasty", "awful" and "rotten" stand for toxic words.
    rng = random.Random(2)
    bad = ["vile", "nasty", "awful", "rotten"]
    rows = []
    for i in range(900):
        hits = i % 9 if i % 9 <= 4 else 0
        words = [f"w{rng.randrange(300)}" for _ in range(40)] + rng.sample(bad, hits)
        rng.shuffle(words)
        rows.append((i, " ".join(words).capitalize() + ".", int(hits > 0), hits))
    rows += [(2000, None, None, 0), (2001, "", None, 0), (2002, "Vile! NASTY, awful; rotten " * 2000, None, 4)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, t) for i, _, t, _ in rows if i % 2 == 0], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(docs, labels).collect()}
    held_out = [(hits, got[i]) for i, _, _, hits in rows if i % 2 or i > 1999]
    assert len(got) == len(rows)
    assert np.mean([r.toxic == (hits > 0) for hits, r in held_out]) > 0.97
    by_hits = [np.mean([r.severity for h, r in held_out if h == k]) for k in range(5)]
    assert by_hits == sorted(by_hits) and by_hits[4] > by_hits[1] + 0.8


def test_no_labels_means_not_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.toxic for r in toxicity.toxicity(docs, labels).collect()] == [False]


def test_cotraining_finds_bad_pages(spark):
    # Made-up texts: bad pages shout and come mostly from one source.
    rng = random.Random(4)
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        text = " ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(20, 60)))
        source = "farm" if bad and rng.random() < 0.9 else f"s{i % 5}"
        rows.append((i, (text.upper() + "!!! $$$") if bad else text, "en", source, int(not bad)))
    rows += [(700, None, None, None, None), (701, "", "en", "farm", None)]
    docs = spark.createDataFrame([r[:4] + ("clash",) for r in rows], "doc_id long, text string, lang string, source string, quality string")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] % 3 == 0], "doc_id long, quality int")
    got = {r.doc_id: r for r in cotraining.quality_scores(docs, labels).collect()}
    assert len(got) == len(rows)
    assert np.mean([got[r[0]].good == bool(r[4]) for r in rows if r[0] % 3 and r[4] is not None]) > 0.97


def test_cotraining_with_few_or_one_sided_labels(spark):
    texts = [f"some plain words {i}" if i % 2 else f"BAD!!! $$$ {i}" for i in range(20)]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    score = lambda labels, docs=docs: {
        r.doc_id: r for r in cotraining.quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    }
    assert {r.quality for r in score([]).values()} == {0.5}
    assert {r.quality for r in score([(0, None), (1, 1), (3, 1)]).values()} == {0.75}
    assert {r.good for r in score([(0, 0), (2, 0)]).values()} == {False}
    few = score([(0, 0), (1, 1)])
    assert all(few[i].good == bool(i % 2) for i in range(20))
    assert score([(0, 0), (1, 1)], docs.limit(0)) == {}
