import random

import numpy as np
import pytest

from tessera.llm import language


@pytest.fixture(scope="module")
def rows():
    # Made-up languages: words from different syllables.
    rng = random.Random(8)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ver", "ei"], "cc": ["ção", "lh", "es", "ru"]}
    word = lambda lang: "".join(rng.choices(syllables[lang], k=3))
    return [(i, " ".join(word(lang) for _ in range(rng.randrange(3, 40))), lang) for i in range(600) for lang in [rng.choice(sorted(syllables))]]


def test_held_out_texts(spark, rows):
    odd = [(900, None, "aa"), (901, "", None), (902, "123 !?", "bb"), (903, "katomi " * 20_000, None), (904, "😀 x", "cc")]
    docs = spark.createDataFrame([r + ("clash",) for r in rows + odd], "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in language.identify(docs, docs.filter("doc_id % 5 <> 0")).collect()}
    assert len(got) == len(rows) + len(odd)
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i % 5 == 0]) > 0.98
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[904].lang_pred in ("aa", "bb", "cc")


def test_probabilities_sum_to_one(spark, rows):
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for context in ("kat", "sch", "zzz"):
        units = [int(language.sequences(context + chr(c))[-1]) for c in (*range(1, 0xD800), *range(0xE000, 0x10000)) if len(chr(c).lower()) == 1]
        total = model.probability(np.unique(np.array(units, np.uint64))).sum(axis=0)
        assert (abs(total - 1) < 0.05).all()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language.identify(docs, docs).collect()] == ["und"]
