import pytest

from tessera.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def fair_targets(sizes: dict, weights: dict, repeats: int) -> dict:
    """Share all words by weight; cap, and share the excess again until no source is above its cap."""
    out, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        each = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if each * weights[s] > repeats * sizes[s]}
        if not full:
            return out | {s: each * weights[s] for s in open_}
        for s in full:
            out[s] = float(repeats * sizes[s])
            left -= out[s]
        open_ -= full
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for source, count, words in (("a", 400, 9), ("b", 30, 5), ("é", 200, 20), (None, 3, 4), ("Z", 60, 50)):
        rows += [(len(rows) + i, "w " * (1 + (i * 7) % words), source, "clash") for i in range(count)]
    rows += [(9000, None, "a", ""), (9001, "", "empty", ""), (5, rows[5][1], "a", "copy")]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_and_taken_words(docs):
    report = mixing.mix_report(docs)
    rows = report.join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    assert len(rows) == docs.count()
    size, taken, target = {}, {}, {}
    for r in rows:
        size[r.source] = size.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken % max(r["size"], 1) == 0 and r.taken <= 3 * r["size"]
    order = sorted((s for s in size if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    want = fair_targets(size, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    for s in size:
        assert target[s] == pytest.approx(want[s], rel=1e-9)
        assert abs(taken[s] - want[s]) <= 5
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, mixing.mix_report(docs.repartition(7)).collect()))


def test_mixed_rows_match_the_report(docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r["count"] for r in mixed.filter("length(text) > 0").groupBy("doc_id").count().collect()}
    for r in mixing.mix_report(docs).filter("size > 0 and doc_id != 5").collect():
        assert copies.get(r.doc_id, 0) * r["size"] == r.taken


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_report(empty).count() == 0 and mixing.mix(empty).count() == 0
