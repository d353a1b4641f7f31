import random

from tessera.llm import near_dup, shingles
from tessera.llm.components import components


def words(text):
    return [w.decode() for w in (text or "").encode().lower().split()]


def shingle_set(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def groups_by_pairs(rows):
    """Components over all pairs, with plain sets."""
    sets, group = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_match_all_pairs(spark):
    # Made-up texts: originals, copies with a few changed words, and odd rows.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        original = rng.choices(vocabulary, k=rng.choice([8, 60, 200]))
        for edits in (0, 0, 1, 1, 2, 3, 5):
            copy = list(original)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "ONE", "one two", "a b c d", "A\tb\nc d", "a b c d e", "É b c d e", "é b c d e", "x " * 3000]
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, key string")
    got = {r.doc_id: r for r in near_dup.duplicate_groups(docs).collect()}
    want = groups_by_pairs(rows)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(got[i].n_shingles == len(shingle_set(t)) and got[i].kept == (want[i] == i) for i, t in rows)
    kept = near_dup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(want.values()))


def test_links_that_the_turns_miss_are_found(spark, monkeypatch):
    # Made-up texts: a chain in which each text is similar to the next one only.
    for name in ("pivot_pairs", "neighbour_pairs"):
        monkeypatch.setattr(near_dup, name, lambda *args, pairs=getattr(near_dup, name): pairs(*args).limit(0))
    rng = random.Random(8)
    text, rows = [f"w{i}" for i in range(200)], []
    for i in range(80):
        for at in (i * 10 % 200, (i * 10 + 100) % 200):
            text[at] = f"v{rng.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dup.duplicate_groups(docs).collect()}
    assert got == groups_by_pairs(rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(149, 200), (5, 5), (None, 7)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 150)} | {200: 100}
    assert len(rows) == len(want) and {r.id: r.component for r in rows} == want


def test_rows_without_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, "a b c d e f")]
    got = near_dup.duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (2, 2, True), (2, 2, True), (3, 2, False)]
    assert near_dup.duplicate_groups(spark.createDataFrame([], schema)).count() == 0


def test_signature_agreement_estimates_similarity():
    texts = [" ".join(f"w{i}" for i in range(400)), " ".join(f"w{i}" for i in range(40, 440))]
    hashes, begins = shingles.shingle_sets(texts)
    signer = shingles.Signer()
    a, b = (signer.second[(shingles.mix(hashes[i:j] + 1) & (shingles.PLACES - 1)).astype(int)].min(axis=0) for i, j in zip(begins, begins[1:]))
    assert abs((a == b).mean() - 356 / 436) < 0.12
