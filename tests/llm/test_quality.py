import re

from tessera.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    """Counts by plain loops over one text."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated),
    )


ODD_TEXTS = [
    None, "", " \n\t ", "one", "a b c d e", "a b c d e f", "a a a a a a a a",
    "one two three four five six one two three four five", "x\x0by\x0cz\r\nq r s t",
    "same line\nsame line\n\n \nsame line \nother", "# * $ % & | < > 😀 ÉÈ\n" * 3,
    "long " * 30_000 + "tail", "1 2 3 4 5 6 7 8 9 10 11 12",
]


def test_counts_match_plain_loops(spark):
    rows = [(i, t, "en", "s", "clash") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words string")
    got = {r.doc_id: r for r in quality.measure(docs).collect()}
    for i, text in enumerate(ODD_TEXTS):
        if text and len(text) > 10_000:  # plain loops are too slow here; every window but the last is repeated
            assert (got[i].n_words, got[i].n_repeat_words) == (30_001, 30_000)
            continue
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(text), text


def test_limits_follow_the_group(spark):
    # Made-up texts: source "maths" is full of symbols by nature, source "prose" is not.
    plain = "word%d is followed by other%d and then by more%d words here %d"
    rows = [(i, plain % (i, i, i, i), "en", "prose") for i in range(300)]
    rows += [(1000 + i, (plain % (i, i, i, i)).replace(" ", " $ "), "en", "maths") for i in range(300)]
    rows += [(5000, (plain % (7, 8, 9, 1)).replace(" ", " $ "), "en", "prose"), (5001, plain % (1, 2, 3, 4), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rejected = [r.doc_id for r in quality.judge(docs).filter("not kept").collect()]
    assert rejected == [5000]
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 1


def test_sketches_merge_by_adding(spark):
    docs = spark.createDataFrame([(i, f"w{i} & b c", "en", f"s{i % 3}") for i in range(90)], "doc_id long, text string, lang string, source string")
    m = quality.measure(docs)
    halves = quality.sketch(m.filter("doc_id < 40")).union(quality.sketch(m.filter("doc_id >= 40")))
    assert quality.limits(halves, ["lang"]).collect() == quality.limits(quality.sketch(m), ["lang"]).collect()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality.judge(docs).count() == 0
