import random

from pyspark.sql import functions as F

from tessera.llm import line_dedup

SCHEMA = "doc_id long, text string, at string"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def first_of_groups(lines):
    """The first line of each line's group, by comparing all pairs."""
    words, group = [x.split(" ") for x in lines], list(range(len(lines)))
    for i, a in enumerate(words):
        for j, b in enumerate(words[:i]):
            most = max(len(a), len(b)) // 10
            if group[i] != group[j] and abs(len(a) - len(b)) <= most and edit_distance(a, b) <= most:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def kept_lines(spark, lines):
    docs = spark.createDataFrame([(i, x, "") for i, x in enumerate(lines)], SCHEMA)
    return sorted(r.doc_id for r in line_dedup.remove_repeated_lines(docs).collect())


def check_recall(spark, lines):
    """Nothing unlike is removed, and at least nine tenths of what comparing all pairs would remove."""
    kept, wanted = set(kept_lines(spark, lines)), set(first_of_groups(lines))
    assert wanted <= kept
    assert len(lines) - len(kept) >= 0.9 * (len(lines) - len(wanted))


def test_similar_lines_are_found(spark):
    # Made-up lines, with copies of up to slightly more edits than allowed.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.choice([1, 2, 3, 8])))
    lines = []
    for size in (9, 10, 12, 20, 30, 60):
        for _ in range(12):
            original = [word() for _ in range(size)]
            lines.append(" ".join(original))
            for edits in (1, size // 20, size // 10, size // 10 + 1):
                copy = list(original)
                for at in rng.sample(range(size), edits):
                    copy[at] = rng.choice([word(), f"{copy[at]} {word()}"])
                lines.append(" ".join(copy))
    check_recall(spark, lines)


def test_large_groups_are_joined_whole(spark):
    # Made-up template lines: a chain in which each line resembles only the next few, and loose ones.
    rng = random.Random(6)
    template = [f"template{i}" for i in range(8)]
    part, lines = [f"x{i}" for i in range(12)], []
    for i in range(150):
        part[i % 12] = f"y{rng.randrange(10**6)}"
        lines.append(" ".join(template + part))
    lines += [" ".join(template + [f"z{rng.randrange(10**6)}" for _ in range(12)]) for _ in range(20)]
    rng.shuffle(lines)
    check_recall(spark, lines)


def test_short_lines_and_lines_without_spaces(spark):
    # Made-up lines.
    lines = ["ok", "Ok ", "one two", "one three", "今日は天気がいいです。明日は雨が降るでしょう。", "今日は天気がいいです。明日は雪が降るでしょう。", "a\tb\tc\td\te", "a\tb\tc\td\tf"]
    assert kept_lines(spark, lines) == [0, 2, 3, 4, 6, 7]


def test_repeated_and_nearly_repeated_lines_keep_their_first_occurrence(spark):
    # Made-up lines.
    rng = random.Random(1)
    line = lambda n=30: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10**6)}" for _ in range(n))
    shared, own = line(), [line() for _ in range(6)]
    spaced = f"  {shared.upper()} \r"
    variants = []
    for k in range(40):
        words = shared.split(" ")
        words[k % 30] = "changed"
        variants.append(" ".join(words))
    rows = [
        (1, f"{own[0]}\n{shared}\n\nshort line", None), (2, f"{shared}\n{own[1]}\nshort line", "clash"),
        (3, f"{own[2]}\n{spaced}", ""), (4, shared, ""), (5, None, ""), (6, "", ""), (7, f"{own[3]}\n{own[3]}", ""),
        (None, shared, "no id"), (8, own[4] + "\n" + "word " * 3000, ""), (8, own[5], "same id"),
    ] + [(100 + k, f"{line()}\n{v}", "") for k, v in enumerate(variants)]
    got = {}
    for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect():
        got.setdefault(r.doc_id, []).append(r.text)
    assert got[1] == [f"{own[0]}\n{shared}\n\nshort line"]
    assert got[2] == [own[1]] and got[3] == [own[2]] and 4 not in got
    assert got[5] == [None] and got[6] == [""] and got[7] == [own[3]] and got[None] == [shared]
    assert len(got[8]) == 2
    # Lines with one changed word are found, and never an unlike one.
    left = [len(got[100 + k][0].split("\n")) for k in range(40)]
    assert min(left) == 1 and left.count(1) >= 36


def test_copies_are_not_compared_all_with_all(spark, monkeypatch):
    # Made-up lines: one line with another word changed in each copy.
    line, compared, similar = [f"original{i}" for i in range(40)], [], line_dedup.similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(line_dedup, "similar", counted)
    lines = [" ".join([*line[: i % 40], f"changed{i}", *line[i % 40 + 1 :]]) for i in range(60)]
    assert len(kept_lines(spark, lines)) <= 6
    assert sum(compared) < 60 * 59 / 4


def test_lines_that_share_a_block_by_chance_are_left_out(spark):
    # Lines 1 and 2 differ in length, 3 and 4 in most words, and 5 and 6 in two words.
    rows = [(1, 10, 0, [1, 2]), (2, 50, 0, [1, 3]), (3, 30, 0, [4, 5]), (4, 30, (1 << 40) - 1, [4, 6]), (5, 13, 0, [7, 8]), (6, 14, 3, [7, 9])]
    unique = spark.createDataFrame(rows, "line long, size int, bits long, keys array<int>")
    assert {r.line for r in line_dedup.key_members(unique, 0.9).collect()} == {5, 6}


def test_lines_with_a_common_passage_are_not_compared_all_with_all(spark):
    # Made-up word strings: twelve common words and eight of each line's own. Only the last two lines are alike.
    own = lambda i: "".join(chr(0x4000 + 8 * i + k) for k in range(8))
    texts = [(i, "abcdefghijkl" + own(i)) for i in range(100)] + [(100, "abcdefghijkl" + own(99)[:7] + "z")]
    rows = [(1, i, 20, 0, 1, 101, 101, i) for i, _ in texts]
    members = spark.createDataFrame(rows, "key long, line long, size int, bits long, next int, total long, weight long, component long")
    pairs = line_dedup.remaining_pairs(members, spark.createDataFrame(texts, "line long, text string"), 0.9)
    assert [tuple(r) for r in pairs.collect()] == [(99, 100)]


def test_votes_of_long_lines_are_whole(spark):
    # Made-up lines: a word has the same fingerprint alone and repeated, however often.
    words = [f"lengthy{i}" for i in range(300)]
    keys = lambda times: {r.place.doc_id: r["keys"] for r in line_dedup.distinct_lines(spark.createDataFrame([(i, " ".join([w] * times), "") for i, w in enumerate(words)], SCHEMA)).collect()}
    assert keys(1) == keys(1100)


def test_empty_table(spark):
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
