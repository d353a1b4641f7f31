"""Remove lines that repeat across documents, also where the copies differ a little.

Only Spark SQL functions run here. Lines are compared in lower case and without outer white
space. Equal lines are folded first. Others are similar when few of their words must be edited to
turn one into the other, and each connected group of similar lines keeps its first occurrence.

Candidates come from SimHash. Every word votes on the 96 bits of a line's fingerprint, and lines
that have one of its four blocks in common are compared: two fingerprints that differ in three bits
or fewer always have. Votes have weights, of which a few are much larger than the rest, so a changed
word leaves most blocks as they are. The three parts of a block draw their weights apart: otherwise
all lines with one word of great weight would share it.

In a large table many unlike lines have a block in common by chance. Their lengths and words tell most
of them apart, so they are left out before any text is read.

A block never yields all pairs of the lines that have it. Lines that stand side by side are compared
first, which joins most copies. Then only lines in different groups are, and where many lines have a
block, only those that also share one of their rarest words, which similar lines always do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.tables import stage
from tessera.operators.barrier import fix_columns

SIMILARITY = 0.9
BLOCKS = 4
PARTS = 3  # of a block
PART_BITS = 8
TWO = 1 + (1 << 32)  # the lowest bits of two counts in one number
# Thai, Lao, Burmese, Khmer, Chinese and Japanese are written without spaces.
UNSPACED = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]"
TURNS = 2  # how often neighbours are compared, each time in another order
FEW = 8  # most lines with one key that are all held against each other at once
SMALL = 64  # most lines with one key that are compared without a common word
GROUP_CHUNK = 4096


def edits(size: Column, similarity: float) -> Column:
    """How many words may differ when the longer line has ``size`` words."""
    return F.floor(size * (1 - similarity) + 1e-6).cast("int")


def top_class(text: Column) -> Column:
    """The highest of the eight classes of weight that the line's words may have, so that no sum of votes exceeds 31 bits.

    Words of a class have at least as many bytes as its number, so only lines of more than 3,000 bytes need a limit.
    """
    return F.least(F.lit(8), F.greatest(F.lit(1), 8 - F.ceil(F.log(8.0, (F.octet_length(text) + 2) / F.lit(3000))))).cast("int")


def word_votes(word: Column, top: Column) -> list[Column]:
    """For each part of the fingerprint a hash of the word, and the weight of its votes."""
    codes = [F.xxhash64(word, F.lit(part)) for part in range(BLOCKS * PARTS)]
    # Half of the words weigh 1, a quarter 8, an eighth 64, and so on. Short words are the most frequent,
    # so their length bounds their weight: otherwise one of them could decide the block of very many lines.
    most = F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(F.least(F.octet_length(word), top), F.lit(1)) - 1)
    draw = lambda code: F.shiftright(code, 45).bitwiseOR(most)
    lowest_bit = lambda x: x.bitwiseAND(-x)
    cube = lambda x: x * x * x
    return [c.alias(f"code_{i}") for i, c in enumerate(codes)] + [cube(lowest_bit(draw(c))).alias(f"weight_{i}") for i, c in enumerate(codes)]


def votes() -> list[Column]:
    """Sums over a line's words: for each part the votes on its bits, two to a number, and half of all votes."""
    sums = []
    for part in range(BLOCKS * PARTS):
        code, weight = F.col(f"code_{part}"), F.col(f"weight_{part}")
        vote = lambda i: F.sum(F.shiftright(code, i).bitwiseAND(F.lit(TWO)) * weight)
        sums += [vote(i).alias(f"votes_{part}_{i}") for i in range(PART_BITS // 2)]
        sums.append(F.shiftright(F.sum(weight), 1).alias(f"half_{part}"))
    return sums


def block_keys() -> Column:
    """The blocks of the fingerprint: a bit is set where more than half of the votes are for it."""

    def bits(part: int) -> list[Column]:
        counts = [c for i in range(PART_BITS // 2) for c in (F.col(f"votes_{part}_{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftright(f"votes_{part}_{i}", 32))]
        return [(count > F.col(f"half_{part}")).cast("int") for count in counts]

    def block(i: int) -> Column:
        parts = [b for part in range(i * PARTS, (i + 1) * PARTS) for b in bits(part)]
        return reduce(Column.bitwiseOR, [F.shiftleft(b, at) for at, b in enumerate(parts)]) + F.lit(i << (PARTS * PART_BITS))

    return F.array(*[block(i) for i in range(BLOCKS)])


def all_lines(docs: DataFrame) -> DataFrame:
    """All lines that are not blank: doc_id, at (line number), line (hash) and text."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "text"))
    plain = fix_columns(lines.select("doc_id", "at", normal(F.col("text")).alias("text")))
    return plain.filter("text <> ''").select("doc_id", "at", line_hash(F.col("text")).alias("line"), "text")


def distinct_lines(docs: DataFrame) -> DataFrame:
    """One row per distinct line: line, place (of its first occurrence), times, size (words), bits and keys.

    ``bits`` tells for 64 classes of words whether the line has an odd number of them; an edit changes at most two.
    """
    folded = all_lines(docs).groupBy("line").agg(F.min(F.struct("doc_id", "at", "text")).alias("first"), F.count(F.lit(1)).alias("times"))
    # The rows are already dealt by line, so the votes are counted without another shuffle.
    words = folded.select("line", "first.doc_id", "first.at", "times", top_class(F.col("first.text")).alias("top"), F.explode(words_of(F.col("first.text"))).alias("word"))
    coded = words.select("line", "doc_id", "at", "times", F.hash("word").alias("class"), *word_votes(F.col("word"), F.col("top")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("class").bitwiseAND(F.lit(63)))
    counted = coded.groupBy("line").agg(
        F.first("doc_id").alias("doc_id"), F.first("at").alias("at"), F.first("times").alias("times"),
        F.count(F.lit(1)).cast("int").alias("size"), F.bit_xor(bit).alias("bits"), *votes(),
    )
    counted = fix_columns(counted)
    return counted.select("line", F.struct("doc_id", "at").alias("place"), "times", "size", "bits", block_keys().alias("keys"))


def normal(text: Column) -> Column:
    return F.lower(F.btrim(text, F.lit(" \t\r\x0b\x0c")))


def line_hash(text: Column) -> Column:
    return F.xxhash64(text, F.hash(text))


def words_of(text: Column) -> Column:
    """Words between spaces or tabs; in scripts without spaces, each character counts as one."""
    spaced = F.when(F.length(text) < F.octet_length(text), F.regexp_replace(text, f"({UNSPACED})", " $1")).otherwise(text)
    return F.split(F.replace(spaced, F.lit("\t"), F.lit(" ")), " ")


def word_string(text: Column) -> Column:
    """A string with one character for each word, so that string edits count changed words. Longer words come first in order."""
    longer_first = lambda w: (13 - F.greatest(F.least(F.octet_length(w), F.lit(12)), F.lit(1))) * 4096
    code = lambda w: F.hex(longer_first(w) + F.xxhash64(w).bitwiseAND(F.lit(0xFFF)))
    return F.decode(F.unhex(F.array_join(F.transform(words_of(text), code), "")), "UTF-16BE")


def size_classes(size: Column, similarity: float) -> Column:
    """Classes of line lengths, of which similar lines always have one in common: the line's own, and that of the longest similar line."""
    at = lambda n: F.floor(F.log(1.5, n.cast("double"))).cast("int")
    return F.array_distinct(F.array(at(size), at(F.floor(size / similarity + 1e-6))))


def key_members(unique: DataFrame, similarity: float) -> DataFrame:
    """Lines under the keys that several lines have: key, line, size, bits, next (the line's next
    key), total (lines with the key) and weight (how many lines it meets under all its keys).

    A key is a block and a class of lengths. Where few lines have a key, those that can match none of the others are left out.
    """
    able = unique.filter(edits(F.col("size") + 1, similarity) > 0)
    classed = able.select("line", "size", "bits", "keys", F.explode(size_classes(F.col("size"), similarity)).alias("class"))
    keyed = classed.select("line", "size", "bits", F.explode("keys").alias("block"), "class")
    keyed = keyed.select("line", "size", "bits", F.shiftleft(F.col("class").cast("long"), 32).bitwiseOR(F.col("block")).alias("key"))
    shared = keyed.withColumn("total", F.count(F.lit(1)).over(Window.partitionBy("key"))).filter("total > 1")
    around = Window.partitionBy("key").orderBy("line").rowsBetween(-FEW + 1, FEW - 1)
    others = F.collect_list(F.when(F.col("total") <= FEW, F.struct("line", "size", "bits"))).over(around)

    def fits(other: Column) -> Column:
        most = edits(F.greatest(F.col("size"), other["size"]), similarity)
        near = F.abs(F.col("size") - other["size"]) <= most
        return (F.col("line") != other["line"]) & near & (F.bit_count(F.col("bits").bitwiseXOR(other["bits"])) <= 2 * most)

    matched = shared.withColumn("others", others).filter((F.col("total") > FEW) | F.exists("others", fits)).drop("others")
    members = stage(matched, "line-keys")
    following = F.get("keys", F.array_position("keys", F.col("key").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")).cast("int") % BLOCKS).alias("next")
    weights = members.groupBy("line").agg(F.sum("total").alias("weight"))
    placed = members.join(weights, "line").join(able.select("line", "keys"), "line")
    return stage(placed.select("key", "line", "size", "bits", following, "total", "weight"), "line-members")


def may_match(a: str, b: str, similarity: float) -> Column:
    """Whether sizes and parities allow two lines in different groups to be similar."""
    most = edits(F.greatest(f"{a}.size", f"{b}.size"), similarity)
    return (F.col(f"{a}.component") != F.col(f"{b}.component")) & (F.abs(F.col(f"{a}.size") - F.col(f"{b}.size")) <= most) & (
        F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits"))) <= 2 * most
    )


def neighbour_pairs(members: DataFrame, similarity: float, turn: int) -> DataFrame:
    """Of each key, lines in different groups that stand side by side, and each line with one of
    the most central ones, such as the line that the others were copied from. The first turn orders lines by their next key, which puts the most similar ones together."""
    me = members.withColumn("me", F.struct("line", "size", "bits", "component"))
    mixed = F.xxhash64("line", F.lit(turn))
    central = F.max(F.struct(F.round(4 * F.log2("weight")), F.xxhash64("line", "key", F.lit(turn)), "me"))
    group = Window.partitionBy("key", F.pmod(mixed, F.ceil(F.col("total") / GROUP_CHUNK)))
    order = group.orderBy(*(["next", "size"] if turn == 0 else ["size", "bits"]), "line")
    others = F.array(central.over(group)["me"], *[F.lag("me", k).over(order) for k in (1, 2, 3)])
    pairs = me.select("me", others.alias("others")).select("me", F.explode("others").alias("other"))
    return (
        pairs.filter(may_match("me", "other", similarity))
        .select(F.least("me.line", "other.line").alias("a"), F.greatest("me.line", "other.line").alias("b")).distinct()
    )


def remaining_pairs(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs of lines with a common key that are in different groups and may be similar.

    With ``n`` edits, at most n words of either line are missing in the other. So of the first n + 1
    words in any order that both lines use, they have one in common. The rarest words of a key come
    first, so a passage that many unlike lines contain brings them together only where little else is left.
    """
    parted = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("key")
    members = stage(members.join(parted, "key"), "line-members")
    few = members.filter(F.col("total") <= SMALL).withColumn("first", F.array(F.lit(""))).withColumn("word", F.lit(""))
    many = members.filter(F.col("total") > SMALL)
    words = stage(many.join(texts, "line").select("key", "line", "size", F.explode(F.array_distinct(F.split("text", ""))).alias("word")), "line-words")
    counted = words.join(words.groupBy("key", "word").agg(F.count(F.lit(1)).alias("lines")), ["key", "word"])
    ranked = counted.groupBy("key", "line", "size").agg(F.sort_array(F.collect_list(F.struct("lines", "word"))).alias("words"))
    rarest = F.slice("words", 1, edits(F.col("size") / similarity, similarity) + 1)
    first = ranked.select("key", "line", F.filter(rarest, lambda w: w["lines"] > 1)["word"].alias("first"))
    rows = few.unionByName(many.join(first, ["key", "line"]).withColumn("word", F.explode("first")))
    # Lines of the largest group need no comparison with each other, so one side of the join has only the rest.
    mixed = rows.groupBy("key", "word").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component").alias("main"))
    rows = stage(rows.join(mixed.filter("low <> high").drop("low", "high"), ["key", "word"]), "line-members")
    same = (F.col("a.key") == F.col("b.key")) & (F.col("a.word") == F.col("b.word"))
    once = F.array_min(F.array_intersect("a.first", "b.first")) == F.col("a.word")  # not again for each common word
    joined = rows.filter("component <> main").alias("a").join(rows.alias("b"), same & may_match("a", "b", similarity) & once)
    return joined.select(F.least("a.line", "b.line").alias("a"), F.greatest("a.line", "b.line").alias("b")).distinct()


def similar_groups(docs: DataFrame, unique: DataFrame, similarity: float) -> DataFrame:
    """Groups of similar lines: id and component."""
    members = key_members(unique, similarity)
    wanted = stage(members.select("line").distinct(), "line-keys")
    texts = line_texts(docs, unique.join(wanted, "line", "left_semi"))
    groups = wanted.select(F.col("line").alias("id"), F.col("line").alias("component")).limit(0)

    def grouped() -> DataFrame:
        return members.join(groups.withColumnRenamed("id", "line"), "line", "left").withColumn("component", F.coalesce("component", "line"))

    for turn in range(TURNS):
        groups = components(groups.union(similar(neighbour_pairs(grouped(), similarity, turn), texts, similarity)))
    return components(groups.union(similar(remaining_pairs(grouped(), texts, similarity), texts, similarity)))


def similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Keep the pairs whose edit distance in words is at most ``1 - similarity`` of the longer line."""
    joined = (
        pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("line").alias("b"), F.col("text").alias("right")), "b")
    )
    longest = F.greatest(F.length("left"), F.length("right"))
    most = edits(longest, similarity)
    close = F.abs(F.length("left") - F.length("right")) <= most
    return joined.filter(close & (F.call_function("levenshtein", F.col("left"), F.col("right"), most) >= 0)).select("a", "b")


def line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The word strings of lines, each read at its first place: line, text."""
    places = wanted.groupBy("place.doc_id").agg(F.collect_list(F.struct("place.at", "line")).alias("places"))
    found = docs.join(stage(places, "line-places"), "doc_id").select(F.split("text", "\n").alias("lines"), F.explode("places").alias("place"))
    read = fix_columns(found.select("place.line", normal(F.get("lines", F.col("place.at"))).alias("text")))
    # Rows that share a doc_id have other texts at the same place.
    read = read.filter(line_hash(F.col("text")) == F.col("line"))
    return stage(read.select("line", word_string(F.col("text")).alias("text")).dropDuplicates(["line"]), "line-texts")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Occurrences to remove: doc_id, at (line number from 0). Rows without a doc_id have none."""
    if similarity < SIMILARITY:
        raise ValueError(f"similarity must be at least {SIMILARITY}: less similar lines often have no common block")
    known = docs.filter("doc_id is not null")
    unique = stage(distinct_lines(known), "unique-lines")
    groups = similar_groups(known, unique, similarity).withColumnRenamed("id", "line")
    grouped = unique.select("line", "place", "times").join(groups, "line", "left").withColumn("component", F.coalesce("component", "line"))
    kept = grouped.groupBy("component").agg(F.min("place").alias("kept"), F.sum("times").alias("times")).filter("times > 1")
    removable = stage(grouped.select("line", "component").join(kept, "component").select("line", "kept"), "repeated-lines")
    return all_lines(known).select("doc_id", "at", "line").join(removable, "line").filter(F.struct("doc_id", "at") != F.col("kept")).select("doc_id", "at")


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without repeated lines; those of which nothing is left are dropped.

    Equal lines of any length count as repeated; blank lines stay. Null and empty texts pass
    unchanged, and so do rows without a doc_id. Of rows that share a doc_id, each keeps the first
    occurrences. All columns are kept.
    """
    removed = (
        repeated_lines(docs, similarity)
        .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("at").alias("_removed"))
    )
    removed = stage(removed, "removed-lines")
    joined = docs.join(removed, F.col("doc_id") == F.col("_doc"), "left")
    rest = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_removed", i))
    blank = F.length(F.btrim(F.array_join(rest, ""), F.lit(" \t\r\x0b\x0c"))) == 0
    return (
        joined.filter(F.col("_removed").isNull() | ~blank)
        .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
        .select(*docs.columns)
    )
