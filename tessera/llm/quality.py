"""Quality rules whose limits follow each language and source.

Every document gets a few rates (symbols per word, repeated lines, and so on).
Their distribution per language and source is kept as a quantile sketch:
counts per logarithmic bucket, each bucket 4 % wide. Sketches of this kind merge
by adding counts, so Spark builds them with partial aggregation, a source that
holds a third of the corpus costs no more than any other, and the sketch of a
language is the sum of those of its sources. A document is rejected when one of
its rates lies far outside the bulk of its own group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import words_of
from tessera.session import ensure_checkpoint_dir

WINDOW = 5
# Sketch resolution: a bucket's bounds differ by 4 %; rates below FLOOR share bucket 0.
GROWTH = 1.04
FLOOR = 1e-3


@dataclass(frozen=True)
class Fence:
    """A rate's limit: median + reach * (upper quartile - median), and at least ``slack`` above the median."""

    rate: Column
    slack: float
    reach: float = 8.0


def _rates() -> dict[str, Fence]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "symbols": Fence(F.col("n_symbols") / words, 0.15),
        "capitals": Fence(F.col("n_capitals") / chars, 0.2),
        "word_length": Fence(chars / words, 4.0),
        "same_lines": Fence(F.col("n_dup_lines") / lines, 0.4),
    }


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each whole text: words, their characters, symbols, repeated lines and words.

    Null text counts as empty. Only ``doc_id``, ``lang``, ``source`` and ``text`` are read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    split = docs.select(
        "doc_id", "lang", "source",
        words_of(text).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    hashed = split.withColumns({
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "words": F.transform("words", lambda w: F.xxhash64(w)),
    })
    words = F.col("words")
    windows = F.when(
        F.size(words) > WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    counted = hashed.select(
        "doc_id", "lang", "source", "n_symbols", "n_capitals", "word_chars",
        F.size(words).cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Only texts with some repeated window are sorted to find where the repeats stand.
    places = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    placed = counted.withColumn("places", places).drop("windows")
    at = F.col("places")
    twice = F.filter(
        at,
        lambda x, k: x["h"].eqNullSafe(F.get(at, k - 1)["h"]) | x["h"].eqNullSafe(F.get(at, k + 1)["h"]),
    )
    covered = F.array_distinct(
        F.flatten(F.transform(twice, lambda x: F.sequence(x["i"], x["i"] + (WINDOW - 1))))
    )
    return placed.withColumn(
        "n_repeat_words", F.when(at.isNull(), F.lit(0)).otherwise(F.size(covered)).cast("long")
    ).drop("places")


def _bucket(rate: Column) -> Column:
    return F.when(rate < FLOOR, F.lit(0)).otherwise(
        F.ceil(F.log(rate / FLOOR) / math.log(GROWTH)).cast("int") + 1
    )


def _value(bucket: Column) -> Column:
    """Middle of a bucket; the inverse of ``_bucket`` within 2 %."""
    return F.when(bucket == 0, F.lit(0.0)).otherwise(FLOOR * F.pow(F.lit(GROWTH), bucket - 1.5))


def sketch(measured: DataFrame) -> DataFrame:
    """Quantile sketches: documents per language, source, rate and bucket."""
    pairs = F.array(*[F.struct(F.lit(n).alias("rate"), _bucket(f.rate).alias("bucket")) for n, f in _rates().items()])
    return (
        measured.select("lang", "source", F.inline(pairs))
        .groupBy("lang", "source", "rate", "bucket")
        .agg(F.count(F.lit(1)).alias("docs"))
    )


def limits(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Merge sketches by the given columns and read each rate's limit off them.

    Returns one row per group: ``docs`` and a ``limits`` map from rate to limit.
    """
    merged = sketches.groupBy(*by, "rate", "bucket").agg(F.sum("docs").alias("docs"))
    group = Window.partitionBy(*by, "rate")
    upto = merged.withColumns({
        "upto": F.sum("docs").over(group.orderBy("bucket")),
        "total": F.sum("docs").over(group),
    })
    quantile = lambda q: _value(F.min(F.when(F.col("upto") >= F.lit(q) * F.col("total"), F.col("bucket"))))
    fences = _rates()
    value = lambda field: F.element_at(
        F.create_map(*[x for n, f in fences.items() for x in (F.lit(n), F.lit(getattr(f, field)))]), F.col("rate")
    )
    return (
        upto.groupBy(*by, "rate")
        .agg(F.max("total").alias("total"), quantile(0.5).alias("middle"), quantile(0.75).alias("upper"))
        .withColumn("limit", F.col("middle") + F.greatest(value("reach") * (F.col("upper") - F.col("middle")), value("slack")))
        .groupBy(*by)
        .agg(
            F.max("total").alias("docs"),
            F.map_from_entries(F.collect_list(F.struct("rate", "limit"))).alias("limits"),
        )
    )


def judge(docs: DataFrame, min_words: int = 10, max_repeated: float = 0.2, min_group: int = 200) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``broken_rule`` and ``kept``.

    Base rules reject texts of fewer than ``min_words`` words and texts of which more than
    ``max_repeated`` are repeated words. Other texts are held against the limits of their
    language and source, or of their language alone where the source has fewer than
    ``min_group`` documents in it. Null languages and sources form groups of their own.
    Null and empty texts fail the base rules; repeated rows are judged alike; an empty table
    gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = measure(docs).checkpoint()  # read twice: for the sketches and for the verdicts
    sketches = sketch(measured)
    own = limits(sketches, ["lang", "source"]).filter(F.col("docs") >= min_group)
    whole = limits(sketches, ["lang"])
    joined = (
        measured.alias("m")
        .join(own.alias("s"), F.col("m.lang").eqNullSafe(F.col("s.lang")) & F.col("m.source").eqNullSafe(F.col("s.source")), "left")
        .join(whole.alias("l"), F.col("m.lang").eqNullSafe(F.col("l.lang")), "left")
        .select("m.*", F.coalesce("s.limits", "l.limits").alias("limits"))
    )
    broken = F.coalesce(*[F.when(f.rate > F.col("limits")[n], F.lit(n)) for n, f in _rates().items()])
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.lit(max_repeated) * F.col("n_words"))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & broken.isNull()).alias("kept"),
        broken.alias("broken_rule"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, unchanged. Rows without a doc_id stay."""
    rejected = judge(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
