"""Word counting over a text feed, in batch and in windows.

Tokens are the pieces of a line split at every single space (U+0020): case,
punctuation, tabs and other white space stay inside tokens, and empty
tokens count (k spaces give k + 1 tokens; an empty line gives one empty
token). ``split`` with limit -1 keeps trailing empty pieces.

Counts are plain ``groupBy().count()`` aggregations, so Spark combines
partial counts per map task before the shuffle; a very frequent word costs
one row per task in the exchange.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH = "6 seconds"
WINDOW = "12 seconds"
SLIDE = "6 seconds"


_UNITS = {"s": 1, "sec": 1, "second": 1, "seconds": 1, "m": 60, "min": 60, "minute": 60,
          "minutes": 60, "h": 3600, "hour": 3600, "hours": 3600, "d": 86400, "day": 86400, "days": 86400}


def seconds(duration: str) -> int:
    """Whole seconds in a duration such as '6 seconds', '12s' or '1 hour'."""
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", duration)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"not a duration: {duration!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def check_windows(batch: str, length: str, slide: str) -> None:
    """Window length and slide must be whole multiples of the batch interval."""
    b, n, s = seconds(batch), seconds(length), seconds(slide)
    if b <= 0 or n % b or s % b or n <= 0 or s <= 0:
        raise ValueError(f"window {length} sliding {slide} is not a multiple of the {batch} batch")


def tokens(line: Column) -> Column:
    return F.split(line, " ", -1)


def tokenize(lines: DataFrame) -> DataFrame:
    """offset, ts, pos, word: one row per token, pos 0-based within its line."""
    return lines.select("offset", "ts", F.posexplode(tokens(F.col("line"))).alias("pos", "word")).select(
        "offset", "ts", F.col("pos").cast("int"), "word"
    )


def words(lines: DataFrame) -> DataFrame:
    """ts, word: one row per token (works on streams too)."""
    return lines.select("ts", F.explode(tokens(F.col("line"))).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """word, n over all rows."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """word, n_est for the k most frequent words (counts are exact; ties by word)."""
    return (
        count_words(lines)
        .orderBy(F.col("n").desc(), F.col("word"))
        .limit(k)
        .select("word", F.col("n").alias("n_est"))
    )


def windowed_counts(
    tokens_df: DataFrame, length: str = BATCH, slide: str | None = None
) -> DataFrame:
    """window_end, word, n per epoch-aligned window covering [end - length, end)."""
    w = F.window("ts", length, slide) if slide else F.window("ts", length)
    return tokens_df.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.end").alias("window_end"), "word", "n"
    )


def distinct_words_per_window(
    tokens_df: DataFrame, length: str = WINDOW, slide: str = SLIDE, rsd: float = 0.01
) -> DataFrame:
    """window_end, words_est: HyperLogLog++ estimate of distinct tokens per sliding window."""
    return (
        tokens_df.groupBy(F.window("ts", length, slide).alias("w"))
        .agg(F.approx_count_distinct("word", rsd).alias("words_est"))
        .select(F.col("w.end").alias("window_end"), F.col("words_est").cast("long"))
    )


def window_ends(batch_end: Column, length: str = WINDOW, slide: str = SLIDE, batch: str = BATCH) -> Column:
    """Ends of all windows that hold the batch interval ending at ``batch_end``.

    Windows start at multiples of ``slide`` since the epoch. With a slide beyond the length, some
    intervals lie in no window.
    """
    step, end = seconds(slide), F.unix_seconds(batch_end)
    first = F.ceil((end - seconds(length)) / step)
    last = F.floor((end - seconds(batch)) / step)
    starts = F.when(first <= last, F.sequence(first, last))
    return F.transform(starts, lambda k: F.timestamp_seconds(k * step + seconds(length)))


def sliding_counts(batch_counts: DataFrame, length: str = WINDOW, slide: str = SLIDE, batch: str = BATCH) -> DataFrame:
    """window_end, word, n per sliding window, summed from the counts per batch interval."""
    check_windows(batch, length, slide)
    return (
        batch_counts.select(F.explode(window_ends(F.col("window_end"), length, slide, batch)).alias("window_end"), "word", "n")
        .groupBy("window_end", "word").agg(F.sum("n").alias("n"))
    )


def record_counts(batch_counts: DataFrame, length: str = WINDOW, slide: str = SLIDE, batch: str = BATCH) -> DataFrame:
    """window_end, n: per sliding window, the number of per-batch count rows inside it.

    Reduces the already-reduced stream, so a word present in two batches counts twice.
    """
    check_windows(batch, length, slide)
    per_batch = batch_counts.groupBy("window_end").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_batch.select(F.explode(window_ends(F.col("window_end"), length, slide, batch)).alias("window_end"), "rows")
        .groupBy("window_end").agg(F.sum("rows").cast("long").alias("n"))
    )


def window_summary(window_counts: DataFrame) -> DataFrame:
    """window_end, rows, sample_word, sample_n: distinct words and the smallest word's count."""
    return (
        window_counts.groupBy("window_end")
        .agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct("word", "n")).alias("s"))
        .select("window_end", F.col("rows").cast("long"), F.col("s.word").alias("sample_word"),
                F.col("s.n").cast("long").alias("sample_n"))
    )


def window_activity(batch_counts: DataFrame, length: str = WINDOW, slide: str = SLIDE, batch: str = BATCH) -> DataFrame:
    """window_end, n: 1 for each sliding window holding data, 0 for empty ones in the span.

    The span runs from the first to the last window that holds data.
    """
    active = record_counts(batch_counts, length, slide, batch).select("window_end", F.lit(1).cast("long").alias("active"))
    span = active.agg(F.min(F.unix_seconds("window_end")).alias("first"), F.max(F.unix_seconds("window_end")).alias("last"))
    ends = F.when(F.col("first").isNotNull(), F.sequence("first", "last", F.lit(seconds(slide)).cast("long")))
    grid = span.select(F.explode(ends).alias("end")).select(F.timestamp_seconds("end").alias("window_end"))
    return grid.join(active, "window_end", "left").select("window_end", F.coalesce("active", F.lit(0)).cast("long").alias("n"))
