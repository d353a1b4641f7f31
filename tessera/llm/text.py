"""Words and lines of a text as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate words; all else belongs to words.
SPACE = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text; an empty array for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(
        F.array().cast("array<string>")
    )


def count_words(text: Column) -> Column:
    """Number of words, 0 for null text."""
    return F.size(words_of(text)).cast("long")


def with_columns_of(df: DataFrame, names: list[str]) -> DataFrame:
    """Add the named columns as null strings where a table lacks them."""
    return df.withColumns({n: F.lit(None).cast("string") for n in names if n not in df.columns})
