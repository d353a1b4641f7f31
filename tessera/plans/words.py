"""Batch word queries over ``<tables_dir>/word_feed.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import words as ops
from tessera.sources.tables import word_feed


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tokenize(word_feed(spark, tables_dir))


def word_counts_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.count_words(word_feed(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return ops.top_words(word_feed(spark, tables_dir), k)


def approx_distinct_words_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_words_per_window(ops.words(word_feed(spark, tables_dir)))
