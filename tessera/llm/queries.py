"""Queries of the corpus operators over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import alignment, cotraining, language, line_dedup, mixing, near_dup, packing, page_text, quality, ranked_search, search, toxicity, warc
from tessera.llm.tables import stage
from tessera.session import work_dir
from tessera.sources.tables import read_table


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat across documents."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_dup.duplicate_groups(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with a digest of their token ids and their place in the sequences."""
    pieces = packing.cut(read_table(spark, tables_dir, "documents"))
    return packing.pack(stage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")).withColumn(
        "length", F.col("length").cast("long")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix of all sources takes of each document."""
    return mixing.mix_report(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy", "rejected")


def quality_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    return cotraining.quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected toxicity grade of every document."""
    return toxicity.toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each record with its payload's digest."""
    pages = read_table(spark, tables_dir, "pages")
    folder = work_dir(spark, "archives")
    warc.write_warc(pages, folder)
    stored = F.col("record_type") == "response"
    number = lambda urn: warc.page_of(urn).try_cast(pages.schema["page_id"].dataType)
    return warc.read_warc(spark, folder).select(
        number(F.col("record_id")).alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(~stored, number(F.col("refers_to"))).alias("refers_to"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all documents for every hundredth document's text."""
    docs = read_table(spark, tables_dir, "documents")
    return search.search(docs, docs.filter("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens match in every document, with a digest of the matching groups."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stage(alignment.align_tokens(docs).withColumn("groups_sha256", digest).drop("groups"), "alignments")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.join(alignment.link_scores(aligned, "row"), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *numbers, "groups_sha256"
    )


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty best documents for the text of every benchmark item."""
    items = read_table(spark, tables_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return ranked_search.search(read_table(spark, tables_dir, "documents"), items).withColumnRenamed("query_id", "item_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    return page_text.extract(pages).withColumn("n_chars", F.char_length("text").cast("long"))
