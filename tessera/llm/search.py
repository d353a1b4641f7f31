"""Exact top-k search by BM25, with an inverted index for each shard of the documents.

Document frequencies and the mean length are those of the whole corpus, so scores from all shards
compare and the best k of each query merge exactly. Within a shard, the postings of rare words give every
document a lower bound and, with the largest score that the frequent words reach in its block
of documents, an upper bound. Only documents whose upper bound reaches the k-th best lower bound are
scored in full. Queries are a table, which every shard reads in runs, so neither side must fit in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import shingles
from tessera.llm.tables import stage
from tessera.session import work_dir

K1, B = 1.2, 0.75
BLOCK = 64
SHARD_BYTES = 16_000_000
FREQUENT = 1 / 16  # words in more than this share of a shard's documents are kept as dense rows


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list]]:
    """Documents of a partition in runs of about ``SHARD_BYTES``: ids and texts."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id"), batch.column("text").to_pylist()):
            ids.append(doc.as_py())
            texts.append(text)
            size += len(text or "")
            if size >= SHARD_BYTES:
                yield pa.array(ids, batch.schema.field("doc_id").type), texts
                ids, texts, size = [], [], 0
    if ids:
        yield pa.array(ids, batch.schema.field("doc_id").type), texts


def postings(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted (term, text, count), and the length of each text in words."""
    # Hashing takes many times the memory of the text, so it goes through a shard in short runs.
    words, lengths = map(np.concatenate, zip(*(shingles.word_hashes(texts[a:b]) for a, b in shingles.chunks(texts))))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    order = np.argsort(words, kind="stable")
    words, owner = words[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])])[: len(words)])
    return words[new], owner[new], np.diff(new, append=len(words)), lengths


def corpus_terms(docs: DataFrame) -> DataFrame:
    """term, docs (that have it), words. The row with a null term counts all documents and words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in shards(batches):
            terms, _, _, lengths = postings(texts)
            unique, having = np.unique(terms, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([pa.array(unique.view(np.int64)), pa.array([None], pa.int64())]),
                    pa.array([*having, len(ids)], pa.int64()), pa.array([*np.zeros_like(having), lengths.sum()], pa.int64()),
                ],
                names=["term", "docs", "words"],
            )

    found = docs.select("doc_id", "text").mapInArrow(count, "term long, docs long, words long")
    return found.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))


class Shard:
    """An inverted index over some documents, with BM25 scores for postings."""

    def __init__(self, texts: list, mean_length: float):
        terms, self.doc, counts, lengths = postings(texts)
        self.size = len(texts)
        self.score = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.doc] / max(mean_length, 1e-9)))
        self.terms, self.start = np.unique(terms, return_index=True)
        self.end = np.append(self.start[1:], len(terms))
        frequent = np.flatnonzero(self.end - self.start > FREQUENT * self.size)
        self.row = np.full(len(self.terms), -1)
        self.row[frequent] = np.arange(len(frequent))
        blocks = -(-self.size // BLOCK)
        self.dense = np.zeros((len(frequent), blocks * BLOCK))
        for row, t in enumerate(frequent):
            part = slice(self.start[t], self.end[t])
            self.dense[row, self.doc[part]] = self.score[part]
        self.block_max = self.dense.reshape(len(frequent), blocks, BLOCK).max(axis=2) if len(frequent) else np.zeros((0, blocks))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that may be among the best k: all that reach the k-th score."""
        if not len(self.terms):
            return np.empty(0, int), np.empty(0)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weights = at[known], weights[known]
        rare, row = self.row[at] < 0, self.row[at]
        counts = (self.end - self.start)[at[rare]]
        places = np.repeat(self.start[at[rare]] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        low = np.bincount(self.doc[places], self.score[places] * np.repeat(weights[rare], counts), minlength=self.size)
        row, weights = row[~rare], weights[~rare]
        high = low + np.repeat(weights @ self.block_max[row], BLOCK)[: self.size]
        floor = np.partition(low, -k)[-k] if self.size > k else 0.0
        able = np.flatnonzero((high >= floor - 1e-9) & (high > 0))
        # np.einsum adds the words up in one order, so equal texts get equal scores.
        full = np.round(low[able] + np.einsum("t,td->d", weights, self.dense[np.ix_(row, able)]), 6)
        least = np.partition(full, -k)[-k] if len(full) > k else 0.0
        keep = (full >= least) & (full > 0)
        return able[keep], full[keep]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The best ``k`` documents for each query: query_id, rank, doc_id, score.

    ``queries``: query_id and text; a query is the set of its distinct words. Ties go to the smaller
    doc_id. Queries without words find nothing, and null and empty texts are never found; so there
    may be fewer than ``k`` rows. Repeated rows are found each.
    """
    spark = docs.sparkSession
    terms = stage(corpus_terms(docs), "terms")
    total = terms.filter("term is null").first()
    if total is None:
        return spark.createDataFrame([], f"query_id {queries.schema['query_id'].dataType.simpleString()}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    mean_length = total.words / total.docs

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = np.unique(shingles.word_hashes([text])[0]).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("query_id").take(pa.array([i] * len(own), pa.int32())), pa.array(own)], names=["query_id", "term"])

    query_type = queries.schema["query_id"].dataType.simpleString()
    idf = F.log(1 + (F.lit(total.docs) - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    path = work_dir(spark, "queries")
    (
        queries.select("query_id", "text").mapInArrow(split, f"query_id {query_type}, term long").distinct()
        .join(terms, "term").groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", idf.alias("weight")))).alias("terms"))
        .select("query_id", "terms.term", "terms.weight").write.parquet(path)
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        files = sorted(f.path for f in store.get_file_info(fs.FileSelector(folder)) if f.path.endswith(".parquet"))
        for ids, texts in shards(batches):
            shard = Shard(texts, mean_length)
            for file in files:
                for run in pq.ParquetFile(store.open_input_file(file)).iter_batches(512):
                    places, owners, scores = [], [], []
                    for i, (term, weight) in enumerate(zip(run.column("term"), run.column("weight"))):
                        at, score = shard.best(term.values.to_numpy().view(np.uint64), weight.values.to_numpy(), k)
                        places.append(at)
                        owners.append(np.full(len(at), i))
                        scores.append(score)
                    yield pa.RecordBatch.from_arrays(
                        [run.column("query_id").take(pa.array(np.concatenate(owners))), ids.take(pa.array(np.concatenate(places))), pa.array(np.concatenate(scores))],
                        names=["query_id", "doc_id", "score"],
                    )

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(find, f"query_id {query_type}, doc_id {doc_type}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
