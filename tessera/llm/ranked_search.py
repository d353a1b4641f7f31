"""Exact ranked search over an index whose documents are grouped by length.

A document's length enters its score only through a whole number, its normaliser. Documents with
equal normalisers form a stratum, where a term's contribution depends on nothing but how often the
document holds it. So each stratum computes one impact per frequency, and the most frequent
occurrence of a query's terms bounds all its scores. Strata are visited from the highest bound down,
until no other one can reach the best documents found.

Scores are whole numbers, so they do not depend on the order of additions:

* a term in ``df`` of ``N`` documents weighs ``floor(1000 * ln((2N + 2) / (2 df + 1)))``;
* a document of ``n`` terms, where all have ``L``, has the normaliser ``m = 50 + 50 n N div L``;
* a term that occurs ``tf`` times adds its weight times ``10^9 tf div (1000 tf + 20 m)``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tessera.llm.shingles import chunks, word_hashes
from tessera.llm.tables import stage

TERMS_PER_PASS = 500_000  # of all queries together; more are searched in several passes
VISIT = 512  # documents scored at once, strata permitting

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; other bytes become spaces.
TO_SPACES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms of the texts, with A-Z lower-cased, and how many each text has."""
    return word_hashes([(t or "").encode("utf-8", "replace").translate(TO_SPACES).decode() for t in texts])


def query_terms(queries: DataFrame) -> DataFrame:
    """query_id, terms: the distinct terms of all rows with that query_id."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = terms(batch.column("text").to_pylist())
            owner = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.RecordBatch.from_arrays([batch.column("query_id").take(owner), pa.array(hashes.view(np.int64))], names=["query_id", "term"])

    kind = queries.schema["query_id"].dataType.simpleString()
    found = queries.select("query_id", "text").mapInArrow(split, f"query_id {kind}, term long")
    return found.groupBy("query_id").agg(F.collect_set("term").alias("terms"))


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n (terms with repeats), and which terms of the sorted vocabulary the document holds how often.

    Documents without terms are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in chunks(texts):
                hashes, sizes = terms(texts[begin:end])
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                owner = np.repeat(np.arange(len(sizes)), sizes)[known]
                held, times = np.unique(owner * len(vocabulary) + at[known], return_counts=True)
                edges = pa.array(np.searchsorted(held, np.arange(len(sizes) + 1) * len(vocabulary)), pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(v, pa.int32())) for v in (held % len(vocabulary), times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"]
                ).filter(pa.array(sizes > 0))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, times array<int>")


class Strata:
    """An index of some documents, in order of their normalisers ``m``."""

    def __init__(self, m: np.ndarray, terms: pa.ListArray, times: pa.ListArray):
        self.begins = np.flatnonzero(np.diff(m, prepend=-1))  # where each stratum begins
        self.sizes = np.diff(self.begins, append=len(m))
        stratum = np.repeat(np.arange(len(self.begins)), self.sizes)
        doc = np.repeat(np.arange(len(m)), pc.list_value_length(terms).to_numpy())
        term, tf = terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)
        # One list for each term and stratum, most frequent occurrences first.
        order = np.lexsort((-tf, stratum[doc], term))
        self.doc, term, tf = doc[order], term[order], tf[order]
        at = stratum[self.doc]
        new = np.ones(len(order), bool)
        new[1:] = (term[1:] != term[:-1]) | (at[1:] != at[:-1])
        self.lists = np.flatnonzero(new)
        self.ends = np.append(self.lists[1:], len(order))
        self.term, self.stratum = term[self.lists], at[self.lists]
        # Each stratum's impact of each frequency, computed once.
        key, where = np.unique(at << 32 | tf, return_inverse=True)
        often = key & 0xFFFFFFFF
        self.impact = (10**9 * often // (1000 * often + 20 * m[self.begins][key >> 32]))[where]

    def best(self, query: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Documents that may be among the best k, their scores, and the k-th best score.

        ``floor`` is a score that k documents elsewhere reach.
        """
        first, last = np.searchsorted(self.term, query), np.searchsorted(self.term, query, "right")
        lists = ranges(first, last)
        weight = np.repeat(weights, last - first)
        bounds = np.zeros(len(self.begins), np.int64)
        np.add.at(bounds, self.stratum[lists], weight * self.impact[self.lists[lists]])
        order = np.argsort(-bounds, kind="stable")
        visits = np.cumsum(self.sizes[order]) // VISIT
        turn = np.empty(len(order), np.int64)
        turn[order] = visits
        scores = np.zeros(int(self.sizes.sum()), np.int64)
        by_turn = np.argsort(turn[self.stratum[lists]], kind="stable")
        lists, weight = lists[by_turn], weight[by_turn]
        turns = turn[self.stratum[lists]]
        for t in np.unique(turns):
            if bounds[order[np.searchsorted(visits, t)]] < max(floor, 1):
                break
            a, b = np.searchsorted(turns, [t, t + 1])
            begins, ends = self.lists[lists[a:b]], self.ends[lists[a:b]]
            places = ranges(begins, ends)
            np.add.at(scores, self.doc[places], np.repeat(weight[a:b], ends - begins) * self.impact[places])
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero(scores >= max(floor, 1))
        return found, scores[found], floor


def ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after the other."""
    sizes = ends - begins
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def search_pass(docs: DataFrame, queries: list[Row], id_type: pa.DataType, k: int, result: str) -> DataFrame | None:
    """Candidates for some queries from all documents: the best k of each task's documents."""
    vocabulary = np.unique(np.array([t for q in queries for t in q.terms], np.int64).view(np.uint64))
    if not len(vocabulary):
        return None
    index = stage(count_terms(docs, vocabulary), "term-counts")
    total = index.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    if not total.docs:
        return None
    weights = np.zeros(len(vocabulary), np.int64)
    for term, having in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * having + 1)))
    ids = pa.array([q.query_id for q in queries], id_type)
    own = [np.searchsorted(vocabulary, np.sort(np.array(q.terms, np.int64).view(np.uint64))) for q in queries]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = [0] * len(own)
        for batch in batches:
            strata = Strata(batch.column("m").to_numpy(), batch.column("terms"), batch.column("times"))
            docs = batch.column("doc_id")
            place = np.empty(len(docs), np.int64)
            place[pc.array_sort_indices(docs, null_placement="at_start").to_numpy()] = np.arange(len(docs))
            owners, found, scores = [], [], []
            for i, query in enumerate(own):
                at, score, floors[i] = strata.best(query, weights[query], k, floors[i])
                order = np.lexsort((place[at], -score))[:k]
                owners.append(np.full(len(order), i))
                found.append(at[order])
                scores.append(score[order])
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.concatenate(owners))), docs.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(scores))],
                names=["query_id", "doc_id", "score"],
            )

    # Decimals, because the product may exceed 64 bits.
    normaliser = F.expr(f"50 + (cast({50 * total.docs} as decimal(20)) * cast(n as decimal(18))) div {total.terms}")
    return (
        index.filter(F.size("terms") > 0).select("doc_id", "terms", "times", normaliser.alias("m"))
        # Both columns, so that documents of one very common length go to several tasks.
        .repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id").mapInArrow(find, result)
    )


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The best ``k`` documents for each query: query_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``queries`` query_id and text; other columns are ignored. Rows with
    the same query_id are one query with the terms of all. Equal scores are ranked by doc_id.
    Only scores above 0 count, so there may be fewer than ``k`` rows; null texts and texts without terms find nothing and are
    not found. Repeated documents are found each.
    """
    spark = docs.sparkSession
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((queries, "query_id"), (docs, "doc_id"))]
    result = f"query_id {kinds[0]}, doc_id {kinds[1]}, score long"
    asked = stage(query_terms(queries), "query-terms")
    passes = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_PER_PASS)
    id_type = asked.select("query_id").limit(0).toArrow().schema.field(0).type
    found = spark.createDataFrame([], result)
    for turn in range(passes):
        part = asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == turn).collect()
        candidates = search_pass(docs, part, id_type, k, result)
        found = found.unionByName(candidates) if candidates else found
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
