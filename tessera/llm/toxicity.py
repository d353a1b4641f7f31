"""Toxicity severity by cumulative-link ordinal regression on word features.

A text's grade is at least k with probability sigmoid(weights of its words + threshold k): the
thresholds are ordered and share the weights. The features are the words that labelled toxic texts
have more often than others. The model is fitted on a bounded number of labelled texts and then
scores every text where it lies.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stage

MAX_LABELLED = 20_000
MAX_WORDS = 1000
GRADES = 3  # above 0, the harmless ones
WORD = re.compile(r"[^\W_]+")


def distinct_words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: list[float]  # descending, one for each grade above 0

    def reached(self, text: str | None) -> np.ndarray:
        """Probabilities that the text's grade is at least 1, 2, ..."""
        words = self.weights.keys() & set(WORD.findall((text or "").lower()))
        return 1 / (1 + np.exp(-(sum(self.weights[w] for w in sorted(words)) + np.array(self.thresholds))))


def fit_severity(features: np.ndarray, grades: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that minimise the logistic loss summed over all thresholds."""
    n, width = features.shape
    reached = (grades[:, None] >= np.arange(1, GRADES + 1)).astype(np.float32)
    at = np.concatenate([np.zeros(width), [-1.0, -2.0, -3.0]]).astype(np.float32)
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        wrong = 1 / (1 + np.exp(-(features @ at[:width])[:, None] - at[width:])) - reached
        slope = np.concatenate([features.T @ wrong.sum(axis=1) / n + penalty * at[:width], wrong.mean(axis=0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at[:width], np.sort(at[width:])[::-1]


def train(labelled: DataFrame, ratio: float = 20.0, least: int = 3) -> SeverityModel:
    """Fit on rows with ``words`` and ``toxic`` (0 or 1).

    Yes/no labels become grades by the number of toxic words in a text, those at least ``ratio``
    times as frequent in toxic texts as in others: toxic texts have grade 1, from two such words
    grade 2, and from four grade 3. All other texts have grade 0.
    """
    total = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    odds = (F.col("bad") / max(total.get(1, 0), 1)) / ((F.col("fine") + 1) / max(total.get(0, 0), 1))
    words = (
        labelled.select("toxic", F.explode("words").alias("word")).filter("word <> ''").groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("fine"))
        .filter(F.col("bad") >= least).select("word", odds.alias("odds")).filter("odds > 2")
        .orderBy(F.desc("odds"), "word").limit(MAX_WORDS).collect()
    )
    place = {r.word: i for i, r in enumerate(words)}
    strong = {r.word for r in words if r.odds >= ratio}
    found = F.array_intersect("words", F.lit(list(place)) if place else F.array().cast("array<string>"))
    rows = labelled.select("toxic", found.alias("found")).collect()  # at most MAX_LABELLED short lists
    features, grades = np.zeros((len(rows), len(place)), np.float32), np.zeros(len(rows))
    for i, (toxic, own) in enumerate(rows):
        features[i, [place[w] for w in own]] = 1
        hits = len(strong.intersection(own))
        grades[i] = toxic and (3 if hits >= 4 else 2 if hits >= 2 else 1)
    if not rows:
        return SeverityModel({}, [-10.0] * GRADES)
    weights, thresholds = fit_severity(features, grades)
    return SeverityModel(dict(zip(place, map(float, weights))), list(map(float, thresholds)))


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Per document: doc_id, severity (the expected grade), toxic_probability, grade and toxic."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = np.array([model.reached(t.as_py()) for t in batch.column("text")]).reshape(-1, GRADES)
            columns = [reached.sum(axis=1), reached[:, 0], (reached >= 0.5).sum(axis=1).astype(np.int32), reached[:, 0] >= 0.5]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)],
                names=["doc_id", "severity", "toxic_probability", "grade", "toxic"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {doc_id}, severity double, toxic_probability double, grade int, toxic boolean"
    )


def toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Fit on at most ``max_labelled`` labelled documents and score all documents.

    The labelled documents used are those with the smallest hash of their doc_id; null labels are
    left out. Null and empty texts score as texts without any toxic word. Without labels nothing
    is toxic. Repeated rows score alike; extra columns are ignored.
    """
    picked = (
        labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    labelled = docs.select("doc_id", "text").join(picked, "doc_id").select(distinct_words(F.col("text")).alias("words"), "toxic")
    return severity(docs, train(stage(labelled, "labelled")))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
