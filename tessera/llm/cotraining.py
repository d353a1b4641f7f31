"""A quality classifier by co-training on two views of a document.

One classifier sees what the text looks like, the other what is known about the page: its source,
language and size. In each round, each labels the documents it is sure of for the other one. A last
regression, fitted on labelled documents that neither has seen, turns both scores into one
probability.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stage
from tessera.llm.text import words_of

ROUNDS = 2
SURE = 0.98
CONTENT = ["symbols", "capitals", "marks", "digits", "variety", "word_length", "log_words"]
PAGE_FEATURES = 1 << 12


def views(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``content`` (rates of its text) and ``page`` (hashed metadata)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.floor(F.log2(F.length(text) + 1.0)).cast("string")
    named = lambda name, value: F.concat(F.lit(name), F.coalesce(value.cast("string"), F.lit("\0")))
    counted = docs.select(
        "doc_id", words_of(text).alias("words"), F.length(text).alias("chars"),
        *[F.regexp_count(text, F.lit(p)).alias(n) for n, p in (("symbols", "[#*$%&|<>]"), ("capitals", r"\p{Lu}"), ("marks", "[!?]"), ("digits", "[0-9]"))],
        F.array(named("source=", F.col("source")), named("lang=", F.col("lang")), named("size=", size)).alias("known"),
    )
    words = F.greatest(F.size("words"), F.lit(1))
    rates = counted.select(
        "doc_id", "known",
        *[F.least(F.col(n) / words, F.lit(5.0)).alias(n) for n in ("symbols", "capitals", "marks", "digits")],
        (F.size(F.array_distinct("words")) / F.sqrt(words.cast("double"))).alias("variety"),
        F.least(F.col("chars") / words, F.lit(50.0)).alias("word_length"), F.log(words + 1.0).alias("log_words"),
    )
    page = HashingTF(numFeatures=PAGE_FEATURES, binary=True, inputCol="known", outputCol="page").transform(rates)
    return VectorAssembler(inputCols=CONTENT, outputCol="content").transform(page).select("doc_id", "content", "page")


def _fit(rows: DataFrame, view: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=view, labelCol="label", regParam=1e-3, maxIter=40).fit(rows)


def _score(rows: DataFrame, model: LogisticRegressionModel, name: str) -> DataFrame:
    """Add the model's log-odds as ``name``."""
    scored = model.setPredictionCol("").setProbabilityCol("").setRawPredictionCol("_raw").transform(rows)
    return scored.withColumn(name, vector_to_array("_raw")[1]).drop("_raw")


def quality_scores(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, sure: float = SURE) -> DataFrame:
    """Per document: doc_id, content_score, page_score (log-odds), quality (probability) and good.

    ``labels``: doc_id and quality (1 good, 0 bad; nulls are left out). All documents take part in
    the exchange. Null texts count as empty; repeated rows score alike; extra columns are ignored.

    With labels too few for a fifth of them to hold both classes, all labels serve both purposes. Without labels of
    both classes nothing can be learned: all log-odds are 0, and every document has the share of good
    labels as its quality, with one more label of each class counted in.
    """
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("truth"))
    rows = stage(views(docs).join(known, "doc_id", "left"), "views")
    # A fifth of the labelled documents is kept for the last regression.
    spare = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    classes = {(r.spare, r.truth): r["count"] for r in rows.filter("truth is not null").groupBy(spare.alias("spare"), "truth").count().collect()}
    bad, good = (sum(n for (_, truth), n in classes.items() if truth == kind) for kind in (0.0, 1.0))
    if not (bad and good):
        quality = F.lit((good + 1) / (good + bad + 2))
        return rows.select("doc_id", F.lit(0.0).alias("content_score"), F.lit(0.0).alias("page_score"), quality.alias("quality"), (quality >= 0.5).alias("good"))
    learned = ~spare
    if len(classes) < 4:
        learned = spare = F.lit(True)
    seen: Column = F.when(learned, F.col("truth"))
    scored = rows.withColumns({"for_content": seen, "for_page": seen})
    edge = math.log(sure / (1 - sure))
    certain = lambda score: F.when(F.col(score) > edge, 1.0).when(F.col(score) < -edge, 0.0)
    for turn in range(rounds + 1):
        content = _fit(scored.filter("for_content is not null").withColumn("label", F.col("for_content")), "content")
        page = _fit(scored.filter("for_page is not null").withColumn("label", F.col("for_page")), "page")
        scored = _score(_score(rows, content, "content_score"), page, "page_score")
        if turn < rounds:
            scored = scored.withColumns({
                "for_content": F.when(F.col("truth").isNull(), certain("page_score")).otherwise(seen),
                "for_page": F.when(F.col("truth").isNull(), certain("content_score")).otherwise(seen),
            })
    both = VectorAssembler(inputCols=["content_score", "page_score"], outputCol="scores").transform(scored)
    last = _fit(both.filter(spare & F.col("truth").isNotNull()).withColumn("label", F.col("truth")), "scores")
    quality = 1 / (1 + F.exp(-F.col("odds")))
    return _score(both, last, "odds").select("doc_id", "content_score", "page_score", quality.alias("quality"), (quality >= 0.5).alias("good"))
