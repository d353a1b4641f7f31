"""Saved factor models, one of which is the current one.

Every model is saved to a folder of its own. Adopting a model appends one line to the list of
choices, and the last choice counts, so a reader sees either the old or the new model, and earlier ones
stay until their owner removes them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tessera.operators.recommend import load_model, save_model


class ModelStore:
    def __init__(self, path: str):
        self.path = path

    def save(self, model: ALSModel) -> str:
        """Save a model and return its version, without adopting it."""
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        save_model(model, f"{self.path}/models/{version}")
        return version

    def load(self, version: str) -> ALSModel:
        return load_model(f"{self.path}/models/{version}")

    def adopt(self, spark: SparkSession, version: str) -> None:
        """Make a saved model the current one."""
        choice = spark.createDataFrame([(version, datetime.now(timezone.utc))], "version string, chosen_at timestamp")
        choice.coalesce(1).write.mode("append").parquet(f"{self.path}/choices")

    def current(self, spark: SparkSession) -> str:
        """The version adopted last."""
        return spark.read.parquet(f"{self.path}/choices").agg(F.max_by("version", "chosen_at")).first()[0]
