"""The sink of the word streams: counts kept per micro-batch and summed on read.

Every micro-batch writes the counts of its own rows to partitions of its own, so it reads nothing
that was written before, and a retried micro-batch replaces exactly what its first attempt left.
Rows may be any time late: they add to the counts of their interval. Batches are numbered by the
stream's checkpoint, so a new checkpoint needs a new folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SCHEMA = "window_end timestamp, word string, n bigint, _bucket bigint, _batch bigint"


def has_parquet(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("_any int").parquet(path)
        return True
    except AnalysisException:
        return False


@dataclass
class PartialCounts:
    """Counts (window_end, word, n) in ``path``, partitioned by time bucket and micro-batch."""

    path: str
    bucket_seconds: int = 3600

    def write(self, counts: DataFrame, batch_id: int) -> None:
        bucket = F.floor(F.unix_seconds("window_end") / self.bucket_seconds).cast("long")
        (
            counts.select("window_end", "word", "n", bucket.alias("_bucket"), F.lit(batch_id).cast("long").alias("_batch"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("_bucket", "_batch").parquet(self.path)
        )

    def read(self, spark: SparkSession, first: int | None = None, last: int | None = None) -> DataFrame:
        """window_end, word, n. ``first`` and ``last`` (epoch seconds, both included) limit the
        window ends, and only their buckets are read."""
        if not has_parquet(spark, self.path):
            return spark.createDataFrame([], "window_end timestamp, word string, n bigint")
        rows = spark.read.schema(SCHEMA).parquet(self.path)
        if first is not None:
            rows = rows.where((F.col("_bucket") >= first // self.bucket_seconds) & (F.unix_seconds("window_end") >= first))
        if last is not None:
            rows = rows.where((F.col("_bucket") <= last // self.bucket_seconds) & (F.unix_seconds("window_end") <= last))
        return rows.groupBy("window_end", "word").agg(F.sum("n").alias("n"))


@dataclass
class WindowReports:
    """Window summaries in ``path`` as each micro-batch saw them; usable as ``on_windows`` of a word stream."""

    path: str

    def __call__(self, summaries: DataFrame, batch_id: int) -> None:
        (
            summaries.withColumn("_batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(self.path)
        )

    def latest(self, spark: SparkSession) -> DataFrame:
        """window_end, rows, sample_word, sample_n: the last report of each window."""
        report = F.max_by(F.struct("rows", "sample_word", "sample_n"), "_batch").alias("r")
        return spark.read.parquet(self.path).groupBy("window_end").agg(report).select("window_end", "r.*")
