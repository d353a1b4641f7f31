"""Reading the Parquet tables a job starts from.

Each table lives at ``<tables_dir>/<name>.parquet``. Reads select only the
columns a job needs, so Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer splits than cores.

    CPU-heavy per-row work (JSON parsing, tokenizing) runs one task per
    split; a small file or one large row group would otherwise be handled
    by a single task. Large inputs already have more splits than cores and
    are left as they are, so no shuffle is added where it would cost I/O.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without an RDD view (Spark Connect) keep the scan as is
        return df
    return df.repartition(cores) if splits < cores else df


def app_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app-event log: seq (file order), line."""
    return spread(read_table(spark, tables_dir, "app_log", "seq", "line"))


def word_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text feed: offset, ts, line."""
    return spread(read_table(spark, tables_dir, "word_feed", "offset", "ts", "line")).withColumn(
        "ts", F.col("ts").cast("timestamp")
    )
