"""Raw log text files: read lines with their position, write kept lines back.

Lines are separated by ``\\n`` only, so carriage returns, U+2028 and other
characters stay inside their line. A line's position counts over all files
in name order. It is computed without a global sort: each file split's
lines are numbered from its first monotonically increasing id, and split
offsets come from a prefix sum over the per-split line counts (one row per
file split, a table that grows with the number of splits, not with rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """pos (1-based, file name order), line: one row per line of the text files under ``path``."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return with_positions(raw, F.col("value").alias("line")).select("pos", "line")


def with_positions(raw: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of a scan of text files, and ``pos``: each row's 1-based position over all files in name order.

    Positions do not depend on how the files are split over tasks. ``raw`` must be the scan itself.
    """
    rows = raw.select(
        *columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    # Ids are taken straight off the file scan, so both uses below (and any
    # recomputation after a lost executor) see the same split layout and the
    # same numbering, without copying the rows.
    splits = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per file split, so the rows themselves stay where they were read.
    return (
        rows.join(F.broadcast(offsets), ["_file", "_block"])
        .withColumn("pos", (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long"))
        .drop("_file", "_block", "_id", "_first", "_before")
    )


def write_log_lines(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Write the ``line`` column as text, one line each, in ``seq`` order when present.

    With ``replace`` the target folder is replaced (Spark's overwrite save
    mode); otherwise an existing target is an error.
    """
    ordered = lines.orderBy("seq") if "seq" in lines.columns else lines
    ordered.select("line").write.mode("overwrite" if replace else "errorifexists").option(
        "lineSep", "\n"
    ).text(path)
