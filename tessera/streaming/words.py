"""Streaming word counts over a text feed read from files.

Batches are epoch-aligned tumbling intervals of the event time ``ts`` (6 s by default) and windows
slide over them (12 s every 6 s). Every micro-batch counts its own words per interval and adds
them to a sink of partial counts. No state is kept between micro-batches and nothing written is
read again, so a row counts however late it comes. A stopped stream resumes from its checkpoint.

All reports come from the counts per interval, for all time or for a given range:

* sliding counts per word;
* record counts: the number of per-interval count rows inside each sliding
  window (a word present in two intervals counts twice);
* activity: 1 for windows holding data and 0 for empty windows in the span;
* summaries: distinct words per sliding window and the smallest word with its count.

``publish`` writes all of them as plain tables in which every result stands once. A job that runs
on can also report the windows that each micro-batch changed, through a callback.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tessera.operators import words as wops
from tessera.streaming.sinks import PartialCounts, has_parquet

WORD_FEED_SCHEMA = StructType(
    [
        StructField("offset", LongType()),
        StructField("ts", TimestampType()),
        StructField("line", StringType()),
    ]
)


def read_line_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1, fmt: str = "parquet",
    spread_to: int | None = None,
) -> DataFrame:
    """Stream the text feed (offset, ts, line) from files landing in ``source_dir``.

    ``spread_to`` round-robins each micro-batch over that many partitions
    before tokenizing, for feeds of few large files.
    """
    reader = spark.readStream.schema(WORD_FEED_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(source_dir)
    return lines.repartition(spread_to) if spread_to else lines


def read_text_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream lines of plain text files (ts, line); ``ts`` is the time their micro-batch began."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir).select(F.current_timestamp().alias("ts"), F.col("value").alias("line"))


class WordStreamJob:
    """Word counts per batch interval, and the window reports on them.

    ``out_dir`` holds the counts and ``checkpoint_dir`` the progress of the stream. Running the job
    again with the same folders resumes where it stopped. Reports take a range of window ends in
    epoch seconds (both included); without one they cover everything.
    """

    def __init__(
        self,
        out_dir: str,
        checkpoint_dir: str,
        batch: str = wops.BATCH,
        length: str = wops.WINDOW,
        slide: str = wops.SLIDE,
        bucket_seconds: int = 3600,
        preview_rows: int = 0,
        on_windows: Callable[[DataFrame, int], None] | None = None,
    ):
        """``preview_rows`` > 0 prints that many counts of each micro-batch.

        ``on_windows`` is called after each micro-batch with the summaries, as they then are, of all
        windows between the first and the last that it changed, and with the micro-batch's number. After
        a failure it may be called again with the same number.
        """
        wops.check_windows(batch, length, slide)
        self.batch, self.windows = batch, (length, slide, batch)
        self.checkpoint_dir, self.preview_rows, self.on_windows = checkpoint_dir, preview_rows, on_windows
        self.counts = PartialCounts(f"{out_dir}/batch_counts", bucket_seconds)

    def on_batch(self, lines: DataFrame, batch_id: int) -> None:
        counts = wops.windowed_counts(wops.words(lines), self.batch)
        self.counts.write(counts, batch_id)
        if self.preview_rows:
            counts.orderBy("window_end", "word").show(self.preview_rows, truncate=False)
        if self.on_windows:
            end = F.unix_seconds(F.window("ts", self.batch)["end"])
            first, last = lines.agg(F.min(end), F.max(end)).first()
            if first is not None:
                last += wops.seconds(self.windows[0]) - wops.seconds(self.batch)
                self.on_windows(self.summaries(lines.sparkSession, first, last), batch_id)

    def start(self, lines: DataFrame, **trigger) -> StreamingQuery:
        """Start counting a stream with ts and line, and return the running query.

        ``trigger`` is passed to Spark, such as ``processingTime="6 seconds"`` for a stream that
        runs until stopped; by default all input there is gets counted.
        """
        return (
            lines.writeStream.option("checkpointLocation", f"{self.checkpoint_dir}/batch_counts")
            .foreachBatch(self.on_batch).trigger(**(trigger or {"availableNow": True})).start()
        )

    def run(self, lines: DataFrame) -> None:
        """Count all input there is, then stop."""
        self.start(lines).awaitTermination()

    def follow(self, lines: DataFrame, should_stop: Callable[[], bool], interval: str = wops.BATCH, poll_seconds: float = 1) -> None:
        """Count new input every ``interval`` until ``should_stop()`` is true, then what has arrived by then."""
        query = self.start(lines, processingTime=interval)
        try:
            while not should_stop():
                query.awaitTermination(poll_seconds)  # raises what made the stream fail
            query.processAllAvailable()
        finally:
            query.stop()

    def publish(self, spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> None:
        """Write the final results to a new folder: one table per report, each result once.

        The tables are batch_counts, window_counts, record_counts, activity and summaries. Partial
        counts are read and summed once; the other reports are computed from the written sums.
        """
        since = None if first is None else first - wops.seconds(self.windows[0])
        self.counts.read(spark, since, last).write.parquet(f"{path}/batch_counts")
        counts = spark.read.parquet(f"{path}/batch_counts")
        self._between(wops.sliding_counts(counts, *self.windows), first, last).write.parquet(f"{path}/window_counts")
        windows = spark.read.parquet(f"{path}/window_counts")
        wops.window_summary(windows).write.parquet(f"{path}/summaries")
        for name, report in (("record_counts", wops.record_counts), ("activity", wops.window_activity)):
            self._between(report(counts, *self.windows), first, last).write.parquet(f"{path}/{name}")

    def _inside(self, spark: SparkSession, first: int | None, last: int | None) -> DataFrame:
        """Counts of the intervals that windows with these ends can hold."""
        return self.counts.read(spark, None if first is None else first - wops.seconds(self.windows[0]), last)

    @staticmethod
    def _between(report: DataFrame, first: int | None, last: int | None) -> DataFrame:
        end = F.unix_seconds("window_end")
        report = report if first is None else report.where(end >= first)
        return report if last is None else report.where(end <= last)

    def batch_counts(self, spark: SparkSession, first: int | None = None, last: int | None = None) -> DataFrame:
        return self.counts.read(spark, first, last)

    def window_counts(self, spark: SparkSession, first: int | None = None, last: int | None = None) -> DataFrame:
        return self._between(wops.sliding_counts(self._inside(spark, first, last), *self.windows), first, last)

    def record_counts(self, spark: SparkSession, first: int | None = None, last: int | None = None) -> DataFrame:
        return self._between(wops.record_counts(self._inside(spark, first, last), *self.windows), first, last)

    def activity(self, spark: SparkSession, first: int | None = None, last: int | None = None) -> DataFrame:
        return self._between(wops.window_activity(self._inside(spark, first, last), *self.windows), first, last)

    def summaries(self, spark: SparkSession, first: int | None = None, last: int | None = None) -> DataFrame:
        return wops.window_summary(self.window_counts(spark, first, last))


def late_cutoff_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "1 minute",
    batch: str = wops.BATCH,
    max_files_per_trigger: int | None = 1,
    spread_to: int | None = None,
) -> DataFrame:
    """Per-batch counts that drop rows later than ``lateness`` and emit only final windows.

    Append mode emits a window once the watermark passes its end; windows
    still open when the input ends stay in state. A row later than the
    watermark can make Spark emit its (already final) window again, so the
    sink keeps the first emission of every window and drops later ones.
    Each micro-batch writes its own ``batch_id`` partition, so a retried
    batch replaces only its own rows.
    """
    lines = read_line_stream(spark, source_dir, max_files_per_trigger, spread_to=spread_to)
    counts = wops.windowed_counts(wops.words(lines.withWatermark("ts", lateness)), batch)

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        try:
            end = F.unix_seconds("window_end")
            span = rows.agg(F.min(end).alias("first"), F.max(end).alias("last")).first()
            if span["first"] is None:
                return
            tagged = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            if has_parquet(spark, out_dir):
                final = (
                    spark.read.parquet(out_dir)
                    .where(F.col("batch_id") < batch_id)
                    .where(F.col("window_end").between(F.timestamp_seconds(F.lit(span["first"])), F.timestamp_seconds(F.lit(span["last"]))))
                    .select("window_end")
                    .join(rows.select("window_end").distinct(), "window_end", "left_semi")
                    .distinct()
                )
                tagged = tagged.join(final, "window_end", "left_anti")
            tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "batch_id"
            ).parquet(out_dir)
        finally:
            rows.unpersist()

    (
        counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
        .foreachBatch(on_batch).trigger(availableNow=True).start().awaitTermination()
    )
    if not has_parquet(spark, out_dir):
        return spark.createDataFrame([], "window_end timestamp, word string, n bigint")
    return spark.read.parquet(out_dir).select("window_end", "word", "n")


def copy_lines(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the feed unchanged into a Parquet file sink and read it back."""
    query = (
        read_line_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_dir)
