"""Streaming app-log jobs: quarantine, located lines, first-seen devices and the live leaderboard.

The log arrives as files of (seq, logged_at, line) in ascending seq. Two
streaming queries read it:

* ``run_routing`` judges each line alone (the same per-row parsing as the
  batch jobs) and writes quarantined lines with their reason and lines
  holding a location into one Parquet file sink partitioned by ``kind``.
  It keeps no state, and the file sink with its checkpoint is exactly-once.
* ``FirstSeenStreamJob`` forwards each device's first accepted line once.
  ``dropDuplicates`` keeps every device in its state (seen for ever; the
  smallest seq of a batch wins) and restores it from the checkpoint, so a
  restarted query neither forgets nor repeats a device.
  Each micro-batch then numbers its new devices per city after the stored
  city totals, upserts them into a keyed sink and writes a snapshot of the
  whole leaderboard.

Before the shuffle by device, each Arrow batch keeps only every device's
smallest-seq line (a map-side combine in ``mapInPandas``), so a device holding
a large share of the lines sends one row per batch. After it, each partition
keeps one line per device, and only those lines meet the state.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tessera.operators import applog as ops
from tessera.operators.ranking import position_by_count
from tessera.streaming import device_state

# Ship the code for Python workers with the job instead of requiring the package on workers.
cloudpickle.register_pickle_by_value(device_state)

APP_LOG_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("logged_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

FORWARDED_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("seq", LongType()),
        StructField("line", StringType()),
        StructField("province", StringType()),
        StructField("city", StringType()),
        StructField("logged_at", TimestampType()),
    ]
)
RUNNING_SCHEMA = StructType(FORWARDED_SCHEMA.fields + [StructField("running", LongType())])


def read_log_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1,
    spread_to: int | None = None,
) -> DataFrame:
    """Stream (seq, line) from log files landing in ``source_dir``.

    ``spread_to`` round-robins each micro-batch over that many partitions
    before parsing, for feeds of few large files; micro-batches of many
    files are parsed one task per file split without it.
    """
    reader = spark.readStream.schema(APP_LOG_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(source_dir).select("seq", "line", "logged_at")
    return lines.repartition(spread_to) if spread_to else lines


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- routing: quarantine and located lines ------------------------------------------------


def routed(lines: DataFrame) -> DataFrame:
    """kind ('quarantine' or 'located'), seq, line, reason: each line to every output it belongs to."""
    judged = ops.parse_log(lines.select("seq", "line"))
    kinds = F.filter(
        F.array(
            F.when(F.col("reason").isNotNull(), F.lit("quarantine")),
            F.when(F.col("location_address").isNotNull(), F.lit("located")),
        ),
        lambda k: k.isNotNull(),
    )
    return judged.select(F.explode(kinds).alias("kind"), "seq", "line", "reason").withColumn(
        "reason", F.when(F.col("kind") == "quarantine", F.col("reason"))
    )


def run_routing(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int | None = 1, spread_to: int | None = None) -> None:
    query = (
        routed(read_log_stream(spark, source_dir, max_files_per_trigger, spread_to))
        .writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _await(query)


def read_routed(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    rows = spark.read.parquet(out_dir).where(F.col("kind") == kind)
    if kind == "quarantine":
        return rows.select("seq", "line", "reason")
    return rows.select("seq", "line")


def run_located(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int | None = 1, spread_to: int | None = None) -> None:
    """Write lines holding a location as they arrive: ``text`` has the line alone, ``table`` seq and line.

    Each micro-batch is parsed once and writes partitions of its own in both, so a retried one leaves
    nothing twice.
    """

    def on_batch(lines: DataFrame, batch_id: int) -> None:
        judged = ops.parse_log(lines.select("seq", "line")).where(F.col("location_address").isNotNull())
        located = judged.select("seq", "line", F.lit(batch_id).cast("long").alias("batch_id")).persist()
        for rows, kind in ((located, "table"), (located.select("line", "batch_id"), "text")):
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
            writer.partitionBy("batch_id").format("parquet" if kind == "table" else "text").save(f"{out_dir}/{kind}")
        located.unpersist()

    _await(
        read_log_stream(spark, source_dir, max_files_per_trigger, spread_to)
        .writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(on_batch).trigger(availableNow=True).start()
    )


# -- first-seen devices and city running totals ---------------------------------------------


def first_seen_stream(lines: DataFrame) -> DataFrame:
    """Streaming forwarded rows: device_id, seq, line, province, city (each device once)."""
    accepted = ops.accepted(ops.parse_log(lines)).select(*FORWARDED_SCHEMA.fieldNames())
    # Map-side combine: a device's lines shrink to one row per Arrow batch before the shuffle.
    combined = accepted.mapInPandas(device_state.first_line_per_batch, FORWARDED_SCHEMA)
    # Any row of a device would pass the state, so only its first line of the micro-batch may reach it.
    first = combined.repartition("device_id").mapInPandas(device_state.first_line_per_partition, FORWARDED_SCHEMA)
    return first.dropDuplicates(["device_id"])


class FirstSeenStreamJob:
    """Forward each device's first accepted line once and keep the city leaderboard current.

    Sinks under ``out_dir``, both partitioned by micro-batch id:

    * ``forwarded``: the batch's newly seen devices, each with its city's
      running device total just after its line;
    * ``leaderboard``: the whole ranking after the batch;
    * ``hourly``: the batch's new devices per city and hour of their first
      line's ``logged_at`` (epoch-aligned hours); ``read_hourly`` sums them.

    A batch numbers its new devices per city after the totals in the
    previous batch's leaderboard, so the work per batch is its own new
    devices plus one row per city, never the whole history. Writes replace
    only the batch's own partition, so a retried batch leaves the same rows
    as a first attempt and the sinks stay exactly-once.
    """

    def __init__(self, out_dir: str, checkpoint_dir: str):
        self.out_dir = out_dir
        self.checkpoint_dir = checkpoint_dir
        self.forwarded_path = f"{out_dir}/forwarded"
        self.board_path = f"{out_dir}/leaderboard"
        self.hourly_path = f"{out_dir}/hourly"
        self._board_ids: list[int] | None = None

    def _recent_boards(self, spark: SparkSession) -> list[int]:
        """Ids of the two latest leaderboard snapshots (a retry only ever re-runs the latest batch)."""
        if self._board_ids is None:
            try:
                rows = (
                    spark.read.parquet(self.board_path)
                    .select("batch_id")
                    .distinct()
                    .orderBy(F.col("batch_id").desc())
                    .limit(2)
                    .collect()
                )
                self._board_ids = sorted(int(r.batch_id) for r in rows)
            except AnalysisException:
                self._board_ids = []
        return self._board_ids

    @staticmethod
    def _write_partition(df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id"
        ).parquet(path)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            spark = batch.sparkSession
            recent = self._recent_boards(spark)
            prior_id = max((i for i in recent if i < batch_id), default=None)
            prior = None
            if prior_id is not None:
                prior = (
                    spark.read.parquet(self.board_path)
                    .where(F.col("batch_id") == prior_id)
                    .select("city", F.col("devices").alias("before"))
                )
            # A batch holds each new device once, so numbering per city is bounded by the batch.
            ranked = batch.withColumn(
                "_in_batch", F.row_number().over(Window.partitionBy("city").orderBy("seq")).cast("long")
            )
            ranked = ranked.join(prior, "city", "left") if prior is not None else ranked.withColumn(
                "before", F.lit(None).cast("long")
            )
            this_batch = F.lit(batch_id).cast("long").alias("batch_id")
            running = (F.coalesce(F.col("before"), F.lit(0)) + F.col("_in_batch")).alias("running")
            self._write_partition(ranked.select(*FORWARDED_SCHEMA.fieldNames(), running, this_batch), self.forwarded_path)
            # Both reports read the rows as written, so neither goes back to the stream's state.
            rows = spark.read.schema(RUNNING_SCHEMA).parquet(f"{self.forwarded_path}/batch_id={batch_id}")
            hour = F.timestamp_seconds(F.floor(F.unix_seconds("logged_at") / 3600) * 3600)
            self._write_partition(
                rows.groupBy("city", hour.alias("hour"), this_batch).agg(F.count(F.lit(1)).alias("devices")),
                self.hourly_path,
            )
            new = rows.groupBy("city").agg(F.max("running").alias("devices"))
            totals = new
            if prior is not None:
                kept = prior.select("city", F.col("before").alias("devices")).join(new, "city", "left_anti")
                totals = kept.unionByName(new)
            board = position_by_count(totals, "devices", "city").select("position", "city", "devices", this_batch)
            self._write_partition(board, self.board_path)
            self._board_ids = sorted(set(recent) | {batch_id})[-2:]
        finally:
            batch.unpersist()

    def run(self, spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1,
            spread_to: int | None = None) -> None:
        query = (
            first_seen_stream(read_log_stream(spark, source_dir, max_files_per_trigger, spread_to))
            .writeStream.outputMode("append")
            .option("checkpointLocation", f"{self.checkpoint_dir}/first_seen")
            .foreachBatch(self._on_batch)
            .trigger(availableNow=True)
            .start()
        )
        _await(query)

    def read_forwarded(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.forwarded_path).select(*RUNNING_SCHEMA.fieldNames())

    def read_hourly(self, spark: SparkSession) -> DataFrame:
        """city, hour, devices: devices first seen per city and hour, over all batches so far."""
        return (
            spark.read.parquet(self.hourly_path)
            .groupBy("city", "hour")
            .agg(F.sum("devices").cast("long").alias("devices"))
        )

    def read_leaderboard(self, spark: SparkSession) -> DataFrame:
        """The snapshot written by the latest micro-batch."""
        recent = self._recent_boards(spark)
        boards = spark.read.parquet(self.board_path)
        if recent:
            # Partition pruning reads only the latest snapshot.
            return boards.where(F.col("batch_id") == recent[-1]).select("position", "city", "devices")
        latest = boards.agg(F.max("batch_id").alias("batch_id"))
        return boards.join(latest, "batch_id", "left_semi").select("position", "city", "devices")
