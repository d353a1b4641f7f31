"""App-log queries over a folder of tables (``<tables_dir>/app_log.parquet``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing
is collected. They share one parsing plan (``parse_log``) and differ only
in the filters and aggregations on top of it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import applog as ops
from tessera.sources.logtext import read_log_lines, write_log_lines
from tessera.session import ensure_checkpoint_dir, work_dir
from tessera.sources.tables import app_log, read_table, spread


def parsed_log(spark: SparkSession, tables_dir: str, count_objects: bool = False) -> DataFrame:
    return ops.parse_log(app_log(spark, tables_dir), count_objects=count_objects)


def timed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, line, logged_at."""
    return spread(read_table(spark, tables_dir, "app_log", "seq", "line", "logged_at"))


def log_extract_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.extracted_envelopes(parsed_log(spark, tables_dir))


def log_decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decoded_envelopes(parsed_log(spark, tables_dir))


def log_decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decoded_events(parsed_log(spark, tables_dir, count_objects=True))


def log_first_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.first_addresses(parsed_log(spark, tables_dir))


def log_has_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lines_with_address(parsed_log(spark, tables_dir))


def log_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.locations(parsed_log(spark, tables_dir))


def log_has_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lines_with_location(parsed_log(spark, tables_dir))


def log_complete_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.complete_locations(parsed_log(spark, tables_dir))


def log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rejects(parsed_log(spark, tables_dir))


def log_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reject_summary(parsed_log(spark, tables_dir))


def device_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.first_seen(parsed_log(spark, tables_dir))


def city_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.city_counts(device_first_seen(spark, tables_dir))


def city_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.leaderboard(city_device_counts(spark, tables_dir))


def city_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.city_running(device_first_seen(spark, tables_dir))


def run_address_extract(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    """Cut the lines whose events carry an address out of log text files.

    Writes ``lines`` as text into the run's new folder (see ``new_output``) and returns pos, line: the kept
    lines with their position over all files in name order. Undecodable lines are dropped, never an error.
    """
    log = read_log_lines(spark, log_path).withColumnRenamed("pos", "seq")
    # Parse once: stage the kept rows, then write the text output from them.
    kept = _stage(ops.parse_log(log).where(F.col("n_address") > 0).select("seq", "line"), "lines-with-address")
    write_log_lines(kept, f"{new_output(out_dir)}/lines", replace=False)
    return kept.withColumnRenamed("seq", "pos")


def run_location_dump(spark: SparkSession, log: DataFrame, out_dir: str) -> DataFrame:
    """Write lines holding a matching location as text, and the lines rejected before that test.

    Writes ``located`` (text) and ``rejected`` (seq, line, reason) into the run's new folder and
    returns the located seq, line.
    """
    judged, out = _judged(log), new_output(out_dir)
    located = _stage(ops.lines_with_location(judged), "lines-with-location")
    write_log_lines(located, f"{out}/located", replace=False)
    ops.rejects_before_location(judged).write.parquet(f"{out}/rejected")
    return located


def run_city_leaderboard(spark: SparkSession, log: DataFrame, out_dir: str) -> DataFrame:
    """Locate lines, keep each device's first complete location, forward those lines, rank cities.

    Writes ``forwarded`` (device_id, seq, line, province, city, running: the city's device total
    just after the line; in seq order), ``quarantine`` (seq, line, reason) and ``leaderboard`` into
    the run's new folder, and returns the leaderboard.
    """
    judged, out = _judged(log), new_output(out_dir)
    first = ops.first_seen(judged, with_line=True)
    running = ops.city_running(first).select("device_id", "running")
    first.join(running, "device_id").orderBy("seq").write.parquet(f"{out}/forwarded")
    ops.rejects(judged).write.parquet(f"{out}/quarantine")
    forwarded = spark.read.parquet(f"{out}/forwarded")
    ops.leaderboard(ops.city_counts(forwarded)).write.parquet(f"{out}/leaderboard")
    return spark.read.parquet(f"{out}/leaderboard")


def run_event_table(spark: SparkSession, log: DataFrame, out_dir: str) -> DataFrame:
    """Turn a log (seq, line, logged_at) into a typed table of events, one row each.

    Writes ``events``, stored by day, and ``quarantine`` (seq, line, reason: lines without decoded
    events) into the run's new folder, and returns the events.
    """
    out = new_output(out_dir)
    typed = _stage(ops.typed_events(log), "typed-events")
    # Ranges of seq within days: few files a day, and a busy day is written by several tasks.
    ops.event_rows(typed).repartitionByRange("day", "seq").write.partitionBy("day").parquet(f"{out}/events")
    typed.where(F.col("reason").isNotNull()).select("seq", "line", "reason").write.parquet(f"{out}/quarantine")
    events = ops.event_rows(typed)
    return spark.read.schema(events.schema).parquet(f"{out}/events").select(*events.columns)


def new_output(out_dir: str) -> str:
    """A new folder below ``out_dir``, named by the time: the last one in name order is current.

    Earlier outputs stay until their owner removes them.
    """
    return f"{out_dir}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"


def _judged(log: DataFrame) -> DataFrame:
    """Parse once and keep the judged lines as a table, so every output reads the same rows."""
    cols = ["seq", "line", "device_id", "location_address", "province", "city", "reason"]
    return _stage(ops.parse_log(log).select(*cols), "judged-lines")


def _stage(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def log_location_dump_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_location_dump(spark, app_log(spark, tables_dir), work_dir(spark, "location-dump"))


def log_city_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return run_city_leaderboard(spark, app_log(spark, tables_dir), work_dir(spark, "city-leaderboard"))


def approx_distinct_devices_located(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_devices_per_city(parsed_log(spark, tables_dir))


def city_first_seen_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices first seen per city and hour of the first accepted line's logged time."""
    return ops.first_seen_per_hour(ops.parse_log(timed_log(spark, tables_dir)))


def log_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines logged earlier than some line before them in the log, with the lag in seconds."""
    return ops.late_lines(read_table(spark, tables_dir, "app_log", "seq", "logged_at"))


def city_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often devices moved from one city to another between successive located lines."""
    return ops.city_moves(_stage(ops.device_positions(ops.parse_log(timed_log(spark, tables_dir))), "device-positions"))


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day on which devices were first active: how many were active again each number of days later."""
    return ops.retention(ops.device_times(timed_log(spark, tables_dir)))


def log_event_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed event table of the whole log."""
    return run_event_table(spark, timed_log(spark, tables_dir), work_dir(spark, "event-table"))
