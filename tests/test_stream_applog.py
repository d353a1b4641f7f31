"""Streaming log jobs, the raw text scan and sink, and the stored first-seen table.

All log lines here are made up for the tests.
"""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import applog as ops
from tessera.operators.firstseen_store import FirstSeenStore
from tessera.sources.logtext import read_log_lines, write_log_lines
from tessera.streaming import applog as sa
from tessera.streaming import device_state


def _line(device, province, city, seq):
    events = json.dumps([{"key": "location", "segmentation": {"address": f"province:{province}\ncity:{city}\n"}}])
    return (seq, f"2026-03-01 00:00:{seq % 60:02d}.000 INFO [api-1] " + json.dumps({"device_id": device, "events": events}))


# Made-up log: devices move between cities, one device is hot, copies and junk are mixed in.
LOG = (
    [_line("hot", "P", "Ash", 1), _line("d1", "P", "Birch", 2), (3, "heartbeat"), _line("d2", "Q", "Ash", 4)]
    + [_line("hot", "P", f"City{i}", 5 + i) for i in range(20)]
    + [_line("d3", "", "Ash", 30), _line("d3", "Q", "Cedar", 31), _line("d4", "P", "Ash", 32), _line("d4", "P", "Ash", 32)]
    + [_line(f"x{i}", "R", "Birch" if i % 2 else "Dune", 40 + i) for i in range(10)]
)


@pytest.fixture(scope="module")
def log_df(spark):
    # Ten minutes per line, so the lines span several hours.
    return spark.createDataFrame(LOG, "seq bigint, line string").withColumn(
        "logged_at", F.timestamp_seconds(F.lit(1772323200) + F.col("seq") * 600)
    )


def _deliver(df, folder, pieces):
    bounds = [0, 4, 25, 33, 100][: pieces + 1] if pieces < 4 else [0, 4, 25, 33, 100]
    for lo, hi in zip(bounds, bounds[1:]):
        df.where((F.col("seq") >= lo) & (F.col("seq") < hi)).select("seq", "logged_at", "line").coalesce(1) \
            .write.mode("append").parquet(folder)


def test_stream_matches_batch_across_restart(spark, log_df, scratch):
    source = f"{scratch}/source"
    job = sa.FirstSeenStreamJob(f"{scratch}/out", f"{scratch}/ckpt")
    first, rest = log_df.where("seq < 25"), log_df.where("seq >= 25")
    _deliver(first, source, 2)
    job.run(spark, source)
    rest.select("seq", "logged_at", "line").coalesce(1).write.mode("append").parquet(source)
    job.run(spark, source)
    forwarded = job.read_forwarded(spark)
    assert forwarded.count() == forwarded.select("device_id").distinct().count()
    parsed = ops.parse_log(log_df.select("seq", "line"))
    want = ops.first_seen(parsed, with_line=True)
    got = forwarded.select("device_id", "seq", "province", "city", "line")
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0
    running = {r.device_id: r.running for r in forwarded.collect()}
    batch_running = {r.device_id: r.running for r in ops.city_running(ops.first_seen(parsed)).collect()}
    assert running == batch_running
    hourly = {(r.city, r.hour, r.devices) for r in job.read_hourly(spark).collect()}
    want_hourly = {(r.city, r.hour, r.devices) for r in ops.first_seen_per_hour(ops.parse_log(log_df)).collect()}
    assert hourly == want_hourly
    board = {(r.position, r.city, r.devices) for r in job.read_leaderboard(spark).collect()}
    want_board = {(r.position, r.city, r.devices) for r in ops.leaderboard(ops.city_counts(ops.first_seen(parsed))).collect()}
    assert board == want_board


def test_routing_sink_holds_rejects_and_located(spark, log_df, scratch):
    source = f"{scratch}/source"
    _deliver(log_df, source, 4)
    sa.run_routing(spark, source, f"{scratch}/routed", f"{scratch}/ckpt")
    parsed = ops.parse_log(log_df.select("seq", "line"))
    got = sa.read_routed(spark, f"{scratch}/routed", "quarantine").distinct()
    want = ops.rejects(parsed)
    assert sorted(got.collect()) == sorted(want.collect())
    located = sa.read_routed(spark, f"{scratch}/routed", "located").distinct()
    assert sorted(located.collect()) == sorted(ops.lines_with_location(parsed).collect())


def test_text_scan_positions_follow_file_order(spark, log_df, scratch):
    folder = f"{scratch}/text"
    log_df.select("seq", "line").repartitionByRange(3, "seq").sortWithinPartitions("seq") \
        .select("line").write.option("lineSep", "\n").text(folder)
    got = [(r.pos, r.line) for r in read_log_lines(spark, folder).orderBy("pos").collect()]
    want = [r.line for r in log_df.orderBy("seq").collect()]
    assert [p for p, _ in got] == list(range(1, len(want) + 1))
    assert [line for _, line in got] == want


def test_text_sink_replaces_earlier_output(spark, log_df, scratch):
    target = f"{scratch}/sink"
    spark.createDataFrame([("left over",)], "line string").write.text(target)
    kept = ops.lines_with_address(ops.parse_log(log_df.select("seq", "line")))
    write_log_lines(kept, target, replace=True)
    back = sorted(r.value for r in spark.read.text(target).collect())
    assert back == sorted(r.line for r in kept.collect())
    with pytest.raises(Exception):
        write_log_lines(kept, target)


def test_store_merge_inserts_only_new_devices(spark, log_df, scratch):
    store = FirstSeenStore(f"{scratch}/store")
    old, new = log_df.where("seq < 30"), log_df.where("seq >= 30")
    store.create(ops.parse_log(old.select("seq", "line")))
    inserted = store.merge(ops.parse_log(new.select("seq", "line")))
    assert inserted > 0
    assert store.merge(ops.parse_log(new.select("seq", "line"))) == 0
    want = ops.first_seen(ops.parse_log(log_df.select("seq", "line")))
    got = store.read(spark)
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0


def test_located_lines_arrive_as_text_and_table(spark, log_df, scratch):
    source = f"{scratch}/source"
    _deliver(log_df, source, 4)
    for _ in range(2):  # a resumed stream writes nothing again
        sa.run_located(spark, source, f"{scratch}/located", f"{scratch}/ckpt")
    judged = ops.parse_log(log_df.select("seq", "line")).where("location_address IS NOT NULL")
    table = spark.read.parquet(f"{scratch}/located/table")
    assert sorted(table.select("seq", "line").collect()) == sorted(judged.select("seq", "line").collect())
    assert sorted(r.value for r in spark.read.text(f"{scratch}/located/text").collect()) == sorted(r.line for r in table.collect())


def test_each_partition_keeps_one_line_per_device(monkeypatch):
    monkeypatch.setattr(device_state, "ROWS_OUT", 3)
    # Made-up lines: each device's smallest seq comes in another batch.
    seqs = [("a", 9), ("b", 5), ("a", 4), ("c", 8), ("b", 7), ("a", 6), ("c", 2), ("d", 3), ("b", 1), ("d", 10)]
    rows = pd.DataFrame([(d, s, f"line {s}", "P", "Ash", None) for d, s in seqs], columns=device_state.FORWARDED_FIELDS)
    found = list(device_state.first_line_per_partition(rows.iloc[at : at + 2] for at in range(0, len(rows), 2)))
    assert sorted((r.device_id, r.seq, r.line) for part in found for r in part.itertuples()) == [
        ("a", 4, "line 4"), ("b", 1, "line 1"), ("c", 2, "line 2"), ("d", 3, "line 3")]
    assert max(map(len, found)) <= 3


def test_seen_devices_are_looked_up_without_python(spark, log_df, scratch, capsys):
    _deliver(log_df, f"{scratch}/source", 1)
    sa.first_seen_stream(sa.read_log_stream(spark, f"{scratch}/source")).explain(True)
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan
    assert "PandasWithState" not in plan  # one Python call per device
