"""App-log parsing and first-seen ranking.

Edge cases use small made-up log lines; the table checks compare every log
query with its DuckDB statement over the shipped tables.
"""

from __future__ import annotations

import datetime
import json
from pathlib import Path

import pytest

from tessera.operators import applog as ops
from tessera.plans import applog as plans
from tessera.plans import applog_sql as sql
from tessera.sources.logtext import write_log_lines
from tests.compare import assert_same


def _events(*items):
    return json.dumps(list(items))


def _addr(a):
    return {"key": "location", "segmentation": {"address": a}}


def _loc(p, c):
    return _addr(f"province:{p}\ncity:{c}\n")


def _line(envelope: dict | str, prefix: str = "2026-03-01 00:00:00.000 INFO [api-1] ") -> str:
    text = envelope if isinstance(envelope, str) else json.dumps(envelope, ensure_ascii=False)
    return prefix + text


# Made-up log lines covering each rule; seq gives file order.
EDGE_LINES = [
    (1, _line({"device_id": "d1", "events": _events(_loc("North", "Alder"))})),
    (2, _line({"device_id": "d1", "events": _events(_loc("North", "Birch"))})),
    (3, _line({"device_id": "d2", "events": _events({"key": "open"}, _addr("unknown"), _loc("South", "Alder"))})),
    (4, _line({"device_id": "d3", "events": _events(_loc("", "Birch"), _loc("North", "Cedar"))})),
    (5, _line({"device_id": "d3", "events": _events(_loc("North", "Birch"))})),
    (6, _line({"device_id": "d4", "events": _events(_addr("province : 江苏　\ncity : 南京\n"))})),
    (7, _line({"device_id": "d5", "events": _events(_addr("province:North\ncity:Alder"))})),
    (8, _line({"device_id": "d6", "events": _events(_addr("province:P\ncity:X\ncity:Y\n"))})),
    (9, _line({"device_id": "d7", "events": _events()})),
    (10, _line({"device_id": "d8"})),
    (11, "heartbeat"),
    (12, _line('{"device_id":,"events":"[]"}')),
    (13, _line({"device_id": "d9", "events": _events(_addr(None))})),
    (14, _line('{"device_id":"d10","events":' + json.dumps(_events(_loc("North", "Alder"))) + ',"n":1}')),
    (15, _line({"device_id": "d11", "events": _events(_loc("North", "Alder"))}) + ' {"a":"b"}'),
    (16, _line({"events": _events(_loc("North", "Alder"))})),
    (17, _line({"device_id": "d12", "events": "oops"})),
    (18, _line({"device_id": "d13", "events": _events(1, _loc("North", "Alder"))})),
    (19, _line({"events": [_loc("North", "Alder")], "device_id": "d14"})),
    (20, _line("{'device_id':'d15','events':'[]'}")),
    (26, _line('{"events":\'[]\',"device_id":"d19"}')),
    (21, _line({"device_id": 7, "events": _events(_loc("North", "Oak"))})),
    (22, _line({"device_id": "d16", "events": " " + _events(_loc("North", "Elm")) + " "})),
    (23, _line({"device_id": "d17", "events": _events(_loc("North", "Elm")) + " x"})),
    (24, _line({"device_id": "d18", "events": _events(_loc("Nord", "Fir"))}).replace("[api-1]", "[api-1] ")),
    (24, _line({"device_id": "d18", "events": _events(_loc("Nord", "Fir"))}).replace("[api-1]", "[api-1] ")),
    (25, _line({"device_id": "d1", "events": _events(_addr("Province:North\ncity:Ash\n"))})),
]

EXPECTED_REASON = {
    1: None, 2: None, 3: None, 4: "incomplete_location", 5: None, 6: None,
    7: "bad_address", 8: None, 9: "no_address", 10: "no_events", 11: "no_envelope",
    12: "bad_envelope", 13: "bad_address", 14: "bad_envelope", 15: "bad_envelope",
    16: "no_device", 17: "bad_events", 18: None, 19: None, 20: "no_envelope",
    21: "no_device", 22: None, 23: "bad_events", 24: None, 25: "bad_address",
    26: "bad_envelope",
}


@pytest.fixture(scope="module")
def edge_parsed(spark):
    df = spark.createDataFrame(EDGE_LINES, "seq bigint, line string")
    return ops.parse_log(df, count_objects=True)


def test_reasons(edge_parsed):
    got = {r.seq: r.reason for r in ops.distinct_seq(edge_parsed).collect()}
    assert got == EXPECTED_REASON


def test_locations_keep_exact_text(edge_parsed):
    loc = {r.seq: (r.province, r.city) for r in ops.locations(edge_parsed).collect()}
    assert loc[6] == ("江苏", " 南京")
    assert loc[8] == ("P\ncity:X", "Y")
    assert loc[4] == ("", "Birch")
    assert 7 not in loc and 13 not in loc


def test_envelope_and_events(edge_parsed):
    env = {r.seq: r for r in ops.decoded_envelopes(edge_parsed).collect()}
    assert env[19].events_kind == "array" and env[19].device_id == "d14"
    assert env[10].events_kind == "absent"
    assert env[21].device_id is None
    assert 12 not in env and 14 not in env and 15 not in env and 20 not in env and 26 not in env
    ev = {r.seq: (r.n_events, r.n_objects) for r in ops.decoded_events(edge_parsed).collect()}
    assert ev[9] == (0, 0)
    assert ev[18] == (2, 1)
    assert 17 not in ev and 23 not in ev
    first = {r.seq: r.address for r in ops.first_addresses(edge_parsed).collect()}
    assert first[13] is None
    assert first[3] == "unknown"


def test_first_seen_and_leaderboard(edge_parsed):
    first = {r.device_id: (r.seq, r.city) for r in ops.first_seen(edge_parsed).collect()}
    assert first["d1"] == (1, "Alder")
    assert first["d3"] == (5, "Birch")
    assert "d5" not in first
    board = [(r.position, r.city, r.devices) for r in ops.leaderboard(
        ops.city_counts(ops.first_seen(edge_parsed))).orderBy("position").collect()]
    assert board[0] == (1, "Alder", 4)
    assert [p for p, _, _ in board] == list(range(1, len(board) + 1))
    running = {r.device_id: r.running for r in ops.city_running(
        ops.first_seen(edge_parsed), bucket_width=4).collect()}
    assert running["d1"] == 1 and running["d2"] == 2
    assert running["d13"] == 3 and running["d14"] == 4


def test_reject_summary_counts_every_outcome(edge_parsed):
    summary = {r.outcome: r.lines for r in ops.reject_summary(edge_parsed).collect()}
    assert len(summary) == 9
    assert sum(summary.values()) == 26


LOG_QUERIES = [
    ("log_extract_json", sql.LOG_EXTRACT_JSON_SQL),
    ("log_decode_envelope", sql.LOG_DECODE_ENVELOPE_SQL),
    ("log_first_address", sql.LOG_FIRST_ADDRESS_SQL),
    ("log_has_address", sql.LOG_HAS_ADDRESS_SQL),
    ("log_locations", sql.LOG_LOCATIONS_SQL),
    ("log_has_location", sql.LOG_HAS_LOCATION_SQL),
    ("log_complete_location", sql.LOG_COMPLETE_LOCATION_SQL),
    ("log_rejects", sql.LOG_REJECTS_SQL),
    ("log_reject_summary", sql.LOG_REJECT_SUMMARY_SQL),
    ("device_first_seen", sql.DEVICE_FIRST_SEEN_SQL),
    ("city_device_counts", sql.CITY_DEVICE_COUNTS_SQL),
    ("city_leaderboard", sql.CITY_LEADERBOARD_SQL),
    ("city_running_count", sql.CITY_RUNNING_COUNT_SQL),
    ("city_first_seen_hourly", sql.CITY_FIRST_SEEN_HOURLY_SQL),
    ("log_late_lines", sql.LOG_LATE_LINES_SQL),
    ("city_moves", sql.CITY_MOVES_SQL),
    ("device_retention", sql.DEVICE_RETENTION_SQL),
    ("log_event_table_job", sql.LOG_EVENT_TABLE_SQL),
]


@pytest.mark.parametrize("name,statement", LOG_QUERIES)
def test_log_queries_match_sql(spark, sf001, odd, name, statement):
    for folder in (sf001, odd):
        assert_same(getattr(plans, name)(spark, folder), folder, statement, ["app_log"])


def test_late_lines_across_small_buckets(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/app_log.parquet")
    assert_same(ops.late_lines(lines, bucket_width=64), sf001, sql.LOG_LATE_LINES_SQL, ["app_log"], digits=6)


@pytest.mark.parametrize("range_seconds", [1, 60, 10**9])
def test_moves_across_ranges_of_any_length(spark, range_seconds):
    # Made-up positions: x leaves A, comes back, and one of its lines is stored twice.
    rows = [("x", 0, 1, "A"), ("x", 30, 2, "B"), ("x", 30, 3, "A"), ("x", 30, 3, "A"), ("x", 7000, 4, "A"), ("x", 7000, 5, "B"),
            ("y", 50, 6, "A"), ("y", 40, 7, "B"), ("z", 9, 8, "C")]
    at = spark.createDataFrame(rows, "device_id string, s long, seq long, city string").selectExpr(
        "device_id", "timestamp_seconds(s) AS logged_at", "seq", "city")
    assert sorted(map(tuple, ops.city_moves(at, range_seconds).collect())) == [("A", "B", 2, 1), ("B", "A", 2, 2)]


def test_running_count_across_small_buckets(spark, sf001):
    first = plans.device_first_seen(spark, sf001)
    assert_same(ops.city_running(first, bucket_width=16), sf001, sql.CITY_RUNNING_COUNT_SQL, ["app_log"])


def test_plan_parses_each_json_text_once(spark, sf0001):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plans.log_rejects(spark, sf0001).explain(mode="extended")
    optimized = out.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    # One strict parse of the envelope and one of the events text, each with two trailing-text probes.
    assert optimized.count("parse_json(") + optimized.count("parseJson(") == 2
    assert optimized.count("json_array_length(") + optimized.count("lengthOfJsonArray(") == 4


def test_scan_reads_only_needed_columns(spark, sf0001):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plans.device_first_seen(spark, sf0001).explain(mode="formatted")
    plan = out.getvalue()
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan


def test_log_jobs_run_again_into_one_folder(spark, sf0001, scratch):
    log = plans.app_log(spark, sf0001)
    write_log_lines(log, f"{scratch}/text")
    for job in (plans.run_address_extract, plans.run_location_dump, plans.run_city_leaderboard):
        out = Path(scratch) / job.__name__
        source = f"{scratch}/text" if job is plans.run_address_extract else log
        first, second = (sorted(map(tuple, job(spark, source, str(out)).collect())) for _ in range(2))
        assert first and first == second and len(list(out.iterdir())) == 2
        newest = str(max(out.iterdir()))
        if job is plans.run_city_leaderboard:
            forwarded = spark.read.parquet(f"{newest}/forwarded")
            assert forwarded.count() == plans.device_first_seen(spark, sf0001).count()
            files = sorted(Path(f"{newest}/forwarded").glob("part-*"))
            seqs = [r.seq for f in files for r in spark.read.parquet(str(f)).collect()]
            assert seqs == sorted(seqs)
            assert spark.read.parquet(f"{newest}/quarantine").count() == plans.log_rejects(spark, sf0001).count()
        else:
            name = "lines" if job is plans.run_address_extract else "located"
            assert sorted(r.value for r in spark.read.text(f"{newest}/{name}").collect()) == sorted(r[1] for r in second)


def test_typed_events_and_quarantine(spark, scratch):
    # Made-up events, each field once right and once of another JSON type.
    events = [
        {"key": "k é", "count": 2, "sum": 1.5, "segmentation": {"address": "a\nb"}}, 7,
        {"key": 1, "count": "2", "sum": "1", "segmentation": {"address": None}}, {"count": 2.5, "sum": 3, "segmentation": "x"}, {},
    ]
    lines = ["INFO " + json.dumps({"events": json.dumps(events), "device_id": "d"}), "heartbeat", 'INFO {"device_id":"d"}', "heartbeat"]
    seconds = [0, 86_399, 86_400, 86_399]
    log = spark.createDataFrame(list(zip([1, 2, 3, 2], lines, seconds)), "seq long, line string, s long").selectExpr(
        "seq", "line", "timestamp_seconds(s) AS logged_at")
    found = plans.run_event_table(spark, log, scratch)
    day = datetime.date(1970, 1, 1)
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, "d", day, "k é", 2, 1.5, "a\nb"), (1, 2, "d", day, None, None, None, None),
        (1, 3, "d", day, None, None, 3.0, None), (1, 4, "d", day, None, None, None, None),
    ]
    run, = Path(scratch).iterdir()
    assert [p.name for p in (run / "events").glob("day=*")] == ["day=1970-01-01"]
    assert sorted(map(tuple, spark.read.parquet(f"{run}/quarantine").collect())) == [(2, "heartbeat", "no_envelope"), (3, lines[2], "no_events")]
