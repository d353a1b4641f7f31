"""Tokens, batch word counts and the streaming window jobs."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tessera.operators import words as ops
from tessera.plans import words as plans
from tessera.plans import words_sql as sql
from tessera.streaming import words as sw
from tessera.streaming.sinks import WindowReports
from tests.compare import assert_same

UTC = dt.timezone.utc

# Seconds after the epoch and line: two-word lines every 2 s, a double space and a capital.
FEED = [(0, 0, "red blue"), (1, 2, "red blue"), (2, 4, "red blue"), (3, 6, "red  green"), (4, 13, "Red")]


def _feed(spark):
    rows = [(o, dt.datetime.fromtimestamp(t, UTC), line) for o, t, line in FEED]
    return spark.createDataFrame(rows, "offset bigint, ts timestamp, line string")


def _by_end(rows, value):
    out = {}
    for r in rows:
        out.setdefault(int(r.window_end.replace(tzinfo=UTC).timestamp()), {})[getattr(r, "word", None)] = value(r)
    return out


def test_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 2, tzinfo=UTC), "a  b "), (2, dt.datetime(2026, 3, 2, tzinfo=UTC), "")],
                               "offset bigint, ts timestamp, line string")
    got = [(r.offset, r.pos, r.word) for r in ops.tokenize(df).orderBy("offset", "pos").collect()]
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (1, 3, ""), (2, 0, "")]


def test_window_semantics_on_small_feed(spark):
    feed = _feed(spark)
    tokens = ops.words(feed)
    t1 = _by_end(ops.windowed_counts(tokens, "6 seconds").collect(), lambda r: r.n)
    assert t1 == {6: {"blue": 3, "red": 3}, 12: {"": 1, "green": 1, "red": 1}, 18: {"Red": 1}}
    t2 = _by_end(ops.windowed_counts(tokens, "12 seconds", "6 seconds").collect(), lambda r: r.n)
    assert t2[12] == {"": 1, "blue": 3, "green": 1, "red": 4} and t2[24] == {"Red": 1}
    t3 = {int(r.window_end.replace(tzinfo=UTC).timestamp()): r.n
          for r in ops.record_counts(ops.windowed_counts(tokens, "6 seconds")).collect()}
    assert t3 == {6: 2, 12: 5, 18: 4, 24: 1}
    t4 = {int(r.window_end.replace(tzinfo=UTC).timestamp()): r.n
          for r in ops.window_activity(ops.windowed_counts(tokens, "6 seconds")).collect()}
    assert t4 == {6: 1, 12: 1, 18: 1, 24: 1}
    t5 = {int(r.window_end.replace(tzinfo=UTC).timestamp()): (r.rows, r.sample_word, r.sample_n)
          for r in ops.window_summary(ops.windowed_counts(tokens, "12 seconds", "6 seconds")).collect()}
    assert t5[12] == (4, "", 1) and t5[6] == (2, "blue", 3)


def test_windows_must_be_batch_multiples():
    with pytest.raises(ValueError):
        ops.check_windows("6 seconds", "10 seconds", "6 seconds")
    with pytest.raises(ValueError):
        sw.WordStreamJob("/unused", "/unused", length="12 seconds", slide="4 seconds")


def test_stream_job_with_restart_matches_batch(spark, scratch):
    feed = _feed(spark)
    source = f"{scratch}/source"
    job = sw.WordStreamJob(f"{scratch}/out", f"{scratch}/ckpt")
    for part in ("offset < 2", "offset >= 2 AND offset < 4", "offset >= 4"):
        feed.where(part).coalesce(1).write.mode("append").parquet(source)
        job.run(sw.read_line_stream(spark, source))
    final = job.window_counts(spark)
    want = ops.windowed_counts(ops.words(feed), "12 seconds", "6 seconds")
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    ends = lambda df, value: {int(r.window_end.replace(tzinfo=UTC).timestamp()): value(r) for r in df.collect()}
    assert ends(job.record_counts(spark), lambda r: r.n) == {6: 2, 12: 5, 18: 4, 24: 1}
    assert ends(job.record_counts(spark, 12, 18), lambda r: r.n) == {12: 5, 18: 4}
    assert ends(job.activity(spark), lambda r: r.n) == {6: 1, 12: 1, 18: 1, 24: 1}
    assert ends(job.summaries(spark), lambda r: r.rows) == {6: 2, 12: 4, 18: 4, 24: 1}


def test_published_tables_hold_every_result_once(spark, scratch):
    feed, source, seen = _feed(spark), f"{scratch}/source", []
    reports = WindowReports(f"{scratch}/reports")

    def on_windows(summaries, batch_id):
        seen.append(batch_id)
        reports(summaries, batch_id)

    job = sw.WordStreamJob(f"{scratch}/out", f"{scratch}/ckpt", on_windows=on_windows)
    # The second delivery is late: its rows belong before those of the first.
    for i, part in enumerate(("offset >= 2", "offset < 2")):
        feed.where(part).coalesce(1).write.mode("append").parquet(source)
        job.run(sw.read_line_stream(spark, source))
        job.publish(spark, f"{scratch}/results{i}")
    read = lambda name: sorted(map(tuple, spark.read.parquet(f"{scratch}/results1/{name}").collect()))
    rows = lambda df: sorted(map(tuple, df.collect()))
    tokens = ops.words(feed)
    batches, windows = ops.windowed_counts(tokens, "6 seconds"), ops.windowed_counts(tokens, "12 seconds", "6 seconds")
    assert read("batch_counts") == rows(batches) and read("window_counts") == rows(windows)
    assert read("record_counts") == rows(ops.record_counts(batches)) and read("activity") == rows(ops.window_activity(batches))
    assert read("summaries") == rows(ops.window_summary(windows)) == rows(reports.latest(spark))
    assert seen == [0, 1]


def test_followed_text_is_counted_until_told_to_stop(spark, scratch):
    source, arriving = f"{scratch}/source", iter(["red\rgreen", "red"])
    write = lambda line: spark.createDataFrame([(line,)], "line string").coalesce(1).write.mode("append").text(source)
    write("red blue")

    def should_stop():
        line = next(arriving, None)
        if line:
            write(line)
        return line is None

    job = sw.WordStreamJob(f"{scratch}/out", f"{scratch}/ckpt")
    for _ in range(2):  # a resumed job finds nothing new
        job.follow(sw.read_text_stream(spark, source), should_stop, "1 second", 0.1)
        counts = job.batch_counts(spark).groupBy("word").sum("n").collect()
        assert dict(map(tuple, counts)) == {"red": 2, "blue": 1, "red\rgreen": 1}


@pytest.mark.parametrize("length,slide", [(12, 6), (24, 12), (12, 24), (18, 12), (6, 6)])
def test_window_reports_match_brute_force(spark, length, slide):
    batches = {6: 2, 12: 1, 60: 3, 66: 1}  # rows per interval end
    rows = [(end, str(i), 1) for end, n in batches.items() for i in range(n)]
    counts = spark.createDataFrame(rows, "s long, word string, n long").selectExpr("timestamp_seconds(s) AS window_end", "word", "n")
    want = {}
    for start in range(-48, 96, slide):
        held = sum(n for end, n in batches.items() if start <= end - 6 and end <= start + length)
        if held:
            want[start + length] = held
    args = counts, f"{length} seconds", f"{slide} seconds"
    got = {r.e: r.n for r in ops.record_counts(*args).selectExpr("unix_seconds(window_end) AS e", "n").collect()}
    assert got == want
    active = {r.e: r.n for r in ops.window_activity(*args).selectExpr("unix_seconds(window_end) AS e", "n").collect()}
    assert active == {e: int(e in want) for e in range(min(want), max(want) + 1, slide)}


def test_text_stream_runs_until_stopped(spark, scratch):
    source = f"{scratch}/source"
    spark.createDataFrame([("red blue",)], "line string").coalesce(1).write.text(source)
    job = sw.WordStreamJob(f"{scratch}/out", f"{scratch}/ckpt")
    query = job.start(sw.read_text_stream(spark, source), processingTime="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame([("red",)], "line string").coalesce(1).write.mode("append").text(source)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert {r.word: r.n for r in job.batch_counts(spark).groupBy("word").agg({"n": "sum"}).toDF("word", "n").collect()} == {"red": 2, "blue": 1}


@pytest.mark.parametrize("name", ["tokenize_lines", "word_counts_total", "approx_top_words"])
def test_word_queries_match_sql(spark, sf001, odd, name):
    for folder in (sf001, odd):
        assert_same(getattr(plans, name)(spark, folder), folder, getattr(sql, name.upper() + "_SQL"), ["word_feed"])


def test_distinct_words_estimate_within_bound(spark, sf001):
    got = {r.window_end: r.words_est for r in plans.approx_distinct_words_per_window(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = dict(con.execute(f"""
        SELECT make_timestamp((epoch_us(ts) // 6000000 + k) * 6000000) AS e, count(DISTINCT word)
        FROM (SELECT ts, unnest(string_split(line, ' ')) AS word FROM '{sf001}/word_feed.parquet'),
             (VALUES (1), (2)) s(k) GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for e, n in exact.items():
        assert abs(got[e] - n) <= max(1, 0.1 * n)


def test_late_cutoff_keeps_only_final_windows(spark, scratch):
    source = f"{scratch}/source"

    def deliver(rows):
        df = spark.createDataFrame([(o, dt.datetime.fromtimestamp(t, UTC), line) for o, t, line in rows],
                                   "offset bigint, ts timestamp, line string")
        df.coalesce(1).write.mode("append").parquet(source)

    def run():
        return sw.late_cutoff_counts(spark, source, f"{scratch}/out", f"{scratch}/ckpt", lateness="10 seconds")

    deliver([(0, 0, "a"), (1, 1, "a"), (2, 7, "a")])
    deliver([(3, 30, "b")])
    first = {(int(r.window_end.replace(tzinfo=UTC).timestamp()), r.word, r.n) for r in run().collect()}
    # The watermark (30 s - 10 s) has passed the windows ending at 6 and 12; the one ending at 36 is open.
    assert first == {(6, "a", 2), (12, "a", 1)}
    # A row 28 s behind the newest one arrives after its window was written: it is dropped.
    deliver([(4, 2, "late")])
    second = {(int(r.window_end.replace(tzinfo=UTC).timestamp()), r.word, r.n) for r in run().collect()}
    assert second == first


def test_late_rows_count_and_leave_no_gap_in_the_activity_report(spark, scratch):
    source = f"{scratch}/source"
    job = sw.WordStreamJob(f"{scratch}/out", f"{scratch}/ckpt")
    for offset, second in enumerate((20_000, 20_050, 3_000)):  # the last row is hours late
        rows = spark.createDataFrame([(offset, second, "word")], "offset long, s long, line string")
        rows.selectExpr("offset", "timestamp_seconds(s) AS ts", "line").coalesce(1).write.mode("append").parquet(source)
        job.run(sw.read_line_stream(spark, source))
    assert job.window_counts(spark).groupBy("word").sum("n").first()[1] == 6  # two sliding windows hold each row
    ends = sorted(int(r.window_end.replace(tzinfo=UTC).timestamp()) for r in job.activity(spark).collect())
    assert ends == list(range(ends[0], ends[-1] + 6, 6)) and ends[0] <= 3_006 and ends[-1] >= 20_058
