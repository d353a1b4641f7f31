"""The sink of the word streams."""

from __future__ import annotations

import datetime as dt

from tessera.streaming.sinks import PartialCounts

UTC = dt.timezone.utc


def _rows(spark, rows):
    data = [(dt.datetime.fromtimestamp(t, UTC), w, n) for t, w, n in rows]
    return spark.createDataFrame(data, "window_end timestamp, word string, n bigint")


def _content(df):
    return sorted((int(r.window_end.replace(tzinfo=UTC).timestamp()), r.word, r.n) for r in df.collect())


def test_counts_add_up_and_a_retried_batch_changes_nothing(spark, scratch):
    sink = PartialCounts(f"{scratch}/counts")
    assert _content(sink.read(spark)) == []
    sink.write(_rows(spark, [(6, "a", 1), (6, "b", 2), (7206, "a", 5)]), 0)
    for _ in range(2):
        sink.write(_rows(spark, [(6, "a", 3), (12, "c", 1)]), 1)
    assert _content(sink.read(spark)) == [(6, "a", 4), (6, "b", 2), (12, "c", 1), (7206, "a", 5)]


def test_a_time_range_reads_only_its_buckets(spark, scratch):
    sink = PartialCounts(f"{scratch}/counts")
    sink.write(_rows(spark, [(6, "a", 1), (3606, "a", 2), (7206, "a", 3)]), 0)
    part = sink.read(spark, 3600, 7199)
    assert _content(part) == [(3606, "a", 2)]
    plan = part._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "_bucket" in filters and ">= 1" in filters and "<= 1" in filters
