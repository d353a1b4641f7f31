"""Distributed ranking and running aggregates against brute force on random inputs."""

from __future__ import annotations

import random

import pytest

from tessera.operators.ranking import position_by_count, running_count, running_max_before


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_position_by_count_matches_sort(spark, seed):
    rnd = random.Random(seed)
    # Many ties: counts drawn from a small range, names with shared prefixes and odd characters.
    names = {f"{rnd.choice(['A', 'a', ' a', 'Ä', '東'])}{i}" for i in range(rnd.randint(1, 60))}
    rows = [(n, rnd.randint(1, 5)) for n in names]
    df = spark.createDataFrame(rows, "city string, devices bigint")
    got = sorted((r.position, r.city, r.devices) for r in position_by_count(df, "devices", "city").collect())
    # Python compares strings by code point, like Spark's binary string order.
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, c, d) for i, (c, d) in enumerate(want)]


@pytest.mark.parametrize("seed,width", [(4, 1), (5, 3), (6, 1 << 20)])
def test_running_count_matches_brute_force(spark, seed, width):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(500), 120)
    rows = [(s, rnd.choice(["hot", "hot", "hot", "x", "y"])) for s in seqs]
    df = spark.createDataFrame(rows, "seq bigint, city string")
    got = {r.seq: r.running for r in running_count(df, "city", "seq", "running", bucket_width=width).collect()}
    for s, c in rows:
        assert got[s] == sum(1 for s2, c2 in rows if c2 == c and s2 <= s)


@pytest.mark.parametrize("seed,width", [(7, 1), (8, 4), (9, 1 << 20)])
def test_running_max_before_matches_brute_force(spark, seed, width):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(300), 80)
    rows = [(s, rnd.randint(0, 50)) for s in seqs]
    df = spark.createDataFrame(rows, "seq bigint, v bigint")
    got = {r.seq: r.best for r in running_max_before(df, "seq", "v", "best", bucket_width=width).collect()}
    for s, _ in rows:
        earlier = [v for s2, v in rows if s2 < s]
        assert got[s] == (max(earlier) if earlier else None)


def test_spread_only_when_splits_are_fewer_than_cores(spark):
    from tessera.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == cores
