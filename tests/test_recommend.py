"""Rating validation, the seeded split, and the ALS model's laws."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import recommend as ops
from tessera.operators.best_items import BestItems
from tessera.operators.model_store import ModelStore
from tessera.plans import recommend as plans
from tessera.plans import recommend_sql as sql
from tessera.sources.csv import write_csv
from tests.compare import assert_same

# Ratings made up for the test; pairs 1 to 3 name rated users and movies, the others do not.
TRAINING = [(11, 70, 3.5), (11, 71, 1.0), (12, 70, 4.5), (12, 73, 2.0), (13, 71, 5.0), (13, 73, 0.5), (14, 70, 2.5)]
PAIRS = [(1, 14, 73), (2, 13, 70), (3, 11, 73), (4, 99, 70), (5, 11, 99), (6, None, 71)]


def test_small_model_scores_known_pairs_and_survives_reload(spark, scratch):
    train = spark.createDataFrame(TRAINING, "userId bigint, movieId bigint, rating double")
    pairs = spark.createDataFrame(PAIRS, "request_id bigint, userId bigint, movieId bigint")
    model = ops.fit(train)
    path = f"{scratch}/model"
    ops.save_model(model, path)
    with pytest.raises(Exception):
        ops.save_model(model, path)
    got = {r.request_id: (r.prediction, r.reloaded) for r in
           ops.score_twice(model, ops.load_model(path), pairs).collect()}
    assert sorted(got) == [1, 2, 3]
    assert all(a == b for a, b in got.values())


def test_prediction_is_factor_dot_product(spark, sf0001):
    model = ops.fit(plans.usable_ratings(spark, sf0001))
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    scored = ops.predict(model, plans.requests(spark, sf0001)).collect()
    assert scored
    for r in scored:
        assert r.prediction == pytest.approx(float(users[r.userId] @ items[r.movieId]), rel=1e-4, abs=1e-4)


def test_top_k_matches_brute_force(spark, sf0001):
    model = ops.fit(plans.usable_ratings(spark, sf0001))
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    item_ids = [r.id for r in model.itemFactors.collect()]
    item_mat = np.array([r.features for r in model.itemFactors.collect()], dtype=np.float64)
    recs = {}
    for r in ops.top_k(model, 10).collect():
        recs.setdefault(r.userId, []).append((r.rank, r.movieId, r.score))
    assert set(recs) == set(users)
    for u, lst in recs.items():
        lst.sort()
        assert [x[0] for x in lst] == list(range(1, min(10, len(item_ids)) + 1))
        scores = item_mat @ users[u]
        kth = lst[-1][2]
        listed = {m for _, m, _ in lst}
        better = [item_ids[i] for i in np.where(scores > kth + 1e-4)[0]]
        assert set(better) <= listed


def test_fit_learns_training_ratings(spark, sf001):
    train = plans.train_test_split(spark, sf001).where("split = 'train'")
    model = ops.fit(train)
    scored = ops.predict(model, train.select("userId", "movieId", "rating"))
    err = scored.select(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("e")).first().e
    base = train.select(F.stddev_pop("rating").alias("s")).first().s
    assert err <= 0.6 and err < 0.75 * base


def test_split_is_repeatable_and_near_80_20(spark, sf001):
    a = plans.train_test_split(spark, sf001)
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    total = sum(counts.values())
    assert abs(counts["holdout"] / total - 0.2) <= 0.01
    assert total == plans.usable_ratings(spark, sf001).count()
    again = plans.train_test_split(spark, sf001)
    assert a.exceptAll(again).count() == 0 and again.exceptAll(a).count() == 0


def test_validation_and_cold_start_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(plans.ratings_ingest_validate(spark, folder), folder,
                    sql.RATINGS_INGEST_VALIDATE_SQL, ["ratings", "movies"])
        assert_same(plans.als_cold_start_pairs(spark, folder), folder,
                    sql.ALS_COLD_START_PAIRS_SQL, ["ratings", "movies", "score_requests"])
        assert_same(plans.ratings_latest(spark, folder), folder, sql.RATINGS_LATEST_SQL, ["ratings", "movies"])


def test_reload_job_scores_exactly_the_warm_requests(spark, sf0001):
    scored = plans.als_save_reload_job(spark, sf0001)
    cold = plans.als_cold_start_pairs(spark, sf0001)
    reqs = plans.requests(spark, sf0001)
    assert scored.count() + cold.count() == reqs.count()
    assert scored.where("prediction <> reloaded OR prediction IS NULL OR reloaded IS NULL").count() == 0


@pytest.mark.parametrize("first_tier", [16, 1])
def test_top_k_unseen_matches_brute_force(spark, sf0001, first_tier):
    train = plans.usable_ratings(spark, sf0001)
    model = ops.fit(train)
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    item_ids = np.array([r.id for r in model.itemFactors.collect()])
    item_mat = np.array([r.features for r in model.itemFactors.collect()], dtype=np.float64)
    rated = {}
    for r in train.select("userId", "movieId").collect():
        rated.setdefault(r.userId, set()).add(r.movieId)
    got = {}
    for r in ops.top_k_unseen(model, train, 10, first_tier=first_tier).collect():
        got.setdefault(r.userId, []).append((r.rank, r.movieId, r.score))
    assert set(got) == set(users)
    for u, lst in got.items():
        lst.sort()
        listed = {m for _, m, _ in lst}
        assert not listed & rated[u]
        unrated = [i for i in range(len(item_ids)) if item_ids[i] not in rated[u]]
        assert len(lst) == min(10, len(unrated))
        scores = item_mat[unrated] @ users[u]
        kth = lst[-1][2]
        better = {int(item_ids[unrated[i]]) for i in np.where(scores > kth + 1e-4)[0]}
        assert better <= listed


def test_search_of_best_items_ends_early(monkeypatch):
    rng, compared = np.random.default_rng(5), []
    users, items = (rng.normal(size=(n, 4)).astype(np.float32) for n in (300, 20000))
    items = items[np.argsort(-np.linalg.norm(items, axis=1))]
    compare = BestItems._compare

    def counted(self, rows, ids, factors):
        compared.append(len(rows) * len(ids))
        compare(self, rows, ids, factors)

    monkeypatch.setattr(BestItems, "_compare", counted)
    seen = (users @ items.T).argmax(axis=1)
    best = BestItems(np.arange(300), users, seen, np.ones(300, int), 10, 16)
    best.add(np.arange(20000), items)
    want = users @ items.T
    want[np.arange(300), seen] = -np.inf
    assert np.allclose(best.scores, -np.sort(-want)[:, :10], atol=1e-5)
    assert sum(compared) < 300 * 20000 / 2


def pairs_of(df):
    return {(r.userId, r.movieId) for r in df.select("userId", "movieId").collect()}


def factors_of(model):
    tables = model.userFactors.collect(), model.itemFactors.collect()
    return [{r.id: np.array(r.features, np.float64) for r in t} for t in tables]


@pytest.mark.parametrize("block_items", [2048, 50])
def test_similar_movies_match_brute_force(spark, sf0001, block_items):
    model = ops.fit(plans.usable_ratings(spark, sf0001))
    items = {i: v / np.linalg.norm(v) for i, v in factors_of(model)[1].items()}
    found = {}
    for r in ops.similar_items(model, 10, block_items).collect():
        assert r.similarity == pytest.approx(items[r.movieId] @ items[r.similarId], abs=1e-6)
        found.setdefault(r.movieId, {})[r.rank] = (r.similarId, r.similarity)
    assert found.keys() == items.keys()
    matrix = np.array(list(items.values()))
    for movie, own in found.items():
        assert sorted(own) == list(range(1, 11)) and movie not in dict(own.values()) and len(dict(own.values())) == 10
        best = np.sort(matrix @ items[movie])[::-1][1:11]
        np.testing.assert_allclose([own[i][1] for i in range(1, 11)], best, atol=1e-6)


def test_ranking_quality_matches_lists_written_out(spark, sf0001):
    split = plans.train_test_split(spark, sf0001).toPandas()
    train, holdout = split[split.split == "train"], split[split.split == "holdout"]
    frames = [spark.createDataFrame(t[["userId", "movieId", "rating"]]) for t in (train, holdout)]
    model = ops.fit(frames[0])
    users, items = factors_of(model)
    seen = train.groupby("userId").movieId.agg(set).to_dict()
    liked = holdout[holdout.rating >= 4].groupby("userId").movieId.agg(set).to_dict()
    liked = {u: m - seen[u] for u, m in liked.items() if u in seen and m - seen[u]}
    counts = train.groupby("movieId").userId.nunique()
    popular = sorted(counts.index, key=lambda m: (-counts[m], m))
    rank = {"popular": lambda u: popular, "model": lambda u: sorted(items, key=lambda m: -(users[u] @ items[m]))}
    for r in ops.ranking_quality(model, *frames).collect():
        hits = {u: len(m & set([x for x in rank[r.method](u) if x not in seen[u]][:10])) for u, m in liked.items()}
        assert (r.users, r.hits) == (len(liked), sum(hits.values()))
        assert r.precision == pytest.approx(r.hits / 10 / r.users)
        assert r.recall == pytest.approx(np.mean([hits[u] / len(m) for u, m in liked.items()]))


def test_ranking_quality_reads_its_ratings_no_more_than_once(spark, sf0001):
    split = ops.stored(plans.train_test_split(spark, sf0001), "rating-split")
    train, holdout = split.where("split = 'train'"), split.where("split = 'holdout'")
    found = ops.ranking_quality(ops.fit(train), train, holdout)
    assert found.inputFiles() and not set(found.inputFiles()) & set(split.inputFiles())


def test_ranking_quality_without_liked_movies(spark):
    train = spark.createDataFrame(TRAINING, "userId bigint, movieId bigint, rating double")
    found = ops.ranking_quality(ops.fit(train), train, train.limit(0)).collect()
    assert sorted(map(tuple, found)) == [("model", 0, 0, None, None), ("popular", 0, 0, None, None)]


def test_everyone_who_asks_is_served(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rated = plans.usable_ratings(spark, folder).toPandas()
        asked = {r.userId for r in plans.requests(spark, folder).collect() if r.userId is not None}
        counts = rated.groupby("movieId").userId.nunique()
        popular = sorted(counts.index, key=lambda m: (-counts[m], m))[:10]
        found = plans.recommendation_serving_job(spark, folder).toPandas()
        assert set(found.userId) == asked
        known = found.userId.isin(set(rated.userId))
        assert set(found.source[known]) == {"model"} and set(found.source[~known]) == {"popular"}
        for _, own in found.sort_values("rank").groupby("userId"):
            assert list(own["rank"]) == list(range(1, 11)) and own.movieId.is_unique
            if own.source.iat[0] == "popular":
                assert list(own.movieId) == popular and own.score.isna().all()
            else:
                assert own.score.is_monotonic_decreasing


def test_refresh_keeps_the_better_model(spark, sf0001, scratch):
    found = {r.model: r for r in plans.als_refresh_job(spark, sf0001, f"{scratch}/store").collect()}
    stored, new = found["stored"], found["new"]
    assert stored.n == new.n > 0 and stored.kept != new.kept
    assert new.kept == (new.rmse < stored.rmse)
    store = ModelStore(f"{scratch}/store")
    first, last = sorted(p.name for p in Path(f"{scratch}/store/models").iterdir())
    assert store.current(spark) == (last if new.kept else first)
    store.adopt(spark, first)
    assert store.current(spark) == first


def test_recommendation_job_splits_alike_however_files_are_read(spark, sf0001, scratch):
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet").select(*ops.RATING_COLUMNS)
    write_csv(ratings.repartition(3), f"{scratch}/csv", header=True)
    splits = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            plans.recommendation_job(spark, f"{scratch}/csv", plans.movies(spark, sf0001), f"{scratch}/{size}")
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        splits.append(sorted(map(str, spark.read.parquet(f"{scratch}/{size}/usable").collect())))
    assert splits[0] == splits[1] and 0.15 < sum("holdout" in r for r in splits[0]) / len(splits[0]) < 0.25


def test_ingest_writes_usable_and_flagged_ratings(spark, odd, scratch):
    found = plans.ratings_ingest_validate(spark, odd, f"{scratch}/ratings")
    count = lambda part: spark.read.parquet(f"{scratch}/ratings/part={part}").count()
    assert (count("usable"), count("quarantine")) == tuple(found.where(f"problem IS {n}NULL").count() for n in ("", "NOT "))
