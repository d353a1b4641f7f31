"""Recommender queries over ``ratings``, ``movies`` and ``score_requests`` tables, and the whole jobs.

All queries share one path: validate raw ratings against the catalogue,
keep the usable rows, split them 80/20 with a seeded draw keyed on each
row's position in the source files, and fit ALS on the training part.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import recommend as ops
from tessera.operators.model_store import ModelStore
from tessera.session import ensure_checkpoint_dir, work_dir
from tessera.sources.csv import read_csv_header
from tessera.sources.logtext import with_positions
from tessera.sources.tables import read_table, table_path


def raw_ratings(spark: SparkSession, tables_dir: str, seed: int = ops.SEED) -> DataFrame:
    """Ratings with their split draw, taken from each row's file position at the scan."""
    r = spark.read.parquet(table_path(tables_dir, "ratings"))
    return r.select(
        *ops.RATING_COLUMNS, ops.split_draw(ops.file_row_key(r), seed).alias("_draw")
    ).withColumn("rated_at", F.col("rated_at").cast("timestamp"))


def movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies", "movieId")


def ratings_ingest_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge all ratings, write them to a new folder, and return them.

    The folder holds two tables, ``part=usable`` and ``part=quarantine``, written in one pass.
    """
    path = out_dir or work_dir(spark, "ratings-ingest")
    validated = ops.validate_ratings(raw_ratings(spark, tables_dir), movies(spark, tables_dir)).drop("_draw")
    part = F.when(F.col("problem").isNull(), F.lit("usable")).otherwise(F.lit("quarantine"))
    validated.withColumn("part", part).write.partitionBy("part").parquet(path)
    return spark.read.schema(validated.schema).parquet(path).select(*validated.columns)


def usable_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.usable(ops.validate_ratings(raw_ratings(spark, tables_dir), movies(spark, tables_dir)))


def ratings_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest usable rating per user and movie."""
    return ops.latest_ratings(usable_ratings(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = ops.SEED) -> DataFrame:
    usable = ops.usable(
        ops.validate_ratings(raw_ratings(spark, tables_dir, seed), movies(spark, tables_dir))
    )
    return ops.assign_split(usable)


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_test_split(spark, tables_dir).where(F.col("split") == "train")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_requests", "request_id", "userId", "movieId")


def als_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.factors(ops.fit(_train(spark, tables_dir)))


def als_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = ops.fit(_train(spark, tables_dir))
    return ops.predict(model, requests(spark, tables_dir))


def als_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ops.top_k(ops.fit(_train(spark, tables_dir)), k)


def als_top_k_unseen(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten best movies per training user among the movies that user has not rated."""
    train = ops.stored(_train(spark, tables_dir), "training-ratings")
    return ops.top_k_unseen(ops.fit(train), train, k)


def als_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = ops.stored(train_test_split(spark, tables_dir), "rating-split")
    model = ops.fit(split.where(F.col("split") == "train"))
    return ops.holdout_rmse(model, split.where(F.col("split") == "holdout"))


def als_cold_start_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cold_start_pairs(requests(spark, tables_dir), usable_ratings(spark, tables_dir))


def als_save_load(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit on the training part, save, load back, and score the requests with both."""
    model = ops.fit(_train(spark, tables_dir))
    path = model_dir or work_dir(spark, "als-model")
    ops.save_model(model, path)
    return ops.score_twice(model, ops.load_model(path), requests(spark, tables_dir))


def als_cross_validation(
    spark: SparkSession,
    tables_dir: str,
    ranks: tuple[int, ...] = (5, 10),
    reg_params: tuple[float, ...] = (0.01, 0.1),
    folds: int = 3,
) -> DataFrame:
    """rank, reg_param, rmse (mean over folds), chosen: grid search by k-fold cross-validation."""
    data = usable_ratings(spark, tables_dir).select(
        F.col("userId").cast("int"), F.col("movieId").cast("int"), "rating"
    )
    als = ops.estimator()
    grid = ParamGridBuilder().addGrid(als.rank, list(ranks)).addGrid(als.regParam, list(reg_params)).build()
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")
    cv = CrossValidator(estimator=als, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, seed=ops.SEED)
    result = cv.fit(data)
    rows = []
    best = min(range(len(grid)), key=lambda i: result.avgMetrics[i])
    for i, params in enumerate(grid):
        rows.append((int(params[als.rank]), float(params[als.regParam]), float(result.avgMetrics[i]), i == best))
    return spark.createDataFrame(rows, "rank int, reg_param double, rmse double, chosen boolean")


def recommendation_job(
    spark: SparkSession, ratings_csv: str, catalogue: DataFrame, out_dir: str, seed: int = ops.SEED
) -> DataFrame:
    """Read ratings CSV, quarantine bad rows, split, fit, score holdout, write top-10, save model.

    Writes ``usable``, ``quarantine``, ``top10`` and ``model`` below
    ``out_dir`` and returns the scored holdout: userId, movieId, rating,
    prediction. Usable rows are written once with their draw, so the split
    is fixed on disk before training and scoring read it.
    """
    raw = read_csv_header(spark, ratings_csv)
    # A row is drawn by its position over all files, however they are split over tasks.
    keyed = with_positions(raw, *ops.RATING_COLUMNS).withColumn("_draw", ops.split_draw(F.col("pos"), seed)).drop("pos")
    # Both outputs come from one pass over the CSV text.
    validated = ops.validate_ratings(keyed, catalogue).persist(StorageLevel.MEMORY_AND_DISK)
    validated.where(F.col("problem").isNotNull()).drop("_draw").write.parquet(f"{out_dir}/quarantine")
    ops.assign_split(ops.usable(validated)).write.parquet(f"{out_dir}/usable")
    validated.unpersist()
    split = spark.read.parquet(f"{out_dir}/usable")
    model = ops.fit(split.where(F.col("split") == "train"), seed=seed)
    ops.top_k(model, 10).write.parquet(f"{out_dir}/top10")
    ops.save_model(model, f"{out_dir}/model")
    holdout = split.where(F.col("split") == "holdout").select(
        F.col("userId").cast("long"), F.col("movieId").cast("long"), "rating"
    )
    return ops.predict(model, holdout)


def als_save_reload_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on all usable ratings, score the requests, save, reload, and score again."""
    ensure_checkpoint_dir(spark)
    model = ops.fit(usable_ratings(spark, tables_dir))
    path = f"{out_dir or work_dir(spark, 'als-reload')}/model"
    ops.save_model(model, path)
    return ops.score_twice(model, ops.load_model(path), requests(spark, tables_dir))


def als_similar_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most similar movies for every movie of the fitted model."""
    return ops.similar_items(ops.fit(_train(spark, tables_dir)), k)


def als_ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Liked movies found among ten recommendations, by the model and by plain popularity."""
    split = ops.stored(train_test_split(spark, tables_dir), "rating-split")
    train = split.where(F.col("split") == "train")
    return ops.ranking_quality(ops.fit(train), train, split.where(F.col("split") == "holdout"))


def recommendation_serving_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten titled movies for every user who asks: from the model if the user is known, else the most rated ones."""
    rated = ops.stored(usable_ratings(spark, tables_dir).select("userId", "movieId", "rating"), "usable-ratings")
    found = ops.recommend_to(ops.fit(rated), rated, requests(spark, tables_dir))
    titles = read_table(spark, tables_dir, "movies", "movieId", "title")
    return found.join(titles, "movieId").select("userId", "rank", "source", "movieId", "title", "score")


def als_refresh_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None, new_share: float = 0.25) -> DataFrame:
    """Retrain the model when new ratings arrive, and keep the better of the stored and the new one.

    Ratings of the last ``new_share`` of the time count as new. A fifth of them is set aside; the stored
    model knows only older ratings, the new one all others. Both score the ratings set aside whose user
    and movie the stored model knows. Returns model, n, rmse and kept; ``ModelStore(store_dir)`` has the kept
    model as its current one.
    """
    store = ModelStore(store_dir or work_dir(spark, "als-models"))
    rated = ops.stored(usable_ratings(spark, tables_dir), "usable-ratings")
    span = rated.agg(F.min(F.unix_micros("rated_at")).alias("first"), F.max(F.unix_micros("rated_at")).alias("last")).first()
    cut = span["first"] + (1 - new_share) * (span["last"] - span["first"])
    is_old = F.unix_micros("rated_at") < cut
    old, test = rated.where(is_old), rated.where(~is_old & (F.col("_draw") < ops.HOLDOUT_FRACTION))
    store.adopt(spark, store.save(ops.fit(old)))
    versions = {"stored": store.current(spark), "new": store.save(ops.fit(rated.where(is_old | (F.col("_draw") >= ops.HOLDOUT_FRACTION))))}
    known = test.join(old.select("userId"), "userId", "left_semi").join(old.select("movieId"), "movieId", "left_semi")
    known = ops.stored(known.select("userId", "movieId", "rating"), "comparison-ratings")
    found = {name: ops.holdout_rmse(store.load(version), known).first() for name, version in versions.items()}
    better = found["new"].rmse is not None and found["new"].rmse < found["stored"].rmse
    if better:
        store.adopt(spark, versions["new"])
    rows = [(name, r.n, r.rmse, better == (name == "new")) for name, r in found.items()]
    return spark.createDataFrame(rows, "model string, n bigint, rmse double, kept boolean")
