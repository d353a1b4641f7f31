"""Explicit-feedback matrix factorisation recommenders on ``pyspark.ml``'s ALS.

Raw ratings are validated first (missing or impossible ratings, unknown
movies), usable rows are split at random into training and holdout parts,
and ``ALS`` learns user and item factors. Scoring, top-k recommendation and
model persistence are thin layers over the fitted model.

Scale notes: validation joins ratings to the catalogue with a plain join,
so adaptive execution broadcasts the catalogue when its measured size is
under the broadcast threshold and falls back to a shuffle join otherwise;
ALS itself partitions ratings into user and item blocks. The best items are
searched per block of users, longest factors first, and the search ends where
no further item can be among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import best_items as top_items
from tessera.operators.ranking import position_by_count
from tessera.session import work_dir

# Ship the search with the job instead of requiring the package on workers.
cloudpickle.register_pickle_by_value(top_items)

# Settings of the classic recommender: rank 10 factors, 5 sweeps, light L2
# regularisation, explicit ratings.
RANK = 10
MAX_ITER = 5
REG_PARAM = 0.01
SEED = 42
HOLDOUT_FRACTION = 0.2
MIN_RATING = 0.5
MAX_RATING = 5.0
BLOCK_USERS = 1 << 15

RATING_COLUMNS = ("userId", "movieId", "rating", "rated_at")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new work table, for rows that are read several times."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with ``problem``: null_rating, rating_out_of_range, unknown_movie or null.

    Rows are kept as given (repeats and re-ratings included); extra input
    columns are carried through.
    """
    known = movies.select("movieId", F.lit(True).alias("_known")).dropDuplicates(["movieId"])
    joined = ratings.join(known, "movieId", "left")
    problem = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(
            (F.col("rating") < MIN_RATING) | (F.col("rating") > MAX_RATING) | F.isnan("rating"),
            F.lit("rating_out_of_range"),
        )
        .when(F.col("_known").isNull(), F.lit("unknown_movie"))
    )
    extra = [c for c in ratings.columns if c not in RATING_COLUMNS]
    return joined.select(*RATING_COLUMNS, *extra, problem.alias("problem"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per user and movie: the latest rating by ``rated_at``.

    Users sometimes rate a movie again; the newest value replaces older
    ones. Partial aggregation keeps a popular movie from landing whole in
    one task.
    """
    latest = ratings.groupBy("userId", "movieId").agg(
        F.max(F.struct("rated_at", "rating")).alias("_latest")
    )
    return latest.select(
        "userId", "movieId", F.col("_latest.rating").alias("rating"), F.col("_latest.rated_at").alias("rated_at")
    )


def usable(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("problem").isNull()).drop("problem")


def file_row_key(df: DataFrame) -> Column:
    """A row's position in its source files, for draws that ignore row values.

    Only the file's name counts, so a copied table gives the same keys.
    """
    return F.xxhash64(df["_metadata.file_name"], df["_metadata.row_index"])


def split_draw(row_key: Column, seed: int = SEED) -> Column:
    """A uniform number in [0, 1) from a seeded hash of the row's position key."""
    h = F.xxhash64(F.lit(seed), row_key)
    return (F.abs(h % F.lit(1 << 40))).cast("double") / float(1 << 40)


def assign_split(
    rows: DataFrame, draw_col: str = "_draw", holdout_fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Add ``split`` = 'holdout' with probability ``holdout_fraction``, else 'train'."""
    return rows.withColumn(
        "split", F.when(F.col(draw_col) < holdout_fraction, F.lit("holdout")).otherwise(F.lit("train"))
    ).drop(draw_col)


def _as_int_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("userId", F.col("userId").cast("int")).withColumn(
        "movieId", F.col("movieId").cast("int")
    )


def estimator(
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    seed: int = SEED,
    blocks: int | None = None,
) -> ALS:
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        userCol="userId",
        itemCol="movieId",
        ratingCol="rating",
        coldStartStrategy="drop",
        implicitPrefs=False,
        nonnegative=False,
        seed=seed,
    )
    if blocks:
        als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return als


def fit(train: DataFrame, **settings) -> ALSModel:
    """Fit explicit-feedback ALS on userId, movieId, rating.

    ``blocks`` (Spark's default of 10 unless given) splits the factors for parallel solving. The
    fitted model depends on it, so it is never taken from the size of the cluster.
    """
    data = _as_int_ids(train.select("userId", "movieId", "rating"))
    return estimator(**settings).fit(data)


def factors(model: ALSModel) -> DataFrame:
    """kind ('user' or 'item'), id, features: both factor tables in one frame."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("long"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").cast("long"), "features")
    return users.unionByName(items)


def predict(model: ALSModel, pairs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score user-movie pairs; pairs with a null, unseen user or unseen movie are dropped.

    ``prediction`` is the float dot product of the two factor vectors, not
    clipped to the rating scale. Original id columns keep their types.
    """
    keep = keep or [c for c in pairs.columns]
    scored = model.transform(
        pairs.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
        .withColumn("_u", F.col("userId"))
        .withColumn("_m", F.col("movieId"))
        .withColumn("userId", F.col("userId").cast("int"))
        .withColumn("movieId", F.col("movieId").cast("int"))
    )
    return scored.select(
        *[F.col("_u").alias(c) if c == "userId" else F.col("_m").alias(c) if c == "movieId" else F.col(c)
          for c in keep],
        "prediction",
    )


def best_items(model: ALSModel, users: DataFrame, k: int, seen: DataFrame | None = None, first: int = 16) -> DataFrame:
    """userId, rank, movieId, score: the k highest-scoring movies of each of ``users`` (userId), without those in ``seen``.

    Exact. Users are cut into blocks, and each block meets the movies in order of the length of their
    factors, ``first`` of them at first, until no further movie can be among a user's best.
    """
    own = model.userFactors.join(users.select(F.col("userId").cast("int").alias("id")), "id", "left_semi")
    none = F.array().cast("array<int>")
    if seen is None:
        own = own.withColumn("seen", none)
    else:
        lists = seen.groupBy(F.col("userId").cast("int").alias("id")).agg(F.collect_set(F.col("movieId").cast("int")).alias("seen"))
        own = own.join(lists, "id", "left").withColumn("seen", F.coalesce("seen", none))
    n = own.count()
    blocks = max(-(-n // BLOCK_USERS), min(64, -(-n // 512)), 1)
    packed = (
        own.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).agg(F.collect_list(F.struct("id", "features", "seen")).alias("u"))
        .select(
            "block", F.lit(float("inf")).alias("length"), F.col("u.id").alias("ids"), F.flatten("u.features").alias("factors"),
            F.flatten("u.seen").alias("seen"), F.transform("u.seen", F.size).alias("counts"),
        )
    )
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    items = model.itemFactors.select("id", "features", length.alias("length")).orderBy(F.desc("length"))
    pieces = items.mapInArrow(top_items.pack, "length double, ids array<int>, factors array<float>")
    everywhere = pieces.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = packed.unionByName(everywhere, allowMissingColumns=True).repartition(blocks, "block").sortWithinPartitions("block", F.desc("length"))
    return rows.mapInArrow(top_items.search(k, first), "userId bigint, rank int, movieId bigint, score float")


def top_k(model: ALSModel, k: int = 10) -> DataFrame:
    """userId, rank, movieId, score: each training user's k highest-scoring movies."""
    return best_items(model, model.userFactors.select(F.col("id").alias("userId")), k)


def top_k_unseen(model: ALSModel, rated: DataFrame, k: int = 10, first_tier: int = 16) -> DataFrame:
    """userId, rank, movieId, score: each user's k best movies among those the user has not rated.

    Rated movies are left out while the best ones are searched, so heavy raters need no longer lists of
    candidates. The search starts with ``first_tier`` movies and goes on with 4x larger steps.
    """
    return best_items(model, rated, k, rated, first_tier)


def holdout_rmse(model: ALSModel, holdout: DataFrame) -> DataFrame:
    """n, rmse over holdout rows whose user and movie both occur in training."""
    scored = predict(model, holdout.select("userId", "movieId", "rating"))
    err = F.col("rating") - F.col("prediction").cast("double")
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def cold_start_pairs(requests: DataFrame, usable_ratings: DataFrame) -> DataFrame:
    """Requests no model trained on ``usable_ratings`` can score, with the reason."""
    users = usable_ratings.select("userId").distinct().withColumn("_user_known", F.lit(True))
    movies = usable_ratings.select("movieId").distinct().withColumn("_movie_known", F.lit(True))
    judged = requests.join(users, "userId", "left").join(movies, "movieId", "left")
    reason = (
        F.when(F.col("userId").isNull(), F.lit("null_user"))
        .when(F.col("_user_known").isNull(), F.lit("unknown_user"))
        .when(F.col("_movie_known").isNull(), F.lit("unknown_movie"))
    )
    return judged.select("request_id", "userId", "movieId", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def save_model(model: ALSModel, path: str, overwrite: bool = False) -> None:
    """Persist the model; an existing folder is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)


def score_twice(original: ALSModel, reloaded: ALSModel, requests: DataFrame) -> DataFrame:
    """request_id, prediction, reloaded: both models' scores for each scorable request."""
    a = predict(original, requests, ["request_id", "userId", "movieId"]).select("request_id", "prediction")
    b = predict(reloaded, requests, ["request_id", "userId", "movieId"]).select(
        "request_id", F.col("prediction").alias("reloaded")
    )
    return a.join(b, "request_id", "full")


def popularity(ratings: DataFrame) -> DataFrame:
    """movieId, users, position: movies by how many distinct users rated them, ties by smaller movieId."""
    users = ratings.select("userId", "movieId").distinct().groupBy("movieId").agg(F.count(F.lit(1)).alias("users"))
    return position_by_count(users, "users", "movieId")


def recommend_to(model: ALSModel, ratings: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """userId, rank, source, movieId, score: k movies for each of ``users``.

    Users in ``ratings``, on which the model was fitted, get its highest-scoring movies (source
    'model'). All others get the movies that most users rated (source 'popular', no score).
    """
    users = users.select(F.col("userId").cast("long")).where(F.col("userId").isNotNull()).distinct()
    known = ratings.select(F.col("userId").cast("long")).distinct()
    found = best_items(model, users.join(known, "userId", "left_semi"), k)
    own = found.select("userId", "rank", F.lit("model").alias("source"), "movieId", "score")
    # One row holding k movies, whatever the number of users.
    best = popularity(ratings).where(F.col("position") <= k).agg(
        F.sort_array(F.collect_list(F.struct(F.col("position").alias("rank"), F.col("movieId").cast("long").alias("movieId")))).alias("best")
    )
    others = users.join(known, "userId", "left_anti").join(F.broadcast(best)).select("userId", F.inline("best"))
    return own.unionByName(
        others.select("userId", "rank", F.lit("popular").alias("source"), "movieId", F.lit(None).cast("float").alias("score"))
    )


def similar_items(model: ALSModel, k: int = 10, block_items: int = 2048) -> DataFrame:
    """movieId, rank, similarId, similarity: each movie's k most similar ones by the cosine of their factors.

    Exact: movies are cut into blocks, every pair of blocks is one matrix product, and each keeps the k
    best of a movie. Movies without any factor are left out. Ties go to the smaller similarId.
    """
    items = model.itemFactors.where(F.exists("features", lambda x: x != 0))
    blocks = -(-items.count() // block_items)
    if not blocks:
        return items.sparkSession.createDataFrame([], "movieId bigint, rank int, similarId bigint, similarity double")
    packed = (
        items.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).agg(F.collect_list(F.struct("id", "features")).alias("i"))
        .select("block", F.col("i.id").alias("ids"), F.flatten("i.features").alias("factors"))
    )
    others = packed.select(F.col("ids").alias("other_ids"), F.col("factors").alias("other_factors"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def normalised(ids: pa.ListScalar, factors: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        matrix = factors.values.to_numpy().astype(np.float64).reshape(len(ids.values), -1)
        return ids.values.to_numpy(), matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("ids", "factors", "other_ids", "other_factors"))):
                (ids, own), (other_ids, other) = normalised(*row[:2]), normalised(*row[2:])
                cosine = np.clip(own @ other.T, -1, 1)
                cosine[ids[:, None] == other_ids] = -2
                best = np.argpartition(-cosine, min(k, len(other_ids)) - 1)[:, :k]
                found = np.take_along_axis(cosine, best, 1)
                keep = found >= -1
                columns = np.repeat(ids[:, None], best.shape[1], 1)[keep], other_ids[best][keep], found[keep]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2])], names=["movieId", "similarId", "similarity"])

    near = packed.join(others, "block").mapInArrow(compare, "movieId bigint, similarId bigint, similarity double")
    rank = F.row_number().over(Window.partitionBy("movieId").orderBy(F.desc("similarity"), "similarId"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("movieId", "rank", "similarId", "similarity")


def ranking_quality(model: ALSModel, train: DataFrame, holdout: DataFrame, k: int = 10, liked_from: float = 4.0) -> DataFrame:
    """method, users, hits, precision, recall: how many liked movies appear among k recommendations.

    A user likes the movies rated ``liked_from`` or more in some row of the holdout and never in training.
    All training users with a liked movie are judged. 'model' recommends its highest-scoring and
    'popular' the most rated movies, both without those that the user rated in training. Pairs that are
    needed several times are written to work tables.
    """
    pair = ["userId", "movieId"]
    seen = stored(train.select(*pair).distinct(), "rated-pairs")
    liked = stored(
        holdout.where(F.col("rating") >= liked_from).select(*pair).distinct()
        .join(seen, pair, "left_anti").join(seen.select("userId"), "userId", "left_semi"),
        "liked-pairs",
    )
    judged = stored(seen.join(liked.select("userId"), "userId", "left_semi"), "judged-pairs")
    by_model = liked.join(top_k_unseen(model, judged, k).select(*pair), pair).withColumn("method", F.lit("model"))
    # A movie is on a user's list of popular ones if fewer than k movies ahead of it are new to the user,
    # so no list has to be written out. One further down than k + the user's own movies can't be.
    places = popularity(seen).select("movieId", "position")
    most = judged.groupBy("userId").agg(F.count(F.lit(1)).alias("rated"))
    near = liked.join(places, "movieId").join(most, "userId").where(F.col("position") <= k + F.col("rated"))
    ahead = judged.join(places, "movieId").select("userId", F.col("position").alias("other"))
    by_popularity = (
        near.join(ahead, "userId").groupBy(*pair, "position").agg(F.count_if(F.col("other") < F.col("position")).alias("ahead"))
        .where(F.col("position") - F.col("ahead") <= k).select(*pair, F.lit("popular").alias("method"))
    )
    hits = by_model.unionByName(by_popularity).groupBy("userId", "method").agg(F.count(F.lit(1)).alias("hits"))
    methods = F.explode(F.array(F.lit("model"), F.lit("popular"))).alias("method")
    per_user = liked.groupBy("userId").agg(F.count(F.lit(1)).alias("liked")).select("userId", "liked", methods).join(hits, ["userId", "method"], "left")
    found = per_user.groupBy("method").agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"), F.avg(F.coalesce("hits", F.lit(0)) / F.col("liked")).alias("recall")
    )
    both = train.sparkSession.createDataFrame([("model",), ("popular",)], "method string")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return both.join(found, "method", "left").select("method", count("users"), count("hits"), (F.col("hits") / (k * F.col("users"))).alias("precision"), "recall")
