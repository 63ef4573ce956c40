"""Explicit-feedback matrix factorisation (ALS) over the current movie ratings.

ALS partitions users and items into blocks and exchanges factor blocks between
iterations, so the work is spread over executors; its lineage is cut every
``checkpointInterval`` iterations under the session's checkpoint directory.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml.top_products import top_products
from tessera.plans.movies import latest_ratings
from tessera.session import shared_dir
from tessera.sources.tables import read_table

RANK = 10
ITERATIONS = 10
REGULARISATION = 0.01
SEED = 20160101
TOP_ITEMS = 10
BLOCKS = 10


def fit_ratings_model(ratings: DataFrame, rank: int = RANK, iterations: int = ITERATIONS,
                      reg: float = REGULARISATION, seed: int = SEED,
                      blocks: int = BLOCKS) -> ALSModel:
    """Fit ALS on (user_id, item_id, rating) with a fixed seed, so a re-run gives the same model.

    The model depends on the number of user and item blocks, so that is a setting and does
    not follow the cluster; raise ``blocks`` to give a large cluster more tasks."""
    shared_dir(ratings.sparkSession)  # makes sure the checkpoint directory is set
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="user_id", itemCol="item_id",
              ratingCol="rating", coldStartStrategy="drop", seed=seed, checkpointInterval=5,
              numUserBlocks=blocks, numItemBlocks=blocks)
    return als.fit(ratings)


def rating_predictions(ratings: DataFrame, model: ALSModel) -> DataFrame:
    """Every rated pair with its rating and the model's prediction."""
    return (model.transform(ratings)
                 .select("user_id", "item_id", "rating",
                         F.col("prediction").cast("double").alias("prediction")))


def recommender_error(latest: DataFrame, model: ALSModel) -> DataFrame:
    """Pairs and mean squared error of the model on its own training ratings."""
    scored = rating_predictions(latest, model)
    return scored.agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"),
                      F.count(F.lit(1)).alias("n_pairs"))


def recommend_top_items(model: ALSModel, k: int = TOP_ITEMS) -> DataFrame:
    """The ``k`` highest-predicted items per user, ties by item id, ranked from 1.

    Every item counts, but a user is only scored with those whose factors are long enough, and
    point in a near enough direction, to be among the user's best."""
    return top_products(model.userFactors, model.itemFactors, k)


def recommender_selection(latest: DataFrame, ranks=(5, 10), regularisations=(0.01, 0.1)) -> DataFrame:
    """Error of every candidate model on held-out ratings, and which one to choose.

    A fifth of the pairs is held out.  Held-out pairs whose user or item has no training pair
    are cold: no model can rate them, so they are counted and left out of the errors.  The
    least error is chosen, then the smaller rank and regularisation; ``baseline_rmse`` is the
    error of always predicting the mean training rating."""
    spark = latest.sparkSession
    held_out = F.pmod(F.col("user_id").cast("bigint") + F.col("item_id"), F.lit(5)) == 0
    train, test = latest.where(~held_out).persist(), latest.where(held_out).persist()
    try:
        warm = (test.join(train.select("user_id").distinct(), "user_id", "left_semi")
                .join(train.select("item_id").distinct(), "item_id", "left_semi")).persist()
        n_train, mean = train.agg(F.count("*"), F.avg("rating")).first()
        n_test = test.count()
        n_warm, baseline = warm.agg(F.count("*"), F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()
        rows = []
        for rank, reg in product(ranks, regularisations):
            scored = rating_predictions(warm, fit_ratings_model(train, rank=rank, reg=reg))
            rmse = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
            rows.append((rank, reg, n_train, n_test, n_test - n_warm, rmse, baseline))
        warm.unpersist()
    finally:
        train.unpersist()
        test.unpersist()
    best = min(rows, key=lambda row: (row[5] is None, row[5] or 0.0, row[0], row[1]))  # null without warm pairs
    return spark.createDataFrame([(*row, row is best) for row in rows],
                                 "rank int, regularisation double, n_train bigint, n_test bigint, n_cold bigint, "
                                 "rmse double, baseline_rmse double, chosen boolean")


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(read_table(spark, data_dir, "movie_ratings")).select(
        "user_id", "item_id", "rating")


def run_recommender_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training error of a rank-10 ALS model on the current ratings."""
    latest = _latest(spark, data_dir)
    return recommender_error(latest, fit_ratings_model(latest))


def run_als_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ALS prediction for every rated (user, movie) pair."""
    latest = _latest(spark, data_dir)
    return rating_predictions(latest, fit_ratings_model(latest))


def run_recommend_top_items(spark: SparkSession, data_dir: str, k: int = TOP_ITEMS) -> DataFrame:
    """The ``k`` highest-predicted movies per user."""
    return recommend_top_items(fit_ratings_model(_latest(spark, data_dir)), k)


def run_recommender_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of four ALS settings on the current ratings, and the best one."""
    return recommender_selection(_latest(spark, data_dir).where(F.col("rating").isNotNull()))
