"""Movie-rating jobs: the current rating per pair, per-movie and per-genre figures.

``latest_ratings`` keeps one rating per (user, movie) with a ``max`` over a
(rated_at, rating) struct, which partial-aggregates on each map task; later jobs
reduce ratings per movie before joining the movie table, so the hot movie is one
row in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import trim_space
from tessera.sources.tables import read_table

NO_GENRES = "(no genres listed)"


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, item): latest rated_at, then the highest rating.

    Both steps keep fixed-width values, so they run as hash aggregations without a sort,
    and the second reuses the partitioning by user and item."""
    rated = ratings.where(F.col("rating").isNotNull()).repartition("user_id", "item_id")
    highest = rated.groupBy("user_id", "item_id", "rated_at").agg(F.max("rating").alias("rating"))
    return highest.groupBy("user_id", "item_id").agg(F.max_by("rating", "rated_at").alias("rating"),
                                                     F.max("rated_at").alias("rated_at"))


def per_item(latest: DataFrame) -> DataFrame:
    return (latest.groupBy("item_id")
                  .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("s")))


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Number and mean of current ratings per movie, with title and genres when known."""
    stats = per_item(latest_ratings(ratings)).withColumn("item_id", F.col("item_id").cast("bigint"))
    return (stats.join(movies.select("item_id", "title", "genres"), "item_id", "left")
                 .select("item_id", "title", "genres", "n_ratings",
                         (F.col("s") / F.col("n_ratings")).alias("avg_rating")))


def genre_list(c: str = "genres"):
    """Distinct trimmed genres of a ``|``-separated text; the no-genre marker gives none."""
    pieces = F.transform(F.split(F.col(c), r"\|", -1), lambda g: trim_space(g))
    return F.array_distinct(F.filter(pieces, lambda g: (g != F.lit("")) & (g != F.lit(NO_GENRES))))


def genre_rating_averages(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Number and mean of current ratings per genre (movies without a row are left out)."""
    stats = per_item(latest_ratings(ratings)).withColumn("item_id", F.col("item_id").cast("bigint"))
    genres = movies.select("item_id", F.explode(genre_list()).alias("genre"))
    return (stats.join(genres, "item_id", "inner")
                 .groupBy("genre")
                 .agg(F.sum("n_ratings").alias("n_ratings"),
                      (F.sum("s") / F.sum("n_ratings")).alias("avg_rating")))


def run_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rating of every (user, movie) pair."""
    return latest_ratings(read_table(spark, data_dir, "movie_ratings"))


def run_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean of current ratings per movie, with its details."""
    return movie_rating_stats(read_table(spark, data_dir, "movie_ratings"),
                              read_table(spark, data_dir, "movies"))


def run_genre_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean of current ratings per genre."""
    return genre_rating_averages(read_table(spark, data_dir, "movie_ratings"),
                                 read_table(spark, data_dir, "movies"))


# Reference SQL (DuckDB) over the raw tables.
LATEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC, rating DESC) AS rn
  FROM movie_ratings WHERE rating IS NOT NULL)
WHERE rn = 1
"""

MOVIE_RATING_STATS_SQL = f"""
SELECT CAST(l.item_id AS BIGINT) AS item_id, m.title, m.genres, count(*) AS n_ratings,
       avg(l.rating) AS avg_rating
FROM ({LATEST_RATINGS_SQL}) l LEFT JOIN movies m ON m.item_id = l.item_id
GROUP BY l.item_id, m.title, m.genres
"""

GENRE_RATING_AVERAGES_SQL = f"""
WITH g AS (
  SELECT DISTINCT item_id, trim(regexp_replace(unnest(string_split(genres, '|')), '^\\s+|\\s+$', '', 'g'))
         AS genre
  FROM movies)
SELECT g.genre, count(*) AS n_ratings, avg(l.rating) AS avg_rating
FROM ({LATEST_RATINGS_SQL}) l JOIN g ON g.item_id = l.item_id
WHERE g.genre <> '' AND g.genre <> '(no genres listed)'
GROUP BY g.genre
"""
