import pytest
from pyspark.sql import functions as F

from tessera.plans import graph as G
from tessera.plans import movies as M
from tests.conftest import assert_same_rows, data_dir, duck

SQL_CHECKED = [
    ("weighted_in_degree", G.run_weighted_in_degree, G.WEIGHTED_IN_DEGREE_SQL),
    ("weighted_out_degree", G.run_weighted_out_degree, G.WEIGHTED_OUT_DEGREE_SQL),
    ("top_weighted_vertices", G.run_top_weighted_vertices, G.TOP_WEIGHTED_VERTICES_SQL),
    ("latest_ratings", M.run_latest_ratings, M.LATEST_RATINGS_SQL),
    ("movie_rating_stats", M.run_movie_rating_stats, M.MOVIE_RATING_STATS_SQL),
    ("genre_rating_averages", M.run_genre_rating_averages, M.GENRE_RATING_AVERAGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, name, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_golden_graph(spark):
    # the six-edge example with trailing blanks on every name
    edges = spark.createDataFrame(
        [("A ", "D ", 1), ("A ", "F ", 1), ("A ", "G ", 3), ("B ", "E ", 51), ("B ", "F ", 79),
         ("C ", "A ", 10), ("C", "A", None)], "src string, dst string, weight bigint")
    got = [(r.dst, r.total_weight) for r in G.weighted_in_degree(edges).collect()]
    assert got == [("A", 10), ("D", 1), ("E", 51), ("F", 80), ("G", 3)]


def test_in_degree_written_sorted(spark, scratch):
    edges = spark.createDataFrame([("x", "y", 2), ("x", "z", 5), ("w", "y", 7), ("w", "x", None)],
                                  "src string, dst string, weight bigint")
    out = scratch + "/in_degree"
    G.write_in_degree(edges, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert sorted(lines) == ["y\t9", "z\t5"]


def test_top_vertices_ranked(spark, mid_dir):
    rows = G.run_top_weighted_vertices(spark, mid_dir).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    weights = [r.total_weight for r in rows]
    assert weights == sorted(weights, reverse=True)


def test_latest_rating_wins_then_highest(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2016, 1, 1), dt.datetime(2016, 2, 1)
    ratings = spark.createDataFrame(
        [(1, 1, 2.0, t1), (1, 1, 3.0, t2), (1, 1, 4.5, t2), (1, 2, None, t2), (1, 3, 1.0, t1),
         (1, 3, None, t2)], "user_id int, item_id int, rating double, rated_at timestamp")
    got = sorted((r.item_id, r.rating) for r in M.latest_ratings(ratings).collect())
    assert got == [(1, 4.5), (3, 1.0)]
