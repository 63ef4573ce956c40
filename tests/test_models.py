import math

import pytest
from pyspark.sql import functions as F

from tessera.ml import clusters as C
from tessera.ml import glass as GL
from tessera.ml import recommend as RC
from tessera.ml import texts as TX
from tessera.plans import movies as M
from tessera.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def latest(spark, mid_dir):
    return M.latest_ratings(read_table(spark, mid_dir, "movie_ratings")).select(
        "user_id", "item_id", "rating").persist()


@pytest.fixture(scope="module")
def als_model(latest):
    return RC.fit_ratings_model(latest)


def test_recommender_error_below_variance(latest, als_model):
    row = RC.recommender_error(latest, als_model).collect()[0]
    var = latest.agg(F.var_pop("rating")).collect()[0][0]
    assert row.n_pairs == latest.count()
    assert 0 <= row.mse < var


def test_predictions_cover_every_pair(latest, als_model):
    pred = RC.rating_predictions(latest, als_model)
    assert pred.count() == latest.count()
    assert pred.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    assert pred.select("user_id", "item_id", "rating").exceptAll(latest).count() == 0


def test_top_items_laws(latest, als_model):
    recs = RC.recommend_top_items(als_model).collect()
    n_items = latest.select("item_id").distinct().count()
    users = {r.user_id for r in latest.select("user_id").distinct().collect()}
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == users
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(10, n_items) + 1))
        assert len({r.item_id for r in rows}) == len(rows)
        preds = [r.prediction for r in rows]
        assert all(a >= b for a, b in zip(preds, preds[1:]))


def test_same_seed_same_model(latest, als_model):
    again = RC.fit_ratings_model(latest)
    a = RC.recommender_error(latest, als_model).collect()[0].mse
    b = RC.recommender_error(latest, again).collect()[0].mse
    assert a == pytest.approx(b, rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tree_beats_majority(spark, scale):
    samples = read_table(spark, data_dir(scale), "glass_samples")
    res = GL.tree_classification(samples).collect()[0]
    preds = GL.tree_predictions(samples)
    test = samples.where(~GL.is_training())
    majority = test.groupBy("class_id").count().agg(F.max("count")).collect()[0][0] / test.count()
    assert res.n_test == test.count()
    assert res.accuracy >= majority + 0.2
    assert res.error == pytest.approx(1 - res.accuracy)
    train_classes = {r.class_id for r in samples.where(GL.is_training()).select("class_id").distinct().collect()}
    assert {r.predicted_class for r in preds.collect()} <= train_classes
    hits = preds.where("predicted_class = class_id").count() / preds.count()
    assert hits == pytest.approx(res.accuracy)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bayes_matches_closed_form(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    assert_same_rows(GL.run_bayes_model_parameters(spark, folder), con,
                     GL.BAYES_MODEL_PARAMETERS_SQL, digits=9)
    assert_same_rows(GL.run_bayes_classification(spark, folder), con,
                     GL.BAYES_CLASSIFICATION_SQL, digits=9)


def test_bayes_predicts_class_ids_not_positions(spark):
    rows = [(i, 1.0, 1.0, 1.0, 1.0, 70.0, 0.1, 8.0, 0.0, 0.0, 7 if i % 2 else 2) for i in range(40)]
    samples = spark.createDataFrame(rows, "id bigint, ri double, na double, mg double, al double, "
                                          "si double, k double, ca double, ba double, fe double, "
                                          "class_id int")
    assert {r.predicted_class for r in GL.bayes_predictions(samples).collect()} <= {2, 7}


def test_kmeans_laws(spark, mid_dir):
    vectors = read_table(spark, mid_dir, "item_vectors")
    out = C.kmeans_assignments(vectors).collect()
    usable = C.usable_vectors(vectors).count()
    assert len(out) == usable == len({r.item_id for r in out})
    centres = {}
    for r in out:
        centres.setdefault(r.cluster, tuple(r.centre))
    assert len(centres) <= 10 and all(1 <= c <= 10 for c in centres)
    feats = {r.item_id: r.features for r in vectors.collect()}
    for r in out:
        x = feats[r.item_id]
        dist = {c: math.dist(x, v) for c, v in centres.items()}
        assert dist[r.cluster] <= min(dist.values()) + 1e-9


def test_cluster_examples(spark, mid_dir):
    rows = C.run_cluster_examples(spark, mid_dir).collect()
    per = {}
    for r in rows:
        per.setdefault(r.cluster, []).append(r.item_id)
    assert per and all(len(v) <= 5 for v in per.values())
    assert all(v == sorted(v) for v in per.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_classifier_laws(spark, scale):
    texts = read_table(spark, data_dir(scale), "training_texts")
    res = {r.split: r for r in TX.text_classification(texts).collect()}
    assert set(res) == {"train", "test"}
    assert res["train"].n_rows + res["test"].n_rows == texts.distinct().count()
    test_rows = TX.split_rows(texts).where("split = 'test'")
    majority = test_rows.groupBy("label").count().agg(F.max("count")).collect()[0][0] / test_rows.count()
    assert res["test"].accuracy > majority
    preds = TX.text_predictions(texts)
    assert preds.count() == res["test"].n_rows
    share = preds.where("prediction = label").count() / preds.count()
    assert share == pytest.approx(res["test"].accuracy)


def test_character_features_also_classify(spark, mid_dir):
    texts = read_table(spark, mid_dir, "training_texts")
    res = {r.split: r for r in TX.text_classification(texts, unit="char").collect()}
    test_rows = TX.split_rows(texts).where("split = 'test'")
    majority = test_rows.groupBy("label").count().agg(F.max("count")).collect()[0][0] / test_rows.count()
    assert res["test"].accuracy > majority


def test_top_items_equal_brute_force_over_factors(latest, als_model):
    import numpy as np
    users = {r.id: np.array(r.features) for r in als_model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in als_model.itemFactors.collect()}
    item_ids = sorted(items)
    matrix = np.stack([items[i] for i in item_ids])
    recs = {}
    for r in RC.recommend_top_items(als_model).collect():
        recs.setdefault(r.user_id, []).append((r.rank, r.item_id, r.prediction))
    for user, factors in users.items():
        scores = matrix.astype(np.float32) @ factors.astype(np.float32)
        order = sorted(range(len(item_ids)), key=lambda j: (-scores[j], item_ids[j]))[:10]
        got = sorted(recs[user])
        want_scores = [float(scores[j]) for j in order]
        assert [p for _, _, p in got] == pytest.approx(want_scores, rel=1e-4, abs=1e-4)
        assert {i for _, i, _ in got} <= set(item_ids)


def test_cluster_examples_equal_brute_force(spark, mid_dir):
    vectors = read_table(spark, mid_dir, "item_vectors")
    movies = {r.item_id: (r.title, r.genres) for r in read_table(spark, mid_dir, "movies").collect()}
    assigned = C.kmeans_assignments(vectors).collect()
    by_cluster = {}
    for r in assigned:
        by_cluster.setdefault(r.cluster, []).append(r.item_id)
    want = sorted((c, i + 1, item, *movies.get(item, (None, None)))
                  for c, ids in by_cluster.items() for i, item in enumerate(sorted(ids)[:5]))
    got = sorted(tuple(r) for r in C.cluster_examples(vectors, read_table(spark, mid_dir, "movies")).collect())
    assert got == want


def test_first_n_of_a_small_group(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (1, 2), (2, 9)], "cluster int, item_id int")
    rows = C.first_n_per_group(df, "cluster", [df.item_id], 5).collect()
    assert sorted((r.cluster, r.rank, r.item_id) for r in rows) == [(1, 1, 1), (1, 2, 2), (1, 3, 3),
                                                                    (2, 1, 9)]
