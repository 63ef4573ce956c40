"""TF-IDF features and one-vs-rest logistic regression over the labelled news texts.

Identical rows count once.  The split is a hash of doc_ref (about 80% training), so
equal doc_refs share a split whatever the partitioning; IDF is fitted on the
training rows only, and both splits are scored by name.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import md5_bucket, tokenize
from tessera.plans.stories import usable_stories
from tessera.session import shared_dir, stable_key
from tessera.sources.tables import read_table, table_path
from tessera.streaming.runner import commit_attempt, committed_attempts, table_files

NUM_FEATURES = 300
ITERATIONS = 10
TOLERANCE = 1e-6
TRAIN_SHARE = 80  # percent of doc_ref hash buckets that train


def split_rows(texts: DataFrame, unit: str = "word") -> DataFrame:
    """Distinct rows with their terms and a 'train' or 'test' split from a doc_ref hash.

    Terms are white-space tokens (``unit='word'``) or single characters
    (``unit='char'``)."""
    split = F.when(md5_bucket("doc_ref", 100) < TRAIN_SHARE, "train").otherwise("test")
    terms = tokenize("text") if unit == "word" else F.regexp_extract_all(
        F.col("text"), F.lit("(?s)(.)"), 1)
    return texts.distinct().select("doc_ref", "text", "label", terms.alias("tokens"),
                                   split.alias("split"))


def text_pipeline(num_features: int = NUM_FEATURES) -> Pipeline:
    """Hashed term counts, IDF weights and one binary logistic regression per label."""
    classifier = LogisticRegression(maxIter=ITERATIONS, tol=TOLERANCE, regParam=0.0,
                                    fitIntercept=True)
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        OneVsRest(classifier=classifier, labelCol="label", featuresCol="features",
                  parallelism=4),
    ])


def fit_text_model(rows: DataFrame) -> PipelineModel:
    return text_pipeline().fit(rows.where(F.col("split") == "train"))


def scored_rows(texts: DataFrame, unit: str = "word") -> DataFrame:
    # OneVsRest caches its training input itself; nothing stays cached afterwards.
    rows = split_rows(texts, unit)
    model = fit_text_model(rows)
    return model.transform(rows).select("doc_ref", "label", "prediction", "split")


def text_classification(texts: DataFrame, unit: str = "word") -> DataFrame:
    """Rows, accuracy and error of the train and test splits."""
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return (scored_rows(texts, unit).groupBy("split")
                              .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(hit).alias("accuracy"))
                              .withColumn("error", 1.0 - F.col("accuracy")))


def text_predictions(texts: DataFrame) -> DataFrame:
    """Label and predicted label of every distinct test row."""
    return (scored_rows(texts).where(F.col("split") == "test")
                              .select("doc_ref", "label", "prediction"))


def stored_text_model(texts: DataFrame, folder: str) -> PipelineModel:
    """The model kept in ``folder``, fitted on all distinct labelled rows if there is none yet.

    It holds the IDF weights and the classifier.  A version counts once it is whole: its name
    is recorded after it is written, so an interrupted run leaves nothing half usable."""
    spark = texts.sparkSession
    versions = committed_attempts(spark, folder)
    if not versions:
        rows = texts.distinct().select("label", tokenize("text").alias("tokens"))
        model, version = text_pipeline().fit(rows), uuid.uuid4().hex
        model.save(f"{folder}/model={version}")
        commit_attempt(spark, folder, 0, version)
        versions = {0: version}
    return PipelineModel.load(f"{folder}/model={versions[0]}")


def classify_stories(model: PipelineModel, stories: DataFrame) -> DataFrame:
    """The label of every story; a story's label depends on its tokens alone."""
    tokens = stories.select("doc_id", F.coalesce(tokenize("story"), F.array().cast("array<string>")).alias("tokens"))
    return model.transform(tokens).select("doc_id", F.col("prediction").alias("label"))


def run_classify_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of every stored story by the stored model; new training texts make a new one."""
    files = table_files(spark, table_path(data_dir, "training_texts"))
    folder = shared_dir(spark, "models", "news_texts", stable_key(*files))
    model = stored_text_model(read_table(spark, data_dir, "training_texts"), folder)
    return classify_stories(model, usable_stories(read_table(spark, data_dir, "story_files")))


def run_text_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy of TF-IDF one-vs-rest classification."""
    return text_classification(read_table(spark, data_dir, "training_texts"))


def run_text_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted label of every held-out news text."""
    return text_predictions(read_table(spark, data_dir, "training_texts"))
