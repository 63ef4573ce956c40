"""Classifiers of glass samples: a depth-5 decision tree and multinomial naive Bayes.

Rows with ``id mod 10 < 6`` train, the rest test, so the split does not depend on
partitioning.  Labels are mapped to dense positions before fitting, so predicted
positions map back to the original class ids.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

FEATURES = ["ri", "na", "mg", "al", "si", "k", "ca", "ba", "fe"]
SEED = 20160101


def is_training(id_col: str = "id"):
    return (F.col(id_col) % 10) < 6


def class_positions(train: DataFrame) -> DataFrame:
    """Dense 0-based position of each class id present in the training rows, in id order.

    The table has one row per class, so it is small by construction."""
    classes = train.select("class_id").distinct()
    return classes.withColumn(
        "label", (F.dense_rank().over(Window.orderBy("class_id")) - 1).cast("double"))


def _labelled(samples: DataFrame, positions: DataFrame) -> DataFrame:
    return samples.join(F.broadcast(positions), "class_id", "left")


def fit_tree(train: DataFrame, max_depth: int = 5, max_bins: int = 32):
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, seed=SEED)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            tree]).fit(train)


def fit_bayes(train: DataFrame, smoothing: float = 1.0):
    bayes = NaiveBayes(labelCol="label", featuresCol="features", smoothing=smoothing,
                       modelType="multinomial")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            bayes]).fit(train)


def _predictions(samples: DataFrame, fit) -> DataFrame:
    train_rows = samples.where(is_training())
    positions = class_positions(train_rows)
    model = fit(_labelled(train_rows, positions))
    test_rows = samples.where(~is_training())
    predicted = model.transform(test_rows).select("id", "class_id", "prediction")
    back = positions.select(F.col("label").alias("prediction"),
                            F.col("class_id").alias("predicted_class"))
    return (predicted.join(F.broadcast(back), "prediction", "left")
                     .select("id", "class_id", "predicted_class"))


def accuracy_of(predictions: DataFrame) -> DataFrame:
    hit = (F.col("predicted_class") == F.col("class_id")).cast("double")
    return predictions.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("n_test"))


def tree_predictions(samples: DataFrame) -> DataFrame:
    """Predicted class of every test sample from a Gini tree (depth 5, 32 bins)."""
    return _predictions(samples, fit_tree)


def tree_classification(samples: DataFrame) -> DataFrame:
    """Held-out accuracy and error of the tree."""
    acc = accuracy_of(tree_predictions(samples))
    return acc.select("accuracy", (1.0 - F.col("accuracy")).alias("error"), "n_test")


def bayes_predictions(samples: DataFrame) -> DataFrame:
    """Predicted class of every test sample from multinomial naive Bayes (smoothing 1)."""
    return _predictions(samples, fit_bayes)


def bayes_classification(samples: DataFrame) -> DataFrame:
    """Held-out accuracy of naive Bayes."""
    return accuracy_of(bayes_predictions(samples))


def bayes_model_parameters(samples: DataFrame) -> DataFrame:
    """Log prior and per-feature log likelihood of each training class.

    The parameters are the fitted model's (classes x features numbers held by the
    model itself), laid out as rows and mapped back to class ids.
    """
    spark = samples.sparkSession
    train_rows = samples.where(is_training())
    positions = class_positions(train_rows)
    model = fit_bayes(_labelled(train_rows, positions)).stages[-1]
    prior = model.pi.toArray()
    theta = model.theta.toArray()
    rows = [(float(pos), FEATURES[j], float(prior[pos]), float(theta[pos][j]))
            for pos in range(len(prior)) for j in range(len(FEATURES))]
    params = spark.createDataFrame(rows, "label double, feature string, log_prior double, "
                                         "log_likelihood double")
    return (params.join(F.broadcast(positions), "label", "inner")
                  .select(F.col("class_id").cast("int").alias("class_id"), "feature", "log_prior",
                          "log_likelihood"))


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "glass_samples")


def run_tree_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and error of the depth-5 tree on glass samples."""
    return tree_classification(_samples(spark, data_dir))


def run_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree's predicted class of every held-out glass sample."""
    return tree_predictions(_samples(spark, data_dir))


def run_bayes_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of naive Bayes on glass samples."""
    return bayes_classification(_samples(spark, data_dir))


def run_bayes_model_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted naive Bayes log prior and log likelihoods per class."""
    return bayes_model_parameters(_samples(spark, data_dir))


# Reference SQL (DuckDB): the closed form of multinomial naive Bayes with smoothing 1.
_BAYES_PARAMS = """
WITH train AS (SELECT * FROM glass_samples WHERE id % 10 < 6),
long AS (
  SELECT class_id, f.feature, f.x FROM train,
  LATERAL (VALUES ('ri', ri), ('na', na), ('mg', mg), ('al', al), ('si', si), ('k', k),
                  ('ca', ca), ('ba', ba), ('fe', fe)) AS f(feature, x)),
cls AS (SELECT class_id, count(*) AS n_c FROM train GROUP BY class_id),
tot AS (SELECT count(*) AS n, count(DISTINCT class_id) AS k FROM train),
sums AS (SELECT class_id, feature, sum(x) AS s_cj FROM long GROUP BY class_id, feature),
sc AS (SELECT class_id, sum(s_cj) AS s_c FROM sums GROUP BY class_id),
params AS (
  SELECT s.class_id, s.feature, ln((c.n_c + 1.0) / (t.n + t.k)) AS log_prior,
         ln((s.s_cj + 1.0) / (sc.s_c + 9.0)) AS log_likelihood
  FROM sums s JOIN cls c USING (class_id) JOIN sc USING (class_id), tot t)
"""

BAYES_MODEL_PARAMETERS_SQL = _BAYES_PARAMS + """
SELECT CAST(class_id AS INTEGER) AS class_id, feature, log_prior, log_likelihood FROM params
"""

BAYES_CLASSIFICATION_SQL = _BAYES_PARAMS + """,
test AS (SELECT * FROM glass_samples WHERE id % 10 >= 6),
test_long AS (
  SELECT id, class_id AS truth, f.feature, f.x FROM test,
  LATERAL (VALUES ('ri', ri), ('na', na), ('mg', mg), ('al', al), ('si', si), ('k', k),
                  ('ca', ca), ('ba', ba), ('fe', fe)) AS f(feature, x)),
scores AS (
  SELECT t.id, t.truth, p.class_id, max(p.log_prior) + sum(t.x * p.log_likelihood) AS score
  FROM test_long t JOIN params p ON p.feature = t.feature
  GROUP BY t.id, t.truth, p.class_id),
best AS (
  SELECT id, truth, class_id,
         row_number() OVER (PARTITION BY id ORDER BY score DESC, class_id) AS rn
  FROM scores)
SELECT avg(CASE WHEN class_id = truth THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS n_test
FROM best WHERE rn = 1
"""
