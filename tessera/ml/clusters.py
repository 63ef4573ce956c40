"""K-means clustering of item rating vectors and example movies per cluster."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import first_n_per_group
from tessera.sources.tables import read_table

K = 10
ITERATIONS = 10
DIMENSIONS = 24
EXAMPLES = 5
SEED = 20160101


def usable_vectors(item_vectors: DataFrame, dims: int = DIMENSIONS) -> DataFrame:
    """Items whose vector holds exactly ``dims`` non-null numbers, as ML vectors."""
    complete = (F.size("features") == dims) & F.forall("features", lambda x: x.isNotNull())
    return item_vectors.where(complete).select(
        "item_id", array_to_vector("features").alias("vector"))


def kmeans_assignments(item_vectors: DataFrame, k: int = K, iterations: int = ITERATIONS,
                       seed: int = SEED) -> DataFrame:
    """Cluster (numbered from 1) and centre of every usable item.

    The item id is not a feature.  The centres are the model's own k vectors; they
    join the assignments as a broadcast table of k rows.
    """
    spark = item_vectors.sparkSession
    vectors = usable_vectors(item_vectors)
    model = KMeans(k=k, maxIter=iterations, initMode="random", seed=seed,
                   featuresCol="vector", predictionCol="position").fit(vectors)
    centres = spark.createDataFrame(
        [(i + 1, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>")
    assigned = model.transform(vectors).select(
        "item_id", (F.col("position") + 1).cast("int").alias("cluster"))
    return assigned.join(F.broadcast(centres), "cluster", "inner").select(
        "item_id", "cluster", "centre")


def cluster_examples(item_vectors: DataFrame, movies: DataFrame, n: int = EXAMPLES) -> DataFrame:
    """The first ``n`` items (by id) of each cluster with title and genres (null if unknown).

    At most k x n example rows exist, so they are broadcast to filter the movie table
    before the final join.
    """
    assigned = kmeans_assignments(item_vectors)
    examples = first_n_per_group(assigned, "cluster", [F.col("item_id")], n).select(
        "cluster", "rank", "item_id")
    details = movies.join(F.broadcast(examples.select("item_id")), "item_id", "left_semi")
    return (examples.join(details, "item_id", "left")
                    .select("cluster", "rank", "item_id", "title", "genres"))


def run_kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and centre of every complete item vector (k = 10)."""
    return kmeans_assignments(read_table(spark, data_dir, "item_vectors"))


def run_cluster_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five example movies with details per cluster."""
    return cluster_examples(read_table(spark, data_dir, "item_vectors"),
                            read_table(spark, data_dir, "movies"))
