"""Weighted degree and importance of the vertices of a directed edge list.

Vertex names are trimmed of surrounding blanks and tabs.  Sums are partial-
aggregated on each map task, so a vertex receiving a large share of all edges
sends one row per task to the shuffle.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import trim_id
from tessera.operators.relational import rank_rows, top_k
from tessera.session import shared_dir
from tessera.sources.sinks import write_sorted
from tessera.sources.tables import read_table

TOP_K = 10


def weighted_degree(edges: DataFrame, end: str) -> DataFrame:
    """Total weight per ``end`` vertex ('src' or 'dst') over edges with a weight."""
    return (edges.where(F.col("weight").isNotNull())
                 .groupBy(trim_id(end).alias(end))
                 .agg(F.sum("weight").cast("bigint").alias("total_weight")))


def weighted_in_degree(edges: DataFrame) -> DataFrame:
    """Total incoming weight per vertex, sorted by vertex name."""
    return weighted_degree(edges, "dst").orderBy("dst")


def weighted_out_degree(edges: DataFrame) -> DataFrame:
    """Total outgoing weight per vertex, sorted by vertex name."""
    return weighted_degree(edges, "src").orderBy("src")


def top_weighted_vertices(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` vertices with the largest incoming weight, ranked from 1."""
    order = [F.desc("total_weight"), F.asc("dst")]
    best = top_k(weighted_degree(edges, "dst"), order, k)
    return rank_rows(best, order).select("rank", "dst", "total_weight")


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, error: float = 4e-4) -> DataFrame:
    """Importance of every vertex: (vertex, pagerank), which sums to 1.

    A vertex passes ``damping`` of its value on along its outgoing edges by weight, or to all
    vertices alike if it has none; the rest is spread evenly.  Edges without a positive weight
    do not count.  No value is off by more than twice ``error`` of itself.

    The solution is a sum of steps, each the last one passed on.  If all vertices' steps shrink
    by factors between ``low`` and ``high``, so do all later ones, which bounds the rest of the
    sum from both sides; their middle is added at the end.  Should the factors never settle, as
    in graphs that alternate, the weight left in the last step bounds the rest, too.  Every
    step is stored, so a lost executor repeats one at most."""
    spark = edges.sparkSession
    folder = shared_dir(spark, "pagerank", uuid.uuid4().hex)

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    weights = (edges.where("weight > 0").groupBy(trim_id("src").alias("src"), trim_id("dst").alias("dst"))
               .agg(F.sum(F.col("weight").cast("double")).alias("weight")))
    weights = stored(weights, "weights")
    totals = weights.groupBy("src").agg(F.sum("weight").alias("total"))
    links = stored(weights.join(totals, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")), "links")
    vertices = stored(links.select(F.col("src").alias("vertex"), F.lit(1).alias("out"))
                      .union(links.select("dst", F.lit(0))).groupBy("vertex").agg((F.max("out") == 0).alias("last")), "vertices")
    number, lasting = vertices.agg(F.count("*"), F.count_if("last")).first()
    if not number:
        return vertices.select("vertex", F.lit(0.0).alias("pagerank"))
    start, lost = F.lit((1 - damping) / number), (1 - damping) / number * lasting
    state = vertices.select("vertex", "last", start.alias("sum"), start.alias("step"), F.lit(None).cast("double").alias("factor"))
    for turn in count(1):
        passed = (links.join(state.select(F.col("vertex").alias("src"), "step"), "src")
                  .groupBy(F.col("dst").alias("vertex")).agg(F.sum(F.col("share") * F.col("step")).alias("passed")))
        step = damping * (F.coalesce("passed", F.lit(0.0)) + lost / number)
        state = stored(state.join(passed, "vertex", "left").select(
            "vertex", "last", (F.col("sum") + step).alias("sum"), step.alias("step"),
            F.when(F.col("step") > 0, step / F.col("step")).alias("factor")), f"step={turn}")
        low, high, left, least, most, lost = state.agg(
            F.min("factor"), F.max("factor"), F.sum("step"), F.min("sum"), F.max(F.col("step") / F.col("sum")),
            F.sum(F.when(F.col("last"), F.col("step")).otherwise(0.0))).first()
        if high < 1 and most * (high / (1 - high) - low / (1 - low)) / 2 <= error:
            rest = (high / (1 - high) + low / (1 - low)) / 2
            break
        if left * damping / (1 - damping) <= error * least:
            rest = 0.0
            break
    value = F.col("sum") + rest * F.col("step")
    total = state.agg(F.sum(value)).first()[0]
    return state.select("vertex", (value / total).alias("pagerank"))


def write_in_degree(edges: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the sorted incoming totals as tab-separated lines."""
    write_sorted(weighted_degree(edges, "dst"), [F.col("dst")], path, mode=mode)


def run_weighted_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total incoming edge weight per vertex, sorted by vertex."""
    return weighted_in_degree(read_table(spark, data_dir, "graph_edges"))


def run_weighted_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total outgoing edge weight per vertex, sorted by vertex."""
    return weighted_out_degree(read_table(spark, data_dir, "graph_edges"))


def run_weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every vertex of the edge list."""
    return weighted_pagerank(read_table(spark, data_dir, "graph_edges"))


def run_top_weighted_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vertices with the most incoming weight, ranked."""
    return top_weighted_vertices(read_table(spark, data_dir, "graph_edges"))


# Reference SQL (DuckDB) over the raw tables.
WEIGHTED_IN_DEGREE_SQL = """
SELECT trim(dst, ' ' || chr(9)) AS dst, CAST(sum(weight) AS BIGINT) AS total_weight
FROM graph_edges WHERE weight IS NOT NULL GROUP BY 1 ORDER BY 1
"""

WEIGHTED_OUT_DEGREE_SQL = """
SELECT trim(src, ' ' || chr(9)) AS src, CAST(sum(weight) AS BIGINT) AS total_weight
FROM graph_edges WHERE weight IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOP_WEIGHTED_VERTICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_weight DESC, dst) AS INTEGER) AS rank,
       dst, total_weight
FROM ({WEIGHTED_IN_DEGREE_SQL}) ORDER BY total_weight DESC, dst LIMIT 10
"""
