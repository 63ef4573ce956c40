"""Connected components of a link table, computed by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.support import staged


def _stars(links: DataFrame) -> DataFrame:
    """One round: link larger neighbours to the smallest one, then parents likewise."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = staged(both.groupBy("high").agg(F.least("high", F.min("low")).alias("least")))
    larger = staged(both.join(least, "high").where("low > high")
                    .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
    least = staged(larger.groupBy("high").agg(F.min("low").alias("least")))
    joined = larger.join(least, "high")
    return staged(joined.select("high", F.col("least").alias("low"))
                  .unionByName(joined.where("low > least").select(F.col("low").alias("high"),
                                                                  F.col("least").alias("low")))
                  .distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, any integer ids).

    The component is its smallest node.  Alternating star rounds halve the distance to
    that node; only the links stay, as staged tables, and the driver sees their number
    and a checksum.  Loops and repeated edges change nothing; no edges give no rows."""
    links = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                                F.least("a", "b").alias("low")).distinct())
    seen = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == seen:
            break
        seen, links = now, _stars(links)
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
