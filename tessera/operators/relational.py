"""Reusable DataFrame operators.

Each operator is written so that Spark can pre-aggregate before a shuffle
(``min``/``max`` over structs instead of windows where only one row per key is
wanted) and never gathers an unbounded group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans it as a per-partition top-k
    followed by a merge of at most ``k`` rows per partition (``TakeOrderedAndProject``)."""
    return df.orderBy(*order).limit(k)


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number a result whose size is bounded (a top-k output) from 1 in ``order``."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str], latest: bool = False) -> DataFrame:
    """One row per key: the smallest (or, with ``latest``, the largest) ``order`` tuple.

    Implemented as ``min``/``max`` of a struct so partial aggregation runs before the
    shuffle and a hot key costs one row per map task.  Null order values sort first.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    agg = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in list(order) + list(values)
                                  if c not in keys])


def first_n_per_group(df: DataFrame, key: str, order: Sequence[Column], n: int,
                      rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group; Spark adds a partial ``WindowGroupLimit``
    before the shuffle so at most ``n`` rows per group leave each map task."""
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .filter(F.col(rank_col) <= n))


def group_collect(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str], name: str = "items") -> DataFrame:
    """One row per key with its (order, values) structs as a list sorted by ``order``.

    Only for groups bounded by construction (at most one entry per hash bucket, per
    token of a row, per model class); unbounded groups are ranked or aggregated
    instead, never gathered into one task."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(packed)).alias(name))


def distinct_keys(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Distinct non-null values of an expression, as a one-column key table."""
    return df.select(key.alias(name)).where(F.col(name).isNotNull()).distinct()


def computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    Filters on a plain derived column are pushed below it with the expression copied
    in, so an expensive expression (HTML extraction, tokenising) would run once per
    reference.  A one-element generator yields a new column that predicates cannot
    be pushed through, so the expression runs exactly once."""
    return df.select("*", F.explode(F.array(expr)).alias(name))
