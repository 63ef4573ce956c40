"""Exact top-k inner products between two tables of factor vectors.

A product is at most the product of both lengths, and less the more the directions differ.
So few items can be among a user's best: a first look at the longest item vectors shows what
score the user's k-th best has at least, users of like direction form a block, and a block is
sent only the items that may reach that score for one of its users.  Those are scored one by
one.  Nothing is lost by this, and where lengths and directions say little, the blocks simply
get more items, in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import first_n_per_group, top_k
from tessera.session import shared_dir

LONGEST = 1024  # item vectors of the first look
DIRECTIONS = 1024  # most directions by which users are grouped
BLOCK = 2048  # most users of a block
PAIRS = 1 << 20  # about as many products are held at a time
PLACED = "id int, features array<float>, direction int, least float"
BLOCKS = "block int, users binary, vectors binary, leasts binary, centre array<float>, radius float, least float"
WANTED = "block int, items binary, item_vectors binary"
SCORED = "user_id int, item_id int, prediction float"


def _length():
    return F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _collected(table: DataFrame) -> np.ndarray:
    return np.array([row.features for row in table.select("features").collect()], np.float32)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; zero vectors stay zero."""
    lengths = _lengths(vectors)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None]


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)


def _placed(longest: np.ndarray, directions: np.ndarray, k: int):
    """Gives each user its direction and what its k-th best score is at least, for a vector of length one."""
    # Covers the rounding of products, here and where they are compared.
    slack = 8 * longest.shape[1] * np.finfo(np.float32).eps * _lengths(longest).max()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(_matrix(batch["features"]))
            least = np.full(len(units), -np.inf, np.float32)
            if len(longest) >= k:
                least = np.partition(units @ longest.T, -k, axis=1)[:, -k] - np.float32(slack)
            least[~units.any(axis=1)] = np.inf  # zero vectors need no products
            direction = np.argmax(units @ directions.T, axis=1)
            yield pa.record_batch([batch["id"], batch["features"], pa.array(direction, pa.int32()),
                                   pa.array(least, pa.float32())], ["id", "features", "direction", "least"])

    return place


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs users that follow each other in one direction; a block is named by its first user."""
    schema = pa.schema([("block", pa.int32()), ("users", pa.binary()), ("vectors", pa.binary()), ("leasts", pa.binary()),
                        ("centre", pa.list_(pa.float32())), ("radius", pa.float32()), ("least", pa.float32())])
    for batch in batches:
        ids, vectors, least = batch["id"].to_numpy(), _matrix(batch["features"]), batch["least"].to_numpy()
        turns = np.flatnonzero(np.diff(batch["direction"].to_numpy())) + 1
        rows = []
        for part in np.split(np.arange(len(ids)), turns):
            for start in range(0, len(part), BLOCK):
                own = part[start:start + BLOCK]
                units = _units(vectors[own])
                centre = units.mean(axis=0)
                rows.append((ids[own[0]], ids[own].tobytes(), vectors[own].tobytes(), least[own].tobytes(),
                             centre, _lengths(units - centre).max(), least[own].min()))
        if rows:
            yield _batch(schema, *zip(*rows))


def _wanted(names: np.ndarray, centres: np.ndarray, radii: np.ndarray, leasts: np.ndarray):
    """Sends each item to the blocks where it may be among a user's best."""
    schema = pa.schema([("block", pa.int32()), ("items", pa.binary()), ("item_vectors", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch["id"].to_numpy(), _matrix(batch["features"])
            lengths = _lengths(vectors)
            long = lengths >= leasts.min()
            ids, vectors, lengths = ids[long], vectors[long], lengths[long]
            for start in range(0, len(names), 128):
                some = slice(start, start + 128)
                most = centres[some] @ vectors.T + radii[some, None] * lengths
                reach = np.minimum(most, lengths) >= leasts[some, None]
                rows = [(name, ids[own].tobytes(), vectors[own].tobytes())
                        for name, own in zip(names[some], reach) if own.any()]
                if rows:
                    yield _batch(schema, *zip(*rows))

    return send


def _best(k: int):
    """Scores a block's users with the items sent to it and keeps the k best of each user."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch[name] for name in ("users", "vectors", "leasts", "items", "item_vectors"))):
                users, vectors, leasts, items, item_vectors = (value.as_buffer() for value in row)
                users, items = np.frombuffer(users, np.int32), np.frombuffer(items, np.int32)
                vectors = np.frombuffer(vectors, np.float32).reshape(len(users), -1)
                item_vectors = np.frombuffer(item_vectors, np.float32).reshape(len(items), -1)
                units, leasts = _units(vectors), np.frombuffer(leasts, np.float32)[:, None]
                step = -(-PAIRS // len(items))
                for start in range(0, len(users), step):
                    some = slice(start, start + step)
                    reached = np.flatnonzero(units[some] @ item_vectors.T >= leasts[some])
                    user, item = np.divmod(reached, len(items))
                    user += start
                    # Added up in the order in which the model itself predicts a rating.
                    total = np.zeros(len(user), np.float32)
                    for left, right in zip(vectors.T, item_vectors.T):
                        total += left[user] * right[item]
                    order = np.lexsort((items[item], -total, user))
                    user, item, total = user[order], item[order], total[order]
                    best = np.arange(len(user)) - np.searchsorted(user, user) < k
                    yield pa.record_batch([users[user[best]], items[item[best]], total[best]],
                                          ["user_id", "item_id", "prediction"])

    return score


def top_products(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, item_id, prediction): the ``k`` items with the largest products for every user.

    Both tables hold (id int, features array<float>), each id once.  Equal products are
    ranked by item id, also at the last rank."""
    shared_dir(users.sparkSession)  # makes sure the checkpoint directory is set
    # Equal vectors always tie, so only the first k of them can be among the best.
    unlike = first_n_per_group(items, "features", [F.col("id")], k).select("id", "features")
    longest = _collected(top_k(unlike, [F.desc(_length()), F.col("id")], LONGEST))
    some = min(DIRECTIONS, 1 + 2 * users.count() // BLOCK)
    directions = _units(_collected(top_k(users, [F.xxhash64("id"), F.col("id")], some)))
    near = ["direction", "least", "id"]
    blocks = (users.mapInArrow(_placed(longest, directions, k), PLACED)
              .repartitionByRange(*near).sortWithinPartitions(*near).mapInArrow(_blocks, BLOCKS).checkpoint())
    # One short row for each block goes to the items.
    names, centres, radii, leasts = zip(*blocks.select("block", "centre", "radius", "least").collect())
    bounds = np.array(names, np.int32), *(np.array(x, np.float32) for x in (centres, radii, leasts))
    scored = (unlike.mapInArrow(_wanted(*bounds), WANTED)
              .join(blocks.select("block", "users", "vectors", "leasts"), "block").mapInArrow(_best(k), SCORED))
    # A zero vector has the product zero with every item.
    tied = (users.where(_length() == 0).select(F.col("id").alias("user_id"))
            .crossJoin(F.broadcast(top_k(items, [F.col("id")], k).select(F.col("id").alias("item_id"))))
            .withColumn("prediction", F.lit(0.0).cast("float")))
    best = first_n_per_group(scored.unionByName(tied), "user_id", [F.desc("prediction"), F.col("item_id")], k)
    return best.select("user_id", "rank", "item_id", F.col("prediction").cast("double").alias("prediction"))
