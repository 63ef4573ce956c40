"""Near-duplicate embeddings by randomised-rotation binary codes.

Random rotations turn a vector into a binary code: the signs of its rotated coordinates.
Groups of code bits gather the vectors that may be close.  There, codes are compared with
rounded coordinates: divided by a correction factor stored with the code (the product of the
unit vector with its own code), their product is an unbiased estimate of the inner product
with a known error bound.  Whole vectors are fetched only where a bound leaves a pair open, and
decide it exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.support import staged

MISSED = 1e-6  # chance that a pair just at the threshold shares no table's bucket
BOUND = 4.0  # error bound of an estimate, in standard deviations
BLOCK = 512  # vectors of a bucket compared with each other in one task's row
CODE = "struct<code: binary, sketch: binary, exact: binary>"
CODE_ARROW = pa.struct([("code", pa.binary()), ("sketch", pa.binary()), ("exact", pa.binary())])
LINKS = "array<struct<node: bigint, root: bigint, links: bigint>>"
LINKS_ARROW = pa.list_(pa.struct([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())]))


@lru_cache(maxsize=8)
def rotations(size: int, bits: int) -> np.ndarray:
    """Rows of as many random rotations of ``size`` dimensions as give ``bits`` signs."""
    random = np.random.default_rng(size)
    turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-bits // size))]
    return np.concatenate(turns)[:bits]


def table_shape(rows: int, threshold: float) -> tuple[int, int]:
    """(bits of a table's key, number of tables) for ``rows`` vectors.

    Keys grow with the number of vectors, so that chance meetings stay few; the number of
    tables then follows from MISSED."""
    bits = max(10, math.ceil(math.log2(max(rows, 2))))
    agree = (1 - math.acos(min(1.0, threshold)) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(MISSED) / math.log1p(-agree)))


def encoded(units: np.ndarray, bits: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Code (signs packed for each table) and sketch of unit vectors, one row of bytes each.

    A sketch is the correction factor, a scale and the coordinates behind the code's first
    signs, rounded to bytes by that scale."""
    turned = units @ rotations(units.shape[1], bits * tables).T
    code = np.packbits((turned > 0).reshape(len(units), tables, bits), axis=2).reshape(len(units), -1)
    seen = turned[:, :units.shape[1]]
    factor = np.abs(seen).sum(1) / math.sqrt(seen.shape[1])
    scale = np.abs(seen).max(1) / 127
    rounded = np.rint(seen / np.maximum(scale, 1e-30)[:, None]).astype(np.int8)
    numbers = np.stack([factor, scale], 1).astype("<f4")
    return code, np.concatenate([numbers.view(np.uint8), rounded.view(np.uint8)], 1)


def _codes(bits: int, tables: int):
    """Code, sketch and packed values of each vector; vectors of one length are turned together."""

    @F.arrow_udf(CODE)
    def encode(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
        out: list = [None] * len(lengths)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            values = flat[starts[rows][:, None] + np.arange(size)]
            code, sketch = encoded(values / np.linalg.norm(values, axis=1, keepdims=True), bits, tables)
            for i, *parts in zip(rows, code, sketch, values.astype("<f8")):
                out[i] = dict(zip(("code", "sketch", "exact"), (part.tobytes() for part in parts)))
        return pa.array(out, CODE_ARROW)

    return encode


def open_pairs(code: np.ndarray, sketch: np.ndarray, bits: int, size: int, threshold: float) -> np.ndarray:
    """Which pairs of vectors of ``size`` numbers may have an inner product of ``threshold`` or more.

    Each pair is estimated twice, with the code of either vector; both intervals must reach
    the threshold."""
    factor, scale = sketch[:, :8].copy().view("<f4").astype(np.float32).T
    rounded = sketch[:, 8:].view(np.int8).astype(np.float32) * scale[:, None]
    used = rounded.shape[1]
    signs = np.unpackbits(code.reshape(len(code), -1, -(-bits // 8)), axis=2)[:, :, :bits].reshape(len(code), -1)[:, :used]
    estimate = (signs * np.float32(2) - 1) @ rounded.T / (math.sqrt(used) * factor[:, None])
    error = BOUND * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(max(size - 1, 1))
    # Rounding moves a coordinate by half a scale at most, and the product by no more.
    reach = estimate + error[:, None] + (scale[None, :] * math.sqrt(used) / 2 / factor[:, None]) + 1e-5 >= threshold
    return reach & reach.T & ~np.eye(len(code), dtype=bool)


class Block:
    """Vectors of one bucket, and the pairs that are to be decided there.

    A pair belongs to the first table whose bucket it shares and, if the bucket has several
    blocks, to the block of its two parts."""

    def __init__(self, members: pa.StructArray, table: int, first: int, second: int, bits: int, threshold: float):
        def packed(name: str) -> np.ndarray:
            values = members.field(name).to_pylist()
            return np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1)

        self.node, self.packed = members.field("node").to_numpy(), packed
        self.copies = members.field("copies").to_numpy()
        code = packed("code")
        size = members.field("size")[0].as_py()
        self.open = open_pairs(code, packed("sketch"), bits, size, threshold)
        keys = code.reshape(len(code), -1, -(-bits // 8))
        for earlier in range(table if self.open.any() else 0):
            _, key = np.unique(keys[:, earlier], axis=0, return_inverse=True)
            self.open &= key.ravel()[:, None] != key.ravel()[None, :]
        if first != second:
            part = members.field("part").to_numpy()
            self.open &= part[:, None] != part[None, :]

    def candidates(self) -> list[int]:
        """The vectors with any open pair."""
        return self.node[self.open.any(1)].tolist()

    def links(self, threshold: float) -> list[dict]:
        """For each vector: its links, and the first vector that they reach."""
        units = self.packed("exact").view("<f8")
        units = units / np.linalg.norm(units, axis=1, keepdims=True)
        close = np.zeros(self.open.shape, bool)
        left, right = np.nonzero(np.triu(self.open))
        for start in range(0, len(left), 1 << 16):
            i, j = left[start:start + (1 << 16)], right[start:start + (1 << 16)]
            close[i, j] = np.einsum("ij,ij->i", units[i], units[j]) >= threshold
        close |= close.T
        root = np.arange(len(close))
        while True:
            lower = np.minimum(root, np.where(close, root[None, :], len(root)).min(1))
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        links = close @ self.copies
        return [{"node": int(self.node[i]), "root": int(self.node[root[i]]), "links": int(links[i])}
                for i in np.flatnonzero(links)]


def _of_blocks(bits: int, threshold: float, return_type: str, arrow_type: pa.DataType,
               take: Callable[[Block], list]):
    """A column function giving what ``take`` returns for each block."""

    @F.arrow_udf(return_type)
    def apply(tables: pa.Array, firsts: pa.Array, seconds: pa.Array, members: pa.Array) -> pa.Array:
        return pa.array([take(Block(block.values, *(x.as_py() for x in place), bits, threshold))
                         for block, *place in zip(members, tables, firsts, seconds)], arrow_type)

    return apply


def link_vectors(vectors: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id",
                 vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Rows of one label and length are linked at a cosine of ``threshold`` or more, always
    computed exactly; component_id is the smallest id that links reach, and kept marks the
    row that has it.  Equal vectors are merged first, so a large group of copies is one
    vector with a count.  A null label, and a vector that is null, empty, zero or holds a
    null or non-finite value, links with nothing.  Repeated rows are separate vectors."""
    norm = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.col(label).isNotNull() & (norm > 0) & (norm < float("inf"))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                          F.when(usable, F.col(vector)).alias("vector"))
    # Equal vectors are known by 128 bits of hash, so only these are shuffled with the ids.
    same = ["label", "hash", "other_hash"]
    keys = staged(rows.select("vec_id", "label", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("hash"),
                              F.xxhash64(F.lit(1), "vector").alias("other_hash")))
    valid = keys.where("hash is not null")
    merged = staged(valid.groupBy(same).agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
                    .withColumn("node", F.monotonically_increasing_id()))
    bits, tables = table_shape(merged.count(), threshold)
    hashed = (rows.where("vector is not null").withColumn("hash", F.xxhash64("vector"))
              .withColumn("other_hash", F.xxhash64(F.lit(1), "vector")).groupBy(same).agg(F.first("vector").alias("vector")))
    coded = (hashed.join(merged, same).select("node", "label", "copies", F.size("vector").alias("size"),
                                              _codes(bits, tables)("vector").alias("coded"))
             .select("node", "label", "copies", "size", "coded.*"))
    coded = staged(coded)
    width = -(-bits // 8)
    buckets = [F.xxhash64("label", "size", F.lit(t), F.substring("code", t * width + 1, width)) for t in range(tables)]
    keyed = staged(coded.select("node", F.posexplode(F.array(*buckets)).alias("table", "bucket")))
    parts = F.ceil(F.col("count") * 2 / BLOCK)
    shared = staged(keyed.groupBy("table", "bucket").count().where("count > 1")
                    .withColumn("parts", F.when(F.col("count") <= BLOCK, 1).otherwise(parts).cast("int")))
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    place = ["table", "first", "second"]
    members = (keyed.join(shared, ["table", "bucket"]).withColumn("part", part)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("node", "table", "bucket", "part", F.least("part", "other").alias("first"),
                       F.greatest("part", "other").alias("second")))

    def blocks(chosen: DataFrame, *columns: str) -> DataFrame:
        content = ["node", "copies", "size", "code", "sketch", *columns]
        return (chosen.join(coded.select(content), "node").groupBy("bucket", *place)
                .agg(F.collect_list(F.struct("part", *content)).alias("members")))

    candidates = _of_blocks(bits, threshold, "array<bigint>", pa.list_(pa.int64()), Block.candidates)
    left_open = staged(blocks(members).select("bucket", *place, F.explode(candidates(*place, "members")).alias("node")))
    decided = _of_blocks(bits, threshold, LINKS, LINKS_ARROW, lambda block: block.links(threshold))
    again = members.join(left_open, ["bucket", *place, "node"], "left_semi")
    found = staged(blocks(again, "exact").select(F.explode(decided(*place, "members")).alias("link")).select("link.*"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = staged(merged.join(links, "node", "left").join(roots, "node", "left")
                    .select(*same, "first_id", F.coalesce("component", "node").alias("component"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    lowest = staged(joined.groupBy("component").agg(F.min("first_id").alias("component_id")))
    groups = staged(joined.join(lowest, "component").select(*same, "n_links", "component_id"))
    linked = valid.join(groups, same).select("vec_id", "n_links", "component_id")
    alone = keys.where("hash is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                              F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
