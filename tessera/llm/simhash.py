"""Near-duplicate texts by SimHash fingerprints and covering bit masks.

A covering family for radius r maps each of the 64 bits to a vector of r+1 binary digits.
For every non-zero vector v, one mask keeps the bits whose vector has odd product with v.
At most r differing bits always leave one v that is orthogonal to all of them, so two
fingerprints within the radius agree on every kept bit of some mask: no pair is missed.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.support import broadcast_if_small, staged, text_function

SEED = 42
BLOCK = 1536  # fingerprints compared with each other at a time
SLICE = 1 << 18  # shingles hashed at a time
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def text_fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z is lower-cased and ASCII white space separates words.  A bit is set if it is set
    in more than half of the shingles' XXH64 values; a text with fewer words than a shingle
    is one shingle, and one without words has fingerprint zero."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    counts = np.zeros((8, 8), np.int64)
    for start in range(0, total, SLICE):
        some = words[start:min(start + SLICE, total) + shingle - 1]
        joined = map(b" ".join, zip(*(some[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64)
        parts = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
        for i in range(8):
            counts[i] += np.bincount(parts[:, i], minlength=256) @ BYTE_BITS
    return int(np.packbits(counts.ravel() * 2 > total, bitorder="little").view("<i8")[0])


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """The 2**(radius+1)-1 masks of a covering family over 64 bits, as signed integers."""
    vectors = np.random.default_rng(seed).permutation(64) % (1 << (radius + 1))
    masks = []
    for v in range(1, 1 << (radius + 1)):
        odd = np.bitwise_count(vectors & v) % 2 == 1
        masks.append(int(np.packbits(odd, bitorder="little").view("<i8")[0]))
    return masks


def _block_links(radius: int):
    """Links every fingerprint of a block to the first one that it reaches."""

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def link(blocks: pa.Array) -> pa.Array:
        out = []
        for block in blocks:
            prints = np.sort(np.array(block.as_py(), np.int64))
            near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= radius
            root = np.arange(len(prints), dtype=np.int32)
            while True:
                lower = np.where(near, root[None, :], np.int32(len(prints))).min(1)
                lower = lower[lower]
                if (lower == root).all():
                    break
                root = lower
            out.append([{"a": int(prints[i]), "b": int(prints[r])} for i, r in enumerate(root) if r != i])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return link


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one column, fingerprint, without repeats.  A bucket of more than BLOCK
    fingerprints is divided into parts, and each pair of parts is compared on its own, so no
    task holds more than a block and no pair is lost; only the links that connect leave it."""
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint")))
            for i, mask in enumerate(covering_masks(radius))]
    keyed = staged(prints.select("fingerprint", F.explode(F.array(*keys)).alias("bucket")))
    shared = staged(keyed.groupBy("bucket").count().where("count > 1")
                    .select("bucket", F.when(F.col("count") <= BLOCK, 1)
                            .otherwise(F.ceil(F.col("count") * 3 / BLOCK)).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    blocks = (keyed.join(shared, "bucket").withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .groupBy("bucket", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
              .agg(F.collect_list("fingerprint").alias("prints")))
    return blocks.select(F.explode(_block_links(radius)("prints")).alias("link")).select("link.*").distinct()


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Rows whose fingerprints differ in at most ``radius`` bits are linked; component_id is
    the smallest id that links reach.  Equal fingerprints are merged before any comparison,
    so exact copies cost nothing more.  A null text counts as empty, and all rows without
    words share fingerprint zero.  Repeated rows each get their row; a null id is returned
    as it is, and a group holding only null ids has a null component_id."""
    fingerprint = text_function(lambda: lambda t: text_fingerprint(t, shingle), "bigint", pa.int64())
    prints = staged(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text)).alias("fingerprint")))
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = staged(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
                    .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    lowest = staged(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    groups = staged(rooted.join(lowest, "root").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near copies: that with the smallest id.

    Repeated rows of that id count as one.  A group without any id keeps one row for each
    of its fingerprints."""
    groups = simhash_groups(docs, shingle, radius, doc_id, text)
    ids = staged(groups.groupBy("doc_id").agg(
        F.count("*").alias("copies"),
        F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first")))
    # Fewer ids leave than stay; up to a million of them are sent to the texts, not the reverse.
    leaving = staged(ids.where("not first or copies > 1").select(F.col("doc_id").alias(doc_id)))
    kept = docs.join(broadcast_if_small(leaving), doc_id, "left_anti").where(F.col(doc_id).isNotNull()).select(docs.columns)
    several = ids.where("first and (copies > 1 or doc_id is null)").select("doc_id")
    if several.isEmpty():
        return kept
    fingerprint = text_function(lambda: lambda t: text_fingerprint(t, shingle), "bigint", pa.int64())
    firsts = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .select(F.col("doc_id").alias("key"), F.col("fingerprint").alias("print")).distinct())
    again = (docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"),
                         fingerprint(F.col(text)).alias("fingerprint"))
             .join(several, F.col("id").eqNullSafe(several["doc_id"]), "left_semi")
             .join(firsts, F.col("id").eqNullSafe(firsts["key"])
                   & (F.col("fingerprint") == firsts["print"]), "left_semi")
             .groupBy("id", "fingerprint").agg(F.first("row").alias("row")))
    return kept.unionByName(again.select("row.*"))
