"""Prefix trie of conversations: which openings they share, and the words that sharing saves.

Conversations become rows of turn ids and are dealt into ranges of their sorted order.  Each
range is a padded matrix, sorted by numpy.  Column change masks, accumulated with OR, tell how
many turns a row shares with the row before it, and so where the nodes of every depth start;
``reduceat`` then adds up all nodes of a depth at once.  A node whose rows lie in several
ranges is put together from their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.support import broadcast_if_small, staged

RANGE_ROWS, RANGE_TURNS = 1 << 16, 1 << 19  # conversations and turns in one range, about
WIDTH = 32  # turns of each conversation that stand in the padded matrix at a time
NO_ENDS = hashlib.sha256().hexdigest()
NODES = pa.schema([("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
                   ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("path", pa.binary()),
                   ("parent_path", pa.binary()), ("part", pa.int64()), ("ends", pa.string())])
NODES_TYPE = ("depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
              "n_leaves bigint, saved_tokens bigint, ends_sha256 string, path binary, parent_path binary, "
              "part bigint, ends string")


def turn_sequences(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """(conv_id, turns) with the turns of each conversation in order, as ids and word counts.

    A turn's id is a 128-bit hash of its role and text, so texts are never shuffled.  Null
    turn numbers come first, equal ones in the order of the ids; a null role or text counts
    as empty.  Rows without a conversation are passed over.  The ids of one conversation, 24
    bytes a turn, have to fit in a task."""
    said = [F.coalesce(F.col(name), F.lit("")) for name in (role, text)]
    keys = turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
        F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words")).alias("key"))
    return (keys.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.array_sort(F.collect_list("key")).alias("keys"))
            .select("conv_id", F.transform("keys", lambda key: F.struct(key["a"], key["b"], key["words"])).alias("turns")))


class Rows:
    """The conversations of one range in sorted order, with what each shares with the one before."""

    def __init__(self, conv_id: np.ndarray, start: np.ndarray, ids: np.ndarray):
        self.conv_id, self.start, self.length = conv_id, start[:-1], np.diff(start)
        order = np.lexsort(ids.T[::-1])
        new = np.ones(len(ids), np.int32)
        new[1:] = (ids[order[1:]] != ids[order[:-1]]).any(1)
        self.ids = np.empty(len(ids), np.int32)  # small numbers in the order of the ids; 0 is padding
        self.ids[order] = np.cumsum(new)
        self.order = self.sort()
        self.shared = self.compare()

    def padded(self, rows: np.ndarray, first: int) -> np.ndarray:
        """Turns ``first`` to ``first`` + WIDTH of some rows, with zeros behind their ends."""
        columns = first + np.arange(min(WIDTH, int(self.length[rows].max()) - first))
        inside = columns < self.length[rows][:, None]
        matrix = np.zeros(inside.shape, np.int32)
        matrix[inside] = self.ids[(self.start[rows][:, None] + columns)[inside]]
        return matrix

    def sort(self) -> np.ndarray:
        """Rows by turns, a shorter one before those that go on, and then by conversation.

        Long rows that are equal so far are sorted again by their next turns."""
        order = np.lexsort((self.conv_id, self.length > 0))
        group, first = np.zeros(len(order), np.int64), 0
        places = np.flatnonzero(self.length[order] > 0)
        while len(places):
            rows = order[places]
            matrix = self.padded(rows, first)
            first += WIDTH
            by = np.lexsort((self.length[rows] > first, *matrix.T[::-1], group[rows]))
            rows, matrix = rows[by], matrix[by]
            new = (matrix[1:] != matrix[:-1]).any(1) | (group[rows[1:]] != group[rows[:-1]])
            group[rows[1:]], group[rows[0]] = np.cumsum(new) + 1, 1
            order[places] = rows
            places = places[self.length[rows] > first]
        return order

    def compare(self) -> np.ndarray:
        """How many first turns each sorted row shares with the one before; -1 for the first row."""
        shared = np.zeros(len(self.order), np.int64)
        shared[0] = -1
        pairs, first = np.arange(1, len(self.order)), 0
        while len(pairs := pairs[np.minimum(*(self.length[self.order[pairs - i]] for i in (0, 1))) > first]):
            both = self.padded(np.concatenate([self.order[pairs - 1], self.order[pairs]]), first)
            before, row = both[:len(pairs)], both[len(pairs):]
            changed = np.logical_or.accumulate((before != row) | (row == 0), axis=1)
            shared[pairs] += (~changed).sum(1)
            first += WIDTH
            pairs = pairs[~changed[:, -1]]
        return shared


def _paths(ids: np.ndarray) -> Iterator[bytes]:
    """A key for each beginning of a row of turn ids, the empty one included."""
    digest = xxhash.xxh3_128()
    yield digest.digest()
    for turn in ids:
        digest.update(turn.tobytes())
        yield digest.digest()


def range_nodes(part: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
    """All nodes of one range, depth by depth; those that other ranges share have a path.

    Rows with a ``neighbour`` are the last of the range before and the first of the next."""
    turns = table["turns"].combine_chunks()
    turns = turns.chunk(0) if isinstance(turns, pa.ChunkedArray) else turns
    flat, start = turns.flatten(), np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy())])
    ids = np.stack([flat.field(name).to_numpy() for name in ("a", "b")], 1)
    words = np.concatenate([[0], np.cumsum(flat.field("words").to_numpy())])
    rows = Rows(table["conv_id"].to_numpy(), start, ids)
    order, shared = rows.order, rows.shared
    conv_id, length, start = rows.conv_id[order], rows.length[order], rows.start[order]
    words_shared = words[start + np.maximum(shared, 0)] - words[start]
    shared_next = np.append(shared[1:], -1)
    at = np.flatnonzero(~table["neighbour"].to_numpy()[order])
    first, last = at[0], at[-1]
    # Only beginnings that a neighbouring range has, too, need a key.
    front = list(_paths(ids[start[first]:start[first] + max(shared[first], 0)])) if shared[first] >= 0 else []
    back = list(_paths(ids[start[last]:start[last] + max(shared_next[last], 0)])) if shared_next[last] >= 0 else []
    above = None
    for depth in range(int(length[at].max()) + 1):
        at = at[length[at] >= depth]
        begins = shared[at] < depth
        begins[0] = True
        node = np.flatnonzero(begins)
        again = shared[at] >= depth
        before = words[start[at[node]] + max(depth - 1, 0)] - words[start[at[node]]]
        ends = np.add.reduceat(length[at] == depth, node, dtype=np.int64)
        columns = {
            "conv_id": np.minimum.reduceat(conv_id[at], node),
            "n_convs": np.diff(node, append=len(at)),
            "n_children": np.add.reduceat((length[at] > depth) & (shared[at] <= depth), node, dtype=np.int64),
            "n_leaves": np.add.reduceat(shared_next[at] < length[at], node, dtype=np.int64),
            "saved_tokens": np.add.reduceat(np.where(again, words_shared[at], 0), node)
            - np.add.reduceat(again, node, dtype=np.int64) * before}
        path = np.full(len(node), None, object)
        if depth < len(front):
            path[0] = front[depth]
        if depth < len(back):
            path[-1] = back[depth]
        listed, digests = np.full(len(node), None, object), np.full(len(node), NO_ENDS, object)
        for i in np.flatnonzero(ends):  # the conversations that end at a node are its first rows
            text = ",".join(map(str, conv_id[at[node[i]:node[i] + ends[i]]].tolist()))
            if path[i] is None:
                digests[i] = hashlib.sha256(text.encode()).hexdigest()
            else:
                listed[i] = text
        parent_id = parent_path = np.full(len(node), None, object)
        if depth:
            parent = np.searchsorted(above[0], at[node], "right") - 1
            parent_path = above[2][parent]
            # A node that other ranges share has its smallest member perhaps there.
            parent_id = np.where(np.equal(parent_path, None), above[1][parent], None)
        columns |= {"depth": np.full(len(node), depth), "parent_conv_id": parent_id, "ends_sha256": digests,
                    "path": path, "parent_path": parent_path, "part": np.full(len(node), part), "ends": listed}
        yield pa.record_batch([pa.array(columns[field.name], field.type) for field in NODES], schema=NODES)
        above = at[node], columns["conv_id"], path


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ``ends`` of each path, which come one after the other in order of their parts."""
    path, digest, done = None, None, []

    def result() -> pa.RecordBatch:
        return pa.record_batch([pa.array([row[0] for row in done], pa.binary()),
                                pa.array([row[1] for row in done], pa.string())], ["path", "ends_sha256"])

    for batch in batches:
        for row_path, ends in zip(*(batch.column(i) for i in (0, 1))):
            if row_path.as_py() != path:
                if path is not None:
                    done.append((path, digest.hexdigest()))
                path, digest = row_path.as_py(), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_buffer())
        yield result()
        done = []
    if path is not None:
        done = [(path, digest.hexdigest())]
        yield result()


def conversation_trie(sequences: DataFrame) -> DataFrame:
    """One row for each node of the trie over ``sequences``, as :func:`turn_sequences` gives them.

    A node is a distinct beginning of d turns; the root (depth 0) has none.  Its members are
    the conversations that begin so, and conv_id is the smallest.  Columns: conv_id, depth,
    parent_conv_id (null at the root), n_convs, n_children, n_leaves (nodes without children at
    or below it), saved_tokens (words that need no second reading if every node at or below it
    is read once) and ends_sha256 (of the comma-joined ids, rising, of the members that end
    there).  A conversation without turns ends at the root; without any, there are no nodes.

    However many conversations are equal, no range holds more than its share of them.  Only
    the hash of their ids is made by one task, which reads them in turn and keeps none."""
    sequences = staged(sequences.select("conv_id", "turns"))
    rows, turns = sequences.agg(F.count("*"), F.coalesce(F.sum(F.size("turns")), F.lit(0))).first()
    parts = max(-(-rows // RANGE_ROWS), -(-turns // RANGE_TURNS), 1)
    dealt = staged(sequences.repartitionByRange(parts, "turns", "conv_id")
                   .withColumn("part", F.spark_partition_id()).withColumn("neighbour", F.lit(False)))
    # The rows on either side of a range tell how much of its first and last row others share.
    row, by_part = F.struct("turns", "conv_id"), Window.orderBy("part")
    edges = dealt.groupBy("part").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    beside = edges.select("part", F.array(F.lag("last").over(by_part), F.lead("first").over(by_part)).alias("rows"))
    neighbours = beside.select("part", F.explode("rows").alias("row")).where("row is not null").select("row.*", "part", F.lit(True).alias("neighbour"))
    nodes = staged(dealt.unionByName(neighbours).groupBy("part").applyInArrow(
        lambda key, table: pa.Table.from_batches(range_nodes(key[0].as_py(), table)), NODES_TYPE))
    shared = nodes.where("path is not null")
    listed = shared.where("ends is not null").select("path", "part", "ends")
    digests = (listed.repartition("path").sortWithinPartitions("path", "part").select("path", "ends")
               .mapInArrow(_digests, "path binary, ends_sha256 string"))
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = shared.groupBy("depth", "path").agg(F.min("conv_id").alias("conv_id"), *sums,
                                                F.min("parent_path").alias("parent_path"))
    whole = staged(whole.join(digests, "path", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
                   .withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    above = broadcast_if_small(whole.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    everything = (nodes.where("path is null").select(*columns, "parent_path")
                  .unionByName(whole.select(*columns, "parent_path")))
    return (everything.join(above, "parent_path", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(columns))


def prefix_trie(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """The nodes of :func:`conversation_trie` for a table with one row for each turn."""
    return conversation_trie(turn_sequences(turns, conv_id, turn, role, text))
