"""The tree of all shared beginnings of conversations, from adaptive radix trees over turn ids.

Every turn gets a fixed-width big-endian id, so a conversation is a string of
bytes, and strings in order have their shared beginnings side by side.  Each
task builds a radix tree over one range of the strings and lists the nodes that
end with a whole turn.  Neighbouring ranges share exactly the nodes on the
common beginning of the last string of one and the first of the next: their
parts are summed, and what both ranges counted is taken off once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.tables import stored

#: Bytes of a turn's id, taken from a digest of its role and text.
TURN = 16
#: Conversations whose ids are written out together for the digest of a node's ends.
ID_SPAN = 4096
NODES = ("path binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, shared boolean, range int, key binary, sizes array<long>")


class Branches:
    """Children by their next byte: sorted lists up to 16, an index of 256 places up to 48, then a place for each byte."""

    def __init__(self):
        self.bytes, self.nodes, self.index = bytearray(), [], None

    def get(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.nodes[byte]
        if self.index is not None:
            return self.nodes[self.index[byte] - 1] if self.index[byte] else None
        at = self.bytes.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node) -> None:
        if self.bytes is None:
            self.nodes[byte] = node
        elif self.get(byte) is not None:
            self.nodes[self.index[byte] - 1 if self.index is not None else self.bytes.find(byte)] = node
        elif len(self.bytes) == 48:
            wide = [None] * 256
            for b, own in zip(self.bytes, self.nodes):
                wide[b] = own
            wide[byte] = node
            self.bytes, self.nodes, self.index = None, wide, None
        else:
            self.bytes.append(byte)
            self.nodes.append(node)
            if self.index is not None:
                self.index[byte] = len(self.nodes)
            elif len(self.bytes) > 16:
                self.index = bytearray(256)
                for at, b in enumerate(self.bytes):
                    self.index[b] = at + 1

    def all(self) -> list[Node]:
        return self.nodes if self.bytes is not None else [n for n in self.nodes if n is not None]


class Node:
    """The bytes from ``start`` to ``end`` of the string ``row``; ``value`` is the string that ends here, or -1."""

    __slots__ = ("row", "start", "end", "value", "branches")

    def __init__(self, row: int, start: int, end: int, value: int):
        self.row, self.start, self.end, self.value, self.branches = row, start, end, value, Branches()


def radix_tree(keys: list[bytes]) -> Node:
    """A tree of distinct strings; a node's own bytes are read from one of them."""
    root = Node(0, 0, 0, -1)
    for row, key in enumerate(keys):
        node = root
        while node.end < len(key):
            below = node.branches.get(key[node.end])
            if below is None:
                node.branches.put(key[node.end], Node(row, node.end, len(key), row))
                break
            other, at = keys[below.row], below.start
            stop = min(below.end, len(key))
            if key[at:stop] != other[at:stop]:
                while key[at] == other[at]:
                    at += 1
                stop = at
            if stop < below.end:  # split where the strings part
                upper = Node(below.row, below.start, stop, -1)
                below.start = stop
                upper.branches.put(other[stop], below)
                node.branches.put(key[upper.start], upper)
                below = upper
            node = below
        else:
            node.value = row
    return root


def paths(key: bytes) -> list[bytes]:
    """A digest of the first d turns of a string, for every d from 0."""
    digest, out = hashlib.sha256(), [hashlib.sha256().digest()[:TURN]]
    for at in range(0, len(key), TURN):
        digest.update(key[at:at + TURN])
        out.append(digest.copy().digest()[:TURN])
    return out


def tree_nodes(keys: list[bytes], sizes: list[np.ndarray], convs: list[int], counts: list[int], ends: list[str]) -> pd.DataFrame:
    """All nodes that end with a whole turn, with the sums over their subtrees."""
    order = [radix_tree(keys)]
    above = [-1]
    for at, node in enumerate(order):  # parents first
        below = node.branches.all()
        order += below
        above += [at] * len(below)
    n, saved, leaves = ([0] * len(order) for _ in range(3))
    least: list[int | None] = [None] * len(order)
    tops: list[list[int]] = [[] for _ in order]
    out, parent, names = [], [], {}
    for at in range(len(order) - 1, -1, -1):
        node = order[at]
        if node.value >= 0:
            n[at] += counts[node.value]
            least[at] = convs[node.value] if least[at] is None else min(least[at], convs[node.value])
        lowest = node.end // TURN
        for depth in range(lowest, -1 if at == 0 else node.start // TURN, -1):
            if node.row not in names:
                names[node.row] = paths(keys[node.row])
            saved[at] += (n[at] - 1) * int(sizes[node.row][depth - 1]) if depth else 0
            leaves[at] = leaves[at] or 1
            for child in tops[at]:
                parent[child] = len(out)
            end = ends[node.value] if node.value >= 0 and depth == lowest else None
            out.append((names[node.row][depth], depth, least[at], n[at], len(tops[at]), leaves[at], saved[at], end))
            parent.append(-1)
            tops[at] = [len(out) - 1]
        if at:
            up = above[at]
            n[up] += n[at]
            saved[up] += saved[at]
            leaves[up] += leaves[at]
            least[up] = least[at] if least[up] is None else min(least[up], least[at])
            tops[up] += tops[at]
            tops[at] = []
    table = pd.DataFrame(out, columns=["path", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"])
    table["parent"] = [out[p][0] if p >= 0 else None for p in parent]
    # Text, as missing values would make inexact numbers of integers.
    table["parent_conv_id"] = [str(out[p][2]) if p >= 0 else None for p in parent]
    return table


def end_digests(conversations: DataFrame) -> DataFrame:
    """seq, conv_id, n and ends_sha256 per distinct sequence: its smallest member, their number and a digest of all their ids.

    The ids of many members are written out in parallel, range by range; one
    task only runs the digest over the pieces, in order.
    """
    pieces = (conversations.groupBy("seq", F.floor(F.col("conv_id") / ID_SPAN).alias("span"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"),
                   F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n")))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, digest, first, count = None, None, 0, 0
        for batch in batches:
            done = []
            for seq, ids, conv, n in zip(batch["seq"], batch["ids"], batch["conv_id"], batch["n"]):
                if seq != last:
                    if digest:
                        done.append((last, first, count, digest.hexdigest()))
                    last, digest, first, count = seq, hashlib.sha256(ids.encode()), conv, n
                else:
                    digest.update(b"," + ids.encode())
                    count += n
            yield pd.DataFrame(done, columns=["seq", "conv_id", "n", "ends_sha256"])
        if digest:
            yield pd.DataFrame([(last, first, count, digest.hexdigest())], columns=["seq", "conv_id", "n", "ends_sha256"])

    return (pieces.repartition("seq").sortWithinPartitions("seq", "span").select("seq", "ids", "conv_id", "n")
            .mapInPandas(digests, "seq binary, conv_id long, n long, ends_sha256 string"))


def prefix_tree(conversations: DataFrame, range_turns: int = 50_000) -> DataFrame:
    """The nodes of the tree of ``conversations`` (conv_id, turns: an array of role and text).

    A node stands for a distinct sequence of first turns; the root, of depth 0,
    for the empty one.  Its members are the conversations that begin with it.
    Per node: conv_id, its smallest member; depth; parent_conv_id, its parent's
    conv_id; n_convs, its members; n_children; n_leaves, the childless nodes in
    its subtree; saved_tokens, the bytes that need not be read again when the
    subtree's shared turns are read once; ends_sha256, a digest of the ids of
    the members that end there.  Subtrees include their top.

    Null roles and texts are empty, null turns too.  Null ``turns`` are none.
    Rows without conv_id belong to no conversation; of repeated ids the row with
    the smallest turns counts.  No conversations, no nodes.  A conversation's
    turn ids must fit into memory, as must ``range_turns`` turns.
    """
    empty = lambda x: F.coalesce(x.cast("string"), F.lit(""))
    turn_id = lambda t: F.substring(F.sha2(F.concat(F.length(empty(t["role"])), F.lit(":"), empty(t["role"]), empty(t["text"])), 256), 1, 2 * TURN)
    turns = F.coalesce(conversations["turns"], F.array().cast(conversations.schema["turns"].dataType))
    rows = (conversations.where("conv_id IS NOT NULL").select(
        conversations["conv_id"].cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, turn_id), "")).alias("key"),
        F.transform(turns, lambda t: F.octet_length(empty(t["text"])).cast("long")).alias("sizes"))
        .groupBy("conv_id").agg(F.min(F.struct("key", "sizes")).alias("own")))
    rows = stored(rows.select("conv_id", "own.*", F.unhex(F.sha2("own.key", 256)).alias("seq")), "turn-ids")
    sequences = stored(rows.drop("seq").join(end_digests(rows.select("conv_id", "seq")), "conv_id"), "turn-sequences")
    total = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = pd.concat(list(batches), ignore_index=True)
        if not len(part):
            return
        keys, sizes = [bytes(k) for k in part["key"]], list(part["sizes"])
        nodes = tree_nodes(keys, sizes, part["conv_id"].tolist(), part["n"].tolist(), part["ends_sha256"].tolist())
        yield nodes.assign(shared=False, range=-1, key=None, sizes=None)
        here = TaskContext.get().partitionId()
        # Two rows more, with the first and the last string of this range.
        yield pd.DataFrame({"range": [2 * here, 2 * here + 1], "key": [keys[0], keys[-1]], "sizes": [sizes[0], sizes[-1]]}).reindex(
            columns=[c.split()[0] for c in NODES.split(", ")]).astype({"ends_sha256": object}).assign(
            path=None, parent=None, parent_conv_id=None, ends_sha256=None, shared=True,
            **{c: 0 for c in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")})

    text_ids = NODES.replace("parent_conv_id long", "parent_conv_id string")
    listed = stored(sequences.repartitionByRange(max(1, -(-total // range_turns)), "key").sortWithinPartitions("key")
                    .mapInPandas(trees, text_ids), "range-trees")
    nodes = listed.where("range < 0").withColumn("parent_conv_id", F.col("parent_conv_id").cast("long")).drop("range", "key", "sizes")

    def corrections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What two neighbouring ranges both counted, for each node that they share."""
        for batch in batches:
            for key, after, sizes in zip(batch["key"], batch["after"], batch["sizes"]):
                depth = 0
                while depth < len(sizes) and key[depth * TURN:(depth + 1) * TURN] == after[depth * TURN:(depth + 1) * TURN]:
                    depth += 1
                own = np.append(0, sizes[:depth]).astype(np.int64)
                yield pd.DataFrame({"path": paths(key[:depth * TURN]), "depth": np.arange(depth + 1),
                                    "n_children": -(np.arange(depth + 1) < depth).astype(int),
                                    "n_leaves": -int(len(sizes) == depth), "saved_tokens": np.cumsum(own[::-1])[::-1]})

    # Two rows per range, so one task can put them in order.
    edges = (listed.where("range >= 0").select("range", "key", "sizes")
             .withColumn("after", F.lead("key").over(Window.orderBy("range"))).where("range % 2 = 1 AND after IS NOT NULL"))
    twice = edges.select("key", "after", "sizes").mapInPandas(
        corrections, "path binary, depth long, n_children long, n_leaves long, saved_tokens long").withColumn("shared", F.lit(True))
    whole = stored(nodes.unionByName(twice, allowMissingColumns=True).groupBy("path").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"), F.max("ends_sha256").alias("ends_sha256"), F.max("shared").alias("shared"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "tree-nodes")
    # Only parents in several ranges can have a smaller member than the range of the child knows.
    known = whole.where("shared").select(F.col("path").alias("parent"), F.col("conv_id").alias("least"))
    return whole.join(known, "parent", "left").select(
        "conv_id", "depth", F.coalesce("least", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
