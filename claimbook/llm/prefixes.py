"""The prefix trie of all conversations: which beginnings they share, and what sharing saves.

Conversations are strings of turns.  Each task inserts its conversations in
batches into a z-fast trie: compacted nodes, found under the hash of one prefix
each, the one at the two-fattest depth of the node's edge.  A fat binary search
over those handles finds where a conversation leaves the trie in as many steps
as its length has binary digits.  Edges are then expanded to one row per prefix,
and equal prefixes of different tasks are merged by their hash.

Sums over subtrees need no walk through the merged trie.  Of the conversations
below a node, each saves the turns that it shares with a smaller conversation,
and each leaf is counted by its smallest conversation; both are sums over
conversations, pre-aggregated before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.llm.frames import WORD, stored
from claimbook.operators.joins import joinable

#: Prefix hashes that one task's trie holds before its nodes are passed on.
TRIE_TURNS = 500_000
#: Conversations that take their first turns from the first of them, and turns that they may take, and one more.
FAMILY, HEADS = 20, 4
ROOT = b""


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & -1 << ((low ^ high).bit_length() - 1)


@dataclass(eq=False, slots=True)
class Node:
    """A compacted node: the prefixes at depths (above, depth] of `path`, of which only the last can branch or end."""

    path: list[bytes]
    above: int
    depth: int
    parent: Node | None = None
    children: dict[bytes, Node] = field(default_factory=dict)
    ends: int = 0
    members: int = 0
    smallest: int | None = None

    def handle(self) -> bytes:
        return self.path[two_fattest(self.above, self.depth)]


class ZFastTrie:
    """A compacted trie over prefix hashes; `path[d]` is the hash of a conversation's first d turns."""

    def __init__(self) -> None:
        self.root = Node([ROOT], 0, 0)
        self.handles: dict[bytes, Node] = {}
        self.turns = 0

    def exit_node(self, path: list[bytes]) -> tuple[Node, int]:
        """The node on whose edge the path leaves the trie, and how many turns they share."""
        at, low, high = self.root, 0, len(path) - 1
        while low < high:
            fattest = two_fattest(low, high)
            met = self.handles.get(path[fattest])
            if met is None:
                high = fattest - 1
            elif met.depth < len(path) and met.path[met.depth] == path[met.depth]:
                at, low = met, met.depth
            else:
                return met, self._shared(met, path, fattest)
        beyond = at.children.get(path[at.depth + 1]) if at.depth + 1 < len(path) else None
        return (beyond, self._shared(beyond, path, at.depth + 1)) if beyond else (at, at.depth)

    @staticmethod
    def _shared(node: Node, path: list[bytes], known: int) -> int:
        """How many turns the path and the node's edge share, `known` at least."""
        low, high = known, min(node.depth, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        return low

    def insert(self, path: list[bytes], conv_id: int) -> None:
        node, shared = self.exit_node(path)
        if shared < node.depth:
            node = self._split(node, shared)
        if shared < len(path) - 1:
            leaf = Node(path, shared, len(path) - 1, node)
            node.children[path[shared + 1]] = self.handles[leaf.handle()] = leaf
            self.turns += leaf.depth - shared
            node = leaf
        node.ends += 1
        node.smallest = conv_id if node.smallest is None else min(node.smallest, conv_id)

    def _split(self, node: Node, depth: int) -> Node:
        """Puts a node where the edge of `node` is left."""
        del self.handles[node.handle()]
        upper = Node(node.path, node.above, depth, node.parent)
        node.parent.children[node.path[node.above + 1]] = upper
        upper.children[node.path[depth + 1]] = node
        node.above, node.parent = depth, upper
        self.handles[node.handle()], self.handles[upper.handle()] = node, upper
        return upper

    def expanded(self) -> Iterator[tuple[bytes, bytes | None, int, int, int, int]]:
        """(prefix, parent, depth, members, ends, smallest member) of every prefix."""
        nodes = sorted(self.handles.values(), key=lambda n: -n.depth)  # below before above
        for node in [*nodes, self.root]:
            node.members += node.ends
            if node.parent:
                up = node.parent
                up.members += node.members
                up.smallest = node.smallest if up.smallest is None else min(up.smallest, node.smallest)
                for d in range(node.above + 1, node.depth + 1):
                    yield node.path[d], node.path[d - 1], d, node.members, node.ends if d == node.depth else 0, node.smallest
        if self.root.members:
            yield ROOT, None, 0, self.root.members, self.root.ends, self.root.smallest


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, words): every conversation's prefix hashes and running word counts, both from depth 0.

    A conversation begins with the first turns of the one that leads its family
    of twenty, zero to three of them by its id's checksum, and goes on with its
    own later turns.  A family is shuffled to one task in order, as digests, so
    the leader's first turns are at hand when the others come.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    own = F.col("conv_id").cast("bigint")
    turns = conversations.where("conv_id IS NOT NULL").select(
        (own - own % FAMILY).alias("family"), own.alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"),
        F.left(text, F.lit(64)).alias("begins"),
        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
        (F.crc32(own.cast("string")) % HEADS).cast("int").alias("taken"),
    )
    placed = turns.repartition("family").sortWithinPartitions(
        "family", F.col("conv_id") != F.col("family"), "conv_id", F.col("turn").asc_nulls_first(), "role", "begins", "digest"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("family", "conv_id", "taken", "digest", "words"))))
        leader, heads, out, size = None, [], ([], [], []), 0
        for (family, conv_id, taken), turns in groupby(rows, key=lambda r: r[:3]):
            if family != leader:
                leader, heads = family, []
            path, words = [ROOT], [0]

            def add(digest: bytes, count: int) -> None:
                path.append(xxhash.xxh3_128_digest(path[-1] + digest))
                words.append(words[-1] + count)

            if conv_id != family:
                for head in heads[:taken]:
                    add(*head)
            for place, (*_, digest, count) in enumerate(turns):
                if conv_id == family:
                    if place < HEADS - 1:
                        heads.append((digest, count))
                    add(digest, count)
                elif place >= taken:
                    add(digest, count)
            for column, value in zip(out, (conv_id, path, words)):
                column.append(value)
            size += len(path)
            if size > TRIE_TURNS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names)
                out, size = ([], [], []), 0
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names)

    types, names = [pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64())], ["conv_id", "path", "words"]
    return placed.select("family", "conv_id", "taken", "digest", "words").mapInArrow(run, "conv_id bigint, path array<binary>, words array<bigint>")


def trie_nodes(paths: DataFrame) -> DataFrame:
    """(prefix, parent, depth, n_convs, n_ends, conv_id) of every distinct prefix; conv_id is the smallest member."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes(trie: ZFastTrie) -> pa.RecordBatch:
            columns = list(zip(*trie.expanded())) or [[]] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        trie = ZFastTrie()
        for batch in batches:
            for conv_id, path in zip(batch.column("conv_id").to_pylist(), batch.column("path")):
                trie.insert(path.as_py(), conv_id)
                if trie.turns > TRIE_TURNS:
                    yield nodes(trie)
                    trie = ZFastTrie()
        yield nodes(trie)

    types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = ["prefix", "parent", "depth", "n_convs", "n_ends", "conv_id"]
    found = paths.select("conv_id", "path").mapInArrow(
        run, "prefix binary, parent binary, depth bigint, n_convs bigint, n_ends bigint, conv_id bigint"
    )
    return found.groupBy("prefix", "parent", "depth").agg(
        F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.min("conv_id").alias("conv_id")
    )


def ends_digests(paths: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): SHA-256 of the ids, in order and joined by commas, of the conversations that end at a prefix.

    Ids pass through the hash in sorted order as they arrive; however many
    conversations are equal, none of their ids is kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, digest = None, None
        for batch in batches:
            done = []
            for at, ids in groupby(zip(batch.column("prefix").to_pylist(), batch.column("conv_id").to_pylist()), key=lambda r: r[0]):
                listed = ",".join(str(i) for _, i in ids).encode()
                if at == prefix:
                    digest.update(b"," + listed)
                    continue
                if digest:
                    done.append((prefix, digest.hexdigest()))
                prefix, digest = at, hashlib.sha256(listed)
            yield _digest_rows(done)
        if digest:
            yield _digest_rows([(prefix, digest.hexdigest())])

    last = paths.select(F.element_at("path", -1).alias("prefix"), "conv_id").repartition("prefix").sortWithinPartitions("prefix", "conv_id")
    return last.mapInArrow(run, "prefix binary, ends_sha256 string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["prefix", "ends_sha256"]
    )


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of conversations, from the root without turns.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens and ends_sha256.  Turns are ordered by
    number, nulls first; turns with equal numbers follow their role, the text's
    first 64 characters, then its digest.  A null role or text is empty, rows
    without a conv_id are left out, repeated rows are turns of their own, an empty
    table has no nodes, and further columns are ignored.
    """
    paths = stored(conversation_paths(conversations), "conversation-paths")
    nodes = stored(trie_nodes(paths), "trie-nodes")

    # A conversation is the smallest member of the prefixes from some depth on; what lies above, it shares with a smaller one.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.max(F.col("n_ends") == F.col("n_convs")).alias("is_leaf"))
    shared = F.element_at("words", F.coalesce(F.col("own_from"), F.size("path")).cast("int"))
    told = paths.join(own, "conv_id", "left").select(
        F.coalesce(F.col("is_leaf"), F.lit(False)).cast("bigint").alias("leaf"),
        F.when(F.col("own_from") == 0, F.lit(0)).otherwise(shared).alias("shared"), "words", F.posexplode("path").alias("depth", "prefix"),
    )
    before = F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.get("words", F.col("depth") - 1))
    told = told.select("prefix", "leaf", F.greatest(F.col("shared") - before, F.lit(0)).alias("saved"), F.lit(0).alias("child"))
    children = nodes.where("parent IS NOT NULL").select(F.col("parent").alias("prefix"), F.lit(0).alias("leaf"), F.lit(0).alias("saved"), F.lit(1).alias("child"))
    sums = told.unionByName(children).groupBy("prefix").agg(
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )
    parents = joinable(nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return (
        nodes.join(sums, "prefix").join(ends_digests(paths), "prefix", "left").join(parents, "parent", "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
