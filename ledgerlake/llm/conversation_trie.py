"""The prefix trie of conversations, built by peeling turns off their ends.

A node stands for a sequence of first turns and for all conversations that begin with it. Each
conversation becomes a path of turn digests. A path starts at its own depth, the deepest; its last
turn is stripped, and what remains is merged with the conversations that end there and with the
other survivors of that depth, until only the root is left. Nodes get their figures as they are
found, so no prefix is ever listed twice.

Paths are sorted and dealt in ranges of equal size, whatever they have in common. A task peels its
range in one pass and remembers only the path that it is on. Nodes on a range's first or last path
may go on in another range; these few, at most two paths a range, are merged and peeled at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import stored

# Bytes of a turn's digest in a path.
TURN_BYTES = 16
ROWS_AT_ONCE = 10_000
# The range number of nodes that were merged from several ranges.
MERGED = -1

# A node, or a node's share in one range: finished nodes have the digest of the conversations that
# end at them in ``ends``, shares have the list itself and their path. ``opened`` counts a range's
# nodes in the order of their paths.
FIELDS = [
    ("finished", pa.bool_(), "boolean"), ("part", pa.int32(), "int"), ("opened", pa.int64(), "long"), ("depth", pa.int64(), "long"),
    ("path", pa.binary(), "binary"), ("words", pa.list_(pa.int32()), "array<int>"), ("conv_id", pa.int64(), "long"), ("n_convs", pa.int64(), "long"),
    ("n_children", pa.int64(), "long"), ("n_leaves", pa.int64(), "long"), ("saved_tokens", pa.int64(), "long"), ("ends", pa.binary(), "binary"),
]
NODES = ", ".join(f"{name} {kind}" for name, _, kind in FIELDS)


@dataclass(slots=True)
class Node:
    """An open node of the current path; ``shares`` are the places it had in the ranges it came from."""

    words: int
    opened: int
    continues: bool
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[bytes] = field(default_factory=list)
    digest: object = None
    shares: list[tuple[int, int]] = field(default_factory=list)

    def add(self, conv_id: int | None, n_convs: int, n_leaves: int, saved_tokens: int) -> None:
        if conv_id is not None:
            self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens


def _shared_turns(a: bytes, b: bytes) -> int:
    turns, most = 0, min(len(a), len(b)) // TURN_BYTES
    while turns < most and a[turns * TURN_BYTES:(turns + 1) * TURN_BYTES] == b[turns * TURN_BYTES:(turns + 1) * TURN_BYTES]:
        turns += 1
    return turns


def peel(rows: Iterable[tuple], part: int) -> Iterator[tuple]:
    """Nodes from rows of ``FIELDS`` in the order of their paths; see there for shares."""
    merging = part == MERGED
    current: list[Node] = []
    path, path_words, opened = b"", [], 0

    def closed(at_end: bool) -> Iterator[tuple]:
        node, depth = current.pop(), len(current)
        if node.continues or at_end and not merging:
            yield (False, part, node.opened, depth, path[:depth * TURN_BYTES], path_words[:depth], node.conv_id, node.n_convs,
                   node.n_children, node.n_leaves, node.saved_tokens, b",".join(node.ends))
            return
        leaves = node.n_leaves if node.n_children else 1
        saved = node.saved_tokens + (node.n_convs - 1) * node.words
        ends = node.digest.digest() if merging else sha256(b",".join(node.ends)).digest()
        if current:
            current[-1].add(node.conv_id, node.n_convs, leaves, saved)
            current[-1].n_children += 1
        yield True, part, node.opened, depth, None, None, node.conv_id, node.n_convs, node.n_children, leaves, saved, ends
        for place in node.shares:
            yield False, *place, depth, None, None, node.conv_id, *[None] * 5

    for _, from_part, place, _, next_path, next_words, conv_id, n_convs, n_children, n_leaves, saved_tokens, ends in rows:
        shared = _shared_turns(path, next_path)
        while len(current) > shared + 1:
            yield from closed(at_end=False)
        first, path, path_words = not opened, next_path, next_words
        while len(current) * TURN_BYTES <= len(path):
            current.append(Node(path_words[len(current) - 1] if current else 0, opened, first and not merging, digest=sha256() if merging else None))
            opened += 1
        node = current[-1]
        node.add(conv_id, n_convs, n_leaves, saved_tokens)
        node.n_children += n_children
        if merging:
            # Ranges follow each other in the order of the ids, so one digest runs over all their lists.
            if ends:
                node.digest.update(b"," + ends if node.ends else ends)
                node.ends = [b""]
            node.shares.append((from_part, place))
        elif ends:
            node.ends.append(ends)
    while current:
        yield from closed(at_end=True)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], fields: list[tuple]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield _batch(held, fields)
            held = []
    if held:
        yield _batch(held, fields)


def _batch(rows: list[tuple], fields: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, f[1]) for column, f in zip(zip(*rows), fields)], names=[f[0] for f in fields])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): the digests of each conversation's turns, in order, and the words of each.

    Only digests are shuffled, not texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps (ab, c) and (a, bc) apart.
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("int")
    listed = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), words.alias("words")).alias("said"))
    if conversations is not None:
        listed = listed.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    said = listed.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return said.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.words").alias("words"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Finished nodes with the conv_id of their parent, which precedes them in their range."""

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(parents(_rows(batches)), fields)

    def parents(rows: Iterable[tuple]) -> Iterator[tuple]:
        above: list[int] = []
        for finished, depth, conv_id, *rest in rows:
            del above[depth:]
            if finished:
                yield conv_id, depth, above[-1] if depth else None, *rest
            above.append(conv_id)

    kept = [f for f in FIELDS if f[0] in ("n_convs", "n_children", "n_leaves", "saved_tokens", "ends")]
    fields = [("conv_id", pa.int64(), "long"), ("depth", pa.int64(), "long"), ("parent_conv_id", pa.int64(), "long"), *kept]
    ordered = nodes.repartition("part").sortWithinPartitions("part", "opened").select("finished", "depth", "conv_id", *(f[0] for f in kept))
    return ordered.mapInArrow(attach, ", ".join(f"{f[0]} {f[2]}" for f in fields))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without any turn on.

    ``turns`` has (conv_id, turn, role, text); other columns are ignored. A conversation's turns are
    ordered by ``turn``, null first, and equal ones in an order that depends on their content alone;
    every row is a turn, repeated or not, and a null role or text counts as empty. ``conversations`` (conv_id) may add some without
    any turn, which end at the root. Rows with a null conv_id take no part; without conversations
    there are no nodes.

    Returns conv_id (smallest member), depth, parent_conv_id (the parent's conv_id, null for the
    root), n_convs (members), n_children, n_leaves (childless nodes in the subtree, which includes
    the node), saved_tokens (over the subtree: words of a node's last text that members after the
    first need not be read again for) and ends_sha256 (of the comma-joined ids that end here).
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    none = F.lit(0).cast("long")
    ended = paths.select(
        F.lit(False).alias("finished"), F.lit(0).alias("part"), none.alias("opened"), none.alias("depth"), "path", "words", "conv_id", (none + 1).alias("n_convs"),
        none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens"), F.col("conv_id").cast("string").cast("binary").alias("ends"),
    )

    def peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(peel(_rows(batches), TaskContext.get().partitionId()), FIELDS)

    def peel_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(peel(_rows(batches), MERGED), FIELDS)

    # By conv_id too, so that copies of one conversation are dealt like any others.
    ranges = ended.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    peeled = stored(ranges.mapInArrow(peel_range, NODES), "conversation-nodes")
    merged = peeled.where("not finished").repartition(1).sortWithinPartitions("path", "part").mapInArrow(peel_rest, NODES)
    found = _with_parents(peeled.where("finished").unionByName(merged))
    return found.select("*", F.lower(F.hex("ends")).alias("ends_sha256")).drop("ends")
