"""The prefix tree of conversations, by peeling off last turns.

A node is a distinct sequence of first turns; a conversation belongs to every node
whose turns it starts with. Peeling starts at the greatest depth: the conversations
that end there join the nodes that survive from below, each node gets its figures,
and its last turn is stripped, which regroups the nodes one level up.

Texts never leave the task that reads them: a turn goes on as a fixed-width *step*,
a digest with the text's length. Conversations are sorted by their steps, so a task
holds neighbouring branches and peels them in chunks. Only nodes on a chunk's first
and last branch can go on in another chunk; they stay open, and the next round peels
the open branches of all chunks in the same way. A branch that very many
conversations share is thus spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.store import stored
from gleaner.session import ship_package

DIGEST_BYTES = 16
STEP_BYTES = DIGEST_BYTES + 4  # the text's length in code points follows the digest
# Ids of conversations that end at one node are joined in blocks of so many numbers.
IDS_PER_BLOCK = 1_000
# A chunk holds so many turns, but at least so many branches, so that every round
# leaves far fewer open branches than it was given.
CHUNK_TURNS = 200_000
CHUNK_BRANCHES = 100

_ROOT = b""
_FIGURES = "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_PEELED = (f"conv_id bigint, depth int, parent_conv_id bigint, {_FIGURES}, key binary, parent_key binary, "
           f"path binary, parts array<struct<depth int, conv_id bigint, {_FIGURES}>>")
_PART = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Each conversation as ``conv_id, path``: the steps of its turns, one behind the other.

    Turns are ordered by ``turn``, null first, and by their digest where that is equal. A
    null role or text counts as empty; rows without a ``conv_id`` belong to no conversation.
    One conversation's steps must fit in a task (20 bytes a turn).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    step = F.concat(F.substring(digest, 1, DIGEST_BYTES), F.unhex(F.lpad(F.hex(F.length(text)), 8, "0")))
    return (conversations.filter(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", step.alias("step"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "step"))).alias("turns"))
            .select("conv_id", F.unhex(F.array_join(F.transform("turns.step", F.hex), "")).alias("path")))


class _Node:
    """What is known of a node from conversations that end there and from closed children."""

    __slots__ = ("keys", "figures", "ends")

    def __init__(self, keys: list[bytes]):
        self.keys = keys  # of the nodes on the way here, the root's first
        self.figures = [None, 0, 0, 0, 0]  # smallest member, members, children, leaves, saved tokens
        self.ends = None

    def add(self, first: int | None, *counts: int) -> None:
        own = self.figures
        if first is not None and (own[0] is None or first < own[0]):
            own[0] = first
        for i, x in enumerate(counts, 1):
            own[i] += x


def _keys(path: bytes) -> list[bytes]:
    keys = [_ROOT]
    for at in range(0, len(path), STEP_BYTES):
        keys.append(hashlib.blake2b(keys[-1] + path[at:at + STEP_BYTES], digest_size=DIGEST_BYTES).digest())
    return keys


def _peel(branches: list[tuple[bytes, list[tuple]]], last_round: bool) -> Iterator[tuple]:
    """The closed nodes of sorted branches, then the open ones on the first and last branch."""
    levels: dict[int, dict[bytes, _Node]] = defaultdict(dict)
    steps: dict[bytes, int] = {}
    for path, parts in branches:
        keys = _keys(path)
        for depth, first, *counts, ends in parts:
            node = levels[depth].setdefault(keys[depth], _Node(keys))
            node.add(first, *counts)
            node.ends = ends or node.ends
        for depth in range(len(keys) - 1, 0, -1):  # lengths of the turns not met before
            if keys[depth] in steps:
                break
            steps[keys[depth]] = int.from_bytes(path[depth * STEP_BYTES - 4:depth * STEP_BYTES], "big")
    edges = [] if last_round else [(path, _keys(path)) for path, _ in (branches[0], branches[-1])]
    open_keys = {key for _, keys in edges for key in keys}
    waiting: list[tuple[bytes, tuple]] = []
    for depth in range(max(levels), -1, -1):
        here = levels[depth]
        for parent, row in waiting:  # children get their parent's smallest member
            known = parent not in open_keys
            yield (row[0], depth + 1, here[parent].figures[0] if known else None, *row[1:],
                   None if known else parent, None, None)
        waiting = []
        for key, node in here.items():
            if key in open_keys:
                continue
            first, n, children, leaves, saved = node.figures
            leaves = leaves or 1
            saved += (n - 1) * steps.get(key, 0)
            row = (first, n, children, leaves, saved, node.ends or _NO_ENDS, key)
            if depth == 0:
                yield (first, 0, None, *row[1:], None, None, None)
                continue
            parent = node.keys[depth - 1]
            levels[depth - 1].setdefault(parent, _Node(node.keys)).add(first, n, 1, leaves, saved)
            waiting.append((parent, row))
    for path, keys in edges:
        nodes = [(depth, levels[depth].pop(key)) for depth, key in enumerate(keys) if key in levels[depth]]
        if nodes:
            yield (None,) * 10 + (path, [(d, *x.figures, x.ends) for d, x in nodes])


def _endings(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, list[tuple]]]:
    """Each distinct path with the conversations that end there; their ids arrive in blocks."""
    last, ids = None, None
    for batch in batches:
        for path, first, n, block in zip(*(batch.column(c).to_pylist() for c in ("path", "first", "n", "ids"))):
            if path == last:
                ids.update(b"," + block.encode())
                total += n
                continue
            if last is not None:
                yield last, [(len(last) // STEP_BYTES, smallest, total, 0, 0, 0, ids.hexdigest())]
            last, smallest, total, ids = path, first, n, hashlib.sha256(block.encode())
    if last is not None:
        yield last, [(len(last) // STEP_BYTES, smallest, total, 0, 0, 0, ids.hexdigest())]


def _open_branches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, list[tuple]]]:
    for batch in batches:
        for path, parts in zip(batch.column("path").to_pylist(), batch.column("parts").to_pylist()):
            yield path, [tuple(part[c] for c in _PART) for part in parts]


def _round(rows: DataFrame, read, last_round: bool, chunk_turns: int) -> DataFrame:
    """One round over branches that are sorted in each task."""
    spark = rows.sparkSession
    ship_package(spark)
    names = [f.name for f in spark.createDataFrame([], _PEELED).schema]
    schema = pa.schema([
        *[(c, pa.int32() if c == "depth" else pa.int64()) for c in names[:7]], ("ends_sha256", pa.string()),
        ("key", pa.binary()), ("parent_key", pa.binary()), ("path", pa.binary()),
        ("parts", pa.list_(pa.struct([(c, pa.string() if c == "ends_sha256" else pa.int32() if c == "depth"
                                       else pa.int64()) for c in _PART])))])

    def peel(branches):
        out = list(zip(*_peel(branches, last_round)))
        out[-1] = [x and [dict(zip(_PART, part)) for part in x] for x in out[-1]]
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(out, schema)], schema=schema)

    def run(batches):
        chunk, turns = [], 0
        for branch in read(batches):
            if not last_round and turns > chunk_turns and len(chunk) >= CHUNK_BRANCHES:
                yield peel(chunk)
                chunk, turns = [], 0
            chunk.append(branch)
            turns += len(branch[0]) // STEP_BYTES + 1
        if chunk:
            yield peel(chunk)

    return stored(rows.mapInArrow(run, _PEELED), "peeled-conversations")


def prefix_trie(paths: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The nodes of the prefix tree of ``paths`` (``conv_id``, ``path``; one row per conversation).

    Per node: ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``, the parent's
    smallest member (null for the root); ``n_convs``, its members; ``n_children``;
    ``n_leaves``, the childless nodes in its subtree, itself included; ``saved_tokens``, what
    storing each turn of the subtree once saves, in code points; and ``ends_sha256``, the
    SHA-256 of the ids of the conversations that end there, ascending, joined by commas.
    ``conv_id`` and ``depth`` identify a node. A conversation without turns is a member of the
    root alone. Without conversations there are no nodes.
    """
    block = F.expr(f"conv_id div {IDS_PER_BLOCK}")
    ends = stored(
        paths.groupBy("path", block.alias("block"))
        .agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n"),
             F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")), "conversation-ends")
    peeled = _round(ends.repartitionByRange("path").sortWithinPartitions("path", "block"), _endings, False, chunk_turns)
    nodes, late = peeled, None
    while True:
        branches = peeled.filter("path IS NOT NULL").select("path", "parts")
        # What one task can hold is peeled to the root.
        n, turns = branches.agg(F.count(F.lit(1)), F.sum(F.octet_length("path") / STEP_BYTES + 1)).first()
        last_round = n <= CHUNK_BRANCHES or turns <= chunk_turns
        branches = branches.coalesce(1) if last_round else branches.repartitionByRange("path")
        peeled = _round(branches.sortWithinPartitions("path"), _open_branches, last_round, chunk_turns)
        nodes = nodes.unionByName(peeled)
        late = peeled if late is None else late.unionByName(peeled)
        if last_round:
            break
    nodes = nodes.filter("path IS NULL").drop("path", "parts")
    root = peeled.filter("depth = 0").select("conv_id").first()
    # Nodes whose parent was open when they closed; the root, which all branches share, needs no join.
    waits = F.col("parent_key").isNotNull() & (F.col("depth") > 1)
    parents = late.filter("path IS NULL").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    settled = nodes.filter(~waits).withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, F.lit(root and root[0])).otherwise(F.col("parent_conv_id")))
    joined = (nodes.filter(waits).join(parents, "parent_key")
              .withColumn("parent_conv_id", F.col("parent")))
    return settled.select(*columns).unionByName(joined.select(*columns)).withColumn("depth", F.col("depth").cast("bigint"))
