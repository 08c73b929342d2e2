"""The prefix tree against a plain version, on conversations made up for the test."""

import hashlib
import random

import pytest

from gleaner.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string, path int"  # the last two clash


def plain_trie(conversations):
    """``conversations``: id -> list of (role, text). Every prefix of every conversation in turn."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    children = {node: [x for x in members if len(x) == len(node) + 1 and x[:-1] == node] for node in members}

    def subtree(node):
        return [node] + [x for child in children[node] for x in subtree(child)]

    rows = []
    for node, own in members.items():
        below = subtree(node)
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                     sum(not children[x] for x in below),
                     sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed):
    """Few texts, so that many conversations share turns; a large group of copies; a long one."""
    r = random.Random(seed)
    turn = lambda: (r.choice(["user", "bot", None]), r.choice(["a", "bé", "ccc", "", None, "👍🏽"]))
    chats = {i: [turn() for _ in range(r.randint(1, 6))] for i in range(-3, 150)}
    chats |= {i: chats[7] for i in range(990, 2_400, 7)}
    chats[5_000] = [turn() for _ in range(80)]
    chats[5_001] = chats[5_000][:60] + [("user", "other")]
    return chats


@pytest.mark.parametrize("chunk_turns", [200_000, 150])
def test_tree_equals_the_plain_one(spark, monkeypatch, chunk_turns):
    monkeypatch.setattr(prefix_trie, "CHUNK_BRANCHES", 5)
    monkeypatch.setattr(prefix_trie, "IDS_PER_BLOCK", 10)
    chats = made_up(chunk_turns)
    rows = [(i, None if t == 0 else t, *turn, "k", 1) for i, turns in chats.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows.append((None, 0, "user", "belongs to no conversation", "k", 1))
    paths = prefix_trie.conversation_paths(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = prefix_trie.prefix_trie(paths, chunk_turns).collect()
    expected = plain_trie({i: [(role or "", text or "") for role, text in turns] for i, turns in chats.items()})
    assert sorted(map(tuple, got), key=str) == expected


def test_conversations_without_turns_and_none_at_all(spark):
    got = prefix_trie.prefix_trie(spark.createDataFrame([(4, b""), (3, b"")], "conv_id bigint, path binary")).collect()
    assert [tuple(r) for r in got] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
    nothing = prefix_trie.conversation_paths(spark.createDataFrame([], SCHEMA))
    assert prefix_trie.prefix_trie(nothing).count() == 0


def test_repeated_turns_and_rows_have_one_order(spark):
    rows = [(1, 0, "user", "a", "", 0), (1, 0, "user", "b", "", 0), (1, 0, "user", "b", "", 0)]
    paths = [prefix_trie.conversation_paths(spark.createDataFrame(x, SCHEMA)).first()["path"] for x in (rows, rows[::-1])]
    assert paths[0] == paths[1] and len(paths[0]) == 3 * prefix_trie.STEP_BYTES
