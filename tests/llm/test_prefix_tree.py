"""The tree of shared beginnings against one built turn by turn. All turns here
are made up."""

import hashlib
import random

import pytest

from campaignlens.llm.prefix_tree import prefix_tree
from campaignlens.llm.turns import number_turns
from campaignlens.sources.workspace import Scratch

TURNS = "conv_id long, turn long, role string, text string"


def built_turn_by_turn(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    below, rows = {}, []
    for node, own in sorted(members.items(), key=lambda item: -len(item[0])):
        parts = [below[child] for child in children.get(node, ())]
        saved = (len(own) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(parts), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture
def many_tasks(spark):
    """Keep small shards apart, so that most nodes lie on their bounds."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_one_built_turn_by_turn(spark, many_tasks, seed):
    r, conversations = random.Random(seed), {}
    for conv_id in range(-3, 300):
        turns = list(r.choice(list(conversations.values()))) if conversations and r.random() < 0.8 else []
        if r.random() < 0.7:
            turns = turns[: r.randint(0, len(turns))]
        turns += [(r.choice(["user", ""]), r.choice(["", "x", "yé"])) for _ in range(r.choice([0, 0, 1, 2, 5, 16, 40]))]
        conversations[conv_id] = turns[:90]
    rows = [(c, k, role or None, text or None) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, TURNS), ids)
    assert sorted((tuple(row) for row in found.collect()), key=str) == built_turn_by_turn(conversations)


def test_conversations_without_turns_share_a_childless_root(spark):
    ids = spark.createDataFrame([(5,), (3,), (3,)], "conv_id long")
    (root,) = prefix_tree(spark.createDataFrame([], TURNS), ids).collect()
    assert root[:7] == (3, 0, None, 2, 0, 1, 0) and root.ends_sha256 == hashlib.sha256(b"3,5").hexdigest()
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_turns_of_one_conversation_are_numbered_over_many_tasks(spark, many_tasks):
    rows = [(7, k // 2, "user", str(k % 2)) for k in range(3000)] + [(8, None, "user", "x"), (8, 0, "user", "y"), (None, 4, "user", "z")]
    random.Random(1).shuffle(rows)
    numbered = number_turns(spark.createDataFrame(rows, TURNS), ["turn", "text"], Scratch(spark, "test")).collect()
    assert {(r.conv_id, r.turn, r.text): r.place for r in numbered} == {(7, k // 2, str(k % 2)): k for k in range(3000)} | {(8, None, "x"): 0, (8, 0, "y"): 1, (None, 4, "z"): 0}
