"""The tree of shared beginnings against one built turn by turn.  All turns are made up."""

import collections
import hashlib
import random

import pytest

from casework.llm import prefix_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int, path string"


def plain_tree(conversations):
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved, out = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in children[p]) or 1
        saved[p] = sum(saved[k] for k in children[p]) + (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
        ends = sorted(c for c in members[p] if conversations[c] == p)
        out.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), leaves[p],
                    saved[p], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("range_turns", [50_000, 60])
def test_nodes_equal_a_plain_tree(spark, range_turns):
    pick = random.Random(2)
    turn = lambda: (pick.choice(["user", "", "bot"]), pick.choice(["", "hi", "é🙂", "a longer turn"]))
    conversations = {c: tuple(turn() for _ in range(pick.randint(0, 5))) for c in range(-20, 150)}
    conversations |= {c: (("user", "hi"), ("bot", "hello")) for c in range(5000, 14_000, 90)}
    conversations[7] = tuple(("user", str(k)) for k in range(300))
    rows = [(c, [(r or None, t or None) for r, t in turns], 0, "x") for c, turns in conversations.items()]
    rows += [rows[3], (None, [("user", "nobody")], 0, "x"), (20_000, None, 0, "x")]
    conversations[20_000] = ()
    got = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA), range_turns).collect()
    assert sorted(map(tuple, got), key=str) == plain_tree(conversations)


def test_no_conversations_no_nodes(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_branches_keep_children_in_every_layout():
    branches, nodes = prefix_tree.Branches(), [prefix_tree.Node(b, 0, 1, -1) for b in range(256)]
    for count, node in enumerate(nodes):
        branches.put(node.row, node)
        assert all(branches.get(n.row) is n for n in nodes[:count + 1]) and branches.get(255) is (node if count == 255 else None)
        assert len(branches.all()) == count + 1
        branches.put(node.row, node)
