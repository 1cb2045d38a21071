"""The prefix trie of conversations against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from starforge.llm import prefixes
from starforge.llm.prefixes import id_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, up string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """(smallest id, depth) -> parent, conversations, children, leaves, saved code points, digest of ends."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(str(conv))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        counts = [below(child) for child in children[node]]
        return sum(c[0] for c in counts) or 1, saved + sum(c[1] for c in counts)

    return {
        (members[n][0], len(n)): (
            members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *below(n), hashlib.sha256(",".join(ends[n]).encode()).hexdigest()
        )
        for n in members
    }


def compare(spark, rows, ids=None):
    turns = spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA)
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    nodes, ends = prefix_trie(turns, listed)
    digests = {tuple(r.node): r.digest for r in id_digests(ends).collect()}
    got = {}
    for r in nodes.collect():
        assert (r.id, r.depth) not in got
        got[r.id, r.depth] = (r.parent, r.n_convs, r.n_children, r.n_leaves, r.saved, digests.get(tuple(r.node), hashlib.sha256().hexdigest()))
    built = {i: [] for i in ids or ()}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv is not None:
            built.setdefault(conv, []).append((role or "", text or ""))
    assert got == plain_trie(built)


def test_shared_beginnings(spark, monkeypatch):
    # Made-up turns: few different texts, so that conversations share beginnings, copies included.
    monkeypatch.setattr(prefixes, "LIST_IDS", 3)
    rng = random.Random(3)
    rows = [(conv, turn, rng.choice(["user", None]), rng.choice(["é", "yes", "", None])) for conv in range(0, 600, 3) for turn in range(rng.randint(1, 5))]
    rows += [(7000 + k, turn, "user", f"line {turn}") for k in range(40) for turn in range(6)]
    rows += [(5, None, "user", "first"), (5, 0, "user", "second"), (None, 0, "user", "nobody's")]
    compare(spark, rows, [*range(0, 600, 3), 1, 2, *range(7000, 7040), 5])


def test_one_long_conversation(spark, monkeypatch):
    rows = [(1, k, "user", str(k % 7)) for k in range(3000)] + [(2, k, "user", str(k % 7)) for k in range(500)] + [(0, 0, "user", "hello")]
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        nodes, _ = prefix_trie(spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA))
        got = {(r.id, r.depth): (r.parent, r.n_convs, r.n_leaves, r.saved) for r in nodes.collect()}
    finally:
        spark.conf.set(adaptive, before)
    assert len(got) == 3002 and got[0, 0] == (None, 3, 2, 500) and got[1, 501] == (1, 1, 1, 0)
    assert got[1, 1] == (0, 2, 1, 500) and got[1, 500] == (1, 2, 1, 1)


def test_without_rows(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.isEmpty() and ends.isEmpty() and id_digests(ends).isEmpty()
    compare(spark, [(None, 1, "user", "nobody's")], [4, 9])
