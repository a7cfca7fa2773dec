"""The prefix tree of conversations against brute force.

The chat turns are made up for these tests."""

import re
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from tagflow.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def _rows():
    said = ["hello", "hello there", "", None, "a b c", "x  y\tz", "ähm"]
    rows = []
    for c in [*range(0, 70), 100, 7001, 9000, 9001]:
        for t in range(c * 7 % 6):
            rows.append((c, None if c % 9 == 1 and t == 0 else t, (None, "user", "bot")[(c // 20 + t) % 3], said[(c // 6 * t + t) % 7], "x"))
    rows += [(300 + i, 0, "user", "same opening", None) for i in range(40)]
    rows += [(500, t, "user", f"turn {t} of many", None) for t in range(300)]
    return rows + [rows[5], rows[5], (None, 0, "user", "nobody", None)]


def _rebuilt(rows):
    own = defaultdict(list)
    for c, t, role, text, _ in rows:
        if c is not None:
            own[c].append(((t is not None, t or 0), (role or "").encode(), (text or "").encode()))
    turns = {c: [(r, x) for _, r, x in sorted(v)] for c, v in own.items()}
    heads = {c: zlib.crc32(str(c).encode()) % 4 for c in turns}
    return {c: turns.get(c - c % 20, [])[:heads[c]] + v[heads[c]:] for c, v in turns.items()}


def _expected(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    kids = defaultdict(int)
    for p in members:
        if p:
            kids[p[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for p, m in members.items():
        words = len(re.findall(rb"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        for d in range(len(p) + 1):
            leaves[p[:d]] += not kids[p]
            saved[p[:d]] += (len(m) - 1) * words
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), kids[p], leaves[p], saved[p],
                   sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(p)).encode()).hexdigest())
                  for p, m in members.items())


@pytest.mark.parametrize("paths", [8192, 16])
def test_prefix_tree_equals_brute_force(spark, monkeypatch, paths):
    """With 16 paths to a tree, beginnings are merged over several levels."""
    monkeypatch.setattr(cv, "PATHS", paths)
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = cv.prefix_tree(cv.with_shared_openings(cv.turn_keys(table)))
    assert sorted(map(tuple, got.collect())) == _expected(_rebuilt(rows))


def test_no_conversations_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cv.prefix_tree(cv.with_shared_openings(cv.turn_keys(empty))).count() == 0


def test_median_order_visits_all_once_and_balances():
    order = list(cv.medians_first(1000))
    assert sorted(order) == list(range(1000)) and order[0] == 500
    tree = cv.TernaryTree()
    for i in order:
        tree.add([i])
    depth = {tree.first[0]: 1}
    for node in range(1, 1001):
        for child in (tree.low[node], tree.high[node]):
            if child >= 0:
                depth[child] = depth[node] + 1
    assert len(depth) == 1000 and max(depth.values()) <= 11
