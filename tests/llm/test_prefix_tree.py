"""The prefix tree against one built turn by turn in plain Python; conversations are made up for the test."""

import hashlib
import random
import zlib

import pytest

from tidemark.llm import prefix_tree as P

TURN = "conv_id long, turn long, role string, text string"


def brute(rows, shared=None):
    convs = {}
    for c, turn, role, text in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    plain = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    built = {}
    for c, turns in plain.items():
        source, h = shared(c) if shared else (c, 0)
        built[c] = plain.get(source, [])[:h] + turns[h:]
    members = {}
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(built[c]) == len(node)))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in below), sum(not any(m[:-1] == n for m in members if m) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_forked_conversations_equal_a_plain_tree(spark, seed):
    draw = random.Random(seed)
    rows = [(c, draw.choice([None, t, t]), draw.choice(["user", "assistant", None]), draw.choice(["yes", "no", "é", None, ""]))
            for c in draw.sample(range(400), 60) for t in range(draw.randint(1, 12))]
    rows += rows[:15] + [(None, 1, "user", "lost")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], TURN + ", node int").repartition(3)

    def rule(c):
        return c - c % 5, zlib.crc32(str(c).encode()) % 9

    forks = spark.createDataFrame([(c, *rule(c)) for c in {r[0] for r in rows if r[0] is not None}], "conv_id long, source_id long, shared int")
    assert rows_of(P.prefix_tree(frame, forks)) == brute(rows, rule)


def test_long_chains_and_many_copies(spark):
    """One conversation of 300 turns, one that leaves it late, and 600 copies of a short one."""
    rows = [(1, t, "user", f"turn {t}") for t in range(300)] + [(2, t, "user", f"turn {t}" if t < 200 else "off") for t in range(210)]
    rows += [(c, t, "user", "hi") for c in range(10, 610) for t in range(2)]
    assert rows_of(P.prefix_tree(spark.createDataFrame(rows, TURN))) == brute(rows)


def test_empty_table(spark):
    assert P.prefix_tree(spark.createDataFrame([], TURN)).collect() == []
