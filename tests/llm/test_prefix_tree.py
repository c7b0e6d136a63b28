import hashlib
import random

import pytest

from tablewarden.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain(rows, others=()):
    convs = {c: [] for c in others if c is not None}
    for c, t, role, text, _ in rows:
        if c is not None:
            convs.setdefault(c, []).append(((t is not None, t or 0), role or "", text or ""))
    convs = {c: tuple(r[1:] for r in sorted(turns)) for c, turns in convs.items()}
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        childless = [p for p in below if not any(q[:-1] == p and q for q in below)]
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(path))
        out.append((
            min(own), len(path), min(members[path[:-1]]) if path else None, len(own), sum(len(p) == len(path) + 1 for p in below), len(childless),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    """Chat turns made up for the test: shared openings, copies, NULLs, gaps, one long conversation."""
    rng, rows = random.Random(3), []
    for c in range(80):
        for t in range(rng.choice([1, 2, 3, 5, 9])):
            role = rng.choice(["user", "user", "assistant", None])
            rows.append((1000 - 7 * c, 3 * t, role, rng.choice(["hello", "Éa \U0001f600", "", None]), "clash"))
    rows += [(c, t, "user", f"copy {t}", None) for c in range(2000, 2060) for t in range(4)]
    rows += [(5, t, "user", str(t % 3), None) for t in range(70)]
    return rows + [(6, None, "user", "no place", None), (6, 1, "user", "then", None), (None, 1, "user", "lost", None)]


def test_matches_brute_force(spark, rows):
    random.Random(1).shuffle(rows)
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain(rows)


def test_conversations_without_turns(spark, rows):
    others = spark.createDataFrame([(1,), (3,), (None,), (2000,)], "conv_id long")
    some = [r for r in rows if r[0] and r[0] >= 2000][:20]
    got = prefix_tree(spark.createDataFrame(some, SCHEMA), others)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain(some, [1, 3, 2000])
    got = prefix_tree(spark.createDataFrame([], SCHEMA), others)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain([], [1, 3, 2000])


def test_repeated_rows_and_ties(spark):
    rows = [(1, 0, "user", "a", None), (1, 0, "user", "a", None), (2, 0, "user", "a", None), (3, 0, "b", "x", None), (3, 0, "a", "y", None), (4, 0, "a", "y", None), (4, 0, "b", "x", None)]
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1, 1] == 2 and got[1, 2] == 1 and got[3, 2] == 2


def test_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
