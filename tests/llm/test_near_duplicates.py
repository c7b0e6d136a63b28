import random
import re
from collections import defaultdict
from math import comb

import numpy as np
import pytest

from odd_rows import ODD_TEXTS, ascii_lower
from tablewarden.llm.components import connected_components
from tablewarden.llm.near_duplicates import drop_near_duplicates, least_matches, near_duplicates, shared_counts

SCHEMA = "doc_id long, text string, class_id string"


def shingle_set(text, n=5):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute(rows):
    """Class and links of each text by comparing all pairs."""
    texts = sorted({t for _, t, _ in rows if shingle_set(t)})
    sets, links, root = [shingle_set(t) for t in texts], defaultdict(int), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9:
                links[texts[i]] += 1
                links[texts[j]] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    group = dict(zip(texts, root))
    ids = defaultdict(list)
    for doc_id, text, _ in rows:
        if text in group and doc_id is not None:
            ids[group[text]].append(doc_id)
    return {t: (min(ids[g], default=None), links[t]) for t, g in group.items()}


@pytest.fixture(scope="module")
def rows(prose):
    rows, rng = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)], random.Random(5)
    for base in range(12):
        words = prose(60 + 20 * base, base).split()
        for copy in range(25 if base else 120):
            edited = list(words)
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = "edit"
            rows.append((1000 + 200 * base + copy, " ".join(edited), None))
    return rows + [(5000 + i, prose(40, 100 + i), None) for i in range(60)] + [(1000, rows[10][1], None), (None, rows[11][1], None), (None, prose(9, 7), None)]


@pytest.mark.parametrize("limits", [{}, {"block": 16}, {"block_bytes": 9000}])
def test_matches_all_pairs(spark, rows, limits):
    got, want = near_duplicates(spark.createDataFrame(rows, SCHEMA), **limits).collect(), brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.class_id, r.n_links) == want.get(r.text, (r.doc_id, 0)), r


def test_keeps_one_of_each_class(spark, rows):
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    want = brute(rows)
    no_words = [r for r in rows if r[1] not in want]
    assert sorted(r.doc_id for r in kept if r.text in want and r.doc_id is not None) == sorted({c for c, _ in want.values() if c is not None})
    assert sum(r.text not in want for r in kept) == len(no_words)


def test_pairs_at_the_threshold_survive():
    for n, least in least_matches(0.8, 1e-9):
        assert 0 < least < 0.8 * n
        assert sum(comb(n, m) * 0.8**m * 0.2 ** (n - m) for m in range(least)) < 1e-8


def test_shared_counts_in_parts():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, size)) for size in (200, 150, 1, 90)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    for values in (1 << 20, 50):
        got = shared_counts(sets, step=16, values=values)
        assert all(got[i, j] == want[i][j] for i in range(4) for j in range(i))


def test_components(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7), (200, 201), (201, 200)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 40)}, 200: 200, 201: 200}


def test_empty_table(spark):
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
