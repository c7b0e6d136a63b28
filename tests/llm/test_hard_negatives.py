import numpy as np
import pytest

from tablewarden.llm.hard_negatives import Summaries, mine_hard_negatives, refined

SCHEMA = "vec_id long, label int, embedding array<long>, rank string"


def plain(rows, anchors, positives=5, negatives=3):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    good = {}
    for i, label, v, _ in rows:
        if i is not None and label is not None and v and None not in v and len(v) == 20:
            good[i] = min(good.get(i, (label, v)), (label, v))
    out = []
    for a in anchors:
        if a not in good:
            continue
        scored = sorted((-score(good[a][1], v), i, label) for i, (label, v) in good.items() if i != a)
        for p, i, _ in [x for x in scored if x[2] == good[a][0]][:positives]:
            fits = [x for x in scored if x[2] != good[a][0] and 50 * -p <= 100 * -x[0] <= 95 * -p][:negatives]
            out += [(a, i, n + 1, j, -p, -s) for n, (s, j, _) in enumerate(fits)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 60, (3, 20))
    rows = [(i, int(i % 3), (centres[i % 3] / 2 + centres[0] / 2 + rng.normal(0, 40, 20)).astype(int).tolist(), "clash") for i in range(400)]
    rows += [(i, 1, rows[7][2], None) for i in range(500, 560)]  # equal vectors: ties
    odd = [(1000, None, [1] * 20), (1010, 1, None), (1020, 1, [None] * 20), (1030, 1, []), (1040, 2, [5] * 3), (None, 1, [1] * 20), (1050, 0, [0] * 20)]
    return rows + [(*r, None) for r in odd] + rows[:3] + [(10, 0, [1] * 20, None)]


@pytest.mark.parametrize("scale", [1, 1 << 19])  # the larger scores don't fit doubles
def test_matches_brute_force(spark, rows, scale):
    rows = [(i, label, v and [x and x * scale for x in v], c) for i, label, v, c in rows]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mine_hard_negatives(frame, frame.where("vec_id % 10 = 0"), least_shards=3, step=7)
    want = plain(rows, sorted({i for i, *_ in rows if i is not None and i % 10 == 0}))
    assert want and sorted(tuple(r) for r in got.collect()) == want


def test_bounds_rule_out_pairs_but_no_results():
    rng = np.random.default_rng(2)
    points = (np.repeat(rng.normal(0, 100, (500, 4)), 16, 1) + rng.normal(0, 5, (500, 64))).astype(int)
    both, scores = Summaries(points), points @ points.T
    rows, columns = (x.ravel() for x in np.indices(scores.shape))
    left = set(zip(*(x.tolist() for x in refined(both, both, rows, columns, 5))))
    assert len(left) < 0.1 * scores.size
    assert all((i, int(j)) in left for i, row in enumerate(scores) for j in np.argsort(-row, kind="stable")[:5])


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty).count() == 0
