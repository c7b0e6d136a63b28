import numpy as np
import pyarrow as pa
import pytest

from tablewarden.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute(rows, queries, k):
    good = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 16}
    return {q: sorted((-float((good[q] * v).sum()), i) for i, v in good.items() if i != q)[:k] for q in queries if q in good}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[200:500] = vectors[200]  # a vector that very many rows share
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3]
    return rows + [(2000 + 20 * i, v, None) for i, v in enumerate(odd)] + rows[:2]


def test_recall_and_exact_scores(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    out = nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), least_shards=3).collect()
    want = brute(rows, {i for i, _, _ in rows if i % 20 == 0}, 20)
    got = {q: [] for q in want}
    for r in sorted(out, key=lambda r: (r.query_id, r["rank"])):
        got[r.query_id].append((-r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    hits = 0
    for q, found in got.items():
        assert len(found) == 20 and found == sorted(found)
        hits += len({i for _, i in found} & {i for _, i in want[q]})
    assert hits >= 0.9 * 20 * len(want)
    assert [i for _, i in got[200]] == [i for _, i in want[200]]


def test_few_or_no_vectors(spark, rows):
    few = spark.createDataFrame(rows[:5], SCHEMA)
    out = nearest_neighbours(few, few.where("vec_id = 0")).collect()
    assert {(r["rank"], r.vec_id) for r in out} == {(n + 1, i) for n, (_, i) in enumerate(brute(rows[:5], {0}, 20)[0])}
    assert nearest_neighbours(few.where("false"), few.where("false")).count() == 0


def test_recall_in_full_shards(spark):
    """Random directions are the hardest case; the shards have the default size, as on any larger table."""
    vectors = np.random.default_rng(5).standard_normal((18_000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    column = pa.ListArray.from_arrays(np.arange(0, vectors.size + 1, 64, dtype=np.int32), vectors.ravel())
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": column}))
    out = nearest_neighbours(frame, frame.where("vec_id % 100 = 0"), least_shards=1).toPandas()
    scores = vectors[::100].astype(float) @ vectors.astype(float).T
    scores[np.arange(180), np.arange(0, 18_000, 100)] = -np.inf
    want = np.argsort(-scores, 1)[:, :20]
    hits = sum(len(set(found.vec_id) & set(want[q // 100])) for q, found in out.groupby("query_id"))
    assert hits >= 0.9 * want.size


def test_one_vector_for_each_id(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [0.0, 2.0]), (2, [3.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = nearest_neighbours(frame, frame.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in out] == [(1, 2.0), (2, 0.0)]
