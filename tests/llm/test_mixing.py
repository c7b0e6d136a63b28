from collections import defaultdict

import pytest

from odd_rows import ODD_TEXTS
from tablewarden.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string"


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Reshare the excess step by step until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    fixed, free, budget = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        got = {s: (budget - sum(fixed.values())) * weight[s] / total for s in free}
        over = {s for s in free if got[s] > most * sizes[s] + 1e-9}
        if not over:
            return fixed | got
        fixed |= {s: most * sizes[s] for s in over}
        free -= over
    return fixed


@pytest.fixture(scope="module")
def docs(prose):
    rows = [(i, t, s, "clash") for i, t in enumerate(ODD_TEXTS) for s in ("b", None)]
    rows += [(100 + i, prose(5 + i % 90, i), "hot", None) for i in range(400)]
    rows += [(600 + i, prose(40, i), f"s{i % 4}é", None) for i in range(60)] + [(None, "x y", "z", None)] * 2
    return rows


def test_takes_each_source_to_its_target(spark, docs):
    out = mix_sources(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(out) == len(docs)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in out:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"] and abs(r.copies * r["size"] - r.taken) <= r["size"] / 2
    want = targets(sizes)
    for r in out:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert taken == {s: round(want[s]) for s in sizes}
    assert {r.doc_id: r["size"] for r in out if r.source == "b"} == {i: len((t or "").replace("\x1f", "_").split()) for i, t in enumerate(ODD_TEXTS)}


def test_same_mix_for_any_partitioning(spark, docs):
    frame = spark.createDataFrame(docs, SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    first = sorted(map(repr, mix_sources(frame).collect()))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(map(repr, mix_sources(frame.repartition(5)).collect())) == first
        assert sorted(map(repr, mix_sources(frame, seed=1).collect())) != first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_repeats_documents_and_handles_empty_tables(spark, docs):
    frame = spark.createDataFrame(docs, SCHEMA).drop("size")
    assert mixed_documents(frame).columns == frame.columns
    assert mixed_documents(frame).count() == sum(r.copies for r in mix_sources(frame).collect())
    assert mix_sources(frame.where("false")).count() == 0
