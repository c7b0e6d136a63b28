import random
import re

import pytest
from pyspark.sql import functions as F

from odd_rows import ODD_TEXTS
from tablewarden.llm import repeats
from tablewarden.llm.repeats import remove_repeats


def brute(rows, n=20):
    texts = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, _ in rows]
    order = lambda d: (d is None, d or 0)
    first = {}
    for doc_id, words in texts:
        for i in range(len(words) - n + 1):
            key = tuple(words[i : i + n])
            first[key] = min(first.get(key, ((True, 0), 1 << 40)), (order(doc_id), i))
    out = []
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - n + 1):
            if first[tuple(words[i : i + n])] != (order(doc_id), i):
                gone.update(range(i, i + n))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows(prose):
    rng, rows = random.Random(2), [(100 + i, t, "clash") for i, t in enumerate(ODD_TEXTS)]
    passages = [prose(n, n) for n in (19, 20, 21, 33, 80)]
    for i in range(150):
        parts = [prose(rng.randint(1, 40), 1000 + i)]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(passages), prose(rng.randint(0, 15), rng.random())]
        rows.append((rng.randint(0, 10_000), rng.choice([" ", "\n "]).join(parts), None))
    return rows + [(7, "a b " * 60, None), (8, prose(50, 5) + " " + prose(50, 5), None), rows[20], (rows[30][0], rows[31][1], None), (None, passages[4], None), (None, "x " + passages[4], None)]


def test_matches_brute_force(spark, rows):
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute(rows)


def test_parts_stay_small_as_the_text_grows(spark, rows, monkeypatch):
    cuts, cut = [], repeats.lineage_cut
    monkeypatch.setattr(repeats, "lineage_cut", lambda frame: cuts.append(cut(frame)) or cuts[-1])
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept string").coalesce(1), part_bytes=300)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute(rows)
    answers = [c for c in cuts if "yes" in c.columns]
    assert len(answers) == 2
    for answer in answers:  # packed as bits
        assert all(r.windows <= 150 for r in answer.groupBy("part").agg(F.sum(8 * F.length("yes")).alias("windows")).collect())


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_built_to_collide(spark, prose):
    """Two windows that differ only in a Thue-Morse word and its mirror, which collide in sums of powers."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    around = prose(19, 1)
    rows = [(1, f"{around} {word}", None), (2, f"{around} {word.translate({97: 98, 98: 97})}", None), (3, f"{around} {word}", None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept string"))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute(rows)
