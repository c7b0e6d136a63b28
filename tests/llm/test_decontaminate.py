import re

import pytest

from odd_rows import ODD_TEXTS, ascii_lower
from tablewarden.llm.decontaminate import decontaminate, find_contamination, is_contaminated

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, ascii_lower(text or ""))


def brute(docs, items, n=13):
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            size = min(n, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1 if size else 0):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        out.append((doc_id, len(words), len(hit), sorted(x for x in found if x is not None), bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def tables(prose):
    passage, other = prose(30, 1), prose(13, 2)
    docs = list(enumerate([*ODD_TEXTS, prose(300, 3), prose(40, 4) + " " + passage.upper(), f"{prose(900, 5)} {other} {prose(9, 6)}", " ".join(passage.split()[3:15]), passage.replace(" ", "-- ")]))
    docs += [docs[-1], (None, passage)]
    items = [(10, passage), (9, other), (9, other), (2, "four five"), (3, ""), (4, None), (None, "same TEXT"), (5, passage)]
    return docs, items


@pytest.mark.parametrize("block", [5, 200_000])
def test_matches_brute_force(spark, tables, block):
    docs, items = tables
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), broadcast_windows=block
    ).select("doc_id", "found.n_words", "found.n_hit", "found.item_ids", is_contaminated())
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute(docs, items)


def test_removes_documents_or_only_the_passages(spark, prose):
    passage = prose(20, 1)
    docs = spark.createDataFrame([(1, f"É start, {passage}! End", "x"), (2, prose(50, 2), None), (3, None, "y")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {r.doc_id for r in decontaminate(docs, items).collect()} == {2, 3}
    cut = {r.doc_id: r.text for r in decontaminate(docs, items, spans=True).collect()}
    assert cut == {1: "É start, ! End", 2: prose(50, 2), 3: None}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, items).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_contamination(some, items).select("found.n_words", "found.n_hit").collect() == [(2, 0)]
