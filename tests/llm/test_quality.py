import random

import pytest

from odd_rows import ODD_TEXTS
from tablewarden.llm.quality import keep_good, score_documents, site_rates

SCHEMA = "doc_id long, text string, source string, lang string, p_text string"


@pytest.fixture(scope="module")
def corpus(spark, prose):
    """Made-up documents; bad ones hold a made-up insult or are full of symbols."""
    rows, labels = [], []
    for i in range(1600):
        rng = random.Random(i)
        words, kind = prose(rng.randint(20, 150), i).split(), i % 8
        if kind == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["zounds", "varlet"]))
        text = "### ".join(words) if kind == 1 else " ".join(words)
        rows.append((i, text, rng.choice(["a", "b", None]), "en", None))
        labels.append((i, int(kind != 1), int(kind == 0)))
    rows += [(10_000 + i, t, "a", None, None) for i, t in enumerate(ODD_TEXTS)] + [(None, "x", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache(), spark.createDataFrame(labels + [(None, 1, 1), (3, None, None), (4, 1, 0)], "doc_id long, quality int, toxic int")


def test_held_out_accuracy(spark, corpus):
    docs, labels = corpus
    out = score_documents(docs, labels.where("doc_id < 1200 OR doc_id IS NULL")).collect()
    assert len(out) == docs.count()
    assert all(0 <= r.p_reject <= 1 for r in out)
    held = [(r.p_reject > 0.5, r.doc_id % 8 < 2) for r in out if r.doc_id is not None and 1200 <= r.doc_id < 10_000]
    assert sum(got for got, bad in held if bad) > 0.9 * sum(bad for _, bad in held)
    assert sum(got for got, bad in held if not bad) <= 2


def test_rejected_documents_go(corpus):
    docs, labels = corpus
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {i for i in range(1600) if i % 8 > 1} - {3}


def test_site_rates_shrink_sparse_sites(spark):
    rows = [("bad", "x", 0.9)] * 200 + [("good", "x", 0.1)] * 200 + [("good", "y", 0.1)] * 200 + [("new", "x", 0.9), (None, None, 0.1)]
    rates = {(r.source, r.lang): r.rate for r in site_rates(spark.createDataFrame(rows, "source string, lang string, p double"), ["source", "lang"]).collect()}
    assert len(rates) == 5
    assert rates["bad", "x"] == pytest.approx(0.9, abs=0.02) and rates["good", "y"] == pytest.approx(0.1, abs=0.02)
    assert 0.37 < rates["new", "x"] < 0.75 and 0.2 < rates[None, None] < 0.37


def test_without_labels_or_documents(spark, corpus):
    docs, labels = corpus
    assert keep_good(docs, labels.where("false")).count() == docs.count()
    assert score_documents(docs.where("false"), labels).count() == 0
