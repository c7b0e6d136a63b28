import pytest

from tablewarden.llm.language import ByteConvNet, identify_language, train_language_model

ALPHABETS = {"aa": "abcdefghijkl", "bb": "efghijklmnopé", "cc": "дежзикл"}


@pytest.fixture(scope="module")
def labelled(spark, prose):
    return spark.createDataFrame([(prose(20 + i % 60, i, letters), lang) for lang, letters in ALPHABETS.items() for i in range(60)] + [(None, "aa"), ("x", None), ("", "bb")], "text string, lang string")


def test_predicts_held_out_texts(spark, labelled, prose):
    net = train_language_model(labelled)
    rows = [(1000 + i, prose(5 + i * 7, 500 + i, letters), lang) for lang, letters in ALPHABETS.items() for i in range(40)]
    rows += [(1, None, "und"), (2, "", "und"), (3, "12 !?", "und"), (4, prose(40_000, 9, ALPHABETS["bb"]), "bb")]
    out = identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), net).select("doc_id", "lang", "prediction.*").toDF("doc_id", "want", "got", "score").collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    assert all(r.got == r.want for r in out if r.doc_id < 1000)
    assert sum(r.got == r.want for r in out) / len(out) > 0.95


def test_every_byte_counts(spark, labelled, prose):
    net = train_language_model(labelled)
    text = prose(50, 1, ALPHABETS["aa"]) + " " + prose(2000, 2, ALPHABETS["cc"])
    docs = spark.createDataFrame([(text,)], "text string")
    assert identify_language(docs, net).first().prediction.lang == "cc"


@pytest.fixture
def learned(monkeypatch):
    """Collects the windows that networks are trained on, as bytes without padding."""
    seen = []
    monkeypatch.setattr(ByteConvNet, "train", lambda net, windows, labels: seen.extend(w.tobytes().rstrip(b"\0") for w in windows))
    return seen


def test_copies_count_once(spark, prose, learned):
    texts = [prose(10, i) for i in range(300)]
    copies = spark.range(40_000).selectExpr(f"'{texts[0]}' AS text", "'aa' AS lang")
    train_language_model(copies.union(spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string")), per_language=20)
    assert len(learned) == len(set(learned)) == 20 and set(learned) <= {t.encode() for t in texts}


def test_learns_from_all_over_long_texts(spark, prose, learned):
    text = " ".join(prose(5000, i, letters) for i, letters in enumerate(["abc", "def", "ghi", "jkl"]))
    train_language_model(spark.createDataFrame([(text, "aa")], "text string, lang string"))
    assert len(learned) == len(set(learned)) == 64 and all(w in text.encode() for w in learned)
    assert all(sum(letter in w for w in learned) >= 5 for letter in (b"a", b"d", b"g", b"j"))


def test_nothing_to_learn_from(spark, labelled):
    assert train_language_model(labelled.where("false")) is None
    assert identify_language(labelled.limit(2), None).select("prediction.lang").distinct().collect() == [("und",)]
    assert identify_language(labelled.where("false"), None).count() == 0
