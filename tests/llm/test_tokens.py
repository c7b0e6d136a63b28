import os
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from odd_rows import ODD_TEXTS
from tablewarden.llm.batches import forget_other_work, keep_for_later_tasks
from tablewarden.llm.tokens import WordEncoder, encode_and_read_back, read_index, read_record, read_tokens, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [*ODD_TEXTS, "It's O'Neill's 3rd  ΑΣ Σ́ <|endoftext|>x é é z", "Don't stop: 12,5 % \U0001f600\U0001f600"]


def ids_of(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts():
    encoder = WordEncoder(PATH, remember=3)
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(pa.array(TEXTS))] == [ids_of(t) for t in TEXTS]


def test_words_built_to_collide(spark, tmp_path):
    """A word whose letters follow the Thue-Morse sequence, and its mirror, collide in sums of powers."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [word, word.translate({97: 98, 98: 97}), word + " x " + word[:1000]]
    encoder = WordEncoder(PATH)
    encoder.longest = 5000
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [ids_of(t) for t in texts]


def test_kept_words_are_compared_by_letters():
    encoder = WordEncoder(PATH)
    list(encoder.encode(pa.array(["one two"])))
    encoder.letters = encoder.letters[::-1].copy()  # as if other words had the same hashes
    assert next(encoder.encode(pa.array(["one two"]))).tolist() == ids_of("one two")


def test_round_trip_in_id_order(spark, tmp_path):
    rows = [(7 * i % 13 - 3, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", None)]
    got = encode_and_read_back(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4), str(tmp_path), PATH).collect()
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*ids_of(text), 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted((tuple(r) for r in got), key=lambda r: r[1]) == want


def test_reads_in_any_order_and_finds_damage(spark, tmp_path):
    folder = str(tmp_path / "records")
    write_tokens(spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string"), folder, PATH)
    index = read_index(spark, folder)
    shuffled = read_tokens(index.orderBy("length", "tokens_before"), folder, "doc_id long, ids array<int>", lambda row, doc_id, ids: {"doc_id": doc_id, "ids": ids.tolist()})
    assert {r.doc_id: r.ids for r in shuffled.collect()} == {i: [*ids_of(f"text {i}"), 1] for i in range(50)}
    name = index.first().file
    data = bytearray(open(f"{folder}/{name}", "rb").read())
    data[20] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        read_record(pa.BufferReader(bytes(data)), 0)


def test_empty_table(spark, tmp_path):
    assert encode_and_read_back(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path), PATH).count() == 0


def test_known_words_are_kept_only_until_other_work_begins():
    encoder = keep_for_later_tasks(WordEncoder, PATH)
    assert keep_for_later_tasks(WordEncoder, PATH) is encoder
    gone = weakref.ref(encoder)
    del encoder
    forget_other_work()
    assert gone() is None
