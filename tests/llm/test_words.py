import random
import re

import pyarrow as pa
import pytest

from odd_rows import ascii_lower
from tablewarden.llm import words as words_module
from tablewarden.llm.words import PLAIN, SPACED, word_batches

RULES = [(PLAIN, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (SPACED, r"[^\x20\x09-\x0D]+")]


@pytest.mark.parametrize("block", [16, 1 << 20])
@pytest.mark.parametrize("table,pattern", RULES)
def test_words_and_windows_match_the_patterns(monkeypatch, block, table, pattern):
    monkeypatch.setattr(words_module, "BLOCK", block)
    rng = random.Random(1)
    texts = [None, "", "a", "A  b\tc\n", " é ü x1-y2 "] + ["".join(rng.choices("ab C-1é \n", k=rng.randint(0, 60))) for _ in range(200)]
    hashes = {}
    for row, stop, words in word_batches(pa.array(texts), table, size=200):
        for i in range(row, stop):
            text = texts[i] or ""
            want = re.findall(pattern, ascii_lower(text) if table is PLAIN else text)
            lo, hi = words.first[i - row], words.first[i - row + 1]
            got = [words.word(j).decode() for j in range(lo, hi)]
            assert ([ascii_lower(w) for w in got] if table is PLAIN else got) == want
            for word, value in zip(want, words.hashes[lo:hi]):
                assert hashes.setdefault(word, value) == value
        for n in (1, 2, 5):
            inside = [j for i in range(stop - row) for j in range(words.first[i], words.first[i + 1] - n + 1)]
            assert words.windows(n)[0].tolist() == inside
    assert len(set(hashes.values())) == len(hashes)
