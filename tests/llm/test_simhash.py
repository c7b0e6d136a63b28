import random
import re

import numpy as np
import pytest
import xxhash

from odd_rows import ODD_TEXTS, ascii_lower
from tablewarden.llm import simhash
from tablewarden.llm.simhash import close_links, fingerprint, linked_fingerprints, simhash_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, ids, radius=2):
    """The smallest id that each row reaches, by comparing all pairs."""
    left = list(range(len(prints)))
    out = [None] * len(prints)
    while left:
        group, todo = set(), [left[0]]
        while todo:
            i = todo.pop()
            if i not in group:
                group.add(i)
                todo += [j for j in left if (prints[i] ^ prints[j]).bit_count() <= radius and j not in group]
        known = [ids[i] for i in group if ids[i] is not None]
        for i in group:
            out[i] = min(known, default=None)
        left = [i for i in left if i not in group]
    return out


@pytest.fixture(scope="module")
def rows(prose):
    rng, rows = random.Random(1), [(500 + i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None), (None, None, None)]
    for i in range(40):
        words = prose(rng.choice([2, 3, 60, 300]), i).split()
        for copy in range(rng.randint(1, 5)):
            if copy:
                words[rng.randrange(len(words))] = "changed"
            rows.append((rng.randint(0, 9999), rng.choice([" ", " \n"]).join(words), None))
    return rows + [rows[20], rows[20]]


def test_fingerprints_and_components(spark, rows):
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)).collect()
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    want = components(prints, [d for d, _, _ in rows])
    assert len(set(want)) < len(set(prints))
    key = lambda r: tuple((x is not None, x or 0) for x in r)
    assert sorted([(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got], key=key) == sorted(zip([d for d, _, _ in rows], prints, want), key=key)


def test_long_texts_are_read_in_blocks(monkeypatch, prose):
    text, blocks = prose(500, 3), simhash.word_blocks
    want = fingerprint(text.encode())
    assert want == plain_fingerprint(text)
    for size in (1, 7, 100):
        monkeypatch.setattr(simhash, "word_blocks", lambda t: blocks(t, size))
        assert fingerprint(text.encode()) == want


@pytest.mark.parametrize("tile", [5, 4096])
def test_links_connect_all_close_pairs(spark, tile):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(150)}
    prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in list(prints)[:100]}
    prints |= {7 ^ 1 << b for b in range(64)} | {0, (1 << 64) - 1, (1 << 64) - 4}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), tile=tile).collect()
    assert all((r.a ^ r.b).bit_count() > 0 for r in links)
    near = {p: {p} for p in signed}
    for r in links:
        merged = near[r.a] | near[r.b]
        for p in merged:
            near[p] = merged
    assert [min(near[p]) for p in signed] == components([p % (1 << 64) for p in signed], signed)


def test_many_close_pairs_give_few_links():
    close = np.array([1 << b for b in range(60)], np.int64)
    assert 0 < len(close_links(close, close, 2)) <= 2 * len(close)


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
