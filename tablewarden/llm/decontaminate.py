"""Find and remove benchmark passages in training texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.batches import small_batches
from tablewarden.llm.words import PLAIN, Words, word_batches
from tablewarden.operators.ordered import lineage_cut

SPAN = "struct<n_words:int, n_hit:int, item_ids:array<bigint>, spans:array<struct<start:int,end:int>>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = pa.struct([("n_words", pa.int32()), ("n_hit", pa.int32()), ("item_ids", pa.list_(pa.int64())), ("spans", _SPANS)])


def _window(words: Words, at: int, n: int) -> bytes:
    return b" ".join(words.word(i) for i in range(at, at + n)).lower()


def item_windows(benchmark: DataFrame, n: int) -> DataFrame:
    """The distinct windows of all items: ``length``, ``hash``, ``words`` and ``item_id``.

    A window is ``n`` consecutive words; an item with fewer words, but not none, is one window.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, stop, words in word_batches(batch["text"], PLAIN):
                for item, lo, hi in zip(batch["item_id"][row:stop].to_pylist(), words.first, words.first[1:]):
                    size = min(n, int(hi - lo))
                    if size:
                        one = Words(words.data, words.start[lo:hi], words.end[lo:hi], words.hashes[lo:hi], np.array([0, hi - lo]), words.offsets[:0])
                        at, hashes = one.windows(size)
                        out += [(size, int(h), _window(one, a, size), item) for a, h in zip(at, hashes.view(np.int64))]
            columns = zip(*out) if out else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.int64()))],
                ["length", "hash", "words", "item_id"],
            )

    return benchmark.select("item_id", "text").mapInArrow(windows, "length int, hash long, words binary, item_id long").distinct()


class _Index:
    """Windows by length: a sorted array of hashes to search, and the words of each to verify a hit."""

    def __init__(self, rows: list) -> None:
        self.items: dict[bytes, list[int]] = defaultdict(list)
        hashes: dict[int, set[int]] = defaultdict(set)
        for length, value, words, item in rows:
            self.items[bytes(words)].append(item)
            hashes[length].add(value)
        self.hashes = {k: np.sort(np.array(list(v), np.int64).view(np.uint64)) for k, v in hashes.items()}

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """First word, length and items of every window that occurs."""
        for n, known in self.hashes.items():
            at, hashes = words.windows(n)
            coarse = np.zeros(1 << 20, bool)
            coarse[known >> np.uint64(44)] = True
            maybe = np.flatnonzero(coarse[hashes >> np.uint64(44)])
            place = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
            for i in at[maybe[known[place] == hashes[maybe]]]:
                if found := self.items.get(_window(words, i, n)):
                    yield int(i), n, found


def _scanner(index: Broadcast):
    """A function of a text and what earlier blocks found in it that adds what ``index`` finds."""

    @F.arrow_udf(SPAN)
    def scan(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for row, stop, words in word_batches(texts, PLAIN):
            hit = np.zeros(len(words.hashes) + 1, np.int64)
            items: dict[int, set] = defaultdict(set)
            for at, size, ids in index.value.hits(words):
                hit[at] += 1
                hit[at + size] -= 1
                items[int(np.searchsorted(words.first, at, side="right")) - 1].update(ids)
            covered = np.cumsum(hit[:-1]) > 0
            for i, before in enumerate(found[row:stop].to_pylist()):
                lo, hi = int(words.first[i]), int(words.first[i + 1])
                spans, ids = [], set()
                if i in items or before and before["spans"]:
                    own = covered[lo:hi].copy()
                    for s in before["spans"] if before else ():
                        own[s["start"] : s["end"]] = True
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]))).tolist()
                    spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
                    ids = items[i] | set(before["item_ids"] if before else ())
                out.append({
                    "n_words": hi - lo, "n_hit": sum(s["end"] - s["start"] for s in spans),
                    "item_ids": sorted(x for x in ids if x is not None), "spans": spans,
                })
        return pa.array(out, _FOUND)

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 13, broadcast_windows: int = 200_000) -> DataFrame:
    """``docs`` with a column ``found``: words, words hit, the items that occur, and the hit spans.

    Texts are compared by their lower-cased words of letters and digits.  Benchmark windows go to every
    task as a broadcast of at most ``broadcast_windows`` windows.  A larger benchmark is cut into such
    blocks by hash, and the documents are scanned block by block, so memory stays bounded and every window
    is tried.  A hash hit counts only if the words are equal.

    ``spans`` are word positions (end exclusive) of merged hit runs, in order.  A NULL or empty text has no
    words and no hits.  Items without an id mark words as hit but aren't listed; repeated items count once.
    """
    small_batches(docs)
    spark = docs.sparkSession
    windows = lineage_cut(item_windows(benchmark, n))
    blocks = max(1, -(-windows.count() // broadcast_windows))
    marked = docs.withColumn("found", F.lit(None).cast(SPAN))
    for block in range(blocks):
        rows = windows.where(F.pmod("hash", F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(_Index([tuple(r) for r in rows]))

        marked = marked.withColumn("found", _scanner(index)(F.col("text"), F.col("found")))
        if block + 1 < blocks:
            marked = lineage_cut(marked)
    return marked


def is_contaminated(one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` is hit."""
    return (F.col("found.n_hit") > 0) & (F.lit(one_in) * F.col("found.n_hit") >= F.col("found.n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, one_in: int = 20, spans: bool = False, **options) -> DataFrame:
    """``docs`` without contaminated documents, or, with ``spans``, with the hit passages cut from the texts.

    In a cut text each passage, from its first word to its last, gives way to nothing; all else stays as it is.
    """
    found = find_contamination(docs, benchmark, **options)
    if not spans:
        return found.where(~is_contaminated(one_in)).drop("found")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for row, stop, words in word_batches(texts, PLAIN):
            for i, marks in enumerate(found[row:stop].to_pylist()):
                text = texts[row + i].as_py()
                if marks["spans"]:
                    raw, lo = text.encode(), int(words.first[i])
                    shift = int(words.offsets[i])
                    edges = [0, *(int(e) - shift for s in marks["spans"] for e in (words.start[lo + s["start"]], words.end[lo + s["end"] - 1])), len(raw)]
                    text = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
                out.append(text)
        return pa.array(out, pa.string())

    return found.withColumn("text", cut(F.col("text"), F.col("found"))).drop("found")
