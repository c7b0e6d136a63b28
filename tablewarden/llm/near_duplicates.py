"""Near-duplicate texts: a join on the Jaccard similarity of their word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.batches import give_back_memory, small_batches
from tablewarden.llm.components import connected_components
from tablewarden.llm.words import PLAIN, Words, word_batches
from tablewarden.operators.ordered import lineage_cut

HASHES, BAND = 128, 4
NO_ID = (1 << 63) - 1


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every run of ``n`` words, text by text; shorter texts are one run."""
    count = np.diff(words.first)
    at, hashes = words.windows(n)
    owners, values = [np.searchsorted(words.first, at, side="right") - 1], [hashes]
    for size in set(count[(count > 0) & (count < n)].tolist()):
        at, hashes = words.windows(size)
        owner = np.searchsorted(words.first, at, side="right") - 1
        owners.append(owner[count[owner] == size])
        values.append(hashes[count[owner] == size])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return owner[order], np.concatenate(values)[order]


def signatures(texts: pa.Array, n: int) -> pa.Array:
    """A MinHash signature of each text, 16 bits for each of ``HASHES`` functions; NULL without words."""
    factors = np.random.default_rng(7).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = []
    for row, stop, words in word_batches(texts, PLAIN, 2 << 20):
        owner, hashes = shingles(words, n)
        own, first = np.unique(owner, return_index=True)
        rows = np.zeros((len(own), HASHES), np.uint16)
        for k, factor in enumerate(factors if len(own) else ()):
            least = np.minimum.reduceat(hashes * factor, first)
            rows[:, k] = (least ^ (least >> np.uint64(29))) & np.uint64(0xFFFF)
        found = dict(zip(own.tolist(), rows))
        out += [found[i].tobytes() if i in found else None for i in range(stop - row)]
    return pa.array(out, pa.binary())


def least_matches(threshold: float, tolerance: float, step: int = 16) -> list[tuple[int, int]]:
    """After how many compared values a pair needs how many matches to stay.

    With a uniform prior, a pair with ``m`` matches among ``n`` values is similar enough with the probability
    that ``n + 1`` throws with chance ``threshold`` hit at most ``m`` times.  Below ``tolerance`` it is dropped.
    """
    out = []
    for n in range(step, HASHES + 1, step):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def likely_pairs(rows: np.ndarray, left: np.ndarray, right: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Which pairs survive when signatures are compared part by part."""
    if len(left) > 1 << 18:  # bounds the temporary arrays
        parts = range(0, len(left), 1 << 18)
        return np.concatenate([lo + likely_pairs(rows, left[lo : lo + (1 << 18)], right[lo : lo + (1 << 18)], bounds) for lo in parts])
    alive, matches, done = np.arange(len(left)), np.zeros(len(left), np.int64), 0
    for n, least in bounds:
        matches = matches + (rows[left[alive], done:n] == rows[right[alive], done:n]).sum(1)
        keep = matches >= least
        alive, matches, done = alive[keep], matches[keep], n
    return alive


def stars(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member that each of ``count`` members is linked to, directly or not."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare_in_blocks(members: DataFrame, columns: Sequence[str], compare: Callable, schema: str) -> DataFrame:
    """Compare the members of each group with one another, a pair of blocks at a time.

    ``members`` has ``grp``, ``blocks`` (how many the group needs), ``node`` and ``columns``.  Groups are cut into their
    blocks by hash, and each pair of blocks is a unit of its own, so no task holds more than two blocks
    and all pairs are met once.  ``compare(nodes, values, left, right)`` gets the pairs to compare and returns rows.
    """
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    units = (
        members.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("grp", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "own", "node", *columns)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in schema.split(", ")]

        def emit(parts: list[pa.RecordBatch]) -> list:
            unit = pa.Table.from_batches(parts).combine_chunks()
            nodes, first = np.unique(unit["node"].to_numpy(), return_index=True)
            if len(nodes) < 2:
                return []
            blocks = unit["own"].to_numpy()[first]
            if unit["lo"][0].as_py() == unit["hi"][0].as_py():
                left, right = np.triu_indices(len(nodes), 1)
            elif (blocks == blocks[0]).all():
                return []
            else:
                left, right = (x.ravel() for x in np.meshgrid(*[np.flatnonzero(blocks == b) for b in np.unique(blocks)[[0, -1]]]))
            return compare(nodes, [unit[c].take(first) for c in columns], left, right)

        key, parts, rows = None, [], []
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("grp", "lo", "hi")], 1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(batch)]
            for lo, hi in zip(edges, edges[1:]):
                if lo == hi:
                    continue
                if parts and tuple(keys[lo]) != key:
                    rows += emit(parts)
                    parts = []
                key = tuple(keys[lo])
                parts.append(batch.slice(lo, hi - lo))
            if len(rows) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
                rows = []
        rows += emit(parts) if parts else []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
        give_back_memory()

    return units.repartition("grp", "lo", "hi").sortWithinPartitions("grp", "lo", "hi").mapInArrow(run, schema)


def likely_links(nodes: DataFrame, threshold: float, tolerance: float, block: int = 1024) -> DataFrame:
    """Edges that connect all pairs of ``nodes`` (``node``, ``signature``) that may be similar enough.

    Texts that agree in a band of their signatures are candidates: at a similarity of 0.8 a pair misses all
    bands once in ten million times.  Of bands with the same members one is compared.
    """
    bounds = least_matches(threshold, tolerance)
    starts = F.sequence(F.lit(0), F.lit(HASHES // BAND - 1))
    bucket = F.transform(starts, lambda b: F.xxhash64(b, F.substring("signature", b * F.lit(2 * BAND) + 1, F.lit(2 * BAND))))
    banded = nodes.select("node", F.explode(bucket).alias("grp"))
    sizes = (
        banded.groupBy("grp").agg(F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")).where("size > 1")
        .groupBy("size", "who").agg(F.min("grp").alias("grp"))
    )
    blocks = F.ceil(F.col("size") / F.lit(block)).cast("long").alias("blocks")
    members = banded.join(sizes.select("grp", blocks), "grp").join(nodes, "node")

    def compare(ids: np.ndarray, values: list, left: np.ndarray, right: np.ndarray) -> list:
        rows = np.frombuffer(b"".join(values[0].to_pylist()), np.uint16).reshape(len(ids), -1)
        alive = likely_pairs(rows, left, right, bounds)
        star = stars(len(ids), left[alive], right[alive])
        tied = np.flatnonzero(star != np.arange(len(ids)))
        return list(zip(ids[tied].tolist(), ids[star[tied]].tolist()))

    return compare_in_blocks(members, ["signature"], compare, "a long, b long")


def shared_counts(sets: list[np.ndarray], step: int = 2048, values: int = 1 << 20) -> np.ndarray:
    """How many values each two sorted sets share; about ``values`` of all are looked at together."""
    shared, parts = np.zeros((len(sets), len(sets))), -(-sum(map(len, sets)) // values)
    edges = [np.append(np.searchsorted(s, np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // max(parts, 1) - 1)), len(s)) for s in sets]
    for part in range(parts):
        some = [s[e[part] : e[part + 1]] for s, e in zip(sets, edges)]
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in some])
        _, column, count = np.unique(np.concatenate(some), return_inverse=True, return_counts=True)
        column, owner = (np.cumsum(count > 1) - 1)[column[count[column] > 1]], owner[count[column] > 1]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for lo in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            now = slice(*np.searchsorted(column, [lo, lo + step]))
            held = np.zeros((len(sets), step), np.float32)
            held[owner[now], column[now] - lo] = 1
            shared += held @ held.T
    return shared


def verified_links(members: DataFrame, threshold: float, n: int, tolerance: float) -> DataFrame:
    """Exact links among texts of a group: per block pair, ``a``, a text ``b`` it is tied to, and its number of ``links``.

    Pairs whose signatures make a link unlikely are dropped first, part by part; all others are counted exactly.
    """
    bounds = least_matches(threshold, tolerance)

    def compare(ids: np.ndarray, values: list, left: np.ndarray, right: np.ndarray) -> list:
        signed, texts = (v.combine_chunks() if isinstance(v, pa.ChunkedArray) else v for v in values)
        alive = likely_pairs(np.frombuffer(b"".join(signed.to_pylist()), np.uint16).reshape(len(ids), -1), left, right, bounds)
        if not len(alive):
            return []
        some, pair = np.unique(np.stack([left[alive], right[alive]]), return_inverse=True)
        (left, right), sets = pair.reshape(2, -1), []
        for row, stop, words in word_batches(texts.take(pa.array(some)), PLAIN, 2 << 20):
            owner, hashes = shingles(words, n)
            sets += [np.unique(part) for part in np.split(hashes, np.searchsorted(owner, np.arange(1, stop - row)))]
        size, shared = np.array([len(s) for s in sets]), shared_counts(sets)[left, right]
        linked = shared >= threshold * (size[left] + size[right] - shared) - 1e-9
        left, right = left[linked], right[linked]
        links, star = np.bincount(left, minlength=len(some)) + np.bincount(right, minlength=len(some)), stars(len(some), left, right)
        found = np.flatnonzero(links)
        return list(zip(ids[some[found]].tolist(), ids[some[star[found]]].tolist(), links[found].tolist()))

    return compare_in_blocks(members, ["signature", "text"], compare, "a long, b long, links long")


def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, n: int = 5, tolerance: float = 1e-9, block: int = 256, block_bytes: int = 8 << 20
) -> DataFrame:
    """The near-duplicate class of every distinct text.

    Texts are sets of runs of ``n`` lower-cased words.  Two different texts are linked if the Jaccard similarity
    of their sets is ``threshold`` or more, and a class is what links connect.  MinHash values are compared part by
    part, pairs that have become unlikely are dropped, and all others are verified exactly.  Copies count as
    one text, so a text with very many copies costs no more than any other.  Texts are compared in blocks of
    about ``block`` texts and ``block_bytes`` at most, so long texts need no more memory than short ones.

    Returns ``text_id`` (a 64-bit hash of the text), ``class_id`` (the smallest ``doc_id`` in the class, NULL if it has
    none), ``n_links`` (other texts linked to this one), ``n_copies`` (documents with this text), and for the document
    that stands for the class ``keep_id`` and ``keep_rows`` (how many rows repeat it).  Texts without words aren't listed.
    """
    small_batches(docs)

    @F.arrow_udf("binary")
    def sign(texts: pa.Array) -> pa.Array:
        return signatures(texts, n)

    doc_id = F.coalesce("doc_id", F.lit(NO_ID))
    rows = docs.select(doc_id.alias("doc"), F.xxhash64("text").alias("node"), F.octet_length("text").alias("bytes"), sign("text").alias("signature")).where("signature IS NOT NULL")
    texts = lineage_cut(
        rows.groupBy("node", "doc").agg(F.count("*").alias("rows"), F.first("signature").alias("signature"), F.first("bytes").alias("bytes"))
        .groupBy("node").agg(
            F.min(F.struct("doc", "rows")).alias("best"), F.sum("rows").alias("n_copies"), F.first("signature").alias("signature"),
            F.first("bytes").alias("bytes"),
        )
    )
    likely = connected_components(likely_links(texts.select("node", "signature"), threshold, tolerance))
    likely = likely.join(texts.select("node", "signature", "bytes", F.col("best.doc").alias("doc")), "node")
    blocks = F.ceil(F.greatest(F.count("*") / F.lit(block), F.sum("bytes") / F.lit(block_bytes))).cast("long")
    groups = likely.join(likely.groupBy("component").agg(blocks.alias("blocks")), "component")
    members = (
        docs.select(F.xxhash64("text").alias("node"), doc_id.alias("doc"), "text").join(groups, ["node", "doc"])
        .select(F.col("component").alias("grp"), "blocks", "node", "signature", "text")
    )
    links = lineage_cut(verified_links(members, threshold, n, tolerance))
    classes = connected_components(links).withColumnRenamed("component", "class")
    found = (
        texts.select("node", "best", "n_copies").join(classes, "node", "left")
        .join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links")), "node", "left")
        .withColumn("class", F.coalesce("class", "node"))
    )
    heads = found.groupBy("class").agg(F.min(F.struct("best", "node")).alias("head"))
    is_head = F.col("head.node") == F.col("node")
    known = lambda c: F.when(c != NO_ID, c)
    return found.join(heads, "class").select(
        F.col("node").alias("text_id"), known(F.col("head.best.doc")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies",
        F.when(is_head, F.col("best.doc")).alias("keep_id"), F.when(is_head, F.col("best.rows")).alias("keep_rows"),
    )


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with ``class_id``, ``n_links`` and ``n_copies``; a text without words is a class of its own."""
    classes = near_duplicate_classes(docs, **options).select(F.col("text_id").alias("__text"), "class_id", "n_links", "n_copies")
    own = docs.drop("class_id", "n_links", "n_copies").withColumn("__text", F.xxhash64("text"))
    joined = own.join(classes, "__text", "left").drop("__text")
    return joined.withColumns({
        "class_id": F.when(F.col("n_copies").isNull(), F.col("doc_id")).otherwise(F.col("class_id")),
        "n_links": F.coalesce("n_links", F.lit(0)), "n_copies": F.coalesce("n_copies", F.lit(1)),
    })


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each class, that with the smallest ``doc_id``; texts without words all stay."""
    classes = near_duplicate_classes(docs, **options).select(F.col("text_id").alias("__text"), "keep_id", "keep_rows", F.lit(True).alias("__known"))
    marked = docs.withColumn("__text", F.xxhash64("text")).join(classes, "__text", "left")
    chosen = F.col("keep_id") == F.coalesce("doc_id", F.lit(NO_ID))
    single = marked.where(F.col("__known").isNull() | (chosen & (F.col("keep_rows") == 1)))
    repeated = marked.where(chosen & (F.col("keep_rows") > 1)).dropDuplicates(["__text"])
    return single.select(*docs.columns).unionByName(repeated.select(*docs.columns))
