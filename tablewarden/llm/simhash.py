"""Near-duplicate texts by SimHash: 64-bit fingerprints, compared exactly tile by tile."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablewarden.llm.batches import small_batches
from tablewarden.llm.components import connected_components
from tablewarden.llm.near_duplicates import stars
from tablewarden.operators.ordered import lineage_cut

SPACE = re.compile(rb"[\x20\x09-\x0D]")
SEED, PARTS, PART_BITS = 42, 4, 16


def word_blocks(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, about ``size`` bytes of it at a time."""
    at = 0
    while at < len(text):
        gap = SPACE.search(text, at + size)
        end = gap.start() if gap else len(text)
        yield text[at:end].split()
        at = end


def fingerprint(text: bytes, n: int = 3) -> int:
    """Bit by bit, what over half of the hashes of all runs of ``n`` lower-cased words have set.

    Runs that repeat count each time.  A text of fewer words is one run; one without words gives 0.
    """
    count, ones, rest = 0, np.zeros(64, np.int64), []

    def add(words: list[bytes], n: int) -> None:
        nonlocal count, ones
        joined, ends = b" ".join(words), [0, *accumulate(len(w) + 1 for w in words)]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(ends, ends[n:])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        count += len(hashes)

    for words in word_blocks(text.lower()):
        words = rest + words
        if len(words) >= n:
            add(words, n)
        rest = words[max(0, len(words) - n + 1) :]
    if not count and rest:
        add(rest, len(rest))
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


@F.arrow_udf(LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    prints = [fingerprint(t) for t in texts.fill_null("").cast(pa.binary()).to_pylist()]
    return pa.array(np.array(prints, np.uint64).view(np.int64))


def close_links(own: np.ndarray, other: np.ndarray, radius: int, step: int = 256) -> np.ndarray:
    """Links that connect all fingerprints of two tiles that differ in at most ``radius`` bits.

    A fingerprint is tied to one of those it can reach, so there are fewer links than fingerprints, however many
    pairs are close.
    """
    both, links = np.concatenate([own, other]), []
    for lo in range(0, len(own), step):
        left, right = np.nonzero(np.bitwise_count((own[lo : lo + step, None] ^ other).view(np.uint64)) <= radius)
        if len(left):
            tied = stars(len(both), left + lo, right + len(own))
            some = np.flatnonzero(tied != np.arange(len(both)))
            links.append(np.stack([both[some], both[tied[some]]], 1))
    links = np.concatenate(links) if links else np.zeros((0, 2), np.int64)
    return links[links[:, 0] != links[:, 1]]


def linked_fingerprints(prints: DataFrame, radius: int = 2, tile: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other.

    Fingerprints with equal numbers of set bits in each of four parts share tiles of about ``tile`` values.  One changed
    bit changes one of these counts by one, so pairs of tiles whose counts differ by more than the radius in
    total hold no link and are skipped.  All others meet: the lower tile of a pair travels to the higher one.
    """
    parts = [F.bit_count(F.shiftrightunsigned("fingerprint", PART_BITS * i).bitwiseAND(F.lit((1 << PART_BITS) - 1))) for i in range(PARTS)]
    base = 2 * PART_BITS  # counts and their sums with a step stay apart
    group = sum((p + radius) * base**i for i, p in enumerate(parts)).cast("long")
    grouped = prints.withColumn("grp", group)
    sizes = grouped.groupBy("grp").agg(F.ceil(F.count("*") / F.lit(tile)).cast("long").alias("tiles"))  # at most 17^4 rows
    tiles = (
        grouped.join(sizes, "grp").withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
        .groupBy("grp", "tile").agg(F.collect_list("fingerprint").alias("prints"))
    )
    steps = [s for s in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, s)) <= radius]
    moves = sorted({sum(x * base**i for i, x in enumerate(s)) for s in steps})
    visits = (
        tiles.withColumn("move", F.explode(F.array(*[F.lit(m).cast("long") for m in moves if m >= 0])))
        .withColumn("to", F.col("grp") + F.col("move")).join(sizes.select(F.col("grp").alias("to"), "tiles"), "to")
        .withColumn("to_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .where("move > 0 OR to_tile >= tile")
        .select("to", "to_tile", (F.col("move") + F.abs(F.col("to_tile") - F.col("tile")) * F.when(F.col("move") == 0, 1).otherwise(0)).alias("away"), "prints")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.int64)
        for batch in batches:
            found, offsets, values = [], batch["prints"].offsets.to_numpy(), batch["prints"].values.to_numpy()
            for away, lo, hi in zip(batch["away"].to_pylist(), offsets, offsets[1:]):
                if away == 0:  # the tile itself comes before its visitors
                    own = values[lo:hi].copy()
                found.append(close_links(own, values[lo:hi], radius))
            found = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return visits.repartition("to", "to_tile").sortWithinPartitions("to", "to_tile", "away").mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, radius: int = 2) -> DataFrame:
    """The ``fingerprint`` of every text and the smallest ``doc_id`` that links lead to (``component_id``).

    Texts whose fingerprints differ in at most ``radius`` bits are linked.  Every row of ``docs`` gives one row with
    ``doc_id``, ``fingerprint`` (a signed 64-bit number) and ``component_id``, whatever its other columns; repeated
    rows stay.  A NULL text counts as one without words, whose fingerprint is 0.  Rows without ``doc_id`` take
    part but name no component, which is NULL if all its rows lack one.
    """
    small_batches(docs)
    rows = lineage_cut(docs.select("doc_id", fingerprints("text").alias("fingerprint")))
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = lineage_cut(linked_fingerprints(prints.select("fingerprint"), radius))
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = lineage_cut(prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(named.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
