"""Hard negatives: for each anchor vector and its nearest vectors of the same label, near ones of other labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.shards import matrix, search_shards

SEGMENTS = (1, 4, 16)


class Summaries:
    """Vectors with the means and deviations of their segments, for ever more segments.

    The inner product of two vectors lies between the sums over segments of ``size * (mean * mean - dev * dev)``
    and ``size * (mean * mean + dev * dev)``.  The means and deviations are kept times the root of the size.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors, width = vectors, vectors.shape[1]
        self.largest = int(np.abs(vectors).max(initial=0))
        self.levels = []
        for count in SEGMENTS:
            if count < width:
                edges = np.linspace(0, width, count + 1).astype(int)
                size = np.diff(edges)
                mean = np.add.reduceat(vectors, edges[:-1], 1) / size
                dev = np.sqrt(np.maximum(np.add.reduceat(vectors.astype(float) ** 2, edges[:-1], 1) / size - mean**2, 0))
                self.levels.append((mean * np.sqrt(size), dev * np.sqrt(size)))

    def part(self, lo: int, hi: int) -> Summaries:
        some = object.__new__(Summaries)
        some.vectors, some.largest = self.vectors[lo:hi], self.largest
        some.levels = [(m[lo:hi], d[lo:hi]) for m, d in self.levels]
        return some


def products(left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products of some pairs of rows of two matrices; all are computed if few are left out."""
    if 32 * len(rows) > len(left) * len(right):
        return (left @ right.T)[rows, columns]
    return np.einsum("ij,ij->i", left[rows], right[columns])


def exact_scores(left: Summaries, right: Summaries, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Integer inner products; doubles, which multiply faster, are exact where all sums stay below 2^53."""
    kind = float if left.largest * right.largest * left.vectors.shape[1] < 1 << 53 else np.int64
    return products(left.vectors.astype(kind), right.vectors.astype(kind), rows, columns).astype(np.int64)


def refined(left: Summaries, right: Summaries, rows: np.ndarray, columns: np.ndarray, least, most=None) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose score can reach ``least`` and stay within ``most``, by the bounds of more and more segments.

    ``least`` is a number for each row of ``left``, or how many best pairs of each row are wanted: then a pair goes
    if that many others of its row have lower bounds above its upper bound.
    """
    for (mean, dev), (mean2, dev2) in zip(left.levels, right.levels):
        middle, width = products(mean, mean2, rows, columns), products(dev, dev2, rows, columns)
        slack = 1e-6 * (1 + np.abs(middle) + width)
        low, high = middle - width - slack, middle + width + slack
        if isinstance(least, int):
            order = np.lexsort((-low, rows))
            edges = np.searchsorted(rows[order], np.arange(len(left.vectors) + 1))
            nth = np.minimum(edges[:-1] + least, edges[1:]) - 1
            floor = np.where(edges[1:] - edges[:-1] >= least, np.append(low[order], 0)[nth], -np.inf)
            keep = high >= floor[rows]
        else:
            keep = (high >= least[rows]) & (low <= most[rows])
        rows, columns = rows[keep], columns[keep]
    return rows, columns


def first_of_each(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The positions of the ``count`` largest scores of each row, ties by smaller id, in this order."""
    order = np.lexsort((ids, -scores, rows))
    first = np.searchsorted(rows[order], rows[order])
    return order[np.arange(len(order)) - first < count]


def comparable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` (as longs) of the vectors that take part, one for each id."""
    good = (
        vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0")
        .select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<long>").alias("embedding"))
        .where(~F.exists("embedding", lambda x: x.isNull()))
    )
    usual = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    best = F.min(F.struct("label", "embedding")).alias("v")
    return good.where(F.size("embedding") == (usual["size"] if usual else 0)).groupBy("vec_id").agg(best).select("vec_id", "v.label", "v.embedding")


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    shard_rows: int = 50_000, least_shards: int = 8, step: int = 32,
) -> DataFrame:
    """Triples of an anchor, a positive and a hard negative.

    ``vectors`` have ``vec_id``, ``label`` and ``embedding``, a list of integers; ``anchors`` are some of their rows.  A score is an
    inner product; a hundred times it must fit 64 bits.  The positives of an anchor are the ``positives`` other vectors of its
    label with the highest scores.  Its negatives for a positive are the ``negatives`` highest-scoring vectors of other
    labels whose score is ``least`` to ``most`` percent of the positive's.  Ties go to the smaller id.

    All anchors visit all shards of the vectors, first for positives, then for negatives.  Pairs are ruled out by
    the means and deviations of a few segments, then of more, and only what is left is scored exactly.

    Rows with a NULL id or label, an empty or NULL vector or one with NULL components take no part, nor those whose
    length isn't the most common one.  Of several rows with one id the smallest (label, vector) counts.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    points = comparable(vectors)
    asked = comparable(anchors)
    shards = max(least_shards, -(-points.count() // shard_rows))

    def build(parts: list[pa.RecordBatch]) -> tuple:
        column = lambda name: np.concatenate([p[name].to_numpy() for p in parts])
        return Summaries(np.concatenate([matrix(p) for p in parts])), column("vec_id"), column("label")

    def near(built: tuple, batch: pa.RecordBatch) -> pa.RecordBatch:
        """The best vectors of the anchor's label in a shard."""
        (points, ids, labels), out = built, []
        queries, own, label = Summaries(matrix(batch)), batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        for lo in range(0, len(batch), step):
            some = slice(lo, lo + step)
            rows, columns = np.nonzero((label[some, None] == labels) & (own[some, None] != ids))
            part = queries.part(lo, lo + step)
            rows, columns = refined(part, points, rows, columns, positives)
            scores = exact_scores(part, points, rows, columns)
            best = first_of_each(rows, scores, ids[columns], positives)
            out.append((own[some][rows[best]], ids[columns[best]], scores[best]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], ["anchor_id", "vec_id", "score"])

    def far(built: tuple, batch: pa.RecordBatch) -> pa.RecordBatch:
        """The best vectors of other labels for each positive of an anchor in a shard."""
        (points, ids, labels), out = built, [np.zeros((0, 5), np.int64)]
        queries, own, label = Summaries(matrix(batch)), batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        found = [np.array([(p["vec_id"], p["score"]) for p in row]) for row in batch["near"].to_pylist()]
        low, high = np.array([(p[:, 1].min() * (least / 100), p[:, 1].max() * (most / 100)) for p in found]).T
        for lo in range(0, len(batch), step):
            some = slice(lo, lo + step)
            rows, columns = np.nonzero((label[some, None] != labels) & (own[some, None] != ids))
            part = queries.part(lo, lo + step)
            rows, columns = refined(part, points, rows, columns, low[some], high[some])
            scores = exact_scores(part, points, rows, columns)
            order = np.lexsort((ids[columns], -scores, rows))
            edges = np.searchsorted(rows[order], np.arange(step + 1))
            for anchor, pairs, start, end in zip(own[some], found[some], edges, edges[1:]):
                mine = order[start:end]
                score = scores[mine]
                for positive, bound in pairs.tolist():
                    fits = mine[(least * bound <= 100 * score) & (100 * score <= most * bound)][:negatives]
                    out.append(np.stack([np.full(len(fits), anchor), np.full(len(fits), positive), ids[columns[fits]], np.full(len(fits), bound), scores[fits]], 1))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out).T], ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    def best(rows: DataFrame, keys: list[str], score: str, vec_id: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    close = best(search_shards(points, asked, "vec_id", shards, build, near, "anchor_id long, vec_id long, score long"), ["anchor_id"], "score", "vec_id", positives)
    pairs = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("near"))
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = search_shards(points, asked.join(pairs, "vec_id"), "vec_id", shards, build, far, schema)
    chosen = best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return chosen.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
