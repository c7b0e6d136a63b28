"""Nearest neighbours by inner product, with a pruned search graph for each shard of the vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.shards import matrix, search_shards

FOUND = "query_id long, vec_id long, score double"


class SearchGraph:
    """A directed graph over distinct vectors in which greedy search finds near neighbours.

    Every vector gets one more component that makes all equally long.  The largest inner product is then
    the smallest distance.  Vectors enter in batches: a search from the centre proposes neighbours, and a
    proposal is dropped if a chosen neighbour is nearer to it, by the factor ``relax``, than the vector
    itself.  What stays points in different directions.  Links back are added and pruned alike.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 24, beam: int = 64, relax: float = 1.2, batch: int = 256, seed: int = 0) -> None:
        norms = (vectors.astype(np.float64) ** 2).sum(1)
        self.reach = float(norms.max())
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(self.reach - norms, 0))]).astype(np.float32)
        self.degree, self.relax = degree, relax
        count, rng = len(vectors), np.random.default_rng(seed)
        self.links = rng.integers(0, count, (count, degree), dtype=np.int32)
        self.links[self.links == np.arange(count)[:, None]] = -1
        centre = self.points.mean(0)
        self.start = int(((self.points - centre) ** 2).sum(1).argmin())
        order = rng.permutation(count)
        for lo in range(0, count, batch):
            nodes = order[lo : lo + batch]
            near, _ = self.search(self.points[nodes], beam)
            self.links[nodes] = self._prune(nodes, np.concatenate([near, self.links[nodes]], 1))
            self._link_back(nodes)

    def _distance(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distance from each point to each of its candidates; missing ones (-1) are infinitely far."""
        far = ((self.points[ids] - points[:, None]) ** 2).sum(2)
        far[ids < 0] = np.inf
        return far

    def _prune(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        near = np.sort(near, 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == nodes[:, None]] = -1
        far = self._distance(self.points[nodes], near)
        points = self.points[near]
        length = (points**2).sum(2)
        between = length[:, :, None] + length[:, None] - 2 * (points @ points.transpose(0, 2, 1))
        kept, rows, squared = np.full((len(nodes), self.degree), -1, np.int32), np.arange(len(nodes)), self.relax**2
        for k in range(self.degree):
            best = far.argmin(1)
            some = np.isfinite(far[rows, best])
            if not some.any():
                break
            kept[:, k] = np.where(some, near[rows, best], -1)
            far[squared * between[rows, best] <= far] = np.inf
            far[rows, best] = np.inf
        return kept

    def _link_back(self, nodes: np.ndarray) -> None:
        target, source = self.links[nodes].ravel(), np.repeat(nodes, self.degree)
        target, source = target[target >= 0], source[target >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        while len(target):  # each round adds up to ``degree`` links to a vector
            hubs, first, count = np.unique(target, return_index=True, return_counts=True)
            nth = np.arange(len(target)) - np.repeat(first, count)
            now = nth < self.degree
            new = np.full((len(hubs), self.degree), -1, np.int32)
            new[np.repeat(np.arange(len(hubs)), count)[now], nth[now]] = source[now]
            for lo in range(0, len(hubs), 512):
                some = hubs[lo : lo + 512]
                self.links[some] = self._prune(some, np.concatenate([self.links[some], new[lo : lo + 512]], 1))
            target, source = target[~now], source[~now]

    def search(self, points: np.ndarray, beam: int, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each point, nearest first, and their distances.

        Each step follows the links of the ``width`` nearest vectors that weren't followed yet, until the
        beam holds none.
        """
        count, rows = len(points), np.arange(len(points))[:, None]
        seen = np.zeros((count, len(self.points) + 1), bool)  # the last column is for -1
        seen[:, [self.start, -1]] = True
        ids = np.full((count, beam), -1, np.int32)
        ids[:, 0] = self.start
        far = self._distance(points, ids)
        done = ids < 0
        while not done.all():
            turn = np.argsort(np.where(done, np.inf, far), 1)[:, :width]
            follow = np.where(done[rows, turn], -1, ids[rows, turn])
            done[rows, turn] = True
            new = np.where(follow[:, :, None] >= 0, self.links[follow], -1).reshape(count, -1)
            new.sort(1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            ids, far = np.concatenate([ids, new], 1), np.concatenate([far, self._distance(points, new)], 1)
            done = np.concatenate([done, new < 0], 1)
            best = np.argsort(far, 1, kind="stable")[:, :beam]
            ids, far, done = ids[rows, best], far[rows, best], done[rows, best]
        return ids, far

    def query(self, vectors: np.ndarray, beam: int) -> np.ndarray:
        """The vectors with the largest inner products found; -1 where there are fewer than ``beam``."""
        return self.search(np.column_stack([vectors, np.zeros(len(vectors))]).astype(np.float32), beam)[0]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The vectors (``vec_id``, ``embedding`` as doubles) that can be compared, one for each id.

    Left out are rows without id, vectors that are NULL, zero, or hold NULL or non-finite components, and
    those whose length isn't the most common one.  Of different vectors with one id the smallest in list order stays.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.col("embedding").cast("array<double>")
    good = (
        vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select("vec_id", vector.alias("embedding"))
        .where(~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))
    )
    usual = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("embedding") == (usual["size"] if usual else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 6400, least_shards: int = 8, beam: int = 96) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, its own id left out.

    ``queries`` are rows of ``vectors``.  Equal vectors are one node, with its ``k + 1`` smallest ids; as ties
    go to the smaller id, no other can be among the nearest.  Nodes are dealt by hash to shards of about
    ``shard_rows``, at every table size: with random directions, the hardest case, a beam of 96 misses one true
    neighbour in thirty in a shard of 6,400 and one in seven in 25,000.  A task builds the graph of a shard and
    sends all queries through it.  Scores are inner products of the original vectors in double precision.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    good = usable_vectors(vectors)
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (
        good.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1)
        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    )
    shards = max(least_shards, -(-good.count() // shard_rows))
    asked = usable_vectors(queries).select(F.array("vec_id").alias("ids"), "embedding")

    def build(parts: list[pa.RecordBatch]) -> tuple[SearchGraph, np.ndarray, list]:
        points = np.concatenate([matrix(p) for p in parts])
        return SearchGraph(points), points, [ids for p in parts for ids in p["ids"].to_pylist()]

    def search(built: tuple, batch: pa.RecordBatch) -> pa.RecordBatch:
        (graph, points, ids), out, asked = built, [], matrix(batch)
        for lo in range(0, len(batch), 256):
            some = asked[lo : lo + 256]
            for query, vector, near in zip(batch["ids"][lo : lo + 256].to_pylist(), some, graph.query(some, beam)):
                near = near[near >= 0]
                scores = (points[near] * vector).sum(1)
                found = sorted((-s, i) for s, n in zip(scores.tolist(), near) for i in ids[n] if i != query[0])[:k]
                out += [(query[0], i, -s) for s, i in found]
        columns = zip(*out) if out else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = search_shards(nodes, asked, "embedding", shards, build, search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
