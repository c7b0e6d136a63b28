"""Compare a set of queries with all points, one shard of the points at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(batch: pa.RecordBatch, column: str = "embedding") -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def search_shards(points: DataFrame, queries: DataFrame, key: str, shards: int, build: Callable, search: Callable, schema: str) -> DataFrame:
    """Deal the points by a hash of ``key`` and send all queries to each shard.

    A task gets the points of a shard first and calls ``build(batches)`` once; ``search(built, batch)`` then answers
    the queries batch by batch.  So it holds one shard and no more than a batch of queries, and a lost task
    repeats only its own shards.
    """
    dealt = points.withColumns({"shard": F.pmod(F.xxhash64(key), F.lit(shards)).cast("int"), "asks": F.lit(0)})
    asked = queries.withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "asks": F.lit(1)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, built = None, [], None
        for batch in batches:
            keys = batch["shard"].to_numpy() * 2 + batch["asks"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(batch)]
            for lo, hi in zip(edges, edges[1:]):
                if lo == hi:
                    continue
                if keys[lo] // 2 != shard:
                    shard, parts, built = keys[lo] // 2, [], None
                if keys[lo] % 2 == 0:
                    parts.append(batch.slice(lo, hi - lo))
                elif parts or built is not None:
                    if built is None:
                        built, parts = build(parts), []
                    yield search(built, batch.slice(lo, hi - lo))

    both = dealt.unionByName(asked, allowMissingColumns=True)
    return both.repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInArrow(run, schema)
