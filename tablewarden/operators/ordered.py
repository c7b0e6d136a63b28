"""Operators for calls whose outcome depends on the calls before them.

Three exact strategies, cheapest first:

* **Windows** when the state is a running aggregate (a running maximum that restarts after a NULL,
  for instance).  Pure JVM, spill-capable.
* ``fold_by_key``: a sequential fold per key.  Rows are hash-partitioned on the key, sorted by key and
  order inside each partition, and streamed through a small Python step function with Arrow batches.
  Only one key's state is held at a time, never its rows, so a hot key costs time, not memory.
* ``converge``: a fixed-point iteration for rules that couple keys (a call moves rows from one group
  to another).  Each round recomputes every verdict from the previous round's verdicts with ordinary
  joins and windows.  A fixed point always equals the sequential result: at the first call where the
  two differed, the round would have recomputed the sequential verdict from an identical prefix.
  For the same reason every round extends the agreed prefix, so the loop always ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Step = Callable[[dict, dict], Any]


def column_values(column: pa.Array) -> list:
    """The column's plain Python values, as ``to_pylist`` gives them, but converted all at once where Arrow can."""
    kind = column.type
    if column.null_count == len(column):
        return [None] * len(column)
    if pa.types.is_string(kind) or pa.types.is_boolean(kind) or pa.types.is_integer(kind) and not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(kind):
        values = column.fill_null(0).to_numpy().tolist()
        return [v if known else None for v, known in zip(values, column.is_valid().to_numpy(zero_copy_only=False).tolist())]
    return column.to_pylist()


def batch_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    names = batch.schema.names
    return (dict(zip(names, values)) for values in zip(*map(column_values, batch.columns)))


def batch_of(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch, built column by column: several times faster than ``from_pylist``."""
    return pa.RecordBatch.from_arrays([pa.array([r.get(f.name) for r in rows], f.type) for f in schema], schema=schema)


def fold_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    step: Step,
    schema: StructType,
    finish: Callable[[dict, tuple], Any] | None = None,
) -> DataFrame:
    """Run ``step(state, row)`` over the rows of each key in ``order``; collect what it returns.

    ``state`` is a fresh ``dict`` for every key.  ``step`` returns ``None``, one output row (a dict
    with the fields of ``schema``) or a list of them; ``finish(state, key)``, when given, runs after
    the last row of each key and may return rows the same way.  Rows arrive as plain Python values
    (``int``, ``Decimal``, ``str``, ``None``), so 64-bit ids and decimals stay exact.
    """
    key, order = list(key), list(order)
    arrow_schema = to_arrow_schema(schema)

    def emit(out: list[dict], res: Any) -> None:
        if res is None:
            return
        if isinstance(res, list):
            out.extend(res)
        else:
            out.append(res)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fresh = object()
        current: object = fresh
        state: dict = {}
        for batch in batches:
            out: list[dict] = []
            for row in batch_rows(batch):
                k = tuple(row[c] for c in key)
                if k != current:
                    if finish is not None and current is not fresh:
                        emit(out, finish(state, current))
                    current, state = k, {}
                emit(out, step(state, row))
            if out:
                yield batch_of(out, arrow_schema)
        if finish is not None and current is not fresh:
            out = []
            emit(out, finish(state, current))
            if out:
                yield batch_of(out, arrow_schema)

    # Over a union of joins on the same key Spark would leave out a shuffle on the key itself, and adaptive execution may
    # merge the partitions of each join differently, which splits keys.  A shuffle on the key's hash always stays.
    ordered = df.repartition(F.xxhash64(*key)).sortWithinPartitions(*key, *order)
    return ordered.mapInArrow(run, schema)


def lineage_cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder and continue from the stored copy.

    Reliable checkpoints live on shared storage and survive the loss of an executor (unlike local
    ones), and they keep the plans of an iterative job from growing round after round.  An eager
    checkpoint computes the plan once, so no cached copy is kept beside it.
    """
    from tablewarden.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def converge(
    initial: DataFrame,
    round_fn: Callable[[DataFrame], DataFrame],
    key: str = "seq",
    flag: str = "accepted",
) -> DataFrame:
    """Iterate ``round_fn`` from ``initial`` until the ``flag`` of every ``key`` stops changing.

    ``round_fn`` maps a DataFrame of ``(key, flag)`` guesses to the recomputed guesses (one row per key,
    and it may carry more columns).  Each round is checkpointed, and the change count is the only
    value brought back to the driver.
    """
    guess = lineage_cut(initial)
    while True:
        nxt = lineage_cut(round_fn(guess.select(key, flag)))
        changed = (
            nxt.select(key, F.col(flag).alias("__new"))
            .join(guess.select(key, F.col(flag).alias("__old")), key)
            .where(~F.col("__new").eqNullSafe(F.col("__old")))
            .limit(1)
            .count()
        )
        guess = nxt
        if changed == 0:
            return guess


def contiguous_rank(df: DataFrame, order: Sequence[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number the rows ``0, 1, 2, …`` in ``order`` without gathering them into one partition.

    Rows are range-partitioned on ``order`` and the partition ids are materialised; each partition's
    row count (one number per partition) gives its offset, and a row's rank is its partition's offset
    plus its position inside the partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = lineage_cut(df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id()))
    counts = sorted((r["__pid"], r["count"]) for r in staged.groupBy("__pid").count().collect())
    offsets, total = [], 0
    for pid, count in counts:
        offsets.append((pid, total))
        total += count
    if not offsets:
        return staged.drop("__pid").withColumn(name, F.lit(None).cast("long"))
    offset_df = spark.createDataFrame(offsets, "__pid int, __offset long")
    w = Window.partitionBy("__pid").orderBy(*order)
    return (
        staged.join(F.broadcast(offset_df), "__pid")
        .withColumn(name, F.col("__offset") + F.row_number().over(w) - 1)
        .drop("__pid", "__offset")
    )
