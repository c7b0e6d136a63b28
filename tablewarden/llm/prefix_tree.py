"""The prefix tree of conversations, built by halving depths.

A conversation is a path of turns from the root.  Its depths are cut in half, the prefixes above the cut get
names, and the upper tree and the trees that hang below each named prefix are cut again, all at once, until every
piece is one turn high.  Totals then climb back: piece by piece, what hangs below a cut is added to the nodes above.
So the number of rounds follows the logarithm of the longest conversation, and no task needs to hold a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.ordered import contiguous_rank, lineage_cut

NODE = ["depth", "path"]


def digest(*parts: Column) -> Column:
    """The first 128 bits of SHA-256."""
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def placed_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per turn (``conv_id``, ``at`` from 0, its ``name`` and ``size``), and one without name at each end."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = digest(F.octet_length(role).cast("string").cast("binary"), F.lit(b":"), role.cast("binary"), text.cast("binary"))
    named = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", name.alias("name"), F.char_length(text).cast("long").alias("size"))
    ranked = contiguous_rank(named, ["conv_id", "turn", "name"])
    spans = lineage_cut(ranked.groupBy("conv_id").agg(F.min("rank").alias("first"), F.count("*").alias("at")))
    ends = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(spans, "conv_id", "left")
    return lineage_cut(
        ranked.join(spans, "conv_id").select("conv_id", (F.col("rank") - F.col("first")).alias("at"), "name", "size")
        .unionByName(ends.select("conv_id", F.coalesce("at", F.lit(0)).alias("at")), allowMissingColumns=True)
    )


def named_paths(turns: DataFrame, levels: int) -> DataFrame:
    """``turns`` with the name of the path before each of them."""
    blocks = turns.select("conv_id", F.col("at").alias("block"), "name")
    halves = []
    for _ in range(levels):  # names of ever longer blocks of turns
        left, odd = F.col("block") % 2 == 0, F.bool_or(F.col("block") % 2 == 1).alias("cut")
        pair = blocks.groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(
            F.max(F.when(left, F.col("name"))).alias("upper"), F.max(F.when(~left, F.col("name"))).alias("lower"), odd
        )
        halves.append(lineage_cut(pair))
        blocks = halves[-1].select("conv_id", "block", digest("upper", F.coalesce("lower", F.lit(b""))).alias("name"))
    paths = turns.select("conv_id").distinct().select("conv_id", F.lit(0).cast("long").alias("block"), F.lit(b"").alias("path"))
    for pair in reversed(halves):  # the lower half of a cut piece hangs below its upper half
        below = F.struct((2 * F.col("block") + 1).alias("block"), digest("path", "upper").alias("path"))
        both = F.array(F.struct((2 * F.col("block")).alias("block"), "path"), F.when(F.col("cut"), below))
        paths = paths.join(pair, ["conv_id", "block"]).select("conv_id", F.inline(F.filter(both, lambda x: x.isNotNull())))
    return turns.join(paths.withColumnRenamed("block", "at"), ["conv_id", "at"]).withColumnRenamed("at", "depth")


def grafted_totals(nodes: DataFrame, paths: DataFrame, levels: int, totals: list[str]) -> DataFrame:
    """The sums of ``totals`` over each node's subtree.

    After the round for pieces of a height, a node has the sum over its subtree inside its piece.  For the next
    height, the trees just below a cut add their sums to all nodes above them in the piece.
    """
    sums = nodes.select("conv_id", *NODE, *totals)
    for half in (1 << level for level in range(levels)):
        below = sums.where(F.col("depth") % (2 * half) == half)
        above = F.explode(F.sequence(F.col("depth") - half, F.col("depth") - 1))
        grafts = below.select("conv_id", above.alias("depth"), *totals).join(paths.select("conv_id", *NODE), ["conv_id", "depth"])
        both = sums.unionByName(grafts.drop("conv_id"), allowMissingColumns=True)
        sums = lineage_cut(both.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in totals]))
    return sums.select(*NODE, *totals)


def joined_digests(rows: DataFrame, key: list[str], value: str) -> DataFrame:
    """The SHA-256 of each key's values, ascending and comma-joined, as ``digest``.

    Sorted ranges of values are first joined to texts by many tasks, so a key with very many values gives its last
    task only a few long texts, and these are hashed one after another.
    """
    names = [*key, "first", "text"]
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    keys = ", ".join(f"{c} {types[c]}" for c in key)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in (*key, value)]
            runs = [(k, [r[-1] for r in rows]) for k, rows in groupby(zip(*columns), lambda r: r[:-1])]
            out = [(*k, values[0], ",".join(map(str, values))) for k, values in runs]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [*[batch.schema.field(c).type for c in (*key, value)], pa.string()])], names)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            out = []
            for *k, text in zip(*(batch[c].to_pylist() for c in (*key, "text"))):
                if k == now:
                    state.update(b"," + text.encode())
                else:
                    if state:
                        out.append((*now, state.hexdigest()))
                    now, state = k, hashlib.sha256(text.encode())
            if out:
                yield as_batch(out, batch)
            last = batch
        if state:
            yield as_batch([(*now, state.hexdigest())], last)

    def as_batch(out: list, like: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [*[like.schema.field(c).type for c in key], pa.string()])], [*key, "digest"])

    texts = rows.repartitionByRange(*key, value).sortWithinPartitions(*key, value).mapInArrow(join, f"{keys}, first {types[value]}, text string")
    return texts.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(hashed, f"{keys}, digest string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root, which has none.

    ``turns`` have ``conv_id``, ``turn``, ``role`` and ``text``.  Conversations follow ``turn``, NULL first, equal ones in any fixed
    order; a NULL role or text is empty, and rows without ``conv_id`` are left out.  ``conversations`` may add ids of
    conversations without turns.  Without any conversation there is no root either.  Members of a node are the
    conversations that begin with its turns.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (that of the parent), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens`` (code points that storing
    each node's last turn once saves in its subtree) and ``ends_sha256`` (a hash of the members that end here).
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    rows = placed_turns(turns, turns.select("conv_id").union(conversations.select("conv_id")) if conversations else turns)
    levels = int(rows.agg(F.max("at")).first()[0] or 0).bit_length()
    paths = lineage_cut(named_paths(rows, levels))
    nodes = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    before = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("path").alias("parent"), "size")
    nodes = nodes.join(before, ["conv_id", "depth"], "left")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("path")).agg(F.count("*").alias("n_children"))
    nodes = lineage_cut(
        nodes.join(children, NODE, "left").withColumns({
            "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.col("n_children").isNull().cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.coalesce("size", F.lit(0)),
        })
    )
    sums = grafted_totals(nodes, paths, levels, ["n_leaves", "saved_tokens"])
    ends = joined_digests(paths.where("name IS NULL").select(*NODE, "conv_id"), NODE, "conv_id")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("n_leaves", "saved_tokens").join(sums, NODE).join(ends, NODE, "left").join(parents, ["depth", "parent"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
