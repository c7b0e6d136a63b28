"""Mix sources to target weights by words, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """How many words each source gives to the mix.

    ``sizes`` holds one row per source (``source``, ``source_size``).  Sources take ``weights`` in turn, by
    code point and NULL last, and divide ``share`` times all words.  No source gives more than ``most``
    times its size: what is left over goes to the others by weight.  That settles where every source
    gives either its limit or ``level * weight``, so sources are sorted by limit per weight and the
    level follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("ratio", "source")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everywhere) * F.lit(float(share)))
    )
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = ranked.withColumn("level", level)
    settled = F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(everywhere)
    return levelled.withColumn(
        "target", F.when(F.col("level") < F.col("ratio"), settled * F.col("weight")).otherwise(F.col("limit"))
    ).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Every document with the words and copies that the mix takes of it.

    Each document gets a hash-random key.  Within its source, documents stand in key order, and the mix
    takes them until the source's target is reached, starting over with another epoch where the target
    exceeds the source.  The order is cut into key ranges: totals per range give each range's offset, so
    a source of any size is sorted and summed by many tasks.  The ranges follow the number of shuffle
    partitions; the result doesn't depend on them.

    Adds ``size``, ``source_size``, ``target``, ``taken`` (words, cut exactly at the target) and ``copies``
    (whole documents: the one that the cut falls into counts if at least half of it lies before the cut).
    NULL text has size 0, NULL is a source of its own, repeated rows are separate documents, and other
    columns pass through.  The same rows and seed give the same mix.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << 63) - 1))
    keyed = docs.withColumns({
        "__source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "__size": word_count(F.col("text")), "__key": key,
    }).withColumn("__range", F.shiftright(F.shiftright("__key", 32) * F.lit(ranges), 31).cast("int"))

    totals = keyed.groupBy("__source", "__range").agg(F.sum("__size").alias("range_size"))
    sizes = totals.groupBy("__source").agg(F.sum("range_size").alias("source_size"))
    name = F.when(F.col("__source") != "", F.substring("__source", 2, 1 << 30))
    targets = source_targets(sizes.select(name.alias("source"), "source_size"), weights, share, most)
    earlier = Window.partitionBy("__source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__source", "__range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("__offset")).join(
        targets.select(
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("__source"),
            F.col("source_size").alias("__source_size"), F.col("target").alias("__target"),
        ), "__source",
    )

    inside = Window.partitionBy("__source", "__range").orderBy("__key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size, total, budget = F.col("__size"), F.col("__source_size"), F.round("__target").cast("long")
    epochs = F.when(total > 0, F.floor(budget / total)).otherwise(F.lit(0)).cast("long")
    left = budget - epochs * total - F.col("__before")
    return (
        keyed.join(offsets, ["__source", "__range"])
        .withColumn("__before", F.col("__offset") + F.sum("__size").over(inside) - size)
        .select(
            *[F.col(f"`{c}`") for c in docs.columns if c not in ADDED],
            size.alias("size"), total.alias("source_size"), F.col("__target").alias("target"),
            (epochs * size + F.greatest(F.lit(0), F.least(left, size))).alias("taken"),
            (epochs + ((left > 0) & (2 * left >= size)).cast("long")).alias("copies"),
        )
    )


#: Columns that ``mix_sources`` adds; a column of the input with such a name is replaced.
ADDED = ("size", "source_size", "target", "taken", "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it, with the other columns of ``docs``."""
    mixed = mix_sources(docs, **options).where("copies > 0")
    repeated = mixed.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ADDED])
