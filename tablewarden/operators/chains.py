"""Chains of references followed to their ends by pointer doubling.

Each round lets every row jump as far again as it has come, so a chain of n references takes about log2(n) rounds
of one join and one grouped sum, where following it step by step takes n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.ordered import lineage_cut


def follow_chains(nodes: DataFrame) -> DataFrame:
    """Where the chain of each node ends, and what hangs below it.

    ``nodes`` has a unique ``id``, ``next`` (the id of another node, or NULL) and a number ``weight``.  The result
    keeps them and adds ``steps`` and ``last``, the length and last node of the chain, and ``total``, the weights of the
    node and of all whose chains pass it.  A chain that never ends leads into a circle: it has ``steps`` NULL, and
    ``last`` is some node of the circle; each node of a circle is the ``last`` of some chain.

    With decimal columns ``height`` and ``climb`` there is also ``peak``, the greatest height that arrives at the
    node: its own, or that of a node below with the climbs of all steps from there added.

    For the nodes of a circle ``total`` and ``peak`` have no meaning.  A node reached by very many others gets their sums,
    made before the shuffle, and is joined as one row.
    """
    moves, kept = F.col("next").isNotNull(), nodes.columns
    state = [
        F.col("next").alias("jump"), F.when(moves, 1).otherwise(0).cast("long").alias("steps"),
        F.coalesce("next", "id").alias("last"), F.col("weight").cast("long").alias("total"),
    ]
    ahead = [F.col(c).alias(f"{c}2") for c in ("jump", "steps", "last")]
    gains = [F.sum("total").alias("gain")]
    moved = [
        F.col("jump2").alias("jump"), (F.col("steps") + F.coalesce("steps2", F.lit(0))).alias("steps"),
        F.coalesce("last2", "last").alias("last"), (F.col("total") + F.coalesce("gain", F.lit(0))).alias("total"),
    ]
    if "height" in kept:
        wide = "decimal(38,2)"
        state += [F.col("height").cast(wide).alias("peak"), F.col("climb").cast(wide).alias("climbed")]
        ahead += [F.col("climbed").alias("climbed2")]
        gains += [F.max((F.col("peak") + F.col("climbed")).cast(wide)).alias("arriving")]
        moved += [F.greatest("peak", "arriving").alias("peak"), (F.col("climbed") + F.col("climbed2")).cast(wide).alias("climbed")]
    found = lineage_cut(nodes.select(*kept, *state))
    before = None
    while True:
        # Once neither the moving nodes nor their targets get fewer, only circles are left, and every jump ends in one.
        moving = found.agg(F.count("jump"), F.countDistinct("jump")).first()
        if moving[0] == 0 or moving == before:
            return found.withColumn("steps", F.when(F.col("jump").isNull(), F.col("steps"))).drop("jump", "climbed")
        before = moving
        targets = found.select(F.col("id").alias("jump"), *ahead)
        below = found.where("jump IS NOT NULL").groupBy(F.col("jump").alias("id")).agg(*gains)
        found = lineage_cut(found.join(targets, "jump", "left").join(below, "id", "left").select(*kept, *moved))


def name_circles(ring: DataFrame) -> DataFrame:
    """The smallest id of the circle that each node (``id``, ``next``) belongs to, as ``circle``; all nodes lie on circles."""
    found = lineage_cut(ring.select("id", F.col("next").alias("jump"), F.least("id", "next").alias("circle")))
    while True:
        ahead = found.select(F.col("id").alias("jump"), F.col("jump").alias("jump2"), F.col("circle").alias("circle2"))
        found = lineage_cut(found.join(ahead, "jump").select(
            "id", F.col("jump2").alias("jump"), F.least("circle", "circle2").alias("circle"), (F.col("circle2") < F.col("circle")).alias("changed")
        ))
        if found.where("changed").isEmpty():
            return found.select("id", "circle")
        found = found.drop("changed")
