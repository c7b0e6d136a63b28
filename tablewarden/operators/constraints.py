"""Constraints re-aimed as validation jobs: each returns the rows that break a rule.

The same functions serve a whole table (an audit) and a change batch (a guard), because both are
just DataFrames.  Every check is a filter, an aggregate or a semi/anti join, so it runs where the
data is and never needs the whole table in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablewarden.functions.columns import fails


def null_key_part(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def check_primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose key has a NULL part or is held by another row too (every copy is returned).

    The repeated keys are found with an aggregate, then the rows are picked out with a semi join that
    keeps only repeated keys in memory: rows are neither sorted nor gathered by key.
    """
    cols = list(cols)
    complete = df.where(~null_key_part(cols))
    counts = complete.select(*cols).repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    repeated = counts.where(F.col("__n") > 1).drop("__n").hint("shuffle_hash")
    return df.where(null_key_part(cols)).unionByName(complete.join(repeated, cols, "left_semi").select(*df.columns))


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent_col`` value.

    Each task keeps its share of the parent keys in memory; child rows pass by unsorted.
    """
    keys = parent.select(F.col(parent_col).alias("__pk")).where(F.col("__pk").isNotNull()).hint("shuffle_hash")
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__pk"), "left_anti")


def check_delete_restrict(targets: DataFrame, target_col: str, children: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """For each target row and child reference ``(fk_name, child, child_col)``: how many child rows still point at it.

    Returns ``targets`` columns plus ``fk_name`` and ``n_children`` for every pair with at least one child.
    Child rows are counted per value first, so the join is one row per referenced value.
    """
    out = None
    for fk_name, child, child_col in children:
        counts = (
            child.where(F.col(child_col).isNotNull())
            .groupBy(F.col(child_col).alias("__ref"))
            .agg(F.count(F.lit(1)).alias("n_children"))
        )
        hits = targets.join(counts, F.col(target_col) == F.col("__ref")).drop("__ref")
        hits = hits.withColumn("fk_name", F.lit(fk_name))
        out = hits if out is None else out.unionByName(hits)
    return out


def check_predicate(df: DataFrame, cond: Column) -> DataFrame:
    """Rows for which the check ``cond`` is false; NULL passes, as in a SQL CHECK constraint."""
    return df.where(fails(~cond))


def too_large(col: Column, digits: int) -> Column:
    """True when a non-NULL number has more than ``digits`` digits before the decimal point."""
    return fails(F.abs(col.cast("decimal(38,2)")) >= F.lit(10**digits).cast("decimal(38,0)"))


def check_precision(df: DataFrame, col: str, digits: int) -> DataFrame:
    """Rows whose ``col`` has more than ``digits`` integer digits (a value too large for its column)."""
    return df.where(too_large(F.col(col), digits))


def fits_decimal(col: Column, precision: int, scale: int) -> Column:
    """True when the value survives a cast to ``DECIMAL(precision, scale)`` (NULL stays NULL)."""
    return col.try_cast(DecimalType(precision, scale)).isNotNull() | col.isNull()


def check_length(df: DataFrame, col: str, limit: int) -> DataFrame:
    """Rows whose text is longer than ``limit`` characters, padding included; NULL passes."""
    return df.where(fails(F.char_length(F.col(col)) > limit))
