"""Table changes and relational building blocks expressed as DataFrame plans.

DataFrames are immutable, so every "change" returns a new DataFrame; callers write it as a new
table version.  Each helper keeps the work in built-in expressions so Catalyst can push filters and
prune columns through it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.columns import fails


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT``: append ``rows`` matched by column name; absent columns are NULL."""
    return df.unionByName(rows.select(*[c for c in rows.columns if c in df.columns]), allowMissingColumns=True)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """``UPDATE … SET … WHERE``: every new value is computed from the old row, as in SQL."""
    hit = fails(cond)
    out = []
    for name in df.columns:
        if name in assignments:
            value = assignments[name]
            value = value if isinstance(value, Column) else F.lit(value)
            out.append(F.when(hit, value.cast(df.schema[name].dataType)).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """``DELETE … WHERE``: rows whose condition is NULL stay."""
    return df.where(~fails(cond))


def affected_rows(df: DataFrame, cond: Column) -> DataFrame:
    """One row with the number of rows a change matches (``SQL%ROWCOUNT``)."""
    return df.agg(F.count_if(fails(cond)).alias("rows_affected"))


def not_in_flags(right: DataFrame, col: str) -> tuple[bool, bool]:
    """``(is_empty, has_null)`` of ``right[col]``: the two facts that decide SQL ``NOT IN``.

    This is a single-row aggregate (partial counts on every partition, one tiny final merge), so the
    driver receives two booleans however large ``right`` is.
    """
    row = right.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(col).isNull()).alias("nulls")).first()
    return row["n"] == 0, row["nulls"] > 0


def anti_join_not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` for which ``left_col NOT IN (SELECT right_col FROM right)`` is true.

    SQL semantics: an empty ``right`` keeps every row (NULL ones too); one NULL in ``right`` removes
    every row; otherwise NULL ``left_col`` rows are dropped and the rest is a ``left_anti`` join,
    which can shuffle both sides instead of broadcasting ``right`` as a null-aware anti join must.
    """
    empty, has_null = not_in_flags(right, right_col)
    if empty:
        return left
    if has_null:
        return left.where(F.lit(False))
    keys = right.select(F.col(right_col).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    return left.where(F.col(left_col).isNotNull()).join(keys, F.col(left_col) == F.col("__k"), "left_anti")


def lookup_one(keys: DataFrame, key: str, table: DataFrame, on: str) -> DataFrame:
    """``SELECT … INTO`` in bulk: for each distinct key, the number of distinct matching rows and a status.

    ``status`` is ``missing`` (0 versions), ``found`` (1) or ``ambiguous`` (2 or more); exact copies of
    a row count once.
    """
    versions = (
        table.where(F.col(on).isNotNull())
        .distinct()
        .groupBy(F.col(on).alias(key))
        .agg(F.count(F.lit(1)).alias("n_versions"))
    )
    out = keys.select(key).where(F.col(key).isNotNull()).distinct().join(versions, key, "left")
    n = F.coalesce(F.col("n_versions"), F.lit(0)).cast("bigint")
    status = F.when(n == 0, "missing").when(n == 1, "found").otherwise("ambiguous")
    return out.select(key, status.alias("status"), n.alias("n_versions"))


def top_two(df: DataFrame, group: str, key: str, value: str) -> DataFrame:
    """Per group: the best value ``m1``, a key ``k1`` holding it, and ``m2``, the best value of any other key.

    Rows with a NULL group, key or value never count.  Aggregates only (partial aggregation on every
    partition), so a huge group is never gathered into one task the way a window or a self-join on
    ``!=`` would gather it.
    """
    per_key = (
        df.where(F.col(group).isNotNull() & F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(group, key)
        .agg(F.max(value).alias("__kmax"))
    )
    best = per_key.groupBy(group).agg(
        F.max("__kmax").alias("m1"), F.max_by(F.col(key), F.col("__kmax")).alias("k1")
    )
    second = (
        per_key.join(best, group)
        .where(F.col(key) != F.col("k1"))
        .groupBy(group)
        .agg(F.max("__kmax").alias("m2"))
    )
    return best.join(second, group, "left")


def others_max(key: Column, tops_prefix: str = "") -> Column:
    """With the columns of ``top_two`` joined in: the best value over keys other than ``key``."""
    m1, k1, m2 = (F.col(tops_prefix + c) for c in ("m1", "k1", "m2"))
    return F.when(key == k1, m2).otherwise(m1)


def max_of_others(df: DataFrame, group: str, key: str, value: str) -> DataFrame:
    """Per ``(group, key)`` present in ``df``: the maximum ``value`` over the group's other keys."""
    pairs = df.where(F.col(group).isNotNull() & F.col(key).isNotNull()).select(group, key).distinct()
    tops = top_two(df, group, key, value)
    return pairs.join(tops, group, "left").select(group, key, others_max(F.col(key)).alias("max_of_others"))


def first_row(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """``ROWNUM = 1`` made repeatable: the first row under ``order_by`` (a top-1, not a full sort)."""
    return df.orderBy(*order_by).limit(1)


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """``COUNT(*)`` per key; NULL keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_sum(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """``SUM(col)`` per key, NULL when every value is NULL."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def update_from(df: DataFrame, cond: Column, col: str, source: DataFrame) -> DataFrame:
    """``SET col = (SELECT … )`` where the subquery yields one value: an empty subquery gives NULL.

    ``source`` must have exactly one column; more than one row is an error, as in SQL.  The value is
    fetched with a two-row ``limit``, so the check costs nothing however large ``source`` is.
    """
    rows = source.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("scalar subquery returned more than one row")
    value = rows[0][0] if rows else None
    return update_where(df, cond, {col: F.lit(value)})


def apply_all_or_nothing(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], violations: DataFrame) -> tuple[dict[str, DataFrame], bool]:
    """Commit or roll back a change: the new tables if ``violations`` is empty, else the old ones."""
    clean = violations.isEmpty()
    return (dict(after) if clean else dict(before)), clean
