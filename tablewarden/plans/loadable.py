"""The largest part of the staffing tables that can be loaded with all keys in force."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.chains import follow_chains
from tablewarden.operators.ordered import lineage_cut
from tablewarden.plans.integrity import ingest_split
from tablewarden.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from tablewarden.sources.tables import write_table

Db = Mapping[str, DataFrame]


def _sound_departments(department: DataFrame, employee: DataFrame) -> DataFrame:
    """The departments (``dept_id``) whose heads, those heads' departments and so on all exist.

    A department refers to the department of its head, so these references form chains.  A department is lost if its
    chain ends at a missing row; one that ends at a NULL or leads into a circle can be loaded.
    """
    heads = employee.select(F.col("emp_id").alias("head_id"), F.col("dept_id").alias("next"), F.lit(True).alias("known_head"))
    known = department.select(F.col("dept_id").alias("next"), F.lit(True).alias("known_next"))
    refs = lineage_cut(department.join(heads, "head_id", "left").join(known, "next", "left").select(
        F.col("dept_id").alias("id"), F.when(F.col("known_next"), F.col("next")).alias("next"), F.lit(1).alias("weight"),
        ((F.col("head_id").isNotNull() & F.col("known_head").isNull()) | (F.col("next").isNotNull() & F.col("known_next").isNull())).alias("broken"),
    ))
    ends = follow_chains(refs.drop("broken"))
    return ends.join(refs.where("broken").select(F.col("id").alias("last")), "last", "left_anti").select(F.col("id").alias("dept_id"))


def mark_loadable(db: Db) -> dict[str, DataFrame]:
    """The rows with sound primary keys of each table in ``db``, and whether they are ``loadable``.

    ``db`` needs employee and department, and of the other tables those wanted; assignment needs project.
    """
    kept = {name: ingest_split(db[name], list(key))[0] for name, key in PRIMARY_KEYS.items() if name in db}
    sound = {"department": _sound_departments(kept["department"], kept["employee"])}
    marked = {"department": kept["department"].join(sound["department"].withColumn("loadable", F.lit(True)), "dept_id", "left")}
    for name in ("employee", "project", "assignment", "involvement"):
        if name not in kept:
            continue
        rows, fits = kept[name], F.lit(True)
        for child, column, parent, _, _ in FOREIGN_KEYS.values():
            if child == name:
                found = sound[parent].toDF(column).withColumn(f"has_{column}", F.lit(True))
                rows, fits = rows.join(found, column, "left"), fits & (F.col(column).isNull() | F.col(f"has_{column}").isNotNull())
        marked[name] = rows.select(*kept[name].columns, fits.alias("loadable"))
        if name in ("employee", "project"):
            marked[name] = lineage_cut(marked[name])
            sound[name] = marked[name].where("loadable").select(*PRIMARY_KEYS[name])
    return {name: rows.withColumn("loadable", F.coalesce("loadable", F.lit(False))) for name, rows in marked.items()}


def _keys(marked: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, rows in marked.items():
        a, b = (*PRIMARY_KEYS[name], None)[:2]
        key_b = F.col(b) if b else F.lit(None).cast("long")
        own = rows.select(F.lit(name).alias("table_name"), F.col(a).alias("key_a"), key_b.alias("key_b"), "loadable")
        out = own if out is None else out.union(own)
    return out


def loadable_snapshot(db: Db) -> DataFrame:
    """Every row with a sound primary key, and whether all it refers to, over any number of steps, can be loaded.

    Rows that only refer to each other can.
    """
    return _keys(mark_loadable(db))


def publish_loadable(db: Db, root: str, version: str) -> dict[str, str]:
    """Write the loadable rows as five tables, and the keys of the candidates left out."""
    marked = mark_loadable(db)
    paths = {name: write_table(rows.where("loadable").select(*db[name].columns), root, name, version) for name, rows in marked.items()}
    paths["left_out"] = write_table(_keys(marked).where("NOT loadable").drop("loadable"), root, "left_out", version)
    return paths
