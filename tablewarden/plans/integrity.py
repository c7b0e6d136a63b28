"""Integrity audits of the staffing tables and validation of the change-call feeds.

Keys and references are checked with aggregates and anti joins on the key columns, so each check
costs one shuffle of the (pre-aggregated) key values, whatever the table size.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.columns import fails
from tablewarden.operators.constraints import check_delete_restrict, check_foreign_key, check_primary_key, null_key_part, too_large
from tablewarden.operators.relational import lookup_one
from tablewarden.sources.feeds import calls
from tablewarden.sources.schemas import FEEDS, FOREIGN_KEYS, KNOWN_OPS, PRIMARY_KEYS, TARGET_KEYS

Db = Mapping[str, DataFrame]


# ---------------------------------------------------------------------------------------- keys


def _versions_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Per key value (NULL equal to NULL): stored rows ``n_rows`` and distinct rows ``n_versions``."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return distinct.groupBy(*key).agg(
        F.sum("__copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )


def ingest_split(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(kept, quarantined)`` distinct rows: kept when the key is complete and held by no other distinct row.

    Quarantined rows carry a ``reason``: ``null_key`` or ``duplicate_key``.
    """
    distinct = df.distinct()
    versions = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("__v"))
    single = versions.where(~null_key_part(key) & (F.col("__v") == 1)).drop("__v")
    complete = distinct.where(~null_key_part(key))
    kept = complete.join(single, key, "left_semi")
    dup = complete.join(single, key, "left_anti").withColumn("reason", F.lit("duplicate_key"))
    nulls = distinct.where(null_key_part(key)).withColumn("reason", F.lit("null_key"))
    return kept, nulls.unionByName(dup)


def ingest_snapshot(db: Db) -> DataFrame:
    """Per table: rows read, repeated copies dropped, distinct rows kept and distinct rows quarantined."""
    out = None
    for name, key in PRIMARY_KEYS.items():
        per_key = _versions_per_key(db[name], list(key))
        ok = ~null_key_part(list(key)) & (F.col("n_versions") == 1)
        row = per_key.agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.coalesce(F.sum("n_versions"), F.lit(0)).cast("bigint").alias("__distinct"),
            F.count_if(ok).cast("bigint").alias("rows_kept"),
        ).select(
            F.lit(name).alias("table_name"),
            "rows_read",
            (F.col("rows_read") - F.col("__distinct")).alias("rows_repeated"),
            "rows_kept",
            (F.col("__distinct") - F.col("rows_kept")).alias("rows_quarantined"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def _ingest_sql(name: str, key: tuple[str, ...]) -> str:
    k = ", ".join(key)
    nulls = " OR ".join(f"{c} IS NULL" for c in key)
    return f"""SELECT '{name}' AS table_name, CAST(SUM(n_rows) AS BIGINT) AS rows_read,
       CAST(SUM(n_rows) - SUM(n_versions) AS BIGINT) AS rows_repeated,
       CAST(COUNT(*) FILTER (WHERE NOT ({nulls}) AND n_versions = 1) AS BIGINT) AS rows_kept,
       CAST(SUM(n_versions) - COUNT(*) FILTER (WHERE NOT ({nulls}) AND n_versions = 1) AS BIGINT) AS rows_quarantined
FROM (SELECT {k}, SUM(c) AS n_rows, COUNT(*) AS n_versions
      FROM (SELECT *, COUNT(*) AS c FROM {name} GROUP BY ALL) GROUP BY {k})"""


INGEST_SNAPSHOT_SQL = "\nUNION ALL\n".join(_ingest_sql(n, k) for n, k in PRIMARY_KEYS.items())


def duplicate_keys(db: Db) -> DataFrame:
    """Key values that are NULL or held by two or more rows, with stored and distinct row counts."""
    out = None
    for name, key in PRIMARY_KEYS.items():
        key = list(key)
        per_key = _versions_per_key(db[name], key).where(null_key_part(key) | (F.col("n_rows") >= 2))
        rows = per_key.select(
            F.lit(name).alias("table_name"),
            F.col(key[0]).alias("key_a"),
            (F.col(key[1]) if len(key) > 1 else F.lit(None).cast("bigint")).alias("key_b"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("n_versions").cast("bigint").alias("n_versions"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def _dup_sql(name: str, key: tuple[str, ...]) -> str:
    k = ", ".join(key)
    kb = key[1] if len(key) > 1 else "CAST(NULL AS BIGINT)"
    nulls = " OR ".join(f"{c} IS NULL" for c in key)
    return f"""SELECT '{name}' AS table_name, {key[0]} AS key_a, {kb} AS key_b,
       CAST(SUM(c) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_versions
FROM (SELECT *, COUNT(*) AS c FROM {name} GROUP BY ALL) GROUP BY {k}
HAVING SUM(c) >= 2 OR {nulls}"""


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(_dup_sql(n, k) for n, k in PRIMARY_KEYS.items())


# ------------------------------------------------------------------------------------ references


def orphan_references(db: Db, fks: list[str] | None = None) -> DataFrame:
    """Per foreign key: each non-NULL child value with no parent row, and how many child rows hold it.

    Parent keys and the references to them meet in one aggregate, so a task keeps one entry per value of its share
    and never sorts the rows of several references at once.
    """
    chosen = {fk: key for fk, key in FOREIGN_KEYS.items() if fks is None or fk in fks}
    parents = sorted({(parent, pcol) for _, _, parent, pcol, _ in chosen.values()})
    columns: dict[str, list[Column]] = {}  # by table: what each of its rows says about keys and references

    def use(table: str, col: str, parent: tuple[str, str], constraint: str | None) -> None:
        columns.setdefault(table, []).append(F.struct(
            F.lit(parents.index(parent)).alias("domain"), F.col(col).cast("long").alias("child_value"), F.lit(constraint).cast("string").alias("fk_name")
        ))

    for parent, pcol in parents:
        use(parent, pcol, (parent, pcol), None)
    for fk, (child, col, parent, pcol, _) in chosen.items():
        use(child, col, (parent, pcol), fk)
    uses = reduce(DataFrame.unionByName, [db[table].select(F.inline(F.array(*found))) for table, found in columns.items()])
    by_value = uses.where("child_value IS NOT NULL").repartition("domain", "child_value")  # most values are rare: nothing to add up before
    counts = by_value.groupBy("domain", "child_value").agg(
        F.count_if(F.col("fk_name").isNull()).alias("parents"), *[F.count_if(F.col("fk_name") == fk).alias(fk) for fk in chosen]
    )
    rows = [F.struct(F.lit(fk).alias("fk_name"), "child_value", F.col(fk).alias("n_rows")) for fk in chosen]
    return counts.where("parents = 0").select(F.inline(F.array(*rows))).where("n_rows > 0")


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{fk}' AS fk_name, {col} AS child_value, COUNT(*) AS n_rows FROM {child}
WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)
GROUP BY {col}"""
    for fk, (child, col, parent, pcol, _) in FOREIGN_KEYS.items()
)


def key_violations(db: Db) -> DataFrame:
    """Every row breaking one of the five primary keys or seven foreign keys.

    Columns: ``constraint_name``, ``table_name`` and ``row`` (the offending row as JSON, since the
    tables differ in shape).
    """
    out = None
    for name, key in PRIMARY_KEYS.items():
        df = db[name]
        bad = check_primary_key(df, key)
        rows = bad.select(
            F.lit(f"pk_{name}").alias("constraint_name"), F.lit(name).alias("table_name"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        out = rows if out is None else out.unionByName(rows)
    for fk, (child, col, parent, pcol, _) in FOREIGN_KEYS.items():
        df = db[child]
        bad = check_foreign_key(df, col, db[parent], pcol)
        rows = bad.select(
            F.lit(fk).alias("constraint_name"), F.lit(child).alias("table_name"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        out = out.unionByName(rows)
    return out


def key_uses(db: Db) -> DataFrame:
    """Every key and every reference of all tables: ``domain`` (the table it is a key of), ``a``, ``b`` and ``constraint``."""

    def use(domain: str, constraint: str, *values: str) -> Column:
        both = [F.col(v).cast("long") for v in values] + [F.lit(None).cast("long")] * (2 - len(values))
        return F.struct(F.lit(domain).alias("domain"), F.lit(constraint).alias("constraint"), both[0].alias("a"), both[1].alias("b"))

    out = None
    for table, key in PRIMARY_KEYS.items():
        references = [use(parent, fk, col) for fk, (child, col, parent, _, _) in FOREIGN_KEYS.items() if child == table]
        rows = db[table].select(F.inline(F.array(use(table, f"pk_{table}", *key), *references)))
        out = rows if out is None else out.unionByName(rows)
    return out


def integrity_report(db: Db) -> DataFrame:
    """Twelve rows, one per key: the number of rows breaking it (every copy of a repeated key counts).

    Keys and the references to them meet in one aggregate over all tables, which reads each table once.
    """
    tables = {f"pk_{table}": table for table in PRIMARY_KEYS} | {fk: child for fk, (child, *_) in FOREIGN_KEYS.items()}
    counts = key_uses(db).groupBy("domain", "a", "b").agg(*[F.count_if(F.col("constraint") == c).alias(c) for c in tables])
    broken = {f"pk_{table}": null_key_part(["a", "b"][: len(key)]) | (F.col(f"pk_{table}") > 1) for table, key in PRIMARY_KEYS.items()}
    broken |= {fk: F.col("a").isNotNull() & (F.col(f"pk_{parent}") == 0) for fk, (_, _, parent, _, _) in FOREIGN_KEYS.items()}
    sums = counts.agg(*[F.coalesce(F.sum(F.when(broken[c], F.col(c))), F.lit(0)).alias(c) for c in tables])
    rows = [F.struct(F.lit(c).alias("constraint_name"), F.lit(t).alias("table_name"), F.col(c).alias("n_violating_rows")) for c, t in tables.items()]
    return sums.select(F.inline(F.array(*rows)))


INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT 'pk_{n}' AS constraint_name, '{n}' AS table_name,
       CAST(COALESCE(SUM(c) FILTER (WHERE c > 1 OR {' OR '.join(f'{k} IS NULL' for k in key)}), 0) AS BIGINT) AS n_violating_rows
FROM (SELECT {', '.join(key)}, COUNT(*) AS c FROM {n} GROUP BY {', '.join(key)})"""
        for n, key in PRIMARY_KEYS.items()
    ]
    + [
        f"""SELECT '{fk}' AS constraint_name, '{child}' AS table_name, CAST(COUNT(*) AS BIGINT) AS n_violating_rows
FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"""
        for fk, (child, col, parent, pcol, _) in FOREIGN_KEYS.items()
    ]
)


# ----------------------------------------------------------------------------- row-level checks


def weekly_hours_cap_violations(db: Db, cap: int = 35) -> DataFrame:
    """Employee rows whose weekly hours exceed ``cap``; NULL passes."""
    return db["employee"].where(fails(F.col("weekly_hours") > cap))


WEEKLY_HOURS_CAP_VIOLATIONS_SQL = "SELECT * FROM employee WHERE weekly_hours > 35"

# Digits allowed before the decimal point in each sized employee column.
EMPLOYEE_DIGITS = {"emp_id": 9, "dept_id": 9, "weekly_hours": 2, "salary": 8}


def numeric_precision_violations(db: Db, digits: Mapping[str, int] = EMPLOYEE_DIGITS) -> DataFrame:
    """One row per employee row and column whose value has more integer digits than the column allows.

    A single scan: the failing column names of a row are gathered in an array and exploded.
    """
    names = F.array(*[F.when(too_large(F.col(c), n), F.lit(c)) for c, n in digits.items()])
    return (
        db["employee"]
        .select("emp_id", F.filter(names, lambda x: x.isNotNull()).alias("__bad"))
        .where(F.size("__bad") > 0)
        .select("emp_id", F.explode("__bad").alias("column_name"))
    )


NUMERIC_PRECISION_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT emp_id, '{c}' AS column_name FROM employee WHERE ABS({c}) >= {10 ** n}" for c, n in EMPLOYEE_DIGITS.items()
)

NAME_COLUMNS = {"employee": ("emp_id", "emp_name"), "department": ("dept_id", "dept_name"), "project": ("proj_id", "proj_name")}


def name_length_violations(db: Db, limit: int = 30) -> DataFrame:
    """Names longer than ``limit`` characters as stored (padding counts); NULL passes."""
    out = None
    for table, (id_col, name_col) in NAME_COLUMNS.items():
        n = F.char_length(F.col(name_col))
        rows = db[table].where(fails(n > limit)).select(
            F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"), n.cast("int").alias("name_length")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


NAME_LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {i} AS row_id, CAST(length({c}) AS INTEGER) AS name_length FROM {t} WHERE length({c}) > 30"
    for t, (i, c) in NAME_COLUMNS.items()
)


# ----------------------------------------------------------------------------------- call feeds


def key_lookup_status(db: Db) -> DataFrame:
    """For each employee id named by any change call: found, missing or ambiguous in ``employee``."""
    return lookup_one(db["employee_change"].select("emp_id"), "emp_id", db["employee"], "emp_id")


KEY_LOOKUP_STATUS_SQL = """
SELECT k.emp_id,
       CASE WHEN COALESCE(v.n, 0) = 0 THEN 'missing' WHEN v.n = 1 THEN 'found' ELSE 'ambiguous' END AS status,
       CAST(COALESCE(v.n, 0) AS BIGINT) AS n_versions
FROM (SELECT DISTINCT emp_id FROM employee_change WHERE emp_id IS NOT NULL) k
LEFT JOIN (SELECT emp_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM employee) GROUP BY emp_id) v ON v.emp_id = k.emp_id
"""


def _problem(feed: str):
    missing = F.lit(False)
    for c in TARGET_KEYS[feed]:
        missing = missing | F.col(c).isNull()
    if feed == "involvement_change":
        missing = missing | ((F.col("op") == "move") & F.col("new_dept_id").isNull())
    return F.when(~F.col("op").isin(list(KNOWN_OPS[feed])), "unknown_op").when(missing, "missing_key")


def checked_calls(db: Db, feed: str) -> DataFrame:
    """Distinct calls of one feed with ``problem``: ``unknown_op``, ``missing_key`` or NULL when valid."""
    return calls(db[feed]).withColumn("problem", _problem(feed))


def validate_calls(db: Db) -> DataFrame:
    """Per feed and distinct ``seq``: the normalised operation word and the call's problem, if any."""
    out = None
    for feed in FEEDS:
        rows = checked_calls(db, feed).select(F.lit(feed).alias("feed"), "seq", "op", "problem")
        out = rows if out is None else out.unionByName(rows)
    return out


def _validate_sql(feed: str) -> str:
    ops = ", ".join(f"'{o}'" for o in KNOWN_OPS[feed])
    missing = " OR ".join(f"{c} IS NULL" for c in TARGET_KEYS[feed])
    if feed == "involvement_change":
        missing += " OR (op = 'move' AND new_dept_id IS NULL)"
    return f"""SELECT '{feed}' AS feed, seq, op,
       CASE WHEN op NOT IN ({ops}) THEN 'unknown_op' WHEN {missing} THEN 'missing_key' END AS problem
FROM (SELECT DISTINCT ON (seq) * REPLACE (lower(trim(op)) AS op) FROM {feed})"""


VALIDATE_CALLS_SQL = "\nUNION ALL\n".join(_validate_sql(f) for f in FEEDS)

# Which calls must find a stored row: feed -> (operation words, target table, key columns).
TARGETED_CALLS = {
    "employee_change": (("set_salary", "set_weekly_hours", "delete"), "employee", ("emp_id",)),
    "assignment_change": (("set_hours", "delete"), "assignment", ("emp_id", "proj_id")),
    "project_change": (("set_lead", "delete"), "project", ("proj_id",)),
    "involvement_change": (("move", "delete"), "involvement", ("dept_id", "proj_id")),
    "department_change": (("delete",), "department", ("dept_id",)),
}


def unmatched_calls(db: Db) -> DataFrame:
    """Update and delete calls whose target row is not in the stored tables (NULL key parts never match)."""
    out = None
    for feed, (ops, table, key) in TARGETED_CALLS.items():
        key = list(key)
        targets = db[table].select(*key).where(~null_key_part(key)).distinct()
        rows = calls(db[feed], ops).join(targets, key, "left_anti").select(F.lit(feed).alias("feed"), "seq", "op")
        out = rows if out is None else out.unionByName(rows)
    return out


UNMATCHED_CALLS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, c.seq, c.op
FROM (SELECT DISTINCT seq, lower(trim(op)) AS op, {', '.join(key)} FROM {feed}) c
WHERE c.op IN ({', '.join(f"'{o}'" for o in ops)})
  AND NOT EXISTS (SELECT 1 FROM {table} t WHERE {' AND '.join(f't.{k} = c.{k}' for k in key)})"""
    for feed, (ops, table, key) in TARGETED_CALLS.items()
)

# Children that keep a delete from going through: target feed -> (table, id column, [(fk, child, column)]).
DELETE_TARGETS = {
    "employee_change": ("employee", "emp_id", [
        ("fk_department_head", "department", "head_id"),
        ("fk_project_lead", "project", "lead_id"),
        ("fk_assignment_employee", "assignment", "emp_id"),
    ]),
    "project_change": ("project", "proj_id", [
        ("fk_assignment_project", "assignment", "proj_id"),
        ("fk_involvement_project", "involvement", "proj_id"),
    ]),
    "department_change": ("department", "dept_id", [
        ("fk_employee_department", "employee", "dept_id"),
        ("fk_involvement_department", "involvement", "dept_id"),
    ]),
}


def delete_restrict_check(db: Db) -> DataFrame:
    """Delete calls whose target still has child rows, per foreign key, with the number of children."""
    out = None
    for feed, (table, id_col, children) in DELETE_TARGETS.items():
        targets = calls(db[feed], ["delete"]).where(F.col(id_col).isNotNull()).select(
            "seq", F.lit(table).alias("target_table"), F.col(id_col).alias("target_id")
        )
        hits = check_delete_restrict(targets, "target_id", [(fk, db[c], col) for fk, c, col in children])
        rows = hits.select("seq", "target_table", "target_id", "fk_name", F.col("n_children").cast("bigint"))
        out = rows if out is None else out.unionByName(rows)
    return out


DELETE_RESTRICT_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT c.seq, '{table}' AS target_table, c.{id_col} AS target_id, '{fk}' AS fk_name, CAST(COUNT(*) AS BIGINT) AS n_children
FROM (SELECT DISTINCT seq, {id_col} FROM {feed} WHERE lower(trim(op)) = 'delete' AND {id_col} IS NOT NULL) c
JOIN {child} x ON x.{col} = c.{id_col}
GROUP BY c.seq, c.{id_col}"""
    for feed, (table, id_col, children) in DELETE_TARGETS.items()
    for fk, child, col in children
)


def apply_department_adds(db: Db) -> dict[str, DataFrame]:
    """Apply every department ``add`` call unchecked: append the department, move its head into it.

    A head named by several adds ends in the department of the last one (highest ``seq``), which
    ``max_by`` finds per head without ordering the calls globally.
    """
    adds = calls(db["department_change"], ["add"])
    department = db["department"].unionByName(adds.select("dept_id", "dept_name", "head_id"))
    moves = (
        adds.where(F.col("head_id").isNotNull())
        .groupBy(F.col("head_id").alias("emp_id"))
        .agg(F.max_by("dept_id", "seq").alias("__new_dept"))
    )
    employee = (
        db["employee"].join(moves, "emp_id", "left")
        .withColumn("dept_id", F.when(F.col("emp_id").isNotNull() & F.col("__new_dept").isNotNull(), F.col("__new_dept")).otherwise(F.col("dept_id")))
        .select(*db["employee"].columns)
    )
    return {**db, "department": department, "employee": employee}


DEFERRED_KEYS = ["fk_department_head", "fk_project_lead", "fk_assignment_employee"]


def deferred_key_check(db: Db) -> DataFrame:
    """The deferred foreign keys judged on the tables as they stand after all department additions."""
    after = apply_department_adds(db)
    orphans = orphan_references(after, DEFERRED_KEYS)
    counts = orphans.groupBy("fk_name").agg(F.sum("n_rows").alias("__n"))
    names = db["employee"].sparkSession.createDataFrame([(k,) for k in DEFERRED_KEYS], "constraint_name string")
    return names.join(counts, names.constraint_name == counts.fk_name, "left").select(
        "constraint_name", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_violating_rows")
    )


DEFERRED_KEY_CHECK_SQL = """
WITH dept AS (
  SELECT dept_id, head_id FROM department
  UNION ALL
  SELECT dept_id, head_id FROM (SELECT DISTINCT seq, dept_id, head_id FROM department_change WHERE lower(trim(op)) = 'add')
)
SELECT 'fk_department_head' AS constraint_name,
       CAST(COUNT(*) FILTER (WHERE head_id IS NOT NULL AND head_id NOT IN (SELECT emp_id FROM employee WHERE emp_id IS NOT NULL)) AS BIGINT) AS n_violating_rows
FROM dept
UNION ALL
SELECT 'fk_project_lead', CAST(COUNT(*) FILTER (WHERE lead_id IS NOT NULL AND lead_id NOT IN (SELECT emp_id FROM employee WHERE emp_id IS NOT NULL)) AS BIGINT) FROM project
UNION ALL
SELECT 'fk_assignment_employee', CAST(COUNT(*) FILTER (WHERE emp_id NOT IN (SELECT emp_id FROM employee WHERE emp_id IS NOT NULL)) AS BIGINT) FROM assignment
"""


def ingest_quarantine(db: Db) -> DataFrame:
    """Every quarantined distinct row of the five tables, as JSON, with its table and reason."""
    out = None
    for name, key in PRIMARY_KEYS.items():
        _, quarantined = ingest_split(db[name], list(key))
        cols = [c for c in quarantined.columns if c != "reason"]
        rows = quarantined.select(F.lit(name).alias("table_name"), "reason", F.to_json(F.struct(*cols)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out
