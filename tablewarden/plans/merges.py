"""Unchecked upserts of the change feeds, and the publish-if-clean gate.

The merges need no ordering pass: per key, only the last create or delete matters, followed by the
last updates after it, so each merge is a handful of ``max(struct(seq, …))`` aggregates and joins.
A merge can resume: given the last ``seq`` applied by an earlier run (kept next to its output), only
later calls are merged into that output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.constraints import check_foreign_key, check_primary_key
from tablewarden.plans.reports import EMPLOYEE_COLUMNS
from tablewarden.sources.feeds import calls

Db = Mapping[str, DataFrame]
ASSIGNMENT_COLUMNS = ["emp_id", "proj_id", "hours"]


def _since(c: DataFrame, since_seq: int | None) -> DataFrame:
    return c if since_seq is None else c.where(F.col("seq") > since_seq)


def merge_assignment_calls(db: Db, since_seq: int | None = None) -> DataFrame:
    """Upsert assignment calls: per key the last call wins; a delete removes every row of the key."""
    key = ["emp_id", "proj_id"]
    c = calls(db["assignment_change"], ["insert", "set_hours", "delete"]).where(F.col("emp_id").isNotNull() & F.col("proj_id").isNotNull())
    last = _since(c, since_seq).groupBy(*key).agg(F.max(F.struct("seq", "op", "hours")).alias("__last"))
    untouched = db["assignment"].join(last, key, "left_anti")
    written = last.where(F.col("__last.op") != "delete").select(*key, F.col("__last.hours").alias("hours"))
    return untouched.select(*ASSIGNMENT_COLUMNS).unionByName(written)


MERGE_ASSIGNMENT_CALLS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, lower(trim(op)) AS op, emp_id, proj_id, hours FROM assignment_change),
v AS (SELECT *, row_number() OVER (PARTITION BY emp_id, proj_id ORDER BY seq DESC) AS rn FROM c
      WHERE op IN ('insert', 'set_hours', 'delete') AND emp_id IS NOT NULL AND proj_id IS NOT NULL)
SELECT a.emp_id, a.proj_id, a.hours FROM assignment a
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.emp_id = a.emp_id AND v.proj_id = a.proj_id)
UNION ALL
SELECT emp_id, proj_id, hours FROM v WHERE rn = 1 AND op <> 'delete'
"""


def merge_employee_calls(db: Db, since_seq: int | None = None) -> DataFrame:
    """Upsert employee calls in ``seq`` order, without business checks.

    Per id: the last create or delete decides whether the id has rows (one row with the create's
    values, or none); salary and weekly-hours updates after it, or after nothing, overwrite their
    column on whatever rows the id then has.
    """
    ops = ["create", "delete", "set_salary", "set_weekly_hours"]
    c = _since(calls(db["employee_change"], ops).where(F.col("emp_id").isNotNull()), since_seq)
    life = c.where(F.col("op").isin("create", "delete"))
    per_id = (
        life.groupBy("emp_id").agg(F.max(F.struct("seq", "op", "emp_name", "weekly_hours", "dept_id", "salary")).alias("__life"))
        .join(c.where(F.col("op") == "set_salary").groupBy("emp_id").agg(F.max(F.struct("seq", "salary")).alias("__pay")), "emp_id", "full")
        .join(c.where(F.col("op") == "set_weekly_hours").groupBy("emp_id").agg(F.max(F.struct("seq", "weekly_hours")).alias("__wh")), "emp_id", "full")
    )
    born = F.coalesce(F.col("__life.seq"), F.lit(None).cast("long"))

    def later(update: str) -> F.Column:
        return F.col(update).isNotNull() & (born.isNull() | (F.col(f"{update}.seq") > born))

    untouched = db["employee"].join(per_id.select("emp_id"), "emp_id", "left_anti")
    kept = db["employee"].join(per_id.where(F.col("__life").isNull()), "emp_id")
    created = per_id.where(F.col("__life.op") == "create").select(
        "emp_id", "__pay", "__wh", F.col("__life.emp_name").alias("emp_name"),
        F.col("__life.weekly_hours").alias("weekly_hours"), F.col("__life.dept_id").alias("dept_id"),
        F.col("__life.salary").alias("salary"), "__life",
    )

    def updated(df: DataFrame) -> DataFrame:
        return df.select(
            "emp_id", "emp_name",
            F.when(later("__wh"), F.col("__wh.weekly_hours")).otherwise(F.col("weekly_hours")).alias("weekly_hours"),
            "dept_id",
            F.when(later("__pay"), F.col("__pay.salary")).otherwise(F.col("salary")).alias("salary"),
        )

    return untouched.select(*EMPLOYEE_COLUMNS).unionByName(updated(kept)).unionByName(updated(created))


MERGE_EMPLOYEE_CALLS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, lower(trim(op)) AS op, emp_id, emp_name, weekly_hours, dept_id, salary
           FROM employee_change),
v AS (SELECT * FROM c WHERE op IN ('create', 'delete', 'set_salary', 'set_weekly_hours') AND emp_id IS NOT NULL),
life AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY seq DESC) AS rn
                        FROM v WHERE op IN ('create', 'delete')) WHERE rn = 1),
base AS (
  SELECT e.emp_id, e.emp_name, e.weekly_hours, e.dept_id, e.salary, CAST(NULL AS BIGINT) AS born
  FROM employee e WHERE e.emp_id IN (SELECT emp_id FROM v) AND e.emp_id NOT IN (SELECT emp_id FROM life)
  UNION ALL
  SELECT emp_id, emp_name, weekly_hours, dept_id, salary, seq FROM life WHERE op = 'create'),
pay AS (SELECT * FROM (SELECT emp_id, seq, salary, row_number() OVER (PARTITION BY emp_id ORDER BY seq DESC) AS rn
                       FROM v WHERE op = 'set_salary') WHERE rn = 1),
wh AS (SELECT * FROM (SELECT emp_id, seq, weekly_hours, row_number() OVER (PARTITION BY emp_id ORDER BY seq DESC) AS rn
                      FROM v WHERE op = 'set_weekly_hours') WHERE rn = 1)
SELECT * FROM employee WHERE emp_id IS NULL OR emp_id NOT IN (SELECT emp_id FROM v)
UNION ALL
SELECT b.emp_id, b.emp_name,
       CASE WHEN wh.seq IS NOT NULL AND (b.born IS NULL OR wh.seq > b.born) THEN wh.weekly_hours ELSE b.weekly_hours END,
       b.dept_id,
       CASE WHEN pay.seq IS NOT NULL AND (b.born IS NULL OR pay.seq > b.born) THEN pay.salary ELSE b.salary END
FROM base b LEFT JOIN pay ON pay.emp_id = b.emp_id LEFT JOIN wh ON wh.emp_id = b.emp_id
"""


def publish_if_clean(db: Db) -> tuple[DataFrame, DataFrame, bool]:
    """Append every insert call to the assignment table and publish only if the result breaks no key.

    Returns ``(published table, violations, clean)``.  The violations are the rows breaking the
    primary key or a foreign key of the candidate, labelled with the constraint; one bounded
    ``isEmpty`` decides which table is published.
    """
    new = calls(db["assignment_change"], ["insert"]).select(*ASSIGNMENT_COLUMNS)
    candidate = db["assignment"].unionByName(new)
    violations = (
        check_primary_key(candidate, ["emp_id", "proj_id"]).withColumn("constraint_name", F.lit("pk_assignment"))
        .unionByName(check_foreign_key(candidate, "emp_id", db["employee"], "emp_id").withColumn("constraint_name", F.lit("fk_assignment_employee")))
        .unionByName(check_foreign_key(candidate, "proj_id", db["project"], "proj_id").withColumn("constraint_name", F.lit("fk_assignment_project")))
    )
    clean = violations.isEmpty()
    return (candidate if clean else db["assignment"]), violations, clean


PUBLISH_IF_CLEAN_SQL = """
WITH cand AS (
  SELECT emp_id, proj_id, hours FROM assignment
  UNION ALL
  SELECT emp_id, proj_id, hours FROM (SELECT DISTINCT ON (seq) * FROM assignment_change WHERE lower(trim(op)) = 'insert')),
bad AS (
  SELECT COUNT(*) AS n FROM cand
  WHERE emp_id IS NULL OR proj_id IS NULL
     OR emp_id NOT IN (SELECT emp_id FROM employee WHERE emp_id IS NOT NULL)
     OR proj_id NOT IN (SELECT proj_id FROM project)
  UNION ALL
  SELECT COUNT(*) FROM (SELECT emp_id, proj_id FROM cand GROUP BY emp_id, proj_id HAVING COUNT(*) > 1))
SELECT * FROM cand WHERE (SELECT SUM(n) FROM bad) = 0
UNION ALL
SELECT * FROM assignment WHERE (SELECT SUM(n) FROM bad) > 0
"""
