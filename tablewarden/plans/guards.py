"""Guards: the rules that protect the staffing tables, applied to whole batches of change calls.

A guard returns one verdict row per call (``accepted``, ``rule``, ``code``).  Guards whose outcome
does not depend on earlier calls are joins against the stored tables; guards whose outcome does
(a rejected call must not use up capacity) live in ``tablewarden.plans.ordered``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.columns import fails, with_verdict
from tablewarden.operators.relational import anti_join_not_in, others_max, top_two
from tablewarden.plans.outcome import Outcome
from tablewarden.plans.reports import EMPLOYEE_COLUMNS, assigned_hours
from tablewarden.sources.feeds import calls

Db = Mapping[str, DataFrame]


def _flag(df: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` renamed to ``name``, with a TRUE marker column."""
    return df.where(F.col(col).isNotNull()).select(F.col(col).alias(name)).distinct().withColumn(f"__is_{name}", F.lit(True))


# ------------------------------------------------------------------------------------ deletions


def purge_staff_assignments(db: Db) -> tuple[DataFrame, int | None]:
    """Delete the assignments of every employee who is neither a lead nor a head.

    Uses SQL ``NOT IN``: one NULL lead or head means nobody qualifies, and then, as when nobody
    qualifies for any other reason, the run fails with code -20003 and the table is unchanged.
    Returns ``(remaining assignment rows, error code or None)``.
    """
    staff = db["employee"].where(F.col("emp_id").isNotNull()).select("emp_id").distinct()
    staff = anti_join_not_in(staff, "emp_id", db["project"], "lead_id")
    staff = anti_join_not_in(staff, "emp_id", db["department"], "head_id")
    doomed = db["assignment"].join(staff, "emp_id", "left_semi")
    if doomed.isEmpty():
        return db["assignment"], -20003
    return db["assignment"].join(staff, "emp_id", "left_anti"), None


PURGE_STAFF_ASSIGNMENTS_SQL = """
WITH doomed AS (
  SELECT * FROM assignment
  WHERE emp_id IN (SELECT emp_id FROM employee)
    AND emp_id NOT IN (SELECT lead_id FROM project)
    AND emp_id NOT IN (SELECT head_id FROM department))
SELECT emp_id, proj_id, hours FROM assignment
WHERE (SELECT COUNT(*) FROM doomed) = 0
   OR NOT (emp_id IN (SELECT emp_id FROM employee)
           AND emp_id NOT IN (SELECT lead_id FROM project)
           AND emp_id NOT IN (SELECT head_id FROM department))
"""


def delete_employees(db: Db) -> dict[str, DataFrame]:
    """Employee delete calls: heads and (non-NULL) leads are refused, others go with their assignments.

    Deleting an ordinary employee changes neither the heads nor the leads, so every call is judged
    against the stored tables and the batch needs no ordering.
    """
    c = calls(db["employee_change"], ["delete"]).select("seq", "emp_id")
    c = c.join(_flag(db["department"], "head_id", "head"), c.emp_id == F.col("head"), "left")
    c = c.join(_flag(db["project"], "lead_id", "lead"), c.emp_id == F.col("lead"), "left")
    verdicts = with_verdict(c, [("head_or_lead", -20003, F.col("__is_head") | F.col("__is_lead"))]).select(
        "seq", "emp_id", "accepted", "rule", "code"
    )
    gone = verdicts.where(F.col("accepted") & F.col("emp_id").isNotNull()).select("emp_id").distinct()
    return {
        "verdicts": verdicts,
        "employee": db["employee"].join(gone, "emp_id", "left_anti").select(*EMPLOYEE_COLUMNS),
        "assignment": db["assignment"].join(gone, "emp_id", "left_anti").select("emp_id", "proj_id", "hours"),
    }


DELETE_EMPLOYEES_SQL = """
SELECT seq, emp_id,
       NOT COALESCE(emp_id IN (SELECT head_id FROM department WHERE head_id IS NOT NULL)
                 OR emp_id IN (SELECT lead_id FROM project WHERE lead_id IS NOT NULL), FALSE) AS accepted,
       CASE WHEN COALESCE(emp_id IN (SELECT head_id FROM department WHERE head_id IS NOT NULL)
                 OR emp_id IN (SELECT lead_id FROM project WHERE lead_id IS NOT NULL), FALSE)
            THEN 'head_or_lead' END AS rule,
       CASE WHEN COALESCE(emp_id IN (SELECT head_id FROM department WHERE head_id IS NOT NULL)
                 OR emp_id IN (SELECT lead_id FROM project WHERE lead_id IS NOT NULL), FALSE)
            THEN -20003 END AS code
FROM (SELECT DISTINCT seq, emp_id FROM employee_change WHERE lower(trim(op)) = 'delete')
"""


def purge_orphans(db: Db) -> tuple[DataFrame, dict[str, DataFrame], int | None]:
    """Delete assignment and involvement rows whose project is gone; -20004 when there are none.

    Returns ``(counts per table, cleaned tables, error code or None)``.
    """
    projects = db["project"].select("proj_id").distinct()
    out, cleaned = None, {}
    for table in ("assignment", "involvement"):
        orphans = db[table].join(projects, "proj_id", "left_anti")
        row = orphans.agg(F.count(F.lit(1)).alias("rows_deleted")).select(F.lit(table).alias("table_name"), "rows_deleted")
        out = row if out is None else out.unionByName(row)
        cleaned[table] = db[table].join(projects, "proj_id", "left_semi")
    total = out.agg(F.sum("rows_deleted")).first()[0]
    return out, cleaned, (-20004 if not total else None)


PURGE_ORPHANS_SQL = """
SELECT 'assignment' AS table_name, COUNT(*) AS rows_deleted FROM assignment
WHERE proj_id NOT IN (SELECT proj_id FROM project)
UNION ALL
SELECT 'involvement', COUNT(*) FROM involvement WHERE proj_id NOT IN (SELECT proj_id FROM project)
"""


def delete_projects(db: Db) -> dict[str, DataFrame]:
    """Project delete calls in ``seq`` order, each cascading to assignments and involvements.

    Only the first call for a project finds rows to remove; later ones (and NULL ids) remove nothing.
    The first call per project is a ``min(seq)`` aggregate, and the removed rows are counted per
    project before the join, so the cascade is three anti joins and three aggregates.
    """
    c = calls(db["project_change"], ["delete"]).select("seq", "proj_id")
    first = c.where(F.col("proj_id").isNotNull()).groupBy("proj_id").agg(F.min("seq").alias("seq"))
    counts = first
    for table, name in (("project", "projects_deleted"), ("assignment", "assignments_deleted"), ("involvement", "involvements_deleted")):
        n = db[table].groupBy("proj_id").agg(F.count(F.lit(1)).alias(name))
        counts = counts.join(n, "proj_id", "left")
    cols = ["projects_deleted", "assignments_deleted", "involvements_deleted"]
    report = c.join(counts.drop("proj_id"), "seq", "left").select(
        "seq", "proj_id", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in cols]
    )
    ids = first.select("proj_id")
    return {
        "report": report,
        "project": db["project"].join(ids, "proj_id", "left_anti").select("proj_id", "proj_name", "lead_id"),
        "assignment": db["assignment"].join(ids, "proj_id", "left_anti").select("emp_id", "proj_id", "hours"),
        "involvement": db["involvement"].join(ids, "proj_id", "left_anti").select("dept_id", "proj_id"),
    }


DELETE_PROJECTS_SQL = """
WITH c AS (SELECT DISTINCT seq, proj_id FROM project_change WHERE lower(trim(op)) = 'delete'),
     f AS (SELECT proj_id, MIN(seq) AS seq FROM c WHERE proj_id IS NOT NULL GROUP BY proj_id)
SELECT c.seq, c.proj_id,
       CAST(CASE WHEN f.seq IS NULL THEN 0 ELSE (SELECT COUNT(*) FROM project p WHERE p.proj_id = c.proj_id) END AS BIGINT) AS projects_deleted,
       CAST(CASE WHEN f.seq IS NULL THEN 0 ELSE (SELECT COUNT(*) FROM assignment a WHERE a.proj_id = c.proj_id) END AS BIGINT) AS assignments_deleted,
       CAST(CASE WHEN f.seq IS NULL THEN 0 ELSE (SELECT COUNT(*) FROM involvement i WHERE i.proj_id = c.proj_id) END AS BIGINT) AS involvements_deleted
FROM c LEFT JOIN f ON f.seq = c.seq
"""


# ------------------------------------------------------------------------------- static guards


def guard_weekly_hours_floor(db: Db) -> DataFrame:
    """Weekly-hours calls that go below the hours already assigned (as stored) are rejected, -20007."""
    c = calls(db["employee_change"], ["set_weekly_hours"]).select("seq", "emp_id", "weekly_hours")
    known = db["employee"].where(F.col("emp_id").isNotNull()).select("emp_id").distinct().withColumn("__known", F.lit(True))
    c = c.join(known, "emp_id", "left").join(assigned_hours(db["assignment"]), "emp_id", "left")
    rule = F.col("__known") & (F.col("weekly_hours") < F.col("total_hours"))
    return with_verdict(c, [("below_assigned", -20007, rule)]).select("seq", "emp_id", "accepted", "rule", "code")


GUARD_WEEKLY_HOURS_FLOOR_SQL = """
SELECT c.seq, c.emp_id,
       NOT COALESCE(c.emp_id IN (SELECT emp_id FROM employee) AND c.weekly_hours < s.t, FALSE) AS accepted,
       CASE WHEN COALESCE(c.emp_id IN (SELECT emp_id FROM employee) AND c.weekly_hours < s.t, FALSE) THEN 'below_assigned' END AS rule,
       CASE WHEN COALESCE(c.emp_id IN (SELECT emp_id FROM employee) AND c.weekly_hours < s.t, FALSE) THEN -20007 END AS code
FROM (SELECT DISTINCT seq, emp_id, weekly_hours FROM employee_change WHERE lower(trim(op)) = 'set_weekly_hours') c
LEFT JOIN (SELECT emp_id, SUM(hours) AS t FROM assignment GROUP BY emp_id) s ON s.emp_id = c.emp_id
"""


def _lead_tops(db: Db):
    """The best salary among project leads, a lead holding it, and the best salary of any other lead.

    The two best-paid leads are found by a top-2 on every partition: the driver receives two rows.
    """
    leads = db["project"].where(F.col("lead_id").isNotNull()).select(F.col("lead_id").alias("emp_id")).distinct()
    paid = db["employee"].where("salary IS NOT NULL").join(leads, "emp_id", "left_semi").groupBy("emp_id").agg(F.max("salary").alias("salary"))
    best = paid.orderBy(F.desc("salary"), "emp_id").limit(2).collect()
    return (best[0]["salary"], best[0]["emp_id"], best[1]["salary"] if best[1:] else None) if best else (None, None, None)


def _headed_max(db: Db) -> DataFrame:
    """``head_id``, ``dept_max_salary``: best salary of anyone else in the departments a head heads."""
    tops = top_two(db["employee"], "dept_id", "emp_id", "salary")
    heads = db["department"].where(F.col("head_id").isNotNull()).select("dept_id", "head_id").distinct()
    return (
        heads.join(tops, "dept_id", "left")
        .groupBy("head_id")
        .agg(F.max(others_max(F.col("head_id"))).alias("dept_max_salary"))
    )


def _with_lead_max(df: DataFrame, db: Db, who: str) -> DataFrame:
    """Add ``lead_max_salary``: the best salary of a project lead other than ``who``."""
    m1, k1, m2 = _lead_tops(db)
    dec = "decimal(18,2)"
    best = F.lit(m1).cast(dec)
    if k1 is None:
        return df.withColumn("lead_max_salary", best)
    return df.withColumn(
        "lead_max_salary", F.when(F.col(who) == F.lit(k1), F.lit(m2).cast(dec)).otherwise(best)
    )


def guard_head_pay_with_leads(db: Db) -> DataFrame:
    """Salary calls for heads must out-earn everyone else in the departments they head and every other lead.

    Each call is judged alone against the stored tables; rule ``head_pay``, code -20010.
    """
    c = calls(db["employee_change"], ["set_salary"]).select("seq", "emp_id", "salary")
    heads = db["department"].where(F.col("head_id").isNotNull()).select(F.col("head_id").alias("emp_id")).distinct()
    c = c.join(heads.withColumn("__is_head", F.lit(True)), "emp_id", "left")
    c = c.join(_headed_max(db).withColumnRenamed("head_id", "emp_id"), "emp_id", "left")
    c = _with_lead_max(c, db, "emp_id")
    bad = F.col("__is_head") & ((F.col("salary") <= F.col("dept_max_salary")) | (F.col("salary") <= F.col("lead_max_salary")))
    return with_verdict(c, [("head_pay", -20010, bad)]).select("seq", "emp_id", "accepted", "rule", "code")


_HEAD_MAXIMA_SQL = """
heads AS (SELECT DISTINCT head_id FROM department WHERE head_id IS NOT NULL),
amax AS (SELECT d.head_id, MAX(e.salary) AS a FROM department d JOIN employee e ON e.dept_id = d.dept_id AND e.emp_id <> d.head_id
         WHERE d.head_id IS NOT NULL GROUP BY d.head_id),
leads AS (SELECT DISTINCT e.emp_id, e.salary FROM employee e WHERE e.emp_id IN (SELECT lead_id FROM project WHERE lead_id IS NOT NULL))
"""

GUARD_HEAD_PAY_WITH_LEADS_SQL = f"""
WITH {_HEAD_MAXIMA_SQL},
c AS (SELECT DISTINCT seq, emp_id, salary FROM employee_change WHERE lower(trim(op)) = 'set_salary'),
j AS (SELECT c.*, c.emp_id IN (SELECT head_id FROM heads) AS is_head, amax.a,
             (SELECT MAX(l.salary) FROM leads l WHERE l.emp_id <> c.emp_id) AS b
      FROM c LEFT JOIN amax ON amax.head_id = c.emp_id)
SELECT seq, emp_id,
       NOT COALESCE(is_head AND (salary <= a OR salary <= b), FALSE) AS accepted,
       CASE WHEN COALESCE(is_head AND (salary <= a OR salary <= b), FALSE) THEN 'head_pay' END AS rule,
       CASE WHEN COALESCE(is_head AND (salary <= a OR salary <= b), FALSE) THEN -20010 END AS code
FROM j
"""


# ------------------------------------------------------------------------------------ audits


def head_pay_audit(db: Db) -> DataFrame:
    """Heads paid no more than a colleague of the department they belong to (see ``head_pay_code``)."""
    emp = db["employee"]
    heads = db["department"].where(F.col("head_id").isNotNull()).select(F.col("head_id").alias("emp_id")).distinct()
    rows = emp.where(F.col("dept_id").isNotNull() & F.col("salary").isNotNull()).join(heads, "emp_id", "left_semi")
    tops = top_two(emp, "dept_id", "emp_id", "salary")
    out = (
        rows.join(tops, "dept_id")
        .withColumn("peer_max_salary", others_max(F.col("emp_id")))
        .where(F.col("salary") <= F.col("peer_max_salary"))
        .select("emp_id", "dept_id", "salary", "peer_max_salary")
        .distinct()
    )
    return out


def head_pay_code(offending: DataFrame) -> int | None:
    """-20009 when exactly one row offends, -20010 when several do, None when none."""
    n = offending.limit(2).count()
    return None if n == 0 else (-20009 if n == 1 else -20010)


HEAD_PAY_AUDIT_SQL = """
SELECT DISTINCT h.emp_id, h.dept_id, h.salary, p.m AS peer_max_salary
FROM employee h
JOIN LATERAL (SELECT MAX(o.salary) AS m FROM employee o WHERE o.dept_id = h.dept_id AND o.emp_id <> h.emp_id) p ON TRUE
WHERE h.emp_id IN (SELECT head_id FROM department WHERE head_id IS NOT NULL)
  AND h.dept_id IS NOT NULL AND h.salary IS NOT NULL AND h.salary <= p.m
"""


def head_pay_with_leads_audit(db: Db) -> DataFrame:
    """Heads paid no more than someone in a department they head, or than some other project lead."""
    known = db["employee"].where(F.col("emp_id").isNotNull()).groupBy(F.col("emp_id").alias("head_id")).agg(
        F.min("salary").alias("salary")
    )
    heads = db["department"].where(F.col("head_id").isNotNull()).select("head_id").distinct().join(known, "head_id")
    heads = heads.join(_headed_max(db), "head_id", "left")
    heads = _with_lead_max(heads, db, "head_id")
    bad = fails(F.col("salary") <= F.col("dept_max_salary")) | fails(F.col("salary") <= F.col("lead_max_salary"))
    return heads.where(F.col("salary").isNotNull() & bad).select("head_id", "salary", "dept_max_salary", "lead_max_salary")


HEAD_PAY_WITH_LEADS_AUDIT_SQL = f"""
WITH {_HEAD_MAXIMA_SQL},
h AS (SELECT heads.head_id, MIN(e.salary) AS salary FROM heads JOIN employee e ON e.emp_id = heads.head_id GROUP BY heads.head_id),
j AS (SELECT h.head_id, h.salary, amax.a AS dept_max_salary,
             (SELECT MAX(l.salary) FROM leads l WHERE l.emp_id <> h.head_id) AS lead_max_salary
      FROM h LEFT JOIN amax ON amax.head_id = h.head_id)
SELECT * FROM j WHERE salary IS NOT NULL AND (salary <= dept_max_salary OR salary <= lead_max_salary)
"""


# ------------------------------------------------------------------------------------- alerts


def salary_alerts(db: Db, threshold: int = 5000) -> DataFrame:
    """Alert rows for every create or salary update above ``threshold``, unchecked and not deduplicated.

    A create alerts with the call's own values; a salary update alerts once per stored employee row
    of its id, carrying that row's other columns and the new salary.
    """
    c = calls(db["employee_change"], ["create", "set_salary"]).where(F.col("salary") > threshold)
    creates = c.where(F.col("op") == "create").select("seq", *EMPLOYEE_COLUMNS)
    updates = (
        c.where(F.col("op") == "set_salary").select("seq", "emp_id", F.col("salary").alias("__new"))
        .join(db["employee"].drop("salary"), "emp_id")
        .select("seq", "emp_id", "emp_name", "weekly_hours", "dept_id", F.col("__new").alias("salary"))
    )
    return creates.unionByName(updates)


SALARY_ALERTS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, lower(trim(op)) AS op, emp_id, emp_name, weekly_hours, dept_id, salary
           FROM employee_change WHERE lower(trim(op)) IN ('create', 'set_salary') AND salary > 5000)
SELECT seq, emp_id, emp_name, weekly_hours, dept_id, salary FROM c WHERE op = 'create'
UNION ALL
SELECT c.seq, e.emp_id, e.emp_name, e.weekly_hours, e.dept_id, c.salary
FROM c JOIN employee e ON e.emp_id = c.emp_id WHERE c.op = 'set_salary'
"""


def delete_departments(db: Db) -> Outcome:
    """Department delete calls: refused while employees or involvements refer to the department.

    A delete changes neither of these tables, so every call is judged against the stored ones.  A call for a
    department that isn't there is accepted and removes nothing.
    """
    used = db["employee"].select("dept_id").union(db["involvement"].select("dept_id"))
    held = _flag(db["department"].join(used, "dept_id", "left_semi"), "dept_id", "held")
    c = calls(db["department_change"], ["delete"]).select("seq", "dept_id")
    c = c.join(held, c.dept_id == F.col("held"), "left")
    verdicts = with_verdict(c, [("has_dependents", -2292, F.col("__is_held"))]).select("seq", "dept_id", "accepted", "rule", "code")
    gone = verdicts.where("accepted").select("dept_id").distinct()
    return Outcome(verdicts, {"department": db["department"].join(gone, "dept_id", "left_anti").select(*db["department"].columns)})


DELETE_DEPARTMENTS_SQL = """
SELECT seq, dept_id, NOT held AS accepted, CASE WHEN held THEN 'has_dependents' END AS rule, CASE WHEN held THEN -2292 END AS code
FROM (SELECT DISTINCT seq, dept_id,
             dept_id IN (SELECT dept_id FROM department)
             AND (dept_id IN (SELECT dept_id FROM employee WHERE dept_id IS NOT NULL)
                  OR dept_id IN (SELECT dept_id FROM involvement WHERE dept_id IS NOT NULL)) AS held
      FROM department_change WHERE lower(trim(op)) = 'delete')
"""
