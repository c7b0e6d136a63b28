"""Repairs: each returns the whole repaired table, to be written as a new version.

Repairs do what the original repair statements do, including their blunt edges (all projects of an
overloaded lead are cleared, every involvement of an over-committed department moves).  They do not
run the change guards; gate them with ``publish_if_clean`` style checks when that matters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.columns import fails
from tablewarden.operators.constraints import check_primary_key
from tablewarden.operators.ordered import lineage_cut
from tablewarden.operators.relational import not_in_flags
from tablewarden.plans.reports import assigned_hours, underpaid_heads

Db = Mapping[str, DataFrame]


def _ids(df: DataFrame, col: str, name: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).select(F.col(col).alias(name)).distinct()


def salary_by_role(db: Db, head: int = 3500, lead: int = 2500, other: int = 1999) -> DataFrame:
    """Salary from role: head beats lead, lead beats other staff.

    Other staff are found with ``NOT IN``, so a single NULL lead or head anywhere means nobody takes
    the ``other`` salary and those rows keep their old one, exactly as the original update behaves.
    """
    emp = db["employee"]
    _, lead_null = not_in_flags(db["project"], "lead_id")
    _, head_null = not_in_flags(db["department"], "head_id")
    fallback = F.col("salary") if (lead_null or head_null) else F.lit(other)
    heads = _ids(db["department"], "head_id", "__head").withColumn("__is_head", F.lit(True))
    leads = _ids(db["project"], "lead_id", "__lead").withColumn("__is_lead", F.lit(True))
    joined = emp.join(heads, emp.emp_id == heads.__head, "left").join(leads, emp.emp_id == leads.__lead, "left")
    salary = (
        F.when(F.col("emp_id").isNull(), F.col("salary"))
        .when(F.col("__is_head"), F.lit(head))
        .when(F.col("__is_lead"), F.lit(lead))
    )
    salary = salary.otherwise(fallback).cast("decimal(18,2)")
    return joined.select("emp_id", "emp_name", "weekly_hours", "dept_id", salary.alias("salary"))


def _employee_caps(employee: DataFrame) -> DataFrame:
    """``emp_id``, ``cap``: the smallest non-NULL weekly hours among an employee's rows."""
    return (
        employee.where(F.col("emp_id").isNotNull() & F.col("weekly_hours").isNotNull())
        .groupBy("emp_id")
        .agg(F.min("weekly_hours").alias("cap"))
    )


def overloaded_ids(db: Db) -> DataFrame:
    """Employee ids with some row whose weekly hours are below the id's total assigned hours."""
    return (
        _employee_caps(db["employee"]).join(assigned_hours(db["assignment"]), "emp_id")
        .where(F.col("cap") < F.col("total_hours"))
        .select("emp_id")
    )


def reduce_hours_once(db: Db, step: int = 1) -> DataFrame:
    """Take ``step`` hours off every assignment of each overloaded employee, with no floor."""
    hit = overloaded_ids(db).withColumn("__hit", F.lit(True))
    a = db["assignment"]
    return a.join(hit, "emp_id", "left").select(
        "emp_id", "proj_id",
        F.when(F.col("__hit"), F.col("hours") - step).otherwise(F.col("hours")).alias("hours"),
    )


def raise_weekly_hours(db: Db, step: int = 1) -> DataFrame:
    """Add ``step`` weekly hours to each employee row whose own weekly hours are below its assigned total."""
    emp = db["employee"].join(assigned_hours(db["assignment"]), "emp_id", "left")
    over = fails(F.col("weekly_hours") < F.col("total_hours"))
    return emp.select(
        "emp_id", "emp_name",
        F.when(over, F.col("weekly_hours") + step).otherwise(F.col("weekly_hours")).alias("weekly_hours"),
        "dept_id", "salary",
    )


def rounds_to_fit(db: Db) -> DataFrame:
    """``emp_id``, ``rounds``: how many rounds of "every positive row loses one hour" an employee needs.

    With the positive hours sorted in descending order, ``P_j`` the sum of the first ``j`` and ``H`` the
    cap minus the sum of the non-positive hours, the loop stops after
    ``k = max(0, max_j ceil((P_j - H) / j))`` rounds (rows already at 0 stay there).  The maximum over
    ``j`` is only needed at the two ends of each run of equal values, so the work runs on a histogram
    of (employee, hours) counts: an aggregate, safe however many rows one employee holds, followed by
    a window over at most one row per distinct hours value.
    """
    a = db["assignment"].where(F.col("hours").isNotNull())
    caps = _employee_caps(db["employee"])
    base = a.groupBy("emp_id").agg(
        F.sum(F.when(F.col("hours") <= 0, F.col("hours")).otherwise(F.lit(0))).alias("__nonpos"),
        F.sum("hours").alias("__total"),
    )
    hist = a.where(F.col("hours") > 0).groupBy("emp_id", "hours").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy("emp_id").orderBy(F.col("hours").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (
        hist.withColumn("__cnt_end", F.sum("__c").over(w))
        .withColumn("__sum_end", F.sum(F.col("hours") * F.col("__c")).over(w))
        .withColumn("__cnt_start", F.col("__cnt_end") - F.col("__c") + 1)
        .withColumn("__sum_start", F.col("__sum_end") - F.col("hours") * (F.col("__c") - 1))
    )
    room = F.col("cap") - F.col("__nonpos")

    def ceil_div(num, den):
        return F.when(num <= 0, F.lit(0)).otherwise(F.floor((num + den - 1) / den)).cast("bigint")

    need = F.greatest(
        ceil_div(F.col("__sum_end") - room, F.col("__cnt_end")),
        ceil_div(F.col("__sum_start") - room, F.col("__cnt_start")),
    )
    return (
        runs.join(base, "emp_id").join(caps, "emp_id")
        .where(F.col("cap") < F.col("__total"))
        .groupBy("emp_id")
        .agg(F.max(need).alias("rounds"))
    )


def reduce_hours_to_fit(db: Db) -> DataFrame:
    """Lower hours round by round until nobody is overloaded, without looping over the table."""
    k = rounds_to_fit(db)
    a = db["assignment"]
    hours = F.when(
        F.col("rounds").isNotNull() & (F.col("hours") > 0), F.greatest(F.col("hours") - F.col("rounds"), F.lit(0))
    ).otherwise(F.col("hours"))
    return a.join(k, "emp_id", "left").select("emp_id", "proj_id", hours.cast("bigint").alias("hours"))


def clear_overloaded_leads(db: Db, limit: int = 3) -> DataFrame:
    """Set ``lead_id`` to NULL on every project of a lead with more than ``limit`` project rows."""
    p = db["project"]
    over = (
        p.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > limit).select("lead_id", F.lit(True).alias("__over"))
    )
    return p.join(over, "lead_id", "left").select(
        "proj_id", "proj_name", F.when(F.col("__over"), F.lit(None)).otherwise(F.col("lead_id")).cast("bigint").alias("lead_id")
    )


def raise_underpaid_heads(db: Db, amount: int = 500) -> DataFrame:
    """Add ``amount`` once to each head listed by ``underpaid_heads``, even a head of several departments."""
    heads = underpaid_heads(db).select(F.col("head_id").alias("emp_id")).distinct().withColumn("__raise", F.lit(True))
    emp = db["employee"].join(heads, "emp_id", "left")
    salary = F.when(F.col("__raise") & F.col("salary").isNotNull(), F.col("salary") + amount).otherwise(F.col("salary"))
    return emp.select("emp_id", "emp_name", "weekly_hours", "dept_id", salary.cast("decimal(18,2)").alias("salary"))


def reassign_projects(db: Db, limit: int = 3) -> DataFrame:
    """Move every involvement row of departments above ``limit`` to the lowest department with 1 to ``limit - 1``.

    The target is one scalar found by an aggregate; with no target the table is returned unchanged.
    """
    inv = db["involvement"]
    counts = inv.groupBy("dept_id").agg(F.count(F.lit(1)).alias("__n"))
    target = counts.where((F.col("__n") >= 1) & (F.col("__n") < limit)).agg(F.min("dept_id").alias("t")).first()["t"]
    if target is None:
        return inv
    over = counts.where(F.col("__n") > limit).select("dept_id", F.lit(True).alias("__over"))
    return inv.join(over, "dept_id", "left").select(
        F.when(F.col("__over"), F.lit(target)).otherwise(F.col("dept_id")).cast("bigint").alias("dept_id"), "proj_id"
    )


def duplicated_by_move(involvement_after: DataFrame) -> DataFrame:
    """Involvement rows whose key is held more than once after a move."""
    return check_primary_key(involvement_after, ["dept_id", "proj_id"])


SALARY_BY_ROLE_SQL = """
SELECT emp_id, emp_name, weekly_hours, dept_id,
       CAST(CASE WHEN emp_id IS NULL THEN salary
                 WHEN emp_id IN (SELECT head_id FROM department) THEN 3500
                 WHEN emp_id IN (SELECT lead_id FROM project) THEN 2500
                 WHEN emp_id NOT IN (SELECT lead_id FROM project)
                  AND emp_id NOT IN (SELECT head_id FROM department) THEN 1999
                 ELSE salary END AS DECIMAL(18,2)) AS salary
FROM employee
"""

_OVERLOADED_IDS_SQL = """
SELECT e.emp_id FROM employee e
JOIN (SELECT emp_id, SUM(hours) AS t FROM assignment GROUP BY emp_id) s ON s.emp_id = e.emp_id
WHERE e.weekly_hours < s.t
"""

REDUCE_HOURS_ONCE_SQL = f"""
SELECT emp_id, proj_id,
       CASE WHEN emp_id IN ({_OVERLOADED_IDS_SQL}) THEN hours - 1 ELSE hours END AS hours
FROM assignment
"""

RAISE_WEEKLY_HOURS_SQL = """
SELECT e.emp_id, e.emp_name,
       CASE WHEN e.weekly_hours < s.t THEN e.weekly_hours + 1 ELSE e.weekly_hours END AS weekly_hours,
       e.dept_id, e.salary
FROM employee e LEFT JOIN (SELECT emp_id, SUM(hours) AS t FROM assignment GROUP BY emp_id) s ON s.emp_id = e.emp_id
"""

CLEAR_OVERLOADED_LEADS_SQL = """
SELECT proj_id, proj_name,
       CASE WHEN lead_id IN (SELECT lead_id FROM project WHERE lead_id IS NOT NULL GROUP BY lead_id HAVING COUNT(*) > 3)
            THEN NULL ELSE lead_id END AS lead_id
FROM project
"""

RAISE_UNDERPAID_HEADS_SQL = """
SELECT emp_id, emp_name, weekly_hours, dept_id,
       CAST(CASE WHEN salary IS NOT NULL AND emp_id IN (
                SELECT d.head_id FROM department d
                JOIN employee h ON h.emp_id = d.head_id
                JOIN (SELECT dept_id, MAX(salary) AS m FROM employee GROUP BY dept_id) m ON m.dept_id = d.dept_id
                WHERE h.salary <= m.m)
            THEN salary + 500 ELSE salary END AS DECIMAL(18,2)) AS salary
FROM employee
"""

REASSIGN_PROJECTS_SQL = """
WITH c AS (SELECT dept_id, COUNT(*) AS n FROM involvement GROUP BY dept_id),
     t AS (SELECT MIN(dept_id) AS t FROM c WHERE n BETWEEN 1 AND 2)
SELECT CASE WHEN (SELECT t FROM t) IS NOT NULL AND dept_id IN (SELECT dept_id FROM c WHERE n > 3)
            THEN (SELECT t FROM t) ELSE dept_id END AS dept_id,
       proj_id
FROM involvement
"""


def staffing_repair_run(db: Db) -> dict[str, DataFrame]:
    """The original repair script end to end, each step reading the tables the previous step left.

    Order: salaries by role; one hour less for overloaded employees; weekly hours raised for those still
    overloaded; one hour less again; hours reduced until everybody fits; leads of more than three projects
    cleared; underpaid heads raised once; involvements of over-committed departments moved.  Each step's
    table is saved before the next one reads it.  Returns the five repaired tables; ``repair_summary``
    describes what changed.
    """
    steps = [
        ("employee", salary_by_role), ("assignment", reduce_hours_once), ("employee", raise_weekly_hours),
        ("assignment", reduce_hours_once), ("assignment", reduce_hours_to_fit), ("project", clear_overloaded_leads),
        ("employee", raise_underpaid_heads), ("involvement", reassign_projects),
    ]
    out = dict(db)
    for table, step in steps:
        out[table] = lineage_cut(step(out))
    return {name: out[name] for name in ("employee", "department", "project", "assignment", "involvement")}


def repair_summary(before: Db, after: Db) -> DataFrame:
    """Per table: rows of the new version that were not in the old one.

    "Changed" is a multiset difference (``exceptAll``), so repeated rows are counted faithfully.
    """
    out = None
    for name in ("employee", "department", "project", "assignment", "involvement"):
        old, new = before[name], after[name]
        changed = new.exceptAll(old).agg(F.count(F.lit(1)).alias("rows_changed"))
        row = changed.select(F.lit(name).alias("table_name"), F.col("rows_changed").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out
