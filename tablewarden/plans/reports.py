"""Staffing reports: who is overloaded, who is underpaid, which departments carry too many projects.

Each report takes ``db`` (table name -> DataFrame) and returns a DataFrame.  Sums are aggregated per
key before any join, so joins see one row per key; all sums of hours are BIGINT.
Each ``*_SQL`` constant states the same result in plain SQL over the tables, for cross-checking.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.relational import anti_join_not_in, others_max, top_two

Db = Mapping[str, DataFrame]
EMPLOYEE_COLUMNS = ["emp_id", "emp_name", "weekly_hours", "dept_id", "salary"]


def assigned_hours(assignment: DataFrame) -> DataFrame:
    """``emp_id``, ``total_hours``: the sum of non-NULL hours per employee, every stored row counted.

    Employees whose hours are all NULL get no row, so the total is "undefined" for them.
    """
    return (
        assignment.where(F.col("hours").isNotNull())
        .groupBy("emp_id")
        .agg(F.sum("hours").cast("bigint").alias("total_hours"))
    )


def overloaded_employees(db: Db) -> DataFrame:
    """Employee rows whose assigned hours add up to more than their weekly hours (equality is fine).

    The per-employee sums come out of the aggregate hash-partitioned by ``emp_id``, which is what the
    join needs, so only the employee side is shuffled.
    """
    emp = db["employee"].where(F.col("emp_id").isNotNull() & F.col("weekly_hours").isNotNull())
    return (
        emp.join(assigned_hours(db["assignment"]), "emp_id")
        .where(F.col("weekly_hours") < F.col("total_hours"))
        .select(*EMPLOYEE_COLUMNS)
    )


OVERLOADED_EMPLOYEES_SQL = """
SELECT e.emp_id, e.emp_name, e.weekly_hours, e.dept_id, e.salary
FROM employee e
JOIN (SELECT emp_id, SUM(hours) AS t FROM assignment WHERE hours IS NOT NULL GROUP BY emp_id) a
  ON a.emp_id = e.emp_id
WHERE e.weekly_hours < a.t
"""


def employee_workload(db: Db) -> DataFrame:
    """Each distinct (emp_id, weekly_hours) with the employee's total assigned hours (NULL if none)."""
    pairs = db["employee"].select("emp_id", "weekly_hours").distinct()
    totals = db["assignment"].groupBy("emp_id").agg(F.sum("hours").cast("bigint").alias("total_hours"))
    return pairs.join(totals, "emp_id", "left").select("emp_id", "weekly_hours", "total_hours")


EMPLOYEE_WORKLOAD_SQL = """
SELECT p.emp_id, p.weekly_hours, CAST(t.total_hours AS BIGINT) AS total_hours
FROM (SELECT DISTINCT emp_id, weekly_hours FROM employee) p
LEFT JOIN (SELECT emp_id, SUM(hours) AS total_hours FROM assignment GROUP BY emp_id) t
  ON t.emp_id = p.emp_id
"""


def overloaded_leads(db: Db, limit: int = 3) -> DataFrame:
    """Leads (NULL as one group) of more than ``limit`` project rows."""
    return (
        db["project"].groupBy("lead_id").agg(F.count(F.lit(1)).alias("n_projects")).where(F.col("n_projects") > limit)
    )


OVERLOADED_LEADS_SQL = """
SELECT lead_id, COUNT(*) AS n_projects FROM project GROUP BY lead_id HAVING COUNT(*) > 3
"""


def _involvement_counts(db: Db) -> DataFrame:
    return db["involvement"].groupBy("dept_id").agg(F.count(F.lit(1)).alias("n_projects"))


def overloaded_departments(db: Db, limit: int = 3) -> DataFrame:
    """Departments with more than ``limit`` involvement rows."""
    return _involvement_counts(db).where(F.col("n_projects") > limit)


OVERLOADED_DEPARTMENTS_SQL = """
SELECT dept_id, COUNT(*) AS n_projects FROM involvement GROUP BY dept_id HAVING COUNT(*) > 3
"""


def underloaded_departments(db: Db, limit: int = 3) -> DataFrame:
    """Departments with at least one and fewer than ``limit`` involvement rows."""
    return _involvement_counts(db).where((F.col("n_projects") >= 1) & (F.col("n_projects") < limit))


UNDERLOADED_DEPARTMENTS_SQL = """
SELECT dept_id, COUNT(*) AS n_projects FROM involvement GROUP BY dept_id HAVING COUNT(*) BETWEEN 1 AND 2
"""


def department_max_salary(employee: DataFrame) -> DataFrame:
    """``dept_id``, ``max_salary``: the best non-NULL salary among each department's rows."""
    return (
        employee.where(F.col("dept_id").isNotNull() & F.col("salary").isNotNull())
        .groupBy("dept_id")
        .agg(F.max("salary").alias("max_salary"))
    )


def head_pairs(department: DataFrame) -> DataFrame:
    """Distinct ``(dept_id, head_id)`` with a non-NULL head."""
    return department.where(F.col("head_id").isNotNull()).select("dept_id", "head_id").distinct()


def head_salaries(employee: DataFrame) -> DataFrame:
    """Distinct ``(head_id, salary)`` pairs of employee rows with a salary, keyed for a join on heads."""
    return (
        employee.where(F.col("emp_id").isNotNull() & F.col("salary").isNotNull())
        .select(F.col("emp_id").alias("head_id"), "salary")
        .distinct()
    )


def underpaid_heads(db: Db) -> DataFrame:
    """Heads paid no more than the best-paid member of the department they head, the head included.

    As in the original report the head's own salary is part of the maximum, so every salaried head
    who belongs to the department they head is listed; ``underpaid_heads_strict`` leaves it out.
    """
    return (
        head_pairs(db["department"])
        .join(department_max_salary(db["employee"]), "dept_id")
        .join(head_salaries(db["employee"]), "head_id")
        .where(F.col("salary") <= F.col("max_salary"))
        .select("dept_id", "head_id", "salary")
        .distinct()
    )


UNDERPAID_HEADS_SQL = """
SELECT DISTINCT d.dept_id, d.head_id, e.salary
FROM department d
JOIN employee e ON e.emp_id = d.head_id
JOIN (SELECT dept_id, MAX(salary) AS m FROM employee GROUP BY dept_id) m ON m.dept_id = d.dept_id
WHERE e.salary IS NOT NULL AND e.salary <= m.m
"""


def underpaid_heads_strict(db: Db) -> DataFrame:
    """Heads paid no more than some other member of the department they head.

    The best salary "over the others" comes from each department's two best-paid employees, so no
    department is compared pair by pair.
    """
    tops = top_two(db["employee"], "dept_id", "emp_id", "salary")
    return (
        head_pairs(db["department"])
        .join(tops, "dept_id")
        .withColumn("peer_max", others_max(F.col("head_id")))
        .join(head_salaries(db["employee"]), "head_id")
        .where(F.col("salary") <= F.col("peer_max"))
        .select("dept_id", "head_id", "salary")
        .distinct()
    )


UNDERPAID_HEADS_STRICT_SQL = """
SELECT DISTINCT d.dept_id, d.head_id, e.salary
FROM department d
JOIN employee e ON e.emp_id = d.head_id
WHERE e.salary IS NOT NULL
  AND e.salary <= (SELECT MAX(o.salary) FROM employee o WHERE o.dept_id = d.dept_id AND o.emp_id <> d.head_id)
"""


def ordinary_staff(db: Db) -> DataFrame:
    """Employees who are neither a lead nor a head, with SQL ``NOT IN`` semantics on NULLs."""
    emp = db["employee"].where(F.col("emp_id").isNotNull())
    emp = anti_join_not_in(emp, "emp_id", db["project"], "lead_id")
    return anti_join_not_in(emp, "emp_id", db["department"], "head_id").select(*EMPLOYEE_COLUMNS)


ORDINARY_STAFF_SQL = """
SELECT emp_id, emp_name, weekly_hours, dept_id, salary FROM employee
WHERE emp_id IS NOT NULL
  AND emp_id NOT IN (SELECT lead_id FROM project)
  AND emp_id NOT IN (SELECT head_id FROM department)
"""


def peer_max_salary(db: Db) -> DataFrame:
    """For each (emp_id, dept_id), the best salary among the department's other employees."""
    emp = db["employee"]
    pairs = emp.where(F.col("emp_id").isNotNull() & F.col("dept_id").isNotNull()).select("emp_id", "dept_id").distinct()
    tops = top_two(emp, "dept_id", "emp_id", "salary")
    return pairs.join(tops, "dept_id", "left").select(
        "emp_id", "dept_id", others_max(F.col("emp_id")).alias("peer_max_salary")
    )


PEER_MAX_SALARY_SQL = """
SELECT p.emp_id, p.dept_id,
       (SELECT MAX(o.salary) FROM employee o WHERE o.dept_id = p.dept_id AND o.emp_id <> p.emp_id) AS peer_max_salary
FROM (SELECT DISTINCT emp_id, dept_id FROM employee WHERE emp_id IS NOT NULL AND dept_id IS NOT NULL) p
"""


def misplaced_heads(db: Db) -> DataFrame:
    """Heads whose own employee row sits in another department (or in none)."""
    heads = head_pairs(db["department"])
    emp = db["employee"].select(F.col("emp_id").alias("head_id"), F.col("dept_id").alias("head_dept_id"))
    return (
        heads.join(emp, "head_id")
        .where(F.col("head_dept_id").isNull() | (F.col("head_dept_id") != F.col("dept_id")))
        .select("dept_id", "head_id", "head_dept_id")
        .distinct()
    )


MISPLACED_HEADS_SQL = """
SELECT DISTINCT d.dept_id, d.head_id, e.dept_id AS head_dept_id
FROM department d JOIN employee e ON e.emp_id = d.head_id
WHERE e.dept_id IS NULL OR e.dept_id <> d.dept_id
"""


def multi_department_heads(db: Db) -> DataFrame:
    """Employees heading two or more distinct departments."""
    return (
        head_pairs(db["department"])
        .groupBy("head_id")
        .agg(F.count(F.lit(1)).alias("n_departments"))
        .where(F.col("n_departments") >= 2)
    )


MULTI_DEPARTMENT_HEADS_SQL = """
SELECT head_id, COUNT(DISTINCT dept_id) AS n_departments FROM department
WHERE head_id IS NOT NULL GROUP BY head_id HAVING COUNT(DISTINCT dept_id) >= 2
"""


# ---------------------------------------------------------------------------------- profiles


def department_health(db: Db) -> DataFrame:
    """Per department: staff, overloaded staff, involvement rows and whether its head is underpaid."""
    emp, dept = db["employee"], db["department"]
    totals = assigned_hours(db["assignment"])
    staff = emp.where(F.col("emp_id").isNotNull() & F.col("dept_id").isNotNull()).join(totals, "emp_id", "left")
    per_dept = staff.groupBy("dept_id").agg(
        F.count_distinct("emp_id").alias("n_employees"),
        F.count_distinct(F.when(F.col("weekly_hours") < F.col("total_hours"), F.col("emp_id"))).alias("n_overloaded"),
    )
    inv = db["involvement"].groupBy("dept_id").agg(F.count(F.lit(1)).alias("n_projects"))
    underpaid = underpaid_heads(db).select("dept_id").distinct().withColumn("head_underpaid", F.lit(True))
    ids = dept.select("dept_id").distinct()
    return ids.join(per_dept, "dept_id", "left").join(inv, "dept_id", "left").join(underpaid, "dept_id", "left").select(
        "dept_id",
        F.coalesce(F.col("n_employees"), F.lit(0)).cast("bigint").alias("n_employees"),
        F.coalesce(F.col("n_overloaded"), F.lit(0)).cast("bigint").alias("n_overloaded"),
        F.coalesce(F.col("n_projects"), F.lit(0)).cast("bigint").alias("n_projects"),
        F.coalesce(F.col("head_underpaid"), F.lit(False)).alias("head_underpaid"),
    )


DEPARTMENT_HEALTH_SQL = f"""
WITH t AS (SELECT emp_id, SUM(hours) AS t FROM assignment WHERE hours IS NOT NULL GROUP BY emp_id),
s AS (SELECT e.dept_id, COUNT(DISTINCT e.emp_id) AS n_employees,
             COUNT(DISTINCT CASE WHEN e.weekly_hours < t.t THEN e.emp_id END) AS n_overloaded
      FROM employee e LEFT JOIN t ON t.emp_id = e.emp_id
      WHERE e.emp_id IS NOT NULL AND e.dept_id IS NOT NULL GROUP BY e.dept_id),
i AS (SELECT dept_id, COUNT(*) AS n FROM involvement GROUP BY dept_id),
u AS (SELECT DISTINCT dept_id FROM ({UNDERPAID_HEADS_SQL}))
SELECT d.dept_id, CAST(COALESCE(s.n_employees, 0) AS BIGINT) AS n_employees,
       CAST(COALESCE(s.n_overloaded, 0) AS BIGINT) AS n_overloaded,
       CAST(COALESCE(i.n, 0) AS BIGINT) AS n_projects, u.dept_id IS NOT NULL AS head_underpaid
FROM (SELECT DISTINCT dept_id FROM department) d
LEFT JOIN s ON s.dept_id = d.dept_id LEFT JOIN i ON i.dept_id = d.dept_id LEFT JOIN u ON u.dept_id = d.dept_id
"""


def employee_profile(db: Db) -> DataFrame:
    """Per employee id: assignments, assigned hours, projects led, departments headed, overload flag."""
    emp = db["employee"].where(F.col("emp_id").isNotNull())
    a = db["assignment"].groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("n_assignments"), F.sum("hours").cast("bigint").alias("total_hours")
    )
    led = db["project"].where(F.col("lead_id").isNotNull()).groupBy(F.col("lead_id").alias("emp_id")).agg(
        F.count(F.lit(1)).alias("projects_led")
    )
    headed = db["department"].where(F.col("head_id").isNotNull()).groupBy(F.col("head_id").alias("emp_id")).agg(
        F.count_distinct("dept_id").alias("departments_headed")
    )
    caps = emp.groupBy("emp_id").agg(F.min("weekly_hours").alias("__cap"))
    return caps.join(a, "emp_id", "left").join(led, "emp_id", "left").join(headed, "emp_id", "left").select(
        "emp_id",
        F.coalesce(F.col("n_assignments"), F.lit(0)).cast("bigint").alias("n_assignments"),
        "total_hours",
        F.coalesce(F.col("projects_led"), F.lit(0)).cast("bigint").alias("projects_led"),
        F.coalesce(F.col("departments_headed"), F.lit(0)).cast("bigint").alias("departments_headed"),
        F.coalesce(F.col("__cap") < F.col("total_hours"), F.lit(False)).alias("overloaded"),
    )


EMPLOYEE_PROFILE_SQL = """
WITH a AS (SELECT emp_id, COUNT(*) AS n, SUM(hours) AS t FROM assignment GROUP BY emp_id),
l AS (SELECT lead_id, COUNT(*) AS n FROM project WHERE lead_id IS NOT NULL GROUP BY lead_id),
h AS (SELECT head_id, COUNT(DISTINCT dept_id) AS n FROM department WHERE head_id IS NOT NULL GROUP BY head_id),
e AS (SELECT emp_id, MIN(weekly_hours) AS cap FROM employee WHERE emp_id IS NOT NULL GROUP BY emp_id)
SELECT e.emp_id, CAST(COALESCE(a.n, 0) AS BIGINT) AS n_assignments, CAST(a.t AS BIGINT) AS total_hours,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS projects_led, CAST(COALESCE(h.n, 0) AS BIGINT) AS departments_headed,
       COALESCE(e.cap < a.t, FALSE) AS overloaded
FROM e LEFT JOIN a ON a.emp_id = e.emp_id LEFT JOIN l ON l.lead_id = e.emp_id LEFT JOIN h ON h.head_id = e.emp_id
"""


def lead_workload(db: Db) -> DataFrame:
    """Per lead: projects led, distinct people assigned to them, and the hours on them.

    Assignments are summed per project first, then per lead, so the General Overhead project's
    many rows collapse before the join; only the distinct assignee count needs the raw pairs.
    """
    projects = db["project"].where(F.col("lead_id").isNotNull()).select("lead_id", "proj_id").distinct()
    a = db["assignment"]
    per_proj = a.groupBy("proj_id").agg(F.sum("hours").alias("__h"))
    people = a.select("proj_id", "emp_id").distinct().join(projects, "proj_id").select("lead_id", "emp_id").distinct()
    n_people = people.groupBy("lead_id").agg(F.count(F.lit(1)).alias("n_assignees"))
    hours = projects.join(per_proj, "proj_id", "left").groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("n_projects"), F.sum("__h").cast("bigint").alias("total_hours")
    )
    return hours.join(n_people, "lead_id", "left").select(
        "lead_id", "n_projects", F.coalesce(F.col("n_assignees"), F.lit(0)).cast("bigint").alias("n_assignees"), "total_hours"
    )


LEAD_WORKLOAD_SQL = """
WITH p AS (SELECT DISTINCT lead_id, proj_id FROM project WHERE lead_id IS NOT NULL)
SELECT p.lead_id, CAST(COUNT(DISTINCT p.proj_id) AS BIGINT) AS n_projects,
       CAST(COUNT(DISTINCT a.emp_id) AS BIGINT) AS n_assignees, CAST(SUM(a.hours) AS BIGINT) AS total_hours
FROM p LEFT JOIN assignment a ON a.proj_id = p.proj_id
GROUP BY p.lead_id
"""


def project_staffing(db: Db) -> DataFrame:
    """Per project: people assigned, hours, departments involved, and whether its lead is a known employee."""
    ids = db["project"].select("proj_id").distinct()
    a = db["assignment"].groupBy("proj_id").agg(
        F.count_distinct("emp_id").alias("n_assignees"), F.sum("hours").cast("bigint").alias("total_hours")
    )
    i = db["involvement"].groupBy("proj_id").agg(F.count_distinct("dept_id").alias("n_departments"))
    known = db["employee"].where(F.col("emp_id").isNotNull()).select(F.col("emp_id").alias("lead_id")).distinct()
    led = db["project"].join(known, "lead_id", "left_semi").select("proj_id").distinct().withColumn("lead_known", F.lit(True))
    return ids.join(a, "proj_id", "left").join(i, "proj_id", "left").join(led, "proj_id", "left").select(
        "proj_id",
        F.coalesce(F.col("n_assignees"), F.lit(0)).cast("bigint").alias("n_assignees"),
        "total_hours",
        F.coalesce(F.col("n_departments"), F.lit(0)).cast("bigint").alias("n_departments"),
        F.coalesce(F.col("lead_known"), F.lit(False)).alias("lead_known"),
    )


PROJECT_STAFFING_SQL = """
WITH a AS (SELECT proj_id, COUNT(DISTINCT emp_id) AS n, SUM(hours) AS t FROM assignment GROUP BY proj_id),
i AS (SELECT proj_id, COUNT(DISTINCT dept_id) AS n FROM involvement GROUP BY proj_id),
k AS (SELECT DISTINCT proj_id FROM project WHERE lead_id IN (SELECT emp_id FROM employee))
SELECT p.proj_id, CAST(COALESCE(a.n, 0) AS BIGINT) AS n_assignees, CAST(a.t AS BIGINT) AS total_hours,
       CAST(COALESCE(i.n, 0) AS BIGINT) AS n_departments, k.proj_id IS NOT NULL AS lead_known
FROM (SELECT DISTINCT proj_id FROM project) p
LEFT JOIN a ON a.proj_id = p.proj_id LEFT JOIN i ON i.proj_id = p.proj_id LEFT JOIN k ON k.proj_id = p.proj_id
"""


def capacity_headroom(db: Db) -> DataFrame:
    """For every employee, the weekly hours still free for new assignments; negative when overbooked."""
    people = db["employee"].where(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(F.min("weekly_hours").alias("weekly_hours"))
    assigned = F.coalesce("total_hours", F.lit(0)).cast("bigint")
    return people.join(assigned_hours(db["assignment"]), "emp_id", "left").select(
        "emp_id", "weekly_hours", assigned.alias("assigned_hours"), (F.col("weekly_hours") - assigned).alias("headroom")
    )


CAPACITY_HEADROOM_SQL = """
SELECT e.emp_id, e.h AS weekly_hours, CAST(COALESCE(a.t, 0) AS BIGINT) AS assigned_hours,
       CAST(e.h - COALESCE(a.t, 0) AS BIGINT) AS headroom
FROM (SELECT emp_id, MIN(weekly_hours) AS h FROM employee WHERE emp_id IS NOT NULL GROUP BY emp_id) e
LEFT JOIN (SELECT emp_id, SUM(hours) AS t FROM assignment GROUP BY emp_id) a ON a.emp_id = e.emp_id
"""


def head_pay_by_department(db: Db) -> DataFrame:
    """For each department and head, whether the head earns more than every other member, and by how much."""
    pay = head_salaries(db["employee"]).groupBy("head_id").agg(F.min("salary").alias("head_salary"))
    tops = top_two(db["employee"], "dept_id", "emp_id", "salary")
    pairs = db["department"].select("dept_id", "head_id").distinct().join(tops, "dept_id", "left").join(pay, "head_id", "left")
    peers = F.when(F.col("head_id").isNotNull(), others_max(F.col("head_id")))
    out_earns = F.when(F.col("head_salary").isNotNull(), F.coalesce(F.col("head_salary") > F.col("peer_max_salary"), F.lit(True)))
    return pairs.withColumn("peer_max_salary", peers).select(
        "dept_id", "head_id", "head_salary", "peer_max_salary",
        (F.col("head_salary") - F.col("peer_max_salary")).alias("margin"), out_earns.alias("out_earns"),
    )


HEAD_PAY_BY_DEPARTMENT_SQL = """
SELECT *, head_salary - peer_max_salary AS margin,
       CASE WHEN head_salary IS NOT NULL THEN COALESCE(head_salary > peer_max_salary, TRUE) END AS out_earns
FROM (SELECT d.dept_id, d.head_id,
             (SELECT MIN(salary) FROM employee e WHERE e.emp_id = d.head_id) AS head_salary,
             (SELECT MAX(salary) FROM employee o WHERE o.dept_id = d.dept_id AND o.emp_id <> d.head_id) AS peer_max_salary
      FROM (SELECT DISTINCT dept_id, head_id FROM department) d)
"""
