from decimal import Decimal

import pytest

from tables import data_dir, duck_rows, rows_of
from tablewarden import jobs
from tablewarden.plans import guards, reports

CASES = [
    ("purge_staff_assignments", guards.PURGE_STAFF_ASSIGNMENTS_SQL),
    ("delete_employees", guards.DELETE_EMPLOYEES_SQL),
    ("purge_orphans", guards.PURGE_ORPHANS_SQL),
    ("delete_projects", guards.DELETE_PROJECTS_SQL),
    ("guard_weekly_hours_floor", guards.GUARD_WEEKLY_HOURS_FLOOR_SQL),
    ("guard_head_pay_with_leads", guards.GUARD_HEAD_PAY_WITH_LEADS_SQL),
    ("head_pay_audit", guards.HEAD_PAY_AUDIT_SQL),
    ("head_pay_with_leads_audit", guards.HEAD_PAY_WITH_LEADS_AUDIT_SQL),
    ("delete_departments", guards.DELETE_DEPARTMENTS_SQL),
    ("salary_alerts", guards.SALARY_ALERTS_SQL),
    ("department_health", reports.DEPARTMENT_HEALTH_SQL),
    ("employee_profile", reports.EMPLOYEE_PROFILE_SQL),
    ("lead_workload", reports.LEAD_WORKLOAD_SQL),
    ("project_staffing", reports.PROJECT_STAFFING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    got = rows_of(getattr(jobs, name)(spark, data_dir(folder)))
    assert got == duck_rows(sql, data_dir(folder))


EMP = "emp_id bigint, emp_name string, weekly_hours bigint, dept_id bigint, salary decimal(18,2)"


def test_purge_staff_assignments_fails_on_null_lead(spark):
    db = {
        "employee": spark.createDataFrame([(1, "a", 35, 1, Decimal(10)), (2, "b", 35, 1, Decimal(10))], EMP),
        "project": spark.createDataFrame([(7, "p", None)], "proj_id bigint, proj_name string, lead_id bigint"),
        "department": spark.createDataFrame([(1, "d", 1)], "dept_id bigint, dept_name string, head_id bigint"),
        "assignment": spark.createDataFrame([(2, 7, 5)], "emp_id bigint, proj_id bigint, hours bigint"),
    }
    remaining, code = guards.purge_staff_assignments(db)
    assert code == -20003 and remaining.count() == 1
    db["project"] = spark.createDataFrame([(7, "p", 1)], "proj_id bigint, proj_name string, lead_id bigint")
    remaining, code = guards.purge_staff_assignments(db)
    assert code is None and remaining.count() == 0


def test_head_pay_code(spark):
    one = spark.createDataFrame([(1,)], "x int")
    assert guards.head_pay_code(one) == -20009
    assert guards.head_pay_code(one.union(one)) == -20010
    assert guards.head_pay_code(one.where("x = 0")) is None
