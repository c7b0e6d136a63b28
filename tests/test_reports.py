import pytest

from tables import data_dir, duck_rows, rows_of
from tablewarden import jobs
from tablewarden.plans import reports

CASES = [
    ("overloaded_employees", reports.OVERLOADED_EMPLOYEES_SQL),
    ("employee_workload", reports.EMPLOYEE_WORKLOAD_SQL),
    ("overloaded_leads", reports.OVERLOADED_LEADS_SQL),
    ("overloaded_departments", reports.OVERLOADED_DEPARTMENTS_SQL),
    ("underloaded_departments", reports.UNDERLOADED_DEPARTMENTS_SQL),
    ("underpaid_heads", reports.UNDERPAID_HEADS_SQL),
    ("underpaid_heads_strict", reports.UNDERPAID_HEADS_STRICT_SQL),
    ("ordinary_staff", reports.ORDINARY_STAFF_SQL),
    ("peer_max_salary", reports.PEER_MAX_SALARY_SQL),
    ("misplaced_heads", reports.MISPLACED_HEADS_SQL),
    ("capacity_headroom", reports.CAPACITY_HEADROOM_SQL),
    ("head_pay_by_department", reports.HEAD_PAY_BY_DEPARTMENT_SQL),
    ("multi_department_heads", reports.MULTI_DEPARTMENT_HEADS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, sql):
    got = rows_of(getattr(jobs, name)(spark, data_dir(folder)))
    assert got == duck_rows(sql, data_dir(folder))
