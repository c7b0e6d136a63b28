import pytest

from tables import data_dir, duck_rows, rows_of
from tablewarden import jobs
from tablewarden.plans import merges

CASES = [
    ("merge_assignment_calls", merges.MERGE_ASSIGNMENT_CALLS_SQL),
    ("merge_employee_calls", merges.MERGE_EMPLOYEE_CALLS_SQL),
    ("publish_if_clean", merges.PUBLISH_IF_CLEAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    got = rows_of(getattr(jobs, name)(spark, data_dir(folder)))
    assert got == duck_rows(sql, data_dir(folder))


def test_merge_employee_calls_follows_each_call(spark):
    from decimal import Decimal
    from models import calls, load

    t = load(data_dir("odd"))
    rows = [dict(r) for r in t["employee"]]
    for c in calls(t["employee_change"], {"create", "delete", "set_salary", "set_weekly_hours"}):
        x = c["emp_id"]
        if x is None:
            continue
        if c["op"] == "create":
            rows = [r for r in rows if r["emp_id"] != x]
            rows.append({k: c[k] for k in ("emp_id", "emp_name", "weekly_hours", "dept_id", "salary")})
        elif c["op"] == "delete":
            rows = [r for r in rows if r["emp_id"] != x]
        else:
            col = "salary" if c["op"] == "set_salary" else "weekly_hours"
            for r in rows:
                if r["emp_id"] == x:
                    r[col] = c[col]
    expected = sorted((tuple(r.values()) for r in rows), key=repr)
    got = rows_of(jobs.merge_employee_calls(spark, data_dir("odd")))
    norm = [tuple(v.quantize(Decimal("0.01")) if isinstance(v, Decimal) else v for v in r) for r in expected]
    assert got == sorted(norm, key=repr)
