import pytest

from tables import data_dir, duck_rows, pandas_tables, rows_of
from tablewarden import jobs
from tablewarden.plans import repairs

CASES = [
    ("salary_by_role", repairs.SALARY_BY_ROLE_SQL),
    ("reduce_hours_once", repairs.REDUCE_HOURS_ONCE_SQL),
    ("raise_weekly_hours", repairs.RAISE_WEEKLY_HOURS_SQL),
    ("clear_overloaded_leads", repairs.CLEAR_OVERLOADED_LEADS_SQL),
    ("raise_underpaid_heads", repairs.RAISE_UNDERPAID_HEADS_SQL),
    ("reassign_projects", repairs.REASSIGN_PROJECTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_repair_matches_sql(spark, folder, name, sql):
    got = rows_of(getattr(jobs, name)(spark, data_dir(folder)))
    assert got == duck_rows(sql, data_dir(folder))


def loop_reduce(hours_by_emp, caps):
    """The repair loop run literally, one round at a time."""
    out = {}
    for emp, rows in hours_by_emp.items():
        rows = list(rows)
        cap = caps.get(emp)
        while cap is not None:
            total = sum(h for h in rows if h is not None)
            if not cap < total:
                break
            changed = False
            for i, h in enumerate(rows):
                if h is not None and h > 0:
                    rows[i] = h - 1
                    changed = True
            if not changed:
                break
        out[emp] = rows
    return out


def test_reduce_hours_to_fit_examples(spark):
    db = {
        "employee": spark.createDataFrame(
            [(1, "a", 35, 1, None), (2, "b", 29, 1, None), (3, "c", None, 1, None), (4, "d", 10, 1, None), (4, "d", 12, 1, None)],
            "emp_id bigint, emp_name string, weekly_hours bigint, dept_id bigint, salary decimal(18,2)",
        ),
        "assignment": spark.createDataFrame(
            [(1, 1, 20), (1, 2, 20), (1, 3, 1), (2, 1, 10), (2, 2, 10), (2, 3, 10), (3, 1, 99),
             (4, 1, 8), (4, 2, None), (4, 3, -3), (4, 4, 0), (4, 5, 9), (5, 1, 50)],
            "emp_id bigint, proj_id bigint, hours bigint",
        ),
    }
    got = sorted(tuple(r) for r in repairs.reduce_hours_to_fit(db).collect())
    assert got == sorted([
        (1, 1, 17), (1, 2, 17), (1, 3, 0), (2, 1, 9), (2, 2, 9), (2, 3, 9), (3, 1, 99),
        (4, 1, 6), (4, 2, None), (4, 3, -3), (4, 4, 0), (4, 5, 7), (5, 1, 50),
    ], key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reduce_hours_to_fit_matches_loop(spark, folder):
    t = pandas_tables(data_dir(folder))
    emp, asg = t["employee"], t["assignment"]
    caps = emp.dropna(subset=["emp_id", "weekly_hours"]).groupby("emp_id")["weekly_hours"].min().to_dict()
    by_emp = {}
    for e, p, h in asg[["emp_id", "proj_id", "hours"]].itertuples(index=False):
        by_emp.setdefault(int(e), []).append((int(p), None if h != h else int(h)))
    final = loop_reduce({e: [h for _, h in rows] for e, rows in by_emp.items()}, {int(k): int(v) for k, v in caps.items()})
    expected = sorted(((e, p, h) for e, rows in by_emp.items() for (p, _), h in zip(rows, final[e])), key=repr)
    got = sorted((tuple(r) for r in jobs.reduce_hours_to_fit(spark, data_dir(folder)).collect()), key=repr)
    assert got == expected


def test_staffing_repair_run_leaves_nobody_overloaded(spark):
    from tablewarden.plans import reports
    from tablewarden.sources.tables import load_db

    db = load_db(spark, data_dir("odd"), ["employee", "department", "project", "assignment", "involvement"])
    after = repairs.staffing_repair_run(db)
    assert reports.overloaded_employees(after).count() == 0
    assert after["project"].where("lead_id IS NOT NULL").groupBy("lead_id").count().where("count > 3").count() == 0
    for name in after:
        assert after[name].count() == db[name].count()
    summary = {r.table_name: r.rows_changed for r in repairs.repair_summary(db, after).collect()}
    assert summary["department"] == 0 and summary["assignment"] > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("chunk_rows", [7, 1_000_000])
def test_reassign_excess_projects_matches_walk(spark, folder, chunk_rows):
    from models import load, reassign_excess
    from tablewarden.plans.reassign import reassign_excess_projects
    from tablewarden.sources.tables import load_db

    expected = sorted(reassign_excess(load(data_dir(folder))), key=repr)
    got = reassign_excess_projects(load_db(spark, data_dir(folder), ["involvement"]), chunk_rows=chunk_rows)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected


def test_reassign_excess_projects_skips_held_projects(spark):
    from tablewarden.plans.reassign import reassign_excess_projects

    inv = spark.createDataFrame(
        [(1, 10), (1, 11), (1, 12), (1, 13), (1, 14), (1, 14), (2, 14), (3, 20), (3, 21), (4, 14), (4, 30)],
        "dept_id bigint, proj_id bigint",
    )
    got = sorted(tuple(r) for r in reassign_excess_projects({"involvement": inv}, chunk_rows=1).collect())
    # Excess of department 1: 13, 14, 14.  Slots: 2, 2, 3, 4.  Project 13 takes the first slot of
    # department 2; both 14s skip department 2 (it holds 14) and department 4, so one lands in 3 and
    # the other finds no slot and stays in department 1.
    assert got == sorted([(1, 10), (1, 11), (1, 12), (2, 13), (3, 14), (1, 14), (2, 14), (3, 20), (3, 21), (4, 14), (4, 30)])
