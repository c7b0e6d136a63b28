"""The smallest raises for heads, against raising them step by step until nobody needs more."""

import random
from decimal import Decimal

import pytest

from tables import data_dir, rows_of
from tablewarden.plans import head_pay, loadable
from tablewarden.sources.schemas import DEPARTMENT, EMPLOYEE
from tablewarden.sources.tables import load_db


def raise_step_by_step(employees, departments, step=500):
    """``employees``: (emp_id, dept_id, salary); ``departments``: (dept_id, head_id)."""
    head = dict(departments)
    dept = {e: d for e, d, _ in employees}
    old = {e: s for e, _, s in employees}
    boss = {e: head.get(d) if head.get(d) != e and old[e] is not None and old.get(head.get(d)) is not None else None for e, d in dept.items()}
    stuck = set()
    for e in boss:
        at = boss[e]
        for _ in range(len(set(head.values())) + 1):
            if at is None or at == e:
                break
            at = boss[at]
        if at == e:
            stuck.add(e)
    new, todo = dict(old), list(boss)
    while todo:
        e = todo.pop()
        b = boss[e]
        if b is None or b in stuck:
            continue
        if new[b] <= new[e]:
            new[b] += step * ((new[e] - new[b]) // step + 1)
            todo.append(b)
    heads = {h for h in head.values() if h is not None}
    return sorted(((h, old[h], None if h in stuck else new[h]) for h in heads), key=repr), new


def tables(spark, employees, departments):
    return {
        "employee": spark.createDataFrame([(e, "n", 1, d, s) for e, d, s in employees], EMPLOYEE),
        "department": spark.createDataFrame([(d, "n", h) for d, h in departments], DEPARTMENT),
    }


def test_raises_pass_up_chains(spark):
    rng, d = random.Random(3), Decimal
    # A chain of 60 heads, two heads of each other's departments, a head without salary, and a crowd of others.
    departments = [(i, i) for i in range(1, 101)]
    employees = [(i, i + 1 if i < 60 else None, d(rng.randrange(100000, 900000)) / 100) for i in range(1, 61)]
    employees += [(61, 62, d(900)), (62, 61, d(800)), (63, 62, d(100)), (64, 63, None), (65, 64, d(5000)), (66, 65, d(5000))]
    employees += [(i, rng.choice([None, *range(60, 101)]), d(rng.randrange(1000, 9000))) for i in range(67, 101)]
    employees += [(i, rng.randrange(1, 101), rng.choice([None, d(rng.randrange(1000, 9000))])) for i in range(101, 400)]
    settled, rows = head_pay.settle_head_pay(tables(spark, employees, departments))
    want, new = raise_step_by_step(employees, departments)
    assert rows_of(settled) == want
    assert rows_of(rows.select("emp_id", "salary")) == sorted(new.items(), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_heads(spark, folder):
    db = load_db(spark, data_dir(folder), ["employee", "department"])
    marked = loadable.mark_loadable(db)
    employees = [tuple(r) for r in marked["employee"].where("loadable").select("emp_id", "dept_id", "salary").collect()]
    departments = [tuple(r) for r in marked["department"].where("loadable").select("dept_id", "head_id").collect()]
    assert rows_of(head_pay.settle_head_pay(db)[0]) == raise_step_by_step(employees, departments)[0]
