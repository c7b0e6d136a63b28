"""Chains of references, and the reporting lines built on them, against walks from row to row."""

import random

import pytest

from tables import data_dir, rows_of
from tablewarden.operators.chains import follow_chains, name_circles
from tablewarden.plans import lines, loadable
from tablewarden.sources.schemas import DEPARTMENT, EMPLOYEE
from tablewarden.sources.tables import load_db


def walk(start, up):
    """The nodes met after ``start``, and whether the walk ends."""
    met, at = {}, up.get(start)
    while at is not None and at not in met:
        met[at] = True
        at = up.get(at)
    return list(met), at is None


def expected_lines(employees, departments):
    head = dict(departments)
    up = {e: head.get(d) if head.get(d) != e else None for e, d in employees}
    team = dict.fromkeys(up, 0)
    rows = []
    for e in up:
        met, ends = walk(e, up)
        for m in set(met) - {e}:
            team[m] += 1
        rows.append((e, up[e], len(met) if ends else None, ([e] + met)[-1] if ends else None))
    return sorted(((*r, team[r[0]]) for r in rows), key=repr)


def test_chains_and_circles(spark):
    rng = random.Random(5)
    # A chain of 1,000, circles of 1, 2 and 7 with tails, and random links.
    up = {i: i + 1 for i in range(1000)} | {1000: None, 2000: 2000, 2001: 2002, 2002: 2001, 2003: 2001}
    up |= {3000 + i: 3000 + (i + 1) % 7 for i in range(7)} | {3100 + i: 3099 + i if i else 3003 for i in range(40)}
    up |= {5000 + i: rng.choice([None, *range(5000, 5200)]) for i in range(200)}
    nodes = spark.createDataFrame([(k, v, 1) for k, v in up.items()], "id long, next long, weight int")
    found = {r.id: r for r in follow_chains(nodes).collect()}
    rings = {n for n in up if n in walk(n, up)[0]}
    below = dict.fromkeys(up, 1)
    for n in up:
        met, ends = walk(n, up)
        assert found[n].steps == (len(met) if ends else None)
        assert found[n].last == ([n] + met)[-1] if ends else found[n].last in rings
        for m in met:
            below[m] += 1
    assert all(found[n].total == below[n] for n in up if n not in rings)
    assert {r.last for r in found.values() if r.steps is None} == rings
    named = dict(map(tuple, name_circles(nodes.where(nodes.id.isin(list(rings)))).collect()))
    assert named == {n: min(walk(n, up)[0]) for n in rings}


def test_small_company(spark):
    # 1 and 2 head each other's departments, 3 reports to 1; 4 heads the own one, above 5, above 6; 7 has none; 8's is missing.
    employees = [(1, 20), (2, 10), (3, 10), (4, 30), (5, 30), (6, 40), (7, None), (8, 99), (9, 50), (10, 60)]
    departments = [(10, 1), (20, 2), (30, 4), (40, 5), (50, None), (60, 8)]
    db = {
        "employee": spark.createDataFrame([(e, "n", 1, d, None) for e, d in employees], EMPLOYEE),
        "department": spark.createDataFrame([(d, "n", h) for d, h in departments], DEPARTMENT),
    }
    assert rows_of(lines.reporting_lines(db)) == expected_lines([e for e in employees if e[0] not in (8, 10)], departments[:-1])
    empty = {name: table.limit(0) for name, table in db.items()}
    assert rows_of(lines.reporting_lines(empty)) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_company(spark, folder):
    db = load_db(spark, data_dir(folder), ["employee", "department"])
    marked = loadable.mark_loadable(db)
    employees = [tuple(r) for r in marked["employee"].where("loadable").select("emp_id", "dept_id").collect()]
    departments = [tuple(r) for r in marked["department"].where("loadable").select("dept_id", "head_id").collect()]
    assert rows_of(lines.reporting_lines(db)) == expected_lines(employees, departments)
