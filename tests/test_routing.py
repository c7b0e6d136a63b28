import random

import pytest

from models import inserts, load
from tablewarden.plans.routing import route_refused_requests
from tablewarden.sources.schemas import SCHEMAS
from tablewarden.sources.tables import load_db
from tables import data_dir

NEEDED = ["assignment_change", "assignment", "employee", "project"]


def plain(t):
    """Request by request: whom each refused one goes to, and the assignments in the end."""
    verdicts, asg = inserts(t, full=True)
    hours = {r["seq"]: r["hours"] for r in t["assignment_change"]}
    homes, caps, total = {}, {}, {}
    for e in t["employee"]:
        if e["emp_id"] is not None:
            homes.setdefault(e["emp_id"], set()).update({e["dept_id"]} - {None})
            caps[e["emp_id"]] = min((h for h in (caps.get(e["emp_id"]), e["weekly_hours"]) if h is not None), default=None)
    people = {}
    for emp, depts in homes.items():
        for d in depts:
            people.setdefault(d, set()).add(emp)
    for a in asg:
        total[a["emp_id"]] = total.get(a["emp_id"], 0) + (a["hours"] or 0)
    keys, projects, out = {(a["emp_id"], a["proj_id"]) for a in asg}, {p["proj_id"] for p in t["project"]}, []
    for seq, emp, proj, _, rule, _ in verdicts:
        if rule == "over_capacity":
            near = set().union(*(people[d] for d in homes[emp])) - {emp} if proj in projects else set()
            fits = [(total.get(x, 0) - caps[x], x) for x in near if caps[x] is not None and caps[x] - total.get(x, 0) >= hours[seq] and (x, proj) not in keys]
            to = min(fits)[1] if fits else None
            if to is not None:
                total[to] = total.get(to, 0) + hours[seq]
                keys.add((to, proj))
                asg.append({"emp_id": to, "proj_id": proj, "hours": hours[seq]})
            out.append((seq, emp, proj, hours[seq], to))
    return out, asg


def check(db, t):
    routed, assignment = route_refused_requests(db)
    want, asg = plain(t)
    assert sorted(tuple(r) for r in routed.collect()) == sorted(want, key=lambda r: r[0])
    assert sorted((tuple(r) for r in assignment.select("emp_id", "proj_id", "hours").collect()), key=repr) == sorted(((a["emp_id"], a["proj_id"], a["hours"]) for a in asg), key=repr)
    assert any(r[4] is not None for r in want) and any(r[4] is None for r in want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_routing_on_tables(spark, folder):
    check(load_db(spark, data_dir(folder), NEEDED), load(data_dir(folder)))


def test_people_in_several_departments(spark):
    rng = random.Random(5)
    t = {
        "employee": [{"emp_id": rng.randrange(14), "emp_name": "n", "weekly_hours": rng.choice([None, 10, 20, 30]), "dept_id": rng.choice([None, 1, 2, 3, 4]), "salary": None} for _ in range(26)],
        "project": [{"proj_id": p, "proj_name": "p", "lead_id": None} for p in range(9)],
        "assignment": [{"emp_id": rng.randrange(14), "proj_id": rng.randrange(9), "hours": rng.choice([None, 2, 5])} for _ in range(12)],
        "assignment_change": [{"seq": s, "ts": None, "op": "insert", "emp_id": rng.randrange(14), "proj_id": rng.choice([None, *range(11)]), "hours": rng.choice([-2, 1, 4, 9, 15])} for s in range(150)],
    }
    check({name: spark.createDataFrame([tuple(r[c] for c in SCHEMAS[name].names) for r in t[name]], SCHEMAS[name]) for name in NEEDED}, t)
