"""Literal, row-by-row models of the ordered change operations, for comparison with the Spark jobs.

Each model walks the calls one at a time in seq order and mutates plain Python lists, exactly as the
rules read; they are slow and only meant for the small test tables.
"""

import os
from collections import defaultdict

import pyarrow.parquet as pq


def load(folder):
    names = ["employee", "department", "project", "assignment", "involvement",
             "employee_change", "assignment_change", "project_change", "involvement_change", "department_change"]
    return {n: pq.read_table(os.path.join(folder, f"{n}.parquet")).to_pylist() for n in names}


def calls(rows, ops):
    seen, out = set(), []
    for r in rows:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        op = r["op"].strip().lower()
        if op in ops:
            out.append({**r, "op": op})
    return sorted(out, key=lambda r: r["seq"])


def verdict(r, rule, code, *cols):
    return (r["seq"], *[r[c] for c in cols], rule is None, rule, code)


def salary_decrease(t):
    emp = [dict(r) for r in t["employee"]]
    out = []
    for c in calls(t["employee_change"], {"set_salary"}):
        rows = [e for e in emp if c["emp_id"] is not None and e["emp_id"] == c["emp_id"]]
        bad = c["salary"] is not None and any(e["salary"] is not None and e["salary"] > c["salary"] for e in rows)
        if not bad:
            for e in rows:
                e["salary"] = c["salary"]
        out.append(verdict(c, "salary_decrease" if bad else None, -20001 if bad else None, "emp_id"))
    return out, emp


def hours_increase(t):
    emp = [dict(r) for r in t["employee"]]
    by_id = defaultdict(list)
    for e in emp:
        by_id[e["emp_id"]].append(e)
    out = []
    for c in calls(t["employee_change"], {"set_weekly_hours"}):
        rows = by_id.get(c["emp_id"], []) if c["emp_id"] is not None else []
        new = c["weekly_hours"]
        bad = new is not None and any(e["weekly_hours"] is not None and e["weekly_hours"] < new for e in rows)
        if not bad:
            for e in rows:
                e["weekly_hours"] = new
        out.append(verdict(c, "hours_increase" if bad else None, -20002 if bad else None, "emp_id"))
    return out, emp


def set_weekly_hours(t):
    emp = [dict(r) for r in t["employee"]]
    by_id = defaultdict(list)
    for e in emp:
        by_id[e["emp_id"]].append(e)
    assigned = defaultdict(lambda: None)
    for a in t["assignment"]:
        if a["hours"] is not None:
            assigned[a["emp_id"]] = (assigned[a["emp_id"]] or 0) + a["hours"]
    out = []
    for c in calls(t["employee_change"], {"set_weekly_hours"}):
        rows = by_id.get(c["emp_id"], []) if c["emp_id"] is not None else []
        new, rule, code = c["weekly_hours"], None, None
        s = assigned[c["emp_id"]] if c["emp_id"] is not None else None
        if not rows:
            rule, code = "not_found", -20101
        elif new is not None and s is not None and new < s:
            rule, code = "below_assigned", -20112
        elif new is not None and any(e["weekly_hours"] is not None and e["weekly_hours"] < new for e in rows):
            rule, code = "hours_increase", -20102
        if rule is None:
            for e in rows:
                e["weekly_hours"] = new
        out.append(verdict(c, rule, code, "emp_id"))
    return out, emp


def _caps(t):
    caps, known = {}, set()
    for e in t["employee"]:
        if e["emp_id"] is None:
            continue
        known.add(e["emp_id"])
        if e["weekly_hours"] is not None:
            caps[e["emp_id"]] = min(caps.get(e["emp_id"], e["weekly_hours"]), e["weekly_hours"])
    return caps, known


def inserts(t, full):
    caps, known = _caps(t)
    projects = {p["proj_id"] for p in t["project"]}
    asg = [dict(r) for r in t["assignment"]]
    total = defaultdict(int)
    keys = set()
    for a in asg:
        total[a["emp_id"]] += a["hours"] or 0
        keys.add((a["emp_id"], a["proj_id"]))
    out = []
    for c in calls(t["assignment_change"], {"insert"}):
        e, p, h = c["emp_id"], c["proj_id"], c["hours"]
        rule = code = None
        if e is None or e not in known:
            rule, code = "unknown_employee", (-20999 if full else 100)
        elif h is not None and caps.get(e) is not None and total[e] + h > caps[e]:
            rule, code = "over_capacity", (-20999 if full else -20005)
        elif full and p is None:
            rule, code = "null_key", -20999
        elif full and (e, p) in keys:
            rule, code = "duplicate_key", -20999
        elif full and p not in projects:
            rule, code = "unknown_project", -20999
        if rule is None:
            asg.append({"emp_id": e, "proj_id": p, "hours": h})
            total[e] += h or 0
            keys.add((e, p))
        out.append(verdict(c, rule, code, "emp_id", "proj_id"))
    return out, asg


def hours_updates(t):
    caps, _ = _caps(t)
    asg = [dict(r) for r in t["assignment"]]
    by_key = defaultdict(list)
    total = defaultdict(int)
    for a in asg:
        by_key[(a["emp_id"], a["proj_id"])].append(a)
        total[a["emp_id"]] += a["hours"] or 0
    out = []
    for c in calls(t["assignment_change"], {"set_hours"}):
        e, p, h = c["emp_id"], c["proj_id"], c["hours"]
        rows = by_key.get((e, p), []) if e is not None and p is not None else []
        rule = code = None
        if not rows:
            rule, code = "not_found", -20105
        else:
            new_total = total[e] - sum(r["hours"] or 0 for r in rows) + len(rows) * (h or 0)
            if caps.get(e) is not None and new_total > caps[e]:
                rule, code = "over_capacity", -20999
            else:
                total[e] = new_total
                for r in rows:
                    r["hours"] = h
        out.append(verdict(c, rule, code, "emp_id", "proj_id"))
    return out, asg


def statement_update(t):
    asg = [dict(r) for r in t["assignment"]]
    by_key = defaultdict(list)
    for a in asg:
        by_key[(a["emp_id"], a["proj_id"])].append(a)
    touched = set()
    for c in calls(t["assignment_change"], {"set_hours"}):
        rows = by_key.get((c["emp_id"], c["proj_id"]), [])
        for r in rows:
            r["hours"] = c["hours"]
        if rows:
            touched.add(c["emp_id"])
    caps, _ = _caps(t)
    totals = defaultdict(int)
    for a in asg:
        if a["emp_id"] in touched:
            totals[a["emp_id"]] += a["hours"] or 0
    return [(e, totals[e], caps[e]) for e in touched if caps.get(e) is not None and totals[e] > caps[e]]


def lead_limit(t, limit=3):
    proj = [dict(r) for r in t["project"]]
    out = []
    for c in calls(t["project_change"], {"insert", "set_lead"}):
        lead = c["lead_id"]
        if c["op"] == "insert":
            rows, moved = [], 1
        else:
            rows = [p for p in proj if c["proj_id"] is not None and p["proj_id"] == c["proj_id"]]
            moved = sum(1 for p in rows if p["lead_id"] != lead)
        bad = (c["op"] == "insert" or rows) and lead is not None and sum(1 for p in proj if p["lead_id"] == lead) + moved > limit
        if not bad:
            if c["op"] == "insert":
                proj.append({"proj_id": c["proj_id"], "proj_name": c["proj_name"], "lead_id": lead})
            for p in rows:
                p["lead_id"] = lead
        out.append(verdict(c, "lead_limit" if bad else None, -20008 if bad else None, "proj_id", "lead_id"))
    return out, proj


def department_limit(t, limit=3):
    inv = [dict(r) for r in t["involvement"]]
    out = []
    for c in calls(t["involvement_change"], {"insert", "move"}):
        if c["op"] == "insert":
            target, rows, moved = c["dept_id"], [], 1
        else:
            target = c["new_dept_id"]
            rows = [i for i in inv if c["dept_id"] is not None and i["dept_id"] == c["dept_id"] and i["proj_id"] == c["proj_id"]]
            moved = sum(1 for i in rows if i["dept_id"] != target)
        bad = (c["op"] == "insert" or rows) and target is not None and sum(1 for i in inv if i["dept_id"] == target) + moved > limit
        if not bad:
            if c["op"] == "insert":
                inv.append({"dept_id": c["dept_id"], "proj_id": c["proj_id"]})
            for i in rows:
                i["dept_id"] = target
        out.append(verdict(c, "department_limit" if bad else None, -20009 if bad else None, "dept_id", "proj_id"))
    return out, inv


def _heads(t):
    return {d["head_id"] for d in t["department"] if d["head_id"] is not None}


def set_salaries(t):
    emp = [dict(r) for r in t["employee"]]
    heads = _heads(t)
    by_id, by_dept = defaultdict(list), defaultdict(list)
    for e in emp:
        by_id[e["emp_id"]].append(e)
        by_dept[e["dept_id"]].append(e)
    out = []
    for c in calls(t["employee_change"], {"set_salary"}):
        x, s = c["emp_id"], c["salary"]
        rows = by_id.get(x, []) if x is not None else []
        rule = code = None
        if not rows:
            rule, code = "not_found", -20101
        elif s is not None and any(r["salary"] is not None and r["salary"] > s for r in rows):
            rule, code = "salary_decrease", -20103
        elif s is not None:
            for r in rows:
                if r["dept_id"] is None:
                    continue
                for e in by_dept[r["dept_id"]]:
                    if e["emp_id"] is None or e["emp_id"] == x or e["salary"] is None:
                        continue
                    if (x in heads and s <= e["salary"]) or (e["emp_id"] in heads and e["salary"] <= s):
                        rule, code = "head_pay", -20104
        if rule is None:
            for r in rows:
                r["salary"] = s
        out.append(verdict(c, rule, code, "emp_id"))
    return out, emp


def create_employees(t):
    emp = [dict(r) for r in t["employee"]]
    heads = _heads(t)
    depts = {d["dept_id"] for d in t["department"]}
    ids = {e["emp_id"] for e in emp if e["emp_id"] is not None}
    by_dept = defaultdict(list)
    for e in emp:
        by_dept[e["dept_id"]].append(e)

    def big(v, digits):
        return v is not None and abs(v) >= 10 ** digits

    out, alerts = [], []
    for c in calls(t["employee_change"], {"create"}):
        x, d, s, h = c["emp_id"], c["dept_id"], c["salary"], c["weekly_hours"]
        rule = code = None
        if big(x, 9) or big(d, 9) or big(h, 2) or big(s, 8):
            rule, code = "number_too_large", -20104
        elif c["emp_name"] is not None and len(c["emp_name"]) > 30:
            rule, code = "string_too_long", -20105
        elif x is None:
            rule, code = "null_id", -20999
        elif x in ids:
            rule, code = "duplicate_id", -20101
        elif h is not None and h > 35:
            rule, code = "hours_cap", -20103
        elif d is not None and d not in depts:
            rule, code = "unknown_department", -20102
        elif d is not None and s is not None:
            for e in by_dept[d]:
                if e["salary"] is None:
                    continue
                if (e["emp_id"] in heads and e["salary"] <= s) or (x in heads and e["salary"] >= s):
                    rule, code = "head_pay", -20106
                    break
        if rule is None:
            row = {k: c[k] for k in ("emp_id", "emp_name", "weekly_hours", "dept_id", "salary")}
            emp.append(row)
            by_dept[d].append(row)
            ids.add(x)
            if s is not None and s > 5000:
                alerts.append((c["seq"], *row.values()))
        out.append(verdict(c, rule, code, "emp_id"))
    return out, emp, alerts


def add_departments(t):
    emp = [dict(r) for r in t["employee"]]
    heads = _heads(t)
    depts = {d["dept_id"] for d in t["department"]}
    dept_rows = [dict(r) for r in t["department"]]
    by_id = defaultdict(list)
    for e in emp:
        by_id[e["emp_id"]].append(e)
    out = []
    for c in calls(t["department_change"], {"add"}):
        d, x = c["dept_id"], c["head_id"]
        rule = code = None
        if d in depts:
            rule, code = "duplicate_id", -20999
        elif x is None or x not in by_id:
            rule, code = "unknown_head", -20109
        else:
            old = [r["dept_id"] for r in by_id[x]]
            for r in by_id[x]:
                r["dept_id"] = d
            now_heads = heads | {x}
            rows = [e for e in emp if e["dept_id"] == d and e["emp_id"] is not None and e["salary"] is not None]
            for hrow in rows:
                for erow in rows:
                    if hrow["emp_id"] in now_heads and erow["emp_id"] != hrow["emp_id"] and hrow["salary"] <= erow["salary"] \
                            and x in (hrow["emp_id"], erow["emp_id"]):
                        rule, code = "head_pay", -20110
            if rule is not None:
                for r, o in zip(by_id[x], old):
                    r["dept_id"] = o
        if rule is None:
            depts.add(d)
            heads.add(x)
            dept_rows.append({"dept_id": d, "dept_name": c["dept_name"], "head_id": x})
        out.append(verdict(c, rule, code, "dept_id", "head_id"))
    return out, emp, dept_rows


def reassign_excess(t, limit=3):
    inv = t["involvement"]
    by = defaultdict(list)
    for r in inv:
        by[r["dept_id"]].append(r["proj_id"])
    holds = defaultdict(set)
    for r in inv:
        holds[r["dept_id"]].add(r["proj_id"])
    out, excess = [], []
    for d in sorted(by):
        ps = sorted(by[d])
        if len(ps) > limit:
            out += [(d, p) for p in ps[:limit]]
            excess += [(d, p) for p in ps[limit:]]
        else:
            out += [(d, p) for p in ps]
    slots = [d for d in sorted(by) if 1 <= len(by[d]) < limit for _ in range(limit - len(by[d]))]
    used = [False] * len(slots)
    for d, p in excess:
        for j, f in enumerate(slots):
            if not used[j] and p not in holds[f]:
                used[j] = True
                holds[f].add(p)
                d = f
                break
        out.append((d, p))
    return out


def employee_feed(t, threshold=5000, with_assignments=False, with_projects=False, with_departments=False):
    emp = [dict(r) for r in t["employee"]]
    proj = [dict(r) for r in t["project"]]
    inv = [dict(r) for r in t["involvement"]]
    heads = _heads(t)
    leads = {p["lead_id"] for p in t["project"] if p["lead_id"] is not None}
    depts = {d["dept_id"] for d in t["department"]}
    dept_rows = [dict(r) for r in t["department"]]
    asg = [dict(r) for r in t["assignment"]]

    def big(v, digits):
        return v is not None and abs(v) >= 10 ** digits

    def rows_of(x):
        return [e for e in emp if x is not None and e["emp_id"] == x]

    def head_pay(x, s, created=False):
        for r in rows_of(x):
            if r["dept_id"] is None:
                continue
            for e in emp:
                if e["dept_id"] != r["dept_id"] or e["emp_id"] is None and not created or e["emp_id"] == x or e["salary"] is None:
                    continue
                if (x in heads and s <= e["salary"]) or (e["emp_id"] in heads and e["salary"] <= s):
                    return True
        return False

    todo = calls(t["employee_change"], {"create", "set_salary", "set_weekly_hours", "delete"})
    if with_assignments:
        todo = sorted(todo + [{**c, "op": "a_" + c["op"]} for c in calls(t["assignment_change"], {"insert", "set_hours", "delete"})],
                      key=lambda c: c["seq"])
    if with_projects:
        todo = sorted(todo + [{**c, "op": "p_" + c["op"]} for c in calls(t["project_change"], {"insert", "set_lead", "delete"})]
                      + [{**c, "op": "i_" + c["op"]} for c in calls(t["involvement_change"], {"insert", "move", "delete"})],
                      key=lambda c: c["seq"])
    if with_departments:
        todo = sorted(todo + [{**c, "op": "d_" + c["op"]} for c in calls(t["department_change"], {"add", "delete"})], key=lambda c: c["seq"])
    out, alerts = [], []
    for c in todo:
        x, op, rule = c["emp_id"] if "emp_id" in c else None, c["op"], None
        if op.startswith("d_"):
            d = c["dept_id"]
            if op == "d_delete":
                if d in depts and any(r["dept_id"] == d for r in emp + inv):
                    rule = "has_dependents"
                else:
                    dept_rows = [r for r in dept_rows if r["dept_id"] != d]
            else:
                x = c["head_id"]
                mine = rows_of(x)
                moved = [{**r, "dept_id": d} for r in mine]
                others = [e for e in emp if e["dept_id"] == d and e["emp_id"] not in (None, x)]
                if d in depts:
                    rule = "duplicate_id"
                elif not mine:
                    rule = "unknown_head"
                elif any(m["salary"] <= e["salary"] or e["emp_id"] in heads and e["salary"] <= m["salary"]
                         for m in moved for e in others if None not in (m["salary"], e["salary"])):
                    rule = "head_pay"
                else:
                    dept_rows.append({k: c[k] for k in ("dept_id", "dept_name", "head_id")})
                    for r in mine:
                        r["dept_id"] = d
            depts, heads = {r["dept_id"] for r in dept_rows}, _heads({"department": dept_rows})
            out.append((c["seq"], op[2:], x, rule is None, rule))
            continue
        if op.startswith("p_"):
            p, lead = c["proj_id"], c["lead_id"]
            mine = [r for r in proj if p is not None and r["proj_id"] == p]
            if op == "p_delete":
                proj = [r for r in proj if r not in mine]
                if p is not None:
                    asg = [a for a in asg if a["proj_id"] != p]
                    inv = [i for i in inv if i["proj_id"] != p]
            else:
                moved = 1 if op == "p_insert" else sum(1 for r in mine if r["lead_id"] != lead)
                if (op == "p_insert" or mine) and lead is not None and sum(1 for r in proj if r["lead_id"] == lead) + moved > 3:
                    rule = "lead_limit"
                elif op == "p_insert":
                    proj.append({"proj_id": p, "proj_name": c["proj_name"], "lead_id": lead})
                else:
                    for r in mine:
                        r["lead_id"] = lead
            out.append((c["seq"], op[2:], None, rule is None, rule))
            continue
        if op.startswith("i_"):
            d, p = c["dept_id"], c["proj_id"]
            mine = [i for i in inv if d is not None and i["dept_id"] == d and i["proj_id"] == p]
            if op == "i_delete":
                inv = [i for i in inv if i not in mine]
            else:
                target = d if op == "i_insert" else c["new_dept_id"]
                moved = 1 if op == "i_insert" else sum(1 for i in mine if i["dept_id"] != target)
                if (op == "i_insert" or mine) and target is not None and sum(1 for i in inv if i["dept_id"] == target) + moved > 3:
                    rule = "department_limit"
                elif op == "i_insert":
                    inv.append({"dept_id": d, "proj_id": p})
                else:
                    for i in mine:
                        i["dept_id"] = target
            out.append((c["seq"], op[2:], None, rule is None, rule))
            continue
        projects = {r["proj_id"] for r in proj}
        leads = {r["lead_id"] for r in proj if r["lead_id"] is not None}
        rows = rows_of(x)
        if op.startswith("a_"):
            p, h = c["proj_id"], c["hours"]
            caps = [r["weekly_hours"] for r in rows if r["weekly_hours"] is not None]
            cap = min(caps) if caps else None
            mine = [a for a in asg if x is not None and a["emp_id"] == x]
            total = sum(a["hours"] or 0 for a in mine)
            keyed = [a for a in mine if p is not None and a["proj_id"] == p]
            if op == "a_insert":
                if not rows:
                    rule = "unknown_employee"
                elif h is not None and cap is not None and total + h > cap:
                    rule = "over_capacity"
                elif p is None:
                    rule = "null_key"
                elif keyed:
                    rule = "duplicate_key"
                elif p not in projects:
                    rule = "unknown_project"
                else:
                    asg.append({"emp_id": x, "proj_id": p, "hours": h})
            elif op == "a_set_hours":
                if not keyed:
                    rule = "not_found"
                elif cap is not None and total - sum(a["hours"] or 0 for a in keyed) + len(keyed) * (h or 0) > cap:
                    rule = "over_capacity"
                else:
                    for a in keyed:
                        a["hours"] = h
            elif x is not None and p is not None:
                asg = [a for a in asg if not (a["emp_id"] == x and a["proj_id"] == p)]
            out.append((c["seq"], op[2:], x, rule is None, rule))
            continue
        if op == "create":
            d, s, h = c["dept_id"], c["salary"], c["weekly_hours"]
            if big(x, 9) or big(d, 9) or big(h, 2) or big(s, 8):
                rule = "number_too_large"
            elif c["emp_name"] is not None and len(c["emp_name"]) > 30:
                rule = "string_too_long"
            elif x is None:
                rule = "null_id"
            elif rows:
                rule = "duplicate_id"
            elif h is not None and h > 35:
                rule = "hours_cap"
            elif d is not None and d not in depts:
                rule = "unknown_department"
            else:
                row = {k: c[k] for k in ("emp_id", "emp_name", "weekly_hours", "dept_id", "salary")}
                emp.append(row)
                if s is not None and head_pay(x, s, created=True):
                    emp.remove(row)
                    rule = "head_pay"
                elif s is not None and s > threshold:
                    alerts.append((c["seq"], *row.values()))
        elif op == "set_salary":
            s = c["salary"]
            if not rows:
                rule = "not_found"
            elif s is not None and any(r["salary"] is not None and r["salary"] > s for r in rows):
                rule = "salary_decrease"
            else:
                old = [r["salary"] for r in rows]
                for r in rows:
                    r["salary"] = s
                if s is not None and head_pay(x, s):
                    rule = "head_pay"
                    for r, o in zip(rows, old):
                        r["salary"] = o
                elif s is not None and s > threshold:
                    alerts += [(c["seq"], r["emp_id"], r["emp_name"], r["weekly_hours"], r["dept_id"], s) for r in rows]
        elif op == "set_weekly_hours":
            new = c["weekly_hours"]
            hours = [a["hours"] for a in asg if a["emp_id"] == x and a["hours"] is not None]
            if not rows:
                rule = "not_found"
            elif new is not None and hours and new < sum(hours):
                rule = "below_assigned"
            elif new is not None and any(r["weekly_hours"] is not None and r["weekly_hours"] < new for r in rows):
                rule = "hours_increase"
            else:
                for r in rows:
                    r["weekly_hours"] = new
        else:
            if x is not None and (x in heads or x in leads):
                rule = "head_or_lead"
            elif x is not None:
                emp = [e for e in emp if e["emp_id"] != x]
                asg = [a for a in asg if a["emp_id"] != x]
        out.append((c["seq"], op, x, rule is None, rule))
    if with_departments:
        return out, emp, asg, alerts, proj, inv, dept_rows
    if with_projects:
        return out, emp, asg, alerts, proj, inv
    return out, emp, asg, alerts


def assignment_feed(t):
    caps, known = _caps(t)
    projects = {p["proj_id"] for p in t["project"]}
    asg = [dict(r) for r in t["assignment"]]
    out = []
    for c in calls(t["assignment_change"], {"insert", "set_hours", "delete"}):
        e, p, h, op = c["emp_id"], c["proj_id"], c["hours"], c["op"]
        mine = [a for a in asg if e is not None and a["emp_id"] == e]
        total = sum(a["hours"] or 0 for a in mine)
        rows = [a for a in mine if p is not None and a["proj_id"] == p]
        rule = None
        if op == "insert":
            if e is None or e not in known:
                rule = "unknown_employee"
            elif h is not None and caps.get(e) is not None and total + h > caps[e]:
                rule = "over_capacity"
            elif p is None:
                rule = "null_key"
            elif rows:
                rule = "duplicate_key"
            elif p not in projects:
                rule = "unknown_project"
            else:
                asg.append({"emp_id": e, "proj_id": p, "hours": h})
        elif op == "set_hours":
            if not rows:
                rule = "not_found"
            elif caps.get(e) is not None and total - sum(a["hours"] or 0 for a in rows) + len(rows) * (h or 0) > caps[e]:
                rule = "over_capacity"
            else:
                for a in rows:
                    a["hours"] = h
        else:
            asg = [a for a in asg if not (a["emp_id"] == e and a["proj_id"] == p)]
        code = None if rule is None else (-20105 if rule == "not_found" else -20999)
        out.append(verdict(c, rule, code, "emp_id", "proj_id"))
    return out, asg


def project_feed(t, limit=3):
    proj = [dict(r) for r in t["project"]]
    out = []
    for c in calls(t["project_change"], {"insert", "set_lead", "delete"}):
        lead, p = c["lead_id"], c["proj_id"]
        rows = [r for r in proj if p is not None and r["proj_id"] == p]
        bad = False
        if c["op"] == "delete":
            proj = [r for r in proj if not (p is not None and r["proj_id"] == p)]
        else:
            moved = 1 if c["op"] == "insert" else sum(1 for r in rows if r["lead_id"] != lead)
            bad = (c["op"] == "insert" or rows) and lead is not None and sum(1 for r in proj if r["lead_id"] == lead) + moved > limit
            if not bad and c["op"] == "insert":
                proj.append({"proj_id": p, "proj_name": c["proj_name"], "lead_id": lead})
            elif not bad:
                for r in rows:
                    r["lead_id"] = lead
        out.append((c["seq"], c["op"], p, lead, not bad, "lead_limit" if bad else None, -20008 if bad else None))
    return out, proj


def involvement_feed(t, limit=3):
    inv = [dict(r) for r in t["involvement"]]
    out = []
    for c in calls(t["involvement_change"], {"insert", "move", "delete"}):
        d, p = c["dept_id"], c["proj_id"]
        rows = [i for i in inv if d is not None and i["dept_id"] == d and i["proj_id"] == p]
        bad = False
        if c["op"] == "delete":
            inv = [i for i in inv if not (d is not None and i["dept_id"] == d and i["proj_id"] == p)]
        else:
            target = d if c["op"] == "insert" else c["new_dept_id"]
            moved = 1 if c["op"] == "insert" else sum(1 for i in rows if i["dept_id"] != target)
            bad = (c["op"] == "insert" or rows) and target is not None and sum(1 for i in inv if i["dept_id"] == target) + moved > limit
            if not bad and c["op"] == "insert":
                inv.append({"dept_id": d, "proj_id": p})
            elif not bad:
                for i in rows:
                    i["dept_id"] = target
        out.append((c["seq"], c["op"], d, p, not bad, "department_limit" if bad else None, -20009 if bad else None))
    return out, inv
