from collections import defaultdict
from decimal import Decimal

import pytest

from tables import data_dir, rows_of
from tablewarden.plans import history, loadable
from tablewarden.sources.feeds import calls
from tablewarden.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from tablewarden.sources.tables import load_db


def follow(stored, accepted):
    """Versions by going through the calls one by one."""
    current, done = [[*r, None] for r in stored], []
    for seq, op, *values in accepted:
        hit = [r for r in current if r[0] is not None and r[0] == values[0]]
        if op == "create":
            current.append([*values, seq])
        elif op == "delete":
            done += [(*r, seq) for r in hit]
            current = [r for r in current if not any(r is h for h in hit)]
        else:
            at = 4 if op == "set_salary" else 2
            for r in hit:
                if r[at] != values[at]:
                    done.append((*r, seq))
                    r[at], r[5] = values[at], seq
    return sorted(done + [(*r, None) for r in current], key=repr)


def test_small_history(spark):
    schema = "emp_id long, emp_name string, weekly_hours long, dept_id long, salary decimal(18,2)"
    d = Decimal
    stored = [(1, "a", 35, 1, d("10.00")), (1, "a", 35, 1, d("10.00")), (1, "b", 20, None, None), (None, "c", 1, 1, None), (2, None, None, 2, d("5.00"))]
    log = [
        (1, "set_salary", 1, None, None, None, d("10.00")), (2, "set_weekly_hours", 1, None, 20, None, None), (3, "delete", 1, None, None, None, None),
        (4, "create", 1, "n", 30, 1, None), (5, "set_salary", 1, None, None, None, d("7.00")), (6, "set_salary", 1, None, None, None, None),
        (7, "delete", 9, None, None, None, None), (8, "delete", 1, None, None, None, None), (9, "create", 1, "n", 30, 1, None),
    ]
    got = history.row_versions(spark.createDataFrame(stored, schema), spark.createDataFrame(log, f"seq long, op string, {schema}"))
    assert rows_of(got) == follow(stored, log)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loadable_rows(spark, folder, tmp_path):
    db = load_db(spark, data_dir(folder), list(PRIMARY_KEYS))
    rows = {}
    for name, key in PRIMARY_KEYS.items():
        versions = defaultdict(set)
        for r in db[name].collect():
            versions[tuple(r[c] for c in key)].add(r)
        rows |= {(name, *k): next(iter(v)) for k, v in versions.items() if None not in k and len(v) == 1}
    good = set(rows)
    while lost := {k for k in good for child, col, parent, _, _ in FOREIGN_KEYS.values() if k[0] == child and rows[k][col] is not None and (parent, rows[k][col]) not in good}:
        good -= lost
    want = sorted(((*k, None)[:3] + (k in good,) for k in rows), key=repr)
    assert rows_of(loadable.loadable_snapshot(db)) == want
    paths = loadable.publish_loadable(db, str(tmp_path), "1")
    assert sum(spark.read.parquet(paths[name]).count() for name in PRIMARY_KEYS) == len(good)
    assert spark.read.parquet(paths["left_out"]).count() == len(rows) - len(good)
