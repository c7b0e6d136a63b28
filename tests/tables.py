"""Test tables and comparisons shared by the tests."""

import os
from decimal import Decimal

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLE_NAMES = [
    "employee", "department", "project", "assignment", "involvement",
    "employee_change", "assignment_change", "project_change", "involvement_change", "department_change",
]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(_norm(v) for v in r) for r in out), key=repr)


def pandas_tables(folder: str):
    import pandas as pd

    return {t: pd.read_parquet(os.path.join(folder, f"{t}.parquet")) for t in TABLE_NAMES}
