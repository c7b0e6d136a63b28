from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tables import data_dir
from tablewarden.functions.columns import concat_message, conditional, null_default
from tablewarden.operators import constraints, relational
from tablewarden.operators.ordered import lineage_cut
from tablewarden.sources.tables import add_column, empty_like

EMP = "emp_id bigint, emp_name string, weekly_hours bigint, dept_id bigint, salary decimal(18,2)"


def test_not_in_follows_sql(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    with_null = spark.createDataFrame([(1,), (None,)], "v bigint")
    plain = spark.createDataFrame([(1,)], "v bigint")
    empty = plain.where("v = 0")
    assert relational.anti_join_not_in(left, "k", with_null, "v").count() == 0
    assert sorted(r.k for r in relational.anti_join_not_in(left, "k", plain, "v").collect()) == [2]
    assert relational.anti_join_not_in(left, "k", empty, "v").count() == 3


def test_update_delete_and_counts(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "k bigint, v bigint")
    up = relational.update_where(df, F.col("v") > 15, {"v": F.col("v") + F.col("k"), "k": 0})
    assert sorted(tuple(r) for r in up.collect()) == sorted([(1, 10), (2, None), (0, 33)], key=repr)
    assert relational.delete_where(df, F.col("v") > 15).count() == 2
    assert relational.affected_rows(df, F.col("v") > 5).first()[0] == 2
    src = spark.createDataFrame([(7,)], "x bigint")
    assert {r.v for r in relational.update_from(df, F.col("k") == 1, "v", src).collect()} == {7, None, 30}
    assert {r.v for r in relational.update_from(df, F.col("k") == 1, "v", src.where("x = 0")).collect()} == {None, 30}
    with pytest.raises(ValueError):
        relational.update_from(df, F.lit(True), "v", src.union(src))


def test_max_of_others_and_first_row(spark):
    df = spark.createDataFrame(
        [(1, 1, Decimal(5)), (1, 2, Decimal(9)), (1, 2, Decimal(3)), (1, 3, None), (2, 4, Decimal(1))],
        "g bigint, k bigint, v decimal(18,2)",
    )
    got = {(r.g, r.k): r.max_of_others for r in relational.max_of_others(df, "g", "k", "v").collect()}
    assert got == {(1, 1): Decimal(9), (1, 2): Decimal(5), (1, 3): Decimal(9), (2, 4): None}
    assert relational.first_row(df, [F.col("v").desc_nulls_last()]).first().k == 2


def test_lookup_one(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c")], "id bigint, x string")
    keys = spark.createDataFrame([(1,), (2,), (3,), (None,)], "id bigint")
    got = {(r.id, r.status, r.n_versions) for r in relational.lookup_one(keys, "id", table, "id").collect()}
    assert got == {(1, "found", 1), (2, "ambiguous", 2), (3, "missing", 0)}


def test_constraints(spark):
    emp = spark.createDataFrame(
        [(1, "x" * 31, 36, 9, Decimal("123456789.00")), (1, "y", 10, 1, None), (None, None, None, None, None)], EMP
    )
    dept = spark.createDataFrame([(1, "d", 1)], "dept_id bigint, dept_name string, head_id bigint")
    assert constraints.check_primary_key(emp, ["emp_id"]).count() == 3
    assert constraints.check_foreign_key(emp, "dept_id", dept, "dept_id").count() == 1
    assert constraints.check_predicate(emp, F.col("weekly_hours") <= 35).count() == 1
    assert constraints.check_precision(emp, "salary", 8).count() == 1
    assert constraints.check_length(emp, "emp_name", 30).count() == 1
    assert emp.where(~constraints.fits_decimal(F.col("salary"), 10, 2)).count() == 1
    restrict = constraints.check_delete_restrict(dept.select("dept_id"), "dept_id", [("fk_employee_department", emp, "dept_id")])
    assert [(r.dept_id, r.fk_name, r.n_children) for r in restrict.collect()] == [(1, "fk_employee_department", 1)]


def test_table_helpers_and_functions(spark):
    df = spark.createDataFrame([(1, None)], "a bigint, b bigint")
    assert empty_like(df).count() == 0 and empty_like(df).columns == ["a", "b"]
    assert add_column(df, "c", "string").first().c is None
    row = df.select(
        null_default("b", 0).alias("n"),
        concat_message("id ", F.col("a"), " b=", F.col("b")).alias("m"),
        conditional([(F.col("b") > 0, "pos"), (F.col("a") == 1, "one")], "other").alias("c"),
    ).first()
    assert (row.n, row.m, row.c) == (0, "id 1 b=", "one")


def test_all_or_nothing(spark):
    before = {"t": spark.createDataFrame([(1,)], "x int")}
    after = {"t": spark.createDataFrame([(2,)], "x int")}
    none = spark.createDataFrame([], "x int")
    tables, clean = relational.apply_all_or_nothing(before, after, none)
    assert clean and tables["t"].first().x == 2
    tables, clean = relational.apply_all_or_nothing(before, after, after["t"])
    assert not clean and tables["t"].first().x == 1


def test_lineage_cut_computes_rows_once_and_caches_none(spark):
    computed = spark.sparkContext.accumulator(0)

    def passed_on(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    cached = []
    rows = spark.range(100).mapInArrow(passed_on, "id long")
    rows.persist = lambda *level: cached.append(level) or rows
    assert lineage_cut(rows).count() == 100
    assert computed.value == 100 and not cached
