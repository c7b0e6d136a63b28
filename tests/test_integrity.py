import pytest

from tables import data_dir, duck_rows, rows_of
from tablewarden import jobs
from tablewarden.operators import constraints
from tablewarden.plans import integrity

CASES = [
    ("ingest_snapshot", integrity.INGEST_SNAPSHOT_SQL),
    ("integrity_report", integrity.INTEGRITY_REPORT_SQL),
    ("duplicate_keys", integrity.DUPLICATE_KEYS_SQL),
    ("orphan_references", integrity.ORPHAN_REFERENCES_SQL),
    ("delete_restrict_check", integrity.DELETE_RESTRICT_CHECK_SQL),
    ("deferred_key_check", integrity.DEFERRED_KEY_CHECK_SQL),
    ("weekly_hours_cap_violations", integrity.WEEKLY_HOURS_CAP_VIOLATIONS_SQL),
    ("numeric_precision_violations", integrity.NUMERIC_PRECISION_VIOLATIONS_SQL),
    ("name_length_violations", integrity.NAME_LENGTH_VIOLATIONS_SQL),
    ("key_lookup_status", integrity.KEY_LOOKUP_STATUS_SQL),
    ("validate_calls", integrity.VALIDATE_CALLS_SQL),
    ("unmatched_calls", integrity.UNMATCHED_CALLS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_integrity_matches_sql(spark, folder, name, sql):
    got = rows_of(getattr(jobs, name)(spark, data_dir(folder)))
    assert got == duck_rows(sql, data_dir(folder))


def test_schema_mismatch_is_refused(spark, tmp_path):
    from tablewarden.sources.tables import SchemaMismatch, scan_table

    path = tmp_path / "employee.parquet"
    spark.createDataFrame([(1, "x")], "emp_id int, emp_name string").write.parquet(str(path))
    with pytest.raises(SchemaMismatch):
        scan_table(spark, str(tmp_path), "employee")


def test_ingest_split_partitions_distinct_rows(spark):
    from tablewarden.plans.integrity import ingest_split

    df = spark.createDataFrame(
        [(1, "a", 10), (1, "a", 10), (2, "b", 5), (2, "b", 6), (None, "n", 1), (3, None, None)],
        "proj_id bigint, proj_name string, lead_id bigint",
    )
    kept, quarantined = ingest_split(df, ["proj_id"])
    assert sorted(r.proj_id for r in kept.collect()) == [1, 3]
    reasons = sorted(((r.proj_id, r.reason) for r in quarantined.collect()), key=repr)
    assert reasons == sorted([(2, "duplicate_key"), (2, "duplicate_key"), (None, "null_key")], key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_violation_rows_add_up_to_the_report(spark, folder):
    report = {r.constraint_name: r.n_violating_rows for r in jobs.integrity_report(spark, data_dir(folder)).collect()}
    rows = jobs.key_violation_rows(spark, data_dir(folder)).groupBy("constraint_name").count().collect()
    assert {r.constraint_name: r["count"] for r in rows} == {k: v for k, v in report.items() if v}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_rows_add_up_to_the_snapshot(spark, folder):
    snap = {r.table_name: r.rows_quarantined for r in jobs.ingest_snapshot(spark, data_dir(folder)).collect()}
    rows = jobs.ingest_quarantine(spark, data_dir(folder)).groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in rows} == {k: v for k, v in snap.items() if v}


def test_report_reads_each_table_once(spark):
    from tablewarden import jobs

    plan = jobs.integrity_report(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 5 and plan.count("Aggregate") == 2


@pytest.mark.parametrize("name", ["orphan_references", "deferred_key_check"])
def test_references_meet_their_keys_without_sorting_tables(spark, name, capsys):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" not in plan and "Sort [child_value" not in plan


def test_key_checks_keep_keys_in_memory_and_never_sort_rows(spark, capsys):
    child = spark.createDataFrame([(1, 7), (1, 7), (2, None), (3, 9)], "a long, b long")
    parent = spark.createDataFrame([(7,), (7,), (None,)], "k long")
    repeated, orphans = constraints.check_primary_key(child, ["a"]), constraints.check_foreign_key(child, "b", parent, "k")
    assert (rows_of(repeated), rows_of(orphans)) == ([(1, 7), (1, 7)], [(3, 9)])
    for df in (repeated, orphans):
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
        assert "ShuffledHashJoin" in plan and "Sort" not in plan
