import pytest

from tables import TABLE_NAMES, data_dir, rows_of
from tablewarden.plans import guards, publish
from tablewarden.sources.tables import load_db


@pytest.fixture
def db(spark):
    frame = spark.createDataFrame
    return {
        "employee": frame([(1, 1), (2, 1)], "emp_id long, dept_id long"),
        "project": frame([(7, 1), (8, 1)], "proj_id long, lead_id long"),
        "department": frame([(1, 1)], "dept_id long, head_id long"),
        "assignment": frame([(1, 7, 5), (2, 7, 5)], "emp_id long, proj_id long, hours long"),
        "involvement": frame([(1, 7)], "dept_id long, proj_id long"),
        "assignment_change": frame([(1, "insert", 2, 8, 3), (1, "insert", 2, 8, 3)], "seq long, op string, emp_id long, proj_id long, hours long"),
    }


def test_clean_inserts_are_published(spark, db, tmp_path):
    paths = publish.publish_clean_assignments(db, str(tmp_path), "1")
    assert rows_of(spark.read.parquet(paths["assignment"])) == [(1, 7, 5), (2, 7, 5), (2, 8, 3)]
    assert spark.read.parquet(paths["blocking_rows"]).isEmpty()


def test_blocked_inserts_keep_the_table(spark, db, tmp_path):
    db["project"] = db["project"].where("proj_id = 7")
    paths = publish.publish_clean_assignments(db, str(tmp_path), "1")
    assert rows_of(spark.read.parquet(paths["assignment"])) == [(1, 7, 5), (2, 7, 5)]
    assert [r.proj_id for r in spark.read.parquet(paths["blocking_rows"]).collect()] == [8]


def test_purges_write_or_fail_with_their_code(spark, db, tmp_path):
    paths = publish.publish_staff_purge(db, str(tmp_path), "1")
    assert rows_of(spark.read.parquet(paths["assignment"])) == [(1, 7, 5)]
    with pytest.raises(publish.NothingDeleted) as failed:
        publish.publish_orphan_purge(db, str(tmp_path), "2")
    assert failed.value.code == -20004
    assert not (tmp_path / "assignment" / "version=2").exists()
    db["project"] = db["project"].where("proj_id = 8")
    paths = publish.publish_orphan_purge(db, str(tmp_path), "2")
    assert spark.read.parquet(paths["assignment"]).isEmpty() and spark.read.parquet(paths["involvement"]).isEmpty()
    db["project"] = spark.createDataFrame([(7, None)], "proj_id long, lead_id long")
    with pytest.raises(publish.NothingDeleted) as failed:
        publish.publish_staff_purge(db, str(tmp_path), "3")
    assert failed.value.code == -20003


@pytest.fixture(scope="module")
def stored(spark):
    return load_db(spark, data_dir("sf0.001"), TABLE_NAMES)


def test_deletes_are_written(spark, stored, tmp_path):
    paths = publish.publish_employee_deletes(stored, str(tmp_path), "1")
    gone = guards.delete_employees(stored)["verdicts"].where("accepted").select("emp_id")
    for table in ("employee", "assignment"):
        left = spark.read.parquet(paths[table])
        assert left.join(gone, "emp_id").isEmpty() and left.count() == stored[table].join(gone, "emp_id", "left_anti").count()
    assert all("emp_id=" in r.message for r in spark.read.parquet(paths["refused_deletes"]).collect())
    paths = publish.publish_project_deletes(stored, str(tmp_path), "2")
    for table in ("project", "assignment", "involvement"):
        removed = spark.read.parquet(paths["project_deletes"]).agg({f"{table}s_deleted": "sum"}).first()[0]
        assert stored[table].count() - spark.read.parquet(paths[table]).count() == removed > 0


def test_hours_statement_is_written_whole_or_not_at_all(spark, stored, tmp_path):
    paths = publish.publish_hours_statement(stored, str(tmp_path), "1")
    assert not spark.read.parquet(paths["overbooked_employees"]).isEmpty()
    assert rows_of(spark.read.parquet(paths["assignment"])) == rows_of(stored["assignment"])


def test_moves_report_repeated_keys(spark, tmp_path):
    rows = [(1, p) for p in range(4)] + [(2, p) for p in range(1, 5)] + [(3, 9)]
    paths = publish.publish_project_moves({"involvement": spark.createDataFrame(rows, "dept_id long, proj_id long")}, str(tmp_path), "1")
    assert rows_of(spark.read.parquet(paths["repeated_involvements"])) == sorted([(3, p) for p in (1, 2, 3)] * 2)
    assert spark.read.parquet(paths["involvement"]).where("dept_id = 3").count() == 9
