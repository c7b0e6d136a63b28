import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tables import data_dir, rows_of
from tablewarden import jobs
from tablewarden.plans import publish
from tablewarden.sources.schemas import FEEDS
from tablewarden.sources.tables import load_db

TABLES = ["employee", "department", "project", "assignment", "involvement"]


def test_publish_ingest_and_violations(spark, tmp_path):
    db = load_db(spark, data_dir("odd"), TABLES)
    paths = publish.publish_ingest(db, str(tmp_path), "v1")
    snap = {r.table_name: r for r in spark.read.parquet(paths["ingest_snapshot"]).collect()}
    for name in TABLES:
        assert spark.read.parquet(paths[name]).count() == snap[name].rows_kept
        assert spark.read.parquet(paths[f"{name}_quarantine"]).count() == snap[name].rows_quarantined
    paths = publish.publish_violations(db, str(tmp_path), "v1")
    total = spark.read.parquet(paths["integrity_report"]).agg(F.sum("n_violating_rows")).first()[0]
    assert spark.read.parquet(paths["key_violations"]).count() == total


def test_publish_validated_calls(spark, tmp_path):
    db = load_db(spark, data_dir("odd"), list(FEEDS))
    paths = publish.publish_validated_calls(db, str(tmp_path), "v1")
    log = jobs.validate_calls(spark, data_dir("odd"))
    for feed in FEEDS:
        valid = spark.read.parquet(paths[feed]).count()
        assert valid == log.where((F.col("feed") == feed) & F.col("problem").isNull()).count()


def test_merge_resumes_from_the_last_applied_call(spark, tmp_path):
    folder = data_dir("odd")
    feed = pq.read_table(f"{folder}/assignment_change.parquet").sort_by("seq")
    half = feed.num_rows // 2
    cut = feed.column("seq")[half].as_py()
    first_dir, full_dir = tmp_path / "first", tmp_path / "full"
    first_dir.mkdir()
    full_dir.mkdir()
    for d, table in ((first_dir, feed.filter(feed.column("seq").to_numpy() < cut)), (full_dir, feed)):
        pq.write_table(table, str(d / "assignment_change.parquet"))
        pq.write_table(pq.read_table(f"{folder}/assignment.parquet"), str(d / "assignment.parquet"))
    root = str(tmp_path / "out")
    publish.merge_and_publish(spark, load_db(spark, str(first_dir), ["assignment", "assignment_change"]), "assignment", root, "1")
    paths = publish.merge_and_publish(
        spark, load_db(spark, str(full_dir), ["assignment", "assignment_change"]), "assignment", root, "2", previous="1"
    )
    resumed = rows_of(spark.read.parquet(paths["assignment"]))
    assert resumed == rows_of(jobs.merge_assignment_calls(spark, str(full_dir)))
