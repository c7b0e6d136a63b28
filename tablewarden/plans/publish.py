"""Writing job results as table versions: curated and quarantined rows, violations, validated calls,
and merges that resume from the last call they applied.

Every write goes to a new ``version=`` folder under the caller's root, so the raw tables and earlier
versions are never touched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.columns import rule_message
from tablewarden.plans import guards, history, integrity, merges, ordered, repairs
from tablewarden.sources.schemas import FEEDS, PRIMARY_KEYS
from tablewarden.sources.tables import write_table

Db = Mapping[str, DataFrame]


def publish_ingest(db: Db, root: str, version: str) -> dict[str, str]:
    """Kept rows as curated tables, quarantined rows with their reason, and the counts."""
    paths = {}
    for name, key in PRIMARY_KEYS.items():
        kept, quarantined = integrity.ingest_split(db[name], list(key))
        paths[name] = write_table(kept, root, name, version)
        paths[f"{name}_quarantine"] = write_table(quarantined, root, f"{name}_quarantine", version)
    paths["ingest_snapshot"] = write_table(integrity.ingest_snapshot(db), root, "ingest_snapshot", version)
    return paths


def publish_violations(db: Db, root: str, version: str) -> dict[str, str]:
    """The per-key counts and every violating row with its constraint name."""
    return {
        "integrity_report": write_table(integrity.integrity_report(db), root, "integrity_report", version),
        "key_violations": write_table(integrity.key_violations(db), root, "key_violations", version),
    }


def publish_validated_calls(db: Db, root: str, version: str) -> dict[str, str]:
    """Per feed, the valid calls (one per ``seq``) and the quarantined ones with their problem."""
    paths = {}
    for feed in FEEDS:
        checked = integrity.checked_calls(db, feed)
        paths[feed] = write_table(checked.where(F.col("problem").isNull()).drop("problem"), root, feed, version)
        paths[f"{feed}_quarantine"] = write_table(checked.where(F.col("problem").isNotNull()), root, f"{feed}_quarantine", version)
    return paths


MERGES = {
    "assignment": ("assignment_change", merges.merge_assignment_calls),
    "employee": ("employee_change", merges.merge_employee_calls),
}


def merge_and_publish(spark: SparkSession, db: Db, table: str, root: str, version: str,
                      previous: str | None = None) -> dict[str, str]:
    """Merge a feed into a table and write the result with the last ``seq`` it applied.

    With ``previous`` (an earlier version under ``root``), the merge starts from that version's table
    and applies only the calls after its recorded ``seq``, which is how an interrupted merge resumes.
    """
    feed, merge = MERGES[table]
    base, since = db[table], None
    if previous is not None:
        base = spark.read.parquet(f"{root.rstrip('/')}/{table}/version={previous}")
        since = spark.read.parquet(f"{root.rstrip('/')}/{table}_applied/version={previous}").first()["last_seq"]
    merged = merge({**db, table: base}, since_seq=since)
    last = db[feed].agg(F.max("seq").alias("last_seq"))
    if since is not None:
        last = last.select(F.greatest(F.col("last_seq"), F.lit(since)).alias("last_seq"))
    return {
        table: write_table(merged, root, table, version),
        f"{table}_applied": write_table(last, root, f"{table}_applied", version),
    }


def publish_clean_assignments(db: Db, root: str, version: str) -> dict[str, str]:
    """The assignment table with all insert calls, or as it was if they break a key, and the rows that break one."""
    published, violations, _ = merges.publish_if_clean(db)
    return {
        "assignment": write_table(published, root, "assignment", version),
        "blocking_rows": write_table(violations, root, "blocking_rows", version),
    }


class NothingDeleted(RuntimeError):
    """A purge found no row to delete; ``code`` is its public error code."""

    def __init__(self, code: int) -> None:
        super().__init__(f"no row to delete (code {code})")
        self.code = code


def publish_staff_purge(db: Db, root: str, version: str) -> dict[str, str]:
    """The assignments left without those of ordinary staff; writes nothing and fails if none is deleted."""
    remaining, code = guards.purge_staff_assignments(db)
    if code is not None:
        raise NothingDeleted(code)
    return {"assignment": write_table(remaining, root, "assignment", version)}


def publish_orphan_purge(db: Db, root: str, version: str) -> dict[str, str]:
    """Assignments and involvements of known projects; writes nothing and fails if none is deleted."""
    _, cleaned, code = guards.purge_orphans(db)
    if code is not None:
        raise NothingDeleted(code)
    return {name: write_table(df, root, name, version) for name, df in cleaned.items()}


def _write_all(tables: Mapping[str, DataFrame], root: str, version: str) -> dict[str, str]:
    return {name: write_table(df, root, name, version) for name, df in tables.items()}


def publish_employee_deletes(db: Db, root: str, version: str) -> dict[str, str]:
    """Employees and assignments without what the delete calls remove, and the refused calls with a message."""
    found = guards.delete_employees(db)
    refused = found.pop("verdicts").where(~F.col("accepted"))
    message = rule_message(F.col("rule"), "emp_id=", F.col("emp_id").cast("string"))
    return _write_all({**found, "refused_deletes": refused.withColumn("message", message)}, root, version)


def publish_project_deletes(db: Db, root: str, version: str) -> dict[str, str]:
    """Projects, assignments and involvements without what the delete calls remove, and how much each call removed."""
    found = guards.delete_projects(db)
    report = found.pop("report")
    return _write_all({**found, "project_deletes": report}, root, version)


def publish_hours_statement(db: Db, root: str, version: str) -> dict[str, str]:
    """The assignment table after all hours updates, or as it was if anybody would be overbooked, and who would be."""
    _, offenders, assignment = ordered.update_assignments(db)
    return _write_all({"assignment": assignment, "overbooked_employees": offenders}, root, version)


def publish_project_moves(db: Db, root: str, version: str) -> dict[str, str]:
    """The involvement table after the moves away from overloaded departments, and the rows whose keys now repeat."""
    moved = repairs.reassign_projects(db)
    return _write_all({"involvement": moved, "repeated_involvements": repairs.duplicated_by_move(moved)}, root, version)


def publish_employee_history(db: Db, root: str, version: str) -> dict[str, str]:
    """Every version of every employee row."""
    return _write_all({"employee_history": history.employee_history(db)}, root, version)
