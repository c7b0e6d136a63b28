"""Runnable jobs: each takes ``(spark, data_dir)``, reads the tables it needs and returns its result.

``data_dir`` holds one Parquet folder per table (``employee.parquet`` and so on).  The jobs only
build plans; nothing runs until the caller collects or writes the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewarden.plans import employee_feed, guards, head_pay, history, integrity, limits, lines, loadable, merges, operations, ordered, reassign, repairs, reports, routing
from tablewarden.session import shared_dir
from tablewarden.sources.tables import load_db, read_version, write_table


def overloaded_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overloaded_employees(load_db(spark, data_dir, ["employee", "assignment"]))


def employee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employee_workload(load_db(spark, data_dir, ["employee", "assignment"]))


def overloaded_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overloaded_leads(load_db(spark, data_dir, ["project"]))


def overloaded_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overloaded_departments(load_db(spark, data_dir, ["involvement"]))


def underloaded_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.underloaded_departments(load_db(spark, data_dir, ["involvement"]))


def underpaid_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.underpaid_heads(load_db(spark, data_dir, ["department", "employee"]))


def underpaid_heads_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.underpaid_heads_strict(load_db(spark, data_dir, ["department", "employee"]))


def ordinary_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ordinary_staff(load_db(spark, data_dir, ["employee", "project", "department"]))


def peer_max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peer_max_salary(load_db(spark, data_dir, ["employee"]))


def misplaced_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.misplaced_heads(load_db(spark, data_dir, ["department", "employee"]))


def multi_department_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.multi_department_heads(load_db(spark, data_dir, ["department"]))


# ------------------------------------------------------------------------------ integrity audits

ALL_TABLES = ["employee", "department", "project", "assignment", "involvement"]
ALL_FEEDS = ["employee_change", "assignment_change", "project_change", "involvement_change", "department_change"]


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.ingest_snapshot(load_db(spark, data_dir, ALL_TABLES))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.integrity_report(load_db(spark, data_dir, ALL_TABLES))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.duplicate_keys(load_db(spark, data_dir, ALL_TABLES))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.orphan_references(load_db(spark, data_dir, ALL_TABLES))


def delete_restrict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ALL_TABLES + ["employee_change", "project_change", "department_change"]
    return integrity.delete_restrict_check(load_db(spark, data_dir, names))


def deferred_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["department_change", "department", "employee", "project", "assignment"]
    return integrity.deferred_key_check(load_db(spark, data_dir, names))


def weekly_hours_cap_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.weekly_hours_cap_violations(load_db(spark, data_dir, ["employee"]))


def numeric_precision_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.numeric_precision_violations(load_db(spark, data_dir, ["employee"]))


def name_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.name_length_violations(load_db(spark, data_dir, ["employee", "department", "project"]))


def key_lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.key_lookup_status(load_db(spark, data_dir, ["employee_change", "employee"]))


def validate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.validate_calls(load_db(spark, data_dir, ALL_FEEDS))


def unmatched_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.unmatched_calls(load_db(spark, data_dir, ALL_TABLES + ALL_FEEDS))


# --------------------------------------------------------------------------------------- repairs


def salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.salary_by_role(load_db(spark, data_dir, ["employee", "project", "department"]))


def reduce_hours_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.reduce_hours_once(load_db(spark, data_dir, ["employee", "assignment"]))


def raise_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.raise_weekly_hours(load_db(spark, data_dir, ["employee", "assignment"]))


def reduce_hours_to_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.reduce_hours_to_fit(load_db(spark, data_dir, ["employee", "assignment"]))


def clear_overloaded_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.clear_overloaded_leads(load_db(spark, data_dir, ["project"]))


def raise_underpaid_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.raise_underpaid_heads(load_db(spark, data_dir, ["department", "employee"]))


def reassign_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.reassign_projects(load_db(spark, data_dir, ["involvement"]))


# ------------------------------------------------------------------------- deletions and guards


def purge_staff_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    remaining, _ = guards.purge_staff_assignments(load_db(spark, data_dir, ["assignment", "employee", "project", "department"]))
    return remaining


def delete_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir, ["employee_change", "employee", "department", "project", "assignment"])
    return guards.delete_employees(db)["verdicts"]


def purge_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, _, _ = guards.purge_orphans(load_db(spark, data_dir, ["project", "assignment", "involvement"]))
    return counts


def delete_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir, ["project_change", "project", "assignment", "involvement"])
    return guards.delete_projects(db)["report"]


def guard_weekly_hours_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    return guards.guard_weekly_hours_floor(load_db(spark, data_dir, ["employee_change", "employee", "assignment"]))


def guard_head_pay_with_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir, ["employee_change", "employee", "department", "project"])
    return guards.guard_head_pay_with_leads(db)


def head_pay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return guards.head_pay_audit(load_db(spark, data_dir, ["employee", "department"]))


def head_pay_with_leads_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return guards.head_pay_with_leads_audit(load_db(spark, data_dir, ["employee", "department", "project"]))


def salary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return guards.salary_alerts(load_db(spark, data_dir, ["employee_change", "employee"]))


# -------------------------------------------------------------------------------------- profiles


def department_health(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir, ["department", "employee", "assignment", "involvement"])
    return reports.department_health(db)


def employee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employee_profile(load_db(spark, data_dir, ["employee", "assignment", "project", "department"]))


def lead_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lead_workload(load_db(spark, data_dir, ["project", "assignment"]))


def project_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.project_staffing(load_db(spark, data_dir, ["project", "assignment", "involvement", "employee"]))


# ------------------------------------------------------------------------- ordered change calls


def guard_salary_decrease(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered.guard_salary_decrease(load_db(spark, data_dir, ["employee_change", "employee"])).verdicts


def guard_hours_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered.guard_hours_increase(load_db(spark, data_dir, ["employee_change", "employee"])).verdicts


def set_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir, ["employee_change", "employee", "assignment"])
    return ordered.set_weekly_hours(db).verdicts


def guard_assignment_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir, ["assignment_change", "assignment", "employee"])
    return ordered.guard_assignment_insert(db).verdicts


def add_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir, ["assignment_change", "assignment", "employee", "project"])
    return ordered.add_assignments(db).verdicts


def set_assignment_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir, ["assignment_change", "assignment", "employee"])
    return ordered.set_assignment_hours(db).verdicts


def guard_assignment_update(spark: SparkSession, data_dir: str) -> DataFrame:
    offenders, _ = ordered.guard_assignment_update(load_db(spark, data_dir, ["assignment_change", "assignment", "employee"]))
    return offenders


def guard_lead_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.guard_lead_limit(load_db(spark, data_dir, ["project_change", "project"])).verdicts


def guard_department_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.guard_department_limit(load_db(spark, data_dir, ["involvement_change", "involvement"])).verdicts


def set_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.set_salaries(load_db(spark, data_dir, ["employee_change", "employee", "department"])).verdicts


def create_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.create_employees(load_db(spark, data_dir, ["employee_change", "employee", "department"])).verdicts


def add_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.add_departments(load_db(spark, data_dir, ["department_change", "department", "employee"])).verdicts


def accepted_salary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.accepted_salary_alerts(load_db(spark, data_dir, ["employee_change", "employee", "department"]))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["employee_change", "assignment_change", "department_change", "employee", "department", "project", "assignment"]
    return operations.reject_summary(load_db(spark, data_dir, names))


# ---------------------------------------------------------------------------------------- merges


def merge_assignment_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return merges.merge_assignment_calls(load_db(spark, data_dir, ["assignment_change", "assignment"]))


def merge_employee_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return merges.merge_employee_calls(load_db(spark, data_dir, ["employee_change", "employee"]))


def publish_if_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    published, _, _ = merges.publish_if_clean(load_db(spark, data_dir, ["assignment", "assignment_change", "employee", "project"]))
    return published


def staffing_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs every repair in order, writes the new table versions to a folder of their own below the shared
    one, and reports, per table, how many rows each version changed."""
    db = load_db(spark, data_dir, ALL_TABLES)
    folder = f"{shared_dir(spark).rstrip('/')}/staffing-repair-{uuid.uuid4().hex}"
    for name, table in repairs.staffing_repair_run(db).items():
        write_table(table, folder, name, "repaired")
    return repairs.repair_summary(db, {name: read_version(spark, folder, name, "repaired") for name in ALL_TABLES})


def reassign_excess_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return reassign.reassign_excess_projects(load_db(spark, data_dir, ["involvement"]))


def key_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row that breaks one of the twelve keys, labelled with the key it breaks."""
    return integrity.key_violations(load_db(spark, data_dir, ALL_TABLES))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct rows that ingestion would quarantine, with the reason."""
    return integrity.ingest_quarantine(load_db(spark, data_dir, ALL_TABLES))


def apply_employee_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per employee call, creates, updates and deletes interleaved in seq order."""
    db = load_db(spark, data_dir, ["employee_change", "employee", "department", "project", "assignment"])
    return employee_feed.apply_employee_feed(db).verdicts


def apply_assignment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per assignment call, inserts, hour updates and deletes interleaved in seq order."""
    db = load_db(spark, data_dir, ["assignment_change", "assignment", "employee", "project"])
    return ordered.apply_assignment_feed(db).verdicts


def apply_project_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per project call, inserts, lead changes and deletes interleaved in seq order."""
    return limits.apply_project_feed(load_db(spark, data_dir, ["project_change", "project"])).verdicts


def apply_involvement_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per involvement call, inserts, moves and deletes interleaved in seq order."""
    return limits.apply_involvement_feed(load_db(spark, data_dir, ["involvement_change", "involvement"])).verdicts


def apply_staff_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per employee or assignment call, both feeds interleaved in seq order."""
    names = ["employee_change", "assignment_change", "employee", "department", "project", "assignment"]
    return employee_feed.apply_staff_feeds(load_db(spark, data_dir, names)).verdicts


def capacity_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.capacity_headroom(load_db(spark, data_dir, ["employee", "assignment"]))


def route_refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find colleagues for refused requests; the new assignment table is written to the shared folder."""
    db = load_db(spark, data_dir, ["assignment_change", "assignment", "employee", "project"])
    routed, assignment = routing.route_refused_requests(db)
    write_table(assignment, f"{shared_dir(spark).rstrip('/')}/routed-{uuid.uuid4().hex}", "assignment", "routed")
    return routed


def head_pay_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.head_pay_by_department(load_db(spark, data_dir, ["department", "employee"]))


def delete_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return guards.delete_departments(load_db(spark, data_dir, ["department_change", "department", "employee", "involvement"])).verdicts


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every employee row through the accepted calls of the employee feed."""
    return history.employee_history(load_db(spark, data_dir, ["employee_change", "employee", "department", "project", "assignment"]))


def loadable_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return loadable.loadable_snapshot(load_db(spark, data_dir, ["employee", "department", "project", "assignment", "involvement"]))


def reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's manager, the managers above up to the top, and the size of their team."""
    return lines.reporting_lines(load_db(spark, data_dir, ["employee", "department"]))


def settle_head_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest raises that let every head out-earn their departments; the new employee table is written to the
    shared folder."""
    settled, employee = head_pay.settle_head_pay(load_db(spark, data_dir, ["employee", "department"]))
    write_table(employee, f"{shared_dir(spark).rstrip('/')}/head-pay-{uuid.uuid4().hex}", "employee", "settled")
    return settled
