"""Declared schemas of the staffing tables and of the change-call feeds."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SALARY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EMPLOYEE = _schema(
    ("emp_id", LongType()),
    ("emp_name", StringType()),
    ("weekly_hours", LongType()),
    ("dept_id", LongType()),
    ("salary", SALARY),
)
DEPARTMENT = _schema(("dept_id", LongType()), ("dept_name", StringType()), ("head_id", LongType()))
PROJECT = _schema(("proj_id", LongType()), ("proj_name", StringType()), ("lead_id", LongType()))
ASSIGNMENT = _schema(("emp_id", LongType()), ("proj_id", LongType()), ("hours", LongType()))
INVOLVEMENT = _schema(("dept_id", LongType()), ("proj_id", LongType()))

_CALL = (("seq", LongType()), ("ts", TimestampType()), ("op", StringType()))
EMPLOYEE_CHANGE = _schema(*_CALL, *[(f.name, f.dataType) for f in EMPLOYEE.fields])
ASSIGNMENT_CHANGE = _schema(*_CALL, *[(f.name, f.dataType) for f in ASSIGNMENT.fields])
PROJECT_CHANGE = _schema(*_CALL, *[(f.name, f.dataType) for f in PROJECT.fields])
INVOLVEMENT_CHANGE = _schema(
    *_CALL, ("dept_id", LongType()), ("proj_id", LongType()), ("new_dept_id", LongType())
)
DEPARTMENT_CHANGE = _schema(*_CALL, *[(f.name, f.dataType) for f in DEPARTMENT.fields])

TABLES: dict[str, StructType] = {
    "employee": EMPLOYEE,
    "department": DEPARTMENT,
    "project": PROJECT,
    "assignment": ASSIGNMENT,
    "involvement": INVOLVEMENT,
}
FEEDS: dict[str, StructType] = {
    "employee_change": EMPLOYEE_CHANGE,
    "assignment_change": ASSIGNMENT_CHANGE,
    "project_change": PROJECT_CHANGE,
    "involvement_change": INVOLVEMENT_CHANGE,
    "department_change": DEPARTMENT_CHANGE,
}
SCHEMAS: dict[str, StructType] = {**TABLES, **FEEDS}

# Primary keys of the staffing tables, in declared order.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "employee": ("emp_id",),
    "department": ("dept_id",),
    "project": ("proj_id",),
    "assignment": ("emp_id", "proj_id"),
    "involvement": ("dept_id", "proj_id"),
}

# Foreign keys: name -> (child table, child column, parent table, parent column, deferred).
FOREIGN_KEYS: dict[str, tuple[str, str, str, str, bool]] = {
    "fk_employee_department": ("employee", "dept_id", "department", "dept_id", False),
    "fk_department_head": ("department", "head_id", "employee", "emp_id", True),
    "fk_project_lead": ("project", "lead_id", "employee", "emp_id", True),
    "fk_assignment_employee": ("assignment", "emp_id", "employee", "emp_id", True),
    "fk_assignment_project": ("assignment", "proj_id", "project", "proj_id", False),
    "fk_involvement_department": ("involvement", "dept_id", "department", "dept_id", False),
    "fk_involvement_project": ("involvement", "proj_id", "project", "proj_id", False),
}

# Operation words each feed knows, and the columns a call of that feed must name.
KNOWN_OPS: dict[str, tuple[str, ...]] = {
    "employee_change": ("create", "set_salary", "set_weekly_hours", "delete"),
    "assignment_change": ("insert", "set_hours", "delete"),
    "project_change": ("insert", "set_lead", "delete"),
    "involvement_change": ("insert", "move", "delete"),
    "department_change": ("add", "delete"),
}
TARGET_KEYS: dict[str, tuple[str, ...]] = {
    "employee_change": ("emp_id",),
    "assignment_change": ("emp_id", "proj_id"),
    "project_change": ("proj_id",),
    "involvement_change": ("dept_id", "proj_id"),
    "department_change": ("dept_id",),
}
