"""Column expressions shared by the jobs: NULL-safe tests, defaults, messages and verdicts.

A business rule fails only when its test is true; a test that is NULL (a comparison with a missing
value) passes.  ``fails`` encodes that once so every rule uses the same three-valued logic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fails(cond: Column) -> Column:
    """True only when ``cond`` is true; NULL counts as passing."""
    return F.coalesce(cond, F.lit(False))


def null_default(col: Column | str, default: object) -> Column:
    """``NVL(col, default)``."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(default))


def concat_message(*parts: Column | str) -> Column:
    """Concatenate text and numbers into a message; a NULL part is skipped, not the whole message."""
    return F.concat_ws("", *[p if isinstance(p, Column) else F.lit(p) for p in parts])


def conditional(branches: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """``IF / ELSIF / ELSE``: the first branch whose test is true; a NULL test is not taken."""
    out = None
    for test, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        out = F.when(fails(test), value) if out is None else out.when(fails(test), value)
    default = default if isinstance(default, Column) else F.lit(default)
    return default if out is None else out.otherwise(default)


def first_failing(rules: Sequence[tuple[str, int, Column]]) -> tuple[Column, Column, Column]:
    """Columns ``(accepted, rule, code)`` for rules checked in order, first failing wins.

    ``rules`` holds ``(rule name, public code, failure test)``; NULL tests pass.
    """
    rule = conditional([(test, name) for name, _, test in rules]).cast("string")
    code = conditional([(test, code) for _, code, test in rules]).cast("int")
    return rule.isNull(), rule, code


def with_verdict(df, rules: Sequence[tuple[str, int, Column]]):
    """Add ``accepted``, ``rule`` and ``code`` to a calls DataFrame."""
    accepted, rule, code = first_failing(rules)
    return df.withColumn("rule", rule).withColumn("code", code).withColumn("accepted", F.col("rule").isNull())


# Readable text for each rule name, used in the rejected-calls log.
RULE_TEXT = {
    "salary_decrease": "salary may not decrease",
    "hours_increase": "weekly hours may not increase",
    "head_or_lead": "a department head or project lead cannot be deleted",
    "unknown_employee": "no such employee",
    "over_capacity": "assigned hours would exceed weekly hours",
    "below_assigned": "weekly hours would fall below assigned hours",
    "lead_limit": "lead would be responsible for too many projects",
    "department_limit": "department would be involved in too many projects",
    "head_pay": "a department head must earn more than their colleagues",
    "number_too_large": "number too large for its column",
    "string_too_long": "text too long for its column",
    "null_id": "id is missing",
    "duplicate_id": "id already exists",
    "hours_cap": "weekly hours above the cap",
    "unknown_department": "no such department",
    "not_found": "no such row",
    "null_key": "key is missing",
    "duplicate_key": "key already exists",
    "unknown_project": "no such project",
    "has_dependents": "rows still refer to it",
    "unknown_head": "no such employee to head the department",
}


def rule_message(rule: Column, *context: Column | str) -> Column:
    """``"<rule text> (<context>)"`` for a rejected call, NULL when accepted."""
    text = F.coalesce(
        *[F.when(rule == F.lit(name), F.lit(msg)) for name, msg in RULE_TEXT.items()], rule
    )
    return F.when(rule.isNotNull(), concat_message(text, " (", *context, ")"))
