"""Public error codes of the checked operations, by operation and failed rule.

These are the codes the original single-row procedures return; a rule an operation does not know
maps to the catch-all -20999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATCH_ALL = -20999

# Operation -> {rule: public code}, as the single-row procedures number their failures.
PUBLIC_CODES: dict[str, dict[str, int]] = {
    "create_employees": {
        "duplicate_id": -20101, "unknown_department": -20102, "hours_cap": -20103,
        "number_too_large": -20104, "string_too_long": -20105, "head_pay": -20106,
    },
    "set_weekly_hours": {"not_found": -20101, "hours_increase": -20102, "below_assigned": -20112},
    "set_salaries": {"not_found": -20101, "salary_decrease": -20103, "head_pay": -20104},
    "set_assignment_hours": {"not_found": -20105},
    "add_assignments": {},
    "add_departments": {"unknown_head": -20109, "head_pay": -20110},
}


def public_code(operation: str, rule: Column) -> Column:
    """The public code of ``rule`` for ``operation``; NULL when the call was accepted."""
    out = F.lit(CATCH_ALL)
    for name, code in PUBLIC_CODES[operation].items():
        out = F.when(rule == F.lit(name), F.lit(code)).otherwise(out)
    return F.when(rule.isNotNull(), out).cast("int")


def translate_errors(verdicts: DataFrame, operation: str) -> DataFrame:
    """Replace ``code`` by the operation's public code for the failed ``rule``."""
    return verdicts.withColumn("code", public_code(operation, F.col("rule")))
