"""Every version of every employee row, with the calls that began and ended it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.plans.employee_feed import apply_employee_feed
from tablewarden.plans.reports import EMPLOYEE_COLUMNS
from tablewarden.sources.feeds import calls

Db = Mapping[str, DataFrame]


def row_versions(employee: DataFrame, accepted: DataFrame) -> DataFrame:
    """Follow employee rows through accepted calls (``seq``, ``op`` and the employee columns).

    A delete ends every row of its employee, so the deletes before a call number the employee's lives.  Rows meet
    only the calls of their own life, and windows over a row's calls carry its values forward.  Equal
    stored rows are followed once and repeated at the end.
    """
    before = Window.partitionBy("emp_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    known = accepted.where(F.col("emp_id").isNotNull()).withColumn("life", F.coalesce(F.count_if(F.col("op") == "delete").over(before), F.lit(0)))
    stored = employee.groupBy(*EMPLOYEE_COLUMNS).agg(F.count("*").alias("copies"))
    born = stored.select(*EMPLOYEE_COLUMNS, "copies", F.lit(None).cast("long").alias("born"), F.lit(0).cast("long").alias("life")).unionByName(
        known.where("op = 'create'").select(*EMPLOYEE_COLUMNS, F.lit(1).cast("long").alias("copies"), F.col("seq").alias("born"), "life")
    )
    updates = known.where(F.col("op").isin("set_salary", "set_weekly_hours")).select(
        "emp_id", "life", "seq", "op", F.col("weekly_hours").alias("new_hours"), F.col("salary").alias("new_salary")
    )
    first = born.select("*", F.col("born").alias("seq"), F.lit("").alias("op"), F.col("weekly_hours").alias("new_hours"), F.col("salary").alias("new_salary"))
    events = first.unionByName(born.join(updates, ["emp_id", "life"]).where("born IS NULL OR seq > born"))

    row = Window.partitionBy(*EMPLOYEE_COLUMNS, "born", "life").orderBy(F.col("op") != "", "seq")
    latest = lambda op, col: F.last(F.when(F.col("op").isin("", op), F.struct(F.col(col).alias("value"))), ignorenulls=True).over(row)["value"]
    states = events.withColumns({"hours_now": latest("set_weekly_hours", "new_hours"), "salary_now": latest("set_salary", "new_salary")})
    same = lambda col: F.col(col).eqNullSafe(F.lag(col).over(row))
    changed = states.withColumn("same", same("hours_now") & same("salary_now")).where("op = '' OR NOT same")
    ends = known.where("op = 'delete'").select("emp_id", "life", F.col("seq").alias("deleted"))
    return changed.withColumn("next", F.lead("seq").over(row)).join(ends, ["emp_id", "life"], "left").select(
        "emp_id", "emp_name", F.col("hours_now").alias("weekly_hours"), "dept_id", F.col("salary_now").alias("salary"),
        F.col("seq").alias("from_seq"), F.coalesce("next", "deleted").alias("to_seq"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).drop("copy")


def employee_history(db: Db) -> DataFrame:
    """The versions that the accepted calls of the employee feed leave behind; rejected calls leave no trace."""
    accepted = apply_employee_feed(db).verdicts.where("accepted").select("seq")
    return row_versions(db["employee"], calls(db["employee_change"]).join(accepted, "seq", "left_semi"))
