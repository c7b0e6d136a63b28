"""Raises that restore the rule that department heads earn more than everyone else in their departments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.chains import follow_chains
from tablewarden.operators.ordered import lineage_cut
from tablewarden.plans.lines import loadable_staff

Db = Mapping[str, DataFrame]


def _climb(start: Column, salary: Column, step: int) -> Column:
    """How far above ``start`` the next amount lies that ``salary`` reaches in whole steps."""
    rest = F.pmod(salary - start, F.lit(step))
    return F.when(rest == 0, F.lit(step)).otherwise(rest)


def settle_head_pay(db: Db, step: int = 500) -> tuple[DataFrame, DataFrame]:
    """The smallest raises, in multiples of ``step``, after which each head earns more than every other member.

    Returns the heads with their ``salary`` and ``new_salary``, and the loadable employee rows with the raises.  A raised head
    may need the head above to be raised as well.  As raises are whole steps, the least distance between the two
    salaries is known beforehand, so a head's salary is the greatest amount that arrives over the chains from below.
    NULL salaries are neither compared nor raised.  Heads in a circle can't all earn more than one another: their
    ``new_salary`` is NULL, and their rows stay as they are.  New salaries are two digits wider than stored ones.
    """
    people, department = loadable_staff(db)
    people = lineage_cut(people)
    ids = department.select(F.col("head_id").alias("emp_id")).distinct()
    members = people.where("manager_id IS NOT NULL").groupBy(F.col("manager_id").alias("emp_id")).agg(F.max("salary").alias("best"))
    heads = lineage_cut(people.join(ids, "emp_id", "left_semi").join(members, "emp_id", "left").select("emp_id", "manager_id", "salary", "best"))

    salary, best, above = F.col("salary"), F.col("best"), F.col("above")
    paid = heads.where("salary IS NOT NULL")
    managers = paid.select(F.col("emp_id").alias("manager_id"), salary.alias("above"))
    chains = follow_chains(paid.join(managers, "manager_id", "left").select(
        F.col("emp_id").alias("id"), F.when(above.isNotNull(), F.col("manager_id")).alias("next"), F.lit(1).alias("weight"),
        F.when(best >= salary, best + _climb(best, salary, step)).otherwise(salary).alias("height"), _climb(salary, above, step).alias("climb"),
    ))
    circles = chains.where("steps IS NULL").select(F.col("last").alias("id")).distinct()
    raised = chains.join(circles, "id", "left_anti").select(F.col("id").alias("emp_id"), F.col("peak").cast("decimal(20,2)").alias("new_salary"))
    settled = lineage_cut(heads.join(raised, "emp_id", "left").select("emp_id", "salary", "new_salary"))

    rows = people.join(settled.select("emp_id", "new_salary"), "emp_id", "left").withColumn("salary", F.coalesce("new_salary", "salary"))
    return settled, rows.select(*db["employee"].columns)
