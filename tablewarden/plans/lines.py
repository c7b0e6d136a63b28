"""Who reports to whom: each employee's managers up to the top, and the size of each manager's team."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.chains import follow_chains, name_circles
from tablewarden.operators.ordered import lineage_cut
from tablewarden.plans.loadable import mark_loadable

Db = Mapping[str, DataFrame]


def loadable_staff(db: Db) -> tuple[DataFrame, DataFrame]:
    """The loadable employee rows with ``manager_id``, and the loadable department rows.

    The manager is the head of the employee's department, unless that is the employee.
    """
    marked = mark_loadable({name: db[name] for name in ("employee", "department")})
    department = marked["department"].where("loadable").select(*db["department"].columns)
    manager = F.when(F.col("head_id") != F.col("emp_id"), F.col("head_id")).alias("manager_id")
    employee = marked["employee"].where("loadable").join(department.select("dept_id", "head_id"), "dept_id", "left")
    return employee.select(*db["employee"].columns, manager), department


def reporting_lines(db: Db) -> DataFrame:
    """For every loadable employee the manager, the number of managers above, the topmost, and all who report to them.

    The manager is the head of the employee's department, unless that is the employee.  Where managers lead back to one
    another, ``levels`` and ``top_id`` are NULL, and each of them has all others that lead there in the team.
    Only managers are followed upwards; everyone else stands one step below one of them.
    """
    people = lineage_cut(loadable_staff(db)[0].select("emp_id", "manager_id"))
    direct = people.where("manager_id IS NOT NULL").groupBy(F.col("manager_id").alias("id")).agg(F.count("*").alias("weight"))
    chains = follow_chains(direct.join(people.toDF("id", "next"), "id").select("id", "next", "weight"))
    endless = chains.where("steps IS NULL")
    circles = name_circles(chains.join(endless.select(F.col("last").alias("id")).distinct(), "id", "left_semi"))
    around = endless.join(circles.toDF("last", "circle"), "last").groupBy("circle").agg((F.sum("weight") - 1).alias("others"))
    managers = lineage_cut(chains.join(circles.join(around, "circle"), "id", "left").select(
        "id", "steps", "last", F.coalesce("others", "total").alias("team_size")
    ))
    above = managers.select(F.col("id").alias("manager_id"), "steps", "last")
    top = F.when(F.col("manager_id").isNull(), F.col("emp_id")).when(F.col("steps").isNotNull(), F.col("last"))
    levels = F.when(F.col("manager_id").isNull(), 0).otherwise(F.col("steps") + 1).cast("long")
    return people.join(above, "manager_id", "left").join(managers.select(F.col("id").alias("emp_id"), "team_size"), "emp_id", "left").select(
        "emp_id", "manager_id", levels.alias("levels"), top.alias("top_id"), F.coalesce("team_size", F.lit(0)).alias("team_size")
    )
