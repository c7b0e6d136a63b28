"""Change operations whose verdicts depend on earlier calls of the same batch.

Calls take effect in ``seq`` order and a rejected call changes nothing, so it must not use up any
capacity.  Rules that only read the stored tables are joins; the stateful part of each operation is
a window (running aggregates), a per-key fold or a fixed-point iteration (see
``tablewarden.operators.ordered``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from tablewarden.functions.columns import with_verdict
from tablewarden.operators.ordered import fold_by_key, lineage_cut
from tablewarden.plans.outcome import Outcome
from tablewarden.sources.feeds import calls

Db = Mapping[str, DataFrame]
VERDICT = ["seq", "emp_id", "accepted", "rule", "code"]
PAIR_VERDICT = ["seq", "emp_id", "proj_id", "accepted", "rule", "code"]


def employee_state(employee: DataFrame) -> DataFrame:
    """Per employee id: known flag, best and lowest salary, lowest and highest weekly hours of its rows."""
    return employee.where(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(
        F.lit(True).alias("__known"),
        F.max("salary").alias("__max_salary"),
        F.min("weekly_hours").alias("__cap"),
    )


def stored_hours(assignment: DataFrame) -> DataFrame:
    """Per employee id: the sum of non-NULL assigned hours (absent when none)."""
    return assignment.where(F.col("hours").isNotNull()).groupBy("emp_id").agg(F.sum("hours").alias("__assigned"))


def last_accepted(verdicts: DataFrame, key: list[str], value: str) -> DataFrame:
    """Per key: the value of the accepted call with the highest ``seq`` (NULL values included)."""
    return (
        verdicts.where(F.col("accepted"))
        .groupBy(*key)
        .agg(F.max(F.struct("seq", value)).alias("__last"))
        .select(*key, F.col(f"__last.{value}").alias(f"__new_{value}"))
    )


def set_column(table: DataFrame, changes: DataFrame, key: list[str], col: str) -> DataFrame:
    """Replace ``col`` on every row whose key has a change in ``changes`` (``key`` + ``__new_<col>``)."""
    flagged = changes.withColumn("__hit", F.lit(True))
    out = table.join(flagged, key, "left")
    new = F.when(F.col("__hit"), F.col(f"__new_{col}")).otherwise(F.col(col)).cast(table.schema[col].dataType)
    return out.select(*[new.alias(c) if c == col else F.col(c) for c in table.columns])


def _monotonic(c: DataFrame, value: str, state: str, worse: str, blocks: int = 256) -> DataFrame:
    """Running state of a per-employee monotonic column over the calls in ``seq`` order.

    The state before a call is the best of the stored state and the earlier calls' values, counted
    from the last call that set the value to NULL (after which every row is NULL).  Rejected calls
    never move the state, because they are on the wrong side of it, so no verdict is needed: the state
    is a running maximum (or minimum) with resets, which is associative.

    That makes a two-level scan possible, so one employee's calls never have to sit in one task: calls
    are cut into ``blocks`` contiguous ``seq`` ranges; a window inside each (employee, block) gives the
    in-block state; a window over each employee's block summaries (at most ``blocks`` rows) gives the
    state entering each block; the two combine exactly.
    """
    agg = F.max if worse == ">" else F.min
    pick = F.greatest if worse == ">" else F.least
    dtype = c.schema[value].dataType
    unnamed = c.where(F.col("emp_id").isNull()).withColumn("__state", F.lit(None).cast(dtype))
    c = c.where(F.col("emp_id").isNotNull())
    lo, hi = c.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return unnamed
    span = float(hi - lo + 1)
    c = c.withColumn("__block", F.floor((F.col("seq") - F.lit(lo)).cast("double") * blocks / span).cast("long"))
    key = ["emp_id", "__block"]
    before = Window.partitionBy(*key).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("__resets", F.coalesce(F.sum(F.col(value).isNull().cast("int")).over(before), F.lit(0)))
    in_run = Window.partitionBy(*key, "__resets").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("__prev", agg(value).over(in_run))

    last_reset = c.groupBy(*key).agg(
        F.max(F.when(F.col(value).isNull(), F.col("seq"))).alias("__last_reset"), agg(value).alias("__all")
    )
    tail = (
        c.join(last_reset.where(F.col("__last_reset").isNotNull()), key)
        .where(F.col("seq") > F.col("__last_reset"))
        .groupBy(*key).agg(agg(value).alias("__after"))
    )
    summary = last_reset.join(tail, key, "left").withColumn(
        "__contrib", F.when(F.col("__last_reset").isNotNull(), F.col("__after")).otherwise(F.col("__all"))
    )
    by_block = Window.partitionBy("emp_id").orderBy("__block")
    summary = summary.withColumn(
        "__group", F.sum(F.col("__last_reset").isNotNull().cast("int")).over(by_block.rowsBetween(Window.unboundedPreceding, 0))
    )
    in_group = Window.partitionBy("emp_id", "__group").orderBy("__block").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("__through", agg("__contrib").over(in_group))
    summary = summary.select(
        *key,
        F.lag("__through").over(by_block).alias("__enter_run"),
        F.lag("__group").over(by_block).alias("__enter_group"),
    )
    c = c.join(summary, key)
    entering = F.when(
        F.col("__enter_group").isNull() | (F.col("__enter_group") == 0), pick(F.col(state), F.col("__enter_run"))
    ).otherwise(F.col("__enter_run"))
    c = c.withColumn("__state", F.when(F.col("__resets") == 0, pick(entering, F.col("__prev"))).otherwise(F.col("__prev")))
    return c.unionByName(unnamed, allowMissingColumns=True)


def guard_salary_decrease(db: Db) -> Outcome:
    """Salary updates in ``seq`` order; one that would lower a current salary is rejected (-20001)."""
    c = calls(db["employee_change"], ["set_salary"]).select("seq", "emp_id", "salary")
    c = c.join(employee_state(db["employee"]), "emp_id", "left")
    c = _monotonic(c, "salary", "__max_salary", ">")
    v = with_verdict(c, [("salary_decrease", -20001, F.col("__known") & (F.col("__state") > F.col("salary")))])
    employee = set_column(db["employee"], last_accepted(v.where(F.col("__known")), ["emp_id"], "salary"), ["emp_id"], "salary")
    return Outcome(v.select(*VERDICT), {"employee": employee})


def guard_hours_increase(db: Db) -> Outcome:
    """Weekly-hours updates in ``seq`` order; one that would raise current hours is rejected (-20002)."""
    c = calls(db["employee_change"], ["set_weekly_hours"]).select("seq", "emp_id", "weekly_hours")
    c = c.join(employee_state(db["employee"]), "emp_id", "left")
    c = _monotonic(c, "weekly_hours", "__cap", "<")
    v = with_verdict(c, [("hours_increase", -20002, F.col("__known") & (F.col("__state") < F.col("weekly_hours")))])
    changes = last_accepted(v.where(F.col("__known")), ["emp_id"], "weekly_hours")
    return Outcome(v.select(*VERDICT), {"employee": set_column(db["employee"], changes, ["emp_id"], "weekly_hours")})


def set_weekly_hours(db: Db) -> Outcome:
    """Checked weekly-hours updates: unknown employee -20101, below assigned hours -20112, increase -20102.

    The first two rules read only stored tables (this operation changes neither the set of employees
    nor any assignment), so calls failing them are settled by joins and never touch the state; the
    increase rule runs as running minima over the remaining calls.
    """
    c = calls(db["employee_change"], ["set_weekly_hours"]).select("seq", "emp_id", "weekly_hours")
    c = c.join(employee_state(db["employee"]), "emp_id", "left").join(stored_hours(db["assignment"]), "emp_id", "left")
    static = [
        ("not_found", -20101, F.col("__known").isNull()),
        ("below_assigned", -20112, F.col("weekly_hours") < F.col("__assigned")),
    ]
    c = with_verdict(c, static)
    live = _monotonic(c.where(F.col("accepted")), "weekly_hours", "__cap", "<")
    live = with_verdict(live, [("hours_increase", -20102, F.col("__state") < F.col("weekly_hours"))])
    v = c.where(~F.col("accepted")).select(*VERDICT).unionByName(live.select(*VERDICT))
    changes = last_accepted(v.join(c.select("seq", "weekly_hours"), "seq"), ["emp_id"], "weekly_hours")
    return Outcome(v, {"employee": set_column(db["employee"], changes, ["emp_id"], "weekly_hours")})


# --------------------------------------------------------------------------- capacity folds

_FOLD_OUT = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("emp_id", LongType(), True),
        StructField("proj_id", LongType(), True),
        StructField("accepted", BooleanType(), False),
        StructField("rule", StringType(), True),
        StructField("code", IntegerType(), True),
    ]
)


def with_stored_assignments(c: DataFrame, db: Db) -> DataFrame:
    """Assignment calls with what the stored tables say about their employee, key and project."""
    emp = employee_state(db["employee"]).select("emp_id", "__known", "__cap")
    keys = db["assignment"].groupBy("emp_id", "proj_id").agg(
        F.count(F.lit(1)).alias("__key_rows"), F.coalesce(F.sum("hours"), F.lit(0)).alias("__key_hours")
    )
    c = c.join(emp, "emp_id", "left").join(stored_hours(db["assignment"]), "emp_id", "left")
    c = c.join(keys, ["emp_id", "proj_id"], "left")
    if "project" in db:
        c = c.join(db["project"].select("proj_id").distinct().withColumn("__known_proj", F.lit(True)), "proj_id", "left")
    return c


def _capacity_inputs(db: Db, ops: list[str]) -> DataFrame:
    """Assignment calls with what the stored tables say about them, one row per call."""
    return with_stored_assignments(calls(db["assignment_change"], ops).select("seq", "op", "emp_id", "proj_id", "hours"), db)


def _insert_step(full_checks: bool, capacity_code: int, unknown_code: int):
    """Step of the insert fold: state is the running assigned total and the keys accepted so far."""

    def step(state: dict, r: dict) -> dict:
        if not state:
            state["total"] = r["__assigned"] or 0
            state["keys"] = set()
        hours, cap, proj = r["hours"], r["__cap"], r["proj_id"]
        rule, code = None, None
        if not r["__known"]:
            rule, code = "unknown_employee", unknown_code
        elif hours is not None and cap is not None and state["total"] + hours > cap:
            rule, code = "over_capacity", capacity_code
        elif full_checks and proj is None:
            rule, code = "null_key", -20999
        elif full_checks and (r["__key_rows"] is not None or proj in state["keys"]):
            rule, code = "duplicate_key", -20999
        elif full_checks and not r["__known_proj"]:
            rule, code = "unknown_project", -20999
        if rule is None:
            state["total"] += hours or 0
            state["keys"].add(proj)
        return {"seq": r["seq"], "emp_id": r["emp_id"], "proj_id": proj, "accepted": rule is None, "rule": rule, "code": code}

    return step


def _apply_inserts(db: Db, verdicts: DataFrame) -> DataFrame:
    new_rows = verdicts.where(F.col("accepted")).join(
        calls(db["assignment_change"], ["insert"]).select("seq", "hours"), "seq"
    )
    return db["assignment"].unionByName(new_rows.select("emp_id", "proj_id", "hours"))


def guard_assignment_insert(db: Db) -> Outcome:
    """Assignment inserts in ``seq`` order: unknown employee (100), over capacity (-20005).

    A per-employee fold: a rejected insert adds nothing, so later inserts see only accepted hours.
    """
    c = _capacity_inputs({k: v for k, v in db.items() if k != "project"}, ["insert"]).withColumn("__known_proj", F.lit(True))
    v = fold_by_key(c, ["emp_id"], ["seq"], _insert_step(False, -20005, 100), _FOLD_OUT)
    return Outcome(v, {"assignment": _apply_inserts(db, v)})


def add_assignments(db: Db) -> Outcome:
    """Checked assignment inserts; every failure is -20999, the rule names the cause.

    Rules in order: unknown employee, over capacity, NULL project, key already present (stored or
    accepted earlier in the batch), unknown project.
    """
    c = _capacity_inputs(db, ["insert"])
    v = fold_by_key(c, ["emp_id"], ["seq"], _insert_step(True, -20999, -20999), _FOLD_OUT)
    return Outcome(v, {"assignment": _apply_inserts(db, v)})


def _hours_update_step(state: dict, r: dict) -> dict:
    """Step of the hours-update fold: state is the employee's total and the current hours of each touched key."""
    if not state:
        state["total"] = r["__assigned"] or 0
        state["keys"] = {}
    proj, rows = r["proj_id"], r["__key_rows"]
    rule, code = None, None
    if rows is None or proj is None or r["emp_id"] is None:
        rule, code = "not_found", -20105
    else:
        current = state["keys"].get(proj, r["__key_hours"])
        new_key = rows * (r["hours"] or 0)
        total = state["total"] - current + new_key
        if r["__cap"] is not None and total > r["__cap"]:
            rule, code = "over_capacity", -20999
        else:
            state["total"] = total
            state["keys"][proj] = new_key
    return {"seq": r["seq"], "emp_id": r["emp_id"], "proj_id": proj, "accepted": rule is None, "rule": rule, "code": code}


def set_assignment_hours(db: Db) -> Outcome:
    """Checked hours updates on (emp_id, proj_id): unknown key -20105, over capacity -20999.

    A per-employee fold; an update replaces the key's contribution to the employee's total.
    """
    c = _capacity_inputs({k: v for k, v in db.items() if k != "project"}, ["set_hours"])
    v = fold_by_key(c, ["emp_id"], ["seq"], _hours_update_step, _FOLD_OUT)
    accepted = v.join(calls(db["assignment_change"], ["set_hours"]).select("seq", "hours"), "seq")
    changes = last_accepted(accepted, ["emp_id", "proj_id"], "hours")
    return Outcome(v, {"assignment": set_column(db["assignment"], changes, ["emp_id", "proj_id"], "hours")})


def guard_assignment_update(db: Db) -> tuple[DataFrame, DataFrame]:
    """All hours updates applied as one statement (last call per key wins), then each touched
    employee's total is checked against their weekly hours.

    Returns the offending employees and the table as the statement would leave it.  Any offender fails the
    whole statement: ``update_assignments`` decides which table stays.
    """
    c = calls(db["assignment_change"], ["set_hours"]).select("seq", "emp_id", "proj_id", "hours")
    keys = db["assignment"].select("emp_id", "proj_id").distinct()
    live = c.join(keys, ["emp_id", "proj_id"], "left_semi").withColumn("accepted", F.lit(True))
    changes = last_accepted(live, ["emp_id", "proj_id"], "hours")
    after = set_column(db["assignment"], changes, ["emp_id", "proj_id"], "hours")
    touched = changes.select("emp_id").distinct()
    totals = after.join(touched, "emp_id", "left_semi").groupBy("emp_id").agg(F.sum("hours").cast("bigint").alias("total_hours"))
    caps = db["employee"].where(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(F.min("weekly_hours").alias("weekly_hours"))
    offenders = totals.join(caps, "emp_id").where(F.col("total_hours") > F.col("weekly_hours"))
    offenders = offenders.select("emp_id", "total_hours", "weekly_hours")
    return offenders, after


def update_assignments(db: Db) -> tuple[int | None, DataFrame, DataFrame]:
    """Apply all hours updates, or none: the code, the offending employees and the table that stays.

    If any touched employee would end above their weekly hours, the code is -20006 and the stored table
    stays as it is.
    """
    offenders, after = guard_assignment_update(db)
    offenders = lineage_cut(offenders)
    if offenders.isEmpty():
        return None, offenders, after
    return -20006, offenders, db["assignment"]


def assignment_feed_step(state: dict, r: dict):
    """Inserts, hour updates and deletes of one employee's assignments, in ``seq`` order.

    State: the employee's total and, per project key touched so far, ``[rows, hours sum]``; keys not
    touched yet are read from the stored counts carried on the call.
    """
    if not state:
        state["total"] = r["__assigned"] or 0
        state["keys"] = {}
    proj, hours, op = r["proj_id"], r["hours"], r["op"]
    keys = state["keys"]
    rows, key_hours = keys.get(proj, [r["__key_rows"] or 0, r["__key_hours"] or 0])
    rule = None
    if op == "insert":
        if not r["__known"]:
            rule = "unknown_employee"
        elif hours is not None and r["__cap"] is not None and state["total"] + hours > r["__cap"]:
            rule = "over_capacity"
        elif proj is None:
            rule = "null_key"
        elif rows:
            rule = "duplicate_key"
        elif not r["__known_proj"]:
            rule = "unknown_project"
        else:
            keys[proj] = [rows + 1, key_hours + (hours or 0)]
            state["total"] += hours or 0
    elif op == "set_hours":
        if r["emp_id"] is None or proj is None or not rows:
            rule = "not_found"
        else:
            new_key = rows * (hours or 0)
            total = state["total"] - key_hours + new_key
            if r["__cap"] is not None and total > r["__cap"]:
                rule = "over_capacity"
            else:
                state["total"] = total
                keys[proj] = [rows, new_key]
    elif r["emp_id"] is not None and proj is not None:
        state["total"] -= key_hours
        keys[proj] = [0, 0]
    code = None if rule is None else (-20105 if rule == "not_found" else -20999)
    return {"seq": r["seq"], "emp_id": r["emp_id"], "proj_id": proj, "accepted": rule is None, "rule": rule, "code": code}


def assignments_after(assignment: DataFrame, accepted: DataFrame) -> DataFrame:
    """The assignment table after accepted calls (``seq``, ``op``, the key and ``hours``) in ``seq`` order."""
    key = ["emp_id", "proj_id"]
    last = accepted.where(F.col("op") != "insert").groupBy(*key).agg(F.max(F.struct("seq", "op", "hours")).alias("__last"))
    stored = assignment.withColumn("__at", F.lit(None).cast("long"))
    added = accepted.where(F.col("op") == "insert").select(*key, "hours", F.col("seq").alias("__at"))
    rows = stored.unionByName(added).join(last, key, "left")
    after_last = F.col("__last").isNull() | (F.col("__at").isNotNull() & (F.col("__at") > F.col("__last.seq")))
    gone = ~after_last & (F.col("__last.op") == "delete")
    hours = F.when(after_last, F.col("hours")).otherwise(F.col("__last.hours"))
    return rows.where(~gone).select("emp_id", "proj_id", hours.alias("hours"))


def apply_assignment_feed(db: Db) -> Outcome:
    """Assignment inserts, hour updates and deletes interleaved in ``seq`` order, one fold per employee.

    Inserts use the insert rule chain, updates the update chain (not found -20105, over capacity
    -20999); deletes remove every row of their key and are always accepted.
    """
    c = _capacity_inputs(db, ["insert", "set_hours", "delete"])
    v = fold_by_key(c, ["emp_id"], ["seq"], assignment_feed_step, _FOLD_OUT)
    v = v.join(c.select("seq", "op"), "seq").select("seq", "op", "emp_id", "proj_id", "accepted", "rule", "code")
    ok = v.where(F.col("accepted")).join(c.select("seq", "hours"), "seq")
    return Outcome(v, {"assignment": assignments_after(db["assignment"], ok)})
