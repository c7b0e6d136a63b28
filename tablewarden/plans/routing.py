"""Find colleagues for assignment requests that were refused because the employee asked for is full."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablewarden.operators.ordered import converge, fold_by_key, lineage_cut
from tablewarden.plans.ordered import add_assignments
from tablewarden.plans.reports import capacity_headroom
from tablewarden.sources.feeds import calls

Db = Mapping[str, DataFrame]
_ANSWER = StructType([StructField(c, LongType(), False) for c in ("seq", "headroom", "emp_id")])
# The order of a department's rows: colleagues and what they work on, then each request before what it changes elsewhere.
MEMBER, HOLDS, ASKS, TAKES = range(4)
_ROW = ["dept_id", "seq", "kind", "emp_id", "proj_id", "hours", "alone"]


def _route_step(state: dict, r: dict):
    """One department: its colleagues by headroom, and who works on which project."""
    room, holders, heap = state.setdefault("room", {}), state.setdefault("holders", {}), state.setdefault("heap", [])
    kind, emp, proj, hours = r["kind"], r["emp_id"], r["proj_id"], r["hours"]

    def take(emp: int) -> None:
        holders.setdefault(proj, set()).add(emp)
        room[emp] -= hours
        heapq.heappush(heap, (-room[emp], emp))

    if kind == MEMBER:
        room[emp] = hours
        heapq.heappush(heap, (-hours, emp))
    elif kind == HOLDS:
        holders.setdefault(proj, set()).add(emp)
    elif kind == TAKES:
        take(emp)
    else:
        passed, best = [], None
        while heap and best is None and -heap[0][0] >= hours:
            free, other = heap[0]
            if room[other] != -free:  # an earlier headroom
                heapq.heappop(heap)
            elif other == emp or other in holders.get(proj, ()):
                passed.append(heapq.heappop(heap))
            else:
                best = other
        for entry in passed:
            heapq.heappush(heap, entry)
        if best is not None:
            answer = {"seq": r["seq"], "headroom": room[best], "emp_id": best}
            if r["alone"]:
                take(best)
            return answer
    return None


def route_refused_requests(db: Db) -> tuple[DataFrame, DataFrame]:
    """Give each refused request, in ``seq`` order, to the colleague with the most headroom.

    Requests are the inserts that ``add_assignments`` refuses as over capacity, on the table it leaves.  A colleague
    shares a department with the employee asked for, has at least the hours asked for left and isn't on the project
    yet; the lowest id wins among equals.  What a colleague takes counts for later requests.

    Each department folds its own requests.  People in several departments couple them: what is decided elsewhere
    comes from the previous round, until the rounds agree.  Returns the requests (``seq, emp_id, proj_id, hours,
    routed_to``, NULL if nobody has room) and the assignment table with what was routed.
    """
    outcome = add_assignments(db)
    assignment = lineage_cut(outcome.tables["assignment"])
    refused = outcome.verdicts.where("rule = 'over_capacity'").select("seq", "emp_id", "proj_id")
    requests = lineage_cut(refused.join(calls(db["assignment_change"], ["insert"]).select("seq", "hours"), "seq"))
    homes = db["employee"].where("emp_id IS NOT NULL AND dept_id IS NOT NULL").select("emp_id", "dept_id").distinct()
    counted = homes.groupBy("emp_id").agg((F.count("*") == 1).alias("alone"))
    asks = lineage_cut(
        requests.join(db["project"].select("proj_id"), "proj_id", "left_semi").join(homes, "emp_id").join(counted, "emp_id")
        .withColumn("kind", F.lit(ASKS)).select(*_ROW)
    )
    free = capacity_headroom({**db, "assignment": assignment}).where("headroom IS NOT NULL").select("emp_id", F.col("headroom").alias("hours"))
    members = lineage_cut(homes.join(asks, "dept_id", "left_semi").join(free, "emp_id"))
    holds = assignment.select("emp_id", "proj_id").distinct().join(members.select("emp_id", "dept_id"), "emp_id").join(asks, ["dept_id", "proj_id"], "left_semi")
    stored = lineage_cut(
        members.withColumn("kind", F.lit(MEMBER)).unionByName(holds.withColumn("kind", F.lit(HOLDS)), allowMissingColumns=True)
        .withColumns({"seq": F.lit(None).cast("long"), "alone": F.lit(None).cast("boolean")}).select(*_ROW)
    )
    own = asks.where("alone").select("seq", "dept_id")

    def run_round(guess: DataFrame) -> DataFrame:
        taken = requests.drop("emp_id").join(guess.where("routed_to IS NOT NULL").withColumnRenamed("routed_to", "emp_id"), "seq")
        elsewhere = taken.join(members.select("emp_id", "dept_id"), "emp_id").join(own, ["seq", "dept_id"], "left_anti")
        rows = stored.unionByName(asks).unionByName(elsewhere.withColumns({"kind": F.lit(TAKES), "alone": F.lit(None).cast("boolean")}).select(*_ROW))
        answers = fold_by_key(rows, ["dept_id"], ["seq", "kind"], _route_step, _ANSWER)
        best = answers.groupBy("seq").agg(F.min(F.struct(-F.col("headroom"), "emp_id")).alias("best"))
        return requests.select("seq").join(best, "seq", "left").select("seq", F.col("best.emp_id").alias("routed_to"))

    settled = converge(requests.select("seq", F.lit(None).cast("long").alias("routed_to")), run_round, flag="routed_to")
    routed = requests.join(settled, "seq").select("seq", "emp_id", "proj_id", "hours", "routed_to")
    new = routed.where("routed_to IS NOT NULL").select(F.col("routed_to").alias("emp_id"), "proj_id", "hours")
    return routed, assignment.unionByName(new)
