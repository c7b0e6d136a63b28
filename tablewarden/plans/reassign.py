"""Move only the excess involvements of over-committed departments into free slots, first fit.

Over departments keep their ``limit`` lowest projects; the rest are excess rows, walked in
``(dept_id, proj_id)`` order.  Free departments (1 to ``limit - 1`` rows) offer ``limit - count`` slots,
listed by ``dept_id``.  Each excess row takes the first unused slot whose department does not hold its
project yet (stored, or moved in earlier); a row that finds none stays.

The walk is sequential by nature, so it is cut into chunks of consecutive excess rows that run in
parallel, each assuming it starts "aligned": every earlier slot used, none pending.  A department that
already holds a project makes a row skip a slot, which stays pending for later rows; when a chunk ends
with pending slots (or needs slots beyond the ones it was given), the chunks after it are run again
from the true boundary state.  The boundary states are a few numbers per chunk, and each round fixes
at least the first wrong chunk, so the result is exactly that of one walk over all rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablewarden.operators.ordered import contiguous_rank, fold_by_key, lineage_cut

Db = Mapping[str, DataFrame]

_OUT = StructType(
    [
        StructField("kind", StringType(), False),
        StructField("chunk", LongType(), False),
        StructField("rank", LongType(), True),
        StructField("dept_id", LongType(), True),
        StructField("state", StringType(), True),
    ]
)


def _walk_step(state: dict, r: dict):
    """Rows of one chunk: its start state, the holdings of slot departments, its slots, its excess rows."""
    kind = r["kind"]
    if kind == "start":
        start = json.loads(r["state"])
        state.update(fresh=start["fresh"], pending=list(start["pending"]), holds={}, slot_dept={},
                     extra=start["extra"], moved=[], short=False, chunk=r["chunk"], total=start["total"])
        for dept, proj in start["extra"]:
            state["holds"].setdefault(dept, set()).add(proj)
        for s, dept in start["pending_depts"]:
            state["slot_dept"][s] = dept
        return None
    if kind == "hold":
        state["holds"].setdefault(r["dept_id"], set()).add(r["proj_id"])
        return None
    if kind == "slot":
        state["slot_dept"][r["rank"]] = r["dept_id"]
        return None
    holds, slot_dept, pending, proj = state["holds"], state["slot_dept"], state["pending"], r["proj_id"]
    chosen = next((s for s in pending if proj not in holds.get(slot_dept[s], ())), None)
    if chosen is not None:
        pending.remove(chosen)
    else:
        j = state["fresh"]
        while j in slot_dept and proj in holds.get(slot_dept[j], ()):
            pending.append(j)
            j += 1
        if j in slot_dept:
            chosen, state["fresh"] = j, j + 1
        else:
            state["fresh"] = j
            if j < state["total"]:
                state["short"] = True
    if chosen is None:
        return {"kind": "row", "chunk": state["chunk"], "rank": r["rank"], "dept_id": None, "state": None}
    dept = slot_dept[chosen]
    holds.setdefault(dept, set()).add(proj)
    state["moved"].append([dept, proj])
    return {"kind": "row", "chunk": state["chunk"], "rank": r["rank"], "dept_id": dept, "state": None}


def _walk_finish(state: dict, key: tuple):
    if "fresh" not in state:
        return None
    pending_depts = {state["slot_dept"][s] for s in state["pending"]}
    live = set(pending_depts)
    for s in (state["fresh"] - 1, state["fresh"]):
        if s in state["slot_dept"]:
            live.add(state["slot_dept"][s])
    extra = {(d, p) for d, p in state["extra"] + state["moved"] if d in live}
    extra |= {(d, p) for d in pending_depts for p in state["holds"].get(d, ())}
    extra = [list(m) for m in extra]
    end = {
        "fresh": min(state["fresh"], state["total"]),
        "pending": sorted(state["pending"]),
        "pending_depts": sorted([s, state["slot_dept"][s]] for s in state["pending"]),
        "extra": sorted(extra),
        "short": state["short"],
    }
    return {"kind": "end", "chunk": key[0], "rank": None, "dept_id": None, "state": json.dumps(end)}


def _aligned(fresh: int, total: int) -> dict:
    return {"fresh": min(fresh, total), "pending": [], "pending_depts": [], "extra": [], "short": False}


def reassign_excess_projects(db: Db, limit: int = 3, chunk_rows: int = 1_000_000) -> DataFrame:
    """Every involvement row with its department after the excess moves (one output row per input row)."""
    inv = db["involvement"]
    spark = inv.sparkSession
    counts = inv.groupBy("dept_id").agg(F.count(F.lit(1)).alias("__n"))
    ordered_rows = inv.join(counts, "dept_id").withColumn(
        "__pos", F.row_number().over(Window.partitionBy("dept_id").orderBy("proj_id"))
    )
    excess = ordered_rows.where((F.col("__n") > limit) & (F.col("__pos") > limit)).select("dept_id", "proj_id")
    stay = ordered_rows.where(~((F.col("__n") > limit) & (F.col("__pos") > limit))).select("dept_id", "proj_id")
    free = counts.where((F.col("__n") >= 1) & (F.col("__n") < limit))
    slots = free.select("dept_id", F.explode(F.sequence(F.lit(1), F.lit(limit) - F.col("__n"))).alias("__k")).drop("__k")

    rows = lineage_cut(contiguous_rank(excess, ["dept_id", "proj_id"]))
    slots = lineage_cut(contiguous_rank(slots, ["dept_id"]))
    total_rows = rows.count()
    total_slots = slots.count()
    if total_rows == 0 or total_slots == 0:
        return inv
    size = max(1, chunk_rows)
    n_chunks = (total_rows + size - 1) // size
    holds = inv.join(free.select("dept_id"), "dept_id", "left_semi").select("dept_id", "proj_id")
    slot_holds = slots.select("dept_id").distinct().join(holds, "dept_id")

    starts = {k: _aligned(k * size, total_slots) for k in range(n_chunks)}
    margin = {k: 1 for k in range(n_chunks)}
    todo = set(range(n_chunks))
    results: dict[int, DataFrame] = {}
    ends: dict[int, dict] = {}
    while todo:
        spec = spark.createDataFrame(
            [(k, json.dumps({**starts[k], "total": total_slots}), margin[k]) for k in sorted(todo)],
            "chunk long, state string, margin int",
        )
        spec = lineage_cut(spec)
        widest = max(margin[k] for k in todo)
        home = F.floor(F.col("rank") / size)
        slot_rows = (
            slots.withColumn("__home", home)
            .withColumn("chunk", F.explode(F.sequence(F.greatest(F.col("__home") - widest, F.lit(0)), F.col("__home"))))
            .join(F.broadcast(spec.select("chunk", "margin")), "chunk")
            .where(F.col("__home") <= F.col("chunk") + F.col("margin"))
        )
        events = (
            spec.select("chunk", F.lit("start").alias("kind"), F.lit(0).alias("__o"), F.lit(None).cast("long").alias("rank"),
                        F.lit(None).cast("long").alias("dept_id"), F.lit(None).cast("long").alias("proj_id"), "state")
            .unionByName(slot_rows.select("chunk", F.lit("slot").alias("kind"), F.lit(2).alias("__o"), "rank", "dept_id",
                                          F.lit(None).cast("long").alias("proj_id"), F.lit(None).cast("string").alias("state")))
            .unionByName(slot_rows.select("chunk", "dept_id").distinct().join(slot_holds, "dept_id").select(
                "chunk", F.lit("hold").alias("kind"), F.lit(1).alias("__o"), F.lit(None).cast("long").alias("rank"),
                "dept_id", "proj_id", F.lit(None).cast("string").alias("state")))
            .unionByName(rows.withColumn("chunk", F.floor(F.col("rank") / size)).join(spec.select("chunk"), "chunk", "left_semi").select(
                "chunk", F.lit("row").alias("kind"), F.lit(3).alias("__o"), "rank", "dept_id", "proj_id",
                F.lit(None).cast("string").alias("state")))
        )
        out = lineage_cut(fold_by_key(events, ["chunk"], ["__o", "rank"], _walk_step, _OUT, _walk_finish))
        for r in out.where(F.col("kind") == "end").select("chunk", "state").collect():
            ends[r["chunk"]] = json.loads(r["state"])
        for k in todo:
            results[k] = out.where((F.col("kind") == "row") & (F.col("chunk") == k))
        todo = set()
        for k in sorted(ends):
            if ends[k]["short"]:
                margin[k] *= 2
                todo.add(k)
                continue
            nxt = k + 1
            if nxt < n_chunks:
                want = {key: ends[k][key] for key in ("fresh", "pending", "pending_depts", "extra")}
                have = {key: starts[nxt][key] for key in ("fresh", "pending", "pending_depts", "extra")}
                if want != have:
                    starts[nxt] = {**want, "short": False}
                    todo.add(nxt)
        for k in todo:
            ends.pop(k, None)
    placed = None
    for k in range(n_chunks):
        placed = results[k] if placed is None else placed.unionByName(results[k])
    moved = rows.join(placed.select("rank", F.col("dept_id").alias("__to")), "rank", "left")
    moved = moved.select(F.coalesce(F.col("__to"), F.col("dept_id")).alias("dept_id"), "proj_id")
    return stay.unionByName(moved)
