"""Rows pass between Arrow batches and the steps of a fold unchanged."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.types import LongType, StructField, StructType

from tablewarden.operators import ordered

SCHEMA = pa.schema([
    ("id", pa.int64()), ("amount", pa.int64()), ("code", pa.int32()), ("ok", pa.bool_()), ("sure", pa.bool_()),
    ("name", pa.string()), ("pay", pa.decimal128(18, 2)), ("at", pa.timestamp("us")), ("none", pa.int64()),
])
ROWS = [
    {"id": 2**63 - 1, "amount": 2**62 + 1, "code": -20999, "ok": True, "sure": False, "name": "Zoë", "pay": Decimal("5000.10"), "at": datetime(2026, 1, 2), "none": None},
    {"id": 0, "amount": None, "code": None, "ok": None, "sure": True, "name": None, "pay": None, "at": None, "none": None},
]


def test_values_stay_exact_both_ways():
    batch = ordered.batch_of(ROWS, SCHEMA)
    assert batch.equals(pa.RecordBatch.from_pylist(ROWS, schema=SCHEMA))
    for part in (batch, batch.slice(1), batch.slice(0, 1)):
        assert repr(list(ordered.batch_rows(part))) == repr(part.to_pylist())


def test_a_key_stays_whole_over_a_union_of_joins(spark):
    def count(state, row):
        state["n"] = state.get("n", 0) + 1

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few, some = spark.range(300), spark.range(100)
        many = spark.range(3_000_000).selectExpr("id % 300 AS id", "uuid() AS text")
        rows = few.selectExpr("id", "'' AS text").join(some, "id", "left_semi").unionByName(many.join(some, "id", "left_semi")).selectExpr("id", "length(text) AS size")
        out = ordered.fold_by_key(rows, ["id"], ["size"], count, StructType([StructField("id", LongType()), StructField("n", LongType())]), lambda state, key: {"id": key[0], "n": state["n"]})
        assert sorted(map(tuple, out.collect())) == [(k, 10_001) for k in range(100)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
