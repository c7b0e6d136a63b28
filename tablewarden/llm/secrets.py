"""Find secrets in texts, scanning each distinct text once for each version of the rules."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group whose length counts, and its least length; matches that are too short are dropped.
RULES = (
    ("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1),
)
#: Name this anew whenever ``RULES`` change; blobs are then scanned again.
RULES_VERSION = "2027-01"
#: Every text with a match of any rule also matches this; it only saves moving the other texts.
MAYBE = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}|-----BEGIN |eyJ"
FINDINGS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules_version string, findings {FINDINGS}"


def find_secrets(text: str) -> list[dict]:
    """All findings in order of start, then rule; positions are code points, end exclusive."""
    out = []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        for m in re.finditer(pattern, text, re.ASCII):
            if m.end(group) - m.start(group) >= least:
                out.append((m.start(), order, {"kind": kind, "start": m.start(), "end": m.end()}))
    return [finding for _, _, finding in sorted(out, key=lambda x: x[:2])]


def blob_id(text: Column) -> Column:
    """The address of a text: its SHA-256; NULL counts as an empty text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules_version: str = RULES_VERSION) -> DataFrame:
    """Ledger rows for the blobs of ``docs`` that ``ledger`` doesn't hold for this version of the rules.

    Append the result to the ledger, and the next run scans only what is new.  Only texts that could
    match any rule at all are moved and scanned.  Each gets one row, with an empty list where the full
    rules find nothing; a text without a row has no findings.  Copies are reduced to one blob before the
    shuffle and again after it, so a text with very many copies is scanned once.
    """
    blobs = docs.where(F.col("text").rlike(MAYBE)).select(blob_id(F.col("text")).alias("blob"), "text")
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules_version") == rules_version).select("blob"), "blob", "left_anti")

    @F.arrow_udf(FINDINGS)
    def scan(texts: pa.Array) -> pa.Array:
        finding = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([find_secrets(t.as_py()) for t in texts], pa.list_(finding))

    return blobs.select("blob", F.lit(rules_version).alias("rules_version"), scan("text").alias("findings"))


def secret_findings(docs: DataFrame, ledger: DataFrame, rules_version: str = RULES_VERSION) -> DataFrame:
    """``docs`` with a column ``findings``: those of its text in the ledger, or an empty list.

    Every path or version that holds the same text gets the same findings.  Repeated rows stay repeated.
    """
    known = ledger.where((F.col("rules_version") == rules_version) & (F.size("findings") > 0))
    known = known.groupBy("blob").agg(F.first("findings").alias("findings")).withColumnRenamed("blob", "__blob")
    joined = docs.drop("findings").withColumn("__blob", blob_id(F.col("text"))).join(known, "__blob", "left").drop("__blob")
    return joined.withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS)))
