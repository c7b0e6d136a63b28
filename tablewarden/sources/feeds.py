"""Change-call feeds: one row per call, redelivered copies removed, operation word normalised."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.sources.tables import scan_table


def normalised_op(col: str = "op") -> Column:
    """The operation word trimmed of white space of any kind and lower-cased."""
    return F.lower(F.btrim(F.col(col), F.lit(" \t\n\x0b\f\r")))


def distinct_calls(feed: DataFrame) -> DataFrame:
    """One row per ``seq`` with the operation word normalised.

    Redelivered calls are identical rows with the same ``seq``, so keeping any one copy is exact.
    ``dropDuplicates(["seq"])`` shuffles on ``seq``, which is unique per call and so never skewed.
    """
    return feed.dropDuplicates(["seq"]).withColumn("op", normalised_op())


def calls(feed: DataFrame, ops: Iterable[str] | None = None) -> DataFrame:
    """Distinct calls, restricted to the given operation words when ``ops`` is given.

    The filter is applied before the de-duplication shuffle: copies share their ``op`` so filtering
    first is equivalent and shuffles only the calls the job needs.
    """
    if ops is not None:
        feed = feed.where(normalised_op().isin(list(ops)))
    return distinct_calls(feed)


def load_calls(spark: SparkSession, data_dir: str, feed: str, ops: Iterable[str] | None = None) -> DataFrame:
    """Read a feed and return its distinct calls with the given operation words."""
    return calls(scan_table(spark, data_dir, feed), ops)
