"""How many rows travel to Python at a time, and what its workers keep."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

RECORDS, BYTES = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.execution.arrow.maxBytesPerBatch"

_kept: dict[tuple, Any] = {}


def keep_for_later_tasks(make: Callable[..., Any], *args: Any) -> Any:
    """``make(*args)``, made once for each Python worker and kept until ``forget_other_work``."""
    key = (make.__qualname__, *args)
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(*args)
    return _kept[key]


def forget_other_work() -> None:
    """Drop what this Python worker keeps for tasks of another kind, and return its memory."""
    if _kept:
        _kept.clear()
        give_back_memory()


def small_batches(docs: DataFrame, records: int = 2000, size: int = 8 << 20) -> None:
    """Lower the session's limits for Arrow batches to what suits texts.

    The default of 10,000 rows is meant for numbers; as many texts can fill an executor.  Lower limits that
    the session has already stay.
    """
    conf = docs.sparkSession.conf
    for key, limit in ((RECORDS, records), (BYTES, size)):
        now = str(conf.get(key)).lower().rstrip("b")
        if not now.isdigit() or not 0 < int(now) <= limit:
            conf.set(key, str(limit))


def give_back_memory() -> None:
    """Return memory that this Python worker has freed to the system.

    Workers live on from task to task, and what fragments of earlier tasks they hold adds up.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
