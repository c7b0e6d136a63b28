"""Reading and writing staffing tables.

Tables are Parquet folders.  Reads check the stored schema against the declared one and fail on a
mismatch, so a job never runs on silently re-typed data.  Writes never replace what they read: each
result goes to a new version folder that the caller names, leaving earlier versions readable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tablewarden.sources.schemas import SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """The stored columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Return ``df`` with the declared columns in declared order, or raise ``SchemaMismatch``."""
    stored = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        dtype = stored.get(field.name.lower())
        if dtype is None:
            problems.append(f"missing column {field.name}")
        elif dtype != field.dataType:
            problems.append(f"{field.name} is {dtype.simpleString()}, declared {field.dataType.simpleString()}")
    extra = set(stored) - {f.name.lower() for f in declared.fields}
    if extra:
        problems.append(f"unexpected columns {sorted(extra)}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table or feed from ``data_dir`` and check it against its declared schema."""
    return check_schema(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], name)


def load_db(spark: SparkSession, data_dir: str, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    """The named tables of ``data_dir`` as a mapping from table name to DataFrame."""
    return {name: scan_table(spark, data_dir, name) for name in names}


def write_table(df: DataFrame, root: str, name: str, version: str) -> str:
    """Write ``df`` as version ``version`` of table ``name`` under ``root``; returns the folder.

    The folder must not exist yet (``errorifexists``), so a version, once written, never changes.
    """
    path = f"{root.rstrip('/')}/{name}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_version(spark: SparkSession, root: str, name: str, version: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{name}/version={version}"
    return check_schema(spark.read.parquet(path), SCHEMAS[name], name) if name in SCHEMAS else spark.read.parquet(path)


def clone_table(df: DataFrame, path: str) -> str:
    """Copy a table to a new folder (``CREATE TABLE AS SELECT *``); keys are checked separately."""
    df.write.mode("errorifexists").parquet(path)
    return path


def empty_like(df: DataFrame) -> DataFrame:
    """A table with the same columns and no rows (``WHERE 1 = 0``); Catalyst folds it to an empty relation."""
    return df.where(F.lit(False))


def add_column(df: DataFrame, name: str, dtype: DataType) -> DataFrame:
    """``ALTER TABLE ADD``: a new column that is NULL on every existing row."""
    return df.withColumn(name, F.lit(None).cast(dtype))
