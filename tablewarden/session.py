"""Spark session settings for running the jobs, and the shared folder for cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tablewarden", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off; ``conf`` overrides the defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Iterative jobs write intermediate tables there to cut lineage, so that a lost executor costs
    one round, not a recomputation from the raw tables; streams keep their checkpoints and outputs
    there.  The setting belongs to the cluster.  A local-mode session without it uses a fresh folder
    below ``spark.sql.warehouse.dir``; on a cluster a missing setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not (spark.sparkContext.master or "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; iterative and streaming jobs need a shared folder")
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch/{uuid.uuid4().hex}"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path
