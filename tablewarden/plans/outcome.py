"""The result of applying a batch of change calls: verdicts, new table versions and alerts."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.columns import rule_message
from tablewarden.sources.tables import write_table


@dataclass
class Outcome:
    verdicts: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    alerts: DataFrame | None = None

    def rejected(self) -> DataFrame:
        """Rejected calls with a readable ``message`` naming the rule and the call's ids."""
        ids = [c for c in ("emp_id", "proj_id", "dept_id", "head_id", "lead_id") if c in self.verdicts.columns]
        context = []
        for i, c in enumerate(ids):
            context += ([", "] if i else []) + [f"{c}=", F.coalesce(F.col(c).cast("string"), F.lit("NULL"))]
        return self.verdicts.where(~F.col("accepted")).withColumn("message", rule_message(F.col("rule"), *context))

    def publish(self, root: str, version: str) -> dict[str, str]:
        """Write every new table version, the rejected calls and the alerts under ``root``."""
        paths = {name: write_table(df, root, name, version) for name, df in self.tables.items()}
        paths["rejected_calls"] = write_table(self.rejected(), root, "rejected_calls", version)
        if self.alerts is not None:
            paths["salary_alert"] = write_table(self.alerts, root, "salary_alert", version)
        return paths
