"""tablewarden: integrity checks and rule-checked changes on large relational tables.

Everything is expressed as Spark DataFrame plans: key and reference checks, business-rule
reports, repairs, ordered change-call guards, cascades and alerts.  The staffing schema
(employee, department, project, assignment, involvement) is the shipped configuration.
"""

__version__ = "0.1.0"
