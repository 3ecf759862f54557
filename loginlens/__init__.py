"""Login and authentication funnel analytics on Spark.

The package turns raw server and app event logs into per-session funnel
tables and daily reports: payload extraction, step flags, phantom-session
stitching, drop-off attribution, experiment cohorts, challenge and password
recovery funnels, checkout login reports and incremental loads that are safe
to re-run.

Layout:

* ``functions``  column-level helpers (text matching, payload fields, times)
* ``operators``  reusable DataFrame operators (flags, ranking, joins, updates,
  checks)
* ``sources``    table access, partitioned writes, control tables, ingest
* ``plans``      the data jobs, one module per subject area
* ``streaming``  Structured Streaming versions of the incremental loads
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
