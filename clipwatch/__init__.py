"""clipwatch: audit and reconcile body-worn camera footage against work shifts on Spark.

The library turns three operational exports -- camera clip records, timekeeping shifts and an
HR roster -- into data-quality findings, per-employee activity metrics and hour-by-hour coverage
reports.  Every function takes and returns Spark DataFrames and is built from Spark's own
operators, so the same code runs on a laptop and on a cluster.

Layout:

* ``clipwatch.config``      -- the audit parameters (study window, roles, thresholds).
* ``clipwatch.sources``     -- declared schemas, table loading, report and staging writers.
* ``clipwatch.functions``   -- column expressions: wall-clock time arithmetic, text cleanup, null-aware aggregates.
* ``clipwatch.operators``   -- general interval operators: splitting, grids, overlap joins, sweeps, histograms, profiles.
* ``clipwatch.plans``       -- the audit, activity and reconciliation analyses and the staged stage runs.
* ``clipwatch.streaming``   -- incremental ingestion of clip uploads with Structured Streaming.
* ``clipwatch.jobs``        -- one entry point per report, taking ``(spark, data_dir)``.
"""

from clipwatch.config import AuditConfig

__all__ = ["AuditConfig"]
