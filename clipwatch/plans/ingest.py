"""Ingesting exports: validation with a quarantine, and report export.

``ingest_clips`` / ``ingest_shifts`` clean an export, keep rows that can be analysed (known
employee, both times present, end after start) and quarantine every other row with the first
failing reason.  Rows are written partitioned by verdict and start date, so later jobs that read a
date range touch only those folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwatch.plans import prepare
from clipwatch.plans.audit import AUDIT_CTES, FOLLOWUP_COLUMNS
from clipwatch.sources.reports import read_report_text, write_report
from clipwatch.sources.schemas import CLEAN_CLIP_COLUMNS, CLEAN_SHIFT_COLUMNS
from clipwatch.sources.staging import StageStore

REASON_NO_EMPLOYEE = "missing employee"
REASON_NO_TIME = "missing time"
REASON_REVERSED = "end not after start"


def rejection_reason(emp: Column, start: Column, end: Column) -> Column:
    """The first failing check, or null for a row that passes."""
    return (
        F.when(emp.isNull(), F.lit(REASON_NO_EMPLOYEE))
        .when(start.isNull() | end.isNull(), F.lit(REASON_NO_TIME))
        .when(end <= start, F.lit(REASON_REVERSED))
    )


def _ingest(
    store: StageStore, stage: str, clean: DataFrame, columns: list[str], start: str, end: str
) -> tuple[DataFrame, DataFrame]:
    """Clean rows are written once, in folders by verdict and date; large dates are split over several files."""
    run_id = store.new_run(stage)
    reason = rejection_reason(F.col("Employee_ID"), F.col(start), F.col(end))
    checked = clean.withColumns({"Reason": reason, "Verdict": F.when(reason.isNull(), "accepted").otherwise("quarantined"), "Start_Date": F.to_date(start)})
    by_date = checked.hint("rebalance", F.col("Verdict"), F.col("Start_Date"))
    written = store.write(by_date, stage, run_id, "checked", partition_by=["Verdict", "Start_Date"])
    store.commit(stage, run_id, stage)
    accepted, quarantined = (written.where(F.col("Verdict") == verdict) for verdict in ("accepted", "quarantined"))
    return accepted.select(*columns), quarantined.select(*columns, "Reason")


def ingest_clips(store: StageStore, raw_clips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean, validate and stage a clip export; returns (accepted, quarantine)."""
    return _ingest(store, "clip_ingest", prepare.prepare_clips(raw_clips), CLEAN_CLIP_COLUMNS, "Clip_Start", "Clip_End")


def ingest_shifts(store: StageStore, raw_shifts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean, validate and stage a timekeeping export; returns (accepted, quarantine)."""
    return _ingest(
        store, "shift_ingest", prepare.prepare_shifts(raw_shifts), CLEAN_SHIFT_COLUMNS, "Shift_Start", "Shift_End"
    )


def export_followup_report(spark: SparkSession, followup: DataFrame, path: str) -> DataFrame:
    """Write the follow-up list as a CSV report at ``path`` and return its data lines as text."""
    write_report(followup.select(*FOLLOWUP_COLUMNS), path)
    return read_report_text(spark, path, FOLLOWUP_COLUMNS)


FOLLOWUP_REPORT_EXPORT_SQL = "WITH " + AUDIT_CTES + r""",
fl AS (
  SELECT Employee_ID, Reason, NULL::VARCHAR AS HR_Job_Type, NULL::VARCHAR AS HR_Location, NULL::DATE AS Hire_Date,
         NULL::DATE AS Termination_Date, NULL::VARCHAR AS Footage_Job_Type, NULL::VARCHAR AS Shift_Job_Type,
         NULL::VARCHAR AS Shift_Location FROM orphans
  UNION ALL
  SELECT Employee_ID, Reason, HR_Job_Type, HR_Location, Hire_Date, Termination_Date, NULL, NULL, NULL FROM missing
  UNION ALL
  SELECT Employee_ID, Reason, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM not_employed
  UNION ALL
  SELECT Employee_ID, Reason, HR_Job_Type, HR_Location, Hire_Date, Termination_Date, Footage_Job_Type,
         Shift_Job_Type, Shift_Location FROM mismatches
)
SELECT coalesce(Employee_ID, 'NA') AS Employee_ID, coalesce(Reason, 'NA') AS Reason,
       coalesce(HR_Job_Type, 'NA') AS HR_Job_Type, coalesce(HR_Location, 'NA') AS HR_Location,
       coalesce(strftime(Hire_Date, '%Y-%m-%d'), 'NA') AS Hire_Date,
       coalesce(strftime(Termination_Date, '%Y-%m-%d'), 'NA') AS Termination_Date,
       coalesce(Footage_Job_Type, 'NA') AS Footage_Job_Type, coalesce(Shift_Job_Type, 'NA') AS Shift_Job_Type,
       coalesce(Shift_Location, 'NA') AS Shift_Location
FROM fl"""

CLIP_EXPORT_INGEST_SQL = "WITH " + AUDIT_CTES + r"""
SELECT * FROM clips_clean
WHERE Employee_ID IS NOT NULL AND Clip_Start IS NOT NULL AND Clip_End IS NOT NULL AND Clip_End > Clip_Start"""
SHIFT_EXPORT_INGEST_SQL = "WITH " + AUDIT_CTES + r"""
SELECT * FROM shifts_clean
WHERE Employee_ID IS NOT NULL AND Shift_Start IS NOT NULL AND Shift_End IS NOT NULL AND Shift_End > Shift_Start"""
