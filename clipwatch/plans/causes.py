"""How much of the mismatch between footage and shifts the two registers explain.

The mismatch report is repeated with clips given to the camera's holder where the wearer ID was wrong,
with shifts given to whoever really worked them, and with both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwatch.config import AuditConfig
from clipwatch.plans import reconciliation
from clipwatch.plans.registers import CAMERA_CUSTODY_AUDIT_SQL, judged_clips, shift_workers
from clipwatch.sources.staging import StageStore

CAUSES = "mismatch_causes"


def holder_clips(clips: DataFrame, roster: DataFrame, assignments: DataFrame) -> DataFrame:
    """``clips`` with wrong wearer IDs replaced by the camera's holder."""
    corrected = F.coalesce("Corrected_ID", "Employee_ID")
    return judged_clips(clips, roster, assignments).withColumn("Employee_ID", corrected).select(*clips.columns)


def attended_shifts(shifts: DataFrame, attendance: DataFrame) -> DataFrame:
    """``shifts`` under the ID of whoever worked them, without those that nobody known worked."""
    worked = shift_workers(shifts, attendance).where(F.col("Worker_ID").isNotNull())
    return worked.withColumn("Employee_ID", F.col("Worker_ID")).select(*shifts.columns)


def mismatch_causes(
    store: StageStore, clips: DataFrame, shifts: DataFrame, roster: DataFrame, cohort: DataFrame,
    assignments: DataFrame, attendance: DataFrame, cfg: AuditConfig,
) -> DataFrame:
    """The mismatch report in four versions: ``exported``, ``holders``, ``attendance`` and ``both``.

    Clips and shifts are written to a new run of ``store``, as exported and corrected, so that each is
    worked out once, as are the hourly tables, which two versions each read.
    """
    run = store.new_run(CAUSES)
    clips, shifts = store.write(clips, CAUSES, run, "clips"), store.write(shifts, CAUSES, run, "shifts")
    held = store.write(holder_clips(clips, roster, assignments), CAUSES, run, "corrected_clips")
    attended = store.write(attended_shifts(shifts, attendance), CAUSES, run, "corrected_shifts")
    of_cohort = lambda rows: rows.join(cohort.select("Employee_ID"), "Employee_ID", "left_semi")
    footage = {
        name: store.write(reconciliation.clips_by_hour(of_cohort(rows), cfg), CAUSES, run, f"footage_hours_{name}")
        for name, rows in (("exported", clips), ("corrected", held))
    }
    planned = {
        name: store.write(reconciliation.shifts_by_hour(of_cohort(rows), cfg), CAUSES, run, f"shift_hours_{name}")
        for name, rows in (("exported", shifts), ("corrected", attended))
    }

    def version(name: str, of_clips: str, of_shifts: str) -> DataFrame:
        aligned = reconciliation.aligned_by_hour(footage[of_clips], planned[of_shifts], cohort)
        return reconciliation.mismatch_summary(aligned).select(F.lit(name).alias("Version"), "*")

    report = (
        version("exported", "exported", "exported")
        .union(version("holders", "corrected", "exported"))
        .union(version("attendance", "exported", "corrected"))
        .union(version("both", "corrected", "corrected"))
    )
    written = store.write(report, CAUSES, run, "mismatch_causes")
    store.commit(CAUSES, run, CAUSES)
    return written


_HELD_CLIPS = f"""(
  SELECT k.* REPLACE (h.Corrected_ID AS Employee_ID) FROM clips_clean k JOIN ({CAMERA_CUSTODY_AUDIT_SQL}) h ON h.Clip_ID = k.Clip_ID
  WHERE h.Corrected_ID IN (SELECT Employee_ID FROM cohort))"""
_ATTENDED_SHIFTS = r"""(
  SELECT * FROM (
    SELECT k.* REPLACE (CASE lower(trim(a.status)) WHEN 'absent' THEN NULL
      WHEN 'swapped' THEN nullif(regexp_replace(a.worked_by, '^\s+|\s+$', '', 'g'), '') ELSE k.Employee_ID END AS Employee_ID)
    FROM shifts_clean k LEFT JOIN shift_attendance a ON a.shift_id = k.Shift_ID)
  WHERE Employee_ID IN (SELECT Employee_ID FROM cohort))"""


def _version_sql(name: str, clips: str, shifts: str) -> str:
    report = reconciliation.MISMATCH_SUMMARY_SQL.replace("FROM cohort_clips WHERE Clip_Start", f"FROM {clips} WHERE Clip_Start")
    return f"SELECT '{name}' AS Version, * FROM ({report.replace('FROM cohort_shifts WHERE Shift_Start', f'FROM {shifts} WHERE Shift_Start')})"


MISMATCH_CAUSES_SQL = "\nUNION ALL\n".join(
    [
        _version_sql("exported", "cohort_clips", "cohort_shifts"),
        _version_sql("holders", _HELD_CLIPS, "cohort_shifts"),
        _version_sql("attendance", "cohort_clips", _ATTENDED_SHIFTS),
        _version_sql("both", _HELD_CLIPS, _ATTENDED_SHIFTS),
    ]
)
