"""Who was where: the case file of an incident, and the holder of a camera at the time of each clip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwatch.functions.time import epoch_seconds, ntz_literal
from clipwatch.operators.asof import join_latest_before
from clipwatch.plans.prepare import CLEAN_INPUTS_CTES
from clipwatch.plans.registers import CAMERA_CUSTODY_AUDIT_SQL, camera_custody_audit, shift_workers

#: The incident of the reference SQL and of the default case file.
SITE, START, END = "Harbor", dt.datetime(2019, 4, 10, 14), dt.datetime(2019, 4, 10, 15)


def incident_case_file(
    clips: DataFrame, shifts: DataFrame, roster: DataFrame, assignments: DataFrame, attendance: DataFrame,
    site: str = SITE, start: dt.datetime = START, end: dt.datetime = END,
) -> DataFrame:
    """Clips to watch for an incident at ``site`` between ``start`` and ``end``, and staff without any.

    On duty are the people who really worked a shift there at the time.  A clip belongs to its wearer as
    corrected from the camera register, and counts if that person was on duty or has the site as home.
    Staff on duty without such a clip have one row with null clip columns.  ``Seconds`` is the part of the
    clip inside the window.

    Both exports are cut to the window before they meet anything else.
    """
    since, until = ntz_literal(start), ntz_literal(end)

    def during(df: DataFrame, first: str, last: str) -> DataFrame:
        return df.where((F.col(first) < F.col(last)) & (F.col(first) < until) & (F.col(last) > since))

    on_site = during(shifts, "Shift_Start", "Shift_End").where(F.col("Shift_Location") == site)
    duty = (
        shift_workers(on_site, attendance)
        .where(F.col("Worker_ID").isNotNull())
        .select(F.col("Worker_ID").alias("Employee_ID"), F.lit(True).alias("_duty"))
        .distinct()
    )
    home = roster.where(F.col("HR_Location") == site).select("Employee_ID", F.lit(True).alias("_home")).distinct()
    seen = during(clips, "Clip_Start", "Clip_End")
    wearers = camera_custody_audit(seen, roster, assignments).select("Clip_ID", F.col("Corrected_ID").alias("_wearer"))
    inside = F.least(epoch_seconds("Clip_End"), epoch_seconds(until)) - F.greatest(epoch_seconds("Clip_Start"), epoch_seconds(since))
    worn = seen.join(wearers, "Clip_ID").select(
        F.col("_wearer").alias("Employee_ID"), "Clip_ID", "Camera_Serial_Number", F.col("Employee_ID").alias("Exported_ID"),
        "Clip_Start", "Clip_End", inside.alias("Seconds"),
    )
    return (
        worn.join(duty, "Employee_ID", "full")
        .join(home, "Employee_ID", "left")
        .where("_duty or _home")
        .select(
            "Employee_ID", F.coalesce("_duty", F.lit(False)).alias("On_Duty"), "Clip_ID", "Camera_Serial_Number", "Exported_ID",
            "Clip_Start", "Clip_End", F.coalesce("Seconds", F.lit(0)).cast("long").alias("Seconds"),
        )
    )


def role_at_the_time(clips: DataFrame, roster: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each clip with the latest issue of its camera up to then, and the role and site of that holder.

    A camera in store has an issue without a holder.  Of issues that began on one day, the one with the
    highest ID counts.
    """
    issues = assignments.select(
        F.col("camera_serial_number").alias("Camera_Serial_Number"), "valid_from", "assignment_id",
        F.nullif(F.trim("assigned_employee_id"), F.lit("")).alias("holder"),
    )
    rows = clips.select("Clip_ID", "Camera_Serial_Number", "Clip_Start", "Employee_ID")
    held = join_latest_before(rows, issues, "Camera_Serial_Number", "Clip_Start", "valid_from", "assignment_id", "_issue")
    staff = roster.select(F.col("Employee_ID").alias("Holder_ID"), "HR_Job_Type", "HR_Location")
    return held.select(
        "Clip_ID", "Camera_Serial_Number", "Clip_Start", "Employee_ID", F.col("_issue.assignment_id").alias("Assignment_ID"),
        F.col("_issue.valid_from").alias("Valid_From"), F.col("_issue.holder").alias("Holder_ID"),
    ).join(staff, "Holder_ID", "left").select(
        "Clip_ID", "Camera_Serial_Number", "Clip_Start", "Employee_ID", "Assignment_ID", "Valid_From", "Holder_ID", "HR_Job_Type", "HR_Location"
    )


INCIDENT_CASE_FILE_SQL = "WITH " + CLEAN_INPUTS_CTES + rf""",
duty AS (
  SELECT DISTINCT CASE lower(trim(a.status)) WHEN 'swapped' THEN nullif(trim(a.worked_by), '') WHEN 'absent' THEN NULL ELSE s.Employee_ID END AS id
  FROM shifts_clean s LEFT JOIN shift_attendance a ON a.shift_id = s.Shift_ID
  WHERE Shift_Location = '{SITE}' AND Shift_End > Shift_Start AND Shift_Start < TIMESTAMP '{END}' AND Shift_End > TIMESTAMP '{START}'),
worn AS (
  SELECT w.Corrected_ID AS id, c.*,
         date_diff('second', greatest(Clip_Start, TIMESTAMP '{START}'), least(Clip_End, TIMESTAMP '{END}')) AS secs
  FROM clips_clean c JOIN ({CAMERA_CUSTODY_AUDIT_SQL}) w USING (Clip_ID)
  WHERE Clip_End > Clip_Start AND Clip_Start < TIMESTAMP '{END}' AND Clip_End > TIMESTAMP '{START}')
SELECT id AS Employee_ID, id IN (SELECT id FROM duty WHERE id IS NOT NULL) AS On_Duty, Clip_ID, Camera_Serial_Number,
       Employee_ID AS Exported_ID, Clip_Start, Clip_End, secs AS Seconds
FROM worn
WHERE id IN (SELECT id FROM duty WHERE id IS NOT NULL) OR id IN (SELECT Employee_ID FROM roster_clean WHERE HR_Location = '{SITE}')
UNION ALL
SELECT id, true, NULL, NULL, NULL, NULL, NULL, 0 FROM duty WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM worn WHERE id IS NOT NULL)"""

ROLE_AT_THE_TIME_SQL = "WITH " + CLEAN_INPUTS_CTES + r""",
held AS (
  SELECT c.*, (SELECT a.assignment_id FROM camera_assignments a
               WHERE a.camera_serial_number = c.Camera_Serial_Number AND a.valid_from <= c.Clip_Start
               ORDER BY a.valid_from DESC, a.assignment_id DESC LIMIT 1) AS Assignment_ID
  FROM clips_clean c)
SELECT Clip_ID, h.Camera_Serial_Number, Clip_Start, h.Employee_ID, h.Assignment_ID, a.valid_from AS Valid_From,
       nullif(trim(a.assigned_employee_id), '') AS Holder_ID, HR_Job_Type, HR_Location
FROM held h LEFT JOIN camera_assignments a ON a.assignment_id = h.Assignment_ID
LEFT JOIN roster_clean r ON r.Employee_ID = nullif(trim(a.assigned_employee_id), '')"""
