"""Gaps in recording during which the camera sat in its dock, told from those in which it was merely off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwatch.config import AuditConfig
from clipwatch.functions.time import seconds_between
from clipwatch.operators.sequence import previous_in_order
from clipwatch.plans.activity import CLIP_GAPS_SQL
from clipwatch.plans.exact import EXACT_CTES, recorded_seconds, valid_shifts
from clipwatch.plans.prepare import PREPARE_CLIPS_SQL


def docked_gap_audit(cohort_clips: DataFrame, all_clips: DataFrame, cohort_shifts: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Each significant gap with the first upload from its camera meanwhile, and its seconds on shift.

    Uploads go through a dock, so one during the gap shows that the camera was docked.  Uploads and gaps meet by
    camera and day; a gap spans two days at most.
    """
    clips = cohort_clips.select("Clip_ID", "Employee_ID", "Camera_Serial_Number", "Clip_Start", "Clip_End")
    before = previous_in_order(
        clips, ["Employee_ID"], "Clip_Start", ["Clip_ID"], ["Clip_End", "Camera_Serial_Number"], bucket_seconds=cfg.sweep_bucket_seconds
    )
    length = seconds_between("Clip_Start", "__prev.Clip_End")
    gaps = before.where((length > cfg.significant_gap_min) & (length < cfg.significant_gap_max)).select(
        "Clip_ID", "Employee_ID", F.col("__prev.Camera_Serial_Number").alias("Camera_Serial_Number"),
        F.col("__prev.Clip_End").alias("Gap_Start"), F.col("Clip_Start").alias("Gap_End"),
    )
    uploads = all_clips.select("Camera_Serial_Number", "Uploaded_At").distinct().withColumn("_day", F.to_date("Uploaded_At"))
    days = F.explode(F.sequence(F.to_date("Gap_Start"), F.to_date("Gap_End")))
    docked = (
        gaps.select("Clip_ID", "Camera_Serial_Number", "Gap_Start", "Gap_End", days.alias("_day"))
        .join(uploads, ["Camera_Serial_Number", "_day"])
        .where("Gap_Start <= Uploaded_At and Uploaded_At < Gap_End")
        .groupBy("Clip_ID")
        .agg(F.min("Uploaded_At").alias("Docked_At"))
    )
    # Time of a gap inside shifts is found as time of a shift inside clips is.
    shifts = valid_shifts(cohort_shifts).select("Employee_ID", F.col("Shift_ID").alias("Clip_ID"), F.col("Shift_Start").alias("Clip_Start"), F.col("Shift_End").alias("Clip_End"))
    spans = gaps.select("Employee_ID", F.col("Clip_ID").alias("Shift_ID"), F.col("Gap_Start").alias("Shift_Start"), F.col("Gap_End").alias("Shift_End"))
    on_shift = recorded_seconds(shifts, spans, cfg).select(F.col("Shift_ID").alias("Clip_ID"), "Covered_Seconds")
    return gaps.join(docked, "Clip_ID", "left").join(on_shift, "Clip_ID", "left").select(
        "Clip_ID", "Employee_ID", "Camera_Serial_Number", "Gap_Start", "Gap_End", "Docked_At",
        F.coalesce("Covered_Seconds", F.lit(0)).cast("long").alias("Shift_Seconds"),
    )


DOCKED_GAP_AUDIT_SQL = "WITH " + EXACT_CTES + f""",
gaps AS (
  SELECT Clip_ID, Employee_ID, lag(Camera_Serial_Number) OVER w AS Camera_Serial_Number, lag(Clip_End) OVER w AS Gap_Start, Clip_Start AS Gap_End
  FROM cohort_clips WHERE Clip_Start IS NOT NULL WINDOW w AS (PARTITION BY Employee_ID ORDER BY Clip_Start, Clip_ID)
),
picked AS (
  SELECT * FROM gaps WHERE Clip_ID IN (SELECT Clip_ID FROM ({CLIP_GAPS_SQL}) WHERE Gap_Seconds > 900 AND Gap_Seconds < 28800)
),
seconds AS (
  SELECT DISTINCT p.Clip_ID, unnest(generate_series(greatest(epoch(p.Gap_Start)::BIGINT, v.s), least(epoch(p.Gap_End)::BIGINT, v.e) - 1)) AS t
  FROM picked p JOIN vshifts v USING (Employee_ID)
)
SELECT p.Clip_ID, p.Employee_ID, p.Camera_Serial_Number, p.Gap_Start, p.Gap_End,
       (SELECT min(u.Uploaded_At) FROM ({PREPARE_CLIPS_SQL}) u
        WHERE u.Camera_Serial_Number = p.Camera_Serial_Number AND u.Uploaded_At >= p.Gap_Start AND u.Uploaded_At < p.Gap_End) AS Docked_At,
       coalesce(s.n, 0)::BIGINT AS Shift_Seconds
FROM picked p LEFT JOIN (SELECT Clip_ID, count(*) AS n FROM seconds GROUP BY ALL) s USING (Clip_ID)"""
