"""Checks against two registers: who was issued which camera, and who really worked each shift.

* ``camera_assignments``: a camera's holder between two dates, both included; an open end never ends.
* ``shift_attendance``:   whether a scheduled shift was worked, missed or taken over by somebody else.

Footage without a shift, and shifts without footage, often have a plain cause that the exports alone do
not show: a camera was lent, an ID was mistyped into the camera system, or a colleague stood in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwatch.config import AuditConfig
from clipwatch.functions.text import clean_id
from clipwatch.plans.audit import AUDIT_CTES
from clipwatch.plans.exact import recorded_seconds, valid_shifts


def camera_custody_audit(clips: DataFrame, roster: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each clip's wearer against the register, see :func:`judged_clips`."""
    return judged_clips(clips, roster, assignments).where(F.col("Finding").isNotNull()).select(
        "Clip_ID", "Camera_Serial_Number", "Employee_ID", "Holder_ID", "Finding", "Corrected_ID"
    )


def judged_clips(clips: DataFrame, roster: DataFrame, assignments: DataFrame) -> DataFrame:
    """``clips`` with ``Holder_ID``, ``Finding`` and ``Corrected_ID`` by the register of cameras.

    ``Finding`` is the first that applies: ``no holder`` (nobody known to HR held the camera that day),
    ``as assigned``, ``entry error`` (the wearer ID is missing, unknown or not employed that day),
    ``previous holder`` (the camera system kept an outdated ID) or ``borrowed``.  For the two kinds of
    wrong ID the holder is the corrected wearer.

    Verdicts are reached once per camera, day and wearer, however many clips these have.
    """
    day = F.to_date("Clip_Start")
    keys = clips.select(F.col("Camera_Serial_Number").alias("_camera"), day.alias("_day"), F.col("Employee_ID").alias("_wearer")).distinct()
    register = assignments.select(
        F.col("camera_serial_number").alias("_camera"), clean_id("assigned_employee_id").alias("_assigned"),
        "assignment_id", "valid_from", "valid_to",
    )
    covers = (F.col("valid_from") <= F.col("_day")) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("_day")))
    earlier = (F.col("valid_from") < F.col("_day")) & (F.col("valid_to") < F.col("_day"))
    held = keys.join(register, "_camera", "left").groupBy("_camera", "_day", "_wearer").agg(
        F.max_by("_assigned", F.when(covers, F.struct("valid_from", "assignment_id"))).alias("_holder"),
        F.coalesce(F.bool_or(earlier & (F.col("_assigned") == F.col("_wearer"))), F.lit(False)).alias("_held_before"),
    )
    known = roster.select(F.col("Employee_ID").alias("Holder_ID"))
    staff = roster.select(F.col("Employee_ID").alias("_staff"), "Hire_Date", "Termination_Date")
    employed = F.col("_staff").isNotNull() & ~F.coalesce(
        (F.col("Hire_Date") > F.col("_day")), F.lit(False)
    ) & ~F.coalesce(F.col("Termination_Date") < F.col("_day"), F.lit(False))
    judged = (
        held.join(known, F.col("_holder") == F.col("Holder_ID"), "left")
        .join(staff, F.col("_wearer") == F.col("_staff"), "left")
        .select(
            "_camera", "_day", "_wearer", "Holder_ID",
            F.when(F.col("Holder_ID").isNull(), "no holder")
            .when(F.col("_wearer") == F.col("Holder_ID"), "as assigned")
            .when(~employed, "entry error")
            .when(F.col("_held_before"), "previous holder")
            .otherwise("borrowed")
            .alias("Finding"),
        )
    )
    same = (F.col("Camera_Serial_Number") == F.col("_camera")) & day.eqNullSafe(F.col("_day")) & F.col("Employee_ID").eqNullSafe(F.col("_wearer"))
    wrong = F.col("Finding").isin("entry error", "previous holder")
    return clips.join(judged, same, "left").select(
        *clips.columns, "Holder_ID", "Finding",
        F.when(wrong, F.col("Holder_ID")).otherwise(F.col("Employee_ID")).alias("Corrected_ID"),
    )


def shift_workers(shifts: DataFrame, attendance: DataFrame) -> DataFrame:
    """Add each shift's attendance ``Status`` and ``Worker_ID``, who worked it; null if nobody known did."""
    status = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
    known = attendance.select(
        F.col("shift_id").alias("Shift_ID"),
        F.when(status.isin("worked", "absent", "swapped"), status).alias("Status"),
        clean_id("worked_by").alias("_stand_in"),
    )
    worker = F.when(F.col("Status") == "swapped", F.col("_stand_in")).when(
        F.col("Status").isNull() | (F.col("Status") == "worked"), F.col("Employee_ID")
    )
    # One row per shift packs into a small file, by whose size Spark would copy the register to every executor.
    return shifts.join(known.hint("merge"), "Shift_ID", "left").withColumn("Worker_ID", worker).drop("_stand_in")


def shift_attendance_audit(clips: DataFrame, cohort_shifts: DataFrame, attendance: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Each valid cohort shift judged by who worked it.

    ``Recorded_Seconds`` is the part of the shift during which the person who worked it was recording,
    ``Own_Seconds`` the same for the person it was planned for.  A shift without a usable attendance
    status counts as worked as planned.
    """
    shifts = shift_workers(valid_shifts(cohort_shifts), attendance)
    people = shifts.select(
        "Shift_ID", "Shift_Start", "Shift_End", F.explode(F.array_distinct(F.array("Employee_ID", "Worker_ID"))).alias("Employee_ID")
    ).where(F.col("Employee_ID").isNotNull())
    by_person = F.map_from_entries(F.collect_list(F.struct("Employee_ID", "Covered_Seconds"))).alias("_seconds")
    seconds = recorded_seconds(clips, people, cfg).groupBy("Shift_ID").agg(by_person)
    recorded, own = (F.coalesce(F.col("_seconds")[F.col(person)], F.lit(0)).cast("bigint") for person in ("Worker_ID", "Employee_ID"))
    away = F.col("Status").isin("absent", "swapped")
    return (
        shifts.join(seconds, "Shift_ID", "left")
        .select(
            "Shift_ID", "Employee_ID", "Status", "Worker_ID", recorded.alias("Recorded_Seconds"), own.alias("Own_Seconds"),
            F.when(away & (own > 0), "recorded though away")
            .when(F.col("Status") == "absent", "absent")
            .when(F.col("Worker_ID").isNull(), "worker unknown")
            .when(recorded == 0, "no footage")
            .otherwise("recorded")
            .alias("Finding"),
        )
    )


def _with_one_left_out(text: Column) -> Column:
    """The text itself and every text that lacks one of its characters."""
    places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(text)))
    shorter = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def _one_slip(a: Column, b: Column) -> Column:
    """One character replaced, left out or added, or two neighbours swapped."""
    swapped = lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.char_length(a))
    )
    places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(a) - 1))
    return (F.levenshtein(a, b) == 1) | ((a != b) & F.exists(places, lambda i: swapped(i) == b))


def unknown_id_suggestions(
    clips: DataFrame, shifts: DataFrame, roster: DataFrame, assignments: DataFrame, attendance: DataFrame
) -> DataFrame:
    """IDs that HR does not know, each with the roster IDs it may be a typing slip of.

    Two IDs one slip apart have a text in common once each may leave out one character, so candidates
    meet by equality on such texts instead of comparing every unknown ID with the whole roster.
    ``Shared_Cameras`` counts the cameras that carry both IDs, in clips or in the register.
    """
    issued = assignments.select(clean_id("assigned_employee_id").alias("_id"), F.col("camera_serial_number").alias("_camera"))
    sources = [clips.select("Employee_ID"), shifts.select("Employee_ID"), issued.select("_id"), attendance.select(clean_id("worked_by"))]
    counts = [s.toDF("Unknown_ID").groupBy("Unknown_ID").agg(F.count(F.lit(1)).alias("Records")) for s in sources]
    seen = counts[0].union(counts[1]).union(counts[2]).union(counts[3]).where(F.col("Unknown_ID").isNotNull())
    staff = roster.select(F.col("Employee_ID").alias("Suggested_ID")).distinct()
    unknown = (
        seen.groupBy("Unknown_ID").agg(F.sum("Records").alias("Records"))
        .join(staff, F.col("Unknown_ID") == F.col("Suggested_ID"), "left_anti")
    )
    variants = lambda df, name: df.select(name, F.explode(_with_one_left_out(F.col(name))).alias("_variant"))
    pairs = (
        variants(unknown, "Unknown_ID").join(variants(staff, "Suggested_ID"), "_variant")
        .select("Unknown_ID", "Suggested_ID").distinct()
        .where(_one_slip(F.col("Unknown_ID"), F.col("Suggested_ID")))
    )
    carried = clips.select(F.col("Employee_ID").alias("_id"), F.col("Camera_Serial_Number").alias("_camera")).union(issued).distinct()
    shared = (
        pairs.join(carried.withColumnRenamed("_id", "Unknown_ID"), "Unknown_ID")
        .join(carried.withColumnRenamed("_id", "Suggested_ID"), ["Suggested_ID", "_camera"])
        .groupBy("Unknown_ID", "Suggested_ID").agg(F.count(F.lit(1)).alias("_shared"))
    )
    return (
        unknown.join(pairs, "Unknown_ID", "left").join(shared, ["Unknown_ID", "Suggested_ID"], "left")
        .select("Unknown_ID", "Suggested_ID", "Records", F.coalesce("_shared", F.lit(0)).cast("bigint").alias("Shared_Cameras"))
    )


CAMERA_CUSTODY_AUDIT_SQL = "WITH " + AUDIT_CTES + r""",
register AS (
  SELECT *, nullif(regexp_replace(assigned_employee_id, '^\s+|\s+$', '', 'g'), '') AS assigned FROM camera_assignments),
c AS (
  SELECT Clip_ID, Camera_Serial_Number, Employee_ID, CAST(Clip_Start AS DATE) AS d,
         (SELECT r.assigned FROM register r WHERE r.camera_serial_number = k.Camera_Serial_Number
            AND r.valid_from <= CAST(k.Clip_Start AS DATE) AND (r.valid_to IS NULL OR r.valid_to >= CAST(k.Clip_Start AS DATE))
          ORDER BY r.valid_from DESC, r.assignment_id DESC LIMIT 1) AS holder
  FROM clips_clean k),
j AS (
  SELECT c.*, h.Employee_ID AS Holder_ID,
    CASE WHEN h.Employee_ID IS NULL THEN 'no holder'
         WHEN c.Employee_ID = h.Employee_ID THEN 'as assigned'
         WHEN w.Employee_ID IS NULL OR coalesce(w.Hire_Date > d, false) OR coalesce(w.Termination_Date < d, false) THEN 'entry error'
         WHEN EXISTS (SELECT 1 FROM register r WHERE r.camera_serial_number = c.Camera_Serial_Number
                        AND r.assigned = c.Employee_ID AND r.valid_from < d AND r.valid_to < d) THEN 'previous holder'
         ELSE 'borrowed' END AS Finding
  FROM c LEFT JOIN roster_clean h ON h.Employee_ID = c.holder LEFT JOIN roster_clean w ON w.Employee_ID = c.Employee_ID)
SELECT Clip_ID, Camera_Serial_Number, Employee_ID, Holder_ID, Finding,
       CASE WHEN Finding IN ('entry error', 'previous holder') THEN Holder_ID ELSE Employee_ID END AS Corrected_ID
FROM j"""

SHIFT_ATTENDANCE_AUDIT_SQL = "WITH " + AUDIT_CTES + r""",
att AS (
  SELECT shift_id, nullif(regexp_replace(worked_by, '^\s+|\s+$', '', 'g'), '') AS stand_in,
         CASE WHEN lower(trim(status)) IN ('worked', 'absent', 'swapped') THEN lower(trim(status)) END AS Status
  FROM shift_attendance),
s AS (
  SELECT c.Shift_ID, c.Employee_ID, Shift_Start, Shift_End, a.Status,
         CASE WHEN a.Status = 'swapped' THEN a.stand_in WHEN a.Status = 'absent' THEN NULL ELSE c.Employee_ID END AS Worker_ID
  FROM cohort_shifts c LEFT JOIN att a ON a.shift_id = c.Shift_ID WHERE Shift_End > Shift_Start),
k AS (
  SELECT Employee_ID, date_trunc('second', Clip_Start) AS b, date_trunc('second', Clip_End) AS e FROM clips_clean
  WHERE date_trunc('second', Clip_End) > date_trunc('second', Clip_Start)),
n AS (
  SELECT *, coalesce(b > max(e) OVER (PARTITION BY Employee_ID ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh
  FROM k),
i AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY Employee_ID ORDER BY b, e ROWS UNBOUNDED PRECEDING) AS island FROM n),
runs AS (SELECT Employee_ID, min(b) AS b, max(e) AS e FROM i GROUP BY Employee_ID, island),
p AS (SELECT Shift_ID, Employee_ID, Shift_Start, Shift_End FROM s UNION SELECT Shift_ID, Worker_ID, Shift_Start, Shift_End FROM s),
cov AS (
  SELECT Shift_ID, p.Employee_ID, sum(date_diff('second', greatest(b, Shift_Start), least(e, Shift_End)))::BIGINT AS secs
  FROM p JOIN runs ON runs.Employee_ID = p.Employee_ID AND b < Shift_End AND e > Shift_Start GROUP BY ALL),
r AS (
  SELECT s.*, coalesce(w.secs, 0) AS Recorded_Seconds, coalesce(o.secs, 0) AS Own_Seconds
  FROM s LEFT JOIN cov w ON w.Shift_ID = s.Shift_ID AND w.Employee_ID = s.Worker_ID
         LEFT JOIN cov o ON o.Shift_ID = s.Shift_ID AND o.Employee_ID = s.Employee_ID)
SELECT Shift_ID, Employee_ID, Status, Worker_ID, Recorded_Seconds, Own_Seconds,
  CASE WHEN Status IN ('absent', 'swapped') AND Own_Seconds > 0 THEN 'recorded though away'
       WHEN Status = 'absent' THEN 'absent' WHEN Worker_ID IS NULL THEN 'worker unknown'
       WHEN Recorded_Seconds = 0 THEN 'no footage' ELSE 'recorded' END AS Finding
FROM r"""

UNKNOWN_ID_SUGGESTIONS_SQL = "WITH " + AUDIT_CTES + r""",
issued AS (
  SELECT nullif(regexp_replace(assigned_employee_id, '^\s+|\s+$', '', 'g'), '') AS id, camera_serial_number AS camera
  FROM camera_assignments),
seen AS (
  SELECT Employee_ID AS id FROM clips_clean UNION ALL SELECT Employee_ID FROM shifts_clean UNION ALL SELECT id FROM issued
  UNION ALL SELECT nullif(regexp_replace(worked_by, '^\s+|\s+$', '', 'g'), '') FROM shift_attendance),
unknown AS (
  SELECT id, count(*)::BIGINT AS n FROM seen
  WHERE id IS NOT NULL AND id NOT IN (SELECT Employee_ID FROM roster_clean) GROUP BY id),
carried AS (SELECT Employee_ID AS id, Camera_Serial_Number AS camera FROM clips_clean UNION SELECT id, camera FROM issued)
SELECT u.id AS Unknown_ID, r.Employee_ID AS Suggested_ID, n AS Records,
       (SELECT count(*) FROM carried a JOIN carried b ON a.camera = b.camera WHERE a.id = u.id AND b.id = r.Employee_ID)::BIGINT
         AS Shared_Cameras
FROM unknown u LEFT JOIN roster_clean r ON damerau_levenshtein(u.id, r.Employee_ID) = 1"""
