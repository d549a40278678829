"""Operational monitors: how shifts are recorded, how cameras change hands, how late footage lands.

* ``shift_recording_alignment`` -- per cohort shift, when recording first began and last ended
  inside the shift, as minutes after the shift started and before it ended;
* ``camera_sharing``            -- camera-days recorded under more than one employee ID, with a
  per-camera label telling shared pool cameras from personal cameras that changed hands;
* ``upload_latency``            -- per site and recording day, how long footage took to be uploaded
  after the clip ended, as counts in delay bands plus mean and maximum;
* ``monitor_review_sample``     -- random moments on shift with the clips running then, to be watched.

Each is built from decomposable aggregates, so every shuffle carries map-side partial results:
the clip table is never shuffled whole on a single key, and a camera or employee holding a large
share of all clips only adds rows to its own partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipwatch.config import AuditConfig
from clipwatch.functions.aggregates import count_where, lenient_sum
from clipwatch.functions.time import epoch_seconds, floor_seconds, from_epoch_seconds, ntz_literal
from clipwatch.operators.intervals import explode_buckets, overlap_join
from clipwatch.plans.audit import AUDIT_CTES
from clipwatch.plans.exact import EXACT_CTES, valid_shifts
from clipwatch.session import reliable_checkpoint

# Upload delay bands, in hours: [0, 12), [12, 24), [24, 72) and 72 or more.
UPLOAD_DELAY_BANDS_HOURS = (12, 24, 72)

POOL_LABEL = "pool"
CHANGED_HANDS_LABEL = "changed hands"


def monitor_review_sample(
    cohort_clips: DataFrame, cohort_shifts: DataFrame, cfg: AuditConfig, moments: int = 3, seed: int = 1
) -> DataFrame:
    """``moments`` random whole minutes on shift per employee, and the clips running at each.

    Every minute of the study window that lies wholly inside a shift of the employee is equally likely
    and drawn once at most.  Minutes are ranked by a hash of seed, employee and minute, so the draw
    depends on nothing else, and each shift passes on only its own best ones.  No two minutes of an
    employee have the same hash, so a hash tells which minute it stands for.  An employee with fewer
    minutes gets them all.
    """
    day = lambda date: epoch_seconds(ntz_literal(dt.datetime.combine(date, dt.time())))
    start, end = epoch_seconds("Shift_Start"), epoch_seconds("Shift_End")
    first = F.greatest(floor_seconds(start + F.lit(59), 60), day(cfg.window_start))
    last = F.least(floor_seconds(end, 60), day(cfg.window_end + dt.timedelta(days=1))) - F.lit(60)
    ranks = F.transform(F.sequence("_first", "_last", F.lit(60).cast("bigint")), lambda m: F.xxhash64(F.lit(seed), "Employee_ID", m))
    best = F.transform(
        F.slice(F.sort_array("_ranks"), 1, moments),
        lambda r: F.struct(r.alias("rank"), (F.col("_first") + (F.array_position("_ranks", r) - 1) * 60).alias("minute")),
    )
    drawn = (
        cohort_shifts.where(end > start).select("Employee_ID", first.alias("_first"), last.alias("_last")).where("_first <= _last")
        .select("Employee_ID", "_first", ranks.alias("_ranks"))
        .select("Employee_ID", F.explode(best).alias("_moment")).distinct()
        .withColumn("_place", F.row_number().over(Window.partitionBy("Employee_ID").orderBy("_moment")))
        .where(F.col("_place") <= moments)
        .select(
            "Employee_ID",
            F.row_number().over(Window.partitionBy("Employee_ID").orderBy("_moment.minute")).alias("Draw"),
            from_epoch_seconds(F.col("_moment.minute")).alias("Moment"),
        )
    )
    # Few rows, read twice below.
    drawn = reliable_checkpoint(drawn)
    # Clips and moments meet by hour, so that the clips of a shared login are spread over tasks.
    hour = lambda c: floor_seconds(epoch_seconds(c), 3600)
    clips = cohort_clips.select("Employee_ID", "Clip_ID", "Clip_Start", "Clip_End")
    running = (
        explode_buckets(clips, hour("Clip_Start"), hour("Clip_End"), 3600, "_hour").join(drawn.withColumn("_hour", hour("Moment")), ["Employee_ID", "_hour"])
        .where((F.col("Clip_Start") <= F.col("Moment")) & (F.col("Moment") < F.col("Clip_End")))
        .groupBy("Employee_ID", "Draw").agg(F.array_sort(F.collect_set("Clip_ID")).alias("_clips"))
    )
    none = F.array().cast("array<string>")
    return drawn.join(running, ["Employee_ID", "Draw"], "left").select(
        "Employee_ID", "Draw", "Moment", F.coalesce("_clips", none).alias("Clip_IDs")
    )


def shift_recording_alignment(cohort_clips: DataFrame, cohort_shifts: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Per valid cohort shift: first and last recorded moment inside the shift.

    ``Late_Start_Minutes`` is the time from the shift start to the first second any clip of the
    employee recorded inside the shift; ``Early_End_Minutes`` the time from the last recorded second
    to the shift end.  Only clips with a positive overlap count; shifts with none keep null
    metrics and ``Clips`` 0.  Clip-shift pairs come from the binned overlap join, so no range join
    and no per-employee task is needed.
    """
    clips = cohort_clips.select("Clip_ID", "Employee_ID", "Clip_Start", "Clip_End")
    shifts = cohort_shifts.select("Shift_ID", "Employee_ID", "Shift_Start", "Shift_End")
    pairs = overlap_join(
        clips, shifts, ["Employee_ID"], "Clip_Start", "Clip_End", "Shift_Start", "Shift_End",
        bin_seconds=cfg.bucket_seconds, closed=False,
    )
    inside_start = F.greatest(epoch_seconds("Clip_Start"), epoch_seconds("Shift_Start"))
    inside_end = F.least(epoch_seconds("Clip_End"), epoch_seconds("Shift_End"))
    per_shift = pairs.groupBy("Shift_ID", "Employee_ID").agg(
        F.count(F.lit(1)).alias("__clips"),
        F.min(inside_start).alias("__first"),
        F.max(inside_end).alias("__last"),
    )
    joined = valid_shifts(cohort_shifts).join(per_shift, ["Shift_ID", "Employee_ID"], "left")
    return joined.select(
        "Shift_ID",
        "Employee_ID",
        "Shift_Start",
        "Shift_End",
        F.coalesce(F.col("__clips"), F.lit(0)).cast("bigint").alias("Clips"),
        from_epoch_seconds("__first").alias("First_Recorded"),
        from_epoch_seconds("__last").alias("Last_Recorded"),
        ((F.col("__first") - epoch_seconds("Shift_Start")) / F.lit(60.0)).alias("Late_Start_Minutes"),
        ((epoch_seconds("Shift_End") - F.col("__last")) / F.lit(60.0)).alias("Early_End_Minutes"),
    )


def camera_sharing(clean_clips: DataFrame) -> DataFrame:
    """Camera-days recorded under more than one employee ID, labelled per camera.

    Works on all cleaned clips with an employee ID and a start time (a camera passed between
    staff is a data-quality question for every wearer, not only the cohort).  Per camera it adds
    the days used, the days shared, the distinct wearers over the whole period, and ``Sharing``:
    ``pool`` when the camera was shared on at least half of its days, ``changed hands`` otherwise.
    Camera-level figures are aggregates of the camera-day table, whose size is bounded by cameras
    times calendar days.
    """
    clips = clean_clips.where(F.col("Employee_ID").isNotNull() & F.col("Clip_Start").isNotNull()).select(
        "Camera_Serial_Number", "Employee_ID", F.to_date("Clip_Start").alias("Day"), "Duration_Hours"
    )
    # Read for days, for cameras and for wearers: without a copy, the export would be cleaned for each.
    per_wearer = reliable_checkpoint(
        clips.groupBy("Camera_Serial_Number", "Day", "Employee_ID").agg(
            F.count(F.lit(1)).alias("__clips"), lenient_sum("Duration_Hours").alias("__hours")
        )
    )
    per_day = per_wearer.groupBy("Camera_Serial_Number", "Day").agg(
        F.count(F.lit(1)).alias("Employees"),
        F.sum("__clips").alias("Clips"),
        lenient_sum("__hours").alias("Recorded_Hours"),
    )
    per_camera = per_day.groupBy("Camera_Serial_Number").agg(
        F.count(F.lit(1)).alias("Days_Used"), count_where(F.col("Employees") > 1).alias("Days_Shared")
    )
    wearers = (
        per_wearer.select("Camera_Serial_Number", "Employee_ID").distinct()
        .groupBy("Camera_Serial_Number").agg(F.count(F.lit(1)).alias("Camera_Employees"))
    )
    label = F.when(F.col("Days_Shared") * 2 >= F.col("Days_Used"), F.lit(POOL_LABEL)).otherwise(
        F.lit(CHANGED_HANDS_LABEL)
    )
    return (
        per_day.where(F.col("Employees") > 1)
        .join(per_camera, "Camera_Serial_Number", "inner")
        .join(wearers, "Camera_Serial_Number", "inner")
        .select(
            "Camera_Serial_Number", "Day", "Employees", "Clips", "Recorded_Hours",
            "Days_Used", "Days_Shared", "Camera_Employees", label.alias("Sharing"),
        )
    )


def upload_latency(cohort_clips: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per roster site and recording day: upload delay (upload time minus clip end) in bands.

    Clips whose end cannot be read count as ``Unknown_Delay``; an upload stamped before the clip
    ended counts as ``Before_End``.  Mean and maximum are over clips with a known delay, in hours.
    Clips are first reduced to one row per employee and day, so only that small table meets the
    roster-sized cohort; the recording day is the date of the clip start.
    """
    lo, mid, hi = (h * 3600 for h in UPLOAD_DELAY_BANDS_HOURS)
    delay = epoch_seconds("Uploaded_At") - epoch_seconds("Clip_End")
    clips = cohort_clips.select("Employee_ID", F.to_date("Clip_Start").alias("Day"), delay.alias("__d"))
    d = F.col("__d")
    per_employee_day = clips.groupBy("Employee_ID", "Day").agg(
        F.count(F.lit(1)).alias("__n"),
        count_where(d.isNull()).alias("__unknown"),
        count_where(d < 0).alias("__before"),
        count_where((d >= 0) & (d < lo)).alias("__b1"),
        count_where((d >= lo) & (d < mid)).alias("__b2"),
        count_where((d >= mid) & (d < hi)).alias("__b3"),
        count_where(d >= hi).alias("__b4"),
        F.sum(d).alias("__sum"),
        F.count(d).alias("__known"),
        F.max(d).alias("__max"),
    )
    sites = cohort.select("Employee_ID", "HR_Location")
    return (
        per_employee_day.join(sites, "Employee_ID", "inner")
        .groupBy("HR_Location", "Day")
        .agg(
            F.sum("__n").alias("Clips"),
            F.sum("__unknown").alias("Unknown_Delay"),
            F.sum("__before").alias("Before_End"),
            F.sum("__b1").alias("Within_12_Hours"),
            F.sum("__b2").alias("Within_1_Day"),
            F.sum("__b3").alias("Within_3_Days"),
            F.sum("__b4").alias("Later"),
            (F.sum("__sum") / F.sum("__known") / F.lit(3600.0)).alias("Mean_Delay_Hours"),
            (F.max("__max") / F.lit(3600.0)).alias("Max_Delay_Hours"),
        )
    )


# Reference SQL (DuckDB dialect) over the raw exports, stating each report independently of the
# DataFrame code: plain range joins and window-free aggregates.
SHIFT_RECORDING_ALIGNMENT_SQL = "WITH " + EXACT_CTES + r""",
inside AS (
  SELECT s.Shift_ID, s.Employee_ID, count(*) AS n, min(greatest(c.s, s.s)) AS f, max(least(c.e, s.e)) AS l
  FROM vclips c JOIN vshifts s ON c.Employee_ID = s.Employee_ID AND c.s < s.e AND c.e > s.s
  GROUP BY s.Shift_ID, s.Employee_ID
)
SELECT v.Shift_ID, v.Employee_ID, v.Shift_Start, v.Shift_End, coalesce(i.n, 0)::BIGINT AS Clips,
       make_timestamp(i.f * 1000000) AS First_Recorded, make_timestamp(i.l * 1000000) AS Last_Recorded,
       (i.f - v.s) / 60.0 AS Late_Start_Minutes, (v.e - i.l) / 60.0 AS Early_End_Minutes
FROM vshifts v LEFT JOIN inside i ON i.Shift_ID = v.Shift_ID AND i.Employee_ID = v.Employee_ID"""

CAMERA_SHARING_SQL = "WITH " + AUDIT_CTES + r""",
cd AS (
  SELECT Camera_Serial_Number, CAST(Clip_Start AS DATE) AS Day, count(DISTINCT Employee_ID) AS Employees,
         count(*) AS Clips, coalesce(sum(Duration_Hours), 0) AS Recorded_Hours
  FROM clips_clean WHERE Employee_ID IS NOT NULL AND Clip_Start IS NOT NULL
  GROUP BY Camera_Serial_Number, CAST(Clip_Start AS DATE)
),
cam AS (
  SELECT Camera_Serial_Number, count(*) AS Days_Used, count(*) FILTER (WHERE Employees > 1) AS Days_Shared
  FROM cd GROUP BY Camera_Serial_Number
),
wearers AS (
  SELECT Camera_Serial_Number, count(DISTINCT Employee_ID) AS Camera_Employees
  FROM clips_clean WHERE Employee_ID IS NOT NULL AND Clip_Start IS NOT NULL GROUP BY Camera_Serial_Number
)
SELECT cd.Camera_Serial_Number, cd.Day, cd.Employees, cd.Clips, cd.Recorded_Hours, cam.Days_Used, cam.Days_Shared,
       w.Camera_Employees, CASE WHEN cam.Days_Shared * 2 >= cam.Days_Used THEN 'pool' ELSE 'changed hands' END AS Sharing
FROM cd JOIN cam USING (Camera_Serial_Number) JOIN wearers w USING (Camera_Serial_Number)
WHERE cd.Employees > 1"""

UPLOAD_LATENCY_SQL = "WITH " + AUDIT_CTES + r""",
delays AS (
  SELECT k.HR_Location, CAST(c.Clip_Start AS DATE) AS Day,
         floor(epoch(c.Uploaded_At))::BIGINT - floor(epoch(c.Clip_End))::BIGINT AS d
  FROM cohort_clips c JOIN cohort k USING (Employee_ID)
)
SELECT HR_Location, Day, count(*) AS Clips,
       count(*) FILTER (WHERE d IS NULL) AS Unknown_Delay,
       count(*) FILTER (WHERE d < 0) AS Before_End,
       count(*) FILTER (WHERE d >= 0 AND d < 43200) AS Within_12_Hours,
       count(*) FILTER (WHERE d >= 43200 AND d < 86400) AS Within_1_Day,
       count(*) FILTER (WHERE d >= 86400 AND d < 259200) AS Within_3_Days,
       count(*) FILTER (WHERE d >= 259200) AS Later,
       avg(d) / 3600.0 AS Mean_Delay_Hours, max(d) / 3600.0 AS Max_Delay_Hours
FROM delays GROUP BY HR_Location, Day"""
