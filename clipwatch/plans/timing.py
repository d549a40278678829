"""When cameras record: how soon after a shift starts, on which days whole sites do not, and with which clock.

* ``time_to_first_clip``  -- per site, the share of shifts still unrecorded after each minute;
* ``site_outage_days``    -- days on which far less of a site's shifts was recorded than usual;
* ``camera_clock_offset`` -- cameras whose clips fit their wearers' shifts only when moved in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipwatch.config import AuditConfig
from clipwatch.functions.aggregates import ratio
from clipwatch.functions.time import epoch_seconds, from_epoch_seconds
from clipwatch.operators.intervals import overlap_join
from clipwatch.operators.sweep import seconds_slices, union_islands
from clipwatch.plans.audit import ELIGIBLE_COHORT_SQL
from clipwatch.plans.exact import EXACT_CTES, RECORDED_UNION_COVERAGE_SQL, recorded_union_coverage, valid_shifts

DAY = 86400


def _whole_seconds(clips: DataFrame) -> DataFrame:
    """Clips without parts of seconds, in columns that clash with none of the shifts'."""
    start, end = (from_epoch_seconds(epoch_seconds(c)) for c in ("Clip_Start", "Clip_End"))
    return clips.select("Employee_ID", "Camera_Serial_Number", start.alias("Clip_Start"), end.alias("Clip_End"))


def time_to_first_clip(cohort_clips: DataFrame, cohort_shifts: DataFrame, cohort: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Per site and minute after the start of a shift: shifts first recorded then, and the share still unrecorded.

    A shift without footage was watched for its length and counts as at risk until then, so short shifts do
    not pass for recorded ones (the product-limit estimate).
    """
    shifts = valid_shifts(cohort_shifts)
    pairs = overlap_join(
        _whole_seconds(cohort_clips), shifts, ["Employee_ID"], "Clip_Start", "Clip_End", "Shift_Start", "Shift_End",
        bin_seconds=cfg.bucket_seconds, closed=False,
    )
    first = pairs.groupBy("Shift_ID").agg(F.min(F.greatest(epoch_seconds("Clip_Start"), epoch_seconds("Shift_Start"))).alias("_first"))
    waited = F.coalesce(F.col("_first") - epoch_seconds("Shift_Start"), F.col("Shift_Seconds"))
    minutes = (
        shifts.join(first, "Shift_ID", "left")
        .join(cohort.select("Employee_ID", "HR_Location"), "Employee_ID")
        .groupBy("HR_Location", F.floor(waited / 60).alias("Minute"))
        .agg(F.count("*").alias("_shifts"), F.count("_first").alias("Started"))
    )
    # A site has a row per minute of its longest shift at most.
    site = Window.partitionBy("HR_Location")
    later = site.orderBy("Minute").rowsBetween(0, Window.unboundedFollowing)
    so_far = site.orderBy("Minute").rowsBetween(Window.unboundedPreceding, 0)
    return (
        minutes.withColumn("At_Risk", F.sum("_shifts").over(later))
        .where("Started > 0")
        .withColumn("_left", F.collect_list(1 - F.col("Started") / F.col("At_Risk")).over(so_far))
        .select("HR_Location", "Minute", "At_Risk", "Started", F.aggregate("_left", F.lit(1.0), lambda a, x: a * x).alias("Share_Unrecorded"))
    )


def site_outage_days(cohort_clips: DataFrame, cohort_shifts: DataFrame, cohort: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Per site and day of shift starts: recorded share of shift time, against the site's usual one.

    The usual share and its spread are medians, which the outages themselves hardly move.  A day is an outage
    if its share is under half the usual and lies outside the site's ordinary swings.
    """
    covered = recorded_union_coverage(cohort_clips, cohort_shifts, cfg)
    days = (
        covered.join(cohort.select("Employee_ID", "HR_Location"), "Employee_ID")
        .groupBy("HR_Location", F.to_date("Shift_Start").alias("Day"))
        .agg(ratio(F.sum("Covered_Seconds"), F.sum("Shift_Seconds")).alias("Share"))
    )
    site = Window.partitionBy("HR_Location")
    usual, spread = F.col("Typical_Share"), F.col("Spread")
    # 1.4826 turns a median distance into a standard deviation for normal values.
    outage = (F.col("Share") < usual / 2) & (F.col("Share") < usual - 3 * 1.4826 * spread)
    return (
        days.withColumn("Typical_Share", F.median("Share").over(site))
        .withColumn("Spread", F.median(F.abs(F.col("Share") - usual)).over(site))
        .select("HR_Location", "Day", "Share", "Typical_Share", "Spread", outage.alias("Outage"))
    )


def camera_clock_offset(
    cohort_clips: DataFrame, cohort_shifts: DataFrame, cfg: AuditConfig, step_minutes: int = 15, most_minutes: int = 720, least_gain: float = 0.1
) -> DataFrame:
    """Per camera, the clock error that best explains why its clips miss their wearers' shifts.

    Clips are moved in steps, and the seconds that then lie in shifts are added up.  ``Offset_Minutes`` is the
    best step, positive for a slow clock; 0 if it gains too little to be more than chance, null if nothing fits.
    A clip meets only shifts within reach, and only those steps that bring it into one.
    """
    step, most = 60 * step_minutes, 60 * most_minutes
    shifts = union_islands(
        seconds_slices(valid_shifts(cohort_shifts), "Shift_Start", "Shift_End", DAY, ["Employee_ID", "Shift_ID"]), ["Employee_ID", "__bucket"], "Shift_ID"
    ).select("Employee_ID", F.col("__is_s").alias("_from"), F.col("__is_e").alias("_to"))
    start, end = epoch_seconds("Clip_Start"), epoch_seconds("Clip_End")
    clips = cohort_clips.select("Employee_ID", "Camera_Serial_Number", start.alias("_start"), end.alias("_end")).where("_end > _start")

    def by_day(rows: DataFrame, first, last) -> DataFrame:
        return rows.withColumn("_day", F.explode(F.sequence(F.floor(first / DAY), F.floor(last / DAY))))

    # A stretch of shift lies within one day, so each pair meets once.
    near = by_day(clips, F.col("_start") - most, F.col("_end") + most - 1).join(by_day(shifts, F.col("_from"), F.col("_from")), ["Employee_ID", "_day"])
    lowest = F.greatest(F.floor((F.col("_from") - F.col("_end")) / step) + 1, F.lit(-(most // step)))
    highest = F.least(F.ceil((F.col("_to") - F.col("_start")) / step) - 1, F.lit(most // step))
    moved = near.withColumns({"_low": lowest, "_high": highest}).where("_low <= _high").withColumn("_step", F.explode(F.sequence("_low", "_high")))
    inside = F.least(F.col("_end") + F.col("_step") * step, "_to") - F.greatest(F.col("_start") + F.col("_step") * step, "_from")
    fits = moved.groupBy("Camera_Serial_Number", "_step").agg(F.sum(inside).alias("_fit"))
    best = fits.groupBy("Camera_Serial_Number").agg(
        F.max_by(F.struct("_step", "_fit"), F.struct("_fit", -F.abs("_step"), -F.col("_step"))).alias("_best"),
        F.max(F.when(F.col("_step") == 0, F.col("_fit"))).alias("_now"),
    )
    matched, most_fit = F.coalesce("_now", F.lit(0)), F.coalesce("_best._fit", F.lit(0))
    gain = F.col("Best_Seconds") - F.col("Matched_Seconds") > least_gain * F.col("Recorded_Seconds")
    return (
        clips.groupBy("Camera_Serial_Number")
        .agg(F.sum(F.col("_end") - F.col("_start")).alias("Recorded_Seconds"))
        .join(best, "Camera_Serial_Number", "left")
        .withColumns({"Matched_Seconds": matched.cast("long"), "Best_Seconds": most_fit.cast("long")})
        .select(
            "Camera_Serial_Number", "Recorded_Seconds", "Matched_Seconds", "Best_Seconds",
            F.when(F.col("Best_Seconds") > 0, F.when(gain, F.col("_best._step") * step_minutes).otherwise(0)).cast("int").alias("Offset_Minutes"),
        )
    )


# Reference SQL (DuckDB): the same figures from plain joins of all clips and shifts of an employee.
TIME_TO_FIRST_CLIP_SQL = "WITH " + EXACT_CTES + r""",
waits AS (
  SELECT h.HR_Location, v.Shift_ID, (v.e - v.s) // 60 AS len, min(greatest(c.s, v.s) - v.s) FILTER (c.s IS NOT NULL) // 60 AS wait
  FROM vshifts v JOIN cohort h USING (Employee_ID)
  LEFT JOIN vclips c ON c.Employee_ID = v.Employee_ID AND c.s < v.e AND c.e > v.s AND c.e > c.s
  GROUP BY ALL
),
rows AS (
  SELECT a.HR_Location, a.wait AS Minute, count(DISTINCT a.Shift_ID) AS Started,
         (SELECT count(*) FROM waits b WHERE b.HR_Location = a.HR_Location AND coalesce(b.wait, b.len) >= a.wait) AS At_Risk
  FROM waits a WHERE a.wait IS NOT NULL GROUP BY a.HR_Location, a.wait
)
SELECT HR_Location, Minute, At_Risk, Started,
       product(1 - Started / At_Risk) OVER (PARTITION BY HR_Location ORDER BY Minute) AS Share_Unrecorded
FROM rows"""

SITE_OUTAGE_DAYS_SQL = f"""
WITH days AS (
  SELECT HR_Location, Shift_Start::DATE AS Day, sum(Covered_Seconds) / sum(Shift_Seconds) AS Share
  FROM ({RECORDED_UNION_COVERAGE_SQL}) JOIN ({ELIGIBLE_COHORT_SQL}) USING (Employee_ID) GROUP BY ALL
),
usual AS (SELECT HR_Location, median(Share) AS Typical_Share FROM days GROUP BY ALL),
spread AS (SELECT HR_Location, median(abs(Share - Typical_Share)) AS Spread FROM days JOIN usual USING (HR_Location) GROUP BY ALL)
SELECT HR_Location, Day, Share, Typical_Share, Spread, Share < Typical_Share / 2 AND Share < Typical_Share - 3 * 1.4826 * Spread AS Outage
FROM days JOIN usual USING (HR_Location) JOIN spread USING (HR_Location)"""

CAMERA_CLOCK_OFFSET_SQL = "WITH " + EXACT_CTES + r""",
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY Employee_ID ORDER BY s, Shift_ID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM vshifts
),
islands AS (
  SELECT Employee_ID, isl, min(s) AS s, max(e) AS e
  FROM (SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
                    OVER (PARTITION BY Employee_ID ORDER BY s, Shift_ID ROWS UNBOUNDED PRECEDING) AS isl FROM ordered)
  GROUP BY Employee_ID, isl
),
fits AS (
  SELECT c.Camera_Serial_Number, m, sum(greatest(0, least(c.e + 60 * m, i.e) - greatest(c.s + 60 * m, i.s))) AS fit
  FROM vclips c JOIN islands i ON i.Employee_ID = c.Employee_ID AND i.s < c.e + 43200 AND i.e > c.s - 43200, generate_series(-720, 720, 15) AS t(m)
  GROUP BY ALL
),
best AS (
  SELECT Camera_Serial_Number, max(fit) AS top, max(fit) FILTER (m = 0) AS now, arg_max(m, (fit, -abs(m), -m)) AS m FROM fits GROUP BY ALL
)
SELECT c.Camera_Serial_Number, sum(c.e - c.s)::BIGINT AS Recorded_Seconds, coalesce(any_value(now), 0)::BIGINT AS Matched_Seconds,
       coalesce(any_value(top), 0)::BIGINT AS Best_Seconds,
       CASE WHEN coalesce(any_value(top), 0) = 0 THEN NULL WHEN any_value(top) - any_value(now) > 0.1 * sum(c.e - c.s) THEN any_value(m) ELSE 0 END::INT AS Offset_Minutes
FROM vclips c LEFT JOIN best b USING (Camera_Serial_Number) GROUP BY c.Camera_Serial_Number"""
