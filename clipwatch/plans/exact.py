"""Exact interval metrics: true overlaps instead of shared hour buckets.

The hourly reports count footage toward a shift when both merely share a clock hour.  These
reports measure time exactly:

* ``interval_overlap_join``  -- every (clip, shift) pair of one employee that overlaps or touches;
* ``exact_shift_coverage``   -- footage seconds inside each shift (overlapping clips each count);
* ``recorded_union_coverage``-- seconds of each shift covered by at least one camera;
* ``recording_sessions``     -- clips chained into sessions broken by idle gaps over 15 minutes;
* ``concurrent_camera_use``  -- clip pairs on different cameras that truly overlap;
* ``exact_overlap_matrix``   -- per site, seconds with footage only, shift only and both.

None of them needs a nested-loop join or a per-employee task: they are built from the binned
overlap join and the bucketed sweeps of :mod:`clipwatch.operators.sweep`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwatch.config import AuditConfig
from clipwatch.functions.aggregates import count_where, ratio
from clipwatch.functions.time import epoch_seconds, from_epoch_seconds, seconds_between
from clipwatch.operators.intervals import overlap_join, split_calendar, split_fixed, time_grid
from clipwatch.operators.sweep import (
    chained_groups,
    concurrency,
    presence_seconds,
    seconds_slices,
    slices_from_seconds,
    union_islands,
)
from clipwatch.plans.audit import AUDIT_CTES


def _valid(df: DataFrame, s: str, e: str) -> DataFrame:
    return df.where(F.col(s).isNotNull() & F.col(e).isNotNull() & (F.col(e) > F.col(s)))


def clip_time_grid(cohort_clips: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Hour buckets spanning all valid cohort clips."""
    return time_grid(cohort_clips, "Clip_Start", "Clip_End", cfg.bucket_seconds)


def clip_hour_slices(cohort_clips: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Each clip cut at clock hours, with the seconds inside each hour."""
    return split_fixed(
        cohort_clips.select("Clip_ID", "Employee_ID", "Camera_Serial_Number", "Clip_Start", "Clip_End"),
        "Clip_Start",
        "Clip_End",
        cfg.bucket_seconds,
    ).drop("Clip_Start", "Clip_End")


def shift_quarter_hour_slices(cohort_shifts: DataFrame, width_seconds: int = 900) -> DataFrame:
    """Each shift cut into fixed ``width_seconds`` buckets anchored at the wall-clock epoch."""
    return split_fixed(
        cohort_shifts.select("Shift_ID", "Employee_ID", "Shift_Start", "Shift_End"),
        "Shift_Start",
        "Shift_End",
        width_seconds,
        origin_seconds=0,
    ).drop("Shift_Start", "Shift_End")


def clip_calendar_slices(cohort_clips: DataFrame, units=("day", "week", "month")) -> DataFrame:
    """Each clip cut by calendar day, Sunday-based week and month."""
    base = cohort_clips.select("Clip_ID", "Employee_ID", "Clip_Start", "Clip_End")
    out = None
    for unit in units:
        part = split_calendar(base, "Clip_Start", "Clip_End", unit, week_start="sunday").select(
            "Clip_ID", "Employee_ID", F.lit(unit).alias("Unit"), "Period_Start", "Period_End", "Seconds"
        )
        out = part if out is None else out.unionByName(part)
    return out


def clip_shift_overlaps(cohort_clips: DataFrame, cohort_shifts: DataFrame, cfg: AuditConfig) -> DataFrame:
    """(clip, shift) pairs of one employee whose closed intervals overlap or touch."""
    clips = cohort_clips.select("Clip_ID", "Employee_ID", "Clip_Start", "Clip_End")
    shifts = cohort_shifts.select("Shift_ID", "Employee_ID", "Shift_Start", "Shift_End")
    pairs = overlap_join(
        clips, shifts, ["Employee_ID"], "Clip_Start", "Clip_End", "Shift_Start", "Shift_End",
        bin_seconds=cfg.bucket_seconds, closed=True,
    )
    return pairs.select("Clip_ID", "Shift_ID", "Employee_ID", "Overlap_Seconds")


def valid_shifts(cohort_shifts: DataFrame) -> DataFrame:
    return _valid(cohort_shifts, "Shift_Start", "Shift_End").select(
        "Shift_ID", "Employee_ID", "Shift_Start", "Shift_End",
        seconds_between("Shift_End", "Shift_Start").alias("Shift_Seconds"),
    )


def exact_shift_coverage(cohort_clips: DataFrame, cohort_shifts: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Per valid shift: footage seconds falling inside it (overlapping clips each count)."""
    per_shift = (
        clip_shift_overlaps(cohort_clips, cohort_shifts, cfg)
        .groupBy("Shift_ID", "Employee_ID")
        .agg(F.sum("Overlap_Seconds").alias("__rec"))
    )
    shifts = valid_shifts(cohort_shifts)
    joined = shifts.join(per_shift, ["Shift_ID", "Employee_ID"], "left")
    recorded = F.coalesce(F.col("__rec"), F.lit(0)).cast("bigint")
    return joined.select(
        "Shift_ID", "Employee_ID", "Shift_Start", "Shift_End", "Shift_Seconds",
        recorded.alias("Recorded_Seconds"),
        ratio(recorded, F.col("Shift_Seconds")).alias("Fraction"),
    )


def recorded_seconds(clips: DataFrame, shifts: DataFrame, cfg: AuditConfig) -> DataFrame:
    """``Shift_ID``, ``Employee_ID`` and ``Covered_Seconds``, where at least one clip ran inside the shift.

    Clip slices are merged into disjoint islands per (employee, time bucket); shift slices of the same
    bucket are matched to them by an equi-join and the overlaps summed.
    """
    b = cfg.sweep_bucket_seconds
    clip_slices = seconds_slices(clips, "Clip_Start", "Clip_End", b, ["Employee_ID", "Clip_ID"])
    islands = union_islands(clip_slices, ["Employee_ID", "__bucket"], "Clip_ID")
    shift_slices = seconds_slices(shifts, "Shift_Start", "Shift_End", b, ["Employee_ID", "Shift_ID"]).select(
        "Employee_ID", "Shift_ID", "__bucket", F.col("__ss").alias("__fs"), F.col("__se").alias("__fe")
    )
    overlap = F.least("__fe", "__is_e") - F.greatest("__fs", "__is_s")
    return (
        # Slices are many times the shifts by whose file size Spark would choose to broadcast them.
        shift_slices.hint("merge").join(islands, ["Employee_ID", "__bucket"], "inner")
        .where(overlap > 0)
        .groupBy("Shift_ID", "Employee_ID")
        .agg(F.sum(overlap).alias("Covered_Seconds"))
    )


def recorded_union_coverage(cohort_clips: DataFrame, cohort_shifts: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Per valid shift: seconds during which at least one of the employee's cameras was recording."""
    covered = recorded_seconds(cohort_clips, cohort_shifts, cfg)
    shifts = valid_shifts(cohort_shifts)
    cov = F.coalesce(F.col("Covered_Seconds"), F.lit(0)).cast("bigint")
    return shifts.join(covered, ["Shift_ID", "Employee_ID"], "left").select(
        "Shift_ID", "Employee_ID", "Shift_Start", "Shift_End", "Shift_Seconds",
        cov.alias("Covered_Seconds"),
        ratio(cov, F.col("Shift_Seconds")).alias("Fraction"),
    )


def recording_sessions(cohort_clips: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Clips of one employee chained into sessions broken only by idle gaps over the session gap.

    Everything downstream of the chaining reads one narrow input (employee, clip, start and end
    seconds), so the bucketed windows are computed once and their exchanges reused.  Session
    bounds, clip counts and covered seconds all come from the clips' bucket slices: islands of
    overlapping slices never cross a session, a clip is counted at the slice holding its start.
    """
    clips = _valid(cohort_clips, "Clip_Start", "Clip_End").select(
        "Employee_ID", "Clip_ID", epoch_seconds("Clip_Start").alias("__s"), epoch_seconds("Clip_End").alias("__e")
    )
    chained = chained_groups(
        clips, ["Employee_ID"], "__s", "__e", "Clip_ID", cfg.session_gap_seconds, cfg.sweep_bucket_seconds
    )
    slices = slices_from_seconds(
        chained, "__s", "__e", cfg.sweep_bucket_seconds, ["Employee_ID", "__chain", "Clip_ID"]
    ).withColumn("__starts_here", (F.col("__os") >= F.col("__bucket")).cast("int"))
    islands = union_islands(
        slices, ["Employee_ID", "__chain", "__bucket"], "Clip_ID", extra=[F.sum("__starts_here").alias("__clips")]
    )
    return (
        islands.groupBy("Employee_ID", "__chain")
        .agg(
            F.min("__is_s").alias("__first"),
            F.max("__is_e").alias("__last"),
            F.sum("__clips").cast("bigint").alias("Clips"),
            F.sum(F.col("__is_e") - F.col("__is_s")).cast("bigint").alias("Covered_Seconds"),
        )
        .select(
            "Employee_ID",
            from_epoch_seconds("__first").alias("Session_Start"),
            from_epoch_seconds("__last").alias("Session_End"),
            "Clips",
            "Covered_Seconds",
        )
    )


def concurrent_camera_use(cohort_clips: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Per employee: clip pairs on different cameras with a positive overlap, and overlap seconds.

    Pairs on different cameras = all concurrent pairs minus pairs on the same camera, both
    counted by the bucketed sweep, so no pair is ever materialised.
    """
    b = cfg.sweep_bucket_seconds
    slices = seconds_slices(
        cohort_clips, "Clip_Start", "Clip_End", b, ["Employee_ID", "Camera_Serial_Number", "Clip_ID"]
    )
    per_bucket = concurrency(slices, ["Employee_ID"], "Camera_Serial_Number", "Clip_ID", b)
    return (
        per_bucket.groupBy("Employee_ID")
        .agg(
            F.sum("__pairs").cast("bigint").alias("Overlapping_Pairs"),
            F.sum("__pair_seconds").cast("bigint").alias("Overlap_Seconds"),
        )
        .where(F.col("Overlapping_Pairs") > 0)
    )



def exact_overlap_matrix(
    cohort_clips: DataFrame, cohort_shifts: DataFrame, cohort: DataFrame, cfg: AuditConfig
) -> DataFrame:
    """Per site and presence pattern, exact hours instead of shared hour buckets.

    For each employee, time is footage only (some camera recording, no shift scheduled), shift
    only, or both; overlapping clips or shifts count once.  Per site and pattern: the hours, the
    employees with any time in that pattern, and the pattern's share of the site's footage time
    (footage patterns) and shift time (shift patterns).  Comparing it with the hour-bucket matrix
    sizes the error that shared buckets introduce.  Seconds come from the two-sided sweep per
    (employee, time bucket) and are summed per employee before meeting the roster-sized cohort.
    """
    b = cfg.sweep_bucket_seconds
    clip_slices = seconds_slices(cohort_clips, "Clip_Start", "Clip_End", b, ["Employee_ID"])
    shift_slices = seconds_slices(cohort_shifts, "Shift_Start", "Shift_End", b, ["Employee_ID"])
    per_employee = (
        presence_seconds(clip_slices, shift_slices, ["Employee_ID"])
        .groupBy("Employee_ID")
        .agg(
            F.sum("__only_first").alias("__fo"),
            F.sum("__only_second").alias("__so"),
            F.sum("__both").alias("__bo"),
        )
    )
    per_site = (
        per_employee.join(cohort.select("Employee_ID", "HR_Location"), "Employee_ID", "inner")
        .groupBy("HR_Location")
        .agg(
            F.sum("__fo").alias("__fo"),
            F.sum("__so").alias("__so"),
            F.sum("__bo").alias("__bo"),
            count_where(F.col("__fo") > 0).alias("__nf"),
            count_where(F.col("__so") > 0).alias("__ns"),
            count_where(F.col("__bo") > 0).alias("__nb"),
        )
    )
    pattern = F.explode(
        F.array(
            F.struct(F.lit(True).alias("f"), F.lit(False).alias("s"), F.col("__fo").alias("sec"), F.col("__nf").alias("n")),
            F.struct(F.lit(False).alias("f"), F.lit(True).alias("s"), F.col("__so").alias("sec"), F.col("__ns").alias("n")),
            F.struct(F.lit(True).alias("f"), F.lit(True).alias("s"), F.col("__bo").alias("sec"), F.col("__nb").alias("n")),
        )
    )
    rows = per_site.select("HR_Location", "__fo", "__so", "__bo", pattern.alias("__p"))
    sec = F.col("__p.sec")
    return rows.select(
        "HR_Location",
        F.col("__p.f").alias("Has_Footage"),
        F.col("__p.s").alias("Has_Shift"),
        (sec / F.lit(3600.0)).alias("Hours"),
        F.col("__p.n").cast("bigint").alias("Employee_IDs"),
        F.when(F.col("__p.f"), ratio(sec, F.col("__fo") + F.col("__bo"))).alias("Percent_of_Footage_Hours"),
        F.when(F.col("__p.s"), ratio(sec, F.col("__so") + F.col("__bo"))).alias("Percent_of_Shift_Hours"),
    )

# Reference SQL (DuckDB dialect): brute-force pairs and plain windows, for comparison with the
# bucketed DataFrame implementations above.
EXACT_CTES = AUDIT_CTES + r""",
vclips AS (
  SELECT Clip_ID, Employee_ID, Camera_Serial_Number, floor(epoch(Clip_Start))::BIGINT AS s, floor(epoch(Clip_End))::BIGINT AS e
  FROM cohort_clips WHERE Clip_Start IS NOT NULL AND Clip_End IS NOT NULL AND Clip_End > Clip_Start
),
vshifts AS (
  SELECT Shift_ID, Employee_ID, Shift_Start, Shift_End, floor(epoch(Shift_Start))::BIGINT AS s, floor(epoch(Shift_End))::BIGINT AS e
  FROM cohort_shifts WHERE Shift_Start IS NOT NULL AND Shift_End IS NOT NULL AND Shift_End > Shift_Start
),
pairs AS (
  SELECT c.Clip_ID, s.Shift_ID, c.Employee_ID, least(c.e, s.e) - greatest(c.s, s.s) AS Overlap_Seconds
  FROM vclips c JOIN vshifts s ON c.Employee_ID = s.Employee_ID AND c.s <= s.e AND c.e >= s.s
)"""

TIME_GRID_SQL = "WITH " + EXACT_CTES + r"""
SELECT make_timestamp(h * 1000000) AS Interval_Start, make_timestamp((h + 3600) * 1000000) AS Interval_End
FROM (SELECT min(s) - (min(s) % 3600) AS lo, max(e) AS hi FROM vclips), generate_series(lo, hi - 1, 3600) AS t(h)
WHERE lo IS NOT NULL"""

INTERVAL_SPLIT_SQL = "WITH " + EXACT_CTES + r"""
SELECT c.Clip_ID, c.Employee_ID, c.Camera_Serial_Number, make_timestamp(g.h * 1000000) AS Interval_Start,
       make_timestamp((g.h + 3600) * 1000000) AS Interval_End,
       least(c.e, g.h + 3600) - greatest(c.s, g.h) AS Seconds_Duration_Within_Interval
FROM vclips c JOIN (SELECT generate_series AS h FROM generate_series(
    (SELECT min(s) - (min(s) % 3600) FROM vclips), (SELECT max(e) FROM vclips), 3600)) g
  ON g.h < c.e AND g.h + 3600 > c.s"""

INTERVAL_SPLIT_WIDTH_SQL = "WITH " + EXACT_CTES + r"""
SELECT c.Shift_ID, c.Employee_ID, make_timestamp(g.h * 1000000) AS Interval_Start,
       make_timestamp((g.h + 900) * 1000000) AS Interval_End,
       least(c.e, g.h + 900) - greatest(c.s, g.h) AS Seconds_Duration_Within_Interval
FROM vshifts c JOIN (SELECT generate_series AS h FROM generate_series(
    (SELECT min(s) - (min(s) % 900) FROM vshifts), (SELECT max(e) FROM vshifts), 900)) g
  ON g.h < c.e AND g.h + 900 > c.s"""

INTERVAL_SPLIT_CALENDAR_SQL = "WITH " + EXACT_CTES + r""",
periods AS (
  SELECT 'day' AS Unit, d AS ps, d + INTERVAL 1 DAY AS pe
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(d)
  UNION ALL
  SELECT 'week', d, d + INTERVAL 7 DAY FROM generate_series(TIMESTAMP '1999-12-26', TIMESTAMP '2040-01-01', INTERVAL 7 DAY) t(d)
  UNION ALL
  SELECT 'month', d, d + INTERVAL 1 MONTH FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 MONTH) t(d)
)
SELECT c.Clip_ID, c.Employee_ID, p.Unit, p.ps AS Period_Start, p.pe AS Period_End,
       least(c.e, floor(epoch(p.pe))::BIGINT) - greatest(c.s, floor(epoch(p.ps))::BIGINT) AS Seconds
FROM vclips c JOIN periods p ON floor(epoch(p.ps))::BIGINT < c.e AND floor(epoch(p.pe))::BIGINT > c.s"""

INTERVAL_OVERLAP_JOIN_SQL = "WITH " + EXACT_CTES + "\nSELECT * FROM pairs"

EXACT_SHIFT_COVERAGE_SQL = "WITH " + EXACT_CTES + r"""
SELECT v.Shift_ID, v.Employee_ID, v.Shift_Start, v.Shift_End, v.e - v.s AS Shift_Seconds,
       coalesce(sum(p.Overlap_Seconds), 0)::BIGINT AS Recorded_Seconds,
       coalesce(sum(p.Overlap_Seconds), 0) / (v.e - v.s) AS Fraction
FROM vshifts v LEFT JOIN pairs p ON p.Shift_ID = v.Shift_ID AND p.Employee_ID = v.Employee_ID
GROUP BY v.Shift_ID, v.Employee_ID, v.Shift_Start, v.Shift_End, v.s, v.e"""

RECORDED_UNION_COVERAGE_SQL = "WITH " + EXACT_CTES + r""",
ordered AS (
  SELECT Employee_ID, s, e, max(e) OVER (PARTITION BY Employee_ID ORDER BY s, e, Clip_ID
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end, Clip_ID
  FROM vclips
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY Employee_ID ORDER BY s, e, Clip_ID ROWS UNBOUNDED PRECEDING) AS isl
  FROM ordered
),
islands AS (SELECT Employee_ID, isl, min(s) AS s, max(e) AS e FROM numbered GROUP BY Employee_ID, isl)
SELECT v.Shift_ID, v.Employee_ID, v.Shift_Start, v.Shift_End, v.e - v.s AS Shift_Seconds,
       coalesce(sum(CASE WHEN i.s IS NOT NULL THEN least(v.e, i.e) - greatest(v.s, i.s) END), 0)::BIGINT AS Covered_Seconds,
       coalesce(sum(CASE WHEN i.s IS NOT NULL THEN least(v.e, i.e) - greatest(v.s, i.s) END), 0) / (v.e - v.s) AS Fraction
FROM vshifts v LEFT JOIN islands i ON i.Employee_ID = v.Employee_ID AND i.s < v.e AND i.e > v.s
GROUP BY v.Shift_ID, v.Employee_ID, v.Shift_Start, v.Shift_End, v.s, v.e"""

RECORDING_SESSIONS_SQL = "WITH " + EXACT_CTES + r""",
ordered AS (
  SELECT Employee_ID, Clip_ID, s, e, max(e) OVER (PARTITION BY Employee_ID ORDER BY s, Clip_ID
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM vclips
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end + 900 THEN 1 ELSE 0 END)
              OVER (PARTITION BY Employee_ID ORDER BY s, Clip_ID ROWS UNBOUNDED PRECEDING) AS sess
  FROM ordered
),
runs AS (
  SELECT *, sum(CASE WHEN run_prev IS NULL OR s > run_prev THEN 1 ELSE 0 END)
              OVER (PARTITION BY Employee_ID ORDER BY s, e, Clip_ID ROWS UNBOUNDED PRECEDING) AS run
  FROM (SELECT *, max(e) OVER (PARTITION BY Employee_ID ORDER BY s, e, Clip_ID
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_prev FROM numbered)
),
run_len AS (SELECT Employee_ID, sess, run, max(e) - min(s) AS len FROM runs GROUP BY ALL)
SELECT n.Employee_ID, make_timestamp(min(n.s) * 1000000) AS Session_Start, make_timestamp(max(n.e) * 1000000) AS Session_End,
       count(*)::BIGINT AS Clips,
       (SELECT sum(len) FROM run_len r WHERE r.Employee_ID = n.Employee_ID AND r.sess = n.sess)::BIGINT AS Covered_Seconds
FROM numbered n GROUP BY n.Employee_ID, n.sess"""

CONCURRENT_CAMERA_USE_SQL = "WITH " + EXACT_CTES + r"""
SELECT a.Employee_ID, count(*)::BIGINT AS Overlapping_Pairs, sum(least(a.e, b.e) - greatest(a.s, b.s))::BIGINT AS Overlap_Seconds
FROM vclips a JOIN vclips b
  ON a.Employee_ID = b.Employee_ID AND a.Clip_ID < b.Clip_ID AND a.Camera_Serial_Number <> b.Camera_Serial_Number
 AND a.s < b.e AND b.s < a.e
GROUP BY a.Employee_ID"""


EXACT_OVERLAP_MATRIX_SQL = "WITH " + EXACT_CTES + r""",
f_ord AS (
  SELECT Employee_ID, s, e, max(e) OVER (PARTITION BY Employee_ID ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
  FROM vclips
),
f_isl AS (
  SELECT Employee_ID, isl, min(s) AS s, max(e) AS e FROM (
    SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
                OVER (PARTITION BY Employee_ID ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS isl FROM f_ord)
  GROUP BY Employee_ID, isl
),
s_ord AS (
  SELECT Employee_ID, s, e, max(e) OVER (PARTITION BY Employee_ID ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
  FROM vshifts
),
s_isl AS (
  SELECT Employee_ID, isl, min(s) AS s, max(e) AS e FROM (
    SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
                OVER (PARTITION BY Employee_ID ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS isl FROM s_ord)
  GROUP BY Employee_ID, isl
),
f_tot AS (SELECT Employee_ID, sum(e - s) AS f FROM f_isl GROUP BY Employee_ID),
s_tot AS (SELECT Employee_ID, sum(e - s) AS s FROM s_isl GROUP BY Employee_ID),
b_tot AS (
  SELECT f.Employee_ID, sum(least(f.e, s.e) - greatest(f.s, s.s)) AS b
  FROM f_isl f JOIN s_isl s ON f.Employee_ID = s.Employee_ID AND f.s < s.e AND f.e > s.s
  GROUP BY f.Employee_ID
),
per_emp AS (
  SELECT Employee_ID, coalesce(f, 0) - coalesce(b, 0) AS fo, coalesce(s, 0) - coalesce(b, 0) AS so, coalesce(b, 0) AS bo
  FROM f_tot FULL JOIN s_tot USING (Employee_ID) LEFT JOIN b_tot USING (Employee_ID)
),
site AS (
  SELECT HR_Location, sum(fo) AS fo, sum(so) AS so, sum(bo) AS bo,
         count(*) FILTER (WHERE fo > 0) AS nf, count(*) FILTER (WHERE so > 0) AS ns, count(*) FILTER (WHERE bo > 0) AS nb
  FROM per_emp JOIN cohort USING (Employee_ID) GROUP BY HR_Location
)
SELECT HR_Location, true AS Has_Footage, false AS Has_Shift, fo / 3600.0 AS Hours, nf AS Employee_IDs,
       fo / nullif(fo + bo, 0) AS Percent_of_Footage_Hours, NULL::DOUBLE AS Percent_of_Shift_Hours FROM site
UNION ALL
SELECT HR_Location, false, true, so / 3600.0, ns, NULL::DOUBLE, so / nullif(so + bo, 0) FROM site
UNION ALL
SELECT HR_Location, true, true, bo / 3600.0, nb, bo / nullif(fo + bo, 0), bo / nullif(so + bo, 0) FROM site"""
