"""Reconciliation: footage against scheduled shifts, hour by hour.

Clips and shifts are each split at clock-hour boundaries and summed per employee and hour
(``clips_by_hour``, ``shifts_by_hour``).  The two hourly tables are lined up with a full outer
join on employee and hour (``aligned_by_hour``) and every coverage and mismatch report is an
aggregate over that aligned table.

Semantics worth knowing (kept on purpose, they define the published metrics):

* Hourly footage rows are per camera and hourly shift rows are per shift, but they are matched on
  employee and hour only.  An hour with two cameras and one shift gives two rows, each carrying
  the shift's seconds; two shifts in one hour repeat the footage.
* "Overlap" means sharing an hour: footage from 06:00-06:20 counts toward a shift starting 06:30.
  Overlapping clips add up, so coverage can exceed 1.  ``clipwatch.plans.exact`` measures exact
  overlap instead.

All functions take DataFrames (cohort clips, cohort shifts, cohort) so that a stage run can feed
them from staged tables; the hourly split is per row and the aggregates shuffle on
(employee, hour[, camera/shift]) -- a key that spreads a busy shared login over many tasks.
After the hourly aggregation one employee has at most (cameras x hours x shifts) rows, however
many clips it recorded, so the alignment's join with the roster on the employee ID cannot be
swamped by a shared login.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipwatch.config import AuditConfig
from clipwatch.functions.aggregates import count_where, lenient_sum, mean_where, ratio
from clipwatch.operators.histogram import equal_width_histogram, histogram_sql
from clipwatch.operators.intervals import split_fixed
from clipwatch.plans.activity import ACTIVITY_CTE_FRAGMENT
from clipwatch.plans.audit import AUDIT_CTES

MULTI_CAMERA_REASON = "Assigned to multiple cameras at the same time"
NO_SHIFT_REASON = "Missing in Shift Data"

ALIGNED_COLUMNS = [
    "Employee_ID",
    "Interval_Start",
    "Interval_End",
    "Camera_Serial_Number",
    "Footage_Duration_Within_Interval",
    "Shift_Start",
    "Shift_End",
    "Shift_Duration_Within_Interval",
    "HR_Job_Type",
    "HR_Location",
    "Hire_Date",
    "Termination_Date",
]


def clips_by_hour(cohort_clips: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Recorded seconds per employee, camera and hour, from hour slices longer than the minimum."""
    slices = split_fixed(
        cohort_clips.select("Employee_ID", "Camera_Serial_Number", "Clip_Start", "Clip_End"),
        "Clip_Start",
        "Clip_End",
        cfg.bucket_seconds,
        seconds_col="__secs",
    ).where(F.col("__secs") > cfg.min_slice_seconds)
    return slices.groupBy("Employee_ID", "Camera_Serial_Number", "Interval_Start", "Interval_End").agg(
        F.sum("__secs").alias("Footage_Duration_Within_Interval")
    )


def shifts_by_hour(cohort_shifts: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Scheduled seconds per employee, hour and shift (start, end); equal shifts add up."""
    slices = split_fixed(
        cohort_shifts.select("Employee_ID", "Shift_Start", "Shift_End"),
        "Shift_Start",
        "Shift_End",
        cfg.bucket_seconds,
        seconds_col="__secs",
    ).where(F.col("__secs") > cfg.min_slice_seconds)
    return slices.groupBy("Employee_ID", "Interval_Start", "Interval_End", "Shift_Start", "Shift_End").agg(
        F.sum("__secs").alias("Shift_Duration_Within_Interval")
    )


def aligned_by_hour(footage_hours: DataFrame, shift_hours: DataFrame, cohort: DataFrame) -> DataFrame:
    """Full outer match of the hourly tables on (employee, hour), with the employee's roster row."""
    keys = ["Employee_ID", "Interval_Start", "Interval_End"]
    both = footage_hours.join(shift_hours, keys, "full")
    return both.join(cohort, "Employee_ID", "inner").select(*ALIGNED_COLUMNS)


def shift_coverage(aligned: DataFrame) -> DataFrame:
    """Per employee and shift start: scheduled seconds, footage seconds in its hours, and the ratio."""
    return (
        aligned.where(F.col("Shift_Start").isNotNull())
        .groupBy("Employee_ID", "HR_Location", "Shift_Start")
        .agg(
            F.sum("Shift_Duration_Within_Interval").alias("Shift_Duration"),
            lenient_sum("Footage_Duration_Within_Interval").alias("Footage_Within_Shift"),
        )
        .withColumn("Percent_of_Shift_With_Footage", ratio(F.col("Footage_Within_Shift"), F.col("Shift_Duration")))
    )


def activity_without_shift(aligned: DataFrame) -> DataFrame:
    """Per site: whole hours of footage in hours without a shift, and the employees concerned."""
    return (
        aligned.where(F.col("Shift_Duration_Within_Interval").isNull())
        .groupBy("HR_Location")
        .agg(
            F.floor(F.sum("Footage_Duration_Within_Interval") / F.lit(3600)).alias("Footage_Hours_No_Shift"),
            F.count_distinct("Employee_ID").alias("Employee_IDs_With_Missing_Shift"),
        )
    )


def shift_without_activity(aligned: DataFrame) -> DataFrame:
    """Per site: whole scheduled hours in hours without footage, and the employees concerned."""
    return (
        aligned.where(F.col("Footage_Duration_Within_Interval").isNull())
        .groupBy("HR_Location")
        .agg(
            F.floor(F.sum("Shift_Duration_Within_Interval") / F.lit(3600)).alias("Shift_Hours_No_Footage"),
            F.count_distinct("Employee_ID").alias("Employee_IDs_With_Missing_Footage"),
        )
    )


def mismatch_summary(aligned: DataFrame) -> DataFrame:
    """Per site with both kinds: footage hours with no shift beside shift hours with no footage.

    One aggregate over the aligned table computes both sides (instead of two aggregates and a
    join); a site is kept when both sides have rows.
    """
    no_shift = F.col("Shift_Duration_Within_Interval").isNull()
    no_footage = F.col("Footage_Duration_Within_Interval").isNull()
    return (
        aligned.groupBy("HR_Location")
        .agg(
            F.floor(F.sum(F.when(no_shift, F.col("Footage_Duration_Within_Interval"))) / F.lit(3600)).alias(
                "Footage_Hours_No_Shift"
            ),
            F.count_distinct(F.when(no_shift, F.col("Employee_ID"))).alias("Employee_IDs_With_Missing_Shift"),
            F.floor(F.sum(F.when(no_footage, F.col("Shift_Duration_Within_Interval"))) / F.lit(3600)).alias(
                "Shift_Hours_No_Footage"
            ),
            F.count_distinct(F.when(no_footage, F.col("Employee_ID"))).alias("Employee_IDs_With_Missing_Footage"),
            count_where(no_shift).alias("__n_no_shift"),
            count_where(no_footage).alias("__n_no_footage"),
        )
        .where((F.col("__n_no_shift") > 0) & (F.col("__n_no_footage") > 0))
        .drop("__n_no_shift", "__n_no_footage")
    )


def overlap_matrix(aligned: DataFrame) -> DataFrame:
    """Per site and presence pattern: hours of each side, employees and each pattern's share."""
    has_f = F.col("Footage_Duration_Within_Interval").isNotNull()
    has_s = F.col("Shift_Duration_Within_Interval").isNotNull()
    grouped = (
        aligned.withColumns({"Has_Footage": has_f, "Has_Shift": has_s})
        .groupBy("HR_Location", "Has_Footage", "Has_Shift")
        .agg(
            F.sum("Footage_Duration_Within_Interval").alias("__f"),
            F.sum("Shift_Duration_Within_Interval").alias("__s"),
            F.count_distinct("Employee_ID").alias("Employee_IDs"),
        )
        .withColumns(
            {
                "Footage_Hours": F.when(F.col("Has_Footage"), F.col("__f") / F.lit(3600.0)),
                "Shift_Hours": F.when(F.col("Has_Shift"), F.col("__s") / F.lit(3600.0)),
            }
        )
    )
    # The grouped table has at most four rows per site, so this window is tiny.
    site = Window.partitionBy("HR_Location")
    return grouped.select(
        "HR_Location",
        "Has_Footage",
        "Has_Shift",
        "Footage_Hours",
        "Shift_Hours",
        "Employee_IDs",
        ratio(F.col("Footage_Hours"), F.sum("Footage_Hours").over(site)).alias("Percent_of_Total_Footage_Hours"),
        ratio(F.col("Shift_Hours"), F.sum("Shift_Hours").over(site)).alias("Percent_of_Total_Shift_Hours"),
    )


def facility_coverage(shift_cov: DataFrame) -> DataFrame:
    """Per site, over shifts with some footage: recorded and scheduled hours and their ratio."""
    return (
        shift_cov.where(F.col("Percent_of_Shift_With_Footage") > 0)
        .groupBy("HR_Location")
        .agg(
            (F.sum("Footage_Within_Shift") / F.lit(3600.0)).alias("Footage_Hours"),
            (F.sum("Shift_Duration") / F.lit(3600.0)).alias("Shift_Hours"),
            F.count_distinct("Employee_ID").alias("Employee_IDs"),
        )
        .withColumn("Percent_of_Total_Shift_Hours_Recorded", ratio(F.col("Footage_Hours"), F.col("Shift_Hours")))
    )


def employee_hour_comparison(aligned: DataFrame, swapped_labels: bool = False) -> DataFrame:
    """Per employee: hour totals of each side, one-sided row counts and empty-source flags.

    ``Hours_Footage_No_Shift`` counts hour rows with footage and no shift, ``Hours_Shift_No_Footage``
    the opposite (row counts, not hours).  ``swapped_labels=True`` exchanges the two counts, for
    comparison with reports that published them under each other's names.
    """
    f = F.col("Footage_Duration_Within_Interval")
    s = F.col("Shift_Duration_Within_Interval")
    footage_only = count_where(f.isNotNull() & s.isNull())
    shift_only = count_where(s.isNotNull() & f.isNull())
    if swapped_labels:
        footage_only, shift_only = shift_only, footage_only
    return (
        aligned.groupBy("Employee_ID", "HR_Location")
        .agg(
            (lenient_sum(f) / F.lit(3600.0)).alias("Hours_Footage_Total"),
            footage_only.alias("Hours_Footage_No_Shift"),
            (lenient_sum(s) / F.lit(3600.0)).alias("Hours_Shift_Total"),
            shift_only.alias("Hours_Shift_No_Footage"),
        )
        .withColumns(
            {
                "Missing_Shift_Data": F.col("Hours_Shift_Total") == 0,
                "Missing_Camera_Data": F.col("Hours_Footage_Total") == 0,
            }
        )
    )


def one_sided_employees(hour_cmp: DataFrame) -> DataFrame:
    """How many employees reached the hourly table with only shifts, and with only footage."""
    return hour_cmp.agg(
        count_where(F.col("Missing_Shift_Data")).alias("Employees_Missing_Shift_Data"),
        count_where(F.col("Missing_Camera_Data")).alias("Employees_Missing_Camera_Data"),
    )


def employee_shift_comparison(shift_cov: DataFrame) -> DataFrame:
    """Per employee: shifts with no footage, and the mean recorded fraction of the other shifts."""
    pct = F.col("Percent_of_Shift_With_Footage")
    return shift_cov.groupBy("Employee_ID", "HR_Location").agg(
        count_where(pct == 0).alias("Zero_Footage_Shifts"),
        mean_where(pct, pct > 0).alias("Average_Percent_of_Other_Shifts_Recorded"),
    )


SCORECARD_COLUMNS = [
    "Employee_ID",
    "HR_Location",
    "Hours_Footage_Total",
    "Hours_Footage_No_Shift",
    "Hours_Shift_Total",
    "Hours_Shift_No_Footage",
    "Missing_Shift_Data",
    "Missing_Camera_Data",
    "Zero_Footage_Shifts",
    "Average_Percent_of_Other_Shifts_Recorded",
    "Clips",
    "Days_With_Footage",
    "Footage_Hours",
    "Gaps",
    "Average_Clips_per_Day",
    "Average_Footage_Hours_per_Day",
    "Average_Clip_Length",
    "Average_Gaps_per_Day",
]


def employee_scorecard(hour_cmp: DataFrame, shift_cmp: DataFrame, activity: DataFrame) -> DataFrame:
    """Every per-employee metric in one row per employee (full matches, so nobody is lost)."""
    cmp = hour_cmp.join(shift_cmp, ["Employee_ID", "HR_Location"], "full")
    return cmp.join(activity, "Employee_ID", "full").select(*SCORECARD_COLUMNS)


def bucket_over_capacity(footage_hours: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Employee-camera hours holding more than an hour of footage (overlapping clips on one camera)."""
    limit = cfg.bucket_seconds + cfg.capacity_slack_seconds
    return footage_hours.where(F.col("Footage_Duration_Within_Interval") > limit)


def multiple_devices(footage_hours: DataFrame) -> DataFrame:
    """Employees with two or more cameras in one hour bucket."""
    return (
        footage_hours.groupBy("Employee_ID", "Interval_Start")
        .agg(F.count(F.lit(1)).alias("__cams"))
        .where(F.col("__cams") > 1)
        .select("Employee_ID")
        .distinct()
        .withColumn("Reason", F.lit(MULTI_CAMERA_REASON))
    )


def followup_list_coverage(footage_hours: DataFrame, cohort: DataFrame, shift_ids: DataFrame) -> DataFrame:
    """Multi-camera employees plus cohort staff with no shift record at all."""
    no_shift = (
        cohort.select("Employee_ID")
        .join(shift_ids, "Employee_ID", "left_anti")
        .withColumn("Reason", F.lit(NO_SHIFT_REASON))
    )
    return multiple_devices(footage_hours).unionByName(no_shift)


def coverage_shares(matrix: DataFrame) -> DataFrame:
    """Per site: footage share with and without a shift, and shift share with and without footage."""
    footage = matrix.where(F.col("Has_Footage")).select(
        "HR_Location",
        F.lit("footage").alias("Measure"),
        F.col("Has_Shift").alias("Paired"),
        F.col("Percent_of_Total_Footage_Hours").alias("Share"),
    )
    shift = matrix.where(F.col("Has_Shift")).select(
        "HR_Location",
        F.lit("shift").alias("Measure"),
        F.col("Has_Footage").alias("Paired"),
        F.col("Percent_of_Total_Shift_Hours").alias("Share"),
    )
    return footage.unionByName(shift)


def daily_site_coverage(aligned: DataFrame) -> DataFrame:
    """Per site and day: scheduled, recorded and recorded-in-scheduled hours, and employees."""
    f = F.col("Footage_Duration_Within_Interval")
    s = F.col("Shift_Duration_Within_Interval")
    return (
        aligned.withColumn("Day", F.col("Interval_Start").cast("date"))
        .groupBy("HR_Location", "Day")
        .agg(
            (lenient_sum(f) / F.lit(3600.0)).alias("Footage_Hours"),
            (lenient_sum(s) / F.lit(3600.0)).alias("Shift_Hours"),
            (lenient_sum(F.when(s.isNotNull(), f)) / F.lit(3600.0)).alias("Paired_Footage_Hours"),
            F.count_distinct("Employee_ID").alias("Employees"),
        )
    )


def coverage_distributions(shift_cov: DataFrame, shift_cmp: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Histograms of shift coverage: all shifts, shifts with footage, and per-employee means."""
    pct = F.col("Percent_of_Shift_With_Footage")
    values = (
        shift_cov.select(F.lit("all_shifts").alias("Measure"), pct.alias("v"))
        .unionByName(shift_cov.where(pct > 0).select(F.lit("recorded_shifts").alias("Measure"), pct.alias("v")))
        .unionByName(
            shift_cmp.select(
                F.lit("employee_mean").alias("Measure"),
                F.col("Average_Percent_of_Other_Shifts_Recorded").alias("v"),
            )
        )
    )
    return equal_width_histogram(values, "Measure", "v", cfg.histogram_bins)


def comparison_distributions(hour_cmp: DataFrame, shift_cmp: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Histograms of one-sided hour counts and shift coverage for employees present in both sources."""
    both = hour_cmp.where(~F.col("Missing_Shift_Data") & ~F.col("Missing_Camera_Data"))
    joined = both.select("Employee_ID", "Hours_Footage_No_Shift", "Hours_Shift_No_Footage").join(
        shift_cmp.select("Employee_ID", "Zero_Footage_Shifts", "Average_Percent_of_Other_Shifts_Recorded"),
        "Employee_ID",
        "left",
    )
    metrics = [
        "Hours_Footage_No_Shift",
        "Hours_Shift_No_Footage",
        "Zero_Footage_Shifts",
        "Average_Percent_of_Other_Shifts_Recorded",
    ]
    long = joined.select(
        "Employee_ID", *[F.col(m).cast("double").alias(m) for m in metrics]
    ).unpivot("Employee_ID", metrics, "Metric", "v")
    return equal_width_histogram(long, "Metric", "v", cfg.histogram_bins)


# Reference SQL (DuckDB dialect).  Unlike the DataFrame code, it splits intervals with an hour
# grid and a range join, so the two agree only if both implement the same semantics.

HOURLY_CTES = AUDIT_CTES + r""",
clip_secs AS (
  SELECT Employee_ID, Camera_Serial_Number, floor(epoch(Clip_Start))::BIGINT AS s, floor(epoch(Clip_End))::BIGINT AS e
  FROM cohort_clips WHERE Clip_Start IS NOT NULL AND Clip_End IS NOT NULL AND Clip_End > Clip_Start
),
shift_secs AS (
  SELECT Employee_ID, Shift_Start, Shift_End, floor(epoch(Shift_Start))::BIGINT AS s, floor(epoch(Shift_End))::BIGINT AS e
  FROM cohort_shifts WHERE Shift_Start IS NOT NULL AND Shift_End IS NOT NULL AND Shift_End > Shift_Start
),
hour_grid AS (
  SELECT g AS h FROM (
    SELECT min(lo) AS lo, max(hi) AS hi FROM (
      SELECT min(s) - (min(s) % 3600) AS lo, max(e) AS hi FROM clip_secs
      UNION ALL SELECT min(s) - (min(s) % 3600), max(e) FROM shift_secs)
  ), generate_series(lo, hi, 3600) AS t(g)
),
clip_slices AS (
  SELECT c.Employee_ID, c.Camera_Serial_Number, g.h, least(c.e, g.h + 3600) - greatest(c.s, g.h) AS secs
  FROM clip_secs c JOIN hour_grid g ON g.h < c.e AND g.h + 3600 > c.s
),
footage_hours AS (
  SELECT Employee_ID, Camera_Serial_Number, make_timestamp(h * 1000000) AS Interval_Start,
         make_timestamp((h + 3600) * 1000000) AS Interval_End, sum(secs)::BIGINT AS Footage_Duration_Within_Interval
  FROM clip_slices WHERE secs > 1 GROUP BY ALL
),
shift_slices AS (
  SELECT c.Employee_ID, c.Shift_Start, c.Shift_End, g.h, least(c.e, g.h + 3600) - greatest(c.s, g.h) AS secs
  FROM shift_secs c JOIN hour_grid g ON g.h < c.e AND g.h + 3600 > c.s
),
shift_hours AS (
  SELECT Employee_ID, make_timestamp(h * 1000000) AS Interval_Start, make_timestamp((h + 3600) * 1000000) AS Interval_End,
         Shift_Start, Shift_End, sum(secs)::BIGINT AS Shift_Duration_Within_Interval
  FROM shift_slices WHERE secs > 1 GROUP BY ALL
),
aligned AS (
  SELECT coalesce(f.Employee_ID, s.Employee_ID) AS Employee_ID,
         coalesce(f.Interval_Start, s.Interval_Start) AS Interval_Start,
         coalesce(f.Interval_End, s.Interval_End) AS Interval_End,
         f.Camera_Serial_Number, f.Footage_Duration_Within_Interval,
         s.Shift_Start, s.Shift_End, s.Shift_Duration_Within_Interval
  FROM footage_hours f FULL JOIN shift_hours s
    ON f.Employee_ID = s.Employee_ID AND f.Interval_Start = s.Interval_Start AND f.Interval_End = s.Interval_End
),
aligned_roster AS (
  SELECT a.*, c.HR_Job_Type, c.HR_Location, c.Hire_Date, c.Termination_Date
  FROM aligned a JOIN cohort c ON c.Employee_ID = a.Employee_ID
),
shift_cov AS (
  SELECT Employee_ID, HR_Location, Shift_Start, sum(Shift_Duration_Within_Interval)::BIGINT AS Shift_Duration,
         coalesce(sum(Footage_Duration_Within_Interval), 0)::BIGINT AS Footage_Within_Shift,
         coalesce(sum(Footage_Duration_Within_Interval), 0) / sum(Shift_Duration_Within_Interval) AS Percent_of_Shift_With_Footage
  FROM aligned_roster WHERE Shift_Start IS NOT NULL GROUP BY Employee_ID, HR_Location, Shift_Start
),
no_shift AS (
  SELECT HR_Location, floor(sum(Footage_Duration_Within_Interval) / 3600)::BIGINT AS Footage_Hours_No_Shift,
         count(DISTINCT Employee_ID)::BIGINT AS Employee_IDs_With_Missing_Shift
  FROM aligned_roster WHERE Shift_Duration_Within_Interval IS NULL GROUP BY HR_Location
),
no_footage AS (
  SELECT HR_Location, floor(sum(Shift_Duration_Within_Interval) / 3600)::BIGINT AS Shift_Hours_No_Footage,
         count(DISTINCT Employee_ID)::BIGINT AS Employee_IDs_With_Missing_Footage
  FROM aligned_roster WHERE Footage_Duration_Within_Interval IS NULL GROUP BY HR_Location
),
matrix AS (
  SELECT HR_Location, Has_Footage, Has_Shift, Footage_Hours, Shift_Hours, Employee_IDs,
         Footage_Hours / sum(Footage_Hours) OVER (PARTITION BY HR_Location) AS Percent_of_Total_Footage_Hours,
         Shift_Hours / sum(Shift_Hours) OVER (PARTITION BY HR_Location) AS Percent_of_Total_Shift_Hours
  FROM (
    SELECT HR_Location, Footage_Duration_Within_Interval IS NOT NULL AS Has_Footage,
           Shift_Duration_Within_Interval IS NOT NULL AS Has_Shift,
           CASE WHEN Footage_Duration_Within_Interval IS NOT NULL THEN sum(Footage_Duration_Within_Interval) / 3600.0 END AS Footage_Hours,
           CASE WHEN Shift_Duration_Within_Interval IS NOT NULL THEN sum(Shift_Duration_Within_Interval) / 3600.0 END AS Shift_Hours,
           count(DISTINCT Employee_ID)::BIGINT AS Employee_IDs
    FROM aligned_roster GROUP BY 1, 2, 3)
),
hour_cmp AS (
  SELECT Employee_ID, HR_Location,
         coalesce(sum(Footage_Duration_Within_Interval), 0) / 3600.0 AS Hours_Footage_Total,
         count(*) FILTER (WHERE Footage_Duration_Within_Interval IS NOT NULL AND Shift_Duration_Within_Interval IS NULL)::BIGINT AS Hours_Footage_No_Shift,
         coalesce(sum(Shift_Duration_Within_Interval), 0) / 3600.0 AS Hours_Shift_Total,
         count(*) FILTER (WHERE Shift_Duration_Within_Interval IS NOT NULL AND Footage_Duration_Within_Interval IS NULL)::BIGINT AS Hours_Shift_No_Footage,
         coalesce(sum(Shift_Duration_Within_Interval), 0) = 0 AS Missing_Shift_Data,
         coalesce(sum(Footage_Duration_Within_Interval), 0) = 0 AS Missing_Camera_Data
  FROM aligned_roster GROUP BY Employee_ID, HR_Location
),
shift_cmp AS (
  SELECT Employee_ID, HR_Location,
         count(*) FILTER (WHERE Percent_of_Shift_With_Footage = 0)::BIGINT AS Zero_Footage_Shifts,
         avg(Percent_of_Shift_With_Footage) FILTER (WHERE Percent_of_Shift_With_Footage > 0) AS Average_Percent_of_Other_Shifts_Recorded
  FROM shift_cov GROUP BY Employee_ID, HR_Location
)"""

CLIPS_BY_HOUR_SQL = "WITH " + HOURLY_CTES + "\nSELECT * FROM footage_hours"
SHIFTS_BY_HOUR_SQL = "WITH " + HOURLY_CTES + "\nSELECT * FROM shift_hours"
ALIGNED_BY_HOUR_SQL = "WITH " + HOURLY_CTES + "\nSELECT * FROM aligned_roster"
BUCKET_OVER_CAPACITY_SQL = "WITH " + HOURLY_CTES + "\nSELECT * FROM footage_hours WHERE Footage_Duration_Within_Interval > 3601"
MULTIPLE_DEVICES_SQL = "WITH " + HOURLY_CTES + r"""
SELECT DISTINCT Employee_ID, 'Assigned to multiple cameras at the same time' AS Reason FROM footage_hours
GROUP BY Employee_ID, Interval_Start HAVING count(*) > 1"""
FOLLOWUP_LIST_COVERAGE_SQL = "WITH " + HOURLY_CTES + r"""
SELECT DISTINCT Employee_ID, 'Assigned to multiple cameras at the same time' AS Reason FROM footage_hours
GROUP BY Employee_ID, Interval_Start HAVING count(*) > 1
UNION ALL
SELECT Employee_ID, 'Missing in Shift Data' FROM cohort WHERE Employee_ID NOT IN (SELECT Employee_ID FROM shift_ids)"""
SHIFT_COVERAGE_SQL = "WITH " + HOURLY_CTES + "\nSELECT * FROM shift_cov"
ACTIVITY_WITHOUT_SHIFT_SQL = "WITH " + HOURLY_CTES + "\nSELECT * FROM no_shift"
SHIFT_WITHOUT_ACTIVITY_SQL = "WITH " + HOURLY_CTES + "\nSELECT * FROM no_footage"
MISMATCH_SUMMARY_SQL = "WITH " + HOURLY_CTES + "\nSELECT * FROM no_shift JOIN no_footage USING (HR_Location)"
OVERLAP_MATRIX_SQL = "WITH " + HOURLY_CTES + "\nSELECT * FROM matrix"
FACILITY_COVERAGE_SQL = "WITH " + HOURLY_CTES + r"""
SELECT HR_Location, sum(Footage_Within_Shift) / 3600.0 AS Footage_Hours, sum(Shift_Duration) / 3600.0 AS Shift_Hours,
       count(DISTINCT Employee_ID)::BIGINT AS Employee_IDs,
       (sum(Footage_Within_Shift) / 3600.0) / (sum(Shift_Duration) / 3600.0) AS Percent_of_Total_Shift_Hours_Recorded
FROM shift_cov WHERE Percent_of_Shift_With_Footage > 0 GROUP BY HR_Location"""
EMPLOYEE_HOUR_COMPARISON_SQL = "WITH " + HOURLY_CTES + r"""
SELECT Employee_ID, HR_Location, Hours_Footage_Total, Hours_Footage_No_Shift, Hours_Shift_Total, Hours_Shift_No_Footage,
       Missing_Shift_Data, Missing_Camera_Data FROM hour_cmp"""
ONE_SIDED_EMPLOYEES_SQL = "WITH " + HOURLY_CTES + r"""
SELECT count(*) FILTER (WHERE Missing_Shift_Data)::BIGINT AS Employees_Missing_Shift_Data,
       count(*) FILTER (WHERE Missing_Camera_Data)::BIGINT AS Employees_Missing_Camera_Data FROM hour_cmp"""
EMPLOYEE_SHIFT_COMPARISON_SQL = "WITH " + HOURLY_CTES + "\nSELECT * FROM shift_cmp"
COVERAGE_SHARES_SQL = "WITH " + HOURLY_CTES + r"""
SELECT HR_Location, 'footage' AS Measure, Has_Shift AS Paired, Percent_of_Total_Footage_Hours AS Share FROM matrix WHERE Has_Footage
UNION ALL
SELECT HR_Location, 'shift', Has_Footage, Percent_of_Total_Shift_Hours FROM matrix WHERE Has_Shift"""
DAILY_SITE_COVERAGE_SQL = "WITH " + HOURLY_CTES + r"""
SELECT HR_Location, CAST(Interval_Start AS DATE) AS Day,
       coalesce(sum(Footage_Duration_Within_Interval), 0) / 3600.0 AS Footage_Hours,
       coalesce(sum(Shift_Duration_Within_Interval), 0) / 3600.0 AS Shift_Hours,
       coalesce(sum(Footage_Duration_Within_Interval) FILTER (WHERE Shift_Duration_Within_Interval IS NOT NULL), 0) / 3600.0
         AS Paired_Footage_Hours,
       count(DISTINCT Employee_ID)::BIGINT AS Employees
FROM aligned_roster GROUP BY 1, 2"""


COVERAGE_DISTRIBUTIONS_SQL = "WITH " + HOURLY_CTES + histogram_sql(
    "SELECT 'all_shifts' AS g, Percent_of_Shift_With_Footage AS v FROM shift_cov "
    "UNION ALL SELECT 'recorded_shifts', Percent_of_Shift_With_Footage FROM shift_cov WHERE Percent_of_Shift_With_Footage > 0 "
    "UNION ALL SELECT 'employee_mean', Average_Percent_of_Other_Shifts_Recorded FROM shift_cmp",
    "Measure",
)
COMPARISON_DISTRIBUTIONS_SQL = "WITH " + HOURLY_CTES + r""",
both_sides AS (
  SELECT h.Employee_ID, h.Hours_Footage_No_Shift, h.Hours_Shift_No_Footage, s.Zero_Footage_Shifts,
         s.Average_Percent_of_Other_Shifts_Recorded
  FROM hour_cmp h LEFT JOIN shift_cmp s ON s.Employee_ID = h.Employee_ID
  WHERE NOT h.Missing_Shift_Data AND NOT h.Missing_Camera_Data
)""" + histogram_sql(
    "SELECT 'Hours_Footage_No_Shift' AS g, Hours_Footage_No_Shift::DOUBLE AS v FROM both_sides "
    "UNION ALL SELECT 'Hours_Shift_No_Footage', Hours_Shift_No_Footage::DOUBLE FROM both_sides "
    "UNION ALL SELECT 'Zero_Footage_Shifts', Zero_Footage_Shifts::DOUBLE FROM both_sides "
    "UNION ALL SELECT 'Average_Percent_of_Other_Shifts_Recorded', Average_Percent_of_Other_Shifts_Recorded FROM both_sides",
    "Metric",
)
EMPLOYEE_SCORECARD_SQL = "WITH " + HOURLY_CTES + ACTIVITY_CTE_FRAGMENT + r"""
, cmp AS (
  SELECT coalesce(h.Employee_ID, s.Employee_ID) AS Employee_ID, coalesce(h.HR_Location, s.HR_Location) AS HR_Location,
         h.Hours_Footage_Total, h.Hours_Footage_No_Shift, h.Hours_Shift_Total, h.Hours_Shift_No_Footage,
         h.Missing_Shift_Data, h.Missing_Camera_Data, s.Zero_Footage_Shifts, s.Average_Percent_of_Other_Shifts_Recorded
  FROM hour_cmp h FULL JOIN shift_cmp s ON s.Employee_ID = h.Employee_ID AND s.HR_Location = h.HR_Location
)
SELECT coalesce(c.Employee_ID, a.Employee_ID) AS Employee_ID, c.HR_Location, c.Hours_Footage_Total, c.Hours_Footage_No_Shift,
       c.Hours_Shift_Total, c.Hours_Shift_No_Footage, c.Missing_Shift_Data, c.Missing_Camera_Data, c.Zero_Footage_Shifts,
       c.Average_Percent_of_Other_Shifts_Recorded, a.Clips, a.Days_With_Footage, a.Footage_Hours, a.Gaps,
       a.Average_Clips_per_Day, a.Average_Footage_Hours_per_Day, a.Average_Clip_Length, a.Average_Gaps_per_Day
FROM cmp c FULL JOIN emp_activity a ON a.Employee_ID = c.Employee_ID"""
