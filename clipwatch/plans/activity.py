"""Activity metrics: how much, how often and how continuously each employee records.

Gaps are the idle time between consecutive clips of one employee (this start minus the previous
end, cameras ignored).  A gap is *significant* when it is strictly between 15 minutes and 8
hours: long enough to matter, short enough to lie within one working day.  The per-employee
sequence work uses :func:`clipwatch.operators.sequence.previous_in_order`, which splits every
employee's timeline into time buckets so that a shared login cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwatch.config import AuditConfig
from clipwatch.functions.aggregates import count_where, lenient_sum, ratio
from clipwatch.functions.columns import columns_containing
from clipwatch.functions.time import seconds_between
from clipwatch.operators.histogram import equal_width_histogram, histogram_sql
from clipwatch.operators.sequence import previous_in_order
from clipwatch.plans.audit import AUDIT_CTES
from clipwatch.sources.schemas import CLEAN_CLIP_COLUMNS

AVERAGE_METRICS = [
    "Average_Clips_per_Day",
    "Average_Footage_Hours_per_Day",
    "Average_Clip_Length",
    "Average_Gaps_per_Day",
]


def _significant(gap: str, cfg: AuditConfig):
    g = F.col(gap)
    return (g > cfg.significant_gap_min) & (g < cfg.significant_gap_max)


def clip_gaps(cohort_clips: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Every clip with ``Gap_Seconds``: its start minus the previous clip's end (same employee).

    Clips are ordered by start, then clip ID; negative gaps mean overlapping clips.  Null for an
    employee's first clip, after a clip with no end, and for clips with no start.
    """
    with_prev = previous_in_order(
        cohort_clips.select(*CLEAN_CLIP_COLUMNS),
        ["Employee_ID"],
        "Clip_Start",
        ["Clip_ID"],
        ["Clip_End"],
        bucket_seconds=cfg.sweep_bucket_seconds,
    )
    gap = seconds_between(F.col("Clip_Start"), F.col("__prev.Clip_End"))
    return with_prev.select(
        *CLEAN_CLIP_COLUMNS,
        gap.alias("Gap_Seconds"),
        (gap / F.lit(3600.0)).alias("Gap_Hours"),
    )


def employee_activity(gaps: DataFrame, cfg: AuditConfig, day_key: str = "date") -> DataFrame:
    """Per employee: clips, days with footage, reported hours, significant gaps and per-day rates.

    ``day_key='date'`` counts calendar dates; ``'day_of_month'`` counts days of the month (which
    merges the same day number of different months).
    """
    day = F.to_date("Clip_Start") if day_key == "date" else F.dayofmonth("Clip_Start")
    agg = gaps.groupBy("Employee_ID").agg(
        F.count(F.lit(1)).alias("Clips"),
        F.count_distinct(day).alias("Days_With_Footage"),
        lenient_sum("Duration_Hours").cast("double").alias("Footage_Hours"),
        count_where(_significant("Gap_Seconds", cfg)).alias("Gaps"),
        F.avg("Duration_Hours").alias("Average_Clip_Length"),
    )
    days = F.col("Days_With_Footage")
    return agg.select(
        "Employee_ID",
        "Clips",
        "Days_With_Footage",
        "Footage_Hours",
        "Gaps",
        ratio(F.col("Clips"), days).alias("Average_Clips_per_Day"),
        ratio(F.col("Footage_Hours"), days).alias("Average_Footage_Hours_per_Day"),
        "Average_Clip_Length",
        ratio(F.col("Gaps"), days).alias("Average_Gaps_per_Day"),
    )


def facility_activity(gaps: DataFrame, cohort: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Per roster site: staff with footage, clips, hours and per-staff averages.

    Clips are first summed per employee (with map-side partial aggregation, so a shared login
    costs no more than anyone else), and only those per-employee rows meet the roster.  Clip IDs
    are unique among cleaned clips (repeated export rows are identical and collapse), so the clip
    count is a plain count rather than a distinct count over a shuffled ID set.
    """
    per_emp = gaps.groupBy("Employee_ID").agg(
        F.count("Clip_ID").alias("__clips"),
        F.sum("Duration_Hours").alias("__hours"),
        F.count("Duration_Hours").alias("__n_hours"),
        count_where(_significant("Gap_Seconds", cfg)).alias("__gaps"),
    )
    sited = per_emp.join(cohort.select("Employee_ID", "HR_Location"), "Employee_ID", "inner")
    agg = sited.groupBy("HR_Location").agg(
        F.count(F.lit(1)).alias("Staff"),
        F.sum("__clips").alias("Clips"),
        F.sum("__hours").alias("Footage_Hours"),
        ratio(F.sum("__hours"), F.sum("__n_hours")).alias("Average_Clip_Length"),
        F.sum("__gaps").alias("__gaps"),
    )
    staff = F.col("Staff")
    return agg.select(
        "HR_Location",
        "Staff",
        "Clips",
        "Footage_Hours",
        ratio(F.col("Clips"), staff).alias("Average_Clips_per_Staff"),
        ratio(F.col("Footage_Hours"), staff).alias("Average_Hours_per_Staff"),
        "Average_Clip_Length",
        ratio(F.col("__gaps"), staff).alias("Average_Gaps_per_Staff"),
    )


def clip_span_gaps(cohort_clips: DataFrame, cfg: AuditConfig) -> DataFrame:
    """The alternative gap measure: this clip's end minus the previous clip's start.

    Clips are ordered by camera, then start, then clip ID.  Per employee: clips and the number of
    spans strictly between the significance thresholds.
    """
    with_prev = previous_in_order(
        cohort_clips.select("Clip_ID", "Employee_ID", "Camera_Serial_Number", "Clip_Start", "Clip_End"),
        ["Employee_ID"],
        "Clip_Start",
        ["Clip_ID"],
        ["Clip_Start"],
        major_keys=["Camera_Serial_Number"],
        bucket_seconds=cfg.sweep_bucket_seconds,
    )
    span = seconds_between(F.col("Clip_End"), F.col("__prev.Clip_Start"))
    return (
        with_prev.withColumn("__span", span)
        .groupBy("Employee_ID")
        .agg(F.count(F.lit(1)).alias("Clips"), count_where(_significant("__span", cfg)).alias("Gaps"))
    )


def activity_distributions(activity: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Histogram tables of the four per-employee averages, each over its own range."""
    metrics = columns_containing(activity, "average")
    long = activity.select("Employee_ID", *metrics).unpivot("Employee_ID", metrics, "Metric", "v")
    return equal_width_histogram(long, "Metric", "v", cfg.histogram_bins)


def clip_length_histogram(cohort_clips: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Histogram of reported clip durations (seconds) of the cohort."""
    return equal_width_histogram(cohort_clips, None, "duration_seconds", cfg.histogram_bins)


# Reference SQL (DuckDB dialect): plain per-employee windows, for comparison with the bucketed
# DataFrame implementation.
ACTIVITY_CTE_FRAGMENT = r""",
gaps AS (
  SELECT c.*,
         CASE WHEN Clip_Start IS NOT NULL
              THEN floor(epoch(Clip_Start))::BIGINT - floor(epoch(lag(Clip_End) OVER w))::BIGINT END AS Gap_Seconds
  FROM cohort_clips c
  WINDOW w AS (PARTITION BY Employee_ID, Clip_Start IS NULL ORDER BY Clip_Start, Clip_ID)
),
gaps_h AS (SELECT *, Gap_Seconds / 3600.0 AS Gap_Hours FROM gaps),
emp_activity AS (
  SELECT Employee_ID, Clips, Days_With_Footage, Footage_Hours, Gaps,
         Clips / nullif(Days_With_Footage, 0) AS Average_Clips_per_Day,
         Footage_Hours / nullif(Days_With_Footage, 0) AS Average_Footage_Hours_per_Day,
         Average_Clip_Length,
         Gaps / nullif(Days_With_Footage, 0) AS Average_Gaps_per_Day
  FROM (
    SELECT Employee_ID, count(*)::BIGINT AS Clips, count(DISTINCT CAST(Clip_Start AS DATE))::BIGINT AS Days_With_Footage,
           coalesce(sum(Duration_Hours), 0)::DOUBLE AS Footage_Hours,
           count(*) FILTER (WHERE Gap_Seconds > 900 AND Gap_Seconds < 28800)::BIGINT AS Gaps,
           avg(Duration_Hours) AS Average_Clip_Length
    FROM gaps GROUP BY Employee_ID)
)"""

ACTIVITY_CTES = AUDIT_CTES + ACTIVITY_CTE_FRAGMENT

CLIP_GAPS_SQL = "WITH " + ACTIVITY_CTES + "\nSELECT * FROM gaps_h"
EMPLOYEE_ACTIVITY_SQL = "WITH " + ACTIVITY_CTES + "\nSELECT * FROM emp_activity"
FACILITY_ACTIVITY_SQL = "WITH " + ACTIVITY_CTES + r"""
SELECT HR_Location, Staff, Clips, Footage_Hours, Clips / Staff AS Average_Clips_per_Staff,
       Footage_Hours / Staff AS Average_Hours_per_Staff, Average_Clip_Length, g / Staff AS Average_Gaps_per_Staff
FROM (
  SELECT c.HR_Location, count(DISTINCT g.Employee_ID)::BIGINT AS Staff, count(DISTINCT g.Clip_ID)::BIGINT AS Clips,
         sum(g.Duration_Hours) AS Footage_Hours, avg(g.Duration_Hours) AS Average_Clip_Length,
         count(*) FILTER (WHERE g.Gap_Seconds > 900 AND g.Gap_Seconds < 28800) AS g
  FROM gaps g JOIN cohort c ON c.Employee_ID = g.Employee_ID GROUP BY c.HR_Location)"""
CLIP_SPAN_GAPS_SQL = "WITH " + AUDIT_CTES + r""",
spans AS (
  SELECT Employee_ID,
         CASE WHEN Clip_Start IS NOT NULL
              THEN floor(epoch(Clip_End))::BIGINT - floor(epoch(lag(Clip_Start) OVER w))::BIGINT END AS Span_Seconds
  FROM cohort_clips
  WINDOW w AS (PARTITION BY Employee_ID, Clip_Start IS NULL ORDER BY Camera_Serial_Number, Clip_Start, Clip_ID)
)
SELECT Employee_ID, count(*)::BIGINT AS Clips,
       count(*) FILTER (WHERE Span_Seconds > 900 AND Span_Seconds < 28800)::BIGINT AS Gaps
FROM spans GROUP BY Employee_ID"""


ACTIVITY_DISTRIBUTIONS_SQL = "WITH " + ACTIVITY_CTES + histogram_sql(
    " UNION ALL ".join(f"SELECT '{m}' AS g, {m} AS v FROM emp_activity" for m in AVERAGE_METRICS), "Metric"
)
CLIP_LENGTH_HISTOGRAM_SQL = "WITH " + AUDIT_CTES + histogram_sql(
    "SELECT 0 AS g, duration_seconds AS v FROM cohort_clips", None
)
