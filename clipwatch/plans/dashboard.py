"""The table behind the footage dashboard: weekly clip figures from all sites down to the employee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwatch.config import AuditConfig
from clipwatch.functions.aggregates import count_where, lenient_sum, ratio
from clipwatch.plans.activity import CLIP_GAPS_SQL
from clipwatch.plans.audit import ELIGIBLE_COHORT_SQL

#: Columns that each level groups by or shows.
LEVELS = {"all": [], "site": ["HR_Location"], "role": ["HR_Location", "HR_Job_Type"], "employee": ["HR_Location", "HR_Job_Type", "Employee_ID"]}
LABELS = LEVELS["employee"]
SUMS = ["Staff_Days", "Clips", "Footage_Hours", "_timed", "Gaps"]


def clip_dashboard(gaps: DataFrame, cohort: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Clip figures per level, group and week (from Sunday), and for all weeks together under a null week.

    Clips are summed per employee and week first, so each employee is one row wherever staff are counted.
    """
    day = F.to_date("Clip_Start")
    gap = F.col("Gap_Seconds")
    weekly = (
        gaps.withColumn("Week_Start", F.date_sub(day, F.dayofweek(day) - 1))
        .groupBy("Employee_ID", "Week_Start")
        .agg(
            F.count_distinct(day).alias("Staff_Days"),
            F.count("*").alias("Clips"),
            lenient_sum("Duration_Hours").cast("double").alias("Footage_Hours"),
            F.count("Duration_Hours").alias("_timed"),
            count_where((gap > cfg.significant_gap_min) & (gap < cfg.significant_gap_max)).alias("Gaps"),
        )
        .join(cohort.select(*LABELS), "Employee_ID")
    )
    whole = weekly.groupBy(*LABELS).agg(*(F.sum(c).alias(c) for c in SUMS)).withColumn("Week_Start", F.lit(None).cast("date"))
    level = F.explode(
        F.array(*(F.struct(F.lit(n).alias("Level"), *((F.col(c) if c in own else F.lit(None).cast("string")).alias(c) for c in LABELS)) for n, own in LEVELS.items()))
    )
    grouped = (
        weekly.where("Week_Start is not null").unionByName(whole)
        .select(level.alias("_level"), "Week_Start", *SUMS)
        .groupBy("_level", "Week_Start")
        .agg(F.count("*").alias("Staff"), *(F.sum(c).alias(c) for c in SUMS))
    )
    per_day = lambda c: ratio(F.col(c), F.col("Staff_Days"))
    return grouped.select(
        "_level.*", "Week_Start", "Staff", "Staff_Days", "Clips", "Footage_Hours", "Gaps",
        per_day("Clips").alias("Average_Clips_per_Day"),
        per_day("Footage_Hours").alias("Average_Footage_Hours_per_Day"),
        ratio(F.col("Footage_Hours"), F.col("_timed")).alias("Average_Clip_Length"),
        per_day("Gaps").alias("Average_Gaps_per_Day"),
    )

CLIP_DASHBOARD_SQL = f"""
WITH c AS (
  SELECT g.*, h.HR_Location, h.HR_Job_Type, g.Clip_Start::DATE AS d, g.Clip_Start::DATE - dayofweek(g.Clip_Start)::INT AS w
  FROM ({CLIP_GAPS_SQL}) g JOIN ({ELIGIBLE_COHORT_SQL}) h USING (Employee_ID)
),
levels AS (
  SELECT 'all' AS Level, NULL::VARCHAR AS s, NULL::VARCHAR AS r, NULL::VARCHAR AS p, * FROM c
  UNION ALL SELECT 'site', HR_Location, NULL, NULL, * FROM c
  UNION ALL SELECT 'role', HR_Location, HR_Job_Type, NULL, * FROM c
  UNION ALL SELECT 'employee', HR_Location, HR_Job_Type, Employee_ID, * FROM c
),
weeks AS (SELECT *, w AS Week_Start FROM levels WHERE w IS NOT NULL UNION ALL SELECT *, NULL FROM levels)
SELECT Level, s AS HR_Location, r AS HR_Job_Type, p AS Employee_ID, Week_Start::DATE AS Week_Start, count(DISTINCT Employee_ID) AS Staff,
       count(DISTINCT (Employee_ID, d)) FILTER (d IS NOT NULL) AS Staff_Days, count(*) AS Clips, coalesce(sum(Duration_Hours), 0)::DOUBLE AS Footage_Hours,
       count(*) FILTER (Gap_Seconds > 900 AND Gap_Seconds < 28800) AS Gaps,
       count(*) / nullif(Staff_Days, 0) AS Average_Clips_per_Day, Footage_Hours / nullif(Staff_Days, 0) AS Average_Footage_Hours_per_Day,
       avg(Duration_Hours) AS Average_Clip_Length, Gaps / nullif(Staff_Days, 0) AS Average_Gaps_per_Day
FROM weeks GROUP BY Level, s, r, p, Week_Start"""
