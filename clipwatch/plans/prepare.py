"""Cleaning the three exports into typed records.

* clips:  exact repeated export rows collapse to one; the employee ID is trimmed; the reported
          duration is read as a number; start and end lose their UTC offset and become wall-clock
          ``TIMESTAMP_NTZ`` values.
* shifts: repeated rows collapse; the numeric employee ID becomes text so it joins with the other
          sources; start and end are assembled from a date and a time-of-day cell.
* roster: dates in month/day/year form are parsed; role and site get source-specific names.

Rows with missing IDs or impossible times are *kept* here: the audit reports them, and the
interval operators skip them explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwatch.functions.text import clean_id, numeric_id_text, to_number
from clipwatch.functions.time import combine_date_time, parse_offset_timestamp, parse_us_date
from clipwatch.sources.schemas import CLEAN_CLIP_COLUMNS, CLEAN_ROSTER_COLUMNS, CLEAN_SHIFT_COLUMNS


def clip_employee_id(raw_clips: DataFrame):
    """The cleaned clip employee ID, usable before the full projection (for early semi-joins)."""
    return clean_id(raw_clips["employee_id"])


def clean_clips(raw_clips: DataFrame) -> DataFrame:
    """Project raw clip rows into clean columns (no de-duplication)."""
    seconds = to_number("duration_seconds")
    return raw_clips.select(
        F.col("clip_id").alias("Clip_ID"),
        clean_id("employee_id").alias("Employee_ID"),
        F.col("camera_serial_number").alias("Camera_Serial_Number"),
        F.col("employee_role").alias("Footage_Job_Type"),
        seconds.alias("duration_seconds"),
        (seconds / F.lit(3600.0)).alias("Duration_Hours"),
        parse_offset_timestamp("created_date_record_start").alias("Clip_Start"),
        parse_offset_timestamp("date_record_end").alias("Clip_End"),
        F.col("uploaded_at").cast("timestamp_ntz").alias("Uploaded_At"),
    )


def distinct_records(raw: DataFrame, record_id: str) -> DataFrame:
    """Collapse repeated export rows.

    The exports repeat records only as exact copies (rows with equal record IDs are identical),
    so keeping one row per record ID is the same as keeping one row per distinct row, while
    hashing a single key instead of every column.  Rows are dealt out by record first: next to no
    record repeats within one task's input, so sorting that to look for copies costs time and memory for nothing.  They are sorted by a hash
    of the record ID, since IDs begin alike and are slow to compare.
    """
    hashed = raw.repartition(record_id).withColumn("_hash", F.xxhash64(record_id))
    return hashed.dropDuplicates(["_hash", record_id]).drop("_hash")


def prepare_clips(raw_clips: DataFrame) -> DataFrame:
    """One clean clip row per distinct raw export row."""
    return clean_clips(distinct_records(raw_clips, "clip_id")).select(*CLEAN_CLIP_COLUMNS)


def clean_shifts(raw_shifts: DataFrame) -> DataFrame:
    return raw_shifts.select(
        F.col("shift_id").alias("Shift_ID"),
        numeric_id_text("employee_id").alias("Employee_ID"),
        F.col("job_type").alias("Shift_Job_Type"),
        F.col("facility").alias("Shift_Location"),
        combine_date_time("start_date", "start_time").alias("Shift_Start"),
        combine_date_time("end_date", "end_time").alias("Shift_End"),
    )


def prepare_shifts(raw_shifts: DataFrame) -> DataFrame:
    """One clean shift row per distinct raw export row."""
    return clean_shifts(distinct_records(raw_shifts, "shift_id")).select(*CLEAN_SHIFT_COLUMNS)


def prepare_roster(raw_roster: DataFrame) -> DataFrame:
    """One clean roster row per HR row, dates parsed (unparsable text such as ``TBD`` is null)."""
    return raw_roster.select(
        clean_id("employee_id").alias("Employee_ID"),
        F.col("job_type").alias("HR_Job_Type"),
        F.col("location").alias("HR_Location"),
        parse_us_date("hire_date").alias("Hire_Date"),
        parse_us_date("termination_date").alias("Termination_Date"),
    ).select(*CLEAN_ROSTER_COLUMNS)


# Reference SQL (DuckDB dialect) over the raw exports registered as views under their table
# names.  It states the same cleaning independently of the DataFrame code and is used by the tests.
CLEAN_INPUTS_CTES = r"""
clips_clean AS (
  SELECT clip_id AS Clip_ID,
         nullif(regexp_replace(employee_id, '^\s+|\s+$', '', 'g'), '') AS Employee_ID,
         camera_serial_number AS Camera_Serial_Number,
         employee_role AS Footage_Job_Type,
         CASE WHEN isfinite(try_cast(trim(duration_seconds) AS DOUBLE)) THEN try_cast(trim(duration_seconds) AS DOUBLE) END AS duration_seconds,
         CASE WHEN isfinite(try_cast(trim(duration_seconds) AS DOUBLE)) THEN try_cast(trim(duration_seconds) AS DOUBLE) END / 3600.0 AS Duration_Hours,
         try_cast(regexp_replace(trim(created_date_record_start), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS Clip_Start,
         try_cast(regexp_replace(trim(date_record_end), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS Clip_End,
         uploaded_at AS Uploaded_At
  FROM (SELECT DISTINCT * FROM camera_clips)
),
shifts_clean AS (
  SELECT shift_id AS Shift_ID,
         CAST(employee_id AS VARCHAR) AS Employee_ID,
         job_type AS Shift_Job_Type,
         facility AS Shift_Location,
         try_cast(CAST(start_date AS VARCHAR) || ' ' || right(trim(start_time), 8) AS TIMESTAMP) AS Shift_Start,
         try_cast(CAST(end_date AS VARCHAR) || ' ' || right(trim(end_time), 8) AS TIMESTAMP) AS Shift_End
  FROM (SELECT DISTINCT * FROM shift_records)
),
roster_clean AS (
  SELECT regexp_replace(employee_id, '^\s+|\s+$', '', 'g') AS Employee_ID,
         job_type AS HR_Job_Type,
         location AS HR_Location,
         CAST(try_strptime(trim(hire_date), '%m/%d/%Y') AS DATE) AS Hire_Date,
         CAST(try_strptime(trim(termination_date), '%m/%d/%Y') AS DATE) AS Termination_Date
  FROM hr_roster
)"""

PREPARE_CLIPS_SQL = "WITH " + CLEAN_INPUTS_CTES + "\nSELECT * FROM clips_clean"
PREPARE_SHIFTS_SQL = "WITH " + CLEAN_INPUTS_CTES + "\nSELECT * FROM shifts_clean"
PREPARE_ROSTER_SQL = "WITH " + CLEAN_INPUTS_CTES + "\nSELECT * FROM roster_clean"
