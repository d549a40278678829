"""Declared schemas of the raw exports.

Exports are read with these schemas instead of being inferred, so a new file with an odd first
row can never change a column's type.  Clip fields stay text; cleaning happens in
:mod:`clipwatch.plans.prepare`.
"""

from pyspark.sql import types as T

CAMERA_CLIPS = T.StructType(
    [
        T.StructField("clip_id", T.StringType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("camera_serial_number", T.StringType()),
        T.StructField("employee_role", T.StringType()),
        T.StructField("duration_seconds", T.StringType()),
        T.StructField("created_date_record_start", T.StringType()),
        T.StructField("date_record_end", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)

SHIFT_RECORDS = T.StructType(
    [
        T.StructField("shift_id", T.StringType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("facility", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("end_time", T.StringType()),
    ]
)

HR_ROSTER = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("hire_date", T.StringType()),
        T.StructField("termination_date", T.StringType()),
    ]
)

FACILITY_SITES = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("secure", T.BooleanType()),
        T.StructField("capacity", T.IntegerType()),
    ]
)

CAMERA_ASSIGNMENTS = T.StructType(
    [
        T.StructField("assignment_id", T.StringType()),
        T.StructField("camera_serial_number", T.StringType()),
        T.StructField("assigned_employee_id", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

SHIFT_ATTENDANCE = T.StructType(
    [
        T.StructField("shift_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("worked_by", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "camera_clips": CAMERA_CLIPS,
    "shift_records": SHIFT_RECORDS,
    "hr_roster": HR_ROSTER,
    "facility_sites": FACILITY_SITES,
    "camera_assignments": CAMERA_ASSIGNMENTS,
    "shift_attendance": SHIFT_ATTENDANCE,
}

# Cleaned clip records (prepare_clips and everything derived from it).
CLEAN_CLIP_COLUMNS = [
    "Clip_ID",
    "Employee_ID",
    "Camera_Serial_Number",
    "Footage_Job_Type",
    "duration_seconds",
    "Duration_Hours",
    "Clip_Start",
    "Clip_End",
    "Uploaded_At",
]

CLEAN_SHIFT_COLUMNS = [
    "Shift_ID",
    "Employee_ID",
    "Shift_Job_Type",
    "Shift_Location",
    "Shift_Start",
    "Shift_End",
]

CLEAN_ROSTER_COLUMNS = ["Employee_ID", "HR_Job_Type", "HR_Location", "Hire_Date", "Termination_Date"]
