"""Daily merges into the stored clip table and the hourly table."""

import datetime as dt
import os

from pyspark.sql import functions as F

from clipwatch import jobs
from clipwatch.plans import uploads
from tests.conftest import data_root
from tests.oracle import assert_same

RAW = (
    "clip_id string, employee_id string, camera_serial_number string, employee_role string, duration_seconds string, "
    "created_date_record_start string, date_record_end string, uploaded_at timestamp_ntz"
)


def raw(spark, *clips):
    """Raw records from (clip, employee, first minute and last minute after 8:00 on 1 April, upload day in April)."""
    at = lambda m: f"2019-04-01T{8 + m // 60:02}:{m % 60:02}:00-05:00"
    rows = [(c, e, "C", "R", "60", at(a), at(b), dt.datetime(2019, 4, day, 12)) for c, e, a, b, day in clips]
    return spark.createDataFrame(rows, RAW)


def rows(df):
    return sorted(map(str, df.collect()))


def test_merge_by_day_equals_clean_clips_and_can_be_repeated(spark, scratch_dir):
    d = os.path.join(data_root(), "odd")
    clips = jobs.analysis(spark, d).t.camera_clips
    table = uploads.merge_clips_by_day(spark, scratch_dir, clips)
    assert_same(table, d, uploads.CLIP_UPSERT_MERGE_SQL)
    first_day = clips.select(F.min(F.to_date("uploaded_at"))).first()[0]
    stored = os.path.join(scratch_dir, "clips")
    uploads.merge_clips(stored, clips.where(F.to_date("uploaded_at") == F.lit(first_day)))
    again = uploads.read_clips(spark, stored)
    assert rows(again) == rows(table)
    compacted = os.path.join(scratch_dir, "compacted")
    uploads.compact_clips(spark, stored, compacted)
    assert spark.read.parquet(compacted).count() == table.count()


def test_merge_keeps_later_upload(spark, scratch_dir):
    """A later or equal upload replaces the stored clip, an earlier one does not; new clips are added."""
    wearers = lambda: {r.Clip_ID: r.Employee_ID for r in uploads.read_clips(spark, scratch_dir).collect()}
    for batch, expected in [
        ([("1", "7", 0, 1, 5)], {"1": "7"}),
        ([("1", "8", 0, 1, 6)], {"1": "8"}),
        ([("1", "9", 0, 1, 4), ("2", "9", 0, 1, 4)], {"1": "8", "2": "9"}),
        ([("1", "6", 0, 1, 6)], {"1": "6", "2": "9"}),
    ]:
        uploads.merge_clips(scratch_dir, raw(spark, *batch))
        assert wearers() == expected


def test_a_days_merge_writes_only_that_day(spark, scratch_dir):
    uploads.merge_clips(scratch_dir, raw(spark, *((str(n), "7", 0, 1, 4) for n in range(500))))
    uploads.merge_clips(scratch_dir, raw(spark, ("new", "7", 0, 1, 5)))
    assert spark.read.parquet(scratch_dir).count() == 501


def test_refresh_updates_the_hours_that_change(spark, scratch_dir):
    """Clip 1 is corrected from 30 to 10 minutes, clip 2 moves to another hour, clip 3 is new, 4 is not in the cohort."""
    cohort = spark.createDataFrame([("7",)], "Employee_ID string")
    history = raw(spark, ("1", "7", 0, 30, 3), ("2", "7", 60, 70, 3), ("5", "7", 0, 5, 3))
    uploads.start_tables(spark, scratch_dir, history, dt.date(2019, 4, 3), cohort)
    batch = raw(spark, ("1", "7", 0, 10, 4), ("2", "7", 120, 130, 4), ("3", "7", 130, 185, 4), ("4", "9", 0, 9, 4))
    hour = lambda h: dt.datetime(2019, 4, 1, h)
    changed = [(8, 2100, 900), (9, 600, 0), (10, 0, 3600), (11, 0, 300)]
    for _ in range(2):
        got = uploads.refresh_day(spark, scratch_dir, batch, dt.date(2019, 4, 4), cohort).collect()
        assert sorted(map(tuple, got)) == [("7", "C", hour(h), before, after) for h, before, after in changed]
        stored = uploads.read_hourly(spark, os.path.join(scratch_dir, "hourly")).collect()
        assert {r.Interval_Start: r.Seconds for r in stored} == {hour(h): after for h, _, after in changed if after}
