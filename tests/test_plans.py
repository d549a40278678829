"""Physical-plan properties that keep the reports scalable."""

import os
import re

import pytest
from pyspark.sql import functions as F

from clipwatch import jobs
from clipwatch.operators.intervals import split_fixed
from clipwatch.plans import prepare, uploads
from tests.conftest import data_root

FORBIDDEN = [
    "BroadcastNestedLoopJoin",
    "CartesianProduct",
    "BatchEvalPython",
    "ArrowEvalPython",
    "MapInPandas",
    "FlatMapGroupsInPandas",
]

REPORTS = [
    "followup_list", "label_mismatch", "quality_exclusion_share", "total_exclusion_share", "mismatch_summary",
    "overlap_matrix", "employee_scorecard", "coverage_distributions", "comparison_distributions",
    "daily_site_coverage", "clip_gaps", "facility_activity", "clip_span_gaps", "activity_distributions",
    "clip_length_histogram", "time_grid", "interval_split_calendar", "interval_overlap_join",
    "exact_shift_coverage", "recorded_union_coverage", "recording_sessions", "concurrent_camera_use",
    "column_profile", "approx_staff_per_site_day", "approx_clip_length_quantiles", "red_flag_screen",
    "exact_overlap_matrix", "shift_recording_alignment", "camera_sharing", "upload_latency",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_nested_loop_or_python(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


@pytest.mark.parametrize("name", ["shift_attendance_audit", "recorded_union_coverage", "interval_overlap_join"])
def test_slices_are_not_broadcast(spark, name):
    """Even small files may hold shifts whose slices exceed the memory of one machine."""
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert re.search(r"SortMergeJoin \[Employee_ID#\d+, __b(ucket|in)#", plan)


@pytest.mark.parametrize("name", ["prepare_clips", "prepare_shifts", "cohort_clips"])
def test_copies_are_not_sought_before_records_are_dealt_out(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    record = re.split(r"Exchange hashpartitioning\((?:clip|shift)_id#", plan)
    assert len(record) == 2 and "SortAggregate" not in record[1]


def test_records_are_sorted_by_hash(spark):
    plan = plan_text(jobs.prepare_clips(spark, os.path.join(data_root(), "sf0.001")))
    assert re.search(r"Sort \[_hash#", plan)


def test_versions_are_not_sought_before_clips_are_dealt_out(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "sf0.001", "camera_clips.parquet"))
    plan = plan_text(uploads.latest_clips(prepare.clean_clips(raw).withColumn("Merged_At", F.lit(1))))
    by_clip = re.split(r"Exchange hashpartitioning\(Clip_ID#", plan)
    assert len(by_clip) == 2 and "max_by" not in by_clip[1]


def test_upload_times_are_read_without_dropping_copies(spark):
    plan = plan_text(jobs.docked_gap_audit(spark, os.path.join(data_root(), "sf0.001")))
    assert "Exchange hashpartitioning(clip_id#" not in plan


def test_split_needs_no_exchange(spark):
    df = spark.read.parquet(os.path.join(data_root(), "sf0.001", "camera_clips.parquet")).selectExpr(
        "clip_id", "try_cast(substr(created_date_record_start, 1, 19) as timestamp_ntz) s",
        "try_cast(substr(date_record_end, 1, 19) as timestamp_ntz) e",
    )
    plan = plan_text(split_fixed(df, "s", "e"))
    assert "Exchange" not in plan and "Generate" in plan


def test_hourly_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.clips_by_hour(spark, os.path.join(data_root(), "sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "clip_id" in line]
    assert schemas
    for line in schemas:
        assert "uploaded_at" not in line and "employee_role" not in line and "duration_seconds" not in line


def test_span_gaps_link_cameras_without_gathering_an_employees_hours(spark):
    """The only window over a whole employee reads one row per camera."""
    plan = plan_text(jobs.clip_span_gaps(spark, os.path.join(data_root(), "sf0.001")))
    windows = [line for line in plan.splitlines() if " Window [" in line]
    over_employee = [w for w in windows if w.split("], [")[1].count("#") == 1]
    assert len(over_employee) == len([w for w in windows if "__end" in w]) == 1


def test_profile_compares_neither_times_as_text_nor_record_ids(spark):
    plan = plan_text(jobs.column_profile(spark, os.path.join(data_root(), "sf0.001")))
    assert not re.search(r"cast\(Clip_Start#\d+ as string\)", plan)
    assert not re.search(r"__key, Clip_ID#\d+", plan)
