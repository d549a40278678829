"""Bucketed sequence and sweep operators give the exact answer whatever the bucket width.

A 10-minute bucket makes most clips and shifts span several buckets, so the stitching across
bucket boundaries is exercised on every employee.
"""

import dataclasses
import os

import pytest

from clipwatch import jobs
from clipwatch.config import DEFAULT_CONFIG
from clipwatch.plans import activity, exact
from tests.conftest import data_root
from tests.oracle import assert_same

SMALL = dataclasses.replace(DEFAULT_CONFIG, sweep_bucket_seconds=600)


def _cases(a):
    clips, shifts = a.cohort_clips(), a.cohort_shifts()
    return {
        "clip_gaps": (activity.clip_gaps(clips, SMALL), activity.CLIP_GAPS_SQL),
        "clip_span_gaps": (activity.clip_span_gaps(clips, SMALL), activity.CLIP_SPAN_GAPS_SQL),
        "recording_sessions": (exact.recording_sessions(clips, SMALL), exact.RECORDING_SESSIONS_SQL),
        "concurrent_camera_use": (exact.concurrent_camera_use(clips, SMALL), exact.CONCURRENT_CAMERA_USE_SQL),
        "recorded_union_coverage": (
            exact.recorded_union_coverage(clips, shifts, SMALL),
            exact.RECORDED_UNION_COVERAGE_SQL,
        ),
        "exact_overlap_matrix": (
            exact.exact_overlap_matrix(clips, shifts, a.cohort(), SMALL),
            exact.EXACT_OVERLAP_MATRIX_SQL,
        ),
    }


@pytest.mark.parametrize(
    "name",
    [
        "clip_gaps",
        "clip_span_gaps",
        "recording_sessions",
        "concurrent_camera_use",
        "recorded_union_coverage",
        "exact_overlap_matrix",
    ],
)
def test_small_buckets_match_reference(spark, name):
    data_dir = os.path.join(data_root(), "odd")
    df, sql = _cases(jobs.analysis(spark, data_dir))[name]
    assert_same(df, data_dir, sql)
