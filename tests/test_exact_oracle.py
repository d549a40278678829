"""Exact interval reports against brute-force reference SQL (pairs, plain windows, grids)."""

import os

import pytest

from clipwatch import jobs
from clipwatch.plans import exact
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "time_grid": (jobs.time_grid, exact.TIME_GRID_SQL),
    "interval_split": (jobs.interval_split, exact.INTERVAL_SPLIT_SQL),
    "interval_split_width": (jobs.interval_split_width, exact.INTERVAL_SPLIT_WIDTH_SQL),
    "interval_split_calendar": (jobs.interval_split_calendar, exact.INTERVAL_SPLIT_CALENDAR_SQL),
    "interval_overlap_join": (jobs.interval_overlap_join, exact.INTERVAL_OVERLAP_JOIN_SQL),
    "exact_shift_coverage": (jobs.exact_shift_coverage, exact.EXACT_SHIFT_COVERAGE_SQL),
    "recorded_union_coverage": (jobs.recorded_union_coverage, exact.RECORDED_UNION_COVERAGE_SQL),
    "recording_sessions": (jobs.recording_sessions, exact.RECORDING_SESSIONS_SQL),
    "concurrent_camera_use": (jobs.concurrent_camera_use, exact.CONCURRENT_CAMERA_USE_SQL),
    "exact_overlap_matrix": (jobs.exact_overlap_matrix, exact.EXACT_OVERLAP_MATRIX_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sample):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root(), sample)
    assert_same(fn(spark, data_dir), data_dir, sql)
