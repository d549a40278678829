"""Every deterministic report against its reference SQL, on the small sample and the odd-row sample."""

import os

import pytest

from clipwatch import jobs
from clipwatch.plans import activity, audit, prepare, reconciliation
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "prepare_clips": (jobs.prepare_clips, prepare.PREPARE_CLIPS_SQL),
    "prepare_shifts": (jobs.prepare_shifts, prepare.PREPARE_SHIFTS_SQL),
    "prepare_roster": (jobs.prepare_roster, prepare.PREPARE_ROSTER_SQL),
    "eligible_cohort": (jobs.eligible_cohort, audit.ELIGIBLE_COHORT_SQL),
    "cohort_clips": (jobs.cohort_clips, audit.COHORT_CLIPS_SQL),
    "cohort_shifts": (jobs.cohort_shifts, audit.COHORT_SHIFTS_SQL),
    "orphan_ids": (jobs.orphan_ids, audit.ORPHAN_IDS_SQL),
    "label_mismatch": (jobs.label_mismatch, audit.LABEL_MISMATCH_SQL),
    "expected_but_missing": (jobs.expected_but_missing, audit.EXPECTED_BUT_MISSING_SQL),
    "active_not_employed": (jobs.active_not_employed, audit.ACTIVE_NOT_EMPLOYED_SQL),
    "followup_list": (jobs.followup_list, audit.FOLLOWUP_LIST_SQL),
    "quality_exclusion_share": (jobs.quality_exclusion_share, audit.QUALITY_EXCLUSION_SHARE_SQL),
    "total_exclusion_share": (jobs.total_exclusion_share, audit.TOTAL_EXCLUSION_SHARE_SQL),
    "entity_extract": (jobs.entity_extract, audit.ENTITY_EXTRACT_SQL),
    "clips_by_hour": (jobs.clips_by_hour, reconciliation.CLIPS_BY_HOUR_SQL),
    "shifts_by_hour": (jobs.shifts_by_hour, reconciliation.SHIFTS_BY_HOUR_SQL),
    "aligned_by_hour": (jobs.aligned_by_hour, reconciliation.ALIGNED_BY_HOUR_SQL),
    "bucket_over_capacity": (jobs.bucket_over_capacity, reconciliation.BUCKET_OVER_CAPACITY_SQL),
    "multiple_devices": (jobs.multiple_devices, reconciliation.MULTIPLE_DEVICES_SQL),
    "followup_list_coverage": (jobs.followup_list_coverage, reconciliation.FOLLOWUP_LIST_COVERAGE_SQL),
    "shift_coverage": (jobs.shift_coverage, reconciliation.SHIFT_COVERAGE_SQL),
    "activity_without_shift": (jobs.activity_without_shift, reconciliation.ACTIVITY_WITHOUT_SHIFT_SQL),
    "shift_without_activity": (jobs.shift_without_activity, reconciliation.SHIFT_WITHOUT_ACTIVITY_SQL),
    "mismatch_summary": (jobs.mismatch_summary, reconciliation.MISMATCH_SUMMARY_SQL),
    "overlap_matrix": (jobs.overlap_matrix, reconciliation.OVERLAP_MATRIX_SQL),
    "facility_coverage": (jobs.facility_coverage, reconciliation.FACILITY_COVERAGE_SQL),
    "employee_hour_comparison": (jobs.employee_hour_comparison, reconciliation.EMPLOYEE_HOUR_COMPARISON_SQL),
    "one_sided_employees": (jobs.one_sided_employees, reconciliation.ONE_SIDED_EMPLOYEES_SQL),
    "employee_shift_comparison": (jobs.employee_shift_comparison, reconciliation.EMPLOYEE_SHIFT_COMPARISON_SQL),
    "employee_scorecard": (jobs.employee_scorecard, reconciliation.EMPLOYEE_SCORECARD_SQL),
    "coverage_distributions": (jobs.coverage_distributions, reconciliation.COVERAGE_DISTRIBUTIONS_SQL),
    "comparison_distributions": (jobs.comparison_distributions, reconciliation.COMPARISON_DISTRIBUTIONS_SQL),
    "coverage_shares": (jobs.coverage_shares, reconciliation.COVERAGE_SHARES_SQL),
    "daily_site_coverage": (jobs.daily_site_coverage, reconciliation.DAILY_SITE_COVERAGE_SQL),
    "clip_gaps": (jobs.clip_gaps, activity.CLIP_GAPS_SQL),
    "employee_activity": (jobs.employee_activity, activity.EMPLOYEE_ACTIVITY_SQL),
    "facility_activity": (jobs.facility_activity, activity.FACILITY_ACTIVITY_SQL),
    "clip_span_gaps": (jobs.clip_span_gaps, activity.CLIP_SPAN_GAPS_SQL),
    "activity_distributions": (jobs.activity_distributions, activity.ACTIVITY_DISTRIBUTIONS_SQL),
    "clip_length_histogram": (jobs.clip_length_histogram, activity.CLIP_LENGTH_HISTOGRAM_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sample):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root(), sample)
    n = assert_same(fn(spark, data_dir), data_dir, sql)
    assert n >= 0
