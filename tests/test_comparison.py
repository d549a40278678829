"""Figures that late uploads change in written reports."""

import datetime as dt
import math
import os

from clipwatch import jobs
from clipwatch.plans import activity, reconciliation
from tests.conftest import data_root
from tests.oracle import duck_rows

REPORTS = {
    "employee_scorecard": reconciliation.EMPLOYEE_SCORECARD_SQL,
    "facility_activity": activity.FACILITY_ACTIVITY_SQL,
    "facility_coverage": reconciliation.FACILITY_COVERAGE_SQL,
    "mismatch_summary": reconciliation.MISMATCH_SUMMARY_SQL,
}


def figures(data_dir: str, cutoff: dt.datetime) -> dict:
    """Numbers of all reports from the clips uploaded before ``cutoff``."""
    found = {}
    for report, sql in REPORTS.items():
        assert "FROM camera_clips" in sql
        columns, rows = duck_rows(data_dir, sql.replace("FROM camera_clips", f"FROM camera_clips WHERE uploaded_at < TIMESTAMP '{cutoff}'"))
        for row in rows:
            found |= {(report, row[0], c): v for c, v in zip(columns[1:], row[1:]) if isinstance(v, int | float) and not isinstance(v, bool)}
    return found


def test_late_uploads_change_reports(spark):
    data_dir, cutoff = os.path.join(data_root(), "sf0.001"), dt.datetime(2019, 4, 15, 6)
    first, second = figures(data_dir, cutoff), figures(data_dir, dt.datetime.max)
    expected = {}
    for key in first.keys() | second.keys():
        a, b = first.get(key), second.get(key)
        if (a is None) != (b is None) or not math.isclose(a, b, rel_tol=1e-9):
            expected[key] = (a, b)
    found = {(r.Report, r.Key, r.Metric): (r.First_Value, r.Second_Value) for r in jobs.report_comparison(spark, data_dir, cutoff).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    near = lambda x, y: x is y is None or math.isclose(x, y, rel_tol=1e-8)
    assert all(near(x, y) for key in found for x, y in zip(found[key], expected[key]))


def test_overview_of_all_reports(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    found = {(r.Report, r.Column): r.Distinct_Values for r in jobs.report_overview(spark, data_dir).collect()}
    for report, sql in REPORTS.items():
        columns, rows = duck_rows(data_dir, sql)
        assert {c for r, c in found if r == report} == set(columns)
        assert found[report, columns[0]] == len({row[0] for row in rows})


def test_an_earlier_state_reads_the_cleaned_tables(spark):
    full = jobs.analysis(spark, os.path.join(data_root(), "sf0.001"), materialize=True)
    early = full.uploaded_before(dt.datetime(2019, 4, 15, 6)).cohort_clips()
    assert 0 < early.count() < full.cohort_clips().count()
    assert "FileScan" not in early._jdf.queryExecution().executedPlan().toString()
