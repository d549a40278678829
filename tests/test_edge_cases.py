"""Small hand-built cases at the edges of each rule.

All IDs, names, times and roles below are made up for the tests.
"""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from clipwatch.config import DEFAULT_CONFIG
from clipwatch.operators.intervals import overlap_join, split_calendar, split_fixed, time_grid
from clipwatch.plans import activity, audit, reconciliation
from clipwatch.sources.schemas import CAMERA_CLIPS, FACILITY_SITES, HR_ROSTER, SHIFT_RECORDS
from clipwatch.sources.tables import AuditTables

T = dt.datetime


def intervals(spark, pairs):
    rows = [(str(i), s, e) for i, (s, e) in enumerate(pairs)]
    return spark.createDataFrame(rows, "id string, s timestamp_ntz, e timestamp_ntz")


def seconds(df):
    return sorted(r.Seconds_Duration_Within_Interval for r in df.collect())


def test_split_whole_hour(spark):
    assert seconds(split_fixed(intervals(spark, [(T(2019, 4, 1, 6), T(2019, 4, 1, 7))]), "s", "e")) == [3600]


def test_split_across_midnight(spark):
    df = split_fixed(intervals(spark, [(T(2019, 4, 1, 23, 30), T(2019, 4, 2, 0, 15))]), "s", "e")
    assert seconds(df) == [900, 1800]


def test_split_drops_empty_reversed_and_null(spark):
    df = intervals(
        spark,
        [
            (T(2019, 4, 1, 6), T(2019, 4, 1, 6)),
            (T(2019, 4, 1, 7), T(2019, 4, 1, 6)),
            (None, T(2019, 4, 1, 6)),
            (T(2019, 4, 1, 6), None),
        ],
    )
    assert split_fixed(df, "s", "e").count() == 0


def test_split_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        # 02:00-03:00 on this day does not exist in Chicago; wall-clock time is unaffected.
        df = split_fixed(intervals(spark, [(T(2019, 3, 10, 1, 30), T(2019, 3, 10, 3, 30))]), "s", "e")
        assert seconds(df) == [1800, 1800, 3600]
        starts = sorted(r.Interval_Start for r in df.collect())
        assert starts == [T(2019, 3, 10, 1), T(2019, 3, 10, 2), T(2019, 3, 10, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_split_two_hour_buckets_keep_tail(spark):
    df = split_fixed(intervals(spark, [(T(2019, 4, 1, 0), T(2019, 4, 1, 5))]), "s", "e", 7200)
    assert seconds(df) == [3600, 7200, 7200]


def test_split_by_month(spark):
    df = split_calendar(intervals(spark, [(T(2024, 1, 31), T(2024, 3, 1))]), "s", "e", "month")
    assert sorted(r.Seconds for r in df.collect()) == [86400, 29 * 86400]


def test_split_by_sunday_week(spark):
    # 2019-04-06 is a Saturday, 2019-04-07 a Sunday.
    df = split_calendar(intervals(spark, [(T(2019, 4, 6, 12), T(2019, 4, 7, 12))]), "s", "e", "week")
    got = sorted((r.Period_Start, r.Seconds) for r in df.collect())
    assert got == [(T(2019, 3, 31), 43200), (T(2019, 4, 7), 43200)]


def test_time_grid_covers_span(spark):
    df = time_grid(intervals(spark, [(T(2019, 4, 1, 6, 10), T(2019, 4, 1, 8, 0)), (None, None)]), "s", "e")
    assert sorted(r.Interval_Start for r in df.collect()) == [T(2019, 4, 1, 6), T(2019, 4, 1, 7)]


def test_overlap_join_touching_and_disjoint(spark):
    left = spark.createDataFrame(
        [("a", "7", T(2019, 4, 1, 5), T(2019, 4, 1, 6)), ("b", "7", T(2019, 4, 1, 9), T(2019, 4, 1, 10))],
        "cid string, emp string, cs timestamp_ntz, ce timestamp_ntz",
    )
    right = spark.createDataFrame(
        [("x", "7", T(2019, 4, 1, 6), T(2019, 4, 1, 14)), ("y", "8", T(2019, 4, 1, 6), T(2019, 4, 1, 14))],
        "sid string, emp string, ss timestamp_ntz, se timestamp_ntz",
    )
    got = sorted((r.cid, r.sid, r.Overlap_Seconds) for r in overlap_join(left, right, ["emp"], "cs", "ce", "ss", "se").collect())
    assert got == [("a", "x", 0), ("b", "x", 3600)]


# --- audit rules on a tiny made-up roster -----------------------------------------------------


def clip(cid, emp, cam, start, end, role="Correctional", dur="60"):
    return (cid, emp, cam, role, dur, start, end, T(2019, 4, 25, 12))


def shift(sid, emp, date, start, end_date, end, job="Correctional", site="North"):
    return (sid, emp, job, site, date, f"1899-12-31 {start}", end_date, f"1899-12-31 {end}")


def tables(spark, clips, shifts, roster):
    sites = [("North", True, 100), ("Annex", False, 10)]
    return AuditTables(
        camera_clips=spark.createDataFrame(clips, CAMERA_CLIPS),
        shift_records=spark.createDataFrame(shifts, SHIFT_RECORDS),
        hr_roster=spark.createDataFrame(roster, HR_ROSTER),
        facility_sites=spark.createDataFrame(sites, FACILITY_SITES),
    )


D1 = dt.date(2019, 4, 1)
ROSTER = [
    ("100", "Correctional", "North", "1/1/2015", None),
    ("101", "Correctional", "North", "1/1/2015", "4/1/2019"),  # terminated on the window's first day
    ("102", "Correctional", "North", "1/21/2019", None),  # hired on the cutoff
    ("103", "Correctional", "North", None, None),  # no hire date
    ("104", "Medical", "North", "1/1/2015", None),
    ("105", "Correctional", "Annex", "1/1/2015", None),
    ("106", "Correctional", "North", "5/1/2019", None),  # hired after the window
]


def test_cohort_boundaries(spark):
    t = tables(spark, [], [], ROSTER)
    ids = {r.Employee_ID for r in audit.eligible_cohort(t, DEFAULT_CONFIG).collect()}
    assert ids == {"100", "101", "102"}


def test_orphans_and_null_ids(spark):
    clips = [
        clip("1", "999", "C1", "2019-04-01T06:00:00-05:00", "2019-04-01T06:10:00-05:00"),
        clip("2", None, "C1", "2019-04-01T06:00:00-05:00", "2019-04-01T06:10:00-05:00"),
        clip("3", "100 ", "C1", "2019-04-01T06:00:00-05:00", "2019-04-01T06:10:00-05:00"),
    ]
    shifts = [shift("E1", 999, D1, "06:00:00", D1, "14:00:00")]
    t = tables(spark, clips, shifts, ROSTER)
    rows = sorted(tuple(r) for r in audit.orphan_ids(t).collect())
    assert rows == [("999", "ID not in HR system"), ("999", "ID not in HR system")]


def test_null_clip_role_is_not_a_mismatch(spark):
    clips = [clip("1", "100", "C1", "2019-04-01T06:00:00-05:00", "2019-04-01T06:10:00-05:00", role=None)]
    shifts = [shift("E1", 100, D1, "06:00:00", D1, "14:00:00")]
    t = tables(spark, clips, shifts, ROSTER)
    assert audit.label_mismatch(t).where(F.col("Employee_ID") == "100").count() == 0


def test_active_not_employed(spark):
    clips = [clip("1", "106", "C1", "2019-04-01T06:00:00-05:00", "2019-04-01T06:10:00-05:00")]
    t = tables(spark, clips, [], ROSTER)
    rows = [tuple(r) for r in audit.active_not_employed(t, DEFAULT_CONFIG).collect()]
    assert rows == [("106", "Not employed at time of footage")]


def test_slices_of_one_second_are_dropped(spark):
    clips = [clip("1", "100", "C1", "2019-04-01T06:59:59-05:00", "2019-04-01T07:00:02-05:00")]
    t = tables(spark, clips, [], ROSTER)
    hours = reconciliation.clips_by_hour(audit.cohort_clips(t, DEFAULT_CONFIG), DEFAULT_CONFIG).collect()
    assert [(r.Interval_Start.hour, r.Footage_Duration_Within_Interval) for r in hours] == [(7, 2)]


def test_capacity_and_multiple_cameras(spark):
    clips = [
        clip("1", "100", "C1", "2019-04-01T06:00:00-05:00", "2019-04-01T07:00:00-05:00"),
        clip("2", "100", "C1", "2019-04-01T06:59:59-05:00", "2019-04-01T07:00:00-05:00"),
        clip("3", "100", "C1", "2019-04-01T08:00:00-05:00", "2019-04-01T09:00:00-05:00"),
        clip("4", "100", "C1", "2019-04-01T08:59:58-05:00", "2019-04-01T09:00:00-05:00"),
        clip("5", "100", "C2", "2019-04-01T08:00:00-05:00", "2019-04-01T09:00:00-05:00"),
    ]
    shifts = [shift("E1", 100, D1, "08:00:00", D1, "09:00:00")]
    t = tables(spark, clips, shifts, ROSTER)
    cfg = DEFAULT_CONFIG
    hours = reconciliation.clips_by_hour(audit.cohort_clips(t, cfg), cfg)
    over = reconciliation.bucket_over_capacity(hours, cfg).collect()
    assert [(r.Interval_Start.hour, r.Footage_Duration_Within_Interval) for r in over] == [(8, 3602)]
    assert [r.Employee_ID for r in reconciliation.multiple_devices(hours).collect()] == ["100"]
    aligned = reconciliation.aligned_by_hour(
        hours, reconciliation.shifts_by_hour(audit.cohort_shifts(t, cfg), cfg), audit.eligible_cohort(t, cfg)
    )
    eight = aligned.where(F.hour("Interval_Start") == 8).collect()
    assert len(eight) == 2 and sum(r.Shift_Duration_Within_Interval for r in eight) == 7200


def test_shared_hour_counts_toward_shift(spark):
    clips = [clip("1", "100", "C1", "2019-04-01T06:00:00-05:00", "2019-04-01T06:20:00-05:00")]
    shifts = [shift("E1", 100, D1, "06:30:00", D1, "07:00:00")]
    t = tables(spark, clips, shifts, ROSTER)
    cfg = DEFAULT_CONFIG
    aligned = reconciliation.aligned_by_hour(
        reconciliation.clips_by_hour(audit.cohort_clips(t, cfg), cfg),
        reconciliation.shifts_by_hour(audit.cohort_shifts(t, cfg), cfg),
        audit.eligible_cohort(t, cfg),
    )
    cov = reconciliation.shift_coverage(aligned).first()
    assert (cov.Footage_Within_Shift, cov.Shift_Duration) == (1200, 1800)


def test_no_footage_in_any_shift_gives_null_mean(spark):
    shifts = [shift("E1", 100, D1, "06:00:00", D1, "14:00:00")]
    t = tables(spark, [], shifts, ROSTER)
    cfg = DEFAULT_CONFIG
    aligned = reconciliation.aligned_by_hour(
        reconciliation.clips_by_hour(audit.cohort_clips(t, cfg), cfg),
        reconciliation.shifts_by_hour(audit.cohort_shifts(t, cfg), cfg),
        audit.eligible_cohort(t, cfg),
    )
    row = reconciliation.employee_shift_comparison(reconciliation.shift_coverage(aligned)).first()
    assert row.Zero_Footage_Shifts == 1 and row.Average_Percent_of_Other_Shifts_Recorded is None


def test_significant_gap_thresholds_are_strict(spark):
    base = T(2019, 4, 1, 0)
    starts, rows = base, []
    for i, gap in enumerate([None, 900, 901, 28799, 28800]):
        if gap is not None:
            starts = prev_end + dt.timedelta(seconds=gap)
        prev_end = starts + dt.timedelta(seconds=60)
        rows.append(clip(str(i), "100", "C1", starts.isoformat() + "-05:00", prev_end.isoformat() + "-05:00"))
    t = tables(spark, rows, [], ROSTER)
    gaps = activity.clip_gaps(audit.cohort_clips(t, DEFAULT_CONFIG), DEFAULT_CONFIG)
    act = activity.employee_activity(gaps, DEFAULT_CONFIG).first()
    assert act.Gaps == 2


def test_days_by_date_or_day_of_month(spark):
    rows = [
        clip("1", "100", "C1", "2019-01-01T06:00:00-05:00", "2019-01-01T06:10:00-05:00"),
        clip("2", "100", "C1", "2019-02-01T06:00:00-05:00", "2019-02-01T06:10:00-05:00"),
    ]
    t = tables(spark, rows, [], ROSTER)
    gaps = activity.clip_gaps(audit.cohort_clips(t, DEFAULT_CONFIG), DEFAULT_CONFIG)
    assert activity.employee_activity(gaps, DEFAULT_CONFIG).first().Days_With_Footage == 2
    assert activity.employee_activity(gaps, DEFAULT_CONFIG, day_key="day_of_month").first().Days_With_Footage == 1


@pytest.mark.parametrize("bucket", [60, 3600, 86400])
def test_gap_across_bucket_boundaries(spark, bucket):
    rows = [
        clip("1", "100", "C1", "2019-04-01T23:50:00-05:00", "2019-04-01T23:55:00-05:00"),
        clip("2", "100", "C2", "2019-04-03T00:05:00-05:00", "2019-04-03T00:06:00-05:00"),
        clip("3", "100", "C1", None, "2019-04-03T00:06:00-05:00"),
    ]
    t = tables(spark, rows, [], ROSTER)
    cfg = dataclasses.replace(DEFAULT_CONFIG, sweep_bucket_seconds=bucket)
    gaps = {r.Clip_ID: r.Gap_Seconds for r in activity.clip_gaps(audit.cohort_clips(t, cfg), cfg).collect()}
    assert gaps == {"1": None, "2": 86400 + 600, "3": None}


@pytest.mark.parametrize("zone", ["America/Chicago", "Asia/Kolkata"])
def test_reports_do_not_depend_on_session_zone(spark, zone):
    import os

    from clipwatch import jobs
    from tests.conftest import data_root
    from tests.oracle import assert_same

    d = os.path.join(data_root(), "sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        for fn, sql in [
            (jobs.mismatch_summary, reconciliation.MISMATCH_SUMMARY_SQL),
            (jobs.entity_extract, audit.ENTITY_EXTRACT_SQL),
            (jobs.clip_gaps, activity.CLIP_GAPS_SQL),
            (jobs.daily_site_coverage, reconciliation.DAILY_SITE_COVERAGE_SQL),
        ]:
            assert_same(fn(spark, d), d, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
