"""Reports on when cameras record, against reference SQL and made-up cases."""

import datetime as dt
import os

import numpy as np
import pytest

from clipwatch import jobs
from clipwatch.config import DEFAULT_CONFIG
from clipwatch.plans import dashboard, docks, timing, uncertainty
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "clip_dashboard_build": (jobs.clip_dashboard_build, dashboard.CLIP_DASHBOARD_SQL),
    "docked_gap_audit": (jobs.docked_gap_audit, docks.DOCKED_GAP_AUDIT_SQL),
    "time_to_first_clip": (jobs.time_to_first_clip, timing.TIME_TO_FIRST_CLIP_SQL),
    "site_outage_days": (jobs.site_outage_days, timing.SITE_OUTAGE_DAYS_SQL),
    "camera_clock_offset": (jobs.camera_clock_offset, timing.CAMERA_CLOCK_OFFSET_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sample):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root(), sample)
    assert assert_same(fn(spark, data_dir), data_dir, sql)


def at(day: int, hour: float) -> dt.datetime:
    return dt.datetime(2019, 4, day) + dt.timedelta(hours=hour)


CLIPS = "Clip_ID string, Employee_ID string, Camera_Serial_Number string, Clip_Start timestamp_ntz, Clip_End timestamp_ntz"
SHIFTS = "Shift_ID string, Employee_ID string, Shift_Start timestamp_ntz, Shift_End timestamp_ntz"


def test_wrong_clocks_are_found(spark):
    """Clips fill each shift; the clocks are five hours slow, half a day fast and right."""
    shifts, clips = [], []
    for person, error in enumerate((-5, 12, 0)):
        for day in range(1, 9):
            shifts.append((f"{person}-{day}", str(person), at(day, 8), at(day, 16)))
            clips.append((f"{person}-{day}", str(person), f"BWC{person}", at(day, 8 + error), at(day, 16 + error)))
    clips.append(("idle", "9", "BWC9", at(1, 1), at(1, 2)))
    found = timing.camera_clock_offset(spark.createDataFrame(clips, CLIPS), spark.createDataFrame(shifts, SHIFTS), DEFAULT_CONFIG)
    assert {r.Camera_Serial_Number: r.Offset_Minutes for r in found.collect()} == {"BWC0": 300, "BWC1": -720, "BWC2": 0, "BWC9": None}


def test_intervals_match_plain_resampling(spark):
    """The aligned hours of 60 made-up employees at two sites, some with one side only."""
    draw = np.random.default_rng(4)
    rows = [
        (f"{p}", ("North", "South")[p % 2], *(None if draw.random() < 0.3 else int(draw.integers(60, 3600)) for _ in range(2)))
        for p in range(60)
        for _ in range(int(draw.integers(1, 30)))
    ]
    rows = [r for r in rows if r[2] or r[3]]
    aligned = spark.createDataFrame(rows, "Employee_ID string, HR_Location string, Footage_Duration_Within_Interval long, Shift_Duration_Within_Interval long")
    found = uncertainty.coverage_intervals(aligned).collect()
    assert sorted(found) == sorted(uncertainty.coverage_intervals(aligned.repartition(5)).collect())
    assert len(found) == 8
    for r in found:
        side = 2 if r.Measure == "footage" else 3
        staff = sorted({x[0] for x in rows if x[1] == r.HR_Location and x[side]})
        sums = np.zeros((len(staff), 2))
        for x in rows:
            if x[1] == r.HR_Location and x[side]:
                sums[staff.index(x[0])] += x[side] * np.array([1, bool(x[5 - side]) == r.Paired])
        assert r.Employees == len(staff) and r.Share == pytest.approx(sums[:, 1].sum() / sums[:, 0].sum())
        times = draw.poisson(1, (200_000, len(staff))) @ sums
        shares = times[:, 1] / times[:, 0]
        assert 0.01 <= (shares <= r.Low).mean() and (shares < r.Low).mean() <= 0.04
        assert 0.01 <= (shares >= r.High).mean() and (shares > r.High).mean() <= 0.04


def test_intervals_agree_with_the_shares(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    shares = {tuple(r)[:3]: r.Share for r in jobs.coverage_shares(spark, data_dir).collect()}
    found = jobs.coverage_intervals(spark, data_dir).collect()
    assert {tuple(r)[:3]: r.Share for r in found} == pytest.approx(shares)
    assert all(r.Low <= r.High for r in found)
