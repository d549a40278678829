"""Camera custody, shift attendance, mistyped IDs and the review sample."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clipwatch import jobs
from clipwatch.config import DEFAULT_CONFIG
from clipwatch.plans import monitoring, registers
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "camera_custody_audit": (jobs.camera_custody_audit, registers.CAMERA_CUSTODY_AUDIT_SQL),
    "shift_attendance_audit": (jobs.shift_attendance_audit, registers.SHIFT_ATTENDANCE_AUDIT_SQL),
    "unknown_id_suggestions": (jobs.unknown_id_suggestions, registers.UNKNOWN_ID_SUGGESTIONS_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sample):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root(), sample)
    assert assert_same(fn(spark, data_dir), data_dir, sql) > 0


def test_one_slip_finds_every_kind_of_typing_error(spark):
    """Made-up IDs around 7012: replaced, left out, added, swapped; the last two are further away."""
    near, far = ["7013", "701", "70122", "7102", "0712"], ["7120", "71"]
    ids = lambda values, name: spark.createDataFrame([(v,) for v in values], f"{name} string")
    clips = ids([*near, *far], "Employee_ID").withColumn("Camera_Serial_Number", F.lit("C"))
    register = spark.createDataFrame([("C", "7012")], "camera_serial_number string, assigned_employee_id string")
    found = registers.unknown_id_suggestions(clips, ids([], "Employee_ID"), ids(["7012"], "Employee_ID"), register, ids([None], "worked_by"))
    got = {r.Unknown_ID: (r.Suggested_ID, r.Records, r.Shared_Cameras) for r in found.collect()}
    assert got == {i: ("7012", 1, 1) for i in near} | {i: (None, 1, 0) for i in far}


def test_review_sample_draws_whole_minutes_on_shift(spark):
    """Employee a has two overlapping shifts with five whole minutes in all, b has one, c none."""
    at = lambda h, m, s=0: dt.datetime(2019, 4, 2, h, m, s)
    shifts = [("a", at(8, 0, 30), at(8, 4)), ("a", at(8, 2), at(8, 6, 59)), ("b", at(9, 0), at(9, 1)), ("c", at(9, 0, 1), at(9, 1, 59))]
    clips = [("a", "2", at(8, 0), at(8, 3)), ("a", "10", at(8, 1), at(9, 0)), ("b", "3", at(8, 0), at(9, 0))]
    shifts = spark.createDataFrame(shifts, "Employee_ID string, Shift_Start timestamp_ntz, Shift_End timestamp_ntz")
    clips = spark.createDataFrame(clips, "Employee_ID string, Clip_ID string, Clip_Start timestamp_ntz, Clip_End timestamp_ntz")
    draw = lambda df, n, seed: sorted(monitoring.monitor_review_sample(clips, df, DEFAULT_CONFIG, n, seed).collect())
    everything = [("a", n, at(8, n), ["10", "2"] if n < 3 else ["10"]) for n in range(1, 6)] + [("b", 1, at(9, 0), [])]
    assert [tuple(r) for r in draw(shifts, 9, 1)] == everything
    few = draw(shifts, 3, 1)
    assert [r.Draw for r in few] == [1, 2, 3, 1] and {r.Moment for r in few} <= {e[2] for e in everything}
    assert few == draw(shifts.repartition(5), 3, 1)
    assert len({str(draw(shifts, 3, seed)) for seed in range(4)}) > 1
