"""Case files of incidents and holders of cameras at the time of a clip."""

import datetime as dt
import os

import pytest

from clipwatch import jobs
from clipwatch.operators.asof import join_latest_before
from clipwatch.plans import incidents
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "incident_case_file": (jobs.incident_case_file, incidents.INCIDENT_CASE_FILE_SQL),
    "role_at_the_time": (jobs.role_at_the_time, incidents.ROLE_AT_THE_TIME_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sample):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root(), sample)
    assert assert_same(fn(spark, data_dir), data_dir, sql) > 0


def test_case_file_names_the_right_people(spark):
    """Made-up incident: a works, b stands in for c without a camera, d visits with a's old ID in the camera, e is elsewhere."""
    at = lambda h, m=0, s=0: dt.datetime(2019, 4, 10, h, m, s)
    day = dt.date(2019, 1, 1)
    clips = [
        ("1", "a", "A", at(13, 59), at(14, 0, 30)), ("2", "gone", "D", at(14, 30), at(16)), ("3", "e", "E", at(14), at(15)),
        ("4", "a", "A", at(15), at(16)), ("5", "a", "A", at(14, 20), at(14, 10)), ("6", None, "X", at(14), at(15)),
    ]
    shifts = [("S1", "a", "Harbor", at(8), at(16)), ("S2", "c", "Harbor", at(14, 59), at(23)), ("S3", "e", "Hill", at(8), at(16)), ("S4", "d", "Harbor", at(15), at(23))]
    staff = [("a", "Harbor"), ("b", "Hill"), ("c", "Harbor"), ("d", "Harbor"), ("e", "Hill")]
    found = incidents.incident_case_file(
        spark.createDataFrame(clips, "Clip_ID string, Employee_ID string, Camera_Serial_Number string, Clip_Start timestamp_ntz, Clip_End timestamp_ntz"),
        spark.createDataFrame(shifts, "Shift_ID string, Employee_ID string, Shift_Location string, Shift_Start timestamp_ntz, Shift_End timestamp_ntz"),
        spark.createDataFrame([(*s, day, None) for s in staff], "Employee_ID string, HR_Location string, Hire_Date date, Termination_Date date"),
        spark.createDataFrame([("R1", "D", "d", day, None)], "assignment_id string, camera_serial_number string, assigned_employee_id string, valid_from date, valid_to date"),
        spark.createDataFrame([("S2", "swapped", "b")], "shift_id string, status string, worked_by string"),
    )
    assert {(r.Employee_ID, r.On_Duty, r.Clip_ID, r.Exported_ID, r.Seconds) for r in found.collect()} == {
        ("a", True, "1", "a", 30), ("b", True, None, None, 0), ("d", False, "2", "gone", 1800),
    }


def test_latest_earlier_record(spark):
    """Made-up times in two buckets: equal times, ties, a gap of several buckets, missing keys and times."""
    at = lambda d, h: dt.datetime(2019, 4, d, h)
    rows = [(1, "k", at(1, 0)), (2, "k", at(1, 5)), (3, "k", at(1, 6)), (4, "k", at(9, 0)), (5, "j", at(9, 0)), (6, None, at(9, 0)), (7, "k", None)]
    records = [("k", at(1, 5), "a"), ("k", at(1, 5), "b"), ("k", at(2, 1), "c"), ("k", at(9, 1), "d"), (None, at(1, 1), "e"), ("k", None, "f")]
    found = join_latest_before(
        spark.createDataFrame(rows, "id int, key string, t timestamp_ntz"),
        spark.createDataFrame(records, "key string, since timestamp_ntz, name string"), "key", "t", "since", "name", "latest",
    )
    assert {r.id: r.latest and r.latest.name for r in found.collect()} == {1: None, 2: "b", 3: "b", 4: "c", 5: None, 6: None, 7: None}
