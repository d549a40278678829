"""Overdue footage while uploads arrive, with stops, late clips and repeated batches."""

import datetime as dt
import os

import pytest

from clipwatch.sources.schemas import CAMERA_CLIPS
from clipwatch.streaming.overdue import OverdueFootage, start_overdue_footage

SHIFTS = "Shift_ID string, Employee_ID string, Shift_Start timestamp_ntz, Shift_End timestamp_ntz"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2019, 4, day, hour)


def clip(n: int, who: str | None, day: int, uploaded: dt.datetime) -> tuple:
    return (str(n), who, "BWC1", "Correctional", "60", f"2019-04-{day:02}T09:00:00-05:00", f"2019-04-{day:02}T10:00:00-05:00", uploaded)


#: Made up: one shift recorded in time, one late, one at the last moment, one never, and one not yet due.
ROWS = [("in time", "1", 1), ("late", "2", 1), ("just in time", "3", 1), ("never", "4", 2), ("not due", "5", 9)]
UPLOADS = [
    [clip(1, "1", 1, at(2)), clip(2, None, 1, at(2, 1))],
    [clip(3, "3", 1, at(4, 16))],
    [clip(4, "9", 3, at(5, 1)), clip(5, "4", 3, at(5, 2))],
    [clip(6, "2", 1, at(9)), clip(6, "2", 1, at(9)), clip(7, "2", 1, at(10))],
]


@pytest.fixture()
def shifts(spark):
    return spark.createDataFrame([(name, who, at(day, 8), at(day, 16)) for name, who, day in ROWS], SHIFTS)


def found(overdue: OverdueFootage) -> dict:
    return {r.Shift_ID: (r.Employee_ID, r.Due_At, r.Footage_At) for r in overdue.report().collect()}


@pytest.mark.parametrize("files", [1, 4])
def test_overdue_footage(spark, shifts, scratch_dir, files):
    landing, folder = (os.path.join(scratch_dir, name) for name in ("landing", "logs"))
    seen = []
    for number, rows in enumerate(UPLOADS, 1):
        spark.createDataFrame(rows, CAMERA_CLIPS).coalesce(1).write.mode("append").parquet(landing)
        if number % files == 0:
            # Started anew each time, as after a stop.
            overdue = OverdueFootage(spark, folder, shifts)
            start_overdue_footage(overdue, landing, max_files_per_trigger=files).awaitTermination()
            seen.append(found(overdue))
    assert seen[-1] == {"late": ("2", at(4, 16), at(9)), "never": ("4", at(5, 16), None)}
    if files == 1:
        assert seen[:3] == [{}, {}, {"late": ("2", at(4, 16), None)}]


def test_repeated_batches_change_nothing(spark, shifts, scratch_dir):
    overdue = OverdueFootage(spark, scratch_dir, shifts)
    for batch, rows in enumerate(UPLOADS):
        for _ in range(2):
            overdue.add_uploads(spark.createDataFrame(rows, CAMERA_CLIPS), batch)
    assert found(overdue) == {"late": ("2", at(4, 16), at(9)), "never": ("4", at(5, 16), None)}
    assert overdue.report().count() == 2
