"""Operational monitors against reference SQL, plus properties of their definitions."""

import os

import pytest
from pyspark.sql import functions as F

from clipwatch import jobs
from clipwatch.plans import monitoring
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "shift_recording_alignment": (jobs.shift_recording_alignment, monitoring.SHIFT_RECORDING_ALIGNMENT_SQL),
    "camera_sharing": (jobs.camera_sharing, monitoring.CAMERA_SHARING_SQL),
    "upload_latency": (jobs.upload_latency, monitoring.UPLOAD_LATENCY_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sample):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root(), sample)
    assert_same(fn(spark, data_dir), data_dir, sql)


def test_alignment_minutes_are_inside_the_shift(spark):
    df = jobs.shift_recording_alignment(spark, os.path.join(data_root(), "sf0.01"))
    bad = df.where(
        (F.col("Late_Start_Minutes") < 0)
        | (F.col("Early_End_Minutes") < 0)
        | (F.col("First_Recorded") >= F.col("Last_Recorded"))
        | (F.col("First_Recorded") < F.col("Shift_Start"))
        | (F.col("Last_Recorded") > F.col("Shift_End"))
        | ((F.col("Clips") == 0) != F.col("First_Recorded").isNull())
    )
    assert bad.count() == 0


def test_upload_bands_add_up(spark):
    df = jobs.upload_latency(spark, os.path.join(data_root(), "sf0.01"))
    bands = F.col("Unknown_Delay") + F.col("Before_End") + F.col("Within_12_Hours") + F.col("Within_1_Day")
    bands = bands + F.col("Within_3_Days") + F.col("Later")
    assert df.where(bands != F.col("Clips")).count() == 0
    total = df.agg(F.sum("Clips")).first()[0]
    assert total == jobs.cohort_clips(spark, os.path.join(data_root(), "sf0.01")).count()


def test_camera_sharing_on_built_rows(spark):
    from datetime import datetime

    rows = [
        # camera A: two wearers on day 1, one on day 2 -> shared on 1 of 2 days -> pool
        ("c1", "e1", "A", datetime(2019, 4, 1, 8), 1.0),
        ("c2", "e2", "A", datetime(2019, 4, 1, 14), 2.0),
        ("c3", "e1", "A", datetime(2019, 4, 2, 8), None),
        # camera B: one wearer on three days, a second wearer on one of them -> changed hands
        ("c4", "e3", "B", datetime(2019, 4, 1, 8), 1.0),
        ("c5", "e3", "B", datetime(2019, 4, 2, 8), 1.0),
        ("c6", "e3", "B", datetime(2019, 4, 3, 8), 1.0),
        ("c7", "e4", "B", datetime(2019, 4, 3, 20), None),
        # rows without a wearer or a start are left out
        ("c8", None, "B", datetime(2019, 4, 2, 9), 1.0),
        ("c9", "e5", "B", None, 1.0),
    ]
    clips = spark.createDataFrame(
        rows, "Clip_ID string, Employee_ID string, Camera_Serial_Number string, Clip_Start timestamp_ntz, Duration_Hours double"
    )
    got = {
        (r.Camera_Serial_Number, r.Day.isoformat()): (r.Employees, r.Clips, r.Recorded_Hours, r.Days_Used, r.Days_Shared, r.Camera_Employees, r.Sharing)
        for r in monitoring.camera_sharing(clips).collect()
    }
    assert got == {
        ("A", "2019-04-01"): (2, 2, 3.0, 2, 1, 2, "pool"),
        ("B", "2019-04-03"): (2, 2, 1.0, 3, 1, 2, "changed hands"),
    }


def test_camera_sharing_reads_the_export_once(spark):
    report = jobs.camera_sharing(spark, os.path.join(data_root(), "sf0.001"))
    assert "FileScan" not in report._jdf.queryExecution().executedPlan().toString()


def test_review_sample_ranks_minutes_once(spark):
    report = jobs.monitor_review_sample(spark, os.path.join(data_root(), "sf0.001"))
    assert "xxhash64(1, Employee_ID" not in report._jdf.queryExecution().optimizedPlan().toString()
