"""Streaming ingestion on a small landing folder built by the test.

The clip records below are made up for the test.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from clipwatch.plans import prepare, reconciliation
from clipwatch.config import DEFAULT_CONFIG
from clipwatch.sources.schemas import CAMERA_CLIPS
from clipwatch.streaming import clips as stream
from tests.oracle import norm_rows


def _raw(rows):
    return [
        (cid, emp, cam, "Correctional", dur, start, end, dt.datetime.fromisoformat(up))
        for cid, emp, cam, dur, start, end, up in rows
    ]


BATCH_1 = _raw([
    ("1", "7000001", "BWC1", "600", "2019-04-01T06:50:00-05:00", "2019-04-01T07:10:00-05:00", "2019-04-01 08:00:00"),
    ("2", "7000001", "BWC1", "n/a", "2019-04-01T08:00:00-05:00", "2019-04-01T08:30:00-05:00", "2019-04-01 09:00:00"),
    ("3", " 7000002", "BWC2", "60", "2019-04-01T09:00:00-05:00", "2019-04-01T09:01:00-05:00", "2019-04-01 10:00:00"),
])
BATCH_2 = _raw([
    # an exact repeat of clip 2, and a clip with no employee
    ("2", "7000001", "BWC1", "n/a", "2019-04-01T08:00:00-05:00", "2019-04-01T08:30:00-05:00", "2019-04-01 09:00:00"),
    ("4", None, "BWC9", "30", "2019-04-02T10:00:00-05:00", "2019-04-02T10:00:30-05:00", "2019-04-02 11:00:00"),
])
BATCH_3 = _raw([
    # uploaded days late, covering an hour that already has footage
    ("5", "7000001", "BWC1", "300", "2019-04-01T07:05:00-05:00", "2019-04-01T07:20:00-05:00", "2019-04-09 12:00:00"),
    ("1", "7000001", "BWC1", "600", "2019-04-01T06:50:00-05:00", "2019-04-01T07:10:00-05:00", "2019-04-01 08:00:00"),
])


def _land(spark, landing, rows):
    spark.createDataFrame(rows, CAMERA_CLIPS).coalesce(1).write.mode("append").parquet(landing)


def test_stream_ingest_and_hourly_survive_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    table = os.path.join(scratch_dir, "clips")
    slices = os.path.join(scratch_dir, "slices")
    cohort = spark.createDataFrame([("7000001",), ("7000002",)], "Employee_ID string")

    def run():
        stream.start_clip_ingest(spark, landing, table, os.path.join(scratch_dir, "ck1")).awaitTermination()
        stream.start_hourly_footage(
            spark, landing, cohort, slices, os.path.join(scratch_dir, "ck2")
        ).awaitTermination()

    _land(spark, landing, BATCH_1)
    run()
    _land(spark, landing, BATCH_2)
    run()
    _land(spark, landing, BATCH_3)
    run()
    run()  # a restart with nothing new changes nothing

    everything = spark.createDataFrame(BATCH_1 + BATCH_2 + BATCH_3, CAMERA_CLIPS)
    expected = prepare.prepare_clips(everything)
    got = spark.read.parquet(table)
    assert got.count() == 5
    assert norm_rows([tuple(r) for r in got.collect()]) == norm_rows([tuple(r) for r in expected.collect()])

    hourly = stream.read_hourly_footage(spark, slices)
    batch = reconciliation.clips_by_hour(
        expected.join(cohort, "Employee_ID", "left_semi"), DEFAULT_CONFIG
    )
    assert norm_rows([tuple(r) for r in hourly.collect()]) == norm_rows(
        [tuple(r) for r in batch.select(*hourly.columns).collect()]
    )
    seven = hourly.where(F.hour("Interval_Start") == 7).first()
    assert seven.Footage_Duration_Within_Interval == 600 + 900


def test_ids_already_seen_are_kept_on_disk(spark, scratch_dir):
    landing, at = os.path.join(scratch_dir, "landing"), lambda name: os.path.join(scratch_dir, name)
    _land(spark, landing, BATCH_1)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = stream.start_clip_ingest(spark, landing, at("clips"), at("checkpoint"))
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_hourly_footage_keeps_ids_already_seen_on_disk(spark, scratch_dir):
    landing, at = os.path.join(scratch_dir, "landing"), lambda name: os.path.join(scratch_dir, name)
    _land(spark, landing, BATCH_1)
    cohort = spark.createDataFrame([("7000001",)], "Employee_ID string")
    query = stream.start_hourly_footage(spark, landing, cohort, at("slices"), at("checkpoint"))
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])


def test_hourly_footage_state_is_small(spark, scratch_dir):
    """One ID per cohort clip, in parts for the cores there are rather than for a large shuffle."""
    landing, at = os.path.join(scratch_dir, "landing"), lambda name: os.path.join(scratch_dir, name)
    _land(spark, landing, BATCH_1)
    cohort = spark.createDataFrame([("7000002",)], "Employee_ID string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        query = stream.start_hourly_footage(spark, landing, cohort, at("slices"), at("checkpoint"))
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsUpdated"] == 1
    assert state["numShufflePartitions"] == 2 * spark.sparkContext.defaultParallelism
