"""Shifts whose footage is overdue, reported while clip uploads keep arriving.

Each batch of uploads adds to three logs under one folder: the earliest upload of every shift's footage, the shifts
found overdue, and the time that the stream has reached.  Logs only grow, and reading them takes the earliest or
latest entry, so a batch that runs twice after a stop changes nothing.  The stream's checkpoint sees to it that none
is left out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipwatch.functions.time import EPOCH, ntz_literal
from clipwatch.operators.intervals import overlap_join
from clipwatch.plans.exact import valid_shifts
from clipwatch.plans.prepare import clean_clips
from clipwatch.streaming.clips import raw_clip_stream

FOOTAGE = "Shift_ID string, Footage_At timestamp_ntz, Due_Day date"
OVERDUE = "Shift_ID string, Employee_ID string, Due_At timestamp_ntz"
REACHED = "Time timestamp_ntz"
LOGS = {"footage": FOOTAGE, "overdue": OVERDUE, "reached": REACHED}


class OverdueFootage:
    """The logs under ``folder`` for the shifts of a cohort, each given ``days_allowed`` from its end."""

    def __init__(self, spark: SparkSession, folder: str, cohort_shifts: DataFrame, days_allowed: int = 3):
        self.spark, self.folder = spark, folder
        due = F.timestamp_add("DAY", F.lit(days_allowed), F.col("Shift_End"))
        self.shifts = valid_shifts(cohort_shifts).withColumn("Due_At", due).withColumn("Due_Day", F.to_date(due))

    def _add(self, name: str, rows: DataFrame) -> None:
        writer = rows.write.mode("append")
        (writer.partitionBy("Due_Day") if name == "footage" else writer).parquet(os.path.join(self.folder, name))

    def _log(self, name: str) -> DataFrame:
        return self.spark.read.schema(LOGS[name]).parquet(os.path.join(self.folder, name))

    def add_uploads(self, raw_clips: DataFrame, batch: int) -> None:
        """Take in a batch of raw clip records; what it changes is complete once its time is logged."""
        if batch == 0:
            for name, schema in LOGS.items():
                self._add(name, self.spark.createDataFrame([], schema))
        # Any row moves the time on, also one of an unknown employee.
        latest = raw_clips.agg(F.max(F.col("uploaded_at").cast("timestamp_ntz"))).first()[0]
        if latest is None:
            return
        before = self._log("reached").agg(F.max("Time")).first()[0] or EPOCH
        clips = clean_clips(raw_clips).select("Employee_ID", "Clip_Start", "Clip_End", "Uploaded_At")
        # By day, since every batch meets all shifts and these last for many hours.
        shown = overlap_join(clips, self.shifts, ["Employee_ID"], "Clip_Start", "Clip_End", "Shift_Start", "Shift_End", bin_seconds=86400, closed=False)
        self._add("footage", shown.groupBy("Shift_ID", "Due_Day").agg(F.min("Uploaded_At").alias("Footage_At")).select("Shift_ID", "Footage_At", "Due_Day"))
        if latest <= before:
            return
        from_day, to_day = (F.lit(day.date()) for day in (before, latest))
        falling_due = self.shifts.where((F.col("Due_At") >= ntz_literal(before)) & (F.col("Due_At") < ntz_literal(latest)))
        days = (F.col("Due_Day") >= from_day) & (F.col("Due_Day") <= to_day)
        in_time = self._log("footage").where(days).select("Shift_ID", "Footage_At").join(falling_due.select("Shift_ID", "Due_At"), "Shift_ID").where("Footage_At <= Due_At")
        self._add("overdue", falling_due.join(in_time.select("Shift_ID"), "Shift_ID", "left_anti").select("Shift_ID", "Employee_ID", "Due_At"))
        self._add("reached", self.spark.createDataFrame([(latest,)], REACHED))

    def report(self) -> DataFrame:
        """Every shift ever reported, with the upload time of its first footage if that came after all."""
        arrived = self._log("footage").groupBy("Shift_ID").agg(F.min("Footage_At").alias("Footage_At"))
        return self._log("overdue").distinct().join(arrived, "Shift_ID", "left").select("Shift_ID", "Employee_ID", "Due_At", "Footage_At")


def start_overdue_footage(overdue: OverdueFootage, landing_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the logs of ``overdue`` up to date with the clip records that land in a folder, in order of upload."""
    raw = raw_clip_stream(overdue.spark, landing_dir, max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(overdue.add_uploads).option("checkpointLocation", os.path.join(overdue.folder, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
