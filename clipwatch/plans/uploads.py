"""The stored clip table and its hourly footage, kept up to date one upload day at a time.

Both tables are folders of Parquet files that only grow:

* the clip table gets the cleaned rows of each day; :func:`read_clips` picks the latest version of a clip;
* the hourly table gets new totals for the hours that the day's clips change; :func:`read_hourly` picks
  the latest total of an hour.

So a day's merge writes about a day's data, however large the tables are.  Merging a day again adds
versions equal to those that are there, which changes nothing for readers; a merge that stopped part
way is repeated in the same way.  Days are merged in order.  :func:`compact_clips` starts a new folder
without outdated versions once reading them costs too much.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwatch.config import DEFAULT_CONFIG, AuditConfig
from clipwatch.functions.time import ntz_literal
from clipwatch.plans import prepare, reconciliation
from clipwatch.session import reliable_checkpoint
from clipwatch.sources.schemas import CLEAN_CLIP_COLUMNS

#: Files per upload day that an export is laid out in.
FILES_PER_DAY = 16

HOUR = ["Employee_ID", "Camera_Serial_Number", "Interval_Start"]


def merge_clips(table_dir: str, raw_batch: DataFrame) -> None:
    """Add a batch of raw clip records to the clip table; the table itself is not read.

    A known clip is replaced if the batch's upload is later than the stored one or equal to it.
    """
    clean = prepare.clean_clips(raw_batch).select(*CLEAN_CLIP_COLUMNS)
    clean.withColumn("Merged_At", F.lit(time.time_ns())).write.mode("append").parquet(table_dir)


def latest_clips(versions: DataFrame) -> DataFrame:
    """One row per clip, its latest version.

    Rows are dealt out by clip first, since a task would have to sort all that it reads to look for versions there.
    """
    row = F.struct(*(c for c in CLEAN_CLIP_COLUMNS if c != "Clip_ID"))
    newest = F.max_by(row, F.struct("Uploaded_At", "Merged_At")).alias("_row")
    return versions.repartition("Clip_ID").groupBy("Clip_ID").agg(newest).select("Clip_ID", "_row.*").select(*CLEAN_CLIP_COLUMNS)


def read_clips(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored clip table."""
    return latest_clips(spark.read.parquet(table_dir))


def compact_clips(spark: SparkSession, table_dir: str, new_dir: str) -> None:
    """Write the clip table without outdated versions into a new folder."""
    read_clips(spark, table_dir).withColumn("Merged_At", F.lit(time.time_ns())).write.mode("errorifexists").parquet(new_dir)


def merge_clips_by_day(spark: SparkSession, folder: str, raw_clips: DataFrame) -> DataFrame:
    """Merge an export day by day, by date of upload, into a new clip table under ``folder``.

    The export is first laid out by upload day, so that each merge reads only its own day.  Parts of days are dealt out to
    tasks, which sort what they write by day and would otherwise hold all that they read.
    """
    landing, table_dir = os.path.join(folder, "by_day"), os.path.join(folder, "clips")
    part = F.pmod(F.xxhash64("clip_id"), F.lit(FILES_PER_DAY))
    raw_clips.withColumn("upload_day", F.to_date("uploaded_at")).repartition("upload_day", part).write.partitionBy("upload_day").parquet(landing)
    merge_clips(table_dir, raw_clips.limit(0))
    landed = spark.read.schema(raw_clips.schema.add("upload_day", "date")).parquet(landing)
    # One row per upload day: bounded by the calendar span, not by the number of clips.
    for row in landed.select("upload_day").distinct().orderBy("upload_day").collect():
        merge_clips(table_dir, landed.where(F.col("upload_day") == F.lit(row[0])).drop("upload_day"))
    return read_clips(spark, table_dir)


def _hours(clips: DataFrame, cohort: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Seconds of cohort clips per employee, camera and hour."""
    kept = clips.join(cohort.select("Employee_ID"), "Employee_ID", "left_semi")
    return reconciliation.clips_by_hour(kept, cfg).select(*HOUR, F.col("Footage_Duration_Within_Interval").alias("Seconds"))


def _latest_hours(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*HOUR).agg(F.max_by("Seconds", "Upload_Day").alias("Seconds"))


def read_hourly(spark: SparkSession, hourly_dir: str) -> DataFrame:
    """Recorded seconds per cohort employee, camera and hour."""
    return _latest_hours(spark.read.parquet(hourly_dir)).where("Seconds > 0")


def start_tables(
    spark: SparkSession, folder: str, raw_clips: DataFrame, last_day: dt.date, cohort: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG
) -> None:
    """Start ``clips`` and ``hourly`` under ``folder`` from an export of all uploads up to ``last_day``."""
    merge_clips(os.path.join(folder, "clips"), raw_clips)
    hours = _hours(read_clips(spark, os.path.join(folder, "clips")), cohort, cfg)
    hours.withColumn("Upload_Day", F.lit(last_day)).write.parquet(os.path.join(folder, "hourly"))


def refresh_day(
    spark: SparkSession, folder: str, raw_batch: DataFrame, day: dt.date, cohort: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge the clips uploaded on ``day`` into both tables under ``folder``; returns the hours that changed.

    An hour changes by the seconds of the day's clips less those of the versions they replace, so other
    clips and hours are scanned at most, never shuffled or written.  Returns ``Seconds_Before`` and
    ``Seconds_After`` per employee, camera and hour, and the same rows when the day is repeated.
    """
    clips_dir, hourly_dir = os.path.join(folder, "clips"), os.path.join(folder, "hourly")
    merge_clips(clips_dir, raw_batch)
    uploaded = raw_batch.select(F.col("clip_id").alias("Clip_ID")).distinct()
    versions = spark.read.parquet(clips_dir).join(uploaded, "Clip_ID", "left_semi")
    until = lambda date: latest_clips(versions.where(F.col("Uploaded_At") < ntz_literal(date)))
    after, before = _hours(until(day + dt.timedelta(days=1)), cohort, cfg), _hours(until(day), cohort, cfg)
    changes = reliable_checkpoint(
        after.union(before.withColumn("Seconds", -F.col("Seconds")))
        .groupBy(*HOUR).agg(F.sum("Seconds").alias("_change")).where("_change != 0")
    )
    totals = spark.read.parquet(hourly_dir).where(F.col("Upload_Day") < F.lit(day))
    stored = _latest_hours(totals.join(changes.select(*HOUR), HOUR, "left_semi"))
    seconds = F.coalesce("Seconds", F.lit(0)).cast("bigint")
    changed = changes.join(stored, HOUR, "left").select(
        *HOUR, seconds.alias("Seconds_Before"), (seconds + F.col("_change")).alias("Seconds_After")
    )
    new_totals = changed.select(*HOUR, F.col("Seconds_After").alias("Seconds"), F.lit(day).alias("Upload_Day"))
    new_totals.write.mode("append").parquet(hourly_dir)
    return changed


# After the last daily merge the stored table holds exactly the cleaned clips.
CLIP_UPSERT_MERGE_SQL = prepare.PREPARE_CLIPS_SQL
