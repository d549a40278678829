"""Streaming clip ingestion and hourly footage maintenance.

Raw clip records arrive as files in a landing folder (one or more files per upload batch).  The
streaming queries here:

* clean every record exactly as the batch cleaning does (:func:`clipwatch.plans.prepare.clean_clips`);
* drop repeated records across micro-batches with ``dropDuplicates`` on the clip ID, so that a record
  is kept once however late it arrives; the state holds one ID per clip, on the disks of the executors.
  Where late records may be lost, ``watermark_delay`` bounds that state;
* write with Spark's file sink, whose checkpoint and metadata log make the output exactly-once:
  a query stopped at any point and restarted from its checkpoint neither loses nor repeats rows.

``start_hourly_footage`` keeps hourly recorded seconds per cohort employee and camera up to date:
each new clip contributes its hour slices to a slice log, and :func:`read_hourly_footage`
aggregates the log, so a late clip updates exactly the hours it covers.  Reading sums the log
with partial aggregation; :func:`compact_hourly_footage` can fold it into a summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clipwatch.config import DEFAULT_CONFIG, AuditConfig
from clipwatch.operators.intervals import split_fixed
from clipwatch.plans import prepare
from clipwatch.sources.schemas import CAMERA_CLIPS, CLEAN_CLIP_COLUMNS


#: Keeps the state of streams in RocksDB and saves only what each batch changed.  By default all IDs would be in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the IDs would look up each new one once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with ``STATE_ON_DISK``, leaving the session's settings as they were.

    The state has two parts per core.  Each batch opens and saves every part, which for the many small parts of a usual
    shuffle takes longer than the batch itself.  A query that is restarted from its checkpoint goes on with the kind and
    the parts of state that it began with.
    """
    settings = STATE_ON_DISK | {"spark.sql.shuffle.partitions": str(2 * spark.sparkContext.defaultParallelism)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def raw_clip_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Raw clip records from a landing folder, oldest files first, with the declared schema."""
    reader = spark.readStream.schema(CAMERA_CLIPS).option("latestFirst", "false").format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def clean_clip_stream(raw: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Cleaned clips, each record once, from a stream of raw clip records.

    Without ``watermark_delay`` the state keeps the ID of every clip, so a record is kept however late
    it is uploaded.  With it, state is bounded and records later than the delay are lost.
    """
    if watermark_delay is None:
        # Records are cleaned once they are dealt out by ID, since an upload may be one large file, read by one task.
        return prepare.clean_clips(raw.dropDuplicates(["clip_id"])).select(*CLEAN_CLIP_COLUMNS)
    # Watermarks need an instant; the wall-clock upload time read as UTC serves, and copies of a
    # record share it.
    event = F.timestamp_seconds(F.unix_timestamp("Uploaded_At"))
    return (
        prepare.clean_clips(raw)
        .withColumn("__event", event)
        .withWatermark("__event", watermark_delay)
        .dropDuplicates(["Clip_ID", "__event"])
        .select(*CLEAN_CLIP_COLUMNS)
    )


def start_clip_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Start the clean-clip ingestion; the table at ``table_dir`` is Parquet (exactly-once)."""
    clean = clean_clip_stream(raw_clip_stream(spark, landing_dir, max_files_per_trigger), watermark_delay)
    writer = (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_on_disk(spark, writer)


def raw_clips_of(raw: DataFrame, cohort: DataFrame) -> DataFrame:
    """Raw records of the cohort's clips.  Copies of a record share its employee, so this can come before they are dropped."""
    members = cohort.select(F.col("Employee_ID").alias("_emp"))
    return raw.withColumn("_emp", prepare.clip_employee_id(raw)).join(members, "_emp", "left_semi").drop("_emp")


def hourly_slices(cohort_clips: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hour slices (over the minimum length) of clean clips: a stateless step, so it can stream."""
    return split_fixed(
        cohort_clips.select("Clip_ID", "Employee_ID", "Camera_Serial_Number", "Clip_Start", "Clip_End"),
        "Clip_Start",
        "Clip_End",
        cfg.bucket_seconds,
        seconds_col="Seconds",
    ).where(F.col("Seconds") > cfg.min_slice_seconds).select(
        "Clip_ID", "Employee_ID", "Camera_Serial_Number", "Interval_Start", "Interval_End", "Seconds"
    )


def start_hourly_footage(
    spark: SparkSession,
    landing_dir: str,
    cohort: DataFrame,
    slices_dir: str,
    checkpoint_dir: str,
    cfg: AuditConfig = DEFAULT_CONFIG,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Start maintaining the hourly footage slice log of cohort clips (stream-static join to the cohort).

    Other clips are left out first, so that the state holds the IDs of cohort clips only.
    """
    raw = raw_clips_of(raw_clip_stream(spark, landing_dir, max_files_per_trigger), cohort)
    writer = (
        hourly_slices(clean_clip_stream(raw, watermark_delay), cfg)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", slices_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_on_disk(spark, writer)


def read_hourly_footage(spark: SparkSession, slices_dir: str) -> DataFrame:
    """The maintained table: recorded seconds per employee, camera and hour."""
    return (
        spark.read.parquet(slices_dir)
        .groupBy("Employee_ID", "Camera_Serial_Number", "Interval_Start", "Interval_End")
        .agg(F.sum("Seconds").alias("Footage_Duration_Within_Interval"))
    )


def compact_hourly_footage(spark: SparkSession, slices_dir: str, out_dir: str) -> DataFrame:
    """Fold the slice log into a summary table at ``out_dir`` (a new folder) and return it."""
    read_hourly_footage(spark, slices_dir).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
