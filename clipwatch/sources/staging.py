"""Staged outputs with completion records.

Each run of a stage writes all of its tables into a fresh folder ``<root>/<stage>/<run id>/`` and
only then appends one row to the manifest table ``<root>/_manifest`` (written by Spark, so it
works on any shared file system).  Readers always resolve a stage to its newest *completed* run:

* a rerun replaces the outputs seen by readers without deleting or overwriting anything;
* a run stopped part way leaves a folder that no manifest row points to, so it is never read;
* ``latest(stage, fingerprint)`` lets a driver program resume at the first stage whose inputs
  changed or whose last run never completed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("completed_at", T.TimestampNTZType()),
    ]
)


class StageStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def manifest_path(self) -> str:
        return os.path.join(self.root, "_manifest")

    def new_run(self, stage: str) -> str:
        run_id = dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:10]
        return run_id

    def path(self, stage: str, run_id: str, table: str) -> str:
        return os.path.join(self.root, stage, run_id, table)

    def write(self, df: DataFrame, stage: str, run_id: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet into the run's folder and return a DataFrame reading it back."""
        target = self.path(stage, run_id, table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def commit(self, stage: str, run_id: str, fingerprint: str) -> None:
        row = [(stage, run_id, fingerprint, dt.datetime.now())]
        self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def latest(self, stage: str, fingerprint: str | None = None) -> str | None:
        """Run id of the newest completed run of ``stage`` (with this fingerprint, if given)."""
        try:
            m = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as error:
            # Before the first completed run there is no manifest; any other fault is an error.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        m = m.where(F.col("stage") == stage)
        if fingerprint is not None:
            m = m.where(F.col("fingerprint") == fingerprint)
        row = m.orderBy(F.col("completed_at").desc(), F.col("run_id").desc()).select("run_id").first()
        return None if row is None else row[0]

    def read(self, stage: str, table: str, run_id: str | None = None) -> DataFrame:
        rid = run_id or self.latest(stage)
        if rid is None:
            raise FileNotFoundError(f"no completed run of stage {stage!r} under {self.root}")
        return self.spark.read.parquet(self.path(stage, rid, table))
