"""Loading the four input tables.

``AuditTables`` bundles the raw exports as DataFrames.  Inputs are Parquet by default; CSV
exports are read with the same declared schemas.  Nothing is collected: the object only holds
lazy DataFrames, and each analysis prunes the columns it needs so the scans read only those.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clipwatch.functions.columns import normalize_names
from clipwatch.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class AuditTables:
    """The exports as they are, or with ``cleaned`` clips and shifts, one row per record."""

    camera_clips: DataFrame
    shift_records: DataFrame
    hr_roster: DataFrame
    facility_sites: DataFrame
    cleaned: bool = False


#: Names of the tables that every audit reads.
EXPORTS = ("camera_clips", "shift_records", "hr_roster", "facility_sites")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw export with its declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (a header line, ``NA`` or empty for null).
    """
    schema = RAW_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).option("nullValue", "NA").option("mode", "PERMISSIVE").csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV report with a header, inferring column types; ``NA`` and empty fields are null.

    Column names have white space replaced by underscores.  Inference costs an extra pass over
    the files, so the exports themselves are read with declared schemas (:func:`read_table`);
    this reader suits reports whose layout is not known in advance.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("nullValue", "NA")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    return normalize_names(df)


def load_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> AuditTables:
    """Load ``camera_clips``, ``shift_records``, ``hr_roster`` and ``facility_sites`` from a folder.

    Each table is ``<data_dir>/<name>.parquet`` (a file or a folder of part files).
    """
    ext = "parquet" if fmt == "parquet" else "csv"

    def path(name: str) -> str:
        return os.path.join(data_dir, f"{name}.{ext}")

    return AuditTables(
        camera_clips=read_table(spark, path("camera_clips"), "camera_clips", fmt),
        shift_records=read_table(spark, path("shift_records"), "shift_records", fmt),
        hr_roster=read_table(spark, path("hr_roster"), "hr_roster", fmt),
        facility_sites=read_table(spark, path("facility_sites"), "facility_sites", fmt),
    )
