"""Expressions on text columns and arrays shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipwatch.session import unique_name, work_folder

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Column with a number of its own for every row of a table of documents.
ROW_KEY = "_row_key"

#: Elements that one block of :func:`running_sum` covers.
SUM_BLOCK = 256


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def indices(count: Column) -> Column:
    """0, 1, ... ``count`` - 1; an empty array when ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def total(values: Column) -> Column:
    """Sum of an array of integers as long."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_sum(values: Column) -> Column:
    """For each element of an integer array, the sum of the elements before it.

    Sums whole blocks first, so that long arrays cost little more than one pass.
    """
    blocks = F.transform(
        indices(F.ceil(F.size(values) / SUM_BLOCK).cast("int")),
        lambda b: total(F.slice(values, b * SUM_BLOCK + 1, F.lit(SUM_BLOCK))),
    )
    before = F.transform(indices(F.size(blocks)), lambda b: total(F.slice(blocks, F.lit(1), b)))
    return F.transform(
        indices(F.size(values)),
        lambda i: F.get(before, (i / SUM_BLOCK).cast("int"))
        + total(F.slice(values, (i / SUM_BLOCK).cast("int") * SUM_BLOCK + 1, i % SUM_BLOCK)),
    )


def running_start(
    rows: DataFrame, group: str, bucket: Column, order: list[Column], value: str, name: str
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``bucket``, then by ``order`` within the bucket.  Sums are taken per bucket
    first, so one group that holds most rows is still spread over as many tasks as it has buckets.
    The group column may be null; nulls form one group.
    """
    keyed = rows.withColumn("_bucket", bucket)
    sums = keyed.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col(group).alias("_group"),
        F.col("_bucket").alias("_offset_bucket"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.join(
            offsets,
            F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_offset_bucket")),
        )
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_bucket", "_group", "_offset_bucket", "_offset")
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under ``spark.checkpoint.dir`` and read it back.

    For results that are read more than once and would be large as a checkpoint.
    """
    folder = work_folder(df.sparkSession, unique_name(name))
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW_KEY``.  Keys must not change between reads, so documents without are written once."""
    if ROW_KEY in docs.columns:
        return docs
    return stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed")
