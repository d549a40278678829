"""Joining each row with the latest earlier record of its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipwatch.functions.time import epoch_seconds, floor_seconds


def join_latest_before(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, tie_break: str, record: str, bucket_seconds: int = 86400
) -> DataFrame:
    """Add column ``record``: the latest row of ``right`` with the same ``key`` at or before ``left_time``.

    Of records at the same time, the one with the largest ``tie_break`` counts.  Rows without an earlier
    record, a key or a time get null.

    No row meets all records of its key.  Both sides are put in order within buckets of time, and each
    bucket takes over the last record of the buckets before it, so a busy key is spread over many tasks.
    """
    at, found, row = F.col("_at"), F.col("_record"), F.col("_row")
    others = [F.col(c) for c in right.columns if c not in (right_time, tie_break)]
    dated = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    records = dated.select(
        F.col(key).alias("_key"), F.col(right_time).cast("timestamp_ntz").alias("_at"), F.struct(right_time, tie_break, *others).alias("_record")
    )
    rows = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_at"), F.struct(*left.columns).alias("_row"))
    events = rows.unionByName(records, allowMissingColumns=True).withColumn("_bucket", floor_seconds(epoch_seconds(at), bucket_seconds))
    # The time and the tie-break lead the record, so the largest one is the latest.
    latest = lambda c: F.max_by(c, F.struct(c[right_time], c[tie_break]))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = events.groupBy("_key", "_bucket").agg(latest(found).alias("_last"))
    carried = last.select("_key", "_bucket", latest(F.col("_last")).over(earlier).alias("_carried"))
    # Equal times: records come first.
    so_far = Window.partitionBy("_key", "_bucket").orderBy(at, row.isNotNull()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        events.withColumn("_own", latest(found).over(so_far))
        .where(row.isNotNull())
        .join(carried, ["_key", "_bucket"], "left")
        .select("_row.*", F.when(at.isNotNull(), F.coalesce("_own", "_carried")).alias(record))
    )
