"""Previous-row lookups per entity that stay parallel when one entity holds a large share of rows.

A plain ``lag(...).over(Window.partitionBy(entity).orderBy(time))`` sends all rows of an entity to
one task.  A shared login that holds a third of all clips would then be sorted by a single task.
Here the rows are also split by a time bucket of the ordering timestamp:

1. ``lag`` runs inside ``(entity, major keys, bucket)`` partitions, which are bounded by one
   entity's activity in one bucket and spread over all tasks;
2. a summary keeps the last row of every such partition (map-side partial aggregation), and a second
   ``lag`` over that summary finds the last row of the previous non-empty bucket.  It runs inside
   ``(entity, major keys)``, so it sees one row per bucket of time;
3. where major keys are given, a third ``lag`` over one row per entity and major keys links the first
   bucket of each to the end of the one before;
4. the first row of each partition takes its predecessor from the summary, by an equi-join on the
   keys that the rows are already partitioned by.

The result is exactly the row-by-row lag in the total order ``(major keys, time, tie-breakers)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipwatch.functions.time import epoch_seconds, floor_seconds


def previous_in_order(
    df: DataFrame,
    entity_keys: list[str],
    time_col: str,
    tie_breakers: list[str],
    carry: list[str],
    major_keys: list[str] | None = None,
    bucket_seconds: int = 3600,
    prev_col: str = "__prev",
) -> DataFrame:
    """Add ``prev_col``: a struct of the ``carry`` columns of the previous row of the same entity.

    Order within an entity is ``major_keys`` (ascending), then ``time_col``, then ``tie_breakers``.  Rows with a null ``time_col`` are neither given a predecessor nor used as
    one; they are returned with ``prev_col`` null.  ``prev_col`` is null for an entity's first row.
    Entity and major keys must not be null.
    """
    major = list(major_keys or [])
    part = entity_keys + major + ["__bucket"]
    timed = df.where(F.col(time_col).isNotNull()).withColumn(
        "__bucket", floor_seconds(epoch_seconds(time_col), int(bucket_seconds))
    )
    untimed = df.where(F.col(time_col).isNull())

    carried = F.struct(*[F.col(c) for c in carry])
    order = [F.col(time_col)] + [F.col(c) for c in tie_breakers]
    local = Window.partitionBy(*part).orderBy(*order)
    timed = timed.withColumn("__local_prev", F.lag(carried).over(local))

    last_rows = timed.groupBy(*part).agg(F.max_by(carried, F.struct(*order)).alias("__last"))
    within = Window.partitionBy(*entity_keys, *major).orderBy("__bucket")
    boundary = last_rows.withColumn("__before", F.lag("__last").over(within))
    if major:
        ends = last_rows.groupBy(*entity_keys, *major).agg(F.max_by("__last", "__bucket").alias("__end"))
        across = Window.partitionBy(*entity_keys).orderBy(*major)
        links = ends.select(*entity_keys, *major, F.lag("__end").over(across).alias("__link"))
        boundary = boundary.join(links, entity_keys + major).withColumn("__before", F.coalesce("__before", "__link"))
    result = (
        timed.join(boundary.select(*part, "__before"), part, "left")
        .withColumn(prev_col, F.coalesce("__local_prev", "__before"))
        .drop("__before", "__local_prev", "__bucket")
    )
    untimed = untimed.withColumn(prev_col, F.lit(None).cast(result.schema[prev_col].dataType))
    return result.unionByName(untimed)
