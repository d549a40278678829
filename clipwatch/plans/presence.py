"""When employees recorded: an index of minutes with footage, and days on which a recording habit changed."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwatch.functions.aggregates import ratio
from clipwatch.functions.time import epoch_seconds, ntz_literal
from clipwatch.operators.intervals import split_fixed
from clipwatch.plans.prepare import CLEAN_INPUTS_CTES

#: A level of the recorded share lasts at least this many days with shifts.
LEAST_DAYS = 3
#: Squared deviation of the daily shares that a further change of level must explain.
CHANGE_COST = 0.5


def _minutes(first: Column, last: Column) -> Column:
    """A number with the bits ``first`` to ``last`` (0 to 59) set."""
    up_to = lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), n.cast("int")) - 1
    return up_to(last + 1) - up_to(first)


def minute_presence_index(clips: DataFrame) -> DataFrame:
    """Minutes with footage per employee and day: ``Presence``, 24 numbers with a bit for each minute of the hour.

    ``Minutes`` is their count.  A minute counts if a clip covers any second of it.  Clips without an
    employee, or that do not end after they start, are left out.
    """
    hours = split_fixed(clips.where(F.col("Employee_ID").isNotNull()).select("Employee_ID", "Clip_Start", "Clip_End"), "Clip_Start", "Clip_End")
    hour = epoch_seconds("Interval_Start")
    first = F.greatest(epoch_seconds("Clip_Start") - hour, F.lit(0))
    last = F.least(epoch_seconds("Clip_End") - hour, F.lit(3600)) - 1
    marked = hours.select("Employee_ID", "Interval_Start", _minutes(F.floor(first / 60), F.floor(last / 60)).alias("_bits"))
    by_hour = marked.groupBy("Employee_ID", "Interval_Start").agg(F.bit_or("_bits").alias("_bits"))
    by_day = by_hour.groupBy("Employee_ID", F.to_date("Interval_Start").alias("Footage_Date")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.hour("Interval_Start"), "_bits"))).alias("_hours"),
        F.sum(F.bit_count("_bits")).alias("Minutes"),
    )
    filled = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.try_element_at("_hours", h), F.lit(0).cast("long")))
    return by_day.select("Employee_ID", "Footage_Date", "Minutes", filled.alias("Presence"))


def minutes_present(index: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Employees with footage from ``start`` up to ``end``, both whole minutes, and their ``Minutes`` with footage.

    Reads only the index; days outside the window are skipped.
    """
    begins = epoch_seconds(F.col("Footage_Date").cast("timestamp_ntz"))
    since, until = epoch_seconds(ntz_literal(start)), epoch_seconds(ntz_literal(end))

    def inside(bits: Column, hour: Column) -> Column:
        bound = lambda at: F.greatest(F.lit(0), F.least(F.lit(60), F.floor((at - begins - hour * 3600) / 60)))
        first, stop = bound(since), bound(until)
        return F.when(first < stop, F.bit_count(bits.bitwiseAND(_minutes(first, stop - 1)))).otherwise(0)

    counted = F.aggregate(F.transform("Presence", inside), F.lit(0).cast("long"), lambda total, n: total + n)
    days = index.where(F.col("Footage_Date").between(start.date(), end.date()))
    return days.groupBy("Employee_ID").agg(F.sum(counted).alias("Minutes")).where("Minutes > 0")


def best_levels(values: np.ndarray, least: int = LEAST_DAYS, cost: float = CHANGE_COST) -> list[int]:
    """Where the levels of a series begin, for the least squared deviation plus ``cost`` for each level.

    Equally good series of levels: that with the earliest last change.
    """
    n = len(values)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values**2))
    best, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for stop in range(min(least, n), n + 1):
        starts = np.arange(max(stop - least, 0) + 1)
        spread = squares[stop] - squares[starts] - (sums[stop] - sums[starts]) ** 2 / (stop - starts)
        totals = best[starts] + spread + cost
        begin[stop] = np.flatnonzero(totals <= totals.min() + 1e-9)[0]
        best[stop] = totals[begin[stop]]
    found, stop = [], n
    while stop:
        stop = begin[stop]
        found.append(int(stop))
    return found[::-1]


def recording_change_points(coverage: DataFrame) -> DataFrame:
    """Days on which an employee's recorded share of shift time changed level, with the shares before and after.

    ``coverage`` has each shift's ``Shift_Seconds`` and ``Covered_Seconds``.  Shifts count for the day on
    which they start.  A task holds one employee's days at a time, a number that the study window bounds.
    """
    days = coverage.groupBy("Employee_ID", F.to_date("Shift_Start").alias("day")).agg(
        ratio(F.sum("Covered_Seconds"), F.sum("Shift_Seconds")).alias("share")
    )

    def changes(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("day", ignore_index=True)
        starts = best_levels(own["share"].to_numpy())
        levels = [own["share"][a:b].mean() for a, b in zip(starts, [*starts[1:], len(own)], strict=True)]
        return pd.DataFrame(
            {"Employee_ID": own["Employee_ID"][0], "Changed_On": own["day"][starts[1:]].to_numpy(), "Share_Before": levels[:-1], "Share_After": levels[1:]}
        )

    return days.groupBy("Employee_ID").applyInPandas(changes, "Employee_ID string, Changed_On date, Share_Before double, Share_After double")


# Minutes with footage per employee and day, listed one by one.
MINUTES_PER_DAY_SQL = "WITH " + CLEAN_INPUTS_CTES + r""",
minutes AS (
  SELECT DISTINCT Employee_ID, unnest(generate_series(date_trunc('minute', Clip_Start), date_trunc('second', Clip_End) - INTERVAL 1 SECOND, INTERVAL 1 MINUTE)) AS m
  FROM clips_clean WHERE Employee_ID IS NOT NULL AND date_trunc('second', Clip_End) > date_trunc('second', Clip_Start))
SELECT Employee_ID, CAST(m AS DATE) AS Footage_Date, count(*)::BIGINT AS Minutes FROM minutes GROUP BY ALL"""
