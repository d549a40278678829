"""General helpers: column selection, joins, null-aware aggregates, CSV reading.

Values are made up for the tests.
"""

import os

from pyspark.sql import functions as F

from clipwatch.functions.aggregates import distinct_count_with_null, lenient_sum, strict_sum
from clipwatch.plans import reconciliation


def test_null_aware_aggregates(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None), ("c", 2)], "g string, v int")
    got = {
        r.g: (r.s, r.l, r.d)
        for r in df.groupBy("g").agg(
            strict_sum("v").alias("s"), lenient_sum("v").alias("l"), distinct_count_with_null("v").alias("d")
        ).collect()
    }
    assert got == {"a": (None, 1, 2), "b": (None, 0, 1), "c": (2, 2, 1)}


def test_swapped_labels_option(spark):
    rows = [("1", "S", 100, None), ("1", "S", None, 50), ("1", "S", None, 60)]
    aligned = spark.createDataFrame(
        rows, "Employee_ID string, HR_Location string, Footage_Duration_Within_Interval bigint, "
        "Shift_Duration_Within_Interval bigint",
    )
    plain = reconciliation.employee_hour_comparison(aligned).first()
    swapped = reconciliation.employee_hour_comparison(aligned, swapped_labels=True).first()
    assert (plain.Hours_Footage_No_Shift, plain.Hours_Shift_No_Footage) == (1, 2)
    assert (swapped.Hours_Footage_No_Shift, swapped.Hours_Shift_No_Footage) == (2, 1)


def test_time_grid_spans_decades_without_losing_buckets(spark):
    """A grid far longer than one chunk has every hour exactly once."""
    import datetime as dt

    from clipwatch.operators.intervals import time_grid

    start, end = dt.datetime(2019, 4, 1, 6, 30), dt.datetime(2021, 4, 1, 7, 0)
    df = spark.createDataFrame([(start, end), (end, start), (None, end)], "s timestamp_ntz, e timestamp_ntz")
    got = sorted(r.Interval_Start for r in time_grid(df, "s", "e").collect())
    first = start.replace(minute=0)
    assert got == [first + dt.timedelta(hours=h) for h in range(int((end - first).total_seconds() // 3600))]
    assert time_grid(df.limit(0), "s", "e").count() == 0


def test_split_fixed_handles_a_decades_long_interval(spark):
    """A mistyped end date decades away still splits into every hour, with the seconds adding up."""
    import datetime as dt

    from clipwatch.operators.intervals import split_fixed

    start, end = dt.datetime(2019, 4, 1, 6, 30), dt.datetime(2031, 4, 1, 7, 0)
    df = spark.createDataFrame(
        [("x", start, end), ("y", start, dt.datetime(2019, 4, 1, 8, 0))], "id string, s timestamp_ntz, e timestamp_ntz"
    )
    hours = int((end - start).total_seconds() // 3600) + 1
    out = (
        split_fixed(df, "s", "e", 3600)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("Seconds_Duration_Within_Interval").alias("secs"),
            F.count_distinct("Interval_Start").alias("d"),
        )
    )
    got = {r.id: (r.n, r.d, r.secs) for r in out.collect()}
    assert got == {"x": (hours, hours, int((end - start).total_seconds())), "y": (2, 2, 5400)}
