"""Splitting intervals into time buckets, building time grids and joining overlapping intervals.

Splitting works on whole wall-clock seconds (see :mod:`clipwatch.functions.time`); grids and joins
compare full timestamps.  Splitting is
a per-row ``explode(sequence(...))``: every row generates its own buckets inside one task, so it
needs no grid table, no join and no shuffle, and a long row's buckets are spread over reducers by
the bucket key of whatever aggregates them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwatch.functions.time import epoch_seconds, floor_seconds, from_epoch_seconds, seconds_up

# Sunday 1970-01-04 00:00:00 is 3 days after the epoch; weeks starting Sunday are anchored there.
SUNDAY_ORIGIN_SECONDS = 3 * 86400
MONDAY_ORIGIN_SECONDS = 4 * 86400

# Buckets of a time grid that one task generates at a time.
GRID_CHUNK = 4096


def _valid(start: Column, end: Column) -> Column:
    # A null endpoint makes the comparison null, which the filter drops as well.
    return end > start


def explode_buckets(df: DataFrame, first: Column, last: Column, width_seconds: int, out_col: str) -> DataFrame:
    """``df`` with one row per bucket start from ``first`` to ``last`` (step ``width_seconds``) in ``out_col``.

    Rows with a null bound, or with ``last`` before ``first``, give nothing.
    """
    buckets = F.sequence(first, last, F.lit(int(width_seconds)).cast("bigint"))
    return df.withColumn(out_col, F.explode(F.when(last >= first, buckets)))


def split_fixed(
    df: DataFrame,
    start_col: str,
    end_col: str,
    width_seconds: int = 3600,
    origin_seconds: int = 0,
    interval_start: str = "Interval_Start",
    interval_end: str = "Interval_End",
    seconds_col: str = "Seconds_Duration_Within_Interval",
) -> DataFrame:
    """One row per input row and overlapped bucket ``[o + k*w, o + (k+1)*w)``.

    Sub-second parts of both endpoints are dropped first.  Rows with a null endpoint or whose end is
    not after the start give nothing; only positive overlaps are emitted, so an interval ending on a
    boundary gives no row for the next bucket.  The seconds of a row's slices sum to its length.
    Every input column is kept.
    """
    s_sec, e_sec = "__s", "__e"
    w = int(width_seconds)
    staged = df.withColumns({s_sec: epoch_seconds(start_col), e_sec: epoch_seconds(end_col)}).where(
        _valid(F.col(s_sec), F.col(e_sec))
    )
    first = floor_seconds(F.col(s_sec), w, origin_seconds)
    last = floor_seconds(F.col(e_sec) - F.lit(1), w, origin_seconds)
    exploded = explode_buckets(staged, first, last, w, "__b")
    secs = F.least(F.col(e_sec), F.col("__b") + F.lit(w)) - F.greatest(F.col(s_sec), F.col("__b"))
    return (
        exploded.withColumns(
            {
                interval_start: from_epoch_seconds(F.col("__b")),
                interval_end: from_epoch_seconds(F.col("__b") + F.lit(w)),
                seconds_col: secs,
            }
        )
        .where(F.col(seconds_col) > 0)
        .drop(s_sec, e_sec, "__b")
    )


def split_calendar(
    df: DataFrame,
    start_col: str,
    end_col: str,
    unit: str,
    week_start: str = "sunday",
    period_start: str = "Period_Start",
    period_end: str = "Period_End",
    seconds_col: str = "Seconds",
) -> DataFrame:
    """Split rows by calendar ``day``, ``week`` (Sunday- or Monday-based), ``month``, ``quarter`` or ``year``.

    Days and weeks have a fixed length on the wall clock and reuse :func:`split_fixed`.  Months,
    quarters and years vary in length, so their periods are generated as a per-row date sequence.
    """
    unit = unit.lower()
    if unit == "day":
        return split_fixed(df, start_col, end_col, 86400, 0, period_start, period_end, seconds_col)
    if unit == "week":
        origin = SUNDAY_ORIGIN_SECONDS if week_start.lower() == "sunday" else MONDAY_ORIGIN_SECONDS
        return split_fixed(df, start_col, end_col, 7 * 86400, origin, period_start, period_end, seconds_col)
    months = {"month": 1, "quarter": 3, "year": 12}.get(unit)
    if months is None:
        raise ValueError(f"unknown calendar unit {unit!r}")
    s_sec, e_sec = "__s", "__e"
    staged = df.withColumns({s_sec: epoch_seconds(start_col), e_sec: epoch_seconds(end_col)}).where(
        _valid(F.col(s_sec), F.col(e_sec))
    )
    trunc_fmt = {"month": "MM", "quarter": "QUARTER", "year": "YEAR"}[unit]
    first_day = F.trunc(from_epoch_seconds(F.col(s_sec)).cast("date"), trunc_fmt)
    last_day = F.trunc(from_epoch_seconds(F.col(e_sec) - F.lit(1)).cast("date"), trunc_fmt)
    step = F.expr(f"INTERVAL {months} MONTH")
    exploded = staged.withColumn("__p", F.explode(F.sequence(first_day, last_day, step)))
    p_start = epoch_seconds(F.col("__p").cast("timestamp_ntz"))
    p_end = epoch_seconds(F.add_months(F.col("__p"), months).cast("timestamp_ntz"))
    exploded = exploded.withColumns({"__ps": p_start, "__pe": p_end})
    secs = F.least(F.col(e_sec), F.col("__pe")) - F.greatest(F.col(s_sec), F.col("__ps"))
    return (
        exploded.withColumns(
            {
                period_start: from_epoch_seconds(F.col("__ps")),
                period_end: from_epoch_seconds(F.col("__pe")),
                seconds_col: secs,
            }
        )
        .where(F.col(seconds_col) > 0)
        .drop(s_sec, e_sec, "__p", "__ps", "__pe")
    )


def time_grid(
    df: DataFrame,
    start_col: str,
    end_col: str,
    width_seconds: int = 3600,
    origin_seconds: int = 0,
    interval_start: str = "Interval_Start",
    interval_end: str = "Interval_End",
) -> DataFrame:
    """Consecutive buckets from the floored earliest start to the ceiled latest end of valid rows.

    The bounds are one global aggregate (partial per task, then a single merge of two numbers); the
    grid itself is generated from them and has one row per bucket of the data's time span.  One
    mistyped date can stretch that span by decades, so the grid is generated in chunks of
    :data:`GRID_CHUNK` buckets that are spread over tasks.
    """
    w = int(width_seconds)
    s, e = F.col(start_col), F.col(end_col)
    bounds = df.where(_valid(s, e)).agg(F.min(s).alias("_s"), F.max(e).alias("_e")).where("_s is not null")
    bounds = bounds.select(epoch_seconds("_s").alias("lo"), seconds_up("_e").alias("hi"))
    lo = floor_seconds(F.col("lo"), w, origin_seconds)
    hi_floor = floor_seconds(F.col("hi") - F.lit(1), w, origin_seconds)
    step, chunk = F.lit(w).cast("bigint"), F.lit(GRID_CHUNK * w).cast("bigint")
    chunks = bounds.select(hi_floor.alias("__last"), F.explode(F.sequence(lo, hi_floor, chunk)).alias("__from")).repartition("__from")
    chunk_last = F.least(F.col("__last"), F.col("__from") + chunk - step)
    return chunks.select(F.explode(F.sequence("__from", chunk_last, step)).alias("__b")).select(
        from_epoch_seconds(F.col("__b")).alias(interval_start),
        from_epoch_seconds(F.col("__b") + F.lit(w)).alias(interval_end),
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_start: str,
    left_end: str,
    right_start: str,
    right_end: str,
    bin_seconds: int = 3600,
    closed: bool = True,
) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose intervals overlap.

    ``closed=True`` matches closed intervals (touching ends pair up); ``closed=False`` requires a
    positive overlap.  Only valid rows (non-null, end after start) take part.

    Spark would plan a range condition as a nested-loop join.  Instead both sides are exploded
    into ``bin_seconds`` bins they touch and equi-joined on ``keys`` plus the bin, which shuffles by
    (key, bin) -- so one busy key is spread over many tasks -- and each pair is kept only in the bin
    holding the later of the two starts, so it is emitted exactly once.  Neither side is ever broadcast.  Adds ``Overlap_Seconds``, the
    whole seconds of the overlap (0 for touching pairs).  Column names of the two sides must not clash apart from ``keys``.
    """
    b = int(bin_seconds)

    def binned(df: DataFrame, s_col: str, e_col: str, tag: str) -> DataFrame:
        staged = df.withColumns({f"__s{tag}": F.col(s_col), f"__e{tag}": F.col(e_col)}).where(
            _valid(F.col(f"__s{tag}"), F.col(f"__e{tag}"))
        )
        first = floor_seconds(epoch_seconds(f"__s{tag}"), b)
        last = floor_seconds(epoch_seconds(f"__e{tag}"), b)
        return explode_buckets(staged, first, last, b, "__bin")

    lb = binned(left, left_start, left_end, "l")
    rb = binned(right, right_start, right_end, "r")
    cond_touch = (F.col("__sl") <= F.col("__er")) & (F.col("__el") >= F.col("__sr"))
    cond_open = (F.col("__sl") < F.col("__er")) & (F.col("__el") > F.col("__sr"))
    later_start = F.greatest(F.col("__sl"), F.col("__sr"))
    # Rows multiply by their bins, which Spark's size estimate for a broadcast leaves out.
    joined = lb.join(rb.hint("merge"), keys + ["__bin"], "inner").where(
        (cond_touch if closed else cond_open) & (floor_seconds(epoch_seconds(later_start), b) == F.col("__bin"))
    )
    overlap = F.timestamp_diff("SECOND", later_start, F.least(F.col("__el"), F.col("__er")))
    return joined.withColumn("Overlap_Seconds", overlap).drop("__sl", "__el", "__sr", "__er", "__bin")
