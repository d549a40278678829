"""Null-aware aggregate and ratio expressions.

Spark's ``sum`` skips nulls and returns null for an all-null group; reports need either a lenient
sum (0 when nothing is there) or a strict one.  Ratios use ``try_divide`` so a zero denominator is
null instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_sum(c: str | Column) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def strict_sum(c: str | Column) -> Column:
    """Sum that is null as soon as one value in the group is null."""
    col = _col(c)
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def count_where(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true (null counts as false)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_where(value: Column, predicate: Column) -> Column:
    """Mean of ``value`` over rows where ``predicate`` holds; null when there are none."""
    return F.avg(F.when(predicate, value))


def distinct_count_with_null(c: str | Column) -> Column:
    """Exact distinct count in which null counts as one more value when present."""
    col = _col(c)
    return F.count_distinct(col) + F.when(F.count(col) < F.count(F.lit(1)), 1).otherwise(0)
