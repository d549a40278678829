"""Bounds for shares that come from few or very different employees."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwatch.functions.aggregates import ratio

#: Resamples, enough to place a bound within a quarter of a percent of its level.
RESAMPLES = 4000
#: Column names of the aligned hours for each measure, and for the side that pairs it.
SIDES = {
    "footage": ("Footage_Duration_Within_Interval", "Shift_Duration_Within_Interval"),
    "shift": ("Shift_Duration_Within_Interval", "Footage_Duration_Within_Interval"),
}


def poisson_one(chance: Column) -> Column:
    """A draw from the Poisson distribution with mean 1, from a number between 0 and 1."""
    upto = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(12)]
    return sum(((chance >= F.lit(u)).cast("int") for u in upto[1:]), (chance >= F.lit(upto[0])).cast("int"))


def coverage_intervals(aligned: DataFrame, resamples: int = RESAMPLES, seed: int = 11) -> DataFrame:
    """Each site's shares of matched and unmatched footage and shift hours, with 95% bounds.

    Employees are resampled: in each resample every employee counts a random number of times, one on average.
    The number depends on seed, employee and resample alone, so that the hours of an employee stay together and
    reruns agree.  Hours are summed per employee first; what is shuffled afterwards has a row per site and
    resample from each task.
    """
    sums = {}
    for measure, (own, other) in SIDES.items():
        for paired in (True, False):
            rows = F.col(other).isNotNull() if paired else F.col(other).isNull()
            sums[f"{measure}_{paired}"] = F.sum(F.when(rows, F.col(own)))
    employees = aligned.groupBy("HR_Location", "Employee_ID").agg(*(value.alias(name) for name, value in sums.items()))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    staff = lambda m: F.count_if(F.col(f"{m}_True").isNotNull() | F.col(f"{m}_False").isNotNull()).alias(f"{m}_staff")
    whole = employees.groupBy("HR_Location").agg(
        *(F.sum(name).alias(name) for name in sums),
        *(staff(m) for m in SIDES),
    )
    chance = F.pmod(F.xxhash64(F.lit(seed), "Employee_ID", "_resample"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = (
        employees.withColumn("_resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn("_times", poisson_one(chance))
        .where("_times > 0")
        .groupBy("HR_Location", "_resample")
        .agg(*(F.sum(zero(name) * F.col("_times")).alias(name) for name in sums), *(staff(m) for m in SIDES))
    )

    def shares(rows: DataFrame) -> DataFrame:
        """One row per measure and pairing with the measure's share, where the measure has any hours."""
        each = [
            F.struct(
                F.lit(m).alias("Measure"),
                F.lit(p).alias("Paired"),
                ratio(F.col(f"{m}_{p}"), zero(f"{m}_True") + zero(f"{m}_False")).alias("Share"),
                F.col(f"{m}_staff").alias("Employees"),
            )
            for m in SIDES
            for p in (True, False)
        ]
        return rows.select("HR_Location", F.explode(F.array(*each)).alias("_s")).select("HR_Location", "_s.*").where("Share is not null")

    level = lambda at: F.expr(f"percentile_disc({at}) WITHIN GROUP (ORDER BY Share)")
    bounds = shares(drawn).groupBy("HR_Location", "Measure", "Paired").agg(level(0.025).alias("Low"), level(0.975).alias("High"))
    return shares(whole).join(bounds, ["HR_Location", "Measure", "Paired"]).select("HR_Location", "Measure", "Paired", "Share", "Employees", "Low", "High")
