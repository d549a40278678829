"""Screening and monitoring reports: reference SQL where the result is exact, properties elsewhere."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clipwatch import jobs
from tests.conftest import data_root


def test_approx_staff_close_to_exact(spark):
    d = os.path.join(data_root(), "odd")
    a = jobs.analysis(spark, d)
    approx = jobs.approx_staff_per_site_day(spark, d)
    exact = (
        a.cohort_clips()
        .where(F.col("Clip_Start").isNotNull())
        .join(a.cohort().select("Employee_ID", "HR_Location"), "Employee_ID")
        .groupBy("HR_Location", F.to_date("Clip_Start").alias("Day"))
        .agg(F.count_distinct("Employee_ID").alias("Exact"))
    )
    rows = approx.join(exact, ["HR_Location", "Day"], "full").collect()
    assert rows
    for r in rows:
        assert r.Staff is not None and r.Exact is not None
        if r.Exact < 20:
            assert r.Staff == r.Exact
        assert abs(r.Staff - r.Exact) <= 0.05 * r.Exact


def test_approx_quantiles_within_rank_tolerance(spark):
    d = os.path.join(data_root(), "odd")
    a = jobs.analysis(spark, d)
    got = {r.HR_Location: r for r in jobs.approx_clip_length_quantiles(spark, d).collect()}
    clips = a.cohort_clips().join(a.cohort().select("Employee_ID", "HR_Location"), "Employee_ID")
    lengths = (
        clips.where(F.col("Clip_End") > F.col("Clip_Start"))
        .select("HR_Location", (F.unix_timestamp("Clip_End") - F.unix_timestamp("Clip_Start")).alias("v"))
        .toPandas()
    )
    assert set(got) == set(lengths.HR_Location)
    for site, grp in lengths.groupby("HR_Location"):
        vals = sorted(grp.v.tolist())
        n = len(vals)
        assert got[site].N == n
        for q, name in [(0.5, "P50"), (0.9, "P90"), (0.99, "P99")]:
            v = getattr(got[site], name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (site, name, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_red_flag_screen_covers_cohort(spark):
    d = os.path.join(data_root(), "sf0.001")
    screen = jobs.red_flag_screen(spark, d)
    cohort = jobs.eligible_cohort(spark, d)
    assert screen.count() == cohort.count() == screen.select("Employee_ID").distinct().count()
    bad = screen.where(
        F.col("Red_Flags")
        != F.col("Little_Footage").cast("int") + F.col("Frequent_On_Off").cast("int")
        + F.col("Long_Gaps").cast("int") + F.col("Unmatched_Clips").cast("int")
    ).count()
    assert bad == 0
    assert screen.where(F.col("Red_Flags") > 0).count() > 0


def test_no_red_flag_for_a_sign_that_is_absent(spark):
    flags = jobs.red_flag_screen(spark, os.path.join(data_root(), "sf0.001"))
    assert flags.where("Long_Gaps and Gaps_per_Day = 0 or Unmatched_Clips and Unmatched_Footage_Share = 0").count() == 0
