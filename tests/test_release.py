"""Causes of the mismatch, and the anonymised release."""

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from clipwatch import jobs
from clipwatch.config import DEFAULT_CONFIG
from clipwatch.plans import audit, causes, prepare, reconciliation, release
from clipwatch.sources.staging import StageStore
from clipwatch.sources.tables import load_tables
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_mismatch_causes_match_reference_sql(spark, sample):
    data_dir = os.path.join(data_root(), sample)
    report = jobs.mismatch_causes_run(spark, data_dir)
    assert assert_same(report, data_dir, causes.MISMATCH_CAUSES_SQL) > 0
    exported = report.where("Version = 'exported'").drop("Version")
    assert sorted(exported.collect()) == sorted(jobs.mismatch_summary(spark, data_dir).collect())


def test_new_names_are_keyed_hashes(spark):
    """Made-up secrets, one longer than a block."""
    for secret in ("s3cret", "long " * 30):
        row = spark.createDataFrame([("7012", None)], "a string, b string").select(
            release.new_name(F.col("a"), "employee", secret), release.new_name(F.col("b"), "employee", secret)
        ).first()
        digest = hmac.new(secret.encode(), b"employee:7012", hashlib.sha256).hexdigest()
        assert tuple(row) == ("employee-" + digest[:32], None)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_released_tables_give_the_same_mismatch(spark, scratch_dir, sample):
    data_dir = os.path.join(data_root(), sample)
    t = load_tables(spark, data_dir)
    clean = {
        "clips": prepare.prepare_clips(t.camera_clips), "shifts": prepare.prepare_shifts(t.shift_records),
        "roster": audit.roster(t), "sites": t.facility_sites,
    }
    given = release.write_release(StageStore(spark, scratch_dir), clean, "made-up secret")
    cohort = audit.cohort_of(given["roster"], given["sites"].where("secure").select(F.col("site").alias("HR_Location")), DEFAULT_CONFIG)
    of_cohort = lambda name: given[name].join(cohort.select("Employee_ID"), "Employee_ID", "left_semi")
    aligned = reconciliation.aligned_by_hour(
        reconciliation.clips_by_hour(of_cohort("clips"), DEFAULT_CONFIG), reconciliation.shifts_by_hour(of_cohort("shifts"), DEFAULT_CONFIG), cohort
    )
    expected = release.anonymized(jobs.mismatch_summary(spark, data_dir), "made-up secret")
    assert sorted(reconciliation.mismatch_summary(aligned).collect()) == sorted(expected.collect())
    for name, table in clean.items():
        assert given[name].columns == table.columns and given[name].count() == table.count()
        for column in set(table.columns) & set(release.KINDS):
            assert not given[name].join(table, column, "left_semi").count()
            assert given[name].select(column).distinct().count() == table.select(column).distinct().count()


def test_exports_are_cleaned_once_for_the_mismatch_causes(spark, monkeypatch):
    written = {}
    write = StageStore.write

    def recorded(store, table, stage, run, name, *args):
        written[name] = table._jdf.queryExecution().optimizedPlan().toString()
        return write(store, table, stage, run, name, *args)

    monkeypatch.setattr(StageStore, "write", recorded)
    jobs.mismatch_causes_run(spark, os.path.join(data_root(), "sf0.001"))
    assert [name for name, plan in written.items() if "created_date_record_start" in plan] == ["clips"]
