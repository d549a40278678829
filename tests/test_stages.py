"""Staged runs, ingestion, merges and report export."""

import os
import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clipwatch import jobs
from clipwatch.config import DEFAULT_CONFIG
from clipwatch.plans import audit, ingest, prepare, stages
from clipwatch.sources.schemas import RAW_SCHEMAS
from clipwatch.sources.staging import StageStore
from clipwatch.streaming.clips import start_clip_ingest
from tests.conftest import data_root
from tests.oracle import assert_same, norm_rows


def _rows(df):
    return norm_rows([tuple(r) for r in df.collect()])


@pytest.fixture()
def store(spark, scratch_dir):
    return StageStore(spark, os.path.join(scratch_dir, "stages"))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_ingest_accepts_and_quarantines_everything(spark, store, sample):
    d = os.path.join(data_root(), sample)
    t = jobs.analysis(spark, d).t
    accepted, quarantine = ingest.ingest_clips(store, t.camera_clips)
    assert_same(accepted, d, ingest.CLIP_EXPORT_INGEST_SQL)
    clean = prepare.prepare_clips(t.camera_clips)
    both = accepted.unionByName(quarantine.drop("Reason"))
    assert _rows(both) == _rows(clean)
    reasons = {r[0] for r in quarantine.select("Reason").distinct().collect()}
    assert reasons <= {"missing employee", "missing time", "end not after start"}
    if sample == "odd":
        assert reasons == {"missing employee", "missing time", "end not after start"}
    s_acc, s_q = ingest.ingest_shifts(store, t.shift_records)
    assert_same(s_acc, d, ingest.SHIFT_EXPORT_INGEST_SQL)
    assert s_acc.count() + s_q.count() == prepare.prepare_shifts(t.shift_records).count()


def test_audit_side_outputs_equal_reports(spark, store):
    d = os.path.join(data_root(), "sf0.001")
    rid = stages.run_audit(spark, d, store)
    assert _rows(store.read("audit", "followup_list", rid)) == _rows(jobs.followup_list(spark, d))
    assert _rows(store.read("audit", "cohort", rid)) == _rows(jobs.eligible_cohort(spark, d))
    cohort, clips, shifts = stages.staged_inputs(store, rid)
    assert _rows(clips) == _rows(jobs.cohort_clips(spark, d))
    assert _rows(shifts) == _rows(jobs.cohort_shifts(spark, d))
    assert _rows(store.read("audit", "quality_exclusion_share", rid)) == _rows(jobs.quality_exclusion_share(spark, d))
    rerun = stages.run_audit(spark, d, store)
    assert rerun != rid and store.latest("audit") == rerun
    assert _rows(store.read("audit", "followup_list")) == _rows(jobs.followup_list(spark, d))


def test_full_analysis_resumes_after_a_stop(spark, store):
    d = os.path.join(data_root(), "sf0.001")
    audit_run = stages.run_audit(spark, d, store)
    # A reconciliation run that stopped before completing leaves a folder without a manifest row.
    partial = store.new_run("reconciliation")
    store.write(spark.range(3), "reconciliation", partial, "clips_by_hour")
    runs = stages.run_full_analysis(spark, d, store)
    assert runs["audit"] == audit_run
    assert runs["reconciliation"] != partial
    again = stages.run_full_analysis(spark, d, store)
    assert again == runs
    got = store.read("reconciliation", "mismatch_summary", runs["reconciliation"])
    assert _rows(got) == _rows(jobs.mismatch_summary(spark, d))
    for name, fn in [
        ("clips_by_hour", jobs.clips_by_hour),
        ("employee_scorecard", jobs.employee_scorecard),
        ("coverage_shares", jobs.coverage_shares),
        ("followup_list_coverage", jobs.followup_list_coverage),
    ]:
        assert _rows(store.read("reconciliation", name, runs["reconciliation"])) == _rows(fn(spark, d)), name
    act = store.read("activity", "facility_activity", runs["activity"])
    assert _rows(act) == _rows(jobs.facility_activity(spark, d))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_followup_report_round_trip(spark, scratch_dir, sample):
    d = os.path.join(data_root(), sample)
    path = os.path.join(scratch_dir, "report")
    back = ingest.export_followup_report(spark, jobs.followup_list(spark, d), path)
    assert_same(back, d, ingest.FOLLOWUP_REPORT_EXPORT_SQL)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header.split(",") == back.columns


def test_replaced_exports_start_a_new_audit(spark, store, scratch_dir):
    source, folder = os.path.join(data_root(), "sf0.001"), os.path.join(scratch_dir, "exports")
    shutil.copytree(source, folder, ignore=lambda d, names: [n for n in names if n.split(".")[0] not in RAW_SCHEMAS], copy_function=shutil.copyfile)
    first = stages.ensure_audit(spark, folder, store)
    assert stages.ensure_audit(spark, folder, store) == first
    shutil.copyfile(os.path.join(data_root(), "odd", "hr_roster.parquet"), os.path.join(folder, "hr_roster.parquet"))
    spark.catalog.refreshByPath(folder)
    assert stages.ensure_audit(spark, folder, store) != first


def test_all_is_excluded_without_a_cohort(spark):
    t = jobs.analysis(spark, os.path.join(data_root(), "sf0.001")).t
    nobody = replace(t, hr_roster=t.hr_roster.limit(0))
    assert tuple(audit.total_exclusion_share(nobody, DEFAULT_CONFIG).first()) == (1.0, 1.0)


def test_stream_keeps_a_record_that_is_two_months_late(spark, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_root(), "sf0.001", "camera_clips.parquet"))
    one = raw.where("employee_id is not null and date_record_end is not null").limit(1)
    landing, table, state = (os.path.join(scratch_dir, n) for n in ("landing", "table", "state"))
    for clip_id, days in (("1", 0), ("2", 1), ("3", -60), ("3", -60)):
        late = one.withColumn("clip_id", F.lit(clip_id)).withColumn("uploaded_at", F.expr(f"uploaded_at + interval {days} days"))
        late.coalesce(1).write.mode("append").parquet(landing)
        start_clip_ingest(spark, landing, table, state).awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(table).select("Clip_ID").collect()) == ["1", "2", "3"]
