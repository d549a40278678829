"""The three stages of the analysis as staged, restartable runs.

* ``run_audit``          raw exports -> cleaned clips and shifts (written once), column profiles, cohort, staged cohort clips and shifts
                         (partitioned by date), follow-up list (table and CSV report), both
                         exclusion shares.
* ``run_activity``       staged cohort clips and cohort -> employee and facility metrics and their
                         distribution tables.
* ``run_reconciliation`` staged cohort clips, shifts and cohort -> hourly tables, the aligned hour
                         table (written once and read by every report), follow-up list 2, mismatch,
                         overlap and coverage reports, employee scorecard and distributions.
* ``run_full_analysis``  the three in order, skipping any stage whose newest completed run used
                         the same inputs, so a stopped analysis resumes where it stopped.

Outputs go to a :class:`~clipwatch.sources.staging.StageStore`; a stage is complete only when its
manifest row is written after all of its tables.  Staged tables also cut the query lineage: later
stages read files instead of recomputing the audit.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwatch.config import DEFAULT_CONFIG, AuditConfig
from clipwatch.operators.profile import profile_columns
from clipwatch.plans import activity, audit, prepare, reconciliation, screening
from clipwatch.session import work_folder
from clipwatch.sources.reports import write_report
from clipwatch.sources.schemas import CLEAN_CLIP_COLUMNS, CLEAN_ROSTER_COLUMNS, CLEAN_SHIFT_COLUMNS
from clipwatch.sources.staging import StageStore
from clipwatch.sources.tables import EXPORTS, load_tables

AUDIT, ACTIVITY, RECONCILIATION = "audit", "activity", "reconciliation"


def default_store(spark: SparkSession) -> StageStore:
    return StageStore(spark, work_folder(spark, "stages"))


def audit_fingerprint(spark: SparkSession, data_dir: str, cfg: AuditConfig) -> str:
    """Settings and state of the input files; it changes when any of them is replaced or added."""
    paths = [os.path.join(data_dir, f"{name}.parquet") for name in EXPORTS]
    files = spark.read.format("binaryFile").load(paths).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    count, state = files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return f"{AUDIT}|{data_dir}|{count}|{state}|{cfg!r}"


def run_audit(spark: SparkSession, data_dir: str, store: StageStore, cfg: AuditConfig = DEFAULT_CONFIG) -> str:
    """Run the audit stage into a new run folder; returns the run id once it is complete."""
    # Taken first: files replaced while the stage runs make it stale.
    fingerprint = audit_fingerprint(spark, data_dir, cfg)
    raw = load_tables(spark, data_dir)
    rid = store.new_run(AUDIT)
    # Every later output reads the cleaned tables, and of these only the columns that it needs.
    clips = store.write(prepare.prepare_clips(raw.camera_clips), AUDIT, rid, "clean_clips")
    shifts = store.write(prepare.prepare_shifts(raw.shift_records), AUDIT, rid, "clean_shifts")
    t = replace(raw, camera_clips=clips, shift_records=shifts, cleaned=True)
    store.write(screening.column_profile(clips), AUDIT, rid, "profile_clips")
    store.write(profile_columns(shifts, "Shift_ID"), AUDIT, rid, "profile_shifts")
    store.write(profile_columns(prepare.prepare_roster(t.hr_roster)), AUDIT, rid, "profile_roster")
    store.write(audit.eligible_cohort(t, cfg), AUDIT, rid, "cohort")
    store.write(
        audit.cohort_clips(t, cfg).withColumn("Clip_Date", F.to_date("Clip_Start")), AUDIT, rid, "cohort_clips",
        partition_by=["Clip_Date"],
    )
    store.write(
        audit.cohort_shifts(t, cfg).withColumn("Shift_Date", F.to_date("Shift_Start")), AUDIT, rid, "cohort_shifts",
        partition_by=["Shift_Date"],
    )
    followup = store.write(audit.followup_list(t, cfg), AUDIT, rid, "followup_list")
    write_report(followup, store.path(AUDIT, rid, "followup_list_report"))
    store.write(audit.quality_exclusion_share(t, cfg), AUDIT, rid, "quality_exclusion_share")
    store.write(audit.total_exclusion_share(t, cfg), AUDIT, rid, "total_exclusion_share")
    store.commit(AUDIT, rid, fingerprint)
    return rid


def staged_inputs(store: StageStore, audit_run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cohort, cohort clips, cohort shifts) as staged by an audit run."""
    cohort = store.read(AUDIT, "cohort", audit_run).select(*CLEAN_ROSTER_COLUMNS)
    clips = store.read(AUDIT, "cohort_clips", audit_run).select(*CLEAN_CLIP_COLUMNS)
    shifts = store.read(AUDIT, "cohort_shifts", audit_run).select(*CLEAN_SHIFT_COLUMNS)
    return cohort, clips, shifts


def run_activity(store: StageStore, audit_run: str, cfg: AuditConfig = DEFAULT_CONFIG) -> str:
    cohort, clips, _ = staged_inputs(store, audit_run)
    rid = store.new_run(ACTIVITY)
    gaps = store.write(activity.clip_gaps(clips, cfg), ACTIVITY, rid, "clip_gaps")
    emp = store.write(activity.employee_activity(gaps, cfg), ACTIVITY, rid, "employee_activity")
    write_report(emp, store.path(ACTIVITY, rid, "employee_activity_report"))
    fac = store.write(activity.facility_activity(gaps, cohort, cfg), ACTIVITY, rid, "facility_activity")
    write_report(fac, store.path(ACTIVITY, rid, "facility_activity_report"))
    store.write(activity.activity_distributions(emp, cfg), ACTIVITY, rid, "activity_distributions")
    store.commit(ACTIVITY, rid, f"{ACTIVITY}|{audit_run}|{cfg!r}")
    return rid


def run_reconciliation(store: StageStore, audit_run: str, cfg: AuditConfig = DEFAULT_CONFIG) -> str:
    cohort, clips, shifts = staged_inputs(store, audit_run)
    rid = store.new_run(RECONCILIATION)

    def w(df: DataFrame, name: str) -> DataFrame:
        return store.write(df, RECONCILIATION, rid, name)

    footage_hours = w(reconciliation.clips_by_hour(clips, cfg), "clips_by_hour")
    shift_hours = w(reconciliation.shifts_by_hour(shifts, cfg), "shifts_by_hour")
    w(reconciliation.bucket_over_capacity(footage_hours, cfg), "bucket_over_capacity")
    shift_ids = shifts.select("Employee_ID").where(F.col("Employee_ID").isNotNull()).distinct()
    followup2 = w(reconciliation.followup_list_coverage(footage_hours, cohort, shift_ids), "followup_list_coverage")
    write_report(followup2, store.path(RECONCILIATION, rid, "followup_list_coverage_report"))
    aligned = w(reconciliation.aligned_by_hour(footage_hours, shift_hours, cohort), "aligned_by_hour")
    mismatch = w(reconciliation.mismatch_summary(aligned), "mismatch_summary")
    write_report(mismatch, store.path(RECONCILIATION, rid, "mismatch_summary_report"))
    matrix = w(reconciliation.overlap_matrix(aligned), "overlap_matrix")
    write_report(matrix, store.path(RECONCILIATION, rid, "overlap_matrix_report"))
    shift_cov = w(reconciliation.shift_coverage(aligned), "shift_coverage")
    facility = w(reconciliation.facility_coverage(shift_cov), "facility_coverage")
    write_report(facility, store.path(RECONCILIATION, rid, "facility_coverage_report"))
    hour_cmp = w(reconciliation.employee_hour_comparison(aligned), "employee_hour_comparison")
    shift_cmp = w(reconciliation.employee_shift_comparison(shift_cov), "employee_shift_comparison")
    emp = activity.employee_activity(activity.clip_gaps(clips, cfg), cfg)
    card = w(reconciliation.employee_scorecard(hour_cmp, shift_cmp, emp), "employee_scorecard")
    write_report(card, store.path(RECONCILIATION, rid, "employee_scorecard_report"))
    w(reconciliation.coverage_distributions(shift_cov, shift_cmp, cfg), "coverage_distributions")
    w(reconciliation.comparison_distributions(hour_cmp, shift_cmp, cfg), "comparison_distributions")
    w(reconciliation.coverage_shares(matrix), "coverage_shares")
    store.commit(RECONCILIATION, rid, f"{RECONCILIATION}|{audit_run}|{cfg!r}")
    return rid


def ensure_audit(spark: SparkSession, data_dir: str, store: StageStore, cfg: AuditConfig = DEFAULT_CONFIG) -> str:
    """The newest completed audit of these inputs, running the audit if there is none."""
    return store.latest(AUDIT, audit_fingerprint(spark, data_dir, cfg)) or run_audit(spark, data_dir, store, cfg)


def run_full_analysis(
    spark: SparkSession, data_dir: str, store: StageStore, cfg: AuditConfig = DEFAULT_CONFIG
) -> dict[str, str]:
    """Run audit, activity and reconciliation in order, reusing every stage already completed on the
    same inputs; returns the run id used for each stage."""
    audit_run = ensure_audit(spark, data_dir, store, cfg)
    act = store.latest(ACTIVITY, f"{ACTIVITY}|{audit_run}|{cfg!r}") or run_activity(store, audit_run, cfg)
    rec = store.latest(RECONCILIATION, f"{RECONCILIATION}|{audit_run}|{cfg!r}") or run_reconciliation(
        store, audit_run, cfg
    )
    return {AUDIT: audit_run, ACTIVITY: act, RECONCILIATION: rec}


# Reference SQL: each run returns the rows of one report.
AUDIT_RUN_SQL = audit.FOLLOWUP_LIST_SQL
ACTIVITY_METRICS_RUN_SQL = activity.EMPLOYEE_ACTIVITY_SQL
RECONCILIATION_RUN_SQL = reconciliation.MISMATCH_SUMMARY_SQL
FULL_ANALYSIS_RUN_SQL = reconciliation.MISMATCH_SUMMARY_SQL
