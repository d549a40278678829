"""Entry points: one function per report, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the four exports as ``<name>.parquet``.  Every function returns
a DataFrame over the whole tables.  Most run when that is read; staged runs and reports that read an
intermediate result several times write that result when called.
Stage runs that write reports and staged tables (``audit_run`` and friends) live in
:mod:`clipwatch.plans.stages`; streaming ingestion lives in :mod:`clipwatch.streaming`.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwatch.config import DEFAULT_CONFIG, AuditConfig
from clipwatch.functions.time import ntz_literal
from clipwatch.plans import (
    activity, audit, causes, comparison, dashboard, docks, exact, incidents, ingest, matching, monitoring, prepare, presence, reconciliation, registers,
    release, screening, stages, timing, uncertainty, uploads,
)
from clipwatch.session import reliable_checkpoint, unique_name, work_folder
from clipwatch.sources.tables import AuditTables, load_tables, read_table


class Analysis:
    """The derived tables of one audit, built lazily from the four exports.

    With ``materialize=True`` the cohort, cohort clips, cohort shifts and hourly alignment are written once to the
    shared checkpoint folder (a reliable checkpoint) and every report built from this object reads
    that copy.  Reports that combine several branches over the same clips (the scorecard, the red
    flag screen, the distribution tables) then clean and de-duplicate the raw exports once instead
    of once per branch.
    """

    def __init__(self, tables: AuditTables, cfg: AuditConfig = DEFAULT_CONFIG, materialize: bool = False):
        self.t = tables
        self.cfg = cfg
        self.materialize = materialize
        self._memo: dict[str, DataFrame] = {}

    def _kept(self, name: str, build) -> DataFrame:
        if not self.materialize:
            return build()
        if name not in self._memo:
            self._memo[name] = reliable_checkpoint(build())
        return self._memo[name]

    def uploaded_before(self, cutoff: dt.datetime) -> Analysis:
        """The same analysis without the clips uploaded from ``cutoff`` on; it reads the tables that this one has cleaned."""
        raw = self.t.camera_clips
        early = Analysis(replace(self.t, camera_clips=raw.where(F.col("uploaded_at").cast("timestamp_ntz") < ntz_literal(cutoff))), self.cfg, self.materialize)
        early._memo = {
            "cohort": self.cohort(),
            "cohort_clips": self.cohort_clips().where(F.col("Uploaded_At") < ntz_literal(cutoff)),
            "cohort_shifts": self.cohort_shifts(),
        }
        return early

    # audit
    def cohort(self) -> DataFrame:
        return self._kept("cohort", lambda: audit.eligible_cohort(self.t, self.cfg))

    def cohort_clips(self) -> DataFrame:
        return self._kept("cohort_clips", lambda: audit.cohort_clips(self.t, self.cfg))

    def cohort_shifts(self) -> DataFrame:
        return self._kept("cohort_shifts", lambda: audit.cohort_shifts(self.t, self.cfg))

    # reconciliation
    def clips_by_hour(self) -> DataFrame:
        return reconciliation.clips_by_hour(self.cohort_clips(), self.cfg)

    def shifts_by_hour(self) -> DataFrame:
        return reconciliation.shifts_by_hour(self.cohort_shifts(), self.cfg)

    def aligned(self) -> DataFrame:
        return self._kept(
            "aligned", lambda: reconciliation.aligned_by_hour(self.clips_by_hour(), self.shifts_by_hour(), self.cohort())
        )

    def shift_coverage(self) -> DataFrame:
        return reconciliation.shift_coverage(self.aligned())

    def hour_comparison(self) -> DataFrame:
        return reconciliation.employee_hour_comparison(self.aligned())

    def shift_comparison(self) -> DataFrame:
        return reconciliation.employee_shift_comparison(self.shift_coverage())

    def overlap_matrix(self) -> DataFrame:
        return reconciliation.overlap_matrix(self.aligned())

    # activity
    def clip_gaps(self) -> DataFrame:
        return activity.clip_gaps(self.cohort_clips(), self.cfg)

    def employee_activity(self) -> DataFrame:
        return activity.employee_activity(self.clip_gaps(), self.cfg)


def analysis(
    spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, materialize: bool = False
) -> Analysis:
    return Analysis(load_tables(spark, data_dir), cfg, materialize)


# --- cleaning -------------------------------------------------------------------------------


def prepare_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_clips(analysis(spark, data_dir).t.camera_clips)


def prepare_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_shifts(analysis(spark, data_dir).t.shift_records)


def prepare_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_roster(analysis(spark, data_dir).t.hr_roster)


# --- audit ----------------------------------------------------------------------------------


def orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.orphan_ids(analysis(spark, data_dir).t)


def label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.label_mismatch(analysis(spark, data_dir).t)


def eligible_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).cohort()


def expected_but_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return audit.expected_but_missing(a.t, a.cfg)


def active_not_employed(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return audit.active_not_employed(a.t, a.cfg)


def followup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return audit.followup_list(a.t, a.cfg)


def quality_exclusion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return audit.quality_exclusion_share(a.t, a.cfg)


def total_exclusion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return audit.total_exclusion_share(a.t, a.cfg)


def cohort_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).cohort_clips()


def cohort_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).cohort_shifts()


def entity_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return audit.entity_extract(a.t, a.cfg)


# --- reconciliation -------------------------------------------------------------------------


def clips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).clips_by_hour()


def shifts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).shifts_by_hour()


def aligned_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).aligned()


def bucket_over_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return reconciliation.bucket_over_capacity(a.clips_by_hour(), a.cfg)


def multiple_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.multiple_devices(analysis(spark, data_dir).clips_by_hour())


def followup_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return reconciliation.followup_list_coverage(a.clips_by_hour(), a.cohort(), audit.shift_ids(a.t))


def shift_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).shift_coverage()


def activity_without_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.activity_without_shift(analysis(spark, data_dir).aligned())


def shift_without_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.shift_without_activity(analysis(spark, data_dir).aligned())


def mismatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.mismatch_summary(analysis(spark, data_dir).aligned())


def overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).overlap_matrix()


def facility_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.facility_coverage(analysis(spark, data_dir).shift_coverage())


def employee_hour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).hour_comparison()


def one_sided_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.one_sided_employees(analysis(spark, data_dir).hour_comparison())


def employee_shift_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).shift_comparison()


def employee_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir, materialize=True)
    return reconciliation.employee_scorecard(a.hour_comparison(), a.shift_comparison(), a.employee_activity())


def coverage_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    # Only the coverage of shifts is read more than once.
    coverage = reliable_checkpoint(a.shift_coverage())
    return reconciliation.coverage_distributions(coverage, reconciliation.employee_shift_comparison(coverage), a.cfg)


def comparison_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    # Only the aligned hours, and one row per employee made of them, are read more than once.
    aligned = reliable_checkpoint(a.aligned())
    by_hour = reliable_checkpoint(reconciliation.employee_hour_comparison(aligned))
    by_shift = reliable_checkpoint(reconciliation.employee_shift_comparison(reconciliation.shift_coverage(aligned)))
    return reconciliation.comparison_distributions(by_hour, by_shift, a.cfg)


def coverage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.coverage_shares(analysis(spark, data_dir).overlap_matrix())


def daily_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.daily_site_coverage(analysis(spark, data_dir).aligned())


# --- activity -------------------------------------------------------------------------------


def clip_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, materialize=True).clip_gaps()


def employee_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, materialize=True).employee_activity()


def facility_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir, materialize=True)
    return activity.facility_activity(a.clip_gaps(), a.cohort(), a.cfg)


def clip_span_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir, materialize=True)
    return activity.clip_span_gaps(a.cohort_clips(), a.cfg)


def activity_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir, materialize=True)
    return activity.activity_distributions(a.employee_activity(), a.cfg)


def clip_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return activity.clip_length_histogram(a.cohort_clips(), a.cfg)


# --- exact interval metrics -----------------------------------------------------------------


def time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return exact.clip_time_grid(a.cohort_clips(), a.cfg)


def interval_split(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return exact.clip_hour_slices(a.cohort_clips(), a.cfg)


def interval_split_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact.shift_quarter_hour_slices(analysis(spark, data_dir).cohort_shifts(), 900)


def interval_split_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact.clip_calendar_slices(analysis(spark, data_dir).cohort_clips())


def interval_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return exact.clip_shift_overlaps(a.cohort_clips(), a.cohort_shifts(), a.cfg)


def exact_shift_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return exact.exact_shift_coverage(a.cohort_clips(), a.cohort_shifts(), a.cfg)


def recorded_union_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return exact.recorded_union_coverage(a.cohort_clips(), a.cohort_shifts(), a.cfg)


def recording_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir, materialize=True)
    return exact.recording_sessions(a.cohort_clips(), a.cfg)


def concurrent_camera_use(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir, materialize=True)
    return exact.concurrent_camera_use(a.cohort_clips(), a.cfg)



def exact_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return exact.exact_overlap_matrix(a.cohort_clips(), a.cohort_shifts(), a.cohort(), a.cfg)

# --- screening and monitoring ---------------------------------------------------------------


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    # Statistics, distinct counts and quantiles read the cleaned clips three times: clean them once.
    clean = reliable_checkpoint(prepare.prepare_clips(analysis(spark, data_dir).t.camera_clips))
    return screening.column_profile(clean)


def ordered_clip_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.ordered_clip_listing(analysis(spark, data_dir).cohort_clips())


def approx_staff_per_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return screening.approx_staff_per_site_day(a.cohort_clips(), a.cohort())


def approx_clip_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return screening.approx_clip_length_quantiles(a.cohort_clips(), a.cohort())


def red_flag_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir, materialize=True)
    sessions = exact.recording_sessions(a.cohort_clips(), a.cfg)
    return screening.red_flag_screen(a.cohort(), a.employee_activity(), a.aligned(), sessions, a.cfg)



def shift_recording_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return monitoring.shift_recording_alignment(a.cohort_clips(), a.cohort_shifts(), a.cfg)


def camera_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.camera_sharing(prepare.prepare_clips(analysis(spark, data_dir).t.camera_clips))


def upload_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return monitoring.upload_latency(a.cohort_clips(), a.cohort())


def monitor_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return monitoring.monitor_review_sample(a.cohort_clips(), a.cohort_shifts(), a.cfg)


def time_to_first_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return timing.time_to_first_clip(a.cohort_clips(), a.cohort_shifts(), a.cohort(), a.cfg)


def site_outage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return timing.site_outage_days(a.cohort_clips(), a.cohort_shifts(), a.cohort(), a.cfg)


def camera_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir, materialize=True)
    return timing.camera_clock_offset(a.cohort_clips(), a.cohort_shifts(), a.cfg)


def coverage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return uncertainty.coverage_intervals(analysis(spark, data_dir, materialize=True).aligned())


def docked_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir, materialize=True)
    # Only the times of uploads are read from all clips, each once, so repeated rows need not be dropped first.
    return docks.docked_gap_audit(a.cohort_clips(), prepare.clean_clips(a.t.camera_clips), a.cohort_shifts(), a.cfg)


def clip_dashboard_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's table as a new run, which replaces the last for its readers."""
    a, store = analysis(spark, data_dir, materialize=True), stages.default_store(spark)
    run = store.new_run("dashboard")
    store.write(dashboard.clip_dashboard(a.clip_gaps(), a.cohort(), a.cfg), "dashboard", run, "clips")
    store.commit("dashboard", run, data_dir)
    return store.read("dashboard", "clips", run)


def dock_owner_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match footage without a shift with colleagues' shifts, and write the cohort's clips under their likely wearers."""
    a, store = analysis(spark, data_dir, materialize=True), stages.default_store(spark)
    matched = reliable_checkpoint(matching.dock_owner_matching(exact.recording_sessions(a.cohort_clips(), a.cfg), a.cohort_shifts(), a.cohort(), a.cfg))
    store.write(matching.clips_of_wearers(a.cohort_clips(), matched), "dock_owners", store.new_run("dock_owners"), "clips")
    return matched


# --- registers of cameras and attendance ----------------------------------------------------


def _register(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, os.path.join(data_dir, f"{name}.parquet"), name)


def camera_custody_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = analysis(spark, data_dir).t
    register = _register(spark, data_dir, "camera_assignments")
    return registers.camera_custody_audit(prepare.prepare_clips(t.camera_clips), audit.roster(t), register)


def shift_attendance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    attendance = _register(spark, data_dir, "shift_attendance")
    return registers.shift_attendance_audit(prepare.prepare_clips(a.t.camera_clips), a.cohort_shifts(), attendance, a.cfg)


def unknown_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = analysis(spark, data_dir).t
    return registers.unknown_id_suggestions(
        prepare.prepare_clips(t.camera_clips), prepare.prepare_shifts(t.shift_records), audit.roster(t),
        _register(spark, data_dir, "camera_assignments"), _register(spark, data_dir, "shift_attendance"),
    )


def incident_case_file(
    spark: SparkSession, data_dir: str, site: str = incidents.SITE, start: dt.datetime = incidents.START, end: dt.datetime = incidents.END
) -> DataFrame:
    """Who was on duty at a site during an incident, who was recording, and which clips to watch."""
    t = analysis(spark, data_dir).t
    return incidents.incident_case_file(
        prepare.prepare_clips(t.camera_clips), prepare.prepare_shifts(t.shift_records), audit.roster(t),
        _register(spark, data_dir, "camera_assignments"), _register(spark, data_dir, "shift_attendance"), site, start, end,
    )


def role_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = analysis(spark, data_dir).t
    return incidents.role_at_the_time(prepare.prepare_clips(t.camera_clips), audit.roster(t), _register(spark, data_dir, "camera_assignments"))


def minute_presence_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index of minutes with footage as a new run, which replaces the last for its readers."""
    store = stages.default_store(spark)
    run = store.new_run("presence")
    index = presence.minute_presence_index(prepare.prepare_clips(analysis(spark, data_dir).t.camera_clips))
    store.write(index, "presence", run, "minutes")
    store.commit("presence", run, data_dir)
    return store.read("presence", "minutes", run)


def recording_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.recording_change_points(recorded_union_coverage(spark, data_dir))


def mismatch_causes_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mismatch report as exported and with wearers and workers corrected from the registers."""
    a = analysis(spark, data_dir, materialize=True)
    return causes.mismatch_causes(
        stages.default_store(spark), prepare.prepare_clips(a.t.camera_clips), prepare.prepare_shifts(a.t.shift_records),
        audit.roster(a.t), a.cohort(), _register(spark, data_dir, "camera_assignments"), _register(spark, data_dir, "shift_attendance"), a.cfg,
    )


def anonymized_release(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Write clips, shifts, roster and sites under new names for people, cameras and sites; returns the clips.

    The same ``secret`` gives the same names again.  Without one a random secret is used and forgotten.
    """
    t = analysis(spark, data_dir).t
    tables = {
        "clips": prepare.prepare_clips(t.camera_clips),
        "shifts": prepare.prepare_shifts(t.shift_records),
        "roster": audit.roster(t),
        "facility_sites": t.facility_sites,
    }
    return release.write_release(stages.default_store(spark), tables, secret or secrets.token_hex(32))["clips"]


# --- staged runs, ingestion and reports -----------------------------------------------------


def audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit stage afresh and return its follow-up list."""
    store = stages.default_store(spark)
    rid = stages.run_audit(spark, data_dir, store)
    return store.read(stages.AUDIT, "followup_list", rid)


def activity_metrics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the activity stage on the staged audit of these inputs; returns employee metrics."""
    store = stages.default_store(spark)
    rid = stages.run_activity(store, stages.ensure_audit(spark, data_dir, store))
    return store.read(stages.ACTIVITY, "employee_activity", rid)


def reconciliation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reconciliation stage on the staged audit of these inputs; returns the mismatch summary."""
    store = stages.default_store(spark)
    rid = stages.run_reconciliation(store, stages.ensure_audit(spark, data_dir, store))
    return store.read(stages.RECONCILIATION, "mismatch_summary", rid)


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run (or resume) all three stages; returns the mismatch summary."""
    store = stages.default_store(spark)
    runs = stages.run_full_analysis(spark, data_dir, store)
    return store.read(stages.RECONCILIATION, "mismatch_summary", runs[stages.RECONCILIATION])


def _written_reports(a: Analysis) -> dict[str, DataFrame]:
    # Two reports each read the gaps and the coverage of shifts.
    gaps = reliable_checkpoint(a.clip_gaps().select("Employee_ID", "Clip_ID", "Clip_Start", "Duration_Hours", "Gap_Seconds"))
    coverage = reliable_checkpoint(a.shift_coverage())
    by_shift = reconciliation.employee_shift_comparison(coverage)
    return {
        "employee_scorecard": reconciliation.employee_scorecard(a.hour_comparison(), by_shift, activity.employee_activity(gaps, a.cfg)),
        "facility_activity": activity.facility_activity(gaps, a.cohort(), a.cfg),
        "facility_coverage": reconciliation.facility_coverage(coverage),
        "mismatch_summary": reconciliation.mismatch_summary(a.aligned()),
    }


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports and return what their columns hold, to check them before they are handed on."""
    reports = _written_reports(analysis(spark, data_dir, materialize=True))
    return comparison.report_overview(spark, comparison.write_reports(stages.default_store(spark), reports))


def report_comparison(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2019, 4, 29)) -> DataFrame:
    """Figures of the written reports that clips uploaded from ``cutoff`` on have changed."""
    full, store = analysis(spark, data_dir, materialize=True), stages.default_store(spark)
    figures = []
    for a in (full.uploaded_before(cutoff), full):
        reports = _written_reports(a)
        layouts = {name: report.schema for name, report in reports.items()}
        figures.append(comparison.report_figures(spark, comparison.write_reports(store, reports), layouts))
    return comparison.changed_figures(*figures)


def clip_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = ingest.ingest_clips(stages.default_store(spark), analysis(spark, data_dir).t.camera_clips)
    return accepted


def shift_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = ingest.ingest_shifts(stages.default_store(spark), analysis(spark, data_dir).t.shift_records)
    return accepted


def clip_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = work_folder(spark, unique_name("uploads"))
    return uploads.merge_clips_by_day(spark, folder, analysis(spark, data_dir).t.camera_clips)


def followup_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    store = stages.default_store(spark)
    path = store.path("followup_report", store.new_run("followup_report"), "report")
    return ingest.export_followup_report(spark, followup_list(spark, data_dir), path)
