"""The audit stage: checking the three sources against each other and selecting the cohort.

Every check is a set operation on employee IDs, expressed as semi- and anti-joins on distinct
keys so the large clip table is reduced to its distinct IDs (with map-side partial aggregation)
before it meets the roster.  Join strategies are left to Spark: the roster-sized sides are
broadcast only when the planner's size estimate (or adaptive execution's runtime statistics) is
under the broadcast threshold, and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwatch.config import AuditConfig
from clipwatch.functions.aggregates import ratio
from clipwatch.functions.text import numeric_id_text
from clipwatch.functions.time import ntz_literal
from clipwatch.plans import prepare
from clipwatch.sources.schemas import CLEAN_CLIP_COLUMNS, CLEAN_ROSTER_COLUMNS, CLEAN_SHIFT_COLUMNS
from clipwatch.sources.tables import AuditTables

REASON_ORPHAN = "ID not in HR system"
REASON_LABELS = "Job Type or Location Label Mismatch"
REASON_NO_FOOTAGE = "Missing from footage data"
REASON_NO_SHIFTS = "Missing from shift data"
REASON_NOT_EMPLOYED_FOOTAGE = "Not employed at time of footage"
REASON_NOT_EMPLOYED_SHIFT = "Not employed at time of shift"

FOLLOWUP_COLUMNS = [
    "Employee_ID",
    "Reason",
    "HR_Job_Type",
    "HR_Location",
    "Hire_Date",
    "Termination_Date",
    "Footage_Job_Type",
    "Shift_Job_Type",
    "Shift_Location",
]


def _with_reason(df: DataFrame, reason: str) -> DataFrame:
    return df.withColumn("Reason", F.lit(reason))


def _clean_clips(t: AuditTables) -> DataFrame:
    """Clean clip columns; exports that are not cleaned yet may repeat rows."""
    return t.camera_clips if t.cleaned else prepare.clean_clips(t.camera_clips)


def _clean_shifts(t: AuditTables) -> DataFrame:
    return t.shift_records if t.cleaned else prepare.clean_shifts(t.shift_records)


def clip_ids(t: AuditTables) -> DataFrame:
    """Distinct non-null cleaned employee IDs that occur in the clip export."""
    return (
        _clean_clips(t).select("Employee_ID")
        .where(F.col("Employee_ID").isNotNull())
        .distinct()
    )


def shift_ids(t: AuditTables) -> DataFrame:
    """Distinct non-null employee IDs (as text) that occur in the shift export."""
    return (
        _clean_shifts(t).select("Employee_ID")
        .where(F.col("Employee_ID").isNotNull())
        .distinct()
    )


def roster(t: AuditTables) -> DataFrame:
    return prepare.prepare_roster(t.hr_roster)


def secure_sites(t: AuditTables) -> DataFrame:
    return t.facility_sites.where(F.col("secure")).select(F.col("site").alias("HR_Location")).distinct()


def eligible_cohort(t: AuditTables, cfg: AuditConfig) -> DataFrame:
    """Roster staff who must record during the window: covered role, secure site, employed, trained."""
    return cohort_of(roster(t), secure_sites(t), cfg)


def cohort_of(staff: DataFrame, secure: DataFrame, cfg: AuditConfig) -> DataFrame:
    """The cohort among cleaned roster rows ``staff``, given the secure sites' ``HR_Location``."""
    return (
        staff.where(
            F.col("HR_Job_Type").isin(list(cfg.covered_roles))
            & (F.col("Termination_Date").isNull() | (F.col("Termination_Date") >= F.lit(cfg.window_start)))
            & (F.col("Hire_Date") <= F.lit(cfg.hire_cutoff))
        )
        .join(secure, "HR_Location", "left_semi")
        .select(*CLEAN_ROSTER_COLUMNS)
    )


def orphan_ids(t: AuditTables) -> DataFrame:
    """IDs in clips, then IDs in shifts, that the roster does not know (an ID in both gives two rows)."""
    known = roster(t).select("Employee_ID")
    from_clips = clip_ids(t).join(known, "Employee_ID", "left_anti")
    from_shifts = shift_ids(t).join(known, "Employee_ID", "left_anti")
    return _with_reason(from_clips.unionByName(from_shifts), REASON_ORPHAN)


def label_mismatch(t: AuditTables) -> DataFrame:
    """Roster rows combined with each clip role and each shift (role, site) seen for the employee.

    A combination is reported when any two labels that are both present disagree.  Missing labels
    never count as disagreement.
    """
    r = roster(t)
    clip_roles = _clean_clips(t).select("Employee_ID", "Footage_Job_Type").distinct()
    shift_labels = _clean_shifts(t).select(
        "Employee_ID", "Shift_Job_Type", "Shift_Location"
    ).distinct()
    combined = r.join(clip_roles, "Employee_ID", "left").join(shift_labels, "Employee_ID", "left")
    differs = (
        (F.col("Footage_Job_Type") != F.col("HR_Job_Type"))
        | (F.col("Footage_Job_Type") != F.col("Shift_Job_Type"))
        | (F.col("HR_Job_Type") != F.col("Shift_Job_Type"))
        | (F.col("HR_Location") != F.col("Shift_Location"))
    )
    return _with_reason(combined.where(F.coalesce(differs, F.lit(False))), REASON_LABELS).select(
        *CLEAN_ROSTER_COLUMNS, "Footage_Job_Type", "Shift_Job_Type", "Shift_Location", "Reason"
    )


def expected_but_missing(t: AuditTables, cfg: AuditConfig) -> DataFrame:
    """Cohort staff with no clip at all, and cohort staff with no shift at all."""
    cohort = eligible_cohort(t, cfg)
    no_clips = _with_reason(cohort.join(clip_ids(t), "Employee_ID", "left_anti"), REASON_NO_FOOTAGE)
    no_shifts = _with_reason(cohort.join(shift_ids(t), "Employee_ID", "left_anti"), REASON_NO_SHIFTS)
    return no_clips.unionByName(no_shifts)


def active_not_employed(t: AuditTables, cfg: AuditConfig) -> DataFrame:
    """Known staff with activity although hired after, or terminated before, the study window.

    Such staff can never be in the cohort (the cohort needs a hire before the cutoff and no
    termination before the window), so no anti-join with the cohort is needed.
    """
    outside = roster(t).where(
        (F.col("Hire_Date") > F.lit(cfg.window_end)) | (F.col("Termination_Date") < F.lit(cfg.window_start))
    ).select("Employee_ID")
    with_clips = _with_reason(outside.join(clip_ids(t), "Employee_ID", "left_semi"), REASON_NOT_EMPLOYED_FOOTAGE)
    with_shifts = _with_reason(outside.join(shift_ids(t), "Employee_ID", "left_semi"), REASON_NOT_EMPLOYED_SHIFT)
    return with_clips.unionByName(with_shifts)


def exclusion_parts(t: AuditTables, cfg: AuditConfig) -> list[DataFrame]:
    return [orphan_ids(t), expected_but_missing(t, cfg), active_not_employed(t, cfg)]


def followup_list(t: AuditTables, cfg: AuditConfig) -> DataFrame:
    """Unknown IDs, missing cohort staff, staff active while not employed and label mismatches."""
    parts = exclusion_parts(t, cfg) + [label_mismatch(t)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*FOLLOWUP_COLUMNS)


def exclusion_ids(t: AuditTables, cfg: AuditConfig) -> DataFrame:
    """Distinct IDs on the exclusion list (the first three parts of the follow-up list)."""
    out = None
    for p in exclusion_parts(t, cfg):
        ids = p.select("Employee_ID")
        out = ids if out is None else out.unionByName(ids)
    return out.distinct()


def _clips_per_employee(t: AuditTables) -> DataFrame:
    """Clip count and reported-hours sum per cleaned employee ID (null ID is one group).

    Summing per employee first (map-side partial aggregation) means the share reports join one
    row per employee with the ID lists, however many clips a single login holds.
    """
    clips = t.camera_clips if t.cleaned else prepare.prepare_clips(t.camera_clips)
    return clips.groupBy("Employee_ID").agg(
        F.count(F.lit(1)).alias("__clips"), F.sum("Duration_Hours").alias("__hours")
    )


def quality_exclusion_share(t: AuditTables, cfg: AuditConfig) -> DataFrame:
    """Share of all clips, and of reported hours, that belong to IDs on the exclusion list."""
    flagged = exclusion_ids(t, cfg).withColumn("_listed", F.lit(True))
    joined = _clips_per_employee(t).join(flagged, "Employee_ID", "left")
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    return joined.agg(
        ratio(F.sum(F.when(listed, F.col("__clips")).otherwise(0)), F.sum("__clips")).alias("Clip_Share"),
        ratio(F.sum(F.when(listed, F.col("__hours")).otherwise(0.0)), F.sum("__hours")).alias("Hours_Share"),
    )


def _of_cohort(keyed: DataFrame, t: AuditTables, cfg: AuditConfig, employee_id: str | None) -> DataFrame:
    """Rows whose cleaned ID ``_emp`` is in the cohort, and is ``employee_id`` if given."""
    if employee_id is not None:
        keyed = keyed.where(F.col("_emp") == F.lit(employee_id))
    cohort_keys = eligible_cohort(t, cfg).select(F.col("Employee_ID").alias("_emp"))
    return keyed.join(cohort_keys, "_emp", "left_semi").drop("_emp")


def cohort_clips(t: AuditTables, cfg: AuditConfig, employee_id: str | None = None) -> DataFrame:
    """Clean clips of cohort staff, all dates kept; of one employee if ``employee_id`` is given.

    Both filters run on the raw rows before de-duplication, so that only the rows that stay are
    shuffled for it.
    """
    if t.cleaned:
        return _of_cohort(t.camera_clips.withColumn("_emp", F.col("Employee_ID")), t, cfg, employee_id)
    keyed = t.camera_clips.withColumn("_emp", prepare.clip_employee_id(t.camera_clips))
    kept = prepare.distinct_records(_of_cohort(keyed, t, cfg, employee_id), "clip_id")
    return prepare.clean_clips(kept).select(*CLEAN_CLIP_COLUMNS)


def cohort_shifts(t: AuditTables, cfg: AuditConfig, employee_id: str | None = None) -> DataFrame:
    """Clean shifts of cohort staff, all dates kept; of one employee if ``employee_id`` is given."""
    if t.cleaned:
        return _of_cohort(t.shift_records.withColumn("_emp", F.col("Employee_ID")), t, cfg, employee_id)
    keyed = t.shift_records.withColumn("_emp", numeric_id_text("employee_id"))
    kept = prepare.distinct_records(_of_cohort(keyed, t, cfg, employee_id), "shift_id")
    return prepare.clean_shifts(kept).select(*CLEAN_SHIFT_COLUMNS)


def total_exclusion_share(t: AuditTables, cfg: AuditConfig) -> DataFrame:
    """Share of all clips, and of reported hours, left out of the analysis for any reason."""
    cohort_keys = eligible_cohort(t, cfg).select("Employee_ID").withColumn("_kept", F.lit(True))
    joined = _clips_per_employee(t).join(cohort_keys, "Employee_ID", "left")
    kept = F.coalesce(F.col("_kept"), F.lit(False))
    return joined.agg(
        (F.lit(1.0) - ratio(F.sum(F.when(kept, F.col("__clips")).otherwise(0)), F.sum("__clips"))).alias("Clip_Share"),
        (F.lit(1.0) - ratio(F.sum(F.when(kept, F.col("__hours")).otherwise(0.0)), F.sum("__hours"))).alias("Hours_Share"),
    )


def entity_extract(t: AuditTables, cfg: AuditConfig, employee_id: str | None = None, cutoff=None) -> DataFrame:
    """One employee's clips and shifts that start on or before a cutoff, as a case file."""
    emp = cfg.extract_employee_id if employee_id is None else employee_id
    until = ntz_literal(cfg.extract_cutoff if cutoff is None else cutoff)
    clips = (
        cohort_clips(t, cfg, emp)
        .where(F.col("Clip_Start") <= until)
        .select(
            "Employee_ID",
            F.lit("clip").alias("Kind"),
            F.col("Clip_ID").alias("Record_ID"),
            F.col("Clip_Start").alias("Start"),
            F.col("Clip_End").alias("End"),
        )
    )
    shifts = (
        cohort_shifts(t, cfg, emp)
        .where(F.col("Shift_Start") <= until)
        .select(
            "Employee_ID",
            F.lit("shift").alias("Kind"),
            F.col("Shift_ID").alias("Record_ID"),
            F.col("Shift_Start").alias("Start"),
            F.col("Shift_End").alias("End"),
        )
    )
    return clips.unionByName(shifts)


# Reference SQL (DuckDB dialect) for the audit checks; see ``prepare.CLEAN_INPUTS_CTES``.
AUDIT_CTES = prepare.CLEAN_INPUTS_CTES + r""",
cohort AS (
  SELECT r.* FROM roster_clean r
  WHERE r.HR_Job_Type IN ('Correctional', 'Correctional Supervisor')
    AND r.HR_Location IN (SELECT site FROM facility_sites WHERE secure)
    AND (r.Termination_Date IS NULL OR r.Termination_Date >= DATE '2019-04-01')
    AND r.Hire_Date <= DATE '2019-01-21'
),
cohort_clips AS (SELECT * FROM clips_clean WHERE Employee_ID IN (SELECT Employee_ID FROM cohort)),
cohort_shifts AS (SELECT * FROM shifts_clean WHERE Employee_ID IN (SELECT Employee_ID FROM cohort)),
clip_ids AS (SELECT DISTINCT Employee_ID FROM clips_clean WHERE Employee_ID IS NOT NULL),
shift_ids AS (SELECT DISTINCT Employee_ID FROM shifts_clean WHERE Employee_ID IS NOT NULL),
orphans AS (
  SELECT Employee_ID, 'ID not in HR system' AS Reason FROM clip_ids
  WHERE Employee_ID NOT IN (SELECT Employee_ID FROM roster_clean)
  UNION ALL
  SELECT Employee_ID, 'ID not in HR system' AS Reason FROM shift_ids
  WHERE Employee_ID NOT IN (SELECT Employee_ID FROM roster_clean)
),
missing AS (
  SELECT c.*, 'Missing from footage data' AS Reason FROM cohort c
  WHERE NOT EXISTS (SELECT 1 FROM clip_ids i WHERE i.Employee_ID = c.Employee_ID)
  UNION ALL
  SELECT c.*, 'Missing from shift data' AS Reason FROM cohort c
  WHERE NOT EXISTS (SELECT 1 FROM shift_ids i WHERE i.Employee_ID = c.Employee_ID)
),
not_employed_roster AS (
  SELECT Employee_ID FROM roster_clean
  WHERE Employee_ID NOT IN (SELECT Employee_ID FROM cohort)
    AND (Hire_Date > DATE '2019-04-21' OR Termination_Date < DATE '2019-04-01')
),
not_employed AS (
  SELECT Employee_ID, 'Not employed at time of footage' AS Reason FROM not_employed_roster
  WHERE Employee_ID IN (SELECT Employee_ID FROM clip_ids)
  UNION ALL
  SELECT Employee_ID, 'Not employed at time of shift' AS Reason FROM not_employed_roster
  WHERE Employee_ID IN (SELECT Employee_ID FROM shift_ids)
),
label_pairs AS (
  SELECT r.*, cr.Footage_Job_Type, sl.Shift_Job_Type, sl.Shift_Location
  FROM roster_clean r
  LEFT JOIN (SELECT DISTINCT Employee_ID, Footage_Job_Type FROM clips_clean) cr ON cr.Employee_ID = r.Employee_ID
  LEFT JOIN (SELECT DISTINCT Employee_ID, Shift_Job_Type, Shift_Location FROM shifts_clean) sl
    ON sl.Employee_ID = r.Employee_ID
),
mismatches AS (
  SELECT *, 'Job Type or Location Label Mismatch' AS Reason FROM label_pairs
  WHERE coalesce(Footage_Job_Type <> HR_Job_Type, false) OR coalesce(Footage_Job_Type <> Shift_Job_Type, false)
     OR coalesce(HR_Job_Type <> Shift_Job_Type, false) OR coalesce(HR_Location <> Shift_Location, false)
),
exclusion AS (
  SELECT DISTINCT Employee_ID FROM (
    SELECT Employee_ID FROM orphans UNION ALL SELECT Employee_ID FROM missing
    UNION ALL SELECT Employee_ID FROM not_employed)
)"""

ELIGIBLE_COHORT_SQL = "WITH " + AUDIT_CTES + "\nSELECT * FROM cohort"
COHORT_CLIPS_SQL = "WITH " + AUDIT_CTES + "\nSELECT * FROM cohort_clips"
COHORT_SHIFTS_SQL = "WITH " + AUDIT_CTES + "\nSELECT * FROM cohort_shifts"
ORPHAN_IDS_SQL = "WITH " + AUDIT_CTES + "\nSELECT * FROM orphans"
EXPECTED_BUT_MISSING_SQL = "WITH " + AUDIT_CTES + "\nSELECT * FROM missing"
ACTIVE_NOT_EMPLOYED_SQL = "WITH " + AUDIT_CTES + "\nSELECT * FROM not_employed"
LABEL_MISMATCH_SQL = (
    "WITH " + AUDIT_CTES + "\nSELECT Employee_ID, HR_Job_Type, HR_Location, Hire_Date, Termination_Date, "
    "Footage_Job_Type, Shift_Job_Type, Shift_Location, Reason FROM mismatches"
)
FOLLOWUP_LIST_SQL = "WITH " + AUDIT_CTES + r"""
SELECT Employee_ID, Reason, NULL::VARCHAR AS HR_Job_Type, NULL::VARCHAR AS HR_Location, NULL::DATE AS Hire_Date,
       NULL::DATE AS Termination_Date, NULL::VARCHAR AS Footage_Job_Type, NULL::VARCHAR AS Shift_Job_Type,
       NULL::VARCHAR AS Shift_Location FROM orphans
UNION ALL
SELECT Employee_ID, Reason, HR_Job_Type, HR_Location, Hire_Date, Termination_Date, NULL, NULL, NULL FROM missing
UNION ALL
SELECT Employee_ID, Reason, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM not_employed
UNION ALL
SELECT Employee_ID, Reason, HR_Job_Type, HR_Location, Hire_Date, Termination_Date, Footage_Job_Type,
       Shift_Job_Type, Shift_Location FROM mismatches"""
QUALITY_EXCLUSION_SHARE_SQL = "WITH " + AUDIT_CTES + r"""
SELECT count(*) FILTER (WHERE e.Employee_ID IS NOT NULL) / nullif(count(*), 0)::DOUBLE AS Clip_Share,
       sum(c.Duration_Hours) FILTER (WHERE e.Employee_ID IS NOT NULL) / nullif(sum(c.Duration_Hours), 0) AS Hours_Share
FROM clips_clean c LEFT JOIN exclusion e ON e.Employee_ID = c.Employee_ID"""
TOTAL_EXCLUSION_SHARE_SQL = "WITH " + AUDIT_CTES + r"""
SELECT 1 - (SELECT count(*) FROM cohort_clips) / nullif((SELECT count(*) FROM clips_clean), 0)::DOUBLE AS Clip_Share,
       1 - (SELECT sum(Duration_Hours) FROM cohort_clips) / nullif((SELECT sum(Duration_Hours) FROM clips_clean), 0)
         AS Hours_Share"""
ENTITY_EXTRACT_SQL = "WITH " + AUDIT_CTES + r"""
SELECT Employee_ID, 'clip' AS Kind, Clip_ID AS Record_ID, Clip_Start AS "Start", Clip_End AS "End" FROM cohort_clips
WHERE Employee_ID = '7000001' AND Clip_Start <= TIMESTAMP '2019-04-03 00:00:00'
UNION ALL
SELECT Employee_ID, 'shift', Shift_ID, Shift_Start, Shift_End FROM cohort_shifts
WHERE Employee_ID = '7000001' AND Shift_Start <= TIMESTAMP '2019-04-03 00:00:00'"""
