"""Audit parameters.

All thresholds and calendar constants live in one frozen object so that an analysis can be
re-run for another window, another set of roles or another bucket width without code changes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class AuditConfig:
    """Parameters of one audit.

    window_start / window_end:  the study window, both days inclusive.
    hire_cutoff:                staff hired after this day are still in training and are not expected
                                to record (three months before the window's end by default).
    covered_roles:              HR roles that must wear a camera.
    significant_gap_min/max:    an idle gap counts as significant when strictly between these (seconds).
    bucket_seconds:             width of the time buckets that clips and shifts are split into.
    min_slice_seconds:          slices of this many seconds or fewer are discarded before summing.
    capacity_slack_seconds:     a camera-hour holding more than bucket + slack seconds implies overlaps.
    session_gap_seconds:        idle time that ends a recording session.
    sweep_bucket_seconds:       time grain used to split per-employee sequence work into bounded tasks.  No result depends
                                on it.  A day keeps most shifts in one piece, and spreads a shared login over a task per day.
    histogram_bins:             number of equal-width bins in the distribution tables.
    little_footage_share:       red flag from this share of scheduled hours with footage down.
    frequent_sessions_per_day:  red flag from this number of recording sessions per day with footage.
    long_gaps_per_day:          red flag from this number of significant gaps per day with footage.
    unmatched_share:            red flag from this share of camera-hours outside any shift.
    extract_employee_id / extract_cutoff: defaults of the single-employee case-file extract.
    """

    window_start: dt.date = dt.date(2019, 4, 1)
    window_end: dt.date = dt.date(2019, 4, 21)
    hire_cutoff: dt.date = dt.date(2019, 1, 21)
    covered_roles: tuple[str, ...] = ("Correctional", "Correctional Supervisor")
    significant_gap_min: int = 900
    significant_gap_max: int = 28800
    bucket_seconds: int = 3600
    min_slice_seconds: int = 1
    capacity_slack_seconds: int = 1
    session_gap_seconds: int = 900
    sweep_bucket_seconds: int = 86400
    histogram_bins: int = 30
    little_footage_share: float = 0.25
    frequent_sessions_per_day: float = 8.0
    long_gaps_per_day: float = 2.0
    unmatched_share: float = 0.5
    extract_employee_id: str = "7000001"
    extract_cutoff: dt.datetime = dt.datetime(2019, 4, 3, 0, 0, 0)


DEFAULT_CONFIG = AuditConfig()
