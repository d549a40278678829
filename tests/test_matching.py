"""Footage given back to likely wearers, against a plain matching of all pairs."""

import datetime as dt
import os
import random

from clipwatch import jobs
from clipwatch.plans.audit import ELIGIBLE_COHORT_SQL
from clipwatch.plans.exact import EXACT_CTES, RECORDING_SESSIONS_SQL
from tests.conftest import data_root
from tests.oracle import duck_rows

HOURS8 = dt.timedelta(hours=8)


def plain_matching(sessions, shifts, sites):
    """``sessions``: employee, start, end; ``shifts``: ID, employee, start, end.  Takes the best of all pairs, again and again."""
    meet = lambda a, b, c, d: a < d and c < b
    duties = []
    for who, start, end in sorted(sessions):
        if duties and duties[-1][0] == who and start - duties[-1][2] < HOURS8:
            duties[-1] = (who, duties[-1][1], end)
        else:
            duties.append((who, start, end))
    duties = [d for d in duties if not any(s[1] == d[0] and meet(*d[1:], *s[2:]) for s in shifts)]
    spare = [s for s in shifts if not any(x[0] == s[1] and meet(*x[1:], *s[2:]) for x in sessions)]
    pairs = [
        (-(min(d[2], s[3]) - max(d[1], s[2])).total_seconds(), abs(d[1] - s[2]), s[0], d[0], d[1], d[2], s[1])
        for d in duties
        for s in spare
        if sites.get(d[0], 1) == sites.get(s[1], 2) and meet(*d[1:], *s[2:])
    ]
    found, used = [], set()
    for overlap, _, shift, owner, start, end, wearer in sorted(pairs):
        if not used & {shift, (owner, start)}:
            used |= {shift, (owner, start)}
            found.append((shift, wearer, owner, start, end, int(-overlap)))
    return found


def test_equals_the_matching_of_exported_footage(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    rows = lambda sql: duck_rows(data_dir, sql)[1]
    sessions = [r[:3] for r in rows(RECORDING_SESSIONS_SQL)]
    shifts = rows("WITH " + EXACT_CTES + "SELECT Shift_ID, Employee_ID, Shift_Start, Shift_End FROM vshifts")
    sites = dict(rows(f"SELECT Employee_ID, HR_Location FROM ({ELIGIBLE_COHORT_SQL})"))
    expected = plain_matching(sessions, shifts, sites)
    assert sorted(map(tuple, jobs.dock_owner_matching(spark, data_dir).collect())) == sorted(expected)
