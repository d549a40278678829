"""Minutes with footage, and changes of the recorded share."""

import datetime as dt
import itertools
import os
from collections import Counter

import numpy as np
import pytest

from clipwatch import jobs
from clipwatch.plans import presence
from tests.conftest import data_root
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_windows_are_answered_from_the_index(spark, sample):
    data_dir = os.path.join(data_root(), sample)
    index = jobs.minute_presence_index(spark, data_dir)
    assert assert_same(index.drop("Presence"), data_dir, presence.MINUTES_PER_DAY_SQL) > 0
    start, end = dt.datetime(2019, 4, 3, 22, 17), dt.datetime(2019, 4, 5, 6, 3)
    listed = presence.MINUTES_PER_DAY_SQL.split("SELECT Employee_ID, CAST")[0]
    expected = duck_rows(data_dir, listed + f"SELECT Employee_ID, count(*) FROM minutes WHERE m >= '{start}' AND m < '{end}' GROUP BY ALL")[1]
    assert Counter(map(tuple, presence.minutes_present(index, start, end).collect())) == Counter(expected)


def every_division(values: np.ndarray) -> float:
    """The least cost of all ways to divide a series into levels."""
    n, costs = len(values), []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        parts = np.split(values, cuts)
        if len(parts) == 1 or min(map(len, parts)) >= presence.LEAST_DAYS:
            costs.append(sum(((p - p.mean()) ** 2).sum() + presence.CHANGE_COST for p in parts))
    return min(costs)


def test_levels_equal_trying_all_divisions():
    draw = np.random.default_rng(4)
    changes = 0
    for n in [*range(1, 13)] * 4:
        values = np.clip(np.repeat(draw.random(4), 4)[:n] + draw.normal(0, 0.1, n), 0, 1)
        starts = presence.best_levels(values)
        parts = np.split(values, starts[1:])
        assert starts[0] == 0 and (len(parts) == 1 or min(map(len, parts)) >= presence.LEAST_DAYS)
        assert sum(((p - p.mean()) ** 2).sum() + presence.CHANGE_COST for p in parts) == pytest.approx(every_division(values))
        changes += len(starts) - 1
    assert changes


def test_a_new_habit_is_found(spark):
    """Made-up employees: a stops recording on the ninth day, b keeps changing from day to day."""
    day = lambda n: dt.datetime(2019, 4, 1 + n, 8)
    shifts = [("a", day(n), 100, 90 if n < 8 else 10) for n in range(16)] + [("b", day(n), 100, 50 + 20 * (n % 2)) for n in range(16)]
    found = presence.recording_change_points(spark.createDataFrame(shifts, "Employee_ID string, Shift_Start timestamp_ntz, Shift_Seconds long, Covered_Seconds long"))
    assert [tuple(r) for r in found.collect()] == [("a", dt.date(2019, 4, 9), pytest.approx(0.9), pytest.approx(0.1))]
    assert jobs.recording_change_points(spark, os.path.join(data_root(), "sf0.001")).count() > 0
