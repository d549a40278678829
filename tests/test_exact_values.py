"""Hand-written expected rows where exports hold odd numbers and parts of seconds."""

import datetime as dt

from clipwatch.operators.intervals import overlap_join, time_grid
from clipwatch.plans.prepare import prepare_clips
from clipwatch.sources.schemas import CAMERA_CLIPS


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2019-04-01T{text}")


def test_only_decimal_numbers_are_durations(spark):
    """Made-up duration texts as a camera system might export them."""
    texts = {"90": 90.0, " 12.5 ": 12.5, "-3": -3.0, "1.2e3": 1200.0, ".5": 0.5, "7.": 7.0}
    texts |= dict.fromkeys(["NaN", "inf", "-Infinity", "12d", "12f", "0x10", "1e999", "n/a", "", " ", "1 2", None])
    rows = [(str(n), "7", "BWC1", "Medical", t, "2019-04-01T09:00:00-05:00", None, at("10:00")) for n, t in enumerate(texts)]
    found = {r.Clip_ID: (r.duration_seconds, r.Duration_Hours) for r in prepare_clips(spark.createDataFrame(rows, CAMERA_CLIPS)).collect()}
    assert found == {str(n): (v, v if v is None else v / 3600) for n, v in enumerate(texts.values())}


def test_time_grid_covers_the_last_part_of_a_second(spark):
    rows = [(at("07:10:00"), at("09:00:00.500000")), (at("07:00:00.2"), at("07:00:00.4")), (at("12:00"), at("12:00"))]
    grid = time_grid(spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz"), "s", "e")
    assert sorted(r.Interval_Start for r in grid.collect()) == [at("07:00"), at("08:00"), at("09:00")]
    whole = time_grid(spark.createDataFrame([(at("07:10"), at("09:00"))], "s timestamp_ntz, e timestamp_ntz"), "s", "e")
    assert sorted(r.Interval_End for r in whole.collect()) == [at("08:00"), at("09:00")]


def test_overlaps_compare_parts_of_seconds(spark):
    clips = [(n, 1, at("08:00"), at(end)) for n, end in enumerate(["09:00:00.5", "09:00:00.7", "09:00:02.6", "09:00:01"])]
    shifts = [("a", 1, at("09:00:00.7"), at("10:00")), ("b", 1, at("07:00"), at("08:00"))]
    pairs = overlap_join(
        spark.createDataFrame(clips, "clip int, who int, cs timestamp_ntz, ce timestamp_ntz"),
        spark.createDataFrame(shifts, "shift string, who int, ss timestamp_ntz, se timestamp_ntz"),
        ["who"], "cs", "ce", "ss", "se",
    )
    found = {(r.clip, r["shift"]): r.Overlap_Seconds for r in pairs.collect()}
    assert found == {(1, "a"): 0, (2, "a"): 1, (3, "a"): 0} | {(n, "b"): 0 for n in range(4)}
