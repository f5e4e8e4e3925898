"""What consecutive snapshots changed, added late or lost, on hand-written bars."""

from __future__ import annotations

import datetime as dt

from marketlake.operators.history import needed_lines
from marketlake.operators.profiling import backfilled_bars, snapshot_coverage_gaps, snapshot_revisions
from marketlake.operators.typing import type_bronze
from tests.rows import raw_frame, raw_line

FIRST, SECOND, THIRD = (f"raw/2026-02-0{day}_00-00-00.csv" for day in (1, 2, 3))


def _typed(spark, bars):
    lines = [raw_line(k, "AAA", f"2026-01-{day:02}", close=close, snapshot=name) for k, (name, day, close) in enumerate(bars)]
    return type_bronze(raw_frame(spark, lines))


def _day(n):
    return dt.date(2026, 1, n)


def test_revisions_compare_with_the_last_snapshot_that_carried_the_bar(spark):
    bars = [(FIRST, 5, 10.0), (FIRST, 5, 10.1), (SECOND, 6, 9.0), (THIRD, 5, 10.4), (THIRD, 6, 9.0)]
    rows = [tuple(r) for r in snapshot_revisions(_typed(spark, bars)).collect()]
    assert rows == [("AAA", _day(5), THIRD, FIRST, 10.1, 10.4)]


def test_backfill_counts_dates_before_all_earlier_history(spark):
    bars = [(FIRST, 10, 9.5), (SECOND, 10, 9.5), (SECOND, 12, 9.5), (THIRD, 3, 9.5), (THIRD, 3, 9.6), (THIRD, 9, 9.5), (THIRD, 11, 9.5)]
    assert [tuple(r) for r in backfilled_bars(_typed(spark, bars)).collect()] == [("AAA", THIRD, 2, _day(3))]


def test_gaps_are_dates_that_the_next_snapshot_skips(spark):
    bars = [(FIRST, day, 9.5) for day in (1, 5, 6, 7)] + [(SECOND, 5, 9.5), (SECOND, 7, 9.5), (SECOND, 8, 9.5)]
    assert [tuple(r) for r in snapshot_coverage_gaps(_typed(spark, bars)).collect()] == [("AAA", SECOND, FIRST, 1, _day(6))]


def test_landed_lines_are_not_sorted_before_they_are_spread_by_bar(spark):
    lines = [raw_line(1), raw_line(2, close=10.9), raw_line(3, ticker="BBB")]
    needed = needed_lines(raw_frame(spark, lines))
    before_the_shuffle = needed._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "Sort" not in before_the_shuffle and "Window" not in before_the_shuffle
    assert sorted(row["_seq"] for row in needed.collect()) == [2, 3]
