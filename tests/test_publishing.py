"""Writes: full refresh, end-to-end run, quarantine and incremental merges."""

from __future__ import annotations

import tempfile

import pytest

from marketlake.plans import layers, profiles


def test_audit_counts_add_up(spark, odd_dir):
    row = profiles.cleaning_audit(spark, odd_dir).collect()[0]
    assert row["input_rows"] == row["removed_duplicates"] + row["removed_nulls"] + row["removed_invalid"] + row["silver_rows"]
    assert row["silver_rows"] == layers.silver_prices(spark, odd_dir).count()
    assert min(row[1:]) >= 0


def test_silver_is_rebuilt_from_the_newest_lines_without_ranking_them_again(spark):
    from marketlake.operators.cleaning import clean_lines, clean_newest_lines, keep_newest_line
    from marketlake.operators.typing import type_bronze
    from tests.rows import raw_frame, raw_line

    # Made-up lines: a revised bar, and one whose newest line has no close.
    lines = [raw_line(1), raw_line(2, close=10.9), raw_line(3, ticker="BBB"), raw_line(4, ticker="BBB", close=None)]
    typed = type_bronze(raw_frame(spark, lines))
    newest = keep_newest_line(typed).localCheckpoint()
    silver = clean_newest_lines(newest)
    assert sorted(silver.collect()) == sorted(clean_lines(typed).collect()) and silver.count() == 1
    assert "Exchange" not in silver._jdf.queryExecution().executedPlan().toString()
