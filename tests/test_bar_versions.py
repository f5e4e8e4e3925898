"""Bar versions over time and compaction of the landed lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.operators.cleaning import clean_lines
from marketlake.operators.history import BAR_VALUES, bar_versions, needed_lines, snapshot_needs
from marketlake.operators.typing import type_bronze
from marketlake.plans import history
from marketlake.sources.tables import bar_feed
from tests.rows import raw_frame, raw_line


def _landed(day: int) -> str:
    return f"raw/2026-03-{day:02d}_00-00-00.csv"


LANDINGS = [
    raw_line(9, close=10.0, snapshot=_landed(1)),
    raw_line(2, close=10.0, ingested_at="2026-03-02 00:00:00.000001", snapshot=_landed(2)),
    raw_line(3, close=10.6, snapshot=_landed(3)),
    raw_line(4, close=None, snapshot=_landed(4)),
    raw_line(5, close=10.6, snapshot=_landed(5)),
    raw_line(6, close=None, snapshot=_landed(6)),
    raw_line(7, close=10.6, dividends=None, snapshot=_landed(6)),
    raw_line(8, date=None, snapshot=_landed(7)),
]


def test_versions_end_when_a_bar_changes_or_fails(spark):
    rows = sorted(bar_versions(type_bronze(raw_frame(spark, LANDINGS))).collect(), key=lambda r: r.valid_from)
    assert [(r.valid_from, r.valid_to, r.close) for r in rows] == [
        (_landed(1), _landed(3), 10.0),
        (_landed(3), _landed(4), 10.6),
        (_landed(5), None, 10.6),
    ]


def test_only_the_deciding_line_is_needed(spark):
    raw = raw_frame(spark, LANDINGS)
    needed = needed_lines(raw)
    assert [tuple(r) for r in needed.collect()] == [LANDINGS[6]]
    report = {r.snapshot: tuple(r)[1:] for r in snapshot_needs(raw, needed).collect()}
    assert report == {_landed(k): (1, 0, True) for k in (1, 2, 3, 4, 5, 7)} | {_landed(6): (2, 1, False)}


@pytest.mark.parametrize("share", [0.3, 0.7, 1.0])
def test_versions_restore_silver_as_of_any_snapshot(spark, odd_dir, share):
    typed = type_bronze(bar_feed(spark, odd_dir))
    names = sorted(r[0] for r in typed.select("snapshot").distinct().collect())
    name = names[int((len(names) - 1) * share)]
    versions = history.silver_version_history(spark, odd_dir)
    then = versions.where((F.col("valid_from") <= name) & (F.col("valid_to").isNull() | (F.col("valid_to") > name)))
    columns = ["ticker", "date", *BAR_VALUES]
    silver = clean_lines(typed.where(F.col("snapshot") <= name)).select(columns)
    assert sorted(then.select(columns).collect()) == sorted(silver.collect()) != []
