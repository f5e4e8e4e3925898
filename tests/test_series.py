"""Gold kept up from changed bars equals Gold computed from all lines."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from marketlake.operators.cleaning import clean_lines
from marketlake.operators.metrics import gold_metrics
from marketlake.operators.series import refresh_series, series_paths, summarised_metrics
from marketlake.operators.reports import latest_metrics
from marketlake.operators.typing import type_bronze
from marketlake.plans.layers import gold_all_snapshots
from tests.rows import day, raw_frame, raw_line


def _snapshot(number, bars):
    """Lines of one snapshot from (ticker, day, close); a close of None takes the bar away."""
    name = f"raw/2027-01-{number:02d}_00-00-00.csv"
    return [
        raw_line(number * 100_000 + i, ticker, day(n), close=close, high=1e6, low=0.1, volume=float(n + number), snapshot=name)
        for i, (ticker, n, close) in enumerate(bars)
    ]


def _rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def _files(folder):
    return {path for path in Path(folder).rglob("*.parquet")}


def _series(rng, ticker, days):
    return [(ticker, n, round(rng.uniform(5, 50), 2)) for n in days]


def test_appends_revisions_and_removals(spark, tmp_path):
    rng = random.Random(4)
    dense, sparse = range(0, 200), range(0, 900, 17)
    snapshots = [
        _series(rng, "AAA", dense) + _series(rng, "BBB", sparse) + _series(rng, "NEW", range(3)),
        _series(rng, "AAA", range(200, 203)) + _series(rng, "BBB", [910]),  # appends only
        _series(rng, "AAA", [40, 150, 203]) + [("BBB", 17 * 20, None), ("BBB", 17 * 52, None)],
        [("AAA", n, None) for n in range(180, 204)] + _series(rng, "NEW", [-5, 4]) + _series(rng, "CCC", [1]),
        _series(rng, "AAA", range(204, 207)) + [("CCC", 1, None)] + _series(rng, "BBB", [18, 911]),
    ]
    landed = []
    for number, bars in enumerate(snapshots, start=1):
        lines = _snapshot(number, bars)
        landed += lines
        refresh_series(spark, str(tmp_path), type_bronze(raw_frame(spark, lines)))
        gold = spark.read.parquet(series_paths(str(tmp_path))["gold"]).drop("month")
        assert _rows(gold) == _rows(gold_metrics(clean_lines(type_bronze(raw_frame(spark, landed)))))
        summaries, expected = (_rows(t) for t in (summarised_metrics(spark, str(tmp_path)), latest_metrics(gold)))
        assert [row[:3] + row[4:] for row in summaries] == [row[:3] + row[4:] for row in expected]
        assert [row[3] for row in summaries] == [pytest.approx(row[3]) for row in expected]


def test_only_reached_months_are_written(spark, tmp_path):
    rng = random.Random(5)
    gold, summaries = (series_paths(str(tmp_path))[name] for name in ("gold", "summaries"))
    bars = _series(rng, "AAA", range(0, 360))
    refresh_series(spark, str(tmp_path), type_bronze(raw_frame(spark, _snapshot(1, bars))))
    before = _files(gold) | _files(summaries)
    refresh_series(spark, str(tmp_path), type_bronze(raw_frame(spark, _snapshot(2, _series(rng, "AAA", [45])))))
    rewritten = sorted((path.parts[-3], path.parts[-2]) for path in before - _files(gold) - _files(summaries))
    assert sorted(set(rewritten)) == [(t, m) for t in ("gold", "summaries") for m in ("month=202602", "month=202603")]


@pytest.mark.parametrize("crash_after", ["gold", "tails"])
def test_a_refresh_that_stopped_halfway_can_be_repeated(spark, tmp_path, monkeypatch, crash_after):
    from marketlake.operators import series

    rng = random.Random(6)
    first, second = _snapshot(1, _series(rng, "AAA", range(60))), _snapshot(2, _series(rng, "AAA", [20, 60, 61]))
    refresh_series(spark, str(tmp_path), type_bronze(raw_frame(spark, first)))
    write = series.overwrite_partitions

    def stop_after(rows, path, *partitions):
        write(rows, path, *partitions)
        if path.endswith(crash_after):
            raise RuntimeError("stopped")

    lines = type_bronze(raw_frame(spark, second))
    monkeypatch.setattr(series, "overwrite_partitions", stop_after)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh_series(spark, str(tmp_path), lines)
    monkeypatch.setattr(series, "overwrite_partitions", write)
    refresh_series(spark, str(tmp_path), lines)
    gold = spark.read.parquet(series_paths(str(tmp_path))["gold"]).drop("month")
    assert _rows(gold) == _rows(gold_metrics(clean_lines(type_bronze(raw_frame(spark, first + second)))))


def test_all_bars_of_a_new_ticker_are_new_days(spark, tmp_path, monkeypatch):
    from marketlake.operators import series

    compared, reached = [], series._reached_metrics

    def noted(bars, changes):
        compared.append(changes.count())
        return reached(bars, changes)

    monkeypatch.setattr(series, "_reached_metrics", noted)
    bars = _series(random.Random(7), "AAA", range(40))
    refresh_series(spark, str(tmp_path), type_bronze(raw_frame(spark, _snapshot(1, bars))))
    gold = spark.read.parquet(series_paths(str(tmp_path))["gold"])
    assert compared == [0] and gold.count() == 40
