"""Sketch-based jobs against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketlake.plans import layers, profiles


def test_distinct_keys_within_two_percent(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    got = profiles.distinct_keys_approx(spark, data_dir).collect()[0]
    typed = layers.bronze_typed(spark, data_dir)
    assert got["rows"] == typed.count()
    tickers = typed.select("ticker").distinct().count()
    keys = typed.select("ticker", "date").distinct().count()
    assert abs(got["tickers"] - tickers) <= 0.02 * tickers
    assert abs(got["keys"] - keys) <= 0.02 * keys


def test_quartiles_are_actual_values_within_rank_error(spark, data_root):
    data_dir = str(data_root / "odd")
    got = {r["ticker"]: r for r in profiles.return_quantiles_approx(spark, data_dir).collect()}
    gold = layers.gold_all_snapshots(spark, data_dir).where(F.col("daily_return_pct").isNotNull())
    values = {}
    for r in gold.select("ticker", "daily_return_pct").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for ticker, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ticker]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[ticker][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (ticker, col)
            exact = math.ceil(q * n)
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n + 1
