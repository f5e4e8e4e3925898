"""Reports over Gold: summaries, rankings, recent slices and signals."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlake.functions.ordering import with_position
from marketlake.operators import reports as rep
from marketlake.operators.metrics import gold_metrics


def d(n):
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def gold(spark):
    rows = [("AAA", d(1), 100.0, 1000), ("AAA", d(2), 110.0, 2000), ("AAA", d(3), 99.0, 3000), ("AAA", d(4), 99.0, 4001), ("BBB", d(1), 50.0, 10)]
    silver = spark.createDataFrame([(t, x, c, v) for t, x, c, v in rows], "ticker string, date date, close double, volume long")
    return gold_metrics(silver)


def test_maxima_versus_real_latest_values(spark):
    g = gold(spark)
    maxima = {r["ticker"]: r for r in rep.latest_metrics(g).collect()}
    latest = {r["ticker"]: r for r in rep.latest_snapshot(g).collect()}
    assert maxima["AAA"]["latest_close"] == 110.0 and latest["AAA"]["latest_close"] == 99.0
    assert maxima["AAA"]["latest_date"] == latest["AAA"]["latest_date"] == d(4)
    assert maxima["BBB"]["avg_daily_return"] is None and latest["BBB"]["latest_volatility"] is None


def test_null_return_ranks_last_and_ties_go_to_smaller_ticker(spark):
    summary = spark.createDataFrame(
        [("B", 1.0), ("A", 1.0), ("N", None), ("C", 2.0)], "ticker string, avg_daily_return double"
    )
    ranked = {r["ticker"]: r["position"] for r in rep.rank_by_return(summary).collect()}
    assert ranked == {"C": 1, "A": 2, "B": 3, "N": 4}


def test_signal_is_bearish_on_tie_or_null(spark):
    summary = spark.createDataFrame(
        [("UP", 2.0, 1.0), ("TIE", 1.0, 1.0), ("NUL", None, 1.0)], "ticker string, latest_ma7 double, latest_ma30 double"
    )
    got = {r["ticker"]: r["signal"] for r in rep.trend_signal(summary).collect()}
    assert got == {"UP": "Bullish", "TIE": "Bearish", "NUL": "Bearish"}


def test_top_bottom_movers_with_fewer_tickers_than_k(spark):
    movers = spark.createDataFrame(
        [("A", 1.0, 1.0, 1.0), ("B", None, 1.0, 1.0)], "ticker string, avg_return double, volatility double, latest_close double"
    )
    got = sorted((r["side"], r["rank"], r["ticker"]) for r in rep.top_bottom_movers(movers, 3).collect())
    assert got == [("best", 1, "A"), ("best", 2, "B"), ("worst", 1, "A"), ("worst", 2, "B")]


def test_recent_window_bounds(spark):
    as_of = d(40)
    rows = spark.createDataFrame(
        [("T", as_of - dt.timedelta(days=31)), ("T", as_of - dt.timedelta(days=30)), ("T", as_of + dt.timedelta(days=1))],
        "ticker string, date date",
    )
    for c in ["close", "daily_return_pct", "ma_7", "ma_30", "volatility_30"]:
        rows = rows.withColumn(c, F.lit(1.0))
    got = sorted(r["date"] for r in rep.recent_performance(rows, as_of, 30).collect())
    assert got == [as_of - dt.timedelta(days=30), as_of + dt.timedelta(days=1)]


def test_recent_trading_days_counts_rows(spark):
    g = gold(spark)
    got = rep.recent_trading_days(g, d(3), 2).collect()
    assert sorted((r["ticker"], r["date"]) for r in got) == [("AAA", d(2)), ("AAA", d(3)), ("BBB", d(1))]


def test_ordered_preview_positions(spark):
    g = gold(spark)
    rows = rep.ordered_preview(g, 3).collect()
    assert [(r["position"], r["ticker"], r["date"]) for r in rows] == [(1, "AAA", d(1)), (2, "AAA", d(2)), (3, "AAA", d(3))]
    assert [r["ticker"] for r in rep.ordered_preview(g, 5, "BBB").collect()] == ["BBB"]


def test_positions_match_a_plain_sort_over_many_partitions(spark):
    rnd = random.Random(7)
    values = [(f"t{i:05d}", rnd.choice([None, rnd.randint(-50, 50) / 7])) for i in range(3000)]
    df = spark.createDataFrame(values, "ticker string, v double").repartition(13)
    got = {r["ticker"]: r["position"] for r in with_position(df, [F.col("v").desc_nulls_last(), F.col("ticker")]).collect()}
    expected = sorted(values, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
    assert got == {t: i + 1 for i, (t, _) in enumerate(expected)}


def test_signal_disagreement_uses_one_aggregation(spark):
    g = gold(spark)
    out = rep.signal_disagreement(g).collect()
    assert all(r["max_signal"] != r["latest_signal"] for r in out)
