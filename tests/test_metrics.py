"""Gold rolling metrics on worked examples."""

from __future__ import annotations

import datetime as dt

from marketlake.operators.metrics import gold_metrics
from marketlake.schemas import GOLD_COLUMNS


def silver(spark, rows):
    return spark.createDataFrame(
        [(t, d, c, c, c, c, v) for t, d, c, v in rows],
        "ticker string, date date, open double, high double, low double, close double, volume long",
    )


def d(n):
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def test_worked_example(spark):
    rows = [
        ("AAA", d(1), 100.0, 1000),
        ("AAA", d(2), 110.0, 2000),
        ("AAA", d(3), 99.0, 3000),
        ("AAA", d(4), 99.0, 4001),
        ("BBB", d(1), 50.0, 10),
    ]
    got = {(r["ticker"], r["date"]): r for r in gold_metrics(silver(spark, rows)).collect()}
    a = [got[("AAA", d(i))] for i in range(1, 5)]
    assert [r["daily_return_pct"] for r in a] == [None, 10.0, -10.0, 0.0]
    assert [r["ma_7"] for r in a] == [100.0, 105.0, 103.0, 102.0]
    assert [r["ma_30"] for r in a] == [100.0, 105.0, 103.0, 102.0]
    assert [r["volatility_30"] for r in a] == [None, None, 14.1421, 10.0]
    assert [r["volume_avg_30"] for r in a] == [1000.0, 1500.0, 2000.0, 2500.25]
    b = got[("BBB", d(1))]
    assert (b["daily_return_pct"], b["ma_7"], b["volatility_30"], b["volume_avg_30"]) == (None, 50.0, None, 10.0)


def test_frames_count_rows_not_days(spark):
    # closes 1..31 on dates with calendar gaps
    rows = [("GAP", d(3 * i), float(i), 1) for i in range(1, 32)]
    last = gold_metrics(silver(spark, rows)).orderBy("date").collect()[-1]
    assert last["ma_7"] == 28.0 and last["ma_30"] == 16.5


def test_tickers_do_not_affect_each_other_and_survive_repartitioning(spark):
    one = [("AAA", d(i), 100.0 + i, 10 * i) for i in range(40)]
    two = [("BBB", d(i), 50.0 - i / 3, 5 * i) for i in range(40)]
    alone = sorted(gold_metrics(silver(spark, one)).collect())
    together = gold_metrics(silver(spark, one + two).repartition(7))
    assert sorted(together.where("ticker = 'AAA'").collect()) == alone
    assert together.count() == 80
    assert together.columns == GOLD_COLUMNS


def test_blocked_series_give_identical_gold(spark, odd_dir):
    from marketlake.plans.layers import silver_all_snapshots

    silver = silver_all_snapshots(spark, odd_dir)
    plain = sorted(gold_metrics(silver).collect())
    for block_rows in (30, 47, 400):
        assert sorted(gold_metrics(silver, series_block_rows=block_rows).collect()) == plain


def test_group_positions_match_a_plain_sort(spark):
    import random

    from marketlake.functions.ordering import with_group_position

    rnd = random.Random(5)
    rows = [("HOT" if rnd.random() < 0.7 else f"T{rnd.randint(0, 20)}", i) for i in range(4000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "ticker string, day long").repartition(9)
    got = {(r["ticker"], r["day"]): r["p"] for r in with_group_position(df, ["ticker"], ["day"], "p").collect()}
    expected = {}
    for t in {r[0] for r in rows}:
        for i, day in enumerate(sorted(d for x, d in rows if x == t)):
            expected[(t, day)] = i + 1
    assert got == expected
