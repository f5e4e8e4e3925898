"""Physical plans: filters reach the scan, columns are pruned, no Python in core jobs."""

from __future__ import annotations

import re

from marketlake.plans import layers, profiles, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_snapshot_filter_and_pruning_reach_the_scan(spark, sf_small):
    text = plan_text(layers.gold_daily_metrics(spark, sf_small))
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot," in text
    assert "dividends" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_gold_needs_one_shuffle_on_ticker_after_deduplication(spark, sf_small):
    text = plan_text(layers.gold_all_snapshots(spark, sf_small))
    assert len(re.findall(r"hashpartitioning\(ticker#\d+, \d+\)", text)) == 1
    assert len(re.findall(r"hashpartitioning\(ticker#\d+, date#\d+, \d+\)", text)) == 1
    assert "WindowGroupLimit" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_prices_that_are_only_judged_do_not_travel_to_gold(spark, sf_small):
    text = layers.gold_all_snapshots(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    kept = next(line for line in text.split("WindowGroupLimit")[1].splitlines() if "Project [" in line)
    assert re.search(r"\bclose#\d+[,\]]", kept)
    assert not re.search(r"\b(open|high|low)#\d+[,\]]", kept)


def test_coverage_gaps_read_the_feed_once_and_join_nothing(spark, sf_small):
    text = plan_text(profiles.snapshot_coverage_gaps(spark, sf_small))
    assert "Join" not in text and text.count("FileScan") == 1


def test_reports_stay_in_the_jvm(spark, sf_small):
    for df in (reports.latest_metrics(spark, sf_small), reports.signal_disagreement(spark, sf_small)):
        text = plan_text(df)
        assert "Python" not in text
