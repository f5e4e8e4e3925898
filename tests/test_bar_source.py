"""A provider read as a table is asked only for the tickers and dates a query wants."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from marketlake.sources.bar_source import register_bar_source

FIRST = dt.date(2026, 1, 1)


def _provider(log):
    """A made-up provider with 30 days per ticker that notes each request as a file."""

    def fetch(ticker, first, last):
        (log / f"{ticker}_{first}_{last}").touch()
        if ticker == "NONE":
            return None
        if ticker == "FAILS":
            raise ConnectionError("no answer")
        days = [FIRST + dt.timedelta(days=k) for k in range(30)]
        return pd.DataFrame({"date": days, "close": [float(k) for k in range(30)], "volume": [None, *range(29)]})

    return fetch


@pytest.fixture
def bars(spark, tmp_path):
    register_bar_source(spark, _provider(tmp_path), "test_bars")
    return lambda tickers: spark.read.format("test_bars").option("tickers", tickers).option("groupSize", 2).load()


def _asked(log):
    return sorted(path.name for path in log.iterdir())


def test_filters_reach_the_provider(bars, tmp_path):
    table = bars("AAA,BBB,CCC,DDD,NONE")
    found = table.where("ticker IN ('BBB', 'NONE') AND date > '2026-01-10' AND date <= '2026-01-12'").collect()
    assert [(row.ticker, row.date.day, row.close) for row in found] == [("BBB", 11, 10.0), ("BBB", 12, 11.0)]
    assert _asked(tmp_path) == ["BBB_2026-01-11_2026-01-12", "NONE_2026-01-11_2026-01-12"]


def test_whole_reads(bars, tmp_path):
    table = bars("AAA,BBB,AAA,,CCC")
    assert table.rdd.getNumPartitions() == 2
    assert table.count() == 90
    assert table.where("volume IS NULL").count() == 3
    assert set(_asked(tmp_path)) == {"AAA_None_None", "BBB_None_None", "CCC_None_None"}
    assert bars("").count() == 0
    assert bars("AAA").where("ticker = 'ZZZ'").count() == 0


def test_a_failing_provider_fails_the_query(bars):
    with pytest.raises(Exception, match="no answer"):
        bars("AAA,FAILS").collect()
