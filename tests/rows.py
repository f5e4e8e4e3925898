"""Builders for small inputs used across the tests.

All bars, tickers and snapshot names built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from marketlake.schemas import RAW_BAR_SCHEMA

RAW_COLUMNS = RAW_BAR_SCHEMA.fieldNames()


def raw_line(
    seq,
    ticker="AAA",
    date="2026-01-02",
    open_=10.0,
    high=11.0,
    low=9.0,
    close=10.5,
    volume=1000.0,
    dividends=0.0,
    stock_splits=0.0,
    snapshot="raw/2026-01-03_00-00-00.csv",
    ingested_at="2026-01-03 00:00:00.000001",
):
    return (seq, snapshot, date, open_, high, low, close, volume, dividends, stock_splits, None, ticker, ingested_at)


def raw_frame(spark, lines):
    return spark.createDataFrame(lines, RAW_BAR_SCHEMA)


def day(n: int) -> str:
    return (dt.date(2026, 1, 1) + dt.timedelta(days=n)).isoformat()
