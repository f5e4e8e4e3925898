"""Bronze typing and Silver cleaning on small, exact inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marketlake.operators.cleaning import (
    clean_lines,
    drop_critical_nulls,
    fill_corporate_actions,
    filter_high_ge_low,
    filter_positive_prices,
    keep_newest_line,
    rejection_reason,
    select_silver_columns,
)
from marketlake.operators.typing import type_bronze
from marketlake.schemas import SILVER_COLUMNS
from tests.rows import raw_frame, raw_line


def silver_of(spark, lines, **kw):
    return clean_lines(type_bronze(raw_frame(spark, lines)), **kw)


def keys(df):
    return sorted((r["ticker"], r["date"]) for r in df.collect())


NAN = float("nan")
#: One bar per ticker: what is odd about it, and whether Silver takes it.
TAPE = {
    "PLAIN": ({}, True),
    "FLAT": ({"open_": 4.0, "high": 4.0, "low": 4.0, "close": 4.0}, True),
    "SOLD": ({"volume": -20.0}, True),
    "IDLE": ({"volume": 0.0, "dividends": None, "stock_splits": NAN}, True),
    "UNSEEN": ({"volume": None}, False),
    "BLANK": ({"close": NAN}, False),
    "UNDATED": ({"date": None}, False),
    "FREE": ({"open_": 0.0}, False),
    "OWED": ({"low": -0.5}, False),
    "CROSSED": ({"high": 8.9}, False),
}


def test_which_bars_of_a_tape_reach_silver(spark):
    lines = [raw_line(k, ticker, **odd) for k, (ticker, (odd, _)) in enumerate(TAPE.items())]
    silver = silver_of(spark, lines)
    assert silver.columns == SILVER_COLUMNS
    rows = {r["ticker"]: r for r in silver.collect()}
    assert set(rows) == {ticker for ticker, (_, kept) in TAPE.items() if kept}
    assert (rows["IDLE"]["dividends"], rows["IDLE"]["stock_splits"], rows["SOLD"]["volume"]) == (0.0, 0.0, -20)


def test_higher_line_id_wins_a_duplicate_key(spark):
    lines = [raw_line(1, close=10.0), raw_line(2, close=12.0), raw_line(0, close=11.0)]
    assert [r["close"] for r in silver_of(spark, lines).collect()] == [12.0]


def test_bad_last_duplicate_removes_the_key(spark):
    lines = [raw_line(1, close=10.0), raw_line(2, close=None)]
    assert silver_of(spark, lines).count() == 0


def test_newer_snapshot_beats_larger_line_id(spark):
    lines = [
        raw_line(99, close=10.0, snapshot="raw/2026-01-03_00-00-00.csv"),
        raw_line(1, close=12.0, snapshot="raw/2026-02-03_00-00-00.csv"),
    ]
    assert [r["close"] for r in silver_of(spark, lines).collect()] == [12.0]


def test_utc_date_takes_the_offset_into_account(spark):
    lines = [
        raw_line(1, ticker="A", date="2026-01-02 00:00:00-05:00"),
        raw_line(2, ticker="B", date="2026-01-02 00:00:00+09:00"),
        raw_line(3, ticker="C", date="2026-01-02"),
        raw_line(4, ticker="D", date="2026-01-02T23:30:00Z"),
    ]
    got = {r["ticker"]: r["date"] for r in type_bronze(raw_frame(spark, lines)).collect()}
    assert got == {
        "A": dt.date(2026, 1, 2),
        "B": dt.date(2026, 1, 1),
        "C": dt.date(2026, 1, 2),
        "D": dt.date(2026, 1, 2),
    }


def test_same_day_with_two_offsets_gives_two_keys(spark):
    lines = [raw_line(1, date="2026-01-02 00:00:00-05:00"), raw_line(2, date="2026-01-02 00:00:00+09:00")]
    assert len(keys(silver_of(spark, lines))) == 2


def test_unparseable_date_fails_the_job(spark):
    with pytest.raises(Exception, match="cannot parse bar date"):
        type_bronze(raw_frame(spark, [raw_line(1, date="not a date")])).collect()


def test_volume_rules(spark):
    lines = [
        raw_line(1, ticker="W", volume=1000000.0),
        raw_line(2, ticker="N", volume=None),
        raw_line(3, ticker="X", volume=float("nan")),
        raw_line(4, ticker="M", volume=-5.0),
    ]
    typed = {r["ticker"]: r["volume"] for r in type_bronze(raw_frame(spark, lines)).collect()}
    assert typed == {"W": 1000000, "N": None, "X": None, "M": -5}
    assert keys(silver_of(spark, lines)) == [("M", dt.date(2026, 1, 2)), ("W", dt.date(2026, 1, 2))]
    assert keys(silver_of(spark, lines, nonnegative_volume=True)) == [("W", dt.date(2026, 1, 2))]


def test_fractional_volume_fails_the_job(spark):
    with pytest.raises(Exception, match="not a whole number"):
        type_bronze(raw_frame(spark, [raw_line(1, volume=1.5)])).collect()


def test_zero_and_nan_prices_are_dropped(spark):
    lines = [raw_line(1, ticker="Z", open_=0.0), raw_line(2, ticker="N", low=float("nan")), raw_line(3, ticker="OK")]
    assert [k[0] for k in keys(silver_of(spark, lines))] == ["OK"]


def test_equal_high_and_low_and_close_above_high_are_kept(spark):
    lines = [raw_line(1, ticker="EQ", high=10.0, low=10.0, close=10.0), raw_line(2, ticker="UP", close=50.0)]
    assert [k[0] for k in keys(silver_of(spark, lines))] == ["EQ", "UP"]


def test_missing_dividends_become_zero_and_fetch_time_may_stay_null(spark):
    lines = [raw_line(1, ticker="A", dividends=None, stock_splits=float("nan"), ingested_at=None)]
    row = silver_of(spark, lines).collect()[0]
    assert row["dividends"] == 0.0 and row["stock_splits"] == 0.0 and row["ingested_at"] is None


def test_word_and_numeric_tickers_stay_text(spark):
    lines = [raw_line(1, ticker="NA"), raw_line(2, ticker="0700"), raw_line(3, ticker="TRUE"), raw_line(4, ticker="na ")]
    assert sorted(k[0] for k in keys(silver_of(spark, lines))) == ["0700", "NA", "TRUE", "na "]


def test_rejection_reasons_follow_rule_order(spark):
    lines = [
        raw_line(1, ticker="A", close=10.0),
        raw_line(2, ticker="A", close=11.0),
        raw_line(3, ticker="B", close=None),
        raw_line(4, ticker="C", close=-1.0),
        raw_line(5, ticker="D", high=1.0, low=2.0, close=1.5, open_=1.5),
        raw_line(6, ticker="E"),
    ]
    labelled = rejection_reason(type_bronze(raw_frame(spark, lines)))
    got = {r["_seq"]: r["reason"] for r in labelled.collect()}
    assert got == {1: "superseded", 2: None, 3: "null", 4: "price", 5: "range", 6: None}


def test_nan_is_not_treated_as_positive(spark):
    row = raw_line(1, close=float("nan"))
    typed = type_bronze(raw_frame(spark, [row]))
    assert math.isnan(typed.collect()[0]["close"])
    assert filter_positive_prices(typed).count() == 0
