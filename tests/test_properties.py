"""Silver and Gold against a plain-Python restatement, on random feeds with odd rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators.cleaning import clean_lines
from marketlake.operators.metrics import gold_metrics
from marketlake.operators.typing import type_bronze
from tests.rows import raw_frame, raw_line

PRICES = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.just(-3.0), st.floats(1.0, 500.0).map(lambda x: round(x, 2)))
LINE = st.tuples(
    st.sampled_from(["AAA", "BBB", "NA"]),
    st.integers(0, 12),
    st.sampled_from(["", " 00:00:00-05:00", " 00:00:00+09:00"]),
    st.sampled_from(["raw/2026-01-01_00-00-00.csv", "raw/2026-02-01_00-00-00.csv"]),
    PRICES,
    st.floats(1.0, 500.0).map(lambda x: round(x, 2)),
    st.one_of(st.none(), st.integers(-5, 10**6).map(float)),
)


def to_date(text):
    day = dt.date.fromisoformat(text[:10])
    return day - dt.timedelta(days=1) if text.endswith("+09:00") else day


def missing(x):
    return x is None or (isinstance(x, float) and math.isnan(x))


def brute_silver(lines):
    newest = {}
    for seq, snap, date, o, h, l, c, v, dv, sp, cg, t, ing in lines:
        key = (t, to_date(date))
        if key not in newest or (snap, seq) > (newest[key][1], newest[key][0]):
            newest[key] = (seq, snap, date, o, h, l, c, v, dv, sp, cg, t, ing)
    out = {}
    for key, (seq, snap, date, o, h, l, c, v, *_rest) in newest.items():
        if any(missing(x) for x in (o, h, l, c, v)):
            continue
        if not (o > 0 and h > 0 and l > 0 and c > 0 and h >= l):
            continue
        out[key] = (c, int(v))
    return out


def r4(x):
    return None if x is None else float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def brute_gold(silver):
    out = {}
    for ticker in {k[0] for k in silver}:
        series = sorted((d, c, v) for (t, d), (c, v) in silver.items() if t == ticker)
        returns = []
        for i, (d, c, v) in enumerate(series):
            prev = series[i - 1][1] if i else None
            ret = None if prev is None else r4(((c - prev) / prev) * 100)
            returns.append(ret)
            window = [x for x in returns[max(0, i - 29) : i + 1] if x is not None]
            if len(window) >= 2:
                mean = sum(window) / len(window)
                vol = r4(math.sqrt(sum((x - mean) ** 2 for x in window) / (len(window) - 1)))
            else:
                vol = None
            closes30 = [s[1] for s in series[max(0, i - 29) : i + 1]]
            out[(ticker, d)] = (ret, vol, r4(sum(closes30) / len(closes30)))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=40))
def test_silver_and_gold_match_a_plain_restatement(spark, drawn):
    lines = []
    for i, (ticker, day, offset, snap, close, high_pad, volume) in enumerate(drawn):
        date = (dt.date(2026, 1, 1) + dt.timedelta(days=day)).isoformat() + offset
        high = None if missing(close) else max(close, 1.0) + high_pad
        lines.append(raw_line(i, ticker, date, 5.0, high if high is not None else 9.0, 1.0, close, volume, snapshot=snap))
    silver = clean_lines(type_bronze(raw_frame(spark, lines)))
    got = {(r["ticker"], r["date"]): (r["close"], r["volume"]) for r in silver.collect()}
    expected = brute_silver(lines)
    assert got == expected
    gold = {(r["ticker"], r["date"]): (r["daily_return_pct"], r["volatility_30"], r["ma_30"]) for r in gold_metrics(silver).collect()}
    want = brute_gold(expected)
    assert set(gold) == set(want)
    for key, (ret, vol, ma) in want.items():
        g = gold[key]
        assert g[0] == ret and g[2] == ma
        assert (g[1] is None) == (vol is None) and (vol is None or abs(g[1] - vol) <= 1e-4)
