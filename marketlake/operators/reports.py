"""Per-ticker reports over Gold: summaries, rankings, recent slices and signals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.ordering import with_position

RECENT_COLUMNS = ["ticker", "date", "close", "daily_return_pct", "ma_7", "ma_30", "volatility_30"]
SUMMARY_COLUMNS = [
    "ticker",
    "latest_date",
    "latest_close",
    "avg_daily_return",
    "latest_ma7",
    "latest_ma30",
    "latest_volatility",
    "latest_volume_avg",
]


def as_of_date(as_of: dt.date | str | None) -> Column:
    """An as-of date literal; today's UTC date when not given."""
    if as_of is None:
        return F.lit(dt.datetime.now(dt.timezone.utc).date())
    if isinstance(as_of, str):
        return F.lit(dt.date.fromisoformat(as_of))
    return F.lit(as_of)


def latest_metrics(gold: DataFrame) -> DataFrame:
    """Per ticker: the greatest date and the all-time maxima of the 'latest' values.

    Each ``latest_*`` is an independent maximum over the ticker's history, not the
    value of its newest row (see ``latest_snapshot``); ``avg_daily_return`` is the
    unrounded mean of the non-null returns.
    """
    return gold.groupBy("ticker").agg(
        F.max("date").alias("latest_date"),
        F.max("close").alias("latest_close"),
        F.avg("daily_return_pct").alias("avg_daily_return"),
        F.max("ma_7").alias("latest_ma7"),
        F.max("ma_30").alias("latest_ma30"),
        F.max("volatility_30").alias("latest_volatility"),
        F.max("volume_avg_30").alias("latest_volume_avg"),
    )


def latest_snapshot(gold: DataFrame) -> DataFrame:
    """Per ticker: the values of its most recent Gold row, plus its mean return."""
    return gold.groupBy("ticker").agg(
        F.max("date").alias("latest_date"),
        F.max_by("close", "date").alias("latest_close"),
        F.avg("daily_return_pct").alias("avg_daily_return"),
        F.max_by("ma_7", "date").alias("latest_ma7"),
        F.max_by("ma_30", "date").alias("latest_ma30"),
        F.max_by("volatility_30", "date").alias("latest_volatility"),
        F.max_by("volume_avg_30", "date").alias("latest_volume_avg"),
    )


def trend_label(short: Column, long: Column) -> Column:
    """'Bullish' when the short average is strictly above the long one, else 'Bearish'."""
    return F.when(short > long, F.lit("Bullish")).otherwise(F.lit("Bearish"))


def trend_signal(summary: DataFrame) -> DataFrame:
    """Signal per ticker from a latest_metrics- or latest_snapshot-shaped summary."""
    return summary.select("ticker", trend_label(F.col("latest_ma7"), F.col("latest_ma30")).alias("signal"))


def signal_disagreement(gold: DataFrame) -> DataFrame:
    """Tickers whose signal from all-time maxima differs from the one of their newest row.

    Both readings come from one aggregation, so Gold is scanned once and no join is needed.
    """
    both = gold.groupBy("ticker").agg(
        trend_label(F.max("ma_7"), F.max("ma_30")).alias("max_signal"),
        trend_label(F.max_by("ma_7", "date"), F.max_by("ma_30", "date")).alias("latest_signal"),
    )
    return both.where(F.col("max_signal") != F.col("latest_signal"))


def top_movers(gold: DataFrame, places: int = 3) -> DataFrame:
    """Mean return and peak volatility (rounded), and the highest close, per ticker."""
    return gold.groupBy("ticker").agg(
        F.round(F.avg("daily_return_pct"), places).alias("avg_return"),
        F.round(F.max("volatility_30"), places).alias("volatility"),
        F.max("close").alias("latest_close"),
    )


def rank_by_return(summary: DataFrame) -> DataFrame:
    """Positions 1..n by mean return, best first, nulls last, then ticker."""
    ranked = with_position(
        summary.select("ticker", "avg_daily_return"),
        [F.col("avg_daily_return").desc_nulls_last(), F.col("ticker").asc()],
    )
    return ranked.select("ticker", "avg_daily_return", "position")


def summary_cards(gold: DataFrame, places: int = 3) -> DataFrame:
    """One card per ticker: its newest row, rounded mean return, position by return and trend signal."""
    cards = gold.groupBy("ticker").agg(
        F.max("date").alias("latest_date"),
        F.max_by("close", "date").alias("latest_close"),
        F.max_by("daily_return_pct", "date").alias("latest_return"),
        F.max_by("volatility_30", "date").alias("latest_volatility"),
        F.avg("daily_return_pct").alias("_mean"),
        trend_label(F.max_by("ma_7", "date"), F.max_by("ma_30", "date")).alias("signal"),
    )
    ranked = with_position(cards, [F.col("_mean").desc_nulls_last(), F.col("ticker").asc()])
    latest = ["latest_date", "latest_close", "latest_return", "latest_volatility"]
    return ranked.select("ticker", *latest, F.round("_mean", places).alias("avg_return"), "position", "signal")


def top_bottom_movers(movers: DataFrame, k: int = 3) -> DataFrame:
    """The k best and k worst tickers by rounded mean return; a ticker may be on both sides.

    Each side is a top-k (``TakeOrderedAndProject``): every task keeps its own k
    best, so only k rows per task travel.
    """
    cols = ["ticker", "avg_return", "volatility", "latest_close"]
    best = movers.orderBy(F.col("avg_return").desc_nulls_last(), F.col("ticker").asc()).limit(k)
    worst = movers.orderBy(F.col("avg_return").asc_nulls_last(), F.col("ticker").asc()).limit(k)

    def ranked(side: DataFrame, name: str, order: Column) -> DataFrame:
        window = Window.partitionBy("side").orderBy(order, F.col("ticker").asc())
        return side.withColumn("side", F.lit(name)).withColumn("rank", F.row_number().over(window).cast("int"))

    out = ranked(best, "best", F.col("avg_return").desc_nulls_last()).unionByName(
        ranked(worst, "worst", F.col("avg_return").asc_nulls_last())
    )
    return out.select("side", "rank", *cols)


def ordered_preview(gold: DataFrame, n: int = 5, ticker: str | None = None) -> DataFrame:
    """The first n Gold rows by (ticker, date), optionally for one exact ticker."""
    rows = gold if ticker is None else gold.where(F.col("ticker") == F.lit(ticker))
    first = rows.orderBy("ticker", "date").limit(n)
    window = Window.partitionBy(F.lit(1)).orderBy("ticker", "date")
    return first.select(F.row_number().over(window).cast("int").alias("position"), *gold.columns)


def recent_performance(gold: DataFrame, as_of: dt.date | str | None = None, days: int = 30) -> DataFrame:
    """Gold rows dated on or after as_of - days; no upper bound. Values keep full history."""
    cutoff = F.date_sub(as_of_date(as_of), days)
    return gold.where(F.col("date") >= cutoff).select(*RECENT_COLUMNS)


def recent_trading_days(gold: DataFrame, as_of: dt.date | str | None = None, n: int = 30) -> DataFrame:
    """Per ticker, the n latest rows dated on or before as_of (rows, not calendar days)."""
    upto = gold.where(F.col("date") <= as_of_date(as_of))
    window = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return upto.withColumn("_recent", F.row_number().over(window)).where(F.col("_recent") <= n).select(*RECENT_COLUMNS)


def ticker_recent_slice(
    gold: DataFrame, ticker: str, as_of: dt.date | str | None = None, days: int = 30
) -> DataFrame:
    """One ticker's recent rows (exact match), without the ticker column."""
    recent = recent_performance(gold.where(F.col("ticker") == F.lit(ticker)), as_of, days)
    return recent.drop("ticker")


def recent_top_movers(gold: DataFrame, as_of: dt.date | str | None = None, days: int = 30) -> DataFrame:
    """top_movers over each ticker's recent rows only."""
    cutoff = F.date_sub(as_of_date(as_of), days)
    return top_movers(gold.where(F.col("date") >= cutoff))


def extreme_moves(gold: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Daily returns larger than ``threshold`` times the ticker's volatility as of the day before.

    The previous row's 30-row volatility comes from a lag over the same
    ticker-by-date window as the Gold metrics, so no new shuffle is needed when
    it follows them.
    """
    previous = F.lag("volatility_30").over(Window.partitionBy("ticker").orderBy("date"))
    with_prev = gold.select("ticker", "date", "close", "daily_return_pct", previous.alias("previous_volatility"))
    ratio = F.abs(F.col("daily_return_pct")) / F.col("previous_volatility")
    return with_prev.where(F.col("previous_volatility") > 0).select(
        "ticker", "date", "close", "daily_return_pct", "previous_volatility", F.round(ratio, 4).alias("move_ratio")
    ).where(F.col("move_ratio") > threshold)


def volume_spikes(gold_with_volume: DataFrame, multiple: float = 3.0) -> DataFrame:
    """Bars whose volume exceeds ``multiple`` times the 30-row average volume as of the day before.

    Takes Gold rows joined with their Silver volume; the previous row's average
    comes from a lag over the same ticker-by-date window as the Gold metrics.
    """
    previous = F.lag("volume_avg_30").over(Window.partitionBy("ticker").orderBy("date"))
    rows = gold_with_volume.select("ticker", "date", "volume", previous.alias("previous_volume_avg"))
    ratio = F.col("volume") / F.col("previous_volume_avg")
    return rows.where(F.col("previous_volume_avg") > 0).select(
        "ticker", "date", "volume", "previous_volume_avg", F.round(ratio, 4).alias("volume_ratio")
    ).where(F.col("volume_ratio") > multiple)
