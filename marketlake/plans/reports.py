"""Reports over the published Gold (built from every landed snapshot)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import reports as ops
from marketlake.operators.metrics import gold_metrics_with
from marketlake.operators.publishing import prepare_for_warehouse as shape
from marketlake.plans import sqlparts
from marketlake.plans.layers import gold_all_snapshots, silver_all_snapshots
from marketlake.sources.tables import bar_feed
from marketlake.sources.versions import read_version

GOLD = sqlparts.GOLD_ALL
SILVER = sqlparts.SILVER_ALL
TODAY_SQL = "CAST(timezone('UTC', now()) AS DATE)"

LATEST_METRICS_SQL = f"""
SELECT ticker, max(date) AS latest_date, max(close) AS latest_close, avg(daily_return_pct) AS avg_daily_return,
  max(ma_7) AS latest_ma7, max(ma_30) AS latest_ma30, max(volatility_30) AS latest_volatility,
  max(volume_avg_30) AS latest_volume_avg
FROM ({GOLD}) GROUP BY ticker
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT g.ticker, g.date AS latest_date, g.close AS latest_close, a.avg_daily_return,
  g.ma_7 AS latest_ma7, g.ma_30 AS latest_ma30, g.volatility_30 AS latest_volatility,
  g.volume_avg_30 AS latest_volume_avg
FROM ({GOLD}) g
JOIN (SELECT ticker, max(date) AS d, avg(daily_return_pct) AS avg_daily_return FROM ({GOLD}) GROUP BY ticker) a
  ON g.ticker = a.ticker AND g.date = a.d
"""

TOP_MOVERS_SQL = f"""
SELECT ticker, {sqlparts.round3('avg(daily_return_pct)')} AS avg_return,
  {sqlparts.round3('max(volatility_30)')} AS volatility, max(close) AS latest_close
FROM ({GOLD}) GROUP BY ticker
"""

RANK_BY_RETURN_SQL = f"""
SELECT ticker, avg_daily_return,
  row_number() OVER (ORDER BY avg_daily_return DESC NULLS LAST, ticker ASC) AS position
FROM ({LATEST_METRICS_SQL})
"""

TOP_BOTTOM_MOVERS_SQL = f"""
SELECT side, CAST(rank AS INTEGER) AS rank, ticker, avg_return, volatility, latest_close FROM (
  SELECT 'best' AS side, row_number() OVER (ORDER BY avg_return DESC NULLS LAST, ticker) AS rank, *
  FROM ({TOP_MOVERS_SQL})
  UNION ALL
  SELECT 'worst' AS side, row_number() OVER (ORDER BY avg_return ASC NULLS LAST, ticker) AS rank, *
  FROM ({TOP_MOVERS_SQL})
) WHERE rank <= 3
"""

ORDERED_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ticker, date) AS INTEGER) AS position, *
FROM ({GOLD}) ORDER BY ticker, date LIMIT 5
"""

RECENT_PERFORMANCE_SQL = f"""
SELECT ticker, date, close, daily_return_pct, ma_7, ma_30, volatility_30
FROM ({GOLD}) WHERE date >= {TODAY_SQL} - INTERVAL 30 DAY
"""

RECENT_TRADING_DAYS_SQL = f"""
SELECT ticker, date, close, daily_return_pct, ma_7, ma_30, volatility_30 FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS r
  FROM ({GOLD}) WHERE date <= {TODAY_SQL}
) WHERE r <= 30
"""

_MOST_LANDED_TICKER = "(SELECT ticker FROM bar_feed GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1)"

TICKER_RECENT_SLICE_SQL = f"""
SELECT date, close, daily_return_pct, ma_7, ma_30, volatility_30
FROM ({RECENT_PERFORMANCE_SQL}) WHERE ticker = {_MOST_LANDED_TICKER}
"""

RECENT_TOP_MOVERS_SQL = f"""
SELECT ticker, {sqlparts.round3('avg(daily_return_pct)')} AS avg_return,
  {sqlparts.round3('max(volatility_30)')} AS volatility, max(close) AS latest_close
FROM ({GOLD}) WHERE date >= {TODAY_SQL} - INTERVAL 30 DAY GROUP BY ticker
"""

TREND_SIGNAL_SQL = f"""
SELECT ticker, CASE WHEN latest_ma7 > latest_ma30 THEN 'Bullish' ELSE 'Bearish' END AS signal
FROM ({LATEST_METRICS_SQL})
"""

TREND_SIGNAL_LATEST_SQL = f"""
SELECT ticker, CASE WHEN latest_ma7 > latest_ma30 THEN 'Bullish' ELSE 'Bearish' END AS signal
FROM ({LATEST_SNAPSHOT_SQL})
"""

SIGNAL_DISAGREEMENT_SQL = f"""
SELECT m.ticker, m.signal AS max_signal, l.signal AS latest_signal
FROM ({TREND_SIGNAL_SQL}) m JOIN ({TREND_SIGNAL_LATEST_SQL}) l ON m.ticker = l.ticker
WHERE m.signal <> l.signal
"""

NEGATIVE_VOLUME_ROWS_SQL = f"SELECT ticker, date, volume, close FROM ({SILVER}) WHERE volume < 0"

ROWS_PER_TICKER_SQL = f"SELECT ticker, count(*) AS rows_count FROM ({SILVER}) GROUP BY ticker"

TABLE_ROW_COUNTS_SQL = f"""
SELECT 'silver' AS table_name, count(*) AS row_count FROM ({SILVER})
UNION ALL SELECT 'gold', count(*) FROM ({GOLD})
"""

PREPARE_FOR_WAREHOUSE_SQL = f"""
SELECT ticker AS "TICKER", strftime(date, '%Y-%m-%d') AS "DATE", close AS "CLOSE",
  daily_return_pct AS "DAILY_RETURN_PCT", ma_7 AS "MA_7", ma_30 AS "MA_30",
  volatility_30 AS "VOLATILITY_30", volume_avg_30 AS "VOLUME_AVG_30"
FROM ({GOLD})
"""


def _gold(spark: SparkSession, data_dir: str, warehouse: str | None) -> DataFrame:
    """The Gold that is published in ``warehouse``, or else Gold computed from every landed snapshot."""
    return read_version(spark, warehouse)["gold"] if warehouse else gold_all_snapshots(spark, data_dir)


EXTREME_MOVES_SQL = f"""
SELECT ticker, date, close, daily_return_pct, previous_volatility,
  {sqlparts.round4('abs(daily_return_pct) / previous_volatility')} AS move_ratio
FROM (SELECT *, lag(volatility_30) OVER (PARTITION BY ticker ORDER BY date) AS previous_volatility FROM ({GOLD}))
WHERE previous_volatility > 0 AND {sqlparts.round4('abs(daily_return_pct) / previous_volatility')} > 3
"""


def extreme_moves(spark: SparkSession, data_dir: str, threshold: float = 3.0, warehouse: str | None = None) -> DataFrame:
    """Gold rows whose return exceeds ``threshold`` times the prior 30-row volatility."""
    return ops.extreme_moves(_gold(spark, data_dir, warehouse), threshold)


VOLUME_SPIKES_SQL = f"""
SELECT ticker, date, volume, previous_volume_avg,
  {sqlparts.round4('volume / previous_volume_avg')} AS volume_ratio
FROM (
  SELECT g.ticker, g.date, s.volume,
    lag(g.volume_avg_30) OVER (PARTITION BY g.ticker ORDER BY g.date) AS previous_volume_avg
  FROM ({GOLD}) g JOIN ({SILVER}) s ON g.ticker = s.ticker AND g.date = s.date
)
WHERE previous_volume_avg > 0 AND {sqlparts.round4('volume / previous_volume_avg')} > 3
"""


def volume_spikes(spark: SparkSession, data_dir: str, multiple: float = 3.0) -> DataFrame:
    """Silver bars traded at more than ``multiple`` times their recent average volume.

    Gold is computed from Silver with the volume carried along, so no join is needed.
    """
    return ops.volume_spikes(gold_metrics_with(silver_all_snapshots(spark, data_dir), ["volume"]), multiple)


def latest_metrics(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per ticker: newest date, all-time maxima of the latest-looking values, mean return."""
    return ops.latest_metrics(_gold(spark, data_dir, warehouse)).select(*ops.SUMMARY_COLUMNS)


def latest_snapshot(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per ticker: the values of its most recent Gold row, plus its mean return."""
    return ops.latest_snapshot(_gold(spark, data_dir, warehouse)).select(*ops.SUMMARY_COLUMNS)


def top_movers(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per ticker: rounded mean daily return, rounded peak volatility and highest close."""
    return ops.top_movers(_gold(spark, data_dir, warehouse))


def rank_by_return(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Tickers ordered by mean daily return, best first, with an explicit gapless position."""
    return ops.rank_by_return(ops.latest_metrics(_gold(spark, data_dir, warehouse)))


def top_bottom_movers(spark: SparkSession, data_dir: str, k: int = 3, warehouse: str | None = None) -> DataFrame:
    """The k best and k worst tickers by rounded mean return (a ticker may be on both sides)."""
    return ops.top_bottom_movers(ops.top_movers(_gold(spark, data_dir, warehouse)), k)


def ordered_preview(spark: SparkSession, data_dir: str, n: int = 5, ticker: str | None = None, warehouse: str | None = None) -> DataFrame:
    """The first n Gold rows in ticker and date order, optionally for one ticker."""
    return ops.ordered_preview(_gold(spark, data_dir, warehouse), n, ticker)


def recent_performance(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, days: int = 30, warehouse: str | None = None
) -> DataFrame:
    """Gold rows dated on or after as_of minus days (default: today, 30), values from full history."""
    return ops.recent_performance(_gold(spark, data_dir, warehouse), as_of, days)


def recent_trading_days(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, n: int = 30, warehouse: str | None = None
) -> DataFrame:
    """Per ticker, the n latest Gold rows up to as_of, counted in rows rather than calendar days."""
    return ops.recent_trading_days(_gold(spark, data_dir, warehouse), as_of, n)


def most_landed_ticker(spark: SparkSession, data_dir: str) -> str | None:
    """The ticker with the most landed lines (ties to the smaller name): the usual subject."""
    row = (
        bar_feed(spark, data_dir)
        .groupBy("ticker")
        .count()
        .orderBy(F.col("count").desc(), F.col("ticker").asc())
        .first()
    )
    return None if row is None else row["ticker"]


def ticker_recent_slice(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = None,
    as_of: dt.date | str | None = None,
    days: int = 30,
    warehouse: str | None = None,
) -> DataFrame:
    """One ticker's recent Gold rows; by default the most landed ticker."""
    chosen = ticker if ticker is not None else most_landed_ticker(spark, data_dir)
    return ops.ticker_recent_slice(_gold(spark, data_dir, warehouse), chosen, as_of, days)


def recent_top_movers(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, days: int = 30, warehouse: str | None = None
) -> DataFrame:
    """top_movers computed over each ticker's recent Gold rows only."""
    return ops.recent_top_movers(_gold(spark, data_dir, warehouse), as_of, days)


def trend_signal(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bullish or Bearish per ticker from the all-time-maximum moving averages."""
    return ops.trend_signal(ops.latest_metrics(_gold(spark, data_dir, warehouse)))


def trend_signal_latest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bullish or Bearish per ticker from the moving averages of its newest Gold row."""
    return ops.trend_signal(ops.latest_snapshot(_gold(spark, data_dir, warehouse)))


def signal_disagreement(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Tickers whose signal differs between the all-time-maximum and the newest-row readings."""
    return ops.signal_disagreement(_gold(spark, data_dir, warehouse))


def negative_volume_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bars with negative volume, which the cleaning rules let through."""
    silver = silver_all_snapshots(spark, data_dir)
    return silver.where(F.col("volume") < 0).select("ticker", "date", "volume", "close")


def rows_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per ticker, to verify a load."""
    return silver_all_snapshots(spark, data_dir).groupBy("ticker").agg(F.count(F.lit(1)).alias("rows_count"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of Silver and Gold built from every snapshot; they always agree."""
    silver = silver_all_snapshots(spark, data_dir)
    gold = gold_all_snapshots(spark, data_dir)
    return silver.agg(F.lit("silver").alias("table_name"), F.count(F.lit(1)).alias("row_count")).unionByName(
        gold.agg(F.lit("gold").alias("table_name"), F.count(F.lit(1)).alias("row_count"))
    )


def prepare_for_warehouse(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Gold shaped for a warehouse load: upper-case column names and ISO date text."""
    return shape(_gold(spark, data_dir, warehouse))
