"""Shared SQL fragments for the equivalent SQL of the jobs (DuckDB dialect).

They restate each layer declaratively over the raw tables, registered as views
under their own names, so a job can be checked against an independent engine.
"""

from __future__ import annotations


def round4(expr: str) -> str:
    """Round half away from zero on the shortest decimal text of a double."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE)"


def round3(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE)"


def left_sum_mean(list_expr: str) -> str:
    """Mean of a list summed left to right, like a row-frame window average."""
    return f"(list_reduce({list_expr}, lambda a, b: a + b) / len({list_expr}))"


TYPED_BRONZE = """
SELECT _seq, snapshot, ticker,
  CASE WHEN date IS NULL THEN NULL
       WHEN regexp_matches(date, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
         THEN CAST(timezone('UTC', CAST(date AS TIMESTAMPTZ)) AS DATE)
       ELSE CAST(CAST(date AS TIMESTAMP) AS DATE) END AS date,
  open, high, low, close,
  CASE WHEN volume IS NULL OR isnan(volume) THEN NULL ELSE CAST(volume AS BIGINT) END AS volume,
  dividends, stock_splits,
  CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM bar_feed
"""


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


REASON = f"""
CASE WHEN rn > 1 THEN 'superseded'
     WHEN ticker IS NULL OR date IS NULL OR volume IS NULL
       OR {_missing('open')} OR {_missing('high')} OR {_missing('low')} OR {_missing('close')} THEN 'null'
     WHEN NOT (open > 0 AND high > 0 AND low > 0 AND close > 0) THEN 'price'
     WHEN high < low THEN 'range'
END
"""

GOOD_ALONE = f"""
(ticker IS NOT NULL AND date IS NOT NULL AND volume IS NOT NULL
 AND NOT {_missing('open')} AND NOT {_missing('high')} AND NOT {_missing('low')} AND NOT {_missing('close')}
 AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low)
"""


def labelled_lines(source: str, partition: str = "ticker, date", order: str = "snapshot DESC, _seq DESC") -> str:
    """Lines of ``source`` with their rejection reason (null for Silver rows)."""
    return f"""
SELECT *, {REASON} AS reason FROM (
  SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY {order}) AS rn FROM ({source})
)
"""


def silver_from(source: str, partition: str = "ticker, date", order: str = "snapshot DESC, _seq DESC") -> str:
    return f"""
SELECT ticker, date, open, high, low, close, volume,
  CASE WHEN {_missing('dividends')} THEN 0.0 ELSE dividends END AS dividends,
  CASE WHEN {_missing('stock_splits')} THEN 0.0 ELSE stock_splits END AS stock_splits,
  ingested_at
FROM ({labelled_lines(source, partition, order)}) WHERE reason IS NULL
"""


NEWEST_SNAPSHOT_LINES = f"SELECT * FROM ({TYPED_BRONZE}) WHERE snapshot = (SELECT max(snapshot) FROM bar_feed)"

SILVER_ALL = silver_from(TYPED_BRONZE)
SILVER_NEWEST = silver_from(NEWEST_SNAPSHOT_LINES)


def gold_from(silver: str) -> str:
    frame30 = "(PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"
    frame7 = "(PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return f"""
SELECT ticker, date, close, daily_return_pct,
  {round4(left_sum_mean('c7'))} AS ma_7,
  {round4(left_sum_mean('c30'))} AS ma_30,
  {round4(f'stddev_samp(daily_return_pct) OVER {frame30}')} AS volatility_30,
  {round4(left_sum_mean('v30'))} AS volume_avg_30
FROM (
  SELECT ticker, date, close,
    {round4('((close - lag(close) OVER (PARTITION BY ticker ORDER BY date)) / lag(close) OVER (PARTITION BY ticker ORDER BY date)) * 100')} AS daily_return_pct,
    list(close) OVER {frame7} AS c7,
    list(close) OVER {frame30} AS c30,
    list(CAST(volume AS DOUBLE)) OVER {frame30} AS v30
  FROM ({silver})
)
"""


GOLD_ALL = gold_from(SILVER_ALL)
GOLD_NEWEST = gold_from(SILVER_NEWEST)
