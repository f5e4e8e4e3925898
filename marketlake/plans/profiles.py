"""Profiles and audits of the landed feed and of Silver and Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import profiling as ops
from marketlake.operators.cleaning import rejection_reason
from marketlake.plans import sqlparts
from marketlake.plans.layers import (
    bronze_typed,
    gold_all_snapshots,
    newest_snapshot_name,
    silver_all_snapshots,
    snapshot_lines,
)
from marketlake.operators.typing import type_bronze
from marketlake.sources.tables import bar_feed

TYPED = sqlparts.TYPED_BRONZE
GOLD = sqlparts.GOLD_ALL
SILVER = sqlparts.SILVER_ALL
RAW_COLUMNS = [
    ("_seq", False),
    ("snapshot", False),
    ("date", False),
    ("open", True),
    ("high", True),
    ("low", True),
    ("close", True),
    ("volume", True),
    ("dividends", True),
    ("stock_splits", True),
    ("capital_gains", True),
    ("ticker", False),
    ("ingested_at", False),
]
SILVER_COLUMNS = [
    ("ticker", False),
    ("date", False),
    ("open", True),
    ("high", True),
    ("low", True),
    ("close", True),
    ("volume", False),
    ("dividends", True),
    ("stock_splits", True),
    ("ingested_at", False),
]


def _missing_sql(columns, source: str) -> str:
    parts = []
    for name, floating in columns:
        test = f"({name} IS NULL OR isnan({name}))" if floating else f"{name} IS NULL"
        parts.append(f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {test}) AS missing, count(*) AS rows FROM ({source})")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _missing_sql(RAW_COLUMNS, "SELECT * FROM bar_feed")
NULL_PROFILE_SILVER_SQL = _missing_sql(SILVER_COLUMNS, SILVER)

RETURN_DISTRIBUTION_SQL = f"""
SELECT ticker, count(daily_return_pct) AS n,
  {sqlparts.round3('avg(daily_return_pct)')} AS mean,
  {sqlparts.round3('stddev_samp(daily_return_pct)')} AS std,
  {sqlparts.round3('min(daily_return_pct)')} AS min,
  {sqlparts.round3('quantile_cont(daily_return_pct, 0.25)')} AS p25,
  {sqlparts.round3('quantile_cont(daily_return_pct, 0.5)')} AS p50,
  {sqlparts.round3('quantile_cont(daily_return_pct, 0.75)')} AS p75,
  {sqlparts.round3('max(daily_return_pct)')} AS max
FROM ({GOLD}) GROUP BY ticker
"""

NEWEST_LABELLED = sqlparts.labelled_lines(sqlparts.NEWEST_SNAPSHOT_LINES)

CLEANING_AUDIT_SQL = f"""
SELECT (SELECT max(snapshot) FROM bar_feed) AS snapshot, count(*) AS input_rows,
  count(*) FILTER (WHERE reason = 'superseded') AS removed_duplicates,
  count(*) FILTER (WHERE reason = 'null') AS removed_nulls,
  count(*) FILTER (WHERE reason IN ('price', 'range')) AS removed_invalid,
  count(*) FILTER (WHERE reason IS NULL) AS silver_rows
FROM ({NEWEST_LABELLED})
"""

BRONZE_QUARANTINE_SQL = f"""
SELECT _seq, snapshot, ticker, reason FROM ({sqlparts.labelled_lines(TYPED)}) WHERE reason IS NOT NULL
"""

DUPLICATE_BAR_KEYS_SQL = f"""
SELECT ticker, date, count(*) AS copies,
  count(DISTINCT (open, high, low, close, volume, dividends, stock_splits)) AS versions,
  count(DISTINCT snapshot) AS snapshots
FROM ({TYPED}) WHERE date IS NOT NULL GROUP BY ticker, date HAVING count(*) > 1
"""

KEYS_LOST_TO_BAD_LAST_LINE_SQL = f"""
SELECT ticker, date, count(*) AS lines, count(*) FILTER (WHERE good) AS good_lines FROM (
  SELECT *, {sqlparts.GOOD_ALONE} AS good,
    row_number() OVER (PARTITION BY ticker, date ORDER BY snapshot DESC, _seq DESC) AS rn
  FROM ({TYPED}) WHERE date IS NOT NULL
) GROUP BY ticker, date
HAVING count(*) FILTER (WHERE good) > 0 AND NOT bool_or(rn = 1 AND good)
"""

UTC_DATE_SHIFT_AUDIT_SQL = f"""
SELECT "offset", count(*) AS rows, count(*) FILTER (WHERE utc_date <> local_date) AS shifted FROM (
  SELECT CASE WHEN regexp_matches(b.date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}')
              THEN regexp_extract(b.date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?(.*)$', 3)
              ELSE 'none' END AS "offset",
    CAST(substr(b.date, 1, 10) AS DATE) AS local_date, t.date AS utc_date
  FROM bar_feed b JOIN ({TYPED}) t ON b._seq = t._seq
  WHERE b.date IS NOT NULL
) GROUP BY "offset"
"""

SNAPSHOT_PROFILE_SQL = f"""
SELECT snapshot, count(*) AS lines, count(DISTINCT ticker) AS tickers, min(date) AS min_date, max(date) AS max_date,
  count(*) - count(DISTINCT (ticker, date)) AS repeated_lines
FROM ({TYPED}) GROUP BY snapshot
"""

TICKER_COVERAGE_SQL = f"""
SELECT s.ticker, s.first_date, s.last_date, s.rows, coalesce(c.snapshots, 0) AS snapshots FROM (
  SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS rows FROM ({SILVER}) GROUP BY ticker
) s LEFT JOIN (SELECT ticker, count(DISTINCT snapshot) AS snapshots FROM bar_feed GROUP BY ticker) c
ON s.ticker = c.ticker
"""

SNAPSHOT_REVISIONS_SQL = f"""
SELECT ticker, date, snapshot, previous_snapshot, previous_close, close FROM (
  SELECT ticker, date, snapshot, close,
    lag(snapshot) OVER (PARTITION BY ticker, date ORDER BY snapshot) AS previous_snapshot,
    lag(close) OVER (PARTITION BY ticker, date ORDER BY snapshot) AS previous_close
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date, snapshot ORDER BY _seq DESC) AS r
    FROM ({TYPED}) WHERE date IS NOT NULL
  ) WHERE r = 1
) WHERE previous_snapshot IS NOT NULL AND close IS DISTINCT FROM previous_close
"""

BACKFILLED_BARS_SQL = f"""
WITH k AS (SELECT DISTINCT ticker, snapshot, date FROM ({TYPED}) WHERE date IS NOT NULL),
h AS (
  SELECT a.ticker, a.snapshot, min(b.date) AS history_least
  FROM (SELECT DISTINCT ticker, snapshot FROM k) a JOIN k b ON a.ticker = b.ticker AND b.snapshot < a.snapshot
  GROUP BY a.ticker, a.snapshot
)
SELECT k.ticker, k.snapshot, count(*) AS late_dates, min(k.date) AS earliest
FROM k JOIN h ON k.ticker = h.ticker AND k.snapshot = h.snapshot
WHERE k.date < h.history_least GROUP BY k.ticker, k.snapshot
"""

RUN_SUMMARY_HISTORY_SQL = f"""
SELECT snapshot, count(*) AS rows_ingested, count(DISTINCT ticker) AS tickers,
  count(*) FILTER (WHERE reason IS NULL) AS silver_rows, count(*) FILTER (WHERE reason IS NULL) AS gold_rows,
  min(ingested_at) AS ingested_from, max(ingested_at) AS ingested_to
FROM ({sqlparts.labelled_lines(TYPED, partition='snapshot, ticker, date', order='_seq DESC')}) GROUP BY snapshot
"""


QUARANTINE_BY_REASON_SQL = f"""
SELECT snapshot, reason, count(*) AS lines FROM ({sqlparts.labelled_lines(TYPED)}) WHERE reason IS NOT NULL
GROUP BY snapshot, reason
"""

STALE_TICKERS_SQL = f"""
SELECT ticker, last_date, feed_last_date, CAST(feed_last_date - last_date AS INTEGER) AS lag_days FROM (
  SELECT ticker, max(date) AS last_date, (SELECT max(date) FROM ({SILVER})) AS feed_last_date
  FROM ({SILVER}) GROUP BY ticker
) WHERE feed_last_date - last_date > 5
"""


SNAPSHOT_COVERAGE_GAPS_SQL = f"""
WITH k AS (SELECT DISTINCT ticker, snapshot, date FROM ({TYPED}) WHERE date IS NOT NULL),
s AS (
  SELECT ticker, snapshot, min(date) AS lo, max(date) AS hi,
    lag(snapshot) OVER (PARTITION BY ticker ORDER BY snapshot) AS previous_snapshot,
    lag(min(date)) OVER (PARTITION BY ticker ORDER BY snapshot) AS prev_lo,
    lag(max(date)) OVER (PARTITION BY ticker ORDER BY snapshot) AS prev_hi
  FROM k GROUP BY ticker, snapshot
)
SELECT s.ticker, s.snapshot, s.previous_snapshot, count(*) AS lost_dates, min(p.date) AS first_lost
FROM s JOIN k p ON p.ticker = s.ticker AND p.snapshot = s.previous_snapshot
WHERE p.date BETWEEN greatest(s.lo, s.prev_lo) AND least(s.hi, s.prev_hi)
  AND NOT EXISTS (SELECT 1 FROM k c WHERE c.ticker = s.ticker AND c.snapshot = s.snapshot AND c.date = p.date)
GROUP BY s.ticker, s.snapshot, s.previous_snapshot
"""


def snapshot_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and snapshot: dates its previous snapshot carried in their common range that it lacks."""
    return ops.snapshot_coverage_gaps(bronze_typed(spark, data_dir))


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and reason, the lines kept out of Silver: feed quality over time."""
    return ops.quarantine_by_reason(labelled_lines(spark, data_dir))


def stale_tickers(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """Tickers whose Silver history stops more than ``days`` before the feed's newest date."""
    return ops.stale_tickers(silver_all_snapshots(spark, data_dir), days)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in double columns) of every raw feed column."""
    return ops.missing_counts(bar_feed(spark, data_dir))


def null_profile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every Silver column; only ingested_at may have any."""
    return ops.missing_counts(silver_all_snapshots(spark, data_dir))


def return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: count, mean, sample std, min, exact quartiles and max of daily returns, to 3 places."""
    return ops.return_distribution(gold_all_snapshots(spark, data_dir))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: daily-return quartiles from a mergeable sketch, cheap at any scale, with the exact count."""
    return ops.return_quantiles_approx(gold_all_snapshots(spark, data_dir))


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the feed with sketch estimates of distinct tickers and ticker-dates."""
    return ops.distinct_keys_approx(bronze_typed(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the newest snapshot removed by deduplication, null handling and validation."""
    raw = bar_feed(spark, data_dir)
    name = newest_snapshot_name(raw)
    labelled = rejection_reason(type_bronze(snapshot_lines(raw, name)))
    return ops.cleaning_audit(labelled, name)


def labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed line with the reason it stays out of Silver (null for Silver rows)."""
    return rejection_reason(bronze_typed(spark, data_dir))


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-dates landed more than once: copies, distinct versions and snapshots per key."""
    return ops.duplicate_bar_keys(bronze_typed(spark, data_dir))


def keys_lost_to_bad_last_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-dates missing from Silver because their newest line failed while an older one was valid."""
    return ops.keys_lost_to_bad_last_line(bronze_typed(spark, data_dir))


def utc_date_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed offset: lines, and lines whose UTC date differs from the written local date."""
    return ops.utc_date_shift_audit(bar_feed(spark, data_dir))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: lines, tickers, bar date range and lines that repeat a ticker-date."""
    return ops.snapshot_profile(bronze_typed(spark, data_dir))


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Silver ticker: first and last date, rows, and how many snapshots carried it."""
    return ops.ticker_coverage(silver_all_snapshots(spark, data_dir), bar_feed(spark, data_dir))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose close changed from the previous snapshot that carried them: late corrections."""
    return ops.snapshot_revisions(bronze_typed(spark, data_dir))


def backfilled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots that brought dates older than a ticker's earlier history, such as a longer period landing later."""
    return ops.backfilled_bars(bronze_typed(spark, data_dir))


def run_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: lines, tickers, Silver and Gold rows of refreshing it alone, fetch times."""
    labelled = rejection_reason(bronze_typed(spark, data_dir), key=("snapshot", "ticker", "date"), newest_first=("_seq",))
    return ops.run_summary_history(labelled)
