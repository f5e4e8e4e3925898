"""Jobs on the history of landings: bar versions over time, and compaction of the landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import history as ops
from marketlake.operators.cleaning import clean_lines
from marketlake.operators.typing import type_bronze
from marketlake.plans import sqlparts
from marketlake.session import fresh_dir
from marketlake.sources.tables import bar_feed

_SERIES = "(PARTITION BY ticker, date ORDER BY valid_from)"

SILVER_VERSION_HISTORY_SQL = f"""
WITH states AS (
  SELECT ticker, date, snapshot AS valid_from, CASE WHEN {sqlparts.GOOD_ALONE} THEN {{
    'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume,
    'dividends': CASE WHEN isnan(dividends) THEN 0 ELSE coalesce(dividends, 0) END,
    'stock_splits': CASE WHEN isnan(stock_splits) THEN 0 ELSE coalesce(stock_splits, 0) END}} END AS bar
  FROM ({sqlparts.TYPED_BRONZE}) WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date, snapshot ORDER BY _seq DESC) = 1),
changes AS (SELECT * FROM states QUALIFY bar IS DISTINCT FROM lag(bar) OVER {_SERIES}),
versions AS (SELECT *, lead(valid_from) OVER {_SERIES} AS valid_to FROM changes)
SELECT ticker, date, valid_from, valid_to, unnest(bar) FROM versions WHERE bar IS NOT NULL
"""

BRONZE_COMPACTION_SQL = f"""
WITH ranked AS (
  SELECT snapshot, date IS NOT NULL AND row_number() OVER (PARTITION BY ticker, date ORDER BY snapshot DESC, _seq DESC) = 1
    AS needed
  FROM ({sqlparts.TYPED_BRONZE}))
SELECT snapshot, count(*) AS lines, count(*) FILTER (needed) AS needed_lines, NOT bool_or(needed) AS archivable
FROM ranked GROUP BY snapshot
"""


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every Silver bar and when it was valid, so a backtest sees what was known then."""
    return ops.bar_versions(type_bronze(bar_feed(spark, data_dir)))


def _fingerprint(lines: DataFrame) -> tuple:
    """Row count and content hash of Silver built from landed lines, which are spread by bar before they are sorted."""
    silver = clean_lines(type_bronze(lines).repartition("ticker", "date"))
    return tuple(silver.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*silver.columns))).first())


def bronze_compaction(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the landed lines that Silver still depends on; report which snapshots can be archived.

    Fails when Silver built from the compacted lines differs from Silver built from all.
    The landed snapshots themselves are left as they are.
    """
    lines = bar_feed(spark, data_dir)
    path = f"{warehouse or fresh_dir(spark, 'warehouse')}/compacted_bronze"
    ops.needed_lines(lines).write.mode("overwrite").parquet(path)
    compacted = spark.read.schema(lines.schema).parquet(path)
    if _fingerprint(compacted) != _fingerprint(lines):
        raise ValueError(f"Silver changes when it is built from {path}")
    return ops.snapshot_needs(lines, compacted)
