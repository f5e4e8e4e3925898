"""Schemas of the three layers and of the raw landing tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Bronze columns a price provider returns, as landed in a snapshot CSV (text or doubles).
BRONZE_COLUMNS = [
    "ticker",
    "date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "dividends",
    "stock_splits",
    "ingested_at",
]

# Column order of a landed CSV snapshot file.
SNAPSHOT_FILE_COLUMNS = [
    "date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "dividends",
    "stock_splits",
    "ticker",
    "ingested_at",
]

PRICE_COLUMNS = ["open", "high", "low", "close"]

# Columns that must be present (not null, not NaN) for a bar to be usable.
CRITICAL_COLUMNS = ["date", "open", "high", "low", "close", "volume", "ticker"]

# Columns that are zero on most days and are filled with 0 when missing.
CORPORATE_ACTION_COLUMNS = ["dividends", "stock_splits"]

# The landed feed as a table: one row per CSV line, with its line id and snapshot name.
RAW_BAR_SCHEMA = StructType(
    [
        StructField("_seq", LongType()),
        StructField("snapshot", StringType()),
        StructField("date", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("dividends", DoubleType()),
        StructField("stock_splits", DoubleType()),
        StructField("capital_gains", DoubleType()),
        StructField("ticker", StringType()),
        StructField("ingested_at", StringType()),
    ]
)

TYPED_BRONZE_SCHEMA = StructType(
    [
        StructField("_seq", LongType()),
        StructField("snapshot", StringType()),
        StructField("ticker", StringType()),
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("dividends", DoubleType()),
        StructField("stock_splits", DoubleType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

SILVER_COLUMNS = list(BRONZE_COLUMNS)

SILVER_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("dividends", DoubleType()),
        StructField("stock_splits", DoubleType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

GOLD_COLUMNS = [
    "ticker",
    "date",
    "close",
    "daily_return_pct",
    "ma_7",
    "ma_30",
    "volatility_30",
    "volume_avg_30",
]

GOLD_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("date", DateType()),
        StructField("close", DoubleType()),
        StructField("daily_return_pct", DoubleType()),
        StructField("ma_7", DoubleType()),
        StructField("ma_30", DoubleType()),
        StructField("volatility_30", DoubleType()),
        StructField("volume_avg_30", DoubleType()),
    ]
)

PROMPT_SCHEMA = StructType(
    [
        StructField("prompt_kind", StringType()),
        StructField("request_id", LongType()),
        StructField("system", StringType()),
        StructField("prompt", StringType()),
        StructField("max_tokens", IntegerType()),
    ]
)

REPLY_SCHEMA = StructType(
    [
        StructField("prompt_kind", StringType()),
        StructField("request_id", LongType()),
        StructField("reply", StringType()),
        StructField("error", StringType()),
    ]
)

__all__ = [
    "BRONZE_COLUMNS",
    "SNAPSHOT_FILE_COLUMNS",
    "PRICE_COLUMNS",
    "CRITICAL_COLUMNS",
    "CORPORATE_ACTION_COLUMNS",
    "RAW_BAR_SCHEMA",
    "TYPED_BRONZE_SCHEMA",
    "SILVER_COLUMNS",
    "SILVER_SCHEMA",
    "GOLD_COLUMNS",
    "GOLD_SCHEMA",
    "PROMPT_SCHEMA",
    "REPLY_SCHEMA",
]
