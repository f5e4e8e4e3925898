"""Bronze typing: landed text and doubles to the typed Bronze schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import naive_timestamp, utc_date
from marketlake.functions.numbers import whole_long

TYPED_COLUMNS = [
    "_seq",
    "snapshot",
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


def type_bronze(raw: DataFrame) -> DataFrame:
    """Cast landed bars to types, one row per input row.

    ``date`` becomes the UTC calendar date of the landed instant (offset honoured,
    UTC when absent); ``ingested_at`` a naive timestamp with its wall time;
    ``volume`` a long, with null or NaN giving null. Prices keep NaN. Text that
    does not parse, or a fractional volume, fails the job rather than silently
    turning into null. Extra provider columns are dropped.
    """
    return raw.select(
        F.col("_seq").cast("long").alias("_seq"),
        F.col("snapshot").cast("string").alias("snapshot"),
        F.col("ticker").cast("string").alias("ticker"),
        utc_date("date").alias("date"),
        F.col("open").cast("double").alias("open"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("close").cast("double").alias("close"),
        whole_long(F.col("volume").cast("double")).alias("volume"),
        F.col("dividends").cast("double").alias("dividends"),
        F.col("stock_splits").cast("double").alias("stock_splits"),
        naive_timestamp("ingested_at").alias("ingested_at"),
    )
