"""Silver to Gold: per-ticker rolling metrics over a date-ordered series.

Frames count rows, not days; a partial frame at the start of a series still gives
a value. Every window shares one partitioning (ticker) and one order (date), so
the plan needs a single shuffle and sort for all five metrics.

Scale note: the series of one ticker holds at most one row per calendar day and
offset, because Silver is unique per (ticker, date). Landing volume (the same bar
fetched again and again) is absorbed earlier, by deduplication keyed on
(ticker, date), which spreads even a very hot ticker across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.ordering import with_group_position
from marketlake.schemas import GOLD_COLUMNS

PLACES = 4


SERIES = ("ticker",)
# Rows before a row that any metric looks at: a 30-row frame plus the previous close.
LOOKBACK = 30


def _series(partition=SERIES, date: str = "date"):
    return Window.partitionBy(*partition).orderBy(date)


def add_daily_return(df: DataFrame, places: int = PLACES, partition=SERIES) -> DataFrame:
    """daily_return_pct = ((close - previous close) / previous close) * 100, rounded.

    Null on a ticker's first row. ``try_divide`` returns null instead of failing on
    a zero divisor, which valid Silver never has.
    """
    prev = F.lag("close").over(_series(partition))
    return df.withColumn("daily_return_pct", F.round(F.try_divide(F.col("close") - prev, prev) * F.lit(100), places))


def add_moving_averages(
    df: DataFrame, short: int = 7, long: int = 30, places: int = PLACES, partition=SERIES
) -> DataFrame:
    """ma_7 and ma_30: mean close of this row and up to 6 (29) rows before it."""
    series = _series(partition)
    return df.withColumns(
        {
            f"ma_{short}": F.round(F.avg("close").over(series.rowsBetween(-(short - 1), 0)), places),
            f"ma_{long}": F.round(F.avg("close").over(series.rowsBetween(-(long - 1), 0)), places),
        }
    )


def add_volatility(df: DataFrame, rows: int = 30, places: int = PLACES, partition=SERIES) -> DataFrame:
    """Sample stddev of the rounded daily returns over 30 rows; null below two values."""
    frame = _series(partition).rowsBetween(-(rows - 1), 0)
    return df.withColumn(f"volatility_{rows}", F.round(F.stddev_samp("daily_return_pct").over(frame), places))


def add_volume_average(df: DataFrame, rows: int = 30, places: int = PLACES, partition=SERIES) -> DataFrame:
    """Mean volume over 30 rows, as a double."""
    frame = _series(partition).rowsBetween(-(rows - 1), 0)
    return df.withColumn(f"volume_avg_{rows}", F.round(F.avg(F.col("volume").cast("double")).over(frame), places))


def select_gold_columns(df: DataFrame) -> DataFrame:
    return df.select(*GOLD_COLUMNS)


def all_metrics(rows: DataFrame, partition=SERIES) -> DataFrame:
    """The five metrics beside every row; other columns pass through."""
    out = add_daily_return(rows, partition=partition)
    out = add_moving_averages(out, partition=partition)
    out = add_volume_average(out, partition=partition)
    return add_volatility(out, partition=partition)


def gold_metrics(silver: DataFrame, series_block_rows: int | None = None) -> DataFrame:
    """One Gold row per Silver row. Tickers never affect each other.

    By default each ticker's series is one window partition, which is right
    when a series is bounded by its calendar (daily bars). With
    ``series_block_rows`` a series is instead cut into blocks of that many rows,
    each carrying the 30 rows before it, so no task ever holds more than
    ``series_block_rows + 30`` rows of one ticker; the results are identical.
    """
    rows = silver.select("ticker", "date", "close", "volume")
    if series_block_rows is None:
        return select_gold_columns(all_metrics(rows, SERIES))
    return select_gold_columns(_blocked_metrics(rows, series_block_rows))


def gold_metrics_with(silver: DataFrame, extra: list[str]) -> DataFrame:
    """Gold columns plus extra Silver columns carried through the same windows."""
    rows = silver.select("ticker", "date", "close", "volume", *[c for c in extra if c != "volume"])
    return all_metrics(rows, SERIES).select(*GOLD_COLUMNS, *extra)


def _blocked_metrics(rows: DataFrame, block_rows: int) -> DataFrame:
    if block_rows < LOOKBACK:
        raise ValueError(f"series_block_rows must be at least {LOOKBACK}")
    numbered = with_group_position(rows, ["ticker"], ["date"], name="_idx")
    block = F.floor((F.col("_idx") - 1) / F.lit(block_rows))
    own = numbered.withColumns({"_block": block, "_own": F.lit(True)})
    # The last LOOKBACK rows of every block are copied into the next block as context.
    halo = numbered.where(((F.col("_idx") - 1) % F.lit(block_rows)) >= F.lit(block_rows - LOOKBACK)).withColumns(
        {"_block": block + 1, "_own": F.lit(False)}
    )
    metrics = all_metrics(own.unionByName(halo), ("ticker", "_block"))
    return metrics.where(F.col("_own"))
