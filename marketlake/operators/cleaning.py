"""Bronze to Silver: keep the newest line per key, then drop and fix bad bars.

The order matters and is kept on purpose: deduplication runs before validation,
so a ticker-day whose newest line is bad disappears even if an older line was
good. ``rejection_reason`` labels every line with the first rule that removes it,
so the audit, the quarantine and Silver all come from the same labelling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_missing, is_positive
from marketlake.schemas import CORPORATE_ACTION_COLUMNS, CRITICAL_COLUMNS, PRICE_COLUMNS, SILVER_COLUMNS

KEY = ("ticker", "date")
# Newest line first: the later landing, then the later line within it.
NEWEST_FIRST = ("snapshot", "_seq")

REASON_SUPERSEDED = "superseded"
REASON_NULL = "null"
REASON_PRICE = "price"
REASON_RANGE = "range"


def _newest_rank(key: Sequence[str], newest_first: Sequence[str]) -> Column:
    window = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in newest_first])
    return F.row_number().over(window)


def keep_newest_line(
    df: DataFrame, key: Sequence[str] = KEY, newest_first: Sequence[str] = NEWEST_FIRST
) -> DataFrame:
    """Keep one line per key: the greatest by ``newest_first``. Null keys form one group.

    A ranking window with ``= 1`` lets Spark cut each group to one row before and
    after the shuffle, so a key landed many times does not travel many times.
    """
    return df.withColumn("_newest", _newest_rank(key, newest_first)).where("_newest = 1").drop("_newest")


def _type_of(df: DataFrame, name: str):
    return df.schema[name].dataType


def _has_critical_gap(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> Column:
    gaps = [is_missing(F.col(c), _type_of(df, c)) for c in columns]
    out = gaps[0]
    for gap in gaps[1:]:
        out = out | gap
    return out


def _all_prices_positive(columns: Sequence[str] = PRICE_COLUMNS) -> Column:
    out = is_positive(F.col(columns[0]))
    for c in columns[1:]:
        out = out & is_positive(F.col(c))
    return out


def _high_at_least_low() -> Column:
    return (F.col("high") >= F.col("low")) & ~F.isnan("high") & ~F.isnan("low")


def drop_critical_nulls(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Drop rows where any critical column is null or NaN."""
    return df.na.drop(how="any", subset=list(columns))


def fill_corporate_actions(df: DataFrame, columns: Sequence[str] = CORPORATE_ACTION_COLUMNS) -> DataFrame:
    """Set null or NaN dividends and split ratios to 0."""
    return df.na.fill(0.0, subset=list(columns))


def filter_positive_prices(df: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Keep rows whose four prices are all strictly above zero."""
    return df.where(_all_prices_positive(columns))


def filter_high_ge_low(df: DataFrame) -> DataFrame:
    """Keep rows with high >= low. Open and close are not checked against the range."""
    return df.where(_high_at_least_low())


def filter_nonnegative_volume(df: DataFrame) -> DataFrame:
    """Also reject negative volume, the check the cleaning rules describe but never apply."""
    return df.where(F.col("volume") >= F.lit(0))


def select_silver_columns(df: DataFrame) -> DataFrame:
    """The ten Silver columns in order; a missing column fails at analysis time."""
    return df.select(*SILVER_COLUMNS)


def clean_lines(
    typed: DataFrame,
    key: Sequence[str] = KEY,
    newest_first: Sequence[str] = NEWEST_FIRST,
    nonnegative_volume: bool = False,
) -> DataFrame:
    """Silver from typed Bronze lines: dedup, nulls, fill, prices, range, projection.

    Each line is judged before the shuffle and dropped after it, once it is known to be the
    newest. So prices that are only judged, as for Gold, do not travel.
    """
    judged = typed.withColumn("_passes", passes_rules_alone(typed))
    newest = fill_corporate_actions(keep_newest_line(judged, key, newest_first).where(F.col("_passes")))
    if nonnegative_volume:
        newest = filter_nonnegative_volume(newest)
    return select_silver_columns(newest)


def clean_newest_lines(newest: DataFrame, nonnegative_volume: bool = False) -> DataFrame:
    """Silver from lines that are already the newest of their key: every step but the first, without a shuffle."""
    out = drop_critical_nulls(newest)
    out = fill_corporate_actions(out)
    out = filter_positive_prices(out)
    out = filter_high_ge_low(out)
    if nonnegative_volume:
        out = filter_nonnegative_volume(out)
    return select_silver_columns(out)


def rejection_reason(
    typed: DataFrame,
    key: Sequence[str] = KEY,
    newest_first: Sequence[str] = NEWEST_FIRST,
    line_id: str = "_seq",
) -> DataFrame:
    """Add ``reason``: the first rule that keeps each line out of Silver, or null.

    'superseded' (a newer line of the same key exists), then 'null' (a critical
    value is null or NaN), 'price' (a price is not above zero), 'range'
    (high < low). Rows with a null reason are exactly the Silver rows.

    The newest line of each key is found with the limited ranking of
    ``keep_newest_line`` (one line per key per task survives the map side), and
    every line learns whether it is that line through a join on its unique
    ``line_id``. Neither step gathers all copies of a key into one task, however
    often a bar was landed.
    """
    newest_ids = keep_newest_line(typed, key, newest_first).select(F.col(line_id).alias("_newest_id"))
    marked = typed.join(newest_ids, typed[line_id] == newest_ids["_newest_id"], "left")
    reason = (
        F.when(F.col("_newest_id").isNull(), F.lit(REASON_SUPERSEDED))
        .when(_has_critical_gap(typed), F.lit(REASON_NULL))
        .when(~_all_prices_positive(), F.lit(REASON_PRICE))
        .when(~_high_at_least_low(), F.lit(REASON_RANGE))
    )
    return marked.withColumn("reason", reason).drop("_newest_id")


def passes_rules_alone(df: DataFrame) -> Column:
    """Would this line survive cleaning if it were the only line of its key?"""
    return ~_has_critical_gap(df) & _all_prices_positive() & _high_at_least_low()
