"""Data-quality profiles and audits of the landed feed and the published layers.

Each profile is one aggregation (or a ranking window followed by an aggregation
on the same keys, which reuses the window's shuffle). None of them gathers a
group's rows into a list: counts, minima and sketches are combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import local_date, utc_date, utc_offset_label
from marketlake.functions.numbers import is_missing
from marketlake.operators.cleaning import (
    REASON_NULL,
    keep_newest_line,
    REASON_PRICE,
    REASON_RANGE,
    REASON_SUPERSEDED,
    passes_rules_alone,
)


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: nulls (and NaN for floating columns) and the row count."""
    columns = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(F.col(c), df.schema[c].dataType)).alias(f"m{i}") for i, c in enumerate(columns)],
    )
    stacked = ", ".join(f"'{c}', m{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, missing)", "rows")


def return_distribution(gold: DataFrame, places: int = 3) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of daily returns.

    ``percentile`` keeps a value-to-count map per group, so its memory is bounded
    by the distinct returns of one ticker's series, not by the data volume.
    """
    r = F.col("daily_return_pct")

    def rnd(c):
        return F.round(c, places)

    return gold.groupBy("ticker").agg(
        F.count(r).alias("n"),
        rnd(F.avg(r)).alias("mean"),
        rnd(F.stddev_samp(r)).alias("std"),
        rnd(F.min(r)).alias("min"),
        rnd(F.percentile(r, 0.25)).alias("p25"),
        rnd(F.percentile(r, 0.5)).alias("p50"),
        rnd(F.percentile(r, 0.75)).alias("p75"),
        rnd(F.max(r)).alias("max"),
    )


def return_quantiles_approx(gold: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch; rank error about n / accuracy."""
    r = F.col("daily_return_pct")
    q = gold.where(r.isNotNull()).groupBy("ticker").agg(
        F.count(r).alias("n"),
        F.percentile_approx(r, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select("ticker", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def distinct_keys_approx(typed: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Exact row count and HyperLogLog estimates of distinct tickers and ticker-dates.

    DataSketches HLL sketches with 2^16 buckets have a relative standard error
    of about 0.4%, are merged map-side, and are exact while a count is small. A
    ticker-date is hashed to 64 bits first; a null date hashes as the ticker
    alone, so it counts as one value per ticker.
    """
    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))

    return typed.agg(
        F.count(F.lit(1)).alias("rows"),
        estimate(F.col("ticker")).alias("tickers"),
        estimate(F.xxhash64("ticker", "date")).alias("keys"),
    )


def cleaning_audit(labelled: DataFrame, snapshot: str) -> DataFrame:
    """Lines removed by each cleaning stage of one snapshot; the counts add up."""
    reason = F.col("reason")
    return labelled.agg(
        F.lit(snapshot).alias("snapshot"),
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(reason == REASON_SUPERSEDED).alias("removed_duplicates"),
        F.count_if(reason == REASON_NULL).alias("removed_nulls"),
        F.count_if(reason.isin(REASON_PRICE, REASON_RANGE)).alias("removed_invalid"),
        F.count_if(reason.isNull()).alias("silver_rows"),
    )


def quarantine(labelled: DataFrame) -> DataFrame:
    """Every line that does not supply a Silver row, with the first reason."""
    return labelled.where(F.col("reason").isNotNull()).select("_seq", "snapshot", "ticker", "reason")


def _version() -> F.Column:
    return F.struct("open", "high", "low", "close", "volume", "dividends", "stock_splits")


def duplicate_bar_keys(typed: DataFrame) -> DataFrame:
    """Ticker-dates landed more than once: copies, distinct versions and snapshots."""
    dated = typed.where(F.col("date").isNotNull())
    keys = dated.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(_version()).alias("versions"),
        F.count_distinct("snapshot").alias("snapshots"),
    )
    return keys.where(F.col("copies") > 1)


def keys_lost_to_bad_last_line(typed: DataFrame) -> DataFrame:
    """Ticker-dates absent from Silver although an older line would have passed alone.

    The newest line of a key decides whether the key reaches Silver, so one
    aggregation on (ticker, date) answers it: line counts, lines that pass alone,
    and whether the newest line (greatest snapshot, then line id) passes. All
    three combine map-side, so many copies of one key never meet in one task.
    """
    dated = typed.where(F.col("date").isNotNull())
    flagged = dated.withColumn("_good", passes_rules_alone(dated))
    keys = flagged.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_good").alias("good_lines"),
        F.max_by("_good", F.struct("snapshot", "_seq")).alias("_kept"),
    )
    return keys.where(~F.col("_kept") & (F.col("good_lines") > 0)).select("ticker", "date", "lines", "good_lines")


def utc_date_shift_audit(raw: DataFrame) -> DataFrame:
    """Per landed offset: lines, and lines whose UTC date differs from the written date."""
    dated = raw.where(F.col("date").isNotNull())
    labelled = dated.select(
        utc_offset_label("date").alias("offset"),
        (utc_date("date") != local_date("date")).alias("_shifted"),
    )
    return labelled.groupBy("offset").agg(F.count(F.lit(1)).alias("rows"), F.count_if("_shifted").alias("shifted"))


def snapshot_profile(typed: DataFrame) -> DataFrame:
    """Per snapshot: lines, tickers, bar date range and lines repeating a ticker-date."""
    per = typed.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("ticker").alias("tickers"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct(F.struct("ticker", "date")).alias("_keys"),
    )
    return per.select(
        "snapshot", "lines", "tickers", "min_date", "max_date", (F.col("lines") - F.col("_keys")).alias("repeated_lines")
    )


def ticker_coverage(silver: DataFrame, raw: DataFrame) -> DataFrame:
    """Per Silver ticker: first and last date, rows, and snapshots that carried it.

    Both sides are already one row per ticker when they meet, so the join moves
    per-ticker summaries, never bars.
    """
    spans = silver.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows")
    )
    carried = raw.select("ticker", "snapshot").distinct().groupBy("ticker").agg(F.count(F.lit(1)).alias("snapshots"))
    return spans.join(carried, "ticker", "left").select(
        "ticker", "first_date", "last_date", "rows", F.coalesce("snapshots", F.lit(0)).alias("snapshots")
    )


def snapshot_revisions(typed: DataFrame) -> DataFrame:
    """Bars whose close changed from the previous snapshot that carried them.

    A bar's version in a snapshot is its newest line there (a limited ranking).
    The previous one comes from a window over each (ticker, date), which holds at
    most one row per snapshot.
    """
    dated = typed.where(F.col("date").isNotNull())
    versions = keep_newest_line(dated, ("ticker", "date", "snapshot"), ("_seq",)).select(
        "ticker", "date", "snapshot", "close"
    )
    in_order = Window.partitionBy("ticker", "date").orderBy("snapshot")
    chained = versions.withColumns({f"previous_{c}": F.lag(c).over(in_order) for c in ("snapshot", "close")})
    changed = chained.where(
        F.col("previous_snapshot").isNotNull() & ~F.col("close").eqNullSafe(F.col("previous_close"))
    )
    return changed.select("ticker", "date", "snapshot", "previous_snapshot", "previous_close", "close")


def backfilled_bars(typed: DataFrame) -> DataFrame:
    """Snapshots that brought dates older than everything earlier snapshots had for a ticker.

    The least date of each ticker's earlier snapshots is a running minimum over a
    (ticker, snapshot) summary: one row per snapshot that carried the ticker. Only
    the lines older than it, which are few, are made distinct and counted.
    """
    dated = typed.where(F.col("date").isNotNull()).select("ticker", "snapshot", "date")
    earlier = Window.partitionBy("ticker").orderBy("snapshot").rowsBetween(Window.unboundedPreceding, -1)
    history = (
        dated.groupBy("ticker", "snapshot")
        .agg(F.min("date").alias("_least"))
        .withColumn("_history_least", F.min("_least").over(earlier))
        .where(F.col("_least") < F.col("_history_least"))
    )
    late = dated.join(history.select("ticker", "snapshot", "_history_least"), ["ticker", "snapshot"]).where(
        F.col("date") < F.col("_history_least")
    )
    return late.distinct().groupBy("ticker", "snapshot").agg(
        F.count(F.lit(1)).alias("late_dates"), F.min("date").alias("earliest")
    )


def run_summary_history(labelled_per_snapshot: DataFrame) -> DataFrame:
    """Per snapshot, what a refresh of that snapshot alone would ingest and publish.

    The input is labelled with each snapshot cleaned on its own (deduplication
    keyed on snapshot, ticker and date), so one pass covers every snapshot.
    """
    per = labelled_per_snapshot.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("rows_ingested"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_if(F.col("reason").isNull()).alias("silver_rows"),
        F.min("ingested_at").alias("ingested_from"),
        F.max("ingested_at").alias("ingested_to"),
    )
    return per.select(
        "snapshot",
        "rows_ingested",
        "tickers",
        "silver_rows",
        F.col("silver_rows").alias("gold_rows"),
        "ingested_from",
        "ingested_to",
    )


def quarantine_by_reason(labelled: DataFrame) -> DataFrame:
    """Per snapshot and reason: how many of its lines stay out of Silver."""
    return (
        labelled.where(F.col("reason").isNotNull())
        .groupBy("snapshot", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def stale_tickers(silver: DataFrame, days: int = 5) -> DataFrame:
    """Tickers whose newest Silver date lags the newest Silver date of all tickers by more than ``days``.

    The feed-wide newest date is a one-row global aggregate, attached to the
    per-ticker summary with a broadcast equality join on a constant key.
    """
    per_ticker = silver.groupBy("ticker").agg(F.max("date").alias("last_date")).withColumn("_k", F.lit(1))
    newest = silver.agg(F.max("date").alias("feed_last_date")).withColumn("_k", F.lit(1))
    joined = per_ticker.join(F.broadcast(newest), "_k")
    lag = F.datediff(F.col("feed_last_date"), F.col("last_date"))
    return joined.select("ticker", "last_date", "feed_last_date", lag.alias("lag_days")).where(F.col("lag_days") > days)


def snapshot_coverage_gaps(typed: DataFrame) -> DataFrame:
    """Dates a ticker's previous snapshot carried, inside both snapshots' date range, that a snapshot lacks.

    The dates of a ticker in a snapshot are one short list, bounded by the calendar. A
    window over one row per snapshot puts the previous snapshot's list beside it, so the
    feed is shuffled once and no dates are joined.
    """
    dated = typed.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    carried = dated.groupBy("ticker", "snapshot").agg(F.collect_set("date").alias("_dates"))
    in_order = Window.partitionBy("ticker").orderBy("snapshot")
    paired = carried.withColumns(
        {"previous_snapshot": F.lag("snapshot").over(in_order), "_before": F.lag("_dates").over(in_order)}
    ).where(F.col("previous_snapshot").isNotNull())
    first, last = F.array_min("_dates"), F.array_max("_dates")
    lost = F.filter(F.array_except("_before", "_dates"), lambda day: day.between(F.col("_first"), F.col("_last")))
    found = paired.withColumns({"_first": first, "_last": last}).withColumn("_lost", lost).where(F.size("_lost") > 0)
    return found.select(
        "ticker",
        "snapshot",
        "previous_snapshot",
        F.size("_lost").cast("long").alias("lost_dates"),
        F.array_min("_lost").alias("first_lost"),
    )
