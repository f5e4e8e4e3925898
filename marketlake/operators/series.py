"""Gold kept up from the bars that changed, without reading whole series.

A metric looks at its own row and the 30 before it. So a changed bar can alter only its
own Gold row and the next 30, and new days need only the last 30 bars of their ticker.
These last bars are stored as a small table of their own, the tails. Silver and Gold are
partitioned by month, and only months with altered rows are written.

Beside them stand monthly summaries, partial aggregates of Gold per ticker and month. A
maximum cannot be taken back when its bar is revised, so the month is summarised again;
all other months keep their partial results.

Most lines of a new snapshot repeat bars that are already known; they alter nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from marketlake.operators.cleaning import fill_corporate_actions, passes_rules_alone
from marketlake.operators.merging import bucket_of, merge_newest_lines, overwrite_partitions, read_partitions
from marketlake.operators.metrics import LOOKBACK, all_metrics
from marketlake.operators.reports import SUMMARY_COLUMNS
from marketlake.schemas import GOLD_COLUMNS, GOLD_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA, TYPED_BRONZE_SCHEMA
from marketlake.session import fresh_dir
from marketlake.sources import filesystem

KEY = ["ticker", "date"]
BAR = [*KEY, "close", "volume"]
#: Gold columns whose greatest value is summarised, with their names in the summary.
MAXIMA = {
    "date": "latest_date",
    "close": "latest_close",
    "ma_7": "latest_ma7",
    "ma_30": "latest_ma30",
    "volatility_30": "latest_volatility",
    "volume_avg_30": "latest_volume_avg",
}
SUMMARY_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        *[StructField(name, GOLD_SCHEMA[column].dataType) for column, name in MAXIMA.items()],
        StructField("returns_sum", DoubleType()),
        StructField("returns", LongType()),
    ]
)
TAIL_SCHEMA = StructType([SILVER_SCHEMA[name] for name in BAR])


def series_paths(warehouse: str) -> dict[str, str]:
    root = warehouse.rstrip("/")
    return {name: f"{root}/{name}" for name in ("newest_lines", "silver", "gold", "summaries", "tails")}


def month_of(date) -> F.Column:
    """The table partition of a date, such as 202601."""
    return F.year(date) * 100 + F.month(date)


def _months(rows: DataFrame) -> list[int]:
    """Months that occur in ``rows``: a short list, bounded by the calendar."""
    found = rows.where(F.col("date").isNotNull()).select(month_of(F.col("date")).alias("month")).distinct()
    return sorted(row[0] for row in found.collect())


@contextmanager
def _stored(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` computed once and read back from a scratch folder, which goes when the block ends."""
    spark = rows.sparkSession
    folder = fresh_dir(spark, "series")
    try:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        filesystem.remove_own_folder(spark, folder)


def bar_changes(published: DataFrame, newest: DataFrame) -> DataFrame:
    """Keys whose newest line gives another bar than Silver has, with that bar as ``now`` (null: removed)."""
    bar = F.struct(*[c for c in SILVER_COLUMNS if c not in KEY])
    now = fill_corporate_actions(newest).select(*KEY, F.when(passes_rules_alone(newest), bar).alias("now"))
    was = published.select(*KEY, bar.alias("was"))
    return now.join(was, KEY, "left").where(~F.col("was").eqNullSafe(F.col("now"))).select(*KEY, "now")


def _present(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("now").isNotNull()).select(*KEY, "now.*")


def months_reached(silver: DataFrame, changes: DataFrame) -> list[int]:
    """Months that hold the 30 bars before and after every changed bar of its ticker.

    Found from the number of bars per ticker and month, so only the tickers of ``silver`` are read.
    """
    held = silver.join(changes.select("ticker").distinct(), "ticker", "left_semi").select(
        "ticker", "month", F.lit(1).alias("bars"), F.lit(False).alias("changed")
    )
    touched = changes.select("ticker", month_of(F.col("date")).alias("month"), F.lit(0).alias("bars"), F.lit(True).alias("changed"))
    months = held.unionByName(touched).groupBy("ticker", "month").agg(F.sum("bars").alias("bars"), F.max("changed").alias("changed"))
    series = Window.partitionBy("ticker").orderBy("month")
    through = F.sum("bars").over(series)
    counted = months.withColumns({"through": through, "before": through - F.col("bars")})
    latest_first = Window.partitionBy("ticker").orderBy(F.desc("month"))
    next_change = F.min(F.when(F.col("changed"), F.col("before"))).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    last_change = F.max(F.when(F.col("changed"), F.col("through"))).over(series.rowsBetween(Window.unboundedPreceding, -1))
    distances = counted.withColumns({"ahead": next_change - F.col("through"), "behind": F.col("before") - last_change})
    near = distances.where(F.col("changed") | (F.col("ahead") < LOOKBACK) | (F.col("behind") < LOOKBACK))
    return sorted(row[0] for row in near.select("month").distinct().collect())


def _reached_metrics(bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Gold of the rows that changed bars can alter; ``bars`` holds the series around them as it is now.

    A removed bar has no row of its own, so it stands in the series as a mark only.
    """
    removed = changes.where(F.col("now").isNull()).select(*KEY, F.lit(True).alias("changed"))
    marks = changes.where(F.col("now").isNotNull()).select(*KEY, F.lit(True).alias("changed"))
    rows = bars.join(marks, KEY, "left").withColumn("bar", F.lit(1))
    rows = rows.unionByName(removed.withColumn("bar", F.lit(0)), allowMissingColumns=True)
    series = Window.partitionBy("ticker").orderBy("date")
    placed = rows.withColumn("place", F.sum("bar").over(series))
    latest_change = F.max(F.when(F.col("changed"), F.col("place"))).over(series)
    reached = placed.withColumn("reached", (F.col("bar") == 1) & F.coalesce(F.col("place") - latest_change <= LOOKBACK, F.lit(False)))
    # Looking ahead is looking back in a series sorted the other way, which costs one pass instead of one per row.
    next_reached = F.min(F.when(F.col("reached"), F.col("place"))).over(Window.partitionBy("ticker").orderBy(F.desc("date")))
    needed = reached.withColumn("needed", next_reached - F.col("place") <= LOOKBACK).where("needed and bar = 1")
    return all_metrics(needed.select(*BAR, "reached")).where("reached").select(*GOLD_COLUMNS)


def _appended_metrics(tails: DataFrame, new: DataFrame) -> DataFrame:
    """Gold of new days, from the stored tails alone."""
    rows = tails.select(*BAR, F.lit(False).alias("new")).unionByName(new.select(*BAR, F.lit(True).alias("new")))
    return all_metrics(rows).where("new").select(*GOLD_COLUMNS)


def apply_changes(spark: SparkSession, warehouse: str, changes: DataFrame) -> None:
    """Bring Gold, its summaries, the tails and Silver up to date with changed bars, in this order.

    Silver is written last because changes are found by comparison with it: after a crash
    halfway, the same lines give the same changes again, and writing them twice does no harm.
    """
    paths = series_paths(warehouse)
    buckets = sorted(row[0] for row in changes.select(bucket_of(F.col("ticker"))).distinct().collect())
    stored = read_partitions(spark, paths["tails"], TAIL_SCHEMA, buckets).select(*BAR)
    silver = read_partitions(spark, paths["silver"], SILVER_SCHEMA, column="month")

    ends = stored.groupBy("ticker").agg(F.max("date").alias("end"))
    starts = changes.groupBy("ticker").agg(F.min("date").alias("start"))
    # A ticker without a tail has no bars yet, so all of its bars are new days.
    appended = starts.join(ends, "ticker", "left").where("end is null or start > end").select("ticker")
    inside = changes.join(appended, "ticker", "left_anti")
    around = silver.where(F.col("month").isin(months_reached(silver, inside)))
    around = around.join(inside.select("ticker").distinct(), "ticker", "left_semi").join(inside, KEY, "left_anti")
    bars = around.select(*BAR).unionByName(_present(inside).select(*BAR))
    fresh = _appended_metrics(
        stored.join(appended, "ticker", "left_semi"), _present(changes.join(appended, "ticker", "left_semi"))
    ).unionByName(_reached_metrics(bars, inside))
    with _stored(fresh) as fresh:
        stale = fresh.select(*KEY).unionByName(changes.select(*KEY))
        months = _months(stale)
        gold = read_partitions(spark, paths["gold"], GOLD_SCHEMA, months, "month").join(stale, KEY, "left_anti")
        _write_months(gold.select(*GOLD_COLUMNS).unionByName(fresh), paths["gold"], months)

    rewritten = read_partitions(spark, paths["gold"], GOLD_SCHEMA, months, "month")
    overwrite_partitions(month_summaries(rewritten), paths["summaries"], months, "month")

    # A bar can stand in several of these; equal dates share a rank, so only the few last ones are compared.
    known = stored.join(changes, KEY, "left_anti").unionByName(_present(changes).select(*BAR)).unionByName(bars)
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
    tails = known.withColumn("age", F.dense_rank().over(newest_first)).where(F.col("age") <= LOOKBACK).dropDuplicates(KEY)
    overwrite_partitions(tails.select(*BAR, bucket_of(F.col("ticker")).alias("bucket")), paths["tails"], buckets)

    months = _months(changes)
    kept = silver.where(F.col("month").isin(months)).join(changes, KEY, "left_anti").select(*SILVER_COLUMNS)
    _write_months(kept.unionByName(_present(changes).select(*SILVER_COLUMNS)), paths["silver"], months)


def month_summaries(gold: DataFrame) -> DataFrame:
    """Partial aggregates of Gold rows per ticker and month."""
    return gold.groupBy("ticker", "month").agg(
        *[F.max(column).alias(name) for column, name in MAXIMA.items()],
        F.sum("daily_return_pct").alias("returns_sum"),
        F.count("daily_return_pct").alias("returns"),
    )


def summarised_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """What ``reports.latest_metrics`` returns, put together from the monthly summaries."""
    months = read_partitions(spark, series_paths(warehouse)["summaries"], SUMMARY_SCHEMA, column="month")
    return (
        months.groupBy("ticker")
        .agg(
            *[F.max(name).alias(name) for name in MAXIMA.values()],
            F.try_divide(F.sum("returns_sum"), F.sum("returns")).alias("avg_daily_return"),
        )
        .select(*SUMMARY_COLUMNS)
    )


def _write_months(rows: DataFrame, path: str, months: list[int]) -> None:
    overwrite_partitions(rows.withColumn("month", month_of(F.col("date"))), path, months, "month")


def refresh_series(spark: SparkSession, warehouse: str, typed_lines: DataFrame) -> None:
    """Apply landed lines to Silver and Gold. Lines that repeat known bars cost no rewrite of either."""
    paths = series_paths(warehouse)
    buckets = merge_newest_lines(spark, paths["newest_lines"], typed_lines)
    if not buckets:
        return
    # Only a key whose newest line has just arrived can have another bar than before.
    arrived = F.broadcast(typed_lines.select("snapshot").distinct())
    newest = read_partitions(spark, paths["newest_lines"], TYPED_BRONZE_SCHEMA, buckets).dropna(subset=KEY)
    newest = newest.join(arrived, "snapshot", "left_semi")
    published = read_partitions(spark, paths["silver"], SILVER_SCHEMA, _months(newest), "month")
    with _stored(bar_changes(published, newest)) as changes:
        if not changes.isEmpty():
            apply_changes(spark, warehouse, changes)
