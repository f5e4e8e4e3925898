"""How bars changed from landing to landing, and which landed lines still matter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import utc_date
from marketlake.operators.cleaning import fill_corporate_actions, keep_newest_line, passes_rules_alone

BAR_VALUES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]


def bar_versions(typed: DataFrame) -> DataFrame:
    """Every version a Silver bar has had, with the snapshots between which it was valid.

    ``valid_to`` is the snapshot that replaced or removed the version, or null while it is
    current. Each snapshot counts with its newest line of a bar; a line that fails a rule
    ends the version before it. A bar's series holds one row per snapshot that carried it.
    """
    newest = keep_newest_line(typed.where(F.col("date").isNotNull()), ("ticker", "date", "snapshot"), ("_seq",))
    states = fill_corporate_actions(newest.withColumn("_passes", passes_rules_alone(newest))).select(
        "ticker", "date", F.col("snapshot").alias("valid_from"), F.when(F.col("_passes"), F.struct(*BAR_VALUES)).alias("bar")
    )
    series = Window.partitionBy("ticker", "date").orderBy("valid_from")
    changes = states.withColumn("_before", F.lag("bar").over(series)).where(~F.col("bar").eqNullSafe(F.col("_before")))
    versions = changes.withColumn("valid_to", F.lead("valid_from").over(series)).where(F.col("bar").isNotNull())
    return versions.select("ticker", "date", "valid_from", "valid_to", "bar.*")


def needed_lines(raw: DataFrame) -> DataFrame:
    """The landed lines, unchanged, that decide a bar: the newest one of each ticker and date.

    A newest line that fails a cleaning rule is kept too: without it an older one would return.
    Lines are spread by bar before they are ranked, so no task sorts all whole lines of a large file.
    """
    dated = raw.withColumn("_day", utc_date("date")).where(F.col("_day").isNotNull())
    return keep_newest_line(dated.repartition("ticker", "_day"), ("ticker", "_day")).select(raw.columns)


def snapshot_needs(raw: DataFrame, needed: DataFrame) -> DataFrame:
    """Per snapshot: its lines, how many of them are needed, and whether it can be archived."""
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = raw.select("snapshot", one.alias("lines"), zero.alias("needed_lines")).union(needed.select("snapshot", zero, one))
    counts = both.groupBy("snapshot").agg(F.sum("lines").alias("lines"), F.sum("needed_lines").alias("needed_lines"))
    return counts.withColumn("archivable", F.col("needed_lines") == 0)
