"""Bronze, Silver and Gold layers built from the landed feed of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.cleaning import clean_lines
from marketlake.operators.metrics import gold_metrics
from marketlake.operators.typing import type_bronze
from marketlake.plans import sqlparts
from marketlake.sources.tables import bar_feed

# Equivalent SQL of each layer, over the raw tables registered as views.
BRONZE_TYPED_SQL = sqlparts.TYPED_BRONZE
SILVER_PRICES_SQL = sqlparts.SILVER_NEWEST
SILVER_ALL_SNAPSHOTS_SQL = sqlparts.SILVER_ALL
SILVER_NONNEGATIVE_VOLUME_SQL = f"SELECT * FROM ({sqlparts.SILVER_NEWEST}) WHERE volume >= 0"
GOLD_DAILY_METRICS_SQL = sqlparts.GOLD_NEWEST
GOLD_ALL_SNAPSHOTS_SQL = sqlparts.GOLD_ALL


def newest_snapshot_name(raw: DataFrame) -> str:
    """The greatest snapshot name in the feed. Only the name column is read."""
    name = raw.agg(F.max("snapshot")).first()[0]
    if name is None:
        raise FileNotFoundError("the feed holds no snapshot")
    return name


def snapshot_lines(raw: DataFrame, name: str) -> DataFrame:
    """Lines of one snapshot; the equality reaches the Parquet scan as a pushed filter."""
    return raw.where(F.col("snapshot") == F.lit(name))


def bronze_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line, typed: UTC bar date, naive fetch time, whole volume."""
    return type_bronze(bar_feed(spark, data_dir))


def newest_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = bar_feed(spark, data_dir)
    return type_bronze(snapshot_lines(raw, newest_snapshot_name(raw)))


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver from the newest snapshot: last line per (ticker, date), bad bars removed."""
    return clean_lines(newest_typed(spark, data_dir))


def silver_nonnegative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """silver_prices with the extra rule that volume may not be negative."""
    return clean_lines(newest_typed(spark, data_dir), nonnegative_volume=True)


def silver_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over every snapshot: the newest landed line wins per (ticker, date)."""
    return clean_lines(bronze_typed(spark, data_dir))


def gold_daily_metrics(spark: SparkSession, data_dir: str, series_block_rows: int | None = None) -> DataFrame:
    """Gold over the newest snapshot's Silver."""
    return gold_metrics(silver_prices(spark, data_dir), series_block_rows)


def gold_all_snapshots(spark: SparkSession, data_dir: str, series_block_rows: int | None = None) -> DataFrame:
    """Gold over Silver from every snapshot; the Gold that the reports read.

    Pass ``series_block_rows`` when one ticker's series could outgrow a task:
    the series is then processed in blocks of that many rows, with equal results.
    """
    return gold_metrics(silver_all_snapshots(spark, data_dir), series_block_rows)
