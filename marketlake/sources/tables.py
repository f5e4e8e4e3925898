"""Read the input tables of a data folder: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A lazy scan of ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed Bronze lines: one row per CSV line of every snapshot."""
    return read_table(spark, data_dir, "bar_feed")


def fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_runs")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def analyst_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analyst_questions")


def deep_dive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deep_dive_requests")
