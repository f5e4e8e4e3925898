"""Fetching from an injected provider, name normalization, unions and sinks."""

from __future__ import annotations

import datetime as dt
import sys
import tempfile

import pandas as pd
import pytest
from pyspark import cloudpickle
from marketlake.sources import sinks


def made_up_provider(ticker, period):
    """A provider made up for the test: two bars for AAA, nothing for EMPTY, an error for BAD."""
    if ticker == "BAD":
        raise ConnectionError("provider timed out")
    if ticker == "EMPTY":
        return pd.DataFrame()
    index = pd.DatetimeIndex(["2026-01-02 00:00:00-05:00", "2026-01-05 00:00:00-05:00"], name="Date")
    return pd.DataFrame(
        {"Open": [10.0, 11.0], "High": [11.0, 12.0], "Low": [9.0, 10.0], "Close": [10.5, 11.5],
         "Volume": [1000.0, 2000.0], "Dividends": [0.0, 0.0], "Stock Splits": [0.0, 0.0], "Capital Gains": [0.0, 0.0]},
        index=index,
    )


def failing_provider(ticker, period):
    raise ConnectionError("down")


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_full_refresh_replaces_rows_for_folders_and_catalog_tables(spark):
    folder = tempfile.mkdtemp(prefix="sink-") + "/t"
    sinks.full_refresh(spark.range(5), folder)
    sinks.full_refresh(spark.range(2), folder)
    assert sinks.scan_published(spark, folder).count() == 2
    sinks.full_refresh(spark.range(3), "table:published_numbers")
    sinks.full_refresh(spark.range(1), "table:published_numbers")
    assert sinks.scan_published(spark, "table:published_numbers").count() == 1
    spark.sql("DROP TABLE published_numbers")


def test_full_refresh_truncates_and_reloads_a_database_table(spark, tmp_path):
    # An embedded, in-process database: no server and no port.
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    options = {"dbtable": "PUBLISHED", "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    sinks.full_refresh(spark.range(5).selectExpr("CAST(id AS INT) AS ID"), url, **options)
    sinks.full_refresh(spark.range(2).selectExpr("CAST(id AS INT) AS ID"), url, **options)
    assert sorted(r[0] for r in sinks.scan_published(spark, url, **options).collect()) == [0, 1]


def _configured(spark, folder, lists):
    rows = [(k, ticker_list) for k, ticker_list in enumerate(lists)]
    spark.createDataFrame(rows, "run_id long, ticker_list string").write.parquet(f"{folder}/fetch_runs.parquet")
