"""Streaming ingestion of landed snapshot files into the typed Bronze table.

The file source remembers which files it has read in the checkpoint, and the
Parquet file sink commits each micro-batch through its own log, so after any
number of stops and restarts every landed line is in the table exactly once.
Nothing is dropped for lateness: there is no watermark, and a snapshot that
lands after a newer one is simply the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators.typing import type_bronze
from marketlake.schemas import RAW_BAR_SCHEMA

# Files are never skipped for their age: a late snapshot must still be read.
NEVER_TOO_OLD = "36500d"


def landed_lines_stream(spark: SparkSession, source_dir: str, source_format: str = "parquet") -> DataFrame:
    """Landed lines as a stream, with a declared schema (streams never infer one)."""
    return (
        spark.readStream.schema(RAW_BAR_SCHEMA)
        .format(source_format)
        .option("maxFileAge", NEVER_TOO_OLD)
        .load(source_dir)
    )


def start_bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    source_format: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Append typed lines of every newly landed file to the Bronze table at ``table_dir``."""
    writer = (
        type_bronze(landed_lines_stream(spark, source_dir, source_format))
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
