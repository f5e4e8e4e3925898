"""Streaming upserts: keep Silver (and Gold) current from landed snapshot files.

Each micro-batch is merged with ``foreachBatch``:

1. the newest-line state keeps, per (ticker, date), the line of the greatest
   (snapshot, line id) seen so far, so a late, older snapshot can fill keys no
   newer snapshot carries but never overwrites one that a newer snapshot set;
2. the Silver buckets touched by the batch are rebuilt from that state;
3. optionally, Gold is recomputed for the tickers of the batch from their whole
   current Silver series.

Every step is idempotent, so a batch that is replayed after a failure or a
restart leaves the same tables; the stream checkpoint records finished batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators.merging import upsert_lines
from marketlake.operators.typing import type_bronze
from marketlake.streaming.ingest import landed_lines_stream


def upsert_batch(spark: SparkSession, warehouse: str, batch: DataFrame, with_gold: bool) -> None:
    """Apply one batch of landed lines; it is read once and kept until the batch is done."""
    typed = type_bronze(batch).persist()
    try:
        upsert_lines(spark, warehouse, typed, with_gold)
    finally:
        typed.unpersist()


def start_upserts(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    checkpoint_dir: str,
    with_gold: bool = False,
    source_format: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert stream; with ``available_now`` it stops once caught up."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, warehouse, batch, with_gold)

    writer = (
        landed_lines_stream(spark, source_dir, source_format)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
