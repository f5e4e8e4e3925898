"""Publishing a table as a full refresh, and scanning a published table.

A target is either a path (Parquet folder), ``table:<name>`` for a catalog
table, or ``jdbc:<url>`` with a ``dbtable`` option for a database table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def full_refresh(df: DataFrame, target: str, **options: str) -> None:
    """Replace all rows of the target with ``df``.

    Parquet folders are overwritten; catalog tables are overwritten in place
    when they exist (keeping their definition) and created otherwise; database
    tables are truncated and reloaded in parallel batches, keeping their schema.
    """
    spark = df.sparkSession
    if target.startswith("table:"):
        name = target[len("table:"):]
        if spark.catalog.tableExists(name):
            df.select(spark.table(name).columns).write.insertInto(name, overwrite=True)
        else:
            df.write.mode("overwrite").saveAsTable(name)
    elif target.startswith("jdbc:"):
        df.write.format("jdbc").option("url", target).option("truncate", "true").options(**options).mode(
            "overwrite"
        ).save()
    else:
        df.write.mode("overwrite").options(**options).parquet(target)


def scan_published(spark: SparkSession, target: str, **options: str) -> DataFrame:
    """A lazy scan of a published table, whatever kind of target it is."""
    if target.startswith("table:"):
        return spark.table(target[len("table:"):])
    if target.startswith("jdbc:"):
        return spark.read.format("jdbc").option("url", target).options(**options).load()
    return spark.read.options(**options).parquet(target)
