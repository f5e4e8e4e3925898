"""Verify a loaded table by content, not by row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16


def _bucket(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def bucket_digests(table: DataFrame, key: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """An order-free digest of the rows in every bucket of keys, combined before the shuffle."""
    # Hashing passes over nulls, so where they stand is hashed too.
    columns = sorted(table.columns)
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return table.groupBy(_bucket(key, buckets).alias("bucket")).agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.bit_xor(row).alias("all_bits"),
            F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low_bits"),
        ).alias("digest")
    )


def content_differences(
    source: DataFrame, loaded: DataFrame, key: Sequence[str] = ("ticker", "date"), buckets: int = BUCKETS
) -> DataFrame:
    """Every key whose row is missing from ``loaded``, left over in it, or changed.

    First each bucket of keys is compared by a digest of its rows. Only rows of buckets
    that differ are then joined by key, so a load with few errors costs two scans of each
    table and hardly any shuffle. ``changed_columns`` names the columns that differ, in
    order; null equals null. Both tables have the same columns, in any order, and no key
    twice or null. Both are read twice, so pass stored tables.
    """
    theirs = bucket_digests(loaded, key, buckets).withColumnRenamed("digest", "loaded_digest")
    both = bucket_digests(source, key, buckets).join(theirs, "bucket", "full")
    differing = both.where(~F.col("digest").eqNullSafe(F.col("loaded_digest"))).select("bucket")

    others = sorted(set(source.columns) - set(key))

    def suspects(table: DataFrame, side: str) -> DataFrame:
        rows = table.select(*key, F.struct(*others).alias(side), _bucket(key, buckets).alias("bucket"))
        return rows.join(F.broadcast(differing), "bucket", "left_semi").drop("bucket")  # at most ``buckets`` numbers

    joined = suspects(source, "source").join(suspects(loaded, "loaded"), list(key), "full")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"loaded.{c}")), F.lit(c)) for c in others]),
        lambda name: name.isNotNull(),
    )
    difference = (
        F.when(F.col("loaded").isNull(), "missing").when(F.col("source").isNull(), "extra").when(F.size(changed) > 0, "changed")
    )
    named = F.when(difference == "changed", changed).otherwise(F.array().cast("array<string>"))
    return joined.select(*key, difference.alias("difference"), named.alias("changed_columns")).where("difference is not null")
