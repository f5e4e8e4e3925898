"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass scatters documents by seeded hashes: the id and the number of shards
decide the shard, and a second hash decides one of the shard's buckets, of which there
are as many as make a bucket fit in memory. The second pass shuffles every bucket by
itself with Fisher-Yates and writes it. Since the scattering is uniform and independent
of the input order, so is the result.

Shards are chosen by rendezvous hashing: every document ranks all shards by hash and
takes the first. One more shard therefore takes documents only into itself.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.llm.storage import saved


def shard_of(doc_id: Column, shards: int, seed: int = 0) -> Column:
    """The shard of a document among ``shards``, from its id and their number alone."""
    ranks = [
        F.struct(F.xxhash64(F.lit(seed), F.lit(shard), doc_id).alias("rank"), F.lit(shard).alias("shard"))
        for shard in range(shards)
    ]
    return F.array_max(F.array(*ranks))["shard"]


def record_bytes(text: Column) -> Column:
    """Stored size of a document: its text in UTF-8 and an eight-byte id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(8)


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 64 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write shuffled shards to a new folder and return a scan of them.

    The folder has one subfolder ``shard=<n>`` per shard. Rows keep all their columns
    and get ``shard`` and ``slot``, their place in the shard, gapless from 0. The order
    depends only on the seed and the rows, whatever their order or partitions were.
    Null ids count as one id; repeated ids share a shard. Columns of the input that are
    called ``shard``, ``bucket``, ``slot`` or ``first_slot`` are replaced.
    """
    plain = docs.drop("shard", "bucket", "slot", "first_slot")
    total = plain.agg(F.sum(record_bytes(F.col(text)))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    key = F.col(doc_id)
    placed = plain.withColumn("shard", shard_of(key, shards, seed)).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed + 1), key, F.col(text)), F.lit(buckets)).cast("int")
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "bucket").count()
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    scattered = placed.join(saved(starts, "buckets"), ["shard", "bucket"])
    schema = StructType([*scattered.schema.fields, StructField("slot", LongType())])

    def shuffle(bucket: pa.Table) -> pa.Table:
        # From a fixed order, so that a retried task repeats the same shuffle.
        order = pc.sort_indices(bucket, sort_keys=[(doc_id, "ascending"), (text, "ascending")])
        shard, number, first = (bucket[name][0].as_py() for name in ("shard", "bucket", "first_slot"))
        drawn = np.random.default_rng([seed, shard, number]).permutation(len(bucket))
        return bucket.take(order.take(pa.array(drawn))).append_column("slot", pa.array(first + np.arange(len(bucket))))

    shuffled = scattered.groupBy("shard", "bucket").applyInArrow(shuffle, schema).drop("bucket", "first_slot")
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)
