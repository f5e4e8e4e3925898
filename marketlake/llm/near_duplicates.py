"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A text's 64-bit fingerprint sums up its three-word shingles: similar texts differ in
few bits. Two fingerprints within three bits agree to within one bit in at least one of
their two halves. So each half of every fingerprint is indexed, and looked up as it is
and with each single bit flipped: 33 exact lookups per half find every partner, and the
complete distance decides. Copies share a fingerprint and are looked up once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketlake.llm.components import connected_components
from marketlake.llm.storage import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: White space between words: blank and the control characters 9 to 13.
_BLANKS = {c: " " for c in range(9, 14)}
_BLOCK = 1 << 16  # shingles hashed at a time, so that memory does not follow the text


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words.

    A bit is set when more than half of the shingles' XXH64 hashes have it. A text of
    one or two words counts as a single shingle.
    """
    words = [word for word in (text or "").translate(_UPPER | _BLANKS).split(" ") if word]
    if not words:
        return 0
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, _BLOCK):
        part = words[start : start + _BLOCK + SHINGLE_WORDS - 1]
        shingles = [" ".join(part)] if len(part) < SHINGLE_WORDS else map(" ".join, zip(part, part[1:], part[2:]))
        hashes = np.array([digest(s.encode(), SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series(np.array([fingerprint(text) for text in batch], dtype=np.uint64).view(np.int64))


def _within_one_bit(half: Column) -> Column:
    """A 32-bit half itself and its 32 neighbours at one bit."""
    return F.array(half, *[half.bitwiseXOR(F.lit(1 << bit)) for bit in range(32)])


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``), a < b, of distinct fingerprints at most ``MAX_BITS`` apart."""
    halves = prints.select(
        "fingerprint",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("side"), F.shiftrightunsigned("fingerprint", 32).alias("half")),
                F.struct(F.lit(1).alias("side"), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)).alias("half")),
            )
        ).alias("part"),
    ).select("fingerprint", "part.side", "part.half")
    looked_up = halves.select(F.col("fingerprint").alias("a"), "side", F.explode(_within_one_bit(F.col("half"))).alias("half"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        looked_up.join(halves.withColumnRenamed("fingerprint", "b"), ["side", "half"])
        .where((F.col("a") < F.col("b")) & (distance <= MAX_BITS))
        .select("a", "b")
    )


def _grouped(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``group_near_duplicates`` with the column ``component``, which differs between groups even if ids repeat."""
    printed = saved(
        docs.select(F.col(doc_id).alias("doc_id"), _fingerprints(F.col(text)).alias("fingerprint")), "fingerprints"
    )
    prints = saved(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(near_fingerprints(prints))
    rooted = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = saved(rooted.join(smallest, "component").select("fingerprint", "component", "component_id"), "groups")
    return printed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component", "component_id")


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (``doc_id``, ``fingerprint``, ``component_id``), one row per row of ``docs``.

    Texts whose fingerprints differ in at most three bits are linked, and
    ``component_id`` is the smallest id among all texts reachable over links. Texts
    without a word, null ones too, share fingerprint 0 and are linked like any others.
    Repeated rows appear as often as they are given. A null id never becomes the
    smallest unless its group has no other.
    """
    return _grouped(docs, doc_id, text).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``docs`` with one document of each near-duplicate group: that with the smallest id.

    Of rows of the group that repeat that id one stays; an id with texts of several groups
    may stay once for each. Rows without an id cannot be told apart, so they all stay.
    """
    named = docs.where(F.col(doc_id).isNotNull())
    groups = saved(_grouped(named, doc_id, text), "grouped")
    # Only where an id has several texts does the fingerprint have to tell its rows apart.
    shared = saved(
        groups.groupBy(F.col("doc_id").alias("_several"))
        .agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
        .where("least < most")
        .select("_several"),
        "ids-with-several-texts",
    )
    first = (
        groups.where("doc_id = component_id")
        .groupBy("component", "doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"))
        .join(shared, F.col("doc_id") == F.col("_several"), "left")
        .select(F.col("doc_id").alias(doc_id), F.when(F.col("_several").isNotNull(), F.col("fingerprint")).otherwise(0).alias("_print"))
    )
    marked = named.join(shared, F.col(doc_id) == F.col("_several"), "left")
    printed = marked.withColumn("_print", _fingerprints(F.when(F.col("_several").isNotNull(), F.col(text))))
    kept = printed.join(saved(first, "first-of-group"), [doc_id, "_print"], "left_semi").dropDuplicates([doc_id, "_print"])
    return kept.select(docs.columns).unionByName(docs.where(F.col(doc_id).isNull()))
